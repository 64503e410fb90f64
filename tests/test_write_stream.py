"""History writes read as a stream equal the merge of all writes, also after a stop part way."""

import pytest

from conftest import  scale_dir
from tagwise.sources.history_store import HistoryStore
from tagwise.streaming import write_stream as W


def test_the_first_start_stores_the_history_once(spark, tmp_path, monkeypatch):
    stored, write_all = [], HistoryStore.write_all

    def counted(store, *args):
        stored.append(store.root)
        write_all(store, *args)

    monkeypatch.setattr(HistoryStore, "write_all", counted)
    for _ in range(2):
        W.start_write_stream(spark, scale_dir("sf0.001"), str(tmp_path)).awaitTermination()
    assert stored == [f"{tmp_path}/store"]
