"""Removed bytes against a search for every string of made-up texts."""

import random

import numpy as np
import pytest

from tagwise.llm import repeats
from tagwise.llm.repeats import remove_repeats

SCHEMA = "doc_id long, text string, kept string"


def brute_force(rows, length):
    seen, out = set(), []
    for doc_id, text in sorted(((d, t) for d, t, _ in rows), key=lambda r: (r[0] is None, r[0] or 0)):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - length + 1):
            string = data[i:i + length]
            if string in seen:
                gone[i:i + length] = b"\1" * length
            seen.add(string)
        kept = bytes(b for b, g in zip(data, gone, strict=True) if not g)
        out.append((doc_id, len(data), sum(gone), len(bytes(gone).split(b"\0")) - bytes(gone).split(b"\0").count(b""), kept))
    return sorted(out, key=repr)


def made_up_rows():
    rng = random.Random(8)
    words = ["the", "of", "thing", "é", "over", "ü-word", "and", "a"]
    text = lambda n: " ".join(rng.choices(words, k=n))
    shared = [text(rng.randint(15, 60)) for _ in range(6)]
    rows = []
    for i in range(60):
        parts = [text(rng.randint(0, 60)) for _ in range(3)] + rng.choices(shared, k=rng.randint(0, 3))
        rng.shuffle(parts)
        rows.append((i * 7 % 61, " ".join(parts), "clash"))
    return rows + [(70, None, ""), (71, "", ""), (72, "ab" * 2000, ""), (73, "x" * 99, ""), (74, "x" * 100, ""),
                   (75, "x" * 101, ""), (None, rows[3][1], "")]


@pytest.mark.parametrize("keys", [1 << 20, 20])
def test_bytes_match_brute_force(spark, monkeypatch, keys):
    monkeypatch.setattr(repeats, "RANGE_KEYS", keys)
    rows = made_up_rows()
    got = remove_repeats(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    assert sorted(((*r[:4], bytes(r.kept)) for r in got), key=repr) == brute_force(rows, 100)


def test_long_text_in_pieces_and_empty_table(spark):
    rng = random.Random(2)
    long = "".join(rng.choices("abcdefgh ", k=1_300_000))
    rows = [(1, long, ""), (2, long[1_000_000:1_100_000] + "!" + long[:150], "")]
    got = {r.doc_id: r for r in remove_repeats(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert (got[1].n_removed, got[2].n_removed, bytes(got[2].kept)) == (0, 100_150, b"!")
    assert remove_repeats(spark.createDataFrame([], SCHEMA)).collect() == []


def test_anchors_are_dealt_evenly_and_leave_no_table(spark):
    rng = np.random.default_rng(3)
    data = rng.integers(97, 123, 2_000_000).astype(np.uint8)
    anchors = np.unique(repeats.contexts(data, np.array([0, len(data)]), 100)[0])
    for bits in (3, 6):
        shares = np.bincount((anchors >> np.uint64(64 - bits)).astype(np.int64), minlength=1 << bits) / len(anchors)
        assert shares.max() < 2 / (1 << bits)
    remove_repeats(spark.createDataFrame([(1, "x" * 300, "")], SCHEMA)).collect()
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("text_blocks_")]
