"""The digest columns of the text jobs against plain Python over made-up documents."""

import hashlib
import os
import re

import pytest
from tokenizers import Tokenizer

from tagwise.llm import jobs

ITEM = "which of these ten words is the one that fits best here"
DOCS = [
    (1, "Intro. " + ITEM.upper() + " and more"), (2, "a clean text about other things"), (3, None), (4, ""),
    (5, "a clean  text about\nother things"), (6, "short item"), (7, "é 日本語 <|endoftext|> " * 900), (8, "a clean text about other things"),
]
ITEMS = [("b", ITEM), ("a", ITEM + " again"), ("c", "short item"), ("d", None), ("e", "")]
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("texts"))
    spark.createDataFrame(DOCS, "doc_id long, text string").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(ITEMS, "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_benchmark_leaks(spark, folder):
    want = set()
    for doc_id, text in DOCS:
        run, hit, items = words(text), set(), set()
        for item_id, item in ITEMS:
            item = words(item)
            n = min(10, len(item))
            windows = {tuple(item[i:i + n]) for i in range(len(item) - n + 1)} if n else set()
            for at in range(len(run) - n + 1):
                if tuple(run[at:at + n]) in windows:
                    hit |= set(range(at, at + n))
                    items.add(item_id)
        want.add((doc_id, len(run), len(hit), len(items), sha256(",".join(sorted(items))), bool(hit)))
    assert {tuple(r) for r in jobs.benchmark_leaks(spark, folder).collect()} == want


def test_token_lengths(spark, folder):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    want = set()
    for doc_id, text in DOCS:
        n = len(tokenizer.encode(text or "", add_special_tokens=False).ids)
        want.add((doc_id, len((text or "").encode()), n, n > 2048))
    assert {tuple(r) for r in jobs.token_lengths(spark, folder).collect()} == want


def test_exact_copies(spark, folder):
    groups = {}
    for doc_id, text in DOCS:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), doc_id))
    want = {(doc_id, min(rows)[1], len(rows), doc_id == min(rows)[1], sha256(text))
            for text, rows in groups.items() for _, doc_id in rows}
    assert {tuple(r) for r in jobs.exact_copies(spark, folder).collect()} == want


def test_repeated_passages(spark, folder):
    got = {r.doc_id: r for r in jobs.repeated_passages(spark, folder).collect()}
    assert {i: got[i].kept_sha256 for i, _ in DOCS if i != 7} == {i: sha256(text or "") for i, text in DOCS if i != 7}
    period = len("é 日本語 <|endoftext|> ".encode())
    assert (got[7].n_removed, got[7].n_spans) == (period * 899, 1)
