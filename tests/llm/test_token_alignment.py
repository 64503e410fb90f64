"""Alignment of two tokenizers against a plain version; the texts are made up."""

import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tagwise.llm import token_alignment as T

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
TEXTS = [
    "The quick brown fox jumps over the lazy dog.", "the quick brown fox, unbelievably internationalised", "héllo 日本語 😀 ok", "",
    None, "a▁b", "<|endoftext|> <s> </s> <0x41>", "  two  spaces\n\nand\tlines ", "\u0000\u0001 𝔘𝔫𝔦", "x", " ", "ab " * 3000,
    "The quick brown fox jumps over the lazy dog.", "naïve façade ﬁnance Ⅷ ½", "1234567890 0x1F600 ~~~~",
]


def plain(texts):
    """Tokens by the tokenizers' own byte and character tables, links by trying all neighbours."""
    first, second = Tokenizer.from_file(FILES[0]), SentencePieceProcessor(model_file=FILES[1])
    first.encode_special_tokens = True
    of_a, of_b = T.byte_level_tokens(first), T.piece_tokens(second)
    found, held = [], Counter()
    for text in texts:
        groups, links = [], []
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        if text and b"".join(of_a[i] for i in a) == b"".join(of_b[i] for i in b) == (" " + text).encode():
            i = j = end_a = end_b = 0
            side_a, side_b = [], []
            while i < len(a) or j < len(b):
                if end_a <= end_b and i < len(a):
                    start_a, end_a = end_a, end_a + len(of_a[a[i]])
                    side_a.append((a[i], start_a, end_a))
                    i += 1
                else:
                    start_b, end_b = end_b, end_b + len(of_b[b[j]])
                    side_b.append((b[j], start_b, end_b))
                    j += 1
                if end_a == end_b:
                    links += [(x, y) for x, xs, xe in side_a for y, ys, ye in side_b if xs < ye and ys < xe]
                    groups.append(",".join(str(x) for x, *_ in side_a) + "|" + ",".join(str(y) for y, *_ in side_b))
                    side_a, side_b = [], []
        else:
            a = b = []
        held.update(set(links))
        found.append((len(a), len(b), ";".join(groups), links))
    best = {}
    for (x, _), n in held.items():
        best[x] = max(n, best.get(x, 0))
    return held, [(n_a, n_b, groups.count(";") + bool(groups), len(links), groups, sum(held[p] == best[p[0]] for p in links),
                   sum(held[p] for p in links)) for n_a, n_b, groups, links in found]


@pytest.mark.parametrize("head", [1 << 20, 40, 0])
def test_equal_to_the_plain_version(spark, monkeypatch, head):
    monkeypatch.setattr(T, "HEAD_PAIRS", head)
    docs = spark.createDataFrame([(i, "other", text) for i, text in enumerate(TEXTS)], "doc_id long, row string, text string")
    found = T.align(docs, *FILES)
    held, wanted = plain(TEXTS)
    assert {(r.a, r.b): r.n for r in found.link_counts().collect()} == held
    got = found.groups().join(found.scores(), "row").orderBy("doc_id").collect()
    assert [tuple(r)[2:] for r in got] == wanted
    assert [r.n_a for r in got if TEXTS[r.doc_id] in ("a▁b", "", None)] == [0, 0, 0]


def test_runs_of_any_length_give_the_same_groups(monkeypatch):
    docs = pa.RecordBatch.from_pydict({"row": range(len(TEXTS)), "doc_id": range(len(TEXTS)), "text": TEXTS})
    tokens = list(T._tokenize([docs], *FILES))
    lengths = [np.array([len(t) for t in table]) for table in (
        T.byte_level_tokens(Tokenizer.from_file(FILES[0])), T.piece_tokens(SentencePieceProcessor(model_file=FILES[1])))]
    results = []
    for chunk in (1 << 20, 50, 1):
        monkeypatch.setattr(T, "CHUNK_TOKENS", chunk)
        parts = list(T._group_texts(tokens, *lengths))
        results.append((len(parts), pa.Table.from_batches(parts).to_pylist()))
    assert results[0][1] == results[1][1] == results[2][1]
    assert results[0][0] == 1 < results[1][0] < results[2][0]


def test_empty_table(spark):
    found = T.align(spark.createDataFrame([], "doc_id long, text string"), *FILES)
    assert found.groups().join(found.scores(), "row").count() == 0
