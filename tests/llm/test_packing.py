"""Packed pieces rebuild every document; sequences are gapless and hardly padded."""

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tagwise.llm.packing import HarmonicBins, Piece, harmonic_lengths, pack
from tagwise.llm.token_ids import TokenIds

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
TEXTS = [
    "A short text.", None, "", " ", "Two  spaces, a\ttab and\n\n lines. ", "it's we'll x'd 1234 ab12",
    "<|endoftext|> inside", "日本語 и кириллица", "é \x1c \x85 \xa0 end", "word " * 4000,
    "ends with a line\n", "\n starts so", "ÄÖü ß ŉ $$$!! %%%", "A short text.",
]


def library_ids(text):
    return Tokenizer.from_file(PATH).encode(text or "", add_special_tokens=False).ids


def test_ids_equal_the_tokenizer():
    encoder = TokenIds(PATH)
    for text in TEXTS:
        assert np.frombuffer(encoder.encode(text or ""), "<u4").tolist() == library_ids(text)


def test_lengths_add_up():
    for n in (1, 5, 1023, 1024, 1025, 4000):
        assert sum(harmonic_lengths(n, 1024)) == n


def test_pieces_rebuild_documents_and_fill_sequences(spark):
    rows = [(i, t, "clash") for i, t in enumerate(TEXTS)] + [(None, "no id", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, offset string").repartition(3)
    got = pack(docs, PATH).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in got:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append(r)
    assert set(by_doc) == {r[0] for r in rows}
    for doc_id, text, _ in rows:
        ids, at = np.asarray([*library_ids(text), 0], "<u4"), 0
        for r in sorted(by_doc[doc_id], key=lambda r: r.start):
            assert (r.start, r.doc_tokens) == (at, len(ids))
            assert r.ids_crc32 == zlib.crc32(ids[at:at + r.length].tobytes())
            at += r.length
        assert at == len(ids)
    for pieces in by_sequence.values():
        at = 0
        for r in sorted(pieces, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at == pieces[0].sequence_length <= 1024 and at & (at - 1) == 0


@pytest.mark.parametrize("lengths", [[205] * 500, [3] * 3000, [1] * 3000, [513, 512] * 50, None])
def test_few_cuts_and_no_separator_alone(lengths):
    lengths = lengths or np.random.default_rng(1).integers(1, 1025, 5000).tolist()
    bins = HarmonicBins(1024, 0)
    rows = [row for i, n in enumerate(lengths) for row in bins.add(Piece(i, 0, n, bytes(4 * n)))]
    last = bins.finish()
    assert sum(row[2] for row in rows + last) == sum(lengths)
    assert {row[7] for row in rows} <= {1024}
    assert not [row for row in rows if row[2] == 1 and row[1] == row[4] - 1 and row[4] > 1]
    sequences = len({row[5] for row in rows + last})
    assert len(rows + last) <= len(lengths) + 2 * sequences


def test_empty_table_and_bad_capacity(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert pack(docs, PATH).collect() == []
    with pytest.raises(ValueError):
        pack(docs, PATH, capacity=1000)
