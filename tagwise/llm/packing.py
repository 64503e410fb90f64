"""Harmonic packing of tokenised documents into training sequences.

A document is its token ids followed by one separator.  Full sequences are cut from it
first.  What is left belongs to a reciprocal class by its length: class ``k`` takes lengths
above ``capacity / (k + 1)`` and up to ``capacity / k``, so a sequence of the class holds
exactly ``k`` of them whole, without any search for a place that fits.  The gap that stays
is always shorter than a piece of the class.  It is filled with the front of the next one,
whose rest goes on to the class of its new length.  So no sequence is padded, and about one
document is cut per sequence.

Each task fills the sequences of its own documents and needs nothing from other tasks: no
shuffle, no shared state, and a task that runs again gives the same rows.  At its end a task
joins the pieces still waiting, the longest first, and cuts them into full sequences and a
few whose lengths are powers of two and need no padding either.
"""

from __future__ import annotations

import zlib
from collections import deque
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tagwise.llm.token_ids import TokenIds

SCHEMA = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long, sequence_length long")


@lru_cache(maxsize=1)
def _token_ids(tokenizer_path: str) -> TokenIds:
    return TokenIds(tokenizer_path)


def harmonic_lengths(n_tokens: int, capacity: int) -> list[int]:
    """Piece lengths of a document: full sequences, then what is left.

    A separator that would be left alone takes half a sequence with it.
    """
    full, rest = divmod(n_tokens, capacity)
    if rest == 1 and full and capacity > 1:
        return [capacity] * (full - 1) + [capacity // 2, capacity // 2 + 1]
    return [capacity] * full + [rest] * (rest > 0)


class Piece(NamedTuple):
    """Consecutive token ids of a document, as little-endian 32-bit numbers."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: bytes

    @property
    def length(self) -> int:
        return len(self.ids) // 4

    def cut(self, n: int) -> tuple[Piece, Piece]:
        return self._replace(ids=self.ids[:4 * n]), self._replace(start=self.start + n, ids=self.ids[4 * n:])


class HarmonicBins:
    """Sequences of one task: every class collects pieces until its sequence is full."""

    def __init__(self, capacity: int, first_sequence: int):
        self.capacity = capacity
        self.next_sequence = first_sequence
        self.waiting: dict[int, deque[Piece]] = {}

    def add(self, piece: Piece) -> list[tuple]:
        """The rows of the sequences that ``piece`` fills, if it does."""
        rows, new = [], [piece]
        while new:
            piece = new.pop()
            if piece.length == self.capacity:
                rows += self._fill(deque([piece]), self.capacity)
                continue
            members = self.capacity // piece.length
            waiting = self.waiting.setdefault(members, deque())
            waiting.append(piece)
            # Two more than the members: one may not be enough to fill the gap, see _fill.
            if len(waiting) == members + 2:
                rows += self._fill(waiting, self.capacity)
                new += waiting
                waiting.clear()
        return rows

    def _fill(self, pieces: deque[Piece], length: int) -> list[tuple]:
        """A sequence of ``length`` tokens from the front of ``pieces``, which keep the rest.

        Where a cut would leave a separator alone, one token more stays with it, and the
        next piece gives that token.
        """
        rows, rests, offset = [], [], 0
        while offset < length:
            piece = pieces.popleft()
            n = min(piece.length, length - offset)
            if piece.length - n == 1 and n > 1 and pieces:
                n -= 1
            front, rest = piece.cut(n)
            if rest.ids:
                rests.append(rest)
            rows.append((front.doc_id, front.start, n, zlib.crc32(front.ids), front.doc_tokens,
                         self.next_sequence, offset, length))
            offset += n
        pieces.extendleft(reversed(rests))
        self.next_sequence += 1
        return rows

    def finish(self) -> list[tuple]:
        """The pieces still waiting, in full sequences and one for each power of two in what is left."""
        pieces = deque(sorted(chain(*self.waiting.values()), key=lambda piece: -piece.length))
        full, rest = divmod(sum(piece.length for piece in pieces), self.capacity)
        lengths = [self.capacity] * full + [1 << bit for bit in range(rest.bit_length()) if rest >> bit & 1]
        return [row for length in lengths for row in self._fill(pieces, length)]


def pack(docs: DataFrame, tokenizer_path: str, capacity: int = 1024, separator: int = 0) -> DataFrame:
    """One row per piece of every row of ``docs`` with its place in a sequence.

    ``start`` counts the document's tokens before the piece, ``doc_tokens`` all of them
    with the separator, ``offset`` the tokens before it in its sequence, which holds
    ``sequence_length`` tokens.  ``ids_crc32`` is the checksum of the piece's ids as
    little-endian 32-bit numbers.  ``capacity`` is a power of two.  A null or empty text
    is the separator alone; a null ``doc_id`` is kept; repeated rows are packed one by
    one; an empty table gives no rows.
    """
    if capacity & (capacity - 1) or capacity < 1:
        raise ValueError("capacity must be a power of two")
    end = np.asarray([separator], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _token_ids(tokenizer_path)
        bins = HarmonicBins(capacity, TaskContext.get().partitionId() << 33)
        for batch in batches:
            rows: list[tuple] = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = encoder.encode(text.as_py() or "") + end
                start, total = 0, len(ids) // 4
                for length in harmonic_lengths(total, capacity):
                    rows += bins.add(Piece(doc_id, start, total, ids[4 * start:4 * (start + length)]))
                    start += length
            yield _batch(rows)
        yield _batch(bins.finish())

    return docs.select("doc_id", "text").mapInArrow(run, SCHEMA)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    names = [field.split()[0] for field in SCHEMA.split(", ")]
    columns = list(zip(*rows, strict=True)) or [[]] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=names)
