"""How the tokens of two tokenizers lie over the same texts.

Both tokenizers cut the bytes of space+text.  A byte-level BPE (A) and a sentencepiece
model (B) rarely cut at the same places, so tokens are compared by the bytes they cover:

* a *link* is a pair of an A token and a B token that share bytes;
* a *group* is what lies between two offsets at which tokens of both end;
* the *count* of an id pair is the number of documents that hold it linked.

Each token's place follows from its decoded bytes: multibyte characters that are split
over tokens and byte-fallback tokens end where their bytes end.  Texts are laid end to end,
since both tokenizers end a token at the end of a text, and cuts are then merged for
many texts at once.

Token ids are stored once and read again for counting and for scoring.  Counts of the
most frequent pairs, of which there are at most ``HEAD_PAIRS``, go to every task; links of
all other pairs, which are rare by definition, are joined with their counts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tagwise.llm.token_ids import TokenIds, byte_ranks
from tagwise.session import fresh_dir

HEAD_PAIRS = 1 << 20
# Tokens whose cuts are merged at once; bounds the memory of a task beside its longest text.
CHUNK_TOKENS = 1 << 18


def byte_level_tokens(tokenizer: Tokenizer) -> list[bytes]:
    """The bytes of every id of a byte-level BPE; special tokens have none."""
    ranks = byte_ranks(tokenizer)
    if ranks is None:
        raise ValueError("not a byte-level BPE whose ids follow its merges")
    out = [b""] * tokenizer.get_vocab_size()
    for token, number in ranks.items():
        out[number] = token
    return out


def piece_tokens(model: SentencePieceProcessor) -> list[bytes]:
    """The bytes of every id of a sentencepiece model, byte-fallback ids included."""
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    return [bytes([int(re.fullmatch("<0x(..)>", piece)[1], 16)]) if model.is_byte(i)
            else piece.replace("▁", " ").encode() for i, piece in enumerate(pieces)]


def id_type(vocabulary: int) -> str:
    """How ids are packed: little-endian, in two bytes if they fit."""
    return "<u2" if vocabulary <= 1 << 16 else "<u4"


@dataclass
class Laid:
    """Texts laid end to end: the ids of both tokenizers, where they end, and where texts end."""

    a: np.ndarray
    b: np.ndarray
    ends_a: np.ndarray
    ends_b: np.ndarray
    text_ends: np.ndarray

    def links(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text number, A id and B id of every link.

        Between two neighbouring cuts of either tokenizer lies one token of each, and two
        tokens that overlap do so in one such stretch.
        """
        ends = np.sort(np.concatenate([self.ends_a, self.ends_b]), kind="stable")  # merges two sorted runs
        ends = ends[np.diff(ends, prepend=0) > 0]
        texts = np.searchsorted(self.text_ends, ends)
        return texts, self.a[np.searchsorted(self.ends_a, ends)], self.b[np.searchsorted(self.ends_b, ends)]

    def cuts(self) -> np.ndarray:
        """Offsets at which tokens of both end."""
        return self.ends_a[np.isin(self.ends_a, self.ends_b, assume_unique=True)]


@dataclass
class Alignment:
    """Stored tokens of a table of documents and what follows from them.

    ``tokens`` has ``row, doc_id, a, b`` (ids as packed numbers, see ``id_type``), ``pairs`` has
    ``pair, n``: the count of every linked id pair, numbered ``a * ids_b + b``.
    """

    tokens: DataFrame
    pairs: DataFrame
    bytes_a: np.ndarray
    bytes_b: np.ndarray

    def link_counts(self) -> DataFrame:
        """``a, b, n``: the number of documents that hold an A id linked to a B id."""
        return self.pairs.select(*_ids(len(self.bytes_b)), "n")

    def groups(self) -> DataFrame:
        """``row, doc_id, n_a, n_b, n_groups, n_links, groups`` per document.

        ``groups`` reads ``a1,a2|b1;a3|b2,b3``; it is empty where there are no tokens.
        """
        lengths = self.bytes_a, self.bytes_b
        return self.tokens.mapInArrow(
            lambda batches: _group_texts(batches, *lengths),
            "row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string")

    def scores(self) -> DataFrame:
        """``row, n_best, count_sum`` per document.

        ``count_sum`` adds up the counts of all links, ``n_best`` is the number of links whose
        count is the highest that their A id has anywhere.
        """
        spark, width = self.tokens.sparkSession, len(self.bytes_b)
        best = self.pairs.groupBy(_ids(width)[0]).agg(F.max("n").alias("best"))  # one row per A id at most
        step = F.floor(4 * F.log2("n"))
        rare = _rare_below(self.pairs.groupBy(step.alias("step")).count().collect())
        head = self.pairs.filter(step >= rare).orderBy("pair").toArrow()
        known = head["pair"].to_numpy(), head["n"].to_numpy()
        highest = np.zeros(len(self.bytes_a), np.int64)
        listed = best.toArrow()
        highest[listed["a"].to_numpy()] = listed["best"].to_numpy()
        lengths = self.bytes_a, self.bytes_b
        folder = fresh_dir(spark, "link-scores")
        self.tokens.mapInArrow(
            lambda batches: _known_scores(batches, *lengths, *known, highest),
            "row long, n_best long, count_sum long, pairs array<long>, links array<long>").write.parquet(folder)
        scored = spark.read.parquet(folder)
        rest = scored.select("row", F.explode(F.arrays_zip("pairs", "links")).alias("rest")).select("row", "rest.*")
        rest = rest.withColumnRenamed("pairs", "pair").join(self.pairs.filter(step < rare), "pair")
        rest = rest.withColumn("a", _ids(width)[0]).join(F.broadcast(best), "a").groupBy("row").agg(
            F.sum(F.when(F.col("n") == F.col("best"), F.col("links")).otherwise(0)).alias("more_best"),
            F.sum(F.col("n") * F.col("links")).alias("more_sum"))
        return scored.join(rest, "row", "left").select(
            "row", (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
            (F.col("count_sum") + F.coalesce("more_sum", F.lit(0))).alias("count_sum"))


def align(docs: DataFrame, byte_level_file: str, piece_file: str) -> Alignment:
    """Tokenize every text of ``docs`` (``doc_id, text``) both ways and count the links.

    A sees space+text, B the text, before which it puts a space itself; special strings
    in a text are plain text.  A text that is null or empty, or whose tokens do not
    give back the bytes of space+text (B turns U+2581 into a space), has no tokens.  Rows
    repeated under one ``doc_id`` count as documents of their own.  An empty table has no
    pairs; other columns of ``docs`` are ignored.
    """
    spark, folder = docs.sparkSession, fresh_dir(docs.sparkSession, "token-alignment")
    bytes_a = np.array([len(t) for t in byte_level_tokens(Tokenizer.from_file(byte_level_file))])
    bytes_b = np.array([len(t) for t in piece_tokens(SentencePieceProcessor(model_file=piece_file))])
    docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text").mapInArrow(
        lambda batches: _tokenize(batches, byte_level_file, piece_file),
        "row long, doc_id long, a binary, b binary").write.parquet(f"{folder}/tokens")
    tokens = spark.read.parquet(f"{folder}/tokens")
    tokens.mapInArrow(lambda batches: _count_pairs(batches, bytes_a, bytes_b), "pair long, n long").groupBy("pair").agg(
        F.sum("n").alias("n")).write.parquet(f"{folder}/pairs")
    return Alignment(tokens, spark.read.parquet(f"{folder}/pairs"), bytes_a, bytes_b)


def _ids(width: int) -> tuple[Column, Column]:
    a = F.expr(f"pair div {width}")
    return a.alias("a"), (F.col("pair") % width).alias("b")


def _rare_below(steps: list) -> int:
    """The lowest step of counts from which on there are at most ``HEAD_PAIRS`` pairs."""
    total, lowest = 0, 1 << 10
    for step, n in sorted(((r["step"], r["count"]) for r in steps), reverse=True):
        total += n
        if total > HEAD_PAIRS:
            break
        lowest = step
    return lowest


def _both(text: str, first: TokenIds, second: SentencePieceProcessor, of_a: list[bytes], of_b: list[bytes]
          ) -> tuple[memoryview | list, list]:
    """Ids of a text by both tokenizers, none if they do not give back space+text."""
    if not text:
        return [], []
    a, b, wanted = memoryview(first.encode(" " + text)).cast("I"), second.encode(text), (" " + text).encode()
    same = b"".join(map(of_b.__getitem__, b)) == wanted and b"".join(map(of_a.__getitem__, a)) == wanted
    return (a, b) if same else ([], [])


def _tokenize(batches: Iterator[pa.RecordBatch], byte_level_file: str, piece_file: str) -> Iterator[pa.RecordBatch]:
    first, second = TokenIds(byte_level_file), SentencePieceProcessor(model_file=piece_file)
    first.tokenizer.encode_special_tokens = True
    of_a, of_b = byte_level_tokens(first.tokenizer), piece_tokens(second)
    for batch in batches:
        found_a, found_b = [], []
        for text in batch.column("text"):
            a, b = _both(text.as_py() or "", first, second, of_a, of_b)
            found_a.append(np.array(a, id_type(len(of_a))).tobytes())
            found_b.append(np.array(b, id_type(len(of_b))).tobytes())
        yield pa.RecordBatch.from_arrays(
            [batch.column("row"), batch.column("doc_id"), pa.array(found_a, pa.binary()), pa.array(found_b, pa.binary())],
            names=["row", "doc_id", "a", "b"])


def _packed(column: pa.Array, vocabulary: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids of a batch without copying them, and where each document's ids begin and end."""
    _, offsets, ids = column.buffers()
    width = np.dtype(id_type(vocabulary)).itemsize
    starts = np.frombuffer(offsets, np.int32)[column.offset:column.offset + len(column) + 1] // width
    return np.frombuffer(ids or b"", id_type(vocabulary), count=int(starts[-1])), starts


def _laid(batches: Iterator[pa.RecordBatch], bytes_a: np.ndarray, bytes_b: np.ndarray) -> Iterator[tuple[pa.RecordBatch, Laid]]:
    """Runs of documents with about ``CHUNK_TOKENS`` tokens, laid end to end."""
    for batch in batches:
        if not len(batch):
            continue
        (all_a, at_a), (all_b, at_b) = _packed(batch.column("a"), len(bytes_a)), _packed(batch.column("b"), len(bytes_b))
        chunk = (at_a[1:].astype(np.int64) + at_b[1:]) // CHUNK_TOKENS
        edges = [0, *(np.flatnonzero(np.diff(chunk)) + 1), len(batch)]
        for start, end in zip(edges, edges[1:]):
            a, b = all_a[at_a[start]:at_a[end]].astype(np.int64), all_b[at_b[start]:at_b[end]].astype(np.int64)
            ends_a, ends_b = np.cumsum(bytes_a[a]), np.cumsum(bytes_b[b])
            last = at_a[start + 1:end + 1] - at_a[start]
            yield batch.slice(start, end - start), Laid(a, b, ends_a, ends_b, np.append(0, ends_a)[last])


def _count_pairs(batches: Iterator[pa.RecordBatch], bytes_a: np.ndarray, bytes_b: np.ndarray) -> Iterator[pa.RecordBatch]:
    possible = len(bytes_a) * len(bytes_b)
    for _, laid in _laid(batches, bytes_a, bytes_b):
        texts, a, b = laid.links()
        held = np.unique(texts * possible + a * len(bytes_b) + b) % possible
        pairs, n = np.unique(held, return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(n)], names=["pair", "n"])


def _known_scores(batches: Iterator[pa.RecordBatch], bytes_a: np.ndarray, bytes_b: np.ndarray, pairs: np.ndarray,
                  counts: np.ndarray, highest: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Scores from the given pairs, and per document the links of all others with their number."""
    for batch, laid in _laid(batches, bytes_a, bytes_b):
        texts, a, b = laid.links()
        linked, where = np.unique(a * len(bytes_b) + b, return_inverse=True)
        at = np.minimum(np.searchsorted(pairs, linked), max(len(pairs) - 1, 0))
        known = pairs[at] == linked if len(pairs) else np.zeros(len(linked), bool)
        n = np.where(known, counts[at], 0) if len(pairs) else np.zeros(len(linked), np.int64)
        best = known & (n == highest[linked // len(bytes_b)])
        sums = np.zeros(len(batch), np.int64)
        np.add.at(sums, texts, n[where])
        n_best = np.bincount(texts, best[where], minlength=len(batch)).astype(np.int64)
        left = ~known[where]
        rest, times = np.unique(texts[left] * len(linked) + where[left], return_counts=True)
        offsets = pa.array(np.searchsorted(rest, np.arange(len(batch) + 1) * len(linked)), pa.int32())
        yield pa.RecordBatch.from_arrays([
            batch.column("row"), pa.array(n_best), pa.array(sums),
            pa.ListArray.from_arrays(offsets, pa.array(linked[rest % max(len(linked), 1)], pa.int64())),
            pa.ListArray.from_arrays(offsets, pa.array(times, pa.int64()))],
            names=["row", "n_best", "count_sum", "pairs", "links"])


def _group_texts(batches: Iterator[pa.RecordBatch], bytes_a: np.ndarray, bytes_b: np.ndarray) -> Iterator[pa.RecordBatch]:
    # Every id with what can follow it: "," inside a group, "|" between its sides, ";" after it.
    words = [f"{i}{sign}" for vocabulary, signs in ((bytes_a, ",|"), (bytes_b, (",", ";", "")))
             for sign in signs for i in range(len(vocabulary))]
    for batch, laid in _laid(batches, bytes_a, bytes_b):
        cuts = laid.cuts()
        of_a, of_b = np.searchsorted(cuts, laid.ends_a), np.searchsorted(cuts, laid.ends_b)
        order = np.empty(len(of_a) + len(of_b), np.int64)
        last_a = laid.ends_a == cuts[of_a]
        last_b = (laid.ends_b == cuts[of_b]).astype(np.int64) + np.isin(laid.ends_b, laid.text_ends)
        # A token stands behind the other side's tokens of earlier groups; B also behind its own group's A.
        order[np.arange(len(of_a)) + np.searchsorted(of_b, of_a)] = laid.a + len(bytes_a) * last_a
        order[np.arange(len(of_b)) + np.searchsorted(of_a, of_b, "right")] = (
            2 * len(bytes_a) + laid.b + len(bytes_b) * last_b)
        n_a, n_b = (np.diff(np.searchsorted(ends, laid.text_ends, "right"), prepend=0) for ends in (laid.ends_a, laid.ends_b))
        n_groups = np.diff(np.searchsorted(cuts, laid.text_ends, "right"), prepend=0)
        # Every cut ends one link, and cuts of both tokenizers count once.
        stops = np.cumsum(n_a + n_b)
        texts = ["".join(map(words.__getitem__, order[end - n:end].tolist())) for end, n in zip(stops, n_a + n_b)]
        yield pa.RecordBatch.from_arrays(
            [batch.column("row"), batch.column("doc_id"), *(pa.array(x, pa.int64()) for x in (n_a, n_b, n_groups, n_a + n_b - n_groups)),
             pa.array(texts, pa.string())],
            names=["row", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups"])
