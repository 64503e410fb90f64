"""Removal of repeated passages, exact to the byte.

Every byte inside a string of ``length`` bytes that also starts earlier (in a document
with a smaller id, or further ahead in the same one) is removed.

Comparing all strings would move many times the text.  Instead each string is owned by an
anchor, the run of 50 bytes with the smallest hash inside it, so equal strings have equal
anchors at equal places.  Neighbouring strings mostly share their anchor: an anchor and the
bytes of all strings that it owns, its context, stand for some 25 strings.  Three
questions follow one another, each only about what the last one left open:

1. Does the anchor occur elsewhere?  If not, none of its strings does.
2. Where does the context occur first?  Everywhere else all of its strings are repeats.
3. For first contexts whose anchor also has others: where does each string occur first?

Texts are written once, in blocks, and never move again.  A block sends its hashes sorted
and packed, each range of hashes is answered by one task, and one or two bits per hash come
back.  A block names a hash once, so passages that very many documents share weigh no more
than a hash per block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagwise.llm.wordhash import RunHashes, mix, text_bytes
from tagwise.session import checkpoint_root, fresh_dir

ANCHOR = 50
PIECE_BYTES = 1 << 20
BLOCK_BYTES = 8 << 20
RANGE_KEYS = 1 << 20
# Spark refuses tables of more than 100,000 buckets; larger inputs get larger buckets.
MOST_BUCKETS = 50_000
NONE = np.zeros(0, np.int64)


def contexts(data: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Anchor hash, context hash, first string and number of strings for all contexts.

    Strings are named by where they start in ``data``; none reaches over a bound.  The data
    is worked through in pieces; a context cut by the end of a piece is only shorter.
    """
    found = [(NONE.view(np.uint64), NONE.view(np.uint64), NONE, NONE)]
    width = length - ANCHOR + 1
    for start, stop in zip(bounds[:-1], bounds[1:], strict=True):
        for at in range(start, stop - length + 1, PIECE_BYTES):
            runs = RunHashes(data[at:min(stop, at + PIECE_BYTES + length - 1)])
            count = runs.size - length + 1
            grams = runs(np.arange(runs.size - ANCHOR + 1), ANCHOR)
            low = grams >> np.uint64(24) << np.uint64(24) | np.arange(len(grams), dtype=np.uint64)
            size = 1
            while size < width:
                step = min(size, width - size)
                low = np.minimum(low[:-step], low[step:])
                size += step
            owner = (low & np.uint64(0xFFFFFF)).astype(np.int64)
            first = np.concatenate([[0], np.flatnonzero(np.diff(owner)) + 1])
            n = np.diff(np.append(first, count))
            # Anchors are small hashes by choice; mixed, they are dealt evenly by their leading bits.
            found.append((mix(grams[owner[first]]), runs(first, n + length - 1), first + at, n))
    return tuple(np.concatenate(column) for column in zip(*found, strict=True))


def _groups(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that sorts by the keys, the first one foremost, and the number of each first key."""
    order = np.lexsort(keys[::-1])
    head = keys[0][order]
    return order, np.cumsum(np.concatenate([[0], head[1:] != head[:-1]])) if len(head) else NONE


def _known_elsewhere(blocks: np.ndarray, ids: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """1 where more than one block knows a key."""
    order, group = _groups(keys)
    out = np.zeros(len(keys), np.uint8)
    out[order] = np.bincount(group)[group] > 1 if len(keys) else 0
    return out


def _first_here(blocks: np.ndarray, ids: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """1 where the block holds the first occurrence of a key."""
    order, group = _groups(keys, ids, blocks)
    out = np.zeros(len(keys), np.uint8)
    out[order[np.unique(group, return_index=True)[1]]] = 1
    return out


def _first_context(blocks: np.ndarray, ids: np.ndarray, anchors: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """1 where the block holds the first occurrence of a context, 2 more if its anchor has others."""
    order, group = _groups(anchors, keys)
    starts = np.unique(group, return_index=True)[1]
    several = np.minimum.reduceat(keys[order], starts) != np.maximum.reduceat(keys[order], starts)
    out = _first_here(blocks, ids, keys)
    out[order] += several[group].astype(np.uint8) * 2
    return out


class Block:
    """The texts of one block in the order of their ids, and what is known of their contexts."""

    def __init__(self, ids: pa.Array, texts: pa.Array, length: int):
        self.ids = np.array([i if i is not None else np.iinfo(np.int64).max for i in ids.to_pylist()], np.int64)
        self.length = length
        self.data, self.bounds = text_bytes(texts)
        self.anchors, self.keys, self.first, self.n = contexts(self.data, self.bounds, length)

    def owner(self, at: np.ndarray) -> np.ndarray:
        return self.ids[np.searchsorted(self.bounds, at, "right") - 1]

    def anchor_question(self) -> tuple[np.ndarray, ...]:
        keys = np.unique(self.anchors)
        return np.zeros(len(keys), np.int64), keys

    def use_anchors(self, answer: np.ndarray) -> None:
        """Forget contexts whose anchor occurs once in all texts."""
        keys, group, count = np.unique(self.anchors, return_inverse=True, return_counts=True)
        again = ((answer == 1) | (count > 1))[group]
        self.anchors, self.keys, self.first, self.n = (
            column[again] for column in (self.anchors, self.keys, self.first, self.n))

    def context_question(self) -> tuple[np.ndarray, ...]:
        _, at = np.unique(self.keys, return_index=True)
        at = at[np.lexsort((self.keys[at], self.anchors[at]))]
        return self.owner(self.first[at]), self.anchors[at], self.keys[at]

    def use_contexts(self, answer: np.ndarray) -> None:
        """Tell repeated contexts from first ones with strings that are still open."""
        _, at = np.unique(self.keys, return_index=True)
        at = at[np.lexsort((self.keys[at], self.anchors[at]))]
        first, several = np.zeros(len(self.keys), bool), np.zeros(len(self.keys), bool)
        first[at], several[at] = answer & 1 == 1, answer & 2 == 2
        self.repeated = self._strings(~first)
        self.open = self._strings(first & several)
        self.hashes = np.zeros(len(self.open), np.uint64)
        for start in range(0, len(self.data), PIECE_BYTES):
            a, b = np.searchsorted(self.open, (start, start + PIECE_BYTES))
            if b > a:
                runs = RunHashes(self.data[start:start + PIECE_BYTES + self.length])
                self.hashes[a:b] = runs(self.open[a:b] - start, self.length)

    def _strings(self, chosen: np.ndarray) -> np.ndarray:
        first, n = self.first[chosen], self.n[chosen]
        return np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())

    def string_question(self) -> tuple[np.ndarray, ...]:
        keys, at = np.unique(self.hashes, return_index=True)
        return self.owner(self.open[at]), keys

    def removed(self, answer: np.ndarray) -> np.ndarray:
        """Which bytes of the block go."""
        _, at = np.unique(self.hashes, return_index=True)
        stays = np.zeros(len(self.open), bool)
        stays[at] = answer == 1
        change = np.zeros(len(self.data) + 1, np.int32)
        for strings in (self.repeated, self.open[~stays]):
            change += np.bincount(strings, minlength=len(change)).astype(np.int32)
            change -= np.bincount(strings + self.length, minlength=len(change)).astype(np.int32)
        return np.cumsum(change[:-1]) > 0


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Gather texts to blocks, each in the order of the ids."""
    number, rows, size = TaskContext.get().partitionId() << 33, [], 0

    def block() -> pa.RecordBatch:
        rows.sort(key=lambda row: (row[0] is None, row[0] or 0))
        ids, texts = zip(*rows, strict=True)
        return pa.RecordBatch.from_arrays(
            [pa.array([number], pa.int64()), pa.array([ids], pa.list_(pa.int64())),
             pa.array([texts], pa.list_(pa.string()))], names=["block", "ids", "texts"])

    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            rows.append((doc_id, text.as_py() or ""))
            size += len(rows[-1][1])
            if size >= BLOCK_BYTES:
                yield block()
                number, rows, size = number + 1, [], 0
    if rows:
        yield block()


STEPS = [("anchor_question", "use_anchors", _known_elsewhere), ("context_question", "use_contexts", _first_context),
         ("string_question", "removed", _first_here)]


def _informed(batch: pa.RecordBatch, i: int, length: int):
    """The block of a row after the answers it has got, and what the last one returned."""
    block, out = Block(batch["ids"][i].values, batch["texts"][i].values, length), None
    for step, (_, use, _) in enumerate(STEPS):
        if f"answer{step}" in batch.schema.names:
            parts = sorted(batch[f"answer{step}"][i].as_py() or [], key=lambda part: part["part"])
            out = getattr(block, use)(np.frombuffer(b"".join(p["bits"] for p in parts), np.uint8))
    return block, out


def _ask(blocks: DataFrame, step: int, length: int, bits: int) -> DataFrame:
    """``blocks`` with a column more: the answers to the question of this step."""
    question, _, answer = STEPS[step]

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                block, _ = _informed(batch, i, length)
                ids, *keys = getattr(block, question)()
                part = (keys[0] >> np.uint64(63 - bits) >> np.uint64(1)).astype(np.int64)
                edges = np.flatnonzero(np.diff(part, prepend=-1, append=-1))
                rows = [(int(part[a]), batch["block"][i].as_py(), ids[a:b].tobytes() if step else b"",
                         [k[a:b].tobytes() for k in keys]) for a, b in zip(edges[:-1], edges[1:], strict=True)]
                parts, numbers, owners, packed = zip(*rows, strict=True) if rows else [()] * 4
                yield pa.RecordBatch.from_arrays(
                    [pa.array(parts, pa.int64()), pa.array(numbers, pa.int64()), pa.array(owners, pa.binary()),
                     pa.array(packed, pa.list_(pa.binary()))], names=["part", "block", "ids", "keys"])

    def reply(table: pa.Table) -> pa.Table:
        packed = table["keys"].to_pylist()
        keys = [np.frombuffer(b"".join(column), np.uint64) for column in zip(*packed, strict=True)]
        sizes = [len(row[0]) // 8 for row in packed]
        numbers = np.repeat(table["block"].to_numpy(), sizes)
        ids = np.frombuffer(b"".join(table["ids"].to_pylist()), np.int64)
        bits = np.split(answer(numbers, ids, *keys), np.cumsum(sizes)[:-1])
        return pa.table({"block": table["block"], "part": table["part"],
                         "bits": pa.array([b.tobytes() for b in bits], pa.binary())})

    replies = (
        blocks.mapInArrow(ask, "part long, block long, ids binary, keys array<binary>")
        .groupBy("part").applyInArrow(reply, "block long, part long, bits binary")
        .groupBy("block").agg(F.collect_list(F.struct("part", "bits")).alias(f"answer{step}"))
    )
    return blocks.join(replies.hint("shuffle_hash"), "block", "left")


def remove_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` for every row of ``docs (doc_id, text)``.

    ``kept`` are the remaining UTF-8 bytes, ``n_spans`` the maximal removed runs.  Null and
    empty texts have no bytes; texts shorter than ``length`` stay whole.  Rows repeated under
    one ``doc_id`` are ranked in an arbitrary but fixed order, rows without one come last.
    An empty table gives no rows, other columns are ignored.
    """
    if length <= ANCHOR:
        raise ValueError(f"length must exceed {ANCHOR}")
    spark = docs.sparkSession
    checkpoint_root(spark)
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = max(0, int(total / 25 / RANGE_KEYS)).bit_length()
    n_buckets = min(MOST_BUCKETS, max(spark.sparkContext.defaultParallelism, total // (32 << 20)))
    folder = fresh_dir(spark, "repeats")
    name = "text_blocks_" + folder.rsplit("-", 1)[1]
    # Bucketed by block, so the answers come to the texts and not the other way round.
    (
        docs.select("doc_id", "text").mapInArrow(_blocks, "block long, ids array<long>, texts array<string>")
        .write.bucketBy(n_buckets, "block")
        .option("path", folder).saveAsTable(name)
    )
    blocks = spark.table(name)
    spark.sql(f"DROP TABLE {name}")  # only its catalog entry: the plan above reads the folder
    for step in range(len(STEPS)):
        blocks = _ask(blocks, step, length, bits)

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                block, gone = _informed(batch, i, length)
                rows = []
                for a, b in zip(block.bounds[:-1], block.bounds[1:], strict=True):
                    lost = gone[a:b]
                    spans = np.count_nonzero(lost & ~np.concatenate([[False], lost[:-1]])[:b - a])
                    rows.append((int(b - a), int(lost.sum()), spans, block.data[a:b][~lost].tobytes()))
                n_bytes, n_removed, n_spans, kept = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [batch["ids"][i].values, *(pa.array(c, pa.int64()) for c in (n_bytes, n_removed, n_spans)),
                     pa.array(kept, pa.binary())], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return blocks.mapInArrow(finish, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
