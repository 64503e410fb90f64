"""Near duplicates with MinHash bands and odd sketches.

Two documents are linked when their sets of word shingles have a Jaccard similarity
of at least ``similarity`` percent.  Documents with equal sets are one class from the
start, so copies, however many, cost one row.  For the classes:

1. 192 MinHash samples give 24 band keys of four samples each, and an odd sketch: a
   bitmap of 512 parities, one flip per sample.  The number of bits in which two
   sketches differ estimates a high similarity closely.  A pair at the threshold
   shares no band with a probability of 3 in a million, and less above it.
2. In every bucket of equal band keys one class, another in each band, is the leader.
   Each class is compared with the leader whose sketch is nearest, on the full sets.
   That joins most of a group of near copies with one comparison per class.
3. Buckets whose classes are still apart are gathered around their largest component,
   and what lies outside it is compared with all others: first the sketches, then, for
   pairs that may be similar by them, the full sets.  Large gatherings are dealt out in
   blocks, so no task holds more than two blocks.

No step makes all pairs of a group as rows, and no cap drops a candidate.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagwise.llm.components import components
from tagwise.llm.wordhash import byte_table, mix, text_bytes, word_hashes
from tagwise.session import checkpoint_root, fresh_dir

SAMPLES, BANDS, BAND_ROWS, SKETCH_BITS = 192, 24, 4, 512
BLOCK = 1024
# Sketch estimates err by about 3 points at a similarity of 0.8; this is four times that.
SKETCH_MARGIN = 0.12
# Six times the error, where a pair that is passed over has no other chance: one in a billion is lost.
SURE_MARGIN = 0.18
_WORDS = byte_table(b" \t\n\x0b\x0c\r")
_RANDOM = np.random.default_rng(9)
_FLIPS = _RANDOM.integers(1, 1 << 63, (SAMPLES, 1), dtype=np.uint64)
_FACTORS = _RANDOM.integers(1, 1 << 63, (SAMPLES, 1), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct hashes of all runs of ``words`` words of each text.

    A text with fewer words has one shingle, the whole sequence; one without words none.
    """
    hashes, first = word_hashes(*text_bytes(texts), _WORDS)
    for start, end in zip(first[:-1], first[1:], strict=True):
        run = hashes[start:end]
        size = min(words, len(run))
        if not size:
            yield run
            continue
        shingles = run[:len(run) - size + 1].copy()
        for k in range(1, size):
            shingles = mix(shingles * _STEP + run[k:len(run) - size + 1 + k])
        yield np.unique(shingles)


def minhash(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of the set under each of the hash functions, as 32 bits."""
    low = np.full(SAMPLES, np.iinfo(np.uint64).max)
    for at in range(0, len(shingles), 2048):
        low = np.minimum(low, ((shingles[at:at + 2048] ^ _FLIPS) * _FACTORS).min(axis=1))
    return low >> np.uint64(32)


def odd_sketch(samples: np.ndarray) -> np.ndarray:
    """Parities of the samples per bit, as signed 64-bit words."""
    bits = mix(samples + (np.arange(len(samples), dtype=np.uint64) << np.uint64(32))) % np.uint64(SKETCH_BITS)
    odd = np.bincount(bits.astype(np.int64), minlength=SKETCH_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def band_keys(samples: np.ndarray) -> np.ndarray:
    """One 64-bit key per band, different bands never share a key on purpose."""
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for column in samples[:BANDS * BAND_ROWS].reshape(BANDS, BAND_ROWS).T:
        keys = mix(keys * _STEP + column)
    return keys.view(np.int64)


def _signatures(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                sizes, digests, bands, sketches = [], [], [], []
                for shingles in shingle_sets(part.column(2), words):
                    sizes.append(len(shingles))
                    digests.append(np.array([
                        shingles.sum(dtype=np.uint64), np.bitwise_xor.reduce(mix(shingles + _STEP), initial=0),
                    ], np.uint64).tobytes())
                    samples = minhash(shingles)
                    bands.append(band_keys(samples))
                    sketches.append(odd_sketch(samples))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                     pa.array(bands, pa.list_(pa.int64())), pa.array(sketches, pa.list_(pa.int64()))],
                    names=["doc_id", "text_key", "n_shingles", "digest", "bands", "sketch"])
    return run


def sketch_similarity(a: Column, b: Column) -> Column:
    """The Jaccard similarity that two odd sketches suggest."""
    differing = sum((F.bit_count(a[i].bitwiseXOR(b[i])) for i in range(SKETCH_BITS // 64)), F.lit(0))
    inside = F.greatest(F.lit(1e-9), 1 - 2 * differing / SKETCH_BITS)
    return 1 + SKETCH_BITS / (4 * SAMPLES) * F.log(inside)


def near_duplicates(docs: DataFrame, words: int = 5, similarity: int = 80) -> DataFrame:
    """One row per row of ``docs`` with its group of near duplicates.

    Returns ``doc_id, n_shingles, component_id``: the size of the row's shingle set and the
    smallest ``doc_id`` that links lead to (its own for a row without links).  Words are
    what stands between white space, A-Z lower-cased.  Null and empty texts have no
    shingles and no links.  Repeated rows have equal sets and so one group.  A null
    ``doc_id`` is kept and names a group only if the group has no other.  An empty table
    gives an empty result; other columns are ignored.
    """
    return _grouped(docs, words, similarity).drop("text_key")


def _grouped(docs: DataFrame, words: int, similarity: int) -> DataFrame:
    """The result of :func:`near_duplicates` with ``text_key``, the hash of the row's text."""
    spark = docs.sparkSession
    checkpoint_root(spark)
    folder = fresh_dir(spark, "near-copies")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    keyed = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    rows = written(keyed.mapInArrow(
        _signatures(words), "doc_id long, text_key long, n_shingles long, digest binary, "
                            "bands array<long>, sketch array<long>"), "rows")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")).alias("row")
    classes = written(
        rows.filter("n_shingles > 0").groupBy("digest")
        .agg(first, F.first("bands").alias("bands"), F.first("sketch").alias("sketch"))
        .withColumn("set_no", F.monotonically_increasing_id()), "classes")

    members = written(_bucket_members(classes), "members")
    texts = written(_member_texts(keyed, classes, members), "texts")
    links = written(_leader_links(classes, members, texts, words, similarity), "leader-links")
    joined = components(links)
    more = written(_remaining_links(members, joined, texts, words, similarity), "remaining-links")
    groups = components(links.unionByName(more))

    named = classes.join(groups, classes["set_no"] == groups["node"], "left").select(
        "digest", F.coalesce("component", "set_no").alias("component"), F.col("row.doc_id").alias("first_id"))
    names = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = named.join(names, "component").select("digest", "component_id")
    return (
        rows.select("doc_id", "text_key", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("digest")).alias("digest"))
        .join(named, "digest", "left")
        .select("doc_id", "text_key", "n_shingles",
                F.when(F.col("digest").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
                .alias("component_id"))
    )


def _bucket_members(classes: DataFrame) -> DataFrame:
    """``bucket, set_no, leader`` for every class that shares a band with another."""
    banded = classes.select("set_no", F.explode("bands").alias("bucket"))
    shared = (
        banded.groupBy("bucket")
        .agg(F.count("*").alias("n"), F.min_by("set_no", F.xxhash64("set_no", "bucket")).alias("leader"))
        .filter("n > 1").drop("n")
    )
    return banded.join(shared, "bucket")


def _member_texts(keyed: DataFrame, classes: DataFrame, members: DataFrame) -> DataFrame:
    """``set_no, text, sketch`` of one document for every class in ``members``."""
    wanted = classes.select("set_no", "sketch", "row.*").join(members.select("set_no").distinct(), "set_no")
    wanted = wanted.select(
        "set_no", "sketch", F.col("doc_id").alias("wanted_id"), F.col("text_key").alias("wanted_key"))
    same = keyed["doc_id"].eqNullSafe(wanted["wanted_id"]) & (keyed["text_key"] == wanted["wanted_key"])
    return keyed.join(wanted, same).select("set_no", "text", "sketch").dropDuplicates(["set_no"])


def _leader_links(classes: DataFrame, members: DataFrame, texts: DataFrame,
                  words: int, similarity: int) -> DataFrame:
    """Links between classes and the leader that is nearest by sketch."""
    sketches = classes.select("set_no", "sketch")
    nearest = (
        members.filter("set_no <> leader").select("set_no", "leader").distinct()
        .join(sketches, "set_no")
        .join(sketches.toDF("leader", "leader_sketch"), "leader")
        .select("set_no", "leader", sketch_similarity(F.col("sketch"), F.col("leader_sketch")).alias("near"))
        .filter(F.col("near") >= similarity / 100 - SKETCH_MARGIN)
        .groupBy("set_no").agg(F.max_by("leader", F.struct("near", "leader")).alias("leader"))
    )
    texts = texts.select("set_no", "text")
    pairs = nearest.join(texts, "set_no").join(texts.toDF("leader", "leader_text"), "leader")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                linked = [
                    _similar(len(np.intersect1d(x, y, assume_unique=True)), len(x), len(y), similarity)
                    for x, y in zip(shingle_sets(part.column(2), words), shingle_sets(part.column(3), words),
                                    strict=True)
                ]
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1)], names=["a", "b"]).filter(
                    pa.array(linked, pa.bool_()))

    return pairs.select("set_no", "leader", "text", "leader_text").mapInArrow(run, "a long, b long")


def _similar(common, size, other_size, similarity: int):
    return 100 * common >= similarity * (size + other_size - common)


def _remaining_links(members: DataFrame, joined: DataFrame, texts: DataFrame,
                     words: int, similarity: int) -> DataFrame:
    """Links between components that share a bucket, found by sketches and proved on the full sets."""
    placed = members.join(joined, members["set_no"] == joined["node"], "left").select(
        "bucket", "set_no", F.coalesce("component", "set_no").alias("component"))
    parts = placed.groupBy("bucket", "component").agg(F.count("*").alias("n"))
    apart = (
        parts.groupBy("bucket").agg(F.count("*").alias("parts"),
                                    F.max_by("component", F.struct("n", "component")).alias("core"))
        .filter("parts > 1").select("bucket", "core")
    )
    gathered = placed.join(apart, "bucket").select("core", "set_no", "component").distinct()
    sizes = gathered.groupBy("core").agg(
        F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"),
        F.ceil(F.count_if(F.col("component") != F.col("core")) / BLOCK).cast("int").alias("outer_blocks"))
    dealt = gathered.join(sizes, "core")
    own = F.pmod(F.xxhash64("set_no"), F.col("blocks")).cast("int")
    outer = F.pmod(F.xxhash64("set_no"), F.col("outer_blocks")).cast("int")
    targets = dealt.select(
        "core", "set_no", "component", F.lit(False).alias("seeks"), own.alias("block"),
        F.explode(F.sequence(F.lit(0), F.col("outer_blocks") - 1)).alias("outer_block"))
    seekers = dealt.filter("component <> core").select(
        "core", "set_no", "component", F.lit(True).alias("seeks"),
        F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), outer.alias("outer_block"))
    work = targets.unionByName(seekers).join(texts, "set_no")

    # The most bits in which the sketches of a similar pair may differ.
    most = SKETCH_BITS / 2 * (1 - np.exp((similarity / 100 - SURE_MARGIN - 1) * 4 * SAMPLES / SKETCH_BITS))

    def run(table: pa.Table) -> pa.Table:
        nodes, parts, seeks = (table[c].to_numpy() for c in ("set_no", "component", "seeks"))
        parts = parts.copy()
        sketches = table["sketch"].combine_chunks().flatten().to_numpy().view(np.uint64).reshape(len(nodes), -1)
        near = {}
        for i in np.flatnonzero(seeks):
            differing = np.bitwise_count(sketches ^ sketches[i]).sum(axis=1)
            candidates = np.flatnonzero((differing <= most) & (parts != parts[i]))
            if len(candidates):
                near[i] = candidates[np.argsort(differing[candidates], kind="stable")]
        found = []
        if near:
            compared = np.unique(np.concatenate([list(near), *near.values()]))
            sets = dict(zip(compared, shingle_sets(table["text"].take(compared).combine_chunks(), words), strict=True))
            for i, candidates in near.items():
                for j in candidates:
                    if parts[i] == parts[j]:
                        continue
                    common = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                    if _similar(common, len(sets[i]), len(sets[j]), similarity):
                        found.append((nodes[i], nodes[j]))
                        parts[parts == parts[j]] = parts[i]
        a, b = zip(*found, strict=True) if found else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return work.groupBy("core", "block", "outer_block").applyInArrow(run, "a long, b long")


def drop_near_duplicates(docs: DataFrame, words: int = 5, similarity: int = 80) -> DataFrame:
    """``docs`` with one document of every group of near duplicates, all columns kept.

    The document with the smallest ``doc_id`` stays; rows without a ``doc_id`` stay only
    where no linked row has one.  Rows are told apart by ``doc_id`` and text, so a row that
    only shares its ``doc_id``, or the lack of one, with a near copy is not touched.
    """
    left_out = (
        _grouped(docs, words, similarity)
        .filter(~F.col("doc_id").eqNullSafe(F.col("component_id")))
        .select(F.col("doc_id").alias("copy_id"), F.col("text_key").alias("copy_key")).distinct()
    )
    same = docs["doc_id"].eqNullSafe(left_out["copy_id"]) & (F.xxhash64(docs["text"]) == left_out["copy_key"])
    return docs.join(left_out, same, "left_anti")
