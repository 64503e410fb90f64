"""Exact duplicates through an extendible-hash index on shared files.

Texts count as equal when they are identical after all white space
(``[\\x20\\x09-\\x0D]``) is deleted.  The work is DataFrame functions only:

1. Every row gets a 64-bit key and a SHA-256 digest of its normalised text.
   These short entries are written once to the shared folder.
2. Entries of equal texts are combined before they are shuffled, so a text that
   a third of all rows repeat is one index entry per task, not a hot group.
3. The directory starts with one bucket and doubles while a bucket holds more
   than ``bucket_capacity`` keys: each doubling looks at one more leading bit of
   the key.  It is computed from a histogram over the first 16 bits, hence never
   more than 65,536 rows.  Buckets that are still overfull at that depth stay
   whole and spill.
4. The index is written in bucket and key order, one task per key range.  Texts
   that collide on the 64-bit key form a chain, told apart by digest.
5. Rows that share an entry are compared byte by byte; a digest that stood for
   two texts would stop the job rather than merge them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagwise.session import fresh_dir

DIRECTORY_BITS = 16
WHITE_SPACE = " \t\n\x0b\x0c\r"


def normalised(text: Column) -> Column:
    """``text`` without white space; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def text_digest(text: Column) -> Column:
    """SHA-256 of the normalised text in UTF-8, as 32 bytes."""
    return F.unhex(F.sha2(normalised(text).cast("binary"), 256))


def directory(keys: DataFrame, bucket_capacity: int) -> DataFrame:
    """``slot, bucket`` for the 65,536 leading key values (at most) of ``keys``.

    A slot belongs to the shallowest bucket on its path that is not overfull.
    Buckets are numbered by depth and prefix: ``2^depth + prefix``.
    """
    slots = keys.groupBy(slot_of(F.col("key")).alias("slot")).agg(F.count("*").alias("n"))
    paths = (
        slots.withColumn("depth", F.explode(F.sequence(F.lit(0), F.lit(DIRECTORY_BITS))))
        .withColumn("bucket", F.expr(
            f"shiftleft(1, depth) + shiftright(slot, {DIRECTORY_BITS} - depth)"))
    )
    fitting = (
        paths.groupBy("depth", "bucket").agg(F.sum("n").alias("n"))
        .filter((F.col("n") <= bucket_capacity) | (F.col("depth") == DIRECTORY_BITS))
        .select("bucket")
    )
    return paths.join(fitting, "bucket").groupBy("slot").agg(F.min("bucket").alias("bucket"))


def slot_of(key: Column) -> Column:
    return F.shiftrightunsigned(key, 64 - DIRECTORY_BITS).cast("int")


def exact_duplicates(docs: DataFrame, bucket_capacity: int = 65_536) -> DataFrame:
    """One row per row of ``docs`` with the row of its group that stays.

    Returns ``doc_id, keep_id, group_size, kept, digest``.  Of equal texts the row
    with the most code points in its original text stays, then the one with the
    smallest ``doc_id`` (null last).  A null text is an empty text.  Repeated rows
    of one ``doc_id`` count one by one in ``group_size`` and share the decision.
    An empty table gives an empty result; other columns of ``docs`` are ignored.
    """
    spark = docs.sparkSession
    folder = fresh_dir(spark, "exact-index")
    (
        docs.select(
            "doc_id",
            F.coalesce(F.char_length("text"), F.lit(0)).alias("n_chars"),
            F.xxhash64(normalised(F.col("text"))).alias("key"),
            text_digest(F.col("text")).alias("digest"),
        ).write.parquet(f"{folder}/entries")
    )
    entries = spark.read.parquet(f"{folder}/entries")

    order = F.struct(-F.col("n_chars"), F.col("doc_id").isNull(), F.col("doc_id"))
    chains = entries.groupBy("key", "digest").agg(
        F.min(order).alias("first"), F.count("*").alias("group_size"))
    chains = chains.select("key", "digest", F.col("first.doc_id").alias("keep_id"), "group_size")
    buckets = F.broadcast(directory(chains, bucket_capacity))  # 65,536 rows at most
    (
        chains.withColumn("slot", slot_of(F.col("key")))
        .join(buckets, "slot").drop("slot")
        .repartitionByRange("bucket", "key")
        .sortWithinPartitions("bucket", "key", "digest")
        .write.parquet(f"{folder}/index")
    )
    index = spark.read.parquet(f"{folder}/index")

    decided = entries.join(index, ["key", "digest"])
    _compare_bytes(docs, decided.filter("group_size > 1"))
    return decided.select(
        "doc_id", "keep_id", "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest",
    )


def _compare_bytes(docs: DataFrame, members: DataFrame) -> None:
    """Fail if two rows that share an index entry differ in their normalised text."""
    members = members.select(F.col("doc_id").alias("member"), "key", "digest").distinct()
    texts = docs.select(
        "doc_id", normalised(F.col("text")).alias("body"),
        F.xxhash64(normalised(F.col("text"))).alias("body_key"))
    same = F.col("doc_id").eqNullSafe(F.col("member")) & (F.col("body_key") == F.col("key"))
    mixed = (
        texts.join(members, same)
        .groupBy("key", "digest").agg(F.min("body").alias("low"), F.max("body").alias("high"))
        .filter("low <> high")
    )
    if not mixed.isEmpty():
        raise ValueError("one SHA-256 digest stands for two different texts")


def drop_exact_duplicates(docs: DataFrame, bucket_capacity: int = 65_536) -> DataFrame:
    """``docs`` with one row of every group of equal texts, all columns kept.

    Which row stays is told at :func:`exact_duplicates`; of rows repeated under one
    ``doc_id`` with the same text, one stays.
    """
    row_key = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    kept = (
        exact_duplicates(docs, bucket_capacity).filter("kept")
        .select(row_key.alias("_row_key"), F.col("digest").alias("_digest")).distinct()
    )
    return (
        docs.withColumns({"_row_key": row_key, "_digest": text_digest(F.col("text"))})
        .join(kept, ["_row_key", "_digest"], "left_semi")
        .dropDuplicates(["_row_key", "_digest"])
        .select(*docs.columns)
    )
