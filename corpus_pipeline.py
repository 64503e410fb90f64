"""From raw documents to packed training sequences.

``STAGES`` are applied in order.  Each takes (spark, docs, folder), where ``folder`` holds
the side tables ``labels`` and ``benchmark``, and returns a DataFrame that is written as
Parquet and read again as the next stage's ``docs``.  All but the last return the columns
of ``docs`` and only leave rows out.  Null and empty texts pass the filters as ordinary
texts (all empty texts are copies of one another), and an empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagwise.llm.decontamination import drop_contaminated
from tagwise.llm.exact_dedup import drop_exact_duplicates
from tagwise.llm.jobs import tokenizer_file
from tagwise.llm.near_dedup import drop_near_duplicates
from tagwise.llm.packing import pack
from tagwise.llm.toxicity import drop_toxic, fit_toxicity
from tagwise.session import fresh_dir
from tagwise.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out texts that score 0.3 or more under a model of the labelled documents."""
    return drop_toxic(docs, fit_toxicity(docs, read_table(spark, folder, "labels")))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave one document of every text, white space aside."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave one document of every group linked by 80 % common five-word shingles."""
    return drop_near_duplicates(docs, words=5, similarity=80)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that quote ten or more consecutive words of a test item."""
    return drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Deal the tokens of all documents to sequences of 1024."""
    return pack(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``folder``; returns the packed pieces."""
    docs, out = read_table(spark, folder, "documents"), fresh_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs
