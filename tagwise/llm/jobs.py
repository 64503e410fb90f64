"""Runnable queries over the text tables of a data folder.

Each function takes (spark, folder), applies one operator of this package with
its default parameters to the whole table and returns a short result per row.
The operators themselves keep texts, spans and files; see their modules.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagwise.llm.decontamination import benchmark_hits
from tagwise.llm.exact_dedup import exact_duplicates
from tagwise.llm.licenses import scan_licenses
from tagwise.llm.near_dedup import near_duplicates
from tagwise.llm.packing import pack
from tagwise.llm.quality import fit_quality, quality_score
from tagwise.llm.repeats import remove_repeats
from tagwise.llm.site_style import main_texts
from tagwise.llm.token_alignment import align
from tagwise.llm.token_counts import token_counts
from tagwise.llm.toxicity import fit_toxicity, toxicity_score
from tagwise.llm.warc_archive import read_archive, write_archive
from tagwise.session import fresh_dir
from tagwise.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of every document with its place in a sequence of 1024 tokens."""
    return pack(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))


def id_remainder(divisor: int) -> Column:
    """CRC-32 of the decimal ``doc_id``, modulo ``divisor``: splits documents into folds."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % divisor


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a quarter of the documents is never learned from."""
    fold = id_remainder(4)
    docs = read_table(spark, folder, "documents")
    score = toxicity_score(fit_toxicity(docs, read_table(spark, folder, "labels").filter(fold != 2)))
    scored = docs.select(
        "doc_id", (fold == 2).alias("held_out"), score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence sentences and licences of every document."""
    return scan_licenses(read_table(spark, folder, "documents"))


def good_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document; a fifth of the documents is never learned from."""
    fold = id_remainder(5)
    docs = read_table(spark, folder, "documents")
    score = quality_score(fit_quality(docs, read_table(spark, folder, "labels").filter(fold != 0)))
    scored = docs.select("doc_id", (fold == 0).alias("held_out"), score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its words that lie in ten consecutive words of a test item."""
    found = benchmark_hits(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"))


def token_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document and whether they exceed a context of 2048."""
    found = token_counts(read_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"), 2048)
    return found.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > 2048).alias("over_limit"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    found = main_texts(read_table(spark, folder, "pages"))
    return found.withColumn("n_chars", F.char_length("text").cast("long"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without 100-byte strings that occur earlier."""
    found = remove_repeats(read_table(spark, folder, "documents"), length=100)
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of texts that share 80 % of their word pairs."""
    found = near_duplicates(read_table(spark, folder, "documents"), words=2, similarity=80)
    return found.select("doc_id", "n_shingles", "component_id",
                        F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the document that stays for its text."""
    found = exact_duplicates(read_table(spark, folder, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept",
                        F.lower(F.hex("digest")).alias("text_sha256"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every web page as its record in a new WARC archive tells it."""
    archive = fresh_dir(spark, "warc-archive")
    write_archive(read_table(spark, folder, "pages"), archive)
    return read_archive(spark, archive).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How two tokenizers cut every document, and how common its links between them are."""
    found = align(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"),
                  tokenizer_file("piece_bpe_32k.model"))
    digest = F.when(F.col("groups") != "", F.sha2(F.col("groups").cast("binary"), 256)).otherwise("")
    groups = found.groups().withColumn("groups_sha256", digest).drop("groups")
    return groups.join(found.scores(), "row").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
