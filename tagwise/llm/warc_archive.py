"""A content-addressed archive of WARC records.

An archive is a folder with two tables:

* ``payloads``: every distinct payload once, under its SHA-256 digest;
* ``headers``: for every record its exact header bytes and the digest of its payload.

The first record of a payload (by default the one with the largest ``page_id``) is written
as a ``response``, the others as ``revisit`` records that refer to it and carry no payload
of their own.  Joining both tables gives back each record byte for byte
(:func:`records`), so an archive can be written out as ordinary WARC files
(:func:`export_warc`), and every page keeps its payload, revisited or not (:func:`pages_of`).

Copies of a payload are combined before they are shuffled, so a page that a third of all
rows repeat is stored by each task once at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CRLF = "\r\n"
UNKNOWN_DATE = "1970-01-01T00:00:00Z"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def base32_sha1(content: Column) -> Column:
    """SHA-1 in base 32, as WARC digests are written: eight digits for every five bytes."""
    groups = [F.lpad(F.conv(F.substring(F.sha1(content), at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", BASE32_DIGITS)


def _payload() -> Column:
    return F.encode(F.coalesce("html", F.lit("")), "UTF-8")


def _field(name: str, value: Column | str) -> Column:
    """A header line; nothing when its value is null."""
    value = F.lit(value) if isinstance(value, str) else value.cast("string")
    return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit(CRLF)), F.lit(""))


def _record_name(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(">"))


def _header(date: str) -> Column:
    """Header bytes of a record: the WARC fields, then the HTTP fields that open its block."""
    revisit = F.col("revisits")
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{CRLF}"), _field("Content-Type", "text/html; charset=utf-8"),
                    _field("Content-Length", F.col("n_bytes")), F.lit(CRLF))
    block_bytes = F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("n_bytes"))
    # A line break inside an address would end its header line.
    address = F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    return F.encode(F.concat(
        F.lit(f"WARC/1.1{CRLF}"),
        _field("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _field("WARC-Record-ID", _record_name(F.col("page_id"))),
        _field("WARC-Date", date),
        _field("WARC-Target-URI", address),
        _field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("sha1"))),
        _field("WARC-Refers-To", F.when(revisit, _record_name(F.col("first_page")))),
        _field("WARC-Profile", F.when(revisit, REVISIT_PROFILE)),
        _field("Content-Type", "application/http; msgtype=response"),
        _field("Content-Length", block_bytes),
        F.lit(CRLF), http), "UTF-8")


def write_archive(pages: DataFrame, folder: str, min_revisit_bytes: int = 0, date: str = UNKNOWN_DATE) -> None:
    """Write a record for every row of ``pages`` (``page_id, url, html``) into a new archive.

    Payloads shorter than ``min_revisit_bytes`` are always written as responses.  ``date``
    is the time of capture in all records.

    A null ``html`` is an empty payload, and a null ``url`` leaves its field out.  Rows
    repeated under one ``page_id`` become records of their own; those that hold the payload
    of the response are responses too.  A null ``page_id`` is the smallest one.  An
    empty table gives an empty archive; other columns of ``pages`` are ignored.
    """
    spark = pages.sparkSession
    digest = F.unhex(F.sha2(_payload(), 256)).alias("digest")
    pages.select("page_id", "url", digest, base32_sha1(_payload()).alias("sha1"),
                 F.octet_length(_payload()).cast("long").alias("n_bytes")).write.parquet(f"{folder}/facts")
    facts = spark.read.parquet(f"{folder}/facts")
    seen = F.struct("sha1", "n_bytes")
    groups = facts.groupBy("digest").agg(
        F.max("page_id").alias("first_page"), F.count("*").alias("n"), F.min(seen).alias("low"), F.max(seen).alias("high"))
    # One SHA-256 digest for payloads of different length or SHA-1 would mix up pages.
    mixed = F.raise_error(F.lit("one SHA-256 digest stands for two payloads"))
    shared = groups.filter("n > 1").select(
        "digest", F.when(F.col("low") == F.col("high"), F.col("first_page")).otherwise(mixed.cast("long")).alias("first_page"))
    named = facts.join(shared, "digest", "left").withColumn("revisits", F.coalesce(
        ~F.col("page_id").eqNullSafe(F.col("first_page")) & F.col("first_page").isNotNull()
        & (F.col("n_bytes") >= min_revisit_bytes), F.lit(False)))
    named.select(_header(date).alias("header"), "digest").write.parquet(f"{folder}/headers")
    pages.select(digest, _payload().alias("payload")).dropDuplicates(["digest"]).write.parquet(f"{folder}/payloads")


def _payloads(spark: SparkSession, folder: str) -> DataFrame:
    """``digest, payload``; a payload that no longer has its digest fails the read."""
    damaged = F.raise_error(F.concat(F.lit("damaged payload "), F.hex("digest")))
    intact = F.unhex(F.sha2("payload", 256)) == F.col("digest")
    return spark.read.parquet(f"{folder}/payloads").select(
        "digest", F.when(intact, F.col("payload")).otherwise(damaged.cast("binary")).alias("payload"))


def _value(name: str) -> Column:
    """A field of the WARC part of a header, null where it is missing."""
    fields = F.substring_index(F.decode("header", "UTF-8"), CRLF * 2, 1)
    found = F.regexp_extract(fields, rf"\r\n{name}: ([^\r\n]*)", 1)
    return F.when(found != "", found)


def _page_of(name: str) -> Column:
    return F.regexp_extract(_value(name), r"^<urn:page:(-?[0-9]+)>$", 1).try_cast("long")


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """What the archive says of every record, with the size and digest of its full payload.

    ``page_id, url, record_type, refers_to, payload_bytes, payload_digest``.  A header whose
    digest is not that of the stored payload fails the read.
    """
    payloads = _payloads(spark, folder).select(
        "digest", F.octet_length("payload").cast("long").alias("payload_bytes"), base32_sha1(F.col("payload")).alias("sha1"))
    wrong = F.raise_error(F.concat(F.lit("header and payload differ: "), _value("WARC-Record-ID")))
    same = _value("WARC-Payload-Digest") == F.concat(F.lit("sha1:"), F.col("sha1"))
    return spark.read.parquet(f"{folder}/headers").join(payloads, "digest").select(
        _page_of("WARC-Record-ID").alias("page_id"), _value("WARC-Target-URI").alias("url"),
        _value("WARC-Type").alias("record_type"), _page_of("WARC-Refers-To").alias("refers_to"),
        "payload_bytes", F.when(same, F.col("sha1")).otherwise(wrong.cast("string")).alias("payload_digest"))


def records(spark: SparkSession, folder: str) -> DataFrame:
    """``page_id, record``: every record byte for byte, without the two line breaks that follow it."""
    headers = spark.read.parquet(f"{folder}/headers")
    full = headers.filter(_value("WARC-Type") == "response").join(_payloads(spark, folder), "digest")
    revisits = headers.filter(_value("WARC-Type") == "revisit")
    return full.select(_page_of("WARC-Record-ID").alias("page_id"), F.concat("header", "payload").alias("record")).unionByName(
        revisits.select(_page_of("WARC-Record-ID").alias("page_id"), F.col("header").alias("record")))


def pages_of(spark: SparkSession, folder: str) -> DataFrame:
    """``page_id, url, html``: the pages as they were archived; a null text comes back empty."""
    return spark.read.parquet(f"{folder}/headers").join(_payloads(spark, folder), "digest").select(
        _page_of("WARC-Record-ID").alias("page_id"), _value("WARC-Target-URI").alias("url"),
        F.decode("payload", "UTF-8").alias("html"))


def export_warc(spark: SparkSession, folder: str, target: str) -> None:
    """Write all records as WARC files into the new folder ``target``, one file per task."""
    records(spark, folder).select(F.col("record").cast("string")).write.text(target, lineSep=CRLF * 2)
