"""The archive gives back every page and every record; the pages are made up."""

import base64
import glob
import hashlib

import pytest
from pyspark.errors import PySparkException

from tagwise.llm import warc_archive as W

SCHEMA = "page_id long, url string, html string, digest string"
PAGES = [
    (1, "http://a.example/", "<p>same</p>", "x"), (2, "http://b.example/", "<p>same</p>", None), (9, None, "<p>same</p>", "x"),
    (3, "http://a.example/ü", "über\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\n\r\n", "x"), (4, "http://a.example/\r\nWARC-Type: x", "", "x"),
    (5, "http://c.example/", None, "x"), (6, "http://c.example/", "y" * 200_000, "x"), (7, "", "\x00 ", "x"), (-8, "u", "<p>same</p>", "x"),
]


def expected(rows, least=0):
    """Records in plain Python: the largest page_id of a payload is the response."""
    text = {p: (html or "").encode() for p, _, html, _ in rows}
    last = {}
    for page, payload in text.items():
        last[payload] = max(page, last.get(payload, page))
    revisit = {p for p, payload in text.items() if last[payload] != p and len(payload) >= least}
    return sorted((p, len(b), base64.b32encode(hashlib.sha1(b).digest()).decode(), "revisit" if p in revisit else "response",
                   last[b] if p in revisit else None) for p, b in text.items())


def warc_files(folder):
    """Type and block of every record of WARC files, cut by their Content-Length."""
    for name in glob.glob(f"{folder}/part-*"):
        data = open(name, "rb").read()
        while data:
            head, rest = data.split(b"\r\n\r\n", 1)
            version, *lines = head.decode().split("\r\n")
            fields = dict(line.split(": ", 1) for line in lines)
            size = int(fields["Content-Length"])
            assert version == "WARC/1.1" and rest[size:size + 4] == b"\r\n\r\n"
            yield fields, rest[:size]
            data = rest[size + 4:]


@pytest.mark.parametrize("least", [0, 5, 1000])
def test_records_come_back(spark, tmp_path, least):
    W.write_archive(spark.createDataFrame(PAGES, SCHEMA), f"{tmp_path}/archive", min_revisit_bytes=least)
    back = W.read_archive(spark, f"{tmp_path}/archive")
    got = back.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to").collect()
    assert sorted(map(tuple, got)) == expected(PAGES, least)
    assert spark.read.parquet(f"{tmp_path}/archive/payloads").count() == len({html or "" for _, _, html, _ in PAGES})
    assert {r.page_id: r.html for r in W.pages_of(spark, f"{tmp_path}/archive").collect()} == {p: h or "" for p, _, h, _ in PAGES}


def test_export_is_readable_as_warc(spark, tmp_path):
    W.write_archive(spark.createDataFrame(PAGES, SCHEMA), f"{tmp_path}/archive")
    W.export_warc(spark, f"{tmp_path}/archive", f"{tmp_path}/warc")
    found = {int(f["WARC-Record-ID"][10:-1]): (f, block.split(b"\r\n\r\n", 1)[1]) for f, block in warc_files(f"{tmp_path}/warc")}
    for page, _, _, kind, refers in expected(PAGES):
        fields, payload = found[page]
        html = next(h or "" for p, _, h, _ in PAGES if p == page)
        assert fields["WARC-Type"] == kind and payload == (html.encode() if kind == "response" else b"")
        assert fields.get("WARC-Refers-To") == (f"<urn:page:{refers}>" if refers is not None else None)


def test_repeated_rows_null_ids_and_an_empty_table(spark, tmp_path):
    rows = [(1, "u", "a", None), (1, "u", "a", None), (None, "u", "a", None), (None, "u", "b", None), (None, "u", "b", None)]
    W.write_archive(spark.createDataFrame(rows, SCHEMA), f"{tmp_path}/some")
    got = [(r.page_id, r.record_type, r.refers_to) for r in W.read_archive(spark, f"{tmp_path}/some").collect()]
    assert sorted(got, key=str) == sorted([(1, "response", None)] * 2 + [(None, "revisit", 1)] + [(None, "response", None)] * 2, key=str)
    W.write_archive(spark.createDataFrame([], SCHEMA), f"{tmp_path}/none")
    assert W.read_archive(spark, f"{tmp_path}/none").count() == 0


def test_a_damaged_payload_fails_the_read(spark, tmp_path):
    W.write_archive(spark.createDataFrame(PAGES, SCHEMA), f"{tmp_path}/archive")
    stored = spark.read.parquet(f"{tmp_path}/archive/payloads").selectExpr("digest", "concat(payload, X'20') AS payload")
    stored.write.parquet(f"{tmp_path}/other/payloads")
    spark.read.parquet(f"{tmp_path}/archive/headers").write.parquet(f"{tmp_path}/other/headers")
    with pytest.raises(PySparkException, match="damaged payload"):
        W.read_archive(spark, f"{tmp_path}/other").collect()
