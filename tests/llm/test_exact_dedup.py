"""Exact duplicates against a brute-force grouping of small made-up rows."""

import hashlib
from collections import defaultdict

from tagwise.llm.exact_dedup import (directory, drop_exact_duplicates, exact_duplicates)

ROWS = [
    (1, "a b c", "x"), (2, "abc", "x"), (3, "a b\tc\n", "y"), (4, "abd", None), (5, None, "z"),
    (6, " \n ", "z"), (7, "", None), (8, "ab c", "x"), (9, "w " * 50_000, "x"),
    (10, "w" * 50_000, "x"), (3, "a b\tc\n", "y"), (None, "abd ", "n"), (None, "abd ", "n"),
]
SCHEMA = "doc_id long, text string, bucket string"


def brute_force(rows):
    groups = defaultdict(list)
    for doc_id, text, _ in rows:
        groups["".join(c for c in text or "" if c not in " \t\n\x0b\x0c\r")].append((doc_id, text or ""))
    out = []
    for body, members in groups.items():
        keep = min(members, key=lambda m: (-len(m[1]), m[0] is None, m[0] or 0))[0]
        digest = hashlib.sha256(body.encode()).hexdigest()
        out += [(d, keep, len(members), d == keep, digest) for d, _ in members]
    return sorted(out, key=repr)


def test_groups_match_brute_force(spark):
    docs = spark.createDataFrame(ROWS, SCHEMA)
    for capacity in (1, 65_536):
        got = [(r.doc_id, r.keep_id, r.group_size, r.kept, bytes(r.digest).hex())
               for r in exact_duplicates(docs, capacity).collect()]
        assert sorted(got, key=repr) == brute_force(ROWS)


def test_one_row_of_each_group_stays_with_all_columns(spark):
    docs = spark.createDataFrame(ROWS, SCHEMA)
    kept = drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    want = {(d, k) for d, k, _, stays, _ in brute_force(ROWS) if stays}
    assert sorted((r.doc_id for r in kept.collect()), key=repr) == sorted((d for d, _ in want), key=repr)


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert exact_duplicates(docs).collect() == []
    assert drop_exact_duplicates(docs).collect() == []


def test_overfull_buckets_are_split_and_every_slot_has_one_bucket(spark):
    keys = spark.range(2000).selectExpr("xxhash64(id) as key")
    slots = directory(keys, 100).collect()
    assert len({r.slot for r in slots}) == len(slots)
    held = keys.selectExpr("shiftrightunsigned(key, 48) as slot").join(
        spark.createDataFrame(slots), "slot").groupBy("bucket").count().collect()
    assert sum(r["count"] for r in held) == 2000
    assert max(r["count"] for r in held) <= 100
    assert len(held) > 20
