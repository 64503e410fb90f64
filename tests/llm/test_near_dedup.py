"""Near-duplicate groups against all pairs of small made-up texts."""

import random

import pytest

from tagwise.llm import near_dedup
from tagwise.llm.components import components
from tagwise.llm.near_dedup import drop_near_duplicates, near_duplicates

SCHEMA = "doc_id long, text string, component_id string"


def made_up_rows():
    rng = random.Random(4)
    words = [f"w{i}" for i in range(400)]
    rows = []
    for group in range(12):
        base = rng.choices(words, k=rng.randint(5, 120))
        for _ in range(rng.choice([1, 2, 9, 40])):
            text = list(base)
            for _ in range(rng.randint(0, len(base) // 8)):
                text[rng.randrange(len(text))] = rng.choice(words)
            rows.append(" ".join(text))
    rows += [None, "", " \n", "Alone", "alone", "two words", "Two\twords\x0b", "à part", "À part",
             "x " * 30_000, "x " * 31_000]
    rng.shuffle(rows)
    return [(i + 1, text, "clash") for i, text in enumerate(rows)] + [(None, "Alone", None), (7, rows[6], "again")]


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


def brute_force(rows, words, similarity):
    sets = []
    for _, text, _ in rows:
        seq = [w for w in lower(text or "").translate(dict.fromkeys(range(9, 14), " ")).split(" ") if w]
        n = min(words, len(seq))
        sets.append({tuple(seq[i:i + n]) for i in range(len(seq) - n + 1)} if n else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= similarity * len(a | sets[j]) and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    out = []
    for i, (doc_id, _, _) in enumerate(rows):
        ids = [r[0] for r, g in zip(rows, group, strict=True) if g == group[i] and r[0] is not None]
        out.append((doc_id, len(sets[i]), min(ids) if ids and sets[i] else doc_id))
    return sorted(out, key=repr)


@pytest.mark.parametrize(("words", "block"), [(2, 1024), (2, 3), (5, 1024)])
def test_groups_match_all_pairs(spark, monkeypatch, words, block):
    monkeypatch.setattr(near_dedup, "BLOCK", block)
    rows = made_up_rows()
    got = near_duplicates(spark.createDataFrame(rows, SCHEMA).repartition(3), words, 80).collect()
    assert sorted(map(tuple, got), key=repr) == brute_force(rows, words, 80)


def test_one_document_of_each_group_stays(spark):
    """Rows without an id, and other texts under the id of a copy, stay unless they are copies themselves."""
    rows = made_up_rows()
    copy = next(d for d, _, c in brute_force(rows, 5, 80) if d is not None and d != c)
    rows += [(None, "nothing like any other text here", "x"), (copy, "another text under the id of a copy", "x")]
    kept = drop_near_duplicates(spark.createDataFrame(rows, SCHEMA).withColumnRenamed("component_id", "_row_key"), 5, 80)
    assert kept.columns == ["doc_id", "text", "_row_key"]
    groups = brute_force([(i, text, None) for i, (_, text, _) in enumerate(rows)], 5, 80)
    place = {i: group for i, _, group in groups}
    named = {}
    for i, (doc_id, _, _) in enumerate(rows):
        if doc_id is not None:
            named[place[i]] = min(doc_id, named.get(place[i], doc_id))
    want = [row for i, row in enumerate(rows) if row[0] == named.get(place[i])]
    assert sorted(map(tuple, kept.collect()), key=repr) == sorted(want, key=repr)


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert near_duplicates(docs).collect() == []
    assert drop_near_duplicates(docs).collect() == []


def test_components_of_a_chain_a_ring_and_a_hub(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, 101), (101, 102), (102, 100)] + [(900, i) for i in range(200, 300)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    want = {i: 0 for i in range(61)} | {i: 100 for i in range(100, 103)} | {i: 200 for i in [*range(200, 300), 900]}
    assert got == want
