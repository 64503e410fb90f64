"""Benchmark hits against a search for every window of made-up items."""

import random
import re

import pytest

from tagwise.llm.decontamination import benchmark_hits, drop_contaminated, remove_quotes

DOCS, ITEMS = "doc_id long, text string, item_id string", "item_id long, text string, doc_id string"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def brute_force(docs, items, window):
    out = []
    for doc_id, text, _ in docs:
        words, hit, found = words_of(text), set(), set()
        for item_id, item, _ in items:
            item = words_of(item)
            size = min(window, len(item))
            wanted = {tuple(item[i:i + size]) for i in range(len(item) - size + 1)} if size else set()
            for i in range(len(words) - size + 1):
                if tuple(words[i:i + size]) in wanted:
                    hit.update(range(i, i + size))
                    found.add(str(item_id))
        out.append((doc_id, len(words), len(hit), sorted(found)))
    return sorted(out, key=repr)


def made_up_tables(short):
    rng = random.Random(short)
    words = ["and", "the", "Of", "über", "x1", "in", "an"]
    text = lambda n: rng.choice([" ", ", ", "-"]).join(rng.choices(words, k=n))
    items = [(i, text(rng.randint(8 - 4 * short, 30)), None) for i in range(15)] + [(98, None, ""), (99, " !", "")]
    items += [(3, items[0][1], "again")] + [(50, "über", "")] * short
    docs = [(i, text(rng.randint(0, 60)), None) for i in range(60)]
    docs += [(100 + i, f"{text(9)} {item[1].upper()}. {text(9)}", "") for i, item in enumerate(items[:8])]
    return docs + [(None, items[2][1], ""), (1, None, ""), (1, "", ""), (5, "the " * 100_000, "")], items


@pytest.mark.parametrize(("short", "window"), [(0, 8), (1, 4), (1, 10)])
def test_hits_match_brute_force(spark, short, window):
    docs, items = made_up_tables(short)
    got = benchmark_hits(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS), window).collect()
    assert sorted(((r.doc_id, r.n_words, r.n_hit, r.item_ids) for r in got), key=repr) == brute_force(docs, items, window)


def test_contaminated_rows_go(spark):
    docs, items = made_up_tables(0)
    left = drop_contaminated(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS))
    assert left.columns == ["doc_id", "text", "item_id"]
    clean = [r[0] for r in brute_force(docs, items, 10) if not r[2]]
    assert sorted((r.doc_id for r in left.collect()), key=repr) == sorted(clean, key=repr)


def test_only_quotes_are_cut(spark):
    item = " ".join(f"q{i}" for i in range(30))
    short, long = " ".join(item.split()[:10]), item.upper().replace(" ", ", ")
    clean = "Überall reiner Text. " * 5_000
    docs = [(1, f"{clean}{short}! {clean}", ""), (2, f"é {long}. und {short} " + "x " * 60, ""), (3, None, ""), (4, clean, ""),
            (5, "a q0 q1 q2 q3 q4 " + short + " q5 q6 q7 q8 q9 b", "")]
    docs, items = spark.createDataFrame(docs, DOCS), spark.createDataFrame([(1, item, "")], ITEMS)
    cut = lambda *limits: {r.doc_id: r.text for r in remove_quotes(docs, items, 10, *limits).collect()}
    everything = cut()
    assert everything == {1: f"{clean}! {clean}", 2: "é . und  " + "x " * 60, 3: None, 4: clean, 5: "a  b"}
    assert cut(20, 1.0)[1] == f"{clean}{short}! {clean}"
    assert cut(20, 1.0)[2] == f"é . und {short} " + "x " * 60
    assert cut(50, 0.3)[2] == everything[2]


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a b", "")], DOCS), spark.createDataFrame([], ITEMS)
    assert [r.n_hit for r in benchmark_hits(docs, items).collect()] == [0]
    assert benchmark_hits(docs.limit(0), items).collect() == []
