"""Record filters on a few made-up records."""

import pytest

from tagwise import model
from tagwise.operators.filters import find, has, matching, missing, number, path, ref, text


def tag(kind, **fields):
    return tuple({"kind": kind, **fields}.get(name) for name in model.TAG_FIELDS)


@pytest.fixture(scope="module")
def records(spark):
    m = tag("marker")
    rows = [
        ("site", 0, "site", m), ("site", 1, "dis", tag("str", s="Carytown")), ("site", 2, "area", tag("number", n=5.0, unit="ft²")),
        ("ahu", 0, "equip", m), ("ahu", 1, "siteRef", tag("ref", s="site")), ("ahu", 2, "siteMeter", m),
        ("p1", 0, "point", m), ("p1", 1, "siteRef", tag("ref", s="site")), ("p1", 2, "equipRef", tag("ref", s="ahu")),
        ("p2", 0, "point", m), ("p2", 1, "siteRef", tag("ref", s="gone")), ("p2", 2, "equipRef", tag("str", s="ahu")),
        ("p3", 0, "point", None), ("p3", 1, "area", tag("number", n=9.0)),
    ]
    return spark.createDataFrame(rows, f"rec_id string, pos long, tag string, v {model.TAG_DDL}")


CASES = [
    ((path("siteRef", "dis") == text("Carytown")) & has("equipRef", "siteMeter"), {"p1"}),
    (path("siteRef", "dis") == text("carytown"), set()),
    (missing("siteRef", "dis"), {"site", "p2", "p3"}),
    (path("area") >= number(5, "ft²"), {"site"}),
    (path("area") > number(1), {"p3"}),
    (path("area") != number(5, "ft²"), {"p3"}),
    (path("equipRef", "siteRef", "area") < number(6, "ft²"), {"p1"}),
    (path("siteRef") == ref("gone"), {"p2"}),
    (has("point") & ~(path("siteRef") == ref("gone")), {"p1"}),
    (has("equip") | has("site"), {"site", "ahu"}),
]


@pytest.mark.parametrize("case", range(len(CASES)))
def test_filter_and_its_negation(records, case):
    wanted, ids = CASES[case]
    got = matching(records, {"yes": wanted, "no": ~wanted}).collect()
    assert sorted(r.rec_id for r in got) == ["ahu", "p1", "p2", "p3", "site"]
    assert {r.rec_id for r in got if r["filter"] == "yes"} == ids


def test_find(records):
    assert [r.rec_id for r in find(records, has("siteMeter")).collect()] == ["ahu"]
