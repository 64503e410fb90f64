"""Filters as text on a few made-up records, and places where a text is none."""

import datetime as dt
import decimal

import pytest

from conftest import assert_same_rows, scale_dir
from tagwise import model
from tagwise.operators.filter_text import FilterSyntaxError, matching_texts, parse_filter
from tagwise.plans import records_jobs as R

MINUTE = dt.datetime(2026, 1, 1, 12, tzinfo=dt.timezone.utc)


def tag(kind, **fields):
    return tuple({"kind": kind, **fields}.get(name) for name in model.TAG_FIELDS)


@pytest.fixture(scope="module")
def records(spark):
    m = tag("marker")
    own = {
        "site": {"site": m, "dis": tag("str", s='Cary"town'), "area": tag("number", n=5.0, unit="ft²"), "on": tag("bool", b=True),
                 "at": tag("coord", lat=decimal.Decimal("1.5"), lng=decimal.Decimal("-2")), "built": tag("date", d=dt.date(2001, 2, 3))},
        "ahu": {"equip": m, "siteRef": tag("ref", s="site", dis="C"), "siteMeter": m, "hex": tag("number", n=255.0),
                "mod": tag("dateTime", ts=MINUTE, tz="UTC"), "link": tag("uri", s="http://a/`b"), "open": tag("time", s="07:30:00")},
        "p": {"point": m, "siteRef": tag("ref", s="site"), "equipRef": tag("ref", s="ahu"), "kind": tag("symbol", s="a:b"),
              "low": tag("number", n=-0.5, unit="kW")},
    }
    rows = [(rec, i, name, v) for rec, tags in own.items() for i, (name, v) in enumerate(tags.items())]
    return spark.createDataFrame(rows, model.REC_TAGS)


FOUND = {
    'site and dis=="Cary\\"town"': "site",
    'point and siteRef->dis=="Cary\\"town" and equipRef->siteMeter': "p",
    "(site or point or equip) and siteRef": "ahu p",
    "point or equip and site": "p",
    "(point or equip) and site": "",
    " not  ( point or equip )and not trash ": "site",
    "area>=5ft²": "site",
    "area>5": "",
    "area != 5ft² or area<6ft²": "site",
    "hex==0xff and hex > 1_00 and hex<=2.55e2": "ahu",
    "low<0kW and low>=-5e-1kW": "p",
    "on==true": "site",
    "on==false or on==\"true\"": "",
    "at==C(1.5,-2.0)": "site",
    "at!=C(1,2) and at!=M": "site",
    "at<C(9,9)": "",
    "site==M": "site",
    "built<2001-02-04": "site",
    "mod==2026-01-01T13:00:00+01:00 Paris and equip": "ahu",
    "mod>=2026-01-01T12:00:00Z and equip": "ahu",
    "open>7:00": "ahu",
    "link==`http://a/\\`b`": "ahu",
    'siteRef==@site "any" and point': "p",
    "kind==^a:b": "p",
}


def test_texts_find_records(records):
    found = matching_texts(records, FOUND).collect()
    assert all(r.error_pos is None for r in found)
    got = {text: " ".join(sorted(r.rec_id for r in found if r["filter"] == text)) for text in FOUND}
    assert got == FOUND


@pytest.mark.parametrize("text,position", [
    ('site and dis="X"', 12), ("point and (his or", 17), ("", 0), ("  ", 2), ("and site", 0), ("site site", 5), ('dis=="open', 5),
    ("a->", 3), ("a->not", 3), ("a==", 3), ("a==b", 3), ("a==T", 3), ("a==2026-02-31", 3), ("a==12:61", 3), ("a==5$%x-", 3), ("(a", 2),
    ("a)", 1), ("not not a", 4), ("not a==5", 5), ("a===5", 3), ("a AND b", 2), ("é and 5", 6), ("a < 5 6", 6), ("a==5->b", 4),
])
def test_errors_name_their_place(text, position):
    with pytest.raises(FilterSyntaxError) as error:
        parse_filter(text)
    assert error.value.position == position


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_sql(spark, scale):
    folder = scale_dir(scale)
    assert_same_rows(R.records_by_filter_text(spark, folder), R.RECORDS_BY_FILTER_TEXT_SQL, folder)
