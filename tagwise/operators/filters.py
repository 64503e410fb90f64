"""Filters over records: presence, absence and comparison of tags, also through refs.

A filter is built from paths and joined with ``&``, ``|`` and ``~``::

    has("point") & (path("siteRef", "dis") == text("Harbor Data Center")) & has("equipRef", "siteMeter")

A path is a tag, or ref tags followed by a last tag.  It has no value where a tag on it is
absent, a link is no ref, or a ref names no record; then only ``missing`` holds.  Values
of different kinds or units satisfy only ``!=``.

``matching`` resolves each path once for all records: the tags that the filters name
are promoted to columns by one aggregation, and each ref step is a join on the record id.
"""

from __future__ import annotations

import datetime as dt
import operator
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagwise.functions.literals import typed_literal
from tagwise.functions.tags import col_of, ref_id
from tagwise.operators.records import promote, record_ids

Path = tuple[str, ...]

# The field in which values of a kind are compared; other kinds only know == and !=.
ORDERED_FIELDS = {"number": "n", "str": "s", "date": "d", "dateTime": "ts", "bool": "b", "uri": "s", "ref": "s",
                  "symbol": "s", "time": "s"}


@dataclass(frozen=True)
class Filter:
    """The paths a filter reads and the condition it makes of their values."""

    paths: frozenset[Path]
    condition: Callable[[Mapping[Path, Column]], Column]

    def __and__(self, other: Filter) -> Filter:
        return Filter(self.paths | other.paths, lambda v: self.condition(v) & other.condition(v))

    def __or__(self, other: Filter) -> Filter:
        return Filter(self.paths | other.paths, lambda v: self.condition(v) | other.condition(v))

    def __invert__(self) -> Filter:
        return Filter(self.paths, lambda v: ~self.condition(v))


@dataclass(frozen=True)
class Value:
    """A value to compare with, of one kind."""

    kind: str
    value: object
    unit: str | None = None


def text(value: str) -> Value:
    return Value("str", value)


def number(value: float, unit: str | None = None) -> Value:
    return Value("number", float(value), unit)


def ref(value: str) -> Value:
    return Value("ref", value)


def date(value: dt.date) -> Value:
    return Value("date", value)


def literal(kind: str, zinc: str) -> Value:
    """The value of a Zinc literal whose kind is known."""
    typed = typed_literal(F.lit(zinc), F.lit(kind))
    return Value(kind, typed.getField(ORDERED_FIELDS[kind]) if kind in ORDERED_FIELDS else typed, typed.getField("unit"))


class TagPath:
    """A path whose value can be compared."""

    def __init__(self, *tags: str):
        self.tags = tags

    def _compare(self, value: Value, test: Callable[[Column, Column], Column], otherwise: bool) -> Filter:
        def condition(values: Mapping[Path, Column]) -> Column:
            v = values[self.tags]
            alike = (v.getField("kind") == value.kind) & v.getField("unit").eqNullSafe(F.lit(value.unit))
            if value.kind in ORDERED_FIELDS:
                tested = test(v.getField(ORDERED_FIELDS[value.kind]), F.lit(value.value))
            elif test in (operator.eq, operator.ne):
                same = v.eqNullSafe(value.value)
                tested = same if test is operator.eq else ~same
            else:
                tested = F.lit(False)
            return v.isNotNull() & F.when(alike, F.coalesce(tested, F.lit(otherwise))).otherwise(F.lit(otherwise))

        return Filter(frozenset([self.tags]), condition)

    def __eq__(self, value: Value) -> Filter:
        return self._compare(value, operator.eq, False)

    def __ne__(self, value: Value) -> Filter:
        return self._compare(value, operator.ne, True)

    def __lt__(self, value: Value) -> Filter:
        return self._compare(value, operator.lt, False)

    def __le__(self, value: Value) -> Filter:
        return self._compare(value, operator.le, False)

    def __gt__(self, value: Value) -> Filter:
        return self._compare(value, operator.gt, False)

    def __ge__(self, value: Value) -> Filter:
        return self._compare(value, operator.ge, False)


def path(*tags: str) -> TagPath:
    return TagPath(*tags)


def has(*tags: str) -> Filter:
    """The path has a value."""
    return Filter(frozenset([tags]), lambda values: values[tags].isNotNull())


def missing(*tags: str) -> Filter:
    return ~has(*tags)


def path_values(rec_tags: DataFrame, paths: frozenset[Path]) -> tuple[DataFrame, dict[Path, Column]]:
    """All records with the value of every path, and the column that holds it.

    Paths with a common beginning share its joins.
    """
    tags = sorted({tag for p in paths for tag in p})
    records = record_ids(rec_tags).join(promote(rec_tags, tags), "rec_id", "left")
    numbered = records.select("rec_id", *[col_of(tag).alias(f"t{i}") for i, tag in enumerate(tags)])
    at = {tag: f"t{i}" for i, tag in enumerate(tags)}
    out, columns = numbered, {(tag,): at[tag] for tag in tags}
    links = sorted({p[:n] for p in paths for n in range(1, len(p))}, key=lambda p: (len(p), p))
    for i, link in enumerate(links):
        following = sorted({p[len(link)] for p in paths if p[:len(link)] == link and len(p) > len(link)})
        target = numbered.select(F.col("rec_id").alias(f"r{i}"), *[F.col(at[t]).alias(f"r{i}_{at[t]}") for t in following])
        out = out.join(target, ref_id(columns[link]) == F.col(f"r{i}"), "left").drop(f"r{i}")
        columns |= {(*link, t): f"r{i}_{at[t]}" for t in following}
    return out, {p: F.col(columns[p]) for p in paths}


def matching(rec_tags: DataFrame, filters: Mapping[str, Filter]) -> DataFrame:
    """``filter, rec_id``: the records that each of the named filters finds."""
    paths = frozenset().union(*(f.paths for f in filters.values()))
    records, values = path_values(rec_tags, paths)
    found = F.filter(F.array(*(F.when(f.condition(values), F.lit(name)) for name, f in filters.items())),
                     lambda name: name.isNotNull())
    return records.select(F.explode(found).alias("filter"), "rec_id")


def find(rec_tags: DataFrame, wanted: Filter) -> DataFrame:
    """``rec_id`` of every record that the filter finds."""
    return matching(rec_tags, {"": wanted}).select("rec_id")

