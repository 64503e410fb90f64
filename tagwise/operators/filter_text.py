"""Filters written as text, such as ``point and siteRef->dis=="Carytown" and not trash``.

A test is a path (the path has a value), ``not`` path (it has none), or a path, an operator
and a value.  ``and`` binds closer than ``or``, parentheses group, and ``not`` may stand before a
group.  Values are Zinc literals, but bools are ``true`` and ``false``.
"""

from __future__ import annotations

import datetime as dt
import operator
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagwise.functions import literals as L
from tagwise.operators.filters import Filter, TagPath, has, literal, matching

COMPARISONS = {"==": operator.eq, "!=": operator.ne, "<=": operator.le, ">=": operator.ge, "<": operator.lt, ">": operator.gt}
NAME = re.compile(r"(?!(?:and|or|not)\b)[^\W\d]\w*")
# The literal patterns are written for Java, which spells code points differently.
NUMBER = L.NUMBER.replace(r"\x{0080}", "\u0080").replace(r"\x{10FFFF}", "\U0010FFFF")
WORDS = {"true": ("bool", "T"), "false": ("bool", "F"), "M": ("marker", "M"), "NA": ("na", "NA"), "R": ("remove", "R"),
         "NaN": ("number", "NaN"), "INF": ("number", "INF"), "-INF": ("number", "-INF")}
# What begins with a digit reaches to the next space, sign of a comparison or parenthesis.
DIGITS = r"-?[0-9](?:(?!->)[^\s()<>=!\"`])*"
CITY = rf" (?!(?:and|or)\b){L.CITY}"
MARKED = [("str", L.STR), ("uri", L.URI), ("ref", L.REF), ("symbol", L.SYMBOL), ("coord", L.COORD), ("xstr", L.XSTR)]
COUNTED = [("dateTime", L.DATETIME), ("date", L.DATE), ("time", L.TIME), ("number", f"{L.HEX}|{NUMBER}")]


class FilterSyntaxError(ValueError):
    """A text is no filter; ``position`` is where the first token that cannot go on begins."""

    def __init__(self, text: str, position: int):
        super().__init__(f"no filter from character {position} on: {text}")
        self.position = position


class _Reader:
    def __init__(self, text: str):
        self.text, self.at = text, 0

    def take(self, pattern: str | re.Pattern) -> str | None:
        """The next token if it has this form."""
        self.at += len(self.text[self.at:]) - len(self.text[self.at:].lstrip())
        found = re.compile(pattern).match(self.text, self.at)
        if found is None:
            return None
        self.at = found.end()
        return found[0]

    def need(self, pattern: str | re.Pattern) -> str:
        found = self.take(pattern)
        if found is None:
            raise FilterSyntaxError(self.text, self.at)
        return found

    def any_of(self) -> Filter:
        found = self.all_of()
        while self.take(r"or\b"):
            found = found | self.all_of()
        return found

    def all_of(self) -> Filter:
        found = self.test()
        while self.take(r"and\b"):
            found = found & self.test()
        return found

    def test(self) -> Filter:
        negated = self.take(r"not\b")
        if self.take(r"\("):
            found = self.any_of()
            self.need(r"\)")
            return ~found if negated else found
        tags = [self.need(NAME)]
        while self.take("->"):
            tags.append(self.need(NAME))
        if negated:
            return ~has(*tags)
        sign = self.take("==|!=|<=|>=|<|>")
        return COMPARISONS[sign](TagPath(*tags), literal(*self.value())) if sign else has(*tags)

    def value(self) -> tuple[str, str]:
        """Kind and Zinc text of the literal that comes next."""
        for kind, pattern in MARKED:
            if found := self.take(pattern):
                return kind, found
        if word := self.take("(?:" + "|".join(WORDS) + r")(?!\w)"):
            return WORDS[word]
        text = self.need(DIGITS)
        start = self.at - len(text)
        kind = next((kind for kind, pattern in COUNTED if re.fullmatch(pattern, text)), None)
        try:
            if kind in ("date", "dateTime"):
                dt.date.fromisoformat(text[:10])
            if kind in ("time", "dateTime"):
                dt.time.fromisoformat(re.search(L.TIME, text[11:] if kind == "dateTime" else text)[0].zfill(5)[:8])
        except ValueError:
            kind = None
        if kind is None:
            raise FilterSyntaxError(self.text, start)
        if kind == "dateTime" and (city := re.compile(CITY).match(self.text, self.at)):
            self.at = city.end()
            text += city[0]
        return kind, text


def parse_filter(text: str) -> Filter:
    """The filter that ``text`` describes; raises :class:`FilterSyntaxError` if it is none."""
    reader = _Reader(text)
    found = reader.any_of()
    reader.need(r"\Z")
    return found


def matching_texts(rec_tags: DataFrame, texts: Iterable[str]) -> DataFrame:
    """``filter, rec_id, error_pos``: the records that each text finds, or where it is no filter."""
    filters, errors = {}, []
    for text in dict.fromkeys(texts):
        try:
            filters[text] = parse_filter(text)
        except FilterSyntaxError as error:
            errors.append((text, None, error.position))
    out = rec_tags.sparkSession.createDataFrame(errors, "filter string, rec_id string, error_pos int")
    if filters:
        out = out.unionByName(matching(rec_tags, filters).withColumn("error_pos", F.lit(None).cast("int")))
    return out
