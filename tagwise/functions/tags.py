"""Column helpers over TAG values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tagwise import model


def col_of(name: str | Column) -> Column:
    return F.col(f"`{name}`") if isinstance(name, str) else name


def is_kind(value: str | Column, kind: str) -> Column:
    """True when the TAG value has the given kind; false when it is null."""
    return F.coalesce(col_of(value).getField("kind") == F.lit(kind), F.lit(False))


def is_marker(value: str | Column) -> Column:
    return is_kind(value, "marker")


def ref_id(value: str | Column) -> Column:
    """The id of a ref value, null for any other kind."""
    v = col_of(value)
    return F.when(v.getField("kind") == "ref", v.getField("s"))


def str_text(value: str | Column) -> Column:
    """The text of a str value, null for any other kind."""
    v = col_of(value)
    return F.when(v.getField("kind") == "str", v.getField("s"))


def tag_struct(**fields: Column) -> Column:
    """Build a TAG struct; fields not given are typed nulls."""
    parts = []
    for f in model.TAG.fields:
        value = fields.get(f.name)
        parts.append((value if value is not None else F.lit(None)).cast(f.dataType).alias(f.name))
    return F.struct(*parts)


def flat_tag_cols(value: str | Column) -> list[Column]:
    """The TAG fields of a struct column as top-level columns."""
    v = col_of(value)
    return [v.getField(name).alias(name) for name in model.TAG_FIELDS]


def tag_from_flat() -> Column:
    """Re-assemble a TAG struct from top-level TAG field columns."""
    return F.struct(*[F.col(name) for name in model.TAG_FIELDS])


def utc_date(ts: Column) -> Column:
    """UTC calendar date of an instant, independent of the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def utc_hour(ts: Column) -> Column:
    """Start of the UTC hour holding an instant."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(3_600_000_000)) * F.lit(3_600_000_000))
