"""TAG values as JSON and Zinc text, with built-in string functions only."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tagwise.functions.display import datetime_text, number_text


def json_string(text: Column) -> Column:
    """A JSON string literal (quoted and escaped) for ``text``."""
    arr = F.to_json(F.array(text))
    return F.substring(arr, F.lit(2), F.length(arr) - 2)


def _obj(**fields: Column) -> Column:
    return F.to_json(F.struct(*[v.alias(k) for k, v in fields.items()]))


def json_value(v: Column, zone: Column) -> Column:
    """JSON text of a TAG value; ``zone`` is the IANA zone of a dateTime's city (UTC when null)."""
    zone = F.coalesce(zone, F.lit("UTC"))
    kind = v.getField("kind")
    n = v.getField("n")
    finite = ~F.isnan(n) & (F.abs(n) != F.lit(float("inf")))
    special = F.when(F.isnan(n), F.lit("NaN")).when(n > 0, F.lit("INF")).otherwise(F.lit("-INF"))
    local = F.rtrim(datetime_text(v.getField("ts"), zone, F.lit(""), exact=True))
    return (
        F.when(kind.isin("marker", "na", "remove"), _obj(_kind=kind))
        .when(kind == "bool", F.when(v.getField("b"), F.lit("true")).otherwise(F.lit("false")))
        .when(kind == "str", json_string(v.getField("s")))
        .when((kind == "number") & v.getField("unit").isNull() & finite, n.cast("string"))
        .when((kind == "number") & finite, _obj(_kind=kind, val=n, unit=v.getField("unit")))
        .when(kind == "number", _obj(_kind=kind, val=special, unit=v.getField("unit")))
        .when(kind == "ref", _obj(_kind=kind, val=v.getField("s"), dis=v.getField("dis")))
        .when(kind.isin("uri", "symbol", "time"), _obj(_kind=kind, val=v.getField("s")))
        .when(kind == "date", _obj(_kind=kind, val=F.date_format(v.getField("d"), "yyyy-MM-dd")))
        .when(kind == "dateTime", _obj(_kind=kind, val=local, tz=v.getField("tz")))
        .when(kind == "coord", _obj(_kind=kind, lat=v.getField("lat"), lng=v.getField("lng")))
        .when(kind == "xstr", _obj(_kind=kind, type=v.getField("dis"), val=v.getField("s")))
        .otherwise(v.getField("raw"))
    )


def zinc_escape(text: Column, quote: str = '"') -> Column:
    """Zinc string body: escape quote, backslash, newline, tab, dollar; non-ASCII as \\uXXXX.

    Characters above U+FFFF become a surrogate pair of two escapes.
    """
    chars = F.regexp_extract_all(text, F.lit(r"(?s)(.)"), 1)

    def one(c: Column) -> Column:
        return (
            F.when(c == "\\", F.lit("\\\\"))
            .when(c == quote, F.lit("\\" + quote))
            .when(c == "\n", F.lit("\\n"))
            .when(c == "\t", F.lit("\\t"))
            .when(c == "\r", F.lit("\\r"))
            .when(c == "$", F.lit("\\$"))
            .when(c.rlike(r"^[\x{20}-\x{7e}]$"), c)
            .otherwise(F.regexp_replace(F.hex(F.encode(c, "UTF-16BE")), "(.{4})", "\\\\u$1"))
        )

    return F.array_join(F.transform(chars, one), "")


def zinc_value(v: Column, zone: Column) -> Column:
    """Zinc literal of a TAG value; ``zone`` is the IANA zone of a dateTime's city (UTC when null).

    NaN, INF and -INF are written without a unit, as the Zinc grammar has no
    unit on them.
    """
    zone = F.coalesce(zone, F.lit("UTC"))
    kind = v.getField("kind")
    n = v.getField("n")
    num = F.when(F.isnan(n), F.lit("NaN")).when(n == F.lit(float("inf")), F.lit("INF")).when(
        n == F.lit(float("-inf")), F.lit("-INF")).otherwise(n.cast("string"))
    dis = v.getField("dis")
    return (
        F.when(kind == "marker", F.lit("M"))
        .when(kind == "na", F.lit("NA"))
        .when(kind == "remove", F.lit("R"))
        .when(kind == "bool", F.when(v.getField("b"), F.lit("T")).otherwise(F.lit("F")))
        .when((kind == "number") & (F.isnan(n) | (F.abs(n) == F.lit(float("inf")))), num)
        .when(kind == "number", F.concat(num, F.coalesce(v.getField("unit"), F.lit(""))))
        .when(kind == "str", F.concat(F.lit('"'), zinc_escape(v.getField("s")), F.lit('"')))
        .when(kind == "uri", F.concat(F.lit("`"), F.regexp_replace(v.getField("s"), "`", "\\\\`"), F.lit("`")))
        .when(kind == "ref", F.concat(F.lit("@"), v.getField("s"),
                                      F.when(dis.isNotNull(), F.concat(F.lit(' "'), zinc_escape(dis), F.lit('"')))
                                      .otherwise(F.lit(""))))
        .when(kind == "symbol", F.concat(F.lit("^"), v.getField("s")))
        .when(kind == "date", F.date_format(v.getField("d"), "yyyy-MM-dd"))
        .when(kind == "time", v.getField("s"))
        .when(kind == "dateTime", datetime_text(v.getField("ts"), zone, v.getField("tz"), exact=True))
        .when(kind == "coord", F.concat(F.lit("C("), v.getField("lat").cast("string"), F.lit(","),
                                        v.getField("lng").cast("string"), F.lit(")")))
        .when(kind == "xstr", F.concat(dis, F.lit('("'), zinc_escape(v.getField("s")), F.lit('")')))
        .otherwise(v.getField("raw"))
    )
