"""Display text of TAG values, and date-time text with offset and city.

Rules: marker ``✓``, na ``NA``, remove ``remove``, bool ``true``/``false``, number
value then unit (``72.2kW``; integral values without ``.0``; ``NaN``, ``INF``,
``-INF``), str and uri as is, ref the id, symbol ``^`` plus name, coord
``C(lat, lng)`` with trailing zeros trimmed, date ISO, dateTime ISO in its own
zone with offset (milliseconds only when the fraction is non-zero) then a
space and the city name.  Exported date-times keep microseconds.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tagwise.functions.zones import local_time, utc_time

CHECK_MARK = "✓"


def number_text(n: Column) -> Column:
    integral = (n == F.floor(n)) & (F.abs(n) < F.lit(1e15))
    return (
        F.when(F.isnan(n), F.lit("NaN"))
        .when(n == F.lit(float("inf")), F.lit("INF"))
        .when(n == F.lit(float("-inf")), F.lit("-INF"))
        .when(integral, n.cast("long").cast("string"))
        .otherwise(n.cast("string"))
    )


def decimal_text(d: Column) -> Column:
    """Decimal text with trailing fraction zeros (and a bare point) removed."""
    text = d.cast("string")
    return F.when(F.instr(text, ".") > 0, F.regexp_replace(text, r"\.?0+$", "")).otherwise(text)


def offset_text(minutes: Column) -> Column:
    sign = F.when(minutes < 0, F.lit("-")).otherwise(F.lit("+"))
    m = F.abs(minutes)
    return F.concat(sign, F.lpad((m / 60).cast("int").cast("string"), 2, "0"), F.lit(":"),
                    F.lpad((m % 60).cast("int").cast("string"), 2, "0"))


def _wall_minutes(time: Column) -> Column:
    """Minutes from a fixed day to a time without zone."""
    return F.datediff(time, F.lit("1970-01-01").cast("date")) * 1440 + F.hour(time) * 60 + F.minute(time)


def datetime_text(ts: Column, zone: Column, city: Column, exact: bool = False) -> Column:
    """ISO text of an instant in ``zone`` (IANA) with offset, then a space and ``city``.

    The fraction has three digits, or six with ``exact`` if the instant needs them.  Wall
    times are counted from the instant itself, so the session zone plays no part.
    """
    micros = F.unix_micros(ts)
    utc, local = utc_time(ts), local_time(ts, zone)
    fraction = F.pmod(micros, F.lit(1_000_000))
    digits = F.lpad(fraction.cast("string"), 6, "0")
    short = F.substring(digits, 1, 3)
    shown = F.when(fraction % 1000 != 0, digits).otherwise(short) if exact else short
    return F.concat(
        F.translate(F.substring(local.cast("string"), 1, 19), " ", "T"),
        F.when(fraction != 0, F.concat(F.lit("."), shown)).otherwise(""),
        offset_text(_wall_minutes(local) - _wall_minutes(utc)), F.lit(" "), city)


def display_text(v: Column, zone: Column | None = None) -> Column:
    """Display text of a TAG value; ``zone`` is the IANA zone of its dateTime city."""
    kind = v.getField("kind")
    unit = F.coalesce(v.getField("unit"), F.lit(""))
    tz_zone = zone if zone is not None else F.when(v.getField("tz") == "UTC", F.lit("UTC"))
    return (
        F.when(kind == "marker", F.lit(CHECK_MARK))
        .when(kind == "na", F.lit("NA"))
        .when(kind == "remove", F.lit("remove"))
        .when(kind == "bool", F.when(v.getField("b"), F.lit("true")).otherwise(F.lit("false")))
        .when(kind == "number", F.concat(number_text(v.getField("n")), unit))
        .when(kind.isin("str", "uri", "ref"), v.getField("s"))
        .when(kind == "symbol", F.concat(F.lit("^"), v.getField("s")))
        .when(kind == "coord", F.concat(F.lit("C("), decimal_text(v.getField("lat")), F.lit(", "),
                                        decimal_text(v.getField("lng")), F.lit(")")))
        .when(kind == "date", F.date_format(v.getField("d"), "yyyy-MM-dd"))
        .when(kind == "dateTime", datetime_text(v.getField("ts"), tz_zone, v.getField("tz")))
        .when(kind == "xstr", F.concat(F.lit("("), v.getField("dis"), F.lit(", "), v.getField("s"), F.lit(")")))
        .otherwise(v.getField("raw"))
    )
