"""Zone city names to IANA zone names.

A city name maps to ``UTC`` when it is exactly ``UTC``; otherwise to the
smallest IANA name (string order) whose last ``/`` segment equals the city
exactly.  Taking the smallest makes ambiguous cities deterministic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagwise.sources.tables import small_side


class UnknownZoneError(LookupError):
    """A zone city name matches no IANA zone."""


def utc_time(ts: Column) -> Column:
    """The UTC wall time of an instant, counted from the instant itself, not the session zone."""
    seconds = (F.unix_micros(ts).cast("decimal(20,0)") / F.lit(1_000_000)).cast("decimal(18,6)")
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds)


def local_time(ts: Column, zone: Column) -> Column:
    """The wall time of an instant in an IANA zone."""
    return F.convert_timezone(F.lit("UTC"), zone, utc_time(ts))


def zone_dimension(tz_names: DataFrame) -> DataFrame:
    """``(city, iana)`` with one row per city: the smallest matching IANA name."""
    return (
        tz_names.select(F.element_at(F.split("iana", "/"), -1).alias("city"), "iana")
        .groupBy("city")
        .agg(F.min("iana").alias("iana"))
    )


def map_cities(cities: DataFrame, tz_names: DataFrame, city_col: str = "city") -> DataFrame:
    """Add ``iana`` and ``known`` to a DataFrame of city names.

    The zone dimension is small (one row per zone), so the lookup is a
    broadcast join whatever the size of ``cities``, once its size is checked.
    """
    dim = zone_dimension(tz_names).select(F.col("city").alias("_city"), F.col("iana").alias("_iana"))
    joined = cities.join(small_side(dim), F.col(city_col) == F.col("_city"), "left")
    iana = F.when(F.col(city_col) == "UTC", F.lit("UTC")).otherwise(F.col("_iana"))
    return (
        joined.withColumn("iana", iana)
        .drop("_iana", "_city")
        .withColumn("known", F.col("iana").isNotNull())
    )


def zone_of_city(tz_names: DataFrame, city: str) -> str:
    """The IANA zone of one city name; raises UnknownZoneError when none matches."""
    if city == "UTC":
        return "UTC"
    row = zone_dimension(tz_names).where(F.col("city") == F.lit(city)).first()
    if row is None or row.iana is None:
        raise UnknownZoneError(city)
    return row.iana
