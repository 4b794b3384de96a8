"""Curation of pings: anonymising rounding, UTC time partitions, heatmaps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geolake.functions.coords import fixed_point, from_fixed_point, round_coordinate
from geolake.functions.timeparse import parse_event_time, utc_date, utc_hour
from geolake.operators.skew import salted_aggregate


def anonymize_coordinates(df: DataFrame, precision: int = 3,
                          lat: str = "lat", lon: str = "lon") -> DataFrame:
    """Round ``lat`` and ``lon`` in place; every row and column is kept."""
    return df.withColumns({lat: round_coordinate(lat, precision),
                           lon: round_coordinate(lon, precision)})


def add_time_partitions(df: DataFrame, ts: str = "event_ts",
                        keep_time: str | None = None) -> DataFrame:
    """Add ``event_date`` and ``event_hour`` (UTC) from raw ISO-8601 text.

    The text is parsed once; unparseable or null values give null partition
    columns and the row is kept (it lands in the default partition).
    ``keep_time`` names a column to hold the parsed instant as well.
    """
    parsed = "__event_time"
    out = df.withColumn(parsed, parse_event_time(ts))
    out = out.withColumns({"event_date": utc_date(parsed), "event_hour": utc_hour(parsed)})
    if keep_time:
        return out.withColumnRenamed(parsed, keep_time)
    return out.drop(parsed)


def curate(df: DataFrame, precision: int = 3, ts: str = "event_ts") -> DataFrame:
    """Rounded coordinates plus UTC event date and hour; all rows kept."""
    return add_time_partitions(anonymize_coordinates(df, precision), ts)


def intersection_heatmap(df: DataFrame, precision: int = 3, rounded: bool = False,
                         buckets: int | None = None, key: str = "intersection_id") -> DataFrame:
    """Ping count and centroid per intersection over rounded coordinates.

    The centroid divides the sum of rounded non-null coordinates by the row
    count, so null coordinates pull it towards zero, and it is null when
    every coordinate of the group is null. Coordinate sums run over exact
    fixed-point longs, so the result does not depend on how rows are split.

    A hot intersection does not reach one reducer as raw rows: the count and
    sums are partial-aggregated on the map side, so each map task sends one
    row per key. With ``buckets`` the aggregation is additionally split into
    salted sub-groups (two shuffles); measured, it only pays off for
    non-decomposable measures, so it is off by default.
    """
    lat = F.col("lat") if rounded else round_coordinate("lat", precision)
    lon = F.col("lon") if rounded else round_coordinate("lon", precision)
    fixed = df.select(F.col(key), fixed_point(lat, precision).alias("lat_units"),
                      fixed_point(lon, precision).alias("lon_units"))
    if buckets:
        agg = salted_aggregate(fixed, [key], ["lat_units", "lon_units"], buckets=buckets,
                               exact_integers=True)
        agg = agg.select(key, F.col("row_count").alias("ping_count"),
                         F.col("lat_units_sum").alias("lat_units"),
                         F.col("lon_units_sum").alias("lon_units"))
    else:
        agg = fixed.groupBy(key).agg(F.count(F.lit(1)).alias("ping_count"),
                                     F.sum("lat_units").alias("lat_units"),
                                     F.sum("lon_units").alias("lon_units"))
    return agg.select(
        key, "ping_count",
        (from_fixed_point("lat_units", precision) / F.col("ping_count")).alias("centroid_lat"),
        (from_fixed_point("lon_units", precision) / F.col("ping_count")).alias("centroid_lon"))
