"""Ping curation jobs: rounding, time partitions, curated tables, heatmaps."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geolake import schemas, sinks
from geolake.functions.timeparse import parse_event_time
from geolake.operators import curation, layout, skew
from geolake.session import fresh_location
from geolake.sources.tables import read_table


def _instant(text: str) -> datetime:
    value = datetime.fromisoformat(text.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return value.astimezone(timezone.utc)


def _pings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "pings")


def anonymize_coordinates(spark: SparkSession, root: str, precision: int = 3) -> DataFrame:
    """Every ping with lat and lon rounded; other values unchanged."""
    df = _pings(spark, root).select("ping_id", "received_at", "intersection_id", "lat", "lon")
    return curation.anonymize_coordinates(df, precision)


def add_time_partitions(spark: SparkSession, root: str) -> DataFrame:
    """Every ping with its parsed UTC event time, date and hour."""
    df = _pings(spark, root).select("ping_id", "received_at", "event_ts")
    return curation.add_time_partitions(df, keep_time="event_time").select(
        "ping_id", "received_at", "event_ts", "event_time", "event_date", "event_hour")


def intersection_heatmap(spark: SparkSession, root: str, precision: int = 3,
                         buckets: int | None = None) -> DataFrame:
    """Ping count and anonymised centroid per intersection."""
    return curation.intersection_heatmap(_pings(spark, root), precision, buckets=buckets)


def salted_aggregate(spark: SparkSession, root: str, buckets: int = 64) -> DataFrame:
    """Count, sum and mean of speed per intersection, in two salted stages."""
    agg = skew.salted_aggregate(_pings(spark, root), ["intersection_id"], ["speed_kmh"],
                                buckets=buckets, salt_by="ping_id")
    return agg.select("intersection_id", "row_count",
                      F.col("speed_kmh_count").alias("speed_count"),
                      F.col("speed_kmh_sum").alias("speed_sum"),
                      F.col("speed_kmh_mean").alias("speed_mean"))


def salt_column(spark: SparkSession, root: str, buckets: int = 64) -> DataFrame:
    """Every ping's id with its repeatable salt."""
    return skew.salt_column(_pings(spark, root).select("ping_id"), "ping_id", buckets)


def curate_pings(spark: SparkSession, root: str, target: str | None = None,
                 precision: int = 3, partitions: int | None = None) -> DataFrame:
    """Curate the pings table into ``target`` and return it as read back."""
    return curate_source(spark, _pings(spark, root), target, precision, partitions)


def curate_source(spark: SparkSession, pings: DataFrame, target: str | None = None,
                  precision: int = 3, partitions: int | None = None) -> DataFrame:
    """Round, time-partition and append ``pings`` to the curated table at
    ``target``, then overwrite the heatmap at '<target>_heatmap'.

    The heatmap is computed from the source through a column-pruned scan of
    three columns, which stays cheap at any size and does not depend on how
    many files the curated layout produced.
    """
    target = target or fresh_location(spark, "curated")
    curated = curation.curate(pings, precision)
    sinks.write_curated(curated.select(*schemas.CURATED.fieldNames()), target,
                        partitions=partitions)
    sinks.write_heatmap(curation.intersection_heatmap(pings, precision), target)
    return sinks.read_curated(spark, target)


def curated_rows(spark: SparkSession, root: str, precision: int = 3) -> DataFrame:
    """The rows curate_pings writes, without writing them."""
    return curation.curate(_pings(spark, root), precision).select(*schemas.CURATED.fieldNames())


def write_curated(spark: SparkSession, root: str, target: str | None = None,
                  batch_id: str | None = None) -> DataFrame:
    """Write curated pings and return the written table as read back."""
    target = target or fresh_location(spark, "curated")
    sinks.write_curated(curated_rows(spark, root), target, batch_id=batch_id)
    out = sinks.read_curated(spark, target, batch_layout=batch_id is not None)
    return out.select(*schemas.CURATED.fieldNames())


def write_heatmap(spark: SparkSession, root: str, curated_path: str | None = None) -> DataFrame:
    """Overwrite the heatmap beside a curated path and read it back."""
    curated_path = curated_path or fresh_location(spark, "curated")
    target = sinks.write_heatmap(curation.intersection_heatmap(_pings(spark, root)), curated_path)
    return spark.read.schema(schemas.HEATMAP).parquet(target)


def spread_for_write(spark: SparkSession, root: str, partitions: int = 400,
                     buckets: int = 64) -> DataFrame:
    """Curated pings shuffled on partition values and a per-row salt."""
    cols = ["ping_id", "intersection_id", "region", "lat", "lon", "received_at",
            "event_date", "event_hour"]
    return skew.spread_for_write(curated_rows(spark, root).select(*cols), partitions, buckets)


def cluster_by_location(spark: SparkSession, root: str, bits: int = 20,
                        target: str | None = None) -> DataFrame:
    """Curated pings written Z-ordered on (lat, lon) within each partition."""
    target = target or fresh_location(spark, "clustered")
    rows = curated_rows(spark, root)
    layout.write_clustered(rows, target, bits=bits)
    return sinks.read_curated(spark, target).select(
        "ping_id", "region", "lat", "lon", "event_date", "event_hour")


def compact_curated(spark: SparkSession, root: str, appends: int = 2) -> DataFrame:
    """Curate the pings in several appends, compact the table, read it back."""
    source = fresh_location(spark, "curated")
    rows = curated_rows(spark, root)
    # Simulate a table built by several appends: split by a hash of the row
    # id so every append touches many partitions.
    for part in range(appends):
        piece = rows.where(F.pmod(F.xxhash64("ping_id", "received_at"), F.lit(appends)) == part)
        sinks.write_curated(piece, source)
    compacted = layout.compact(spark, source)
    return sinks.read_curated(spark, compacted).select(
        "ping_id", "region", "lat", "lon", "received_at", "event_date", "event_hour")


def bbox_time_query(spark: SparkSession, root: str, lat_min: float = 41.400,
                    lat_max: float = 41.460, lon_min: float = -80.300, lon_max: float = -80.200,
                    start: str = "2026-03-10T00:00:00Z", end: str = "2026-03-11T00:00:00Z",
                    curated_path: str | None = None) -> DataFrame:
    """Curated pings inside a bounding box and a half-open time window.

    Reads the curated table so the date filter prunes partitions and the
    coordinate filters are pushed to the Parquet scan.
    """
    if curated_path is None:
        curated_path = fresh_location(spark, "curated")
        curate_pings(spark, root, curated_path)
    t0, t1 = _instant(start), _instant(end)
    # Partition values to read: the UTC dates the half-open window touches.
    first_day = t0.date()
    last_day = (t1 - timedelta(microseconds=1)).date()
    df = sinks.read_curated(spark, curated_path)
    event_time = parse_event_time("event_ts")
    day0, day1 = F.lit(first_day), F.lit(last_day)
    t0, t1 = F.lit(t0), F.lit(t1)
    return (df.where(F.col("event_date").between(day0, day1))
            .where(F.col("lat").between(lat_min, lat_max) & F.col("lon").between(lon_min, lon_max))
            .where((event_time >= t0) & (event_time < t1))
            .select("ping_id", "received_at", "intersection_id", "lat", "lon",
                    "event_date", "event_hour"))


def curated_partition_inventory(spark: SparkSession, root: str,
                                curated_path: str | None = None) -> DataFrame:
    """Row count, distinct intersections and hottest intersection's rows per
    written partition of the curated table."""
    if curated_path is None:
        curated_path = fresh_location(spark, "curated")
        curate_pings(spark, root, curated_path)
    df = sinks.read_curated(spark, curated_path)
    parts = ["region", "event_date", "event_hour"]
    per_ix = df.groupBy(*parts, "intersection_id").agg(F.count(F.lit(1)).alias("n"))
    return per_ix.groupBy(*parts).agg(
        F.sum("n").cast("bigint").alias("row_count"),
        F.count("intersection_id").alias("intersections"),
        F.max("n").alias("top_rows"))


def curated_file_layout(spark: SparkSession, root: str, curated_path: str | None = None) -> DataFrame:
    """Files and rows per partition of the curated table; without one, curate first."""
    if curated_path is None:
        curated_path = fresh_location(spark, "curated")
        curate_pings(spark, root, curated_path)
    return layout.file_layout(spark, curated_path)
