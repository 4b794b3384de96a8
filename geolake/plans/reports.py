"""Report jobs over the pings and intersections tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geolake.functions.timeparse import utc_date
from geolake.operators import incremental, places, reports
from geolake.session import fresh_location
from geolake.sources.tables import read_table


def _pings(spark, root):
    return read_table(spark, root, "pings")


def _intersections(spark, root):
    return read_table(spark, root, "intersections")


def dedupe_pings(spark: SparkSession, root: str) -> DataFrame:
    return reports.dedupe_pings(_pings(spark, root))


def late_ping_report(spark: SparkSession, root: str) -> DataFrame:
    return reports.late_ping_report(_pings(spark, root))


def hourly_intersection_counts(spark: SparkSession, root: str) -> DataFrame:
    return reports.hourly_intersection_counts(_pings(spark, root))


def top_intersections(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return reports.top_intersections(_pings(spark, root), _intersections(spark, root), k)


def hot_key_report(spark: SparkSession, root: str) -> DataFrame:
    return reports.hot_key_report(_pings(spark, root))


def grid_heatmap(spark: SparkSession, root: str) -> DataFrame:
    return reports.grid_heatmap(_pings(spark, root))


def region_day_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.region_day_summary(_pings(spark, root))


def source_quality_report(spark: SparkSession, root: str) -> DataFrame:
    return reports.source_quality_report(_pings(spark, root))


def device_daily_activity(spark: SparkSession, root: str) -> DataFrame:
    return reports.device_daily_activity(_pings(spark, root))


def intersection_location_drift(spark: SparkSession, root: str) -> DataFrame:
    return reports.intersection_location_drift(_pings(spark, root), _intersections(spark, root))


def approx_distinct_devices(spark: SparkSession, root: str) -> DataFrame:
    return reports.approx_distinct_devices(_pings(spark, root))


def approx_heavy_intersections(spark: SparkSession, root: str) -> DataFrame:
    return reports.approx_heavy_intersections(_pings(spark, root))


def enrich_pings_with_intersections(spark: SparkSession, root: str) -> DataFrame:
    return reports.enrich_pings_with_intersections(_pings(spark, root), _intersections(spark, root))


def assign_intersections(spark: SparkSession, root: str) -> DataFrame:
    """Every ping with the surveyed intersection it belongs to."""
    pings = _pings(spark, root).select("ping_id", "received_at", "intersection_id", "lat", "lon")
    return places.assign_intersections(pings, _intersections(spark, root)).drop("lat", "lon")


def intersection_flows(spark: SparkSession, root: str) -> DataFrame:
    return places.intersection_flows(_pings(spark, root))


def publish_heatmap(spark: SparkSession, root: str) -> DataFrame:
    return places.publish_heatmap(_pings(spark, root))


def reidentification_risk(spark: SparkSession, root: str) -> DataFrame:
    return places.reidentification_risk(_pings(spark, root))


def congestion_episodes(spark: SparkSession, root: str) -> DataFrame:
    return places.congestion_episodes(_pings(spark, root))


def cumulative_heatmap(spark: SparkSession, root: str, store: str | None = None,
                       precision: int = 3) -> DataFrame:
    """Merge each UTC receipt day of pings into a stored cumulative heatmap.

    Days are merged in date order: all days but the last in one upsert, then
    the last day, then the last day again, which the ledger of merged
    batches turns into a no-op.
    """
    store = store or fresh_location(spark, "cumulative-heatmap")
    pings = _pings(spark, root).withColumn(
        "batch", F.date_format(utc_date("received_at"), "yyyy-MM-dd"))
    partials = incremental.heatmap_partials(pings, "batch", precision)
    partials = partials.checkpoint(eager=True)
    last = partials.agg(F.max("batch")).first()[0]
    if last is not None:
        incremental.merge_batches(spark, store, partials.where(F.col("batch") < last))
        incremental.merge_batches(spark, store, partials.where(F.col("batch") == last))
        incremental.merge_batches(spark, store, partials.where(F.col("batch") == last))
    out = incremental.read_cumulative(spark, store, precision)
    return out.withColumn("last_batch", F.to_date("last_batch"))
