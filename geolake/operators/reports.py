"""Reports over pings: duplicates, lateness, quality, activity and skew."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geolake.functions.coords import fixed_point, from_fixed_point, haversine_m, round_coordinate
from geolake.functions.timeparse import parse_event_time, utc_date, utc_hour



def _rows():
    return F.count(F.lit(1))


def _with_event_time(df: DataFrame, ts: str = "event_ts") -> DataFrame:
    t = parse_event_time(ts)
    return df.withColumn("event_time", t).withColumns(
        {"event_date": utc_date("event_time"), "event_hour": utc_hour("event_time")})


def dedupe_pings(pings: DataFrame) -> DataFrame:
    """One row per ping_id: its earliest receipt, with ties broken by the
    remaining columns in table order (nulls first); ``copies`` counts all
    rows of the id.

    A ``min`` over a struct is a decomposable aggregate, so a ping resent
    many times is reduced on the map side before the shuffle.
    """
    rest = [c for c in pings.columns if c not in ("ping_id", "received_at")]
    order = ["received_at"] + rest
    best = F.min(F.struct(*[F.col(c) for c in order])).alias("__best")
    agg = pings.groupBy("ping_id").agg(best, _rows().alias("copies"))
    return agg.select("ping_id", *[F.col(f"__best.{c}").alias(c) for c in order], "copies") \
        .select(*pings.columns, "copies")


def late_ping_report(pings: DataFrame, late_after_s: int = 3600) -> DataFrame:
    """Per cleaned region and UTC event day: pings, late pings (received more
    than ``late_after_s`` after the event), the largest lateness in whole
    seconds (rounded down) and the late share."""
    df = _with_event_time(pings).where(F.col("event_time").isNotNull())
    lateness_us = F.unix_micros("received_at") - F.unix_micros("event_time")
    df = df.select(F.lower(F.trim("region")).alias("region"), "event_date",
                   lateness_us.alias("lateness_us"))
    agg = df.groupBy("region", "event_date").agg(
        _rows().alias("pings"),
        F.count(F.when(F.col("lateness_us") > late_after_s * 1_000_000, True)).alias("late"),
        F.max("lateness_us").alias("max_us"))
    max_s = F.floor(F.col("max_us") / F.lit(1_000_000)).cast("bigint")
    return agg.select("region", "event_date", "pings", "late", max_s.alias("max_lateness_s"),
                      (F.col("late") / F.col("pings")).alias("late_share"))


def hourly_intersection_counts(pings: DataFrame, precision: int = 3) -> DataFrame:
    """Pings, distinct devices and centroid per intersection and UTC hour.

    The distinct count is planned by Spark as a pre-aggregation on
    (key, device), shuffled on both columns, so a hot intersection's devices
    are spread over many tasks rather than gathered in one.
    """
    df = _with_event_time(pings).where(F.col("event_time").isNotNull())
    lat_u = fixed_point(round_coordinate("lat", precision), precision)
    lon_u = fixed_point(round_coordinate("lon", precision), precision)
    agg = df.groupBy("intersection_id", "event_date", "event_hour").agg(
        _rows().alias("ping_count"), F.countDistinct("device_id").alias("devices"),
        F.sum(lat_u).alias("lat_u"), F.count(lat_u).alias("lat_n"),
        F.sum(lon_u).alias("lon_u"), F.count(lon_u).alias("lon_n"))
    return agg.select(
        "intersection_id", "event_date", "event_hour", "ping_count", "devices",
        F.when(F.col("lat_n") > 0, from_fixed_point("lat_u", precision) / F.col("lat_n")).alias("centroid_lat"),
        F.when(F.col("lon_n") > 0, from_fixed_point("lon_u", precision) / F.col("lon_n")).alias("centroid_lon"))


def top_intersections(pings: DataFrame, intersections: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` busiest intersections of each region (the intersection
    table's region), ranked by ping count, ties by id."""
    counts = pings.where(F.col("intersection_id").isNotNull()) \
        .groupBy("intersection_id").agg(_rows().alias("ping_count"))
    joined = counts.join(intersections.select("intersection_id", "region"), "intersection_id")
    w = Window.partitionBy("region").orderBy(F.col("ping_count").desc(), F.col("intersection_id").asc())
    ranked = joined.withColumn("top_rank", F.row_number().over(w))
    return ranked.where(F.col("top_rank") <= k).select(
        "region", F.col("top_rank").cast("int"), "intersection_id", "ping_count")


def hot_key_report(pings: DataFrame, factor: float = 5.0, key: str = "intersection_id") -> DataFrame:
    """Keys whose row count exceeds ``factor`` times the median count.

    Counts per key are small (one row per key), so the exact median and the
    total are single-row aggregates joined back as a one-row broadcast.
    """
    counts = pings.where(F.col(key).isNotNull()).groupBy(key).agg(_rows().alias("ping_count"))
    median = counts.agg(F.percentile(F.col("ping_count").cast("double"), 0.5).alias("median_count"))
    total = pings.agg(_rows().alias("total_rows"))
    stats = F.broadcast(median.crossJoin(total))
    out = counts.crossJoin(stats).where(F.col("ping_count") > F.lit(factor) * F.col("median_count"))
    return out.select(key, "ping_count", "median_count",
                      (F.col("ping_count") / F.col("median_count")).alias("ratio"),
                      (F.col("ping_count") / F.col("total_rows")).alias("share"))


def grid_heatmap(pings: DataFrame, precision: int = 3) -> DataFrame:
    """Pings and distinct devices per cell of rounded (lat, lon)."""
    df = pings.select(round_coordinate("lat", precision).alias("lat"),
                      round_coordinate("lon", precision).alias("lon"), "device_id") \
        .where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    return df.groupBy("lat", "lon").agg(_rows().alias("ping_count"),
                                        F.countDistinct("device_id").alias("devices"))


def region_day_summary(pings: DataFrame) -> DataFrame:
    """Volume and quality per cleaned region and UTC event day."""
    df = _with_event_time(pings).withColumn("region", F.lower(F.trim("region")))
    return df.groupBy("region", "event_date").agg(
        _rows().alias("pings"),
        F.countDistinct("ping_id").alias("distinct_pings"),
        F.countDistinct("device_id").alias("devices"),
        F.count(F.when(F.col("lat").isNull() | F.col("lon").isNull(), True)).alias("null_coordinates"),
        F.count(F.when((F.col("lat") == 0) & (F.col("lon") == 0), True)).alias("zero_positions"),
        F.avg("speed_kmh").alias("mean_speed"))


def source_quality_report(pings: DataFrame) -> DataFrame:
    """Per source archive: rows and the defects curation keeps."""
    t = parse_event_time("event_ts")
    return pings.groupBy("source_key").agg(
        _rows().alias("pings"),
        (_rows() - F.countDistinct("ping_id")).alias("duplicate_rows"),
        F.count(F.when(F.col("event_ts").isNull(), True)).alias("null_event_ts"),
        F.count(F.when(F.col("event_ts").isNotNull() & t.isNull(), True)).alias("bad_event_ts"),
        F.count(F.when(F.col("lat").isNull() | F.col("lon").isNull(), True)).alias("null_coordinates"),
        F.count(F.when((F.col("lat") == 0) & (F.col("lon") == 0), True)).alias("zero_positions"),
        F.count(F.when(F.col("speed_kmh") < 0, True)).alias("negative_speeds"),
        F.count(F.when(F.col("intersection_id").isNull(), True)).alias("null_intersections"))


def device_daily_activity(pings: DataFrame) -> DataFrame:
    """Per device and UTC event day: distinct pings, first and last event,
    intersections visited and top speed."""
    df = _with_event_time(pings).where(F.col("event_time").isNotNull())
    return df.groupBy("device_id", "event_date").agg(
        F.countDistinct("ping_id").alias("pings"),
        F.min("event_time").alias("first_event"), F.max("event_time").alias("last_event"),
        F.countDistinct("intersection_id").alias("intersections"),
        F.max("speed_kmh").alias("max_speed"))


def intersection_location_drift(pings: DataFrame, intersections: DataFrame,
                                threshold_m: float = 150.0, precision: int = 3) -> DataFrame:
    """Distance between each intersection's surveyed position and the
    centroid of its pings with a usable position; flags those over
    ``threshold_m``. The dimension side is small, so Catalyst broadcasts it
    after checking its size."""
    usable = pings.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()
                         & ~((F.col("lat") == 0) & (F.col("lon") == 0)))
    lat_u = fixed_point(round_coordinate("lat", precision), precision)
    lon_u = fixed_point(round_coordinate("lon", precision), precision)
    cent = usable.groupBy("intersection_id").agg(
        _rows().alias("pings"), F.sum(lat_u).alias("lat_u"), F.sum(lon_u).alias("lon_u"))
    cent = cent.select("intersection_id", "pings",
                       (from_fixed_point("lat_u", precision) / F.col("pings")).alias("centroid_lat"),
                       (from_fixed_point("lon_u", precision) / F.col("pings")).alias("centroid_lon"))
    ix = intersections.select("intersection_id", F.col("lat").alias("ix_lat"), F.col("lon").alias("ix_lon"))
    joined = ix.join(cent, "intersection_id")
    dist = haversine_m("ix_lat", "ix_lon", "centroid_lat", "centroid_lon")
    return joined.select("intersection_id", "pings", "centroid_lat", "centroid_lon",
                         dist.alias("distance_m"), (dist > threshold_m).alias("drifted"))


def approx_distinct_devices(pings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Row count and a HyperLogLog++ estimate of distinct devices per
    intersection. Each group keeps a fixed-size sketch (about 2^14 registers
    at rsd 0.01) whatever its size, and sketches merge on the map side."""
    return pings.groupBy("intersection_id").agg(
        _rows().alias("ping_count"),
        F.approx_count_distinct("device_id", rsd).cast("double").alias("devices_estimate"))


def approx_heavy_intersections(pings: DataFrame, share: float = 0.01,
                               max_items: int = 16384) -> DataFrame:
    """Intersections holding at least ``share`` of all pings, found with a
    frequent-items sketch in one pass over the rows.

    The sketch tracks at most ``max_items`` counters (error below
    3.5 / max_items of the row count), so memory does not grow with the
    number of intersections. An item is reported when its estimate is at
    least three quarters of the threshold: every item at the threshold is
    then kept and none under half of it.
    """
    stats = pings.agg(
        _rows().alias("n"),
        F.expr(f"approx_top_k(intersection_id, {max_items}, {max_items})").alias("top"))
    items = stats.select("n", F.explode("top").alias("t")).select(
        F.col("t.item").alias("intersection_id"),
        F.col("t.count").cast("double").alias("ping_count_estimate"), "n")
    return items.where(F.col("intersection_id").isNotNull()
                       & (F.col("ping_count_estimate") >= F.lit(0.75 * share) * F.col("n"))) \
        .select("intersection_id", "ping_count_estimate",
                (F.col("ping_count_estimate") / F.col("n")).alias("share_estimate"))


def enrich_pings_with_intersections(pings: DataFrame, intersections: DataFrame) -> DataFrame:
    """Inner join of pings to the intersection dimension on the exact id."""
    ix = intersections.select("intersection_id", F.col("name").alias("ix_name"),
                              F.col("region").alias("ix_region"), F.col("lat").alias("ix_lat"),
                              F.col("lon").alias("ix_lon"), "lanes", "signal_type")
    from geolake.operators.skew import skew_join
    joined = skew_join(pings.select("ping_id", "received_at", "intersection_id", "region"),
                       ix, "intersection_id")
    return joined.select("ping_id", "received_at", "intersection_id", "region", "ix_name",
                         "ix_region", "ix_lat", "ix_lon", "lanes", "signal_type")
