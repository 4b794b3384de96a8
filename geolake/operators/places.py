"""Where pings happened: nearest intersections, traffic flows, publishable heatmaps."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geolake.functions.coords import EARTH_RADIUS_M, haversine_m, round_coordinate
from geolake.functions.timeparse import parse_event_time
from geolake.operators.curation import curate
from geolake.operators.reports import dedupe_pings


def _in_range(lat: str = "lat", lon: str = "lon") -> Column:
    return F.col(lat).between(-90, 90) & F.col(lon).between(-180, 180)


class _Grid:
    """Cells over the globe, each at least ``reach_m`` high and wide: bands of equal
    latitude, cut into fewer cells the nearer they are to a pole."""

    def __init__(self, reach_m: float) -> None:
        # A little more than the reach, so that rounding can't lose a neighbour.
        self.reach = math.degrees(reach_m / EARTH_RADIUS_M) * (1 + 1e-6) + 1e-9
        self.height = self.reach * 1.1

    def band(self, lat: Column) -> Column:
        return F.floor((lat + 90) / self.height)

    def width(self, band: Column) -> Column:
        """Number of cells in a band."""
        outermost = F.greatest(F.abs(band * self.height - 90), F.abs((band + 1) * self.height - 90))
        return F.greatest(F.lit(1), F.floor(360 * F.cos(F.radians(F.least(outermost, F.lit(90.0)))) / self.height))

    def column(self, lon: Column, width: Column) -> Column:
        """Counted eastwards from the date line; beyond it, numbers go on."""
        return F.floor((lon + 180) / 360 * width)

    def within_reach(self, points: DataFrame) -> DataFrame:
        """Each point once for every cell that can hold something within reach."""
        around = points.withColumn("__band", F.explode(F.sequence(self.band(F.col("lat")) - 1, self.band(F.col("lat")) + 1)))
        width = self.width(F.col("__band"))
        # How far the circle around the point stretches east and west: all around if it holds a pole.
        ratio = math.sin(math.radians(self.reach)) / F.cos(F.radians("lat"))
        half = F.when(F.abs("lat") + self.reach < 90, F.degrees(F.asin(F.least(ratio, F.lit(1.0)))) + 1e-9).otherwise(180.0)
        first, last = self.column(F.col("lon") - half, width), self.column(F.col("lon") + half, width)
        columns = F.transform(F.sequence(first, F.least(last, first + width - 1)), lambda c: F.pmod(c, width))
        return around.withColumn("__column", F.explode(columns))


def assign_intersections(pings: DataFrame, intersections: DataFrame, reach_m: float = 150.0) -> DataFrame:
    """Add ``nearest_id``, the intersection closest to each ping within ``reach_m``
    (ties: the smaller id), and ``resolved_id``, the ping's own intersection if it is
    a surveyed one, else the nearest.

    Intersections are listed under the few grid cells around them and each ping looks
    into its own cell only, so pings are neither copied nor compared with distant
    intersections, and the date line and the poles need no special case. Positions
    outside the globe's range match nothing.
    """
    grid = _Grid(reach_m)
    surveyed = intersections.where("intersection_id is not null")
    spots = grid.within_reach(surveyed.where(_in_range()).select("intersection_id", "lat", "lon"))
    cells = spots.groupBy("__band", "__column").agg(F.collect_set(F.struct("intersection_id", "lat", "lon")).alias("__near")).checkpoint()
    known = surveyed.select(F.col("intersection_id").alias("__known")).distinct().checkpoint()

    band = F.when(_in_range(), grid.band(F.col("lat")))
    placed = pings.withColumn("__band", band)
    width = grid.width(F.col("__band"))
    placed = placed.withColumn("__column", F.pmod(grid.column(F.col("lon"), width), width))
    distances = F.transform("__near", lambda p: F.struct(
        haversine_m(F.col("lat"), F.col("lon"), p["lat"], p["lon"]).alias("m"), p["intersection_id"].alias("id")))
    nearest = F.array_min(F.filter(distances, lambda d: d["m"] <= reach_m))["id"]
    found = placed.join(cells, ["__band", "__column"], "left").withColumn("nearest_id", nearest)
    found = found.join(known, F.col("intersection_id") == F.col("__known"), "left")
    return found.select(*pings.columns, "nearest_id", F.coalesce("__known", "nearest_id").alias("resolved_id"))


# Pings of one device are put in order in stretches of this many seconds.
STRETCH_S = 4 * 3600


def intersection_flows(pings: DataFrame, longest_s: int = 1800) -> DataFrame:
    """How often devices move from one intersection to another, and how long they take.

    A move is a pair of consecutive pings of a device at different intersections, at
    most ``longest_s`` apart. Each ping counts once, as ``dedupe_pings`` keeps it.
    A device's pings are ordered in stretches of some hours, so one that sends a large
    share of all pings is spread over many tasks; what begins a stretch is also shown
    to the one before it.
    """
    t = F.unix_micros(parse_event_time("event_ts"))
    kept = dedupe_pings(pings).select("ping_id", "device_id", "intersection_id", t.alias("t")).where(
        "intersection_id is not null and t is not null")
    stretch, begun = F.floor(F.col("t") / (STRETCH_S * 1_000_000)), F.pmod("t", F.lit(STRETCH_S * 1_000_000))
    shown = F.when(begun <= longest_s * 1_000_000, F.array(stretch, stretch - 1)).otherwise(F.array(stretch))
    placed = kept.select("*", stretch.alias("own"), F.explode(shown).alias("stretch"))
    order = Window.partitionBy("device_id", "stretch").orderBy("t", "ping_id")
    pairs = placed.select("device_id", (F.col("own") == F.col("stretch")).alias("begins_here"), F.col("intersection_id").alias("from_id"),
                          F.lead("intersection_id").over(order).alias("to_id"), (F.lead("t").over(order) - F.col("t")).alias("took"))
    moves = pairs.where((F.col("from_id") != F.col("to_id")) & (F.col("took") <= longest_s * 1_000_000) & F.col("begins_here"))
    return moves.groupBy("from_id", "to_id").agg(
        F.count("*").alias("moves"), F.countDistinct("device_id").alias("devices"), (F.percentile("took", 0.5) / 1_000_000).alias("median_s"))


def publish_heatmap(pings: DataFrame, precision: int = 3, min_devices: int = 5) -> DataFrame:
    """Ping counts per cell of rounded coordinates, none for fewer than ``min_devices``
    devices: the pings of smaller cells are rounded to one decimal less and judged
    again among themselves, and what is too sparse even at whole degrees is withheld.

    After the first count only one row per cell and device is handled, and each step
    passes on the small cells alone.
    """
    finite = [F.abs(c) < float("inf") for c in ("lat", "lon")]
    left = pings.where(finite[0] & finite[1]).select(
        round_coordinate("lat", precision).alias("lat"), round_coordinate("lon", precision).alias("lon"), "device_id", F.lit(1).alias("n"))
    published = []
    for decimals in range(precision, -1, -1):
        if decimals < precision:
            left = left.withColumns({c: round_coordinate(c, decimals) for c in ("lat", "lon")})
        left = left.groupBy("lat", "lon", "device_id").agg(F.sum("n").alias("n")).checkpoint()
        cells = left.groupBy("lat", "lon").agg(F.sum("n").alias("ping_count"), F.count("device_id").alias("devices")).checkpoint()
        published.append(cells.where(F.col("devices") >= min_devices).select(F.lit(decimals).alias("decimals"), "*"))
        left = left.join(cells.where(F.col("devices") < min_devices).select("lat", "lon"), ["lat", "lon"], "left_semi")
    out = published[0]
    for part in published[1:]:
        out = out.union(part)
    return out


def reidentification_risk(pings: DataFrame, precision: int = 3) -> DataFrame:
    """How well each device hides among others in curated pings.

    A sighting is a rounded position and UTC hour at which a device was; its crowd is
    the number of devices seen there in that hour. Someone who knows where a device
    was can pick it out of the curated pings at each of its ``lone_sightings``, those
    with a crowd of one. Rows without a usable time or position give no sighting.
    """
    spot = ["lat", "lon", "event_date", "event_hour"]
    seen = curate(pings, precision).where("event_date is not null and abs(lat) < double('infinity') and abs(lon) < double('infinity')")
    # Stored, so that a place where very many devices were can be split between tasks.
    sightings = seen.select("device_id", *spot).distinct().checkpoint()
    crowds = sightings.groupBy(*spot).agg(F.count("device_id").alias("crowd")).checkpoint()
    return sightings.join(crowds, spot).groupBy("device_id").agg(
        F.count("*").alias("sightings"), F.count_if(F.col("crowd") == 1).alias("lone_sightings"), F.min("crowd").alias("smallest_crowd"))


def congestion_episodes(pings: DataFrame, least_devices: int = 3, share: float = 0.5) -> DataFrame:
    """Runs of consecutive hours in which an intersection is slower than ``share`` of
    its usual speed at that time of day.

    An hour is measured if enough devices were there; the usual speed is the median of
    the intersection's measured hours at the same hour of day. Pings count once each
    and need a place, a time and a speed that can be. After the hours are added up,
    only one row per intersection and hour is handled.
    """
    hour_us = 3_600_000_000
    hour = F.floor(F.unix_micros(parse_event_time("event_ts")) / hour_us)
    kept = dedupe_pings(pings).select("intersection_id", "device_id", "speed_kmh", hour.alias("hour")).where(
        "intersection_id is not null and hour is not null and speed_kmh >= 0 and speed_kmh < double('infinity')")
    hours = kept.groupBy("intersection_id", "hour").agg(
        F.countDistinct("device_id").alias("devices"), F.count("*").alias("n"), F.sum("speed_kmh").alias("total")).where(
        F.col("devices") >= least_devices).withColumn("of_day", F.pmod("hour", F.lit(24)))
    speed = F.col("total") / F.col("n")
    usual = F.percentile(speed, 0.5).over(Window.partitionBy("intersection_id", "of_day"))
    slow = hours.withColumn("usual", usual).where(speed < share * F.col("usual") - 1e-6)
    # Hours that follow each other differ from their rank by the same number.
    run = F.col("hour") - F.row_number().over(Window.partitionBy("intersection_id").orderBy("hour"))
    return slow.withColumn("run", run).groupBy("intersection_id", "run").agg(
        F.timestamp_micros(F.min("hour") * hour_us).alias("started_at"), F.count("*").alias("hours"), F.sum("n").alias("pings"),
        (F.sum("total") / F.sum("n")).alias("mean_speed")).drop("run")
