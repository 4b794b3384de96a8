"""Physical layout of curated tables: spatial clustering and compaction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geolake import schemas, sinks
from geolake.functions.coords import zorder_key
from geolake.session import fresh_location

PARTITIONS = list(schemas.CURATED_PARTITIONS)

# The names of so many files, some 20 MB, may be sent to every task.
MOST_SENT_FILES = 100_000


def cluster_by_location(df: DataFrame, bits: int = 20, partitions: int | None = None) -> DataFrame:
    """Order rows by a Z-order of (lat, lon) within each table partition.

    Rows are range-partitioned on (partition columns, z) so every task holds
    a contiguous slice of one directory's Z range, then sorted within the
    task; rows with null coordinates sort last. A hot directory is split
    over several tasks by the range boundaries, not sent to one.
    """
    z = zorder_key("lat", "lon", bits)
    keyed = df.withColumn("__z", z)
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col(c).asc_nulls_last() for c in PARTITIONS] + [F.col("__z").asc_nulls_last()]
    return (keyed.repartitionByRange(n, *order)
            .sortWithinPartitions(*order)
            .drop("__z"))


def write_clustered(df: DataFrame, path: str, bits: int = 20,
                    max_records: int = sinks.MAX_RECORDS_PER_FILE) -> None:
    """Write curated rows Z-ordered within each partition, partition columns
    first in the directory layout, so Parquet min/max statistics on lat and
    lon let bounding-box filters skip files."""
    (cluster_by_location(sinks.mark_empty_regions(df), bits).write.mode("append")
     .option("maxRecordsPerFile", max_records)
     .partitionBy(*PARTITIONS).parquet(path))


def file_slots(df: DataFrame, max_records: int = sinks.MAX_RECORDS_PER_FILE) -> DataFrame:
    """Add ``__slot``, the number of each row's file within its partition, to a curated
    table as read, so that a partition's rows fill ceil(rows / max_records) files.

    A partition of up to ``max_records`` rows has one slot. In a larger one, a row's
    slot follows from its place in its file and the number of rows in the partition's
    files before it, which the scan tells, so no row has to move for it.
    """
    # Empty and missing regions share a directory.
    parts = [F.when(F.col("region") != "", F.col("region")).alias("__region"), *map(F.col, PARTITIONS[1:])]
    file = F.col("_metadata.file_path").alias("__file")
    files = df.select(*parts, file).groupBy("__region", *PARTITIONS[1:], "__file").agg(F.count(F.lit(1)).alias("__n"))
    whole = Window.partitionBy("__region", *PARTITIONS[1:])
    before = whole.orderBy("__file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = files.select("__file", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"), F.sum("__n").over(whole).alias("__rows")) \
        .where(F.col("__rows") > max_records).drop("__rows").checkpoint(eager=True)
    if offsets.count() <= MOST_SENT_FILES:
        offsets = F.broadcast(offsets)
    placed = df.select("*", file, F.col("_metadata.row_index").alias("__row")).join(offsets, "__file", "left")
    slot = F.when(F.col("__offset").isNull(), 0).otherwise(F.floor((F.col("__offset") + F.col("__row")) / F.lit(max_records)).cast("int"))
    return placed.select(*df.columns, slot.alias("__slot"))


def compact(spark: SparkSession, source: str, target: str | None = None,
            max_records: int = sinks.MAX_RECORDS_PER_FILE) -> str:
    """Rewrite an appended curated table into ceil(rows / max_records) files
    per partition and return the new table's location.

    The compacted copy is written to a new location and only then returned,
    so readers of ``source`` keep seeing the old files until they switch;
    nothing is ever a mix of both. The old files are left for the caller to
    retire once no reader uses them.

    Rows are shuffled once, to the one writer of their (partition, slot), which
    produces one file of at most ``max_records`` rows (see ``file_slots``).
    """
    target = target or fresh_location(spark, "compacted")
    laid_out = sinks.mark_empty_regions(file_slots(sinks.read_curated(spark, source), max_records))
    writers = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (laid_out.repartition(writers, F.when(F.col("region") != "", F.col("region")), *PARTITIONS[1:], "__slot")
     .drop("__slot").write.mode("overwrite")
     .option("maxRecordsPerFile", max_records)
     .partitionBy(*PARTITIONS).parquet(target))
    return target


def file_layout(spark: SparkSession, path: str, max_records: int = sinks.MAX_RECORDS_PER_FILE, small: int = 1000) -> DataFrame:
    """How the rows of each partition of a curated table lie in its files, counted
    from the files themselves: number of files and rows, and the most of its rows that
    one file holds. ``layout_ok`` says that no file is over ``max_records`` rows and
    that a partition of up to ``small`` rows has a single file. Only the partition
    values are read, no column of the pings."""
    held = sinks.read_curated(spark, path).groupBy(*PARTITIONS, F.col("_metadata.file_path").alias("file")).agg(F.count(F.lit(1)).alias("n"))
    layout = held.groupBy(*PARTITIONS).agg(F.count(F.lit(1)).alias("file_count"), F.sum("n").alias("row_count"), F.max("n").alias("max_file_rows"))
    ok = (F.col("max_file_rows") <= max_records) & ((F.col("file_count") == 1) | (F.col("row_count") > small))
    return layout.withColumn("layout_ok", ok)
