"""Writers for curated pings, heatmaps and append-only record tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from geolake import schemas
from geolake.operators.skew import spread_for_write

MAX_RECORDS_PER_FILE = 500_000


def plan_writers(df: DataFrame, partition_cols: Sequence[str], rows_per_writer: int,
                 salt_by: str | Sequence[str] | None = "ping_id",
                 partitions: int | None = None) -> DataFrame:
    """Shuffle rows so each output directory gets ceil(rows / rows_per_writer)
    writer tasks: a small directory is written by one task (one file) and a
    hot one by many, in parallel.

    Rows per directory are counted first. Only the directories that need several
    writers, at most one for every ``rows_per_writer`` rows, are sent to the tasks,
    so rows are shuffled once, to their writer. A row's writer slot is a hash of
    ``salt_by`` (or of the whole row), so a retried task gets the same rows.
    """
    cols = list(partition_cols)
    counts = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("__rows")).where(F.col("__rows") > rows_per_writer)
    large = counts.select(*[F.col(c).alias(f"__k_{c}") for c in cols],
                          F.ceil(F.col("__rows") / F.lit(rows_per_writer)).cast("int").alias("__writers"))
    cond = [df[c].eqNullSafe(large[f"__k_{c}"]) for c in cols]
    joined = df.join(F.broadcast(large), cond, "left")
    by = [F.col(c) for c in ([salt_by] if isinstance(salt_by, str) else (salt_by or df.columns))]
    slot = F.when(F.col("__writers").isNull(), 0).otherwise(F.pmod(F.xxhash64(*by), F.col("__writers")).cast("int"))
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return joined.select(*[df[c] for c in df.columns], slot.alias("__slot")) \
        .repartition(n, *[F.col(c) for c in cols], F.col("__slot")).drop("__slot")


def mark_empty_regions(df: DataFrame) -> DataFrame:
    """Add what a directory name can't tell: whether a region is empty or missing.
    Every table partitioned by region is written with this."""
    return df.withColumn("region_empty", F.col("region") == "") if "region" in df.columns else df


def read_partitioned(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read such a table back with declared types, so region text such as '007' is
    never re-typed, in the declared column order and with its empty regions."""
    table = spark.read.schema(StructType([*schema.fields, StructField("region_empty", BooleanType())])).parquet(path)
    return table.withColumn("region", F.when(F.col("region_empty"), "").otherwise(F.col("region"))).select(*schema.fieldNames())


def write_partitioned(df: DataFrame, path: str, partition_cols: Sequence[str],
                      max_records: int = MAX_RECORDS_PER_FILE, mode: str = "append",
                      salt_by: str | Sequence[str] | None = "ping_id") -> None:
    """Partitioned Parquet write with planned writers and a row cap per file."""
    planned = mark_empty_regions(plan_writers(df, partition_cols, max_records, salt_by))
    (planned.write.mode(mode).option("partitionOverwriteMode", "dynamic")
     .option("maxRecordsPerFile", max_records).partitionBy(*partition_cols).parquet(path))


def heatmap_path(curated_path: str) -> str:
    """The sibling location '<curated>_heatmap' (trailing '/' removed)."""
    return curated_path.rstrip("/") + "_heatmap"


def read_if_written(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """The table at ``path``, or None if nothing was written there yet. Other
    errors are raised."""
    try:
        return (spark.read.schema(schema) if schema is not None else spark.read).parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def _existing_columns(spark: SparkSession, path: str) -> list[str] | None:
    existing = read_if_written(spark, path)
    return None if existing is None else existing.columns


def write_curated(df: DataFrame, path: str, max_records: int = MAX_RECORDS_PER_FILE,
                  batch_id: str | int | None = None, partitions: int | None = None,
                  buckets: int = 64,
                  partition_cols: Sequence[str] = tuple(schemas.CURATED_PARTITIONS),
                  replace: bool = True) -> None:
    """Write curated pings as Parquet partitioned by region, date and hour.

    Without ``batch_id`` rows are appended. With it, ``batch_id`` becomes the
    last partition column and only that batch's partitions are replaced
    (dynamic overwrite), so writing a batch twice leaves one copy. The two
    layouts are never mixed in one table. Files hold at most ``max_records``
    rows; the table is never partitioned by intersection.

    Writers are planned from the rows per directory (``plan_writers``): a
    small directory is written by one task and a hot one by
    ceil(rows / max_records) tasks. With ``partitions`` set, rows are
    instead hash-spread over that many tasks by partition values and a salt
    of ``ping_id`` (``spread_for_write``), which gives a hot directory up to
    ``buckets`` writers whatever its size.

    ``replace=False`` appends a batch that is known never to have been
    written (see ``BatchLedger``), which skips the staging and directory
    moves that replacing partitions costs at commit.
    """
    spark = df.sparkSession
    existing = _existing_columns(spark, path)
    if existing is not None and (("batch_id" in existing) != (batch_id is not None)):
        raise ValueError(f"{path} already uses the other layout (batch_id vs append)")
    cols = list(partition_cols)
    out = df
    if partitions:
        out = spread_for_write(out, partitions, buckets, partition_cols=cols)
    else:
        out = plan_writers(out, cols, max_records)
    writer = out = mark_empty_regions(out)
    if batch_id is not None:
        # Rows may name parts of the batch themselves.
        writer = out if "batch_id" in out.columns else out.withColumn("batch_id", F.lit(str(batch_id)))
        cols = cols + ["batch_id"]
        mode = "overwrite" if replace else "append"
    else:
        mode = "append"
    (writer.write.mode(mode)
     .option("partitionOverwriteMode", "dynamic")
     .option("maxRecordsPerFile", max_records)
     .partitionBy(*cols)
     .parquet(path))


def read_curated(spark: SparkSession, path: str, batch_layout: bool = False) -> DataFrame:
    """Read a curated table back as it was written (see ``read_partitioned``)."""
    return read_partitioned(spark, path, StructType(schemas.CURATED.fields + [StructField("batch_id", StringType())] * batch_layout))


def write_heatmap(df: DataFrame, curated_path: str) -> str:
    """Overwrite the unpartitioned heatmap table beside the curated table."""
    target = heatmap_path(curated_path)
    df.write.mode("overwrite").parquet(target)
    return target


def append_records(df: DataFrame, path: str, batch_id: str | int | None = None) -> None:
    """Append records (alerts, ledgers, outcomes) to a table.

    With ``batch_id`` the rows are stored under that batch and replace any
    earlier write of the same batch, so a replayed batch adds nothing.
    """
    if batch_id is None:
        df.write.mode("append").parquet(path)
        return
    (df.withColumn("batch_id", F.lit(str(batch_id))).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path))


def read_batch(spark: SparkSession, path: str, schema: StructType, batch_id: str | int) -> DataFrame:
    """One batch's records, with the declared schema (a batch may be empty, and
    then its table has no file to infer one from)."""
    whole = StructType([f for f in schema.fields if f.name != "batch_id"] + [StructField("batch_id", StringType())])
    table = read_if_written(spark, path, whole)
    table = spark.createDataFrame([], whole) if table is None else table
    return table.where(F.col("batch_id") == str(batch_id))


class BatchLedger:
    """States of the batches written to one table, kept in a small table of
    (batch_id, state) rows beside it.

    A batch is marked 'started' before its write and 'written' after it. A
    batch with no mark has never been written, so it can simply be appended;
    one that started but never finished may have left files behind and is
    rewritten by replacing its partitions; a written batch is skipped.
    """

    SCHEMA = "batch_id string, state string"

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def states(self, batch_id) -> set[str]:
        marks = read_if_written(self.spark, self.path, self.SCHEMA)
        if marks is None:
            return set()
        return {r[0] for r in marks.where(F.col("batch_id") == str(batch_id)).select("state").distinct().collect()}

    def mark(self, batch_id, state: str) -> None:
        self.spark.createDataFrame([(str(batch_id), state)], self.SCHEMA) \
            .coalesce(1).write.mode("append").parquet(self.path)


def write_batch_once(df: DataFrame, path: str, batch_id, ledger: BatchLedger,
                     max_records: int = MAX_RECORDS_PER_FILE) -> bool:
    """Write one batch of curated rows under ``batch_id`` exactly once;
    return False when the batch was already written."""
    states = ledger.states(batch_id)
    if "written" in states:
        return False
    first_attempt = "started" not in states
    if first_attempt:
        ledger.mark(batch_id, "started")
    write_curated(df, path, max_records=max_records, batch_id=batch_id, replace=not first_attempt)
    ledger.mark(batch_id, "written")
    return True
