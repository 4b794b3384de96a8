"""Streaming jobs: alerts, access decisions, heatmaps, curation, ingestion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geolake import schemas, sinks
from geolake.functions.coords import fixed_point, from_fixed_point, round_coordinate
from geolake.functions.timeparse import utc_date
from geolake.operators import access, curation, incremental
from geolake.plans import ingest as ingest_plan
from geolake.session import fresh_location, join_path
from geolake.sources.tables import read_table, table_path

# Keyed state (such as the event ids seen so far) is kept in RocksDB, which
# spills to local disk and checkpoints incrementally instead of holding all
# keys on the JVM heap.
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _use_rocksdb(spark: SparkSession) -> None:
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB)


def stream_table(spark: SparkSession, root: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """A table stored as ``<root>/<name>.parquet``, one file or a folder of
    part files, read as a file stream."""
    reader = spark.readStream.schema(schemas.TABLES[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A plain path must be a folder here; a pattern may match a file as well.
    return reader.parquet(table_path(root, name)[:-1] + "[t]")


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def security_alerts_stream(spark: SparkSession, root: str, out: str | None = None,
                           checkpoint: str | None = None, source: DataFrame | None = None) -> DataFrame:
    """Alerts raised from the access log as it arrives, once per event.

    Deliveries are de-duplicated on event_id with keys held in the state
    store for as long as the query runs, so a copy arriving any number of
    batches later adds nothing; alerts are appended to a file sink.
    """
    _use_rocksdb(spark)
    out = out or fresh_location(spark, "alerts-stream")
    checkpoint = checkpoint or join_path(out + "_checkpoint")
    log = source if source is not None else stream_table(spark, root, "access_log")
    alerts = access.security_alerts(access.alerting_events(log).dropDuplicates(["event_id"]), dedupe=False)
    q = (alerts.writeStream.format("parquet").option("path", out)
         .option("checkpointLocation", checkpoint).outputMode("append")
         .trigger(availableNow=True).start())
    _run(q)
    return spark.read.schema(alerts.schema).parquet(out)


def access_decisions_stream(spark: SparkSession, root: str, out: str | None = None,
                            checkpoint: str | None = None, source: DataFrame | None = None) -> DataFrame:
    """Access decisions for each event as the log arrives, once per event."""
    _use_rocksdb(spark)
    out = out or fresh_location(spark, "decisions-stream")
    checkpoint = checkpoint or join_path(out + "_checkpoint")
    rules = access.canonical_rules(read_table(spark, root, "policy_docs"))
    log = source if source is not None else stream_table(spark, root, "access_log")
    decided = access.decide(log.dropDuplicates(["event_id"]), rules).select(
        "event_id", "decision", "deciding_sids", "deny_count", "allow_count")
    q = (decided.writeStream.format("parquet").option("path", out)
         .option("checkpointLocation", checkpoint).outputMode("append")
         .trigger(availableNow=True).start())
    _run(q)
    return spark.read.schema(decided.schema).parquet(out)


def heatmap_stream(spark: SparkSession, root: str, out: str | None = None,
                   checkpoint: str | None = None, precision: int = 3,
                   source: DataFrame | None = None) -> DataFrame:
    """A per-intersection heatmap kept current while pings stream in.

    Running counts and fixed-point coordinate sums live in the streaming
    aggregation's checkpointed state; after each batch the complete result
    replaces the heatmap table, so late pings are counted whenever they
    arrive and a restart resumes from the stored totals.
    """
    out = out or fresh_location(spark, "heatmap-stream")
    checkpoint = checkpoint or join_path(out + "_checkpoint")
    pings = source if source is not None else stream_table(spark, root, "pings")
    sums = pings.groupBy("intersection_id").agg(
        F.count(F.lit(1)).alias("ping_count"),
        F.sum(fixed_point(round_coordinate("lat", precision), precision)).alias("lat_u"),
        F.sum(fixed_point(round_coordinate("lon", precision), precision)).alias("lon_u"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        heat = batch.select(
            "intersection_id", "ping_count",
            (from_fixed_point("lat_u", precision) / F.col("ping_count")).alias("centroid_lat"),
            (from_fixed_point("lon_u", precision) / F.col("ping_count")).alias("centroid_lon"))
        heat.write.mode("overwrite").parquet(out)

    q = (sums.writeStream.outputMode("complete").foreachBatch(publish)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    _run(q)
    return spark.read.schema(schemas.HEATMAP).parquet(out)


def curate_pings_stream(spark: SparkSession, root: str, target: str | None = None,
                        checkpoint: str | None = None, precision: int = 3,
                        source: DataFrame | None = None, progress: str | None = None) -> DataFrame:
    """Curate pings as they arrive, keeping the heatmap cumulative.

    Each micro-batch is curated and written under its own batch id, once: a
    ledger beside the table records when a batch's write starts and ends, so
    a first attempt is a plain append, a batch interrupted mid-write is
    rewritten by replacing its partitions, and a finished batch replayed
    after a restart is not written again. A late ping goes to the partition
    of its own event date and hour. The
    batch's heatmap partial sums are merged into a stored cumulative
    heatmap whose ledger skips batches already merged, and the heatmap table
    beside the curated table is rewritten from the totals after each batch.

    With ``progress``, a table's location, batches are cut by the UTC date of receipt,
    and the table gets each one's rows read, written and late (see
    ``stream_progress_report``).
    """
    target = target or fresh_location(spark, "curated-stream")
    checkpoint = checkpoint or join_path(target.rstrip("/") + "_checkpoint")
    store = target.rstrip("/") + "_heatmap_store"
    ledger = sinks.BatchLedger(spark, target.rstrip("/") + "_batches")
    pings = source if source is not None else stream_table(spark, root, "pings")

    def process(batch: DataFrame, batch_id: int) -> None:
        curated = curation.curate(batch, precision).select(*schemas.CURATED.fieldNames())
        part = F.lit(str(batch_id))
        if progress:
            curated = curated.withColumn("batch_id", F.concat(utc_date("received_at").cast("string"), F.lit("."), part))
            part = F.concat(F.substring_index("batch_id", ".", 1), F.lit("."), part)
        sinks.write_batch_once(curated, target, batch_id, ledger)
        written = sinks.read_curated(spark, target, batch_layout=True).where(F.col("batch_id") == part)
        if progress:
            read = batch.groupBy(utc_date("received_at").alias("batch_date")).agg(F.count(F.lit(1)).alias("rows_read"))
            added = written.groupBy(F.substring_index("batch_id", ".", 1).cast("date").alias("batch_date")).agg(
                F.count(F.lit(1)).alias("rows_written"), F.count_if(F.col("event_date") < utc_date("received_at")).alias("late_rows"))
            sinks.append_records(read.join(added, "batch_date", "left"), progress, batch_id)
        partials = incremental.heatmap_partials(written, "batch_id", precision, rounded=True)
        incremental.merge_batches(spark, store, partials)
        heat = incremental.read_cumulative(spark, store, precision).select(
            "intersection_id", "ping_count", "centroid_lat", "centroid_lon")
        heat.write.mode("overwrite").parquet(sinks.heatmap_path(target))

    q = (pings.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    _run(q)
    return sinks.read_curated(spark, target, batch_layout=True).select(*schemas.CURATED.fieldNames())


def stream_progress_report(spark: SparkSession, root: str, target: str | None = None, checkpoint: str | None = None,
                           source: DataFrame | None = None) -> DataFrame:
    """Curate pings as they arrive and report, for each UTC date of receipt, how many
    were read, how many were written, and how many of these went late into partitions
    of earlier days.

    A date that arrives in several pieces is added up. Each piece is recorded under the
    id that it is written under, after its rows are, so one that is repeated after a
    stop is neither written nor counted twice.
    """
    target = target or fresh_location(spark, "curated-stream")
    progress = target.rstrip("/") + "_progress"
    curate_pings_stream(spark, root, target, checkpoint, source=source, progress=progress)
    pieces = spark.read.parquet(progress)
    return pieces.groupBy("batch_date").agg(*[F.sum(c).alias(c) for c in ("rows_read", "rows_written", "late_rows")])


def ingest_archives_stream(spark: SparkSession, root: str, out_root: str | None = None,
                           checkpoint: str | None = None, precision: int = 3,
                           source: DataFrame | None = None) -> DataFrame:
    """Run the batch ingestion on landing notifications as they arrive.

    Each micro-batch ingests the archives it announces that have no outcome
    from an earlier batch; archives and manifests are looked up when the
    notification is processed. Outputs are written per batch id, so a batch
    replayed after a restart replaces its own outputs and adds nothing.
    """
    out_root = out_root or fresh_location(spark, "ingest-stream")
    checkpoint = checkpoint or join_path(out_root, "_checkpoint")
    archives = read_table(spark, root, "archives")
    manifests = read_table(spark, root, "manifests")
    arrivals = source if source is not None else stream_table(spark, root, "arrivals")

    def process(batch: DataFrame, batch_id: int) -> None:
        announced = batch.persist()
        try:
            if announced.isEmpty():
                return
            ingest_plan.ingest(spark, announced, archives, manifests, out_root, precision,
                               batch_id=f"stream-{batch_id:08d}")
        finally:
            announced.unpersist()

    q = (arrivals.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    _run(q)
    return ingest_plan.current_outcomes(spark, ingest_plan.Locations(out_root)).drop("attempt", "manifest_landed_at")
