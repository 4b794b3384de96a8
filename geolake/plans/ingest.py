"""Batch ingestion of landed archives and the jobs around it.

``ingest`` validates every announced archive against its manifest, stores
the verdicts, copies rejects to quarantine (verified, with metadata and
tags) and records them in a ledger with alerts, unzips valid archives to
staged files and a table of their lines, curates the good lines into
partitioned Parquet with a heatmap, and writes one outcome per archive.
``release`` takes back archives whose manifest landed too late. Every output is
written per batch id, and a batch that is repeated replaces what it wrote, so
replaying it adds nothing.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geolake import objects, schemas, sinks
from geolake.operators import curation, incremental, integrity
from geolake.session import fresh_location, join_path
from geolake.sources import jsonlines, landing
from geolake.sources.archives import archive_status, unzip_archives
from geolake.sources.tables import read_table

CURATED_MEMBER_COLUMNS = ["bucket", "key", "member_name", "line_no", "ping_id", "device_id",
                          "intersection_id", "region", "lat", "lon", "event_ts", "speed_kmh",
                          "heading", "event_date", "event_hour"]


@dataclass(frozen=True)
class Locations:
    """Where ingestion writes. Quarantined copies and staged members are files, the
    rest are tables. Quarantine, staging and curated pings go under ``root`` unless
    they are given places of their own."""
    root: str
    quarantine_root: str | None = None
    staging_root: str | None = None
    curated_root: str | None = None

    @property
    def verdicts(self):
        return join_path(self.root, "verdicts")

    @property
    def quarantine(self):
        return self.quarantine_root or join_path(self.root, "quarantine")

    @property
    def ledger(self):
        return join_path(self.root, "quarantine_ledger")

    @property
    def alerts(self):
        return join_path(self.root, "alerts")

    @property
    def staging(self):
        return self.staging_root or join_path(self.root, "staging")

    @property
    def lines(self):
        return join_path(self.root, "member_lines")

    @property
    def bad_lines(self):
        return join_path(self.root, "quarantined_lines")

    @property
    def curated(self):
        return self.curated_root or join_path(self.root, "curated")

    @property
    def outcomes(self):
        return join_path(self.root, "outcomes")


def _tables(spark: SparkSession, root: str):
    return (read_table(spark, root, "arrivals"), read_table(spark, root, "archives"),
            read_table(spark, root, "manifests"))


def batch_of(rows: DataFrame, *columns: str) -> str:
    """A name for a set of rows: the same rows are the same batch, others are
    another one. By default the rows are notifications."""
    n, mark = rows.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64(*columns or ("arrival_id", "bucket", "key")))).first()
    return f"set-{n}-{(mark or 0) & (1 << 64) - 1:016x}"


def validated(arrivals: DataFrame, archives: DataFrame, manifests: DataFrame, in_time: bool = False) -> DataFrame:
    checked = integrity.check_manifests(landing.scan_manifests(manifests))
    return integrity.validate_archives(arrivals, archives, checked, in_time)


def members_of(validated_df: DataFrame, archives: DataFrame, files: str | None = None, run: str | None = None,
               blank_lines: bool = True) -> DataFrame:
    """Extraction rows (archive status, member summaries and member lines,
    see ``unzip_archives``) of archives with a true verdict. Members are also
    written below ``files``, if given.

    Archives are spread over the shuffle partitions by key before unzipping:
    a landing table is often a few large files, and without the spread one
    task would unzip (and later decode) every archive. The partition count
    is explicit so adaptive execution does not merge the tasks back."""
    valid = validated_df.where(F.col("checksum_valid").eqNullSafe(True)).select("bucket", "key")
    spark = archives.sparkSession
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    to_unzip = archives.join(valid, ["bucket", "key"], "left_semi") \
        .repartition(tasks, "bucket", "key")
    return unzip_archives(to_unzip.withColumn("prefix", integrity.extraction_prefix("key")), files, run, blank_lines)


def extraction_status(members: DataFrame) -> DataFrame:
    """(bucket, key, extract_ok, file_count) per archive sent to extraction."""
    return archive_status(members)


def stage_members(validated_df: DataFrame, archives: DataFrame, files: str, location: str, batch: str) -> DataFrame:
    """Unzip the valid archives once: every member becomes a file below ``files``, at
    ``<bucket>/`` and its staged path, and its lines go to the table at ``location``.
    Returns the table's rows of this batch (see ``members_of``) with each member's
    staged ``path``.

    Blank lines say nothing and are left out of the table; the others keep their
    numbers. An archive can fail halfway, so read its lines through
    ``member_lines``; it leaves no files."""
    run = uuid.uuid4().hex
    rows = members_of(validated_df, archives, files, run, blank_lines=False) \
        .withColumn("path", F.concat(integrity.extraction_prefix("key"), F.col("member_name")))
    sinks.append_records(rows, location, batch)
    objects.clean_up(files, run)
    return sinks.read_batch(archives.sparkSession, location, rows.schema, batch).drop("batch_id")


def _cleanly_extracted(members: DataFrame, rows: DataFrame) -> DataFrame:
    good = extraction_status(members).where("extract_ok").select("bucket", "key")
    return rows.join(good, ["bucket", "key"], "left_semi")


def member_listing(members: DataFrame) -> DataFrame:
    """extract_archives rows: file members of archives extracted cleanly."""
    ok = _cleanly_extracted(members, members.where(F.col("status") == "ok"))
    prefix = integrity.extraction_prefix("key")
    return ok.select("bucket", "key", prefix.alias("extracted_prefix"), "member_name",
                     F.concat(prefix, F.col("member_name")).alias("path"),
                     "size_bytes", "line_count")


def member_lines(members: DataFrame) -> DataFrame:
    """Lines of the members of cleanly extracted archives, numbered from 1
    per member."""
    lines = members.where(F.col("status") == "line")
    return _cleanly_extracted(members, lines).select("bucket", "key", "member_name", "line_no", "line")


def parse_members(members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The members' lines, parsed once: good ones, and bad ones with their text."""
    parsed = jsonlines.classify_lines(member_lines(members)).checkpoint(eager=True)
    bad = parsed.where(F.col("line_kind") == "bad").select(
        "bucket", "key", "member_name", "line_no", F.col("line").alias("text"))
    return parsed.where(F.col("line_kind") == "good"), bad


def quarantine(validated_df: DataFrame, archives: DataFrame, loc: Locations, batch: str,
               pipeline: str = integrity.DEFAULT_PIPELINE) -> DataFrame:
    """Copy the bodies of rejected archives to quarantine under the same key, read the
    copies back to verify them, and record them in the ledger; then append one
    warning per archive whose copy is verified, or that has no body to copy, to the
    alert table. Returns the batch's ledger rows. A batch with a ledger is not
    copied again, since its originals may be gone."""
    spark = archives.sparkSession
    rejected = validated_df.where(F.col("checksum_valid").eqNullSafe(False))
    if sinks.read_batch(spark, loc.ledger, schemas.LEDGER, batch).isEmpty():
        originals = objects.store_objects(archives.join(rejected.select("bucket", "key"), ["bucket", "key"], "left_semi"), loc.quarantine)
        copies = objects.digest_stored(originals, loc.quarantine)
        sinks.append_records(integrity.quarantine_ledger(
            validated_df, integrity.verify_copies(rejected, originals, copies), pipeline), loc.ledger, batch)
    ledger = sinks.read_batch(spark, loc.ledger, schemas.LEDGER, batch)
    moved = ledger.where(~F.col("copied") | F.col("copy_verified")).select("bucket", "key")
    append_alerts(integrity.quarantine_alerts(validated_df.join(moved, ["bucket", "key"], "left_semi"), pipeline), loc, batch)
    return ledger


def append_alerts(alerts: DataFrame, loc: Locations, batch: str) -> None:
    """Append a batch's alerts of one kind to the alert table."""
    (alerts.withColumn("batch_id", F.lit(batch)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id", "failure_mode")
     .parquet(loc.alerts))


def current_outcomes(spark: SparkSession, loc: Locations) -> DataFrame:
    """The last outcome of every archive ever ingested at a location."""
    table = spark.read.parquet(loc.outcomes).drop("batch_id")
    last = table.groupBy("bucket", "key").agg(F.max_by(F.struct(*table.columns), "attempt").alias("last"))
    return last.select("last.*")


def _run_batch(spark: SparkSession, arrivals: DataFrame, archives: DataFrame, manifests: DataFrame, loc: Locations, batch: str,
               attempt: int, precision: int, pipeline: str, in_time: bool) -> None:
    """All steps of one batch; each can be repeated. Outcomes are written last."""
    # 1. Verdicts are stored before anything is copied.
    v = validated(arrivals, archives, manifests, in_time)
    schema = v.schema
    if sinks.read_batch(spark, loc.verdicts, schema, batch).isEmpty():
        sinks.append_records(v, loc.verdicts, batch)
    v = sinks.read_batch(spark, loc.verdicts, schema, batch).drop("batch_id")

    # 2. Quarantine: copy, verify the copy, then ledger and warnings.
    quarantine(v, archives, loc, batch, pipeline)

    # 3. Extraction into staged files and a table of lines.
    members = stage_members(v, archives, loc.staging, loc.lines, batch)

    # 4. Curation of the staged lines; the heatmap adds this batch's sums.
    good, bad = parse_members(members)
    sinks.append_records(bad, loc.bad_lines, batch)
    curated = curation.curate(good, precision).select(*CURATED_MEMBER_COLUMNS)
    # Replacing partitions moves them one by one, so only a batch that was
    # interrupted while it wrote is replaced; a new one is appended.
    begun = not sinks.read_batch(spark, loc.curated, curated.schema, batch).isEmpty()
    sinks.write_curated(curated, loc.curated, batch_id=batch, replace=begun)
    written = sinks.read_batch(spark, loc.curated, curated.schema, batch)
    store = loc.curated.rstrip("/") + "_heatmap_store"
    incremental.merge_batches(spark, store, incremental.heatmap_partials(written, "batch_id", precision, rounded=True))
    heat = incremental.read_cumulative(spark, store, precision)
    sinks.write_heatmap(heat.select(*schemas.HEATMAP.fieldNames()), loc.curated)
    counts = written.groupBy("bucket", "key").agg(F.count(F.lit(1)).alias("ping_count"))

    # 5. Outcomes, the ledger's view of them after a release, and failure alerts.
    outcomes = integrity.outcome_for(v, extraction_status(members), counts).withColumn("attempt", F.lit(attempt)) \
        .join(v.select("bucket", "key", "manifest_landed_at"), ["bucket", "key"]).checkpoint(eager=True)
    if attempt:
        sinks.append_records(integrity.released(outcomes, pipeline), loc.ledger, f"{batch}-released")
    append_alerts(integrity.failure_alerts(outcomes, pipeline).drop("location"), loc, batch)
    sinks.append_records(outcomes, loc.outcomes, batch)


def ingest(spark: SparkSession, arrivals: DataFrame, archives: DataFrame, manifests: DataFrame,
           out: str | Locations, precision: int = 3, pipeline: str = integrity.DEFAULT_PIPELINE,
           batch_id: str | None = None, in_time: bool = False) -> DataFrame:
    """Run one ingestion batch; return the outcomes of the announced archives.

    ``out`` is a root for every output, or the locations one by one. The heatmap
    adds up over the batches of a location, so they share one ``precision``. With
    ``in_time``, a manifest that landed after an archive's first notification is
    not seen, as when each archive is ingested the moment it is announced.

    Archives that already have an outcome from an earlier batch are skipped, so
    a location takes one batch after another. Outcomes are written last: a batch
    that has them is finished and running it again changes nothing, even when
    the originals are gone. One that was interrupted keeps its stored verdicts
    and quarantine ledger.
    """
    loc = out if isinstance(out, Locations) else Locations(out)
    batch = batch_of(arrivals) if batch_id is None else str(batch_id)
    announced = arrivals.select("bucket", "key").distinct()
    done = sinks.read_if_written(spark, loc.outcomes)
    if done is None or done.where(F.col("batch_id") == batch).isEmpty():
        if done is not None:
            arrivals = arrivals.join(done.select("bucket", "key"), ["bucket", "key"], "left_anti")
        _run_batch(spark, arrivals, archives, manifests, loc, batch, 0, precision, pipeline, in_time)
    return current_outcomes(spark, loc).join(announced, ["bucket", "key"], "left_semi").drop("attempt", "manifest_landed_at")


def release(spark: SparkSession, arrivals: DataFrame, manifests: DataFrame, out: str | Locations, precision: int = 3,
            pipeline: str = integrity.DEFAULT_PIPELINE) -> DataFrame:
    """Try archives again that were quarantined for want of a usable manifest, if one
    has landed since; return the last outcome of every archive at the location.

    Their bodies come from quarantine, so the originals may be gone. Those that are
    valid now are extracted, curated and added to the heatmap, and the ledger
    records their release; the others stay, with their new reason. Each archive is
    tried once for every manifest that lands. A release that was interrupted goes on
    when this is called again, and a finished one adds nothing.
    """
    loc = out if isinstance(out, Locations) else Locations(out)
    now = current_outcomes(spark, loc)
    landed = manifests.select("bucket", "manifest_key", F.col("last_modified").alias("landed_at"))
    waiting = now.where("state = 'ChecksumFailed' and failure_reason = 'manifest_read_error'").join(
        integrity.resolve_arrivals(arrivals), ["bucket", "key"]).join(landed, ["bucket", "manifest_key"])
    waiting = waiting.where(F.col("landed_at") > F.coalesce("manifest_landed_at", "first_arrived_at")).select(
        "bucket", "key", "landed_at").checkpoint(eager=True)
    if not waiting.isEmpty():
        attempt = now.agg(F.max("attempt")).first()[0] + 1
        _run_batch(spark, arrivals.join(waiting, ["bucket", "key"], "left_semi"), objects.read_stored(waiting, loc.quarantine), manifests,
                   loc, f"release-{batch_of(waiting, 'bucket', 'key', 'landed_at')}", attempt, precision, pipeline, False)
    return current_outcomes(spark, loc)


# ------------------------------------------------------------------ queries

def scan_landing(spark: SparkSession, root: str) -> DataFrame:
    arrivals, archives, _ = _tables(spark, root)
    return landing.scan_landing(arrivals, archives)


def scan_manifests(spark: SparkSession, root: str) -> DataFrame:
    return landing.scan_manifests(read_table(spark, root, "manifests")).drop("detail", "last_modified")


def check_manifests(spark: SparkSession, root: str) -> DataFrame:
    scanned = landing.scan_manifests(read_table(spark, root, "manifests"))
    return integrity.check_manifests(scanned).select("bucket", "manifest_key", "md5_check",
                                                     "expected_md5")


def derive_manifest_keys(spark: SparkSession, root: str) -> DataFrame:
    return integrity.derive_manifest_keys(read_table(spark, root, "arrivals"))


def encode_copy_source(spark: SparkSession, root: str) -> DataFrame:
    return integrity.encode_copy_sources(read_table(spark, root, "arrivals"))


def duplicate_arrivals(spark: SparkSession, root: str) -> DataFrame:
    return integrity.duplicate_arrivals(read_table(spark, root, "arrivals"))


def pair_manifests(spark: SparkSession, root: str) -> DataFrame:
    return integrity.pair_manifests(*_tables(spark, root))


def digest_objects(spark: SparkSession, root: str) -> DataFrame:
    return landing.digest_objects(read_table(spark, root, "archives")).select(
        "bucket", "key", "md5", "size_bytes")


def validate_archives(spark: SparkSession, root: str) -> DataFrame:
    return validated(*_tables(spark, root)).drop("failure_detail", "manifest_landed_at")


def route_archives(spark: SparkSession, root: str) -> DataFrame:
    return integrity.route_archives(validated(*_tables(spark, root)))


def _quarantined(spark: SparkSession, root: str, out_root: str | None, pipeline: str) -> tuple[DataFrame, Locations]:
    """Validate the announced archives and quarantine the rejected ones."""
    arrivals, archives, manifests = _tables(spark, root)
    loc = Locations(out_root or fresh_location(spark, "quarantine"))
    verdicts = validated(arrivals, archives, manifests).checkpoint(eager=True)
    return quarantine(verdicts, archives, loc, batch_of(arrivals), pipeline), loc


def quarantine_alerts(spark: SparkSession, root: str, pipeline_name: str = integrity.DEFAULT_PIPELINE,
                      out_root: str | None = None) -> DataFrame:
    """Quarantine the rejected archives and return the warnings from the alert table."""
    _, loc = _quarantined(spark, root, out_root, pipeline_name)
    return spark.read.schema(schemas.ALERT).parquet(loc.alerts).where("failure_mode = 'quarantine'").select(*schemas.ALERT.fieldNames())


def quarantine_archives(spark: SparkSession, root: str, out_root: str | None = None,
                        pipeline_name: str = integrity.DEFAULT_PIPELINE) -> DataFrame:
    """Quarantine the rejected archives and return the ledger."""
    ledger, _ = _quarantined(spark, root, out_root, pipeline_name)
    return ledger.select("bucket", "key", "quarantine_key", "reason", "expected_md5",
                         "computed_md5", "status", "pipeline", "copied")


def quarantine_verification(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Compare the copy of every quarantined archive, as it lies there now, with the
    original body. Archives not quarantined at ``out_root`` yet are, first."""
    ledger, loc = _quarantined(spark, root, out_root, integrity.DEFAULT_PIPELINE)
    originals = landing.digest_objects(read_table(spark, root, "archives").join(ledger, ["bucket", "key"], "left_semi"))
    return integrity.verify_copies(ledger, originals, objects.digest_stored(ledger, loc.quarantine))


def staged_members(spark: SparkSession, root: str, staging: str | None = None) -> DataFrame:
    """Validate the announced archives and stage the members of the valid ones."""
    arrivals, archives, manifests = _tables(spark, root)
    return stage_members(validated(arrivals, archives, manifests), archives, staging or fresh_location(spark, "staging"),
                         fresh_location(spark, "member-lines"), batch_of(arrivals))


def extract_archives(spark: SparkSession, root: str, staging: str | None = None) -> DataFrame:
    """Stage the members of every valid archive and list them."""
    return member_listing(staged_members(spark, root, staging))


def extraction_summary(spark: SparkSession, root: str, staging: str | None = None) -> DataFrame:
    """Stage the members of every valid archive and report each archive's total."""
    listing = extract_archives(spark, root, staging)
    return listing.groupBy("bucket", "key", "extracted_prefix").agg(
        F.count(F.lit(1)).alias("file_count"), F.sum("size_bytes").cast("bigint").alias("total_bytes"))


def record_count_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Manifest record count against the non-blank lines extracted."""
    arrivals, _, manifests = _tables(spark, root)
    extracted = staged_members(spark, root).groupBy("bucket", "key").agg(
        F.bool_and(F.col("status").isin("ok", "line")).alias("clean"),
        F.count(F.when(F.col("status") == "line", True)).alias("lines")).where("clean")
    scanned = landing.scan_manifests(manifests).select("bucket", "manifest_key", "record_count")
    out = extracted.join(integrity.resolve_arrivals(arrivals), ["bucket", "key"]) \
        .join(scanned, ["bucket", "manifest_key"], "left")
    status = F.when(F.col("record_count").isNull(), "unknown") \
        .when(F.col("record_count") == F.col("lines"), "match").otherwise("mismatch")
    return out.select("bucket", "key", "record_count", "lines", status.alias("status"))


def curate_archive_pings(spark: SparkSession, root: str, precision: int = 3,
                         bad_lines: str | None = None) -> DataFrame:
    """Curated ping rows made from the members of cleanly extracted archives;
    lines that are no JSON object are written to ``bad_lines``."""
    good, bad = parse_members(staged_members(spark, root))
    bad.write.mode("append").parquet(bad_lines or fresh_location(spark, "quarantined-lines"))
    return curation.curate(good, precision).select(*CURATED_MEMBER_COLUMNS)


def ingest_archives(spark: SparkSession, root: str, out_root: str | None = None, precision: int = 3,
                    quarantine: str | None = None, staging: str | None = None,
                    curated: str | None = None) -> DataFrame:
    """Run the batch ingestion over the landing tables in ``root``; return outcomes.
    Quarantine, staging and curated data may have locations outside ``out_root``."""
    out = Locations(out_root or fresh_location(spark, "ingest"), quarantine, staging, curated)
    return ingest(spark, *_tables(spark, root), out, precision)


def failure_alerts(spark: SparkSession, root: str, out_root: str | None = None,
                   pipeline_name: str = integrity.DEFAULT_PIPELINE) -> DataFrame:
    """Run the ingestion and return its fatal-failure alerts."""
    outcomes = ingest(spark, *_tables(spark, root), out_root or fresh_location(spark, "ingest"), pipeline=pipeline_name)
    return integrity.failure_alerts(outcomes, pipeline_name)


def release_quarantined_archives(spark: SparkSession, root: str, out_root: str | None = None, precision: int = 3) -> DataFrame:
    """Ingest the archives as they were announced, without waiting for manifests, then
    release those whose manifest landed later; return how each of these fared."""
    arrivals, archives, manifests = _tables(spark, root)
    out_root = out_root or fresh_location(spark, "ingest")
    ingest(spark, arrivals, archives, manifests, out_root, precision, in_time=True)
    outcomes = release(spark, arrivals, manifests, out_root, precision).drop("manifest_landed_at")
    landed = manifests.select("bucket", "manifest_key", F.col("last_modified").alias("manifest_landed_at"))
    late = integrity.resolve_arrivals(arrivals).join(landed, ["bucket", "manifest_key"]).where("manifest_landed_at > first_arrived_at")
    waited = F.floor((F.unix_micros("manifest_landed_at") - F.unix_micros("first_arrived_at")) / 1_000_000)
    return late.join(outcomes, ["bucket", "key"]).select(
        "bucket", "key", "first_arrived_at", "manifest_landed_at", waited.alias("waited_s"), "state", "failure_reason",
        "file_count", "ping_count", (F.col("state") == "IngestionSucceeded").alias("released"))


def agency_outcome_report(spark: SparkSession, root: str) -> DataFrame:
    outcomes = ingest_archives(spark, root)
    return integrity.agency_outcome_report(outcomes, read_table(spark, root, "arrivals"))


def delivery_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Run the ingestion and list the agencies' days without curated pings."""
    return integrity.delivery_gaps(ingest_archives(spark, root))
