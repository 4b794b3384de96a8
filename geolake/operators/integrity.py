"""Archive integrity: pairing archives with manifests, checksum verdicts,
routing, quarantine ledgers, alerts and ingestion outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geolake import schemas
from geolake.functions.keys import agency_of, copy_source, derive_manifest_key
from geolake.sources.landing import digest_objects

DEFAULT_PIPELINE = "gps-ingest"
HEX32 = r"^[0-9a-f]{32}\z"


def derive_manifest_keys(arrivals: DataFrame) -> DataFrame:
    """Each notification's manifest key: the explicit value when given,
    else the key with its last extension replaced by '.manifest.json'."""
    explicit = F.col("manifest_key")
    return arrivals.select("arrival_id", "key",
                           F.coalesce(explicit, derive_manifest_key("key")).alias("manifest_key"),
                           explicit.isNull().alias("derived"))


def resolve_arrivals(arrivals: DataFrame) -> DataFrame:
    """One row per announced (bucket, key): the latest notification's
    manifest key (ties: larger arrival_id), derived from the key when that
    notification gives none; notification count; first and last arrival."""
    latest = F.max(F.struct("arrived_at", "arrival_id", "manifest_key")).alias("__latest")
    agg = arrivals.groupBy("bucket", "key").agg(
        latest, F.count(F.lit(1)).alias("notifications"),
        F.min("arrived_at").alias("first_arrived_at"), F.max("arrived_at").alias("last_arrived_at"))
    mk = F.coalesce(F.col("__latest.manifest_key"), derive_manifest_key("key"))
    return agg.select("bucket", "key", mk.alias("manifest_key"), "notifications",
                      "first_arrived_at", "last_arrived_at")


def duplicate_arrivals(arrivals: DataFrame) -> DataFrame:
    """Archives announced more than once, with the manifest keys given."""
    agg = arrivals.groupBy("bucket", "key").agg(
        F.count(F.lit(1)).alias("notifications"),
        F.min("arrived_at").alias("first_arrived_at"), F.max("arrived_at").alias("last_arrived_at"),
        F.array_sort(F.collect_set("manifest_key")).alias("manifest_keys"))
    return agg.where(F.col("notifications") >= 2)


def encode_copy_sources(arrivals: DataFrame) -> DataFrame:
    return arrivals.select("bucket", "key").distinct().withColumn(
        "copy_source", copy_source("bucket", "key"))


def check_manifests(scanned: DataFrame) -> DataFrame:
    """Digest-field verdict per scanned manifest: 'manifest_read_error',
    null (not an object: no verdict), 'manifest_missing_md5_field',
    'manifest_md5_not_hex' or 'ok', with the lower-cased digest when ok.
    Nothing is trimmed, so a trailing newline fails the hex test."""
    status = F.col("status")
    md5 = F.col("md5")
    lowered = F.lower(md5)
    check = (F.when(status.isin("too_large", "not_json"), "manifest_read_error")
             .when(status == "not_object", F.lit(None))
             .when(md5.isNull() | (md5 == ""), "manifest_missing_md5_field")
             .when(~lowered.rlike(HEX32), "manifest_md5_not_hex")
             .otherwise("ok"))
    return scanned.withColumn("md5_check", check).withColumn(
        "expected_md5", F.when(F.col("md5_check") == "ok", lowered).otherwise(F.lit("")))


def pair_manifests(arrivals: DataFrame, archives: DataFrame, manifests: DataFrame) -> DataFrame:
    """Each announced archive with its resolved manifest key and whether the
    manifest and the archive exist; no row is dropped for a missing one."""
    resolved = resolve_arrivals(arrivals)
    m = manifests.select("bucket", "manifest_key").distinct().withColumn("manifest_found", F.lit(True))
    a = archives.select("bucket", "key").distinct().withColumn("archive_found", F.lit(True))
    out = resolved.join(m, ["bucket", "manifest_key"], "left").join(a, ["bucket", "key"], "left")
    return out.select("bucket", "key", "manifest_key",
                      F.coalesce("manifest_found", F.lit(False)).alias("manifest_found"),
                      F.coalesce("archive_found", F.lit(False)).alias("archive_found"),
                      "notifications")


# So many keys of archives, some 20 MB, may be sent to every task.
MOST_SENT_KEYS = 200_000


def validate_archives(arrivals: DataFrame, archives: DataFrame, checked: DataFrame, in_time: bool = False) -> DataFrame:
    """One checksum verdict per announced archive; the first failure wins.

    Manifests are checked first, and only archives whose manifest passed are
    hashed. Bodies are hashed where they are read, so the joins move digests and
    sizes only, never a body. (Where the keys are too many to send to every task,
    picking archives would move bodies, which costs more than hashing them all.)
    With ``in_time``, manifests that landed after an archive's first notification
    don't count. ``failure_reason`` holds a stable code and ``failure_detail`` the
    free text; ``manifest_landed_at`` is the time of the manifest used.
    """
    resolved = resolve_arrivals(arrivals)
    m = checked.select("bucket", "manifest_key", F.lit(True).alias("__m_found"), "status",
                       "md5_check", "expected_md5", F.col("detail").alias("__m_detail"),
                       F.col("last_modified").alias("manifest_landed_at"))
    on = [resolved[c] == m[c] for c in ("bucket", "manifest_key")]
    if in_time:
        on.append(m["manifest_landed_at"] <= resolved["first_arrived_at"])
    paired = resolved.join(m, on, "left").drop(m["bucket"], m["manifest_key"]).checkpoint(eager=True)
    passed = paired.where("md5_check = 'ok'").select("bucket", "key")
    if passed.count() <= MOST_SENT_KEYS:
        archives = archives.join(F.broadcast(passed), ["bucket", "key"], "left_semi")
    hashed = digest_objects(archives).select(
        "bucket", "key", F.col("md5").alias("__computed"), F.col("size_bytes").alias("__size"),
        F.lit(True).alias("__a_found"))
    v = paired.join(hashed, ["bucket", "key"], "left")
    check = F.col("md5_check")
    reason = (F.when(F.col("__m_found").isNull(), "manifest_read_error")
              .when(check == "manifest_read_error", "manifest_read_error")
              .when(F.col("status") == "not_object", F.lit(None))
              .when(check != "ok", check)
              .when(F.col("__a_found").isNull(), "object_read_error")
              .when(F.col("__computed") != F.col("expected_md5"), "checksum_mismatch")
              .otherwise(F.lit("")))
    detail = (F.when(F.col("__m_found").isNull(),
                     F.concat(F.lit("manifest not found: "), F.col("manifest_key")))
              .when(check == "manifest_read_error", F.col("__m_detail"))
              .when(F.col("status") == "not_object", F.col("__m_detail"))
              .when(check == "ok", F.when(F.col("__a_found").isNull(),
                                          F.concat(F.lit("object not found: "), F.col("key")))))
    v = v.withColumns({"failure_reason": reason, "failure_detail": detail})
    has_verdict = F.col("failure_reason").isNotNull()
    real = F.col("failure_reason").isin("", "checksum_mismatch")

    def verdict(value):
        return F.when(has_verdict, value)

    return v.select(
        "bucket", "key", "manifest_key",
        verdict(F.col("failure_reason") == "").alias("checksum_valid"),
        verdict(F.when(real, F.col("__computed")).otherwise(F.lit(""))).alias("computed_md5"),
        verdict(F.when(real, F.col("expected_md5")).otherwise(F.lit(""))).alias("expected_md5"),
        verdict(F.when(real, F.col("__size")).otherwise(F.lit(0).cast("bigint"))).alias("size_bytes"),
        verdict(copy_source("bucket", "key")).alias("copy_source"),
        "failure_reason", "failure_detail", "manifest_landed_at")


def route_archives(validated: DataFrame) -> DataFrame:
    """'extract' for a true verdict, 'quarantine' for a false one, 'fatal'
    when there is no verdict."""
    valid = F.col("checksum_valid")
    route = F.when(valid.eqNullSafe(True), "extract").when(valid.eqNullSafe(False), "quarantine") \
        .otherwise("fatal")
    return validated.select("bucket", "key", route.alias("route"))


def location(bucket="bucket", key="key"):
    return F.concat(F.lit("s3://"), F.col(bucket), F.lit("/"), F.col(key))


def quarantine_alerts(validated: DataFrame, pipeline: str = DEFAULT_PIPELINE) -> DataFrame:
    """One warning alert per archive with a false verdict."""
    rejected = validated.where(F.col("checksum_valid").eqNullSafe(False))
    message = F.format_string("File %s quarantined. Reason: %s. Expected MD5 %s, computed %s.",
                              location(), F.col("failure_reason"), F.col("expected_md5"),
                              F.col("computed_md5"))
    return rejected.select("bucket", "key", F.lit("Ping ingest quarantined").alias("subject"),
                           message.alias("message"), F.lit("warning").alias("severity"),
                           F.lit(pipeline).alias("pipeline"),
                           F.lit("quarantine").alias("failure_mode"))


def failure_alerts(outcomes: DataFrame, pipeline: str = DEFAULT_PIPELINE) -> DataFrame:
    """One error alert per archive whose ingestion failed fatally."""
    failed = outcomes.where(F.col("state") == "IngestionFailed")
    loc = location()
    message = F.concat(F.lit("Ingest failed for "), loc, F.lit(". Error: "),
                       F.coalesce(F.col("error"), F.lit("unknown")), F.lit("."))
    return failed.select("bucket", "key", loc.alias("location"),
                         F.lit("Ping ingest FAILED").alias("subject"), message.alias("message"),
                         F.lit("error").alias("severity"), F.lit(pipeline).alias("pipeline"),
                         F.lit("fatal").alias("failure_mode"))


def quarantine_ledger(validated: DataFrame, copies: DataFrame, pipeline: str = DEFAULT_PIPELINE) -> DataFrame:
    """Ledger rows for archives with a false verdict, with the metadata and tags of
    their copies. ``copies`` comes from ``verify_copies``; ``copied`` tells whether
    there was a body to copy."""
    rejected = validated.where(F.col("checksum_valid").eqNullSafe(False))
    out = rejected.join(copies.select("bucket", "key", "original_md5", "copy_verified"), ["bucket", "key"], "left")
    metadata = F.create_map(F.lit("quarantine-reason"), F.col("failure_reason"), F.lit("expected-md5"), F.col("expected_md5"),
                            F.lit("computed-md5"), F.col("computed_md5"))
    tags = F.create_map(F.lit("status"), F.lit("quarantined"), F.lit("pipeline"), F.lit(pipeline))
    return out.select("bucket", "key", F.col("key").alias("quarantine_key"), F.col("failure_reason").alias("reason"),
                      "expected_md5", "computed_md5", F.lit("quarantined").alias("status"), F.lit(pipeline).alias("pipeline"),
                      F.col("original_md5").isNotNull().alias("copied"), metadata.alias("metadata"), tags.alias("tags"),
                      F.coalesce("copy_verified", F.lit(False)).alias("copy_verified"))


def released(outcomes: DataFrame, pipeline: str = DEFAULT_PIPELINE) -> DataFrame:
    """Ledger rows for archives that passed validation when they were tried again:
    'released' if they were ingested, else still 'quarantined', for that failure."""
    tried = outcomes.where("state != 'ChecksumFailed'")
    status = F.when(F.col("error").isNull(), "released").otherwise("quarantined")
    values = {"bucket": F.col("bucket"), "key": F.col("key"), "quarantine_key": F.col("key"), "reason": F.coalesce("error", F.lit("")),
              "status": status, "pipeline": F.lit(pipeline), "copied": F.lit(True), "copy_verified": F.lit(True)}
    return tried.select(*[values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in schemas.LEDGER])


def verify_copies(rejected: DataFrame, originals: DataFrame, copies: DataFrame) -> DataFrame:
    """Compare every rejected archive's copy with its original body.

    ``originals`` and ``copies`` hold (bucket, key, md5, size_bytes), the copies as
    read back from where they lie. ``copy_verified`` is true if both exist and agree
    in both, else false, never null."""
    original = originals.select("bucket", "key", F.col("md5").alias("original_md5"), "size_bytes")
    copy = copies.select("bucket", "key", F.col("md5").alias("copy_md5"), F.col("size_bytes").alias("__copied"))
    both = rejected.select("bucket", "key").join(original, ["bucket", "key"], "left").join(copy, ["bucket", "key"], "left")
    same = (F.col("original_md5") == F.col("copy_md5")) & (F.col("size_bytes") == F.col("__copied"))
    return both.select("bucket", "key", "original_md5", F.when(F.col("original_md5").isNotNull(), F.col("copy_md5")).alias("copy_md5"),
                       "size_bytes", F.coalesce(same, F.lit(False)).alias("copy_verified"))


def extraction_prefix(key="key"):
    """'staging/' + the key without its last extension + '/'."""
    k = F.col(key)
    stem = F.when(k.rlike(r"\.[^/]*\z"), F.regexp_replace(k, r"\.[^./]*\z", "")).otherwise(k)
    return F.concat(F.lit("staging/"), stem, F.lit("/"))


def outcome_for(validated: DataFrame, extracted_status: DataFrame, ping_counts: DataFrame) -> DataFrame:
    """Final state per archive.

    ``extracted_status`` holds (bucket, key, extract_ok, file_count) for
    archives that went to extraction; ``ping_counts`` (bucket, key,
    ping_count) the curated rows made from each.
    """
    v = validated.join(extracted_status, ["bucket", "key"], "left") \
        .join(ping_counts, ["bucket", "key"], "left")
    valid = F.col("checksum_valid")
    state = (F.when(valid.eqNullSafe(False), "ChecksumFailed")
             .when(valid.isNull(), "IngestionFailed")
             .when(F.col("extract_ok").eqNullSafe(True), "IngestionSucceeded")
             .otherwise("IngestionFailed"))
    error = F.when(state == "ChecksumFailed", "ChecksumMismatch") \
        .when(state == "IngestionFailed", "IngestionFailed")
    ok = state == "IngestionSucceeded"
    return v.select("bucket", "key", state.alias("state"), error.alias("error"),
                    "checksum_valid", "failure_reason",
                    F.when(ok, F.col("file_count")).alias("file_count"),
                    F.when(ok, F.coalesce(F.col("ping_count"), F.lit(0).cast("bigint"))).alias("ping_count"))


def agency_outcome_report(outcomes: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Daily outcome counts per delivering agency (by first arrival day)."""
    from geolake.functions.timeparse import utc_date
    first = arrivals.groupBy("bucket", "key").agg(F.min("arrived_at").alias("first_arrived_at"))
    df = outcomes.join(first, ["bucket", "key"], "left").select(
        agency_of("key").alias("agency"), utc_date("first_arrived_at").alias("arrival_day"), "state")
    agg = df.groupBy("agency", "arrival_day").agg(
        F.count(F.lit(1)).alias("archives"),
        F.count(F.when(F.col("state") == "IngestionSucceeded", True)).alias("succeeded"),
        F.count(F.when(F.col("state") == "ChecksumFailed", True)).alias("checksum_failed"),
        F.count(F.when(F.col("state") == "IngestionFailed", True)).alias("ingestion_failed"))
    return agg.withColumn("quarantined_share", F.col("checksum_failed") / F.col("archives"))


def delivery_gaps(outcomes: DataFrame) -> DataFrame:
    """Days for which an agency has no pings in the curated data, with what became of
    the archives it announced for them.

    Agency and day come from the archive's key (``agency/yyyy-mm-dd/...``); keys without
    a real date are left out. Every agency is checked for every day from the first to
    the last that any agency has an archive for.
    """
    parts = [F.regexp_extract("key", "^([^/]*)/([0-9]{4}-[0-9]{2}-[0-9]{2})/", i) for i in (1, 2)]
    fed = outcomes.select(parts[0].alias("agency"), F.try_to_date(parts[1], "yyyy-MM-dd").alias("feed_date"), "state", "ping_count").where(
        "feed_date is not null")
    days = fed.groupBy("agency", "feed_date").agg(
        F.count("*").alias("announced"), F.count_if(F.col("state") == "ChecksumFailed").alias("checksum_failed"),
        F.count_if(F.col("state") == "IngestionFailed").alias("ingestion_failed"),
        F.count_if((F.col("state") == "IngestionSucceeded") & (F.col("ping_count") > 0)).alias("delivered")).checkpoint(eager=True)
    first, last = days.agg(F.min("feed_date"), F.max("feed_date")).first()
    calendar = days.select("agency").distinct().withColumn("feed_date", F.explode(F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"))))
    return calendar.join(days, ["agency", "feed_date"], "left").na.fill(0).where("delivered = 0").drop("delivered")
