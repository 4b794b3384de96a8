"""Audits of the secret-rotation log: promotions, tests and revocations.

A step succeeded when its status is below 300. Rows of one
(secret_id, version) are ordered by event time, then log sequence; the
windows below are keyed by secret (and version), which bounds each group by
one secret's history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F



def _ok():
    return F.col("status") < 300


def _order():
    return [F.col("event_ts").asc(), F.col("seq").asc()]


def audit_rotations(log: DataFrame) -> DataFrame:
    """Label each succeeded 'finish': 'repeat' after an earlier succeeded
    finish of the same version, else 'ok' after an earlier succeeded test,
    else 'promoted_unverified'."""
    before = Window.partitionBy("secret_id", "version").orderBy(*_order()) \
        .rowsBetween(Window.unboundedPreceding, -1)
    finish_ok = (F.col("step") == "finish") & _ok()
    test_ok = (F.col("step") == "test") & _ok()
    df = log.withColumns({
        "__prior_finish": F.max(F.when(finish_ok, 1).otherwise(0)).over(before),
        "__prior_test": F.max(F.when(test_ok, 1).otherwise(0)).over(before),
    })
    label = F.when(F.col("__prior_finish") == 1, "repeat").when(F.col("__prior_test") == 1, "ok") \
        .otherwise("promoted_unverified")
    return df.where(finish_ok).select("seq", "secret_id", "version", "event_ts", label.alias("label"))


def promotions(log: DataFrame) -> DataFrame:
    """The first succeeded 'finish' of each (secret_id, version)."""
    first = F.min(F.struct("event_ts", "seq")).alias("__p")
    p = log.where((F.col("step") == "finish") & _ok()).groupBy("secret_id", "version").agg(first)
    return p.select("secret_id", "version", F.col("__p.event_ts").alias("promoted_at"),
                    F.col("__p.seq").alias("seq"))


def unrevoked_keys(log: DataFrame) -> DataFrame:
    """Promotions with a predecessor whose version has no revoke answered
    below 300 or with 404."""
    p = promotions(log)
    w = Window.partitionBy("secret_id").orderBy("promoted_at", "seq")
    p = p.withColumn("predecessor_version", F.lag("version").over(w))
    revoked = log.where((F.col("step") == "revoke") & (_ok() | (F.col("status") == 404))) \
        .select("secret_id", "version").distinct()
    return p.where(F.col("predecessor_version").isNotNull()) \
        .join(revoked, ["secret_id", "version"], "left_anti") \
        .select("secret_id", "version", "predecessor_version", "promoted_at")


def rotation_status(log: DataFrame) -> DataFrame:
    """Per secret: current version, its promotion time and fault counts."""
    secrets = log.groupBy("secret_id").agg(
        F.count(F.when((F.col("step") == "test") & (F.col("status") >= 300), True)).alias("failed_tests"))
    p = promotions(log).groupBy("secret_id").agg(
        F.max(F.struct("promoted_at", "seq", "version")).alias("__cur"),
        F.count(F.lit(1)).alias("promotions"))
    labels = audit_rotations(log).groupBy("secret_id").agg(
        F.count(F.when(F.col("label") == "promoted_unverified", True)).alias("unverified"),
        F.count(F.when(F.col("label") == "repeat", True)).alias("repeats"))
    unrev = unrevoked_keys(log).groupBy("secret_id").agg(F.count(F.lit(1)).alias("unrevoked"))
    out = secrets.join(p, "secret_id", "left").join(labels, "secret_id", "left") \
        .join(unrev, "secret_id", "left")
    zero = F.lit(0).cast("bigint")
    return out.select("secret_id", F.col("__cur.version").alias("current_version"),
                      F.col("__cur.promoted_at").alias("promoted_at"),
                      F.coalesce("promotions", zero).alias("promotions"),
                      F.col("failed_tests"),
                      F.coalesce("unverified", zero).alias("unverified"),
                      F.coalesce("repeats", zero).alias("repeats"),
                      F.coalesce("unrevoked", zero).alias("unrevoked"))
