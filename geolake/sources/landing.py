"""Landed objects: archives, manifests and landing notifications."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geolake.functions.jsondoc import decode_manifest_col

# Manifests larger than this are a read error; exactly this size passes.
MANIFEST_MAX_BYTES = 1 << 20


def scan_landing(arrivals: DataFrame, archives: DataFrame) -> DataFrame:
    """Every (bucket, key) announced or landed, with its size when landed.

    Keys are compared exactly; names starting with '_' or '.', empty bodies
    and unusual characters are listed like any other object.
    """
    announced = arrivals.select("bucket", "key").distinct().withColumn("announced", F.lit(True))
    found = archives.select("bucket", "key", F.octet_length("body").cast("bigint").alias("size_bytes"),
                            "last_modified").withColumn("found", F.lit(True))
    both = announced.join(found, ["bucket", "key"], "full_outer")
    return both.select("bucket", "key", F.coalesce("announced", F.lit(False)).alias("announced"),
                       F.coalesce("found", F.lit(False)).alias("found"),
                       "size_bytes", "last_modified")


def scan_manifests(manifests: DataFrame, max_bytes: int = MANIFEST_MAX_BYTES) -> DataFrame:
    """Size, status and typed fields of every manifest object.

    The size is checked before the body is decoded: bodies over
    ``max_bytes`` are never handed to the decoder.
    """
    size = F.octet_length("body").cast("bigint")
    readable = F.when(size <= max_bytes, F.col("body"))
    out = manifests.select("bucket", "manifest_key", "last_modified", size.alias("size_bytes"),
                           decode_manifest_col(readable).alias("__m"))
    too_large = F.col("size_bytes") > max_bytes
    return out.select(
        "bucket", "manifest_key", "size_bytes",
        F.when(too_large, "too_large").otherwise(F.col("__m.status")).alias("status"),
        F.col("__m.md5_type").alias("md5_type"), F.col("__m.md5").alias("md5"),
        F.col("__m.source_agency").alias("source_agency"),
        F.col("__m.record_count").alias("record_count"),
        F.when(too_large, F.format_string("manifest is %d bytes, over the %d byte cap",
                                          F.col("size_bytes"), F.lit(max_bytes)))
        .otherwise(F.col("__m.detail")).alias("detail"), "last_modified")


def digest_objects(objects: DataFrame, body: str = "body") -> DataFrame:
    """Lowercase hex MD5 and byte count of each object body, in the JVM. Objects
    that no column can hold are hashed in storage, by ``objects.digest_stored``."""
    return objects.withColumns({"md5": F.md5(F.col(body)),
                                "size_bytes": F.octet_length(F.col(body)).cast("bigint")})
