"""Declared schemas of the lake's tables and of the records geolake writes."""

from __future__ import annotations

from pyspark.sql import types as T

S, L, I, D, B = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.BooleanType()
TS, DT, BIN = T.TimestampType(), T.DateType(), T.BinaryType()


def struct(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


INTERSECTIONS = struct(("intersection_id", S), ("region", S), ("name", S), ("lat", D),
                       ("lon", D), ("lanes", I), ("signal_type", S))
PINGS = struct(("ping_id", L), ("device_id", S), ("intersection_id", S), ("region", S),
               ("lat", D), ("lon", D), ("event_ts", S), ("received_at", TS),
               ("speed_kmh", D), ("heading", I), ("source_key", S))
PING_LINES = struct(("path", S), ("line_no", L), ("line", S))
ARCHIVES = struct(("key", S), ("bucket", S), ("body", BIN), ("last_modified", TS))
MANIFESTS = struct(("manifest_key", S), ("bucket", S), ("body", BIN), ("last_modified", TS))
ARRIVALS = struct(("arrival_id", L), ("bucket", S), ("key", S), ("manifest_key", S),
                  ("arrived_at", TS))
ACCESS_LOG = struct(("event_id", L), ("event_ts", TS), ("principal", S), ("principal_type", S),
                    ("action", S), ("resource", S), ("context", T.MapType(S, S, True)))
POLICY_DOCS = struct(("doc_id", L), ("policy_id", S), ("layer", S), ("account_id", S),
                     ("captured_at", TS), ("canonical", B), ("document", S))
ROTATION_LOG = struct(("seq", L), ("secret_id", S), ("version", L), ("step", S),
                      ("status", I), ("event_ts", TS), ("detail", S))

TABLES = {
    "intersections": INTERSECTIONS, "pings": PINGS, "ping_lines": PING_LINES,
    "archives": ARCHIVES, "manifests": MANIFESTS, "arrivals": ARRIVALS,
    "access_log": ACCESS_LOG, "policy_docs": POLICY_DOCS, "rotation_log": ROTATION_LOG,
}

# Curated pings: the raw ping columns with rounded coordinates plus the UTC
# event date and hour used as partition columns.
CURATED = T.StructType(PINGS.fields + [T.StructField("event_date", DT, True),
                                       T.StructField("event_hour", I, True)])
CURATED_PARTITIONS = ["region", "event_date", "event_hour"]

HEATMAP = struct(("intersection_id", S), ("ping_count", L), ("centroid_lat", D),
                 ("centroid_lon", D))

# Typed fields of one JSON Lines ping.
PARSED_PING = struct(("ping_id", L), ("device_id", S), ("intersection_id", S), ("region", S),
                     ("lat", D), ("lon", D), ("event_ts", S), ("speed_kmh", D), ("heading", D))

CONDITION = T.StructType([T.StructField("test", S), T.StructField("key", S),
                          T.StructField("values", T.ArrayType(S))])
RULE = T.StructType([
    T.StructField("stmt_index", I), T.StructField("sid", S), T.StructField("effect", S),
    T.StructField("principals", T.ArrayType(S)), T.StructField("actions", T.ArrayType(S)),
    T.StructField("not_action", B), T.StructField("resources", T.ArrayType(S)),
    T.StructField("conditions", T.ArrayType(CONDITION)),
])

ALERT = struct(("bucket", S), ("key", S), ("subject", S), ("message", S), ("severity", S),
               ("pipeline", S), ("failure_mode", S))

# One row for each step that a quarantined archive went through.
LEDGER = struct(("bucket", S), ("key", S), ("quarantine_key", S), ("reason", S), ("expected_md5", S), ("computed_md5", S),
                ("status", S), ("pipeline", S), ("copied", B), ("metadata", T.MapType(S, S)), ("tags", T.MapType(S, S)),
                ("copy_verified", B))
