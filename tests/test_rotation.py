"""Rotation-log audits on a log built here."""

from datetime import datetime, timedelta

from geolake import schemas
from geolake.operators import rotation

T0 = datetime(2026, 3, 1)


def log(spark):
    steps = [
        # secret s: v0 clean; v1 promoted after a failed test, promoted twice,
        # revocation failed; v2 clean, revocation answered 404.
        ("s", 0, "create", 201), ("s", 0, "test", 200), ("s", 0, "finish", 200),
        ("s", 1, "create", 201), ("s", 1, "test", 401), ("s", 1, "finish", 200),
        ("s", 1, "finish", 200), ("s", 1, "revoke", 500),
        ("s", 2, "test", 200), ("s", 2, "finish", 200), ("s", 2, "revoke", 404),
        ("t", 0, "create", 201), ("t", 0, "test", 401),
    ]
    rows = [(i, s, v, step, status, T0 + timedelta(minutes=i), None)
            for i, (s, v, step, status) in enumerate(steps)]
    return spark.createDataFrame(rows, schemas.ROTATION_LOG)


def test_labels(spark):
    got = sorted((r["seq"], r["label"]) for r in rotation.audit_rotations(log(spark)).collect())
    assert got == [(2, "ok"), (5, "promoted_unverified"), (6, "repeat"), (9, "ok")]


def test_unrevoked(spark):
    got = [(r["secret_id"], r["version"], r["predecessor_version"])
           for r in rotation.unrevoked_keys(log(spark)).collect()]
    assert got == [("s", 1, 0)]


def test_status(spark):
    got = {r["secret_id"]: r for r in rotation.rotation_status(log(spark)).collect()}
    s, t = got["s"], got["t"]
    assert (s["current_version"], s["promotions"], s["failed_tests"], s["unverified"],
            s["repeats"], s["unrevoked"]) == (2, 3, 1, 1, 1, 1)
    assert (t["current_version"], t["promotions"], t["failed_tests"]) == (None, 0, 1)
