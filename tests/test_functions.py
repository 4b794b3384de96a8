"""Column expressions on small rows built here, including odd ones."""

from datetime import date, datetime, timezone
from urllib.parse import quote

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from geolake.functions.coords import round_coordinate, zorder_key
from geolake.functions.keys import copy_source, derive_manifest_key, normalise_principal, salt
from geolake.functions.timeparse import parse_event_time, utc_date, utc_hour


def test_rounding_is_half_away_from_zero_on_decimal_text(spark):
    df = spark.createDataFrame([(40.7125,), (-73.9855,), (0.5005,), (-0.0004,), (None,), (2.675,)], "x double")
    got = [r[0] for r in df.select(round_coordinate("x", 3)).collect()]
    assert got == [40.713, -73.986, 0.501, 0.0, None, 2.675]
    assert str(got[3]) == "0.0"


def test_rounding_twice_equals_rounding_once(spark):
    df = spark.createDataFrame([(v,) for v in (41.5734374, -80.1973377, 0.0005, 1e-9, 89.99951)], "x double")
    once = df.select(round_coordinate("x", 3).alias("x"))
    twice = once.select(round_coordinate("x", 3).alias("x"))
    assert once.collect() == twice.collect()


EVENT_TIMES = [
    ("2026-03-01T23:30:00-05:00", datetime(2026, 3, 2, 4, 30), date(2026, 3, 2), 4),
    ("2026-03-01T12:00:00Z", datetime(2026, 3, 1, 12), date(2026, 3, 1), 12),
    ("2026-03-01T12:00:00.123456789+00:00", datetime(2026, 3, 1, 12, 0, 0, 123456), date(2026, 3, 1), 12),
    ("2026-03-01 00:15:00", datetime(2026, 3, 1, 0, 15), date(2026, 3, 1), 0),
    ("2026-03-01T00:15:00.5", datetime(2026, 3, 1, 0, 15, 0, 500000), date(2026, 3, 1), 0),
    ("2026-02-30T01:00:00Z", None, None, None),
    ("2026-03-07T25:61:00Z", None, None, None),
    ("03/07/2026 10:15", None, None, None),
    ("", None, None, None),
    ("1772323200000", None, None, None),
    ("yesterday", None, None, None),
    ("2026-03-01T12:00:00Z\n", None, None, None),
    ("2026-03-01  12:00:00", None, None, None),
    (None, None, None, None),
]


def test_event_time_parsing(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(t,) for t, *_ in EVENT_TIMES], "s string")
        t = parse_event_time("s")
        rows = df.select(F.unix_micros(t).alias("us"), utc_date(t).alias("d"), utc_hour(t).alias("h")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    for (text, when, day, hour), row in zip(EVENT_TIMES, rows):
        if when is None:
            assert row["us"] is None and row["d"] is None and row["h"] is None, text
        else:
            expected = int(when.replace(tzinfo=timezone.utc).timestamp() * 1_000_000)
            assert (row["us"], row["d"], row["h"]) == (expected, day, hour), text


KEY_TEXT = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), min_size=0, max_size=30)


@settings(max_examples=60, deadline=None)
@given(st.lists(KEY_TEXT, min_size=1, max_size=20))
def test_copy_source_equals_percent_encoding(spark, keys):
    df = spark.createDataFrame([("bkt", k) for k in keys], "bucket string, key string")
    got = [r[0] for r in df.select(copy_source("bucket", "key")).collect()]
    assert got == ["bkt/" + quote(k, safe="/~") for k in keys]


def test_copy_source_examples(spark):
    df = spark.createDataFrame([("b", "n/r&d 50%.zip"),
                                ("b", "a+b~c*d/relevé.zip")], "bucket string, key string")
    got = [r[0] for r in df.select(copy_source("bucket", "key")).collect()]
    assert got[0].endswith("n/r%26d%2050%25.zip")
    assert got[1] == "b/a%2Bb~c%2Ad/relev%C3%A9.zip"


def test_manifest_key_derivation(spark):
    cases = [("a/b/feed-1.zip", "a/b/feed-1.manifest.json"),
             ("a/b/FEED-1.ZIP", "a/b/FEED-1.manifest.json"),
             ("a/b.d/feed", "a/b.d/feed.manifest.json"),
             ("a/b/feed.tar.gz", "a/b/feed.tar.manifest.json"),
             ("a/b/_partial.zip", "a/b/_partial.manifest.json")]
    df = spark.createDataFrame([(k,) for k, _ in cases], "key string")
    assert [r[0] for r in df.select(derive_manifest_key("key")).collect()] == [v for _, v in cases]


def test_salt_is_repeatable_and_in_range(spark):
    df = spark.range(0, 200_000).withColumn("s", salt("id", 64))
    stats = df.groupBy("s").count().collect()
    assert all(0 <= r["s"] < 64 for r in stats) and len(stats) == 64
    expected = 200_000 / 64
    assert all(0.9 * expected <= r["count"] <= 1.1 * expected for r in stats)
    again = spark.range(0, 200_000).withColumn("s", salt("id", 64))
    assert df.exceptAll(again).count() == 0


def test_principal_normalisation(spark):
    df = spark.createDataFrame([("arn:cloud:sts::1:assumed-role/R/S",), ("arn:cloud:iam::1:role/R",),
                                ("arn:cloud:iam::1:root",)], "p string")
    got = [r[0] for r in df.select(normalise_principal("p")).collect()]
    assert got == ["arn:cloud:iam::1:role/R", "arn:cloud:iam::1:role/R", "arn:cloud:iam::1:root"]


def test_zorder_keeps_neighbours_close(spark):
    df = spark.createDataFrame([(41.40, -80.30), (41.4001, -80.3001), (-41.0, 80.0), (None, 1.0)],
                               "lat double, lon double")
    z = [r[0] for r in df.select(zorder_key("lat", "lon", 20)).collect()]
    assert z[3] is None
    assert abs(z[0] - z[1]) < abs(z[0] - z[2])
