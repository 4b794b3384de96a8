"""Physical layout of curated tables. All pings are made up."""

import random
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from geolake import schemas, sinks
from geolake.operators import layout

T0 = datetime(2026, 3, 1, 12, 0)


@pytest.fixture(scope="module")
def rows(spark):
    """One large partition, small ones, and regions that are empty, missing or look like numbers."""
    rng = random.Random(4)
    regions = ["harbor"] * 3000 + ["", None, "007", "a/b=c"] * 5
    data = [(i, "d", "X", region, round(rng.uniform(41, 42), 3), round(rng.uniform(-81, -80), 3), "2026-03-01T12:00:00Z", T0, 1.0, 0, "k",
             date(2026, 3, 1), 12) for i, region in enumerate(regions)]
    return spark.createDataFrame(data, schemas.CURATED)


def same(a, b):
    assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def files_in_box(path):
    """Data files whose statistics say that they may hold a row in a small box."""
    hits = total = 0
    for file in Path(path).rglob("*.parquet"):
        meta = pq.read_metadata(file)
        names = meta.schema.names
        total += 1
        spans = [[meta.row_group(g).column(names.index(c)).statistics for g in range(meta.num_row_groups)] for c in ("lat", "lon")]
        hits += any(a.min <= 41.3 and a.max >= 41.25 and b.min <= -80.7 and b.max >= -80.75 for a, b in zip(*spans, strict=True))
    return hits, total


def test_box_filters_read_few_files_of_a_clustered_table(spark, rows, scratch):
    layout.write_clustered(rows, f"{scratch}/clustered", max_records=50)
    rows.repartition(8).write.option("maxRecordsPerFile", 50).partitionBy(*layout.PARTITIONS).parquet(f"{scratch}/plain")
    (hits, total), (plain_hits, plain_total) = files_in_box(f"{scratch}/clustered"), files_in_box(f"{scratch}/plain")
    assert total >= 60 and plain_total >= 60
    assert hits <= total / 8 and plain_hits >= plain_total / 2
    same(sinks.read_curated(spark, f"{scratch}/clustered"), rows)


def test_compaction_fills_files_and_keeps_rows(spark, rows, scratch):
    for part in range(5):
        sinks.write_curated(rows.where(F.col("ping_id") % 5 == part), f"{scratch}/appended")
    before = {tuple(r[:3]): r for r in layout.file_layout(spark, f"{scratch}/appended").collect()}
    assert before["harbor", date(2026, 3, 1), 12].file_count == 5 and not before["007", date(2026, 3, 1), 12].layout_ok
    layout.compact(spark, f"{scratch}/appended", f"{scratch}/compacted", max_records=1000)
    same(sinks.read_curated(spark, f"{scratch}/compacted"), rows)
    after = {r.region: (r.file_count, r.row_count, r.max_file_rows, r.layout_ok) for r in layout.file_layout(spark, f"{scratch}/compacted", 1000).collect()}
    assert after == {"harbor": (3, 3000, 1000, True)} | dict.fromkeys(["", None, "007", "a/b=c"], (1, 5, 5, True))


@pytest.fixture()
def unsized(spark):
    """Spark takes no table for small by itself, as when it can't tell its size."""
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")
    yield
    spark.conf.set(key, before)


def row_shuffles(df):
    """How often the plan deals out rows with a ping id."""
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    joins = df._jdf.queryExecution().executedPlan().toString().count("SortMergeJoin")
    return plan.count("RepartitionByExpression") + joins


def test_planning_writers_moves_rows_once(spark, rows, unsized):
    planned = sinks.plan_writers(rows, layout.PARTITIONS, 700)
    assert row_shuffles(planned) == 1
    same(planned, rows)


def test_finding_slots_moves_no_rows(spark, rows, scratch, unsized):
    sinks.write_curated(rows, f"{scratch}/table", max_records=700)
    slots = layout.file_slots(sinks.read_curated(spark, f"{scratch}/table"), 1000)
    assert row_shuffles(slots) == 0
    assert {(r.region, r["__slot"]): r["count"] for r in slots.groupBy("region", "__slot").count().collect()} == \
        {("harbor", i): 1000 for i in range(3)} | {(r, 0): 5 for r in ("", None, "007", "a/b=c")}


def test_no_file_is_over_the_cap(spark, rows, scratch):
    sinks.write_curated(rows, f"{scratch}/capped", max_records=700)
    found = layout.file_layout(spark, f"{scratch}/capped", 700).collect()
    assert all(r.layout_ok for r in found) and sum(r.row_count for r in found) == 3020
    assert not next(r for r in layout.file_layout(spark, f"{scratch}/capped", 500).collect() if r.region == "harbor").layout_ok
