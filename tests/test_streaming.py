"""Streams stopped and restarted give the batch result, once per event."""

import os

import pytest
from pyspark.sql import functions as F

from geolake import schemas
from geolake.operators import curation
from geolake.sources.tables import read_table
from geolake.streaming import jobs


def _write_part(df, folder, name):
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, name))


def _stream(spark, folder, schema):
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", 1)
            .option("recursiveFileLookup", "true").parquet(folder))


def test_heatmap_stream_matches_batch(spark, sf001, scratch):
    pings = read_table(spark, sf001, "pings")
    incoming = os.path.join(scratch, "pings")
    for i, part in enumerate(pings.randomSplit([0.3, 0.3, 0.4], seed=3)):
        _write_part(part, incoming, f"part-{i}")
    out, ckpt = os.path.join(scratch, "heat"), os.path.join(scratch, "ckpt")
    got = jobs.heatmap_stream(spark, sf001, out, ckpt, source=_stream(spark, incoming, schemas.PINGS))
    want = curation.intersection_heatmap(pings)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0


def test_curate_stream_writes_each_row_once(spark, sf001, scratch):
    pings = read_table(spark, sf001, "pings").where(F.col("region").isin("harbor", "uplands"))
    incoming = os.path.join(scratch, "pings")
    a, b = pings.randomSplit([0.5, 0.5], seed=11)
    _write_part(a, incoming, "part-0")
    target, ckpt = os.path.join(scratch, "curated"), os.path.join(scratch, "ckpt")
    jobs.curate_pings_stream(spark, sf001, target, ckpt, source=_stream(spark, incoming, schemas.PINGS))
    _write_part(b, incoming, "part-1")
    got = jobs.curate_pings_stream(spark, sf001, target, ckpt, source=_stream(spark, incoming, schemas.PINGS))
    want = curation.curate(pings).select(*schemas.CURATED.fieldNames())
    assert got.count() == pings.count()
    assert got.exceptAll(want).count() == 0
    heat = spark.read.parquet(target + "_heatmap")
    assert heat.exceptAll(curation.intersection_heatmap(pings)).count() == 0


def test_batch_written_once_after_partial_write_and_replay(spark, sf0001, scratch):
    from geolake import sinks
    from geolake.plans import pings

    rows = pings.curated_rows(spark, sf0001)
    target = f"{scratch}/curated"
    ledger = sinks.BatchLedger(spark, f"{scratch}/curated_batches")
    # Batch 0 written cleanly; batch 1 interrupted after writing a part.
    assert sinks.write_batch_once(rows, target, 0, ledger)
    ledger.mark(1, "started")
    half = rows.where(F.pmod(F.col("ping_id"), F.lit(2)) == 0)
    sinks.write_curated(half, target, batch_id=1, replace=False)
    # The retry replaces batch 1's partitions; replaying batch 0 adds nothing.
    assert sinks.write_batch_once(rows, target, 1, ledger)
    assert not sinks.write_batch_once(rows, target, 0, ledger)
    table = sinks.read_curated(spark, target, batch_layout=True)
    n = rows.count()
    for batch in ("0", "1"):
        written = table.where(F.col("batch_id") == batch).drop("batch_id")
        assert written.count() == n
        assert written.exceptAll(rows).count() == 0 and rows.exceptAll(written).count() == 0
    assert ledger.states(1) == {"started", "written"}


def test_streams_read_tables_stored_as_folders(spark, sf0001, scratch):
    from geolake.plans import pings
    from geolake.streaming import jobs

    spark.read.parquet(f"{sf0001}/pings.parquet").repartition(3).write.parquet(f"{scratch}/pings.parquet")
    streamed = {tuple(r) for r in jobs.heatmap_stream(spark, scratch).collect()}
    assert streamed == {tuple(r) for r in pings.intersection_heatmap(spark, sf0001).collect()}
    # The same table stored as one file.
    assert {tuple(r) for r in jobs.heatmap_stream(spark, sf0001).collect()} == streamed


def test_progress_report_is_the_same_after_a_stop(spark, sf0001, scratch, monkeypatch):
    from geolake import sinks

    pings = read_table(spark, sf0001, "pings")
    incoming = os.path.join(scratch, "pings")
    for i, part in enumerate(pings.randomSplit([0.5, 0.5], seed=5)):
        _write_part(part, incoming, f"part-{i}")
    target, ckpt = os.path.join(scratch, "curated"), os.path.join(scratch, "ckpt")
    append, calls = sinks.append_records, []

    def stop_at_second(*args):
        calls.append(args)
        if len(calls) == 2:
            raise RuntimeError("stopped after the rows of the second batch were written")
        append(*args)

    monkeypatch.setattr(sinks, "append_records", stop_at_second)
    with pytest.raises(Exception, match="stopped after"):
        jobs.stream_progress_report(spark, sf0001, target, ckpt, source=_stream(spark, incoming, schemas.PINGS))
    got = jobs.stream_progress_report(spark, sf0001, target, ckpt, source=_stream(spark, incoming, schemas.PINGS))
    late = F.count_if(F.col("event_date") < F.to_date("received_at"))
    want = curation.curate(pings).groupBy(F.to_date("received_at").alias("batch_date")).agg(
        F.count("*").alias("rows_read"), F.count("*").alias("rows_written"), late.alias("late_rows"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_ingestion_stream_restarted_equals_batch(spark, sf0001, scratch):
    from geolake.plans import ingest

    arrivals = read_table(spark, sf0001, "arrivals").orderBy("arrived_at")
    incoming = os.path.join(scratch, "arrivals")
    first = arrivals.limit(arrivals.count() // 2)
    _write_part(first, incoming, "part-0")
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    jobs.ingest_archives_stream(spark, sf0001, out, ckpt, source=_stream(spark, incoming, schemas.ARRIVALS))
    _write_part(arrivals.exceptAll(first), incoming, "part-1")
    got = jobs.ingest_archives_stream(spark, sf0001, out, ckpt, source=_stream(spark, incoming, schemas.ARRIVALS))
    want = ingest.ingest_archives(spark, sf0001, f"{scratch}/batch")
    assert sorted(map(str, got.select(want.columns).collect())) == sorted(map(str, want.collect()))
    for table in ("curated_heatmap", "alerts"):
        streamed, batch = (spark.read.parquet(f"{scratch}/{o}/{table}").drop("batch_id") for o in ("out", "batch"))
        assert sorted(map(str, streamed.collect())) == sorted(map(str, batch.collect()))
