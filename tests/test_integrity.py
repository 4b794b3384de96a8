"""Checksum verdicts, extraction and ingestion on archives built here."""

import hashlib
import io
import zipfile
from contextlib import suppress
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from geolake import schemas, sinks
from geolake.operators import integrity
from geolake.plans import ingest as ingest_plan
from geolake.sources import landing

BODY_A = b'{"ping_id": 7}\n' * 300
BODY_B = bytes(range(250)) * 2
T0 = datetime(2026, 3, 1, 8, 0)


def zip_of(members: dict) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for name, data in members.items():
            zf.writestr(name, data)
    return buf.getvalue()


def manifest(md5) -> bytes:
    import json
    return json.dumps({"md5": md5, "sourceAgency": "a", "recordCount": 2}).encode()


def md5(b: bytes) -> str:
    return hashlib.md5(b).hexdigest()


# Made up for the test: JSON Lines pings inside a ZIP, one line corrupt.
GOOD_ZIP = zip_of({"pings/": b"",
                   "pings/part-0000.jsonl": b'{"ping_id": 1, "device_id": "d", "intersection_id": "X-1", '
                                            b'"region": "r", "lat": 40.7125, "lon": "-73.9855", '
                                            b'"event_ts": "2026-03-01T23:30:00-05:00"}\n\n{bad\n',
                   "pings/part-0001.jsonl": b'{"ping_id": 2, "lat": 1.0, "lon": 2.0}'})
ESCAPING_ZIP = zip_of({"../../escape.jsonl": b'{"ping_id": 3}\n'})
CORRUPT_ZIP = b"PK\x03\x04 not really a zip"

CASES = {
    # key: (body, manifest body, expected reason, expected size)
    "n/match.zip": (BODY_A, manifest(md5(BODY_A)), "", len(BODY_A)),
    "n/other digest.zip": (BODY_A, manifest("0" * 31 + "1"), "checksum_mismatch", len(BODY_A)),
    "n/no-hex.zip": (BODY_A, manifest("zz" * 16), "manifest_md5_not_hex", 0),
    "n/r&d 50%+x?.zip": (BODY_B, manifest(md5(BODY_B)), "", 500),
    "e/upper.zip": (BODY_B, manifest(md5(BODY_B).upper()), "", 500),
    "e/newline.zip": (BODY_B, manifest(md5(BODY_B) + "\n"), "manifest_md5_not_hex", 0),
    "e/leading-blank.zip": (BODY_B, manifest(" " + md5(BODY_B)), "manifest_md5_not_hex", 0),
    "e/numeric.zip": (BODY_B, b'{"md5": 12}', "manifest_missing_md5_field", 0),
    "e/empty-md5.zip": (BODY_B, b'{"md5": ""}', "manifest_missing_md5_field", 0),
    "e/list-md5.zip": (BODY_B, b'{"md5": ["a"]}', "manifest_missing_md5_field", 0),
    "e/array.zip": (BODY_B, b"[1]", None, None),
    "e/null.zip": (BODY_B, b"null", None, None),
    "e/not-json.zip": (BODY_B, b"{bad", "manifest_read_error", 0),
    "e/trailing-text.zip": (BODY_B, manifest(md5(BODY_B)) + b" x", "manifest_read_error", 0),
    "e/not-utf8.zip": (BODY_B, b'{"md5": "\xff"}', "manifest_read_error", 0),
    "e/repeated-key.zip": (BODY_B, b'{"md5": "x", "md5": "' + md5(BODY_B).encode() + b'"}', "", 500),
    "e/exact-cap.zip": (BODY_B, manifest(md5(BODY_B)) + b" " * (1048576 - len(manifest(md5(BODY_B)))), "", 500),
    "e/over-cap.zip": (BODY_B, manifest(md5(BODY_B)) + b" " * (1048577 - len(manifest(md5(BODY_B)))),
                       "manifest_read_error", 0),
    "e/no-manifest.zip": (BODY_B, None, "manifest_read_error", 0),
    "e/no-body.zip": (None, manifest(md5(BODY_B)), "object_read_error", 0),
    "e/no-body-bad-manifest.zip": (None, b"{bad", "manifest_read_error", 0),
    "z/good.zip": (GOOD_ZIP, manifest(md5(GOOD_ZIP)), "", len(GOOD_ZIP)),
    "z/escape.zip": (ESCAPING_ZIP, manifest(md5(ESCAPING_ZIP)), "", len(ESCAPING_ZIP)),
    "z/corrupt.zip": (CORRUPT_ZIP, manifest(md5(CORRUPT_ZIP)), "", len(CORRUPT_ZIP)),
    "z/empty.zip": (b"", manifest(md5(b"")), "", 0),
}


@pytest.fixture(scope="module")
def landing_tables(spark):
    arrivals, archives, manifests = [], [], []
    for i, (key, (body, mbody, _, _)) in enumerate(CASES.items()):
        arrivals.append((i, "landing", key, None, T0))
        if body is not None:
            archives.append((key, "landing", bytearray(body), T0))
        if mbody is not None:
            manifests.append((integrity_manifest_key(key), "landing", bytearray(mbody), T0))
    # A repeated notification naming the manifest explicitly.
    arrivals.append((1000, "landing", "n/match.zip",
                     "n/match.manifest.json", T0))
    return (spark.createDataFrame(arrivals, schemas.ARRIVALS),
            spark.createDataFrame(archives, schemas.ARCHIVES),
            spark.createDataFrame(manifests, schemas.MANIFESTS))


def integrity_manifest_key(key: str) -> str:
    stem = key.rsplit(".", 1)[0]
    return stem + ".manifest.json"


def test_every_verdict(landing_tables):
    v = {r["key"]: r for r in ingest_plan.validated(*landing_tables).collect()}
    assert len(v) == len(CASES)
    for key, (_, _, reason, size) in CASES.items():
        row = v[key]
        assert row["failure_reason"] == reason, key
        assert row["size_bytes"] == size, key
        if reason is None:
            assert row["checksum_valid"] is None and row["copy_source"] is None
        else:
            assert row["checksum_valid"] == (reason == ""), key
    assert v["n/match.zip"]["computed_md5"] == md5(BODY_A)
    assert v["n/r&d 50%+x?.zip"]["copy_source"].endswith("n/r%26d%2050%25%2Bx%3F.zip")
    assert v["n/no-hex.zip"]["expected_md5"] == ""
    assert v["e/no-manifest.zip"]["failure_detail"].startswith("manifest not found")


def test_routes_partition_the_archives(landing_tables):
    v = ingest_plan.validated(*landing_tables)
    routes = integrity.route_archives(v).groupBy("route").count().collect()
    assert sum(r["count"] for r in routes) == len(CASES)
    assert {r["route"] for r in routes} == {"extract", "quarantine", "fatal"}


def test_scan_manifests_types(spark):
    rows = [(f"m{i}", "b", bytearray(body), T0) for i, body in enumerate(
        [b'{"md5": 12}', b'{"md5": null}', b'{"a": 1}', b'{"md5": true, "recordCount": 5.0}',
         b' {"md5": "x", "recordCount": 7} ', b'"text"'])]
    df = spark.createDataFrame(rows, schemas.MANIFESTS)
    got = {r["manifest_key"]: r for r in landing.scan_manifests(df).collect()}
    assert [got[f"m{i}"]["md5_type"] for i in range(5)] == ["number", "null", "absent", "boolean", "string"]
    assert got["m3"]["record_count"] is None and got["m4"]["record_count"] == 7
    assert got["m5"]["status"] == "not_object"


def test_ingestion_outcomes_and_replay(spark, landing_tables, scratch):
    arrivals, archives, manifests = landing_tables
    out = ingest_plan.ingest(spark, arrivals, archives, manifests, scratch)
    o = {r["key"]: r for r in out.collect()}
    assert o["z/good.zip"]["state"] == "IngestionSucceeded"
    assert o["z/good.zip"]["file_count"] == 2 and o["z/good.zip"]["ping_count"] == 2
    for key in ("z/escape.zip", "z/corrupt.zip", "z/empty.zip", "e/array.zip", "e/null.zip"):
        assert (o[key]["state"], o[key]["error"]) == ("IngestionFailed", "IngestionFailed"), key
        assert o[key]["file_count"] is None
    assert (o["e/numeric.zip"]["state"], o["e/numeric.zip"]["error"]) == ("ChecksumFailed", "ChecksumMismatch")
    loc = ingest_plan.Locations(scratch)
    curated = spark.read.parquet(loc.curated).where(F.col("key") == "z/good.zip")
    first = curated.where(F.col("ping_id") == 1).first()
    assert (first["lat"], first["lon"], str(first["event_date"]), first["event_hour"]) == \
        (40.713, -73.986, "2026-03-02", 4)
    bad = spark.read.parquet(loc.bad_lines).collect()
    assert [(r["member_name"], r["line_no"], r["text"]) for r in bad] == [("pings/part-0000.jsonl", 3, "{bad")]

    def sizes():
        return {name: spark.read.parquet(getattr(loc, name)).count()
                for name in ("verdicts", "ledger", "alerts", "lines", "curated", "outcomes")}

    before = sizes()
    ledger = spark.read.parquet(loc.ledger)
    assert ledger.where("copied and not copy_verified").count() == 0
    assert ledger.where(F.col("key") == "e/no-body.zip").first()["copied"] is False
    alerts = spark.read.parquet(loc.alerts)
    # Bodies A and B pass validation but are not ZIP files, so five more
    # archives fail at extraction.
    failed = [k for k, r in o.items() if r["state"] == "IngestionFailed"]
    assert len(failed) == 10
    assert alerts.where(F.col("failure_mode") == "fatal").count() == 10
    assert alerts.where(F.col("failure_mode") == "quarantine").count() == \
        sum(1 for r in o.values() if r["state"] == "ChecksumFailed")
    ingest_plan.ingest(spark, arrivals, archives, manifests, scratch)
    assert sizes() == before


def test_copies_are_verified_where_they_lie(spark, landing_tables, scratch):
    tables = dict(zip(("arrivals", "archives", "manifests"), landing_tables, strict=True))
    for name, table in tables.items():
        table.write.parquet(f"{scratch}/{name}.parquet")
    out = f"{scratch}/out"
    rejected = {k: b for k, (b, _, reason, _) in CASES.items() if reason}
    first = {r["key"]: r for r in ingest_plan.quarantine_verification(spark, scratch, out).collect()}
    assert first.keys() == rejected.keys()
    for key, body in rejected.items():
        assert (first[key]["original_md5"], first[key]["copy_md5"], first[key]["size_bytes"], first[key]["copy_verified"]) == (
            (md5(body), md5(body), len(body), True) if body is not None else (None, None, None, False))
    lost, cut, changed = [k for k in rejected if rejected[k]][:3]
    folder = Path(out) / "quarantine" / "landing"
    (folder / lost).rename(folder / "moved away")
    (folder / cut).write_bytes(rejected[cut][:-1])
    (folder / changed).write_bytes(b"?" + rejected[changed][1:])
    again = {r["key"]: r for r in ingest_plan.quarantine_verification(spark, scratch, out).collect()}
    assert {k for k in again if first[k]["copy_verified"] and not again[k]["copy_verified"]} == {lost, cut, changed}
    assert again[lost]["copy_md5"] is None and again[cut]["copy_md5"] == md5(rejected[cut][:-1])
    ledger = ingest_plan.quarantine_archives(spark, scratch, f"{scratch}/other", pipeline_name="night")
    assert {r["pipeline"] for r in ledger.collect()} == {"night"}
    warnings = ingest_plan.quarantine_alerts(spark, scratch, "night", f"{scratch}/other").collect()
    assert sorted(r["key"] for r in warnings) == sorted(rejected) and {r["pipeline"] for r in warnings} == {"night"}


def test_members_are_staged_as_files(spark, landing_tables, scratch):
    arrivals, archives, manifests = landing_tables
    ingest_plan.ingest(spark, arrivals, archives, manifests, scratch)
    files = {str(f.relative_to(scratch)): f.read_bytes() for f in Path(scratch, "staging").rglob("*") if f.is_file()}
    with zipfile.ZipFile(io.BytesIO(GOOD_ZIP)) as z:
        assert files == {f"staging/landing/staging/z/good/{name}": z.read(name) for name in z.namelist() if not name.endswith("/")}


def test_days_without_curated_pings_are_gaps(spark):
    made = [("a/2026-02-27/x.zip", "IngestionSucceeded", 5), ("a/2026-02-28/x.zip", "ChecksumFailed", None), ("a/2026-02-28/y.zip", "IngestionSucceeded", 0),
            ("a/2026-03-02/x.zip", "IngestionFailed", None), ("a/2026-03-02/y.zip", "IngestionSucceeded", 1), ("b/2026-03-01/x.zip", "IngestionSucceeded", 1),
            ("b/2026-02-30/x.zip", "IngestionFailed", None), ("c/2026-03-01.zip", "IngestionFailed", None), ("d", "IngestionFailed", None)]
    outcomes = spark.createDataFrame(made, "key string, state string, ping_count long")
    got = [(r.agency, str(r.feed_date)[5:], *r[2:]) for r in integrity.delivery_gaps(outcomes).collect()]
    assert sorted(got) == [("a", "02-28", 2, 1, 0), ("a", "03-01", 0, 0, 0), ("b", "02-27", 0, 0, 0), ("b", "02-28", 0, 0, 0), ("b", "03-02", 0, 0, 0)]
    assert integrity.delivery_gaps(outcomes.where("false")).count() == 0


class Stopped(Exception):
    pass


def test_late_manifests_release_archives_even_if_stopped(spark, scratch, monkeypatch):
    """The release is stopped once before every table it writes."""
    line = '{"ping_id": %d, "intersection_id": "X", "lat": 1.0, "lon": 2.0}'
    made = [_archive(f"d/{name}.zip", line % i, digest) for i, (name, digest) in enumerate(
        [("on time", None), ("late", None), ("late and wrong", "0" * 32), ("never", None)])]
    arrivals = spark.createDataFrame([m[0] for m in made], schemas.ARRIVALS)
    archives = spark.createDataFrame([m[1] for m in made], schemas.ARCHIVES)
    late = datetime(2026, 3, 1, 9, 0)
    manifests = spark.createDataFrame([(*made[0][2][:3], T0), (*made[1][2][:3], late), (*made[2][2][:3], late)], schemas.MANIFESTS)
    live = {r["key"]: r["state"] for r in ingest_plan.ingest(spark, arrivals, archives, manifests, scratch, in_time=True).collect()}
    assert live == {"d/on time.zip": "IngestionSucceeded"} | dict.fromkeys(("d/late.zip", "d/late and wrong.zip", "d/never.zip"), "ChecksumFailed")

    append, stops = sinks.append_records, set()

    def stop_once(rows, path, batch):
        if (path, batch) not in stops:
            stops.add((path, batch))
            raise Stopped
        append(rows, path, batch)

    monkeypatch.setattr(sinks, "append_records", stop_once)
    outcomes = None
    while outcomes is None:
        with suppress(Stopped):
            outcomes = {r["key"]: r for r in ingest_plan.release(spark, arrivals, manifests, scratch).collect()}
    assert len(stops) == 6
    monkeypatch.setattr(sinks, "append_records", append)
    assert outcomes["d/late.zip"]["state"] == "IngestionSucceeded" and outcomes["d/late.zip"]["ping_count"] == 1
    assert outcomes["d/late and wrong.zip"]["failure_reason"] == "checksum_mismatch"
    assert outcomes["d/never.zip"]["failure_reason"] == "manifest_read_error"
    loc = ingest_plan.Locations(scratch)

    def written():
        heat = spark.read.parquet(loc.curated + "_heatmap").collect()
        return sorted(r["ping_id"] for r in spark.read.parquet(loc.curated).collect()), [tuple(r) for r in heat], sorted(
            (r["key"], r["status"], r["reason"]) for r in spark.read.schema(schemas.LEDGER).parquet(loc.ledger).collect())

    pings, heat, ledger = written()
    assert pings == [0, 1] and heat == [("X", 2, 1.0, 2.0)]
    assert ledger == sorted([(f"d/{name}.zip", "quarantined", "manifest_read_error") for name in ("late", "late and wrong", "never")]
                            + [("d/late.zip", "released", ""), ("d/late and wrong.zip", "quarantined", "checksum_mismatch")])
    ingest_plan.release(spark, arrivals, manifests, scratch)
    assert written() == (pings, heat, ledger)


def _archive(key: str, line: str, digest: str | None = None):
    """A made-up arrival, archive of one line and manifest."""
    import io
    import zipfile

    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as z:
        z.writestr("pings/part-0000.jsonl", line)
    body = buffer.getvalue()
    return (hash(key) % 1000, "landing", key, None, T0), (key, "landing", bytearray(body), T0), \
        (key[:-4] + ".manifest.json", "landing", bytearray(manifest(digest or md5(body))), T0)


def _ingest(spark, out, *made):
    tables = [spark.createDataFrame(list(rows), schema) for rows, schema in
              zip(zip(*made), (schemas.ARRIVALS, schemas.ARCHIVES, schemas.MANIFESTS))]
    return {r["key"]: r["state"] for r in ingest_plan.ingest(spark, *tables, out).collect()}


def test_batches_of_one_kind_and_one_after_another(spark, scratch):
    good = _archive("day1/good.zip", '{"ping_id": 1, "region": "", "lat": 1.0, "lon": 2.0}')
    bad = _archive("day2/bad.zip", "{}", digest="0" * 32)
    assert _ingest(spark, scratch, good) == {"day1/good.zip": "IngestionSucceeded"}
    assert _ingest(spark, scratch, bad) == {"day2/bad.zip": "ChecksumFailed"}
    loc = ingest_plan.Locations(scratch)
    ledger = spark.read.parquet(loc.ledger).collect()
    assert [r["key"] for r in ledger] == ["day2/bad.zip"]
    assert spark.read.parquet(loc.outcomes).count() == 2
    # The original is gone, yet a rerun reports the same and changes nothing.
    lost = spark.createDataFrame([], schemas.ARCHIVES)
    again = ingest_plan.ingest(spark, spark.createDataFrame([bad[0]], schemas.ARRIVALS), lost,
                               spark.createDataFrame([bad[2]], schemas.MANIFESTS), scratch)
    assert [r["state"] for r in again.collect()] == ["ChecksumFailed"]
    assert spark.read.parquet(loc.ledger).collect() == ledger


def test_only_an_interrupted_batch_replaces_curated_partitions(spark, scratch, monkeypatch):
    made = _archive("day1/good.zip", '{"ping_id": 1, "region": "north"}\n{"ping_id": 2, "region": "south"}')
    write, replaced = sinks.write_curated, []

    def stop_after_first(*args, replace=True, **options):
        replaced.append(replace)
        write(*args, replace=replace, **options)
        if len(replaced) == 1:
            raise RuntimeError("stopped after the pings were written")

    monkeypatch.setattr(sinks, "write_curated", stop_after_first)
    with pytest.raises(RuntimeError, match="stopped after"):
        _ingest(spark, scratch, made)
    assert _ingest(spark, scratch, made) == {"day1/good.zip": "IngestionSucceeded"}
    assert replaced == [False, True]
    assert sorted(r["ping_id"] for r in spark.read.parquet(ingest_plan.Locations(scratch).curated).collect()) == [1, 2]
