"""Nearest intersections at the edges of the map, hot devices and sparse cells. All rows are made up."""

import math
import random
from datetime import datetime, timedelta
from statistics import median

import pytest

from geolake import schemas
from geolake.operators import places

T0 = datetime(2026, 3, 1, 12, 0)


def metres(a, b):
    p, q = math.radians(a[0]), math.radians(b[0])
    h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(math.radians(b[1] - a[1]) / 2) ** 2
    return 2 * 6_371_008.8 * math.asin(math.sqrt(min(1, h)))


@pytest.mark.parametrize("centre", [(0.0, 0.0), (52.5, 13.4), (-17.8, 180.0), (89.9995, 20.0), (-90.0, 0.0), (89.95, -179.9999)])
def test_nearest_intersection_equals_comparing_all(spark, centre):
    rng = random.Random(8)
    stretch = min(60.0, 1 / max(1e-9, math.cos(math.radians(min(89.99, abs(centre[0]))))))

    def near():
        lat = max(-90.0, min(90.0, centre[0] + rng.uniform(-0.004, 0.004)))
        lon = rng.uniform(-180, 180) if abs(centre[0]) > 89.99 else centre[1] + rng.uniform(-0.004, 0.004) * stretch
        return lat, (lon + 180) % 360 - 180

    spots = {f"I{i:03}": near() for i in range(80)}
    spots["I900"] = spots["I007"]
    rows = [(i, *near()) for i in range(300)] + [(1000, None, 1.0), (1001, 91.0, 0.0), (1002, 0.0, -181.0), (1003, float("nan"), 0.0), (1004, *spots["I007"])]
    pings = spark.createDataFrame(rows, "ping_id long, lat double, lon double").selectExpr("*", "if(ping_id % 3 = 0, 'I001', 'elsewhere') as intersection_id")
    table = spark.createDataFrame([(k, *v) for k, v in spots.items()] + [("I999", None, None)], "intersection_id string, lat double, lon double")
    got = {r.ping_id: r for r in places.assign_intersections(pings, table).collect()}
    hits = 0
    for i, lat, lon in rows:
        reached = sorted((metres((lat, lon), p), k) for k, p in spots.items()) if i < 1000 or i == 1004 else []
        want = reached[0][1] if reached and reached[0][0] <= 150 else None
        assert got[i].nearest_id == want and got[i].resolved_id == ("I001" if i % 3 == 0 else want)
        hits += want is not None
    assert hits > 20


def test_moves_across_stretches_count_once(spark):
    edge = datetime(2026, 3, 1, 8, 0)
    times = [-4000, -1700, -20, 0, 900, 1800, 3601, 5401, 5401]
    rows = [(n, "d", f"X{n % 3 if n < 8 else 2}", "r", 1.0, 2.0, (edge + timedelta(seconds=s)).isoformat(), T0, 1.0, 0, "k") for n, s in enumerate(times)]
    rows += [(*rows[3][:7], T0 + timedelta(days=1), 1.0, 0, "k"), rows[4], (50, "e", None, "r", 1.0, 2.0, edge.isoformat(), T0, 1.0, 0, "k"),
             (51, "e", "X0", "r", 1.0, 2.0, "soon", T0, 1.0, 0, "k")]
    got = {(r.from_id, r.to_id): (r.moves, r.devices, r.median_s) for r in places.intersection_flows(spark.createDataFrame(rows, schemas.PINGS)).collect()}
    took = {}
    for n in range(1, len(times)):
        a, b = f"X{(n - 1) % 3 if n - 1 < 8 else 2}", f"X{n % 3 if n < 8 else 2}"
        if a != b and times[n] - times[n - 1] <= 1800:
            took.setdefault((a, b), []).append(times[n] - times[n - 1])
    assert got == {k: (len(v), 1, median(v)) for k, v in took.items()}


def test_sparse_cells_grow_until_enough_devices_share_one(spark):
    rows = [(41.4551, 2.0, f"a{i}") for i in range(5)] + [(41.4549, 2.0, "a0")]
    rows += [(50.001 * (1 if i % 2 else 1.0001), 3.0, f"b{i}") for i in range(5)]
    rows += [(-0.0004, 0.0004, "c0")] * 9 + [(10.4, 10.4, "d0"), (None, 1.0, "e"), (float("inf"), 1.0, "e"), (float("nan"), 1.0, "e")]
    got = places.publish_heatmap(spark.createDataFrame(rows, "lat double, lon double, device_id string")).collect()
    assert sorted(map(tuple, got)) == [(1, 50.0, 3.0, 5, 5), (3, 41.455, 2.0, 6, 5)]


def test_slow_hours_in_a_row_are_one_episode(spark):
    """An intersection that is usually at 40 is at 10 from 23:00 to 1:59 on one night, with too few devices at 4:00."""
    rows, n = [], 0
    for day in range(1, 6):
        for hour in range(24):
            jam = (day, hour) in ((3, 23), (4, 0), (4, 1), (4, 4))
            for device in range(2 if (day, hour) == (4, 4) else 3):
                rows.append((n, f"d{device}", "X", "r", 1.0, 2.0, f"2026-03-{day:02}T{hour:02}:30:00Z", T0, 10.0 if jam else 40.0, 0, "k"))
                n += 1
    rows += [(n + 1, "d9", "X", "r", 1.0, 2.0, "2026-03-04T00:10:00Z", T0, speed, 0, "k") for speed in (-1.0, None, float("nan"))]
    got = places.congestion_episodes(spark.createDataFrame(rows, schemas.PINGS)).collect()
    assert [tuple(r) for r in got] == [("X", datetime(2026, 3, 3, 23), 3, 9, 10.0)]
