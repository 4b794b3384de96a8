"""Salted aggregation equals plain grouping for any bucket count."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from geolake.operators import curation, skew

ROWS = st.lists(st.tuples(st.sampled_from(["a", "b", None]),
                          st.one_of(st.none(), st.integers(-500, 500).map(lambda x: x / 4))),
                min_size=1, max_size=60)


@settings(max_examples=15, deadline=None)
@given(ROWS, st.integers(1, 100))
def test_salted_equals_plain(spark, rows, buckets):
    df = spark.createDataFrame([(i, k, v) for i, (k, v) in enumerate(rows)], "id long, k string, v double")
    got = {r["k"]: r for r in skew.salted_aggregate(df, ["k"], ["v"], buckets, salt_by="id").collect()}
    want = {r["k"]: r for r in df.groupBy("k").agg(F.count(F.lit(1)).alias("n"), F.count("v").alias("c"),
                                                    F.sum("v").alias("s"), F.avg("v").alias("m")).collect()}
    assert got.keys() == want.keys()
    for k, w in want.items():
        g = got[k]
        assert (g["row_count"], g["v_count"]) == (w["n"], w["c"])
        assert (g["v_sum"] is None) == (w["s"] is None)
        if w["s"] is not None:
            assert abs(g["v_sum"] - w["s"]) < 1e-9 and abs(g["v_mean"] - w["m"]) < 1e-9


def test_mean_is_not_mean_of_means(spark):
    df = spark.createDataFrame([(0, "k", 0.0), (1, "k", 0.0), (2, "k", 0.0), (3, "k", 4.0)],
                               "id long, k string, v double")
    r = skew.salted_aggregate(df, ["k"], ["v"], buckets=2, salt_by="id").first()
    assert r["v_mean"] == 1.0


def test_heatmap_same_for_any_split(spark):
    rows = [(i, "hot" if i % 3 else None, 40.0 + (i % 7) * 0.0005, None if i % 5 == 0 else -73.0)
            for i in range(200)]
    df = spark.createDataFrame(rows, "ping_id long, intersection_id string, lat double, lon double")
    plain = sorted(curation.intersection_heatmap(df).collect(), key=str)
    salted = sorted(curation.intersection_heatmap(df.repartition(7), buckets=16).collect(), key=str)
    assert plain == salted
    hot = [r for r in plain if r["intersection_id"] == "hot"][0]
    assert hot["ping_count"] == 133


def test_tiny_and_huge_values_are_summed_as_by_group_by(spark):
    df = spark.createDataFrame([(0, "a", 1e-12), (1, "b", 1e30), (2, "b", 1.0)], "id long, k string, v double")
    for buckets in (1, 3, 64):
        got = {r["k"]: r["v_sum"] for r in skew.salted_aggregate(df, ["k"], ["v"], buckets, salt_by="id").collect()}
        assert got == {"a": 1e-12, "b": 1e30}


def test_hot_keys_partition_is_split_between_tasks(spark):
    limits = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
              "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2"}
    before = {k: spark.conf.get(k) for k in limits}
    try:
        for k, v in limits.items():
            spark.conf.set(k, v)
        # Most rows share one key, and values differ so that they take space.
        left = spark.range(60_000).selectExpr("if(id % 10 < 9, 0, id) as k", "sha2(string(id), 256) as v").repartition(6)
        joined = skew.skew_join(left, spark.range(0, 60_000).selectExpr("id as k", "id * 2 as w"), "k")
        assert joined.agg(F.count("*"), F.sum("w")).first()[:] == (60_000, sum(2 * i for i in range(60_000) if i % 10 == 9))
        rows = joined.select("k", "w", "v")
        rows.collect()
        assert "SortMergeJoin(skew=true)" in rows._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_empty_and_missing_regions_stay_apart(spark, scratch):
    from geolake import schemas, sinks

    rows = spark.createDataFrame([(1, ""), (2, None), (3, "north")], "ping_id long, region string")
    curated = rows.select(*[F.col(f.name) if f.name in rows.columns else F.lit(None).cast(f.dataType).alias(f.name)
                            for f in schemas.CURATED.fields])
    sinks.write_curated(curated, f"{scratch}/curated")
    assert {(r["ping_id"], r["region"]) for r in sinks.read_curated(spark, f"{scratch}/curated").collect()} == \
        {(1, ""), (2, None), (3, "north")}
