"""Jobs against reference SQL run by DuckDB over the same tables."""

import pytest

from geolake.plans import ingest, oracles, pings
from geolake.streaming import jobs as streams
from tests.helpers import assert_same_rows, duckdb_frame, rows_of, spark_rows

# Jobs that write a partitioned table and read it back; run on the smallest
# tables, since every (region, date, hour) directory costs a file.
WRITING_CASES = [
    (pings.curate_pings, oracles.CURATED_ROWS_SQL),
    (pings.write_curated, oracles.CURATED_ROWS_SQL),
    (pings.cluster_by_location, oracles.CLUSTERED_ROWS_SQL),
    (pings.compact_curated, oracles.COMPACTED_ROWS_SQL),
    (pings.bbox_time_query, oracles.BBOX_WINDOW_SQL),
    (pings.curated_partition_inventory, oracles.CURATED_PARTITIONS_SQL),
    (streams.heatmap_stream, oracles.INTERSECTION_HEATMAP_SQL),
    (streams.curate_pings_stream, oracles.CURATED_ROWS_SQL),
]


@pytest.mark.parametrize("job,sql", WRITING_CASES, ids=[c[0].__name__ for c in WRITING_CASES])
def test_writing_job_matches_reference_sql(spark, data_root, job, sql):
    root = f"{data_root}/sf0.001"
    got = job(spark, root)
    want = duckdb_frame(root, sql)
    cols = got.columns
    assert sorted(cols) == sorted(want.columns)
    assert_same_rows(spark_rows(got, cols), rows_of(want, cols), rel=1e-9)
