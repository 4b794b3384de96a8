"""Skew handling: salts, two-stage aggregation, write spreading, skew joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geolake.functions.keys import salt


def salt_column(df: DataFrame, by: str | Sequence[str] = "ping_id", buckets: int = 64,
                name: str = "salt") -> DataFrame:
    """Add a repeatable salt in 0..buckets-1 hashed from ``by``."""
    return df.withColumn(name, salt(by, buckets))


def salted_aggregate(df: DataFrame, keys: Sequence[str], measures: Sequence[str],
                     buckets: int = 64, salt_by: str | Sequence[str] | None = None,
                     exact_integers: bool = False) -> DataFrame:
    """Count, sum and mean per key in two stages over salted sub-groups.

    Stage one groups by (keys, salt), so a hot key is spread over up to
    ``buckets`` reducers; stage two merges the partial counts and sums by
    key. Means are rebuilt from the merged sums and counts, never averaged
    from sub-group means, so the output is the same for any bucket count.

    Measures are summed as doubles, as a plain ``groupBy`` would; with
    ``exact_integers`` they are integral and summed as longs.
    Output: keys, row_count, and per measure <m>_count, <m>_sum, <m>_mean.
    """
    if buckets < 1:
        raise ValueError("buckets must be at least 1")
    # Without a row id, the position of the row in its input split is
    # hashed: stable when a task is retried, unlike a random salt.
    salt_expr: Column = (salt(salt_by, buckets) if salt_by is not None
                         else salt(F.monotonically_increasing_id(), buckets))
    staged = df.select(*keys, *measures, salt_expr.alias("__salt"))

    def summand(m: str) -> Column:
        return F.col(m).cast("bigint" if exact_integers else "double")

    first = staged.groupBy(*keys, "__salt").agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count(m).alias(f"__{m}_n") for m in measures],
        *[F.try_sum(summand(m)).alias(f"__{m}_s") for m in measures])
    second = first.groupBy(*keys).agg(
        F.sum("__rows").alias("row_count"),
        *[F.sum(f"__{m}_n").alias(f"{m}_count") for m in measures],
        *[F.try_sum(f"__{m}_s").alias(f"__{m}_total") for m in measures])
    cols = [F.col(k) for k in keys] + [F.col("row_count")]
    for m in measures:
        total = F.col(f"__{m}_total")
        cols += [F.col(f"{m}_count"), total.alias(f"{m}_sum"),
                 F.when(F.col(f"{m}_count") > 0,
                        total.cast("double") / F.col(f"{m}_count")).alias(f"{m}_mean")]
    return second.select(*cols)


def spread_for_write(df: DataFrame, partitions: int = 400, buckets: int = 64,
                     partition_cols: Sequence[str] = ("region", "event_date", "event_hour"),
                     salt_by: str | Sequence[str] = "ping_id") -> DataFrame:
    """Hash-shuffle on the partition columns plus a per-row salt.

    A hot (region, date, hour) directory is then written by up to ``buckets``
    tasks instead of one; a row's task depends only on its partition values
    and its id, so a retried task writes the same rows. Rows are unchanged.
    """
    return df.repartition(partitions, *[F.col(c) for c in partition_cols], salt(salt_by, buckets))


def skew_join(left: DataFrame, right: DataFrame, on, how: str = "inner") -> DataFrame:
    """Equi-join that relies on adaptive execution for skew.

    With ``spark.sql.adaptive.skewJoin.*`` on (geolake's session default:
    factor 5, 256 MiB), a sort-merge join partition over both thresholds is
    split and small ones are coalesced; a side whose measured size is under
    the broadcast threshold is broadcast instead, which removes the shuffle
    and the skew together. The choice is Catalyst's, based on sizes it checks.
    """
    return left.join(right, on, how)
