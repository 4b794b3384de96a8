"""Intermediate tables of the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame

from geolake.session import fresh_location


def stored(table: DataFrame, name: str) -> DataFrame:
    """Write ``table`` to the shared folder and read it back, so that later
    jobs neither compute it again nor depend on an executor that may be lost."""
    spark = table.sparkSession
    path = fresh_location(spark, name)
    table.write.parquet(path)
    return spark.read.schema(table.schema).parquet(path)
