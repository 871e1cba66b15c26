"""Parallel number ranges: consecutive longs generated across tasks.

``number_range(spark, 1, 100)`` gives the ids 1 to 100 inclusive in a column
``id``; every task generates its own slice, so nothing passes through the
driver whatever the length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def number_range(spark: SparkSession, first: int, last: int, partitions: int | None = None) -> DataFrame:
    """Longs from ``first`` to ``last`` inclusive, split over ``partitions`` tasks."""
    if last < first:
        return spark.range(0).select("id")
    return spark.range(first, last + 1, 1, partitions)
