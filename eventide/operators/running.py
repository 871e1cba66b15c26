"""Running (per-row) aggregates per key in arrival order.

A running aggregate emits, for every input row, the aggregate of its key over
all rows up to and including it. The textbook plan is one window function
partitioned by the key, which puts every row of a key into one task: a gender,
a busy user or the most frequent word can hold a large share of all rows.

Here the arrival order is cut into fixed-width ranges (buckets). Each key is
first aggregated per bucket (a small table, built with map-side partial
aggregation), and the bucket totals are accumulated into what the key had before
each bucket. That value joins the bucket's rows as one more row in front of them,
so the final window runs per ``(key, bucket)`` after a single shuffle and sort, and
no task holds more than one bucket of a key whatever the skew. Sums, counts, maxima
and minima (also of structs, which gives arg-max and first/last row semantics)
combine this way.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Arrival ids per bucket: large enough that a bucket is a reasonable task
# (tens of MB of rows), small enough that a hot key is spread over many tasks.
DEFAULT_BUCKET_WIDTH = 1 << 20


@dataclass(frozen=True)
class Measure:
    """One running output: ``kind`` is ``sum``, ``max`` or ``min`` of ``expr``."""

    name: str
    kind: str
    expr: Column


def running_sum(name: str, expr: Column) -> Measure:
    return Measure(name, "sum", expr)


def running_count(name: str) -> Measure:
    return Measure(name, "sum", F.lit(1).cast("bigint"))


def running_max(name: str, expr: Column) -> Measure:
    return Measure(name, "max", expr)


def running_min(name: str, expr: Column) -> Measure:
    return Measure(name, "min", expr)


_AGG = {"sum": F.sum, "max": F.max, "min": F.min}


def running_aggregate(df: DataFrame, keys: list[str], order: list[str],
                      measures: list[Measure], bucket_width: int = DEFAULT_BUCKET_WIDTH,
                      with_next: bool = False) -> DataFrame:
    """Add the running ``measures`` per ``keys`` in ``order`` to every row of ``df``.

    ``order[0]`` must be an integral arrival position (such as a line id); the
    remaining order columns break ties inside one position (such as a token's
    place in its line). Null keys form a key of their own. With ``with_next``
    the value of ``order[0]`` on the key's next row is added as ``next_<order[0]>``
    (null on the key's last row).
    """
    if not order:
        raise ValueError("running aggregates need an arrival order")
    first = order[0]
    rows = df.select("*", F.floor(F.col(first) / F.lit(bucket_width)).cast("bigint").alias("_b"),
                     *[m.expr.alias(f"_m_{m.name}") for m in measures], F.lit(True).alias("_given"))
    parts = rows.groupBy(*keys, "_b").agg(
        F.min(first).alias("_first"), *[_AGG[m.kind](f"_m_{m.name}").alias(f"_p_{m.name}") for m in measures])
    by_bucket = Window.partitionBy(*keys).orderBy("_b")
    before = by_bucket.rowsBetween(Window.unboundedPreceding, -1)
    upcoming = [F.lead("_first").over(by_bucket).alias("_next_first")] if with_next else []
    starts = parts.select(*keys, "_b", (F.row_number().over(by_bucket) > 1).alias("_later"), *upcoming, *[
        _AGG[m.kind](f"_p_{m.name}").over(before).alias(f"_m_{m.name}") for m in measures])
    # Only a bucket with another one of its key before it, or after it, has something to be told.
    told = ([F.col("_later")] if measures else []) + ([F.col("_next_first").isNotNull()] if with_next else [])
    starts = starts.where(reduce(or_, told, F.lit(False))).drop("_later").withColumn("_given", F.lit(False))

    in_bucket = Window.partitionBy(*keys, "_b").orderBy("_given", *order)
    so_far = in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    extra = []
    if with_next:
        extra.append(F.coalesce(F.lead(first).over(in_bucket), F.first("_next_first").over(so_far)).alias(f"next_{first}"))
    return rows.unionByName(starts, allowMissingColumns=True).select(*df.columns, "_given", *[
        _AGG[m.kind](f"_m_{m.name}").over(so_far).cast(parts.schema[f"_p_{m.name}"].dataType).alias(m.name)
        for m in measures], *extra).where("_given").drop("_given")


def with_next_row(df: DataFrame, keys: list[str], order: list[str], columns: list[str],
                  bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Add ``next``: the ``order`` values and ``columns`` of the key's next row, null on its last one.

    ``order[0]`` must be integral. Each bucket of a key also gets a copy of the row that
    follows it, so a key's rows are compared in as many tasks as it has buckets. Null
    keys form a key of their own.
    """
    placed = df.select("*", F.floor(F.col(order[0]) / F.lit(bucket_width)).alias("_bucket"),
                       F.struct(*order, *columns).alias("_row"), F.lit(False).alias("_copy"))
    before = F.lag("_bucket").over(Window.partitionBy(*keys).orderBy("_bucket"))
    copies = (placed.groupBy(*keys, "_bucket").agg(F.min("_row").alias("_row")).withColumn("_bucket", before)
              .where("_bucket is not null").withColumn("_copy", F.lit(True)))
    in_bucket = Window.partitionBy(*keys, "_bucket").orderBy("_copy", *[f"_row.{c}" for c in order])
    return (placed.unionByName(copies, allowMissingColumns=True).withColumn("next", F.lead("_row").over(in_bucket))
            .where("not _copy").select(*df.columns, "next"))


def running_aggregate_plain(df: DataFrame, keys: list[str], order: list[str],
                            measures: list[Measure]) -> DataFrame:
    """The same result with one window per key; a reference for tests and small inputs."""
    w = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.select(*df.columns, *[_AGG[m.kind](m.expr).over(w).alias(m.name) for m in measures])


def final_aggregate(df: DataFrame, keys: list[str], measures: list[Measure]) -> DataFrame:
    """The last value of every running measure: one row per key."""
    return df.groupBy(*keys).agg(*[_AGG[m.kind](m.expr).alias(m.name) for m in measures])
