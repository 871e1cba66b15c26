"""Keyed event-time window aggregates.

Every action is copied into each window that contains it (a projection plus an
``explode``), and windows are then ordinary grouping keys: aggregation runs
partially on the map side before the shuffle, so a busy user or page only
sends one partial row per window and map task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions.windows import first_start, last_start, tumbling_start, window_starts
from eventide.operators.running import running_aggregate, running_sum

SIZE_MS = 30_000
SLIDE_MS = 10_000


def assign_windows(df: DataFrame, ts: str = "ts", size_ms: int = SIZE_MS,
                   slide_ms: int = SLIDE_MS) -> DataFrame:
    """One row per input row and window containing it, with ``window_start`` and ``window_end``."""
    return (df.select("*", F.explode(window_starts(F.col(ts), size_ms, slide_ms)).alias("window_start"))
              .withColumn("window_end", F.col("window_start") + F.lit(size_ms)))


def assign_tumbling(df: DataFrame, ts: str = "ts", size_ms: int = SIZE_MS) -> DataFrame:
    """Add the tumbling window of ``size_ms`` containing ``ts``."""
    start = tumbling_start(F.col(ts), size_ms)
    return (df.withColumn("window_start", start).where("window_start is not null")
            .withColumn("window_end", F.col("window_start") + F.lit(size_ms)))


def windowed(df: DataFrame, keys: list[str], aggs: list[Column], ts: str = "ts",
             size_ms: int = SIZE_MS, slide_ms: int = SLIDE_MS) -> DataFrame:
    """Aggregate ``aggs`` per ``keys`` and sliding window; one row per non-empty window."""
    return (assign_windows(df, ts, size_ms, slide_ms)
            .groupBy(*keys, "window_start", "window_end").agg(*aggs))


def exact_average(total: Column, n: Column) -> Column:
    """``total / n`` as a double, from an exact 64-bit total."""
    return total.cast("double") / n.cast("double")


def duration_total() -> Column:
    """Sum of durations as a 64-bit integer (never overflows 32 bits)."""
    return F.sum(F.col("duration").cast("bigint"))


def first_arrived(fields: list[str], seq: str = "line_id") -> Column:
    """The fields of the row with the smallest ``seq`` in the group, as a struct."""
    return F.min(F.struct(F.col(seq).alias("seq"), *[F.col(f) for f in fields]))


def longest_first_arrived(fields: list[str], value: str = "duration", seq: str = "line_id") -> Column:
    """The row with the largest ``value``; the smallest ``seq`` wins ties."""
    return F.max(F.struct(F.col(value).alias("v"), (-F.col(seq)).alias("neg_seq"),
                          F.col(seq).alias("seq"), *[F.col(f) for f in fields]))


def fine_sliding_runs(df: DataFrame, key: str = "guid", ts: str = "ts", value: str = "duration",
                      size_ms: int = SIZE_MS, slide_ms: int = 10, times: str | None = None) -> DataFrame:
    """Averages over very finely sliding windows, as runs of identical windows.

    With a 10 ms slide each event lies in 3,000 windows, so copying events into
    windows multiplies the data by that factor. Instead, each event adds itself
    at its first window start and removes itself one slide after its last;
    summing those changes in start order gives the content of every window, and
    the content only changes at those points. Between two consecutive change
    points of a key all windows hold the same rows and form one run.

    Returns ``key, first_start, last_start, n, avg_<value>`` with one row per
    maximal run of non-empty windows. ``times`` names a column that says how many
    events a row stands for, whose values are then already added up; a key should have
    one row for each slide at most, as they are not added up again.
    """
    t = F.col(ts)
    first, last = first_start(t, size_ms, slide_ms), last_start(t, size_ms, slide_ms)
    after_last = last + F.lit(slide_ms)
    v = F.col(value).cast("bigint")
    n = (F.col(times) if times else F.lit(1)).cast("bigint")
    changes = df.where(first <= last).select(
        key, F.explode(F.array(
            F.struct(first.alias("p"), n.alias("dn"), v.alias("ds")),
            F.struct(after_last.alias("p"), (-n).alias("dn"), (-v).alias("ds")),
        )).alias("c")).select(key, "c.*")
    # Partial aggregation per change point shrinks a busy key to its distinct positions.
    # Rows that are added up already leave two changes there at most, which need no shuffle of their own.
    points = changes if times else changes.groupBy(key, "p").agg(F.sum("dn").alias("dn"), F.sum("ds").alias("ds"))
    # Buckets of positions bound the rows of one key that a task sorts; with two rows at a point they are half as wide.
    acc = running_aggregate(points, [key], ["p"],
                            [running_sum("n", F.col("dn")), running_sum("total", F.col("ds"))],
                            bucket_width=size_ms * (500 if times else 1000), with_next=True)
    # The run ends one slide before the next change point of the same key; the
    # next change point always exists because every event is removed again.
    # The last change at a point has the sums of all of them.
    runs = (acc.where((F.col("n") > 0) & (F.col("next_p") > F.col("p")))
               .select(key, F.col("p").alias("first_start"),
                       (F.col("next_p") - F.lit(slide_ms)).alias("last_start"),
                       "n", exact_average(F.col("total"), F.col("n")).alias(f"avg_{value}")))
    return runs


def join_runs(runs: DataFrame, key: str = "guid", slide_ms: int = 10, n: str = "n",
              bucket_width: int = SIZE_MS * 1000) -> DataFrame:
    """Join a key's runs of windows that follow each other without a gap; ``n`` becomes the largest of them.

    Runs of a key must not overlap. A busy key is spread over tasks by ranges of starts.
    """
    length = F.col("last_start") - F.col("first_start") + F.lit(slide_ms)
    covered = running_aggregate(runs, [key], ["first_start"], [running_sum("_covered", length)], bucket_width=bucket_width)
    # A start less the length of all earlier runs stays the same until there is a gap.
    return (covered.groupBy(key, (F.col("first_start") - (F.col("_covered") - length)).alias("_run"))
            .agg(F.min("first_start").alias("first_start"), F.max("last_start").alias("last_start"), F.max(n).alias(n))
            .drop("_run"))
