"""Clickstream jobs over action lines: window metrics, top-k and running totals.

Every job reads the raw ``action_lines`` table, parses it with the strict
five-field rule of :mod:`eventide.operators.actions` (invalid lines are left
out, identical lines count each time) and works on epoch-millisecond event
times. Sliding windows are 30 s long and start every 10 s unless a job says
otherwise. The ``*_SQL`` constants state each result in DuckDB SQL over the
same tables and serve as reference answers in tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.windows import instant
from eventide.operators.actions import invalid_actions, parse_actions, with_action_fields
from eventide.operators.running import running_aggregate, running_count, running_sum
from eventide.operators.topk import render_template, top_k
from eventide.operators.windows import (assign_windows, duration_total, exact_average,
                                        fine_sliding_runs, first_arrived, longest_first_arrived,
                                        windowed)
from eventide.session import new_work_dir
from eventide.sinks.files import read_parquet, write_parquet, write_text, write_with_quarantine
from eventide.sources.tables import read_table

ACTION_FIELDS = ["event_id", "ts", "page_id", "duration"]

# Report line of one ranked action; the labels read "window start" and "window end".
REPORT_TEMPLATE = "窗口start:{window_start},窗口end:{window_end},{guid},{event_id},{ts},{page_id},{duration}"


def load_actions(spark: SparkSession, data_dir: str, keep=("line_id",)) -> DataFrame:
    """Valid actions of ``action_lines`` with the columns in ``keep``."""
    return parse_actions(read_table(spark, data_dir, "action_lines"), keep=keep)


def action_parse(spark: SparkSession, data_dir: str, strict: bool = False, out_dir: str | None = None) -> DataFrame:
    """Typed actions, one per valid line, with the event time as a timestamp.

    Strict mode fails on an invalid line. Otherwise lines are parsed once and
    written below ``out_dir``, invalid ones with their text in a quarantine.
    """
    lines = read_table(spark, data_dir, "action_lines")
    if strict:
        return parse_actions(lines, strict=True, with_event_time=True)
    parsed = with_action_fields(lines).withColumn("event_time", instant(F.col("ts"))).select(
        "line_id", "guid", "event_id", "ts", "event_time", "page_id", "duration", "line", "action_ok")
    valid, _ = write_with_quarantine(parsed, "action_ok", out_dir or new_work_dir(spark, "actions"), "line")
    return valid.drop("line", "action_ok")


def action_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """The action lines that do not parse, as ``(line_id, line)``."""
    return invalid_actions(read_table(spark, data_dir, "action_lines"))


def window_action_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actions per user and sliding window."""
    return windowed(load_actions(spark, data_dir, keep=()), ["guid"],
                    [F.count(F.lit(1)).alias("n")])


def window_avg_duration(spark: SparkSession, data_dir: str, slide_ms: int = 10_000) -> DataFrame:
    """Average duration per user and sliding window (exact 64-bit total over the count)."""
    out = windowed(load_actions(spark, data_dir, keep=()), ["guid"],
                   [F.count(F.lit(1)).alias("n"), duration_total().alias("total")], slide_ms=slide_ms)
    return out.select("guid", "window_start", "window_end", "n",
                      exact_average(F.col("total"), F.col("n")).alias("avg_duration"))


def window_count_first_action(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actions per user and window, with the window's first-arrived action."""
    out = windowed(load_actions(spark, data_dir), ["guid"],
                   [F.count(F.lit(1)).alias("n"), first_arrived(ACTION_FIELDS).alias("f")])
    return out.select("guid", "window_start", "window_end", "n",
                      F.col("f.seq").alias("first_line_id"), *[F.col(f"f.{c}").alias(c) for c in ACTION_FIELDS])


def window_max_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest duration per user and window; other fields from the first-arrived action."""
    fields = ["event_id", "ts", "page_id"]
    out = windowed(load_actions(spark, data_dir), ["guid"],
                   [F.max("duration").alias("max_duration"), first_arrived(fields).alias("f")])
    return out.select("guid", "window_start", "window_end", "max_duration",
                      F.col("f.seq").alias("first_line_id"), *[F.col(f"f.{c}").alias(c) for c in fields])


def window_longest_action(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole longest action per user and window; the earlier one wins ties."""
    out = windowed(load_actions(spark, data_dir), ["guid"],
                   [longest_first_arrived(ACTION_FIELDS).alias("m")])
    return out.select("guid", "window_start", "window_end", F.col("m.seq").alias("line_id"),
                      *[F.col(f"m.{c}").alias(c) for c in ACTION_FIELDS])


def window_action_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, total, average and longest duration and the longest action, in one aggregation."""
    out = windowed(load_actions(spark, data_dir, keep=("line_id",)), ["guid"], [
        F.count(F.lit(1)).alias("n"), duration_total().alias("sum_duration"),
        longest_first_arrived([]).alias("m")])
    return out.select("guid", "window_start", "window_end", "n", "sum_duration",
                      exact_average(F.col("sum_duration"), F.col("n")).alias("avg_duration"),
                      F.col("m.v").alias("max_duration"), F.col("m.seq").alias("longest_line_id"))


def page_type_averages(actions: DataFrame) -> DataFrame:
    """Count and average duration per page, sliding window and event type."""
    out = windowed(actions, ["page_id", "event_id"],
                   [F.count(F.lit(1)).alias("n"), duration_total().alias("total")])
    return out.select("page_id", "window_start", "window_end", "event_id", "n",
                      exact_average(F.col("total"), F.col("n")).alias("avg_duration"))


def page_type_window_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average duration per page, event type and sliding window."""
    return page_type_averages(load_actions(spark, data_dir, keep=()))


def top_types(averages: DataFrame, k: int = 2) -> DataFrame:
    """Per page and window, the ``k`` event types with the highest average duration."""
    ranked = top_k(averages, ["page_id", "window_start"],
                   [F.col("avg_duration").desc(), F.col("event_id").asc()], k)
    return ranked.select("page_id", "window_start", "window_end", "place", "event_id", "avg_duration")


def top_types_per_page(spark: SparkSession, data_dir: str, k: int = 2, out_dir: str | None = None) -> DataFrame:
    """Flagship job: per page and sliding window, the k event types with the longest average, as written to a table."""
    out_dir = out_dir or new_work_dir(spark, "top_types")
    write_parquet(top_types(page_type_averages(load_actions(spark, data_dir, keep=())), k), out_dir)
    return read_parquet(spark, out_dir)


def ranked_actions(actions: DataFrame, k: int = 2) -> DataFrame:
    """Per user and window, the ``k`` longest actions; ties go to the earlier line."""
    ranked = top_k(assign_windows(actions), ["guid", "window_start"],
                   [F.col("duration").desc(), F.col("line_id").asc()], k)
    return ranked.select("guid", "window_start", "window_end", "place", "line_id", *ACTION_FIELDS)


def top_actions_per_user(spark: SparkSession, data_dir: str, k: int = 2) -> DataFrame:
    """The k longest actions per user and sliding window."""
    return ranked_actions(load_actions(spark, data_dir), k)


def top_actions_report(spark: SparkSession, data_dir: str, k: int = 2,
                       template: str = REPORT_TEMPLATE, out_dir: str | None = None) -> DataFrame:
    """The ranked actions rendered as report lines with the window bounds in ms.

    Below ``out_dir`` they are written as a table and, in ``lines``, as text.
    """
    out_dir = out_dir or new_work_dir(spark, "top_actions_report")
    ranked = ranked_actions(load_actions(spark, data_dir), k)
    values = {c: F.col(c) for c in ["window_start", "window_end", "guid", *ACTION_FIELDS]}
    lines = ranked.select("guid", "window_start", "place", render_template(template, values).alias("line"))
    write_parquet(lines, f"{out_dir}/rows")
    report = read_parquet(spark, f"{out_dir}/rows")
    write_text(report.select("line"), f"{out_dir}/lines")
    return report


def window_avg_duration_fine(spark: SparkSession, data_dir: str, slide_ms: int = 10) -> DataFrame:
    """Average duration per user over windows sliding by 10 ms, as runs of identical windows."""
    runs = fine_sliding_runs(load_actions(spark, data_dir, keep=()), slide_ms=slide_ms)
    return runs.select("guid", "first_start", "last_start", "n", "avg_duration")


def tumbling_avg_duration(spark: SparkSession, data_dir: str, size: str = "30 seconds") -> DataFrame:
    """Average duration per user in tumbling windows of arrival (processing) time."""
    actions = load_actions(spark, data_dir, keep=("arrived_at",))
    out = (actions.groupBy("guid", F.window("arrived_at", size).alias("w"))
                  .agg(F.count(F.lit(1)).alias("n"), duration_total().alias("total")))
    return out.select("guid", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "n", exact_average(F.col("total"), F.col("n")).alias("avg_duration"))


def user_running_duration(spark: SparkSession, data_dir: str, bucket_width: int | None = None) -> DataFrame:
    """Per user in arrival order, the running count and total duration after every action."""
    actions = load_actions(spark, data_dir, keep=("line_id",)).select("line_id", "guid", "duration")
    kwargs = {"bucket_width": bucket_width} if bucket_width else {}
    out = running_aggregate(actions, ["guid"], ["line_id"],
                            [running_count("n"), running_sum("duration_sum", F.col("duration").cast("bigint"))],
                            **kwargs)
    return out.select("line_id", "guid", "n", "duration_sum")


# ---------------------------------------------------------------------------
# Reference answers in DuckDB SQL over the stored tables.

VALID_ACTIONS_SQL = """
WITH cut AS (
  SELECT line_id, arrived_at, string_split(line, ',') AS p FROM action_lines
), actions AS (
  SELECT line_id, arrived_at,
         try_cast(p[1] AS BIGINT) AS guid, p[2] AS event_id, try_cast(p[3] AS BIGINT) AS ts,
         p[4] AS page_id, try_cast(p[5] AS INTEGER) AS duration
  FROM cut
  WHERE len(p) >= 5
    AND regexp_full_match(p[1], '[+-]?[0-9]+') AND try_cast(p[1] AS BIGINT) IS NOT NULL
    AND regexp_full_match(p[3], '[+-]?[0-9]+') AND try_cast(p[3] AS BIGINT) IS NOT NULL
    AND regexp_full_match(p[5], '[+-]?[0-9]+') AND try_cast(p[5] AS INTEGER) IS NOT NULL
), win AS (
  SELECT a.*, s AS window_start, s + 30000 AS window_end
  FROM actions a, unnest([ts - (ts % 10000 + 10000) % 10000,
                          ts - (ts % 10000 + 10000) % 10000 - 10000,
                          ts - (ts % 10000 + 10000) % 10000 - 20000]) AS u(s)
)"""

ACTION_PARSE_SQL = VALID_ACTIONS_SQL + """
SELECT line_id, guid, event_id, ts, to_timestamp(0) + to_microseconds(ts * 1000) AS event_time, page_id, duration
FROM actions"""

WINDOW_ACTION_COUNT_SQL = VALID_ACTIONS_SQL + """
SELECT guid, window_start, window_end, count(*) AS n
FROM win GROUP BY ALL"""

WINDOW_AVG_DURATION_SQL = VALID_ACTIONS_SQL + """
SELECT guid, window_start, window_end, count(*) AS n,
       CAST(sum(duration) AS DOUBLE) / count(*) AS avg_duration
FROM win GROUP BY ALL"""

WINDOW_COUNT_FIRST_ACTION_SQL = VALID_ACTIONS_SQL + """
SELECT guid, window_start, window_end, count(*) AS n, min(line_id) AS first_line_id,
       arg_min(event_id, line_id) AS event_id, arg_min(ts, line_id) AS ts,
       arg_min(page_id, line_id) AS page_id, arg_min(duration, line_id) AS duration
FROM win GROUP BY guid, window_start, window_end"""

WINDOW_MAX_DURATION_SQL = VALID_ACTIONS_SQL + """
SELECT guid, window_start, window_end, max(duration) AS max_duration, min(line_id) AS first_line_id,
       arg_min(event_id, line_id) AS event_id, arg_min(ts, line_id) AS ts,
       arg_min(page_id, line_id) AS page_id
FROM win GROUP BY guid, window_start, window_end"""

WINDOW_LONGEST_ACTION_SQL = VALID_ACTIONS_SQL + """
SELECT guid, window_start, window_end, line_id, event_id, ts, page_id, duration
FROM win
QUALIFY row_number() OVER (PARTITION BY guid, window_start ORDER BY duration DESC, line_id) = 1"""

WINDOW_ACTION_METRICS_SQL = VALID_ACTIONS_SQL + """
SELECT guid, window_start, window_end, count(*) AS n, CAST(sum(duration) AS BIGINT) AS sum_duration,
       CAST(sum(duration) AS DOUBLE) / count(*) AS avg_duration, max(duration) AS max_duration,
       arg_min(line_id, (-duration::BIGINT, line_id)) AS longest_line_id
FROM win GROUP BY guid, window_start, window_end"""

PAGE_TYPE_WINDOW_AVG_SQL = VALID_ACTIONS_SQL + """
SELECT page_id, window_start, window_end, event_id, count(*) AS n,
       CAST(sum(duration) AS DOUBLE) / count(*) AS avg_duration
FROM win GROUP BY ALL"""

TOP_TYPES_PER_PAGE_SQL = VALID_ACTIONS_SQL + """,
avgs AS (
  SELECT page_id, window_start, window_end, event_id,
         CAST(sum(duration) AS DOUBLE) / count(*) AS avg_duration
  FROM win GROUP BY ALL
)
SELECT page_id, window_start, window_end,
       CAST(row_number() OVER (PARTITION BY page_id, window_start ORDER BY avg_duration DESC, event_id) AS INTEGER) AS place,
       event_id, avg_duration
FROM avgs
QUALIFY place <= 2"""

TOP_ACTIONS_PER_USER_SQL = VALID_ACTIONS_SQL + """
SELECT guid, window_start, window_end,
       CAST(row_number() OVER (PARTITION BY guid, window_start ORDER BY duration DESC, line_id) AS INTEGER) AS place,
       line_id, event_id, ts, page_id, duration
FROM win
QUALIFY place <= 2"""

TOP_ACTIONS_REPORT_SQL = VALID_ACTIONS_SQL + """
SELECT guid, window_start,
       CAST(row_number() OVER (PARTITION BY guid, window_start ORDER BY duration DESC, line_id) AS INTEGER) AS place,
       '窗口start:' || window_start || ',窗口end:' || window_end || ',' || guid || ',' || event_id || ','
         || ts || ',' || page_id || ',' || duration AS line
FROM win
QUALIFY place <= 2"""

TUMBLING_AVG_DURATION_SQL = VALID_ACTIONS_SQL + """
SELECT guid, to_timestamp(floor(epoch_us(arrived_at) / 30000000) * 30) AS window_start,
       to_timestamp(floor(epoch_us(arrived_at) / 30000000) * 30 + 30) AS window_end,
       count(*) AS n, CAST(sum(duration) AS DOUBLE) / count(*) AS avg_duration
FROM actions GROUP BY ALL"""

USER_RUNNING_DURATION_SQL = VALID_ACTIONS_SQL + """
SELECT line_id, guid,
       count(*) OVER (PARTITION BY guid ORDER BY line_id ROWS UNBOUNDED PRECEDING) AS n,
       CAST(sum(duration) OVER (PARTITION BY guid ORDER BY line_id ROWS UNBOUNDED PRECEDING) AS BIGINT) AS duration_sum
FROM actions"""

WINDOW_AVG_DURATION_FINE_SQL = VALID_ACTIONS_SQL + """,
changes AS (
  SELECT guid, p, sum(dn) AS dn, sum(ds) AS ds FROM (
    SELECT guid, (ts - 29999) + ((-(ts - 29999)) % 10 + 10) % 10 AS p, 1 AS dn, duration::BIGINT AS ds FROM actions
    UNION ALL
    SELECT guid, ts - (ts % 10 + 10) % 10 + 10 AS p, -1 AS dn, -duration::BIGINT AS ds FROM actions
  ) GROUP BY guid, p
), acc AS (
  SELECT guid, p,
         sum(dn) OVER (PARTITION BY guid ORDER BY p ROWS UNBOUNDED PRECEDING) AS n,
         sum(ds) OVER (PARTITION BY guid ORDER BY p ROWS UNBOUNDED PRECEDING) AS total,
         lead(p) OVER (PARTITION BY guid ORDER BY p) AS next_p
  FROM changes
)
SELECT guid, p AS first_start, next_p - 10 AS last_start, CAST(n AS BIGINT) AS n,
       CAST(total AS DOUBLE) / n AS avg_duration
FROM acc WHERE n > 0"""

ACTION_QUARANTINE_SQL = VALID_ACTIONS_SQL + """
SELECT line_id, line FROM action_lines WHERE line_id NOT IN (SELECT line_id FROM actions)"""
