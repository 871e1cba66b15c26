"""Reports on users: the ways they take through the pages, and what each did over all feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.windows import day_of
from eventide.operators.actions import parse_actions
from eventide.operators.events import parse_events
from eventide.operators.running import with_next_row
from eventide.plans.actions import VALID_ACTIONS_SQL, load_actions
from eventide.plans.queue import VALID_EVENTS_SQL, stored_records
from eventide.sources.tables import read_table

DAY_MS = 86_400_000


def page_flow(spark: SparkSession, data_dir: str, gap: int = 1_800_000) -> DataFrame:
    """Where users go from each page: ``(from_page, to_page, n, share, median_pause)``.

    An action leads to the user's next one if that follows within ``gap`` ms;
    otherwise the visit ends there and ``to_page`` is null. Lines sent again count
    once. A busy user's actions are spread over tasks by day.
    """
    lines = read_table(spark, data_dir, "action_lines").groupBy("line").agg(F.min("line_id").alias("line_id"))
    actions = parse_actions(lines).select("guid", "ts", "line_id", "page_id")
    # A pause too long for 64 bits is null and ends the visit, too.
    pause = F.try_subtract("next.ts", "ts")
    steps = (with_next_row(actions, ["guid"], ["ts", "line_id"], ["page_id"], bucket_width=DAY_MS)
             .withColumn("pause", F.when(pause <= gap, pause))
             .select(F.col("page_id").alias("from_page"),
                     F.when(F.col("pause").isNotNull(), F.col("next.page_id")).alias("to_page"), "pause"))
    median = F.expr("percentile_disc(0.5) within group (order by pause)").cast("long")
    flow = steps.groupBy("from_page", "to_page").agg(F.count("*").alias("n"), median.alias("median_pause"))
    share = F.col("n") / F.sum("n").over(Window.partitionBy("from_page"))
    return flow.select("from_page", "to_page", "n", share.alias("share"), "median_pause")


def user_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per user over web actions, queue events and the event log.

    Rows of one feed with the same user, event type and time are one activity, so
    resends and retries don't count. Times on the first day of 1970 stand for
    unknown ones and are left out.
    """
    feeds = {"actions": (load_actions(spark, data_dir, keep=()), "ts"),
             "queue_events": (parse_events(stored_records(spark, data_dir), keep=()), "time_stamp"),
             "log_events": (read_table(spark, data_dir, "event_log"), "time_stamp")}
    # Each feed is reduced to days first, so that a busy user's activities meet in no single task.
    daily = None
    for name, (rows, time) in feeds.items():
        activities = rows.select("guid", "event_id", F.col(time).alias("ts")).where(F.col("ts") >= DAY_MS).distinct()
        counts = [(F.count("*") if n == name else F.max(F.lit(0).cast("long"))).alias(n) for n in feeds]
        days = (activities.groupBy("guid", day_of(F.col("ts")).alias("day"))
                .agg(*counts, F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")))
        daily = days if daily is None else daily.unionByName(days)
    return (daily.groupBy("guid").agg(*[F.sum(n).alias(n) for n in feeds], F.min("first_ts").alias("first_ts"),
                                      F.max("last_ts").alias("last_ts"), F.count_distinct("day").alias("active_days")))


PAGE_FLOW_SQL = VALID_ACTIONS_SQL + """,
counted AS (SELECT min(line_id) AS line_id FROM action_lines GROUP BY line),
timed AS (
  SELECT page_id AS from_page, lead(page_id) OVER w AS next_page, CAST(lead(ts) OVER w AS HUGEINT) - ts AS pause
  FROM actions WHERE line_id IN (SELECT line_id FROM counted)
  WINDOW w AS (PARTITION BY guid ORDER BY ts, line_id)),
steps AS (
  SELECT from_page, CASE WHEN pause <= 1800000 THEN next_page END AS to_page,
         CASE WHEN pause <= 1800000 THEN CAST(pause AS BIGINT) END AS pause
  FROM timed),
flow AS (
  SELECT from_page, to_page, count(*) AS n, quantile_disc(pause, 0.5) AS median_pause
  FROM steps GROUP BY from_page, to_page)
SELECT from_page, to_page, n, n / sum(n) OVER (PARTITION BY from_page) AS share, median_pause FROM flow"""

USER_OVERVIEW_SQL = "WITH web AS (" + VALID_ACTIONS_SQL + """
SELECT guid, event_id, ts FROM actions),
queued AS (""" + VALID_EVENTS_SQL + """
SELECT guid, event_id, time_stamp AS ts FROM events),
activities AS (
  SELECT 'web' AS feed, guid, event_id, ts FROM web
  UNION SELECT 'queue', guid, event_id, ts FROM queued
  UNION SELECT 'log', guid, event_id, time_stamp FROM event_log)
SELECT guid, count(*) FILTER (feed = 'web') AS actions, count(*) FILTER (feed = 'queue') AS queue_events,
       count(*) FILTER (feed = 'log') AS log_events, min(ts) AS first_ts, max(ts) AS last_ts,
       count(DISTINCT ts // 86400000) AS active_days
FROM activities WHERE ts >= 86400000 GROUP BY guid"""
