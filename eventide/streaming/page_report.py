"""A daily page report that late actions correct.

Actions may arrive days after they happened. For every page and day the job keeps how
often each duration occurred and which users came, which is all that the report needs.
A run reads new files only, adds them to the days that they touch, and replaces those
days in the report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.functions.windows import day_of
from eventide.operators.actions import parse_actions
from eventide.operators.windows import exact_average
from eventide.streaming.parts import put_parts, read_parts
from eventide.streaming.runner import start_batches

FACTS = "event_day long, page_id string, duration int, guid long, n long"
REPORT = ("page_id string, event_day long, n long, users long, avg_duration double, median_duration int, "
          "p95_duration int")


def page_facts(actions: DataFrame) -> DataFrame:
    """How often each duration and each user occurs per page and day.

    A row has either a duration or a user, and facts of several inputs add up.
    """
    each = F.explode(F.array(F.struct("duration", F.lit(None).cast("long").alias("guid")),
                             F.struct(F.lit(None).cast("int").alias("duration"), "guid"))).alias("x")
    rows = actions.select(day_of(F.col("ts")).alias("event_day"), "page_id", each, F.lit(1).cast("long").alias("n"))
    return _added_up(rows.select("event_day", "page_id", "x.duration", "x.guid", "n"))


def _added_up(facts: DataFrame) -> DataFrame:
    return facts.groupBy("event_day", "page_id", "duration", "guid").agg(F.sum("n").alias("n"))


def report_pages(facts: DataFrame) -> DataFrame:
    """Actions, distinct users and typical durations per page and day.

    ``median_duration`` and ``p95_duration`` are the smallest durations that 50 % and
    95 % of the actions do not exceed.
    """
    key = ["page_id", "event_day"]
    timed = F.col("duration").isNotNull()
    page = Window.partitionBy(*key)
    # Users sort before all durations and add nothing.
    counted = facts.withColumn("times", F.when(timed, F.col("n")).otherwise(0)).select(
        "*", F.sum("times").over(page.orderBy(F.asc_nulls_first("duration"))).alias("up_to"),
        F.sum("times").over(page).alias("all"))
    typical = [F.min(F.when(timed & (100 * F.col("up_to") >= share * F.col("all")), F.col("duration"))).alias(name)
               for name, share in (("median_duration", 50), ("p95_duration", 95))]
    total = F.sum(F.col("duration").cast("long") * F.col("times"))
    return counted.groupBy(*key).agg(F.sum("times").alias("n"), F.count("guid").alias("users"),
                                     exact_average(total, F.sum("times")).alias("avg_duration"), *typical)


def keep_page_report(lines: DataFrame, table_dir: str, checkpoint: str, trigger: str | None = None) -> StreamingQuery:
    """Keep the report below ``table_dir`` up to date with a stream of action lines.

    Invalid lines are left out. Read the report with :func:`read_page_report`.
    """
    facts_dir, report_dir = f"{table_dir}/facts", f"{table_dir}/report"

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new = page_facts(parse_actions(batch, keep=())).persist()
        try:
            days = [r[0] for r in new.select("event_day").distinct().toLocalIterator()]
            if days:
                known = read_parts(spark, facts_dir, "event_day", FACTS, days, before=batch_id)
                put_parts(_added_up(new.unionByName(known)), facts_dir, "event_day", batch_id)
                changed = read_parts(spark, facts_dir, "event_day", FACTS, days, before=batch_id + 1)
                put_parts(report_pages(changed), report_dir, "event_day", batch_id)
        finally:
            new.unpersist()

    return start_batches(lines, handle, checkpoint, trigger)


def read_page_report(spark: SparkSession, table_dir: str) -> DataFrame:
    """The report as it stands now; empty before the first run."""
    return read_parts(spark, f"{table_dir}/report", "event_day", REPORT)
