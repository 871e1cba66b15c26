"""How many different users a page reaches in a day, a week or any other span.

Distinct users of several days cannot be added up, and keeping every user of every day
would grow with the traffic. Each page and day therefore keeps a sketch of its users,
at most 16 KB large, and sketches of several days merge into one of the whole span.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.functions.windows import day_of
from eventide.operators.actions import parse_actions
from eventide.streaming.parts import put_parts, read_parts
from eventide.streaming.runner import start_batches

SUMMARIES = "event_day long, page_id string, n long, users binary"
# 2^14 registers: estimates are within 1 % in two of three cases, and practically always within 5 %.
SKETCH_SIZE = 14


def daily_summaries(actions: DataFrame) -> DataFrame:
    """The number of actions and a sketch of the users per page and day."""
    return (actions.groupBy(day_of(F.col("ts")).alias("event_day"), "page_id")
            .agg(F.count("*").alias("n"), F.hll_sketch_agg("guid", SKETCH_SIZE).alias("users")))


def merge_summaries(summaries: DataFrame) -> DataFrame:
    """One summary per page and day from several; the order makes no difference."""
    return summaries.groupBy("event_day", "page_id").agg(F.sum("n").alias("n"), F.hll_union_agg("users").alias("users"))


def reach(summaries: DataFrame, spans: tuple[int, ...] = (1, 7)) -> DataFrame:
    """Actions and distinct users of every page in the ``spans`` days up to each day on which it has an action."""
    def of_span(days: int):
        window = Window.partitionBy("page_id").orderBy("event_day").rangeBetween(1 - days, 0)
        users = F.hll_sketch_estimate(F.hll_union_agg("users").over(window)).cast("double")
        return F.struct(F.lit(days).alias("span_days"), F.sum("n").over(window).alias("n"), users.alias("users"))

    spread = summaries.select("page_id", "event_day", F.array(*[of_span(days) for days in spans]).alias("of"))
    return spread.select("page_id", "event_day", F.explode("of").alias("s")).select("page_id", "event_day", "s.*")


def keep_page_reach(lines: DataFrame, table_dir: str, checkpoint: str, trigger: str | None = None) -> StreamingQuery:
    """Keep the daily summaries below ``table_dir`` up to date with a stream of action lines.

    A run reads new lines only and rewrites the days that they touch. Invalid lines are left out.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        new = daily_summaries(parse_actions(batch, keep=())).persist()
        try:
            days = [r[0] for r in new.select("event_day").distinct().toLocalIterator()]
            if days:
                known = read_parts(batch.sparkSession, table_dir, "event_day", SUMMARIES, days, before=batch_id)
                put_parts(merge_summaries(new.unionByName(known)), table_dir, "event_day", batch_id)
        finally:
            new.unpersist()

    return start_batches(lines, handle, checkpoint, trigger)


def read_page_reach(spark: SparkSession, table_dir: str, spans: tuple[int, ...] = (1, 7)) -> DataFrame:
    """The reach of every page as it stands now, from the stored summaries alone."""
    return reach(read_parts(spark, table_dir, "event_day", SUMMARIES), spans)
