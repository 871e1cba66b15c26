"""Reports over the stored feeds: visits, cohorts, funnels, late arrival, trends and friend networks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.tokens import word_runs
from eventide.functions.windows import day_of
from eventide.operators.events import with_event_fields
from eventide.operators.running import running_aggregate, running_max, running_sum
from eventide.operators.windows import assign_windows
from eventide.plans.actions import load_actions
from eventide.plans.profiles import load_profiles
from eventide.session import new_work_dir
from eventide.sinks.files import write_parquet
from eventide.sources.tables import read_table

DAY_MS = 86_400_000
FUNNEL = ("appOpen", "screenView", "bannerShow", "bannerTap")


def user_sessions(spark: SparkSession, data_dir: str, gap: int = 1_800_000) -> DataFrame:
    """Visits: each user's actions cut wherever more than ``gap`` ms pass without one.

    Visits are numbered by running counts over ranges of event time, so a busy
    user's actions are spread over many tasks.
    """
    actions = load_actions(spark, data_dir).select("guid", "ts", "line_id", "page_id", "duration")
    order = ["ts", "line_id"]
    timed = running_aggregate(actions, ["guid"], order, [], bucket_width=DAY_MS, with_next=True)
    # A pause too long for 64 bits also ends a visit; a user's last action has no next one.
    pause = F.coalesce(F.try_subtract("next_ts", "ts") > gap, F.col("next_ts").isNotNull())
    timed = timed.withColumn("ends", pause.cast("long"))
    counted = running_aggregate(timed, ["guid"], order, [running_sum("ended", F.col("ends"))], bucket_width=DAY_MS)
    place = F.struct("ts", "line_id")
    return (counted.withColumn("session_no", F.col("ended") - F.col("ends") + 1).groupBy("guid", "session_no")
            .agg(F.min("ts").alias("session_start"), F.max("ts").alias("session_end"), F.count("*").alias("n"),
                 F.sum(F.col("duration").cast("long")).alias("duration_sum"),
                 F.count_distinct("page_id").alias("pages"), F.min_by("page_id", place).alias("entry_page"),
                 F.max_by("page_id", place).alias("exit_page")))


def late_action_audit(spark: SparkSession, data_dir: str, delay: int = 0) -> DataFrame:
    """Per sliding window: all actions, those that came after it had closed, and the delay that would keep them.

    A window closes for good once an action with a time of its end plus ``delay`` arrives.
    """
    actions = load_actions(spark, data_dir).select("line_id", "ts", F.lit(1).alias("everyone"))
    seen = running_aggregate(actions, ["everyone"], ["line_id"], [running_max("latest", F.col("ts"))])
    over = F.coalesce(F.try_subtract("latest", F.col("window_end") - 1), F.lit((1 << 63) - 1))
    return (assign_windows(seen).withColumn("over", F.greatest(over, F.lit(0))).groupBy("window_start", "window_end")
            .agg(F.count("*").alias("n"), F.count_if(F.col("over") > delay).alias("n_late"),
                 F.max("over").alias("delay_needed")))


def user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Of the users first seen on a day, how many were active again each number of days later."""
    days = (read_table(spark, data_dir, "event_log").where("time_stamp != 0")
            .select("guid", day_of(F.col("time_stamp")).alias("day")).distinct()
            .withColumn("cohort_day", F.min("day").over(Window.partitionBy("guid"))))
    users = (days.groupBy("cohort_day", (F.col("day") - F.col("cohort_day")).alias("days_later"))
             .agg(F.count("*").alias("users")))
    # The first day is the largest, as every user of a cohort was active on it.
    return users.withColumn("share", F.col("users") / F.max("users").over(Window.partitionBy("cohort_day")))


def app_funnel_daily(spark: SparkSession, data_dir: str, steps: tuple[str, ...] = FUNNEL) -> DataFrame:
    """Sessions that reached each of ``steps`` in order, per day of the first step."""
    session = Window.partitionBy("guid", "session_id")
    rows = (read_table(spark, data_dir, "event_log").where(F.col("event_id").isin(*steps))
            .where("session_id is not null and time_stamp != 0").select("guid", "session_id", "event_id", "time_stamp"))
    for i, step in enumerate(steps):
        in_time = F.lit(True) if i == 0 else F.col("time_stamp") >= F.col(f"t{i - 1}")
        rows = rows.withColumn(f"t{i}", F.min(F.when((F.col("event_id") == step) & in_time, F.col("time_stamp")))
                               .over(session))
    reached = rows.groupBy("guid", "session_id").agg(*[F.first(f"t{i}").alias(f"t{i}") for i in range(len(steps))])
    steps_of = F.array(*[F.struct(F.lit(i + 1).alias("step"), F.lit(step).alias("event_id"),
                                  F.col(f"t{i}").isNotNull().alias("there")) for i, step in enumerate(steps)])
    daily = (reached.where("t0 is not null").select(day_of(F.col("t0")).alias("event_day"), F.explode(steps_of).alias("s"))
             .groupBy("event_day", "s.step", "s.event_id").agg(F.count_if("s.there").alias("sessions")))
    first = F.max(F.when(F.col("step") == 1, F.col("sessions"))).over(Window.partitionBy("event_day"))
    return daily.withColumn("share", F.col("sessions") / first)


def trending_words(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Per clock hour, the words whose share of all words rose most against the hour before."""
    hour = F.date_trunc("hour", "arrived_at")
    counts = (read_table(spark, data_dir, "text_lines")
              .select(hour.alias("hour_start"), F.explode(word_runs(F.lower("line"))).alias("word"))
              .groupBy("hour_start", "word").agg(F.count("*").alias("n")))
    next_hour = (F.col("hour_start") + F.expr("interval 1 hour")).alias("hour_start")
    both = (counts.withColumn("before", F.lit(0).cast("long"))
            .unionByName(counts.select(next_hour, "word", F.lit(0).cast("long").alias("n"), F.col("n").alias("before")))
            .groupBy("hour_start", "word").agg(F.sum("n").alias("n"), F.sum("before").alias("before")))
    totals = both.groupBy("hour_start").agg(F.sum("n").alias("words"), F.greatest(F.sum("before"), F.lit(1)).alias("words_before"))
    exact = "decimal(19,0)"
    # Within an hour the shares have common denominators, so the rise is compared exactly.
    rise = (F.col("n").cast(exact) * F.col("words_before").cast(exact)
            - F.col("before").cast(exact) * F.col("words").cast(exact))
    best = Window.partitionBy("hour_start").orderBy(F.desc("rise"), "word")
    return (both.where("n > 0").join(totals, "hour_start").withColumn("rise", rise).where("rise > 0")
            .withColumn("place", F.row_number().over(best)).where(F.col("place") <= k)
            .select("hour_start", "place", "word", "n", (F.col("n") / F.col("words")).alias("share"),
                    (F.col("before") / F.col("words_before")).alias("share_before")))


def queue_clean_events(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The queue's valid events without producer retries, written by event day.

    Records equal in topic, key and payload are one event; the first stored stays.
    Invalid records go to ``quarantine`` below ``out_dir``, the events to ``events``.
    """
    out_dir = out_dir or new_work_dir(spark, "queue_events")
    record = ["topic", "queue_partition", "record_offset"]
    fields = ["guid", "session_id", "event_id", "time_stamp", "event_info"]
    parsed = with_event_fields(read_table(spark, data_dir, "event_messages"))
    write_parquet(parsed.where("not event_ok").select(*record, "payload"), f"{out_dir}/quarantine")
    stored = F.struct("msg_ts", "queue_partition", "record_offset")
    events = (parsed.where("event_ok").groupBy("topic", "msg_key", "payload")
              .agg(F.min_by(F.struct("queue_partition", "record_offset", *fields), stored).alias("e"))
              .select("topic", "e.*").withColumn("event_day", day_of(F.col("time_stamp"))))
    written = write_parquet(events, f"{out_dir}/events", partition_by=["event_day"])
    return spark.read.schema(events.schema).parquet(written).select(*record, "event_day", *fields)


def profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The versions of every profile, with the number of friends that each one added and removed."""
    by_line = Window.partitionBy("uid").orderBy("line_id")
    friends = F.array_sort(F.array_distinct(F.filter("friends.uid", lambda x: x.isNotNull())))
    lines = (load_profiles(spark, data_dir).select("line_id", "uid", "gender", "name", friends.alias("set"))
             .withColumn("was", F.lag(F.struct("gender", "name", "set")).over(by_line)))
    opened = lines.where(~F.struct("gender", "name", "set").eqNullSafe(F.col("was")))
    before = F.coalesce("was.set", F.array().cast("array<int>"))
    return opened.select("uid", F.row_number().over(by_line).cast("int").alias("version"),
                         F.col("line_id").alias("from_line_id"), F.lead("line_id").over(by_line).alias("to_line_id"),
                         "gender", "name", F.size("set").alias("friend_count"),
                         F.size(F.array_except("set", before)).alias("added"),
                         F.size(F.array_except(before, "set")).alias("removed"))


def friend_suggestions(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Per user, the ``k`` people whom most of their friends list and they do not.

    The joins are merged: a list takes far more room unfolded than its estimated size, so no
    table of all lists may be chosen to go through the driver to every executor.
    """
    latest = load_profiles(spark, data_dir).groupBy("uid").agg(F.max_by("friends.uid", "line_id").alias("friends"))
    lists = (latest.select("uid", F.explode(F.array_distinct("friends")).alias("friend"))
             .where("friend is not null and friend != uid"))
    theirs = lists.select(F.col("uid").alias("friend"), F.col("friend").alias("suggested_uid"))
    known = lists.withColumnRenamed("friend", "suggested_uid")
    common = (lists.join(theirs.hint("merge"), "friend").where("uid != suggested_uid").groupBy("uid", "suggested_uid")
              .agg(F.count("*").alias("common")).join(known.hint("merge"), ["uid", "suggested_uid"], "left_anti"))
    best = Window.partitionBy("uid").orderBy(F.desc("common"), "suggested_uid")
    return (common.withColumn("place", F.row_number().over(best)).where(F.col("place") <= k)
            .select("uid", "place", "suggested_uid", "common"))
