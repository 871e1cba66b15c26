"""Live reminders for carts that were left with items in them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from eventide.functions.numbers import json_integer, json_object, parse_once
from eventide.operators.profiles import JSON_OPTIONS
from eventide.streaming.parts import last_snapshot, put_snapshot
from eventide.streaming.runner import start_batches, write_batch

SESSION = ["guid", "session_id"]
STEPS = ("guid long, session_id string, cell long, retry string, change int, first_us long, last_us long")


def cart_steps(records: DataFrame, wait_us: int) -> DataFrame:
    """What queue records say about carts: sessions' activity, and items added or removed.

    Times are cut into cells of ``wait_us``. Two records of a session in one cell are never
    further apart, so they belong to one visit, and a busy session becomes one row per cell
    and cart record before anything is ordered. ``retry`` tells cart records apart by their text.
    """
    text, value = T.StringType(), T.VariantType()
    schema = T.StructType([T.StructField("guid", text), T.StructField("timeStamp", text),
                           T.StructField("sessionId", value), T.StructField("eventId", value)])

    def string(field: str):
        return F.when(F.schema_of_variant(field) == "STRING", F.try_variant_get(F.col(field), "$", "string"))

    read = parse_once(records.select("payload", F.unix_micros("msg_ts").alias("us")),
                      json_object(F.col("payload"), schema, JSON_OPTIONS), "e")
    event = string("e.eventId")
    change = F.when(event == "cartAdd", 1).when(event == "cartRemove", -1).otherwise(0)
    steps = (read.where(json_integer(F.col("e.timeStamp"), "bigint").isNotNull())
             .select(json_integer(F.col("e.guid"), "bigint").alias("guid"), string("e.sessionId").alias("session_id"),
                     F.floor(F.col("us") / F.lit(wait_us)).alias("cell"), change.alias("change"), "payload", "us")
             .where("guid is not null and session_id is not null"))
    return (steps.withColumn("retry", F.when(F.col("change") != 0, F.sha2("payload", 256)))
            .groupBy(*SESSION, "cell", "retry", "change").agg(F.min("us").alias("first_us"), F.max("us").alias("last_us")))


def with_visits(steps: DataFrame, wait_us: int) -> DataFrame:
    """Add ``first_at`` and ``last_at``, the bounds of the visit that each step belongs to."""
    by_cell = Window.partitionBy(*SESSION).orderBy("cell")
    cells = steps.groupBy(*SESSION, "cell").agg(F.min("first_us").alias("low"), F.max("last_us").alias("high"))
    opens = F.coalesce(F.col("low") - F.lag("high").over(by_cell) > wait_us, F.lit(True))
    visits = (cells.withColumn("opened", F.when(opens, F.col("low")))
              .withColumn("first_at", F.max("opened").over(by_cell))
              .withColumn("last_at", F.max("high").over(Window.partitionBy(*SESSION, "first_at"))))
    return steps.join(visits.select(*SESSION, "cell", "first_at", "last_at"), [*SESSION, "cell"])


def start_cart_reminders(records: DataFrame, out_dir: str, checkpoint: str, wait_ms: int = 1_800_000,
                         trigger: str | None = None) -> StreamingQuery:
    """Write one reminder per visit that fell silent for more than ``wait_ms`` with items in its cart.

    ``records`` are queue records with ``payload`` and ``msg_ts``, in the order of the latter.
    ``items`` is what was added less what was removed; a record sent again within a visit
    counts once. Only visits that may go on are kept from batch to batch. Read the
    reminders with :func:`eventide.streaming.runner.read_batches`.
    """
    wait_us = wait_ms * 1000
    open_dir, time_dir = (f"{checkpoint.rstrip('/')}/{name}" for name in ("open_visits", "time_reached"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.persist()
        try:
            times = [batch.agg(F.unix_micros(F.max("msg_ts"))).first()[0]]
            earlier = last_snapshot(spark, time_dir, "until long", batch_id)
            times = [t for t in (*times, earlier.first()["until"] if earlier is not None else None) if t is not None]
            if not times:
                return
            put_snapshot(spark.createDataFrame([(max(times),)], "until long"), time_dir, batch_id)
            steps, waiting = cart_steps(batch, wait_us), last_snapshot(spark, open_dir, STEPS, batch_id)
            if waiting is not None:
                steps = steps.unionByName(waiting)
            placed = with_visits(steps, wait_us).persist()
            over = F.col("last_at") < max(times) - wait_us
            once = placed.where(over).select(*SESSION, "first_at", "last_at", "retry", "change").distinct()
            left = once.groupBy(*SESSION, "first_at", "last_at").agg(F.sum("change").alias("items")).where("items > 0")
            write_batch(left.select(*SESSION, F.timestamp_micros("first_at").alias("first_at"),
                                    F.timestamp_micros("last_at").alias("last_at"), "items"), out_dir, batch_id)
            put_snapshot(placed.where(~over).drop("first_at", "last_at"), open_dir, batch_id)
            placed.unpersist()
        finally:
            batch.unpersist()

    return start_batches(records, handle, checkpoint, trigger)
