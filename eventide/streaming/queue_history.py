"""Live log events joined with a fixed part of a message queue.

The queue is read once, up to given offsets. What it says about every user is stored next
to the job's progress, so a restart goes on with the same part. Each log event then
gains the number of its user's earlier queue events and the last of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.operators.events import parse_events
from eventide.operators.running import running_aggregate, running_max, running_sum
from eventide.sources.queue import Offsets, select_offsets
from eventide.streaming.runner import committed_batches, read_batches, start_batches, write_batch

LOG_COLUMNS = ["guid", "session_id", "event_id", "time_stamp"]
# A busy user's events are spread over tasks by this range of event time.
RANGE_MS = 86_400_000


def queue_history(records: DataFrame, ending: Offsets = "latest") -> DataFrame:
    """``(guid, time_stamp, n, last)``: valid queue events per user and time, and the last stored of them.

    Of events with equal times the last is the one with the largest topic, then
    partition, then offset.
    """
    events = parse_events(select_offsets(records, ending=ending))
    last = F.max(F.struct("topic", "queue_partition", "record_offset", "event_id"))
    return events.groupBy("guid", "time_stamp").agg(F.count("*").alias("n"), last.alias("last"))


def with_history(log: DataFrame, history: DataFrame) -> DataFrame:
    """Every row of ``log`` with ``earlier_n``, ``last_event_id`` and ``last_time_stamp``.

    Queue events count up to and including the row's own time. A row without any gets
    0 and nulls, and equal rows stay apart.
    """
    known = history.join(log.select("guid").distinct(), "guid", "left_semi")
    rows = log.select(*LOG_COLUMNS, F.lit(1).alias("live")).unionByName(
        known.select("guid", "time_stamp", "n", F.struct("time_stamp", "last").alias("at"), F.lit(0).alias("live")),
        allowMissingColumns=True)
    found = running_aggregate(rows, ["guid"], ["time_stamp", "live"],
                              [running_sum("earlier_n", F.coalesce("n", F.lit(0))), running_max("latest", F.col("at"))],
                              bucket_width=RANGE_MS)
    return found.where("live = 1").select(*LOG_COLUMNS, "earlier_n", F.col("latest.last.event_id").alias("last_event_id"),
                                          F.col("latest.time_stamp").alias("last_time_stamp"))


def join_live_log(log: DataFrame, records: DataFrame, out_dir: str, checkpoint: str, ending: Offsets = "latest",
                  trigger: str | None = None) -> StreamingQuery:
    """Write a stream of log events with their queue history to ``out_dir``.

    ``records`` are read up to ``ending`` when the job first starts, and not again after
    a restart. Read the rows with :func:`eventide.streaming.runner.read_batches`.
    """
    spark = log.sparkSession
    stored = f"{checkpoint.rstrip('/')}/queue_history"
    if not committed_batches(spark, stored):
        write_batch(queue_history(records, ending), stored, 0)
    history = read_batches(spark, stored)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            write_batch(with_history(batch, history), out_dir, batch_id)
        finally:
            batch.unpersist()

    return start_batches(log.select(*LOG_COLUMNS), handle, checkpoint, trigger)
