"""Continuous file sinks for event streams: CSV, Parquet and hour-bucketed JSON lines.

These use Spark's file sink, which commits the files of each micro-batch in a
log next to the output (``_spark_metadata``). Readers that go through that log
see every committed batch exactly once, also after the job was stopped and
restarted from its checkpoint in the middle of a batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.operators.events import EVENT_COLUMNS, event_json, hour_bucket
from eventide.sinks.files import CSV_OPTIONS, guard_null_marks
from eventide.streaming.runner import with_trigger

EVENT_LOG_SCHEMA = ("guid long, session_id string, event_id string, time_stamp long, "
                    "event_info map<string,string>")


def event_log_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = 1) -> DataFrame:
    """New Parquet files of event-log rows appearing anywhere below ``folder``, as a stream."""
    reader = spark.readStream.schema(EVENT_LOG_SCHEMA).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder).select(*EVENT_COLUMNS)


def _start(df: DataFrame, fmt: str, out_dir: str, checkpoint: str, trigger: str | None,
           options: dict[str, str] | None = None, partition_by: list[str] | None = None) -> StreamingQuery:
    writer = (df.writeStream.format(fmt).outputMode("append").option("path", out_dir)
              .option("checkpointLocation", checkpoint).options(**(options or {})))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return with_trigger(writer, trigger).start()


def csv_sink(events: DataFrame, out_dir: str, checkpoint: str, trigger: str | None = "2 seconds") -> StreamingQuery:
    """Headerless CSV (event type, user, info as JSON, session, time), committed every trigger."""
    rows = events.select("event_id", "guid", F.to_json("event_info").alias("event_info"), "session_id", "time_stamp")
    return _start(guard_null_marks(rows), "csv", out_dir, checkpoint, trigger, CSV_OPTIONS)


def parquet_sink(events: DataFrame, out_dir: str, checkpoint: str, trigger: str | None = "10 seconds") -> StreamingQuery:
    return _start(events.select(*EVENT_COLUMNS), "parquet", out_dir, checkpoint, trigger)


def bucketed_json_sink(events: DataFrame, out_dir: str, checkpoint: str, trigger: str | None = "10 seconds",
                       max_records: int | None = 100_000) -> StreamingQuery:
    """JSON lines in hourly event-time folders; files roll per trigger and after ``max_records`` lines."""
    rows = events.select(hour_bucket(F.col("time_stamp")).alias("bucket"), event_json().alias("value"))
    options = {"maxRecordsPerFile": str(max_records)} if max_records else {}
    return _start(rows, "text", out_dir, checkpoint, trigger, options, partition_by=["bucket"])
