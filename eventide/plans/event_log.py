"""Event-log exports: JSON lines, text, CSV, Parquet and hour-bucketed files.

The typed event log (``guid, session_id, event_id, time_stamp, event_info``)
is written in each format and read back, so the returned DataFrame is what a
downstream reader of the files sees. Rows that occur twice in the log are
written twice. Outputs go to ``out_dir`` or, by default, to a fresh folder
below the session's shared folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.events import EVENT_COLUMNS, event_json, event_text, hour_bucket
from eventide.operators.windows import windowed
from eventide.session import new_work_dir
from eventide.sinks.files import (read_bucketed_lines, read_csv, read_parquet, read_text_lines,
                                  write_bucketed_lines, write_csv, write_parquet, write_text)
from eventide.sources.tables import read_table

CSV_SCHEMA = "event_id string, guid long, event_info string, session_id string, time_stamp long"


def event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "event_log").select(*EVENT_COLUMNS)


def csv_rows(events: DataFrame) -> DataFrame:
    """The CSV layout: event type, user, info as a JSON object, session, time."""
    return events.select("event_id", "guid", F.to_json("event_info").alias("event_info"),
                         "session_id", "time_stamp")


def event_log_json_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event as one JSON object line."""
    return event_log(spark, data_dir).select(event_json().alias("line"))


def event_log_text_overwrite(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every event as one text line, as a new output version that replaces earlier ones for readers."""
    out = out_dir or new_work_dir(spark, "event_log_text")
    write_text(event_log(spark, data_dir).select(event_text().alias("line")), out)
    return read_text_lines(spark, out)


def event_log_csv_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Headerless CSV export as a new output version (earlier runs are superseded), read back with its schema."""
    out = out_dir or new_work_dir(spark, "event_log_csv")
    write_csv(csv_rows(event_log(spark, data_dir)), out)
    return read_csv(spark, out, CSV_SCHEMA)


def event_log_parquet_sink(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parquet export of the event log, read back."""
    out = out_dir or new_work_dir(spark, "event_log_parquet")
    write_parquet(event_log(spark, data_dir), out)
    return read_parquet(spark, out).select(*EVENT_COLUMNS)


def event_log_bucketed_files(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                             max_records: int = 100_000) -> DataFrame:
    """JSON lines in hourly event-time folders with at most ``max_records`` lines per file."""
    out = out_dir or new_work_dir(spark, "event_log_bucketed")
    rows = event_log(spark, data_dir).select(hour_bucket(F.col("time_stamp")).alias("bucket"),
                                             event_json().alias("line"))
    write_bucketed_lines(rows, out, max_records=max_records)
    return read_bucketed_lines(spark, out)


def event_type_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per event type and sliding 30 s window (a null type is a key of its own)."""
    out = windowed(event_log(spark, data_dir), ["event_id"], [F.count(F.lit(1)).alias("n")], ts="time_stamp")
    return out.select("event_id", "window_start", "window_end", "n")


# ---------------------------------------------------------------------------
# Reference answers in DuckDB SQL over the stored tables.

EVENT_LOG_PARQUET_SINK_SQL = """
SELECT guid, session_id, event_id, time_stamp, event_info FROM event_log"""

EVENT_TYPE_WINDOW_COUNTS_SQL = """
SELECT event_id, s AS window_start, s + 30000 AS window_end, count(*) AS n
FROM event_log, unnest([time_stamp - (time_stamp % 10000 + 10000) % 10000,
                        time_stamp - (time_stamp % 10000 + 10000) % 10000 - 10000,
                        time_stamp - (time_stamp % 10000 + 10000) % 10000 - 20000]) AS u(s)
GROUP BY ALL"""

EVENT_LOG_TEXT_OVERWRITE_SQL = """
SELECT replace(replace(
         'EventLog(guid=' || coalesce(CAST(guid AS VARCHAR), 'null')
         || ', sessionId=' || coalesce(session_id, 'null')
         || ', eventId=' || coalesce(event_id, 'null')
         || ', timeStamp=' || coalesce(CAST(time_stamp AS VARCHAR), 'null')
         || ', eventInfo=' || CASE WHEN event_info IS NULL THEN 'null'
              ELSE '{' || array_to_string(list_transform(map_entries(event_info),
                        lambda e: e.key || '=' || coalesce(e.value, 'null')), ', ') || '}' END
         || ')', chr(10), '\\n'), chr(13), '\\r') AS line
FROM event_log"""

EVENT_LOG_CSV_EXPORT_SQL = """
SELECT event_id, guid, CAST(to_json(event_info) AS VARCHAR) AS event_info, session_id, time_stamp
FROM event_log"""
