"""Jobs over message-queue records of app events.

The stored ``event_messages`` table holds the records of the two event topics
exactly as the broker kept them (a null payload is a tombstone; a producer
retry is a second record). The same functions apply to records read live with
:func:`eventide.sources.queue.read_kafka`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.events import (EVENT_COLUMNS, event_json, hour_bucket, invalid_events, parse_events,
                                       with_event_fields)
from eventide.operators.windows import windowed
from eventide.session import new_work_dir
from eventide.sinks.files import read_bucketed_lines, write_bucketed_lines, write_with_quarantine
from eventide.sources.queue import Offsets, select_offsets
from eventide.sources.tables import read_table

TOPICS = ["app-events", "app-events-web"]


def stored_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "event_messages")


def queue_value_decode(spark: SparkSession, data_dir: str, topics: list[str] | None = None) -> DataFrame:
    """Every record of the chosen topics from the earliest offset, value as text."""
    return select_offsets(stored_records(spark, data_dir), topics=topics or TOPICS)


def queue_bounded_backfill(spark: SparkSession, data_dir: str, starting: Offsets = "earliest",
                           ending: Offsets = "latest") -> DataFrame:
    """Records between the starting and ending offsets of every partition; the read then ends."""
    return select_offsets(stored_records(spark, data_dir), starting, ending)


def queue_event_parse(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed app events from the record payloads, parsed once and written below ``out_dir``.

    Invalid records go to a quarantine there, with their payload.
    """
    record = ["topic", "queue_partition", "record_offset"]
    parsed = with_event_fields(stored_records(spark, data_dir)).select(*record, *EVENT_COLUMNS, "payload", "event_ok")
    valid, _ = write_with_quarantine(parsed, "event_ok", out_dir or new_work_dir(spark, "queue_events"), "payload")
    return valid.select(*record, *EVENT_COLUMNS)


def queue_event_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose payload is not a valid event: ``(topic, queue_partition, record_offset, payload)``."""
    return invalid_events(stored_records(spark, data_dir))


def queue_user_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per user and sliding 30 s window of event time, straight from the records."""
    events = parse_events(stored_records(spark, data_dir), keep=())
    return windowed(events, ["guid"], [F.count(F.lit(1)).alias("n")], ts="time_stamp")


def bucketed_event_lines(events: DataFrame) -> DataFrame:
    """Events as ``(bucket, line)``: the UTC hour folder and the JSON line."""
    return events.select(hour_bucket(F.col("time_stamp")).alias("bucket"), event_json().alias("line"))


def queue_to_bucketed_files(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                            max_records: int = 100_000) -> DataFrame:
    """Write valid events as JSON lines into hourly folders, then read the files back."""
    out = out_dir or new_work_dir(spark, "queue_bucketed")
    events = parse_events(stored_records(spark, data_dir), keep=())
    write_bucketed_lines(bucketed_event_lines(events), out, max_records=max_records)
    return read_bucketed_lines(spark, out)


# ---------------------------------------------------------------------------
# Reference answers in DuckDB SQL over the stored tables.

VALID_EVENTS_SQL = """
WITH j AS (
  SELECT topic, queue_partition, record_offset, CAST(payload AS JSON) AS doc FROM event_messages
  WHERE payload IS NOT NULL AND json_valid(payload) AND json_type(CAST(payload AS JSON)) = 'OBJECT'
), info AS (
  SELECT topic, queue_partition, record_offset, map_from_entries(list((key, v) ORDER BY id)) AS m
  FROM (SELECT topic, queue_partition, record_offset, je.key AS key, je.value ->> '$' AS v, je.id AS id,
               row_number() OVER (PARTITION BY topic, queue_partition, record_offset, je.key ORDER BY je.id DESC) AS r
        FROM j, json_each(json_extract(j.doc, '$.eventInfo')) AS je
        WHERE json_type(j.doc, '$.eventInfo') = 'OBJECT')
  WHERE r = 1
  GROUP BY topic, queue_partition, record_offset
), e AS (
  SELECT j.topic, j.queue_partition, j.record_offset,
         CASE WHEN json_type(doc, '$.guid') IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract_string(doc, '$.guid') AS BIGINT)
              WHEN json_type(doc, '$.guid') = 'VARCHAR' AND regexp_full_match(json_extract_string(doc, '$.guid'), '-?[0-9]+')
                THEN try_cast(json_extract_string(doc, '$.guid') AS BIGINT) END AS guid,
         json_extract_string(doc, '$.sessionId') AS session_id,
         json_extract_string(doc, '$.eventId') AS event_id,
         CASE WHEN json_type(doc, '$.timeStamp') IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract_string(doc, '$.timeStamp') AS BIGINT)
              WHEN json_type(doc, '$.timeStamp') = 'VARCHAR' AND regexp_full_match(json_extract_string(doc, '$.timeStamp'), '-?[0-9]+')
                THEN try_cast(json_extract_string(doc, '$.timeStamp') AS BIGINT) END AS time_stamp,
         CASE WHEN json_type(doc, '$.eventInfo') = 'OBJECT'
              THEN coalesce(info.m, MAP([]::VARCHAR[], []::VARCHAR[])) END AS event_info
  FROM j LEFT JOIN info USING (topic, queue_partition, record_offset)
), events AS (
  SELECT * FROM e WHERE guid IS NOT NULL AND time_stamp IS NOT NULL
)"""

QUEUE_EVENT_PARSE_SQL = VALID_EVENTS_SQL + """
SELECT topic, queue_partition, record_offset, guid, session_id, event_id, time_stamp, event_info FROM events"""

QUEUE_USER_WINDOW_COUNTS_SQL = VALID_EVENTS_SQL + """
SELECT guid, s AS window_start, s + 30000 AS window_end, count(*) AS n
FROM events, unnest([time_stamp - (time_stamp % 10000 + 10000) % 10000,
                     time_stamp - (time_stamp % 10000 + 10000) % 10000 - 10000,
                     time_stamp - (time_stamp % 10000 + 10000) % 10000 - 20000]) AS u(s)
GROUP BY ALL"""

QUEUE_VALUE_DECODE_SQL = """
SELECT topic, queue_partition, record_offset, msg_ts, msg_key, payload FROM event_messages"""

QUEUE_BOUNDED_BACKFILL_SQL = QUEUE_VALUE_DECODE_SQL

QUEUE_EVENT_QUARANTINE_SQL = VALID_EVENTS_SQL + """
SELECT m.topic, m.queue_partition, m.record_offset, m.payload
FROM event_messages m ANTI JOIN events e USING (topic, queue_partition, record_offset)"""
