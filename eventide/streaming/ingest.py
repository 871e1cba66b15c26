"""Restartable ingest jobs: watched folders and queue records into typed tables.

Each job reads new input only (files not seen before, records past the saved
offsets), turns a micro-batch into typed rows plus a quarantine of rows that
do not parse, and writes both with :func:`eventide.streaming.runner.write_batch`.
Sources record which input belongs to which batch in the checkpoint, so a
restart replays an unfinished batch with the same input; readers of the
output take one attempt per batch: nothing is lost and nothing is read twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.operators.actions import with_action_fields
from eventide.operators.events import EVENT_COLUMNS, with_event_fields
from eventide.sources.text import number_lines, watch_text_folder
from eventide.streaming.runner import start_batches, with_trigger, write_batch

ACTION_TABLE_COLUMNS = ["src_file", "line_no", "guid", "event_id", "ts", "page_id", "duration"]
RECORD_KEY = ["topic", "queue_partition", "record_offset"]


def ingest_folder_lines(spark: SparkSession, watch_dir: str, out_dir: str, checkpoint: str,
                        trigger: str | None = "1 second", max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Lines of every new file below ``watch_dir`` into ``out_dir`` as ``(src_file, line_no, line)``.

    The folder is polled at the trigger interval (about once per second by default).
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(number_lines(batch), out_dir, batch_id)

    stream = watch_text_folder(spark, watch_dir, max_files_per_trigger)
    return start_batches(stream, handle, checkpoint, trigger)


def ingest_action_files(spark: SparkSession, watch_dir: str, out_dir: str, quarantine_dir: str,
                        checkpoint: str, trigger: str | None = "1 second",
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Typed actions from new action files; invalid lines go to the quarantine with file and line number."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = with_action_fields(number_lines(batch)).persist()
        try:
            write_batch(parsed.where("action_ok").select(*ACTION_TABLE_COLUMNS), out_dir, batch_id)
            write_batch(parsed.where(~F.col("action_ok")).select("src_file", "line_no", "line"),
                        quarantine_dir, batch_id)
        finally:
            parsed.unpersist()

    stream = watch_text_folder(spark, watch_dir, max_files_per_trigger)
    return start_batches(stream, handle, checkpoint, trigger)


def ingest_queue_events(records: DataFrame, out_dir: str, quarantine_dir: str, checkpoint: str,
                        trigger: str | None = "1 second") -> StreamingQuery:
    """Typed app events from a stream of queue records; invalid payloads go to the quarantine."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = with_event_fields(batch).persist()
        try:
            write_batch(parsed.where("event_ok").select(*RECORD_KEY, *EVENT_COLUMNS), out_dir, batch_id)
            write_batch(parsed.where(~F.col("event_ok")).select(*RECORD_KEY, "payload"), quarantine_dir, batch_id)
        finally:
            parsed.unpersist()

    return start_batches(records, handle, checkpoint, trigger)


def copy_records(records: DataFrame, out_dir: str, checkpoint: str, trigger: str | None = "1 second") -> StreamingQuery:
    """Queue records as they are (value decoded as text) into a table, resuming from saved offsets."""
    writer = (records.writeStream.format("parquet").option("path", out_dir)
              .option("checkpointLocation", checkpoint))
    return with_trigger(writer, trigger).start()
