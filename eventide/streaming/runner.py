"""Starting live jobs: triggers, checkpoints and exactly-once batch outputs.

A live job is a streaming DataFrame plus a sink. Progress (source offsets,
state) lives in the checkpoint folder, so a stopped job restarted with the same
checkpoint continues where it stopped. Outputs written from ``foreachBatch``
go to ``batch_id=N/attempt=<id>``: a batch replayed after a failure writes a
second attempt with the same rows, and readers take one attempt per batch, so
no row is lost or read twice and nothing is deleted.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from eventide.session import has_file, list_folders


def with_trigger(writer: DataStreamWriter, trigger: str | None) -> DataStreamWriter:
    """``None`` or ``"available-now"`` drains what is there and stops; otherwise a processing interval."""
    if trigger in (None, "available-now"):
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


def start_batches(df: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str,
                  trigger: str | None = None, name: str | None = None) -> StreamingQuery:
    writer = df.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    return with_trigger(writer, trigger).start()


def write_batch(df: DataFrame, folder: str, batch_id: int, fmt: str = "parquet",
                partition_by: str | None = None) -> None:
    """Write one micro-batch as a new attempt below ``folder/batch_id=N``.

    A job's files only appear when its write commits, so every attempt folder
    that holds files is complete.
    """
    attempt = f"{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"
    writer = df.write.partitionBy(partition_by) if partition_by else df.write
    writer.mode("errorifexists").format(fmt).save(f"{folder.rstrip('/')}/batch_id={batch_id}/attempt={attempt}")


def committed_batches(spark, folder: str) -> list[str]:
    """One committed attempt folder per batch id (the first one), found by listing folder names."""
    base = folder.rstrip("/")
    chosen = []
    for batch in list_folders(spark, base, "batch_id="):
        done = [a for a in list_folders(spark, f"{base}/{batch}", "attempt=")
                if has_file(spark, f"{base}/{batch}/{a}", "_SUCCESS")]
        if done:
            chosen.append(f"{base}/{batch}/{done[0]}")
    return chosen


def read_batches(spark, folder: str, fmt: str = "parquet", keep_batch_id: bool = False) -> DataFrame:
    """All batches written by :func:`write_batch`, each from exactly one attempt."""
    paths = committed_batches(spark, folder)
    if not paths:
        raise FileNotFoundError(f"no committed batches below {folder}")
    df = spark.read.format(fmt).option("basePath", folder).load(paths).drop("attempt")
    return df if keep_batch_id else df.drop("batch_id")


def run(query: StreamingQuery, timeout_s: float | None = None) -> StreamingQuery:
    """Wait for a query started with an available-now trigger; raise its error if it failed."""
    query.awaitTermination(timeout_s)
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return query
