"""Keyed state of live jobs, kept in files: the current row of every key, and running sums.

A keyed table takes from each micro-batch the rows of the keys that it changed.
Batches are grouped into generations, and a generation starts with a copy of
every key's current row. A reader takes one generation, so reading does not slow
down with the number of past batches.

A running aggregate writes every input row with its key's sums, largest and smallest
values so far; a value can be a whole row. Inside a micro-batch a busy key is spread
over tasks as in a backfill, and its state from earlier batches counts as the key's
first row. The state is stored per batch, so a batch that is repeated after a failure
finds the same one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.operators.running import (DEFAULT_BUCKET_WIDTH, Measure, final_aggregate, running_aggregate,
                                        running_sum)
from eventide.session import list_folders
from eventide.streaming.runner import committed_batches, read_batches, start_batches, with_trigger, write_batch

BATCHES_PER_GENERATION = 32
_START = -1
_BEFORE_ALL_ROWS = -(1 << 62)


def put_rows(changes: DataFrame, table_dir: str, keys: list[str], batch_id: int) -> None:
    """Store the new rows of the keys that a micro-batch changed."""
    spark = changes.sparkSession
    generation = _generation_dir(table_dir, batch_id // BATCHES_PER_GENERATION)
    if not committed_batches(spark, generation):
        current = latest_per_key(spark, table_dir, keys, before=batch_id)
        if current is not None:
            write_batch(current, generation, _START)
    write_batch(changes, generation, batch_id)


def latest_per_key(spark: SparkSession, table_dir: str, keys: list[str],
                   before: int | None = None) -> DataFrame | None:
    """The current row of every key, or the one it had before a batch; None while there is none."""
    last = None if before is None else _generation_dir(table_dir, before // BATCHES_PER_GENERATION)
    for name in reversed(list_folders(spark, table_dir, "generation=")):
        folder = f"{table_dir.rstrip('/')}/{name}"
        if last is not None and folder > last:
            continue
        if not committed_batches(spark, folder):
            continue
        rows = read_batches(spark, folder, keep_batch_id=True)
        if before is not None:
            rows = rows.where(F.col("batch_id") < before)
        # A key's last row has none after it. Asking for the first of each key instead would sort every file before the shuffle.
        later = F.lead("batch_id").over(Window.partitionBy(*keys).orderBy("batch_id"))
        return rows.withColumn("_later", later).where("_later is null").drop("_later", "batch_id")
    return None


def upsert_sink(updates: DataFrame, table_dir: str, keys: list[str], checkpoint: str,
                trigger: str | None = None) -> StreamingQuery:
    """Keep the current row of every key of an updating aggregation; read it with :func:`latest_per_key`."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        put_rows(batch, table_dir, keys, batch_id)

    writer = updates.writeStream.outputMode("update").foreachBatch(handle).option("checkpointLocation", checkpoint)
    return with_trigger(writer, trigger).start()


def start_running(stream: DataFrame, key: str, order: list[str], measures: list[Measure], out_dir: str,
                  checkpoint: str, trigger: str | None = None,
                  bucket_width: int = DEFAULT_BUCKET_WIDTH) -> StreamingQuery:
    """Write every row of ``stream`` with the running ``measures`` of its ``key``.

    ``order[0]`` is a long arrival position. Rows of a micro-batch count in ``order``,
    after all earlier batches. A null key is a key of its own and a null value adds
    nothing. The state never expires; it is kept in the checkpoint folder.
    Read the rows with :func:`eventide.streaming.runner.read_batches`.
    """
    state_dir = f"{checkpoint.rstrip('/')}/running_totals"
    values = [F.col(f"_value_{m.name}") for m in measures]
    kept = [Measure(m.name, m.kind, value) for m, value in zip(measures, values)]

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        rows = batch.select("*", *[m.expr.alias(f"_value_{m.name}") for m in measures], F.lit(False).alias("_earlier"))
        state = latest_per_key(batch.sparkSession, state_dir, [key], before=batch_id)
        if state is not None:
            present = batch.select(F.col(key).alias("_present")).distinct()
            earlier = state.join(present, F.col(key).eqNullSafe(F.col("_present")), "left_semi").select(
                key, F.lit(_BEFORE_ALL_ROWS).alias(order[0]), *[F.col(m.name).alias(f"_value_{m.name}") for m in measures],
                F.lit(True).alias("_earlier"))
            rows = rows.unionByName(earlier, allowMissingColumns=True)
        running = running_aggregate(rows, [key], order, kept, bucket_width)
        write_batch(running.where("not _earlier").drop("_earlier", *[f"_value_{m.name}" for m in measures]), out_dir, batch_id)
        put_rows(final_aggregate(rows, [key], kept), state_dir, [key], batch_id)
        batch.unpersist()

    return start_batches(stream, handle, checkpoint, trigger)


def start_running_sum(stream: DataFrame, key: str, order: list[str], value: str | None, out: str, out_dir: str,
                      checkpoint: str, trigger: str | None = None,
                      bucket_width: int = DEFAULT_BUCKET_WIDTH) -> StreamingQuery:
    """:func:`start_running` with ``out``, the running sum of ``value``, or the count when it is None."""
    amount = F.coalesce(F.col(value).cast("bigint"), F.lit(0)) if value else F.lit(1)
    return start_running(stream, key, order, [running_sum(out, amount.cast("bigint"))], out_dir, checkpoint, trigger,
                         bucket_width)


def _generation_dir(table_dir: str, generation: int) -> str:
    return f"{table_dir.rstrip('/')}/generation={generation:010d}"
