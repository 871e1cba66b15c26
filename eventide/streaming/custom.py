"""User functions on streams: folds whose state lives on, and functions of closed windows.

They take the same functions as their table forms in :mod:`eventide.operators.custom`
and give the same rows, however the input falls into batches. State is stored once a
batch, so a batch that is repeated after a failure starts from the same state.
"""

from __future__ import annotations

import pickle
from collections import namedtuple
from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import StreamingQuery

from eventide.operators.windows import SIZE_MS, SLIDE_MS, assign_windows
from eventide.streaming.parts import last_snapshot, put_snapshot
from eventide.streaming.runner import start_batches, write_batch
from eventide.streaming.state import latest_per_key, put_rows


def start_fold(stream: DataFrame, keys: list[str], order: list[str], init: Callable[[], Any],
               update: Callable[[Any, Any], Any], emit: Callable[[Any, Any], tuple], out_schema: str, out_dir: str,
               checkpoint: str, trigger: str | None = None) -> StreamingQuery:
    """Fold each key's rows with ``update(state, row)`` and write ``emit(row, state)`` for every row.

    Rows of a batch count in ``order``, after all earlier batches. ``state`` is any Python
    value that can be pickled. A key's rows stream through one task, which holds one
    state. Null keys are keys of their own. Read the rows with
    :func:`eventide.streaming.runner.read_batches`.
    """
    state_dir = f"{checkpoint.rstrip('/')}/fold_states"
    out = T.StructType.fromDDL(out_schema)
    places = [f"_out{i}" for i in range(len(out))]

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("_state", F.lit(None).cast("binary"))
        states = latest_per_key(batch.sparkSession, state_dir, keys, before=batch_id)
        if states is not None:
            present = batch.select(F.struct(*keys).alias("_key")).distinct()
            states = states.join(present, F.struct(*keys).eqNullSafe(F.col("_key")), "left_semi")
            rows = rows.unionByName(states, allowMissingColumns=True)
        kept = [*batch.select(*keys).schema.fields, T.StructField("_state", T.BinaryType())]
        schema = T.StructType([*kept, *[T.StructField(p, f.dataType) for p, f in zip(places, out)]])
        ordered = rows.repartition(*keys).sortWithinPartitions(*keys, F.col("_state").isNull(), *order)
        folded = ordered.mapInArrow(_folding(rows.columns, keys, init, update, emit, to_arrow_schema(schema)), schema).persist()
        try:
            is_state = F.col("_state").isNotNull()
            write_batch(folded.where(~is_state).select(*[F.col(p).alias(f.name) for p, f in zip(places, out)]), out_dir, batch_id)
            put_rows(folded.where(is_state).select(*keys, "_state"), state_dir, keys, batch_id)
        finally:
            folded.unpersist()

    return start_batches(stream, handle, checkpoint, trigger)


def _folding(columns: list[str], keys: list[str], init: Callable, update: Callable, emit: Callable, schema: pa.Schema) -> Callable:
    """A function over sorted batches: emitted rows, and a row with the state at the end of each key."""
    key_at, state_at, blank = [columns.index(k) for k in keys], columns.index("_state"), len(schema) - len(keys) - 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row_type, started, current, state, found = namedtuple("Row", columns, rename=True), False, None, None, []
        for batch in batches:
            for values in zip(*(column.to_pylist() for column in batch.columns)):
                key = [values[i] for i in key_at]
                if not started or key != current:
                    if started:
                        found.append((*current, pickle.dumps(state), *[None] * blank))
                    started, current, state = True, key, init()
                if values[state_at] is not None:
                    state = pickle.loads(values[state_at])
                    continue
                row = row_type(*values)
                state = update(state, row)
                found.append((*key, None, *emit(row, state)))
            yield _as_batch(found, schema)
            found = []
        if started:
            yield _as_batch([(*current, pickle.dumps(state), *[None] * blank)], schema)

    return run


def _as_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def start_windows(stream: DataFrame, finish: Callable[[DataFrame], DataFrame], out_dir: str, checkpoint: str,
                  ts: str = "ts", size_ms: int = SIZE_MS, slide_ms: int = SLIDE_MS, delay_ms: int = 0,
                  prepare: Callable[[DataFrame], DataFrame] | None = None,
                  combine: Callable[[DataFrame], DataFrame] | None = None, trigger: str | None = None) -> StreamingQuery:
    """Call ``finish`` on the rows of every window once it has closed, and write what it returns.

    A window has closed when a row more than ``delay_ms`` after its end has come; rows that
    come later for it are left out. Rows carry ``window_start`` and ``window_end``. They wait as
    they are, or as ``prepare`` makes them. ``combine`` joins waiting rows that belong
    together after every batch, so that accumulators and reductions keep one row for each.
    All three take and return DataFrames, such as those of :mod:`eventide.operators.custom`.
    """
    waiting_dir, closed_dir = (f"{checkpoint.rstrip('/')}/{name}" for name in ("waiting_rows", "closed_until"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.persist()
        try:
            earlier = last_snapshot(spark, closed_dir, "until long", batch_id)
            before = earlier.first()["until"] if earlier is not None else None
            still_open = F.lit(True) if before is None else F.col("window_end") > before
            rows = assign_windows(batch, ts, size_ms, slide_ms).where(still_open)
            rows = prepare(rows) if prepare else rows
            waiting = last_snapshot(spark, waiting_dir, rows.schema, batch_id)
            if waiting is not None:
                rows = rows.unionByName(waiting.where(still_open))
            put_snapshot(combine(rows) if combine else rows, waiting_dir, batch_id)
            latest = batch.agg(F.max(ts)).first()[0]
            known = [t for t in (before, None if latest is None else max(latest - delay_ms, -(1 << 63))) if t is not None]
            if known:
                closed = last_snapshot(spark, waiting_dir, rows.schema, batch_id + 1).where(F.col("window_end") <= max(known))
                write_batch(finish(closed), out_dir, batch_id)
                put_snapshot(spark.createDataFrame([(max(known),)], "until long"), closed_dir, batch_id)
        finally:
            batch.unpersist()

    return start_batches(stream, handle, checkpoint, trigger)
