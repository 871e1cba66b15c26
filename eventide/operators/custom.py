"""User-supplied logic: per-row functions, row expansion, folds, accumulators and window functions.

Built-in column expressions are always preferred; these operators are for
logic that cannot be written with them. Python runs on Arrow batches
(``pandas_udf``, ``mapInPandas``, ``applyInPandas``), never row by row through
the JVM, and the work stays partitioned:

* :func:`merge_aggregate` and :func:`reduce_groups` combine rows before the
  shuffle, so a hot key sends few rows, and merge the rest as a stream.
* :func:`ordered_fold` streams each key's rows in order and holds one state.
* :func:`process_groups` gives the function all rows of a group, as a
  whole-group function needs; groups are streamed in key order, many per call.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


# ---------------------------------------------------------------------------
# Per-row functions: values, predicates and keys.

def row_function(fn: Callable[..., Any], return_type: str) -> Callable[..., Column]:
    """Wrap a vectorised ``fn(pd.Series, ...) -> pd.Series`` as a column function."""
    return F.pandas_udf(fn, return_type)


def map_value(df: DataFrame, name: str, fn: Callable[..., Column], *cols: str) -> DataFrame:
    """Add column ``name`` = ``fn(*cols)``; ``fn`` may be a built-in expression builder or a row function."""
    return df.withColumn(name, fn(*[F.col(c) for c in cols]))


def keep_rows(df: DataFrame, predicate: Callable[..., Column], *cols: str) -> DataFrame:
    """Rows for which ``predicate(*cols)`` is true (null counts as false)."""
    return df.where(F.coalesce(predicate(*[F.col(c) for c in cols]), F.lit(False)))


def key_by(df: DataFrame, name: str, key: Callable[..., Column], *cols: str) -> DataFrame:
    """Add a grouping key computed by ``key(*cols)``."""
    return map_value(df, name, key, *cols)


# ---------------------------------------------------------------------------
# Row expansion.

def expand_rows(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Zero or more output rows per input row: ``fn`` maps each Arrow batch to its output rows."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            yield fn(pdf)

    return df.mapInPandas(run, schema)


# ---------------------------------------------------------------------------
# Mergeable accumulators and associative reduction.

def _same_key(frame: pd.DataFrame, keys: list[str], key: tuple) -> pd.Series:
    hit = pd.Series(True, index=frame.index)
    for col, value in zip(keys, key):
        hit &= (frame[col].isna() if pd.isna(value) else frame[col] == value)
    return hit


def _stream_groups(batches: Iterator[pd.DataFrame], keys: list[str],
                   fn: Callable[[pd.DataFrame], pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Call ``fn`` on frames of complete groups of a partition sorted by ``keys``.

    The rows of the last key of a batch may continue in the next batch, so
    they are carried over; only one group is ever held beyond a batch.
    """
    carry: pd.DataFrame | None = None
    for pdf in batches:
        if carry is not None and len(carry):
            pdf = pd.concat([carry, pdf], ignore_index=True)
        if pdf.empty:
            continue
        tail = _same_key(pdf, keys, tuple(pdf[keys].iloc[-1]))
        carry = pdf[tail]
        if (~tail).any():
            yield fn(pdf[~tail].reset_index(drop=True))
    if carry is not None and len(carry):
        yield fn(carry.reset_index(drop=True))


def by_key_sorted(df: DataFrame, keys: list[str]) -> DataFrame:
    """Hash-partition by ``keys`` and sort inside partitions, so each group is contiguous."""
    return df.repartition(*keys).sortWithinPartitions(*keys)


def _merge_by_key(batches: Iterator[pd.DataFrame], keys: list[str],
                  merge: Callable[[pd.DataFrame], pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Merge rows of equal keys in a partition sorted by ``keys``.

    Each batch is merged at once; only the merged row of its last key waits for
    the next batch, so a hot key never gathers in memory.
    """
    carry: pd.DataFrame | None = None
    for pdf in batches:
        if pdf.empty:
            continue
        merged = merge(pdf if carry is None else pd.concat([carry, pdf], ignore_index=True))
        last = _same_key(merged, keys, tuple(pdf[keys].iloc[-1]))
        carry = merged[last]
        if not last.all():
            yield merged[~last].reset_index(drop=True)
    if carry is not None:
        yield carry.reset_index(drop=True)


def merge_aggregate(df: DataFrame, keys: list[str], add: Callable[[pd.DataFrame], pd.DataFrame],
                    merge: Callable[[pd.DataFrame], pd.DataFrame], finish: Callable[[pd.DataFrame], pd.DataFrame],
                    acc_schema: str, out_schema: str, held: int = 100_000) -> DataFrame:
    """Aggregate per key with a user accumulator that can add rows, merge partials and finish.

    All three functions work on pandas frames holding many keys at once:
    ``add(rows)`` returns one accumulator row per key of ``rows`` (keys plus
    the ``acc_schema`` columns), ``merge(accs)`` combines accumulator rows of
    equal keys into one, and ``finish(accs)`` turns merged accumulators into
    output rows of ``out_schema``. Input is combined before the shuffle; a task
    passes its accumulators on once it holds more than ``held``.
    """
    acc_type = T.StructType([*df.select(*keys).schema.fields, *T.StructType.fromDDL(acc_schema).fields])

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        accs: pd.DataFrame | None = None
        for pdf in batches:
            if pdf.empty:
                continue
            accs = add(pdf) if accs is None else merge(pd.concat([accs, add(pdf)], ignore_index=True))
            if len(accs) > held:
                yield accs
                accs = None
        if accs is not None:
            yield accs

    def final(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for merged in _merge_by_key(batches, keys, merge):
            yield finish(merged)

    return by_key_sorted(df.mapInPandas(partial, acc_type), keys).mapInPandas(final, out_schema)


def _tree_reduce(pdf: pd.DataFrame, keys: list[str],
                 combine: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]) -> pd.DataFrame:
    """Reduce each key's rows pairwise, in row order, all keys at once: log2(group size) rounds."""
    cols = list(pdf.columns)
    # A stable sort makes each key's rows contiguous and keeps their order.
    pdf = pdf.sort_values(keys, kind="stable", na_position="first").reset_index(drop=True)
    while True:
        pos = pdf.groupby(keys, sort=False, dropna=False).cumcount()
        size = pdf.groupby(keys, sort=False, dropna=False)[cols[0]].transform("size")
        if (size <= 1).all():
            return pdf[cols]
        first = (pos % 2 == 0) & (pos + 1 < size)
        second = first.shift(1, fill_value=False)
        alone = ~first & ~second
        a = pdf[first].reset_index(drop=True)
        b = pdf[second].reset_index(drop=True)
        merged = combine(a, b)[cols]
        merged.index = pdf.index[first]
        rest = pdf[alone]
        pdf = pd.concat([merged, rest]).sort_index().reset_index(drop=True)


def reduce_groups(df: DataFrame, keys: list[str], order: str,
                  combine: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]) -> DataFrame:
    """Fold each key's rows, in ``order``, into one row of the input's type with an associative ``combine``.

    ``combine(a, b)`` gets two aligned frames (row ``i`` of ``a`` and ``b``
    belong to the same key, ``a`` earlier) and returns their combination row
    by row. Rows are cut into ranges of ``order``, so that every batch holds a
    run of consecutive rows; batches are reduced first, and their results, in
    the order of their first rows, after the shuffle by key.
    """
    schema = df.schema
    placed = T.StructType([*schema.fields, T.StructField("_at", schema[order].dataType)])

    def reduce(pdf: pd.DataFrame) -> pd.DataFrame:
        def combine_placed(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
            return combine(a.drop(columns="_at"), b.drop(columns="_at")).assign(_at=a["_at"])

        return _tree_reduce(pdf, keys, combine_placed)

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            if len(pdf):
                yield reduce(pdf.assign(_at=pdf[order]))

    def final(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for reduced in _merge_by_key(batches, keys, reduce):
            yield reduced.drop(columns="_at")

    runs = df.repartitionByRange(order).sortWithinPartitions(order).mapInPandas(partial, placed)
    return runs.repartition(*keys).sortWithinPartitions(*keys, "_at").mapInPandas(final, schema)


# ---------------------------------------------------------------------------
# Ordered folds and whole-group functions.

def ordered_fold(df: DataFrame, keys: list[str], order: list[str], init: Callable[[], Any],
                 update: Callable[[Any, Any], Any], emit: Callable[[Any, Any], tuple], out_schema: str) -> DataFrame:
    """Fold each key's rows in ``order`` with ``update(state, row)``, emitting ``emit(row, state)`` per row.

    ``state`` is any Python value. A fold needs a key's rows one after another,
    so they stream through one task in sorted order; it holds one state and one
    batch, however many rows a key has.
    """
    columns = T.StructType.fromDDL(out_schema).fieldNames()

    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, state = None, None
        for pdf in batches:
            out = []
            for row in pdf.itertuples(index=False):
                key = tuple(None if pd.isna(k) else k for k in (getattr(row, name) for name in keys))
                if key != current:
                    current, state = key, init()
                state = update(state, row)
                out.append(emit(row, state))
            yield pd.DataFrame(out, columns=columns)

    return df.repartition(*keys).sortWithinPartitions(*keys, *order).mapInPandas(fold, out_schema)


def process_groups(df: DataFrame, keys: list[str], fn: Callable[[pd.DataFrame], pd.DataFrame],
                   schema: str) -> DataFrame:
    """Call ``fn`` with frames of complete groups; it may return any number of rows per group.

    ``fn`` receives all rows of one or more groups (a group is never split) and
    handles them together, for example with a pandas ``groupby``. Rows are
    hash-partitioned by ``keys`` and sorted, then streamed through ``fn``.
    """
    return by_key_sorted(df, keys).mapInPandas(lambda it: _stream_groups(it, keys, fn), schema)


def process_each_group(df: DataFrame, keys: list[str], fn: Callable[[tuple, pd.DataFrame], pd.DataFrame],
                       schema: str) -> DataFrame:
    """Call ``fn(key, rows)`` once per group (for functions that only handle a single group)."""
    def each(pdf: pd.DataFrame) -> pd.DataFrame:
        outs = [fn(k if isinstance(k, tuple) else (k,), rows)
                for k, rows in pdf.groupby(keys, sort=False, dropna=False)]
        return pd.concat(outs, ignore_index=True) if outs else pd.DataFrame()

    return process_groups(df, keys, each, schema)
