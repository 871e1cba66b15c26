"""Window assignment on epoch-millisecond event times.

Windows are half-open ``[start, start + size)``. Starts are multiples of the
slide counted from the Unix epoch, so they can be negative. Working on the
``long`` milliseconds keeps every valid 64-bit time usable (a timestamp column
overflows far earlier) and keeps the assignment a plain projection inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Up to this many windows per event the starts are spelled out as an array
# literal; beyond it ``sequence`` builds them (see also the sweep in
# ``operators.windows.fine_sliding_runs`` for very fine slides).
_INLINE_WINDOWS = 64
_MIN, _MAX = -(1 << 63), (1 << 63) - 1


def last_start(ts: Column, size_ms: int, slide_ms: int) -> Column:
    """The largest multiple of ``slide_ms`` not after ``ts`` whose window ends within 64 bits; null if none."""
    ts = F.least(ts, F.lit(_MAX - size_ms))
    return F.try_subtract(ts, F.pmod(ts, F.lit(slide_ms)))


def first_start(ts: Column, size_ms: int, slide_ms: int) -> Column:
    """The smallest multiple of ``slide_ms`` within 64 bits whose window still contains ``ts``."""
    low = F.greatest(ts, F.lit(_MIN + size_ms - 1)) - F.lit(size_ms - 1)
    return F.try_add(low, F.pmod(F.lit(slide_ms) - F.pmod(low, F.lit(slide_ms)), F.lit(slide_ms)))


def window_starts(ts: Column, size_ms: int, slide_ms: int) -> Column:
    """Array of the starts of every window that contains ``ts``.

    Windows whose bounds do not fit 64 bits are left out; with a slide above the
    size, a time between two windows is in none.
    """
    if size_ms <= 0 or slide_ms <= 0:
        raise ValueError("window size and slide must be positive")
    first, last = first_start(ts, size_ms, slide_ms), last_start(ts, size_ms, slide_ms)
    every = F.when(first <= last, F.sequence(first, last, F.lit(slide_ms).cast("bigint"))).otherwise(
        F.array().cast("array<bigint>"))
    if size_ms % slide_ms == 0 and size_ms // slide_ms <= _INLINE_WINDOWS:
        start = ts - F.pmod(ts, F.lit(slide_ms))
        inline = F.array(*[start - F.lit(i * slide_ms) for i in range(size_ms // slide_ms)])
        return F.when(ts.between(_MIN + 2 * size_ms, _MAX - 2 * size_ms), inline).otherwise(every)
    return every


def tumbling_start(ts: Column, size_ms: int) -> Column:
    """Start of the tumbling window of ``size_ms`` that contains ``ts``; null if its bounds do not fit 64 bits."""
    start = F.try_subtract(ts, F.pmod(ts, F.lit(size_ms)))
    return F.when(start <= _MAX - size_ms, start)


def day_of(ms: Column) -> Column:
    """Whole days from 1970-01-01 UTC to epoch milliseconds, rounded down."""
    day = F.lit(86_400_000).cast("long")
    return F.call_function("div", ms, day) - (ms % day < 0).cast("long")


def millis(ts: Column) -> Column:
    """Epoch milliseconds of a timestamp column."""
    return F.unix_millis(ts)


def instant(ms: Column) -> Column:
    """Epoch milliseconds as a timestamp; null where the value has no timestamp."""
    # Timestamps hold microseconds in a long, so milliseconds beyond this bound overflow.
    bound = 9_223_372_036_854_775
    return F.when(ms.between(-bound, bound), F.timestamp_millis(ms))
