"""Very finely sliding windows on streams: averages, and alerts on bursts of one user's actions.

A window slides by milliseconds, so actions are never copied into windows. Those whose
windows are still open wait, added up per user and time, and a batch works out only the
windows that have become final since the last one. What waits is stored once a batch, so
a repeated batch finds the same and gives the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.operators.actions import parse_actions
from eventide.operators.windows import SIZE_MS, fine_sliding_runs, join_runs
from eventide.streaming.parts import last_snapshot, put_snapshot
from eventide.streaming.runner import start_batches, write_batch

FINE_SLIDE_MS = 10
WAITING = "guid long, ts long, n long, total long"
BURSTS = "guid long, first_start long, last_start long, n long"
_MIN, _MAX = -(1 << 63), (1 << 63) - 1


def start_fine_averages(actions: DataFrame, out_dir: str, checkpoint: str, size_ms: int = SIZE_MS,
                        slide_ms: int = FINE_SLIDE_MS, delay_ms: int = 0, trigger: str | None = None) -> StreamingQuery:
    """Write the average duration per user over finely sliding windows, as runs of identical windows.

    The live form of :func:`eventide.operators.windows.fine_sliding_runs` for ``guid, ts,
    duration``. Time follows the latest action by ``delay_ms``. A run is written once, when
    the window after it is final. Actions older than the time that earlier batches
    reached are left out.
    """
    waiting_dir = f"{checkpoint.rstrip('/')}/waiting_actions"
    reach = size_ms + slide_ms

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.persist()
        try:
            before = _time_before(spark, checkpoint, batch_id)
            until = _pass_time(spark, checkpoint, batch_id, before, batch.agg(F.max("ts")).first()[0], delay_ms)
            in_time = batch.where(F.col("ts") >= before)
            rows = _with_waiting(in_time, waiting_dir, batch_id, size_ms, slide_ms).persist()
            final = F.col("last_start").between(_fit(before - reach + 1), _fit(until - reach))
            write_batch(fine_sliding_runs(rows, value="total", size_ms=size_ms, slide_ms=slide_ms, times="n").where(final)
                        .withColumnRenamed("avg_total", "avg_duration"), out_dir, batch_id)
            # A run that is not final began after an action of at most two window sizes ago had left.
            put_snapshot(rows.where(F.col("ts") >= _fit(until - 2 * reach - slide_ms)), waiting_dir, batch_id)
            rows.unpersist()
        finally:
            batch.unpersist()

    return start_batches(actions, handle, checkpoint, trigger)


def start_burst_alerts(lines: DataFrame, out_dir: str, late_dir: str, checkpoint: str, min_actions: int = 10,
                       delay_ms: int = 10_800_000, size_ms: int = SIZE_MS, slide_ms: int = FINE_SLIDE_MS,
                       trigger: str | None = None) -> StreamingQuery:
    """Write each spell in which a user makes at least ``min_actions`` within ``size_ms``, once it is over.

    ``lines`` are action lines with ``arrived_at``, in that order. Lines that arrived more than
    ``delay_ms`` after their time go to ``late_dir`` and do not count; invalid ones are left out.
    A row has the first and last window start of the burst and ``peak``, the most actions in one
    window. Read both folders with :func:`eventide.streaming.runner.read_batches`.
    """
    waiting_dir, open_dir = (f"{checkpoint.rstrip('/')}/{name}" for name in ("waiting_actions", "open_bursts"))

    def last_final(until: int) -> int:
        return _fit((until - size_ms) // slide_ms * slide_ms)

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.persist()
        try:
            before = _time_before(spark, checkpoint, batch_id)
            latest = batch.agg(F.unix_millis(F.max("arrived_at"))).first()[0]
            until = _pass_time(spark, checkpoint, batch_id, before, latest, delay_ms)
            actions = parse_actions(batch, keep=("arrived_at",))
            in_time = F.col("ts") >= F.unix_millis("arrived_at") - F.lit(delay_ms)
            write_batch(actions.where(~in_time), late_dir, batch_id)
            rows = _with_waiting(actions.where(in_time), waiting_dir, batch_id, size_ms, slide_ms).persist()
            done, now = last_final(before), last_final(until)
            levels = fine_sliding_runs(rows.where(F.col("ts") < _fit(now + size_ms)), value="total", size_ms=size_ms,
                                       slide_ms=slide_ms, times="n").where(F.col("n") >= min_actions)
            new = levels.select("guid", F.greatest("first_start", F.lit(_fit(done + slide_ms))).alias("first_start"),
                                F.least("last_start", F.lit(now)).alias("last_start"), "n").where("first_start <= last_start")
            still_open = last_snapshot(spark, open_dir, BURSTS, batch_id)
            busy = (new if still_open is None else new.unionByName(still_open)).persist()
            bursts = join_runs(busy, slide_ms=slide_ms).persist()
            write_batch(bursts.where(F.col("last_start") < now).withColumnRenamed("n", "peak"), out_dir, batch_id)
            put_snapshot(bursts.where(F.col("last_start") == now), open_dir, batch_id)
            put_snapshot(rows.where(F.col("ts") > now), waiting_dir, batch_id)
            for table in (bursts, busy, rows):
                table.unpersist()
        finally:
            batch.unpersist()

    return start_batches(lines, handle, checkpoint, trigger)


def _with_waiting(actions: DataFrame, waiting_dir: str, batch_id: int, size_ms: int, slide_ms: int) -> DataFrame:
    """New actions and those that wait, added up per user and slide, or per time if that does not divide the size.

    All actions between two neighbouring window starts are then in the same windows.
    """
    rows = actions.select("guid", "ts", F.lit(1).cast("long").alias("n"), F.col("duration").cast("long").alias("total"))
    waiting = last_snapshot(actions.sparkSession, waiting_dir, WAITING, batch_id)
    rows = rows if waiting is None else rows.unionByName(waiting)
    ts = F.col("ts")
    slide = F.coalesce(F.try_subtract(ts, F.pmod(ts, F.lit(slide_ms))), ts) if size_ms % slide_ms == 0 else ts
    return rows.groupBy("guid", slide.alias("ts")).agg(F.sum("n").alias("n"), F.sum("total").alias("total"))


def _time_before(spark: SparkSession, checkpoint: str, batch_id: int) -> int:
    """The time that earlier batches reached, the smallest possible one at first."""
    earlier = last_snapshot(spark, _time_dir(checkpoint), "until long", batch_id)
    return _MIN if earlier is None else earlier.first()["until"]


def _pass_time(spark: SparkSession, checkpoint: str, batch_id: int, before: int, latest: int | None, delay_ms: int) -> int:
    """Store and return the time reached with a batch whose latest row is of ``latest``."""
    until = before if latest is None else max(before, latest - delay_ms)
    put_snapshot(spark.createDataFrame([(until,)], "until long"), _time_dir(checkpoint), batch_id)
    return until


def _time_dir(checkpoint: str) -> str:
    return f"{checkpoint.rstrip('/')}/time_reached"


def _fit(ms: int) -> int:
    return min(max(ms, _MIN), _MAX)
