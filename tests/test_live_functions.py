"""User functions on streams give the rows of their table forms, across batches and restarts. All rows are made up."""

import os
import random

import pytest

from eventide.operators.custom import ordered_fold
from eventide.operators.windows import assign_windows
from eventide.plans import custom
from eventide.streaming import custom as live
from eventide.streaming.runner import read_batches, run
from helpers import bag

SCHEMA = "line_id long, guid long, event_id string, ts long, page_id string, duration int"


def made_actions():
    """Actions up to a minute out of order, some with a null user or page, in runs of one user."""
    pick = random.Random(8)
    return [(i, pick.choice([7, 7, 7, 8, 9]), "e", 1_000 * i + pick.randrange(60_000), pick.choice(["p", None]), pick.randrange(50))
            for i in range(200)]


def run_live(spark, scratch_dir, rows, start, restarts=3):
    watch, out, ck = (os.path.join(scratch_dir, p) for p in ("watch", "out", "ck"))
    os.makedirs(watch)
    size = -(-len(rows) // restarts)
    for i in range(0, len(rows), size):
        spark.createDataFrame(rows[i:i + size], SCHEMA).coalesce(1).write.parquet(os.path.join(watch, f"p{i}"))
        run(start(spark.readStream.schema(SCHEMA).option("recursiveFileLookup", "true").parquet(watch), out, ck))
    return bag(read_batches(spark, out).collect())


def test_fold_equals_table_fold(spark, scratch_dir):
    rows = made_actions() + [(900, None, "e", 5, "p", 1), (901, None, "e", -(1 << 63), "q", 2), (902, None, "e", (1 << 63) - 1, None, 3)]
    found = run_live(spark, scratch_dir, rows, lambda stream, out, ck: live.start_fold(
        stream, ["guid"], ["line_id"], out_dir=out, checkpoint=ck, **custom.CONTEXT_FOLD))
    known = ordered_fold(spark.createDataFrame(made_actions(), SCHEMA), ["guid"], ["line_id"], **custom.CONTEXT_FOLD)
    odd = [(900, None, "p", 1, 0, None, None, None), (901, None, "q", 2, 1, "p", None, 1.0),
           (902, None, None, 3, 2, "q", None, 1.1)]
    assert found == bag(known.collect()) + bag(odd)


FORMS = {
    "whole windows": (custom.report_windows, {}, custom.report_windows),
    "reduced": (lambda rows: rows, {"prepare": custom.longest_of_windows, "combine": custom.longest_of_windows},
                custom.longest_of_windows),
    "accumulated": (custom.finished_accumulators, {"prepare": custom.duration_accumulators, "combine": custom.merged_accumulators},
                    lambda windows: custom.finished_accumulators(custom.duration_accumulators(windows))),
}


@pytest.mark.parametrize("form", FORMS)
def test_closed_windows_equal_table_windows(spark, scratch_dir, form):
    finish, settings, table_form = FORMS[form]
    rows = made_actions() + [(999, 1, "end", 10_000_000, "p", 1)]
    found = run_live(spark, scratch_dir, rows, lambda stream, out, ck: live.start_windows(
        stream, finish, out, ck, delay_ms=60_000, **settings))
    windows = assign_windows(spark.createDataFrame(rows[:-1], SCHEMA))
    assert found == bag(table_form(windows).collect())


def test_late_rows_are_left_out_of_closed_windows_only(spark, scratch_dir):
    rows = [(1, 7, "e", 5_000, "p", 1), (2, 7, "e", 12_000, "p", 2), (3, 7, "late", 1_000, "p", 9), (4, 7, "e", 90_000, "p", 3)]
    found = run_live(spark, scratch_dir, rows, lambda stream, out, ck: live.start_windows(
        stream, custom.finished_accumulators, out, ck, prepare=custom.duration_accumulators, combine=custom.merged_accumulators), 4)
    counts = {start: n for (_, start, _, n, _, _), times in found.items() for _ in range(times)}
    # The window from -20,000 to 10,000 closed when the second row came.
    assert counts == {-20_000: 1, -10_000: 3, 0: 3, 10_000: 1}
    assert sum(found.values()) == len(counts)
