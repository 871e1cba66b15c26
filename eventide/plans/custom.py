"""Jobs built from user-supplied functions over the stored tables.

Each job plugs a small user function into one of the generic operators of
:mod:`eventide.operators.custom`; the functions here are examples of the kind
of logic a team adds (unit conversion, page grouping, friend pairs, streaks,
accumulators, window reports). Their results are checked against the same
computations written with built-in expressions.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.custom import (expand_rows, keep_rows, key_by, map_value, merge_aggregate,
                                       ordered_fold, process_groups, reduce_groups, row_function)
from eventide.operators.windows import assign_windows, windowed
from eventide.plans.actions import VALID_ACTIONS_SQL, WINDOW_LONGEST_ACTION_SQL, load_actions
from eventide.plans.profiles import VALID_PROFILES_SQL, load_profiles


def _seconds(ms: pd.Series) -> pd.Series:
    return ms.astype("float64") / 1000.0


def _page_family(page: pd.Series) -> pd.Series:
    # Page ids such as "p017", "P017" or " p017 " name the same page.
    return page.str.strip().str.lower()


def custom_row_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Window totals per page family of positive-duration actions, with durations in seconds.

    A value function (seconds), a predicate (positive duration) and a key
    function (page family) are user functions applied inside a window job.
    """
    actions = load_actions(spark, data_dir, keep=())
    actions = keep_rows(actions, lambda d: d > 0, "duration")
    actions = map_value(actions, "seconds", row_function(_seconds, "double"), "duration")
    actions = key_by(actions, "page_family", row_function(_page_family, "string"), "page_id")
    out = windowed(actions, ["page_family"], [F.count(F.lit(1)).alias("n"), F.sum("seconds").alias("seconds")])
    return out.select("page_family", "window_start", "window_end", "n", "seconds")


def _friend_pairs(pdf: pd.DataFrame) -> pd.DataFrame:
    rows = []
    for line_id, uid, friends in zip(pdf["line_id"], pdf["uid"], pdf["friends"]):
        for pos, friend in enumerate(friends):
            other = friend["uid"]
            if other is None or other == uid:
                continue
            rows.append((line_id, pos, uid, other, min(uid, other), max(uid, other)))
    return pd.DataFrame(rows, columns=["line_id", "fpos", "uid", "friend_uid", "pair_lo", "pair_hi"])


def custom_row_expand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Friend links as unordered user pairs: zero or more rows per profile from a user function."""
    profiles = load_profiles(spark, data_dir).select("line_id", "uid", "friends")
    return expand_rows(profiles, _friend_pairs,
                       "line_id long, fpos int, uid int, friend_uid int, pair_lo int, pair_hi int")


def _streak_update(state, row):
    n, total, prev, streak = state
    c = int(row.c)
    streak = streak + 1 if prev is not None and c > prev else 0
    return (n + 1, total + c, c, streak)


def custom_ordered_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per gender in arrival order: profiles so far, friend total, and the current growth streak.

    The streak counts consecutive profiles of a gender that each have more
    friends than the one before: an order-dependent fold no built-in aggregate expresses.
    """
    counted = (load_profiles(spark, data_dir)
               .select("line_id", F.coalesce("gender", F.lit("")).alias("gender_key"),
                       F.col("gender").isNull().alias("gender_missing"), "gender",
                       F.size("friends").alias("c")))
    return ordered_fold(
        counted, ["gender_key", "gender_missing"], ["line_id"],
        init=lambda: (0, 0, None, 0), update=_streak_update,
        emit=lambda row, st: (row.gender_key, row.gender_missing, row.line_id, row.gender, st[0], st[1], st[3]),
        out_schema=("gender_key string, gender_missing boolean, line_id long, gender string, profiles long, "
                    "friend_sum long, streak long")).drop("gender_key", "gender_missing")


WINDOW_KEY = ["guid", "window_start", "window_end"]
WINDOW_SCHEMA = "guid long, window_start long, window_end long"
ACC_SCHEMA = "n long, total long, lo long, hi long"
SPREAD_SCHEMA = f"{WINDOW_SCHEMA}, n long, avg_duration double, spread long"


def _acc_add(rows: pd.DataFrame) -> pd.DataFrame:
    d = rows.assign(duration=rows["duration"].astype("int64"))
    return d.groupby(WINDOW_KEY, as_index=False).agg(
        n=("duration", "size"), total=("duration", "sum"), lo=("duration", "min"), hi=("duration", "max"))


def _acc_merge(accs: pd.DataFrame) -> pd.DataFrame:
    return accs.groupby(WINDOW_KEY, as_index=False).agg(
        n=("n", "sum"), total=("total", "sum"), lo=("lo", "min"), hi=("hi", "max"))


def _acc_finish(accs: pd.DataFrame) -> pd.DataFrame:
    return pd.DataFrame({"guid": accs["guid"], "window_start": accs["window_start"],
                         "window_end": accs["window_end"], "n": accs["n"],
                         "avg_duration": accs["total"] / accs["n"], "spread": accs["hi"] - accs["lo"]})


def custom_mergeable_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user and sliding window: count, average and spread of durations from a user accumulator."""
    windows = assign_windows(load_actions(spark, data_dir, keep=())).select(*WINDOW_KEY, "duration")
    return merge_aggregate(windows, WINDOW_KEY, add=_acc_add, merge=_acc_merge, finish=_acc_finish,
                           acc_schema=ACC_SCHEMA, out_schema=SPREAD_SCHEMA)


def duration_accumulators(windows: DataFrame) -> DataFrame:
    """The accumulators of actions in windows, one per user and window."""
    return merge_aggregate(windows, WINDOW_KEY, add=_acc_add, merge=_acc_merge, finish=lambda accs: accs,
                           acc_schema=ACC_SCHEMA, out_schema=f"{WINDOW_SCHEMA}, {ACC_SCHEMA}")


def merged_accumulators(accs: DataFrame) -> DataFrame:
    """Accumulators of several inputs merged, one per user and window."""
    return merge_aggregate(accs, WINDOW_KEY, add=_acc_merge, merge=_acc_merge, finish=lambda merged: merged,
                           acc_schema=ACC_SCHEMA, out_schema=f"{WINDOW_SCHEMA}, {ACC_SCHEMA}")


def finished_accumulators(accs: DataFrame) -> DataFrame:
    """Count, average and spread from merged accumulators."""
    return expand_rows(accs, _acc_finish, SPREAD_SCHEMA)


def _window_report(rows: pd.DataFrame) -> pd.DataFrame:
    ranked = rows.sort_values([*WINDOW_KEY, "duration", "line_id"], ascending=[True, True, True, False, True])
    total = ranked["duration"].astype("int64").groupby([ranked[k] for k in WINDOW_KEY]).transform("sum")
    ranked = ranked.assign(place=ranked.groupby(WINDOW_KEY).cumcount() + 1, total=total)
    top = ranked[ranked["place"] <= 2]
    share = (top["duration"].astype("float64") / top["total"].where(top["total"] != 0)).fillna(0.0)
    return top.assign(share=share)[[*WINDOW_KEY, "place", "line_id", "duration", "share"]]


def custom_window_process(spark: SparkSession, data_dir: str) -> DataFrame:
    """A user window function: the two longest actions of each user window with their share of the total."""
    return report_windows(assign_windows(load_actions(spark, data_dir)))


def report_windows(windows: DataFrame) -> DataFrame:
    """The two longest actions of each user and window with their share of the total."""
    return process_groups(windows.select(*WINDOW_KEY, "line_id", "duration"), WINDOW_KEY, _window_report,
                          f"{WINDOW_SCHEMA}, place int, line_id long, duration int, share double")


def _longer(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
    # Keep the longer action; on equal durations the earlier line stays.
    take_b = (b["duration"] > a["duration"]) | ((b["duration"] == a["duration"]) & (b["line_id"] < a["line_id"]))
    return b.where(take_b, a)


def window_reduce_custom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user window folded into one action by a user combine function (the longest action)."""
    return longest_of_windows(assign_windows(load_actions(spark, data_dir)))


def longest_of_windows(windows: DataFrame) -> DataFrame:
    """The longest action of each user and window."""
    return reduce_groups(windows.select(*WINDOW_KEY, "line_id", "event_id", "ts", "page_id", "duration"),
                         WINDOW_KEY, "line_id", _longer)


# ---------------------------------------------------------------------------
# A fold over each user's actions: what was known of the user before each of them.

CONTEXT_SCHEMA = ("line_id long, guid long, page_id string, duration int, earlier_n long, previous_page_id string, "
                  "since_previous long, usual_duration double")


def context_update(state, row, weight: float = 0.1):
    """The user's context before and after an action: number, page and time of the last action, usual duration."""
    before = state[1]
    n, _, _, usual = before
    usual = float(row.duration) if usual is None else usual + weight * (row.duration - usual)
    return before, (n + 1, row.page_id, row.ts, usual)


def context_emit(row, state) -> tuple:
    n, page, ts, usual = state[0]
    pause = None if ts is None or not -(1 << 63) <= row.ts - ts < 1 << 63 else row.ts - ts
    return row.line_id, row.guid, row.page_id, row.duration, n, page, pause, usual


CONTEXT_FOLD = {"init": lambda: (None, (0, None, None, None)), "update": context_update, "emit": context_emit,
                "out_schema": CONTEXT_SCHEMA}


# ---------------------------------------------------------------------------
# Reference answers in DuckDB SQL for the example functions above.

WINDOW_REDUCE_CUSTOM_SQL = WINDOW_LONGEST_ACTION_SQL

CUSTOM_MERGEABLE_AGGREGATE_SQL = VALID_ACTIONS_SQL + """
SELECT guid, window_start, window_end, count(*) AS n, CAST(sum(duration) AS DOUBLE) / count(*) AS avg_duration,
       CAST(max(duration) AS BIGINT) - min(duration) AS spread
FROM win GROUP BY guid, window_start, window_end"""

CUSTOM_WINDOW_PROCESS_SQL = VALID_ACTIONS_SQL + """
SELECT guid, window_start, window_end,
       CAST(row_number() OVER (PARTITION BY guid, window_start ORDER BY duration DESC, line_id) AS INTEGER) AS place,
       line_id, duration,
       coalesce(CAST(duration AS DOUBLE) / nullif(sum(CAST(duration AS BIGINT)) OVER (PARTITION BY guid, window_start), 0), 0.0) AS share
FROM win
QUALIFY place <= 2"""

CUSTOM_ROW_EXPAND_SQL = VALID_PROFILES_SQL + """
SELECT e.line_id, e.fpos, p.uid, e.friend_uid, least(p.uid, e.friend_uid) AS pair_lo,
       greatest(p.uid, e.friend_uid) AS pair_hi
FROM entries e JOIN profiles p USING (line_id)
WHERE e.friend_uid IS NOT NULL AND e.friend_uid <> p.uid"""

CUSTOM_ORDERED_FOLD_SQL = VALID_PROFILES_SQL + """,
steps AS (
  SELECT line_id, gender, c,
         CASE WHEN c > lag(c) OVER (PARTITION BY gender ORDER BY line_id) THEN 1 ELSE 0 END AS up
  FROM counted
), runs AS (
  SELECT *, sum(1 - up) OVER (PARTITION BY gender ORDER BY line_id ROWS UNBOUNDED PRECEDING) AS run_id
  FROM steps
)
SELECT line_id, gender,
       count(*) OVER (PARTITION BY gender ORDER BY line_id ROWS UNBOUNDED PRECEDING) AS profiles,
       CAST(sum(c) OVER (PARTITION BY gender ORDER BY line_id ROWS UNBOUNDED PRECEDING) AS BIGINT) AS friend_sum,
       CAST(sum(up) OVER (PARTITION BY gender, run_id ORDER BY line_id ROWS UNBOUNDED PRECEDING) AS BIGINT) AS streak
FROM runs"""
