"""User-function jobs equal the same logic written with built-in expressions."""

import pandas as pd
from pyspark.sql import functions as F

from eventide.operators.custom import ordered_fold, reduce_groups
from eventide.plans import actions, custom, profiles
from helpers import bag


def test_row_map_matches_expressions(spark, small_dir):
    got = custom.custom_row_map(spark, small_dir)
    acts = actions.load_actions(spark, small_dir, keep=()).where("duration > 0")
    acts = acts.withColumn("page_family", F.lower(F.trim("page_id"))).withColumn("seconds", F.col("duration") / 1000)
    want = actions.windowed(acts, ["page_family"], [F.count(F.lit(1)).alias("n"), F.sum("seconds").alias("seconds")])
    assert bag(got.collect()) == bag(want.select(*got.columns).collect())


def test_row_expand_matches_explode(spark, small_dir):
    got = custom.custom_row_expand(spark, small_dir).select("line_id", "fpos", "friend_uid")
    flat = profiles.profile_friends_flat(spark, small_dir)
    want = flat.where(F.col("friend_uid").isNotNull() & (F.col("friend_uid") != F.col("uid")))
    assert bag(got.collect()) == bag(want.select("line_id", "fpos", "friend_uid").collect())


def test_mergeable_aggregate_matches_builtins(spark, small_dir):
    got = custom.custom_mergeable_aggregate(spark, small_dir)
    acts = actions.load_actions(spark, small_dir, keep=())
    want = actions.windowed(acts, ["guid"], [F.count(F.lit(1)).alias("n"), F.avg("duration").alias("avg_duration"),
                                             (F.max("duration") - F.min("duration")).cast("bigint").alias("spread")])
    assert bag(got.collect()) == bag(want.select(*got.columns).collect())


def test_window_process_matches_top_actions(spark, small_dir):
    got = custom.custom_window_process(spark, small_dir).select("guid", "window_start", "place", "line_id")
    want = actions.top_actions_per_user(spark, small_dir).select("guid", "window_start", "place", "line_id")
    assert bag(got.collect()) == bag(want.collect())


def test_window_reduce_matches_longest_action(spark, small_dir):
    got = custom.window_reduce_custom(spark, small_dir)
    want = actions.window_longest_action(spark, small_dir)
    assert bag(got.collect()) == bag(want.select(*got.columns).collect())


def test_reduce_keeps_row_order_over_many_tasks(spark):
    rows = [(k, i, str(i)) for i in range(200) for k in ("a", "b", None)]
    df = spark.createDataFrame(rows, "k string, seq long, text string").repartition(7)
    # Concatenation is associative but not commutative: the result shows whether order was kept.
    joined = reduce_groups(df, ["k"], "seq", lambda a, b: a.assign(text=a["text"] + "," + b["text"], seq=b["seq"]))
    got = {r["k"]: r["text"] for r in joined.collect()}
    assert got == {k: ",".join(str(i) for i in range(200)) for k in ("a", "b", None)}


def test_ordered_fold_matches_plain_loop(spark, small_dir):
    folded = custom.custom_ordered_fold(spark, small_dir)
    # Brute force in plain Python over the collected profiles.
    counted = profiles.profile_summary(spark, small_dir).toPandas().sort_values("line_id")
    expect = {}
    state = {}
    for row in counted.itertuples(index=False):
        n, total, prev, streak = state.get(row.gender if not pd.isna(row.gender) else None, (0, 0, None, 0))
        c = row.friend_count
        streak = streak + 1 if prev is not None and c > prev else 0
        state[row.gender if not pd.isna(row.gender) else None] = (n + 1, total + c, c, streak)
        expect[row.line_id] = (n + 1, total + c, streak)
    got = {r["line_id"]: (r["profiles"], r["friend_sum"], r["streak"]) for r in folded.collect()}
    assert got == expect


def test_plain_fold_api(spark):
    df = spark.createDataFrame([("x", 1, 5), ("x", 2, 3), ("y", 1, 1)], "k string, seq long, v long")
    out = ordered_fold(df, ["k"], ["seq"], lambda: 0, lambda s, r: s * 10 + r.v, lambda r, s: (r.k, r.seq, s),
                       "k string, seq long, state long")
    assert sorted(map(tuple, out.collect())) == [("x", 1, 5), ("x", 2, 53), ("y", 1, 1)]


def test_process_each_group(spark):
    from eventide.operators.custom import process_each_group

    df = spark.createDataFrame([("x", 1), ("x", 2), ("y", 5), (None, 3)], "k string, v long")
    out = process_each_group(df, ["k"], lambda key, rows: pd.DataFrame({"k": [key[0]], "n": [len(rows)],
                                                                      "top": [int(rows["v"].max())]}),
                             "k string, n long, top long")
    assert sorted(map(tuple, out.collect()), key=repr) == sorted([("x", 2, 2), ("y", 1, 5), (None, 1, 3)], key=repr)
