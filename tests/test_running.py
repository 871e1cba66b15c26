"""The bucketed running aggregate equals a plain window over the whole key."""

import random

import pytest
from pyspark.sql import functions as F

from eventide.operators.running import (running_aggregate, running_aggregate_plain, running_count,
                                        running_max, running_min, running_sum, with_next_row)
from helpers import bag


@pytest.mark.parametrize("width", [1, 3, 17, 1 << 20])
def test_bucketed_equals_plain(spark, width):
    rnd = random.Random(width)
    # One hot key with most rows, a null key and a few rare keys.
    rows = [(i, rnd.choice(["hot"] * 6 + [None, "a", "b"]), rnd.randint(-5, 50)) for i in range(300)]
    df = spark.createDataFrame(rows, "seq long, k string, v int")
    measures = [running_count("n"), running_sum("s", F.col("v").cast("bigint")), running_max("mx", F.col("v")),
                running_min("first", F.struct("seq", "v"))]
    got = running_aggregate(df, ["k"], ["seq"], measures, bucket_width=width)
    want = running_aggregate_plain(df, ["k"], ["seq"], measures)
    assert bag(got.collect()) == bag(want.collect())


def test_next_row_across_buckets(spark):
    rows = [(i, "k" if i % 3 else "j") for i in range(40)]
    df = spark.createDataFrame(rows, "seq long, k string")
    got = running_aggregate(df, ["k"], ["seq"], [running_count("n")], bucket_width=4, with_next=True).collect()
    nxt = {r["seq"]: r["next_seq"] for r in got}
    for key in ("j", "k"):
        seqs = [s for s, k in rows if k == key]
        for a, b in zip(seqs, seqs[1:] + [None]):
            assert nxt[a] == b


def test_final_forms_equal_last_running_values(spark):
    from eventide.operators.running import final_aggregate

    rows = [(i, ["a", "b", None][i % 3], i * 7 % 11) for i in range(60)]
    df = spark.createDataFrame(rows, "seq long, k string, v int")
    measures = [running_sum("s", F.col("v").cast("bigint")), running_max("mx", F.col("v"))]
    final = {r["k"]: (r["s"], r["mx"]) for r in final_aggregate(df, ["k"], measures).collect()}
    running = running_aggregate(df, ["k"], ["seq"], measures, bucket_width=8).collect()
    last = {}
    for r in sorted(running, key=lambda r: r["seq"]):
        last[r["k"]] = (r["s"], r["mx"])
    assert final == last


def test_next_row_crosses_buckets(spark):
    rows = [(None, 1, 1, "a"), (None, 25, 2, "b"), ("k", 3, 3, "c"), ("k", 3, 4, "d"), ("k", 99, 5, None), ("k", -7, 6, "f")]
    found = with_next_row(spark.createDataFrame(rows, "k string, at long, id long, v string"),
                          ["k"], ["at", "id"], ["v"], bucket_width=10)
    assert {r["id"]: r["next"] and tuple(r["next"]) for r in found.collect()} == {
        1: (25, 2, "b"), 2: None, 6: (3, 3, "c"), 3: (3, 4, "d"), 4: (99, 5, None), 5: None}


def test_missing_values_keep_what_earlier_buckets_gave(spark):
    rows = [(0, "a", 5), (1, "a", 2), (4, "a", None), (5, "a", None), (6, "b", None), (9, "a", 1)]
    df = spark.createDataFrame(rows, "seq long, k string, v long")
    measures = [running_sum("s", F.col("v")), running_max("mx", F.col("v"))]
    got = running_aggregate(df, ["k"], ["seq"], measures, bucket_width=2)
    assert bag(got.collect()) == bag(running_aggregate_plain(df, ["k"], ["seq"], measures).collect())


def test_rows_are_neither_joined_nor_sorted_twice(spark, capsys):
    df = spark.range(100).selectExpr("id as seq", "cast(id % 3 as string) as k")
    running_aggregate(df, ["k"], ["seq"], [running_count("n")], bucket_width=10, with_next=True).explain()
    plan = capsys.readouterr().out
    assert "Window" in plan and "Join" not in plan and "Broadcast" not in plan
