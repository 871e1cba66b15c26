"""Live jobs on small made-up streams: window emission, running state, restarts."""

import os

from pyspark.sql import functions as F

from eventide.streaming import state
from eventide.streaming.runner import read_batches, run


def drop(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, name))


def stream_of(spark, folder, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", "1").option(
        "recursiveFileLookup", "true").parquet(folder)


ACTIONS = ["42,open,4000,home,15", "42,tap,9500,cart,35", "42,tap,16000,list,35", "42,send,26000,cart,5",
           "42,open,33000,list,80", "42,close,47000,home,25"]
CLOSING = ["7,end,999000,home,1"]


def plain_counts(lines):
    found = {}
    for ts in (int(line.split(",")[2]) for line in lines):
        for start in range(ts // 10_000 * 10_000, ts - 30_000, -10_000):
            found[start] = found.get(start, 0) + 1
    return found


def test_running_sum_survives_restart(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(state, "BATCHES_PER_GENERATION", 2)
    watch, out, ck = (os.path.join(scratch_dir, p) for p in ("watch", "out", "ck"))
    os.makedirs(watch)
    schema = "line_id long, g string, c long"
    rows = [(i, ["a", "b", None][i % 3], i) for i in range(1, 31)]
    rows[12] = (13, "only here", None)
    for part in range(3):
        drop(spark, watch, f"p{part}", rows[part * 10:(part + 1) * 10], schema)
        run(state.start_running_sum(stream_of(spark, watch, schema), "g", ["line_id"], "c", "total", out, ck,
                                    bucket_width=4))
    got = {r["line_id"]: r["total"] for r in read_batches(spark, out).collect()}
    expect, totals = {}, {}
    for line_id, g, c in rows:
        totals[g] = totals.get(g, 0) + (c or 0)
        expect[line_id] = totals[g]
    assert got == expect


def test_latest_row_per_key(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(state, "BATCHES_PER_GENERATION", 2)
    watch, out, ck = (os.path.join(scratch_dir, p) for p in ("watch", "out", "ck"))
    os.makedirs(watch)
    schema = "k string, v long"
    for part, rows in enumerate([[("a", 1), ("b", 2)], [("a", 5)], [(None, 7), ("b", 1)]]):
        drop(spark, watch, f"p{part}", rows, schema)
        updates = stream_of(spark, watch, schema).groupBy("k").agg(F.sum("v").alias("total"))
        run(state.upsert_sink(updates, out, ["k"], ck))
    got = {r["k"]: r["total"] for r in state.latest_per_key(spark, out, ["k"]).collect()}
    assert got == {"a": 6, "b": 3, None: 7}


def test_repeated_batch_changes_nothing(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(state, "BATCHES_PER_GENERATION", 2)
    table = os.path.join(scratch_dir, "table")
    for batch_id, rows in [(0, [("a", 1)]), (1, [("b", 2)]), (2, [("a", 3)]), (2, [("a", 3)]), (3, [("c", 4)])]:
        state.put_rows(spark.createDataFrame(rows, "k string, v long"), table, ["k"], batch_id)
    read = [None if t is None else {r["k"]: r["v"] for r in t.collect()}
            for t in (state.latest_per_key(spark, table, ["k"], before=b) for b in (2, 3, None))]
    assert read == [{"a": 1, "b": 2}, {"a": 3, "b": 2}, {"a": 3, "b": 2, "c": 4}]


def test_latest_rows_are_not_sorted_before_the_shuffle(spark, scratch_dir, capsys):
    from helpers import bag

    for batch_id in range(2):
        state.put_rows(spark.createDataFrame([("a", batch_id), (None, batch_id)], "k string, v int"), scratch_dir, ["k"], batch_id)
    latest = state.latest_per_key(spark, scratch_dir, ["k"])
    latest.explain()
    assert "WindowGroupLimit" not in capsys.readouterr().out
    assert bag(latest.collect()) == bag([("a", 1), (None, 1)])


def test_continuous_parquet_and_bucketed_sinks(spark, scratch_dir):
    import datetime as dt
    import json

    from eventide.sinks.files import read_bucketed_lines
    from eventide.streaming import sinks

    watch = os.path.join(scratch_dir, "watch")
    os.makedirs(watch)
    # Made-up events, two of them identical, spread over three hours.
    rows = [(i % 4, "S", "e", 1793577600000 + i * 1_500_000, {"k": f"v{i}"}) for i in range(6)]
    rows.append(rows[0])
    schema = "guid long, session_id string, event_id string, time_stamp long, event_info map<string,string>"
    pq_out, pq_ck = os.path.join(scratch_dir, "pq"), os.path.join(scratch_dir, "pq_ck")
    js_out, js_ck = os.path.join(scratch_dir, "js"), os.path.join(scratch_dir, "js_ck")
    for part, chunk in enumerate([rows[:4], rows[4:]]):
        drop(spark, watch, f"p{part}", chunk, schema)
        events = sinks.event_log_stream(spark, watch)
        run(sinks.parquet_sink(events, pq_out, pq_ck, trigger=None))
        run(sinks.bucketed_json_sink(events, js_out, js_ck, trigger=None, max_records=1))
    from helpers import bag

    assert bag(spark.read.parquet(pq_out).collect()) == bag(rows)
    lines = read_bucketed_lines(spark, js_out, versioned=False).collect()
    assert len(lines) == len(rows)
    for r in lines:
        ms = json.loads(r["line"])["timeStamp"]
        assert r["bucket"] == dt.datetime.fromtimestamp(ms / 1000, dt.timezone.utc).strftime("%Y-%m-%d--%H")
    for root, _, files in os.walk(js_out):
        for f in files:
            if f.endswith(".txt") and "_spark_metadata" not in root:
                with open(os.path.join(root, f)) as fh:
                    assert len(fh.read().splitlines()) <= 1


def test_record_copy_resumes_without_duplicates(spark, scratch_dir):
    import datetime as dt

    from eventide.streaming.ingest import copy_records
    from helpers import bag

    watch, out, ck = (os.path.join(scratch_dir, p) for p in ("watch", "out", "ck"))
    os.makedirs(watch)
    schema = ("topic string, queue_partition int, record_offset long, msg_ts timestamp, msg_key string, "
              "payload string")
    t0 = dt.datetime(2026, 11, 2)
    # Made-up records, including a tombstone and a producer retry of the same payload.
    rows = [("t", p, o, t0, str(o % 3), None if o == 5 else f'{{"guid":{o % 3},"timeStamp":{o}}}')
            for p in (0, 1) for o in range(8)]
    rows.append(("t", 0, 8, t0, "1", '{"guid":1,"timeStamp":1}'))
    for part, chunk in enumerate([rows[:9], rows[9:]]):
        drop(spark, watch, f"p{part}", chunk, schema)
        run(copy_records(stream_of(spark, watch, schema), out, ck, trigger=None))
    assert bag(spark.read.parquet(out).select("topic", "queue_partition", "record_offset", "msg_ts", "msg_key",
                                              "payload").collect()) == bag(rows)
