"""Event-log exports read back unchanged, and queue offsets select the right records."""

import datetime as dt
import json
import os

from eventide.plans import event_log, queue
from helpers import bag

# Made-up events with awkward values: commas, quotes, line breaks, padding, nulls, empty maps.
EVENTS = [
    (1, "AAAA", "pageLoad", 1793577600000, {"a": "xy"}),
    (2, None, "adClick", 0, {"q": 'say "hi"', "c": "a,b"}),
    (3, "CCCC", None, 1793581200001, {"n": "line\nbreak", "s": " padded "}),
    (3, "CCCC", None, 1793581200001, {"n": "line\nbreak", "s": " padded "}),
    (4, "DDDD", "x", 1793577600000, {}),
    (5, "EEEE", "ü", 1793584799999, None),
]


def write_events(spark, folder):
    spark.createDataFrame(EVENTS, "guid long, session_id string, event_id string, time_stamp long, "
                                  "event_info map<string,string>") \
        .write.mode("overwrite").parquet(f"{folder}/event_log.parquet")
    return folder


def test_json_lines_parse_back(spark, scratch_dir):
    folder = write_events(spark, scratch_dir)
    lines = [r["line"] for r in event_log.event_log_json_lines(spark, folder).collect()]
    back = [json.loads(x) for x in lines]
    assert sorted((d["guid"], d.get("sessionId"), d.get("eventId"), d["timeStamp"],
                   json.dumps(d.get("eventInfo"), sort_keys=True)) for d in back) == \
        sorted((g, s, e, t, json.dumps(m, sort_keys=True)) for g, s, e, t, m in EVENTS)


def test_csv_round_trip_and_overwrite(spark, scratch_dir):
    folder = write_events(spark, scratch_dir)
    out = os.path.join(scratch_dir, "csv")
    event_log.event_log_csv_export(spark, folder, out)
    back = event_log.event_log_csv_export(spark, folder, out).collect()
    assert len(back) == len(EVENTS)
    got = sorted((r["guid"], r["session_id"], r["event_id"], r["time_stamp"],
                  None if r["event_info"] is None else json.loads(r["event_info"])) for r in back)
    assert str(got) == str(sorted((g, s, e, t, m) for g, s, e, t, m in EVENTS))


def test_text_lines(spark, scratch_dir):
    folder = write_events(spark, scratch_dir)
    lines = sorted(r["line"] for r in event_log.event_log_text_overwrite(spark, folder).collect())
    assert len(lines) == len(EVENTS)
    assert "EventLog(guid=5, sessionId=EEEE, eventId=ü, timeStamp=1793584799999, eventInfo=null)" in lines
    assert "EventLog(guid=4, sessionId=DDDD, eventId=x, timeStamp=1793577600000, eventInfo={})" in lines
    assert any(line.startswith("EventLog(guid=3, sessionId=CCCC, eventId=null,") and "line\\nbreak" in line
               for line in lines)


def test_parquet_round_trip(spark, scratch_dir):
    folder = write_events(spark, scratch_dir)
    back = event_log.event_log_parquet_sink(spark, folder).collect()
    assert bag(back) == bag(EVENTS)


def test_hour_buckets_and_file_limit(spark, scratch_dir):
    folder = write_events(spark, scratch_dir)
    out = os.path.join(scratch_dir, "buckets")
    rows = event_log.event_log_bucketed_files(spark, folder, out, max_records=1).collect()
    assert len(rows) == len(EVENTS)
    for r in rows:
        ms = json.loads(r["line"])["timeStamp"]
        hour = dt.datetime.fromtimestamp(ms / 1000, dt.timezone.utc).strftime("%Y-%m-%d--%H")
        assert r["bucket"] == hour
    for root, _, files in os.walk(out):
        for f in files:
            if f.endswith(".txt"):
                with open(os.path.join(root, f)) as fh:
                    assert len(fh.read().splitlines()) <= 1


def write_records(spark, folder):
    rows = [("t", 0, off, dt.datetime(2026, 11, 2), "7", f'{{"guid":7,"timeStamp":{off}}}') for off in (5, 6, 8, 9)]
    rows += [("t", 1, off, dt.datetime(2026, 11, 2), None, None) for off in (0, 1)]
    rows += [("u", 0, 3, dt.datetime(2026, 11, 2), "x", '{"guid":"8","timeStamp":"1"}')]
    spark.createDataFrame(rows, "topic string, queue_partition int, record_offset long, msg_ts timestamp, "
                                "msg_key string, payload string") \
        .write.mode("overwrite").parquet(f"{folder}/event_messages.parquet")
    return folder


def test_offsets(spark, scratch_dir):
    folder = write_records(spark, scratch_dir)
    every = queue.queue_bounded_backfill(spark, folder).collect()
    assert len(every) == 7
    picked = queue.queue_bounded_backfill(spark, folder, starting={("t", 0): 6, ("t", 1): 0},
                                          ending={("t", 0): 9, ("t", 1): 1}).collect()
    assert sorted((r["queue_partition"], r["record_offset"]) for r in picked) == [(0, 6), (0, 8), (1, 0)]
    only_u = queue.queue_value_decode(spark, folder, topics=["u"]).collect()
    assert [r["record_offset"] for r in only_u] == [3]


def test_payload_parse_and_quarantine(spark, scratch_dir):
    folder = write_records(spark, scratch_dir)
    events = queue.queue_event_parse(spark, folder).collect()
    assert sorted((r["topic"], r["guid"], r["time_stamp"]) for r in events) == \
        [("t", 7, 5), ("t", 7, 6), ("t", 7, 8), ("t", 7, 9), ("u", 8, 1)]
    assert len(queue.queue_event_quarantine(spark, folder).collect()) == 2


def test_strict_payload_parse_fails_on_bad_record(spark, scratch_dir):
    import pytest

    from eventide.operators.events import parse_events

    folder = write_records(spark, scratch_dir)
    records = spark.read.parquet(f"{folder}/event_messages.parquet")
    with pytest.raises(Exception):
        parse_events(records, strict=True).collect()
    good = records.where("payload IS NOT NULL")
    assert parse_events(good, strict=True).count() == 5
