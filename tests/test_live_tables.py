"""Live jobs that keep whole results up to date: page report, queue history, leaders, typed files. All rows are made up."""

import os
import random
from collections import defaultdict

import pytest

from eventide.plans import profiles
from eventide.sources.text import read_typed_folder, watch_text_folder
from eventide.streaming import page_report, parts, queue_history, state
from eventide.streaming.runner import read_batches, run

DAY = 86_400_000
LOG = "guid long, session_id string, event_id string, time_stamp long"
RECORDS = "topic string, queue_partition int, record_offset long, msg_key string, payload string, msg_ts timestamp"


def folders(scratch_dir):
    watch, out, ck = (os.path.join(scratch_dir, p) for p in ("watch", "out", "ck"))
    os.makedirs(watch)
    return watch, out, ck


def write_lines(folder, name, lines):
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as file:
        file.write("".join(line + "\n" for line in lines))


def plain_report(actions):
    """Rows of the page report from ``(guid, ts, page, duration)``."""
    groups = defaultdict(list)
    for guid, ts, page, duration in actions:
        groups[page, ts // DAY].append((duration, guid))
    found = set()
    for (page, day), rows in groups.items():
        times = sorted(d for d, _ in rows)
        typical = [next(d for i, d in enumerate(times, 1) if 100 * i >= share * len(times)) for share in (50, 95)]
        found.add((page, day, len(rows), len({g for _, g in rows}), sum(times) / len(times), *typical))
    return found


@pytest.mark.parametrize("order", [(0, 1, 2, 3), (3, 1, 0, 2)])
def test_page_report_is_the_same_in_any_order_of_files(spark, scratch_dir, order):
    pick = random.Random(2)
    actions = [(pick.randrange(9), pick.choice([-1, 0, 1, 2]) * DAY + pick.randrange(DAY), pick.choice(["p1", "P1", ""]),
                pick.choice([-5, 0, 3, 3, 80, 2_000_000_000])) for _ in range(400)]
    actions += [(7, -(1 << 63), "p1", 1), (7, (1 << 63) - 1, "p1", 2)]
    lines = [f"{g},tap,{ts},{page},{d},more" for g, ts, page, d in actions]
    files = [lines[:10], lines[10:200] + ["", "no action", "1,tap,x,p1,5"], [], lines[200:]]
    watch, out, ck = folders(scratch_dir)
    for i in order:
        write_lines(watch, f"f{i}", files[i])
        run(page_report.keep_page_report(watch_text_folder(spark, watch), out, ck))
    assert {tuple(r) for r in page_report.read_page_report(spark, out).collect()} == plain_report(actions)


def test_parts_are_replaced_one_by_one(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(parts, "BATCHES_PER_FOLDER", 2)
    table, schema = os.path.join(scratch_dir, "table"), "day long, n long"

    def put(batch_id, rows):
        parts.put_parts(spark.createDataFrame(rows, schema), table, "day", batch_id)

    def read(**which):
        return sorted(tuple(r) for r in parts.read_parts(spark, table, "day", schema, **which).collect())

    assert read() == []
    put(0, [(1, 10), (1, 11), (2, 20)])
    put(1, [(2, 21)])
    put(2, [(3, 30), (1, 12)])
    assert read() == [(1, 12), (2, 21), (3, 30)]
    put(2, [(3, 31), (1, 12)])  # repeated after a failure
    assert read(only=[1, 9]) == [(1, 12)] and read(before=1) == [(1, 10), (1, 11), (2, 20)]
    assert [n for _, n in read()][:2] == [12, 21] and len(read()) == 3


def test_log_events_gain_their_earlier_queue_events(spark, scratch_dir):
    pick = random.Random(4)
    records = [("ab"[pick.randrange(2)], pick.randrange(2), i, None,
                f'{{"guid":{pick.choice([7, 7, 7, 8])},"eventId":"e{i}","timeStamp":{pick.randrange(40) * DAY // 10}}}', None)
               for i in range(200)]
    records += [("a", 0, 900, None, None, None), ("a", 0, 901, None, '{"guid":7}', None), ("b", 0, 902, None, '{"guid":"8","timeStamp":5}', None)]
    log = [(pick.choice([7, 7, 8, 9]), "s", None, pick.randrange(-3, 45) * DAY // 10) for _ in range(120)]
    log += log[:3]
    watch, out, ck = folders(scratch_dir)
    queue = spark.createDataFrame(records, RECORDS)
    for i, rows in enumerate([log[:50], log[50:]]):
        spark.createDataFrame(rows, LOG).coalesce(1).write.parquet(os.path.join(watch, f"l{i}"))
        stream = spark.readStream.schema(LOG).option("recursiveFileLookup", "true").parquet(watch)
        run(queue_history.join_live_log(stream, queue if i == 0 else queue.limit(0), out, ck))
    events = [(e["guid"], e["time_stamp"], e["topic"], e["queue_partition"], e["record_offset"], e["event_id"])
              for e in queue_history.parse_events(queue).collect()]
    wanted = []
    for guid, session, event, at in log:
        earlier = [e for e in events if e[0] == guid and e[1] <= at]
        last = max(earlier, default=None, key=lambda e: e[1:5])
        wanted.append((guid, session, event, at, len(earlier), last and last[5], last and last[1]))
    assert len(events) == 201
    assert sorted(map(repr, (tuple(r) for r in read_batches(spark, out).collect()))) == sorted(map(repr, wanted))


def test_live_leaders_match_plain_search_across_restarts(spark, scratch_dir):
    pick = random.Random(6)
    rows = [(i, pick.choice(["f", "m", None]), i % 5, pick.choice(["x", None]), pick.randrange(4)) for i in range(1, 91)]
    watch, out, ck = folders(scratch_dir)
    schema = "line_id long, gender string, uid int, name string, c int"
    for part in range(3):
        spark.createDataFrame(rows[part * 30:part * 30 + 30], schema).coalesce(1).write.parquet(os.path.join(watch, f"p{part}"))
        stream = spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(watch)
        run(state.start_running(stream, "gender", ["line_id"], profiles.leader_measures(), out, ck, bucket_width=8))
    found = {r["line_id"]: tuple(tuple(x) for x in r[2:]) for r in profiles.leaders(read_batches(spark, out)).collect()}
    for line_id, gender, *_ in rows:
        seen = [(i, uid, name, c) for i, g, uid, name, c in rows if g == gender and i <= line_id]
        assert found[line_id] == (seen[0], max(seen, key=lambda p: (p[3], -p[0])), max(seen, key=lambda p: (p[3], p[0])),
                                  min(seen, key=lambda p: (p[3], p[0])))
    assert len(found) == 90


def test_typed_files_keep_every_line(spark, scratch_dir):
    watch, *_ = folders(scratch_dir)
    lines = ["1,a,+5,x", "", "1,a,5", " 1,a,5,x", "99999999999,a,5,x", '2,"a,b",7,x', "3,,4,,extra", "3,,4,,extra", "1" * 100_000]
    write_lines(watch, "a+b.csv", lines)
    write_lines(watch, "empty.csv", [])
    found = [tuple(r) for r in read_typed_folder(spark, watch, "n int, t string, m int, u string").collect()]
    file = "a+b.csv"
    assert found == [(file, 1, "a", 5, "x", None), (file, None, None, None, None, ""), (file, 1, "a", 5, None, lines[2]),
                     (file, None, "a", 5, "x", lines[3]), (file, None, "a", 5, "x", lines[4]), (file, 2, '"a', None, "7", lines[5]),
                     (file, 3, "", 4, "", None), (file, 3, "", 4, "", None), (file, None, None, None, None, lines[8])]
