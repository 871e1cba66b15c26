"""Live alerts, reminders and fine windows equal plain recounts, wherever the input is cut. All rows are made up."""

import json
import os
import random
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from eventide.operators.windows import fine_sliding_runs, join_runs
from eventide.streaming import carts, fine_windows
from eventide.streaming.runner import read_batches, run
from helpers import bag

START = datetime(2026, 3, 1, tzinfo=timezone.utc)
START_MS = int(START.timestamp() * 1000)


def run_in_parts(spark, scratch_dir, rows, schema, parts, start):
    """Run a live job once per part of ``rows``, each time from its saved progress."""
    watch, out, ck = (os.path.join(scratch_dir, p) for p in ("watch", "out", "ck"))
    os.makedirs(watch)
    size = -(-len(rows) // parts)
    for i in range(0, len(rows), size):
        spark.createDataFrame(rows[i:i + size], schema).coalesce(1).write.parquet(os.path.join(watch, f"p{i}"))
        run(start(spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(watch), out, ck))
    return read_batches(spark, out).collect()


def arriving_lines():
    """Action lines of two users, one of them in spells; every ninth comes three seconds after its time."""
    pick, lines, at = random.Random(3), [], 0
    for i in range(160):
        at += 400 if i % 80 < 50 else 900
        late = 3_000 if i % 9 == 0 else pick.randrange(900)
        lines.append((START + timedelta(milliseconds=at), f"{pick.choice([5, 5, 6])},e,{START_MS + at - late},p,1"))
    lines += [(lines[-1][0], lines[-1][1])] * 3 + [(lines[-1][0], text) for text in ("5,e,x,p,1", "", "5,e")]
    return [*lines, (START + timedelta(hours=1), "not an action")]


def plain_bursts(lines, size, slide, least, delay):
    counted = {}
    for at, line in lines:
        cut = line.split(",")
        if len(cut) == 5 and cut[2].isdigit() and int(cut[2]) >= int(at.timestamp() * 1000) - delay:
            for start in range(int(cut[2]) // slide * slide, int(cut[2]) - size, -slide):
                key = (int(cut[0]), start)
                counted[key] = counted.get(key, 0) + 1
    found = []
    for (guid, start), n in sorted(counted.items()):
        if n < least:
            continue
        if found and found[-1][0] == guid and found[-1][2] == start - slide:
            found[-1][2:] = [start, max(n, found[-1][3])]
        else:
            found.append([guid, start, start, n])
    return bag(found)


@pytest.mark.parametrize("parts", [1, 4])
def test_bursts_equal_a_count_of_every_window(spark, scratch_dir, parts):
    lines = arriving_lines()
    found = run_in_parts(spark, scratch_dir, lines, "arrived_at timestamp, line string", parts,
                         lambda stream, out, ck: fine_windows.start_burst_alerts(
                             stream, out, out + "-late", ck, min_actions=6, delay_ms=2_000, size_ms=4_000, slide_ms=10))
    assert found and bag(found) == plain_bursts(lines, 4_000, 10, 6, 2_000)
    assert read_batches(spark, os.path.join(scratch_dir, "out-late")).count() == len(range(0, 160, 9))


def test_fine_averages_equal_table_form(spark, scratch_dir):
    pick = random.Random(4)
    rows = [(pick.choice([1, 1, 2]), 300 * i + i % 7, pick.randrange(90)) for i in range(150)]
    rows = sorted(rows + rows[:5], key=lambda r: r[1])
    schema = "guid long, ts long, duration int"
    found = run_in_parts(spark, scratch_dir, [*rows, (3, 10_000_000, 1)], schema, 4, lambda stream, out, ck:
                         fine_windows.start_fine_averages(stream, out, ck, size_ms=5_000))
    assert bag(found) == bag(fine_sliding_runs(spark.createDataFrame(rows, schema), size_ms=5_000).collect())


def shuffles(df):
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_added_up_actions_give_the_same_runs_and_are_not_added_up_again(spark):
    pick, top = random.Random(6), (1 << 63) - 1
    rows = [(pick.choice([1, 1, None]), 10 * pick.randrange(400), pick.randrange(90)) for _ in range(200)]
    rows += [(2, ts, 5) for ts in (-top - 1, -top + 50_000, -70, top - 40_000, top)]
    actions = spark.createDataFrame(rows, "guid long, ts long, duration long")
    added_up = actions.groupBy("guid", "ts").agg(F.count("*").alias("n"), F.sum("duration").alias("duration"))
    found, plain = fine_sliding_runs(added_up, size_ms=1_000, times="n"), fine_sliding_runs(actions, size_ms=1_000)
    assert bag(found.collect()) == bag(plain.collect())
    stored = spark.createDataFrame(added_up.collect(), added_up.schema)
    # Totals per bucket, what came before each, and the changes themselves.
    assert shuffles(fine_sliding_runs(stored, size_ms=1_000, times="n")) == 3


def test_runs_are_joined_up_to_the_next_gap_in_one_pass(spark):
    low, high = -(1 << 63) + 8, (1 << 63) - 48
    runs = [(1, 0, 20, 3), (1, 30, 30, 5), (1, 50, 60, 2), (1, 70, 90, 1), (None, 10, 10, 4), (None, 20, 40, 1),
            (2, low, low + 10, 1), (2, low + 20, low + 20, 2), (2, high, high, 7)]
    joined = join_runs(spark.createDataFrame(runs, "guid long, first_start long, last_start long, n long"), bucket_width=40)
    assert shuffles(joined) == 4
    assert bag(joined.collect()) == bag([(1, 0, 30, 5), (1, 50, 90, 2), (None, 10, 40, 4), (2, low, low + 20, 2), (2, high, high, 7)])


@pytest.mark.parametrize("slide", [10, 7])
def test_fine_averages_of_actions_within_one_slide(spark, scratch_dir, slide):
    pick = random.Random(7)
    rows = sorted(((pick.choice([1, 2, None]), pick.randrange(900), pick.randrange(90)) for _ in range(240)), key=lambda r: r[1])
    schema = "guid long, ts long, duration int"
    found = run_in_parts(spark, scratch_dir, [*rows, (3, 10_000_000, 1)], schema, 3, lambda stream, out, ck:
                         fine_windows.start_fine_averages(stream, out, ck, size_ms=100, slide_ms=slide))
    assert bag(found) == bag(fine_sliding_runs(spark.createDataFrame(rows, schema), size_ms=100, slide_ms=slide).collect())


def cart_records():
    """Records of three sessions with pauses around half an hour, retries, and payloads that do not count."""
    pick, at, records = random.Random(5), START, []
    for i in range(140):
        at += timedelta(minutes=pick.choice([0, 1, 5, 14, 29]))
        fields = {"guid": pick.choice([1, "1", 2]), "sessionId": pick.choice(["a", "b"]), "timeStamp": i,
                  "eventId": pick.choice(["cartAdd", "cartAdd", "cartRemove", "screenView", "cartadd"])}
        records.append((at, json.dumps(fields)))
        if i % 6 == 0:
            records.append((at + timedelta(seconds=20), records[-1][1]))
            at += timedelta(seconds=20)
    odd = [None, "", "[]", '{"guid":1,"sessionId":7,"timeStamp":1,"eventId":"cartAdd"}',
           '{"guid":1.5,"sessionId":"a","timeStamp":1,"eventId":"cartAdd"}', '{"guid":1,"sessionId":"a","eventId":"cartAdd"}']
    return [*records, *[(at, text) for text in odd], (at + timedelta(minutes=30), None)]


def plain_reminders(records, wait):
    visits, last = {}, max(at for at, _ in records)
    for at, text in records:
        fields = json.loads(text) if text else []
        if not isinstance(fields, dict) or not isinstance(fields.get("sessionId"), str) or "timeStamp" not in fields \
                or isinstance(fields["guid"], float):
            continue
        of_session = visits.setdefault((int(fields["guid"]), fields["sessionId"]), [])
        if not of_session or at - of_session[-1][1] > wait:
            of_session.append([at, at, {}])
        of_session[-1][1] = at
        of_session[-1][2][text] = {"cartAdd": 1, "cartRemove": -1}.get(fields.get("eventId"), 0)
    return bag((*key, first, end, sum(texts.values())) for key, of_session in visits.items()
               for first, end, texts in of_session if sum(texts.values()) > 0 and end + wait < last)


@pytest.mark.parametrize("parts", [1, 5])
def test_cart_reminders_equal_a_plain_recount(spark, scratch_dir, parts):
    records = cart_records()
    found = run_in_parts(spark, scratch_dir, records, "msg_ts timestamp, payload string", parts, carts.start_cart_reminders)
    assert found and bag(found) == plain_reminders(records, timedelta(minutes=30))
