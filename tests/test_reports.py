"""The reports against plain loops over the smallest stored tables."""

import re
from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from eventide.plans import actions, profiles, queue, reports
from eventide.sources.tables import read_table

DAY = 86_400_000


@pytest.fixture(scope="module")
def stored_actions(spark, small_dir):
    return sorted(tuple(r) for r in actions.load_actions(spark, small_dir)
                  .select("line_id", "guid", "ts", "page_id", "duration").collect())


@pytest.fixture(scope="module")
def stored_profiles(spark, small_dir):
    return sorted((r["line_id"], r["uid"], r["gender"], r["name"], frozenset(f[0] for f in r["friends"]) - {None})
                  for r in profiles.load_profiles(spark, small_dir).collect())


@pytest.fixture(scope="module")
def stored_events(spark, small_dir):
    return [tuple(r) for r in read_table(spark, small_dir, "event_log")
            .select("guid", "session_id", "event_id", "time_stamp").collect()]


def test_sessions(spark, small_dir, stored_actions):
    gap, users = 1_800_000, defaultdict(list)
    for line_id, guid, ts, page, duration in stored_actions:
        users[guid].append((ts, line_id, page, duration))
    expected = set()
    for guid, rows in users.items():
        visits = []
        for row in sorted(rows):
            if not visits or row[0] - visits[-1][-1][0] > gap:
                visits.append([])
            visits[-1].append(row)
        expected |= {(guid, i, v[0][0], v[-1][0], len(v), sum(r[3] for r in v), len({r[2] for r in v}), v[0][2], v[-1][2])
                     for i, v in enumerate(visits, start=1)}
    assert {tuple(r) for r in reports.user_sessions(spark, small_dir).collect()} == expected


@pytest.mark.parametrize("delay", [0, 60_000])
def test_late_actions(spark, small_dir, stored_actions, delay):
    windows, latest = defaultdict(list), None
    for _, _, ts, _, _ in stored_actions:
        for start in range(ts // 10_000 * 10_000, ts - 30_000, -10_000):
            windows[start].append(0 if latest is None else max(0, latest - (start + 30_000) + 1))
        latest = ts if latest is None else max(latest, ts)
    expected = {(s, s + 30_000, len(w), sum(x > delay for x in w), max(w)) for s, w in windows.items()}
    assert {tuple(r) for r in reports.late_action_audit(spark, small_dir, delay).collect()} == expected


def test_retention(spark, small_dir, stored_events):
    days = defaultdict(set)
    for guid, _, _, ts in stored_events:
        if ts:
            days[guid].add(ts // DAY)
    cohorts = Counter(min(d) for d in days.values())
    active = Counter((min(d), x - min(d)) for d in days.values() for x in d)
    got = {(r["cohort_day"], r["days_later"]): (r["users"], r["share"]) for r in
           reports.user_retention(spark, small_dir).collect()}
    assert got == {k: (n, n / cohorts[k[0]]) for k, n in active.items()}


def test_funnel(spark, small_dir, stored_events):
    sessions = defaultdict(list)
    for guid, session_id, event_id, ts in stored_events:
        if session_id is not None and ts:
            sessions[guid, session_id].append((event_id, ts))
    reached = Counter()
    for rows in sessions.values():
        at, day = None, None
        for i, step in enumerate(reports.FUNNEL, start=1):
            times = [t for e, t in rows if e == step and (at is None or t >= at)]
            if not times:
                break
            at = min(times)
            day = at // DAY if i == 1 else day
            reached[day, i] += 1
    got = {(r["event_day"], r["step"]): r["sessions"] for r in reports.app_funnel_daily(spark, small_dir).collect()}
    assert {k: n for k, n in got.items() if n} == dict(reached)
    assert len(got) == 4 * len({day for day, _ in reached})


def test_trending_words(spark, small_dir):
    hours = defaultdict(Counter)
    for r in read_table(spark, small_dir, "text_lines").collect():
        hour = r["arrived_at"].replace(minute=0, second=0, microsecond=0)
        hours[hour].update(re.findall("[A-Za-z0-9_]+", (r["line"] or "").lower()))
    got = defaultdict(list)
    for r in reports.trending_words(spark, small_dir).orderBy("hour_start", "place").collect():
        got[r["hour_start"]].append((r["word"], r["n"]))
    for hour, words in hours.items():
        before = next((w for h, w in hours.items() if (hour - h).total_seconds() == 3600), Counter())
        rise = {w: Fraction(n, words.total()) - Fraction(before[w], max(before.total(), 1)) for w, n in words.items()}
        best = sorted((-x, w) for w, x in rise.items() if x > 0)[:10]
        assert got.get(hour, []) == [(w, words[w]) for _, w in best]


def test_clean_queue_events(spark, small_dir, scratch_dir):
    events = reports.queue_clean_events(spark, small_dir, scratch_dir).collect()
    valid = {(r["topic"], r["queue_partition"], r["record_offset"]) for r in
             queue.queue_event_parse(spark, small_dir).collect()}
    first = {}
    for r in read_table(spark, small_dir, "event_messages").orderBy("msg_ts", "queue_partition", "record_offset").collect():
        if (r["topic"], r["queue_partition"], r["record_offset"]) in valid:
            first.setdefault((r["topic"], r["msg_key"], r["payload"]), (r["topic"], r["queue_partition"], r["record_offset"]))
    assert sorted(tuple(r)[:3] for r in events) == sorted(first.values())
    assert all(r["event_day"] == r["time_stamp"] // DAY for r in events)


def test_profile_history(spark, small_dir, stored_profiles):
    expected, last = defaultdict(list), {}
    for line_id, uid, gender, name, friends in stored_profiles:
        if last.get(uid) != (gender, name, friends):
            before = last[uid][2] if uid in last else frozenset()
            expected[uid].append((line_id, gender, name, len(friends), len(friends - before), len(before - friends)))
        last[uid] = (gender, name, friends)
    got = defaultdict(list)
    for r in reports.profile_history(spark, small_dir).orderBy("uid", "version").collect():
        if got[r["uid"]]:
            assert got[r["uid"]][-1][-1] == r["from_line_id"]
        got[r["uid"]].append((r["from_line_id"], r["gender"], r["name"], r["friend_count"], r["added"], r["removed"],
                              r["to_line_id"]))
    assert {u: [v[:-1] for v in rows] for u, rows in got.items()} == dict(expected)


def test_friend_suggestions(spark, small_dir, stored_profiles):
    lists = {uid: friends - {uid} for _, uid, _, _, friends in stored_profiles}
    expected = set()
    for uid, friends in lists.items():
        common = Counter(c for f in friends for c in lists.get(f, ()) if c != uid and c not in friends)
        expected |= {(uid, i, c, n) for i, (n, c) in
                     enumerate(sorted((-n, c) for c, n in common.items())[:10], start=1)}
    got = {(r["uid"], r["place"], r["suggested_uid"], -r["common"]) for r in
           reports.friend_suggestions(spark, small_dir).collect()}
    assert got == expected


def test_friend_suggestions_send_no_lists_to_every_executor(spark, scratch_dir):
    # Made-up profiles.
    lines = [(1, '{"uid":1,"friends":[{"uid":2}]}'), (2, '{"uid":2,"friends":[{"uid":1},{"uid":3}]}')]
    spark.createDataFrame(lines, "line_id long, line string").write.parquet(f"{scratch_dir}/profile_lines.parquet")
    found = reports.friend_suggestions(spark, scratch_dir)
    assert [tuple(r) for r in found.collect()] == [(1, 1, 3, 1)]
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
