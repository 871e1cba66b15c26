"""Action parsing, window metrics and top-k on small hand-made inputs."""

import datetime as dt

import pytest

from eventide.plans import actions

# Actions of one user, as a collector would store them.
ACTIONS = ["42,open,4000,home,15", "42,tap,9500,cart,35", "42,tap,16000,list,35", "42,send,26000,cart,5",
           "42,open,33000,list,80", "42,tap,33500,cart,20", "42,close,47000,home,25"]


def write_lines(spark, folder, lines):
    t0 = dt.datetime(2026, 11, 2, tzinfo=dt.timezone.utc)
    rows = [(i + 1, "f.csv", t0 + dt.timedelta(seconds=i), line) for i, line in enumerate(lines)]
    spark.createDataFrame(rows, "line_id long, src_file string, arrived_at timestamp, line string") \
        .write.mode("overwrite").parquet(f"{folder}/action_lines.parquet")
    return folder


@pytest.fixture
def timed_dir(spark, scratch_dir):
    return write_lines(spark, scratch_dir, ACTIONS)


def plain_windows(size=30_000, slide=10_000):
    """The rows ``(line_id, event_id, ts, page_id, duration)`` of every window start."""
    found = {}
    for line_id, line in enumerate(ACTIONS, start=1):
        _, event_id, ts, page_id, duration = line.split(",")
        for start in range(int(ts) // slide * slide, int(ts) - size, -slide):
            found.setdefault(start, []).append((line_id, event_id, int(ts), page_id, int(duration)))
    return found


def by_start(rows, *cols):
    return {r["window_start"]: tuple(r[c] for c in cols) for r in rows}


def test_window_counts_and_averages(spark, timed_dir):
    plain = plain_windows()
    counts = by_start(actions.window_action_count(spark, timed_dir).collect(), "n", "window_end")
    assert counts == {s: (len(rows), s + 30_000) for s, rows in plain.items()}
    assert counts[0] == (4, 30_000) and counts[40_000] == (1, 70_000)
    avgs = by_start(actions.window_avg_duration(spark, timed_dir).collect(), "avg_duration")
    assert avgs == {s: (sum(r[4] for r in rows) / len(rows),) for s, rows in plain.items()}


def test_window_max_first_and_longest(spark, timed_dir):
    plain = plain_windows()
    mx = by_start(actions.window_max_duration(spark, timed_dir).collect(), "max_duration", "first_line_id")
    assert mx == {s: (max(r[4] for r in rows), rows[0][0]) for s, rows in plain.items()}
    longest = by_start(actions.window_longest_action(spark, timed_dir).collect(), "event_id", "ts")
    assert longest == {s: max(rows, key=lambda r: (r[4], -r[0]))[1:3] for s, rows in plain.items()}
    # Two actions of 35 ms are longest here; the earlier line counts.
    assert longest[0] == ("tap", 9500)
    first = by_start(actions.window_count_first_action(spark, timed_dir).collect(), "n", "event_id")
    assert first == {s: (len(rows), rows[0][1]) for s, rows in plain.items()}


def test_window_metrics_by_hand(spark, timed_dir):
    row = next(r for r in actions.window_action_metrics(spark, timed_dir).collect() if r["window_start"] == 20_000)
    assert tuple(row) == (42, 20_000, 50_000, 4, 130, 32.5, 80, 5)
    types = {(r["page_id"], r["event_id"]): r["avg_duration"] for r in
             actions.page_type_window_avg(spark, timed_dir).collect() if r["window_start"] == 10_000}
    assert types == {("list", "tap"): 35, ("cart", "send"): 5, ("list", "open"): 80, ("cart", "tap"): 20}


def test_slide_above_size_leaves_gaps(spark, timed_dir):
    counts = by_start(actions.window_avg_duration(spark, timed_dir, slide_ms=40_000).collect(), "avg_duration")
    assert counts == {0: (22.5,), 40_000: (25.0,)}


def test_times_at_the_limits_of_64_bits(spark, scratch_dir):
    top, low = (1 << 63) - 1, -(1 << 63)
    folder = write_lines(spark, scratch_dir, [f"1,e,{top},p,1", f"1,e,{low},p,1", "1,e,5,p,1",
                                               f"1,e,{top - 30_000},p,1", f"1,e,{low + 30_000},p,1"])
    starts = set(by_start(actions.window_action_count(spark, folder).collect(), "n"))
    assert {-20_000, -10_000, 0} < starts and all(low <= s and s + 30_000 <= top for s in starts)
    assert actions.window_avg_duration_fine(spark, folder).count() >= 1


def test_top_actions_per_user(spark, timed_dir):
    got = {}
    for r in actions.top_actions_per_user(spark, timed_dir).collect():
        got.setdefault(r["window_start"], {})[r["place"]] = r["line_id"]
    assert got == {s: {i + 1: r[0] for i, r in enumerate(sorted(rows, key=lambda r: (-r[4], r[0]))[:2])}
                   for s, rows in plain_windows().items()}


def test_top_types_per_page(spark, timed_dir):
    got = {}
    for r in actions.top_types_per_page(spark, timed_dir).collect():
        got.setdefault((r["window_start"], r["page_id"]), {})[r["place"]] = (r["event_id"], r["avg_duration"])
    assert got[10_000, "cart"] == {1: ("tap", 20), 2: ("send", 5)}
    assert got[10_000, "list"] == {1: ("open", 80), 2: ("tap", 35)}
    assert got[40_000, "home"] == {1: ("close", 25)}
    assert len(got) == sum(len({r[3] for r in rows}) for rows in plain_windows().values())


def test_report_lines(spark, timed_dir):
    rows = actions.top_actions_report(spark, timed_dir).collect()
    line = {(r["window_start"], r["place"]): r["line"] for r in rows}
    assert line[(-20_000, 1)] == "窗口start:-20000,窗口end:10000,42,tap,9500,cart,35"


def test_fine_slide_runs_expand_to_windows(spark, timed_dir):
    expanded = {}
    for r in actions.window_avg_duration_fine(spark, timed_dir).collect():
        for start in range(r["first_start"], r["last_start"] + 1, 10):
            expanded[start] = (r["n"], r["avg_duration"])
    plain = plain_windows(slide=10)
    assert expanded == {s: (len(rows), pytest.approx(sum(r[4] for r in rows) / len(rows))) for s, rows in plain.items()}


def test_invalid_lines_are_set_aside(spark, scratch_dir):
    # Made-up dirty lines: short, bad numbers, quoted commas, padded numbers, headers.
    lines = ["5,e01,1000,p1", "5,e01,1000,p1,7,\"x,y\"", "5,e01,1.5e3,p1,7", "5,e01,1000,p1, 7",
             "guid,eventId,timeStamp,pageId,actTimelong", "", "5,e01,1000,p1,2147483648",
             "+5,e01,-1000,,+7", "5,e01,1000,p1,7,extra", "5,e01,1000,p1,7\n", "5,e01,1000,p1,7\r",
             "5,e01,1000,p1,7\u2028"]
    folder = write_lines(spark, scratch_dir, lines)
    got = {r["line_id"]: (r["guid"], r["ts"], r["page_id"], r["duration"])
           for r in actions.action_parse(spark, folder).collect()}
    assert got == {2: (5, 1000, "p1", 7), 8: (5, -1000, "", 7), 9: (5, 1000, "p1", 7)}
    bad = {r["line_id"] for r in actions.action_quarantine(spark, folder).collect()}
    assert bad == {1, 3, 4, 5, 6, 7, 10, 11, 12}


def test_strict_mode_fails_on_bad_line(spark, scratch_dir):
    folder = write_lines(spark, scratch_dir, ["1,e01,1,p,1", "broken"])
    with pytest.raises(Exception):
        actions.action_parse(spark, folder, strict=True).collect()


def test_running_duration_exceeds_32_bits(spark, scratch_dir):
    folder = write_lines(spark, scratch_dir, ["9,e,1,p,2147483647"] * 3)
    rows = sorted(actions.user_running_duration(spark, folder, bucket_width=2).collect())
    assert [r["duration_sum"] for r in rows] == [2147483647, 2 * 2147483647, 3 * 2147483647]
    assert [r["n"] for r in rows] == [1, 2, 3]
