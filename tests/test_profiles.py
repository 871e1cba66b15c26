"""Profile parsing and the per-gender running aggregates on a few hand-made users."""

import json

import pytest

from eventide.plans import profiles

USERS = [(31, "x", "Ada", 1), (32, "y", "Bo", 3), (33, "x", "Cy", 4), (34, "x", "Di", 0), (35, "y", "Eve", 3),
         (36, "x", "Flo", 4), (37, "y", "Gus", 0)]
PROFILES = [(uid, gender, name, [(900 + i, f"friend {i}") for i in range(n)]) for uid, gender, name, n in USERS]


def profile_line(uid, gender, name, friends):
    return json.dumps({"uid": uid, "gender": gender, "name": name,
                       "friends": [{"uid": f, "name": n} for f, n in friends]})


def write_lines(spark, folder, lines):
    spark.createDataFrame(list(enumerate(lines, start=1)), "line_id long, line string") \
        .write.mode("overwrite").parquet(f"{folder}/profile_lines.parquet")
    return folder


@pytest.fixture
def sample_dir(spark, scratch_dir):
    return write_lines(spark, scratch_dir, [profile_line(*p) for p in PROFILES])


def column(rows, *cols):
    return [tuple(r[c] for c in cols) for r in sorted(rows, key=lambda r: r["line_id"])]


def running(pick):
    """``pick`` of each user's gender so far, in line order; rows are ``(uid, gender, name, friends)``."""
    return [pick([u for u in USERS[:i + 1] if u[1] == USERS[i][1]]) for i in range(len(USERS))]


@pytest.mark.parametrize("width", [1 << 20, 2, 3])
def test_running_sums(spark, sample_dir, width):
    rows = profiles.profile_running_friend_sum(spark, sample_dir, bucket_width=width).collect()
    assert column(rows, "friend_sum") == running(lambda seen: (sum(u[3] for u in seen),))
    first = profiles.running_sum_first_fields(spark, sample_dir, bucket_width=width).collect()
    assert {r["gender"]: r["uid"] for r in first} == {"x": 31, "y": 32}


@pytest.mark.parametrize("width", [1 << 20, 2])
def test_running_extremes(spark, sample_dir, width):
    def largest(seen):
        return max(u[3] for u in seen)

    mx = profiles.running_max_friends(spark, sample_dir, bucket_width=width).collect()
    assert column(mx, "uid", "max_friends") == running(lambda seen: (seen[0][0], largest(seen)))
    first = profiles.running_argmax_first(spark, sample_dir, bucket_width=width).collect()
    assert column(first, "uid", "friend_count") == running(
        lambda seen: next((u[0], u[3]) for u in seen if u[3] == largest(seen)))
    last = profiles.running_argmax_last(spark, sample_dir, bucket_width=width).collect()
    assert column(last, "uid", "friend_count") == running(
        lambda seen: next((u[0], u[3]) for u in reversed(seen) if u[3] == largest(seen)))
    low = profiles.running_argmin_first(spark, sample_dir, bucket_width=width).collect()
    assert column(low, "uid", "friend_count") == running(
        lambda seen: next((u[0], u[3]) for u in seen if u[3] == min(v[3] for v in seen)))
    mn = profiles.running_min_friends(spark, sample_dir, bucket_width=width).collect()
    assert column(mn, "min_friends") == running(lambda seen: (min(u[3] for u in seen),))


def test_flatten_filter_and_totals(spark, sample_dir):
    assert {r["uid"] for r in profiles.profiles_many_friends(spark, sample_dir).collect()} == {33, 36}
    assert profiles.profile_friends_flat(spark, sample_dir).count() == 15
    totals = {r["gender"]: r["friends"] for r in profiles.friends_per_gender_total(spark, sample_dir).collect()}
    assert totals == {"x": 9, "y": 6}
    counted = profiles.friends_per_gender_running(spark, sample_dir, bucket_width=3).collect()
    mine = sorted((r["line_id"], r["fpos"], r["n"]) for r in counted if r["gender"] == "x")
    assert [n for _, _, n in mine] == list(range(1, 10))
    summary = {r["gender"]: r for r in profiles.gender_friend_summary(spark, sample_dir).collect()}
    assert (summary["x"]["max_first_uid"], summary["x"]["max_last_uid"]) == (33, 36)
    assert summary["y"]["profiles"] == 3 and summary["x"]["friend_sum"] == 9


def test_dirty_lines(spark, scratch_dir):
    # Made-up malformed and unusual profile lines.
    lines = [
        '{"uid": "12", "gender": " female", "friends": null}',
        '{"uid": 4294967296, "gender": "male"}',
        '[{"uid": 3}]',
        '{"uid": 5, "gender": "male", "friends": [{"uid":1',
        '',
        '{"uid": 6, "friends": [null, {"fid": 2, "name": "x"}, {"uid": 3}], "city": "Oslo"}',
        '{"uid": 7.5}',
        '{"gender": "male"}',
        '{"uid": 9} trailing',
        '{"uid": 10}{"uid": 11}',
        '{"uid": 12}]',
        '{"uid": 13}, {"uid": 14}',
        '{"uid": 15, "friends": [7, {"uid": 1, "name": 5}, {"uid": "2", "name": "x"}, {"uid": 3000000000}]}',
    ]
    folder = write_lines(spark, scratch_dir, lines)
    got = {r["line_id"]: (r["uid"], r["gender"], [tuple(f) for f in r["friends"]])
           for r in profiles.profile_parse(spark, folder).collect()}
    assert got == {1: (12, " female", []), 6: (6, None, [(None, "x"), (3, None)]),
                   13: (15, None, [(None, None), (1, None), (None, "x"), (None, None)])}
    fid = {r["line_id"]: [tuple(f) for f in r["friends"]]
           for r in profiles.profile_parse(spark, folder, id_field="fid").collect()}
    assert fid[6] == [(2, "x"), (None, None)]
    with pytest.raises(Exception):
        profiles.profile_parse(spark, folder, strict=True).collect()
