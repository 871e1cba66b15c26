"""Page reach against exact distinct users, and standing in a friend network against a direct solution. All rows are made up."""

import os
import random

import numpy as np
import pytest

from eventide.plans.network import passed_on, standing
from eventide.streaming.page_reach import keep_page_reach, read_page_reach
from eventide.streaming.runner import run

DAY_MS = 86_400_000


def test_reach_is_close_however_files_are_spread(spark, scratch_dir):
    pick = random.Random(6)
    actions = [(pick.randrange(9_000), pick.choice([-1, 0, 2, 3, 8, 9]), pick.choice(["p", "p", "q", ""])) for _ in range(30_000)]
    lines = [f"{guid},e,{day * DAY_MS + pick.randrange(DAY_MS)},{page},1" for guid, day, page in actions] + ["1,e,x,p,1", ""]
    for name, parts in (("once", 1), ("often", 3)):
        watch, out, ck = (os.path.join(scratch_dir, name, p) for p in ("watch", "out", "ck"))
        os.makedirs(watch)
        for i in range(parts):
            with open(os.path.join(watch, f"{i}.txt"), "w") as file:
                file.write("\n".join(lines[i::parts]))
            run(keep_page_reach(spark.readStream.text(watch).withColumnRenamed("value", "line"), out, ck))
        found = {(r["page_id"], r["event_day"], r["span_days"]): (r["n"], r["users"]) for r in read_page_reach(spark, out).collect()}
        expected = {}
        for page, day in {(page, day) for _, day, page in actions}:
            for span in (1, 7):
                users = [guid for guid, d, p in actions if p == page and day - span < d <= day]
                expected[page, day, span] = len(users), pytest.approx(len(set(users)), rel=0.05)
        assert found == expected


def test_reach_of_no_files_is_empty(spark, scratch_dir):
    assert read_page_reach(spark, os.path.join(scratch_dir, "none")).count() == 0


def solved(lists):
    people = sorted({uid for uid, _ in lists} | {f for _, friends in lists for f in friends})
    at, n = {uid: i for i, uid in enumerate(people)}, len(people)
    given = np.full((n, n), 1 / n)
    for uid, friends in lists:
        if friends:
            given[:, at[uid]] = 0
            given[[at[f] for f in friends], at[uid]] = 1 / len(friends)
    found = np.linalg.solve(np.eye(n) - 0.85 * given, np.full(n, 0.15 / n))
    return dict(zip(people, found))


@pytest.mark.parametrize("shape", ["mixed", "ring", "lists nobody"])
def test_standing_solves_its_equation(spark, shape):
    pick = random.Random(7)
    lists = {"mixed": [(i, sorted({pick.choice([0, 1, pick.randrange(80)]) for _ in range(i % 6)} - {i})) for i in range(50)],
             "ring": [(i, [(i + 1) % 9]) for i in range(9)] + [(20, [0]), (21, [0, 20])],
             "lists nobody": [(1, []), (2, [])]}[shape]
    rows = standing(spark.createDataFrame(lists, "uid int, friends array<int>")).collect()
    expected = solved(lists)
    assert {r["uid"]: r["standing"] for r in rows} == {uid: pytest.approx(s, rel=1e-3) for uid, s in expected.items()}
    assert sum(r["standing"] for r in rows) == pytest.approx(1)
    assert {r["uid"]: r["listed_by"] for r in rows} == {uid: sum(uid in f for _, f in lists) for uid in expected}


def test_standing_in_an_empty_network(spark):
    assert standing(spark.createDataFrame([], "uid int, friends array<int>")).collect() == []


def test_no_list_is_sent_to_every_executor(spark):
    lists = spark.createDataFrame([(1, [2, 3]), (2, []), (3, [2])], "uid int, friends array<int>")
    given = passed_on(lists, spark.createDataFrame([(1, 0.5), (2, 0.25), (3, 0.25)], "uid int, standing double"))
    assert sorted(tuple(r) for r in given.collect()) == [(2, 0.2125), (2, 0.2125), (3, 0.2125)]
    assert "Broadcast" not in given._jdf.queryExecution().executedPlan().toString()
