"""Repeated windows of three lines against plain search, on short made-up lines that are not cut further."""

import random
import re
from collections import defaultdict

from eventide.llm import line_duplicates


def plain_cut(texts):
    """``texts`` by id without the lines that repeat an earlier window of three."""
    lines, places = {}, defaultdict(list)
    for i, text in texts.items():
        lines[i] = [x for x in re.split(r"(?<=\n)|(?<=[.!?] )", text) if x]
        same = [tuple(re.sub("[A-Z]+", lambda m: m[0].lower(), x).split()) for x in lines[i]]
        for at in range(len(same) - 2):
            places[tuple(same[at:at + 3])].append((i, at))
    gone = defaultdict(set)
    for found in places.values():
        for i, at in sorted(found)[1:]:
            gone[i].update(range(at, at + 3))
    return {i: "".join(x for at, x in enumerate(lines[i]) if at not in gone[i]) for i in texts}


def test_windows_match_plain_search(spark):
    pick = random.Random(12)
    pool = [f"{' '.join(f'wörd{pick.randrange(900)}' for _ in range(pick.randrange(4, 10)))}{end}"
            for end in ("\n", ". ", "! ", ".\n", " \n") for _ in range(9)]
    texts = {}
    for i in range(120):
        starts = [(start, pick.randrange(1, 7)) for start in pick.choices(range(45), k=3)]
        texts[i] = "".join(pool[at % len(pool)] for start, n in starts for at in range(start, start + n))
    docs = spark.createDataFrame([(i, t, 0) for i, t in texts.items()], "doc_id long, text string, begin int")
    cut = {r["doc_id"]: r["text"] for r in line_duplicates.drop_repeated_lines(docs, min_chars=0).collect()}
    wanted = plain_cut(texts)
    assert sum(wanted[i] != texts[i] for i in texts) > 60
    assert cut == wanted


def test_scraps_of_near_copies_go(spark):
    lines = [f"Line {i} of the text that was copied.\n" for i in range(40)]
    edited = [*lines[:20], "An edited line.\n", *lines[21:]]
    half = [*lines[:20], *(f"Line {i} that stands nowhere else.\n" for i in range(20))]
    docs = spark.createDataFrame([(1, "".join(lines)), (2, "".join(edited)), (3, "".join(half))], "doc_id long, text string")
    left = line_duplicates.drop_repeated_lines(docs, keep_emptied=False, min_left=0.2).collect()
    assert {r["doc_id"]: r["text"] for r in left} == {1: "".join(lines), 3: "".join(half[20:])}


def test_repeated_hashes_reach_the_driver_as_columns(spark, monkeypatch):
    text = "".join(f"Line {i} of the text that was copied.\n" for i in range(500))
    docs = spark.createDataFrame([(1, text), (2, text)], "doc_id long, text string")
    rows, collect = [], type(docs).collect

    def counted(df):
        found = collect(df)
        rows.append(len(found))
        return found

    arrow = "spark.sql.execution.arrow.pyspark.enabled"
    before = spark.conf.get(arrow)
    monkeypatch.setattr(type(docs), "collect", counted)
    spark.conf.set(arrow, "false")
    try:
        flags = line_duplicates._repeated_hashes(docs)
    finally:
        spark.conf.set(arrow, before)
    assert (flags != 0).sum() > 900
    assert sum(rows) <= 1
