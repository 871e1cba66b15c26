"""Text folder scans number lines per file, also when files are split into many blocks."""

import os

import pytest

from eventide.sources.text import read_text_folder
from eventide.streaming import ingest
from eventide.streaming.runner import read_batches, run


@pytest.fixture
def text_folder(scratch_dir):
    files = {
        "a.txt": [f"line {i} " + "x" * (i % 50) for i in range(2000)],
        "nested/deeper/b.txt": ["", "  ", "über ß", "tab\there", "last"],
        "c.txt": ["only"],
    }
    for rel, lines in files.items():
        path = os.path.join(scratch_dir, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as fh:
            fh.write("".join(line + "\n" for line in lines))
    return scratch_dir, files


@pytest.mark.parametrize("split_bytes", [None, "4k"])
def test_line_numbers(spark, text_folder, split_bytes):
    folder, files = text_folder
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    if split_bytes:
        spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    try:
        rows = read_text_folder(spark, folder).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    got = {}
    for r in rows:
        got.setdefault(r["src_file"], {})[r["line_no"]] = r["line"]
    assert got == {rel: dict(enumerate(lines, start=1)) for rel, lines in files.items()}


def test_files_are_read_once(spark, text_folder):
    folder, _ = text_folder
    numbered = read_text_folder(spark, folder)
    numbered.collect()
    plan = numbered._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert "ReusedExchange" in plan and plan.count("FileScan text") == 1


def test_ingest_reads_new_files_once(spark, scratch_dir):
    watch, out, ck = (os.path.join(scratch_dir, p) for p in ("watch", "out", "ck"))
    # Made-up lines, of which some are empty, repeated or not actions.
    files = {"a b+c.txt": ["7,e,1,p,2", "", "7,e,1,p,2", "x"], "d/e.txt": ["8,e,-5,,3,more", "7,e,1,p", "9,,2,p,4"]}
    seen = []
    for name, lines in files.items():
        os.makedirs(os.path.dirname(os.path.join(watch, name)), exist_ok=True)
        with open(os.path.join(watch, name), "w") as fh:
            fh.write("\n".join(lines) + "\n")
        query = run(ingest.ingest_action_files(spark, watch, out, out + "-bad", ck, trigger=None))
        seen.append(query.lastProgress["numInputRows"])
    good = {(r["src_file"], r["line_no"]): (r["guid"], r["duration"]) for r in read_batches(spark, out).collect()}
    assert good == {("a b+c.txt", 1): (7, 2), ("a b+c.txt", 3): (7, 2), ("d/e.txt", 1): (8, 3), ("d/e.txt", 3): (9, 4)}
    bad = [(r["src_file"], r["line_no"], r["line"]) for r in read_batches(spark, out + "-bad").collect()]
    assert sorted(bad) == [("a b+c.txt", 2, ""), ("a b+c.txt", 4, "x"), ("d/e.txt", 2, "7,e,1,p")]
    assert seen == [4, 3]
