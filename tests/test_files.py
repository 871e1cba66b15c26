"""Written files read back exactly, and odd names and times do not break them."""

import os

from pyspark.sql import functions as F

from eventide.operators.events import hour_bucket, invalid_events, parse_events
from eventide.sinks.files import read_csv, write_csv
from eventide.sources.text import read_text_folder


def test_csv_keeps_every_text(spark, scratch_dir):
    texts = ["", None, "\r", "a\r\nb", "\n", '"', 'a,"b"', "\\N", "\\\\N", " x ", "\\", "null", "é ", "N"]
    rows = [(i, t, t) for i, t in enumerate(texts)]
    write_csv(spark.createDataFrame(rows, "a long, b string, c string"), scratch_dir)
    assert sorted(map(tuple, read_csv(spark, scratch_dir, "a long, b string, c string").collect())) == rows


def test_file_names_come_back_as_they_are(spark, scratch_dir):
    names = ["a b/é 1%.txt", "plus+and%20.txt", "plain.txt"]
    for name in names:
        path = os.path.join(scratch_dir, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w") as file:
            file.write("one\ntwo\n")
    found = read_text_folder(spark, scratch_dir).collect()
    assert {(r["src_file"], r["line_no"]) for r in found} == {(n, i) for n in names for i in (1, 2)}


def test_hour_buckets_of_extreme_times(spark):
    times = [0, -1, 10**18, -(1 << 63), (1 << 63) - 1, None]
    df = spark.createDataFrame([(t,) for t in times], "t long").select(hour_bucket(F.col("t")).alias("b"))
    assert [r["b"] for r in df.collect()] == ["1970-01-01--00", "1969-12-31--23", *["no-date"] * 4]


def test_payload_must_be_one_object(spark):
    # Made-up payloads with text after the object.
    good = '{"guid": 1, "timeStamp": "2"}'
    rows = [(i, p) for i, p in enumerate([good, good + " x", good + good, good + "]", f"[{good}]", None, ""])]
    records = spark.createDataFrame(rows, "n int, payload string")
    assert [r["n"] for r in parse_events(records, keep=("n",)).collect()] == [0]
    assert sorted(r["n"] for r in invalid_events(records, keep=("n",)).collect()) == [1, 2, 3, 4, 5, 6]
