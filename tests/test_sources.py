"""Number ranges, delimited and binary folder scans."""

import os

from eventide.sources.ranges import number_range
from eventide.sources.text import read_binary_folder, read_delimited_folder


def test_number_ranges(spark):
    assert [r["id"] for r in number_range(spark, 1, 5).collect()] == [1, 2, 3, 4, 5]
    ids = number_range(spark, 1, 100, partitions=7)
    assert ids.rdd.getNumPartitions() == 7
    shifted = ids.selectExpr("id - 1 AS id")
    assert sorted(r["id"] for r in shifted.collect()) == list(range(100))
    assert number_range(spark, 5, 4).count() == 0


def test_delimited_and_binary_folders(spark, scratch_dir):
    with open(os.path.join(scratch_dir, "a.csv"), "w") as fh:
        fh.write('1,e01,10,p"1,7\n2,e02,20,p2,8\n')
    rows = read_delimited_folder(spark, scratch_dir, "guid long, event_id string, ts long, page_id string, d int")
    assert sorted(tuple(r) for r in rows.collect()) == [(1, "e01", 10, 'p"1', 7), (2, "e02", 20, "p2", 8)]
    files = read_binary_folder(spark, scratch_dir, glob="*.csv").collect()
    assert len(files) == 1 and files[0]["length"] == len(files[0]["content"]) > 0
