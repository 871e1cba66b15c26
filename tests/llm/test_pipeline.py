"""The whole pipeline on small folders built here, odd rows included."""

import random

import pytest

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, score string"


def sentences(seed, n):
    pick = random.Random(seed)
    return [" ".join(f"w{pick.randrange(5000)}" for _ in range(9)) + "." for _ in range(n)]


@pytest.fixture
def folder(spark, scratch_dir):
    def write(docs):
        # Made-up labels and a made-up benchmark item.
        labels = [(i, 1, int(i % 2)) for i in range(10)]
        tables = {"documents": spark.createDataFrame(docs, DOCS),
                  "labels": spark.createDataFrame(labels, "doc_id long, quality int, toxic int"),
                  "benchmark": spark.createDataFrame([("q1", " ".join(sentences(99, 2)))], "item_id string, text string")}
        for name, table in tables.items():
            table.write.parquet(f"{scratch_dir}/{name}.parquet")
        return scratch_dir

    return write


def test_one_whole_document_stays_of_each_group(spark, folder):
    texts = {i: sentences(i, 12) for i in range(20)}
    rows = [(i, " ".join(x), "en", "ab"[i % 2], "own") for i, x in texts.items()]
    # Near copies with another last sentence, exact copies, a repeated row, a benchmark passage and empty rows.
    rows += [(100 + i, " ".join(texts[i][:-1] + sentences(500 + i, 1)), "en", "a", None) for i in range(5)]
    rows += [(200 + i, " ".join(texts[i]), "en", "b", None) for i in range(5, 8)] + rows[:1]
    rows += [(300, " ".join(sentences(98, 5) + sentences(99, 2)), "en", "a", None), (301, None, None, None, None),
             (302, "", "en", "a", None)]
    mixed = corpus_pipeline.run(spark, folder(rows))
    assert mixed.columns[:5] == ["doc_id", "text", "lang", "source", "score"]
    found = {r["doc_id"]: r["text"] for r in mixed.collect()}
    whole = {row[0]: row[1] for row in rows}
    assert set(found) <= set(range(20)) | {301, 302}
    assert all(found[i] == whole[i] for i in found)
    # The mix takes one and a half times all words, so most documents are in it.
    assert len(set(found) & set(range(20))) >= 15


def test_empty_folder(spark, folder):
    assert corpus_pipeline.run(spark, folder([])).isEmpty()
