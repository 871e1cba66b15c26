"""Filters and redaction keep every column of the documents, whatever its name."""

import pytest

from eventide.llm import chat_format, embedding_duplicates, licenses, personal_data, toxicity

CLASHING = "doc_id long, text string, score string, predicted string, checked int, added int, document string"


@pytest.fixture
def docs(spark):
    # Made-up sentences and a made-up address.
    return spark.createDataFrame([(1, "write to a.b@mail.example.com", "s", "p", 5, 6, "d"),
                                  (2, None, None, None, None, None, None)], CLASHING)


def test_columns_with_names_of_results_stay(spark, docs):
    labelled = spark.createDataFrame([(f"{'awful' if i % 2 else 'lovely'} day {i}", i % 2) for i in range(200)],
                                     "text string, toxic int")
    kept = toxicity.drop_toxic(docs, toxicity.train_toxicity(labelled), threshold=0.9)
    assert kept.columns == docs.columns and kept.exceptAll(docs).isEmpty() and kept.count() == 2
    redacted = personal_data.redact(docs)
    assert redacted.columns == docs.columns
    assert sorted(redacted.collect(), key=lambda r: r["doc_id"]) == [
        (1, "write to [email]", "s", "p", 5, 6, "d"), (2, None, None, None, None, None, None)]


def test_few_secrets_among_many_numbers_are_found(spark):
    # Made-up keys and numbers: twelve secrets in a table of mostly plain numbers and checked addresses.
    rows = [(i, f"word {i}.5 of {i * 977} at host 10.0.{i % 250}.7 and then {i * 31} more") for i in range(600)]
    rows += [(1000 + i, f'some words token = "{(i + 7) * 0x9E3779B97F4A7C15 ** 2:040x}" and others') for i in range(12)]
    found = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string"))
    added = [r["doc_id"] for r in found.where("size(added) > 0").collect()]
    assert sorted(added) == list(range(1000, 1012))


def test_more_operators_accept_empty_tables(spark, docs):
    nothing = docs.where("false")
    model = toxicity.train_toxicity(nothing.selectExpr("text", "1 as toxic"))
    assert toxicity.score_toxicity(nothing, model).isEmpty()
    assert licenses.scan_licenses(nothing).isEmpty()
    vectors = spark.createDataFrame([], "vec_id long, embedding array<double>, label int")
    assert embedding_duplicates.link_embeddings(vectors).isEmpty()
    turns = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    parts = turns.withColumn("parts", chat_format.text_part(turns["text"]))
    assert chat_format.format_turns(parts).isEmpty()
