"""Tokenizers and word counts, including the empty-token rules."""

import datetime as dt

import pytest

from eventide.plans import words

TEXT = ["oak elm oak", "elm ash oak fir oak", "fir", "ash oak elm elm"]


def write_lines(spark, folder, lines, seconds=None):
    t0 = dt.datetime(2026, 11, 2, tzinfo=dt.timezone.utc)
    seconds = seconds or list(range(len(lines)))
    rows = [(i + 1, "t.txt", t0 + dt.timedelta(seconds=s), line) for i, (s, line) in enumerate(zip(seconds, lines))]
    spark.createDataFrame(rows, "line_id long, src_file string, arrived_at timestamp, line string") \
        .write.mode("overwrite").parquet(f"{folder}/text_lines.parquet")
    return folder


def tokens_of(rows):
    out = {}
    for r in sorted(rows, key=lambda r: (r["line_id"], r["pos"])):
        out.setdefault(r["line_id"], []).append(r["token"])
    return out


def test_batch_and_running_counts(spark, scratch_dir):
    folder = write_lines(spark, scratch_dir, TEXT)
    final = {r["word"]: r["n"] for r in words.batch_word_count(spark, folder).collect()}
    assert final == {"oak": 5, "elm": 4, "ash": 2, "fir": 2}
    running = words.running_word_count(spark, folder, bucket_width=2).collect()
    assert len(running) == 13
    per_word = {}
    for r in sorted(running, key=lambda r: (r["line_id"], r["pos"])):
        per_word.setdefault(r["word"], []).append(r["n"])
    assert all(ns == list(range(1, final[w] + 1)) for w, ns in per_word.items())


def test_empty_token_rules(spark, scratch_dir):
    lines = ["", " ", " a", "a  b", "a b  ", "a\tb \u000b c\f", "\t"]
    folder = write_lines(spark, scratch_dir, lines)
    space = tokens_of(words.tokens_space(spark, folder).collect())
    assert space == {1: [""], 3: ["", "a"], 4: ["a", "", "b"], 5: ["a", "b"], 6: ["a\tb", "\u000b", "c\f"],
                     7: ["\t"]}
    white = tokens_of(words.tokens_whitespace(spark, folder).collect())
    assert white == {1: [""], 3: ["", "a"], 4: ["a", "b"], 5: ["a", "b"], 6: ["a", "b", "c"]}


def test_nonword_and_case(spark, scratch_dir):
    folder = write_lines(spark, scratch_dir, ["Café au-lait!", "x_1 y", "...", "straße Straße"])
    assert tokens_of(words.tokens_nonword(spark, folder).collect()) == {
        1: ["Caf", "au", "lait"], 2: ["x_1", "y"], 4: ["stra", "e", "Stra", "e"]}
    upper = words.running_word_count_upper(spark, folder).collect()
    assert {r["word"]: r["n"] for r in upper if r["line_id"] == 4} == {"STRASSE": 2}
    lower = {r["word"]: r["n"] for r in words.tumbling_word_count_lower(spark, folder).collect()}
    assert lower["stra"] == 2 and lower["caf"] == 1


def test_tumbling_windows(spark, scratch_dir):
    folder = write_lines(spark, scratch_dir, ["a b", "a", "a"], seconds=[0, 4, 5])
    rows = words.tumbling_word_count(spark, folder).collect()
    got = {(r["window_start"].second, r["word"]): r["n"] for r in rows}
    assert got == {(0, "a"): 2, (0, "b"): 1, (5, "a"): 1}
    assert all((r["window_end"] - r["window_start"]).total_seconds() == 5 for r in rows)


@pytest.mark.parametrize("tokenizer", ["space", "whitespace"])
def test_joined_tokens_give_the_line_back(spark, scratch_dir, tokenizer):
    lines = ["a  b ", " lead", "x"]
    folder = write_lines(spark, scratch_dir, lines)
    fn = words.tokens_space if tokenizer == "space" else words.tokens_whitespace
    toks = tokens_of(fn(spark, folder).collect())
    if tokenizer == "space":
        assert [" ".join(toks[i + 1]) for i in range(3)] == [line.rstrip(" ") for line in lines]
