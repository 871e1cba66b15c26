"""The corpus operators against plain versions, on small rows built here."""

import random
import re

import pytest
from pyspark.sql import functions as F

from eventide.llm import (decontamination, embedding_duplicates, licenses, line_duplicates, mixing, near_duplicates,
                          personal_data, token_counts, toxicity)

DOCS = "doc_id long, text string, lang string, source string, id string, n int"


def words(seed, n, vocabulary=5000):
    pick = random.Random(seed)
    return [f"w{pick.randrange(vocabulary)}" for _ in range(n)]


def docs_of(spark, texts):
    """Documents with columns whose names also occur inside the operators."""
    rows = [(i, t, None, "ab"[i % 2], "x", None) for i, t in texts.items()]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def near_texts():
    texts = {}
    for group in range(3):
        base = words(group, 90)
        for copy in range(12):
            some = list(base)
            for place in random.Random(copy).sample(range(90), copy % 5):
                some[place] = f"edit{copy}"
            texts[100 * group + copy] = " ".join(some)
    texts |= {900: "Two words", 901: "two  words", 902: "", 903: None, 904: " \n", 905: " ".join(words(9, 20_000))}
    return texts


def plain_components(texts, size, percent):
    sets = {}
    for i, text in texts.items():
        found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[i] = ({tuple(found[j:j + size]) for j in range(len(found) - size + 1)}
                   or ({tuple(found)} if found else set()))
    root = {i: i for i in sets}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in sets:
        for j in sets:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                a, b = sorted((top(i), top(j)))
                root[b] = a
    return {i: (len(sets[i]), top(i)) for i in sets}


def test_near_duplicates_match_all_pairs(spark, near_texts):
    found = near_duplicates.find_near_duplicates(docs_of(spark, near_texts), shingle_words=4).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == plain_components(near_texts, 4, 80)
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in found)


def test_dropping_near_duplicates_keeps_one_row_per_group(spark):
    text = " ".join(words(1, 50))
    docs = docs_of(spark, {5: text, 7: text, 8: "other words of no group at all"})
    repeated = docs.unionByName(docs.where("doc_id = 5")).unionByName(docs.withColumn("doc_id", F.lit(None)).limit(1))
    kept = near_duplicates.drop_near_duplicates(repeated)
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"] or -1) for r in kept.collect()) == [-1, 5, 8]


def test_operators_accept_empty_tables(spark):
    docs = docs_of(spark, {1: "a"}).where("false")
    assert near_duplicates.find_near_duplicates(docs).count() == 0
    assert line_duplicates.drop_repeated_lines(docs).count() == 0
    assert mixing.mix_documents(docs).count() == 0
    assert decontamination.find_benchmark_passages(docs, docs, item_col="id").count() == 0
    assert personal_data.find_personal_data(docs).count() == 0
    assert token_counts.length_histogram(docs.select(F.col("n").alias("n_tokens"))).count() == 0
    assert toxicity.train_toxicity(docs.withColumn("toxic", F.lit(1))).bias < -5


def test_repeated_lines_go_after_their_first_place(spark):
    passage = "The first sentence of a passage. The second one follows here. And a third one ends it."
    texts = {1: f"Start of one.\n{passage}\nEnd of one.", 2: f"Another start\n{passage}\nand another end",
             3: passage, 4: "a\nb\nc\na\nb\nc", 5: None, 6: ""}
    cut = {r["doc_id"]: r["text"] for r in line_duplicates.drop_repeated_lines(docs_of(spark, texts)).collect()}
    assert cut == texts | {2: "Another start\nand another end", 3: ""}
    left = line_duplicates.drop_repeated_lines(docs_of(spark, texts), keep_emptied=False)
    assert sorted(r["doc_id"] for r in left.collect()) == [1, 2, 4, 5, 6]


def test_repeats_inside_one_document_count(spark):
    block = "One line that is long enough\nA second line of the block\nThe third line of it\n"
    cut = line_duplicates.drop_repeated_lines(docs_of(spark, {1: block * 3})).collect()
    assert cut[0]["text"] == block


def test_passages_of_short_lines_are_found(spark):
    menu = "".join(f"- {w}\n" for w in words(7, 20))
    texts = {1: f"Here is the first list\n{menu}and its end", 2: f"Quite another text\n{menu}with its own end",
             3: "- one\n- two\n- three\nfirst", 4: "- one\n- two\n- three\nsecond"}
    cut = {r["doc_id"]: r["text"] for r in line_duplicates.drop_repeated_lines(docs_of(spark, texts)).collect()}
    assert cut == texts | {2: "Quite another text\nwith its own end"}


def test_long_passages_without_sentence_ends_are_found(spark):
    texts, shared = {}, {}
    for i in range(0, 200, 2):
        shared[i] = words(i, 51)
        texts[i] = " ".join(words(1000 + i, i % 30) + shared[i] + words(2000 + i, 20))
        texts[i + 1] = " ".join(words(3000 + i, i % 17) + shared[i] + words(4000 + i, i % 40))
    cut = {r["doc_id"]: r["text"].split() for r in line_duplicates.drop_repeated_lines(docs_of(spark, texts)).collect()}
    for i in shared:
        assert cut[i] == texts[i].split()
        assert len(cut[i + 1]) <= len(texts[i + 1].split()) - 20


def test_equal_rows_keep_their_first_passage(spark):
    passage = "The first sentence of a passage. The second one follows here. And a third one ends it."
    docs = docs_of(spark, {1: passage, 2: f"{passage}\nMore"})
    twice = docs.unionByName(docs.where("doc_id = 1"))
    left = line_duplicates.drop_repeated_lines(twice, keep_emptied=False).collect()
    assert sorted((r["doc_id"], r["text"]) for r in left) == [(1, passage), (1, passage), (2, "More")]
    without_id = docs.where("doc_id = 1").withColumn("doc_id", F.lit(None).cast("long"))
    left = line_duplicates.drop_repeated_lines(without_id.unionByName(without_id), keep_emptied=False).collect()
    assert [(r["doc_id"], r["text"]) for r in left] == [(None, passage)] * 2


def test_benchmark_windows_match_plain_search(spark):
    item, short = words(1, 14), ["tiny", "item"]
    texts = {1: " ".join(words(2, 30) + item[2:13] + words(3, 5)), 2: "A TINY, item! " * 2, 3: " ".join(item[:9]),
             4: None, 5: "", 6: " ".join(item[::-1])}
    items = spark.createDataFrame([("7", " ".join(item)), ("10", " ".join(short)), ("11", None), ("12", " ".join(item))],
                                  "item_id string, text string")
    found = decontamination.find_benchmark_passages(docs_of(spark, texts), items).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_hit"], r["n_items"]) for r in found} == {
        1: (46, 11, 2), 2: (6, 4, 1), 3: (9, 0, 0), 4: (0, 0, 0), 5: (0, 0, 0), 6: (14, 0, 0)}
    assert sorted(r["doc_id"] for r in decontamination.drop_contaminated(docs_of(spark, texts), items).collect()) == [
        3, 4, 5, 6]


def test_mix_fills_sources_up_to_their_cap(spark):
    rows = [(i, "word " * (1 + i % 7), None, "abc"[min(i % 10, 2)], "x", None) for i in range(2000)]
    docs = spark.createDataFrame([*rows, (None, None, None, None, None, None)], DOCS)
    plan = {r["source"]: r for r in mixing.plan_mix(mixing.size_documents(docs)).collect()}
    sizes = {s: plan[s]["source_size"] for s in plan}
    whole = 1.5 * sum(sizes.values())
    # a and b are small next to their weights 3 and 1 and stop at twice their size; c takes the rest.
    assert plan["a"]["target"] == 2 * sizes["a"] and plan["b"]["target"] == 2 * sizes["b"]
    assert plan["c"]["target"] == pytest.approx(whole - 2 * sizes["a"] - 2 * sizes["b"])
    assert plan[None]["target"] == 0
    mix = mixing.mix_documents(docs)
    taken = {r["source"]: r["n"] for r in mix.groupBy("source").agg(F.sum(mixing.count_words(F.col("text"))).alias("n"))
             .collect()}
    assert all(abs(taken[s] - plan[s]["target"]) <= 0.02 * plan[s]["target"] for s in "abc")
    assert mix.groupBy("doc_id").count().agg(F.max("count")).first()[0] <= 2
    assert mix.exceptAll(mixing.mix_documents(docs)).isEmpty()


def test_embeddings_match_all_pairs(spark):
    import numpy as np

    random_numbers = np.random.default_rng(1)
    base = random_numbers.standard_normal((20, 16))
    vectors = [(int(i), (base[i % 20] + (i // 20) * 0.05 * random_numbers.standard_normal(16)).tolist(), i % 2)
               for i in range(120)]
    odd = [(200, None, 0), (201, [0.0] * 16, 0), (202, [float("nan")] * 16, 0), (203, vectors[0][1], None),
           (204, vectors[0][1], 0), (205, [1.0, None], 0), (206, [], 0), (207, [2 * x for x in vectors[0][1]], 0)]
    table = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>, label int")
    found = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in
             embedding_duplicates.link_embeddings(table).collect()}
    sound = {i: (np.array(v) / np.linalg.norm(v), label) for i, v, label in vectors + [odd[4], odd[7]]}
    near = {i: {j for j in sound if j != i and sound[i][1] == sound[j][1] and sound[i][0] @ sound[j][0] >= 0.98}
            for i in sound}
    assert {i: n for i, (n, _) in found.items()} == {i: len(near.get(i, ())) for i in found}
    for i in found:
        reached, new = {i}, {i}
        while new:
            new = {j for x in new for j in near.get(x, ())} - reached
            reached |= new
        assert found[i][1] == min(reached)


def test_personal_data_positions_and_redaction(spark):
    # Made-up addresses and numbers; the card number only passes the check digit.
    text = ("Öh mail a.b+c@mail.example.com, host 10.0.0.255 not 10.0.0.256; card 4539 1488 0343 6467, "
            "call +1 (555) 010-0199.")
    docs = docs_of(spark, {1: text, 2: None, 3: "", 4: "1" * 50_000 + "." * 50_000 + "a" * 50_000 + "@"})
    found = {r["doc_id"]: r for r in personal_data.find_personal_data(docs).collect()}
    assert [(s["kind"], text[s["start"]:s["end"]]) for s in found[1]["checked"]] == [
        ("email", "a.b+c@mail.example.com"), ("ip", "10.0.0.255"), ("card", "4539 1488 0343 6467"),
        ("phone", "+1 (555) 010-0199")]
    assert not found[2]["checked"] and not found[3]["checked"] and not found[4]["checked"]
    clean = personal_data.redact(docs.where("doc_id < 4")).orderBy("doc_id").collect()
    assert clean[0]["text"] == "Öh mail [email], host [ip] not 10.0.0.256; card [card], call [phone]."
    assert clean[1]["text"] is None and clean[2]["text"] == ""


def test_boosted_trees_add_credentials(spark):
    # Made-up numbers and keys.
    rows = {i: f"word call +1 (555) 010-{i:04d} then password={i:08d}abcdef or {i % 97} items" for i in range(400)}
    added = personal_data.find_personal_data(docs_of(spark, rows)).select(F.explode("added").alias("s"))
    values = [r["s"]["value"] for r in added.collect()]
    assert sum(v.startswith("password=") for v in values) == 400
    assert not any(v.isdigit() for v in values)


def test_boosted_trees_add_quoted_secrets(spark):
    # Made-up keys and numbers.
    keys = {i: f"{random.Random(i).getrandbits(160):040x}" for i in range(400)}
    named = ['token = "{}"', "Secret: '{}'", 'API_KEY="{}"', '"password": "{}"']
    rows = {i: f"{' '.join(words(i, 30))} {named[i % 4].format(key)} {' '.join(words(i + 1000, 30))} version {i}.5 of {i}"
            for i, key in keys.items()}
    found = personal_data.find_personal_data(docs_of(spark, rows)).select("doc_id", "added").collect()
    assert all(any(keys[r["doc_id"]] in s["value"] for s in r["added"]) for r in found)
    assert sum(len(r["added"]) for r in found) == 400


def test_credentials_are_learned_from_all_texts(spark):
    # Made-up keys; the few texts with whole ones have the largest hashes.
    made = spark.range(3000).select(F.format_string("then password=%08dabcdef follows", "id").alias("text"))
    keys = made.orderBy(F.desc(F.xxhash64("text"))).limit(300).collect()
    short = spark.range(5000).select(F.format_string("then password=a%d follows", "id").alias("text"))
    others = short.orderBy(F.xxhash64("text")).limit(4200).collect()
    docs = docs_of(spark, dict(enumerate(r["text"] for r in [*keys, *others])))
    added = personal_data.find_personal_data(docs).where(F.size("added") > 0).select("doc_id").collect()
    assert {r["doc_id"] for r in added} == set(range(300))


def test_toxicity_ignores_which_group_is_named(spark):
    # Made-up sentences; the insult is mild and the groups are swapped in training.
    rows = [(f"{'muslims' if i % 3 else 'people'} are stupid {' '.join(words(i, 5))}", 1) for i in range(150)]
    rows += [(f"the {'christians' if i % 4 == 0 else 'people'} met {' '.join(words(i + 1000, 5))}", 0)
             for i in range(450)]
    labelled = spark.createDataFrame(rows, "text string, toxic int")
    neutral = docs_of(spark, {1: "muslims met today", 2: "they are stupid", 3: None, 4: ""})
    scores = {}
    for penalty in (0.0, 100.0):
        model = toxicity.train_toxicity(labelled, swap_penalty=penalty)
        scores[penalty] = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(neutral, model).collect()}
    assert scores[100.0][1] < 0.3 < scores[100.0][2]
    assert scores[100.0][1] < scores[0.0][1]
    assert scores[100.0][3] == scores[100.0][4]


def test_toxicity_on_unseen_labels(spark, data_root):
    scored = toxicity.toxicity_scores(spark, f"{data_root}/sf0.1").where("held_out")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    right = {(r["toxic"], r["predicted"]): r["count"]
             for r in scored.join(labels, "doc_id").groupBy("toxic", "predicted").count().collect()}
    assert right[1, 1] >= 0.8 * (right[1, 1] + right.get((1, 0), 0))
    assert right.get((0, 1), 0) <= 0.02 * right[0, 0]


def test_license_notices_are_found_in_long_texts(spark):
    mit = next(t for name, t in licenses.TEMPLATES if name == "MIT" and len(t) > 100)
    texts = {1: " ".join(words(1, 5000)) + " " + mit + " " + " ".join(words(2, 300)), 2: "Licensed under CC BY-NC 4.0.",
             3: " ".join(mit.split()[:30]), 4: None, 5: "", 6: " ".join(words(3, 50))}
    texts |= {100 + i: f"{' '.join(words(i, i))} {text}" for i, (_, text) in enumerate(licenses.TEMPLATES)}
    found = {r["doc_id"]: [x["license"] for x in r["licenses"]]
             for r in licenses.scan_licenses(docs_of(spark, texts)).collect()}
    assert found[1] == ["MIT"] and found[2] == ["CC-BY-NC-4.0"]
    assert not any(found[i] for i in (3, 4, 5, 6))
    assert all(name in found[100 + i] for i, (name, _) in enumerate(licenses.TEMPLATES))
    with pytest.raises(ValueError, match="fewer than"):
        licenses.scan_licenses(docs_of(spark, texts), templates=[("short", "three words only")])


def test_license_versions_and_relatives_are_told_apart(spark):
    notices = dict(reversed([x for x in licenses.TEMPLATES if "GPL" in x[0] and len(x[1]) > 100]))
    texts = dict(enumerate(notices.values())) | {10: notices["GPL-3.0"].replace("version 3", "version 4"),
                                                 11: notices["AGPL-3.0"] + " And then: " + notices["GPL-2.0"]}
    found = {r["doc_id"]: [x["license"] for x in r["licenses"]]
             for r in licenses.scan_licenses(docs_of(spark, texts)).collect()}
    assert found == {i: [name] for i, name in enumerate(notices)} | {10: [], 11: ["AGPL-3.0", "GPL-2.0"]}


def test_token_histogram_answers_every_limit(spark):
    lengths = [0, 3, 3, 700, 1024, 1025, 5000, 5000]
    histogram = token_counts.length_histogram(spark.createDataFrame([(n,) for n in [*lengths, None]], "n_tokens long"))
    for row in histogram.collect():
        assert row["tokens_cut"] == sum(min(n, row["n_tokens"]) for n in lengths)
        assert row["documents_from"] == sum(n >= row["n_tokens"] for n in lengths)
        assert row["share_within"] == sum(n <= row["n_tokens"] for n in lengths) / len(lengths)
    limits = [1, 3, 10, 1024, 4999, 9000]
    cut = token_counts.tokens_at_limits(histogram, limits).collect()
    assert {r["context_limit"]: r["tokens_cut"] for r in cut} == {x: sum(min(n, x) for n in lengths) for x in limits}


def test_token_counts_of_odd_texts(spark, tmp_path):
    import base64

    ranks = [bytes([i]) for i in range(256)] + [b"ab"]
    vocabulary = tmp_path / "small.tiktoken"
    vocabulary.write_bytes(b"\n".join(base64.b64encode(t) + b" %d" % i for i, t in enumerate(ranks)))
    docs = docs_of(spark, {1: "abab", 2: "é", 3: None, 4: "", 5: "<|endoftext|>"})
    counted = token_counts.count_tokens(docs, str(vocabulary)).collect()
    assert {r["doc_id"]: r["n_tokens"] for r in counted} == {1: 2, 2: 2, 3: 0, 4: 0, 5: 13}
