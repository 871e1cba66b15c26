"""Token ids and decoded texts against the tokenizers library, on texts built here."""

import json
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from eventide.llm import byte_pairs

TEXTS = [None, "", "  \n ", "It's THE end, isn't it?\n\n  Yes.", "Straße ΑΣ. İ 가각 ́x", "a<|endoftext|>b <|startoftext|>'ll",
         "one\x1ctwo \x1f", "a" * 12_000, "!?" * 6_000 + "end", "x y" * 3_000]


def tokenizer_text(name):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def made_texts():
    """Long words without pattern, and rows of odd characters."""
    pick = random.Random(5)
    letters = [chr(c) for c in range(0x20, 0x3000)]
    return ["".join(pick.choices("etaoinshr", k=9_000))] + ["".join(pick.choices(letters, k=60)) for _ in range(50)]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_and_texts_match_the_library(spark, name):
    text, texts = tokenizer_text(name), TEXTS + made_texts()
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    decoded = {r.doc_id: r for r in byte_pairs.decode_ids(byte_pairs.encode_texts(rows, text), text).collect()}
    plain = Tokenizer.from_str(text)
    for i, wanted in enumerate(texts):
        ids = plain.encode(wanted or "", add_special_tokens=False).ids
        assert decoded[i].ids == ids
        assert decoded[i].text == plain.decode(ids, skip_special_tokens=False)
        if name.startswith("byte"):
            assert decoded[i].text == (wanted or "")


def test_long_words_go_out_in_parts():
    spec = {"model": {"vocab": {t: i for i, t in enumerate(["a", "b", "ab", "aba"])}, "merges": ["a b", "ab a"],
                      "end_of_word_suffix": None}, "added_tokens": [], "normalizer": None, "decoder": None, "version": "1.0",
            "pre_tokenizer": {"type": "WhitespaceSplit"}}
    spec["model"] |= {"type": "BPE", "dropout": None, "unk_token": None, "continuing_subword_prefix": None}
    reach = byte_pairs.lookahead(byte_pairs.merges_of(spec))
    encoder = byte_pairs.Encoder(spec, reach)
    windows = []
    merge = encoder.merge
    encoder.merge = lambda symbols: windows.append(len(symbols)) or merge(symbols)
    word = "".join(random.Random(1).choices("ab", k=5_000))
    assert list(encoder.word_ids(word)) == [encoder.ids[t] for t in merge(list(word))]
    assert max(windows) <= encoder.window < 20


def test_new_words_of_a_text_are_cut_in_one_go():
    text = tokenizer_text("word_bpe_49k.json")
    spec, plain = json.loads(text), Tokenizer.from_str(text)
    encoder = byte_pairs.Encoder(spec, byte_pairs.lookahead(byte_pairs.merges_of(spec), "</w>"))
    calls, cut = [], encoder.cut
    encoder.cut = lambda joint: calls.append(joint) or cut(joint)
    words = ["".join(random.Random(i).choices("aeiou'stİ́4!", k=9)) for i in range(300)]
    made = "  ".join(words[:150] + ["x<|endoftext|>"] + words[150:])
    assert np.frombuffer(encoder.encode(made), np.int32).tolist() == plain.encode(made, add_special_tokens=False).ids
    assert len(calls) == 2


def test_merge_list_that_makes_a_token_twice_is_refused():
    with pytest.raises(ValueError):
        byte_pairs.lookahead([("a", "b"), ("b", "c"), ("ab", "c"), ("a", "bc")])


def test_decoder_joins_characters_that_tokens_cut():
    spec = json.loads(tokenizer_text("byte_bpe_50k.json"))
    letters = byte_pairs.byte_letters()
    ids = np.array([spec["model"]["vocab"][letters[b]] for b in "é€".encode() + b"\xff"])
    assert "".join(byte_pairs.Decoder(spec).decode(ids)) == "é€�"


def test_empty_table(spark):
    text = tokenizer_text("word_bpe_49k.json")
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert byte_pairs.decode_ids(byte_pairs.encode_texts(empty, text), text).columns == ["doc_id", "ids", "text"]
    assert byte_pairs.encode_texts(empty, text).count() == 0
