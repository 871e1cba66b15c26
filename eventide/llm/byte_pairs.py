r"""Byte-pair encoding as a stream, and decoding back to text.

Byte pairs are merged in the order of the merge list, so what follows can still
change tokens that were formed before. It cannot reach far: every step of such a
change needs a merge further down the list, next to a token that the step before
left. The longest such chain is the list's lookahead. A word is read through a
window, and a token goes out once it ends more than the lookahead before the
window's end. However long a word is, no more than the window is held.

Decoding feeds the tokens' bytes to a state machine that gives out characters as
soon as they are complete, as a token may end inside one.

The tokenizer is a JSON file of the ``tokenizers`` library with a BPE model. Its own
rules for special tokens, normalisation and cutting texts into words are applied.
"""

from __future__ import annotations

import codecs
import json
import os
import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

# Words kept with their ids, with and without what stands around them; a table is emptied when full.
KNOWN_WORDS = 250_000
LONGEST_KNOWN = 64
SHORT_WORD = 24
ROWS_AT_ONCE = 512
# White space to Python, but not to tokenizers.
SEPARATORS = re.compile("[\x1c-\x1f]")
IDS_PER_STEP = 1 << 16
# What follows the last word of a text.
NO_WORD = ("", (float("inf"), 0))


def lookahead(merges: list[tuple[str, str]], suffix: str = "") -> int:
    """How many symbols after a token can still change it, at most, for any text.

    A change moves left when a merge ``(u, v)`` happens or fails to happen before the
    place where it stands. Then ``v`` covers the ``u`` of the merge that brought the
    change there, and ranks below it. ``reach`` holds the longest way so far by that ``u``.
    """
    reach: dict[str, int] = {}
    made = set()
    for u, v in merges:
        if u + v in made:
            raise ValueError(f"two merges make the token {u + v!r}")
        made.add(u + v)
        body = v.removesuffix(suffix)
        way = max([len(body)] + [reach.get(body[i:j], 0) + j for i in range(len(body)) for j in range(i + 1, len(body) + 1)])
        reach[u] = max(reach.get(u, 0), way)
    return max(reach.values(), default=0)


class Encoder:
    """Turns texts into token ids; ``reach`` is the merge list's lookahead."""

    def __init__(self, spec: dict, reach: int):
        model = spec["model"]
        rules = Tokenizer.from_str(json.dumps(spec | {"added_tokens": [], "post_processor": None,
                                                      "model": model | {"vocab": {}, "merges": []}}))
        self.normalize = rules.normalizer.normalize_str if rules.normalizer else str
        self.cut = rules.pre_tokenizer.pre_tokenize_str
        self.ids = model["vocab"]
        self.suffix = model["end_of_word_suffix"] or ""
        self.ranks = {pair: rank for rank, pair in enumerate(merges_of(spec))}
        # The same by ids, which are quicker to look up.
        self.size = max(self.ids.values()) + 1
        self.id_ranks = {self.ids[u] * self.size + self.ids[v]: rank for (u, v), rank in self.ranks.items()}
        self.made = [self.ids[u + v] for u, v in self.ranks]
        self.reach = reach
        self.window = 2 * reach + max(map(len, self.ids))
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_texts = re.compile("(%s)" % "|".join(map(re.escape, self.special)) if self.special else "(?!)")
        # Words never reach over white space; where it counts, it belongs to the word after it.
        self.space_counts = bool(self.cut(self.normalize(" ")))
        self.units = re.compile(r"\s*\S+|\s+").findall if self.space_counts else str.split
        self.known: dict[str, bytes] = {}
        self.known_words: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        """The ids of a text, as 32-bit integers."""
        if SEPARATORS.search(text):
            return self._unit(text)
        units = self.units(text)
        found = [self.known.get(unit) for unit in units]
        if None in found:
            fresh = {unit: b"" for unit, ids in zip(units, found) if ids is None}
            self._fill(fresh)
            found = [fresh[unit] if ids is None else ids for unit, ids in zip(units, found)]
        return b"".join(found)

    def _fill(self, fresh: dict[str, bytes]) -> None:
        """Find the ids of the units in ``fresh``; where white space does not count, all are cut in one go."""
        plain = [] if self.space_counts else [unit for unit in fresh if not self.special_texts.search(unit)]
        joint = self.normalize(" ".join(plain))
        ends = list(accumulate(len(part) + 1 for part in joint.split(" ")))
        if len(ends) != len(plain):
            plain = []
        for unit in fresh.keys() - plain if plain else fresh:
            fresh[unit] = self._unit(unit)
        if plain:
            words = iter(self.cut(joint))
            word, (start, _) = next(words, NO_WORD)
            for unit, end in zip(plain, ends):
                found = []
                while start < end:
                    found.append(self.known_words.get(word) or self._word(word))
                    word, (start, _) = next(words, NO_WORD)
                fresh[unit] = _keep(self.known, unit, b"".join(found))

    def _unit(self, unit: str) -> bytes:
        found = []
        for part in self.special_texts.split(unit):
            if part in self.special:
                found.append(_packed([self.special[part]]))
            elif part:
                for word, _ in self.cut(self.normalize(part)):
                    found.append(self.known_words.get(word) or self._word(word))
        return _keep(self.known, unit, b"".join(found))

    def _word(self, word: str) -> bytes:
        return _keep(self.known_words, word, _packed(self._short_ids(word) if len(word) <= SHORT_WORD else self.word_ids(word)))

    def word_ids(self, word: str) -> Iterator[int]:
        """The ids of one word, each as soon as the rest of the word cannot change it."""
        window: list[str] = []
        for symbol in word[:-1]:
            window.append(symbol)
            if len(window) == self.window:
                done = 0
                for token in self.merge(window):
                    if done + len(token) >= len(window) - self.reach:
                        break
                    yield self.ids[token]
                    done += len(token)
                del window[:done]
        for token in self.merge([*window, word[-1] + self.suffix]):
            yield self.ids[token]

    def merge(self, symbols: list[str]) -> list[str]:
        """``symbols`` after all merges, the first in the list first, from left to right."""
        parts, end = list(symbols), len(symbols)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        queue = [(self.ranks[pair], i, *pair) for i, pair in enumerate(zip(parts, parts[1:])) if pair in self.ranks]
        heapify(queue)
        while queue:
            _, i, left, right = heappop(queue)
            j = after[i]
            if parts[i] != left or j == end or parts[j] != right:
                continue
            parts[i], parts[j], after[i] = left + right, "", after[j]
            if after[i] < end:
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < end and (parts[a], parts[b]) in self.ranks:
                    heappush(queue, (self.ranks[parts[a], parts[b]], a, parts[a], parts[b]))
        return [part for part in parts if part]

    def _short_ids(self, word: str) -> list[int]:
        """As :meth:`word_ids`, by looking at all pairs each time, which takes less than a queue for few."""
        ids = [self.ids[symbol] for symbol in word[:-1]]
        ids.append(self.ids[word[-1] + self.suffix])
        rank, none, size = self.id_ranks.get, len(self.made), self.size
        ranks = [rank(a * size + b, none) for a, b in zip(ids, ids[1:])]
        while ranks and (first := min(ranks)) != none:
            at = ranks.index(first)
            del ranks[at], ids[at]
            ids[at] = made = self.made[first]
            if at:
                ranks[at - 1] = rank(ids[at - 1] * size + made, none)
            if at < len(ranks):
                ranks[at] = rank(made * size + ids[at + 1], none)
        return ids


def _packed(ids: Iterable[int]) -> bytes:
    return array("i", ids).tobytes()


def _keep(known: dict[str, bytes], text: str, ids: bytes) -> bytes:
    if len(text) <= LONGEST_KNOWN:
        if len(known) >= KNOWN_WORDS:
            known.clear()
        known[text] = ids
    return ids


class Decoder:
    """Turns token ids into text, as the tokenizer's own decoder does."""

    def __init__(self, spec: dict):
        tokens = {i: token for token, i in spec["model"]["vocab"].items()}
        special = {t["id"]: t["content"].encode() for t in spec["added_tokens"]}
        kind = (spec["decoder"] or {"type": None})["type"]
        if kind not in (None, "ByteLevel"):
            raise ValueError(f"no decoder of type {kind}")
        # Without a decoder, tokens are written as they stand in the vocabulary, with spaces between.
        self.joint = b" " if kind is None else b""
        codes = {c: b for b, c in enumerate(byte_letters())}
        as_bytes = str.encode if kind is None else lambda token: bytes(codes[c] for c in token)
        self.pieces = {i: as_bytes(token) for i, token in tokens.items()} | special

    def decode(self, ids: np.ndarray) -> Iterator[str]:
        """The text of ``ids``, part by part."""
        machine = codecs.getincrementaldecoder("utf-8")("replace")
        for first in range(0, len(ids), IDS_PER_STEP):
            step = self.joint.join([self.pieces[i] for i in ids[first:first + IDS_PER_STEP].tolist()])
            yield machine.decode(self.joint + step if first else step)
        yield machine.decode(b"", True)


def byte_letters() -> list[str]:
    """The letter for each byte in byte-level vocabularies: itself if it is visible, else the next from U+0100 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in visible]
    return [chr(b) if b in visible else chr(0x100 + hidden.index(b)) for b in range(256)]


def merges_of(spec: dict) -> list[tuple[str, str]]:
    return [tuple(m.split(" ") if isinstance(m, str) else m) for m in spec["model"]["merges"]]


@lru_cache(maxsize=2)
def _ready(kind: Callable, tokenizer: str, *settings: int) -> Encoder | Decoder:
    """One encoder or decoder per Python worker, used by all its tasks."""
    return kind(json.loads(tokenizer), *settings)


def _portions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fewer rows at a time, so that a worker holds few whole texts."""
    for batch in batches:
        for first in range(0, batch.num_rows, ROWS_AT_ONCE):
            yield batch.slice(first, ROWS_AT_ONCE)


def encode_texts(texts: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The token ids of every whole text, ``(id_col, ids)``, one row per row of ``texts``.

    ``tokenizer`` is the content of the tokenizer's file. Special tokens that stand in
    a text get their own ids, and none are added. Null and empty texts have no ids.
    Other columns are left out, whatever their names.
    """
    spec = json.loads(tokenizer)
    reach = lookahead(merges_of(spec), spec["model"]["end_of_word_suffix"] or "")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _ready(Encoder, tokenizer, reach)
        for batch in _portions(batches):
            found = [encoder.encode(text.as_py() or "") for text in batch.column(1)]
            ends = np.cumsum([0] + [len(x) // 4 for x in found]).astype(np.int32)
            ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(found), np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column(0), ids], names=[id_col, "ids"])

    rows = texts.select(id_col, F.col(text_col).cast("string").alias("__text"))
    return rows.mapInArrow(run, rows.select(id_col, F.array(F.lit(0)).alias("ids")).schema)


def decode_ids(encoded: DataFrame, tokenizer: str, ids_col: str = "ids", text_col: str = "text") -> DataFrame:
    """``encoded`` with the text of its token ids as last column; null ids give an empty text.

    A column that already has the name ``text_col`` is replaced.
    """
    rows = encoded.drop(text_col) if text_col != ids_col else encoded
    at, names = rows.columns.index(ids_col), [*rows.columns, text_col]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = _ready(Decoder, tokenizer)
        for batch in _portions(batches):
            ids = batch.column(at)
            values, ends = ids.values.to_numpy(zero_copy_only=False), ids.offsets.to_numpy()
            found = ["".join(decoder.decode(values[a:b])) for a, b in zip(ends, ends[1:])]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.string())], names=names)

    return rows.mapInArrow(run, rows.withColumn(text_col, F.lit("")).schema)


def token_digests(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Number of tokens of every document, with digests of its ids and of the text decoded from them.

    ``path`` is the tokenizer's file, by default ``word_bpe_49k.json`` in the folder
    that the environment variable ``TOKENIZER_DIR`` names.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        tokenizer = file.read()
    encoded = encode_texts(spark.read.parquet(f"{data_dir}/documents.parquet"), tokenizer)
    return decode_ids(encoded, tokenizer).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))
