r"""Set phrases of each language, found by dynamic itemset counting.

Documents are dealt to shards, which are scanned in turn, round after round. Every
phrase has its own cycle: single words are counted from the first scan on, and a
longer phrase from the scan after both phrases that are one word shorter have
reached the threshold. After one full cycle its count is complete, so phrases of all
lengths are counted in the same scans, and those with a rare part never are.

When a phrase reached the threshold stands in a table of fixed size, by a part of
its hash. Phrases that share an entry only start earlier than they need to, so counts
stay exact however full the table gets. Phrases are told apart by 62-bit hashes.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.hashing import (Words, flag_places, flag_table, flagged, list_column, mix, pack_flags, signed,
                                  text_slices)
from eventide.llm.scratch import materialize

MAX_WORDS = 3
SHARDS = 2
TABLE_BITS = 24
# Documents are written in so many parts. Texts of phrases are looked for in these groups of them, one after another.
PARTS = 8
LOOKED_THROUGH = [[0], [1, 2], [3, 4, 5, 6, 7]]
# Occurrences that a task adds up before it hands them on.
COUNTED_AT_ONCE = 1 << 22
CHARS_PER_RANGE = 1 << 24
PACKS = "range int, start int, phrases binary, counts binary"
EMPTY = pa.schema([("range", pa.int32()), ("start", pa.int32()), ("phrases", pa.binary()), ("counts", pa.binary()),
                   ("phrase", pa.int64()), ("n", pa.int64())]).empty_table()
ROWS_PER_BATCH = 1 << 16
SLICE_BYTES = 1 << 21
NO_LANGUAGE = "und"

BREAKS = np.zeros(256, dtype=bool)
BREAKS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
IN_WORD = ~BREAKS
IN_WORD[[0x20, 0x09]] = False
LENGTH = np.uint64(3)
PLACES = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], dtype=np.uint64)


class Phrases:
    """The phrases of a run of texts: ``hashes[k]`` of ``k`` words, beginning at the words ``at[k]``.

    ``hashes[0]`` holds the language's own hash once for each word, so its count is the
    number of words. The two low bits of every hash are the phrase's length.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, languages: np.ndarray):
        self.words = words = Words(data, offsets, IN_WORD)
        rows = words.row_of_word()
        language = languages[rows]
        breaks = np.concatenate([[0], np.cumsum(BREAKS[data])])
        joined = (rows[1:] == rows[:-1]) & (breaks[words.starts[1:]] == breaks[words.ends[:-1]])
        single = mix(words.hashes ^ language)
        self.at = [np.arange(len(single))] * 2
        self.hashes = [_labelled(language, 0), _labelled(single, 1)]
        self.index = [self.at[0]] * 2
        total, whole = single * PLACES[0], np.ones(len(single), dtype=bool)
        for k in range(2, MAX_WORDS + 1):
            total = total[:-1] + single[k - 1:] * PLACES[k - 1]
            whole = whole[:-1] & joined[k - 2:]
            at = np.flatnonzero(whole)
            self.at.append(at)
            self.index.append(np.cumsum(whole) - 1)
            self.hashes.append(_labelled(mix(total[at]), k))

    def of(self, k: int, first: np.ndarray) -> np.ndarray:
        """The hashes of the phrases of ``k`` words that begin at the words ``first``."""
        return self.hashes[k][self.index[k][first]]


def find_phrases(docs: DataFrame, per_language: int, threshold: int = 10, cover_percent: int = 50, shards: int = SHARDS,
                 lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """The ``per_language`` phrases of each language whose words belong together most.

    Words are runs without spaces and tabs, with A-Z in lower case, and phrases do not
    reach over ``.,;:!?`` or line ends. A phrase of two or three words is a candidate if
    it occurs ``threshold`` times or more. It is cut into two parts where they come
    together least: ``score`` is a million times ``a * a / (l * r)``, rounded down, with
    ``a`` occurrences of the phrase and ``l`` and ``r`` of its parts. Candidates that
    occur inside a longer one at least ``cover_percent`` of the time are left out.

    Returns ``lang``, ``rank`` (by score, then ``a``, then the phrase), ``phrase``, ``a``,
    ``l``, ``r``, ``n`` (words of the language) and ``score``. Null and empty texts have no
    words, texts without a language count as ``und``, repeated rows count each time.
    """
    docs = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit(NO_LANGUAGE)).alias("lang"),
                       F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    dealt = materialize(docs.withColumn("part", F.monotonically_increasing_id() % PARTS), "phrase_texts", by="part")
    frequent = count_phrases(dealt, threshold, shards)
    longer = frequent.where(F.col("phrase").bitwiseAND(F.lit(int(LENGTH))) > 1).withColumnRenamed("n", "a")
    candidates = _described(dealt, longer)

    counts = frequent.select(F.col("phrase").alias("part"), "n")
    sides = candidates.select("phrase", "a", F.posexplode("cuts").alias("cut", "sides")).select(
        "phrase", "a", "cut", F.posexplode("sides").alias("side", "part"))
    times = [F.max(F.when(F.col("side") == i, F.col("n"))).alias(side) for i, side in enumerate("lr")]
    # Decimals hold the products exactly.
    score = F.expr("(cast(a as decimal(19, 0)) * a * 1000000) div (cast(l as decimal(19, 0)) * r)")
    scores = (sides.join(counts, "part").groupBy("phrase", "a", "cut").agg(*times).withColumn("score", score)
              .groupBy("phrase").agg(F.min(F.struct("score", "cut", "l", "r")).alias("weakest")))
    # A longer phrase that covers this one has a phrase with one word more inside it, which covers it as well.
    inner = F.explode(F.array(F.element_at("cuts", 1)[1], F.element_at("cuts", -1)[0]))
    covers = candidates.select(inner.alias("phrase"), "a").groupBy("phrase").agg(F.max("a").alias("covered"))
    left = (candidates.join(covers, "phrase", "left").join(scores, "phrase")
            .where(F.coalesce(100 * F.col("covered") < cover_percent * F.col("a"), F.lit(True)))
            .join(counts.withColumnRenamed("part", "language"), "language"))
    order = Window.partitionBy("lang").orderBy(F.desc("weakest.score"), F.desc("a"), "text")
    return (left.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= per_language)
            .select("lang", F.col("rank").cast("long").alias("rank"), F.col("text").alias("phrase"), "a", "weakest.l",
                    "weakest.r", "n", "weakest.score"))


def count_phrases(dealt: DataFrame, threshold: int, shards: int = SHARDS) -> DataFrame:
    """``(phrase, n)``: every phrase that occurs ``threshold`` times or more, by its hash.

    ``dealt`` has ``lang``, ``text`` and ``part``, none null; a shard is every ``shards``-th part. Phrases travel in packs: sorted
    hashes and their counts, one row for each range of hashes. There are as many ranges
    as keep each to about ``CHARS_PER_RANGE`` characters of text.
    """
    ranges = dealt.agg(F.sum(F.length("text"))).first()[0] or 0
    ranges = ranges // CHARS_PER_RANGE + 1
    # The scan from which on longer phrases may be counted, by a part of the hash; 0 is never.
    started = np.zeros(1 << TABLE_BITS, np.uint8)
    complete, running = [], None
    step, last_start = 0, 0
    while step < last_start + shards:
        shard = dealt.where(F.col("part").isin([part for part in range(PARTS) if part % shards == step % shards]))
        packs = _scan(shard, started, step, shards, ranges)
        if running is not None:
            packs = packs.unionByName(running)
        first = step - shards + 1
        counts = materialize(_merge(packs, first, threshold), "phrase_counts")
        frequent = counts.where("phrase is not null")
        complete.append(frequent.where(F.col("start") <= first).select("phrase", "n"))
        running = counts.where("phrase is null").select("range", "start", "phrases", "counts")
        extensible = F.col("phrase").bitwiseAND(F.lit(int(LENGTH))).between(1, MAX_WORDS - 1)
        fresh = _slots(frequent.where(extensible)) & (started == 0)
        step += 1
        if fresh.any():
            started[fresh] = last_start = step
    found = complete[0]
    for more in complete[1:]:
        found = found.unionByName(more)
    return found


def _scan(shard: DataFrame, started: np.ndarray, step: int, shards: int, ranges: int) -> DataFrame:
    """``(range, start, phrases, counts)``: the shard's phrases that are in their cycle, added up within tasks."""

    # Mostly zeros; executors keep what is sent to them on disk.
    sent = zlib.compress(started.tobytes(), 1)

    def add_up(counts: dict[int, list[np.ndarray]]) -> Iterator[pa.RecordBatch]:
        for start, hashes in counts.items():
            phrases, n = np.unique(np.concatenate(hashes), return_counts=True)
            yield _packs(phrases, n, start, ranges)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        started = np.frombuffer(zlib.decompress(sent), np.uint8)
        counts: dict[int, list[np.ndarray]] = {}
        waiting = 0
        for phrases, _ in _phrases(batches):
            if step < shards:
                languages, n = np.unique(phrases.hashes[0], return_counts=True)
                yield _packs(languages, n, 0, ranges)
                counts.setdefault(0, []).append(phrases.hashes[1])
                waiting += len(phrases.hashes[1])
            for k in range(2, MAX_WORDS + 1):
                a, b = (_look_up(started, phrases.of(k - 1, phrases.at[k] + i)) for i in (0, 1))
                starts = np.where((a > 0) & (b > 0), np.maximum(a, b), 255)
                for start in range(max(step - shards, 0) + 1, step + 1):
                    some = phrases.hashes[k][starts == start]
                    if len(some):
                        counts.setdefault(start, []).append(some)
                        waiting += len(some)
            if waiting >= COUNTED_AT_ONCE:
                yield from add_up(counts)
                counts, waiting = {}, 0
        yield from add_up(counts)

    return shard.select("lang", "text").mapInArrow(run, PACKS)


def _packs(phrases: np.ndarray, n: np.ndarray, start: int, ranges: int) -> pa.RecordBatch:
    """One row for each range of hashes that has any; ``phrases`` are sorted."""
    of = ((phrases >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int32)
    at = np.flatnonzero(np.diff(of, prepend=-1))
    ends = np.append(at, len(of))
    binary = [pa.Array.from_buffers(pa.binary(), len(at), [None, pa.py_buffer((ends * x.itemsize).astype(np.int32)), pa.py_buffer(x)])
              for x in (np.ascontiguousarray(phrases), n.astype(np.uint32))]
    return pa.RecordBatch.from_arrays([pa.array(of[at]), pa.array(np.full(len(at), start, np.int32)), *binary],
                                      names=["range", "start", "phrases", "counts"])


def _merge(packs: DataFrame, first: int, threshold: int) -> DataFrame:
    """The counts of each range added up: packs of what goes on after this scan, and a row for each frequent phrase."""

    def run(key: tuple, table: pa.Table) -> pa.Table:
        rows = []
        starts = table.column("start").to_numpy()
        for start in np.unique(starts).tolist():
            some = table.filter(pa.array(starts == start))
            hashes, counts = (np.concatenate([np.frombuffer(x.as_buffer(), kind) for x in some.column(name)])
                              for name, kind in (("phrases", np.uint64), ("counts", np.uint32)))
            order = np.argsort(hashes)
            hashes = hashes[order]
            at = np.flatnonzero(np.diff(hashes, prepend=~hashes[:1]))
            hashes, counts = hashes[at], np.add.reduceat(counts[order].astype(np.int64), at)
            many = counts >= threshold
            rows.append(pa.table({"start": np.full(int(many.sum()), start, np.int32), "phrase": signed(hashes[many]),
                                  "n": counts[many]}))
            if start > first:
                rows.append(pa.table({"range": pa.array([key[0].as_py()], pa.int32()), "start": pa.array([start], pa.int32()),
                                      "phrases": [hashes.tobytes()], "counts": [counts.astype(np.uint32).tobytes()]}))
        return pa.concat_tables([*rows, EMPTY], promote_options="default").select(EMPTY.column_names)

    return packs.groupBy("range").applyInArrow(run, f"{PACKS}, phrase long, n long")


def _described(dealt: DataFrame, longer: DataFrame) -> DataFrame:
    """``longer`` phrases with what :func:`_describe` returns.

    Frequent phrases stand in many documents, so most are found in the first parts, and the
    others are looked for in the rest. All parts are searched.
    """
    found = None
    for parts in LOOKED_THROUGH:
        missing = longer if found is None else longer.join(found, "phrase", "left_anti")
        texts = _describe(dealt.where(F.col("part").isin(parts)), _flags(missing))
        more = materialize(missing.join(texts.dropDuplicates(["phrase"]), "phrase"), "phrase_candidates")
        found = more if found is None else found.unionByName(more)
    return found


def _flags(phrases: DataFrame) -> np.ndarray:
    """Flags for :func:`eventide.llm.hashing.flagged`, put together within tasks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, bits = pack_flags(flag_places(batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)))
            yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(bits)], names=["word", "bits"])

    flags = (phrases.select("phrase").mapInArrow(run, "word long, bits long").groupBy("word")
             .agg(F.bit_or("bits").alias("bits")).toArrow())
    return flag_table(flags["word"].to_numpy(), flags["bits"].to_numpy())


def _describe(docs: DataFrame, wanted: np.ndarray) -> DataFrame:
    """``(phrase, language, lang, text, cuts)`` of the longer phrases that ``wanted`` flags, once a task.

    ``cuts`` has the hashes of both parts after the first word, after the second, and so on.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(0, np.uint64)
        for phrases, (raw, lang) in _phrases(batches):
            words, rows = phrases.words, phrases.words.row_of_word()
            for k in range(2, MAX_WORDS + 1):
                hashes, places = np.unique(phrases.hashes[k], return_index=True)
                new = flagged(wanted, hashes) & ~np.isin(hashes, seen)
                hashes, at = hashes[new], phrases.at[k][places[new]]
                seen = np.concatenate([seen, hashes])
                spans = zip(*(part[at + i].tolist() for i in range(k) for part in (words.starts, words.ends)))
                texts = [b" ".join([raw[span[i]:span[i + 1]] for i in range(0, 2 * k, 2)]) for span in spans]
                sides = np.stack([phrases.of(*part) for cut in range(1, k) for part in ((cut, at), (k - cut, at + cut))], axis=1)
                cuts = list_column(signed(sides))
                pairs = pa.ListArray.from_arrays(pa.array(np.arange(len(at) * (k - 1) + 1, dtype=np.int32) * 2), cuts.values)
                yield from pa.table({
                    "phrase": signed(hashes), "language": signed(phrases.hashes[0][at]), "lang": lang.take(pa.array(rows[at])),
                    "text": pa.array(texts, pa.binary()).cast(pa.string()),
                    "cuts": pa.ListArray.from_arrays(pa.array(np.arange(len(at) + 1, dtype=np.int32) * (k - 1)), pairs),
                }).to_batches(ROWS_PER_BATCH)

    return docs.select("lang", "text").mapInArrow(run, "phrase long, language long, lang string, text string, cuts array<array<long>>")


def _phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Phrases, tuple[bytes, pa.Array]]]:
    """The phrases of each run of texts, with its lower-case bytes and languages."""
    for batch in batches:
        languages = batch.column(0).dictionary_encode()
        each = np.array([int.from_bytes(hashlib.blake2b(x.encode(), digest_size=8).digest())
                         for x in languages.dictionary.to_pylist()], dtype=np.uint64)
        hashes = each[languages.indices.to_numpy(zero_copy_only=False)]
        for first, data, offsets in text_slices(batch.column(1), SLICE_BYTES):
            rows = slice(first, first + len(offsets) - 1)
            yield Phrases(data, offsets, hashes[rows]), (data.tobytes().lower(), batch.column(0)[rows])


def _labelled(hashes: np.ndarray, length: int) -> np.ndarray:
    return (hashes & ~LENGTH) | np.uint64(length)


def _look_up(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """The entries of ``table`` by the top bits of ``hashes``; its length is a power of two."""
    return table[(hashes >> np.uint64(65 - len(table).bit_length())).astype(np.int64)]


def _slots(phrases: DataFrame) -> np.ndarray:
    """Which entries of the table ``phrases`` belong to; collected as bits, so 2 MB at most."""
    top = phrases.select(F.shiftrightunsigned("phrase", 64 - TABLE_BITS).alias("top"))
    words = (top.selectExpr("top div 64 as word", "shiftleft(1L, cast(top % 64 as int)) as bit")
             .groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow())
    bits = np.zeros(1 << (TABLE_BITS - 6), np.int64)
    bits[words["word"].to_numpy()] = words["bits"].to_numpy()
    return np.unpackbits(bits.view(np.uint8), bitorder="little").view(bool)


def common_phrases_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language in all documents."""
    return find_phrases(spark.read.parquet(f"{data_dir}/documents.parquet"), per_language=2000)
