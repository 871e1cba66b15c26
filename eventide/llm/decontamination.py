"""Benchmark passages in a corpus, found by a prefix-filtered set join.

Every benchmark item is cut into overlapping windows of consecutive words, and a
window occurs in a document when all its word shingles do, in order. A window
whose shingles must all be there needs only one of them for the join: its rarest
in the corpus. Where that shingle stands gives the only place where the window
can begin, so the rest is checked on the spot.

Documents are read once. A fixed-size bit filter of the benchmark's shingles
decides which of a document's shingles enter the join; what it lets through
wrongly is dropped there, so it may fill up without changing the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.hashing import LETTERS_AND_DIGITS, Words, list_column, signed, text_slices
from eventide.llm.scratch import materialize

WINDOW_WORDS = 10
SHINGLE_WORDS = 5
FILTER_BITS = 24
NO_ID = (1 << 63) - 1


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                            item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """How much of each document stands in the benchmark.

    Returns one row per document: ``id_col`` (long), ``text_hash``, ``n_words``,
    ``n_hit`` (words inside any occurrence of a window), ``n_items`` (items with
    an occurring window), ``items_sha256`` (digest of their ids, sorted as strings
    and comma-joined) and ``contaminated``. Words are runs of ASCII letters and
    digits and non-ASCII characters, with A-Z in lower case. A window has ten
    words; an item of fewer words is one window.

    Null and empty texts have no words, items without words never occur, and an
    empty benchmark leaves every document clean. Rows that share an id but not
    the text are judged apart.
    """
    windows = materialize(_windows(benchmark, item_col, item_text_col), "benchmark_windows")
    shingles = windows.select("window", "size", "shingles").distinct()
    sizes = [r["k"] for r in shingles.select(F.least("size", F.lit(SHINGLE_WORDS)).alias("k")).distinct().collect()]
    read = materialize(_read(docs, id_col, text_col, sorted(sizes), _bit_filter(shingles)), "document_shingles")
    hits = read.where("k is not null")
    rarity = hits.groupBy("k", "shingle").agg(F.count("*").alias("n"))
    places = shingles.select("window", F.least("size", F.lit(SHINGLE_WORDS)).alias("k"),
                             F.posexplode("shingles").alias("place", "shingle"))
    prefix = (places.join(rarity, ["k", "shingle"], "left").groupBy("window")
              .agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "shingle", "place")).alias("rarest")))
    prefix = prefix.where("rarest.n > 0").join(shingles, "window").select(
        "window", "size", "shingles", F.least("size", F.lit(SHINGLE_WORDS)).alias("k"), "rarest.shingle", "rarest.place")
    start = F.col("at") - F.col("place")
    first = F.when(F.col("k") < SHINGLE_WORDS, 1).otherwise(WINDOW_WORDS - SHINGLE_WORDS + 1 - F.col("place"))
    found = (hits.join(prefix, ["k", "shingle"])
             .where((start >= 0) & (start + F.col("size") <= F.col("n_words")))
             .where(F.slice("near", first, F.size("shingles")) == F.col("shingles"))
             .select("id", "text_hash", "window", start.alias("start"), (start + F.col("size")).alias("end")))
    found = materialize(found, "benchmark_passages")
    earlier = Window.partitionBy("id", "text_hash").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    fresh = F.col("end") - F.greatest("start", F.coalesce(F.max("end").over(earlier), F.lit(0)))
    covered = (found.select("id", "text_hash", "start", "end").distinct()
               .withColumn("fresh", F.greatest(fresh, F.lit(0)))
               .groupBy("id", "text_hash").agg(F.sum("fresh").alias("n_hit")))
    items = (found.select("id", "text_hash", "window").distinct().join(windows.select("window", "item"), "window")
             .groupBy("id", "text_hash").agg(F.sort_array(F.collect_set("item")).alias("items")))
    return (read.where("k is null").select("id", "text_hash", "n_words")
            .join(covered, ["id", "text_hash"], "left").join(items, ["id", "text_hash"], "left")
            .select(F.nullif("id", F.lit(NO_ID)).alias(id_col), "text_hash", "n_words",
                    F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                    F.when(F.col("items").isNull(), 0).otherwise(F.size("items")).cast("long").alias("n_items"),
                    F.sha2(F.coalesce(F.array_join("items", ","), F.lit("")), 256).alias("items_sha256"),
                    (F.coalesce("n_hit", F.lit(0)) > 0).alias("contaminated")))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """``docs`` without the documents that hold a benchmark passage, all columns kept."""
    found = find_benchmark_passages(docs, benchmark, id_col, text_col).where("contaminated")
    bad = found.select(F.struct(F.coalesce(id_col, F.lit(NO_ID)).alias("id"), "text_hash").alias("__bad")).distinct()
    key = F.struct(F.coalesce(docs[id_col].cast("long"), F.lit(NO_ID)).alias("id"),
                   F.xxhash64(docs[text_col]).alias("text_hash"))
    return docs.join(bad, key == F.col("__bad"), "left_anti")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in every document, one row each."""
    return find_benchmark_passages(spark.read.parquet(f"{data_dir}/documents.parquet"),
                                   spark.read.parquet(f"{data_dir}/benchmark.parquet")).drop("text_hash")


def _windows(benchmark: DataFrame, item_col: str, text_col: str) -> DataFrame:
    """``(item, window, size, shingles)``: every window of every item, told apart by a hash of its words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_pylist()
            for first, data, offsets in text_slices(batch.column(1)):
                words = Words(data, offsets, LETTERS_AND_DIGITS)
                counts = np.diff(words.bounds)
                for size in np.unique(np.minimum(counts[counts > 0], WINDOW_WORDS)).tolist():
                    whole, at = words.shingles(size)
                    row = words.row_of_word()[at]
                    fits = np.minimum(counts[row], WINDOW_WORDS) == size
                    k = min(size, SHINGLE_WORDS)
                    shingle, begins = words.shingles(k)
                    place = np.searchsorted(begins, at[fits])[:, None] + np.arange(size - k + 1)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([ids[first + i] for i in row[fits]], pa.string()), pa.array(signed(whole[fits])),
                         pa.array(np.full(int(fits.sum()), size, np.int32)), list_column(signed(shingle[place]))],
                        names=["item", "window", "size", "shingles"])

    rows = benchmark.select(F.col(item_col).cast("string"), F.col(text_col).cast("string"))
    return rows.mapInArrow(run, "item string, window long, size int, shingles array<long>").distinct()


def _bit_filter(shingles: DataFrame) -> np.ndarray:
    """A table of 2^24 flags (2 MB as bits), set for the top bits of each shingle; its size is fixed."""
    top = F.explode(F.transform("shingles", lambda x: F.shiftrightunsigned(x, 64 - FILTER_BITS))).alias("top")
    flag = F.expr("shiftleft(1L, cast(top % 64 as int))")
    groups = (shingles.select(top).groupBy(F.floor(F.col("top") / 64).alias("slot"))
              .agg(F.bit_or(flag).alias("flags")).toArrow())
    bits = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    bits[groups["slot"].to_numpy()] = groups["flags"].to_numpy()
    return bits


def _read(docs: DataFrame, id_col: str, text_col: str, sizes: list[int], bits: np.ndarray) -> DataFrame:
    """A row per document, and one for each of its shingles that may be the benchmark's, with its neighbours."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        flags = np.unpackbits(bits.view(np.uint8), bitorder="little").view(bool)
        names = ["id", "text_hash", "n_words", "k", "at", "shingle", "near"]
        for batch in batches:
            for first, data, offsets in text_slices(batch.column(2)):
                words = Words(data, offsets, LETTERS_AND_DIGITS)
                counts = pa.array(np.diff(words.bounds), pa.int64())
                keys = [batch.column(i).slice(first, words.rows) for i in (0, 1)]
                yield pa.RecordBatch.from_arrays(
                    [*keys, counts, *[pa.nulls(words.rows, t) for t in (pa.int32(), pa.int64(), pa.int64(),
                                                                        pa.list_(pa.int64()))]], names=names)
                rows = words.row_of_word()
                for k in sizes:
                    shingle, at = words.shingles(k)
                    maybe = np.flatnonzero(flags[(shingle >> np.uint64(64 - FILTER_BITS)).astype(np.int64)])
                    if not len(maybe):
                        continue
                    row, reach = rows[at[maybe]], (WINDOW_WORDS - k if k == SHINGLE_WORDS else 0)
                    near = maybe[:, None] + np.arange(-reach, reach + 1)
                    inside = (near >= 0) & (near < len(shingle))
                    near = np.clip(near, 0, max(len(shingle) - 1, 0))
                    values = np.where(inside & (rows[at[near]] == row[:, None]), signed(shingle)[near], 0)
                    yield pa.RecordBatch.from_arrays(
                        [*[c.take(pa.array(row)) for c in keys], counts.take(pa.array(row)),
                         pa.array(np.full(len(row), k, np.int32)),
                         pa.array(at[maybe] - words.bounds[row], pa.int64()), pa.array(signed(shingle)[maybe]),
                         list_column(values)], names=names)

    texts = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("id"),
                        F.xxhash64(text_col).alias("text_hash"), F.col(text_col).cast("string").alias("text"))
    return texts.mapInArrow(run, "id long, text_hash long, n_words long, k int, at long, shingle long, "
                                 "near array<long>")
