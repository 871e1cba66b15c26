"""Near-duplicate documents by MinHash with tensored banding.

Ten small collections of two MinHash values each are computed per document, and
a table key is made from every pair of collections: 45 tables of four values
from 20 MinHash values instead of 180. Documents that share a key are
candidates. Before any text is compared, a parity sketch of both shingle sets
gives a lower bound of their difference, which never rules out a true link;
what passes is confirmed on the full shingle sets.

Groups are found without comparing all members: each document is checked
against few partners per round, joined documents are not compared again, and
only keys that still hold documents of different groups are searched whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.components import connected_components
from eventide.llm.hashing import MULTIPLIERS, NOT_SPACE, Words, list_column, mix, signed, text_slices
from eventide.llm.scratch import materialize

COLLECTIONS = 10
VALUES_PER_COLLECTION = 2
SKETCH_BITS = 512
_SKETCH_LONGS = SKETCH_BITS // 64
_PAIRS = list(combinations(range(COLLECTIONS), 2))


def signatures(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Per row of ``(id, text)``: set size, 128-bit set digest, the collections and the parity sketch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        multipliers = MULTIPLIERS[:COLLECTIONS * VALUES_PER_COLLECTION]
        for batch in batches:
            for first, data, offsets in text_slices(batch.column(1)):
                words = Words(data, offsets, NOT_SPACE)
                shingles, bounds = words.shingle_sets(shingle_words)
                sizes = np.diff(bounds)
                full = np.flatnonzero(sizes)
                at = bounds[:-1][full]
                digest = np.zeros((2, words.rows), np.uint64)
                least = np.zeros((words.rows, len(multipliers)), np.uint64)
                parity = np.zeros((words.rows, SKETCH_BITS), np.uint8)
                if len(full):
                    digest[0, full] = np.add.reduceat(shingles, at)
                    digest[1, full] = np.add.reduceat(mix(shingles ^ MULTIPLIERS[-1]), at)
                    for i, m in enumerate(multipliers):
                        least[full, i] = np.minimum.reduceat(shingles * m, at)
                    bit = (shingles % np.uint64(SKETCH_BITS)).astype(np.int64)
                    rows = np.repeat(np.arange(words.rows), sizes)
                    parity = (np.bincount(rows * SKETCH_BITS + bit, minlength=parity.size) & 1).astype(np.uint8)
                collections = least[:, 0::2] * MULTIPLIERS[-2] + mix(least[:, 1::2])
                sketch = np.packbits(parity.reshape(words.rows, SKETCH_BITS), axis=1).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, words.rows), pa.array(sizes, pa.int64()),
                     pa.array(signed(digest[0])), pa.array(signed(digest[1])),
                     list_column(signed(collections)), list_column(sketch)],
                    names=["id", "n_shingles", "set_a", "set_b", "collections", "sketch"])

    return texts.mapInArrow(run, "id long, n_shingles long, set_a long, set_b long, "
                                 "collections array<long>, sketch array<long>")


def find_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of ``percent`` or more.

    Returns one row per document: ``id_col`` (long), ``n_shingles`` (size of its
    set of distinct word shingles), ``component_id`` (smallest id reachable by
    links, itself included) and ``kept`` (whether that is its own id). Words are
    lower-cased (A-Z) runs of non-space characters; a text of fewer words than a
    shingle is one shingle.

    Null, empty and blank texts have no shingles and link with nothing. A row
    without an id gets a null component and is kept. Rows that share an id are
    one document for grouping and return a row each. Other columns are ignored.

    Two documents at exactly 80 % meet in some table with probability 0.999, more
    similar ones more often; nothing below the limit is ever linked.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    found = materialize(signatures(texts, shingle_words), "signatures")
    by_set = ["set_a", "set_b", "n_shingles"]
    sets = materialize(found.where("id is not null and n_shingles > 0").groupBy(*by_set)
                       .agg(F.min("id").alias("id"), F.first("collections").alias("collections"),
                            F.first("sketch").alias("sketch")), "sets")
    keys = materialize(sets.select("id", F.explode(_table_keys("collections")).alias("key")), "keys")
    search = _Search(texts, sets, keys, shingle_words, percent)
    members = materialize(found.select("id", *by_set)
                          .join(sets.select(*by_set, F.col("id").alias("first_id")), by_set, "left")
                          .select("id", "n_shingles", "first_id"), "members")
    several = (members.groupBy("id").agg(F.min("first_id").alias("a"), F.max("first_id").alias("b"))
               .where("a != b").select("id", "a"))
    search.links = materialize(members.join(several, "id").select("a", F.col("first_id").alias("b")).distinct(),
                               "links")
    search.settle(search.first_partners())
    search.settle(search.open_keys())
    groups = search.groups().withColumnRenamed("id", "first_id")
    component = F.when(F.col("id").isNotNull(), F.coalesce("component_id", "first_id", "id"))
    return (members.join(groups, "first_id", "left")
            .select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"),
                    F.coalesce(component == F.col("id"), F.lit(True)).alias("kept")))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates, all columns kept.

    The document with the group's smallest id stays; of rows that share that id,
    one stays. Rows without an id stay.
    """
    kept = (find_near_duplicates(docs, id_col, text_col, shingle_words, percent)
            .where(F.col("kept") & F.col(id_col).isNotNull())
            .select(F.col(id_col).alias("__kept_id")).distinct())
    once = Window.partitionBy("__kept_id").orderBy(F.xxhash64(F.col(text_col)))
    stay = (docs.join(kept, docs[id_col].cast("long") == kept["__kept_id"])
            .withColumn("__copy", F.row_number().over(once)).where("__copy = 1"))
    return stay.select(*docs.columns).unionByName(docs.where(F.col(id_col).isNull()))


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents by four-word shingles, one row per document."""
    return find_near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"), shingle_words=4)


def _table_keys(collections: str) -> Column:
    c = F.col(collections)
    return F.array(*[F.xxhash64(F.lit(t), c[i], c[j]) for t, (i, j) in enumerate(_PAIRS)])


class _Search:
    """The links found so far and the ways to find more."""

    def __init__(self, texts: DataFrame, sets: DataFrame, keys: DataFrame,
                 shingle_words: int, percent: int):
        self.texts, self.keys = texts, keys
        self.sketches = sets.select("id", "n_shingles", "sketch")
        self.shingle_words, self.percent = shingle_words, percent
        self.links: DataFrame | None = None
        self._groups: DataFrame | None = None

    def groups(self) -> DataFrame:
        if self._groups is None:
            self._groups = connected_components(self.links)
        return self._groups

    def first_partners(self) -> DataFrame:
        """Each document with the smallest id under each of its keys."""
        shared = (self.keys.groupBy("key").agg(F.min("id").alias("b"), F.max("id").alias("last"))
                  .where("b != last").select("key", "b"))
        return self._near(self.keys.join(shared, "key").where("id != b").select(F.col("id").alias("a"), "b").distinct())

    def open_keys(self) -> DataFrame:
        """Pairs of different groups under keys that still hold more than one group.

        At least one of such a pair is outside the key's largest group, so only
        those documents are held against the others.
        """
        members = self._with_groups(self.keys)
        sizes = members.groupBy("key", "group").agg(F.count("*").alias("n"))
        largest = (sizes.groupBy("key").agg(F.max_by("group", F.struct("n", "group")).alias("largest"),
                                            F.count("*").alias("groups")).where("groups > 1").select("key", "largest"))
        members = materialize(members.join(largest, "key").join(self.sketches, "id"), "open_keys")
        outside = members.where("group != largest")
        pair = ((F.col("x.key") == F.col("y.key")) & (F.col("x.group") != F.col("y.group"))
                & ((F.col("y.group") == F.col("y.largest")) | (F.col("x.id") > F.col("y.id"))))
        return (outside.alias("x").join(members.alias("y"), pair & self._may_link("x", "y"))
                .select(F.col("x.id").alias("a"), F.col("y.id").alias("b"),
                        self._apart("x", "y").alias("apart")).distinct())

    def settle(self, pairs: DataFrame) -> None:
        """Confirm candidate pairs until none is left between different groups.

        Each document first tries its most similar partner; most groups are whole
        after that, and only pairs between groups are compared further.
        """
        pairs = materialize(pairs, "pairs")
        best = pairs.groupBy("a").agg(F.min_by("b", F.struct("apart", "b")).alias("b"))
        if self._confirm(best):
            rest = self._with_groups(self._with_groups(pairs, "a", "group_a"), "b", "group_b")
            self._confirm(rest.where("group_a != group_b").select("a", "b").join(best, ["a", "b"], "left_anti"))

    def _confirm(self, pairs: DataFrame) -> bool:
        pairs = materialize(pairs, "compared")
        if pairs.isEmpty():
            return False
        ids = pairs.select(F.col("a").alias("id")).unionByName(pairs.select(F.col("b").alias("id"))).distinct()
        texts = materialize(self.texts.join(ids, "id"), "texts")
        both = (pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
                .join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
                .select("a", "b", "text_a", "text_b"))
        links = materialize(_similar(both, self.shingle_words, self.percent), "links")
        self.links = self.links.unionByName(links)
        self._groups = None
        return True

    def _with_groups(self, rows: DataFrame, id_col: str = "id", group_col: str = "group") -> DataFrame:
        groups = self.groups().select(F.col("id").alias(id_col), F.col("component_id").alias(group_col))
        return rows.join(groups, id_col, "left").withColumn(group_col, F.coalesce(group_col, id_col))

    def _near(self, pairs: DataFrame) -> DataFrame:
        x = self.sketches.select(F.col("id").alias("a"), F.struct("n_shingles", "sketch").alias("x"))
        y = self.sketches.select(F.col("id").alias("b"), F.struct("n_shingles", "sketch").alias("y"))
        return (pairs.join(x, "a").join(y, "b").withColumn("apart", self._apart("x", "y"))
                .where(self._may_link("x", "y")).select("a", "b", "apart"))

    @staticmethod
    def _apart(x: str, y: str) -> Column:
        """A lower bound of the number of shingles that only one of two sets has."""
        bits = [F.bit_count(F.col(f"{x}.sketch")[i].bitwiseXOR(F.col(f"{y}.sketch")[i]))
                for i in range(_SKETCH_LONGS)]
        return F.greatest(reduce(lambda p, q: p + q, bits).cast("long"),
                          F.abs(F.col(f"{x}.n_shingles") - F.col(f"{y}.n_shingles")))

    def _may_link(self, x: str, y: str) -> Column:
        together = F.col(f"{x}.n_shingles") + F.col(f"{y}.n_shingles")
        return self._apart(x, y) * (100 + self.percent) <= together * (100 - self.percent)


def _similar(pairs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """The pairs whose full shingle sets reach the similarity."""

    def sets_of(column: pa.Array) -> Iterator[np.ndarray]:
        for _, data, offsets in text_slices(column):
            shingles, bounds = Words(data, offsets, NOT_SPACE).shingle_sets(shingle_words)
            yield from (shingles[i:j] for i, j in zip(bounds[:-1], bounds[1:]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for a, b in zip(sets_of(batch.column(2)), sets_of(batch.column(3))):
                both = len(a) + len(b) - len(np.union1d(a, b))
                linked.append(100 * both >= percent * (len(a) + len(b) - both))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], names=["a", "b"]).filter(
                pa.array(linked, pa.bool_()))

    return pairs.mapInArrow(run, "a long, b long")
