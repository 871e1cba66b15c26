"""Near-duplicate embeddings by Euclidean p-stable hashing.

Vectors are scaled to length one, where a cosine of c is a distance of
sqrt(2 - 2c). Quantised random projections put close vectors into the same
bucket of at least one table, and vectors that share a bucket are compared by
their exact cosine in double precision. Large buckets are cut into blocks, and
every pair of blocks is a work item of its own, so no task holds a whole bucket.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.components import connected_components
from eventide.llm.scratch import materialize

TABLES = 36
PROJECTIONS = 16
BUCKET_WIDTH = 2.0
BLOCK = 1024
SEED = 20240611
_NO_LINKS = pd.DataFrame({"id": [], "partner": [], "n": []})


def link_embeddings(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                    label_col: str = "label", cosine: float = 0.98) -> DataFrame:
    """Links between vectors of one label with a cosine of at least ``cosine``.

    Returns one row per vector: ``id_col`` (long), ``n_links`` (other vectors
    linked directly), ``component_id`` (smallest id reachable by links, itself
    included) and ``kept`` (whether that is its own id).

    Vectors that are null, empty or all zero, or hold null, NaN or infinite
    values, link with nothing, and neither do vectors without a label or vectors
    of different lengths. A row without an id gets a null component and is kept.
    Rows that share an id are linked rows of one component. Other columns are
    ignored.

    Equal vectors are compared once and counted with their number of copies. A
    pair at cosine 0.98 shares a bucket with probability 0.99998. Counting links
    exactly takes work that grows with the square of a group of different near
    copies; it is spread over blocks of ``BLOCK`` vectors.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"),
                          F.col(vector_col).cast("array<double>").alias("v"))
    sound = ("id is not null and label is not null and size(v) > 0 "
             "and forall(v, x -> x is not null and not isnan(x) and abs(x) < double('infinity')) "
             "and exists(v, x -> x != 0)")
    distinct = materialize(rows.where(sound).groupBy("label", "v")
                           .agg(F.min("id").alias("first_id"), F.count("*").alias("copies")), "vectors")
    keyed = distinct.select("first_id", "copies", F.col("label").cast("string"), "v")
    keyed = materialize(keyed.mapInPandas(
        _bucket, "first_id long, copies long, label string, v array<double>, buckets array<long>"), "buckets")
    found = materialize(_compare(keyed, cosine), "vector_links")
    links = found.where("partner is not null").select(F.col("id").alias("a"), F.col("partner").alias("b"))
    counts = found.where("partner is null").groupBy("id").agg(F.sum("n").alias("others"))
    members = materialize(
        rows.select("id", F.when(F.expr(sound), F.struct("label", "v")).alias("key"))
        .join(distinct.select(F.struct("label", "v").alias("key"), "first_id", "copies"), "key", "left")
        .select("id", "first_id", "copies"), "vector_members")
    groups = connected_components(links.unionByName(
        members.where("id != first_id").select(F.col("id").alias("a"), F.col("first_id").alias("b"))))
    own = F.coalesce("component_id", "id")
    return (members.join(counts.withColumnRenamed("id", "first_id"), "first_id", "left").join(groups, "id", "left")
            .select(F.col("id").alias(id_col),
                    (F.coalesce("copies", F.lit(1)) - 1 + F.coalesce("others", F.lit(0))).alias("n_links"),
                    own.alias("component_id"), F.coalesce(own == F.col("id"), F.lit(True)).alias("kept")))


def embedding_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of all stored embeddings."""
    return link_embeddings(spark.read.parquet(f"{data_dir}/embeddings.parquet"))


def unit_vectors(rows: pd.Series) -> np.ndarray:
    values = np.stack(rows.to_numpy()).astype(np.float64)
    values /= np.abs(values).max(axis=1, keepdims=True)
    return values / np.sqrt((values * values).sum(axis=1, keepdims=True))


def _bucket(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        for size, part in frame.groupby(frame["v"].str.len()):
            random = np.random.default_rng([SEED, int(size)])
            directions = random.standard_normal((int(size), TABLES * PROJECTIONS))
            shifts = random.uniform(0, BUCKET_WIDTH, TABLES * PROJECTIONS)
            cells = np.floor((unit_vectors(part["v"]) @ directions + shifts) / BUCKET_WIDTH).astype(np.int64)
            cells = cells.reshape(len(part), TABLES, PROJECTIONS)
            place = random.integers(1, 1 << 62, PROJECTIONS) | 1
            table = np.arange(TABLES) + TABLES * int(size)
            labels = pd.util.hash_array(part["label"].to_numpy()).view(np.int64)
            buckets = (cells * place).sum(axis=2) + table * (place[0] >> 3) + labels[:, None]
            yield part[["first_id", "copies", "label", "v"]].assign(buckets=list(buckets))


def _compare(keyed: DataFrame, cosine: float) -> DataFrame:
    """Rows ``(id, partner, n)``: links that span each block pair's groups, and counts of linked vectors."""
    one = keyed.select("first_id", "copies", "label", "v", "buckets", F.posexplode("buckets").alias("table", "bucket"))
    shared = (one.groupBy("table", "bucket").agg(F.count("*").alias("n")).where("n > 1")
              .withColumn("blocks", F.ceil(F.col("n") / BLOCK)))
    block = F.pmod(F.xxhash64("first_id"), "blocks")
    items = (one.join(shared, ["table", "bucket"]).withColumn("block", block)
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
             .select("table", "bucket", F.least("block", "other").alias("x"), F.greatest("block", "other").alias("y"),
                     "block", "first_id", "copies", "label", "v", "buckets"))
    item = ["table", "bucket", "x", "y"]

    def links(held: list[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Most buckets hold no links; an empty frame for each would cost more than the comparison.
        found = _links_of_item(pd.concat(held), cosine)
        if len(found):
            yield found

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        for frame in frames:
            changes = np.flatnonzero((frame[item].to_numpy()[1:] != frame[item].to_numpy()[:-1]).any(axis=1)) + 1
            for first, last in pairwise([0, *changes, len(frame)]):
                part = frame.iloc[first:last]
                if held and tuple(held[0][item].iloc[0]) != tuple(part[item].iloc[0]):
                    yield from links(held)
                    held = []
                held.append(part)
        if held:
            yield from links(held)

    return items.repartition(*item).sortWithinPartitions(*item).mapInPandas(run, "id long, partner long, n long")


def _links_of_item(rows: pd.DataFrame, cosine: float) -> pd.DataFrame:
    """Compare two blocks of a bucket, or one with itself.

    A pair counts in the first table where it meets, so that no pair counts twice.
    """
    table, _, x, y = rows[["table", "bucket", "x", "y"]].iloc[0]
    left, right = np.flatnonzero(rows["block"] == x), np.flatnonzero(rows["block"] == y)
    units = unit_vectors(rows["v"])
    a, b = np.nonzero(units[left] @ units[right].T >= cosine)
    a, b = left[a], right[b]
    labels = rows["label"].to_numpy()
    wanted = (labels[a] == labels[b]) & ((a < b) | (x != y))
    a, b = a[wanted], b[wanted]
    if not len(a):
        return _NO_LINKS
    buckets = np.stack(rows["buckets"].to_numpy())
    met = np.zeros(len(a), dtype=bool)
    for earlier in range(int(table)):
        met |= buckets[a, earlier] == buckets[b, earlier]
    a, b = a[~met], b[~met]
    ids, copies = rows["first_id"].to_numpy(), rows["copies"].to_numpy()
    others = np.zeros(len(rows), dtype=np.int64)
    np.add.at(others, a, copies[b])
    np.add.at(others, b, copies[a])
    root = np.arange(len(rows))
    while True:
        least = root.copy()
        np.minimum.at(least, a, root[b])
        np.minimum.at(least, b, root[a])
        least = least[least]
        if (least == root).all():
            break
        root = least
    counted, moved = np.flatnonzero(others), np.flatnonzero(root != np.arange(len(rows)))
    return pd.DataFrame({"id": np.concatenate([ids[counted], ids[moved]]),
                         "partner": pd.array([None] * len(counted) + ids[root[moved]].tolist(), dtype="Int64"),
                         "n": np.concatenate([others[counted], np.zeros(len(moved), np.int64)])})
