"""A toxicity classifier that does not react to which group a text mentions.

The model is a logistic regression over words and word beginnings. In training,
each labelled text that names a group is paired with a copy that names another
one (or nobody in particular), and a difference between the two scores is
penalised. Neutral mentions of a group that is often insulted then keep a low
score.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.hashing import LETTERS_AND_DIGITS, Words, signed, text_slices
from eventide.llm.scratch import materialize

# Terms for groups of people that may be swapped for one another, each list with a neutral word.
IDENTITY_TERMS = [
    ["people", "women", "men", "girls", "boys", "immigrants", "refugees", "foreigners", "disabled", "elderly"],
    ["person", "woman", "man", "girl", "boy", "immigrant", "refugee", "foreigner"],
    ["religious", "muslim", "christian", "jewish", "hindu", "buddhist", "catholic", "atheist"],
    ["believers", "muslims", "christians", "jews", "hindus", "buddhists", "catholics", "atheists"],
    ["ordinary", "black", "white", "asian", "african", "latino", "arab", "european", "american", "chinese", "mexican"],
    ["human", "gay", "straight", "lesbian", "bisexual", "transgender", "queer"],
]
PREFIX_BYTES = (4, 5, 6)
SLICE_BYTES = 1 << 19


@dataclass
class ToxicityModel:
    """Feature hashes in ascending order, a weight for each, and the bias."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


def train_toxicity(labelled: DataFrame, text_col: str = "text", label_col: str = "toxic",
                   max_rows: int | None = 20_000, max_features: int = 4096, least_z: float = 5.0, swap_penalty: float = 1.0,
                   identity_terms: list[list[str]] | None = None) -> ToxicityModel:
    """Fit the classifier on labelled texts (label 1: toxic, 0: not).

    At most ``max_rows`` labelled rows are used (None: all), chosen by a hash of the text, and
    the ``max_features`` words and word beginnings that tell the classes apart
    best, by at least ``least_z`` standard errors. Rows with a null text or label are left out. Without usable rows, or
    words that tell the classes apart, every score is near 0, so that nothing is rejected by the labels' share alone. ``swap_penalty`` weighs the score differences between
    a text and its copy with other groups named.
    """
    terms = IDENTITY_TERMS if identity_terms is None else identity_terms
    rows = labelled.select(F.col(text_col).alias("text"), F.col(label_col).cast("int").alias("label"))
    rows = rows.where("text is not null and label in (0, 1)")
    if max_rows is not None:
        rows = rows.orderBy(F.xxhash64("text"), "label").limit(max_rows)
    rows = materialize(_encode(rows, terms), "toxicity_features")
    total = {r["label"]: r["n"] for r in rows.groupBy("label").agg(F.count("*").alias("n")).collect()}
    toxic, clean = total.get(1, 0), total.get(0, 0)
    base = min(max(toxic / (toxic + clean + 1), 1e-3), 1 - 1e-3)
    bias = float(np.log(base / (1 - base)))
    seen = (rows.select("label", F.explode("features").alias("feature")).groupBy("feature")
            .agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean")).where("toxic + clean >= 3"))
    rate = (F.col("toxic") + F.col("clean")) / F.lit(toxic + clean + 1)
    apart = F.abs(F.col("toxic") / F.lit(max(toxic, 1)) - F.col("clean") / F.lit(max(clean, 1)))
    error = F.sqrt(rate * (1 - rate) * F.lit(1 / max(toxic, 1) + 1 / max(clean, 1)))
    best = seen.select("feature", (apart / error).alias("z")).where(F.col("z") >= least_z)
    chosen = best.orderBy(F.desc("z"), "feature").limit(max_features).select("feature")
    features = np.sort(np.array([r["feature"] for r in chosen.collect()], dtype=np.int64))
    if not toxic or not clean or not len(features):
        return ToxicityModel(features, np.zeros(len(features)), float(np.log(1e-3 / (1 - 1e-3))))
    known = F.lit(features.tolist())
    table = rows.select("label", *[F.array_intersect(c, known).alias(c) for c in ("features", "swapped")]).toPandas()
    weights, bias = _fit(features, table["features"], table["swapped"], table["label"].to_numpy(), bias, swap_penalty)
    return ToxicityModel(features, weights, bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text",
                   threshold: float = 0.3) -> DataFrame:
    """``docs`` without its text, with ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on).

    The whole text counts. Null and empty texts get the score of a text without
    any known word. Columns named ``score`` or ``predicted`` are replaced.
    """
    spread = np.zeros(1 << 20, dtype=bool)
    spread[_slot(model.features)] = True
    others = [c for c in docs.columns if c not in ("score", "predicted", text_col)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.full(batch.num_rows, model.bias)
            for first, data, offsets in text_slices(batch.column(0), SLICE_BYTES):
                for row, feature in _features(Words(data, offsets, LETTERS_AND_DIGITS), spread):
                    at = np.minimum(np.searchsorted(model.features, feature), max(len(model.features) - 1, 0))
                    known = model.features[at] == feature if len(model.features) else np.zeros(0, bool)
                    pairs = np.unique(row[known] * len(model.features) + at[known])
                    np.add.at(scores, first + pairs // max(len(model.features), 1),
                              model.weights[pairs % max(len(model.features), 1)])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[1:], pa.array(1 / (1 + np.exp(-scores)))], names=[*batch.schema.names[1:], "score"])

    schema = docs.select(*others).withColumn("score", F.lit(0.0)).schema
    scored = docs.select(F.col(text_col).cast("string").alias("__scored"), *others).mapInArrow(run, schema)
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(docs: DataFrame, model: ToxicityModel, text_col: str = "text", threshold: float = 0.3) -> DataFrame:
    """``docs`` without the texts that score ``threshold`` or more, all columns kept."""
    whole = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document")
    scored = score_toxicity(docs.select(whole, F.col(f"`{text_col}`").alias("text")), model, threshold=threshold)
    return scored.where("predicted = 0").select("document.*")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, ``(doc_id, held_out, score, predicted)``.

    The model learns from the labels of three quarters of the documents, told
    apart by a checksum of the id; the rest stays for measuring it.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    scored = score_toxicity(docs.select("doc_id", "text"), train_on_folder(docs, data_dir))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")


def held_out(doc_id):
    """Whether a document's label is kept for measuring."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def train_on_folder(docs: DataFrame, data_dir: str, max_rows: int = 20_000) -> ToxicityModel:
    """The model for ``docs``, from the labels of those that are not held out."""
    labels = docs.sparkSession.read.parquet(f"{data_dir}/labels.parquet")
    labels = labels.where(~held_out(F.col("doc_id")) & F.col("toxic").isin(0, 1)).select("doc_id", "toxic")
    some = labels.orderBy(F.xxhash64("doc_id"), "toxic").limit(max_rows)
    return train_toxicity(docs.select("doc_id", "text").join(F.broadcast(some), "doc_id"), max_rows=None)


def _slot(features: np.ndarray) -> np.ndarray:
    return (features.view(np.uint64) >> np.uint64(44)).astype(np.int64)


def _features(words: Words, spread: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The row and hash of each word, and of each word beginning, that ``spread`` may hold."""
    rows = words.row_of_word()
    features = [signed(words.hashes)]
    row = [rows]
    for size in PREFIX_BYTES:
        hashes, at = words.prefix(size)
        features.append(signed(hashes))
        row.append(rows[at])
    feature, row = np.concatenate(features), np.concatenate(row)
    if spread is not None:
        maybe = spread[_slot(feature)]
        feature, row = feature[maybe], row[maybe]
    yield row, feature


def _encode(rows: DataFrame, terms: list[list[str]]) -> DataFrame:
    """``(label, features, swapped)``: distinct features of each text and of its copy with other groups named."""
    other = {term: group[(i + 1) % len(group)] for group in terms for i, term in enumerate(group)}
    named = re.compile(r"\b(?:" + "|".join(map(re.escape, other)) + r")\b", re.IGNORECASE) if other else None

    def distinct(texts: list[str]) -> Iterator[np.ndarray]:
        for _, data, offsets in text_slices(pa.array(texts, pa.string()), SLICE_BYTES):
            words = Words(data, offsets, LETTERS_AND_DIGITS)
            (row, feature), = _features(words)
            order = np.argsort(row, kind="stable")
            for part in np.split(feature[order], np.searchsorted(row[order], np.arange(1, words.rows))):
                yield np.unique(part)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(0).to_pylist()
            swapped = [named.sub(lambda m: other[m.group().lower()], t) if named else t for t in texts]
            changed = [i for i, (a, b) in enumerate(zip(texts, swapped)) if a != b]
            copies = dict(zip(changed, distinct([swapped[i] for i in changed])))
            yield pa.RecordBatch.from_arrays(
                [batch.column(1), pa.array(list(distinct(texts)), pa.list_(pa.int64())),
                 pa.array([copies.get(i) for i in range(len(texts))], pa.list_(pa.int64()))],
                names=["label", "features", "swapped"])

    return rows.mapInArrow(run, "label int, features array<long>, swapped array<long>")


def _fit(features: np.ndarray, present, swapped, labels: np.ndarray, bias: float, swap_penalty: float,
         steps: int = 400, ridge: float = 1e-3) -> tuple[np.ndarray, float]:
    """Gradient descent with momentum on the log loss plus the squared score changes of the swapped copies."""

    def cells(lists, sign=1.0):
        sizes = np.array([0 if x is None else len(x) for x in lists], dtype=np.int64)
        flat = np.concatenate([np.zeros(0, np.int64), *[x for x in lists if x is not None]])
        return np.repeat(np.arange(len(sizes)), sizes), np.searchsorted(features, flat), np.full(len(flat), sign)

    row, column, _ = cells(present)
    pairs = np.array([x is not None for x in swapped])
    change = [np.concatenate(x) for x in zip(cells(present[pairs]), cells(swapped[pairs], -1.0))]
    weights, m, v = np.zeros(len(features) + 1), 0.0, 0.0
    weights[-1] = bias
    for step in range(1, steps + 1):
        scores = weights[-1] + np.bincount(row, weights[column], len(labels))
        error = 1 / (1 + np.exp(-scores)) - labels
        slope = np.append(np.bincount(column, error[row], len(features)), error.sum()) / len(labels)
        if pairs.any():
            shift = np.bincount(change[0], weights[change[1]] * change[2], int(pairs.sum()))
            slope[:-1] += swap_penalty * np.bincount(change[1], shift[change[0]] * change[2],
                                                     len(features)) / pairs.sum()
        slope[:-1] += ridge * weights[:-1]
        m, v = 0.9 * m + 0.1 * slope, 0.99 * v + 0.01 * slope * slope
        weights = weights - 0.05 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
    return weights[:-1], float(weights[-1])
