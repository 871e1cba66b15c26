"""Token counts for every context limit from one exact length histogram.

Documents are tokenized once and counted by length. Sums over all longer lengths
then answer, for any limit, how many documents reach it, how many tokens remain
when texts are cut there, and which share of documents fits.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.scratch import materialize

# How the vocabulary's texts are split before byte pairs are merged.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LENGTHS_PER_BLOCK = 1024


def count_tokens(docs: DataFrame, vocabulary: str, text_col: str = "text", split: str = SPLIT) -> DataFrame:
    """``docs`` without its text, with ``n_tokens``; null and empty texts have 0.

    ``vocabulary`` is the path of a rank file on the machine that starts the job;
    its content travels with the tasks. The whole text is encoded, and strings
    that look like special tokens are ordinary text. ``n_tokens`` is replaced.
    """
    with open(vocabulary, "rb") as file:
        ranks = file.read()
    others = [c for c in docs.columns if c not in (text_col, "n_tokens")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = (line.split() for line in ranks.splitlines() if line)
        encoding = tiktoken.Encoding("ranks", pat_str=split, special_tokens={},
                                     mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs})
        for batch in batches:
            lengths = [len(encoding.encode_ordinary(text.as_py() or "")) for text in batch.column(0)]
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(lengths, pa.int64())],
                                             names=[*batch.schema.names[1:], "n_tokens"])

    schema = docs.select(*others).withColumn("n_tokens", F.lit(0).cast("long")).schema
    return docs.select(F.col(text_col).cast("string"), *others).mapInArrow(run, schema)


def length_histogram(counted: DataFrame) -> DataFrame:
    """What a context limit of each occurring length means, from rows with ``n_tokens``.

    Returns ``n_tokens``, ``documents`` (of exactly that length), ``documents_from``
    and ``tokens_from`` (of that length or more), ``tokens_cut`` (all tokens left
    when texts are cut to that length) and ``share_within`` (documents no longer
    than that). Null lengths are left out; an empty input gives no rows.

    The counts by length are written first, as the sums below read them twice.
    """
    lengths = materialize(counted.where("n_tokens is not null").groupBy("n_tokens")
                          .agg(F.count("*").alias("documents")), "token_lengths")
    counts = (lengths
              .withColumn("tokens", F.col("n_tokens") * F.col("documents"))
              .withColumn("block", F.floor(F.col("n_tokens") / LENGTHS_PER_BLOCK)))
    longer = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    blocks = (counts.groupBy("block").agg(F.sum("documents").alias("d"), F.sum("tokens").alias("t"))
              .select("block", *[F.coalesce(F.sum(c).over(longer), F.lit(0)).alias(f"{c}_longer") for c in "dt"],
                      *[F.sum(c).over(everything).alias(f"{c}_all") for c in "dt"]))
    onward = Window.partitionBy("block").orderBy(F.desc("n_tokens"))
    documents_from = F.sum("documents").over(onward) + F.col("d_longer")
    tokens_from = F.sum("tokens").over(onward) + F.col("t_longer")
    return (counts.join(blocks, "block").withColumn("documents_from", documents_from)
            .withColumn("tokens_from", tokens_from)
            .select("n_tokens", "documents", "documents_from", "tokens_from",
                    (F.col("t_all") - F.col("tokens_from") + F.col("n_tokens") * F.col("documents_from"))
                    .alias("tokens_cut"),
                    ((F.col("d_all") - F.col("documents_from") + F.col("documents")) / F.col("d_all"))
                    .alias("share_within")))


def tokens_at_limits(histogram: DataFrame, limits: list[int]) -> DataFrame:
    """``(context_limit, tokens_cut)``: all tokens left when texts are cut to each of ``limits``.

    A limit between two lengths follows from the next longer one: as many
    documents are cut, each to that much less.
    """
    spark = histogram.sparkSession
    wanted = spark.createDataFrame([(int(x),) for x in limits], "context_limit long")
    next_longer = F.min_by(F.struct("n_tokens", "documents_from", "tokens_cut"), "n_tokens")
    whole = histogram.agg(F.max("tokens_from").alias("whole"))
    reached = (histogram.select("n_tokens", "documents_from", "tokens_cut")
               .join(F.broadcast(wanted), F.col("n_tokens") >= F.col("context_limit"))
               .groupBy("context_limit").agg(next_longer.alias("at")))
    at = wanted.distinct().join(reached, "context_limit", "left")
    less = F.col("at.documents_from") * (F.col("at.n_tokens") - F.col("context_limit"))
    return at.join(whole).select("context_limit",
                                 F.coalesce(F.col("at.tokens_cut") - less, "whole").alias("tokens_cut"))


def token_length_report(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """The length histogram of all documents.

    ``vocabulary`` defaults to ``byte_bpe_50k.tiktoken`` in the folder that the
    environment variable ``TOKENIZER_DIR`` names.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("text")
    return length_histogram(count_tokens(docs, vocabulary))
