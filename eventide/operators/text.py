"""Token streams and word counts over text lines.

Counting a word is a ``groupBy`` with map-side partial aggregation, so the
most frequent word (a tenth of all tokens) costs one partial row per map task.
The running count per occurrence uses the bucketed plan of
:mod:`eventide.operators.running` so that frequent words spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions.tokens import TOKENIZERS
from eventide.operators.running import DEFAULT_BUCKET_WIDTH, running_aggregate, running_count


def tokenize(lines: DataFrame, tokenizer: str = "whitespace", line_col: str = "line",
             keep: list[str] | tuple[str, ...] = ("line_id",), token: str = "token",
             transform=None) -> DataFrame:
    """One row per token: ``(*keep, pos, token)`` with the 0-based position in the line.

    ``transform`` optionally maps the line first (for example ``F.upper``).
    """
    text: Column = F.col(line_col)
    if transform is not None:
        text = transform(text)
    return (lines.select(*keep, F.posexplode(TOKENIZERS[tokenizer](text)).alias("pos", token))
                 .withColumn("pos", F.col("pos").cast("int")))


def word_count(tokens: DataFrame, word: str = "word") -> DataFrame:
    """Occurrences of every word: ``(word, n)``."""
    return tokens.groupBy(word).agg(F.count(F.lit(1)).alias("n"))


def running_word_count(tokens: DataFrame, word: str = "word", order=("line_id", "pos"),
                       bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Every occurrence with the number of occurrences of its word so far."""
    return running_aggregate(tokens, [word], list(order), [running_count("n")], bucket_width=bucket_width)


def windowed_word_count(tokens: DataFrame, time_col: str = "arrived_at", size: str = "5 seconds",
                        word: str = "word") -> DataFrame:
    """Occurrences per tumbling window of ``time_col`` and word."""
    out = tokens.groupBy(F.window(time_col, size).alias("w"), word).agg(F.count(F.lit(1)).alias("n"))
    return out.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), word, "n")
