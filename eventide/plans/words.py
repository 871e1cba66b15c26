"""Word jobs over text lines: token streams, final, running and windowed counts.

Three cutting rules exist: single spaces, runs of ASCII white space, and runs
of ASCII word characters (letters, digits, underscore) with empty tokens
dropped. Words keep their case and punctuation unless a job upper- or
lower-cases the line first (full Unicode case mapping: ``ß`` becomes ``SS``).
Windowed counts group lines by their arrival time in 5-second tumbling windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.tokens import word_runs
from eventide.operators.running import DEFAULT_BUCKET_WIDTH
from eventide.operators.text import running_word_count as running_count_of
from eventide.operators.text import tokenize, windowed_word_count, word_count
from eventide.sources.tables import read_table


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "text_lines")


def tokens_space(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens between single spaces, with their position."""
    return tokenize(_lines(spark, data_dir), "space")


def tokens_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens between runs of white space, with their position."""
    return tokenize(_lines(spark, data_dir), "whitespace")


def tokens_nonword(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of ASCII word characters, with their position among the kept tokens."""
    return tokenize(_lines(spark, data_dir), "nonword")


def batch_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final count of every white-space-separated word (the batch word count)."""
    return word_count(tokenize(_lines(spark, data_dir), "whitespace", keep=(), token="word"))


def running_word_count(spark: SparkSession, data_dir: str,
                       bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Every single-space-separated word with its count so far in arrival order."""
    tokens = tokenize(_lines(spark, data_dir), "space", token="word")
    return running_count_of(tokens, bucket_width=bucket_width).select("line_id", "pos", "word", "n")


def running_word_count_upper(spark: SparkSession, data_dir: str,
                             bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Running count of upper-cased white-space-separated words."""
    tokens = tokenize(_lines(spark, data_dir), "whitespace", token="word", transform=F.upper)
    return running_count_of(tokens, bucket_width=bucket_width).select("line_id", "pos", "word", "n")


def tumbling_word_count(spark: SparkSession, data_dir: str, size: str = "5 seconds") -> DataFrame:
    """Word counts per arrival window, cutting at single spaces (the windowed word count)."""
    tokens = tokenize(_lines(spark, data_dir), "space", keep=("arrived_at",), token="word")
    return windowed_word_count(tokens, size=size)


def tumbling_word_count_nonword(spark: SparkSession, data_dir: str, size: str = "5 seconds") -> DataFrame:
    """Counts of ASCII word-character runs per arrival window, case kept."""
    tokens = tokenize(_lines(spark, data_dir), "nonword", keep=("arrived_at",), token="word")
    return windowed_word_count(tokens, size=size)


def tumbling_word_count_lower(spark: SparkSession, data_dir: str, size: str = "5 seconds") -> DataFrame:
    """Counts of lower-cased ASCII word-character runs per arrival window."""
    tokens = tokenize(_lines(spark, data_dir), "nonword", keep=("arrived_at",), token="word",
                      transform=F.lower)
    return windowed_word_count(tokens, size=size)


def common_phrases(spark: SparkSession, data_dir: str, min_n: int = 5, min_lift: int = 2) -> DataFrame:
    """Neighbouring words that occur together far more often than their single frequencies suggest.

    ``lift`` is how many times more often a pair occurs than if first and second
    words met by chance. Only counts of pairs are shuffled, not the pairs themselves.
    """
    found = _lines(spark, data_dir).select(F.explode(F.array(word_runs(F.lower("line")))).alias("words"))
    pair = F.explode(F.expr("zip_with(words, slice(words, 2, size(words)), (a, b) -> struct(a, b))"))
    pairs = (found.where("size(words) > 1").select(pair.alias("pair"))
             .select(F.col("pair.a").alias("first_word"), F.col("pair.b").alias("second_word"))
             .where("second_word is not null").groupBy("first_word", "second_word").agg(F.count("*").alias("n")))
    firsts = pairs.groupBy("first_word").agg(F.sum("n").alias("a"))
    seconds = pairs.groupBy("second_word").agg(F.sum("n").alias("b"))
    counted = (pairs.where(F.col("n") >= min_n).join(firsts, "first_word").join(seconds, "second_word")
               .join(F.broadcast(pairs.agg(F.sum("n").alias("total")))))
    exact = {c: F.col(c).cast("decimal(18,0)") for c in ("n", "total", "a", "b")}
    often = exact["n"] * exact["total"] >= exact["a"] * exact["b"] * F.lit(min_lift)
    lift = F.col("n").cast("double") * F.col("total") / (F.col("a").cast("double") * F.col("b"))
    return counted.where(often).select("first_word", "second_word", "n", lift.alias("lift"))


# ---------------------------------------------------------------------------
# Reference answers in DuckDB SQL over the stored tables.

_TOKENS_SQL = """
WITH cut AS (
  SELECT line_id, arrived_at,
         CASE WHEN {line} <> '' AND {stripped} = '' THEN []::VARCHAR[]
              ELSE {split} END AS toks
  FROM (SELECT line_id, arrived_at, {text} AS text FROM text_lines)
), tokens AS (
  SELECT line_id, arrived_at, CAST(i AS INTEGER) AS pos, toks[i + 1] AS token
  FROM (SELECT line_id, arrived_at, toks, unnest(range(CAST(len(toks) AS BIGINT))) AS i FROM cut)
)"""


def _tokens_sql(kind: str, text: str = "line") -> str:
    if kind == "space":
        stripped = "rtrim(text, ' ')"
        split = f"string_split({stripped}, ' ')"
    elif kind == "whitespace":
        stripped = "regexp_replace(text, '[ \\t\\x0B\\f]+$', '')"
        split = f"regexp_split_to_array({stripped}, '[ \\t\\x0B\\f]+')"
    else:
        stripped = "'x'"
        split = "regexp_extract_all(text, '[A-Za-z0-9_]+')"
    return _TOKENS_SQL.format(line="text", stripped=stripped, split=split, text=text)


TOKENS_SPACE_SQL = _tokens_sql("space") + "\nSELECT line_id, pos, token FROM tokens"
TOKENS_WHITESPACE_SQL = _tokens_sql("whitespace") + "\nSELECT line_id, pos, token FROM tokens"
TOKENS_NONWORD_SQL = _tokens_sql("nonword") + "\nSELECT line_id, pos, token FROM tokens"

BATCH_WORD_COUNT_SQL = _tokens_sql("whitespace") + """
SELECT token AS word, count(*) AS n FROM tokens GROUP BY token"""

RUNNING_WORD_COUNT_SQL = _tokens_sql("space") + """
SELECT line_id, pos, token AS word,
       count(*) OVER (PARTITION BY token ORDER BY line_id, pos ROWS UNBOUNDED PRECEDING) AS n
FROM tokens"""

# DuckDB upper-cases the sharp s to the capital sharp s; the text rule maps it to "SS".
RUNNING_WORD_COUNT_UPPER_SQL = _tokens_sql("whitespace", "upper(replace(line, 'ß', 'ss'))") + """
SELECT line_id, pos, token AS word,
       count(*) OVER (PARTITION BY token ORDER BY line_id, pos ROWS UNBOUNDED PRECEDING) AS n
FROM tokens"""

_WINDOWED_SQL = """
SELECT to_timestamp(floor(epoch_us(arrived_at) / 5000000) * 5) AS window_start,
       to_timestamp(floor(epoch_us(arrived_at) / 5000000) * 5 + 5) AS window_end,
       token AS word, count(*) AS n
FROM tokens GROUP BY ALL"""

TUMBLING_WORD_COUNT_SQL = _tokens_sql("space") + _WINDOWED_SQL
TUMBLING_WORD_COUNT_NONWORD_SQL = _tokens_sql("nonword") + _WINDOWED_SQL
TUMBLING_WORD_COUNT_LOWER_SQL = _tokens_sql("nonword", "lower(line)") + _WINDOWED_SQL

COMMON_PHRASES_SQL = """
WITH cut AS (SELECT regexp_extract_all(lower(line), '[a-zA-Z0-9_]+') AS w FROM text_lines),
found AS (SELECT unnest(w[1:len(w) - 1]) AS first_word, unnest(w[2:len(w)]) AS second_word FROM cut WHERE len(w) > 1),
pairs AS (SELECT first_word, second_word, count(*) AS n FROM found GROUP BY first_word, second_word),
counted AS (
  SELECT *, sum(n) OVER () AS total, sum(n) OVER (PARTITION BY first_word) AS a,
         sum(n) OVER (PARTITION BY second_word) AS b
  FROM pairs)
SELECT first_word, second_word, n, CAST(n AS DOUBLE) * total / (CAST(a AS DOUBLE) * b) AS lift
FROM counted WHERE n >= 5 AND n * total >= 2 * a * b"""
