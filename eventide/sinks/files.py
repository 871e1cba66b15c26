"""File writers: text, CSV, Parquet and hour-bucketed JSON lines, with their readers.

Every write goes to a new version folder below the output path
(``version=<time>-<id>``) and readers take the latest complete version, so a
new run replaces what readers see without deleting earlier output. CSV is
written so that values holding commas, quotes, line breaks or leading spaces
read back unchanged: quotes are doubled, white space is kept and the reader
accepts quoted line breaks.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.session import has_file, list_folders

# How null is written; an empty text is a pair of quotes.
NULL_MARK = "\\N"
CSV_OPTIONS = {
    "header": "false",
    "quote": '"',
    "escape": '"',
    "lineSep": "\n",
    "nullValue": NULL_MARK,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
CSV_READ_OPTIONS = {**CSV_OPTIONS, "multiLine": "true", "mode": "FAILFAST"}


def new_version(path: str) -> str:
    """A new version folder below ``path``; names sort by creation time."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime()) + f"{time.time() % 1:.6f}"[1:]
    return f"{path.rstrip('/')}/version={stamp}-{uuid.uuid4().hex[:8]}"


def latest_version(spark: SparkSession, path: str) -> str:
    """The newest complete version folder below ``path`` (one with a ``_SUCCESS`` marker)."""
    base = path.rstrip("/")
    names = [n for n in list_folders(spark, base, "version=") if has_file(spark, f"{base}/{n}", "_SUCCESS")]
    if not names:
        raise FileNotFoundError(f"no complete output below {path}")
    return f"{path.rstrip('/')}/{names[-1]}"


def write_text(df: DataFrame, path: str) -> str:
    """Write a single string column as text lines in a new version; returns its folder."""
    if len(df.columns) != 1:
        raise ValueError("a text sink takes exactly one string column")
    target = new_version(path)
    df.write.mode("errorifexists").text(target)
    return target


def read_text_lines(spark: SparkSession, path: str, column: str = "line") -> DataFrame:
    """The lines of the latest version written below ``path``."""
    return spark.read.text(latest_version(spark, path)).withColumnRenamed("value", column)


def guard_null_marks(df: DataFrame) -> DataFrame:
    """Text values that look like the null mark, with one more backslash in front."""
    return df.select(*[F.when(F.col(f.name).rlike(r"^\\+N\z"), F.concat(F.lit("\\"), f.name)).otherwise(F.col(f.name))
                       .alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name)
                       for f in df.schema.fields])


def _unguard_null_marks(df: DataFrame) -> DataFrame:
    return df.select(*[F.regexp_replace(f.name, r"^\\(\\+N)\z", "$1").alias(f.name)
                       if isinstance(f.dataType, T.StringType) else F.col(f.name) for f in df.schema.fields])


def write_csv(df: DataFrame, path: str, max_records: int = 1_000_000) -> str:
    """Headerless CSV in a new version, readable unchanged with :func:`read_csv`.

    Files hold at most ``max_records`` rows, as a file with quoted line breaks is
    read by one task.
    """
    target = new_version(path)
    (guard_null_marks(df).write.mode("errorifexists").option("maxRecordsPerFile", str(max_records))
     .options(**CSV_OPTIONS).csv(target))
    return target


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str, versioned: bool = True) -> DataFrame:
    """Read CSV written by this module (the latest version), or a plain CSV folder."""
    source = latest_version(spark, path) if versioned else path
    return _unguard_null_marks(spark.read.options(**CSV_READ_OPTIONS).schema(schema).csv(source))


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    target = new_version(path)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    return target


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(latest_version(spark, path))


def write_with_quarantine(parsed: DataFrame, ok: str, path: str, raw: str) -> tuple[DataFrame, DataFrame]:
    """Write parsed rows once, split by the flag ``ok``; returns the valid and the invalid ones as written.

    Valid rows do not keep the text they were parsed from, the column ``raw``.
    """
    kept = parsed.withColumn(raw, F.when(~F.col(ok), F.col(raw)))
    written = parsed.sparkSession.read.schema(kept.schema).parquet(write_parquet(kept, path, partition_by=[ok]))
    return written.where(ok), written.where(~F.col(ok))


def write_bucketed_lines(df: DataFrame, path: str, bucket: str = "bucket", line: str = "line",
                         max_records: int | None = None) -> str:
    """Text lines in one folder per bucket value, at most ``max_records`` lines per file.

    No shuffle: every task writes its own files into the buckets it holds, so
    one busy hour never lands in a single task.
    """
    target = new_version(path)
    writer = df.select(bucket, line).write.mode("errorifexists").partitionBy(bucket)
    if max_records:
        writer = writer.option("maxRecordsPerFile", str(max_records))
    writer.text(target)
    return target


def read_bucketed_lines(spark: SparkSession, path: str, bucket: str = "bucket",
                        line: str = "line", versioned: bool = True) -> DataFrame:
    """Read back bucketed lines as ``(bucket, line)``; the bucket comes from the folder name."""
    source = latest_version(spark, path) if versioned else path
    df = spark.read.schema(f"value string, {bucket} string").text(source)
    return df.select(bucket, df["value"].alias(line))
