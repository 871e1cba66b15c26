"""Text files: folders of UTF-8 line files, read once or watched for new files.

Every line keeps its file (relative to the folder) and its 1-based line number.
A file may be split over several tasks, so numbering is done per file block:
lines of one block are read by one task in file order, blocks are counted, the
counts of earlier blocks of the same file become an offset, and the offset is
added to the line's place inside its block. No task ever holds a whole file.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _relative(path_col, folder: str):
    base = os.path.abspath(folder) if "://" not in folder else folder
    base = base.rstrip("/")
    # Spark gives the path as a URI, where a plus sign stands for itself.
    path = F.url_decode(F.replace(path_col, F.lit("+"), F.lit("%2B")))
    return F.regexp_replace(path, "^.*?\\Q" + base + "/\\E", "")


def _raw_reader(reader, fmt_options: dict[str, str]):
    return reader.option("lineSep", "\n").option("recursiveFileLookup", "true").options(**fmt_options)


def with_blocks(raw: DataFrame, folder: str) -> DataFrame:
    """Raw ``value`` rows of a text scan with ``src_file`` and the file block attached."""
    return raw.select(_relative(F.col("_metadata.file_path"), folder).alias("src_file"),
                      F.col("_metadata.file_block_start").alias("_block"),
                      F.col("value").alias("line"))


def number_lines(scanned: DataFrame) -> DataFrame:
    """``(src_file, line_no, line)`` from the rows of :func:`with_blocks`.

    Must be applied to a (micro-batch) scan before any shuffle. One task reads
    a file block from start to end, so the rows of a block get consecutive
    ids; a line's number is its id minus the block's first id, plus the lines
    of the file's earlier blocks. The lines are shuffled by block once; the
    per-block summary (one row per block) is made from them and joined back.
    """
    positioned = scanned.withColumn("_row", F.monotonically_increasing_id()).repartition("src_file", "_block")
    # Counting ``line`` needs the same columns as the join below, so Spark reads and shuffles the files once for both.
    blocks = positioned.groupBy("src_file", "_block").agg(F.count("line").alias("_n"), F.min("_row").alias("_first"))
    earlier = Window.partitionBy("src_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select("src_file", "_block", "_first",
                            F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    out = positioned.join(offsets, ["src_file", "_block"])
    line_no = F.col("_before") + F.col("_row") - F.col("_first") + F.lit(1)
    return out.select("src_file", line_no.cast("bigint").alias("line_no"), "line")


def read_text_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of every file below ``folder``: ``(src_file, line_no, line)``.

    Spark takes files whose names start with ``_`` or ``.`` for work files and
    leaves them out.
    """
    raw = _raw_reader(spark.read, {}).text(folder)
    return number_lines(with_blocks(raw, folder))


def watch_text_folder(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the lines of files that appear below ``folder``; each file is read once.

    Rows carry ``src_file, _block, line``; :func:`number_lines` turns a
    micro-batch into numbered lines (a file is never split over micro-batches).
    """
    reader = _raw_reader(spark.readStream, {})
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return with_blocks(reader.text(folder), folder)


def read_delimited_folder(spark: SparkSession, folder: str, schema: str, sep: str = ",",
                          quoted: bool = False) -> DataFrame:
    """Delimited text files with a fixed schema, read by position.

    With ``quoted`` off, quote characters are ordinary text (a field ends at
    the next separator); malformed rows fail the read.
    """
    reader = (spark.read.schema(schema).option("sep", sep).option("header", "false")
              .option("mode", "FAILFAST").option("recursiveFileLookup", "true"))
    if not quoted:
        reader = reader.option("quote", "\u0000")
    return reader.csv(folder)


def read_typed_folder(spark: SparkSession, folder: str, schema: str, sep: str = ",") -> DataFrame:
    """Lines of delimited files as ``src_file``, the typed columns of ``schema`` and ``bad_line``.

    Every line of every file gives one row, empty and repeated lines too. Fields are cut at
    each ``sep`` (quotes mean nothing), and those beyond the schema are ignored. A text is
    kept as it is; a number is null unless it is an optional sign and digits within its
    type. ``bad_line`` holds the whole line if a field is missing or a number is null.
    """
    fields = spark.createDataFrame([], schema).schema.fields
    lines = with_blocks(_raw_reader(spark.read, {}).text(folder), folder).select(
        "src_file", "line", F.split("line", f"\\Q{sep}\\E", len(fields) + 1).alias("cut"))
    typed = []
    for i, field in enumerate(fields):
        text = F.get("cut", F.lit(i))
        if not isinstance(field.dataType, (T.StringType, T.IntegralType)):
            raise ValueError(f"column {field.name} is neither text nor an integer")
        whole = F.when(text.rlike(r"^[+-]?[0-9]+\z"), text.try_cast(field.dataType))
        typed.append((text if isinstance(field.dataType, T.StringType) else whole).alias(field.name))
    bad = F.lit(False)
    for column in typed:
        bad = bad | column.isNull()
    return lines.select("src_file", *typed, F.when(bad, F.col("line")).alias("bad_line"))


def read_binary_folder(spark: SparkSession, folder: str, glob: str | None = None) -> DataFrame:
    """Whole files as rows: ``path, modificationTime, length, content`` (bytes)."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(folder)
