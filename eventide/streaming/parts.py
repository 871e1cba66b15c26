"""Tables kept in parts, such as days, of which a live job replaces only those that changed.

The new contents of a part go to a folder of their own, and an index with one row per
part says where its current contents are. Every batch writes a whole new index, so a
reader needs only the last one, however many batches there were. Nothing is deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventide.session import has_file, list_folders
from eventide.streaming.runner import write_batch

BATCHES_PER_FOLDER = 1000
INDEX = "part long, folder string"


def put_parts(rows: DataFrame, table_dir: str, part: str, batch_id: int) -> None:
    """Replace the parts that occur in ``rows``; ``part`` is an integer column without nulls.

    A batch that is repeated replaces the same parts again.
    """
    spark, data = rows.sparkSession, f"{table_dir}/data"
    # Evens out the files: a large part is spread over tasks, small ones share a task.
    write_batch(rows.hint("rebalance", part), data, batch_id, partition_by=part)
    folder = _committed(spark, f"{data}/batch_id={batch_id}", last=True)
    here = spark.read.schema(rows.schema).parquet(folder).select(F.col(part).alias("part")).distinct()
    index = here.withColumn("folder", F.lit(folder))
    earlier = last_snapshot(spark, f"{table_dir}/index", INDEX, batch_id)
    if earlier is not None:
        index = index.unionByName(earlier.join(here, "part", "left_anti"))
    put_snapshot(index.coalesce(1), f"{table_dir}/index", batch_id)


def read_parts(spark: SparkSession, table_dir: str, part: str, schema: str, only: list[int] | None = None,
               before: int | None = None) -> DataFrame:
    """The current rows of all parts, or of ``only`` some; ``before`` gives those that a batch found.

    The index is read by the driver: one row per part.
    """
    index = last_snapshot(spark, f"{table_dir}/index", INDEX, before)
    places = [] if index is None else index.collect()
    wanted = None if only is None else set(only)
    paths = [f"{r['folder']}/{part}={r['part']}" for r in places if wanted is None or r["part"] in wanted]
    if not paths:
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(schema).option("basePath", f"{table_dir}/data").parquet(*paths)
    return rows.select(*spark.createDataFrame([], schema).columns)


def put_snapshot(rows: DataFrame, table_dir: str, batch_id: int) -> None:
    """Store the whole contents that a small table has after a batch."""
    write_batch(rows, f"{table_dir}/group={batch_id // BATCHES_PER_FOLDER:012d}", batch_id)


def last_snapshot(spark: SparkSession, table_dir: str, schema: str | StructType, before: int | None = None) -> DataFrame | None:
    """The contents after the last batch, or after the last one ``before`` a batch; None if there is none."""
    for group in reversed(list_folders(spark, table_dir, "group=")):
        folder = f"{table_dir}/{group}"
        batches = sorted((int(name.split("=")[1]) for name in list_folders(spark, folder, "batch_id=")), reverse=True)
        for batch in batches:
            found = (before is None or batch < before) and _committed(spark, f"{folder}/batch_id={batch}")
            if found:
                return spark.read.schema(schema).parquet(found)
    return None


def _committed(spark: SparkSession, batch_dir: str, last: bool = False) -> str | None:
    attempts = [f"{batch_dir}/{name}" for name in list_folders(spark, batch_dir, "attempt=")]
    done = [path for path in attempts if has_file(spark, path, "_SUCCESS")]
    return done[-1 if last else 0] if done else None
