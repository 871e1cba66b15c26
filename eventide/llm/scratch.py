"""Written intermediate tables: they cut lineage and survive lost executors."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from eventide.session import new_work_dir


@contextmanager
def passing_folder(spark: SparkSession, name: str) -> Iterator[str]:
    """A new folder in the shared folder that is removed again, for tables that nothing reads later."""
    path = new_work_dir(spark, name)
    try:
        yield path
    finally:
        place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(place, True)


def materialize(df: DataFrame, name: str, by: str | None = None, within: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet in the cluster's shared folder and read it back.

    The table is small next to the corpus (signatures, keys, links), is computed
    once, and can be read again by any executor. It stays in the shared folder,
    whose own clean-up removes it after the job. ``by`` names a column whose values
    get folders of their own, so that a filter on it reads only those. ``within`` names
    a folder of :func:`passing_folder` to use instead.
    """
    spark = df.sparkSession
    path = f"{within}/{name}" if within else f"{new_work_dir(spark, name)}/table"
    (df.write.partitionBy(by) if by else df.write).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
