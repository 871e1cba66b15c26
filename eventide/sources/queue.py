"""Message-queue records: a Kafka subscription, or stored records read the same way.

A record is ``(topic, queue_partition, record_offset, msg_ts, msg_key,
payload)`` with key and value decoded as UTF-8 text. Offsets select a range per
partition: ``earliest`` is a partition's first stored offset, ``latest`` one
past its last, and a mapping ``{(topic, partition): offset}`` gives explicit
bounds. The range is half-open: ``start <= record_offset < end``.

:func:`read_kafka` subscribes to a live cluster (the ``kafka`` data source
must be on the class path). :func:`select_offsets` applies the same offset
rules to a DataFrame of stored records, which is how backfills run from a
table of captured records.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RECORD_COLUMNS = ["topic", "queue_partition", "record_offset", "msg_ts", "msg_key", "payload"]
Offsets = str | Mapping[tuple[str, int], int]


def _kafka_offsets(offsets: Offsets) -> str:
    if isinstance(offsets, str):
        return offsets
    by_topic: dict[str, dict[str, int]] = {}
    for (topic, part), off in offsets.items():
        by_topic.setdefault(topic, {})[str(part)] = int(off)
    import json

    return json.dumps(by_topic)


def decode_kafka(raw: DataFrame) -> DataFrame:
    """Kafka's record columns renamed, with key and value decoded as UTF-8 text."""
    return raw.select(
        F.col("topic"), F.col("partition").alias("queue_partition"), F.col("offset").alias("record_offset"),
        F.col("timestamp").alias("msg_ts"), F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("payload"))


def read_kafka(spark: SparkSession, bootstrap_servers: str, topics: list[str],
               starting: Offsets = "earliest", ending: Offsets | None = None,
               stream: bool = False, options: Mapping[str, str] | None = None) -> DataFrame:
    """Subscribe to ``topics``; a table read stops at ``ending`` (``latest`` by default).

    A stream resumes from its checkpoint after a restart; ``starting`` only
    applies to its first run.
    """
    reader = spark.readStream if stream else spark.read
    reader = (reader.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", ",".join(topics)).option("startingOffsets", _kafka_offsets(starting)))
    if not stream:
        reader = reader.option("endingOffsets", _kafka_offsets(ending or "latest"))
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return decode_kafka(reader.load())


def decode_records(records: DataFrame) -> DataFrame:
    """Stored records with key and payload as text (binary columns are decoded as UTF-8)."""
    out = records
    for name in ("msg_key", "payload"):
        if dict(records.dtypes).get(name) == "binary":
            out = out.withColumn(name, F.col(name).cast("string"))
    return out.select(*RECORD_COLUMNS)


def _bound(records: DataFrame, offsets: Offsets, default: str, name: str) -> DataFrame:
    """One row per (topic, partition) with the bound ``name``.

    The table has one row per partition of the subscribed topics, a number set
    by the topics' configuration and not by the data volume, so it is
    broadcast to the records.
    """
    spark = records.sparkSession
    if isinstance(offsets, str):
        which = offsets or default
        stats = records.groupBy("topic", "queue_partition").agg(
            F.min("record_offset").alias("lo"), F.max("record_offset").alias("hi"))
        if which == "earliest":
            return stats.select("topic", "queue_partition", F.col("lo").alias(name))
        if which == "latest":
            return stats.select("topic", "queue_partition", (F.col("hi") + 1).alias(name))
        raise ValueError(f"unknown offset position {which!r}")
    rows = [(t, int(p), int(o)) for (t, p), o in offsets.items()]
    return spark.createDataFrame(rows, f"topic string, queue_partition int, {name} long")


def select_offsets(records: DataFrame, starting: Offsets = "earliest", ending: Offsets = "latest",
                   topics: list[str] | None = None) -> DataFrame:
    """Records with ``start <= record_offset < end`` of their partition.

    With explicit offsets, partitions without a given bound are not read.
    """
    if topics:
        records = records.where(F.col("topic").isin(list(topics)))
    if starting == "earliest" and ending == "latest":
        return decode_records(records)
    lo = _bound(records, starting, "earliest", "_start")
    hi = _bound(records, ending, "latest", "_end")
    bounds = lo.join(hi, ["topic", "queue_partition"])
    picked = records.join(F.broadcast(bounds), ["topic", "queue_partition"])
    picked = picked.where((F.col("record_offset") >= F.col("_start")) & (F.col("record_offset") < F.col("_end")))
    return decode_records(picked)
