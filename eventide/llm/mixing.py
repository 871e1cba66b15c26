"""Mixing sources to target weights by capped water-filling.

Each source asks for a share of the total by its weight. A source never gives
more than a set number of passes over itself; what it cannot give is shared out
again by weight among the others. A target then becomes whole passes plus a
seeded part of one more pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.scratch import materialize

WORD = r"[^\x20\x09-\x0D]+"
DRAWS = 4096


def count_words(text: Column) -> Column:
    """The number of runs of non-space characters; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)).cast("long"), F.lit(0).cast("long"))


def draw(docs: DataFrame, id_col: str, text_col: str, seed: int) -> Column:
    """A document's place, 0 to ``DRAWS`` - 1, in the seeded order in which a source gives a part of a pass."""
    return F.pmod(F.xxhash64(F.lit(seed), docs[id_col], docs[text_col]), F.lit(DRAWS)).cast("int")


def plan_mix(sized: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5,
             max_epochs: float = 2.0) -> DataFrame:
    """Targets per source from rows of ``(source, size, draw)``.

    Sources take ``weights`` in turn, ordered by code point with null last, and
    share ``share`` times the sum of all sizes; none gets more than ``max_epochs``
    times its own size. Returns ``source``, ``source_size``, ``target``, ``passes``
    (whole passes) and ``cut`` (documents with a smaller draw give one pass more).
    A source of size 0 gets the target 0.
    """
    parts = materialize(sized.groupBy("source", "draw").agg(F.sum("size").alias("size")), "mix_parts")
    sources = parts.groupBy("source").agg(F.sum("size").alias("source_size"))
    in_order = Window.orderBy(F.col("source").isNull(), "source")
    turn = (F.row_number().over(in_order) - 1) % len(weights)
    cap = F.col("source_size") * F.lit(float(max_epochs))
    # Sources fill up in the order of cap over weight. Before each one, the level is what is left to
    # give out per weight left; it rises while sources fill up and falls afterwards.
    fill = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").isNull(), "source")
    before, onward = fill.rowsBetween(Window.unboundedPreceding, -1), fill.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    total = F.sum("source_size").over(everything) * F.lit(float(share))
    level = (total - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(onward)
    targets = (sources.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn + 1))
               .withColumn("cap", cap).withColumn("level", level)
               .withColumn("target", F.least("cap", F.col("weight") * F.max("level").over(everything)))
               .withColumn("passes", F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)))
               .select("source", "source_size", "target", "passes"))
    so_far = F.sum("size").over(Window.partitionBy("source").orderBy("draw"))
    part = F.col("target") - F.col("passes") * F.col("source_size")
    taken = parts.withColumn("middle", so_far - F.col("size") / 2).withColumnRenamed("source", "of")
    cuts = (taken.join(targets, F.col("of").eqNullSafe(F.col("source"))).where((part > 0) & (F.col("middle") <= part))
            .groupBy("of").agg((F.max("draw") + 1).alias("cut")))
    return (targets.join(cuts, F.col("of").eqNullSafe(F.col("source")), "left")
            .select("source", "source_size", "target", "passes", F.coalesce("cut", F.lit(0)).alias("cut")))


def size_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                   seed: int = 0) -> DataFrame:
    """``(id, source, size, draw)`` of every document, written once."""
    return materialize(docs.select(docs[id_col].alias("id"), docs[source_col].cast("string").alias("source"),
                                   count_words(docs[text_col]).alias("size"),
                                   draw(docs, id_col, text_col, seed).alias("draw")), "mix_sizes")


def mix_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                  seed: int = 0, **targets) -> DataFrame:
    """``docs`` with each row as often as the mix takes it, numbered from 1 in ``epoch``.

    ``targets`` are those of :func:`plan_mix`. Null texts have size 0 and come as
    often as others of their source; rows without a source form one of their own.
    Equal rows are drawn alike, and the same input and seed give the same mix.
    """
    plan = materialize(plan_mix(size_documents(docs, id_col, text_col, source_col, seed), **targets), "mix")
    plan = plan.select(F.struct("source", "passes", "cut").alias("__plan"))
    times = F.col("__plan.passes") + (draw(docs, id_col, text_col, seed) < F.col("__plan.cut")).cast("int")
    return (docs.join(plan, docs[source_col].cast("string").eqNullSafe(F.col("__plan.source")))
            .withColumn("__times", times).where("__times > 0")
            .select(*[docs[c] for c in docs.columns if c != "epoch"],
                    F.explode(F.sequence(F.lit(1).cast("long"), "__times")).alias("epoch")))


def mixed_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the mix takes of every document, ``(doc_id, size, source_size, target, taken)`` in words."""
    sized = size_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
    plan = materialize(plan_mix(sized), "mix").withColumnRenamed("source", "of")
    taken = F.col("size") * (F.col("passes") + (F.col("draw") < F.col("cut")).cast("int"))
    return (sized.join(plan, F.col("of").eqNullSafe(F.col("source")))
            .select(F.col("id").alias("doc_id"), "size", "source_size", "target", taken.alias("taken")))
