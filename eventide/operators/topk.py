"""Top-k rows per group.

The result is ``row_number() <= k`` over a total order, so ties never add
rows. Spark plans a filter on ``row_number`` against a literal as a
``WindowGroupLimit`` that already keeps only ``k`` rows per group inside each
map task, before the shuffle, so a hot group costs ``k`` rows per task on the
wire rather than all of its rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, group: list[str], order: list[Column], k: int = 2,
          place: str = "place") -> DataFrame:
    """Keep the first ``k`` rows of every group in ``order``; adds the 1-based ``place``."""
    if k < 1:
        raise ValueError("k must be at least 1")
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(place, F.row_number().over(w)).where(F.col(place) <= F.lit(k))


def render_template(template: str, values: dict[str, Column]) -> Column:
    """Fill ``{name}`` placeholders of ``template`` with the text of the columns.

    Numbers are written in plain decimal; the literal parts are kept as they are.
    """
    parts: list[Column] = []
    rest = template
    while rest:
        open_at = rest.find("{")
        if open_at < 0:
            parts.append(F.lit(rest))
            break
        close_at = rest.index("}", open_at)
        if open_at:
            parts.append(F.lit(rest[:open_at]))
        parts.append(values[rest[open_at + 1:close_at]].cast("string"))
        rest = rest[close_at + 1:]
    return F.concat(*parts)
