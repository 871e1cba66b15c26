"""Integer parsing of JSON values, and evaluating an expensive parse once per row.

Spark's own cast is lenient (it trims white space and accepts a leading
``+``), so values are matched against a pattern first and the range is then
enforced by ``try_cast``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_END_MARK = "__end"


def json_integer(raw: Column, type_name: str = "int") -> Column:
    """A JSON value read as text, as an integer of ``type_name``.

    ``raw`` is the value as Spark returns it for a string-typed field: the
    literal text of a JSON number, or the content of a JSON string. Integers
    and strings of decimal digits are accepted; fractions, exponents and
    anything else give null, as does a value outside the type's range.
    """
    return F.when(raw.rlike(r"^-?[0-9]+\z"), raw.try_cast(type_name))


def json_object(text: Column, schema: T.StructType, options: dict[str, str]) -> Column:
    """``text`` read as one JSON object; null when it is anything else, also an object with more text after it.

    The reader itself stops after the first value. Read as the first element of a
    list that ends in a known mark, any further text shows in the list's length or
    in the mark.
    """
    marked = T.StructType([*schema.fields, T.StructField(_END_MARK, T.StringType())])
    whole = F.from_json(F.concat(F.lit("["), text, F.lit(f',{{"{_END_MARK}":"1"}}]')), T.ArrayType(marked), options)
    return F.transform(F.array(whole), lambda x: F.when(
        (F.size(x) == 2) & (F.get(x, F.lit(1))[_END_MARK] == "1"), F.get(x, F.lit(0))))[0]


def parse_once(df, parsed: Column, name: str):
    """Add ``parsed`` as column ``name`` so that it is evaluated once per row.

    Filters on a projected value are pushed below the projection with the
    expression inlined, so an expensive parse (such as ``from_json``) used by a
    filter and by the output would run several times per row. Producing the
    value through a one-element ``explode`` stops that: predicates on a
    generator's output stay above it.
    """
    return df.select("*", F.explode(F.array(parsed)).alias(name))
