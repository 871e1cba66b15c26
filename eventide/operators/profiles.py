"""JSON profile lines to typed nested rows, and the per-profile operators.

A profile line is ``{"uid":int,"gender":string,"name":string,
"friends":[{"uid":int,"name":string},...]}``. A line is a valid profile when it
is one JSON object whose ``uid`` is an integer within 32 bits (a JSON string of
decimal digits counts as that number). Gender and name are kept exactly as
given; a missing or null friend list is empty and null entries are dropped.
Parsing uses ``from_json`` with an explicit schema, so it stays inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.functions.numbers import json_integer, json_object, parse_once

# Strict JSON: no single quotes, no NaN/Infinity, no leading zeros.
JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false",
                "allowNumericLeadingZeros": "false", "mode": "PERMISSIVE"}


def line_schema() -> T.StructType:
    """Schema used to read a profile line; ``uid`` is read as text and checked afterwards.

    Friends are read as they are, so that one odd entry leaves the others alone.
    """
    return T.StructType([
        T.StructField("uid", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("friends", T.ArrayType(T.VariantType())),
    ])


def _friends(raw: Column, id_field: str) -> Column:
    def typed(entry: Column, key: str, json_type: str, as_type: str) -> Column:
        value = F.try_variant_get(entry, f"$['{key}']", "variant")
        return F.when(F.schema_of_variant(value) == json_type, F.try_variant_get(value, "$", as_type))

    kept = F.filter(F.coalesce(raw, F.array()), lambda e: e.isNotNull() & ~F.is_variant_null(e))
    return F.transform(kept, lambda e: F.struct(typed(e, id_field, "BIGINT", "int").alias("uid"),
                                                typed(e, "name", "STRING", "string").alias("name")))


def with_profile_fields(lines: DataFrame, id_field: str = "uid", line_col: str = "line") -> DataFrame:
    """Add ``uid, gender, name, friends`` and a ``profile_ok`` flag to every line."""
    parsed = parse_once(lines, json_object(F.col(line_col), line_schema(), JSON_OPTIONS), "_p")
    uid = json_integer(F.col("_p.uid"), "int")
    return (parsed.select(*lines.columns, uid.alias("uid"), F.col("_p.gender").alias("gender"),
                          F.col("_p.name").alias("name"),
                          _friends(F.col("_p.friends"), id_field).alias("friends"))
                  .withColumn("profile_ok", F.col("uid").isNotNull()))


def parse_profiles(lines: DataFrame, id_field: str = "uid", strict: bool = False,
                   keep: list[str] | tuple[str, ...] = ("line_id",), line_col: str = "line") -> DataFrame:
    """Typed profiles ``(*keep, uid, gender, name, friends)``, one per valid line.

    Strict mode fails the job on the first invalid line; lenient mode leaves
    invalid lines out (:func:`invalid_profiles` returns them).
    """
    parsed = with_profile_fields(lines, id_field, line_col)
    if strict:
        parsed = parsed.where(F.when(F.col("profile_ok"), F.lit(True)).otherwise(
            F.raise_error(F.concat(F.lit("invalid profile line: "),
                                   F.coalesce(F.col(line_col), F.lit("<null>"))))))
    else:
        parsed = parsed.where("profile_ok")
    return parsed.select(*keep, "uid", "gender", "name", "friends")


def invalid_profiles(lines: DataFrame, id_field: str = "uid",
                     keep: list[str] | tuple[str, ...] = ("line_id",), line_col: str = "line") -> DataFrame:
    """Lines that are not valid profiles, for a quarantine output."""
    return with_profile_fields(lines, id_field, line_col).where(~F.col("profile_ok")).select(*keep, line_col)


def friend_count(friends: str = "friends") -> Column:
    """Number of friend entries (the parsed list is never null)."""
    return F.size(F.col(friends))


def many_friends(profiles: DataFrame, n: int = 3) -> DataFrame:
    """Profiles with strictly more than ``n`` friend entries."""
    return profiles.where(friend_count() > F.lit(n))


def flatten_friends(profiles: DataFrame) -> DataFrame:
    """One row per friend entry, with the profile's own fields and the 0-based position."""
    return (profiles.select("line_id", "uid", "name", "gender",
                            F.posexplode("friends").alias("fpos", "f"))
                    .select("line_id", F.col("fpos").cast("int").alias("fpos"), "uid", "name", "gender",
                            F.col("f.uid").alias("friend_uid"), F.col("f.name").alias("friend_name")))


def summarize(profiles: DataFrame) -> DataFrame:
    """One row per profile: id, name, gender and number of friends."""
    return profiles.select("line_id", "uid", "name", "gender", friend_count().alias("friend_count"))
