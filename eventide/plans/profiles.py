"""Profile jobs: parse JSON profile lines and aggregate friend counts per gender.

Gender is the key exactly as given (``"Male"``, ``"male"`` and ``" male"``
differ and a missing gender is a key of its own), arrival order is
``line_id``, and repeated profiles count again. Running aggregates emit one
row per profile (or per friend entry) with the key's value so far; the
``final`` forms give one row per gender. Gender has a handful of values, so
every running job uses the bucketed plan of :mod:`eventide.operators.running`
rather than a window over the whole key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.profiles import (flatten_friends, friend_count, invalid_profiles, many_friends,
                                         parse_profiles, summarize, with_profile_fields)
from eventide.operators.running import (DEFAULT_BUCKET_WIDTH, Measure, running_aggregate, running_count,
                                        running_max, running_min, running_sum)
from eventide.session import new_work_dir
from eventide.sinks.files import write_with_quarantine
from eventide.sources.tables import read_table


def load_profiles(spark: SparkSession, data_dir: str, id_field: str = "uid") -> DataFrame:
    return parse_profiles(read_table(spark, data_dir, "profile_lines"), id_field=id_field)


def profile_parse(spark: SparkSession, data_dir: str, id_field: str = "uid",
                  strict: bool = False, out_dir: str | None = None) -> DataFrame:
    """Typed nested profiles, one per valid line.

    Strict mode fails on an invalid line. Otherwise lines are parsed once and
    written below ``out_dir``, invalid ones with their text in a quarantine.
    """
    lines = read_table(spark, data_dir, "profile_lines")
    if strict:
        return parse_profiles(lines, id_field=id_field, strict=True)
    valid, _ = write_with_quarantine(with_profile_fields(lines, id_field), "profile_ok",
                                     out_dir or new_work_dir(spark, "profiles"), "line")
    return valid.select("line_id", "uid", "gender", "name", "friends")


def profiles_many_friends(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Profiles with more than ``n`` friends."""
    return many_friends(load_profiles(spark, data_dir), n)


def profile_friends_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per friend entry with the profile's fields."""
    return flatten_friends(load_profiles(spark, data_dir))


def profile_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Id, name, gender and friend count of every profile line."""
    return summarize(load_profiles(spark, data_dir))


def friends_per_gender_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Friend entries per gender over all profiles (genders without friends are left out)."""
    counts = (load_profiles(spark, data_dir).groupBy("gender")
              .agg(F.sum(friend_count().cast("bigint")).alias("friends")))
    return counts.where(F.col("friends") > 0)


def friends_per_gender_running(spark: SparkSession, data_dir: str,
                               bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Running number of friend entries per gender, at every entry in arrival order."""
    entries = flatten_friends(load_profiles(spark, data_dir)).select("line_id", "fpos", "gender")
    out = running_aggregate(entries, ["gender"], ["line_id", "fpos"], [running_count("n")],
                            bucket_width=bucket_width)
    return out.select("line_id", "fpos", "gender", "n")


def _counted(spark: SparkSession, data_dir: str) -> DataFrame:
    return summarize(load_profiles(spark, data_dir)).withColumnRenamed("friend_count", "c")


def profile_running_friend_sum(spark: SparkSession, data_dir: str,
                               bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Each profile with its gender's running total of friend counts."""
    out = running_aggregate(_counted(spark, data_dir), ["gender"], ["line_id"],
                            [running_sum("friend_sum", F.col("c").cast("bigint"))], bucket_width=bucket_width)
    return out.select("line_id", "uid", "name", "gender", "friend_sum")


def _first_profile():
    # The gender's first profile: the smallest line id with its uid and name.
    return running_min("first", F.struct("line_id", "uid", "name"))


def running_sum_first_fields(spark: SparkSession, data_dir: str,
                             bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Running friend sum per gender, other fields from the gender's first profile."""
    out = running_aggregate(_counted(spark, data_dir), ["gender"], ["line_id"],
                            [_first_profile(), running_sum("friend_sum", F.col("c").cast("bigint"))],
                            bucket_width=bucket_width)
    return out.select("line_id", "gender", F.col("first.uid").alias("uid"), F.col("first.name").alias("name"),
                      "friend_sum")


def running_max_friends(spark: SparkSession, data_dir: str,
                        bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Running maximum friend count per gender, other fields from the first profile."""
    out = running_aggregate(_counted(spark, data_dir), ["gender"], ["line_id"],
                            [_first_profile(), running_max("max_friends", F.col("c"))], bucket_width=bucket_width)
    return out.select("line_id", "gender", F.col("first.uid").alias("uid"), F.col("first.name").alias("name"),
                      "max_friends")


def running_min_friends(spark: SparkSession, data_dir: str,
                        bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Running minimum friend count per gender, other fields from the first profile."""
    out = running_aggregate(_counted(spark, data_dir), ["gender"], ["line_id"],
                            [_first_profile(), running_min("min_friends", F.col("c"))], bucket_width=bucket_width)
    return out.select("line_id", "gender", F.col("first.uid").alias("uid"), F.col("first.name").alias("name"),
                      "min_friends")


def _best(measure_kind: str, tie: str, bucket_width: int, spark, data_dir) -> DataFrame:
    # The best profile so far as the extreme of a struct ordered by (c, tie-break):
    # the earlier line wins with -line_id under max and +line_id under min.
    order = {"first_max": -F.col("line_id"), "last_max": F.col("line_id"),
             "first_min": F.col("line_id")}[tie]
    best = F.struct(F.col("c").alias("c"), order.alias("o"), F.col("line_id").alias("best_line_id"),
                    F.col("uid").alias("uid"), F.col("name").alias("name"))
    measure = running_max("best", best) if measure_kind == "max" else running_min("best", best)
    out = running_aggregate(_counted(spark, data_dir), ["gender"], ["line_id"], [measure],
                            bucket_width=bucket_width)
    return out.select("line_id", "gender", "best.best_line_id", F.col("best.uid").alias("uid"),
                      F.col("best.name").alias("name"), F.col("best.c").alias("friend_count"))


def running_argmax_first(spark: SparkSession, data_dir: str,
                         bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """The profile with most friends so far per gender; the earlier one wins ties."""
    return _best("max", "first_max", bucket_width, spark, data_dir)


def running_argmax_last(spark: SparkSession, data_dir: str,
                        bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """The profile with most friends so far per gender; the later one wins ties."""
    return _best("max", "last_max", bucket_width, spark, data_dir)


def running_argmin_first(spark: SparkSession, data_dir: str,
                         bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """The profile with fewest friends so far per gender; the earlier one wins ties."""
    return _best("min", "first_min", bucket_width, spark, data_dir)


def leader_measures() -> list[Measure]:
    """A key's first profile so far and those with the most and the fewest friends, for :func:`leaders`."""
    profile = F.struct("line_id", "uid", "name", F.col("c").alias("friend_count")).alias("profile")
    earlier = (-F.col("line_id")).alias("earlier")
    return [running_min("first", F.struct("line_id", profile)), running_max("most", F.struct("c", earlier, profile)),
            running_max("latest_most", F.struct("c", "line_id", profile)), running_min("fewest", F.struct("c", "line_id", profile))]


def leaders(running: DataFrame) -> DataFrame:
    """The leaders of each row's gender, every one a whole profile."""
    return running.select("line_id", "gender", *[F.col(f"{m.name}.profile").alias(m.name) for m in leader_measures()])


def gender_summary(counted: DataFrame) -> DataFrame:
    """Final values of the running aggregates: one row per gender, in one aggregation."""
    agg = counted.groupBy("gender").agg(
        F.count(F.lit(1)).alias("profiles"),
        F.sum(F.col("c").cast("bigint")).alias("friend_sum"),
        F.max(F.struct("c", (-F.col("line_id")).alias("o"), "uid")).alias("max_first"),
        F.max(F.struct("c", F.col("line_id").alias("o"), "uid")).alias("max_last"),
        F.min(F.struct("c", F.col("line_id").alias("o"), "uid")).alias("min_first"))
    return agg.select("gender", "profiles", "friend_sum",
                      F.col("max_first.c").alias("max_friends"), F.col("min_first.c").alias("min_friends"),
                      F.col("max_first.uid").alias("max_first_uid"), F.col("max_last.uid").alias("max_last_uid"),
                      F.col("min_first.uid").alias("min_first_uid"))


def gender_friend_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per gender: profiles, friend total, extremes and the profiles holding them."""
    return gender_summary(_counted(spark, data_dir))


# ---------------------------------------------------------------------------
# Reference answers in DuckDB SQL over the stored tables.

VALID_PROFILES_SQL = """
WITH j AS (
  SELECT line_id, CAST(line AS JSON) AS doc FROM profile_lines
  WHERE json_valid(line) AND json_type(CAST(line AS JSON)) = 'OBJECT'
), p AS (
  SELECT line_id, doc,
         CASE WHEN json_type(doc, '$.uid') IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract_string(doc, '$.uid') AS INTEGER)
              WHEN json_type(doc, '$.uid') = 'VARCHAR' AND regexp_full_match(json_extract_string(doc, '$.uid'), '-?[0-9]+')
                THEN try_cast(json_extract_string(doc, '$.uid') AS INTEGER) END AS uid,
         json_extract_string(doc, '$.gender') AS gender,
         json_extract_string(doc, '$.name') AS name
  FROM j
), profiles AS (
  SELECT line_id, uid, gender, name, doc FROM p WHERE uid IS NOT NULL
), entries AS (
  SELECT line_id, CAST(row_number() OVER (PARTITION BY line_id ORDER BY k) - 1 AS INTEGER) AS fpos,
         CASE WHEN json_type(e, '$.uid') IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract_string(e, '$.uid') AS INTEGER) END AS friend_uid,
         CASE WHEN json_type(e, '$.name') = 'VARCHAR' THEN json_extract_string(e, '$.name') END AS friend_name
  FROM (SELECT line_id, unnest(range(CAST(json_array_length(doc, '$.friends') AS BIGINT))) AS k, doc FROM profiles
        WHERE json_type(doc, '$.friends') = 'ARRAY') x,
       LATERAL (SELECT json_extract(doc, '$.friends[' || k || ']') AS e) y
  WHERE json_type(e) <> 'NULL'
), counted AS (
  SELECT p.line_id, p.uid, p.gender, p.name,
         CAST((SELECT count(*) FROM entries e WHERE e.line_id = p.line_id) AS INTEGER) AS c
  FROM profiles p
)"""

PROFILE_SUMMARY_SQL = VALID_PROFILES_SQL + """
SELECT line_id, uid, name, gender, c AS friend_count FROM counted"""

PROFILE_FRIENDS_FLAT_SQL = VALID_PROFILES_SQL + """
SELECT e.line_id, e.fpos, p.uid, p.name, p.gender, e.friend_uid, e.friend_name
FROM entries e JOIN profiles p USING (line_id)"""

FRIENDS_PER_GENDER_TOTAL_SQL = VALID_PROFILES_SQL + """
SELECT gender, CAST(sum(c) AS BIGINT) AS friends FROM counted GROUP BY gender HAVING sum(c) > 0"""

FRIENDS_PER_GENDER_RUNNING_SQL = VALID_PROFILES_SQL + """
SELECT e.line_id, e.fpos, p.gender,
       count(*) OVER (PARTITION BY p.gender ORDER BY e.line_id, e.fpos ROWS UNBOUNDED PRECEDING) AS n
FROM entries e JOIN profiles p USING (line_id)"""

PROFILE_RUNNING_FRIEND_SUM_SQL = VALID_PROFILES_SQL + """
SELECT line_id, uid, name, gender,
       CAST(sum(c) OVER (PARTITION BY gender ORDER BY line_id ROWS UNBOUNDED PRECEDING) AS BIGINT) AS friend_sum
FROM counted"""

RUNNING_SUM_FIRST_FIELDS_SQL = VALID_PROFILES_SQL + """
SELECT line_id, gender,
       first_value(uid) OVER (PARTITION BY gender ORDER BY line_id) AS uid,
       first_value(name) OVER (PARTITION BY gender ORDER BY line_id) AS name,
       CAST(sum(c) OVER (PARTITION BY gender ORDER BY line_id ROWS UNBOUNDED PRECEDING) AS BIGINT) AS friend_sum
FROM counted"""

RUNNING_MAX_FRIENDS_SQL = VALID_PROFILES_SQL + """
SELECT line_id, gender,
       first_value(uid) OVER (PARTITION BY gender ORDER BY line_id) AS uid,
       first_value(name) OVER (PARTITION BY gender ORDER BY line_id) AS name,
       max(c) OVER (PARTITION BY gender ORDER BY line_id ROWS UNBOUNDED PRECEDING) AS max_friends
FROM counted"""

RUNNING_MIN_FRIENDS_SQL = VALID_PROFILES_SQL + """
SELECT line_id, gender,
       first_value(uid) OVER (PARTITION BY gender ORDER BY line_id) AS uid,
       first_value(name) OVER (PARTITION BY gender ORDER BY line_id) AS name,
       min(c) OVER (PARTITION BY gender ORDER BY line_id ROWS UNBOUNDED PRECEDING) AS min_friends
FROM counted"""


def _best_sql(order_key: str) -> str:
    return VALID_PROFILES_SQL + f""",
best AS (
  SELECT line_id, gender,
         arg_min({{'line_id': line_id, 'uid': uid, 'name': name, 'c': c}}, {order_key})
           OVER (PARTITION BY gender ORDER BY line_id ROWS UNBOUNDED PRECEDING) AS b
  FROM counted
)
SELECT line_id, gender, b.line_id AS best_line_id, b.uid AS uid, b.name AS name, b.c AS friend_count
FROM best"""


RUNNING_ARGMAX_FIRST_SQL = _best_sql("(-c, line_id)")
RUNNING_ARGMAX_LAST_SQL = _best_sql("(-c, -line_id)")
RUNNING_ARGMIN_FIRST_SQL = _best_sql("(c, line_id)")

GENDER_FRIEND_SUMMARY_SQL = VALID_PROFILES_SQL + """
SELECT gender, count(*) AS profiles, CAST(sum(c) AS BIGINT) AS friend_sum,
       max(c) AS max_friends, min(c) AS min_friends,
       arg_min(uid, (-c, line_id)) AS max_first_uid,
       arg_min(uid, (-c, -line_id)) AS max_last_uid,
       arg_min(uid, (c, line_id)) AS min_first_uid
FROM counted GROUP BY gender"""

PROFILE_PARSE_SQL = VALID_PROFILES_SQL + """
SELECT p.line_id, p.uid, p.gender, p.name,
       coalesce(list({'uid': e.friend_uid, 'name': e.friend_name} ORDER BY e.fpos)
                FILTER (WHERE e.fpos IS NOT NULL), []) AS friends
FROM profiles p LEFT JOIN entries e USING (line_id)
GROUP BY p.line_id, p.uid, p.gender, p.name"""

PROFILES_MANY_FRIENDS_SQL = VALID_PROFILES_SQL + """
SELECT p.line_id, p.uid, p.gender, p.name,
       list({'uid': e.friend_uid, 'name': e.friend_name} ORDER BY e.fpos) AS friends
FROM profiles p JOIN entries e USING (line_id)
GROUP BY p.line_id, p.uid, p.gender, p.name
HAVING count(*) > 3"""


def profile_quarantine(spark: SparkSession, data_dir: str, id_field: str = "uid") -> DataFrame:
    """Profile lines that are not valid profiles, as ``(line_id, line)``."""
    return invalid_profiles(read_table(spark, data_dir, "profile_lines"), id_field=id_field)

PROFILE_QUARANTINE_SQL = VALID_PROFILES_SQL + """
SELECT line_id, line FROM profile_lines WHERE line_id NOT IN (SELECT line_id FROM profiles)"""


def profile_friend_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct unordered (user, friend) pairs with the number of profile lines that list them.

    Self-links and entries without a friend id are left out. Pairs are keyed
    by both ids, so a popular account spreads over as many groups as it has
    friends; the count is aggregated partially before the shuffle.
    """
    flat = flatten_friends(load_profiles(spark, data_dir)).where(
        F.col("friend_uid").isNotNull() & (F.col("friend_uid") != F.col("uid")))
    pairs = flat.select("line_id", F.least("uid", "friend_uid").alias("pair_lo"),
                        F.greatest("uid", "friend_uid").alias("pair_hi")).distinct()
    return pairs.groupBy("pair_lo", "pair_hi").agg(F.count(F.lit(1)).alias("profiles"))


PROFILE_FRIEND_PAIRS_SQL = VALID_PROFILES_SQL + """
SELECT least(p.uid, e.friend_uid) AS pair_lo, greatest(p.uid, e.friend_uid) AS pair_hi,
       count(DISTINCT e.line_id) AS profiles
FROM entries e JOIN profiles p USING (line_id)
WHERE e.friend_uid IS NOT NULL AND e.friend_uid <> p.uid
GROUP BY ALL"""
