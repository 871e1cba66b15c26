"""App events: parse queue payloads and render event-log rows as text, JSON or CSV.

An app event is ``{"guid":long,"sessionId":string,"eventId":string,
"timeStamp":long,"eventInfo":{string:string}}``. A payload is a valid event
when it is one JSON object whose ``guid`` and ``timeStamp`` are integers within
64 bits (a JSON string of decimal digits counts as that number). Unknown keys
are ignored; session and event names are kept exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.functions.numbers import json_integer, json_object, parse_once
from eventide.operators.profiles import JSON_OPTIONS

EVENT_COLUMNS = ["guid", "session_id", "event_id", "time_stamp", "event_info"]

PAYLOAD_SCHEMA = T.StructType([
    T.StructField("guid", T.StringType()),
    T.StructField("sessionId", T.StringType()),
    T.StructField("eventId", T.StringType()),
    T.StructField("timeStamp", T.StringType()),
    T.StructField("eventInfo", T.MapType(T.StringType(), T.StringType())),
])


def last_key_wins(m: Column) -> Column:
    """A map with repeated keys reduced to the last value of each key, as JSON objects read."""
    entries = F.map_entries(m)
    kept = F.filter(entries, lambda x, i: ~F.exists(F.slice(entries, i + 2, F.size(entries)),
                                                    lambda y: y["key"] == x["key"]))
    return F.when(m.isNotNull(), F.map_from_entries(kept))


def with_event_fields(records: DataFrame, payload: str = "payload") -> DataFrame:
    """Add the typed event columns and an ``event_ok`` flag to every record."""
    parsed = parse_once(records, json_object(F.col(payload), PAYLOAD_SCHEMA, JSON_OPTIONS), "_e")
    out = parsed.select(
        *records.columns,
        json_integer(F.col("_e.guid"), "bigint").alias("guid"),
        F.col("_e.sessionId").alias("session_id"),
        F.col("_e.eventId").alias("event_id"),
        json_integer(F.col("_e.timeStamp"), "bigint").alias("time_stamp"),
        last_key_wins(F.col("_e.eventInfo")).alias("event_info"),
    )
    ok = F.col("guid").isNotNull() & F.col("time_stamp").isNotNull()
    return out.withColumn("event_ok", F.coalesce(ok, F.lit(False)))


def parse_events(records: DataFrame, keep=("topic", "queue_partition", "record_offset"),
                 payload: str = "payload", strict: bool = False) -> DataFrame:
    """Typed events ``(*keep, guid, session_id, event_id, time_stamp, event_info)``."""
    parsed = with_event_fields(records, payload)
    if strict:
        parsed = parsed.where(F.when(F.col("event_ok"), F.lit(True)).otherwise(
            F.raise_error(F.lit("invalid event payload"))))
    else:
        parsed = parsed.where("event_ok")
    return parsed.select(*keep, *EVENT_COLUMNS)


def invalid_events(records: DataFrame, keep=("topic", "queue_partition", "record_offset"),
                   payload: str = "payload") -> DataFrame:
    """Records whose payload is not a valid event, for a quarantine output."""
    return with_event_fields(records, payload).where(~F.col("event_ok")).select(*keep, payload)


def event_json(guid="guid", session_id="session_id", event_id="event_id", time_stamp="time_stamp",
               event_info="event_info") -> Column:
    """The event as one JSON object line; null fields are omitted."""
    return F.to_json(F.struct(F.col(guid).alias("guid"), F.col(session_id).alias("sessionId"),
                              F.col(event_id).alias("eventId"), F.col(time_stamp).alias("timeStamp"),
                              F.col(event_info).alias("eventInfo")))


def _text(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit("null"))


def info_text(info: Column) -> Column:
    """A string map as ``{k1=v1, k2=v2}``; ``null`` for a null map."""
    entries = F.transform(F.map_entries(info), lambda e: F.concat(e["key"], F.lit("="), _text(e["value"])))
    return F.when(info.isNull(), F.lit("null")).otherwise(
        F.concat(F.lit("{"), F.array_join(entries, ", "), F.lit("}")))


def event_text(guid="guid", session_id="session_id", event_id="event_id", time_stamp="time_stamp",
               event_info="event_info") -> Column:
    """The event as a one-line record description.

    Line breaks inside values are written as the two characters ``\\n`` or
    ``\\r`` so that each event stays exactly one line of text.
    """
    line = F.concat(
        F.lit("EventLog(guid="), _text(F.col(guid)),
        F.lit(", sessionId="), _text(F.col(session_id)),
        F.lit(", eventId="), _text(F.col(event_id)),
        F.lit(", timeStamp="), _text(F.col(time_stamp)),
        F.lit(", eventInfo="), info_text(F.col(event_info)), F.lit(")"))
    return F.replace(F.replace(line, F.lit("\n"), F.lit("\\n")), F.lit("\r"), F.lit("\\r"))


def hour_bucket(epoch_ms: Column) -> Column:
    """The UTC hour of an epoch-ms time as ``yyyy-MM-dd--HH``, independent of the session time zone.

    Times outside the years 1 to 9999 get the bucket ``no-date``.
    """
    dated = epoch_ms.between(-62_135_596_800_000, 253_402_300_799_999)
    epoch_ms = F.when(dated, epoch_ms)
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(epoch_ms / F.lit(86_400_000)).cast("int"))
    hour = F.floor(F.pmod(epoch_ms, F.lit(86_400_000)) / F.lit(3_600_000)).cast("int")
    bucket = F.concat(F.date_format(day, "yyyy-MM-dd"), F.lit("--"), F.lpad(hour.cast("string"), 2, "0"))
    return F.coalesce(bucket, F.lit("no-date"))
