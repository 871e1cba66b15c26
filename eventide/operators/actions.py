"""Clickstream action lines to typed actions.

An action line is ``guid,eventId,timeStamp,pageId,actTimelong``. The line is
cut at every comma (quotes carry no meaning), fields after the fifth are
ignored, and a line is valid when it has at least five fields, the user id and
event time are 64-bit integers and the duration a 32-bit integer. Text fields
are kept exactly as written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions.windows import instant

ACTION_COLUMNS = ["guid", "event_id", "ts", "page_id", "duration"]


# A valid line: integer, any text, integer, any text, integer, then optional extra fields.
_INT = r"[+-]?[0-9]+"
LINE_SHAPE = rf"(?s)^{_INT},[^,]*,{_INT},[^,]*,{_INT}(?:,.*)?\z"
# The same shape with numbers short enough to always fit their type (18 digits
# for 64 bits, 9 for 32 bits); lines that match need no range check.
_LONG = r"[+-]?0*[0-9]{1,18}"
_SHORT_INT = r"[+-]?0*[0-9]{1,9}"
SAFE_LINE_SHAPE = rf"(?s)^{_LONG},[^,]*,{_LONG},[^,]*,{_SHORT_INT}(?:,.*)?\z"


def _field(line: Column, i: int) -> Column:
    return F.split_part(line, F.lit(","), F.lit(i))


def with_action_fields(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add the five parsed fields and an ``action_ok`` flag to every line.

    One regular expression checks the shape of the whole line (digits where
    numbers belong, at least five fields); ``try_cast`` then enforces the 64-
    and 32-bit ranges. Fields are cut with ``split_part``, which looks for the
    comma without building an array per row.
    """
    line = F.col(line_col)
    guid, ts, duration = _typed_fields(line)
    shaped = line.rlike(LINE_SHAPE)
    parsed = lines.select(
        "*",
        F.when(shaped, guid).alias("guid"),
        _field(line, 2).alias("event_id"),
        F.when(shaped, ts).alias("ts"),
        _field(line, 4).alias("page_id"),
        F.when(shaped, duration).alias("duration"),
    )
    return parsed.withColumn("action_ok", valid_line(line))


def _typed_fields(line: Column) -> tuple[Column, Column, Column]:
    return (_field(line, 1).try_cast("bigint"), _field(line, 3).try_cast("bigint"),
            _field(line, 5).try_cast("int"))


def valid_line(line: Column) -> Column:
    """True when ``line`` is a valid action line (never null)."""
    guid, ts, duration = _typed_fields(line)
    checked = line.rlike(LINE_SHAPE) & guid.isNotNull() & ts.isNotNull() & duration.isNotNull()
    return F.coalesce(F.when(line.rlike(SAFE_LINE_SHAPE), F.lit(True)).otherwise(checked), F.lit(False))


def parse_actions(lines: DataFrame, keep: list[str] | tuple[str, ...] = ("line_id",),
                  line_col: str = "line", strict: bool = False,
                  with_event_time: bool = False) -> DataFrame:
    """Typed actions from action lines.

    ``keep`` names input columns carried along (the arrival order ``line_id``
    by default). In strict mode the job fails on the first invalid line; in the
    default lenient mode invalid lines are left out (see :func:`invalid_actions`
    for the set-aside rows). Valid lines are recognised first, so the fields
    are cut and cast once per kept line.
    """
    line = F.col(line_col)
    ok = valid_line(line)
    if strict:
        valid = lines.where(F.when(ok, F.lit(True)).otherwise(
            F.raise_error(F.concat(F.lit("invalid action line: "), F.coalesce(line, F.lit("<null>"))))))
    else:
        valid = lines.where(ok)
    guid, ts, duration = _typed_fields(line)
    cols = [*[F.col(c) for c in keep], guid.alias("guid"), _field(line, 2).alias("event_id"), ts.alias("ts")]
    if with_event_time:
        cols.append(instant(ts).alias("event_time"))
    cols += [_field(line, 4).alias("page_id"), duration.alias("duration")]
    return valid.select(*cols)


def invalid_actions(lines: DataFrame, keep: list[str] | tuple[str, ...] = ("line_id",),
                    line_col: str = "line") -> DataFrame:
    """The lines that do not parse as actions, for a quarantine output."""
    return with_action_fields(lines, line_col).where(~F.col("action_ok")).select(*keep, line_col)
