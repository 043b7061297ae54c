"""Column expressions used across the jobs.

Everything here returns a built-in Spark ``Column``: the expressions stay in
the JVM, inside whole-stage code generation, and never fail on dirty input
(Spark's ANSI mode would otherwise throw on bad casts and out-of-range
indexes).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# A session time of day as the races feed writes it.
TIME_OF_DAY_PATTERN = r"^([01][0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9])$"
# A lap or session time, M:SS.mmm with one or two minute digits.
LAP_TIME_PATTERN = r"^([0-9]{1,2}):([0-5][0-9])\.([0-9]{3})$"
# An integer written in decimal digits, optionally signed.
INTEGER_PATTERN = r"^\s*[+-]?[0-9]+\s*$"


def concat_strings(parts: Sequence[Column], sep: str) -> Column:
    """Join parts with ``sep``; NULL when any part is NULL (unlike concat_ws)."""
    pieces: list[Column] = []
    for i, part in enumerate(parts):
        if i:
            pieces.append(F.lit(sep))
        pieces.append(part)
    return F.concat(*pieces)


def to_int_or_null(text: Column) -> Column:
    """Read decimal text as INT; '\\N', empty, non-numeric or too large text gives NULL."""
    return F.when(text.rlike(INTEGER_PATTERN), F.trim(text).try_cast("int"))


def combine_date_time(date: Column, time_of_day: Column) -> Column:
    """The UTC timestamp of a DATE and an ``HH:mm:ss`` text; NULL when the time is not valid."""
    parts = F.regexp_extract_all(time_of_day, F.lit(r"([0-9]{2})"), 1)
    return F.when(
        time_of_day.rlike(TIME_OF_DAY_PATTERN) & date.isNotNull(),
        F.make_timestamp(
            F.year(date),
            F.month(date),
            F.dayofmonth(date),
            F.get(parts, 0).cast("int"),
            F.get(parts, 1).cast("int"),
            F.get(parts, 2).cast("decimal(8,6)"),
            F.lit("UTC"),
        ),
    )


def lap_time_ms(text: Column) -> Column:
    """Milliseconds of an ``M:SS.mmm`` text; any other text or NULL gives NULL."""
    minutes = F.regexp_extract(text, LAP_TIME_PATTERN, 1)
    seconds = F.regexp_extract(text, LAP_TIME_PATTERN, 2)
    millis = F.regexp_extract(text, LAP_TIME_PATTERN, 3)
    return F.when(
        text.rlike(LAP_TIME_PATTERN),
        minutes.cast("int") * 60000 + seconds.cast("int") * 1000 + millis.cast("int"),
    )


def split_token(text: Column, sep: str, index: int) -> Column:
    """Zero-based token of ``text`` split on ``sep`` literally; NULL when missing."""
    import re

    return F.get(F.split(text, re.escape(sep), -1), F.lit(index))


def position_score(position: Column, base: int = 11) -> Column:
    """Era-comparable score of a finishing place: ``base - position``."""
    return F.lit(base) - position


def audit_timestamp(now=None) -> Column:
    """The load time: a fixed clock when given, else the query start time."""
    if now is None:
        return F.current_timestamp()
    return F.lit(now).cast("timestamp")


def format_date(date: Column, pattern: str = "dd-MM-yyyy") -> Column:
    return F.date_format(date, pattern)


def add_days(date: Column, days: int) -> Column:
    return F.date_add(date, days)


def any_null(columns: Sequence[str]) -> Column:
    """True when any of the named columns is NULL."""
    cond = F.lit(False)
    for c in columns:
        cond = cond | F.col(c).isNull()
    return cond
