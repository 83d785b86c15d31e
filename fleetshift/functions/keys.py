"""Scalar column expressions shared by every job.

All but ``without_accents``, which serves small lookup tables, are native Spark
expressions, so they stay inside whole-stage code generation.

Vocabulary: a *period* is the integer ``yyyyMMddHH`` of an hour, its *hour
start* is the wall-clock timestamp of minute 0, and a *route key* is
``1000000 + 1000 * pickup_zone + dropoff_zone``.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

ROUTE_KEY_BASE = 1000000
ZONE_FACTOR = 1000

# A zone id given as text passes when, without surrounding blanks, it is an
# optional sign followed by ASCII digits.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"

# Case-, accent- and trailing-blank-insensitive collation for names.
INSENSITIVE_COLLATION = "UNICODE_CI_AI_RTRIM"


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


@F.pandas_udf(T.StringType())
def without_accents(names: pd.Series) -> pd.Series:
    """Text without combining marks, ``ø`` as ``o``."""
    apart = names.str.normalize("NFD").str.replace("ø", "o")
    return apart.map(lambda name: "".join(c for c in name if not unicodedata.combining(c)), na_action="ignore")


def wall_clock(t) -> Column:
    """A wall-clock timestamp literal, built from text so no time zone touches it."""
    return F.lit(t.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def date_parts(ts: Column | str) -> tuple[Column, Column, Column, Column]:
    """Year, month, day and hour of a timestamp."""
    t = col(ts)
    return F.year(t), F.month(t), F.dayofmonth(t), F.hour(t)


def period_from_parts(y, m, d, h) -> Column:
    """``year*1000000 + month*10000 + day*100 + hour`` as an int."""
    return (col(y) * 1000000 + col(m) * 10000 + col(d) * 100 + col(h)).cast("int")


def period_key(ts: Column | str) -> Column:
    """The integer period of a timestamp; null stays null."""
    return period_from_parts(*date_parts(ts))


def period_parts(period: Column | str) -> tuple[Column, Column, Column, Column]:
    """Year, month, day and hour encoded in an integer period."""
    p = col(period)

    def digits(div: int, mod: int | None) -> Column:
        q = F.floor(p / F.lit(div)).cast("int")
        return (q % mod).cast("int") if mod else q

    return digits(1000000, None), digits(10000, 100), digits(100, 100), digits(1, 100)


def hour_start_from_period(period: Column | str) -> Column:
    """Hour start of an integer period, without touching any timestamp."""
    return hour_start_from_parts(*period_parts(period))


def hour_start_from_parts(y, m, d, h) -> Column:
    """Wall-clock hour start from date parts; an impossible date gives null."""
    return F.try_make_timestamp_ntz(col(y), col(m), col(d), col(h), F.lit(0), F.lit(0))


def hour_start(ts: Column | str) -> Column:
    """Floor a wall-clock timestamp to its hour.

    Built from parts rather than ``date_trunc`` so the result never passes
    through the session time zone.
    """
    return hour_start_from_parts(*date_parts(ts))


def add_minutes(ts: Column | str, minutes: Column | str) -> Column:
    """Add whole minutes; a fractional count is truncated; null gives null."""
    return F.timestamp_add("MINUTE", col(minutes).cast("int"), col(ts))


def guarded_zone_id(text: Column | str) -> Column:
    """Zone text as an int, or 0 when it is not a plain integer.

    Surrounding blanks are ignored; ``'007'`` is 7, while ``'N/A'``, ``''``
    and ``'1.5'`` are 0.  A null text stays null.
    """
    t = F.trim(col(text))
    return F.when(col(text).isNull(), F.lit(None).cast("int")).otherwise(
        F.when(t.rlike(INTEGER_TEXT), F.coalesce(t.try_cast("int"), F.lit(0))).otherwise(F.lit(0))
    )


def strict_zone_id(text: Column | str) -> Column:
    """Zone text as an int; any text that is not a plain integer fails the job."""
    t = F.trim(col(text))
    return F.when(col(text).isNull(), F.lit(None).cast("int")).when(
        t.rlike(INTEGER_TEXT), t.cast("int")
    ).otherwise(
        F.raise_error(F.concat(F.lit("zone id is not an integer: '"), col(text), F.lit("'"))).cast("int")
    )


def route_key(pu: Column | str, do: Column | str) -> Column:
    """``1000000 + 1000 * pu + do``; null where zone ids are so large that no int holds it."""
    return (F.lit(ROUTE_KEY_BASE) + col(pu).cast("long") * ZONE_FACTOR + col(do)).try_cast("int")


def split_route_key(key: Column | str) -> tuple[Column, Column]:
    """Origin and destination zones of a route key (integer division and remainder)."""
    offset = (col(key) - F.lit(ROUTE_KEY_BASE)).cast("int")
    remainder = offset % ZONE_FACTOR
    return ((offset - remainder) / ZONE_FACTOR).cast("int"), remainder.cast("int")


def whole_seconds_between(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from ``start`` to ``end`` (fraction dropped), counted on the wall clock.

    Subtracting two wall-clock timestamps gives an interval with no time zone
    involved; ``timestamp_diff`` would pass through the session zone and
    miscount a time that falls in a daylight-saving gap.
    """
    d = col(end) - col(start)

    def unit(name: str) -> Column:
        return F.extract(F.lit(name), d)

    return (unit("DAY").cast("long") * 86400 + unit("HOUR") * 3600 + unit("MINUTE") * 60 + F.floor(unit("SECOND"))).cast("long")


def zero_if_null(x: Column | str) -> Column:
    return F.coalesce(col(x), F.lit(0))


def integer_avg(x: Column | str) -> Column:
    """Average of integers truncated toward zero, as integer tables report it."""
    return (F.sum(col(x)) / F.count(col(x))).cast("long")


def insensitive(text: Column | str) -> Column:
    """Text under a collation that ignores case, accents and trailing blanks."""
    return F.collate(col(text), INSENSITIVE_COLLATION)


def plain_key(text: Column | str) -> Column:
    """Lower-case text without trailing blanks or accents: ``'Île Verte '`` -> ``'ile verte'``.

    Meant for lookup tables: letters are taken apart in Python.
    """
    return without_accents(F.lower(F.rtrim(col(text))))


def text_group_key(text: Column | str) -> Column:
    """Grouping key for zone text that ignores case and trailing blanks only."""
    return F.lower(F.rtrim(col(text)))


def parse_day(text: Column | str) -> Column:
    """Reads a literal such as ``30 JUN 2019`` as midnight."""
    return F.to_timestamp_ntz(col(text), F.lit("d MMM yyyy"))


def exact_sum(x: Column | str, scale: int = 12) -> Column:
    """Sum of doubles carried out in decimal so the result is independent of order."""
    return F.sum(col(x).cast(f"decimal(38,{scale})"))


def exact_mean(x: Column | str, scale: int = 12) -> Column:
    """Mean computed from an exact decimal sum, then rounded to double.

    Values from 1e15 on, infinity included, are summed as doubles, since a decimal may not hold them.
    """
    x = col(x)
    fits = F.abs(x) < 1e15
    parts = (exact_sum(F.when(fits, x), scale).cast("double"), F.sum(F.when(~fits, x)))
    total = sum(F.coalesce(p, F.lit(0.0)) for p in parts)
    return F.when(F.count(x) > 0, total / F.count(x))


def to_decimal3(x: Column | str) -> Column:
    """A value with at most three decimals, held exactly."""
    return col(x).cast("decimal(38,3)")


def truncate_int(x: Column | str) -> Column:
    """Truncate toward zero to an int."""
    return col(x).cast("int")
