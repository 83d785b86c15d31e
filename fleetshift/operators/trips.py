"""Raw trip records: projection, cleaning, quarantine and time windows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetshift.functions import keys as K

TRIP_COLUMNS = ["pickup_ts", "dropoff_ts", "distance", "pu_zone", "do_zone"]

# The observed history used to plan: pickups from the start of 2017 up to
# and including midnight starting 30 June 2019.
HISTORY_START = dt.datetime(2017, 1, 1, 0, 0, 0)
HISTORY_END = dt.datetime(2019, 6, 30, 0, 0, 0)


def reject_rules() -> list[tuple[str, Column]]:
    """The cleaning rules in the order they are checked; the first failure names the reason."""
    return [
        ("pickup_missing", F.col("pickup_ts").isNull()),
        ("dropoff_missing", F.col("dropoff_ts").isNull()),
        ("pu_zone_missing", F.col("pu_zone").isNull()),
        ("do_zone_missing", F.col("do_zone").isNull()),
        ("distance_missing", F.col("distance").isNull()),
        ("distance_not_positive", ~(F.col("distance") > 0) | F.isnan("distance")),
    ]


def project_trips(raw: DataFrame) -> DataFrame:
    """Keep and type the five columns planning needs."""
    return raw.select(
        F.col("pickup_ts").cast("timestamp_ntz").alias("pickup_ts"),
        F.col("dropoff_ts").cast("timestamp_ntz").alias("dropoff_ts"),
        F.col("distance").cast("double").alias("distance"),
        F.col("pu_zone").cast("string").alias("pu_zone"),
        F.col("do_zone").cast("string").alias("do_zone"),
    )


def is_clean() -> Column:
    """Both times and both zones present and a positive, non-NaN distance.

    ``NaN > 0`` is true in Spark, so NaN is rejected explicitly.  A drop-off
    before its pickup is kept, and empty zone text is not missing.
    """
    return (
        F.col("pickup_ts").isNotNull()
        & F.col("dropoff_ts").isNotNull()
        & F.col("pu_zone").isNotNull()
        & F.col("do_zone").isNotNull()
        & F.col("distance").isNotNull()
        & (F.col("distance") > 0)
        & ~F.isnan("distance")
    )


def clean_trips(raw: DataFrame) -> DataFrame:
    """Clean trips with the five planning columns, repeated rows kept."""
    return project_trips(raw.where(is_clean()))


def reject_reason() -> Column:
    reason = F.lit(None).cast("string")
    for name, failed in reversed(reject_rules()):
        reason = F.when(failed, F.lit(name)).otherwise(reason)
    return reason


def trip_rejects(raw: DataFrame) -> DataFrame:
    """Raw rows the cleaning rule drops, with the first rule each one fails."""
    return raw.where(~is_clean()).withColumn("reason", reject_reason())


def filter_pickup_window(
    trips: DataFrame, start: dt.datetime | str = HISTORY_START, end: dt.datetime | str = HISTORY_END
) -> DataFrame:
    """Trips whose pickup lies in ``[start, end]``, both bounds inclusive.

    A bound may be a day as text, such as ``30 JUN 2019``, which means its midnight.
    Where trips are stored by ``pickup_month``, folders outside the window are not read.
    """
    lo, hi = (K.parse_day(F.lit(t)) if isinstance(t, str) else K.wall_clock(t) for t in (start, end))
    within = F.col("pickup_ts").between(lo, hi)
    if "pickup_month" in trips.columns:
        month = lambda t: F.year(t) * 100 + F.month(t)
        within &= F.col("pickup_month").between(month(lo), month(hi))
    return trips.where(within)


def filter_pickup_dates(trips: DataFrame, first: dt.date, last: dt.date, time: str = "pickup_ts") -> DataFrame:
    """Trips picked up on a date from ``first`` to ``last`` inclusive."""
    lo = dt.datetime.combine(first, dt.time())
    hi = dt.datetime.combine(last + dt.timedelta(days=1), dt.time())
    return trips.where(
        (F.col(time) >= K.wall_clock(lo))
        & (F.col(time) < K.wall_clock(hi))
    )


def with_guarded_keys(trips: DataFrame) -> DataFrame:
    """Add guarded integer zone ids and the route key they give."""
    return (
        trips.withColumn("pu_id", K.guarded_zone_id("pu_zone"))
        .withColumn("do_id", K.guarded_zone_id("do_zone"))
        .withColumn("route_key", K.route_key("pu_id", "do_id"))
    )


def row_count(df: DataFrame) -> int:
    return df.count()


def preview(df: DataFrame, n: int = 10, order_by: list[str] | None = None) -> DataFrame:
    """Any ``n`` rows, or the first ``n`` under ``order_by``."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)
