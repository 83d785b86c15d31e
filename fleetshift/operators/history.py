"""Observed history: hourly flows, route demand and supply, imbalances.

Everything here is a grouped aggregation over clean trips (partial
aggregation before the shuffle) or a join of two such aggregates on
``(period, zone)``.  The route key of a trip is a pure function of its own
zone text, so flows compute it in place instead of joining a route table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetshift.functions import keys as K
from fleetshift.operators.joins import join_small
from fleetshift.operators.trips import (
    HISTORY_END,
    HISTORY_START,
    filter_pickup_dates,
    filter_pickup_window,
    with_guarded_keys,
)


def hourly_flows(
    clean: DataFrame, start: dt.datetime = HISTORY_START, end: dt.datetime = HISTORY_END
) -> DataFrame:
    """Trips per pickup hour, drop-off hour and route over the history window.

    Hour starts and date parts are functions of the grouping keys, so they
    are derived after the aggregation rather than carried through it.
    """
    trips = with_guarded_keys(filter_pickup_window(clean, start, end))
    counted = (
        trips.select(
            K.period_key("pickup_ts").alias("pu_period"),
            K.period_key("dropoff_ts").alias("do_period"),
            "route_key",
            "pu_id",
            "do_id",
        )
        .groupBy("pu_period", "do_period", "route_key", *_apart("pu_id", "do_id"))
        .agg(
            F.max("pu_id").alias("pu_zone"),
            F.max("do_id").alias("do_zone"),
            F.count(F.lit(1)).cast("int").alias("demand"),
        )
    )
    return _with_hours(counted)


def _apart(pu: str, do: str) -> list[Column]:
    """Grouping columns that keep routes apart whose zone ids are too large for a route key."""
    return [F.when(F.col("route_key").isNull(), F.col(zone)).alias(f"_{zone}") for zone in (pu, do)]


def combine_flows(parts: DataFrame) -> DataFrame:
    """Hourly flows of all trips from the hourly flows of parts of them."""
    counted = parts.groupBy("pu_period", "do_period", "route_key", *_apart("pu_zone", "do_zone")).agg(
        F.max("pu_zone").alias("pu_zone"), F.max("do_zone").alias("do_zone"), F.sum("demand").cast("int").alias("demand")
    )
    return _with_hours(counted)


def _with_hours(counted: DataFrame) -> DataFrame:
    return counted.select(
        "pu_period",
        "do_period",
        "pu_zone",
        "do_zone",
        K.hour_start_from_period("pu_period").alias("pu_hour_start"),
        K.hour_start_from_period("do_period").alias("do_hour_start"),
        *[c.alias(n) for c, n in zip(K.period_parts("pu_period"), ["year", "month", "day", "hour"])],
        "route_key",
        "demand",
    )


def mark_observed(df: DataFrame) -> DataFrame:
    """Flag rows as observed history (constant 1), as opposed to forecast rows."""
    return df.withColumn("observed", F.lit(1))


def hourly_route_demand(flows: DataFrame) -> DataFrame:
    """Observed departures per pickup hour, zone and route; the model's input table."""
    counted = _per_route(flows, "pu", "demand")
    parts = [c.alias(n) for c, n in zip(K.period_parts("period"), ["year", "month", "day", "hour"])]
    return mark_observed(counted.select("period", "zone", "route_key", K.hour_start_from_period("period").alias("hour_start"), *parts, "demand"))


def hourly_route_supply(flows: DataFrame) -> DataFrame:
    """Observed arrivals per drop-off hour, zone and route."""
    counted = _per_route(flows, "do", "supply")
    return mark_observed(counted.select("period", "zone", "route_key", K.hour_start_from_period("period").alias("hour_start"), "supply"))


def _per_route(flows: DataFrame, end: str, measure: str) -> DataFrame:
    """Trips by the period and zone of one end of the flows (``pu`` or ``do``); calendar columns follow from the period."""
    ends = flows.select(F.col(f"{end}_period").alias("period"), F.col(f"{end}_zone").alias("zone"), "route_key", "demand")
    return ends.groupBy("period", "zone", "route_key").agg(F.sum("demand").cast("int").alias(measure))


def _route_pairs(supply: DataFrame, demand: DataFrame, keep) -> DataFrame:
    """Every inbound route of a zone-hour against every outbound one, kept where ``keep`` holds.

    The output is that product by definition, but only the values matter:
    each side is first collapsed to (value, how many routes have it), the
    collapsed sides are joined, and the kept pairs are expanded back with a
    generator.  A busy zone-hour therefore joins a handful of distinct values
    instead of hundreds of routes, and its output rows are generated after the
    shuffle.
    """
    s = supply.groupBy("period", "zone", "supply").agg(F.count(F.lit(1)).alias("s_routes"))
    d = demand.groupBy("period", "zone", "demand").agg(F.count(F.lit(1)).alias("d_routes"))
    pairs = s.join(d, ["period", "zone"]).where(keep)
    return pairs.select(
        "period",
        "zone",
        "supply",
        "demand",
        F.explode(F.sequence(F.lit(1), (F.col("s_routes") * F.col("d_routes")).cast("int"))).alias("_n"),
    ).drop("_n")


def route_oversupply(supply: DataFrame, demand: DataFrame) -> DataFrame:
    """Route pairs of a zone-hour where arrivals exceed departures."""
    return _route_pairs(supply, demand, F.col("supply") > F.col("demand")).select(
        "period", "zone", (F.col("supply") - F.col("demand")).alias("surplus"), F.lit(1).alias("observed")
    )


def route_undersupply(supply: DataFrame, demand: DataFrame) -> DataFrame:
    """Route pairs of a zone-hour where departures exceed arrivals."""
    return _route_pairs(supply, demand, F.col("supply") < F.col("demand")).select(
        "period", "zone", (F.col("demand") - F.col("supply")).alias("deficit"), F.lit(1).alias("observed")
    )


def zone_flow_totals(flows: DataFrame) -> DataFrame:
    """Departures and arrivals per (period, zone) in one pass over the flows.

    Each flow contributes a departure row at its pickup hour and zone and an
    arrival row at its drop-off hour and zone; one aggregation sums both, so
    the flows are read once and shuffled once.
    """
    sides = flows.select(
        F.explode(
            F.array(
                F.struct(
                    F.col("pu_period").alias("period"),
                    F.col("pu_zone").alias("zone"),
                    F.col("demand").cast("long").alias("dep"),
                    F.lit(0).cast("long").alias("arr"),
                ),
                F.struct(
                    F.col("do_period").alias("period"),
                    F.col("do_zone").alias("zone"),
                    F.lit(0).cast("long").alias("dep"),
                    F.col("demand").cast("long").alias("arr"),
                ),
            )
        ).alias("s")
    ).select("s.*")
    return sides.groupBy("period", "zone").agg(F.sum("dep").alias("departures"), F.sum("arr").alias("arrivals"))


def history_zone_balance(flows: DataFrame) -> DataFrame:
    """Hourly arrivals against departures per zone, where both sides exist.

    Every flow carries at least one trip, so a zone-hour has a departures
    total exactly when its departures are positive, and likewise arrivals.
    """
    totals = zone_flow_totals(flows).where((F.col("departures") > 0) & (F.col("arrivals") > 0))
    return totals.select(
        "period", "zone", "departures", "arrivals", (F.col("arrivals") - F.col("departures")).alias("imbalance")
    )


def weekday_counts(spark: SparkSession, first: dt.date, last: dt.date) -> DataFrame:
    """Number of dates from ``first`` to ``last`` on each weekday (1 = Sunday)."""
    days = spark.sql(
        f"SELECT explode(sequence(DATE'{first.isoformat()}', DATE'{last.isoformat()}', INTERVAL 1 DAY)) AS d"
    )
    return days.groupBy(F.dayofweek("d").alias("weekday")).agg(F.count(F.lit(1)).alias("dates"))


def zone_hour_profile(
    spark: SparkSession,
    clean: DataFrame,
    first: dt.date = dt.date(2017, 1, 1),
    last: dt.date = dt.date(2019, 6, 29),
) -> DataFrame:
    """Average departures per zone, weekday and hour of day, idle hours counted as zero."""
    trips = filter_pickup_dates(clean, first, last).select(
        K.guarded_zone_id("pu_zone").alias("zone"),
        F.dayofweek("pickup_ts").alias("weekday"),
        F.hour("pickup_ts").alias("hour"),
    )
    counts = trips.groupBy("zone", "weekday", "hour").agg(F.count(F.lit(1)).alias("trips"))
    # Every zone with history gets all 168 weekday-hour slots, generated per
    # zone rather than by a cross join.
    slots = (
        counts.select("zone").distinct()
        .select("zone", F.explode(F.sequence(F.lit(0), F.lit(167))).alias("slot"))
        .select("zone", (F.col("slot") / 24 + 1).cast("int").alias("weekday"), (F.col("slot") % 24).alias("hour"))
    )
    dates = weekday_counts(spark, first, last)
    return (
        slots.join(counts, ["zone", "weekday", "hour"], "left")
        .join(F.broadcast(dates), ["weekday"])
        .select(
            "zone",
            F.col("weekday").cast("int").alias("weekday"),
            F.col("hour").cast("int").alias("hour"),
            (F.coalesce(F.col("trips"), F.lit(0)) / F.col("dates")).alias("avg_departures"),
        )
    )


def borough_hourly_demand(clean: DataFrame, lookup: DataFrame) -> DataFrame:
    """Departures per borough and pickup hour in the history window."""
    trips = filter_pickup_window(clean).select(
        K.period_key("pickup_ts").alias("period"), K.guarded_zone_id("pu_zone").alias("zone_id")
    )
    # Pre-aggregate per zone before attaching the borough, so the join sees
    # one row per zone-hour instead of one per trip.
    per_zone = trips.groupBy("period", "zone_id").agg(F.count(F.lit(1)).alias("trips"))
    return (
        join_small(per_zone, lookup, ["zone_id"])
        .groupBy("period", "borough_id")
        .agg(F.sum("trips").cast("long").alias("trips"))
    )
