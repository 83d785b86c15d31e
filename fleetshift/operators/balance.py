"""Forecast balance: flows, departures and arrivals per zone-hour, surplus and deficit.

Forecast values carry at most three decimals, so sums and differences are
done in ``decimal(38,3)`` and are exact; they are returned as doubles and
truncated toward zero only when stored as integers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetshift.functions import keys as K
from fleetshift.operators.joins import join_small


def forecast_flows(forecast: DataFrame, routes: DataFrame) -> DataFrame:
    """Forecast departures per route and hour as flows between two zones.

    The route key is decoded into its zone pair and joined to every route row
    of that pair; unknown routes drop out.  Trips leave at minute 0 and arrive
    ``avg_minutes`` later, so a route of an hour or more arrives in a later
    period.
    """
    origin, destination = K.split_route_key("route_key")
    f = forecast.select(
        origin.alias("pu_zone"),
        destination.alias("do_zone"),
        F.col("fcst_year").alias("year"),
        F.col("fcst_month").alias("month"),
        F.col("fcst_day").alias("day"),
        F.col("fcst_hour").alias("hour"),
        "route_key",
        "demand",
    )
    r = routes.select("pu_zone", "do_zone", "avg_minutes")
    flows = join_small(f, r, ["pu_zone", "do_zone"])
    start = K.hour_start_from_parts("year", "month", "day", "hour")
    return (
        flows.withColumn("pu_hour_start", start)
        .withColumn("arrival_ts", K.add_minutes("pu_hour_start", "avg_minutes"))
        .select(
            K.period_key("pu_hour_start").alias("pu_period"),
            K.period_key("arrival_ts").alias("do_period"),
            "pu_hour_start",
            "arrival_ts",
            "pu_zone",
            "do_zone",
            "year",
            "month",
            "day",
            "hour",
            "route_key",
            "demand",
        )
    )


def zone_demand_exact(flows: DataFrame) -> DataFrame:
    """Departures per (period, zone) as an exact decimal."""
    return flows.groupBy(F.col("pu_period").alias("period"), F.col("pu_zone").alias("zone")).agg(
        F.sum(K.to_decimal3("demand")).alias("demand")
    )


def zone_supply_exact(flows: DataFrame) -> DataFrame:
    """Arrivals per (period, zone) as an exact decimal; unknown arrivals group under a null period."""
    return flows.groupBy(F.col("do_period").alias("period"), F.col("do_zone").alias("zone")).agg(
        F.sum(K.to_decimal3("demand")).alias("supply")
    )


def as_double(df: DataFrame, column: str) -> DataFrame:
    return df.withColumn(column, F.col(column).cast("double"))


def hourly_zone_demand(flows: DataFrame) -> DataFrame:
    return as_double(zone_demand_exact(flows), "demand")


def hourly_zone_supply(flows: DataFrame) -> DataFrame:
    return as_double(zone_supply_exact(flows), "supply")


def paired(supply: DataFrame, demand: DataFrame) -> DataFrame:
    """Zone-hours with both an arrival and a departure total.

    Equality on both keys never matches a null period or zone, so a missing
    or unknown side gives no row.
    """
    return supply.join(demand, ["period", "zone"])


def oversupply_of(pairs: DataFrame) -> DataFrame:
    return pairs.where(F.col("supply") > F.col("demand")).select(
        "period", "zone", K.truncate_int(F.col("supply") - F.col("demand")).alias("surplus")
    )


def undersupply_of(pairs: DataFrame) -> DataFrame:
    return pairs.where(F.col("supply") < F.col("demand")).select(
        "period", "zone", K.truncate_int(F.col("demand") - F.col("supply")).alias("deficit")
    )


def zone_oversupply(supply: DataFrame, demand: DataFrame) -> DataFrame:
    """Zones expected to receive more vehicles than leave; surplus truncated to int."""
    return oversupply_of(paired(supply, demand))


def zone_undersupply(supply: DataFrame, demand: DataFrame) -> DataFrame:
    """Zones expected to lose more vehicles than arrive; deficit truncated to int."""
    return undersupply_of(paired(supply, demand))


def zero_filled_zone_balance(supply: DataFrame, demand: DataFrame) -> DataFrame:
    """Balance per zone-hour with a missing side counted as zero."""
    d = demand.where(F.col("period").isNotNull())
    s = supply.where(F.col("period").isNotNull())
    both = d.join(s, ["period", "zone"], "full_outer")
    dem = F.coalesce(F.col("demand"), F.lit(0).cast("decimal(38,3)"))
    sup = F.coalesce(F.col("supply"), F.lit(0).cast("decimal(38,3)"))
    return both.select(
        "period",
        "zone",
        dem.cast("double").alias("demand"),
        sup.cast("double").alias("supply"),
        F.when(sup > dem, K.truncate_int(sup - dem)).otherwise(F.lit(0)).alias("surplus"),
        F.when(dem > sup, K.truncate_int(dem - sup)).otherwise(F.lit(0)).alias("deficit"),
    )


class ForecastBalance:
    """Flows, zone totals and imbalances of one forecast against one route table."""

    def __init__(self, forecast: DataFrame, routes: DataFrame):
        self.flows = forecast_flows(forecast, routes)
        self.demand = zone_demand_exact(self.flows)
        self.supply = zone_supply_exact(self.flows)
        # One pairing serves both sides, so surpluses and deficits share it.
        self.pairs = paired(self.supply, self.demand)

    @property
    def surpluses(self) -> DataFrame:
        return oversupply_of(self.pairs)

    @property
    def deficits(self) -> DataFrame:
        return undersupply_of(self.pairs)

    @property
    def stored_demand(self) -> DataFrame:
        return self.demand.select("period", "zone", K.truncate_int("demand").alias("demand"))
