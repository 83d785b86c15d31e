"""The deployment procedure: refresh balances, allocate, replace a period range of orders.

Balances are stored for all periods before the range is applied, so a
departure before ``lo`` still adds supply inside the range.  The allocation
reads the stored integer tables back, which also cuts the lineage of the
forecast plan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetshift.operators.allocate import DEFAULT_HI, DEFAULT_LO, allocate
from fleetshift.operators.balance import ForecastBalance
from fleetshift.sources.storage import Warehouse, by_day, typed
from fleetshift.sources.tables import ORDERS_SCHEMA

ZONE_DEMAND_SCHEMA = T.StructType(
    [T.StructField("period", T.IntegerType()), T.StructField("zone", T.IntegerType()), T.StructField("demand", T.IntegerType())]
)
SURPLUS_SCHEMA = T.StructType(
    [T.StructField("period", T.IntegerType()), T.StructField("zone", T.IntegerType()), T.StructField("surplus", T.IntegerType())]
)
DEFICIT_SCHEMA = T.StructType(
    [T.StructField("period", T.IntegerType()), T.StructField("zone", T.IntegerType()), T.StructField("deficit", T.IntegerType())]
)

ZONE_DEMAND_TABLE = "zone_demand"
SURPLUS_TABLE = "zone_surplus"
DEFICIT_TABLE = "zone_deficit"
ORDERS_TABLE = "deploy_orders"


@dataclass
class Balances:
    demand: DataFrame
    surpluses: DataFrame
    deficits: DataFrame


def refresh_balance_tables(wh: Warehouse, forecast: DataFrame, routes: DataFrame) -> Balances:
    """Replace the three integer balance tables whole, from the forecast, for all periods."""
    for name, schema in (
        (ZONE_DEMAND_TABLE, ZONE_DEMAND_SCHEMA),
        (SURPLUS_TABLE, SURPLUS_SCHEMA),
        (DEFICIT_TABLE, DEFICIT_SCHEMA),
    ):
        wh.ensure(name, schema)
    fb = ForecastBalance(forecast, routes)
    return Balances(
        demand=wh.refresh(fb.stored_demand, ZONE_DEMAND_TABLE, ZONE_DEMAND_SCHEMA),
        surpluses=wh.refresh(fb.surpluses, SURPLUS_TABLE, SURPLUS_SCHEMA),
        deficits=wh.refresh(fb.deficits, DEFICIT_TABLE, DEFICIT_SCHEMA),
    )


def stored_balances(wh: Warehouse) -> Balances | None:
    """The balance tables as the last refresh left them, or nothing if one is missing."""
    names = (ZONE_DEMAND_TABLE, SURPLUS_TABLE, DEFICIT_TABLE)
    return Balances(*map(wh.read, names)) if all(map(wh.exists, names)) else None


def plan_orders(
    forecast: DataFrame, routes: DataFrame, standing: DataFrame, lo: int = DEFAULT_LO, hi: int = DEFAULT_HI
) -> tuple[Balances, DataFrame]:
    """The balances and the orders table that the procedure would leave, without storing either."""
    fb = ForecastBalance(forecast, routes)
    b = Balances(
        demand=typed(fb.stored_demand, ZONE_DEMAND_SCHEMA),
        surpluses=typed(fb.surpluses, SURPLUS_SCHEMA).checkpoint(),
        deficits=typed(fb.deficits, DEFICIT_SCHEMA).checkpoint(),
    )
    new = typed(orders_from_allocation(allocate(b.deficits, routes, b.surpluses, lo, hi)), ORDERS_SCHEMA)
    kept = typed(standing, ORDERS_SCHEMA).where(~F.col("fcst_period").between(lo, hi))
    return b, kept.unionByName(new).checkpoint()


def orders_from_allocation(allocation: DataFrame) -> DataFrame:
    return allocation.select(
        F.col("period").alias("fcst_period"),
        F.col("zone").alias("fcst_zone"),
        "from_zone",
        "quantity",
    )


def make_deploy_orders(
    wh: Warehouse,
    forecast: DataFrame,
    routes: DataFrame,
    lo: int = DEFAULT_LO,
    hi: int = DEFAULT_HI,
) -> DataFrame:
    """Refresh the balances, run the procedure for ``lo..hi`` and return the whole orders table after it.

    A rerun with the same inputs publishes the same rows.
    """
    b = refresh_balance_tables(wh, forecast, routes)
    allocation = allocate(b.deficits, routes, b.surpluses, lo, hi)
    return wh.replace_range(ORDERS_TABLE, orders_from_allocation(allocation), "fcst_period", lo, hi, ORDERS_SCHEMA)


def seed_orders(wh: Warehouse, standing: DataFrame) -> DataFrame:
    """Start the orders table, which is stored by day, from standing orders of an earlier run."""
    wh.read_partitioned(ORDERS_TABLE, ORDERS_SCHEMA, "day")
    wh.replace_partitions(ORDERS_TABLE, by_day(typed(standing, ORDERS_SCHEMA), "fcst_period").hint("rebalance", "day"), "day", wh.partitions(ORDERS_TABLE))
    return stored_orders(wh)


def stored_orders(wh: Warehouse) -> DataFrame:
    return wh.read_partitioned(ORDERS_TABLE, ORDERS_SCHEMA, "day").drop("day")


def day_ranges(first_day: int, days: int) -> list[tuple[int, int]]:
    """``(D00, D23)`` period bounds for consecutive days starting at ``yyyyMMdd``."""
    import datetime as dt

    d0 = dt.datetime.strptime(str(first_day), "%Y%m%d").date()
    out = []
    for i in range(days):
        d = int((d0 + dt.timedelta(days=i)).strftime("%Y%m%d"))
        out.append((d * 100, d * 100 + 23))
    return out


def daily_deploy_orders(
    wh: Warehouse, forecast: DataFrame, routes: DataFrame, first_day: int, days: int
) -> DataFrame:
    """Run the whole procedure once per day in date order, each run replacing only its day."""
    out = None
    for lo, hi in day_ranges(first_day, days):
        out = make_deploy_orders(wh, forecast, routes, lo, hi)
    return out if out is not None else stored_orders(wh)
