"""Hourly deployment summary and dispatch schedule."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetshift.functions import keys as K
from fleetshift.operators.joins import join_small


def order_report(df: DataFrame, keys: list[str]) -> DataFrame:
    """Sort a report ascending by its keys, unknown values first."""
    return df.orderBy(*[F.col(k).asc_nulls_first() for k in keys])


def deployment_summary(
    stored_demand: DataFrame,
    deficits: DataFrame,
    surpluses: DataFrame,
    orders: DataFrame,
    zone: int | None = None,
) -> DataFrame:
    """Per stored zone-demand row: demand, deficit, surplus and vehicles ordered in.

    Orders are summed per (period, zone) before joining, so every output row
    meets at most one row from each side and nothing is counted twice.
    """
    d = stored_demand
    o = orders.select(F.col("fcst_period").alias("period"), F.col("fcst_zone").alias("zone"), "quantity")
    if zone is not None:
        d = d.where(F.col("zone") == F.lit(zone))
        o = o.where(F.col("zone") == F.lit(zone))
    ordered = o.groupBy("period", "zone").agg(F.sum("quantity").alias("suggested_deployment"))
    out = (
        d.join(deficits.select("period", "zone", "deficit"), ["period", "zone"], "left")
        .join(surpluses.select("period", "zone", "surplus"), ["period", "zone"], "left")
        .join(ordered, ["period", "zone"], "left")
        .select(
            "period",
            "zone",
            K.zero_if_null("demand").cast("int").alias("demand"),
            K.zero_if_null("deficit").cast("int").alias("deficit"),
            K.zero_if_null("surplus").cast("int").alias("surplus"),
            K.zero_if_null("suggested_deployment").cast("int").alias("suggested_deployment"),
        )
    )
    if zone is not None:
        return order_report(out.drop("zone"), ["period"])
    return out


def deployment_schedule(
    orders: DataFrame,
    deficits: DataFrame,
    routes: DataFrame,
    zone: int | None = None,
    donor_to_recipient: bool = False,
) -> DataFrame:
    """Which zones send how many vehicles into each short zone-hour, with a distance.

    By default the distance is that of the route from the receiving zone to
    the donor, and orders without such a route drop out.  With
    ``donor_to_recipient`` the route ranked by the allocation is used and an
    order without one keeps a null distance.
    """
    o = orders.select(
        F.col("fcst_period").alias("period"), F.col("fcst_zone").alias("zone"), "from_zone", "quantity"
    )
    d = deficits.select("period", "zone", "deficit")
    if zone is not None:
        o = o.where(F.col("zone") == F.lit(zone))
        d = d.where(F.col("zone") == F.lit(zone))
    short = o.join(d, ["period", "zone"])
    if donor_to_recipient:
        r = routes.select(F.col("pu_zone").alias("from_zone"), F.col("do_zone").alias("zone"), "avg_distance")
        how = "left"
    else:
        r = routes.select(F.col("pu_zone").alias("zone"), F.col("do_zone").alias("from_zone"), "avg_distance")
        how = "inner"
    out = join_small(short, r, ["zone", "from_zone"], how).select(
        "period", "zone", "deficit", "quantity", "from_zone", "avg_distance"
    )
    if zone is not None:
        return order_report(out.drop("zone"), ["period", "avg_distance"])
    return out


def order_changes(standing: DataFrame, new: DataFrame) -> DataFrame:
    """Vehicles per (period, receiving zone, sending zone) on either side, where the totals differ."""
    keys = [F.col("fcst_period").alias("period"), F.col("fcst_zone").alias("zone"), "from_zone"]
    none = F.lit(0).cast("long")
    sides = standing.select(*keys, F.col("quantity").cast("long").alias("old"), none.alias("new")).unionByName(
        new.select(*keys, none.alias("old"), F.col("quantity").cast("long").alias("new"))
    )
    totals = sides.groupBy("period", "zone", "from_zone").agg(
        F.sum("old").alias("standing_quantity"), F.sum("new").alias("new_quantity")
    )
    return totals.withColumn("change", F.col("new_quantity") - F.col("standing_quantity")).where("change != 0")
