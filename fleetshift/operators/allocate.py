"""Nearest-first allocation of surplus vehicles to deficits.

The procedure the planners describe as two nested loops (for each deficit,
for each donor by distance, take what is needed) is one join plus one
running-sum window: for each ranked donor, ``needed`` is the deficit minus
the surplus of all better-ranked donors, and the donor gives
``min(surplus, needed)`` while that is positive.  Every deficit is handled
in parallel, partitioned by ``(period, zone)``; a partition holds at most one
row per route into the zone.

Stock is *not* reduced between recipients, so a donor may be promised more
than it has (see :func:`donor_overcommitment`).  The stock-conserving variant
is sequential within a period and runs per period with ``applyInPandas``.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetshift.operators.joins import join_small

# The grouped-map function below travels with the job, so Python workers do
# not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DEFAULT_LO = 2019070100
DEFAULT_HI = 2019070124

def donor_order() -> list:
    """Nearest donor first, unknown distances first, ties by donor id."""
    return [F.col("avg_distance").asc_nulls_first(), F.col("from_zone").asc()]


def filter_period_range(df: DataFrame, lo: int, hi: int, column: str = "period") -> DataFrame:
    """Rows whose integer period lies in ``lo..hi``; bounds are compared as integers."""
    return df.where(F.col(column).between(F.lit(lo), F.lit(hi)))


def filter_zone(df: DataFrame, zone: int, column: str = "zone", period: int | None = None) -> DataFrame:
    out = df.where(F.col(column) == F.lit(zone))
    return out if period is None else out.where(F.col("period") == F.lit(period))


def number_deficits(deficits: DataFrame, lo: int = DEFAULT_LO, hi: int = DEFAULT_HI) -> DataFrame:
    """Number the deficits in range 1..n by period, then zone.

    Rows are numbered within each period and shifted by the running count of
    earlier periods, so no step needs all deficits in one partition; only
    the per-period counts (one row per hour) are ordered globally.
    """
    within = filter_period_range(deficits, lo, hi).withColumn(
        "k", F.row_number().over(Window.partitionBy("period").orderBy("zone"))
    )
    # Counted from the same period-partitioned rows, so the exchange is reused.
    per_period = within.groupBy("period").agg(F.max("k").alias("n"))
    offsets = per_period.select(
        "period",
        F.sum("n").over(Window.orderBy("period").rowsBetween(Window.unboundedPreceding, -1)).alias("offset"),
    )
    return within.join(offsets, ["period"]).select(
        (F.coalesce(F.col("offset"), F.lit(0)) + F.col("k")).cast("int").alias("idx"),
        "period",
        "zone",
        "deficit",
    )


def donor_candidates(deficits: DataFrame, routes: DataFrame, surpluses: DataFrame) -> DataFrame:
    """Each deficit with every same-hour surplus zone that has a route to it.

    Routes count donor to recipient only; a pair listed twice appears twice.
    """
    into = routes.select(
        F.col("do_zone").alias("zone"), F.col("pu_zone").alias("from_zone"), "avg_distance"
    )
    reach = join_small(deficits.select("period", "zone", "deficit"), into, ["zone"])
    donors = surpluses.select("period", F.col("zone").alias("from_zone"), "surplus")
    return reach.join(donors, ["period", "from_zone"]).select(
        "period", "zone", "deficit", "from_zone", "avg_distance", "surplus"
    )


def donor_window() -> Window:
    return Window.partitionBy("period", "zone").orderBy(*donor_order())


def rank_donors(candidates: DataFrame) -> DataFrame:
    """Rank each deficit's donors nearest first, nulls first, ties by donor id."""
    return candidates.withColumn("rank", F.row_number().over(donor_window()).cast("int"))


def allocate_nearest(ranked: DataFrame) -> DataFrame:
    """Fill each deficit from its ranked donors until met; the last may give only part."""
    before = F.sum("surplus").over(
        Window.partitionBy("period", "zone").orderBy("rank").rowsBetween(Window.unboundedPreceding, -1)
    )
    needed = F.col("deficit") - F.coalesce(before, F.lit(0))
    return (
        ranked.withColumn("needed", needed)
        .where(F.col("needed") > 0)
        .select(
            "period",
            "zone",
            "from_zone",
            F.col("needed").cast("int").alias("needed"),
            F.least(F.col("surplus"), F.col("needed")).cast("int").alias("quantity"),
        )
    )


def allocate(deficits: DataFrame, routes: DataFrame, surpluses: DataFrame, lo: int, hi: int) -> DataFrame:
    """Number, pair, rank and allocate the deficits of a period range."""
    numbered = number_deficits(deficits, lo, hi)
    return allocate_nearest(rank_donors(donor_candidates(numbered, routes, surpluses)))


def unmet_deficits(numbered: DataFrame, allocation: DataFrame) -> DataFrame:
    """How much of each deficit the allocation covers and what stays short."""
    given = allocation.groupBy("period", "zone").agg(
        F.count(F.lit(1)).alias("donors"), F.sum("quantity").cast("long").alias("allocated")
    )
    allocated = F.coalesce(F.col("allocated"), F.lit(0).cast("long"))
    return numbered.join(given, ["period", "zone"], "left").select(
        "period",
        "zone",
        "deficit",
        F.coalesce(F.col("donors"), F.lit(0).cast("long")).alias("donors"),
        allocated.alias("allocated"),
        F.greatest(F.col("deficit") - allocated, F.lit(0).cast("long")).cast("long").alias("shortfall"),
    )


def donor_overcommitment(allocation: DataFrame, surpluses: DataFrame) -> DataFrame:
    """Donor-hours promised more than their surplus."""
    committed = allocation.groupBy("period", "from_zone").agg(
        F.sum("quantity").cast("long").alias("committed"),
        F.countDistinct("zone").alias("recipients"),
    )
    s = surpluses.select("period", F.col("zone").alias("from_zone"), "surplus")
    return (
        committed.join(s, ["period", "from_zone"])
        .where(F.col("committed") > F.col("surplus"))
        .select(
            "period",
            "from_zone",
            "surplus",
            "committed",
            "recipients",
            (F.col("committed") - F.col("surplus")).cast("long").alias("excess"),
        )
    )


STOCK_SCHEMA = "period int, zone int, from_zone int, needed int, quantity int"


def _conserve_period(pdf: pd.DataFrame) -> pd.DataFrame:
    """Sequential greedy for one period: deficits by zone, donors by rank, stock used up."""
    pdf = pdf.sort_values(["zone", "rank"], kind="mergesort")
    stock: dict[int, int] = {}
    out_zone, out_from, out_needed, out_qty = [], [], [], []
    zones = pdf["zone"].to_numpy()
    donors = pdf["from_zone"].to_numpy()
    deficits = pdf["deficit"].to_numpy()
    surplus = pdf["surplus"].to_numpy()
    current, still = None, 0
    for i in range(len(pdf)):
        z = int(zones[i])
        if z != current:
            current, still = z, int(deficits[i])
        if still <= 0:
            continue
        d = int(donors[i])
        left = stock.get(d, int(surplus[i]))
        take = min(left, still)
        if take > 0:
            out_zone.append(z)
            out_from.append(d)
            out_needed.append(still)
            out_qty.append(take)
            stock[d] = left - take
            still -= take
        else:
            stock[d] = left
    period = int(pdf["period"].iloc[0]) if len(pdf) else 0
    return pd.DataFrame(
        {
            "period": np.full(len(out_zone), period, dtype="int32"),
            "zone": np.array(out_zone, dtype="int32"),
            "from_zone": np.array(out_from, dtype="int32"),
            "needed": np.array(out_needed, dtype="int32"),
            "quantity": np.array(out_qty, dtype="int32"),
        }
    )


def stock_conserving_allocation(ranked: DataFrame) -> DataFrame:
    """Nearest-first allocation in which each donor's surplus is used up across recipients.

    Periods are independent, so each is one group; a group holds at most
    one row per route into a deficit zone of that hour, a size set by the
    route table rather than by trip volume.
    """
    cols = ranked.select("period", "zone", "deficit", "from_zone", "surplus", "rank")
    return cols.groupBy("period").applyInPandas(_conserve_period, STOCK_SCHEMA)


def deficit_coverage_by_zone(unmet: DataFrame) -> DataFrame:
    """Per receiving zone over a range: short hours, total deficit, vehicles allocated and coverage.

    Shows which zones the nearest-first rule leaves short again and again,
    the input for moving standing stock rather than dispatching hourly.
    """
    return unmet.groupBy("zone").agg(
        F.count(F.lit(1)).alias("deficit_hours"),
        F.sum("deficit").cast("long").alias("total_deficit"),
        F.sum("allocated").cast("long").alias("allocated"),
        F.sum("shortfall").cast("long").alias("shortfall"),
        F.sum(F.when(F.col("shortfall") > 0, 1).otherwise(0)).cast("long").alias("hours_short"),
    ).select(
        "zone",
        "deficit_hours",
        "hours_short",
        "total_deficit",
        "allocated",
        "shortfall",
        F.when(F.col("total_deficit") > 0, F.col("allocated") / F.col("total_deficit")).alias("coverage"),
    )
