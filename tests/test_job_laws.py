"""Laws for the jobs whose result SQL cannot state exactly, checked by brute force on the given tables."""

import os

import pytest
from pyspark.sql import functions as F

from fleetshift.functions import keys as K
from fleetshift.operators.trips import clean_trips, with_guarded_keys
from fleetshift.plans import jobs
from fleetshift.sources.tables import read_table, read_trips


@pytest.fixture(scope="module")
def root(data_root):
    return os.path.join(data_root, "sf0.01")


def test_median_rank_error_within_bound(spark, root):
    med = jobs.approx_route_distance_median(spark, root)
    trips = with_guarded_keys(clean_trips(read_trips(spark, root))).select("route_key", "distance")
    # Ranks of the returned value among the route's distances: any tie position counts.
    ranked = trips.join(med, ["route_key"]).groupBy("route_key", "trips", "median_distance").agg(
        F.sum(F.when(F.col("distance") < F.col("median_distance"), 1).otherwise(0)).alias("below"),
        F.sum(F.when(F.col("distance") <= F.col("median_distance"), 1).otherwise(0)).alias("upto"),
        F.count(F.lit(1)).alias("n"),
    )
    bad = ranked.where(
        (F.col("n") != F.col("trips"))
        | (F.col("upto") < F.col("trips") / 2 - (F.col("trips") * 0.01 + 1))
        | (F.col("below") + 1 > F.col("trips") / 2 + (F.col("trips") * 0.01 + 1))
    )
    assert bad.count() == 0
    assert med.count() == trips.select("route_key").distinct().count()


def test_active_routes_within_five_percent(spark, root):
    approx = jobs.approx_active_routes_per_hour(spark, root)
    exact = (
        with_guarded_keys(jobs.trips_in_window(spark, root))
        .groupBy(K.period_key("pickup_ts").alias("period"))
        .agg(F.countDistinct("route_key").alias("exact"))
    )
    joined = exact.join(approx, ["period"], "full_outer")
    assert joined.where(F.col("exact").isNull() | F.col("active_routes").isNull()).count() == 0
    assert joined.where(F.abs(F.col("active_routes") - F.col("exact")) > 0.05 * F.col("exact")).count() == 0


def test_top_pickup_zones_thresholds(spark, root):
    top = {r.zone: r.approx_trips for r in jobs.approx_top_pickup_zones(spark, root).collect()}
    counts = {
        r.zone: r.n
        for r in clean_trips(read_trips(spark, root))
        .groupBy(K.guarded_zone_id("pu_zone").alias("zone"))
        .agg(F.count(F.lit(1)).alias("n"))
        .collect()
    }
    total = sum(counts.values())
    assert all(z in top for z, n in counts.items() if n >= 0.02 * total)
    assert all(counts[z] >= 0.01 * total and abs(top[z] - counts[z]) <= 0.001 * total for z in top)


def test_stock_conserving_laws(spark, root):
    alloc = jobs.stock_conserving_allocation(spark, root)
    fb_surplus = jobs.zone_oversupply(spark, root).select("period", F.col("zone").alias("from_zone"), "surplus")
    given = alloc.groupBy("period", "from_zone").agg(F.sum("quantity").alias("q")).join(fb_surplus, ["period", "from_zone"])
    assert given.where(F.col("q") > F.col("surplus")).count() == 0
    per_deficit = alloc.groupBy("period", "zone").agg(F.sum("quantity").alias("q"))
    deficits = jobs.number_deficits(spark, root)
    assert per_deficit.join(deficits, ["period", "zone"]).where(F.col("q") > F.col("deficit")).count() == 0
    assert alloc.where(F.col("quantity") <= 0).count() == 0


def test_file_summary_and_schema(spark, root):
    summary = jobs.parquet_file_summary(spark, root).collect()
    assert sum(r.rows for r in summary) == read_trips(spark, root).count()
    assert all(r.columns == 12 and r.bytes > 0 for r in summary)
    schema = [(r.position, r.column_name, r.data_type) for r in jobs.describe_trip_schema(spark, root).orderBy("position").collect()]
    assert schema[1] == (2, "pickup_ts", "timestamp_ntz") and schema[-1] == (12, "pu_month", "int") and len(schema) == 12


def test_preview_rows_come_from_the_table(spark, root):
    preview = jobs.preview_trips(spark, root)
    rows = preview.collect()
    assert len(rows) == 10
    assert preview.exceptAll(read_trips(spark, root)).count() == 0


def test_register_and_copy(spark, root):
    counts = {r.table_name: r.row_count for r in jobs.register_spark_tables(spark, root).collect()}
    assert counts["forecast"] == read_table(spark, root, "demand_forecast").count()
    assert counts["route_demand"] == jobs.hourly_route_demand(spark, root).count()
    assert counts["forecast_flows"] == jobs.forecast_flows(spark, root).count()
    assert jobs.copy_forecast_table(spark, root).count() == counts["forecast"]


def test_scores_batch_and_stream_agree(spark, root):
    batch = jobs.score_demand_requests(spark, root)
    stream = jobs.stream_score_requests(spark, root)
    cols = ["request_id", "received_ts", "row_index", "valid", "error", "prediction"]
    assert batch.select(cols).exceptAll(stream.select(cols)).count() == 0
    assert stream.select(cols).exceptAll(batch.select(cols)).count() == 0
    assert batch.where(F.col("valid") != F.col("prediction").isNotNull()).count() == 0
    validated = jobs.validate_features(spark, root)
    assert validated.count() == batch.count()
    whole_payload = validated.where(F.col("row_index") == 0)
    assert whole_payload.where(F.col("valid") | F.col("period").isNotNull() | F.col("error").isNull()).count() == 0


def test_forecast_departures_equal_arrivals(spark, root):
    demand = jobs.forecast_zone_demand(spark, root).agg(F.sum(F.col("demand").cast("decimal(38,3)"))).first()[0]
    supply = jobs.forecast_zone_supply(spark, root).agg(F.sum(F.col("supply").cast("decimal(38,3)"))).first()[0]
    assert demand == supply


def test_history_departures_equal_arrivals(spark, root):
    flows = jobs.hourly_flows(spark, root)
    demand = jobs.hourly_route_demand(spark, root).agg(F.sum("demand")).first()[0]
    supply = jobs.hourly_route_supply(spark, root).agg(F.sum("supply")).first()[0]
    assert demand == supply == flows.agg(F.sum("demand")).first()[0] == jobs.trips_in_window(spark, root).count()
