"""Monthly loads, resumed streams, completed distances and the saved model's daily error."""

import datetime as dt
import itertools
import os
import random

import pytest
from pyspark.sql import functions as F
from fleetshift.operators import history as H
from fleetshift.operators.trips import clean_trips, filter_pickup_window
from fleetshift.plans import jobs
from fleetshift.sources.tables import TRIPS_SCHEMA, read_trips


def rows_of(df):
    return sorted(map(tuple, df.select(sorted(df.columns)).collect()), key=repr)


def trip(pickup, folder, zone="5", distance=1.5, minutes=20):
    return (1, pickup, pickup + dt.timedelta(minutes=minutes), 1, distance, zone, "7", 1, 9.0, "N", folder[0], folder[1])


@pytest.fixture()
def deliveries(spark):
    """Three folders: the second restates an hour of the first, the third has no usable trip."""
    march, april, may = (2019, 3), (2019, 4), (2019, 5)
    rows = [trip(dt.datetime(2019, 3, d, 8), march) for d in (1, 1, 2)]
    rows += [trip(dt.datetime(2019, 3, 2, 8, 30), april), trip(dt.datetime(2019, 4, 5, 9), april), trip(dt.datetime(2019, 5, 5, 9), may, distance=0.0)]
    return spark.createDataFrame(rows, TRIPS_SCHEMA)


@pytest.fixture()
def delivered(spark, deliveries, scratch):
    """Writes deliveries as files, a folder each, and reads all that are there."""
    path = os.path.join(scratch, "trips.parquet")

    def write(condition):
        deliveries.where(condition).coalesce(1).write.mode("append").partitionBy("pu_year", "pu_month").parquet(path)
        return read_trips(spark, scratch)

    return write


def test_routes_of_huge_zone_ids_stay_apart(spark):
    rows = [trip(dt.datetime(2019, 3, 1, 8), (2019, 3), zone=z) for z in ("5551234", "5551234", "6661234", "161")]
    flows = H.hourly_flows(clean_trips(spark.createDataFrame(rows, TRIPS_SCHEMA)))
    assert sorted((r.pu_zone, r.demand) for r in flows.collect()) == [(161, 1), (5551234, 2), (6661234, 1)]
    assert rows_of(H.combine_flows(flows)) == rows_of(flows)


def test_registered_streams_resume(spark, deliveries, scratch):
    path = os.path.join(scratch, "trips.parquet")
    deliveries.where("pu_month = 3").coalesce(1).write.parquet(path)
    assert jobs.stream_trip_ingest(spark, scratch).count() == 3
    assert jobs.stream_hourly_zone_demand(spark, scratch).agg(F.sum("trips")).first()[0] == 3
    deliveries.where("pu_month = 4").coalesce(1).write.mode("append").parquet(path)
    for _ in range(2):
        assert jobs.stream_trip_ingest(spark, scratch).count() == 5
        assert jobs.warehouse(spark, scratch).read("streamed_trips").count() == 5
        counts = {r.period: r.trips for r in jobs.stream_hourly_zone_demand(spark, scratch).collect()}
        assert counts == {2019030108: 2, 2019030208: 2, 2019040509: 1}


def test_window_reads_only_its_month_folders(spark, deliveries, scratch):
    deliveries.coalesce(1).write.parquet(os.path.join(scratch, "trips.parquet"))
    stored = jobs.ingest_raw_trips(spark, scratch)
    assert rows_of(stored) == rows_of(clean_trips(deliveries))
    april = filter_pickup_window(jobs.warehouse(spark, scratch).read("clean_trips"), dt.datetime(2019, 4, 1), dt.datetime(2019, 4, 30))
    assert april.count() == 1
    assert rows_of(filter_pickup_window(clean_trips(deliveries), "1 APR 2019", "30 apr 2019")) == rows_of(april.drop("pickup_month"))
    plan = april._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(pickup_month" in plan
