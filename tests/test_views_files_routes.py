"""Lasting views, file checks, deliveries, own models and repaired routes. All rows are made up for the tests."""

import os

import pytest
from pyspark.sql import functions as F
from fleetshift.operators.balance import forecast_flows
from fleetshift.operators.trips import clean_trips, with_guarded_keys
from fleetshift.plans import catalog_views, jobs
from fleetshift.sources.files import export_csv, export_to_parquet, parquet_file_summary
from fleetshift.sources.tables import read_table, read_trips


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture(scope="module")
def root(data_root):
    return os.path.join(data_root, "sf0.001")


def test_views_answer_in_another_session_as_their_jobs_do(spark, root):
    for _ in range(2):
        counts = {r.view_name: r.row_count for r in jobs.publish_catalog_views(spark, root, "lasting").collect()}
    other = spark.newSession()
    assert len(other.sql("SHOW VIEWS IN lasting").where("not isTemporary").collect()) == len(counts) == 12
    assert counts.pop("route_distances_strict") is None
    for name, count in counts.items():
        want = getattr(jobs, name)(spark, root)
        shown = other.table(f"lasting.{name}")
        assert [(f.name, f.dataType) for f in shown.schema] == [(f.name, f.dataType) for f in want.schema], name
        assert rows_of(shown) == rows_of(want) and count == want.count(), name


def test_strict_view_works_on_whole_numbers(spark, root, scratch):
    clean = read_trips(spark, root).where("pu_zone rlike '^ *[0-9]+ *$' and do_zone rlike '^[0-9]+$'")
    clean.write.partitionBy("pu_year", "pu_month").parquet(f"{scratch}/trips.parquet")
    for name in catalog_views.TABLES[1:]:
        read_table(spark, root, name).write.parquet(f"{scratch}/{name}.parquet")
    counts = {r.view_name: r.row_count for r in jobs.publish_catalog_views(spark, scratch, "strict").collect()}
    want = {r.route_key: r.avg_distance for r in jobs.route_distances_strict(spark, scratch).collect()}
    assert counts["route_distances_strict"] == len(want) > 0
    assert {r.route_key: r.avg_distance for r in spark.table("strict.route_distances_strict").collect()} == pytest.approx(want)


def test_each_file_shows_its_own_columns(spark, scratch, monkeypatch):
    spark.range(3).coalesce(1).write.parquet(f"{scratch}/t/a=1")
    spark.range(5).select("id", F.struct("id", F.lit(2).alias("x")).alias("b"), F.lit(1).alias("c")).coalesce(1).write.parquet(f"{scratch}/t/a=2")
    spark.range(0).coalesce(1).write.parquet(f"{scratch}/t/a=3")
    found = rows_of(parquet_file_summary(spark, f"{scratch}/t").select("rows", "columns"))
    assert found == [(0, 1), (3, 1), (5, 3)]
    monkeypatch.setattr("fleetshift.sources.files._opens", lambda path: False)
    assert rows_of(parquet_file_summary(spark, f"{scratch}/t").select("rows", "columns")) == found


def test_csv_and_parquet_deliveries_read_back(spark, root, scratch):
    schedule = jobs.all_zones_schedule(spark, root).orderBy("period", "zone", "from_zone", "avg_distance").coalesce(1)
    path = export_csv(schedule, scratch)
    back = spark.read.option("header", True).schema(schedule.schema).csv(path)
    assert back.columns == schedule.columns and [tuple(r) for r in back.collect()] == [tuple(r) for r in schedule.collect()]
    with open(next(f"{path}/{f}" for f in os.listdir(path) if f.endswith(".csv"))) as f:
        assert f.readline().strip() == ",".join(schedule.columns)
    trips = read_trips(spark, root)
    copy = export_to_parquet(trips, f"{scratch}/copy", partition_by=["pu_year"])
    assert jobs.same_rows(trips, copy.select(trips.columns))
    files = [r.file_name for r in parquet_file_summary(spark, f"{scratch}/copy").collect()]
    assert files and all(name.endswith(".gz.parquet") for name in files)
