"""Lasting views: the history and forecast definitions as SQL in the catalog.

The input tables are registered under their names beside the views. A view stores no rows, so it follows its
tables, and any later session that uses the same catalog can query it. Scalar rules that views share are SQL
functions in the same database.
"""

from __future__ import annotations

from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrame, SparkSession

from fleetshift.sources.storage import Warehouse, quote

TABLES = ["trips", "zones", "boroughs", "demand_forecast", "route_uploads"]

#: Signature and body of each SQL function.
FUNCTIONS = {
    "zone_id(zone STRING) RETURNS INT": r"""CASE WHEN zone IS NOT NULL THEN
        coalesce(CASE WHEN trim(zone) RLIKE r'^[+-]?[0-9]+\z' THEN try_cast(trim(zone) AS INT) END, 0) END""",
    "strict_zone_id(zone STRING) RETURNS INT": r"""CASE WHEN zone IS NULL OR trim(zone) RLIKE r'^[+-]?[0-9]+\z' THEN CAST(trim(zone) AS INT)
        ELSE CAST(raise_error(concat('zone id is not an integer: ', zone)) AS INT) END""",
    "route_key(pu INT, do INT) RETURNS INT": "try_cast(1000000 + 1000 * CAST(pu AS BIGINT) + do AS INT)",
    "period_of(ts TIMESTAMP_NTZ) RETURNS INT": "year(ts) * 1000000 + month(ts) * 10000 + day(ts) * 100 + hour(ts)",
    "hour_start(period INT) RETURNS TIMESTAMP_NTZ": """try_make_timestamp_ntz(
        CAST(period DIV 1000000 AS INT), CAST(period DIV 10000 % 100 AS INT), CAST(period DIV 100 % 100 AS INT), period % 100, 0, 0)""",
}

CLEAN = "pickup_ts IS NOT NULL AND dropoff_ts IS NOT NULL AND pu_zone IS NOT NULL AND do_zone IS NOT NULL AND distance > 0 AND NOT isnan(distance)"
DATE_PARTS = """CAST({0} DIV 1000000 AS INT) AS year, CAST({0} DIV 10000 % 100 AS INT) AS month,
    CAST({0} DIV 100 % 100 AS INT) AS day, {0} % 100 AS hour"""

#: Definition of each view. `{db}` is the database that holds the views, tables and functions.
VIEWS = {
    "hourly_flows": f"""
    WITH keyed AS (
      SELECT *, {{db}}.route_key(pu, do) AS route_key FROM (
        SELECT pickup_ts, dropoff_ts, {{db}}.zone_id(pu_zone) AS pu, {{db}}.zone_id(do_zone) AS do FROM {{db}}.trips
        WHERE {CLEAN} AND pickup_ts BETWEEN TIMESTAMP_NTZ'2017-01-01 00:00:00' AND TIMESTAMP_NTZ'2019-06-30 00:00:00')),
    counted AS (
      SELECT {{db}}.period_of(pickup_ts) AS pu_period, {{db}}.period_of(dropoff_ts) AS do_period, route_key,
             max(pu) AS pu_zone, max(do) AS do_zone, CAST(count(*) AS INT) AS demand
      FROM keyed GROUP BY 1, 2, 3, if(route_key IS NULL, pu, NULL), if(route_key IS NULL, do, NULL))
    SELECT pu_period, do_period, pu_zone, do_zone, {{db}}.hour_start(pu_period) AS pu_hour_start,
           {{db}}.hour_start(do_period) AS do_hour_start, {DATE_PARTS.format('pu_period')}, route_key, demand
    FROM counted""",
    "hourly_route_demand": f"""
    SELECT period, zone, route_key, {{db}}.hour_start(period) AS hour_start, {DATE_PARTS.format('period')}, demand, 1 AS observed
    FROM (SELECT pu_period AS period, pu_zone AS zone, route_key, CAST(sum(demand) AS INT) AS demand
          FROM {{db}}.hourly_flows GROUP BY 1, 2, 3)""",
    "hourly_route_supply": """
    SELECT period, zone, route_key, {db}.hour_start(period) AS hour_start, supply, 1 AS observed
    FROM (SELECT do_period AS period, do_zone AS zone, route_key, CAST(sum(demand) AS INT) AS supply
          FROM {db}.hourly_flows GROUP BY 1, 2, 3)""",
    "route_oversupply": """
    SELECT period, zone, supply - demand AS surplus, 1 AS observed
    FROM {db}.hourly_route_supply JOIN {db}.hourly_route_demand USING (period, zone) WHERE supply > demand""",
    "route_undersupply": """
    SELECT period, zone, demand - supply AS deficit, 1 AS observed
    FROM {db}.hourly_route_supply JOIN {db}.hourly_route_demand USING (period, zone) WHERE supply < demand""",
    "zone_lookup": """
    SELECT zone_id, borough_id FROM {db}.zones z JOIN {db}.boroughs b
    ON z.borough COLLATE UNICODE_CI_AI_RTRIM = b.borough COLLATE UNICODE_CI_AI_RTRIM""",
    "route_distances_strict": f"""
    SELECT {{db}}.route_key(pu, do) AS route_key, pu AS pu_zone, do AS do_zone, avg_distance FROM (
      SELECT {{db}}.strict_zone_id(pu_zone) AS pu, {{db}}.strict_zone_id(do_zone) AS do, avg(distance) AS avg_distance
      FROM {{db}}.trips WHERE {CLEAN} GROUP BY 1, 2)""",
    "forecast_flows": """
    SELECT {db}.period_of(start) AS pu_period, {db}.period_of(arrival_ts) AS do_period, start AS pu_hour_start, arrival_ts,
           pu_zone, do_zone, year, month, day, hour, route_key, demand
    FROM (
      SELECT r.pu_zone, r.do_zone, f.fcst_year AS year, f.fcst_month AS month, f.fcst_day AS day, f.fcst_hour AS hour,
             f.route_key, f.demand, try_make_timestamp_ntz(fcst_year, fcst_month, fcst_day, fcst_hour, 0, 0) AS start,
             timestampadd(MINUTE, r.avg_minutes, try_make_timestamp_ntz(fcst_year, fcst_month, fcst_day, fcst_hour, 0, 0)) AS arrival_ts
      FROM {db}.demand_forecast f JOIN {db}.route_uploads r
      ON r.pu_zone = (f.route_key - 1000000) DIV 1000 AND r.do_zone = (f.route_key - 1000000) % 1000)""",
    "forecast_zone_demand": """
    SELECT pu_period AS period, pu_zone AS zone, CAST(sum(CAST(demand AS DECIMAL(38, 3))) AS DOUBLE) AS demand
    FROM {db}.forecast_flows GROUP BY 1, 2""",
    "forecast_zone_supply": """
    SELECT do_period AS period, do_zone AS zone, CAST(sum(CAST(demand AS DECIMAL(38, 3))) AS DOUBLE) AS supply
    FROM {db}.forecast_flows GROUP BY 1, 2""",
    "zone_oversupply": """
    SELECT period, zone, CAST(CAST(supply AS DECIMAL(38, 3)) - CAST(demand AS DECIMAL(38, 3)) AS INT) AS surplus
    FROM {db}.forecast_zone_supply JOIN {db}.forecast_zone_demand USING (period, zone) WHERE supply > demand""",
    "zone_undersupply": """
    SELECT period, zone, CAST(CAST(demand AS DECIMAL(38, 3)) - CAST(supply AS DECIMAL(38, 3)) AS INT) AS deficit
    FROM {db}.forecast_zone_supply JOIN {db}.forecast_zone_demand USING (period, zone) WHERE supply < demand""",
}


def publish(wh: Warehouse, paths: dict[str, str]) -> list[str]:
    """Register the Parquet files of each table and create or replace all functions and views; the views' full names."""
    spark, db = wh.spark, quote(wh.database)
    for name, path in paths.items():
        wh.register(name, path, partitioned=wh.has_folders(path))
    for signature, body in FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE FUNCTION {db}.{signature} RETURN {body}")
    for name, query in VIEWS.items():
        spark.sql(f"CREATE OR REPLACE VIEW {db}.{name} AS {query.format(db=db)}")
    return [f"{wh.database}.{name}" for name in VIEWS]


def count_rows(spark: SparkSession, views: list[str]) -> DataFrame:
    """`view_name` and `row_count` of each view; null where its definition rejects a row, as a strict conversion does."""
    counts = []
    for view in views:
        try:
            rows = spark.table(view).count()
        except SparkRuntimeException as error:
            if error.getCondition() != "USER_RAISED_EXCEPTION":
                raise
            rows = None
        counts.append((view.split(".")[-1], rows))
    return spark.createDataFrame(counts, "view_name string, row_count long")
