"""Declared layouts of the input tables and readers for them.

Every input is read with a declared schema, never inferred file by file, so
a stray file with a drifting type fails loudly instead of changing a plan.
Inputs live under a *data root*: table ``name`` is ``{root}/{name}.parquet``,
either one file or a folder of files (raw trips may sit in
``pu_year=YYYY/pu_month=M`` sub-folders).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TRIPS_SCHEMA = T.StructType(
    [
        T.StructField("vendor_id", T.IntegerType()),
        T.StructField("pickup_ts", T.TimestampNTZType()),
        T.StructField("dropoff_ts", T.TimestampNTZType()),
        T.StructField("passenger_count", T.IntegerType()),
        T.StructField("distance", T.DoubleType()),
        T.StructField("pu_zone", T.StringType()),
        T.StructField("do_zone", T.StringType()),
        T.StructField("payment_type", T.IntegerType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("store_flag", T.StringType()),
        T.StructField("pu_year", T.IntegerType()),
        T.StructField("pu_month", T.IntegerType()),
    ]
)

CLEAN_TRIPS_SCHEMA = T.StructType(
    [
        T.StructField("pickup_ts", T.TimestampNTZType()),
        T.StructField("dropoff_ts", T.TimestampNTZType()),
        T.StructField("distance", T.DoubleType()),
        T.StructField("pu_zone", T.StringType()),
        T.StructField("do_zone", T.StringType()),
    ]
)

ZONES_SCHEMA = T.StructType(
    [
        T.StructField("zone_id", T.IntegerType()),
        T.StructField("borough", T.StringType()),
        T.StructField("zone_name", T.StringType()),
        T.StructField("service_zone", T.StringType()),
    ]
)

BOROUGHS_SCHEMA = T.StructType(
    [T.StructField("borough_id", T.IntegerType()), T.StructField("borough", T.StringType())]
)

ROUTES_SCHEMA = T.StructType(
    [
        T.StructField("route_key", T.IntegerType()),
        T.StructField("pu_zone", T.IntegerType()),
        T.StructField("do_zone", T.IntegerType()),
        T.StructField("avg_distance", T.DoubleType()),
        T.StructField("avg_minutes", T.IntegerType()),
    ]
)

FORECAST_SCHEMA = T.StructType(
    [
        T.StructField("fcst_year", T.IntegerType()),
        T.StructField("fcst_month", T.IntegerType()),
        T.StructField("fcst_day", T.IntegerType()),
        T.StructField("fcst_hour", T.IntegerType()),
        T.StructField("route_key", T.IntegerType()),
        T.StructField("demand", T.DoubleType()),
    ]
)

ORDERS_SCHEMA = T.StructType(
    [
        T.StructField("fcst_period", T.IntegerType()),
        T.StructField("fcst_zone", T.IntegerType()),
        T.StructField("from_zone", T.IntegerType()),
        T.StructField("quantity", T.IntegerType()),
    ]
)

REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("received_ts", T.TimestampNTZType()),
        T.StructField("payload", T.StringType()),
    ]
)

SCHEMAS = {
    "trips": TRIPS_SCHEMA,
    "zones": ZONES_SCHEMA,
    "boroughs": BOROUGHS_SCHEMA,
    "route_uploads": ROUTES_SCHEMA,
    "demand_forecast": FORECAST_SCHEMA,
    "deploy_orders": ORDERS_SCHEMA,
    "score_requests": REQUESTS_SCHEMA,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read input table ``name`` under ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def read_trips(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "trips")
