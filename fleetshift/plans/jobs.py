"""Runnable jobs over a data root holding the input tables.

Each job takes a ``SparkSession`` and the data root (table ``name`` lives at
``{root}/{name}.parquet``) and returns a ``DataFrame``.  Jobs that store
tables write them under the session's storage root (see
:mod:`fleetshift.sources.storage`) and return what they read back.
"""

from __future__ import annotations

import hashlib
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetshift.functions import keys as K
from fleetshift.operators import allocate as A
from fleetshift.operators import balance as B
from fleetshift.operators import history as H
from fleetshift.operators import routes as R
from fleetshift.operators import forecast as FC
from fleetshift.operators import scoring as S
from fleetshift.operators import trips as T
from fleetshift.operators.reports import deployment_schedule, deployment_summary, order_changes
from fleetshift.plans import catalog_views as CV
from fleetshift.plans import deploy as D
from fleetshift.plans import history_loads as HL
from fleetshift.sources.files import export_csv, parquet_file_summary as file_summary
from fleetshift.sources.storage import Warehouse, describe_schema, latest_version, new_version, publish_view, shared_dir
from fleetshift.sources.tables import ORDERS_SCHEMA, ROUTES_SCHEMA, read_table, read_trips, table_path
from fleetshift.streaming import streams as ST

SCHEDULE_ZONE = 161

log = logging.getLogger("fleetshift")


def _report_load(name: str, stored: DataFrame) -> DataFrame:
    """Log the row count of a table just stored (a count over its own files)."""
    log.info("loaded %s: %d rows", name, stored.count())
    return stored


def _root_key(root: str) -> str:
    """A short name for a data root, for what is stored per root."""
    return hashlib.sha256(root.rstrip("/").encode()).hexdigest()[:16]


def warehouse(spark: SparkSession, root: str) -> Warehouse:
    """The stored tables of one data root; all jobs over that root share them, and no other root's job sees them."""
    return Warehouse(spark, database=f"fleet_{_root_key(root)}")


def _clean(spark: SparkSession, root: str) -> DataFrame:
    return T.clean_trips(read_trips(spark, root))


def _shared_flows(spark: SparkSession, root: str) -> DataFrame:
    """Hourly flows checkpointed once, for jobs that read them on two sides.

    Flows are an aggregate of the trips, far smaller than the trips, so both
    the departure and the arrival side read the checkpoint instead of
    scanning the trips twice.
    """
    return H.hourly_flows(_clean(spark, root)).checkpoint()


def _route_hours(spark: SparkSession, root: str) -> DataFrame:
    """Clean trips per route and hour, kept per data root and extended by the folders that arrived since."""
    return HL.count_route_hours(read_trips(spark, root), f"{shared_dir(spark)}/fleetshift/route_hours/{_root_key(root)}")


def _balance(spark: SparkSession, root: str) -> B.ForecastBalance:
    return B.ForecastBalance(read_table(spark, root, "demand_forecast"), read_table(spark, root, "route_uploads"))


# ---------------------------------------------------------------- ingest


def scan_trip_files(spark: SparkSession, root: str) -> DataFrame:
    """Every raw trip row with all twelve columns, folder values included."""
    return read_trips(spark, root)


def describe_trip_schema(spark: SparkSession, root: str) -> DataFrame:
    """Column names and types as found in the raw trip files themselves."""
    return describe_schema(spark, spark.read.parquet(table_path(root, "trips")))


def ingest_raw_trips(spark: SparkSession, root: str) -> DataFrame:
    """Clean the raw trips and store them, partitioned by pickup month.

    The month partition lets later window filters on ``pickup_ts`` prune
    whole folders.  A rerun publishes a new version; it never appends.
    """
    wh = warehouse(spark, root)
    clean = _clean(spark, root).withColumn(
        "pickup_month", (F.year("pickup_ts") * 100 + F.month("pickup_ts")).cast("int")
    )
    # Bring each month's trips together, instead of every task writing a small
    # file into every month; adaptive execution splits months that are too large.
    clean = clean.hint("rebalance", "pickup_month")
    stored = _report_load("clean_trips", wh.write(clean, "clean_trips", codec="snappy", partition_by=["pickup_month"]))
    return stored.select(*T.TRIP_COLUMNS)


def trip_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine the rows the cleaning rule drops, with the first reason each fails."""
    return warehouse(spark, root).write(T.trip_rejects(read_trips(spark, root)), "trip_rejects")


def trips_in_window(spark: SparkSession, root: str, start: str = "1 JAN 2017", end: str = "30 JUN 2019") -> DataFrame:
    """Clean trips picked up from midnight of ``start`` to midnight of ``end``."""
    return T.filter_pickup_window(_clean(spark, root), start, end)


def load_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the raw trips, the clean trips and the zone distances, all counted in one pass over the trips."""
    groups = [K.text_group_key(zone).alias(zone) for zone in ("pu_zone", "do_zone")]
    counted = read_trips(spark, root).groupBy(*groups).agg(F.count(F.lit(1)).alias("raw"), F.count_if(T.is_clean()).alias("clean"))
    totals = counted.agg(F.sum("raw").alias("raw_trips"), F.sum("clean").alias("clean_trips"), F.count_if(F.col("clean") > 0).alias("zone_distances"))
    rows = [F.struct(F.lit(name).alias("dataset"), F.coalesce(name, F.lit(0)).cast("long").alias("row_count")) for name in totals.columns]
    return totals.select(F.inline(F.array(*rows)))


def preview_trips(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    return T.preview(read_trips(spark, root), n)


def build_zone_distances(spark: SparkSession, root: str) -> DataFrame:
    return _report_load("zone_distances", warehouse(spark, root).write(R.zone_distances(_clean(spark, root)), "zone_distances"))


def complete_zone_distances(spark: SparkSession, root: str) -> DataFrame:
    """Shortest driving distance between all zones that uploaded routes connect, stored for planning."""
    return warehouse(spark, root).write(R.complete_distances(read_table(spark, root, "route_uploads")), "complete_zone_distances")


def route_distances_strict(spark: SparkSession, root: str) -> DataFrame:
    return R.route_distances_strict(_clean(spark, root))


def route_durations(spark: SparkSession, root: str) -> DataFrame:
    return R.route_durations(_clean(spark, root))


def repair_uploaded_routes(spark: SparkSession, root: str) -> DataFrame:
    """One trusted row per uploaded zone pair, measured from trips where there are any, stored for planning."""
    return warehouse(spark, root).write(R.repair_routes(read_table(spark, root, "route_uploads"), _clean(spark, root)), "repaired_routes")


def load_uploaded_routes(spark: SparkSession, root: str) -> DataFrame:
    """Uploaded route statistics registered as a table under their declared schema."""
    return warehouse(spark, root).register_typed("route_uploads", table_path(root, "route_uploads"), ROUTES_SCHEMA)


def parquet_file_summary(spark: SparkSession, root: str) -> DataFrame:
    return file_summary(spark, table_path(root, "trips"))


# ---------------------------------------------------------------- history


def hourly_flows(spark: SparkSession, root: str) -> DataFrame:
    return H.hourly_flows(_clean(spark, root))


def hourly_route_demand(spark: SparkSession, root: str) -> DataFrame:
    return H.hourly_route_demand(H.hourly_flows(_clean(spark, root)))


def hourly_route_supply(spark: SparkSession, root: str) -> DataFrame:
    return H.hourly_route_supply(H.hourly_flows(_clean(spark, root)))


def route_oversupply(spark: SparkSession, root: str) -> DataFrame:
    flows = _shared_flows(spark, root)
    return H.route_oversupply(H.hourly_route_supply(flows), H.hourly_route_demand(flows))


def route_undersupply(spark: SparkSession, root: str) -> DataFrame:
    flows = _shared_flows(spark, root)
    return H.route_undersupply(H.hourly_route_supply(flows), H.hourly_route_demand(flows))


def _history_views(flows: DataFrame) -> dict[str, DataFrame]:
    demand = H.hourly_route_demand(flows)
    supply = H.hourly_route_supply(flows)
    return {
        "history_flows": flows,
        "route_demand": demand,
        "route_supply": supply,
        "route_oversupply": H.route_oversupply(supply, demand),
        "route_undersupply": H.route_undersupply(supply, demand),
    }


def build_history_tables(spark: SparkSession, root: str) -> DataFrame:
    """Store route demand, supply, surplus and deficit from one stored copy of the flows."""
    wh = warehouse(spark, root)
    flows = wh.write(H.hourly_flows(_clean(spark, root)), "history_flows")
    views = _history_views(flows)
    for name, df in views.items():
        publish_view(df, f"v_{name}")
    measures = {
        "route_demand": "demand",
        "route_supply": "supply",
        "route_oversupply": "surplus",
        "route_undersupply": "deficit",
    }
    out = None
    for name, measure in measures.items():
        stored = wh.write(views[name], name)
        s = stored.agg(
            F.count(F.lit(1)).cast("long").alias("row_count"),
            F.coalesce(F.sum(measure), F.lit(0)).cast("long").alias("total"),
        ).select(F.lit(name).alias("table_name"), "row_count", "total")
        out = s if out is None else out.unionByName(s)
    return out


def monthly_history_loads(spark: SparkSession, root: str) -> DataFrame:
    """Load new and changed trip folders into the stored flow history; report what each folder added or restated."""
    store = f"{shared_dir(spark)}/fleetshift/history_loads/{_root_key(root)}"
    return HL.load_report(spark, *HL.load_deliveries(warehouse(spark, root), read_trips(spark, root), store))


def history_zone_balance(spark: SparkSession, root: str) -> DataFrame:
    return H.history_zone_balance(H.hourly_flows(_clean(spark, root)))


def zone_hour_profile(spark: SparkSession, root: str) -> DataFrame:
    return H.zone_hour_profile(spark, _clean(spark, root))


def borough_index(spark: SparkSession, root: str) -> DataFrame:
    return R.borough_index(read_table(spark, root, "zones"))


def zone_lookup(spark: SparkSession, root: str) -> DataFrame:
    return R.zone_lookup(read_table(spark, root, "zones"), read_table(spark, root, "boroughs"))


def borough_hourly_demand(spark: SparkSession, root: str) -> DataFrame:
    lookup = R.zone_lookup(read_table(spark, root, "zones"), read_table(spark, root, "boroughs"))
    return H.borough_hourly_demand(_clean(spark, root), lookup)


# ---------------------------------------------------------------- forecast balance


def forecast_flows(spark: SparkSession, root: str) -> DataFrame:
    return _balance(spark, root).flows


def forecast_zone_demand(spark: SparkSession, root: str) -> DataFrame:
    return B.hourly_zone_demand(_balance(spark, root).flows)


def forecast_zone_supply(spark: SparkSession, root: str) -> DataFrame:
    return B.hourly_zone_supply(_balance(spark, root).flows)


def zone_oversupply(spark: SparkSession, root: str) -> DataFrame:
    return _balance(spark, root).surpluses


def zone_undersupply(spark: SparkSession, root: str) -> DataFrame:
    return _balance(spark, root).deficits


def zero_filled_zone_balance(spark: SparkSession, root: str) -> DataFrame:
    fb = _balance(spark, root)
    return B.zero_filled_zone_balance(fb.supply, fb.demand)


def refresh_balance_tables(spark: SparkSession, root: str) -> DataFrame:
    wh = warehouse(spark, root)
    b = D.refresh_balance_tables(wh, read_table(spark, root, "demand_forecast"), read_table(spark, root, "route_uploads"))
    return b.demand


def copy_forecast_table(spark: SparkSession, root: str) -> DataFrame:
    """Copy the forecast into a new table and prove the copy both ways."""
    source = read_table(spark, root, "demand_forecast")
    copy = warehouse(spark, root).write(source, "forecast_copy")
    if not same_rows(source, copy):
        raise RuntimeError("forecast copy differs from its source")
    return copy


def same_rows(a: DataFrame, b: DataFrame) -> bool:
    """Whether two frames hold the same rows as multisets, in one shuffle.

    Rows of ``a`` count +1 and rows of ``b`` -1; grouping on every column
    (nulls and NaN group together) leaves a non-zero balance exactly where
    the two differ, in either direction.
    """
    cols = a.columns
    tagged = a.select(*cols, F.lit(1).alias("_side")).unionByName(b.select(*cols, F.lit(-1).alias("_side")))
    unbalanced = tagged.groupBy(*cols).agg(F.sum("_side").alias("_n")).where(F.col("_n") != 0)
    return unbalanced.limit(1).count() == 0


def register_spark_tables(spark: SparkSession, root: str) -> DataFrame:
    """Register stored history and forecast folders in a ``forecasting`` database."""
    wh = warehouse(spark, root)
    flows = _shared_flows(spark, root)
    demand_path = _stored_path(wh, H.hourly_route_demand(flows), "route_demand_by_month", ["year", "month"])
    supply_path = _stored_path(wh, H.hourly_route_supply(flows), "route_supply", None)
    fflows_path = _stored_path(wh, _balance(spark, root).flows, "forecast_flows", None)
    db = Warehouse(spark, wh.root, database="forecasting")
    tables = {
        "route_demand": (demand_path, True),
        "route_supply": (supply_path, False),
        "forecast": (table_path(root, "demand_forecast"), False),
        "forecast_flows": (fflows_path, False),
    }
    out = None
    for name, (path, partitioned) in tables.items():
        db.register(name, path, partitioned=partitioned)
        c = spark.table(f"forecasting.{name}").agg(F.count(F.lit(1)).cast("long").alias("row_count"))
        c = c.select(F.lit(name).alias("table_name"), "row_count")
        out = c if out is None else out.unionByName(c)
    return out


def _stored_path(wh: Warehouse, df: DataFrame, name: str, partition_by) -> str:
    wh.write(df, name, partition_by=partition_by)
    return wh.location(name)


# ---------------------------------------------------------------- allocation


def number_deficits(spark: SparkSession, root: str) -> DataFrame:
    return A.number_deficits(_balance(spark, root).deficits)


def _candidates(spark: SparkSession, root: str) -> tuple[B.ForecastBalance, DataFrame]:
    fb = _balance(spark, root)
    numbered = A.number_deficits(fb.deficits)
    return fb, A.donor_candidates(numbered, read_table(spark, root, "route_uploads"), fb.surpluses)


def donor_candidates(spark: SparkSession, root: str) -> DataFrame:
    return _candidates(spark, root)[1]


def rank_donors(spark: SparkSession, root: str) -> DataFrame:
    return A.rank_donors(_candidates(spark, root)[1])


def allocate_nearest(spark: SparkSession, root: str) -> DataFrame:
    return A.allocate_nearest(A.rank_donors(_candidates(spark, root)[1]))


def unmet_deficits(spark: SparkSession, root: str) -> DataFrame:
    fb = _balance(spark, root)
    numbered = A.number_deficits(fb.deficits)
    routes = read_table(spark, root, "route_uploads")
    allocation = A.allocate_nearest(A.rank_donors(A.donor_candidates(numbered, routes, fb.surpluses)))
    return A.unmet_deficits(numbered, allocation)


def deficit_coverage_by_zone(spark: SparkSession, root: str) -> DataFrame:
    return A.deficit_coverage_by_zone(unmet_deficits(spark, root))


def donor_overcommitment(spark: SparkSession, root: str) -> DataFrame:
    fb, candidates = _candidates(spark, root)
    return A.donor_overcommitment(A.allocate_nearest(A.rank_donors(candidates)), fb.surpluses)


def stock_conserving_allocation(spark: SparkSession, root: str) -> DataFrame:
    return A.stock_conserving_allocation(A.rank_donors(_candidates(spark, root)[1]))


def history_deploy_orders(spark: SparkSession, root: str) -> DataFrame:
    """Nearest-first allocation on observed hourly balances over the whole window."""
    balance = H.history_zone_balance(H.hourly_flows(_clean(spark, root)))
    surpluses = balance.where(F.col("imbalance") > 0).select("period", "zone", F.col("imbalance").alias("surplus"))
    deficits = balance.where(F.col("imbalance") < 0).select("period", "zone", (-F.col("imbalance")).alias("deficit"))
    routes = read_table(spark, root, "route_uploads")
    allocation = A.allocate_nearest(A.rank_donors(A.donor_candidates(deficits, routes, surpluses)))
    return allocation.select(
        "period", "zone", "from_zone", F.col("needed").cast("long"), F.col("quantity").cast("long")
    )


# ---------------------------------------------------------------- procedure and reports


def _planned(spark: SparkSession, root: str) -> tuple[D.Balances, DataFrame]:
    """Balances and orders as a planning run would leave them; reports store neither."""
    return D.plan_orders(
        read_table(spark, root, "demand_forecast"),
        read_table(spark, root, "route_uploads"),
        read_table(spark, root, "deploy_orders"),
    )


def make_deploy_orders(spark: SparkSession, root: str) -> DataFrame:
    wh = warehouse(spark, root)
    D.seed_orders(wh, read_table(spark, root, "deploy_orders"))
    return D.make_deploy_orders(wh, read_table(spark, root, "demand_forecast"), read_table(spark, root, "route_uploads"))


def daily_deploy_orders_week(spark: SparkSession, root: str) -> DataFrame:
    wh = warehouse(spark, root)
    D.seed_orders(wh, read_table(spark, root, "deploy_orders"))
    return D.daily_deploy_orders(
        wh, read_table(spark, root, "demand_forecast"), read_table(spark, root, "route_uploads"), 20190701, 7
    )


def deployment_summary_report(spark: SparkSession, root: str, zone: int = SCHEDULE_ZONE) -> DataFrame:
    b, orders = _planned(spark, root)
    return deployment_summary(b.demand, b.deficits, b.surpluses, orders, zone)


def all_zones_deployment_summary(spark: SparkSession, root: str) -> DataFrame:
    b, orders = _planned(spark, root)
    return deployment_summary(b.demand, b.deficits, b.surpluses, orders)


def deployment_schedule_report(spark: SparkSession, root: str, zone: int = SCHEDULE_ZONE) -> DataFrame:
    """The dispatch schedule of one zone, also delivered as CSV with a header."""
    b, orders = _planned(spark, root)
    schedule = deployment_schedule(orders, b.deficits, read_table(spark, root, "route_uploads"), zone)
    export_csv(schedule, f"{shared_dir(spark)}/fleetshift/exports/schedule_{zone}")
    return schedule


def all_zones_schedule(spark: SparkSession, root: str) -> DataFrame:
    b, orders = _planned(spark, root)
    return deployment_schedule(orders, b.deficits, read_table(spark, root, "route_uploads"))


def schedule_with_donor_distance(spark: SparkSession, root: str, zone: int = SCHEDULE_ZONE) -> DataFrame:
    b, orders = _planned(spark, root)
    return deployment_schedule(
        orders, b.deficits, read_table(spark, root, "route_uploads"), zone, donor_to_recipient=True
    )


def stored_deployment_reports(spark: SparkSession, root: str) -> DataFrame:
    """Demand, deficit, surplus and ordered vehicles per zone and hour from the tables as they stand.

    The dispatch schedule of the standing orders is delivered as CSV. Balances belong to one data root and
    are refreshed only if that root has none stored yet.
    """
    routes, orders = read_table(spark, root, "route_uploads"), read_table(spark, root, "deploy_orders")
    wh = warehouse(spark, root)
    balances = D.stored_balances(wh) or D.refresh_balance_tables(wh, read_table(spark, root, "demand_forecast"), routes)
    export_csv(
        deployment_schedule(orders, balances.deficits, routes),
        f"{shared_dir(spark)}/fleetshift/exports/standing_schedule_{_root_key(root)}",
    )
    return deployment_summary(balances.demand, balances.deficits, balances.surpluses, orders)


def deploy_order_changes(
    spark: SparkSession, root: str, lo: int = A.DEFAULT_LO, hi: int = A.DEFAULT_HI
) -> DataFrame:
    """What a new planning run for ``lo..hi`` would add to, change in or drop from the standing orders."""
    fb = _balance(spark, root)
    new = D.orders_from_allocation(A.allocate(fb.deficits, read_table(spark, root, "route_uploads"), fb.surpluses, lo, hi))
    standing = read_table(spark, root, "deploy_orders").where(F.col("fcst_period").between(lo, hi))
    return order_changes(standing, new)


# ---------------------------------------------------------------- views and sketches


def publish_views(spark: SparkSession, root: str) -> DataFrame:
    """Publish history and forecast definitions as views; list them with their row counts."""
    flows = _shared_flows(spark, root)
    views = {f"v_{k}": v for k, v in _history_views(flows).items()}
    views["v_history_zone_balance"] = H.history_zone_balance(flows)
    fb = _balance(spark, root)
    views["v_forecast_flows"] = fb.flows
    views["v_forecast_zone_demand"] = B.hourly_zone_demand(fb.flows)
    views["v_forecast_zone_supply"] = B.hourly_zone_supply(fb.flows)
    views["v_forecast_oversupply"] = fb.surpluses
    views["v_forecast_undersupply"] = fb.deficits
    for name, df in views.items():
        publish_view(df, name)
    return spark.sql(
        " UNION ALL ".join(f"SELECT '{n}' AS view_name, count(*) AS row_count FROM {n}" for n in views)
    )


def publish_catalog_views(spark: SparkSession, root: str, database: str = "fleet_views") -> DataFrame:
    """Create or replace twelve lasting views over the input tables in ``database``; list them with their row counts."""
    published = CV.publish(Warehouse(spark, database=database), {name: table_path(root, name) for name in CV.TABLES})
    return CV.count_rows(spark, published)


def approx_route_distance_median(spark: SparkSession, root: str) -> DataFrame:
    """Median distance per route from a quantile sketch (rank error at most 1/1000 of the route's trips)."""
    trips = T.with_guarded_keys(_clean(spark, root))
    return trips.groupBy("route_key").agg(
        F.count(F.lit(1)).alias("trips"),
        F.percentile_approx("distance", 0.5, 1000).alias("median_distance"),
    )


def approx_active_routes_per_hour(spark: SparkSession, root: str) -> DataFrame:
    """Distinct routes per pickup hour from a mergeable HLL sketch.

    The sketch keeps exact coupon lists while a group is small and switches
    to a 2^14-bucket estimator (about 0.8% standard error) as it grows, so
    quiet hours are counted exactly and busy ones within a few tenths of a
    percent.
    """
    trips = T.with_guarded_keys(T.filter_pickup_window(_clean(spark, root)))
    return trips.groupBy(K.period_key("pickup_ts").alias("period")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("route_key", 14)).alias("active_routes")
    )


def approx_top_pickup_zones(spark: SparkSession, root: str, share: float = 0.015) -> DataFrame:
    """Pickup zones carrying at least ``share`` of all clean trips.

    Counting per integer zone is a partial aggregation whose map-side state
    is one row per zone, so the exact count costs no more than a sketch.
    """
    trips = _clean(spark, root).select(K.guarded_zone_id("pu_zone").alias("zone"))
    counts = trips.groupBy("zone").agg(F.count(F.lit(1)).alias("approx_trips"))
    total = counts.agg(F.sum("approx_trips")).scalar()
    return counts.where(F.col("approx_trips") >= total * F.lit(share)).select("zone", "approx_trips")


# ---------------------------------------------------------------- forecasts and scoring


def forecast_seasonal_mean(spark: SparkSession, root: str) -> DataFrame:
    """Next week's departures per route as the weekday-hour mean, stored as a forecast table."""
    forecast = FC.forecast_seasonal_mean(spark, _route_hours(spark, root))
    return warehouse(spark, root).write(forecast, "seasonal_forecast")


def published_forecast_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Published forecast against the trips of the forecast week, per pickup zone."""
    return FC.forecast_accuracy(read_table(spark, root, "demand_forecast"), _clean(spark, root))


def _models(spark: SparkSession, root: str) -> str:
    return f"{shared_dir(spark)}/fleetshift/models/demand_gbt/{_root_key(root)}"


def _fit_and_save(spark: SparkSession, root: str) -> FC.DemandModel:
    path = f"{_models(spark, root)}/{new_version()}"
    FC.fit_demand_model(spark, _route_hours(spark, root)).save(path)
    return FC.DemandModel.load(spark, path)


def forecast_demand_gbt(spark: SparkSession, root: str) -> DataFrame:
    """Fit the demand model on the full history, save it, and store next week's forecast."""
    model = _fit_and_save(spark, root)
    return warehouse(spark, root).write(FC.forecast_with_model(spark, model), "model_forecast")


def forecast_backtest(spark: SparkSession, root: str) -> DataFrame:
    return FC.backtest(spark, _route_hours(spark, root))


def monitor_saved_model(spark: SparkSession, root: str) -> DataFrame:
    """Daily error of the saved demand model in the month after training, to see when to fit it anew."""
    return FC.monitor_model(spark, _saved_model(spark, root), _route_hours(spark, root))


def validate_features(spark: SparkSession, root: str) -> DataFrame:
    return S.validate_features(read_table(spark, root, "score_requests"))


def _saved_model(spark: SparkSession, root: str) -> FC.DemandModel:
    """The newest model saved for this data root; fitted only if there is none."""
    saved = latest_version(spark, _models(spark, root), "routes/_SUCCESS")
    return FC.DemandModel.load(spark, saved) if saved else _fit_and_save(spark, root)


def score_demand_requests(spark: SparkSession, root: str) -> DataFrame:
    return S.score_requests(read_table(spark, root, "score_requests"), _saved_model(spark, root))


def _stream_dirs(spark: SparkSession, name: str, root: str) -> tuple[str, str]:
    """Output and progress of a stream over one data root: the next call goes on where this one ended."""
    base = f"{shared_dir(spark)}/fleetshift/streams/{name}/{_root_key(root)}"
    return f"{base}/output", f"{base}/checkpoint"


def stream_score_requests(spark: SparkSession, root: str) -> DataFrame:
    sink, checkpoint = _stream_dirs(spark, "scores", root)
    return ST.score_request_stream(
        spark, table_path(root, "score_requests"), _saved_model(spark, root), sink, checkpoint
    )


def stream_trip_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Append the trips of new files to the table ``streamed_trips``."""
    sink, checkpoint = _stream_dirs(spark, "clean_trips", root)
    trips = ST.ingest_trip_stream(spark, table_path(root, "trips"), sink, checkpoint)
    warehouse(spark, root).register("streamed_trips", sink)
    return trips


def stream_hourly_zone_demand(spark: SparkSession, root: str) -> DataFrame:
    sink, checkpoint = _stream_dirs(spark, "hourly_zone_demand", root)
    return ST.hourly_zone_demand_stream(spark, table_path(root, "trips"), sink, checkpoint)


def stream_zone_balance(spark: SparkSession, root: str) -> DataFrame:
    sink, checkpoint = _stream_dirs(spark, "zone_balance", root)
    return ST.zone_balance_stream(spark, table_path(root, "trips"), sink, checkpoint)


def trips_to_deploy_orders(
    spark: SparkSession, root: str, lo: int = A.DEFAULT_LO, hi: int = A.DEFAULT_HI
) -> DataFrame:
    """From raw trips to orders: clean, derive routes, forecast by weekday-hour means, allocate."""
    wh = warehouse(spark, root)
    clean = wh.write(_clean(spark, root), "clean_trips_planning")
    routes = wh.write(R.planning_routes(clean), "planning_routes")
    forecast = wh.write(FC.forecast_seasonal_mean(spark, _route_hours(spark, root)), "seasonal_forecast")
    fb = B.ForecastBalance(forecast, routes)
    allocation = A.allocate(fb.deficits, routes, fb.surpluses, lo, hi)
    stored = wh.write(allocation, "trip_allocation")
    wh.replace_range("trip_orders", D.orders_from_allocation(stored), "fcst_period", lo, hi, ORDERS_SCHEMA)
    return stored
