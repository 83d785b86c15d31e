import datetime as dt

from fleetshift.operators import trips as T
from fleetshift.sources.tables import TRIPS_SCHEMA

P = dt.datetime(2019, 1, 1, 10, 0)
Q = dt.datetime(2019, 1, 1, 10, 30)


def raw(spark, rows):
    full = [(1, p, d, 1, dist, pu, do, 1, 10.0, "N", 2019, 1) for p, d, dist, pu, do in rows]
    return spark.createDataFrame(full, TRIPS_SCHEMA)


def test_cleaning_keeps_only_usable_rows(spark):
    rows = [
        (None, Q, 1.0, "1", "2"),
        (P, None, 1.0, "1", "2"),
        (P, Q, 1.0, None, "2"),
        (P, Q, 1.0, "1", None),
        (P, Q, None, "1", "2"),
        (P, Q, 0.0, "1", "2"),
        (P, Q, -1.0, "1", "2"),
        (P, Q, float("nan"), "1", "2"),
        (Q, P, 1.0, "", "2"),  # drop-off before pickup, empty zone text: both kept
    ]
    df = raw(spark, rows)
    clean = T.clean_trips(df).collect()
    assert len(clean) == 1 and clean[0].pickup_ts == Q and clean[0].pu_zone == ""
    reasons = [r.reason for r in T.trip_rejects(df).orderBy("distance").collect()]
    assert sorted(reasons) == sorted(
        [
            "pickup_missing",
            "dropoff_missing",
            "pu_zone_missing",
            "do_zone_missing",
            "distance_missing",
            "distance_not_positive",
            "distance_not_positive",
            "distance_not_positive",
        ]
    )
    assert T.trip_rejects(df).count() + T.clean_trips(df).count() == df.count()


def test_window_bounds_are_inclusive(spark):
    edge = dt.datetime(2019, 6, 30, 0, 0, 0)
    rows = [(edge, edge, 1.0, "1", "2"), (edge + dt.timedelta(seconds=1), edge, 1.0, "1", "2")]
    kept = T.filter_pickup_window(T.clean_trips(raw(spark, rows))).collect()
    assert [r.pickup_ts for r in kept] == [edge]


def test_repeated_rows_stay_repeated(spark):
    rows = [(P, Q, 1.0, "1", "2")] * 3
    assert T.clean_trips(raw(spark, rows)).count() == 3


def test_window_ignores_session_time_zone(spark):
    edge = dt.datetime(2019, 6, 30, 0, 0, 0)
    rows = [(edge, edge, 1.0, "1", "2"), (edge + dt.timedelta(seconds=1), edge, 1.0, "1", "2")]
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        kept = T.filter_pickup_window(T.clean_trips(raw(spark, rows))).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert [r.pickup_ts for r in kept] == [edge]
