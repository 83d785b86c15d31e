import datetime as dt

from pyspark.sql import functions as F

from fleetshift.functions import keys as K


def test_period_and_route_keys(spark):
    df = spark.createDataFrame([(dt.datetime(2018, 5, 28, 19, 45), 239, 237)], "ts timestamp_ntz, pu int, do int")
    r = df.select(
        K.period_key("ts").alias("p"),
        K.route_key("pu", "do").alias("k"),
        *[c.alias(n) for c, n in zip(K.split_route_key(K.route_key("pu", "do")), ["o", "d"])],
        K.hour_start("ts").alias("h"),
    ).first()
    assert (r.p, r.k, r.o, r.d, r.h) == (2018052819, 1239237, 239, 237, dt.datetime(2018, 5, 28, 19, 0))


def test_guarded_ids(spark):
    texts = ["7", "007", " 7", "161 ", "N/A", "", "1.5", "-3", "1043", "zone", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.g for r in df.select(K.guarded_zone_id("t").alias("g")).collect()]
    assert got == [7, 7, 7, 161, 0, 0, 0, -3, 1043, 0, None]


def test_strict_ids_fail_on_text(spark):
    df = spark.createDataFrame([(" 12",), ("N/A",)], "t string")
    assert df.limit(1).select(K.strict_zone_id("t").alias("s")).first().s == 12
    try:
        df.select(K.strict_zone_id("t")).collect()
    except Exception as e:
        assert "not an integer" in str(e)
    else:
        raise AssertionError("a non-integer zone id must fail the job")


def test_plain_key_and_collation(spark):
    df = spark.createDataFrame([("Île Verte ",), ("ILE VERTE",), ("île verte",)], "b string")
    assert {r.k for r in df.select(K.plain_key("b").alias("k")).collect()} == {"ile verte"}
    assert df.select(K.insensitive("b").alias("n")).distinct().count() == 1


def test_hour_start_ignores_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(dt.datetime(2019, 3, 10, 2, 30),)], "ts timestamp_ntz")
        assert df.select(K.hour_start("ts").alias("h")).first().h == dt.datetime(2019, 3, 10, 2, 0)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_add_minutes_truncates_and_keeps_null(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2019, 12, 31, 23, 0), 59.9), (dt.datetime(2019, 12, 31, 23, 0), None)], "ts timestamp_ntz, m double"
    )
    got = [r.t for r in df.select(K.add_minutes("ts", "m").alias("t")).collect()]
    assert got == [dt.datetime(2019, 12, 31, 23, 59), None]


def test_integer_avg_truncates(spark):
    df = spark.createDataFrame([(1,), (2,), (2,)], "x int")
    assert df.agg(K.integer_avg("x").alias("a")).first().a == 1
    assert df.agg(F.sum("x")).first()[0] == 5


def test_route_key_split_inverts_key(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    @settings(max_examples=10, deadline=None)
    @given(st.lists(st.tuples(st.integers(0, 999), st.integers(0, 999)), min_size=1, max_size=50))
    def check(pairs):
        df = spark.createDataFrame(pairs, "p int, d int").select(K.route_key("p", "d").alias("k"), "p", "d")
        o, d = K.split_route_key("k")
        assert df.where((o != F.col("p")) | (d != F.col("d"))).count() == 0

    check()


def test_whole_seconds_ignore_daylight_saving_gaps(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame(
            [(dt.datetime(2018, 3, 11, 1, 56, 13), dt.datetime(2018, 3, 11, 2, 36, 47, 900000))],
            "a timestamp_ntz, b timestamp_ntz",
        )
        assert df.select(K.whole_seconds_between("a", "b").alias("s")).first().s == 2434
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
