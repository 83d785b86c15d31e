import datetime as dt

import pytest

from fleetshift.operators import history as H
from fleetshift.sources.tables import CLEAN_TRIPS_SCHEMA

T0 = dt.datetime(2019, 1, 7, 8, 15)


def clean(spark, rows):
    return spark.createDataFrame(rows, CLEAN_TRIPS_SCHEMA)


def test_route_fan_out_pairs_every_inbound_with_every_outbound(spark):
    # Zone 9 at 08:00: inbound routes with 3 and 1 arrivals, outbound routes with 2 and 2 departures.
    arrive = [(T0 - dt.timedelta(minutes=30), T0, 1.0, "1", "9")] * 3 + [(T0 - dt.timedelta(minutes=30), T0, 1.0, "2", "9")]
    leave = [(T0, T0 + dt.timedelta(hours=2), 1.0, "9", "3")] * 2 + [(T0, T0 + dt.timedelta(hours=2), 1.0, "9", "4")] * 2
    flows = H.hourly_flows(clean(spark, arrive + leave))
    supply = H.hourly_route_supply(flows).where("zone = 9")
    demand = H.hourly_route_demand(flows).where("zone = 9")
    over = [tuple(r) for r in H.route_oversupply(supply, demand).collect()]
    under = [tuple(r) for r in H.route_undersupply(supply, demand).collect()]
    assert over == [(2019010708, 9, 1, 1)] * 2
    assert under == [(2019010708, 9, 1, 1)] * 2
    balance = H.history_zone_balance(flows).where("zone = 9").first()
    assert (balance.departures, balance.arrivals, balance.imbalance) == (4, 4, 0)


def test_one_sided_zone_hours_give_no_balance(spark):
    rows = [(T0, T0 + dt.timedelta(hours=3), 1.0, "1", "2")] * 9
    flows = H.hourly_flows(clean(spark, rows))
    assert H.history_zone_balance(flows).count() == 0


def test_zone_hour_profile_counts_idle_slots(spark):
    # 2017-01-01 is a Sunday; the default range has 130 of each weekday.
    rows = [(dt.datetime(2017, 1, 1, 5, 0), dt.datetime(2017, 1, 1, 6, 0), 1.0, "3", "4")] * 13
    prof = H.zone_hour_profile(spark, clean(spark, rows))
    assert prof.count() == 168
    hot = prof.where("weekday = 1 AND hour = 5").first()
    assert hot.avg_departures == pytest.approx(0.1)
    assert prof.where("avg_departures > 0").count() == 1


def test_collapsed_fan_out_equals_naive_pairing(spark):
    import random

    rnd = random.Random(3)
    sup = [(p, z, 1000 + i, rnd.randint(1, 4)) for p in range(3) for z in range(4) for i in range(rnd.randint(0, 6))]
    dem = [(p, z, 2000 + i, rnd.randint(1, 4)) for p in range(3) for z in range(4) for i in range(rnd.randint(0, 6))]
    supply = spark.createDataFrame(sup, "period int, zone int, route_key int, supply int")
    demand = spark.createDataFrame(dem, "period int, zone int, route_key int, demand int")
    naive_over = sorted((p, z, s - d, 1) for p, z, _, s in sup for q, y, _, d in dem if (p, z) == (q, y) and s > d)
    naive_under = sorted((p, z, d - s, 1) for p, z, _, s in sup for q, y, _, d in dem if (p, z) == (q, y) and s < d)
    assert sorted(tuple(r) for r in H.route_oversupply(supply, demand).collect()) == naive_over
    assert sorted(tuple(r) for r in H.route_undersupply(supply, demand).collect()) == naive_under
