import datetime as dt
import random

from hypothesis import given, settings
from hypothesis import strategies as st

from fleetshift.operators import allocate as A
from fleetshift.operators import balance as B
from fleetshift.sources.tables import FORECAST_SCHEMA, ROUTES_SCHEMA


def routes(spark, rows):
    return spark.createDataFrame(rows, ROUTES_SCHEMA)


def test_arrival_period_uses_route_minutes(spark):
    forecast = spark.createDataFrame([(2019, 12, 31, 23, 1001002, 1.0), (2019, 12, 31, 23, 1001003, 1.0)], FORECAST_SCHEMA)
    r = routes(spark, [(1001002, 1, 2, 1.0, 59), (1001003, 1, 3, 1.0, 60)])
    got = sorted((x.do_zone, x.do_period) for x in B.forecast_flows(forecast, r).collect())
    assert got == [(2, 2019123123), (3, 2020010100)]


def test_unknown_routes_drop_and_duplicate_pairs_repeat(spark):
    forecast = spark.createDataFrame([(2019, 7, 1, 0, 1001002, 1.0), (2019, 7, 1, 0, 1009009, 1.0)], FORECAST_SCHEMA)
    r = routes(spark, [(1001002, 1, 2, 1.0, 5), (1001002, 1, 2, 2.0, 6)])
    assert B.forecast_flows(forecast, r).count() == 2


def test_one_sided_zones_have_no_surplus_or_deficit(spark):
    # Zone 1 sends 9 to zone 2 and receives nothing; zone 2 receives 9 and sends nothing.
    forecast = spark.createDataFrame([(2019, 7, 1, 0, 1001002, 9.0)], FORECAST_SCHEMA)
    fb = B.ForecastBalance(forecast, routes(spark, [(1001002, 1, 2, 1.0, 5)]))
    assert fb.surpluses.count() == 0 and fb.deficits.count() == 0


def test_fractional_surplus_truncates_to_zero_row(spark):
    # Zone 1 receives 2.4 and sends 2.0.
    forecast = spark.createDataFrame([(2019, 7, 1, 0, 1002001, 2.4), (2019, 7, 1, 0, 1001003, 2.0)], FORECAST_SCHEMA)
    r = routes(spark, [(1002001, 2, 1, 1.0, 5), (1001003, 1, 3, 1.0, 5)])
    fb = B.ForecastBalance(forecast, r)
    assert [tuple(x) for x in fb.surpluses.where("zone = 1").collect()] == [(2019070100, 1, 0)]


def allocation_case(spark):
    surpluses = spark.createDataFrame([(1, 1, 5), (1, 2, 4), (1, 3, 6)], "period int, zone int, surplus int")
    deficits = spark.createDataFrame([(1, 10, 7), (1, 20, 4), (1, 30, 5), (1, 40, 9)], "period int, zone int, deficit int")
    r = routes(
        spark,
        [
            (0, 1, 10, 1.0, 1), (0, 2, 10, 2.0, 1), (0, 3, 10, 2.0, 1), (0, 2, 20, 0.5, 1),
            (0, 1, 20, 3.0, 1), (0, 3, 40, 1.0, 1), (0, 10, 1, 2.5, 1), (0, 10, 2, 1.5, 1),
        ],
    )
    return surpluses, deficits, r


def test_nearest_first_allocation_case(spark):
    surpluses, deficits, r = allocation_case(spark)
    got = sorted(tuple(x) for x in A.allocate(deficits, r, surpluses, 0, 9).collect())
    assert got == [(1, 10, 1, 7, 5), (1, 10, 2, 2, 2), (1, 20, 2, 4, 4), (1, 40, 3, 9, 6)]


def test_period_bounds_compare_as_integers(spark):
    deficits = spark.createDataFrame(
        [(2019070023, 1, 1), (2019070100, 1, 1), (2019070123, 2, 1), (2019070200, 3, 1)], "period int, zone int, deficit int"
    )
    got = [(r.idx, r.period) for r in A.number_deficits(deficits, 2019070100, 2019070124).orderBy("idx").collect()]
    assert got == [(1, 2019070100), (2, 2019070123)]


def sequential_greedy(deficit, donors):
    """The procedure as the planners write it: walk donors nearest first until the deficit is met."""
    out, need = [], deficit
    for from_zone, surplus in donors:
        if need <= 0:
            break
        take = min(surplus, need)
        out.append((from_zone, need, take))
        need -= take
    return out


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 15), st.lists(st.tuples(st.integers(0, 4), st.integers(0, 6)), max_size=6)), min_size=1, max_size=6))
def test_window_allocation_equals_sequential_greedy(spark, groups):
    cand, expected = [], []
    for zone, (deficit, donors) in enumerate(groups):
        ranked = sorted(((d, float(dist), i) for i, (dist, d) in enumerate(donors)), key=lambda x: (x[1], x[2]))
        for rank, (surplus, dist, donor) in enumerate(ranked, start=1):
            cand.append((1, zone, deficit, donor, dist, surplus, rank))
        for from_zone, need, take in sequential_greedy(deficit, [(d, s) for s, _, d in ranked]):
            expected.append((1, zone, from_zone, need, take))
    df = spark.createDataFrame(
        cand, "period int, zone int, deficit int, from_zone int, avg_distance double, surplus int, rank int"
    )
    got = sorted(tuple(r) for r in A.allocate_nearest(df).collect())
    assert got == sorted(expected)


def stock_brute_force(rows):
    """Deficits in zone order, donors in rank order, each donor's stock shared across recipients."""
    stock, out = {}, []
    for zone in sorted({r[1] for r in rows}):
        cands = sorted((r for r in rows if r[1] == zone), key=lambda r: r[6])
        need = cands[0][2]
        for _, _, _, donor, _, surplus, _ in cands:
            if need <= 0:
                break
            left = stock.setdefault(donor, surplus)
            take = min(left, need)
            if take > 0:
                out.append((1, zone, donor, need, take))
                stock[donor] = left - take
                need -= take
    return sorted(out)


def test_stock_conserving_allocation_matches_brute_force(spark):
    rnd = random.Random(7)
    rows = []
    for zone in range(12):
        deficit = rnd.randint(0, 20)
        donors = rnd.sample(range(20, 30), rnd.randint(0, 5))
        for rank, donor in enumerate(donors, start=1):
            rows.append((1, zone, deficit, donor, float(rank), 3 + donor % 7, rank))
    df = spark.createDataFrame(rows, "period int, zone int, deficit int, from_zone int, avg_distance double, surplus int, rank int")
    got = sorted(tuple(r) for r in A.stock_conserving_allocation(df).collect())
    assert got == stock_brute_force(rows)
    given_by = {}
    for _, _, donor, _, q in got:
        given_by[donor] = given_by.get(donor, 0) + q
    assert all(given_by[d] <= 3 + d % 7 for d in given_by)


def test_unmet_and_overcommitment(spark):
    surpluses, deficits, r = allocation_case(spark)
    numbered = A.number_deficits(deficits, 0, 9)
    allocation = A.allocate_nearest(A.rank_donors(A.donor_candidates(numbered, r, surpluses)))
    unmet = {x.zone: (x.donors, x.allocated, x.shortfall) for x in A.unmet_deficits(numbered, allocation).collect()}
    assert unmet == {10: (2, 7, 0), 20: (1, 4, 0), 30: (0, 0, 5), 40: (1, 6, 3)}
    over = [tuple(x) for x in A.donor_overcommitment(allocation, surpluses).collect()]
    assert over == [(1, 2, 4, 6, 2, 2)]


def test_allocation_plan_has_no_cartesian_or_python(spark):
    surpluses, deficits, r = allocation_case(spark)
    plan = A.allocate(deficits, r, surpluses, 0, 9)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
