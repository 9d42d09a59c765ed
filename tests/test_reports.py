"""Reports from the fact equal the same reports answered from the stored summary."""

import pytest

from tripmart.operators import reports
from tripmart.plans import jobs
from tripmart.sources.tables import Warehouse


@pytest.fixture(scope="module")
def fact(spark, sf_small):
    wh = Warehouse.for_run(spark, "reports")
    return jobs.build_models(wh, spark, sf_small, jobs.build_raw(wh, spark, sf_small))["fact"]


def rows(df, key):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple(map(str, r[:key])))


def close(a, b):
    if isinstance(a, float) or isinstance(b, float):
        return a is not None and b is not None and abs(float(a) - float(b)) <= 1e-9 * max(
            abs(float(a)), abs(float(b)), 1)
    return a == b


def same(x, y):
    return len(x) == len(y) and all(all(close(p, q) for p, q in zip(r, s)) for r, s in zip(x, y))


def test_summary_answers_every_report(fact):
    summary = reports.fact_summary(fact)
    assert same(rows(reports.kpi_summary(fact), 0), rows(reports.kpi_from_summary(summary), 0))
    assert same(rows(reports.monthly_trend(fact), 1),
                rows(reports.trend_from_summary(summary), 1))
    for role in ("pickup", "dropoff"):
        assert same(rows(reports.zone_activity(fact, role), 2),
                    rows(reports.zone_activity_from_summary(summary, role), 2))
    assert same(rows(reports.payment_mix(fact), 1),
                rows(reports.payment_mix_from_summary(summary), 1))
    total = summary.agg({"trips": "sum"}).first()[0]
    assert total == fact.count()


def test_payment_shares_sum_to_one(fact):
    shares = [r.trip_share for r in reports.payment_mix(fact).collect()]
    assert abs(sum(shares) - 1) < 1e-12 and len(shares) <= 7


def test_top_zones_order_and_ties(spark):
    activity = spark.createDataFrame(
        [("B", "z1", 5, 10.0), ("A", "z2", 5, 10.0), ("A", "z1", 5, 10.0), ("C", "z", 9, None),
         ("D", "z", 1, 50.0)],
        "pickup_borough string, pickup_zone string, trips long, revenue double")
    top = [(r.rank, r.pickup_borough, r.pickup_zone)
           for r in reports.top_zones(activity, "revenue", 3).collect()]
    assert top == [(1, "D", "z"), (2, "A", "z1"), (3, "A", "z2")]
    by_trips = [r.pickup_borough for r in reports.top_zones(activity, "trips", 10).collect()]
    assert by_trips == ["C", "A", "A", "B", "D"]
