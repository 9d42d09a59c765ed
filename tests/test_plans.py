"""Physical plans: broadcast zone joins, pruned scans, pushed filters, no Python evaluation."""

import pytest

from tripmart.operators import modelling
from tripmart.plans import jobs
from tripmart.sources.tables import Warehouse


@pytest.fixture(scope="module")
def built(spark, sf_small):
    wh = Warehouse.for_run(spark, "plans")
    raw = jobs.build_raw(wh, spark, sf_small)
    return wh, raw


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_broadcasts_the_zone_dimension(spark, sf_small, built):
    wh, raw = built
    views = jobs.staging_views(raw)
    fact = modelling.fact_trips(views["stg_green_trips"], views["stg_yellow_trips"],
                                modelling.dim_zones(jobs.seed(spark, sf_small)))
    p = plan(fact)
    assert p.count("BroadcastHashJoin") >= 2
    assert "SortMergeJoin" not in p


def test_year_filter_prunes_partitions_and_pushes_down(spark, built):
    _, raw = built
    p = plan(modelling.stg_yellow(raw["yellow"], 2020))
    assert "PartitionFilters: [isnotnull(pickup_year" in p and "(pickup_year#" in p
    pushed = p[p.index("PushedFilters: ["):].split("]")[0]
    assert "GreaterThanOrEqual(pickup_datetime,2020-01-01" in pushed
    assert "LessThan(pickup_datetime,2021-01-01" in pushed and "IsNotNull(vendorid)" in pushed


def test_dedup_is_a_partial_aggregate(spark, built):
    _, raw = built
    p = plan(modelling.stg_green(raw["green"]))
    assert "Window" not in p
    assert "partial_min" in p


@pytest.mark.parametrize("name", ["monthly_zone_revenue", "run_checks", "fingerprint_collisions",
                                  "dedup_dropped_green_trips", "tripid_conflicts"])
def test_no_python_evaluation(spark, sf_small, name):
    p = plan(getattr(jobs, name)(spark, sf_small))
    assert "Python" not in p and "ArrowEval" not in p
