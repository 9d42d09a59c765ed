"""Standing models: a refresh rewrites only the months that new files touch, and equals a full build."""

import datetime as dt
import os
import tempfile
from pathlib import Path

from helpers import green, yellow

from tripmart.operators import modelling, reports
from tripmart.plans import jobs, refresh
from tripmart.sources.tables import Warehouse

ZONES = [(7, "Queens", "Astoria", "Boro Zone"), (41, "Manhattan", "Harlem", "Boro Zone"), (264, "Unknown", "NV", "N/A")]


def stored(wh, table):
    """Data files of each partition of a stored table."""
    root = Path(wh.path(table).removeprefix("file:"))
    return {str(p.relative_to(root)): sorted(f.name for f in p.glob("part-*")) for p in root.glob("*/*")}


def test_namespaces_hold_their_own_views(spark):
    base = Warehouse.for_run(spark, "two_namespaces")
    for name, rows in (("dev", [(1,), (2,)]), ("prod", [(1,)])):
        wh = Warehouse(spark, base.root, name)
        wh.write(spark.createDataFrame(rows, "x int"), "numbers")
        wh.create_view("doubled", f"SELECT 2 * x AS x FROM {name}.numbers")
    assert [sorted(r.x for r in spark.table(f"{name}.doubled").collect()) for name in ("dev", "prod")] == [[2, 4], [2]]


def test_staging_views_equal_the_operators(spark, sf_small):
    wh = Warehouse.for_run(spark, "views", "prod")
    raw = jobs.build_raw(wh, spark, sf_small)
    models = jobs.publish_models(wh, jobs.seed(spark, sf_small))
    for name, whole in (("stg_green_trips", modelling.stg_green(raw["green"])), ("stg_yellow_trips", modelling.stg_yellow(raw["yellow"]))):
        (r,) = reports.row_differences(whole, models[name]).collect()
        assert (r.rows_added, r.rows_removed) == (0, 0) and r.rows_before > 0


def test_row_differences_pair_equal_rows_once(spark):
    a, b = (spark.createDataFrame(rows, "x int, y string") for rows in ([(1, None), (1, None), (2, "a")], [(1, None), (2, "A"), (3, "b")]))
    assert tuple(reports.row_differences(a, b).first()) == (3, 3, 2, 2)
    assert tuple(reports.row_differences(a.limit(0), b.limit(0)).first()) == (0, 0, 0, 0)


def test_travel_guide_takes_values_that_occur(spark):
    at = lambda s: dt.datetime(2020, 1, 1, 8) + dt.timedelta(seconds=s)
    rows = [("Q", "A", "Q", "B", at(0), at(s), 1.0 * s) for s in (10.9, 20, 30, 40)] + [("Q", "A", "Q", "B", at(5), at(5), None), ("Q", "B", "Q", "A", None, at(1), None)]
    fact = spark.createDataFrame(rows, "pickup_borough string, pickup_zone string, dropoff_borough string, dropoff_zone string, "
                                       "pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, total_amount double")
    got = {r.pickup_zone: tuple(r)[4:] for r in reports.zone_travel_guide(fact).collect()}
    assert got == {"A": (5, 4, 20, 40, 20.0), "B": (1, 0, None, None, None)}
