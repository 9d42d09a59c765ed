"""Staging, dimension, fact and mart rules on small built rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from helpers import GFEB, GJAN, JAN, green, green_feed, yellow, yellow_feed
from tripmart.operators import cleaning, loading, modelling
from tripmart.schemas import GREEN, STAGING_COLUMNS, YELLOW
from tripmart.sources.feeds import seed_from_table

ZONES = [(1, "EWR", "Newark Airport", "EWR"), (7, "Queens", "Astoria", "Boro Zone"),
         (41, "Manhattan", "Central Harlem", "Boro Zone"),
         (56, "Queens", "Corona", "Boro Zone"), (57, "Queens", "Corona", "Boro Zone"),
         (264, "Unknown", "NA", "N/A"), (265, "Unknown", "N/A", "N/A")]


@pytest.fixture
def zones(spark):
    return seed_from_table(spark.createDataFrame(
        ZONES, "locationid long, borough string, zone string, service_zone string"))


def raw_rows(spark, spec, rows, service):
    feed = (green_feed if spec is GREEN else yellow_feed)(spark, rows)
    return loading.conform_to_raw(cleaning.clean_feed(feed, spec), service, keep=())


def test_green_dedup_keeps_lowest_fingerprint(spark):
    a = green(GJAN, fare="10")
    b = green(GJAN, fare="11")
    raw = raw_rows(spark, GREEN, [a, b, b], "green")
    fps = sorted(r[0] for r in raw.select("unique_row_id").distinct().collect())
    stg = modelling.stg_green(raw)
    assert [r.unique_row_id for r in stg.collect()] == [fps[0]]
    assert stg.columns == STAGING_COLUMNS


def test_yellow_keeps_repeats_and_filters_one_year(spark):
    rows = [yellow(JAN, pickup=p) for p in
            ("2019-12-31 23:59:59", "2020-01-01 00:00:00", "2021-01-01 00:00:00", "junk")]
    rows.append(yellow(JAN, pickup="2020-01-01 00:00:00"))
    rows.append(yellow(JAN, vendor=None))
    raw = raw_rows(spark, YELLOW, rows, "yellow")
    got = [r.pickup_datetime for r in modelling.stg_yellow(raw, 2020).collect()]
    assert got == [dt.datetime(2020, 1, 1)] * 2


def test_vendor_text_variants_are_different_trips(spark):
    raw = raw_rows(spark, GREEN, [green(GJAN, vendor="1"), green(GJAN, vendor="1.0")], "green")
    stg = modelling.stg_green(raw).collect()
    assert len(stg) == 2
    assert {r.vendorid for r in stg} == {1}
    assert len({r.tripid for r in stg}) == 2


def test_staging_types_and_labels(spark):
    raw = raw_rows(spark, GREEN, [green(GJAN, payment="6.0", trip_type=None, pu=" 42 ",
                                        passenger_count=None, fare="12.34567")], "green")
    r = modelling.stg_green(raw).first()
    assert (r.payment_type, r.payment_type_description) == (6, "Voided trip")
    assert (r.trip_type, r.pickup_locationid, r.passenger_count) == (0, 42, 0)
    assert str(r.fare_amount) == "12.3457"


def test_dim_zones_relabels_only_service_zone(spark, zones):
    extra = seed_from_table(spark.createDataFrame(
        [(2, "Brooklyn", "Borough Park", "Boro Zone")],
        "locationid long, borough string, zone string, service_zone string"))
    dim = {r.locationid: r for r in modelling.dim_zones(zones.unionByName(extra)).collect()}
    assert dim[2].zone == "Borough Park" and dim[2].service_zone == "Green Zone"
    assert dim[264].zone == "NA" and dim[265].service_zone == "N/A"


def test_fact_drops_unknown_and_missing_zones(spark, zones):
    rows = [yellow(JAN, pu="7", do="41"), yellow(JAN, pu="264", do="41"),
            yellow(JAN, pu="999", do="41"), yellow(JAN, pu=None, do="41"),
            yellow(JAN, pu="41", do="265")]
    raw = raw_rows(spark, YELLOW, rows, "yellow")
    empty = modelling.stg_green(raw.limit(0))
    fact = modelling.fact_trips(empty, modelling.stg_yellow(raw), modelling.dim_zones(zones))
    got = [(r.pickup_zone, r.dropoff_zone, r.service_type) for r in fact.collect()]
    assert got == [("Astoria", "Central Harlem", "Yellow")]


def test_mart_merges_zone_names_and_keeps_null_sums(spark, zones):
    rows = [yellow(JAN, pu="56", fare="10"), yellow(JAN, pu="57", fare="5",
                                                   passenger_count=None),
            yellow(JAN, pu="7", total="abc")]
    raw = raw_rows(spark, YELLOW, rows, "yellow")
    fact = modelling.fact_trips(modelling.stg_green(raw.limit(0)), modelling.stg_yellow(raw),
                                modelling.dim_zones(zones))
    mart = {r.revenue_zone: r for r in modelling.monthly_zone_revenue(fact).collect()}
    corona = mart["Corona"]
    assert corona.total_monthly_trips == 2
    assert float(corona.revenue_monthly_fare) == 15.0
    assert corona.avg_monthly_passenger_count == 0.5
    assert corona.revenue_month == dt.datetime(2020, 1, 1)
    assert mart["Astoria"].revenue_monthly_total_amount is None
    assert mart["Astoria"].revenue_monthly_ehail_fee is None


def test_dedup_losers_complements_survivors(spark):
    # Hot groups and exact repeats, with a tiny chunk so the split expansion path runs.
    rows = []
    for i in range(40):
        rows.append(green(GJAN, fare=str(i % 3), pickup="2020-01-05 08:00:00"))
    rows += [green(GFEB, fare="7", pickup=None)] * 5 + [green(GFEB, fare="8", pickup=None)]
    rows += [green(GFEB, fare="9", vendor=None)]
    raw = raw_rows(spark, GREEN, rows, "green")
    keyed = modelling.drop_null_keys(raw, ["vendorid"])
    from tripmart.operators import modelling as m
    counted = keyed.groupBy(*keyed.columns).agg(F.count(F.lit(1)).alias("_n"))
    expanded = m.expand_counts(counted, "_n", chunk=3)
    assert sorted(map(tuple, expanded.collect())) == sorted(map(tuple, keyed.collect()))
    losers = modelling.dedup_losers(keyed, ["vendorid", "pickup_datetime"], ["unique_row_id"])
    kept = modelling.dedup_by_key(keyed, ["vendorid", "pickup_datetime"], ["unique_row_id"])
    assert sorted(map(tuple, losers.unionByName(kept).collect())) == \
        sorted(map(tuple, keyed.collect()))
    assert kept.count() == 2


def test_dev_sample_is_ordered_and_capped(spark):
    rows = [yellow(JAN, fare=str(i)) for i in range(7)]
    raw = raw_rows(spark, YELLOW, rows, "yellow")
    sample = modelling.stg_yellow(raw, sample=3).collect()
    allfps = sorted(r.unique_row_id for r in modelling.stg_yellow(raw).collect())
    assert [r.unique_row_id for r in sample] == allfps[:3]
