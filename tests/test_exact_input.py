"""Input that is easily altered or lost on its way: quotes, zones, bad values, restarts."""

import datetime as dt
import os
import tempfile

import pytest
from helpers import FEB, JAN, MAR, yellow, yellow_feed
from pyspark.sql import functions as F

from tripmart.functions.columns import parse_timestamp, safe_int, strict_double
from tripmart.operators import loading, modelling, reports
from tripmart.operators.cleaning import clean_feed
from tripmart.plans import jobs
from tripmart.schemas import YELLOW
from tripmart.sources.tables import Warehouse

#: Made up for the test: a cell that a careless CSV reader changes.
NOTE = 'say "hi", C:\\dir\\ and\nmore'


def test_year_does_not_move_with_the_session_time_zone(spark):
    times = ["2019-12-31 20:00:00", "2020-01-01 00:00:00", "2020-12-31 22:00:00", "2021-01-01 00:00:00"]
    df = spark.createDataFrame([(t,) for t in times], "t string").select(F.col("t").cast("timestamp_ntz").alias("t"))
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        kept = [str(r.t) for r in modelling.filter_year(df, "t", 2020).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert kept == times[1:3]


@pytest.mark.parametrize("text", ["1d", "NaN", "Infinity", "abc"])
def test_text_that_is_no_finite_number_fails_a_load(spark, text):
    df = spark.createDataFrame([(text,)], "x string")
    with pytest.raises(Exception, match="not a number"):
        df.select(strict_double("x", "x")).collect()


def test_floor_and_time_are_taken_from_the_text_as_it_is(spark):
    df = spark.createDataFrame([("2.9999999999", "2020-01-05 08:00:00\n")], "n string, t string")
    assert tuple(df.select(safe_int("n"), parse_timestamp("t")).first()) == (2, None)
    long = {"2.99999999999999999999": 2, "-2.00000000000000000001": -3, "-2.00000000000000000000": -2, " 0000000000000041.5 ": 41, "-0.00000000000000000001": -1}
    numbers = spark.createDataFrame([(t,) for t in long], "n string").select("n", safe_int("n").alias("i"))
    assert {r.n: r.i for r in numbers.collect()} == long


def test_month_loads_share_a_warehouse_and_ignore_later_files(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = [yellow(JAN, fare="1"), yellow(FEB, fare="1"), yellow(FEB, fare="2"), yellow(MAR, payment="abc")]
    yellow_feed(spark, rows).write.parquet(f"{root}/yellow_feed.parquet")
    wh = Warehouse.for_run(spark, "standing")
    fares = lambda period: sorted(r.fare_amount for r in jobs.ingest_month(spark, root, "yellow", period, wh).collect())
    assert fares("2020-01") == [1.0]
    assert fares("2020-02") == [1.0, 2.0]
    assert fares("2020-02") == [1.0, 2.0]
    with pytest.raises(Exception, match="not a number"):
        fares("2020-03")


FACT = ("service_type string, pickup_datetime timestamp_ntz, passenger_count int, payment_type_description string, fare_amount decimal(18,4), "
        "tip_amount decimal(18,4), total_amount decimal(18,4), trip_distance decimal(18,4), pickup_borough string, pickup_zone string, "
        "dropoff_borough string, dropoff_zone string")


def fact(spark):
    from decimal import Decimal as D

    monday = dt.datetime(2020, 1, 6, 8)
    return spark.createDataFrame([
        ("Green", monday, 2, "Credit card", D(10), D(2), D(12), D(1), "Q", "A", "Q", "B"),
        ("Green", monday, 1, "Cash", D(30), D(9), D(30), D(1), "Q", "A", "Q", "C"),
        ("Green", monday, 0, "Credit card", D(10), None, None, D(1), "Q", "B", "Q", "C"),
        ("Yellow", None, 1, "Cash", D(5), D(0), D(5), D(1), "Q", "B", "Q", "C")], FACT)


def test_customer_behaviour_by_hand(spark):
    got = {r.service_type: tuple(r)[1:] for r in reports.customer_behaviour(fact(spark)).collect()}
    assert got["Green"] == (1, 8, 3, 1.0, pytest.approx(2 / 3), pytest.approx(0.2))
    assert got["Yellow"] == (None, None, 1, 1.0, 0.0, None)


def test_reports_by_hand_from_fact_and_summary(spark):
    rows = fact(spark)
    number = lambda x: None if x is None else float(x)
    kpi = reports.kpi_summary(rows).first()
    assert (kpi.total_trips, float(kpi.total_revenue), float(kpi.total_tips), kpi.avg_fare) == (4, 47.0, 11.0, 13.75)
    got = {(r.report, r.revenue_month or r.zone or r.payment_type_description): (r.trips, number(r.revenue), number(r.tips), r.trip_share)
           for r in reports.summary_reports(reports.fact_summary(rows)).collect()}
    assert got == {
        ("monthly_trend", dt.datetime(2020, 1, 1)): (3, 42.0, None, None), ("monthly_trend", None): (1, 5.0, None, None),
        ("pickup_zone_activity", "A"): (2, 42.0, None, None), ("pickup_zone_activity", "B"): (2, 5.0, None, None),
        ("dropoff_zone_activity", "B"): (1, 12.0, None, None), ("dropoff_zone_activity", "C"): (3, 35.0, None, None),
        ("payment_mix", "Credit card"): (2, 12.0, 2.0, 0.5), ("payment_mix", "Cash"): (2, 35.0, 9.0, 0.5)}


def test_first_load_needs_no_earlier_rows(spark, warehouse):
    cleaned = clean_feed(yellow_feed(spark, [yellow(JAN), yellow(JAN)]), YELLOW)
    assert loading.ingest_month(warehouse, "yellow", cleaned, "2020-01").count() == 2
