"""Scalar rules: parsing, text forms, fingerprints, keys, casts and labels."""

import datetime as dt

import pytest

from tripmart.functions import columns as C
from tripmart.operators.loading import trip_fingerprint


def one(spark, rows, schema, expr):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_fingerprint_matches_known_hash(spark):
    df = spark.createDataFrame(
        [("2", dt.datetime(2020, 1, 5, 8, 0), dt.datetime(2020, 1, 5, 8, 10), "7", "41", 10.0,
          2.5)],
        "vendorid string, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, "
        "pickup_location_id string, dropoff_location_id string, fare_amount double, "
        "trip_distance double")
    assert df.select(trip_fingerprint(df)).first()[0] == "5d76244e0bf0c12a737ebc8793fad7c3"


def test_fingerprint_has_no_separator(spark):
    schema = ("vendorid string, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, "
              "pickup_location_id string, dropoff_location_id string, fare_amount double, "
              "trip_distance double, tip_amount double")
    t = dt.datetime(2020, 1, 5, 8, 0)
    df = spark.createDataFrame([("2", t, t, "1", "23", 5.0, 1.0, 1.0),
                                ("2", t, t, "12", "3", 5.0, 1.0, 2.0)], schema)
    fps = [r[0] for r in df.select(trip_fingerprint(df)).collect()]
    assert fps[0] == fps[1]
    sep = [r[0] for r in df.select(trip_fingerprint(df, sep="|")).collect()]
    assert sep[0] != sep[1]


def test_fingerprint_nulls_are_empty_and_absent_columns_count_empty(spark):
    df = spark.createDataFrame([(None, None, None, None, None)],
                               "vendorid string, pickup_datetime timestamp_ntz, "
                               "dropoff_datetime timestamp_ntz, pickup_location_id string, "
                               "dropoff_location_id string")
    import hashlib
    assert df.select(trip_fingerprint(df)).first()[0] == hashlib.md5(b"").hexdigest()


def test_surrogate_key(spark):
    got = one(spark, [("2", dt.datetime(2020, 1, 5, 8, 0))],
              "v string, p timestamp_ntz", C.surrogate_key("v", "p"))
    assert got == ["e3885120dea0e7b7d48ad721048a42d3"]
    import hashlib
    null = one(spark, [(None, None)], "v string, p timestamp_ntz", C.surrogate_key("v", "p"))
    token = "_dbt_utils_surrogate_key_null_"
    assert null == [hashlib.md5(f"{token}-{token}".encode()).hexdigest()]


@pytest.mark.parametrize("value,text", [
    (10.0, "10"), (2.5, "2.5"), (0.0, "0"), (-4.1, "-4.1"), (1e7, "10000000"),
    (123456789.0, "123456789"), (1.5e-4, "0.00015"), (0.001, "0.001"), (-2.5e-7, "-0.00000025"),
    (0.30000000000000004, "0.30000000000000004"), (1.25e10, "12500000000"), (None, None),
])
def test_double_text(spark, value, text):
    assert one(spark, [(value,)], "x double", C.double_text("x")) == [text]


def test_timestamp_text_drops_trailing_fraction_zeros(spark):
    got = one(spark, [(dt.datetime(2020, 1, 1, 10, 0, 0, 500000),),
                      (dt.datetime(2020, 1, 1, 10, 0),)], "t timestamp_ntz",
              C.timestamp_text("t"))
    assert got == ["2020-01-01 10:00:00.5", "2020-01-01 10:00:00"]


@pytest.mark.parametrize("text,value", [
    ("2020-01-05 08:00:00", dt.datetime(2020, 1, 5, 8, 0)),
    ("2020-01-05 08:00:00.25", dt.datetime(2020, 1, 5, 8, 0, 0, 250000)),
    ("junk", None), ("0000-00-00 00:00:00", None), ("2020-13-45 25:61:00", None),
    ("2019-02-29 00:00:00", None), ("2020-1-5 08:00:00", None), (" 2020-01-05 08:00:00", None),
    ("NaT", None), ("", None), (None, None),
])
def test_parse_timestamp(spark, text, value):
    assert one(spark, [(text,)], "t string", C.parse_timestamp("t")) == [value]


@pytest.mark.parametrize("text,value", [
    ("17.1", 17.1), (" 42 ", 42.0), ("-4", -4.0), ("1e3", 1000.0), (".5", 0.5), ("2.", 2.0),
    ("+3.5E-1", 0.35), ("abc", None), ("NaN", None), ("nan", None), ("inf", None),
    ("1d", None), ("", None), ("1e999", None), (None, None),
])
def test_parse_number(spark, text, value):
    df = spark.createDataFrame([(text,)], "t string").select(C.parse_number("t").alias("x"))
    assert [r[0] for r in df.select(C.finite("x")).collect()] == [value]


def test_null_tokens(spark):
    got = one(spark, [("N",), ("Y",), ("NULL",), ("No",), ("nan",), ("NaT",), ("",), (" N",)],
              "t string", C.nullify_tokens("t"))
    assert got == [None, "Y", None, "No", None, None, None, " N"]


def test_safe_int(spark):
    got = one(spark, [("1.0",), ("2.9",), ("-1.5",), (None,), (" 42 ",), ("1e2",)], "t string",
              C.safe_int("t"))
    assert got == [1, 2, -2, 0, 42, 100]


def test_safe_int_fails_on_text(spark):
    with pytest.raises(Exception, match="not an integer"):
        one(spark, [("B00001",)], "t string", C.safe_int("t"))


def test_strict_double_fails_on_text(spark):
    with pytest.raises(Exception, match="not a number"):
        one(spark, [("cash",)], "t string", C.strict_double("t", "payment_type"))
    assert one(spark, [(" 2 ",), (None,)], "t string", C.strict_double("t", "p")) == [2.0, None]


def test_payment_labels(spark):
    got = one(spark, [(1,), (2,), (3,), (4,), (5,), (6,), (7,), (0,), (None,)], "c int",
              C.payment_label("c"))
    assert got == ["Credit card", "Cash", "No charge", "Dispute", "Unknown", "Voided trip",
                   "Empty", "Empty", "Empty"]


def test_relabel_service_zone(spark):
    got = one(spark, [("Boro Zone",), ("Yellow Zone",), ("N/A",)], "z string",
              C.relabel_service_zone("z"))
    assert got == ["Green Zone", "Yellow Zone", "N/A"]


def test_month_start_is_wall_clock_in_any_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        t = dt.datetime(2020, 3, 8, 2, 30)
        df = spark.createDataFrame([(t,)], "t timestamp_ntz")
        assert df.select(C.wall_clock("t")).first()[0] == t
        assert df.select(C.month_start("t")).first()[0] == dt.datetime(2020, 3, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_file_period_and_lineage_tag(spark):
    df = spark.createDataFrame([("green_tripdata_2020-03_000.csv.gz",),
                                ("yellow_tripdata_2019-12_012.csv.gz",)], "source_file string")
    rows = df.select(C.file_period("source_file"), C.file_period_code("source_file"),
                     C.lineage_tag("green", "source_file"), C.file_period_start("source_file"),
                     C.file_name("source_file")).collect()
    assert tuple(rows[0]) == ("2020-03", 202003, "green_3data", dt.datetime(2020, 3, 1),
                              "green_tripdata_2020-03_000.csv.gz")
    assert tuple(rows[1])[:3] == ("2019-12", 201912, "green_12data")


def test_file_name_is_the_end_of_any_path(spark):
    df = spark.createDataFrame([("s3://bucket/landing/yellow_tripdata_2020-06_001.csv.gz",), ("file:/x/green-jan.csv",), ("a b.csv",)], "p string")
    assert [r[0] for r in df.select(C.file_name("p")).collect()] == ["yellow_tripdata_2020-06_001.csv.gz", "green-jan.csv", "a b.csv"]


def test_landing_time_is_in_utc_in_every_session(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        (r,) = spark.sql("SELECT timestamp_millis(1583064000123) AS t").select(C.utc_wall_clock("t")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert r[0] == dt.datetime(2020, 3, 1, 12, 0, 0, 123000)


def test_expressions_stay_jvm_side(spark):
    df = spark.createDataFrame([("1.5",)], "t string").select(
        C.parse_number("t").alias("x")).select(C.double_text("x"), C.safe_int("x"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan
