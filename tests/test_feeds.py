"""Feed sources and sinks: header binding, exact CSV round trips, the seed, cleaning rules."""

import csv
import datetime as dt
import gzip
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from helpers import JAN, yellow, yellow_feed
from tripmart.operators import cleaning
from tripmart.schemas import FHV, GREEN, YELLOW, cleaned_schema
from tripmart.sources import feeds


def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def write_gz_csv(path, header, rows, encoding="ISO-8859-1"):
    with gzip.open(path, "wt", encoding=encoding, newline="") as f:
        w = csv.writer(f)
        w.writerow(header)
        w.writerows(rows)


def test_clean_binds_by_name_and_handles_optional_columns(spark):
    feed = yellow_feed(spark, [yellow(JAN, congestion_surcharge="2.5")]).drop(
        "congestion_surcharge")
    shuffled = feed.select(*reversed(feed.columns)).withColumnRenamed("VendorID", "vendorID")
    out = cleaning.clean_feed(shuffled, YELLOW)
    assert out.columns == cleaned_schema(YELLOW).fieldNames()
    r = out.first()
    assert r.vendorid == "1" and r.congestion_surcharge is None and r.fare_amount == 10.0
    with pytest.raises(ValueError, match="VendorID"):
        cleaning.clean_feed(feed.drop("VendorID"), YELLOW)


def test_clean_green_and_fhv_columns(spark):
    green = spark.createDataFrame([("green_tripdata_2020-01_000.csv.gz",)], "source_file string")
    for h in GREEN.headers:
        if h not in ("ehail_fee", "trip_type", "congestion_surcharge"):
            green = green.withColumn(h, F.lit("1"))
    out = cleaning.clean_feed(green, GREEN).first()
    assert out.ehail_fee is None and out.trip_type is None and out.passenger_count == 1.0
    fhv = spark.createDataFrame(
        [("fhv_tripdata_2019-11_000.csv.gz", "B01234 ", "2019-11-01 10:00:00", "junk",
          None, "N", "b00002")],
        "source_file string, dispatching_base_num string, pickup_datetime string, "
        "dropOff_datetime string, PUlocationID string, DOlocationID string, "
        "Affiliated_base_number string")
    r = cleaning.clean_feed(fhv, FHV).first()
    assert (r.vendorid, r.dropoff_datetime, r.dropoff_location_id, r.trip_type,
            r.store_and_fwd_flag) == ("B01234 ", None, None, None, "b00002")


def test_coercion_report_brute_force(spark):
    rows = [yellow(JAN, fare="abc", tip="NaN"), yellow(JAN, fare="1", vendor="N",
                                                       pickup="junk"),
            yellow(JAN, fare=None, dist="")]
    feed = yellow_feed(spark, rows)
    got = {(r.column_name): (r.nulled, r.file_rows)
           for r in cleaning.coercion_report(feed, YELLOW).collect()}
    assert got == {"fare_amount": (1, 3), "tip_amount": (1, 3), "vendorid": (1, 3),
                   "pickup_datetime": (1, 3), "trip_distance": (1, 3),
                   "store_and_fwd_flag": (3, 3)}


def test_off_period_rows(spark):
    rows = [yellow(JAN), yellow(JAN, pickup="2019-12-28 10:00:00"),
            yellow(JAN, pickup="2019-12-29 10:00:00"), yellow(JAN, pickup="junk"),
            yellow(JAN, pickup=None)]
    got = sorted((r.pickup_month is None, r.rows)
                 for r in cleaning.off_period_rows(yellow_feed(spark, rows), YELLOW).collect())
    assert got == [(False, 2), (True, 2)]


def test_exact_csv_round_trip_and_per_name_replacement(spark):
    # Made-up odd values for the test: unicode junk, quotes, separators, edge spaces, newlines.
    # Cleaned text never holds the empty string (it is a null token), and CSV reads it as NULL.
    odd = ["ÿ€漢字" * 300, ' 42 ', 'a,"b"', "line\nbreak", "x", None]
    rows = [(f"yellow_2020_{1 + i % 2}", v, dt.datetime(2020, 1, 5, 8, 0, 0, 123450), 2.5)
            for i, v in enumerate(odd)]
    schema = "cleaned_name string, flag string, t timestamp_ntz, x double"
    df = spark.createDataFrame(rows, schema)
    out = os.path.join(scratch(), "csv")
    feeds.write_clean_csv(df, out)
    back = feeds.read_clean_csv(spark, out, df.schema)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)
    feeds.write_clean_csv(df.where("cleaned_name = 'yellow_2020_1'").limit(1), out)
    names = sorted(r[0] for r in feeds.read_clean_csv(spark, out, df.schema)
                   .select("cleaned_name").collect())
    assert names.count("yellow_2020_1") == 1 and names.count("yellow_2020_2") == 3


def test_read_feed_csv_binds_each_file_by_its_header(spark):
    d = scratch()
    write_gz_csv(os.path.join(d, "fhv_tripdata_2019-01_000.csv.gz"),
                 ["dispatching_base_num", "pickup_datetime", "dropOff_datetime",
                  "PUlocationID", "DOlocationID", "SR_Flag", "Affiliated_base_number"],
                 [["B1", "2019-01-01 10:00:00", "2019-01-01 10:30:00", "7", "41", "", "B9"]])
    write_gz_csv(os.path.join(d, "fhv_tripdata_2019-02_000.csv.gz"),
                 ["pickup_datetime", "dispatching_base_num", "DOlocationID", "PUlocationID",
                  "dropOff_datetime", "Affiliated_base_number"],
                 [["2019-02-01 10:00:00", "B2", "41", "7", "2019-02-01 10:30:00", "B8"]])
    feed = feeds.read_feed_csv(spark, d, FHV)
    got = sorted((r.source_file, r.dispatching_base_num, r.PUlocationID, r.SR_Flag)
                 for r in feed.collect())
    assert got == [("fhv_tripdata_2019-01_000.csv.gz", "B1", "7", None),
                   ("fhv_tripdata_2019-02_000.csv.gz", "B2", "7", None)]
    cleaned = cleaning.clean_feed(feed, FHV)
    assert cleaned.where("trip_type IS NOT NULL").count() == 0


def test_load_csv_by_header_is_strict(spark):
    from pyspark.sql.types import DoubleType, StringType, StructField, StructType
    schema = StructType([StructField("a", StringType()), StructField("x", DoubleType())])
    d = scratch()
    with open(os.path.join(d, "one.csv"), "w") as f:
        f.write("x,a\n1.5,hi\n,\n")
    got = sorted(map(tuple, feeds.load_csv_by_header(spark, d, schema).collect()), key=str)
    assert got == sorted([("hi", 1.5), (None, None)], key=str)
    with open(os.path.join(d, "two.csv"), "w") as f:
        f.write("x,a\nabc,hi\n")
    with pytest.raises(Exception, match="not a number"):
        feeds.load_csv_by_header(spark, d, schema).collect()
    e = scratch()
    with open(os.path.join(e, "three.csv"), "w") as f:
        f.write("x,zz\n1,2\n")
    with pytest.raises(Exception, match="zz"):
        feeds.load_csv_by_header(spark, e, schema).collect()


def test_seed_keeps_literal_na(spark):
    d = scratch()
    path = os.path.join(d, "zones.csv")
    with open(path, "w") as f:
        f.write('"LocationID","Borough","Zone","service_zone"\n'
                '264,"Unknown","NV","N/A"\n265,"Unknown","NA","N/A"\n')
    got = [tuple(r) for r in feeds.load_seed(spark, path).collect()]
    assert got == [(264, "Unknown", "NV", "N/A"), (265, "Unknown", "NA", "N/A")]
