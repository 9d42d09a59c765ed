"""Jobs that load into a standing warehouse, and reports that compare or account for its builds."""

import csv
import datetime as dt
import gzip
import os
import tempfile

import pytest
from helpers import FEB, GFEB, GJAN, JAN, green, green_feed, yellow, yellow_feed

from tripmart.plans import jobs
from tripmart.schemas import GREEN, SEED_SCHEMA
from tripmart.sources import feeds

DEC = "yellow_tripdata_2019-12_000.csv.gz"
LATE = dt.datetime(2021, 3, 1)


@pytest.fixture(scope="module")
def root(spark):
    """Both services with a repeat, a resent row, a missing vendor, another year and an unknown zone."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    yellow_feed(spark, [
        yellow(JAN, fare="1"), yellow(JAN, fare="1"), yellow(JAN, fare="1", landed=LATE), yellow(JAN, vendor=None),
        yellow(FEB, fare="1"), yellow(FEB, fare="2", pickup="2019-01-01 00:00:00"), yellow(FEB, fare="3", pu="264", landed=LATE),
        yellow(FEB, fare="4")]).write.parquet(f"{folder}/yellow_feed.parquet")
    green_feed(spark, [green(GJAN, fare="1"), green(GJAN, fare="2"), green(GFEB, landed=LATE, pickup="2020-02-05 08:00:00")]
               ).write.parquet(f"{folder}/green_feed.parquet")
    spark.createDataFrame([(7, "Queens", "Astoria", "Boro Zone"), (41, "Manhattan", "Harlem", "Boro Zone"), (264, "Unknown", "NV", "N/A")],
                          SEED_SCHEMA).write.parquet(f"{folder}/zone_lookup.parquet")
    return folder


def test_every_delivered_row_is_accounted_for(spark, root):
    got = {tuple(r)[:2]: tuple(r)[2:] for r in jobs.trip_reconciliation(spark, root).collect()}
    assert got == {  # delivered, of first deliveries, loaded before, no vendor, other year, duplicate, unknown zone, fact
        ("yellow", "2020-01"): (4, 3, 0, 1, 0, 0, 0, 2), ("yellow", "2020-02"): (4, 3, 1, 0, 1, 0, 0, 1),
        ("green", "2020-01"): (2, 2, 0, 0, 0, 1, 0, 1), ("green", "2020-02"): (1, 1, 0, 0, 0, 0, 0, 1)}


def test_revisions_show_only_what_late_files_changed(spark, root):
    (row,) = jobs.mart_revisions(spark, root).collect()
    assert tuple(row)[:6] == ("Astoria", dt.datetime(2020, 2, 1), "Green", "added", None, 1)
    assert (row.revenue_before, float(row.revenue_after)) == (None, 12.3)


def test_years_add_up_in_one_warehouse_and_a_bad_file_changes_nothing(spark, warehouse):
    from tripmart.operators import loading
    from tripmart.operators.cleaning import clean_feed
    from tripmart.schemas import YELLOW
    from tripmart.sources.tables import read_raw

    rows = clean_feed(yellow_feed(spark, [yellow(DEC, fare="1"), yellow(JAN, fare="1"), yellow(JAN, fare="2"), yellow(JAN, fare="2"), yellow(FEB, fare="2")]), YELLOW)
    load = lambda df, year: loading.load_year(warehouse, "yellow", df, year)
    assert [load(rows, 2019), load(rows, 2020), load(rows, 2020)] == [(1, 1, 1), (4, 2, 3), (4, 0, 3)]
    bad = clean_feed(yellow_feed(spark, [yellow(JAN, fare="8"), yellow(JAN, fare="9", payment="abc")]), YELLOW)
    with pytest.raises(Exception, match="not a number"):
        load(bad, 2020)
    assert read_raw(warehouse, "yellow").count() == 3


def test_drop_is_read_by_each_files_own_header(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")

    def land(name, header, end):
        with gzip.open(os.path.join(folder, name), "wt", encoding="UTF-8", newline="") as f:
            out = csv.writer(f, lineterminator=end)
            out.writerow(header)
            out.writerow([f"{h} é" if h != "trip_type" else "" for h in header])

    land(GJAN, GREEN.headers[::-1] + ["airport_fee"], "\r\n")
    land(GFEB, [h for h in GREEN.headers if h != "ehail_fee"], "\n")
    got = {r.source_file: r.asDict() for r in feeds.read_feed_csv(spark, folder, GREEN, "UTF-8").collect()}
    for name, row in got.items():
        assert list(row) == ["source_file", "landed_at", *GREEN.headers]
        empty = {"trip_type"} | ({"ehail_fee"} if name == GFEB else set())
        assert all(row[h] == (None if h in empty else f"{h} é") for h in GREEN.headers)
    land("green_tripdata_2020-03_000.csv.gz", ["VendorID"], "\n")
    with pytest.raises(Exception, match="lacks required columns"):
        feeds.read_feed_csv(spark, folder, GREEN, "UTF-8").collect()


def test_cleaned_files_load_by_name_and_reject_unknown_columns(spark):
    out = f"{tempfile.mkdtemp(prefix='run-', dir='/tmp')}/cleaned"
    rows = spark.createDataFrame([("green_2020_3", "a", 1.5), ("green_2020_4", None, None)], "cleaned_name string, a string, b double")
    feeds.write_clean_csv(rows, out)
    back = feeds.load_csv_by_header(spark, out, rows.drop("cleaned_name").schema, "cleaned_name")
    assert sorted(map(tuple, back.collect())) == [("green_2020_3", "a", 1.5), ("green_2020_4", None, None)]
    with pytest.raises(Exception, match="not in the table"):
        feeds.load_csv_by_header(spark, out, rows.select("a").schema).collect()
