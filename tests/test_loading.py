"""Idempotent loading: conform, first supplier wins, insert-only merge, replays."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from helpers import FEB, JAN, MAR, yellow, yellow_feed
from tripmart.operators import cleaning, loading
from tripmart.schemas import BATCH_SCHEMA, RAW_COLUMNS, RAW_SCHEMA, YELLOW
from tripmart.sources.feeds import first_deliveries
from tripmart.sources.tables import ensure_tables, read_raw, with_raw_partition


def cleaned(spark, rows):
    return cleaning.clean_feed(yellow_feed(spark, rows), YELLOW)


def types(schema):
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def raw_of(df):
    return sorted(tuple(r) for r in df.select(*RAW_COLUMNS).collect())


def test_conform_has_raw_columns_and_shortest_code_text(spark):
    rows = cleaned(spark, [yellow(JAN, payment="1.0"), yellow(FEB, payment=" 2 ")])
    raw = loading.conform_to_raw(rows, "yellow", keep=())
    assert types(raw.schema) == types(RAW_SCHEMA)
    got = raw.select("filename", "payment_type", "trip_type", "ehail_fee").collect()
    assert [tuple(r) for r in got] == [("yellow_1data", "1", None, None),
                                       ("yellow_2data", "2", None, None)]
    batch = loading.conform_to_raw(rows, "yellow", codes="double", keep=())
    assert types(batch.schema) == types(BATCH_SCHEMA)
    assert [r[0] for r in batch.select("payment_type").collect()] == [1.0, 2.0]


def test_conform_fails_on_code_that_is_not_a_number(spark):
    rows = cleaned(spark, [yellow(JAN, payment="cash")])
    with pytest.raises(Exception, match="not a number"):
        loading.conform_to_raw(rows, "yellow").collect()


def test_first_deliveries_keep_each_file_once(spark):
    late = dt.datetime(2020, 5, 1)
    feed = yellow_feed(spark, [yellow(JAN, fare="1"), yellow(JAN, fare="2"),
                               yellow(JAN, fare="1", landed=late),
                               yellow(JAN, fare="2", landed=late)])
    assert first_deliveries(feed).count() == 2


def test_merge_appends_new_rows_and_replay_adds_nothing(spark, warehouse):
    a = yellow(JAN, fare="1")
    b = yellow(JAN, fare="2")
    loading.merge_new_rows(warehouse, "yellow",
                           loading.conform_to_raw(cleaned(spark, [a]), "yellow"))
    batch = loading.conform_to_raw(cleaned(spark, [a, b, b]), "yellow")
    first = loading.merge_new_rows(warehouse, "yellow", batch)
    again = loading.merge_new_rows(warehouse, "yellow", batch)
    fares = sorted(r[0] for r in again.select("fare_amount").collect())
    assert fares == [1.0, 2.0, 2.0]
    assert raw_of(first) == raw_of(again)


def test_backfill_keeps_earliest_period_of_each_fingerprint(spark, warehouse):
    a_jan = yellow(JAN, fare="1")
    a_feb = yellow(FEB, fare="1", tip="5")          # same fingerprint, corrected tip
    late_pickup = yellow(FEB, fare="3", pickup="2020-01-20 10:00:00")
    rows = cleaned(spark, [a_feb, a_jan, a_jan, late_pickup])
    out = loading.backfill(warehouse, "yellow", rows)
    got = sorted((r.filename, r.fare_amount, r.tip_amount) for r in out.collect())
    assert got == [("yellow_1data", 1.0, 1.0), ("yellow_1data", 1.0, 1.0),
                   ("yellow_2data", 3.0, 1.0)]


def test_backfill_equals_month_by_month_ingest(spark, warehouse):
    from tripmart.sources.tables import Warehouse
    rows = [yellow(JAN, fare="1"), yellow(JAN, fare="2"), yellow(FEB, fare="2"),
            yellow(FEB, fare="3"), yellow(FEB, fare="3"), yellow(MAR, fare="3"),
            yellow(MAR, fare="1", tip="9"), yellow(MAR, fare="4", vendor=None),
            yellow(JAN, fare="5", pickup="junk")]
    c = cleaned(spark, rows)
    all_at_once = raw_of(loading.backfill(warehouse, "yellow", c))
    seq = Warehouse.for_run(spark, "sequential")
    for period in ("2020-01", "2020-02", "2020-03"):
        out = loading.ingest_month(seq, "yellow", c, period)
    assert raw_of(out) == all_at_once
    again = loading.ingest_month(seq, "yellow", c, "2020-02")
    assert raw_of(again) == all_at_once
    assert loading.backfill(warehouse, "yellow", c).count() == len(all_at_once)


def test_load_batch_replaces_contents(spark, warehouse):
    c = cleaned(spark, [yellow(JAN, fare="1"), yellow(FEB, fare="2"), yellow(FEB, fare="2")])
    assert loading.load_batch(warehouse, "yellow", c, "2020-01").count() == 1
    batch = loading.load_batch(warehouse, "yellow", c, "2020-02")
    assert batch.count() == 2
    assert types(batch.schema) == types(BATCH_SCHEMA)


def test_new_rows_reads_only_the_key_of_the_target(spark, warehouse):
    ensure_tables(warehouse, "yellow")
    target = read_raw(warehouse, "yellow")
    batch = loading.conform_to_raw(cleaned(spark, [yellow(JAN)]), "yellow")
    from tripmart.operators.joins import new_rows
    plan = new_rows(batch.select(*RAW_COLUMNS), target)._jdf.queryExecution() \
        .executedPlan().toString()
    scans = [line for line in plan.split("\n") if "FileScan parquet" in line
             and "tripmart-runs" in line]
    assert scans and all("ReadSchema: struct<unique_row_id:string>" in s for s in scans)


def test_landing_order_applies_files_one_at_a_time(spark):
    t0 = dt.datetime(2020, 3, 1)
    rows = [yellow(FEB, fare="1", landed=t0 + dt.timedelta(days=2)),
            yellow(JAN, fare="1", tip="7", landed=t0 + dt.timedelta(days=5)),
            yellow(JAN, fare="2", landed=t0 + dt.timedelta(days=5)),
            yellow(MAR, fare="2", landed=t0 + dt.timedelta(days=5))]
    feed = yellow_feed(spark, rows)
    conformed = loading.conform_to_raw(cleaning.clean_feed(feed, YELLOW), "yellow")
    files = feed.select("source_file", "landed_at").distinct()
    kept = loading.landing_order_rows(conformed, files)
    got = sorted((r.filename, r.fare_amount, r.tip_amount) for r in kept.collect())
    assert got == [("yellow_1data", 2.0, 1.0), ("yellow_2data", 1.0, 1.0)]


def test_hot_fingerprints_split_from_the_shuffle(spark, warehouse):
    from tripmart.sources.tables import Warehouse
    rows = ([yellow(JAN, fare="1")] * 6 + [yellow(FEB, fare="1")] * 3
            + [yellow(FEB, fare="2")] * 4 + [yellow(JAN, fare="3"), yellow(MAR, fare="4")])
    c = cleaned(spark, rows)
    normal = raw_of(loading.backfill(warehouse, "yellow", c))
    split = raw_of(loading.backfill(Warehouse.for_run(spark, "hot"), "yellow", c, hot_rows=2))
    assert split == normal and len(normal) == 12
    conformed = loading.conform_to_raw(c, "yellow")
    per_key = conformed.groupBy("unique_row_id").agg(F.count(F.lit(1)).alias("_rows"))
    joined = loading.join_splitting_hot_keys(conformed, per_key, "unique_row_id", 3)
    assert joined.count() == conformed.count()
    assert "BroadcastHashJoin" in joined._jdf.queryExecution().executedPlan().toString()


def test_merge_reads_only_the_months_of_the_load(spark, warehouse):
    month = lambda m, **kw: yellow(JAN, pickup=f"2020-0{m}-05 08:00:00", dropoff=f"2020-0{m}-05 08:10:00", **kw)
    conformed = lambda rows: loading.conform_to_raw(cleaned(spark, rows), "yellow")
    # Without a pickup time the first date in the hashed text is the dropoff's; without both there is none.
    odd = [yellow(JAN, pickup=None), yellow(JAN, pickup=None, dropoff=None), yellow(JAN, vendor="2020-07-01 ")]
    loading.merge_new_rows(warehouse, "yellow", conformed([month(1), month(2), month(3), *odd]))
    load = with_raw_partition(conformed([month(2), month(2, fare="9"), *odd]))
    held = loading.held_rows(warehouse, "yellow", ["2020-02", "2020-01", "2020-07", "none"])
    assert {r.trip_month for r in held.collect()} == {"2020-01", "2020-02", "2020-07", "none"}
    plan = held._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [trip_month" in plan
    raw = loading.merge_new_rows(warehouse, "yellow", load)
    assert raw.count() == 7


def test_merge_does_not_shuffle_the_stored_side(spark, warehouse):
    rows = loading.conform_to_raw(cleaned(spark, [yellow(JAN, fare=str(k)) for k in range(50)]), "yellow")
    loading.merge_new_rows(warehouse, "yellow", rows)
    load = loading.conform_to_raw(cleaned(spark, [yellow(JAN, fare=str(k)) for k in (3, 70, 70)]), "yellow")
    fresh = loading.fresh_rows(warehouse, "yellow", load)
    assert [r.fare_amount for r in fresh.collect()] == [70.0, 70.0]
    plan = fresh._jdf.queryExecution().optimizedPlan().toString()
    semi, anti = plan.index("LeftSemi"), plan.index("LeftAnti")
    assert anti < semi and "rightHint=(strategy=broadcast)" in plan  # the stored keys meet the load's first


def test_large_loads_shuffle_both_sides(spark):
    batch, target = (spark.createDataFrame([(x,) for x in text], "unique_row_id string") for text in ("aabc", "bxyz"))
    from tripmart.operators.joins import new_rows
    for size in (None, 4, 10**12):
        fresh = new_rows(batch, target, batch_rows=size)
        assert sorted(r[0] for r in fresh.collect()) == ["a", "a", "c"]
        assert ("LeftSemi" in fresh._jdf.queryExecution().optimizedPlan().toString()) == (size == 4)


def test_loads_of_millions_broadcast_no_keys(spark, warehouse, monkeypatch):
    from tripmart.operators.joins import new_rows
    frame = spark.createDataFrame([("a",)], "unique_row_id string")
    assert "LeftSemi" not in new_rows(frame, frame, batch_rows=3_000_000)._jdf.queryExecution().optimizedPlan().toString()

    conformed = lambda fares: loading.conform_to_raw(cleaned(spark, [yellow(JAN, fare=f) for f in fares]), "yellow")
    loading.merge_new_rows(warehouse, "yellow", conformed(["1", "2"]))
    monkeypatch.setattr(loading, "KEY_BYTES", 1 << 40)
    for most in (loading.BROADCAST_MAX_BYTES, 0):
        monkeypatch.setattr(loading, "BROADCAST_MAX_BYTES", most)
        fresh = loading.fresh_rows(warehouse, "yellow", conformed(["2", "3", "3"]))
        assert [r.fare_amount for r in fresh.collect()] == [3.0, 3.0]


def test_backfill_shuffles_no_rows_when_few_come_again(spark, warehouse, monkeypatch):
    rows = [yellow(JAN, fare="1"), yellow(FEB, fare="1"), yellow(FEB, fare="2"), yellow(FEB, fare="2"), yellow(MAR, fare="3")]
    conformed = loading.stage_conformed(warehouse, "yellow", cleaned(spark, rows))
    kept = loading.first_period_rows(conformed, wh=warehouse, name="few")
    assert "Exchange hashpartitioning" not in kept._jdf.queryExecution().executedPlan().toString()
    monkeypatch.setattr(loading, "BROADCAST_MAX_BYTES", 0)
    for found in (kept, loading.first_period_rows(conformed, wh=warehouse, name="many")):
        assert sorted((r.filename, r.fare_amount) for r in found.collect()) == [
            ("yellow_1data", 1.0), ("yellow_2data", 2.0), ("yellow_2data", 2.0), ("yellow_3data", 3.0)]


def test_loading_generates_methods_that_java_compiles(spark, capsys):
    feed = spark.range(3).selectExpr("'yellow_tripdata_2020-03_000.csv.gz' AS source_file",
                                     *[f"CAST(id AS STRING) AS {h}" for h in YELLOW.headers])
    loading.conform_to_raw(cleaning.clean_feed(feed, YELLOW), "yellow").explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000
