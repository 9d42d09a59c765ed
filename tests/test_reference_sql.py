"""Jobs agree with their DuckDB reference SQL on the smallest landed tables."""

import decimal
import math

import duckdb
import pytest

from tripmart.plans import duckdb_sql, jobs

TABLES = ("yellow_feed", "green_feed", "fhv_feed", "zone_lookup")

NAMES = [
    "clean_green_feed", "feed_coercion_report", "off_period_rows", "trip_fingerprints",
    "backfill_raw_green", "backfill_raw_fhv", "ingest_yellow_month", "new_rows_for_month",
    "replace_load_batch", "dim_zones", "stg_green_trips", "stg_yellow_trips",
    "monthly_zone_revenue", "dev_sample_mart", "run_checks", "check_location_relationships",
    "fingerprint_collisions", "dedup_dropped_green_trips", "tripid_conflicts", "payment_mix",
    "top_pickup_zones_by_revenue", "dashboard_refresh", "export_cleaned_feed",
    "zone_travel_guide", "ride_market_share", "missed_corrections",
]


@pytest.fixture(scope="module")
def duck(sf_small):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{sf_small}/{t}.parquet'")
    return con


def norm(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (decimal.Decimal, int, float)) and not isinstance(v, bool):
        return float(v)
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def key(row):
    return tuple((0, "") if v is None else (1, repr(round(v, 6)) if isinstance(v, float)
                                            else repr(v)) for v in row)


def close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return a == b or abs(a - b) <= 1e-9 * max(abs(a), abs(b))
    return a == b


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, sf_small, duck, name):
    df = getattr(jobs, name)(spark, sf_small)
    got = sorted((tuple(norm(v) for v in r) for r in df.collect()), key=key)
    want = sorted((tuple(norm(v) for v in r)
                   for r in duck.execute(duckdb_sql.queries()[name]).fetchall()), key=key)
    assert len(got) == len(want)
    for a, b in zip(got, want):
        assert all(close(x, y) for x, y in zip(a, b)), (a, b)
