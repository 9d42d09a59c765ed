"""Data tests and audits against brute-force Python versions on small built rows."""

import itertools
from collections import Counter

import pytest

from helpers import GJAN, green, green_feed, yellow, yellow_feed
from tripmart.operators import cleaning, loading, modelling
from tripmart.schemas import GREEN, YELLOW
from tripmart.sources.feeds import seed_from_table

SEED = [(7, "Queens", "Astoria", "Boro Zone"), (41, "Manhattan", "Harlem", "Boro Zone"),
        (264, "Unknown", "NA", "N/A")]


@pytest.fixture
def seed(spark):
    return seed_from_table(spark.createDataFrame(
        SEED, "locationid long, borough string, zone string, service_zone string"))


def stg(spark, rows):
    feed = yellow_feed(spark, rows)
    raw = loading.conform_to_raw(cleaning.clean_feed(feed, YELLOW), "yellow", keep=())
    return modelling.stg_yellow(raw)


def test_dedup_losers_brute_force(spark):
    rows = [green(GJAN, fare=str(f)) for f in (3, 1, 2, 1)]
    rows += [green(GJAN, vendor="1.0", fare="5"), green(GJAN, vendor="1.0", fare="5")]
    raw = loading.conform_to_raw(cleaning.clean_feed(green_feed(spark, rows), GREEN), "green",
                                 keep=())
    losers = modelling.dedup_losers(raw, ["vendorid", "pickup_datetime"], ["unique_row_id"])
    data = [tuple(r) for r in raw.collect()]
    idx = {c: i for i, c in enumerate(raw.columns)}
    order = [idx["unique_row_id"]] + [i for c, i in idx.items()
                                      if c not in ("unique_row_id", "vendorid",
                                                   "pickup_datetime")]
    groups = {}
    for r in data:
        groups.setdefault((r[idx["vendorid"]], r[idx["pickup_datetime"]]), []).append(r)
    want = Counter()
    for g in groups.values():
        g = sorted(g, key=lambda r: tuple((v is not None, v) for v in (r[i] for i in order)))
        want.update(g[1:])
    assert Counter(tuple(r) for r in losers.collect()) == want


def test_conflicts_of_a_frequent_key_are_cut_into_chunks(spark):
    from tripmart.operators.joins import conflict_pairs

    rows = [("hot", k, f"d{k}") for k in range(60)] + [(None, 1, "x"), (None, 2, "y"), ("alone", 1, "z")]
    records = spark.createDataFrame(rows, "id string, n int, detail string")
    want = {("hot", a, b) for a in range(60) for b in range(a + 1, 60)} | {(None, 1, 2)}
    for size in (7, 2_000):
        got = [(r.id, r.n_a, r.n_b) for r in conflict_pairs(records, ["id"], ["n"], ["detail"], size).collect()]
        assert len(got) == len(want) and set(got) == want
