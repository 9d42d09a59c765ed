"""End-to-end jobs over a folder of landed tables.

Each job takes ``(spark, root)``: ``root`` holds the landed feed tables ``yellow_feed``,
``green_feed`` and ``fhv_feed`` and the ``zone_lookup`` table (one Parquet data set each).
Jobs that write publish into a fresh warehouse inside the cluster's shared folder
(``spark.checkpoint.dir``), so reruns never see each other's state. Each returns a DataFrame
of its result; nothing is collected to Spark's driver.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripmart.functions.columns import file_period, safe_int
from tripmart.operators import checks, cleaning, loading, modelling, reports
from tripmart.plans import refresh
from tripmart.operators.joins import checked_broadcast, join_zone_roles
from tripmart.schemas import BATCH_SCHEMA, MART_COLUMNS, RAW_COLUMNS, SPECS, feed_spec
from tripmart.sources import feeds
from tripmart.sources.tables import Warehouse, materialize, raw_table_name, read_raw
from tripmart.streaming.ingest import ingest_new_files

log = logging.getLogger(__name__)

SERVICES = ("yellow", "green", "fhv")
MODELLED = ("green", "yellow")
STAGING_NAMES = {"green": "stg_green_trips", "yellow": "stg_yellow_trips"}
DEFAULT_YEAR = 2020


class BuildFailed(RuntimeError):
    """An error-level data test failed; the build's tables were written first."""


def feed_path(root: str, service: str) -> str:
    return f"{root.rstrip('/')}/{service}_feed.parquet"


def zones_path(root: str) -> str:
    return f"{root.rstrip('/')}/zone_lookup.parquet"


def landed_feed(spark: SparkSession, root: str, service: str) -> DataFrame:
    """A service's landed feed, each file name once (its earliest delivery)."""
    return feeds.first_deliveries(feeds.read_feed_table(spark, feed_path(root, service)))


def cleaned_feed(spark: SparkSession, root: str, service: str) -> DataFrame:
    return cleaning.clean_feed(landed_feed(spark, root, service), feed_spec(service))


def seed(spark: SparkSession, root: str) -> DataFrame:
    return feeds.seed_from_table(spark.read.parquet(zones_path(root)))


def raw_columns(df: DataFrame) -> DataFrame:
    return df.select(*RAW_COLUMNS)


# ----------------------------------------------------------------------------- cleaning

def clean_yellow_feed(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned yellow feed rows: canonical names, parsed times and numbers, tokens nulled."""
    return cleaned_feed(spark, root, "yellow")


def clean_green_feed(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned green feed rows: canonical names, parsed times and numbers, tokens nulled."""
    return cleaned_feed(spark, root, "green")


def clean_fhv_feed(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned for-hire vehicle feed rows in the canonical trip columns."""
    return cleaned_feed(spark, root, "fhv")


def feed_coercion_report(spark: SparkSession, root: str) -> DataFrame:
    """Per file and column of the three feeds: non-null cells that cleaning turned NULL."""
    parts = [cleaning.coercion_report(landed_feed(spark, root, s), SPECS[s])
             .select(F.lit(s).alias("service"), "*") for s in SERVICES]
    return modelling.union_services(*parts).select(
        "service", "source_file", "column_name", "nulled", "file_rows")


def off_period_rows(spark: SparkSession, root: str) -> DataFrame:
    """Per file of the three feeds: rows whose pickup month is not the file's period."""
    parts = [cleaning.off_period_rows(landed_feed(spark, root, s), SPECS[s])
             .select(F.lit(s).alias("service"), "*") for s in SERVICES]
    return modelling.union_services(*parts).select("service", "source_file", "pickup_month",
                                                   "rows")


def named_by_period(cleaned: DataFrame, service: str) -> DataFrame:
    """Cleaned rows with the name of their monthly data set (``yellow_2020_3``) for their file's."""
    period = file_period("source_file")
    return cleaned.select(
        F.concat(F.lit(f"{service}_"), F.substring(period, 1, 4), F.lit("_"),
                 F.substring(period, 6, 2).cast("int").cast("string")).alias("cleaned_name"),
        *[c for c in cleaned.columns if c != "source_file"])


def export_cleaned_feed(spark: SparkSession, root: str) -> DataFrame:
    """Write cleaned yellow rows as header CSV per file period; return them read back."""
    wh = Warehouse.for_run(spark, "export_cleaned_feed")
    named = named_by_period(cleaned_feed(spark, root, "yellow"), "yellow")
    out = wh.path("cleaned_csv")
    feeds.write_clean_csv(named, out)
    schema = named.schema
    return feeds.read_clean_csv(spark, out, schema)


# ----------------------------------------------------------------------------- loading

def trip_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Each cleaned yellow row's file and fingerprint, the key of the insert-only merge."""
    cleaned = cleaned_feed(spark, root, "yellow")
    return cleaned.select("source_file", loading.trip_fingerprint(cleaned).alias("unique_row_id"))


def _backfill(wh: Warehouse, spark: SparkSession, root: str, service: str,
              before: str | None = None) -> DataFrame:
    conformed = loading.stage_conformed(wh, service, cleaned_feed(spark, root, service))
    if before is not None:
        conformed = conformed.where(file_period("source_file") < F.lit(before))
    return loading.backfill(wh, service, conformed=conformed)


def backfill_raw(spark: SparkSession, root: str, service: str) -> DataFrame:
    wh = Warehouse.for_run(spark, f"backfill_raw_{service}")
    return raw_columns(_backfill(wh, spark, root, service))


def backfill_raw_yellow(spark: SparkSession, root: str) -> DataFrame:
    """Every yellow file in one job; each fingerprint's earliest file period wins."""
    return backfill_raw(spark, root, "yellow")


def backfill_raw_green(spark: SparkSession, root: str) -> DataFrame:
    """Every green file in one job; each fingerprint's earliest file period wins."""
    return backfill_raw(spark, root, "green")


def backfill_raw_fhv(spark: SparkSession, root: str) -> DataFrame:
    """Every fhv file in one job; each fingerprint's earliest file period wins."""
    return backfill_raw(spark, root, "fhv")


def replace_load_batch(spark: SparkSession, root: str, period: str = "2020-06") -> DataFrame:
    """Replace the yellow load batch table with one period's conformed, fingerprinted rows."""
    wh = Warehouse.for_run(spark, "replace_load_batch")
    return loading.load_batch(wh, "yellow", cleaned_feed(spark, root, "yellow"), period)


def ingest_month(spark: SparkSession, root: str, service: str, period: str,
                 wh: Warehouse | None = None) -> DataFrame:
    """Raw table after loading ``period``; files of later periods are not looked at.

    Given a warehouse that holds the service's raw table, only ``period`` is loaded, on top of what
    is there, and loading it again adds nothing. Otherwise all earlier periods are loaded first.
    """
    wh = wh or Warehouse.for_run(spark, f"ingest_{service}_month")
    rows, of = cleaned_feed(spark, root, service), file_period("source_file")
    if wh.exists(raw_table_name(service)):
        return raw_columns(loading.ingest_month(wh, service, rows, period))
    conformed = loading.stage_conformed(wh, service, rows.where(of <= F.lit(period)))
    loading.backfill(wh, service, conformed=conformed.where(of < F.lit(period)))
    return raw_columns(loading.ingest_conformed_month(wh, service, conformed, period))


def ingest_green_month(spark: SparkSession, root: str) -> DataFrame:
    """Load green 2020-03 idempotently into a raw table holding all earlier periods."""
    return ingest_month(spark, root, "green", "2020-03")


def ingest_yellow_month(spark: SparkSession, root: str) -> DataFrame:
    """Load yellow 2020-06 idempotently into a raw table holding all earlier periods."""
    return ingest_month(spark, root, "yellow", "2020-06")


def ingest_fhv_month(spark: SparkSession, root: str) -> DataFrame:
    """Load fhv 2019-11 idempotently into a raw table holding all earlier periods."""
    return ingest_month(spark, root, "fhv", "2019-11")


def load_years_into_warehouse(spark: SparkSession, root: str, wh: Warehouse | None = None) -> DataFrame:
    """Load each service year by year into one warehouse, replay its last year, report every load."""
    wh = wh or Warehouse.for_run(spark, "load_years")
    loads = []
    for service in SERVICES:
        feed = cleaned_feed(spark, root, service)
        years = sorted(r[0] for r in feed.select(F.substring(file_period("source_file"), 1, 4).cast("int"))
                       .distinct().collect())
        for number, year in enumerate(years + years[-1:], 1):
            loads.append((service, number, year, *loading.load_year(wh, service, feed, year)))
    return spark.createDataFrame(loads, "service string, load_number int, year int, rows_offered bigint, "
                                        "rows_added bigint, table_rows bigint")


def load_cleaned_csv(spark: SparkSession, root: str) -> DataFrame:
    """Write every service's cleaned rows as monthly CSV files, then load the batch from the files alone."""
    wh = Warehouse.for_run(spark, "load_cleaned_csv")
    folders = []
    for service in SERVICES:
        folders.append(wh.path(f"{service}_csv"))
        feeds.write_clean_csv(named_by_period(cleaned_feed(spark, root, service), service), folders[-1])
    trips = StructType(BATCH_SCHEMA.fields[2:])
    return wh.write(feeds.load_csv_by_header(spark, folders, trips, "cleaned_name"), "cleaned_batch")


def new_rows_for_month(spark: SparkSession, root: str, service: str = "green",
                       period: str = "2020-03") -> DataFrame:
    """The rows a period's load would append, given all earlier periods loaded; no writes."""
    conformed = loading.conform_to_raw(cleaned_feed(spark, root, service), service)
    period_of = file_period("source_file")
    earlier = conformed.where(period_of < F.lit(period))
    batch = conformed.where(period_of == F.lit(period))
    return raw_columns(loading.new_rows(batch, earlier))


# ----------------------------------------------------------------------------- models

def seed_zones(spark: SparkSession, root: str) -> DataFrame:
    """The zone lookup as a typed seed table; ``NA`` and ``N/A`` stay text."""
    wh = Warehouse.for_run(spark, "seed_zones")
    return materialize(wh, seed(spark, root), "taxi_zone_lookup")


def dim_zones(spark: SparkSession, root: str) -> DataFrame:
    """Zone dimension, fully rebuilt: all zones, service zones relabelled Boro to Green."""
    wh = Warehouse.for_run(spark, "dim_zones")
    zones = materialize(wh, seed(spark, root), "taxi_zone_lookup")
    return materialize(wh, modelling.dim_zones(zones), "dim_zones")


def build_raw(wh: Warehouse, spark: SparkSession, root: str,
              services=MODELLED) -> dict[str, DataFrame]:
    """Backfill raw tables of ``services`` into ``wh``; returns them read back."""
    return {s: _backfill(wh, spark, root, s) for s in services}


def staging_views(raw: dict[str, DataFrame], year: int = DEFAULT_YEAR,
                  sample: int | None = None) -> dict[str, DataFrame]:
    """The two staging views over raw tables, published as session views."""
    views = {
        STAGING_NAMES["green"]: modelling.stg_green(raw["green"], sample=sample),
        STAGING_NAMES["yellow"]: modelling.stg_yellow(raw["yellow"], year=year, sample=sample),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return views


def build_models(wh: Warehouse, spark: SparkSession, root: str, raw: dict[str, DataFrame],
                 year: int = DEFAULT_YEAR, sample: int | None = None,
                 with_mart: bool = True) -> dict[str, DataFrame]:
    """Seed, dimension, staging views, fact and, if asked for, mart over raw tables.

    The tables are written.
    """
    zones = materialize(wh, seed(spark, root), "taxi_zone_lookup")
    dim = materialize(wh, modelling.dim_zones(zones), "dim_zones")
    views = staging_views(raw, year, sample)
    fact = materialize(wh, modelling.fact_trips(views["stg_green_trips"],
                                                views["stg_yellow_trips"], dim), "fact_trips")
    models = {"seed": zones, "dim": dim, **views, "fact": fact}
    if with_mart:
        models["mart"] = materialize(wh, modelling.monthly_zone_revenue(fact),
                                     "dm_monthly_zone_revenue")
    return models


def stg_green_trips(spark: SparkSession, root: str) -> DataFrame:
    """Typed, keyed, de-duplicated green trips over the backfilled raw green table."""
    wh = Warehouse.for_run(spark, "stg_green_trips")
    raw = build_raw(wh, spark, root, ("green",))
    view = modelling.stg_green(raw["green"])
    view.createOrReplaceTempView("stg_green_trips")
    return view


def stg_yellow_trips(spark: SparkSession, root: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Typed, keyed yellow trips of one pickup year over the backfilled raw yellow table."""
    wh = Warehouse.for_run(spark, "stg_yellow_trips")
    raw = build_raw(wh, spark, root, ("yellow",))
    view = modelling.stg_yellow(raw["yellow"], year=year)
    view.createOrReplaceTempView("stg_yellow_trips")
    return view


def _fact(spark: SparkSession, root: str, job: str,
          with_mart: bool = False) -> tuple[Warehouse, dict]:
    wh = Warehouse.for_run(spark, job)
    return wh, build_models(wh, spark, root, build_raw(wh, spark, root), with_mart=with_mart)


def fact_trips(spark: SparkSession, root: str) -> DataFrame:
    """Trip fact, fully rebuilt: both services' trips between known zones, with zone names."""
    return _fact(spark, root, "fact_trips")[1]["fact"]


def fact_fhv_trips(spark: SparkSession, root: str) -> DataFrame:
    """For-hire trip fact, fully rebuilt: trips between known zones, with zone names."""
    wh = Warehouse.for_run(spark, "fact_fhv_trips")
    raw = _backfill(wh, spark, root, "fhv")
    zones = modelling.dim_zones(seed(spark, root))
    return materialize(wh, modelling.fact_fhv_trips(raw, zones), "fact_fhv_trips")


def monthly_zone_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Revenue mart, fully rebuilt: eleven measures per pickup zone, month and service."""
    return _fact(spark, root, "monthly_zone_revenue", True)[1]["mart"].select(*MART_COLUMNS)


def dev_sample_mart(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    """The mart from staging views capped at their ``n`` smallest-fingerprint rows each."""
    wh = Warehouse.for_run(spark, "dev_sample_mart")
    raw = build_raw(wh, spark, root)
    views = staging_views(raw, sample=n)
    dim = modelling.dim_zones(seed(spark, root))
    fact = modelling.fact_trips(views["stg_green_trips"], views["stg_yellow_trips"], dim)
    return modelling.monthly_zone_revenue(fact).select(*MART_COLUMNS)


# ----------------------------------------------------------------------------- data tests

def _views_and_seed(spark: SparkSession, root: str, job: str):
    wh = Warehouse.for_run(spark, job)
    views = staging_views(build_raw(wh, spark, root))
    return wh, views, seed(spark, root)


def check_unique_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Data test: fingerprints repeating within a staging view."""
    _, views, _ = _views_and_seed(spark, root, "check_unique_fingerprints")
    return checks.unique_fingerprints(views)


def check_null_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Data test: staging rows without a fingerprint."""
    _, views, _ = _views_and_seed(spark, root, "check_null_fingerprints")
    return checks.null_fingerprints(views)


def check_location_relationships(spark: SparkSession, root: str) -> DataFrame:
    """Data test: staging location ids missing from the zone seed."""
    _, views, zones = _views_and_seed(spark, root, "check_location_relationships")
    return checks.location_relationships(views, zones)


def check_payment_types(spark: SparkSession, root: str) -> DataFrame:
    """Data test: staging payment types outside the accepted codes 1 to 5."""
    _, views, _ = _views_and_seed(spark, root, "check_payment_types")
    return checks.payment_types(views)


def check_mart_totals(spark: SparkSession, root: str) -> DataFrame:
    """Data test (error level): mart rows whose monthly total amount is NULL."""
    mart = _fact(spark, root, "check_mart_totals", True)[1]["mart"]
    return checks.mart_totals(mart).select(*MART_COLUMNS)


def run_checks(spark: SparkSession, root: str) -> DataFrame:
    """The eleven declared data tests as a report with failures, severity and status.

    The report is kept with the build, whose status turns to failed on an error-level failure.
    """
    wh, models = _fact(spark, root, "run_checks", True)
    return checked_build(wh, models)


def tripid_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of different fact records that share one trip id."""
    return checks.tripid_conflicts(fact_trips(spark, root))


def dedup_dropped_green_trips(spark: SparkSession, root: str) -> DataFrame:
    """Raw green rows the staging de-duplication drops, repeats included."""
    wh = Warehouse.for_run(spark, "dedup_dropped_green_trips")
    raw = raw_columns(_backfill(wh, spark, root, "green"))
    rows = modelling.drop_null_keys(raw, ["vendorid"])
    return modelling.dedup_losers(rows, ["vendorid", "pickup_datetime"], ["unique_row_id"])


def fingerprint_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints shared by differing yellow rows, which the insert-only merge drops."""
    conformed = loading.conform_to_raw(cleaned_feed(spark, root, "yellow"), "yellow")
    return checks.fingerprint_collisions(conformed)


# ----------------------------------------------------------------------------- builds

def nightly_full_build(spark: SparkSession, root: str, namespace: str = "dev",
                       fail_on_error: bool = False) -> DataFrame:
    """Load all landed files of the three services, rebuild every model, run the checks.

    Returns the mart. The check report is written beside the tables; an error-level failure
    is logged and, with ``fail_on_error``, raised once every table is written.
    """
    wh = Warehouse.for_run(spark, "nightly_full_build", namespace)
    raw = build_raw(wh, spark, root, SERVICES)
    models = build_models(wh, spark, root, raw)
    checked_build(wh, models, fail_on_error)
    return models["mart"].select(*MART_COLUMNS)


def publish_models(wh: Warehouse, zones: DataFrame, year: int = DEFAULT_YEAR) -> dict[str, DataFrame]:
    """All models over the raw tables in ``wh``, each published in its namespace: two views, four tables."""
    views = {name: wh.create_view(name, modelling.staging_view_sql(service, f"`{wh.namespace}`.`{raw_table_name(service)}`", year))
             for service, name in STAGING_NAMES.items()}
    models = {"seed_zones": wh.write(zones, "taxi_zone_lookup")}
    models["dim_zones"] = wh.write(modelling.dim_zones(models["seed_zones"]), "dim_zones")
    models |= views
    models["fact_trips"] = wh.write(modelling.fact_trips(views["stg_green_trips"], views["stg_yellow_trips"], models["dim_zones"]), "fact_trips")
    models["monthly_zone_revenue"] = wh.write(modelling.monthly_zone_revenue(models["fact_trips"]), "dm_monthly_zone_revenue")
    return models


def compare_dev_with_prod(spark: SparkSession, root: str, zones_csv: str, cutoff: str = "2021-01-01 00:00:00") -> DataFrame:
    """How the models in ``dev``, built from all files, differ from those in ``prod``, built from files landed before ``cutoff``.

    Both namespaces stand side by side in the session's catalog. ``zones_csv`` is the zone lookup as a CSV file. One row
    for each model: its kind, the rows on each side, and how many would come and go.
    """
    base = Warehouse.for_run(spark, "compare_dev_with_prod")
    before = F.col("landed_at") < F.lit(cutoff).cast("timestamp_ntz")
    builds = {}
    for namespace, chosen in (("prod", before), ("dev", F.lit(True))):
        wh = Warehouse(spark, base.root, namespace)
        for service in MODELLED:
            feed = feeds.first_deliveries(feeds.read_feed_table(spark, feed_path(root, service)).where(chosen))
            loading.backfill(wh, service, cleaning.clean_feed(feed, feed_spec(service)))
        builds[namespace] = publish_models(wh, feeds.load_seed(spark, zones_csv))
    parts = [reports.row_differences(builds["prod"][name], builds["dev"][name]).select(
        F.lit(name).alias("model"), F.lit("view" if name in STAGING_NAMES.values() else "table").alias("kind"),
        F.col("rows_before").alias("prod_rows"), F.col("rows_after").alias("dev_rows"), "rows_added", "rows_removed")
        for name in builds["dev"]]
    return base.write(modelling.union_services(*parts), "model_differences")


def checked_build(wh: Warehouse, models: dict[str, DataFrame],
                  fail_on_error: bool = False) -> DataFrame:
    """Run the data tests over a build's models, and keep the report and the build's status."""
    views = {n: models[n] for n in STAGING_NAMES.values()}
    report = materialize(wh, checks.run_checks(views, models["seed"], models["mart"]),
                         "check_report")
    _finish(wh, report, fail_on_error)
    return report


def _finish(wh: Warehouse, report: DataFrame, fail_on_error: bool) -> DataFrame:
    """Record the build's status from its check report; raise on errors when asked.

    ``build_status`` holds one row: ``failed`` when an error-level test failed, else
    ``succeeded``, with the number of failing error and warn tests.
    """
    status = report.agg(
        F.sum(F.when(F.col("status") == "error", 1).otherwise(0)).cast("long")
        .alias("error_tests"),
        F.sum(F.when(F.col("status") == "warn", 1).otherwise(0)).cast("long")
        .alias("warn_tests"),
    ).select(F.when(F.col("error_tests") > 0, F.lit("failed")).otherwise(F.lit("succeeded"))
             .alias("status"), "error_tests", "warn_tests")
    written = materialize(wh, status, "build_status")
    if written.first()["status"] == "failed":
        errors = checks.failed_errors(report).select("model", "column_name",
                                                     "failures").collect()
        log.error("error-level data tests failed: %s", errors)
        if fail_on_error:
            raise BuildFailed(f"error-level data tests failed: {errors}")
    return written


# ----------------------------------------------------------------------------- reports

def _reporting_fact(spark: SparkSession, root: str, job: str) -> DataFrame:
    return _fact(spark, root, job)[1]["fact"]


def kpi_summary(spark: SparkSession, root: str) -> DataFrame:
    """Headline numbers over all fact trips."""
    return reports.kpi_summary(_reporting_fact(spark, root, "kpi_summary"))


def monthly_trend(spark: SparkSession, root: str) -> DataFrame:
    """Trips and revenue per calendar month of pickup."""
    return reports.monthly_trend(_reporting_fact(spark, root, "monthly_trend"))


def pickup_zone_activity(spark: SparkSession, root: str) -> DataFrame:
    """Trips and revenue per pickup borough and zone name."""
    return reports.zone_activity(_reporting_fact(spark, root, "pickup_zone_activity"), "pickup")


def dropoff_zone_activity(spark: SparkSession, root: str) -> DataFrame:
    """Trips and revenue per dropoff borough and zone name."""
    return reports.zone_activity(_reporting_fact(spark, root, "dropoff_zone_activity"),
                                 "dropoff")


def payment_mix(spark: SparkSession, root: str) -> DataFrame:
    """Trips, revenue, tips and share of trips per payment label."""
    return reports.payment_mix(_reporting_fact(spark, root, "payment_mix"))


def fact_summary(spark: SparkSession, root: str) -> DataFrame:
    """The stored, additive pre-aggregate of the fact, fully replaced."""
    wh, models = _fact(spark, root, "fact_summary")
    return materialize(wh, reports.fact_summary(models["fact"]), "fact_summary")


def top_pickup_zones_by_revenue(spark: SparkSession, root: str) -> DataFrame:
    """The ten pickup zones with the most revenue."""
    activity = reports.zone_activity(_reporting_fact(spark, root, "top_zones_by_revenue"))
    return reports.top_zones(activity, "revenue", 10)


def top_pickup_zones_by_trips(spark: SparkSession, root: str) -> DataFrame:
    """The ten pickup zones with the most trips."""
    activity = reports.zone_activity(_reporting_fact(spark, root, "top_zones_by_trips"))
    return reports.top_zones(activity, "trips", 10)


def dashboard_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the stored summary, then answer the headline row from the summary alone."""
    wh, models = _fact(spark, root, "dashboard_refresh")
    materialize(wh, reports.fact_summary(models["fact"]), "fact_summary")
    return reports.kpi_from_summary(wh.read("fact_summary"))


def summary_reports(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the stored summary, then answer trend, zone activity and payment mix from it."""
    wh, models = _fact(spark, root, "summary_reports")
    materialize(wh, reports.fact_summary(models["fact"]), "fact_summary")
    return reports.summary_reports(wh.read("fact_summary"))


def mart_revisions(spark: SparkSession, root: str, cutoff: str = "2021-01-01 00:00:00") -> DataFrame:
    """What the files landed since ``cutoff`` changed in the revenue mart."""
    wh = Warehouse.for_run(spark, "mart_revisions")
    zones = modelling.dim_zones(seed(spark, root))
    builds = {name: Warehouse(spark, wh.root, name, register=False) for name in ("before", "after")}
    raw = {name: {} for name in builds}
    for service in MODELLED:
        conformed = loading.stage_conformed(wh, service, cleaned_feed(spark, root, service))
        landed = feeds.read_feed_table(spark, feed_path(root, service)).where(
            F.col("landed_at") < F.lit(cutoff).cast("timestamp_ntz")).select("source_file").distinct()
        early = conformed.join(checked_broadcast(landed), "source_file", "left_semi")
        for name, rows in (("before", early), ("after", conformed)):
            raw[name][service] = loading.backfill(builds[name], service, conformed=rows)
    marts = []
    for name, tables in raw.items():
        fact = modelling.fact_trips(modelling.stg_green(tables["green"]), modelling.stg_yellow(tables["yellow"]), zones)
        marts.append(builds[name].write(modelling.monthly_zone_revenue(fact), "dm_monthly_zone_revenue"))
    return reports.mart_revisions(*marts)


def trip_reconciliation(spark: SparkSession, root: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Per service and file period: the rows delivered, those in the fact, and where the others drop out."""
    wh = Warehouse.for_run(spark, "trip_reconciliation")
    zones = modelling.known_zones(modelling.dim_zones(seed(spark, root)))
    dated = lambda df: df.withColumn("period", file_period("source_file"))
    parts = []
    for service in MODELLED:
        conformed = loading.stage_conformed(wh, service, cleaned_feed(spark, root, service))
        kept = dated(wh.write(loading.first_period_rows(conformed, wh=wh), f"{service}_kept")).drop("source_file")
        vendor = modelling.drop_null_keys(kept, ["vendorid"])
        in_year = modelling.filter_year(vendor, "pickup_datetime", year) if service == "yellow" else vendor
        # Equal rows are of one period, so the period never decides which trip stays.
        unique = (modelling.dedup_by_key(vendor, ["vendorid", "pickup_datetime"], ["unique_row_id"])
                  if service == "green" else in_year)
        placed = unique.select("period", safe_int("pickup_location_id").alias("pickup_locationid"),
                               safe_int("dropoff_location_id").alias("dropoff_locationid"))
        steps = {"delivered_rows": dated(feeds.read_feed_table(spark, feed_path(root, service))),
                 "file_rows": dated(conformed), "already_loaded": dated(conformed), "no_vendor": kept,
                 "outside_year": vendor, "duplicate_trips": in_year, "unknown_zone": unique,
                 "fact_rows": join_zone_roles(placed, zones)}
        parts.append(reports.losses_by_step(steps, totals=("delivered_rows", "file_rows"))
                     .select(F.lit(service).alias("service"), "*"))
    return modelling.union_services(*parts)


def customer_behaviour(spark: SparkSession, root: str) -> DataFrame:
    """When riders travel, how many ride together, how they pay and what they tip."""
    return reports.customer_behaviour(_reporting_fact(spark, root, "customer_behaviour"))


def zone_travel_guide(spark: SparkSession, root: str) -> DataFrame:
    """For every pair of zones: how many trips connect them, how long they take and what they cost."""
    return reports.zone_travel_guide(_reporting_fact(spark, root, "zone_travel_guide"))


def ride_market_share(spark: SparkSession, root: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Yellow, green and for-hire trips per pickup zone and month of one year."""
    wh = Warehouse.for_run(spark, "ride_market_share")
    fact = build_models(wh, spark, root, build_raw(wh, spark, root), year, with_mart=False)["fact"]
    fhv = modelling.fact_fhv_trips(_backfill(wh, spark, root, "fhv"), modelling.dim_zones(seed(spark, root)))
    columns = ["pickup_borough", "pickup_zone", "pickup_datetime"]
    trips = fact.select(F.lower("service_type").alias("service"), *columns).unionByName(fhv.select(F.lit("fhv").alias("service"), *columns))
    return reports.ride_market_share(modelling.filter_year(trips, "pickup_datetime", year))


def missed_corrections(spark: SparkSession, root: str) -> DataFrame:
    """What the revenue mart would show if later files corrected the trips that they send again.

    The stored build takes each fingerprint's rows from the earliest file period that carries it, the corrected one
    from the latest.
    """
    base = Warehouse.for_run(spark, "missed_corrections")
    zones = modelling.dim_zones(seed(spark, root))
    conformed = {s: loading.stage_conformed(base, s, cleaned_feed(spark, root, s)) for s in MODELLED}
    marts = []
    for name, latest in (("stored", False), ("corrected", True)):
        wh = Warehouse(spark, base.root, name, register=False)
        raw = {s: wh.write(loading.first_period_rows(rows, wh=wh, name=f"{s}_period", latest=latest), s) for s, rows in conformed.items()}
        fact = modelling.fact_trips(modelling.stg_green(raw["green"]), modelling.stg_yellow(raw["yellow"]), zones)
        marts.append(wh.write(modelling.monthly_zone_revenue(fact), "dm_monthly_zone_revenue"))
    return reports.mart_corrections(*marts)


# ----------------------------------------------------------------------------- streams

def stream_ingest(spark: SparkSession, landing: str, service: str, wh: Warehouse,
                  encoding: str = feeds.FEED_ENCODING) -> DataFrame:
    """Ingest the files landed in ``landing`` since the last run into ``wh``'s raw table."""
    return raw_columns(ingest_new_files(spark, landing, service, wh, encoding=encoding))


def incremental_refresh(spark: SparkSession, landings: dict[str, str], wh: Warehouse,
                        root: str, year: int = DEFAULT_YEAR,
                        encoding: str = feeds.FEED_ENCODING) -> DataFrame:
    """Stream newly landed files into the raw tables, rebuild staging, fact and mart, check.

    ``landings`` maps each service to its landing folder; ``root`` holds the zone lookup.
    Returns the refreshed mart.
    """
    for service, landing in landings.items():
        stream_ingest(spark, landing, service, wh, encoding)
    raw = {s: read_raw(wh, s) for s in MODELLED}
    models = build_models(wh, spark, root, raw, year)
    checked_build(wh, models)
    return models["mart"].select(*MART_COLUMNS)


def refresh_changed_months(spark: SparkSession, landings: dict[str, str], wh: Warehouse, root: str,
                           year: int = DEFAULT_YEAR, encoding: str = feeds.FEED_ENCODING) -> DataFrame:
    """Ingest newly landed files, then rebuild only those months of fact and mart that they touch.

    ``landings`` maps ``green`` and ``yellow`` to their landing folders; fact and mart stand in ``wh`` between runs.
    Returns each month before and after (see ``refresh.month_changes``).
    """
    for service, landing in landings.items():
        stream_ingest(spark, landing, service, wh, encoding)
    return refresh.refresh_models(wh, modelling.dim_zones(seed(spark, root)), year)
