"""Standing models: after a load, only the months that it changed are built anew.

The trip fact and the revenue mart are stored by service and pickup month. The ledger of ingested files says which
months' rows each file added to, and a second ledger which files the models already reflect. The difference names
the months to rebuild. A month of the fact depends on nothing but the raw rows picked up in it (the green
de-duplication compares trips with equal pickup times), so every other month's files stay as they are. If a run
stops half way, its files still count as unseen, and the next one builds their months again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tripmart.operators import modelling
from tripmart.schemas import FACT_COLUMNS, MART_COLUMNS, MART_SCHEMA, RAW_PARTITION
from tripmart.sources.tables import Warehouse, read_raw
from tripmart.streaming.ingest import landed_files

FACT, MART, SEEN = "fact_trips", "dm_monthly_zone_revenue", "modelled_files"
LABELS = {"green": "Green", "yellow": "Yellow"}
#: Stored by these; the month is text such as ``2020-03``, or ``none`` for trips without a pickup time.
MONTH = "pickup_month"
PARTITIONS = ["service_type", MONTH]

SEEN_SCHEMA = StructType([StructField("service", StringType(), True), StructField("path", StringType(), True)])


def month_text(time: Column) -> Column:
    return F.coalesce(F.substring(time.cast("string"), 1, 7), F.lit("none"))


def unseen_files(wh: Warehouse) -> DataFrame:
    """Loaded files that the models don't reflect yet: ``service, path, changed_months``."""
    files = [landed_files(wh, s).where("status = 'loaded'").select(F.lit(s).alias("service"), "path", "changed_months") for s in LABELS]
    return modelling.union_services(*files).join(wh.read(SEEN, SEEN_SCHEMA), ["service", "path"], "left_anti")


def rows_of_months(wh: Warehouse, service: str, months: list[str]) -> DataFrame:
    """Raw rows picked up in some months; other years' folders are not read."""
    years = [int(m[:4]) for m in months if m != "none"]
    of_year = F.col(RAW_PARTITION).isin(years)
    if "none" in months:
        of_year = of_year | F.col(RAW_PARTITION).isNull()
    return read_raw(wh, service).where(of_year & month_text(F.col("pickup_datetime")).isin(months))


def read_fact(wh: Warehouse) -> DataFrame:
    """The standing fact, with the columns of ``fact_trips``."""
    return wh.read(FACT).select(*FACT_COLUMNS)


def read_mart(wh: Warehouse) -> DataFrame:
    """The standing revenue mart."""
    return wh.read(MART, StructType([*MART_SCHEMA.fields, StructField(MONTH, StringType(), True)])).select(*MART_COLUMNS)


def month_totals(wh: Warehouse) -> DataFrame:
    """Trips and revenue of each service and month of the fact, added up from the mart."""
    if not wh.exists(MART):
        return wh.spark.createDataFrame([], "service_type string, revenue_month timestamp_ntz, trips bigint, revenue decimal(28,4)")
    return read_mart(wh).groupBy("service_type", "revenue_month").agg(
        F.sum("total_monthly_trips").alias("trips"),
        F.sum("revenue_monthly_total_amount").cast("decimal(28,4)").alias("revenue"))


def month_changes(before: DataFrame, after: DataFrame, changed: DataFrame) -> DataFrame:
    """Each service and month of the fact with its trips and revenue before and after a refresh.

    ``refreshed`` says whether ``changed`` (``service_type, revenue_month``) lists the month.
    """
    parts = [before.select("service_type", "revenue_month", F.col("trips").alias("trips_before"), F.col("revenue").alias("revenue_before")),
             after.select("service_type", "revenue_month", F.col("trips").alias("trips_after"), F.col("revenue").alias("revenue_after")),
             changed.select("service_type", "revenue_month", F.lit(True).alias("refreshed"))]
    rows = parts[0].unionByName(parts[1], allowMissingColumns=True).unionByName(parts[2], allowMissingColumns=True)
    trips = [F.coalesce(F.max(c), F.lit(0)).alias(c) for c in ("trips_before", "trips_after")]
    return (rows.groupBy("service_type", "revenue_month")
            .agg(F.coalesce(F.max("refreshed"), F.lit(False)).alias("refreshed"), *trips,
                 F.max("revenue_before").alias("revenue_before"), F.max("revenue_after").alias("revenue_after"))
            .where("trips_before + trips_after > 0"))


def refresh_models(wh: Warehouse, zones: DataFrame, year: int) -> DataFrame:
    """Rebuild the months of fact and mart that newly ingested files changed; return ``month_changes``.

    Yellow trips count for one ``year``, as in the full build. Without new files nothing is written but the report.
    """
    wh.ensure_empty(SEEN, SEEN_SCHEMA)
    unseen = wh.write(unseen_files(wh), "unseen_files")
    labels = F.create_map(*[F.lit(x) for pair in LABELS.items() for x in pair])
    changed = unseen.select(labels[F.col("service")].alias("service_type"), F.explode("changed_months").alias("revenue_month")).distinct()
    months = {(r.service_type, r.month) for r in changed.select("service_type", month_text(F.col("revenue_month")).alias("month")).collect()}
    before = wh.write(month_totals(wh), "months_before")
    if months or not wh.exists(FACT):
        of = {s: rows_of_months(wh, s, [m for t, m in months if t == label]) for s, label in LABELS.items()}
        fact = modelling.fact_trips(modelling.stg_green(of["green"]), modelling.stg_yellow(of["yellow"], year), zones)
        wh.replace_partitions(fact.withColumn(MONTH, month_text(F.col("pickup_datetime"))), FACT, PARTITIONS, months)
        this = F.concat_ws("/", *PARTITIONS).isin(["/".join(m) for m in months])
        mart = modelling.monthly_zone_revenue(wh.read(FACT, fact.withColumn(MONTH, F.lit("")).schema).where(this))
        wh.replace_partitions(mart.withColumn(MONTH, month_text(F.col("revenue_month"))), MART, PARTITIONS, months)
    if not unseen.isEmpty():
        wh.write(unseen.select("service", "path"), SEEN, "append")
    return wh.write(month_changes(before, month_totals(wh), changed), "month_changes")
