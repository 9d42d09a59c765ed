"""Dimensional models: staging views, the zone dimension, the trip fact and the revenue mart."""

from __future__ import annotations


from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.columns import (
    exact_number_sql,
    month_start,
    name_sql,
    payment_label_sql,
    relabel_service_zone,
    safe_int,
    safe_int_sql,
    surrogate_key,
    surrogate_key_sql,
)
from tripmart.operators.joins import join_zone_roles
from tripmart.schemas import (
    FACT_COLUMNS,
    MART_SUMS,
    MONEY,
    RAW_COLUMNS,
    RAW_PARTITION,
    STAGING_COLUMNS,
)


def drop_null_keys(df: DataFrame, cols) -> DataFrame:
    """Rows whose ``cols`` are all non-null."""
    cond = None
    for c in cols:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return df.where(cond) if cond is not None else df


def filter_year(df: DataFrame, col: str, year: int) -> DataFrame:
    """Rows whose ``col`` lies in one calendar year; NULL drops.

    A half-open range on the timestamp pushes down to the Parquet scan, and on a raw table
    stored by pickup year the partition filter prunes whole folders.
    """
    # Literals without a zone: the session's time zone must not move the year.
    first = [F.expr(f"TIMESTAMP_NTZ '{y:04}-01-01 00:00:00'") for y in (year, year + 1)]
    out = df.where((F.col(col) >= first[0]) & (F.col(col) < first[1]))
    if RAW_PARTITION in df.columns and col == "pickup_datetime":
        out = out.where(F.col(RAW_PARTITION) == year)
    return out


def dedup_by_key(df: DataFrame, keys, order_by) -> DataFrame:
    """One row per ``keys`` (NULLs equal): the smallest by ``order_by``, then every other column.

    Ordering is ascending with NULLs first, column by column. The survivor is picked with a
    ``min`` over a struct, an aggregate Spark combines on the map side, so even a key holding
    a large share of the rows never gathers in one task.
    """
    keys = list(keys)
    order = list(order_by) + [c for c in df.columns if c not in keys and c not in order_by]
    picked = df.groupBy(*keys).agg(F.min(F.struct(*order)).alias("_first"))
    return picked.select(*keys, *[F.col(f"_first.{c}").alias(c) for c in order]).select(
        *df.columns)


def expand_counts(df: DataFrame, count_col: str, chunk: int = 1 << 16) -> DataFrame:
    """Each row repeated ``count_col`` times (rows with a count of 0 vanish).

    Rows with more than ``chunk`` copies are first split into chunks that are spread over the
    cluster before they are expanded, so one very frequent row never lands in one task.
    """
    n = F.col(count_col)
    small = df.where((n > 0) & (n <= chunk))
    small = small.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), n.cast("int"))))
    big = df.where(n > chunk)
    big = big.withColumn("_chunk", F.explode(F.sequence(
        F.lit(0), F.ceil(n / F.lit(chunk)).cast("int") - 1)))
    big = big.repartition("_chunk", *[c for c in df.columns if c != count_col])
    big = big.withColumn("_copy", F.explode(F.array_repeat(
        F.lit(0), F.least(F.lit(chunk), n - F.col("_chunk") * chunk).cast("int")))).drop("_chunk")
    return small.unionByName(big).drop("_copy", count_col)


def dedup_losers(df: DataFrame, keys, order_by) -> DataFrame:
    """Every row except the one ``dedup_by_key`` keeps for its key; repeats included.

    Rows are first counted by full content, the survivor per key is picked among the distinct
    contents, and each content is then expanded back into its copies, minus one copy of the
    survivor. Every step is an aggregate or a join on compact data, and hot contents are
    expanded in chunks.
    """
    keys = list(keys)
    cols = df.columns
    content = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    order = list(order_by) + [c for c in cols if c not in keys and c not in order_by]
    first = content.groupBy(*keys).agg(F.min(F.struct(*order)).alias("_first"))
    first = first.select(*[F.col(k).alias(f"_k_{k}") for k in keys], "_first")
    cond = [content[k].eqNullSafe(first[f"_k_{k}"]) for k in keys]
    joined = content.join(first, cond, "inner")
    is_first = F.struct(*[F.col(c) for c in order]).eqNullSafe(F.col("_first"))
    counted = joined.select(*cols, (F.col("_n") - F.when(is_first, 1).otherwise(0)).alias("_n"))
    return expand_counts(counted, "_n")


def dev_sample(df: DataFrame, n: int = 100, order_by=None) -> DataFrame:
    """The first ``n`` rows by ``order_by`` then all other columns, ascending, NULLs first."""
    order_by = list(order_by or [])
    order = order_by + [c for c in df.columns if c not in order_by]
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in order]).limit(n)


def union_services(*dfs: DataFrame) -> DataFrame:
    """``UNION ALL`` by column name; duplicates are kept."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d)
    return out


def tag_service(df: DataFrame, label: str) -> DataFrame:
    return df.withColumn("service_type", F.lit(label))


def known_zones(zones: DataFrame) -> DataFrame:
    """Zones with a known borough: ``Unknown`` and NULL boroughs drop."""
    return zones.where(F.col("borough") != F.lit("Unknown"))


def typed_columns_sql() -> list[str]:
    """SQL of the staging columns over raw rows, but for the payment label: trip key, integer codes, exact money."""
    integer = lambda source, name, is_text=True: f"{safe_int_sql(name_sql(source), source, is_text)} AS {name}"
    exact = lambda name: f"{exact_number_sql(name_sql(name))} AS {name}"
    return [
        f"{surrogate_key_sql('vendorid', 'pickup_datetime')} AS tripid", "unique_row_id", "filename",
        integer("vendorid", "vendorid"), integer("ratecodeid", "ratecodeid"),
        integer("pickup_location_id", "pickup_locationid"), integer("dropoff_location_id", "dropoff_locationid"),
        "pickup_datetime", "dropoff_datetime", "store_and_fwd_flag", integer("passenger_count", "passenger_count", False),
        exact("trip_distance"), integer("trip_type", "trip_type"), *[exact(m) for m in MONEY],
        integer("payment_type", "payment_type")]


PAYMENT_DESCRIPTION = f"{payment_label_sql('payment_type')} AS payment_type_description"


def typed_trips(raw: DataFrame) -> DataFrame:
    """The 24 staging columns from raw rows: trip key, integer codes, exact money, labels."""
    return raw.selectExpr(*typed_columns_sql()).selectExpr("*", PAYMENT_DESCRIPTION)


def staging_view_sql(service: str, raw: str, year: int = 2020) -> str:
    """``stg_green`` or ``stg_yellow`` as the text of a view over the raw table named ``raw``."""
    if service == "green":
        others = [c for c in RAW_COLUMNS if c not in ("vendorid", "pickup_datetime")]
        rows = (f"SELECT vendorid, pickup_datetime, first.* FROM (SELECT vendorid, pickup_datetime, min(struct({', '.join(others)})) AS first "
                f"FROM {raw} WHERE vendorid IS NOT NULL GROUP BY vendorid, pickup_datetime)")
    else:
        rows = (f"SELECT * FROM {raw} WHERE vendorid IS NOT NULL AND {RAW_PARTITION} = {year} "
                f"AND pickup_datetime >= TIMESTAMP_NTZ '{year:04}-01-01 00:00:00' AND pickup_datetime < TIMESTAMP_NTZ '{year + 1:04}-01-01 00:00:00'")
    return f"SELECT *, {PAYMENT_DESCRIPTION} FROM (SELECT {', '.join(typed_columns_sql())} FROM ({rows}))"


def stg_green(raw: DataFrame, sample: int | None = None) -> DataFrame:
    """Typed, keyed green trips, one per vendor text and pickup time.

    Rows without a vendor drop. Among rows sharing vendor text (``1`` and ``1.0`` differ) and
    pickup time (NULLs equal), the one with the lowest fingerprint, then the other raw
    columns ascending with NULLs first, is kept. ``sample`` caps the view at that many rows.
    """
    kept = dedup_by_key(drop_null_keys(raw.select(*RAW_COLUMNS), ["vendorid"]),
                        ["vendorid", "pickup_datetime"], ["unique_row_id"])
    out = typed_trips(kept)
    return dev_sample(out, sample, ["unique_row_id"]) if sample else out


def stg_yellow(raw: DataFrame, year: int = 2020, sample: int | None = None) -> DataFrame:
    """Typed, keyed yellow trips picked up in one calendar year; not de-duplicated."""
    rows = filter_year(drop_null_keys(raw, ["vendorid"]), "pickup_datetime", year)
    out = typed_trips(rows)
    return dev_sample(out, sample, ["unique_row_id"]) if sample else out


def dim_zones(seed: DataFrame) -> DataFrame:
    """All zones, unknown ones included, with ``Boro`` relabelled ``Green`` in service zones."""
    return seed.select("locationid", "borough", "zone",
                       relabel_service_zone("service_zone").alias("service_zone"))


def fact_trips(green: DataFrame, yellow: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips of both services whose pickup and dropoff are both known zones, with zone names."""
    trips = union_services(tag_service(green.select(*STAGING_COLUMNS), "Green"),
                           tag_service(yellow.select(*STAGING_COLUMNS), "Yellow"))
    return join_zone_roles(trips, known_zones(zones)).select(*FACT_COLUMNS)


def fact_fhv_trips(raw: DataFrame, zones: DataFrame) -> DataFrame:
    """For-hire trips between known zones, with zone names; every raw row counts, repeats too.

    The feed's base numbers travel in the raw vendor and store-and-forward columns.
    """
    trips = drop_null_keys(raw, ["vendorid"]).select(
        surrogate_key("vendorid", "pickup_datetime").alias("tripid"),
        "unique_row_id", "filename",
        F.col("vendorid").alias("dispatching_base_num"),
        F.col("store_and_fwd_flag").alias("affiliated_base_num"),
        safe_int("pickup_location_id").alias("pickup_locationid"),
        safe_int("dropoff_location_id").alias("dropoff_locationid"),
        "pickup_datetime", "dropoff_datetime", safe_int("trip_type").alias("trip_type"))
    return join_zone_roles(trips, known_zones(zones)).select(
        "tripid", "unique_row_id", "filename", "dispatching_base_num", "affiliated_base_num",
        "pickup_locationid", "pickup_borough", "pickup_zone",
        "dropoff_locationid", "dropoff_borough", "dropoff_zone",
        "pickup_datetime", "dropoff_datetime", "trip_type")


def revenue_sum_columns(sums=MART_SUMS) -> list:
    """Exact sums of the money columns (congestion surcharge is not summed)."""
    return [F.sum(src).alias(name) for src, name in sums]


def trip_stat_columns() -> list:
    """Row count (repeats included) and averages of passengers and distance."""
    return [F.count(F.lit(1)).alias("total_monthly_trips"),
            F.avg("passenger_count").alias("avg_monthly_passenger_count"),
            F.avg("trip_distance").alias("avg_monthly_trip_distance")]


def revenue_sums(fact: DataFrame, keys) -> DataFrame:
    """Per group of ``keys``: exact decimal sums of the eight money columns."""
    return fact.groupBy(*keys).agg(*revenue_sum_columns())


def trip_stats(fact: DataFrame, keys) -> DataFrame:
    """Per group of ``keys``: trips counted by row, mean passengers and mean distance."""
    return fact.groupBy(*keys).agg(*trip_stat_columns())


def monthly_zone_revenue(fact: DataFrame) -> DataFrame:
    """Eleven measures per pickup zone name, calendar month of pickup and service.

    Money sums are exact decimals (NULL when every value is NULL), the trip count counts rows,
    and the averages are over non-null values. Zones sharing a name merge. Sums and stats
    share one aggregate, so the fact is read and shuffled once.
    """
    return fact.groupBy(
        F.col("pickup_zone").alias("revenue_zone"),
        month_start("pickup_datetime").alias("revenue_month"),
        F.col("service_type"),
    ).agg(*revenue_sum_columns(), *trip_stat_columns())
