"""Dashboard reports over the trip fact, and the stored summary that can answer them all.

Every report is a single aggregate, so Spark combines partial results on the map side and the
shuffle carries at most one row per group and task. Ratios are taken over the (tiny) grouped
result, never over the fact.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tripmart.functions.columns import month_start
from tripmart.schemas import MART_SUMS, PAYMENT_LABELS

SUMMARY_KEYS = ["revenue_month", "service_type", "pickup_borough", "pickup_zone",
                "dropoff_borough", "dropoff_zone", "payment_type_description"]


def _ratio(num, den):
    return F.when(den > 0, num.cast("double") / den.cast("double"))


def kpi_summary(fact: DataFrame) -> DataFrame:
    """One row: trips, revenue, tips, average fare and average distance over all trips."""
    return fact.agg(
        F.count(F.lit(1)).alias("total_trips"),
        F.sum("total_amount").alias("total_revenue"),
        F.sum("tip_amount").alias("total_tips"),
        _ratio(F.sum("fare_amount"), F.count("fare_amount")).alias("avg_fare"),
        _ratio(F.sum("trip_distance"), F.count("trip_distance")).alias("avg_trip_distance"),
    )


def monthly_trend(fact: DataFrame) -> DataFrame:
    """Trips and revenue per calendar month of pickup, all services together."""
    return fact.groupBy(month_start("pickup_datetime").alias("revenue_month")).agg(
        F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("revenue"))


def zone_activity(fact: DataFrame, role: str = "pickup") -> DataFrame:
    """Trips and revenue per ``<role>_borough`` and ``<role>_zone`` name pair."""
    return fact.groupBy(f"{role}_borough", f"{role}_zone").agg(
        F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("revenue"))


def payment_mix(fact: DataFrame) -> DataFrame:
    """Trips, revenue, tips and share of all trips per payment label."""
    per = fact.groupBy("payment_type_description").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("total_amount").alias("revenue"),
        F.sum("tip_amount").alias("tips"))
    total = F.sum("trips").over(Window.partitionBy())
    return per.withColumn("trip_share", _ratio(F.col("trips"), total))


def top_zones(activity: DataFrame, metric: str = "revenue", k: int = 10,
              role: str = "pickup") -> DataFrame:
    """The ``k`` zones with the highest ``metric`` (NULL last), ties by borough then zone name.

    A top-k sort keeps only ``k`` rows per task before the final merge; ``rank`` is 1 to k.
    """
    borough, zone = f"{role}_borough", f"{role}_zone"
    order = [F.col(metric).desc_nulls_last(), F.col(borough).asc_nulls_last(),
             F.col(zone).asc_nulls_last()]
    best = activity.orderBy(*order).limit(k)
    return best.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                       borough, zone, "trips", "revenue")


def fact_summary(fact: DataFrame, where=None) -> DataFrame:
    """Additive pre-aggregate of the fact: sums and non-null counts per dashboard dimension.

    It holds no averages, so every report (headline numbers, trend, zone activity, payment
    mix) can be re-derived from it exactly. ``where`` optionally filters the fact first.
    """
    rows = fact.where(where) if where is not None else fact
    return rows.groupBy(
        month_start("pickup_datetime").alias("revenue_month"),
        *SUMMARY_KEYS[1:],
    ).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("fare_amount").alias("fare_sum"),
        F.sum("tip_amount").alias("tip_sum"),
        F.sum("total_amount").alias("total_sum"),
        F.sum("trip_distance").alias("distance_sum"),
        F.count("fare_amount").alias("fare_count"),
        F.count("trip_distance").alias("distance_count"),
    )


def kpi_from_summary(summary: DataFrame) -> DataFrame:
    """The headline row answered from ``fact_summary`` alone."""
    agg = summary.agg(
        F.sum("trips").alias("total_trips"),
        F.sum("total_sum").alias("total_revenue"),
        F.sum("tip_sum").alias("total_tips"),
        F.sum("fare_sum").alias("_fare_sum"),
        F.sum("fare_count").alias("_fare_count"),
        F.sum("distance_sum").alias("_distance_sum"),
        F.sum("distance_count").alias("_distance_count"),
    )
    return agg.select(
        F.coalesce(F.col("total_trips"), F.lit(0)).cast("long").alias("total_trips"),
        F.col("total_revenue").cast("decimal(28,4)").alias("total_revenue"),
        F.col("total_tips").cast("decimal(28,4)").alias("total_tips"),
        _ratio(F.col("_fare_sum"), F.col("_fare_count")).alias("avg_fare"),
        _ratio(F.col("_distance_sum"), F.col("_distance_count")).alias("avg_trip_distance"),
    )


def trend_from_summary(summary: DataFrame) -> DataFrame:
    """``monthly_trend`` answered from ``fact_summary``."""
    return summary.groupBy("revenue_month").agg(
        F.sum("trips").alias("trips"),
        F.sum("total_sum").cast("decimal(28,4)").alias("revenue"))


def zone_activity_from_summary(summary: DataFrame, role: str = "pickup") -> DataFrame:
    """``zone_activity`` answered from ``fact_summary``."""
    return summary.groupBy(f"{role}_borough", f"{role}_zone").agg(
        F.sum("trips").alias("trips"),
        F.sum("total_sum").cast("decimal(28,4)").alias("revenue"))


def payment_mix_from_summary(summary: DataFrame) -> DataFrame:
    """``payment_mix`` answered from ``fact_summary``."""
    per = summary.groupBy("payment_type_description").agg(
        F.sum("trips").alias("trips"),
        F.sum("total_sum").cast("decimal(28,4)").alias("revenue"),
        F.sum("tip_sum").cast("decimal(28,4)").alias("tips"))
    total = F.sum("trips").over(Window.partitionBy())
    return per.withColumn("trip_share", _ratio(F.col("trips"), total))


def customer_behaviour(fact: DataFrame) -> DataFrame:
    """When riders travel, how many ride together, how often they pay by card and what they tip.

    One row per service, weekday (1 is Monday) and hour of pickup; trips without a pickup time
    form one group per service. ``tip_rate`` compares tips with fares over card trips that have both.
    """
    card = F.col("payment_type_description") == F.lit(PAYMENT_LABELS[1])
    both = card & F.col("tip_amount").isNotNull() & F.col("fare_amount").isNotNull()
    fares = F.sum(F.when(both, F.col("fare_amount")))
    tips = F.sum(F.when(both, F.col("tip_amount")))
    return fact.groupBy("service_type", (F.weekday("pickup_datetime") + 1).alias("weekday"),
                        F.hour("pickup_datetime").alias("hour")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg("passenger_count").alias("avg_passengers"),
        (F.sum(F.when(card, 1).otherwise(0)) / F.count(F.lit(1))).alias("card_share"),
        F.when(fares != 0, tips.cast("double") / fares.cast("double")).alias("tip_rate"))


def mart_revisions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Mart rows that only one of two builds has (added, removed) or whose trips or sums differ (changed).

    NULLs equal each other, in keys and values.
    """
    keys = ["revenue_zone", "revenue_month", "service_type"]
    values = F.struct("total_monthly_trips", *[name for _, name in MART_SUMS])
    side = lambda df, name: df.select(*keys, F.lit(name).alias("build"), values.alias("v"))
    of = lambda name: F.max(F.when(F.col("build") == name, F.col("v"))).alias(name)
    both = side(before, "before").union(side(after, "after")).groupBy(*keys).agg(of("before"), of("after"))
    change = F.when(F.col("before").isNull(), "added").when(F.col("after").isNull(), "removed").otherwise("changed")
    return both.where(~F.col("before").eqNullSafe(F.col("after"))).select(
        *keys, change.alias("change"),
        F.col("before.total_monthly_trips").alias("trips_before"), F.col("after.total_monthly_trips").alias("trips_after"),
        F.col("before.revenue_monthly_total_amount").alias("revenue_before"),
        F.col("after.revenue_monthly_total_amount").alias("revenue_after"))


def losses_by_step(steps: dict[str, DataFrame], totals=()) -> DataFrame:
    """Per ``period``, how many rows each step of a funnel loses on the way to the next.

    ``steps`` maps a column name to the rows that enter that step, in order; the last counts what is
    left. Steps named in ``totals`` report all rows that enter them instead.
    """
    names = list(steps)
    counts = [df.groupBy("period").agg(F.count(F.lit(1)).alias("n")).select("period", F.lit(name).alias("step"), "n")
              for name, df in steps.items()]
    rows = reduce(DataFrame.union, counts).groupBy("period").agg(
        *[F.coalesce(F.sum(F.when(F.col("step") == name, F.col("n"))), F.lit(0)).alias(name) for name in names])
    return rows.select("period", *[
        (F.col(name) if name in totals or name == names[-1] else F.col(name) - F.col(after)).cast("long").alias(name)
        for name, after in zip(names, names[1:] + names[-1:])])


def summary_reports(summary: DataFrame) -> DataFrame:
    """Trend, zone activity and payment mix in one table, answered from ``fact_summary`` alone."""
    parts = {"monthly_trend": trend_from_summary(summary),
             "payment_mix": payment_mix_from_summary(summary)}
    for role in ("pickup", "dropoff"):
        parts[f"{role}_zone_activity"] = (zone_activity_from_summary(summary, role)
                                          .withColumnsRenamed({f"{role}_borough": "borough",
                                                               f"{role}_zone": "zone"}))
    columns = {"revenue_month": "timestamp_ntz", "borough": "string", "zone": "string",
               "payment_type_description": "string", "trips": "bigint",
               "revenue": "decimal(28,4)", "tips": "decimal(28,4)", "trip_share": "double"}
    out = None
    for name, df in parts.items():
        part = df.select(F.lit(name).alias("report"),
                         *[(F.col(c) if c in df.columns else F.lit(None)).cast(t).alias(c)
                           for c, t in columns.items()])
        out = part if out is None else out.unionByName(part)
    return out


def row_differences(before: DataFrame, after: DataFrame) -> DataFrame:
    """One row that counts the rows on each side, and those without an equal partner on the other.

    Rows are equal if every column is, NULLs included; each pairs with one other at most. Columns: ``rows_before,
    rows_after, rows_added, rows_removed``. A row is known by 128 bits hashed from all its values, so that wide
    rows are not shuffled.
    """
    # A hash passes over NULLs, so it is told where they are.
    values = [v for c in before.columns for v in (F.col(f"`{c}`").isNull(), F.col(f"`{c}`"))]
    digest = [F.xxhash64(*values).alias("_row"), F.xxhash64(F.lit("again"), *values).alias("_again")]
    sides = [df.select(*digest, F.lit(b).alias("_before"), F.lit(a).alias("_after")) for df, b, a in ((before, 1, 0), (after, 0, 1))]
    counts = sides[0].unionByName(sides[1]).groupBy("_row", "_again").agg(F.sum("_before").alias("_before"), F.sum("_after").alias("_after"))
    more = lambda a, b: F.coalesce(F.sum(F.greatest(F.col(a) - F.col(b), F.lit(0))), F.lit(0))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0))
    return counts.agg(total("_before").alias("rows_before"), total("_after").alias("rows_after"),
                      more("_after", "_before").alias("rows_added"), more("_before", "_after").alias("rows_removed"))


def _at_share(counts: DataFrame, keys: list[str], value: str, shares: dict[str, float]) -> DataFrame:
    """Per group, the least value that a share of the group's rows doesn't exceed, one column for each of ``shares``.

    ``counts`` holds each group's different values with their number of rows, ``n``. NULL values don't count.
    """
    group = Window.partitionBy(*keys)
    upto = group.orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    ranked = counts.where(F.col(value).isNotNull()).select(
        *keys, value, F.sum("n").over(upto).alias("_upto"), F.sum("n").over(group).alias("_all"))
    # Whole numbers, so that a share such as 0.9 is met exactly.
    enough = {name: F.col("_upto") * 10 >= F.col("_all") * round(share * 10) for name, share in shares.items()}
    return ranked.groupBy(*keys).agg(*[F.min(F.when(ok, F.col(value))).alias(name) for name, ok in enough.items()])


def zone_travel_guide(fact: DataFrame) -> DataFrame:
    """For each pair of zones, by direction: trips, the usual and the long duration in seconds, the usual price.

    A trip whose dropoff isn't after its pickup, or that lacks a time, has no duration. The medians and the ninth
    decile are values that occur. Trips are first counted by pair and value, so a busy pair is added up before it is
    sorted.
    """
    keys = ["pickup_borough", "pickup_zone", "dropoff_borough", "dropoff_zone"]
    micros = lambda c: F.expr(f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01 00:00:00', {c})")
    taken = micros("dropoff_datetime") - micros("pickup_datetime")
    trips = fact.select(*keys, F.when(taken > 0, F.floor(taken / 1_000_000).cast("long")).alias("seconds"), "total_amount")
    by_time = trips.groupBy(*keys, "seconds").agg(F.count("*").alias("n"))
    by_price = trips.groupBy(*keys, "total_amount").agg(F.count("*").alias("n"))
    counts = by_time.groupBy(*keys).agg(F.sum("n").alias("trips"), F.coalesce(F.sum(F.when(F.col("seconds").isNotNull(), F.col("n"))), F.lit(0)).alias("timed_trips"))
    out = counts
    for part in (_at_share(by_time, keys, "seconds", {"median_seconds": 0.5, "p90_seconds": 0.9}), _at_share(by_price, keys, "total_amount", {"median_total": 0.5})):
        part = part.select(*[F.col(k).alias(f"_{k}") for k in keys], *part.columns[len(keys):])
        same = [out[k].eqNullSafe(part[f"_{k}"]) for k in keys]
        out = out.join(part, same, "left").drop(*[f"_{k}" for k in keys])
    return out


def ride_market_share(trips: DataFrame) -> DataFrame:
    """Trips of each service by pickup zone and month, and the for-hire share of them.

    ``trips`` holds ``service`` (``yellow``, ``green`` or ``fhv``), the pickup's borough and zone, and its time.
    """
    count = lambda s: F.sum(F.when(F.col("service") == s, 1).otherwise(0)).cast("long").alias(f"{s}_trips")
    return trips.groupBy("pickup_borough", "pickup_zone", month_start("pickup_datetime").alias("pickup_month")).agg(
        count("yellow"), count("green"), count("fhv"), F.avg(F.when(F.col("service") == "fhv", 1.0).otherwise(0.0)).alias("fhv_share"))


def mart_corrections(stored: DataFrame, corrected: DataFrame) -> DataFrame:
    """Rows of two revenue marts that only one has, or whose trips or any revenue sum differs; NULLs are equal."""
    keys = ["revenue_zone", "revenue_month", "service_type"]
    values = F.struct("total_monthly_trips", *[name for _, name in MART_SUMS])
    shown = {"trips": "total_monthly_trips", "tips": "revenue_monthly_tip_amount", "revenue": "revenue_monthly_total_amount"}
    sides = [mart.select(*keys, F.lit(side).alias("side"), values.alias("v")) for side, mart in (("stored", stored), ("corrected", corrected))]
    of = lambda side: F.max(F.when(F.col("side") == side, F.col("v")))
    both = sides[0].unionByName(sides[1]).groupBy(*keys).agg(of("stored").alias("stored"), of("corrected").alias("corrected"))
    return both.where(~F.col("stored").eqNullSafe(F.col("corrected"))).select(
        *keys, *[F.col(f"{side}.{source}").alias(f"{name}_{side}") for name, source in shown.items() for side in ("stored", "corrected")])
