"""Table layouts and feed specifications.

A ``FeedSpec`` says, for one service, which header names a delivered file must or may carry,
what each is called after cleaning, and which columns are times or measures. Every other
schema in the project (raw table, load batch, staging, fact, mart) is declared here once so
operators and tests agree on names, order and types.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import (
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Tokens that stand for "no value" in delivered files; a whole cell equal to one of them
# (case-sensitive, untrimmed) is read as NULL.
NULL_TOKENS = ("N", "nan", "NaT", "", "NULL")

# Name written for a NULL part of the trip key.
SURROGATE_NULL = "_dbt_utils_surrogate_key_null_"

# Payment codes and their labels; any other code is labelled "Empty".
PAYMENT_LABELS = {
    1: "Credit card",
    2: "Cash",
    3: "No charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided trip",
}
PAYMENT_OTHER_LABEL = "Empty"

# Payment codes the data test accepts.
ACCEPTED_PAYMENT_TYPES = (1, 2, 3, 4, 5)

FILE_COLUMNS = ("source_file", "landed_at")


@dataclass(frozen=True)
class FeedSpec:
    """Layout of one service's monthly feed.

    ``columns`` lists ``(header name, canonical name)`` in declared order. ``optional`` names
    headers that may be absent (they become NULL); any other missing header is an error.
    ``times`` and ``measures`` hold canonical names parsed to timestamps and doubles.
    """

    service: str
    columns: tuple[tuple[str, str], ...]
    optional: frozenset[str] = field(default_factory=frozenset)
    times: tuple[str, ...] = ("pickup_datetime", "dropoff_datetime")
    measures: tuple[str, ...] = ()

    @property
    def headers(self) -> list[str]:
        return [h for h, _ in self.columns]

    @property
    def canonical(self) -> list[str]:
        return [c for _, c in self.columns]

    def kind(self, canonical: str) -> str:
        if canonical in self.times:
            return "time"
        if canonical in self.measures:
            return "measure"
        return "text"


MONEY_GREEN = (
    "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "ehail_fee",
    "improvement_surcharge", "total_amount", "congestion_surcharge",
)
MONEY_YELLOW = tuple(c for c in MONEY_GREEN if c != "ehail_fee")

YELLOW = FeedSpec(
    service="yellow",
    columns=(
        ("VendorID", "vendorid"),
        ("tpep_pickup_datetime", "pickup_datetime"),
        ("tpep_dropoff_datetime", "dropoff_datetime"),
        ("passenger_count", "passenger_count"),
        ("trip_distance", "trip_distance"),
        ("RatecodeID", "ratecodeid"),
        ("store_and_fwd_flag", "store_and_fwd_flag"),
        ("PULocationID", "pickup_location_id"),
        ("DOLocationID", "dropoff_location_id"),
        ("payment_type", "payment_type"),
        ("fare_amount", "fare_amount"),
        ("extra", "extra"),
        ("mta_tax", "mta_tax"),
        ("tip_amount", "tip_amount"),
        ("tolls_amount", "tolls_amount"),
        ("improvement_surcharge", "improvement_surcharge"),
        ("total_amount", "total_amount"),
        ("congestion_surcharge", "congestion_surcharge"),
    ),
    optional=frozenset({"congestion_surcharge"}),
    measures=("passenger_count", "trip_distance") + MONEY_YELLOW,
)

GREEN = FeedSpec(
    service="green",
    columns=(
        ("VendorID", "vendorid"),
        ("lpep_pickup_datetime", "pickup_datetime"),
        ("lpep_dropoff_datetime", "dropoff_datetime"),
        ("store_and_fwd_flag", "store_and_fwd_flag"),
        ("RatecodeID", "ratecodeid"),
        ("PULocationID", "pickup_location_id"),
        ("DOLocationID", "dropoff_location_id"),
        ("passenger_count", "passenger_count"),
        ("trip_distance", "trip_distance"),
        ("fare_amount", "fare_amount"),
        ("extra", "extra"),
        ("mta_tax", "mta_tax"),
        ("tip_amount", "tip_amount"),
        ("tolls_amount", "tolls_amount"),
        ("ehail_fee", "ehail_fee"),
        ("improvement_surcharge", "improvement_surcharge"),
        ("total_amount", "total_amount"),
        ("payment_type", "payment_type"),
        ("trip_type", "trip_type"),
        ("congestion_surcharge", "congestion_surcharge"),
    ),
    optional=frozenset({"ehail_fee", "trip_type", "congestion_surcharge"}),
    measures=("passenger_count", "trip_distance") + MONEY_GREEN,
)

FHV = FeedSpec(
    service="fhv",
    columns=(
        ("dispatching_base_num", "vendorid"),
        ("pickup_datetime", "pickup_datetime"),
        ("dropOff_datetime", "dropoff_datetime"),
        ("PUlocationID", "pickup_location_id"),
        ("DOlocationID", "dropoff_location_id"),
        ("SR_Flag", "trip_type"),
        ("Affiliated_base_number", "store_and_fwd_flag"),
    ),
    optional=frozenset({"SR_Flag"}),
)

SPECS = {s.service: s for s in (YELLOW, GREEN, FHV)}


def feed_spec(service: str) -> FeedSpec:
    try:
        return SPECS[service]
    except KeyError:
        raise ValueError(f"unknown service {service!r}; expected one of {sorted(SPECS)}") from None


def _struct(pairs) -> StructType:
    return StructType([StructField(n, t, True) for n, t in pairs])


S, D, TS, I, L = StringType(), DoubleType(), TimestampNTZType(), IntegerType(), LongType()
DEC = DecimalType(18, 4)
SUM_DEC = DecimalType(28, 4)
AVG_DEC = DecimalType(22, 8)

# The 22 columns of every raw table, whatever the service.
RAW_SCHEMA = _struct([
    ("unique_row_id", S), ("filename", S), ("vendorid", S),
    ("pickup_datetime", TS), ("dropoff_datetime", TS), ("store_and_fwd_flag", S),
    ("ratecodeid", S), ("pickup_location_id", S), ("dropoff_location_id", S),
    ("passenger_count", D), ("trip_distance", D), ("fare_amount", D), ("extra", D),
    ("mta_tax", D), ("tip_amount", D), ("tolls_amount", D), ("ehail_fee", D),
    ("improvement_surcharge", D), ("total_amount", D), ("payment_type", S),
    ("trip_type", S), ("congestion_surcharge", D),
])
RAW_COLUMNS = RAW_SCHEMA.fieldNames()

# The load batch holds the same columns, with payment and trip type as numbers.
BATCH_SCHEMA = StructType([
    StructField(f.name, D if f.name in ("payment_type", "trip_type") else f.dataType, True)
    for f in RAW_SCHEMA.fields
])

# Raw tables are stored partitioned by the calendar year of pickup.
RAW_PARTITION = "pickup_year"
# Second partition column: the month that a row's fingerprint text names first, which a merge prunes by.
MERGE_PARTITION = "trip_month"
NO_MONTH = "none"

SEED_SCHEMA = _struct([("locationid", I), ("borough", S), ("zone", S), ("service_zone", S)])

MONEY = MONEY_GREEN

STAGING_SCHEMA = _struct(
    [("tripid", S), ("unique_row_id", S), ("filename", S), ("vendorid", I), ("ratecodeid", I),
     ("pickup_locationid", I), ("dropoff_locationid", I), ("pickup_datetime", TS),
     ("dropoff_datetime", TS), ("store_and_fwd_flag", S), ("passenger_count", I),
     ("trip_distance", DEC), ("trip_type", I)]
    + [(m, DEC) for m in MONEY]
    + [("payment_type", I), ("payment_type_description", S)]
)
STAGING_COLUMNS = STAGING_SCHEMA.fieldNames()

FACT_COLUMNS = [
    "tripid", "unique_row_id", "filename", "vendorid", "ratecodeid",
    "pickup_locationid", "pickup_borough", "pickup_zone",
    "dropoff_locationid", "dropoff_borough", "dropoff_zone",
    "pickup_datetime", "dropoff_datetime", "store_and_fwd_flag", "passenger_count",
    "trip_distance", "trip_type", *MONEY, "payment_type", "payment_type_description",
    "service_type",
]

# Money columns the revenue mart sums, with the name of each sum.
MART_SUMS = (
    ("fare_amount", "revenue_monthly_fare"),
    ("extra", "revenue_monthly_extra"),
    ("mta_tax", "revenue_monthly_mta_tax"),
    ("tip_amount", "revenue_monthly_tip_amount"),
    ("tolls_amount", "revenue_monthly_tolls_amount"),
    ("ehail_fee", "revenue_monthly_ehail_fee"),
    ("improvement_surcharge", "revenue_monthly_improvement_surcharge"),
    ("total_amount", "revenue_monthly_total_amount"),
)

MART_SCHEMA = _struct(
    [("revenue_zone", S), ("revenue_month", TS), ("service_type", S)]
    + [(name, SUM_DEC) for _, name in MART_SUMS]
    + [("total_monthly_trips", L), ("avg_monthly_passenger_count", D),
       ("avg_monthly_trip_distance", AVG_DEC)]
)
MART_COLUMNS = MART_SCHEMA.fieldNames()


def cleaned_schema(spec: FeedSpec) -> StructType:
    """Types of ``clean_feed`` output for a feed, ``source_file`` first."""
    fields = [StructField("source_file", S, True)]
    for c in spec.canonical:
        kind = spec.kind(c)
        fields.append(StructField(c, TS if kind == "time" else D if kind == "measure" else S, True))
    return StructType(fields)
