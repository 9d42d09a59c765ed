"""Reference SQL for DuckDB over the landed tables, one statement per job result.

The statements restate each job's rules in plain SQL over views named ``yellow_feed``,
``green_feed``, ``fhv_feed`` and ``zone_lookup``, so tests can compare a job with an
independent engine. They share one chain of common table expressions: first deliveries,
cleaned feeds, conformed raw rows, backfilled raw tables, staging, fact and mart.
Values that SQL cannot fail on (strict casts) use ``TRY_CAST`` instead.
"""

from __future__ import annotations

from tripmart.schemas import FHV, GREEN, MART_SUMS, MONEY, NULL_TOKENS, YELLOW, FeedSpec

_TOKENS = ", ".join("'" + t + "'" for t in NULL_TOKENS)
_TS = r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?"
_NUM = r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*"
_PERIOD = r"_tripdata_(\d{4})-(\d{2})"
_NULL_KEY = "_dbt_utils_surrogate_key_null_"


def _q(c: str) -> str:
    return '"' + c + '"'


def _trimmed(e: str) -> str:
    return f"regexp_replace({e}, '^\\s+|\\s+$', '', 'g')"


def _clean_expr(spec: FeedSpec, header: str, canonical: str) -> str:
    c = _q(header)
    kind = spec.kind(canonical)
    if kind == "time":
        return f"CASE WHEN regexp_full_match({c}, '{_TS}') THEN TRY_CAST({c} AS TIMESTAMP) END"
    if kind == "measure":
        v = f"TRY_CAST({_trimmed(c)} AS DOUBLE)"
        return f"CASE WHEN regexp_full_match({c}, '{_NUM}') AND NOT isinf({v}) THEN {v} END"
    return f"CASE WHEN {c} IN ({_TOKENS}) THEN NULL ELSE {c} END"


def _first(feed: str) -> str:
    return (f"(SELECT * FROM {feed} WHERE (source_file, landed_at) IN "
            f"(SELECT source_file, min(landed_at) FROM {feed} GROUP BY source_file))")


def _clean(spec: FeedSpec, feed: str, extra: str = "") -> str:
    cols = ",\n  ".join(f"{_clean_expr(spec, h, c)} AS {c}" for h, c in spec.columns)
    return f"SELECT source_file{extra},\n  {cols}\nFROM {_first(feed)}"


def _dtext(e: str) -> str:
    return f"regexp_replace(CAST({e} AS VARCHAR), '\\.0$', '')"


def _period(e: str = "source_file") -> str:
    return f"(regexp_extract({e}, '{_PERIOD}', 1) || '-' || regexp_extract({e}, '{_PERIOD}', 2))"


def _month_no(e: str = "source_file") -> str:
    return f"CAST(regexp_extract({e}, '{_PERIOD}', 2) AS INTEGER)"


def _fingerprint(has_money: bool) -> str:
    fare = _dtext("fare_amount") if has_money else "NULL"
    dist = _dtext("trip_distance") if has_money else "NULL"
    parts = ["vendorid", "CAST(pickup_datetime AS VARCHAR)", "CAST(dropoff_datetime AS VARCHAR)",
             "pickup_location_id", "dropoff_location_id", fare, dist]
    return "md5(" + " || ".join(f"coalesce({p}, '')" for p in parts) + ")"


RAW_COLS = ["unique_row_id", "filename", "vendorid", "pickup_datetime", "dropoff_datetime",
            "store_and_fwd_flag", "ratecodeid", "pickup_location_id", "dropoff_location_id",
            "passenger_count", "trip_distance", "fare_amount", "extra", "mta_tax", "tip_amount",
            "tolls_amount", "ehail_fee", "improvement_surcharge", "total_amount",
            "payment_type", "trip_type", "congestion_surcharge"]
_DOUBLES = {"passenger_count", "trip_distance", "fare_amount", "extra", "mta_tax", "tip_amount",
            "tolls_amount", "ehail_fee", "improvement_surcharge", "total_amount",
            "congestion_surcharge"}


def _conform(spec: FeedSpec, cleaned: str, codes: str = "text", extra: str = "") -> str:
    have = set(spec.canonical)
    cols = [f"{_fingerprint('fare_amount' in have)} AS unique_row_id",
            f"'{spec.service}_' || CAST({_month_no()} AS VARCHAR) || 'data' AS filename"]
    for c in RAW_COLS[2:]:
        if c in ("payment_type", "trip_type"):
            if c in have:
                v = f"TRY_CAST({_trimmed(c)} AS DOUBLE)"
                cols.append(f"{v if codes == 'double' else _dtext(v)} AS {c}")
            else:
                cols.append(f"CAST(NULL AS {'DOUBLE' if codes == 'double' else 'VARCHAR'}) AS {c}")
        elif c in have:
            cols.append(c)
        else:
            cols.append(f"CAST(NULL AS {'DOUBLE' if c in _DOUBLES else 'VARCHAR'}) AS {c}")
    body = ",\n  ".join(cols)
    return f"SELECT {body},\n  source_file{extra}\nFROM ({cleaned})"


def _earliest(conformed: str, order: str) -> str:
    return (f"SELECT * EXCLUDE (_o, _m) FROM (SELECT *, min(_o) OVER (PARTITION BY unique_row_id)"
            f" AS _m FROM (SELECT *, {order} AS _o FROM ({conformed}))) WHERE _o = _m")


SPECS = {"yellow": YELLOW, "green": GREEN, "fhv": FHV}


def cleaned_sql(service: str) -> str:
    return _clean(SPECS[service], f"{service}_feed")


def conformed_sql(service: str) -> str:
    return _conform(SPECS[service], cleaned_sql(service))


def backfill_sql(service: str, before: str | None = None) -> str:
    """Backfilled raw rows (22 columns plus ``source_file``)."""
    conformed = conformed_sql(service)
    if before:
        conformed = f"SELECT * FROM ({conformed}) WHERE {_period()} < '{before}'"
    return _earliest(conformed, _period())


def stream_sql(service: str) -> str:
    """Raw rows after applying files one at a time in order of first landing."""
    spec = SPECS[service]
    cleaned = _clean(spec, f"{service}_feed", extra=", landed_at")
    conformed = _conform(spec, cleaned, extra=", landed_at")
    ranked = (f"SELECT c.*, r._rank FROM ({conformed}) c JOIN (SELECT source_file, "
              f"row_number() OVER (ORDER BY min(landed_at), source_file) AS _rank "
              f"FROM {service}_feed GROUP BY source_file) r USING (source_file)")
    return _earliest(ranked, "_rank")


def _raw_only(sql: str) -> str:
    return f"SELECT {', '.join(RAW_COLS)} FROM ({sql})"


SEED_SQL = ("SELECT CAST(locationid AS INTEGER) AS locationid, borough, zone, service_zone "
            "FROM zone_lookup")
DIM_ZONES_SQL = (f"SELECT locationid, borough, zone, replace(service_zone, 'Boro', 'Green') "
                 f"AS service_zone FROM ({SEED_SQL})")


def _si(c: str) -> str:
    v = f"TRY_CAST({_trimmed(f'CAST({c} AS VARCHAR)')} AS DECIMAL(38,9))"
    return f"CAST(floor(coalesce({v}, 0)) AS INTEGER)"


def _label(e: str) -> str:
    return (f"CASE {e} WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No charge' "
            f"WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown' WHEN 6 THEN 'Voided trip' "
            f"ELSE 'Empty' END")


STG_COLS = ["tripid", "unique_row_id", "filename", "vendorid", "ratecodeid",
            "pickup_locationid", "dropoff_locationid", "pickup_datetime", "dropoff_datetime",
            "store_and_fwd_flag", "passenger_count", "trip_distance", "trip_type", *MONEY,
            "payment_type", "payment_type_description"]


def _typed(rows: str) -> str:
    money = ",\n  ".join(f"CAST({m} AS DECIMAL(18,4)) AS {m}" for m in MONEY)
    return f"""SELECT
  md5(coalesce(vendorid, '{_NULL_KEY}') || '-' ||
      coalesce(CAST(pickup_datetime AS VARCHAR), '{_NULL_KEY}')) AS tripid,
  unique_row_id, filename,
  {_si('vendorid')} AS vendorid,
  {_si('ratecodeid')} AS ratecodeid,
  {_si('pickup_location_id')} AS pickup_locationid,
  {_si('dropoff_location_id')} AS dropoff_locationid,
  pickup_datetime, dropoff_datetime, store_and_fwd_flag,
  {_si('passenger_count')} AS passenger_count,
  CAST(trip_distance AS DECIMAL(18,4)) AS trip_distance,
  {_si('trip_type')} AS trip_type,
  {money},
  {_si('payment_type')} AS payment_type,
  {_label(_si('payment_type'))} AS payment_type_description
FROM ({rows})"""


_DEDUP_ORDER = ", ".join(f"{c} ASC NULLS FIRST" for c in RAW_COLS
                         if c not in ("vendorid", "pickup_datetime"))


def _green_ranked(raw: str) -> str:
    return (f"SELECT *, row_number() OVER (PARTITION BY vendorid, pickup_datetime "
            f"ORDER BY {_DEDUP_ORDER}) AS _rn FROM ({raw}) WHERE vendorid IS NOT NULL")


def stg_green_sql(raw: str) -> str:
    return _typed(f"SELECT * FROM ({_green_ranked(raw)}) WHERE _rn = 1")


def stg_yellow_sql(raw: str, year: int = 2020) -> str:
    return _typed(f"SELECT * FROM ({raw}) WHERE vendorid IS NOT NULL AND pickup_datetime >= "
                  f"TIMESTAMP '{year}-01-01 00:00:00' AND pickup_datetime < "
                  f"TIMESTAMP '{year + 1}-01-01 00:00:00'")


def _sample(stg: str, n: int = 100) -> str:
    order = ", ".join(f"{c} ASC NULLS FIRST" for c in
                      ["unique_row_id"] + [c for c in STG_COLS if c != "unique_row_id"])
    return f"SELECT * FROM ({stg}) ORDER BY {order} LIMIT {n}"


FACT_COLS = ["tripid", "unique_row_id", "filename", "vendorid", "ratecodeid",
             "pickup_locationid", "pickup_borough", "pickup_zone", "dropoff_locationid",
             "dropoff_borough", "dropoff_zone", "pickup_datetime", "dropoff_datetime",
             "store_and_fwd_flag", "passenger_count", "trip_distance", "trip_type", *MONEY,
             "payment_type", "payment_type_description", "service_type"]


def fact_sql(green_stg: str, yellow_stg: str) -> str:
    pick = {"pickup_borough": "pz.borough", "pickup_zone": "pz.zone",
            "dropoff_borough": "dz.borough", "dropoff_zone": "dz.zone"}
    cols = ", ".join(pick.get(c, f"t.{c}") + f" AS {c}" for c in FACT_COLS)
    return f"""SELECT {cols} FROM (
  SELECT *, 'Green' AS service_type FROM ({green_stg})
  UNION ALL SELECT *, 'Yellow' AS service_type FROM ({yellow_stg})) t
JOIN (SELECT * FROM ({DIM_ZONES_SQL}) WHERE borough <> 'Unknown') pz
  ON t.pickup_locationid = pz.locationid
JOIN (SELECT * FROM ({DIM_ZONES_SQL}) WHERE borough <> 'Unknown') dz
  ON t.dropoff_locationid = dz.locationid"""


def mart_sql(fact: str) -> str:
    sums = ",\n  ".join(f"sum({src}) AS {name}" for src, name in MART_SUMS)
    return f"""SELECT pickup_zone AS revenue_zone,
  CAST(date_trunc('month', pickup_datetime) AS TIMESTAMP) AS revenue_month, service_type,
  {sums},
  count(*) AS total_monthly_trips,
  avg(passenger_count) AS avg_monthly_passenger_count,
  CAST(round(avg(trip_distance), 8) AS DECIMAL(22,8)) AS avg_monthly_trip_distance
FROM ({fact}) GROUP BY 1, 2, 3"""


RAW_GREEN_SQL = _raw_only(backfill_sql("green"))
RAW_YELLOW_SQL = _raw_only(backfill_sql("yellow"))
RAW_FHV_SQL = _raw_only(backfill_sql("fhv"))
STG_GREEN_SQL = stg_green_sql(RAW_GREEN_SQL)
STG_YELLOW_SQL = stg_yellow_sql(RAW_YELLOW_SQL)
FACT_TRIPS_SQL = fact_sql(STG_GREEN_SQL, STG_YELLOW_SQL)
MONTHLY_ZONE_REVENUE_SQL = mart_sql(FACT_TRIPS_SQL)
DEV_SAMPLE_MART_SQL = mart_sql(fact_sql(_sample(STG_GREEN_SQL), _sample(STG_YELLOW_SQL)))
STREAM_MART_SQL = mart_sql(fact_sql(stg_green_sql(_raw_only(stream_sql("green"))),
                                    stg_yellow_sql(_raw_only(stream_sql("yellow")))))

CLEAN_YELLOW_FEED_SQL = cleaned_sql("yellow")
CLEAN_GREEN_FEED_SQL = cleaned_sql("green")
CLEAN_FHV_FEED_SQL = cleaned_sql("fhv")

TRIP_FINGERPRINTS_SQL = (f"SELECT source_file, {_fingerprint(True)} AS unique_row_id "
                         f"FROM ({CLEAN_YELLOW_FEED_SQL})")

_Y = YELLOW
EXPORT_CLEANED_FEED_SQL = (
    "SELECT 'yellow_' || regexp_extract(source_file, '" + _PERIOD + "', 1) || '_' || "
    f"CAST({_month_no()} AS VARCHAR) AS cleaned_name, "
    + ", ".join(_Y.canonical) + f" FROM ({CLEAN_YELLOW_FEED_SQL})")


def _batch(service: str, period: str) -> str:
    conformed = _conform(SPECS[service], cleaned_sql(service), codes="double")
    return _raw_only(f"SELECT * FROM ({conformed}) WHERE {_period()} = '{period}'")


REPLACE_LOAD_BATCH_SQL = _batch("yellow", "2020-06")


def ingest_month_sql(service: str, period: str) -> str:
    before = _raw_only(backfill_sql(service, before=period))
    batch = _raw_only(f"SELECT * FROM ({conformed_sql(service)}) WHERE {_period()} = '{period}'")
    return (f"SELECT * FROM ({before}) UNION ALL SELECT * FROM ({batch}) b "
            f"WHERE b.unique_row_id NOT IN (SELECT unique_row_id FROM ({before}))")


def new_rows_sql(service: str, period: str) -> str:
    before = _raw_only(backfill_sql(service, before=period))
    batch = _raw_only(f"SELECT * FROM ({conformed_sql(service)}) WHERE {_period()} = '{period}'")
    return (f"SELECT * FROM ({batch}) b "
            f"WHERE b.unique_row_id NOT IN (SELECT unique_row_id FROM ({before}))")


def _off_period(service: str) -> str:
    spec = SPECS[service]
    header = dict((c, h) for h, c in spec.columns)["pickup_datetime"]
    ts = _clean_expr(spec, header, "pickup_datetime")
    start = f"CAST({_period()} || '-01' AS TIMESTAMP)"
    return (f"SELECT '{service}' AS service, source_file, pickup_month, count(*) AS rows FROM "
            f"(SELECT source_file, CAST(date_trunc('month', {ts}) AS TIMESTAMP) AS pickup_month "
            f"FROM {_first(service + '_feed')}) WHERE pickup_month IS DISTINCT FROM {start} "
            f"GROUP BY source_file, pickup_month")


OFF_PERIOD_ROWS_SQL = " UNION ALL ".join(_off_period(s) for s in ("yellow", "green", "fhv"))


def _coercion(service: str) -> str:
    spec = SPECS[service]
    parts = []
    for h, c in spec.columns:
        lost = f"{_q(h)} IS NOT NULL AND ({_clean_expr(spec, h, c)}) IS NULL"
        parts.append(f"SELECT '{service}' AS service, source_file, '{c}' AS column_name, "
                     f"count(*) FILTER (WHERE {lost}) AS nulled, count(*) AS file_rows "
                     f"FROM {_first(service + '_feed')} GROUP BY source_file")
    return " UNION ALL ".join(parts)


FEED_COERCION_REPORT_SQL = ("SELECT * FROM (" + " UNION ALL ".join(
    _coercion(s) for s in ("yellow", "green", "fhv")) + ") WHERE nulled > 0")


def _stg_models() -> str:
    return (f"SELECT 'stg_green_trips' AS model, * FROM ({STG_GREEN_SQL}) UNION ALL "
            f"SELECT 'stg_yellow_trips' AS model, * FROM ({STG_YELLOW_SQL})")


CHECK_UNIQUE_FINGERPRINTS_SQL = (
    f"SELECT model, unique_row_id, count(*) AS n_rows FROM ({_stg_models()}) "
    f"WHERE unique_row_id IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1")
CHECK_NULL_FINGERPRINTS_SQL = (
    f"SELECT model, tripid, filename FROM ({_stg_models()}) WHERE unique_row_id IS NULL")
CHECK_LOCATION_RELATIONSHIPS_SQL = (
    f"SELECT model, column_name, locationid, count(*) AS failures FROM ("
    f"SELECT model, 'pickup_locationid' AS column_name, pickup_locationid AS locationid "
    f"FROM ({_stg_models()}) UNION ALL "
    f"SELECT model, 'dropoff_locationid', dropoff_locationid FROM ({_stg_models()})) "
    f"WHERE locationid IS NOT NULL AND locationid NOT IN (SELECT locationid FROM ({SEED_SQL})) "
    f"GROUP BY 1, 2, 3")
CHECK_PAYMENT_TYPES_SQL = (
    f"SELECT model, payment_type, count(*) AS failures FROM ({_stg_models()}) "
    f"WHERE payment_type IS NOT NULL AND payment_type NOT IN (1, 2, 3, 4, 5) GROUP BY 1, 2")
CHECK_MART_TOTALS_SQL = (f"SELECT * FROM ({MONTHLY_ZONE_REVENUE_SQL}) "
                         f"WHERE revenue_monthly_total_amount IS NULL")


def _run_checks() -> str:
    rows = []
    for m in ("stg_green_trips", "stg_yellow_trips"):
        sel = f"(SELECT * FROM ({_stg_models()}) WHERE model = '{m}')"
        rows += [
            (m, "unique_row_id", "unique",
             f"SELECT count(*) FROM (SELECT unique_row_id FROM {sel} WHERE unique_row_id IS "
             f"NOT NULL GROUP BY 1 HAVING count(*) > 1)"),
            (m, "unique_row_id", "not_null",
             f"SELECT count(*) FROM {sel} WHERE unique_row_id IS NULL"),
            (m, "pickup_locationid", "relationships",
             f"SELECT count(*) FROM {sel} WHERE pickup_locationid IS NOT NULL AND "
             f"pickup_locationid NOT IN (SELECT locationid FROM ({SEED_SQL}))"),
            (m, "dropoff_locationid", "relationships",
             f"SELECT count(*) FROM {sel} WHERE dropoff_locationid IS NOT NULL AND "
             f"dropoff_locationid NOT IN (SELECT locationid FROM ({SEED_SQL}))"),
            (m, "payment_type", "accepted_values",
             f"SELECT count(DISTINCT payment_type) FROM {sel} WHERE payment_type IS NOT NULL "
             f"AND payment_type NOT IN (1, 2, 3, 4, 5)"),
        ]
    rows.append(("monthly_zone_revenue", "revenue_monthly_total_amount", "not_null",
                 f"SELECT count(*) FROM ({CHECK_MART_TOTALS_SQL})"))
    parts = []
    for model, col, check, count in rows:
        sev = "error" if model == "monthly_zone_revenue" else "warn"
        parts.append(f"SELECT '{model}' AS model, '{col}' AS column_name, '{check}' AS "
                     f"check_name, CAST(({count}) AS BIGINT) AS failures, '{sev}' AS severity")
    return (f"SELECT *, CASE WHEN failures = 0 THEN 'pass' ELSE severity END AS status "
            f"FROM ({' UNION ALL '.join(parts)})")


RUN_CHECKS_SQL = _run_checks()

_RECORDS = (f"SELECT DISTINCT tripid, service_type, unique_row_id, pickup_zone, dropoff_zone "
            f"FROM ({FACT_TRIPS_SQL})")
TRIPID_CONFLICTS_SQL = f"""SELECT a.tripid,
  a.service_type AS service_type_a, a.unique_row_id AS unique_row_id_a,
  a.pickup_zone AS pickup_zone_a, a.dropoff_zone AS dropoff_zone_a,
  b.service_type AS service_type_b, b.unique_row_id AS unique_row_id_b,
  b.pickup_zone AS pickup_zone_b, b.dropoff_zone AS dropoff_zone_b
FROM ({_RECORDS}) a JOIN ({_RECORDS}) b ON a.tripid = b.tripid
WHERE (a.service_type, a.unique_row_id, a.pickup_zone, a.dropoff_zone)
    < (b.service_type, b.unique_row_id, b.pickup_zone, b.dropoff_zone)"""

DEDUP_DROPPED_GREEN_TRIPS_SQL = (f"SELECT {', '.join(RAW_COLS)} FROM "
                                 f"({_green_ranked(RAW_GREEN_SQL)}) WHERE _rn > 1")

_COMPARED = [c for c in RAW_COLS if c not in ("unique_row_id", "filename")]
FINGERPRINT_COLLISIONS_SQL = f"""SELECT v.unique_row_id, v.variants, v.rows, f.files FROM (
  SELECT unique_row_id, count(*) AS variants, sum(n) AS rows FROM (
    SELECT unique_row_id, {', '.join(_COMPARED)}, count(*) AS n
    FROM ({conformed_sql('yellow')}) GROUP BY ALL) GROUP BY unique_row_id HAVING count(*) > 1) v
JOIN (SELECT unique_row_id, count(DISTINCT source_file) AS files
      FROM ({conformed_sql('yellow')}) GROUP BY 1) f USING (unique_row_id)"""

KPI_SUMMARY_SQL = (f"SELECT count(*) AS total_trips, sum(total_amount) AS total_revenue, "
                   f"sum(tip_amount) AS total_tips, avg(fare_amount) AS avg_fare, "
                   f"avg(trip_distance) AS avg_trip_distance FROM ({FACT_TRIPS_SQL})")
MONTHLY_TREND_SQL = (f"SELECT CAST(date_trunc('month', pickup_datetime) AS TIMESTAMP) AS "
                     f"revenue_month, count(*) AS trips, sum(total_amount) AS revenue "
                     f"FROM ({FACT_TRIPS_SQL}) GROUP BY 1")
PICKUP_ZONE_ACTIVITY_SQL = (f"SELECT pickup_borough, pickup_zone, count(*) AS trips, "
                            f"sum(total_amount) AS revenue FROM ({FACT_TRIPS_SQL}) GROUP BY 1, 2")
DROPOFF_ZONE_ACTIVITY_SQL = (f"SELECT dropoff_borough, dropoff_zone, count(*) AS trips, "
                             f"sum(total_amount) AS revenue FROM ({FACT_TRIPS_SQL}) "
                             f"GROUP BY 1, 2")
PAYMENT_MIX_SQL = (f"SELECT payment_type_description, count(*) AS trips, "
                   f"sum(total_amount) AS revenue, sum(tip_amount) AS tips, "
                   f"count(*) / sum(count(*)) OVER () AS trip_share "
                   f"FROM ({FACT_TRIPS_SQL}) GROUP BY 1")
FACT_SUMMARY_SQL = (f"SELECT CAST(date_trunc('month', pickup_datetime) AS TIMESTAMP) AS "
                    f"revenue_month, service_type, pickup_borough, pickup_zone, dropoff_borough, "
                    f"dropoff_zone, payment_type_description, count(*) AS trips, "
                    f"sum(fare_amount) AS fare_sum, sum(tip_amount) AS tip_sum, "
                    f"sum(total_amount) AS total_sum, sum(trip_distance) AS distance_sum, "
                    f"count(fare_amount) AS fare_count, count(trip_distance) AS distance_count "
                    f"FROM ({FACT_TRIPS_SQL}) GROUP BY 1, 2, 3, 4, 5, 6, 7")


def _top(metric: str) -> str:
    return (f"SELECT CAST(row_number() OVER (ORDER BY {metric} DESC NULLS LAST, pickup_borough, "
            f"pickup_zone) AS INTEGER) AS rank, pickup_borough, pickup_zone, trips, revenue "
            f"FROM ({PICKUP_ZONE_ACTIVITY_SQL}) ORDER BY {metric} DESC NULLS LAST, "
            f"pickup_borough, pickup_zone LIMIT 10")


TOP_PICKUP_ZONES_BY_REVENUE_SQL = _top("revenue")
TOP_PICKUP_ZONES_BY_TRIPS_SQL = _top("trips")


_PAIR = "pickup_borough, pickup_zone, dropoff_borough, dropoff_zone"
_DURATION = "epoch_us(dropoff_datetime) - epoch_us(pickup_datetime)"
ZONE_TRAVEL_GUIDE_SQL = f"""SELECT {_PAIR}, count(*) AS trips, count(seconds) AS timed_trips,
  quantile_disc(seconds, 0.5) AS median_seconds, quantile_disc(seconds, 0.9) AS p90_seconds,
  quantile_disc(total_amount, 0.5) AS median_total
FROM (SELECT *, CASE WHEN {_DURATION} > 0 THEN ({_DURATION}) // 1000000 END AS seconds FROM ({FACT_TRIPS_SQL}))
GROUP BY {_PAIR}"""

_KNOWN_ZONES = f"(SELECT * FROM ({DIM_ZONES_SQL}) WHERE borough <> 'Unknown')"
_RIDES = f"""SELECT service_type AS service, pickup_borough, pickup_zone, pickup_datetime FROM ({FACT_TRIPS_SQL})
UNION ALL SELECT 'fhv', pz.borough, pz.zone, t.pickup_datetime FROM ({RAW_FHV_SQL}) t
JOIN {_KNOWN_ZONES} pz ON {_si("t.pickup_location_id")} = pz.locationid
JOIN {_KNOWN_ZONES} dz ON {_si("t.dropoff_location_id")} = dz.locationid WHERE t.vendorid IS NOT NULL"""
RIDE_MARKET_SHARE_SQL = f"""SELECT pickup_borough, pickup_zone, CAST(date_trunc('month', pickup_datetime) AS TIMESTAMP) AS pickup_month,
  count(*) FILTER (service = 'Yellow') AS yellow_trips, count(*) FILTER (service = 'Green') AS green_trips,
  count(*) FILTER (service = 'fhv') AS fhv_trips, count(*) FILTER (service = 'fhv') / count(*) AS fhv_share
FROM ({_RIDES}) WHERE year(pickup_datetime) = 2020 GROUP BY 1, 2, 3"""


def _corrected(service: str) -> str:
    return _raw_only(_earliest(conformed_sql(service), f"-CAST(replace({_period()}, '-', '') AS INTEGER)"))


_CORRECTED_MART_SQL = mart_sql(fact_sql(stg_green_sql(_corrected("green")), stg_yellow_sql(_corrected("yellow"))))
_COMPARED = ", ".join(["total_monthly_trips", *(name for _, name in MART_SUMS)])
MISSED_CORRECTIONS_SQL = f"""SELECT coalesce(a.revenue_zone, b.revenue_zone) AS revenue_zone, coalesce(a.revenue_month, b.revenue_month) AS revenue_month,
  coalesce(a.service_type, b.service_type) AS service_type, a.total_monthly_trips AS trips_stored, b.total_monthly_trips AS trips_corrected,
  a.revenue_monthly_tip_amount AS tips_stored, b.revenue_monthly_tip_amount AS tips_corrected,
  a.revenue_monthly_total_amount AS revenue_stored, b.revenue_monthly_total_amount AS revenue_corrected
FROM (SELECT *, row({_COMPARED})::VARCHAR AS v FROM ({MONTHLY_ZONE_REVENUE_SQL})) a
FULL JOIN (SELECT *, row({_COMPARED})::VARCHAR AS v FROM ({_CORRECTED_MART_SQL})) b
  ON a.revenue_zone = b.revenue_zone AND a.service_type = b.service_type AND a.revenue_month IS NOT DISTINCT FROM b.revenue_month
WHERE a.v IS DISTINCT FROM b.v"""


def queries() -> dict[str, str]:
    """Reference SQL per job name."""
    return {
        "backfill_raw_green": RAW_GREEN_SQL,
        "backfill_raw_yellow": RAW_YELLOW_SQL,
        "backfill_raw_fhv": RAW_FHV_SQL,
        "stream_ingest_green": _raw_only(stream_sql("green")),
        "stream_ingest_yellow": _raw_only(stream_sql("yellow")),
        "stream_ingest_fhv": _raw_only(stream_sql("fhv")),
        "off_period_rows": OFF_PERIOD_ROWS_SQL,
        "fingerprint_collisions": FINGERPRINT_COLLISIONS_SQL,
        "check_unique_fingerprints": CHECK_UNIQUE_FINGERPRINTS_SQL,
        "check_null_fingerprints": CHECK_NULL_FINGERPRINTS_SQL,
        "check_location_relationships": CHECK_LOCATION_RELATIONSHIPS_SQL,
        "check_payment_types": CHECK_PAYMENT_TYPES_SQL,
        "check_mart_totals": CHECK_MART_TOTALS_SQL,
        "run_checks": RUN_CHECKS_SQL,
        "tripid_conflicts": TRIPID_CONFLICTS_SQL,
        "dedup_dropped_green_trips": DEDUP_DROPPED_GREEN_TRIPS_SQL,
        "clean_green_feed": CLEAN_GREEN_FEED_SQL,
        "clean_yellow_feed": CLEAN_YELLOW_FEED_SQL,
        "clean_fhv_feed": CLEAN_FHV_FEED_SQL,
        "feed_coercion_report": FEED_COERCION_REPORT_SQL,
        "export_cleaned_feed": EXPORT_CLEANED_FEED_SQL,
        "trip_fingerprints": TRIP_FINGERPRINTS_SQL,
        "replace_load_batch": REPLACE_LOAD_BATCH_SQL,
        "ingest_green_month": ingest_month_sql("green", "2020-03"),
        "ingest_yellow_month": ingest_month_sql("yellow", "2020-06"),
        "ingest_fhv_month": ingest_month_sql("fhv", "2019-11"),
        "new_rows_for_month": new_rows_sql("green", "2020-03"),
        "seed_zones": SEED_SQL,
        "dim_zones": DIM_ZONES_SQL,
        "stg_green_trips": STG_GREEN_SQL,
        "stg_yellow_trips": STG_YELLOW_SQL,
        "fact_trips": FACT_TRIPS_SQL,
        "monthly_zone_revenue": MONTHLY_ZONE_REVENUE_SQL,
        "dev_sample_mart": DEV_SAMPLE_MART_SQL,
        "nightly_full_build": MONTHLY_ZONE_REVENUE_SQL,
        "incremental_refresh": STREAM_MART_SQL,
        "kpi_summary": KPI_SUMMARY_SQL,
        "monthly_trend": MONTHLY_TREND_SQL,
        "pickup_zone_activity": PICKUP_ZONE_ACTIVITY_SQL,
        "dropoff_zone_activity": DROPOFF_ZONE_ACTIVITY_SQL,
        "payment_mix": PAYMENT_MIX_SQL,
        "fact_summary": FACT_SUMMARY_SQL,
        "top_pickup_zones_by_revenue": TOP_PICKUP_ZONES_BY_REVENUE_SQL,
        "top_pickup_zones_by_trips": TOP_PICKUP_ZONES_BY_TRIPS_SQL,
        "dashboard_refresh": KPI_SUMMARY_SQL,
        "zone_travel_guide": ZONE_TRAVEL_GUIDE_SQL,
        "ride_market_share": RIDE_MARKET_SHARE_SQL,
        "missed_corrections": MISSED_CORRECTIONS_SQL,
    }
