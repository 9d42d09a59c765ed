"""Idempotent loading: fingerprint, conform, pick the first supplier of each row, merge.

The raw tables are insert-only. A row's identity is its fingerprint (``unique_row_id``); a
load appends only rows whose fingerprint the table does not hold yet, so a replay adds
nothing, while repeats inside one load are all appended. A backfill loads every period in one
job: for each fingerprint the earliest file period supplying it wins, which equals loading
the periods one by one in period order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tripmart.functions.columns import (
    double_text,
    double_text_sql,
    file_period,
    file_period_code,
    lineage_tag,
    name_sql,
    parse_number,
    plain_number_text_sql,
    row_fingerprint_sql,
    strict_double,
    strict_number_sql,
)
from tripmart.operators.joins import BROADCAST_MAX_BYTES, KEY_BYTES, checked_broadcast, data_bytes, new_rows
from tripmart.schemas import BATCH_SCHEMA, MERGE_PARTITION, RAW_COLUMNS, RAW_SCHEMA
from tripmart.sources.tables import (
    RAW_PARTITIONS,
    Warehouse,
    raw_table_name,
    read_raw,
    replace_batch,
    with_raw_partition,
)

# Columns whose text, concatenated in this order with no separator, is hashed into the
# fingerprint.
FINGERPRINT_COLUMNS = ("vendorid", "pickup_datetime", "dropoff_datetime", "pickup_location_id",
                       "dropoff_location_id", "fare_amount", "trip_distance")

CODE_COLUMNS = ("payment_type", "trip_type")


def _text_sql(types: dict[str, str], name: str, staged: dict[str, str] | None = None) -> str:
    if name not in types:
        return "NULL"
    if types[name] == "double":
        if staged and name in staged:
            return plain_number_text_sql(name_sql(staged[name]))
        return double_text_sql(name_sql(name))
    return f"CAST({name_sql(name)} AS STRING)"


def trip_fingerprint(df: DataFrame, sep: str = "") -> Column:
    """Fingerprint of each row: MD5 of the text of the fingerprint columns, NULL as empty.

    Text is stored text for ids, ``YYYY-MM-DD HH:MM:SS[.f]`` for times and the shortest
    plain decimal for doubles (``10`` for 10.0). A column the frame lacks counts as empty.
    """
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    return F.expr(row_fingerprint_sql([_text_sql(types, c) for c in FINGERPRINT_COLUMNS], sep))


def _staged_text(df: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """Add Spark's text of each double fingerprint column and of the numeric codes.

    Kept in a projection of its own, each text is computed once and the expressions that
    format it only reference it, which keeps generated code small.
    """
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    staged, cols = {}, []
    for c in FINGERPRINT_COLUMNS:
        if types.get(c) == "double":
            staged[c] = f"_text_{c}"
            cols.append(F.col(c).cast("string").alias(staged[c]))
    return df.select("*", *cols), staged


def conform_to_raw(cleaned: DataFrame, service: str, codes: str = "text",
                   keep=("source_file",)) -> DataFrame:
    """Widen cleaned feed rows to the 22 raw columns (plus ``keep``).

    ``unique_row_id`` is the fingerprint and ``filename`` the service and unpadded period
    month of the row's file (``green_3data``). Columns the feed lacks are NULL. Payment and
    trip type must be numbers (other text fails the load): ``codes='double'`` keeps them as
    doubles, as the load batch stores them; ``codes='text'`` stores the shortest text of the
    number (``1.0`` and ``1`` both give ``1``), as the raw table does.
    """
    schema = BATCH_SCHEMA if codes == "double" else RAW_SCHEMA
    have = set(cleaned.columns)
    types = {f.name: f.dataType.simpleString() for f in cleaned.schema.fields}
    code_cols = [c for c in CODE_COLUMNS if c in have]
    parsed = cleaned.select("*", *[parse_number(c).alias(f"_parsed_{c}") for c in code_cols])
    numeric = parsed.select(*cleaned.columns, *[
        F.expr(strict_number_sql(name_sql(f"_parsed_{c}"), name_sql(c), f"{service}.{c}")).alias(f"_num_{c}") for c in code_cols])
    staged, text_of = _staged_text(numeric)
    if codes == "text":
        staged = staged.select("*", *[F.col(f"_num_{c}").cast("string").alias(f"_code_{c}")
                                      for c in code_cols])
    fingerprint = row_fingerprint_sql([_text_sql(types, c, text_of) for c in FINGERPRINT_COLUMNS])
    cols = [F.expr(fingerprint).alias("unique_row_id"),
            lineage_tag(service, "source_file").alias("filename")]
    for f in schema.fields[2:]:
        if f.name in code_cols:
            e = (F.col(f"_num_{f.name}") if codes == "double"
                 else F.expr(plain_number_text_sql(name_sql(f"_code_{f.name}"))))
        elif f.name in have:
            e = F.col(f.name).cast(f.dataType)
        else:
            e = F.lit(None).cast(f.dataType)
        cols.append(e.alias(f.name))
    cols += [F.col(k) for k in keep if k in have]
    return staged.select(*cols)


def codes_as_text(batch: DataFrame) -> DataFrame:
    """Batch rows to raw rows: numeric payment and trip type to their shortest text."""
    return batch.select(*[double_text(c).alias(c) if c in CODE_COLUMNS else F.col(c)
                          for c in RAW_COLUMNS])


def period_rows(cleaned: DataFrame, period: str) -> DataFrame:
    """Rows of files whose period (``YYYY-MM`` in the file name) is ``period``, all shards."""
    return cleaned.where(file_period("source_file") == F.lit(period))


# A key carried by more rows than this is joined back by broadcast instead of by shuffle.
HOT_KEY_ROWS = 1_000_000


def join_splitting_hot_keys(rows: DataFrame, per_key: DataFrame, key: str,
                            hot_rows: int = HOT_KEY_ROWS, how: str = "inner") -> DataFrame:
    """Join ``rows`` to a one-row-per-key table that counts each key's rows (``_rows``).

    ``how`` is ``inner``, or ``left`` to keep rows whose key the table lacks; it has to list all hot keys.

    Keys holding more than ``hot_rows`` rows are joined by broadcast, so their rows are never
    shuffled into one task; there are at most (all rows / ``hot_rows``) of them, and their
    size is checked before broadcasting. All other keys are joined by an ordinary shuffle.
    ``per_key`` should be a stored table, since it is read more than once.
    """
    hot = per_key.where(F.col("_rows") > hot_rows)
    if not 0 < data_bytes(hot) <= BROADCAST_MAX_BYTES:
        return rows.join(per_key, key, how)
    hot_keys = F.broadcast(hot)
    hot_part = rows.join(hot_keys, key, "inner")
    cold_rows = rows.join(F.broadcast(hot.select(key)), key, "left_anti")
    cold_part = cold_rows.join(per_key.where(F.col("_rows") <= hot_rows), key, how)
    return hot_part.unionByName(cold_part)


def earliest_rows(rows: DataFrame, key: str, order: Column, wh: Warehouse | None = None,
                  name: str | None = None, hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Rows whose ``order`` value is the smallest among rows sharing ``key``.

    The minimum per key is a partially aggregated group-by, so a hot key is reduced before
    its shuffle. Given a warehouse, the minimum is stored (as ``name``) for keys with several
    ``order`` values only: all other rows stay anyway. If that table is small, it is broadcast and
    the rows are not shuffled at all; if not, keys with more than ``hot_rows`` rows still are
    (``join_splitting_hot_keys``). Otherwise the join back is a shuffle join whose skewed
    partitions adaptive execution splits.
    """
    ranked = rows.withColumn("_order", order)
    first = ranked.groupBy(key).agg(F.min("_order").alias("_first"), F.max("_order").alias("_last"),
                                    F.count(F.lit(1)).alias("_rows"))
    if wh is not None:
        several = (F.col("_first") < F.col("_last")) | (F.col("_rows") > hot_rows)
        first = wh.write(first.where(several).drop("_last"), name or f"_first_{key}")
        ranked = ranked.where(F.col(key).isNotNull())
        joined = (ranked.join(F.broadcast(first), key, "left") if data_bytes(first) <= BROADCAST_MAX_BYTES
                  else join_splitting_hot_keys(ranked, first, key, hot_rows, "left"))
    else:
        joined = ranked.join(first, key, "inner")
    return (joined.where(F.col("_order") == F.coalesce("_first", "_order"))
            .drop("_order", "_first", "_last", "_rows"))


def first_period_rows(conformed: DataFrame, key: str = "unique_row_id",
                      wh: Warehouse | None = None, name: str | None = None,
                      hot_rows: int = HOT_KEY_ROWS, latest: bool = False) -> DataFrame:
    """Conformed rows of the earliest file period that carries each fingerprint, or of the ``latest``.

    All rows of that period are kept (repeats and other shards included), whatever their
    pickup times; other periods' copies are dropped.
    """
    period = file_period_code("source_file")
    return earliest_rows(conformed, key, -period if latest else period, wh, name, hot_rows)


def rank_files(files: DataFrame) -> DataFrame:
    """Number files by landing, from 1: by ``landed_at``, then ``path`` if there is one, then ``source_file``.

    ``files`` holds one row per file name; that list is small, so one task ranks it.
    """
    order = [c for c in ("landed_at", "path", "source_file") if c in files.columns]
    return files.select(*order).withColumn("_file_rank", F.row_number().over(Window.orderBy(*order)))


def landing_order_rows(conformed: DataFrame, files: DataFrame, key: str = "unique_row_id",
                       wh: Warehouse | None = None, name: str | None = None,
                       hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Conformed rows of the first-landed file carrying each fingerprint.

    ``files`` lists each file name once with its ``landed_at``. Applying files one at a time
    in landing order, each appending the fingerprints not seen before, keeps exactly these
    rows; here all files of a batch are applied in one job. The ranked file list is broadcast
    after a size check, and the per-fingerprint minimum is a plain integer aggregate.
    """
    ranks = checked_broadcast(rank_files(files).select("source_file", "_file_rank"))
    with_rank = conformed.join(ranks, "source_file", "inner")
    return earliest_rows(with_rank, key, F.col("_file_rank"), wh, name,
                         hot_rows).drop("_file_rank")


def fresh_rows(wh: Warehouse, service: str, rows: DataFrame, key: str = "unique_row_id", keep=()) -> DataFrame:
    """The rows whose fingerprint the raw table lacks, with its two partition columns and those to ``keep``.

    Repeats inside ``rows`` all stay. Of the raw table only the key column is read, and only the merge months that
    ``rows`` touch: the work follows the load, not the history. A table that does not exist yet holds no
    fingerprints. ``rows`` are read several times, so they should come from stored tables.

    A load too large to broadcast its keys meets the stored ones by key alone. Whole rows are shuffled only if very
    many turn out to be held already.
    """
    rows = with_raw_partition(rows.select(*RAW_COLUMNS, *keep))
    if not wh.exists(raw_table_name(service)):
        return rows
    months = dict(rows.groupBy(MERGE_PARTITION).count().collect())
    held, size = held_rows(wh, service, list(months)), sum(months.values())
    if size * KEY_BYTES <= BROADCAST_MAX_BYTES:
        return new_rows(rows, held, key, size)
    known = wh.write(rows.select(key).join(held.select(key), key, "left_semi").distinct(), f"{service}_known")
    if data_bytes(known) <= BROADCAST_MAX_BYTES:
        return rows.join(F.broadcast(known), key, "left_anti")
    # The shuffle by key has mixed the months, so rows of one month are gathered again.
    return rows.join(known, key, "left_anti").hint("rebalance", *RAW_PARTITIONS)


def held_rows(wh: Warehouse, service: str, months: list[str]) -> DataFrame:
    """The raw table's rows of some merge months: only these can share a fingerprint with a load of those months."""
    return read_raw(wh, service).where(F.col(MERGE_PARTITION).isin(months))


def append_rows(wh: Warehouse, service: str, fresh: DataFrame) -> DataFrame:
    """Append rows that ``fresh_rows`` gave to the raw table; return it.

    Rows arrive file by file and a file's trips are of few months, so each task writes few partitions as it is.
    """
    wh.write(fresh.select(*RAW_COLUMNS, *RAW_PARTITIONS), raw_table_name(service), "append", RAW_PARTITIONS)
    return read_raw(wh, service)


def merge_new_rows(wh: Warehouse, service: str, rows: DataFrame, key: str = "unique_row_id") -> DataFrame:
    """Insert-only merge: append the rows whose fingerprint the raw table lacks; return it.

    Never updates or deletes.
    """
    return append_rows(wh, service, fresh_rows(wh, service, rows, key))


def load_batch(wh: Warehouse, service: str, cleaned: DataFrame, period: str) -> DataFrame:
    """Replace the service's load batch table with one period's conformed rows; return it."""
    batch = conform_to_raw(period_rows(cleaned, period), service, codes="double", keep=())
    return replace_batch(wh, service, batch)


def ingest_month(wh: Warehouse, service: str, cleaned: DataFrame, period: str) -> DataFrame:
    """Load one period idempotently: replace the batch, then merge its new rows into raw."""
    batch = load_batch(wh, service, cleaned, period)
    return merge_new_rows(wh, service, codes_as_text(batch))


def stage_conformed(wh: Warehouse, service: str, cleaned: DataFrame) -> DataFrame:
    """Write cleaned rows, conformed to the raw columns plus ``source_file``, as a staging table.

    Parsing and fingerprinting happen once; every later step (the per-fingerprint minimum, the
    join back, period selections) scans the stored columns it needs, and the written table
    cuts the lineage back to the feed.
    """
    return wh.write(conform_to_raw(cleaned, service, codes="text"), f"{service}_conformed")


def backfill(wh: Warehouse, service: str, cleaned: DataFrame | None = None,
             conformed: DataFrame | None = None, hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Load every period of a service in one job; the earliest period supplying a row wins.

    Give ``cleaned`` feed rows, or rows already staged by ``stage_conformed``.
    """
    if conformed is None:
        conformed = stage_conformed(wh, service, cleaned)
    kept = first_period_rows(conformed, wh=wh, name=f"{service}_first_period",
                             hot_rows=hot_rows)
    return merge_new_rows(wh, service, kept)


def load_year(wh: Warehouse, service: str, cleaned: DataFrame, year: int) -> tuple[int, int, int]:
    """Add one year's files to the raw table; return the rows offered, rows added and rows held after.

    Every value is parsed before the table is touched, so a load that fails leaves it as it was.
    """
    of_year = file_period_code("source_file").between(year * 100, year * 100 + 99)
    conformed = stage_conformed(wh, service, cleaned.where(of_year))
    before = read_raw(wh, service).count() if wh.exists(raw_table_name(service)) else 0
    after = backfill(wh, service, conformed=conformed).count()
    return conformed.count(), after - before, after


def ingest_conformed_month(wh: Warehouse, service: str, conformed: DataFrame,
                           period: str) -> DataFrame:
    """``ingest_month`` from staged conformed rows: replace the batch, then merge it."""
    rows = conformed.where(file_period("source_file") == F.lit(period))
    batch = replace_batch(wh, service, rows.select(
        *[strict_double(c, f"{service}.{c}").alias(c) if c in CODE_COLUMNS else F.col(c)
          for c in RAW_COLUMNS]))
    return merge_new_rows(wh, service, codes_as_text(batch))
