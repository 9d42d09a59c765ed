"""Feed sources and sinks: landed feed tables, CSV drops, cleaned CSV exports, the zone seed.

A feed row carries every delivered column as text plus two file columns: ``source_file`` (the
file's name) and ``landed_at`` (when that delivery landed). CSV drops are read into exactly
that shape, binding columns by each file's own header, so the same operators serve both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripmart.functions.columns import file_name, parse_timestamp, strict_double
from tripmart.operators.joins import checked_broadcast
from tripmart.schemas import SEED_SCHEMA, FeedSpec
from tripmart.sources.csv_files import files_in, read_by_header

FEED_ENCODING = "ISO-8859-1"

# Options under which every CSV cell is read as written: quotes inside quoted cells are doubled,
# a backslash is an ordinary character, and a cell may hold line breaks.
TEXT_CSV_OPTIONS = {
    "header": "true",
    "enforceSchema": "false",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
}

# Options under which cleaned CSV output reads back exactly: no trimming, quoted text,
# NULL as an unquoted empty field, microsecond timestamps.
EXACT_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "quoteAll": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def read_feed_table(spark: SparkSession, path: str) -> DataFrame:
    """A landed feed stored as a table: text columns plus ``source_file`` and ``landed_at``."""
    return spark.read.parquet(path)


def first_deliveries(feed: DataFrame) -> DataFrame:
    """Each file name once: only the rows of its earliest ``landed_at`` delivery.

    The per-file minimum is a tiny aggregate (one row per file name); it is broadcast after a
    size check, so the feed itself is never shuffled.
    """
    firsts = feed.groupBy("source_file").agg(F.min("landed_at").alias("landed_at"))
    return feed.join(checked_broadcast(firsts), ["source_file", "landed_at"], "left_semi")


def feed_records(records: DataFrame, spec: FeedSpec) -> DataFrame:
    """Records read by header (see ``read_by_header``) in the feed-table shape."""
    return records.where("not is_file").select(
        file_name("path").alias("source_file"), F.col("modified_at").alias("landed_at"),
        *[F.col(f"`{h}`") for h in spec.headers])


def read_feed_csv(spark: SparkSession, paths, spec: FeedSpec, encoding: str = FEED_ENCODING) -> DataFrame:
    """Read landed feed CSV files (compression follows the suffix) into the feed-table shape.

    Columns bind by each file's own header, in any order and case: a missing optional column is NULL,
    undeclared ones are ignored, and a file that lacks a required one or is broken fails the read.
    ``source_file`` is the file's name, ``landed_at`` its modification time in UTC.
    """
    required = [h for h in spec.headers if h not in spec.optional]
    return feed_records(read_by_header(files_in(spark, paths), spec.headers, required, encoding, strict=True), spec)


def write_clean_csv(df: DataFrame, path: str, name_col: str = "cleaned_name") -> None:
    """Write rows as header CSV, one data set per value of ``name_col``.

    Each data set replaces earlier output of the same name only (dynamic partition
    overwrite); other names already in ``path`` are kept.
    """
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .options(**EXACT_CSV_OPTIONS).partitionBy(name_col).csv(path))


def read_clean_csv(spark: SparkSession, path: str, schema: StructType,
                   name_col: str = "cleaned_name") -> DataFrame:
    """Read ``write_clean_csv`` output back with its declared types."""
    data_schema = StructType([f for f in schema.fields if f.name != name_col])
    read_schema = StructType(data_schema.fields + [f for f in schema.fields
                                                   if f.name == name_col])
    df = (spark.read.schema(read_schema).options(**EXACT_CSV_OPTIONS)
          .option("multiLine", "true").option("mode", "FAILFAST").csv(path))
    return df.select(*schema.fieldNames())


def load_csv_by_header(spark: SparkSession, paths, schema: StructType,
                       name_col: str | None = None) -> DataFrame:
    """Bulk-load cleaned CSV files into ``schema``, binding columns by header name.

    An empty field is NULL, a header column outside ``schema`` fails the load, a value its
    column type cannot hold fails the load, and a schema column a file lacks is NULL. ``name_col``
    adds the name of each file's data set, as ``write_clean_csv`` put it into the path.
    """
    records = read_by_header(files_in(spark, paths), schema.fieldNames(), known_only=True, strict=True).where("not is_file")
    cols = [] if name_col is None else [F.regexp_extract("path", f"/{name_col}=([^/]+)/", 1).alias(name_col)]
    for f in schema.fields:
        c, kind = F.col(f"`{f.name}`"), f.dataType.simpleString()
        if kind == "timestamp_ntz":
            parsed = parse_timestamp(f.name)
            failed = F.raise_error(F.concat(F.lit(f"{f.name}: not a time: "), c))
            c = F.when(c.isNotNull() & parsed.isNull(), failed).otherwise(parsed)
        elif kind == "double":
            c = strict_double(f.name, f.name)
        cols.append(c.cast(f.dataType).alias(f.name))
    return records.select(*cols)


def load_seed(spark: SparkSession, path: str) -> DataFrame:
    """The zone lookup CSV as a typed table; ``NA`` and ``N/A`` stay text."""
    return (spark.read.schema(SEED_SCHEMA).options(**TEXT_CSV_OPTIONS)
            .csv(path))


def seed_from_table(zones: DataFrame) -> DataFrame:
    """The zone lookup table, typed as the seed: ``locationid int`` and three texts as given."""
    return zones.select(F.col("locationid").cast("int").alias("locationid"),
                        F.col("borough").cast("string").alias("borough"),
                        F.col("zone").cast("string").alias("zone"),
                        F.col("service_zone").cast("string").alias("service_zone"))
