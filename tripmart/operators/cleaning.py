"""Feed cleaning: one shuffle-free projection from delivered text to canonical typed columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.columns import (
    file_period_start,
    finite,
    finite_sql,
    month_start_sql,
    name_sql,
    nullify_tokens,
    nullify_tokens_sql,
    parse_number_sql,
    parse_timestamp_sql,
)
from tripmart.schemas import NULL_TOKENS, FeedSpec


def _header_lookup(df: DataFrame) -> dict[str, str]:
    return {c.lower(): c for c in df.columns}


def select_feed_columns(df: DataFrame, spec: FeedSpec, keep=("source_file",)) -> DataFrame:
    """The feed's declared columns by header name, in declared order; the rest are dropped.

    Header names match case-insensitively. A missing optional column becomes NULL text; a
    missing required column raises ``ValueError``.
    """
    have = _header_lookup(df)
    missing = [h for h in spec.headers if h.lower() not in have and h not in spec.optional]
    if missing:
        raise ValueError(f"{spec.service} feed lacks required columns {missing}")
    cols = [F.col(f"`{have[k.lower()]}`").alias(k) for k in keep if k.lower() in have]
    for h in spec.headers:
        cols.append(F.col(f"`{have[h.lower()]}`").alias(h) if h.lower() in have
                    else F.lit(None).cast("string").alias(h))
    return df.select(*cols)


def rename_to_canonical(df: DataFrame, spec: FeedSpec) -> DataFrame:
    """Feed header names to canonical names (``tpep_pickup_datetime`` to ``pickup_datetime``)."""
    return df.withColumnsRenamed({h: c for h, c in spec.columns if h != c})


def nullify_sentinels(df: DataFrame, tokens=NULL_TOKENS, exclude=()) -> DataFrame:
    """Placeholder tokens to NULL in every string column except ``exclude``, in one select."""
    cols = []
    for f in df.schema.fields:
        if f.dataType.simpleString() == "string" and f.name not in exclude:
            cols.append(nullify_tokens(f.name, tokens).alias(f.name))
        else:
            cols.append(F.col(f"`{f.name}`"))
    return df.select(*cols)


def cleaned_sql(spec: FeedSpec, canonical: str, source: str | None = None,
                tokens=NULL_TOKENS, check_finite: bool = False) -> str:
    """SQL cleaning one text column (``source``, default the canonical name) into ``canonical``."""
    c = name_sql(source or canonical)
    kind = spec.kind(canonical)
    if kind == "time":
        return parse_timestamp_sql(c)
    if kind == "measure":
        return finite_sql(parse_number_sql(c)) if check_finite else parse_number_sql(c)
    return nullify_tokens_sql(c, tokens)


def cleaned_columns(spec: FeedSpec, tokens=NULL_TOKENS) -> list:
    """Cleaning expressions over canonical text columns: times, measures, other text."""
    return [F.expr(cleaned_sql(spec, c, tokens=tokens)).alias(c) for c in spec.canonical]


def clean_feed(feed: DataFrame, spec: FeedSpec, tokens=NULL_TOKENS) -> DataFrame:
    """Normalise a delivered feed: declared columns, canonical names, parsed times and numbers.

    Times of the form ``YYYY-MM-DD HH:MM:SS[.fff]`` naming a valid calendar time become
    zone-less timestamps, finite decimal numbers become doubles, and any other value of those
    columns becomes NULL. Other columns keep their text, except whole-cell placeholder tokens,
    which become NULL. Rows are neither dropped nor reordered; ``source_file`` is kept.
    """
    renamed = rename_to_canonical(select_feed_columns(feed, spec), spec)
    keep = [F.col("source_file")] if "source_file" in renamed.columns else []
    parsed = renamed.select(*keep, *cleaned_columns(spec, tokens))
    return parsed.select(*keep, *[finite(c).alias(c) if spec.kind(c) == "measure"
                                  else F.col(c) for c in spec.canonical])


def coercion_report(feed: DataFrame, spec: FeedSpec, tokens=NULL_TOKENS) -> DataFrame:
    """Per file and canonical column, how many non-null delivered cells cleaning made NULL.

    One aggregation over the feed with a conditional count per column (partial aggregation
    keeps it shuffle-light), then an unpivot; files and columns with nothing nulled drop out.
    Columns: ``source_file, column_name, nulled, file_rows``.
    """
    renamed = rename_to_canonical(select_feed_columns(feed, spec), spec)
    flags = renamed.select("source_file", *[
        F.expr(f"{name_sql(c)} IS NOT NULL AND "
               f"({cleaned_sql(spec, c, tokens=tokens, check_finite=True)}) IS NULL").alias(c)
        for c in spec.canonical])
    aggs = [F.count(F.lit(1)).alias("file_rows")]
    for c in spec.canonical:
        lost = F.col(c)
        aggs.append(F.sum(F.when(lost, 1).otherwise(0)).cast("long").alias(c))
    per_file = flags.groupBy("source_file").agg(*aggs)
    stacked = per_file.select(
        "source_file", "file_rows",
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("nulled"))
                            for c in spec.canonical])).alias("cell"))
    return (stacked.select("source_file", "cell.column_name", "cell.nulled", "file_rows")
            .where(F.col("nulled") > 0))


def off_period_rows(feed: DataFrame, spec: FeedSpec) -> DataFrame:
    """Rows per (file, pickup month) whose pickup month is not the file's own period.

    A pickup that is NULL or unparseable counts under a NULL month. Columns:
    ``source_file, pickup_month, rows``.
    """
    header = dict((c, h) for h, c in spec.columns)["pickup_datetime"]
    have = _header_lookup(feed)
    pickup = parse_timestamp_sql(name_sql(have[header.lower()]))
    months = feed.select("source_file", F.expr(month_start_sql(pickup)).alias("pickup_month"))
    off = months.where(~F.col("pickup_month").eqNullSafe(file_period_start("source_file")))
    return off.groupBy("source_file", "pickup_month").agg(F.count(F.lit(1)).alias("rows"))
