"""Column expressions: every scalar rule of the project, as built-in Spark SQL.

Each function takes a column name and returns a ``Column``. The expression is written as one
SQL snippet and parsed by Spark in a single call, so building wide projections stays cheap
and the result stays inside whole-stage codegen; none of them is a Python UDF. Strict
conversions fail the job through ``raise_error`` rather than relying on the session's ANSI
setting, so a bad value stops a load in any configuration.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripmart.schemas import (
    NULL_TOKENS,
    PAYMENT_LABELS,
    PAYMENT_OTHER_LABEL,
    SURROGATE_NULL,
)

# Wall-clock time as delivered: date, one space, time, optional fractional seconds.
TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?\z"
# A finite decimal number: optional sign, digits with optional fraction, optional exponent,
# surrounded by optional white space.
NUMBER_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*\z"
# Period of a feed file, from names like yellow_tripdata_2020-03_000.csv.gz.
PERIOD_PATTERN = r"_tripdata_(\d{4}-(\d{2}))"



def lit_sql(text: str) -> str:
    """A SQL string literal holding ``text`` exactly."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def name_sql(name: str) -> str:
    """A column reference in SQL (back-quoted; dotted names address struct fields)."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))


def _expr(sql: str) -> Column:
    return F.expr(sql)


def parse_timestamp_sql(c: str) -> str:
    return (f"CASE WHEN {c} RLIKE {lit_sql(TIMESTAMP_PATTERN)} "
            f"THEN TRY_CAST({c} AS TIMESTAMP_NTZ) END")


def parse_timestamp(name: str) -> Column:
    """Text to a zone-less timestamp; text that is not a valid calendar time becomes NULL."""
    return _expr(parse_timestamp_sql(name_sql(name)))


def parse_number_sql(c: str) -> str:
    return f"CASE WHEN {c} RLIKE {lit_sql(NUMBER_PATTERN)} THEN TRY_CAST({c} AS DOUBLE) END"


def parse_number(name: str) -> Column:
    """Text to a double when it is a decimal number (edge white space allowed), else NULL.

    The value may still be infinite when an exponent overflows; ``finite`` removes that.
    """
    return _expr(parse_number_sql(name_sql(name)))


def finite_sql(c: str) -> str:
    return f"CASE WHEN abs({c}) < CAST('Infinity' AS DOUBLE) THEN {c} END"


def finite(name: str) -> Column:
    """The value when it is a finite double, else NULL."""
    return _expr(finite_sql(name_sql(name)))


def coerce_number(name: str) -> Column:
    """Text to a finite double; anything but a finite decimal number becomes NULL."""
    return _expr(finite_sql(parse_number_sql(name_sql(name))))


def nullify_tokens_sql(c: str, tokens=NULL_TOKENS) -> str:
    listed = ", ".join(lit_sql(t) for t in tokens)
    return f"CASE WHEN array_contains(array({listed}), {c}) THEN NULL ELSE {c} END"


def nullify_tokens(name: str, tokens=NULL_TOKENS) -> Column:
    """A whole cell equal to a placeholder token becomes NULL; other text is kept exactly."""
    return _expr(nullify_tokens_sql(name_sql(name), tokens))


def strict_number_sql(number: str, c: str, what: str) -> str:
    """The ``number`` parsed from text ``c``, failing the job if the text is no finite number."""
    msg = lit_sql(f"{what}: not a number: ")
    return f"coalesce({finite_sql(number)}, CASE WHEN {c} IS NOT NULL THEN raise_error(concat({msg}, {c})) END)"


def strict_double_sql(c: str, what: str) -> str:
    return strict_number_sql(parse_number_sql(c), c, what)


def strict_double(name: str, what: str) -> Column:
    """Text to a double, failing the job on text that is no finite number. NULL stays NULL."""
    return _expr(strict_double_sql(name_sql(name), what))


def double_text_sql(c: str) -> str:
    return plain_number_text_sql(f"CAST({c} AS STRING)")


def plain_number_text_sql(s: str) -> str:
    """SQL turning Spark's text of a double (``s``) into plain shortest decimal text.

    That text always has a point. Exponents are rare, so only they are formatted anew, with more decimals than any
    double has. The expression is kept short: code generated for wide rows has to stay small for Java to compile it.
    """
    expanded = f"format_string('%.340f', CAST({s} AS DOUBLE))"
    return f"rtrim('.', rtrim('0', CASE WHEN {s} LIKE '%E%' THEN {expanded} ELSE {s} END))"


def double_text(name: str) -> Column:
    """Shortest decimal text of a double, without exponent and without a trailing ``.0``.

    Spark prints doubles with Java's shortest round-trip digits, switching to ``E`` notation
    outside 1e-3..1e7; that form is expanded here into plain digits.
    """
    return _expr(double_text_sql(name_sql(name)))


def timestamp_text(name: str) -> Column:
    """``YYYY-MM-DD HH:MM:SS`` plus fractional digits without trailing zeros when not whole."""
    return _expr(f"CAST({name_sql(name)} AS STRING)")


def row_fingerprint_sql(parts: list[str], sep: str = "") -> str:
    # Without a separator, leaving out a NULL and taking it as empty are the same.
    joined = ", ".join(f"coalesce({p}, '')" if sep else p for p in parts)
    return f"md5(concat_ws({lit_sql(sep)}, {joined}))"


def row_fingerprint(*parts: str, sep: str = "") -> Column:
    """Lower-case hex MD5 of SQL text parts joined by ``sep`` (none by default); NULL is empty."""
    return _expr(row_fingerprint_sql(list(parts), sep))


def surrogate_key_sql(*names: str) -> str:
    parts = ", ".join(f"coalesce(CAST({name_sql(n)} AS STRING), {lit_sql(SURROGATE_NULL)})"
                      for n in names)
    return f"md5(concat_ws('-', {parts}))"


def surrogate_key(*names: str) -> Column:
    """MD5 of the columns' text joined by ``-``; a NULL part is written as a fixed token."""
    return _expr(surrogate_key_sql(*names))


def safe_int_sql(c: str, what: str = "value", is_text: bool = True) -> str:
    num = f"TRY_CAST({c} AS DECIMAL(38,9))"
    # The double itself is floored: a cast to fewer decimals would round 2.9999999999 up first.
    floored = f"floor(coalesce(TRY_CAST({c} AS DOUBLE), 0))"
    if is_text:
        # Longer text may have more digits than a double holds, so there the part before the point is floored.
        text = f"trim({c})"
        below = f"CASE WHEN {text} RLIKE '^-.*[.].*[1-9]' THEN 1 ELSE 0 END"
        floored = (f"CASE WHEN length({c}) > 15 AND {text} RLIKE '^[+-]?[0-9]+[.][0-9]+$' "
                   f"THEN CAST(substring_index({text}, '.', 1) AS DOUBLE) - {below} ELSE {floored} END")
    msg = lit_sql(f"{what}: not an integer: ")
    return (f"coalesce(CASE WHEN {c} IS NULL OR {num} IS NOT NULL THEN TRY_CAST({floored} AS INT) END, "
            f"raise_error(concat({msg}, CAST({c} AS STRING))))")


def safe_int(name: str, what: str | None = None) -> Column:
    """Numeric value, NULL as 0, floored, as an integer; text that is no number fails the job."""
    return _expr(safe_int_sql(name_sql(name), what or name))


def exact_number_sql(c: str) -> str:
    return f"CAST({c} AS DECIMAL(18,4))"


def exact_number(name: str) -> Column:
    """Double to an exact ``decimal(18,4)``, rounding half away from zero; NULL stays NULL."""
    return _expr(exact_number_sql(name_sql(name)))


def wall_clock(name: str) -> Column:
    """Strict cast to a zone-less timestamp."""
    return _expr(f"CAST({name_sql(name)} AS TIMESTAMP_NTZ)")


def payment_label_sql(c: str) -> str:
    whens = " ".join(f"WHEN {k} THEN {lit_sql(v)}" for k, v in PAYMENT_LABELS.items())
    return f"CASE {c} {whens} ELSE {lit_sql(PAYMENT_OTHER_LABEL)} END"


def payment_label(name: str) -> Column:
    """Label of an integer payment code; any other code, NULL included, is ``Empty``."""
    return _expr(payment_label_sql(name_sql(name)))


def relabel_service_zone(name: str) -> Column:
    """Every case-sensitive ``Boro`` in a service zone becomes ``Green``."""
    return _expr(f"replace({name_sql(name)}, 'Boro', 'Green')")


def month_start_sql(c: str) -> str:
    return f"CAST(trunc(CAST({c} AS DATE), 'MM') AS TIMESTAMP_NTZ)"


def month_start(name: str) -> Column:
    """First instant of the calendar month, as a zone-less timestamp."""
    return _expr(month_start_sql(name_sql(name)))


def file_period_sql(c: str) -> str:
    return f"coalesce(nullif(regexp_extract({c}, {lit_sql(PERIOD_PATTERN)}, 1), ''), '-')"


def file_period(name: str = "source_file") -> Column:
    """``YYYY-MM`` period of a feed file name."""
    return _expr(file_period_sql(name_sql(name)))


def file_period_code_sql(c: str) -> str:
    return f"CAST(replace(regexp_extract({c}, {lit_sql(PERIOD_PATTERN)}, 1), '-', '') AS INT)"


def file_period_code(name: str = "source_file") -> Column:
    """Period of a feed file as the integer ``yyyymm``, which orders like the period."""
    return _expr(file_period_code_sql(name_sql(name)))


def file_period_month_sql(c: str) -> str:
    return f"CAST(regexp_extract({c}, {lit_sql(PERIOD_PATTERN)}, 2) AS INT)"


def file_period_month(name: str = "source_file") -> Column:
    """Month number (1-12) of a feed file's period."""
    return _expr(file_period_month_sql(name_sql(name)))


def file_period_start(name: str = "source_file") -> Column:
    """First instant of a feed file's period, as a zone-less timestamp."""
    c = name_sql(name)
    return _expr(f"CAST(to_date(concat({file_period_sql(c)}, '-01')) AS TIMESTAMP_NTZ)")


def lineage_tag(service: str, name: str = "source_file") -> Column:
    """Load tag of a row: service, ``_``, unpadded period month, ``data`` (``green_3data``)."""
    month = file_period_month_sql(name_sql(name))
    return _expr(f"concat({lit_sql(service + '_')}, CAST({month} AS STRING), 'data')")


def first_month(*names: str) -> Column:
    """``YYYY-MM`` of the first date in the columns' joined text, NULL as empty; NULL if there is none."""
    text = F.concat_ws("", *[F.col(n).cast("string") for n in names])
    return F.nullif(F.regexp_extract(text, r"(\d{4}-\d\d)-\d\d ", 1), F.lit(""))


def file_name(name: str) -> Column:
    """The last part of a path."""
    return _expr(f"substring_index({name_sql(name)}, '/', -1)")


def utc_wall_clock(name: str) -> Column:
    """An instant as the zone-less time that clocks in UTC show, whatever the session's time zone."""
    return _expr(f"timestampadd(MICROSECOND, unix_micros({name_sql(name)}), TIMESTAMP_NTZ '1970-01-01 00:00:00')")
