"""Scalar column expressions (parsing, text forms, keys, casts and labels)."""

from tripmart.functions.columns import (
    coerce_number,
    double_text,
    exact_number,
    file_name,
    file_period,
    file_period_code,
    file_period_month,
    file_period_start,
    finite,
    lineage_tag,
    month_start,
    nullify_tokens,
    parse_number,
    parse_timestamp,
    payment_label,
    relabel_service_zone,
    row_fingerprint,
    safe_int,
    strict_double,
    surrogate_key,
    timestamp_text,
    wall_clock,
)

__all__ = [
    "coerce_number",
    "double_text", "exact_number", "file_name", "file_period", "file_period_code", "file_period_month",
    "file_period_start", "finite", "lineage_tag", "month_start", "nullify_tokens", "parse_number",
    "parse_timestamp", "payment_label", "relabel_service_zone", "row_fingerprint", "safe_int",
    "strict_double", "surrogate_key", "timestamp_text", "wall_clock",
]
