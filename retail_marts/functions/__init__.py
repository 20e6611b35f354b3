"""Column-level helpers, all built from Spark's own SQL functions."""

from retail_marts.functions.scalar import (
    calendar_fields,
    classify_customer,
    days_since,
    full_name,
    income_band,
    mask_email,
    mask_phone,
    mask_string,
    parse_currency,
    parse_date,
    ratio_pct,
    round_half_up,
    unpack_json,
)

__all__ = [
    "calendar_fields",
    "classify_customer",
    "days_since",
    "full_name",
    "income_band",
    "mask_email",
    "mask_phone",
    "mask_string",
    "parse_currency",
    "parse_date",
    "ratio_pct",
    "round_half_up",
    "unpack_json",
]
