"""Column-level functions: date text cleaning, ids, flags, codes and amounts."""

from martkit.functions.columns import (
    NUMERIC,
    decode_codes,
    default_if_null,
    derive_flag,
    digits_to_long,
    first_non_null,
    in_list,
    is_all_digits,
    load_timestamp,
    natural_key,
    normalize_text,
    null_if_invalid_id,
    round9,
    safe_ratio,
    to_numeric,
    valid_numeric_id,
    valid_text_id,
)
from martkit.functions.dates import (
    fiscal_period,
    fiscal_year,
    blank_to_null,
    clean_date,
    clean_timestamp,
    date_key,
    has_zone_offset,
    is_valid_date_text,
    parse_timestamp,
    utc_date,
)

__all__ = [
    "NUMERIC",
    "blank_to_null",
    "clean_date",
    "clean_timestamp",
    "date_key",
    "decode_codes",
    "default_if_null",
    "derive_flag",
    "digits_to_long",
    "first_non_null",
    "fiscal_period",
    "fiscal_year",
    "has_zone_offset",
    "in_list",
    "is_all_digits",
    "is_valid_date_text",
    "load_timestamp",
    "natural_key",
    "normalize_text",
    "null_if_invalid_id",
    "parse_timestamp",
    "round9",
    "safe_ratio",
    "to_numeric",
    "utc_date",
    "valid_numeric_id",
    "valid_text_id",
]
