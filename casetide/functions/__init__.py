"""Column expressions. All use only built-in Spark functions and tolerate malformed strings by default."""

from casetide.functions.ages import AGE_BANDS, UNKNOWN_BAND, age_band, is_unreadable_age
from casetide.functions.csv_text import format_record, split_fields, split_records
from casetide.functions.dates import (
    as_instant,
    days_between,
    epoch_ms,
    format_iso,
    format_long,
    parse_dmy,
    parse_mdy,
    week_start,
)
from casetide.functions.numbers import (
    grouped_number,
    is_starred,
    per_million,
    plain_number,
    starred_number,
)
from casetide.functions.text import (
    SEXES,
    cell_at,
    known_sex,
    null_if_token,
    plain_form,
    strip_footnotes,
    trim_white_space,
)

__all__ = [
    "AGE_BANDS",
    "SEXES",
    "UNKNOWN_BAND",
    "age_band",
    "as_instant",
    "cell_at",
    "days_between",
    "epoch_ms",
    "format_iso",
    "format_long",
    "format_record",
    "grouped_number",
    "is_starred",
    "is_unreadable_age",
    "known_sex",
    "null_if_token",
    "parse_dmy",
    "parse_mdy",
    "per_million",
    "plain_form",
    "plain_number",
    "split_fields",
    "split_records",
    "starred_number",
    "strip_footnotes",
    "trim_white_space",
    "week_start",
]
