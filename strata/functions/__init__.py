"""Column-to-Column scalar rules: text cleaning, number reading and label ranking."""

from strata.functions.text import (
    MISSING_TOKENS,
    missing_to_null,
    normalize_key,
    strip_space,
    title_case,
)
from strata.functions.numbers import (
    clean_colon_value,
    clean_number,
    read_number,
    read_whole_number,
    stored_decimal,
)

__all__ = [
    "MISSING_TOKENS",
    "missing_to_null",
    "normalize_key",
    "strip_space",
    "title_case",
    "clean_colon_value",
    "clean_number",
    "read_number",
    "read_whole_number",
    "stored_decimal",
]
