"""Column expressions used across the lake: all built-in Spark functions, no UDFs."""

from talentlake.functions.json import json_decode, json_encode, json_records, nan_to_null
from talentlake.functions.numbers import safe_double, safe_int
from talentlake.functions.structs import field_or_flat, flatten_columns, nested_field
from talentlake.functions.text import lower_text, trim_spaces
from talentlake.functions.timestamps import (
    collection_date_text,
    parse_iso_timestamp,
    parse_utc_timestamp,
    utc_iso_seconds,
    utc_iso_text,
)

__all__ = [
    "collection_date_text", "field_or_flat", "flatten_columns", "json_decode", "json_encode",
    "json_records", "lower_text", "nan_to_null", "nested_field", "parse_iso_timestamp", "parse_utc_timestamp",
    "safe_double", "safe_int", "trim_spaces", "utc_iso_seconds", "utc_iso_text",
]
