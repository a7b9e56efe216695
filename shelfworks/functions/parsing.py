"""Strict parsing of typed values from strings."""

from __future__ import annotations

_INTEGER_PATTERN = r"-?[0-9]+"
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"

# Required format per type. A cast alone would also accept whitespace, exponents and partial dates.
TYPE_PATTERNS = {
    "int": _INTEGER_PATTERN,
    "bigint": _INTEGER_PATTERN,
    "double": r"-?[0-9]{1,12}(\.[0-9]+)?",
    "date": _DATE_PATTERN,
    "timestamp_ntz": _DATE_PATTERN + r" ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]",
}


def parse_sql(raw_expr: str, data_type: str) -> str:
    """Build SQL to parse a string; null if it is malformed, out of range or an invalid date."""
    if data_type == "string":
        return raw_expr
    matches_format = rf"{raw_expr} RLIKE r'^{TYPE_PATTERNS[data_type]}\z'"
    return f"CASE WHEN {matches_format} THEN try_cast({raw_expr} AS {data_type}) END"
