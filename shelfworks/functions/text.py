"""String expressions for names, lengths and normalizing text for comparison."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat_ws,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    trim,
    when,
)

MIN_PHONE_DIGITS = 7


def full_name(first: str = "first_name", last: str = "last_name") -> Column:
    """Concatenate first and last name with a space, treating null as an empty string."""
    return concat_ws("", first, lit(" "), last)


def trimmed_length_sql(column: str) -> str:
    """Build SQL for a string's length in code points, excluding trailing spaces."""
    return f"length(rtrim({column}))"


def normalize_text(column: str) -> Column:
    """Lowercase a string and trim leading and trailing spaces."""
    return lower(trim(column))


def normalize_title(column: str) -> Column:
    """Lowercase and trim a title, and collapse consecutive spaces."""
    return regexp_replace(normalize_text(column), " {2,}", " ")


def words(column: str) -> Column:
    """Tokenize text into lowercase sequences of letters and digits."""
    return regexp_extract_all(lower(column), lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def email_key(column: str) -> Column:
    """Normalize an email address into a match key; null for a placeholder without an ``@``."""
    return when(col(column).contains("@"), normalize_text(column))


def phone_key(column: str) -> Column:
    """Extract a phone number's digits as a match key; null if too short to identify anyone."""
    digits = regexp_replace(column, "[^0-9]", "")
    return when(length(digits) >= MIN_PHONE_DIGITS, digits)
