"""Column expressions for book ISBNs, dimensions and ratings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, regexp_extract, translate, when

from shelfworks.schema import ISBN_LENGTH, MAX_RATING, MIN_RATING

_SIDE_LENGTH_PATTERN = r"([0-9]+(?:\.[0-9]+)?)"
_DIMENSIONS_PATTERN = rf"(?i)^{_SIDE_LENGTH_PATTERN}[x×]{_SIDE_LENGTH_PATTERN}[x×]{_SIDE_LENGTH_PATTERN}[mc]m\z"


def is_valid_rating(rating: str = "rating") -> Column:
    """Check whether a rating is within the allowed range; null for a null rating."""
    return col(rating).between(MIN_RATING, MAX_RATING)


def normalize_isbn(isbn: str) -> Column:
    """Remove hyphens and spaces from an ISBN."""
    return translate(isbn, "- ", "")


def has_isbn_digits(normalized_isbn: str) -> Column:
    return col(normalized_isbn).rlike(rf"^[0-9]{{{ISBN_LENGTH}}}\z")


def has_valid_check_digit(digits: str) -> Column:
    """Validate the ISBN-13 checksum: digits weighted 1, 3, 1, 3, ... sum to a multiple of 10."""
    terms = (
        f"{1 if position % 2 else 3} * (ascii(substring({digits}, {position}, 1)) - ascii('0'))"
        for position in range(1, ISBN_LENGTH + 1)
    )
    return expr(f"({' + '.join(terms)}) % 10 = 0")


def litres(dimensions: str) -> Column:
    """Compute the volume in litres from a string like ``205 x 134 x 18 mm``; null if malformed.

    Spaces and case are ignored. The separator may be ``x`` or ``×``, and the unit mm or cm.
    """
    compact = translate(dimensions, " ", "")
    height, width, depth = (
        regexp_extract(compact, _DIMENSIONS_PATTERN, group).try_cast("double")
        for group in (1, 2, 3)
    )
    return height * width * depth / when(compact.rlike(r"(?i)cm\z"), 1e3).otherwise(1e6)
