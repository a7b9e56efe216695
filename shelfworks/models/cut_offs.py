"""Cutoff dates and predicates that split rows into training and scoring sets."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import col

from shelfworks.functions.times import local_time

REVIEW_CUTOFF_DATE = date(2024, 1, 1)
BOOK_CUTOFF_DATE = date(2022, 1, 1)


def submitted_before(cutoff: date) -> Column:
    """Return whether a review was submitted before the cutoff; false if its date is null."""
    return col("date_submitted").isNotNull() & (
        col("date_submitted") < local_time(cutoff)
    )


def released_before(cutoff: date) -> Column:
    """Return whether a book was released before the cutoff; false if its date is null."""
    return col("release_date").isNotNull() & (col("release_date") < cutoff)
