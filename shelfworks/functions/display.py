"""SQL expressions for the Swedish report formats, shared by jobs and stored views.

Unless stated otherwise, null inputs and numbers that overflow produce null.
"""

from __future__ import annotations

from shelfworks.functions.money import money_sql

# Suffixes and placeholders displayed in reports.
MONEY_SUFFIX = ":-"
UNITS_SUFFIX = " st"
WEIGHT_SUFFIX = "g"
LIVING_SUFFIX = " år"
DEAD_SUFFIX = " år (Död)"
NO_RATING = "-"

SWEDISH_MONTHS = (
    "januari",
    "februari",
    "mars",
    "april",
    "maj",
    "juni",
    "juli",
    "augusti",
    "september",
    "oktober",
    "november",
    "december",
)


def money(amount: str) -> str:
    """Format with two decimals and at least two integer digits: ``05.00:-``, ``1,234.50:-``."""
    return f"concat(format_number({money_sql(amount)}, '#,#00.00'), '{MONEY_SUFFIX}')"


def units(quantity: str) -> str:
    """Format a quantity with at least two digits: ``05 st``, ``1,010 st``."""
    return f"concat(format_number({quantity}, '#,#00'), '{UNITS_SUFFIX}')"


def weight(grams: str) -> str:
    """Format a weight in whole grams, rounding half away from zero: ``55g``, ``1200g``."""
    return f"concat(string(try_cast({grams} AS decimal(38,0))), '{WEIGHT_SUFFIX}')"


def rating(mean: str) -> str:
    """Format a rating to one decimal, rounding half away from zero; null becomes a dash."""
    return f"coalesce(string(CAST({mean} AS decimal(12,1))), '{NO_RATING}')"


def age(years: str, date_of_death: str) -> str:
    """Format an age as ``44 år`` if living or ``60 år (Död)`` if deceased."""
    suffix = f"if({date_of_death} IS NULL, '{LIVING_SUFFIX}', '{DEAD_SUFFIX}')"
    return f"concat(string({years}), {suffix})"


def time(moment: str) -> str:
    """Format a timestamp as the time followed by the date: ``09:07 - 3 maj 2024``."""
    month_name = f"element_at(array{SWEDISH_MONTHS}, month({moment}))"
    parts = (
        f"hour({moment}), minute({moment}), day({moment}), {month_name}, year({moment})"
    )
    return (
        f"if({moment} IS NULL, NULL, format_string('%02d:%02d - %d %s %04d', {parts}))"
    )
