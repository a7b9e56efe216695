"""Monetary expressions that use exact decimals, so totals do not depend on summation order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

MONEY_TYPE = "decimal(38,2)"


def money_sql(price: str) -> str:
    """Build SQL to round a price to cents, half away from zero; null beyond 36 integer digits."""
    return f"try_cast({price} AS {MONEY_TYPE})"


def line_value_sql(quantity: str = "quantity", price: str = "price") -> str:
    """Build SQL for quantity times the rounded price; null if either is null or on overflow."""
    return f"try_multiply({quantity}, {money_sql(price)})"


def line_value(quantity: str = "quantity", price: str = "price") -> Column:
    return expr(line_value_sql(quantity, price))
