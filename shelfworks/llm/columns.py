"""SQL expression helpers, and isolation of input columns from an operator's intermediate columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def quoted(text: str) -> str:
    """Escape and quote a string as a SQL literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def let_sql(body: str, /, **bindings: str) -> str:
    """Wrap the SQL ``body`` in let bindings, each of which may reference earlier ones.

    The optimizer may inline a column into a lambda, where it is recomputed for every element.
    A value bound this way is evaluated only once.
    """
    for name, expression in reversed(bindings.items()):
        body = f"transform(array({expression}), {name} -> {body})[0]"
    return body


def prefix_scan_sql(array_sql: str, combine_template: str) -> str:
    """Build SQL for the running sums or maxima of an array of non-negative integers.

    ``combine_template`` is SQL with two ``{}`` placeholders. Each pass doubles the stride, so the
    scan is O(n log n), whereas repeatedly appending to an array would be O(n^2).
    """
    combine_sql = combine_template.format(
        "number", "coalesce(get(partial, place - shiftleft(1, pass)), 0)"
    )
    passes_sql = "sequence(0, int(log2(size(numbers) + 1)))"
    step_sql = (
        f"(partial, pass) -> transform(partial, (number, place) -> {combine_sql})"
    )
    return let_sql(f"aggregate({passes_sql}, numbers, {step_sql})", numbers=array_sql)


class PassthroughColumns:
    """Input columns that pass through an operator, packed into a single ``carried`` struct.

    An input column whose name matches one of the ``result_columns`` is replaced by that result.
    """

    def __init__(self, df: DataFrame, result_columns: Sequence[str]) -> None:
        self._results = result_columns
        self._given = [f"`{name.replace('`', '``')}`" for name in df.columns]
        self._names = [
            name for name in self._given if name[1:-1].lower() not in result_columns
        ]
        self.packed = f"struct({', '.join(self._names) or 0}) AS carried"

    def with_results(self, df: DataFrame) -> DataFrame:
        """Select the unpacked passthrough columns, followed by the result columns."""
        return df.selectExpr(
            *(f"carried.{name}" for name in self._names), *self._results
        )

    def in_given_order(self, df: DataFrame) -> DataFrame:
        """Select the input columns in their original order, substituting same-named results."""
        return self.with_results(df).selectExpr(*self._given)
