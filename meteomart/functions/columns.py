"""Helpers for quoting column names and avoiding repeated expression evaluation."""

from pyspark.sql import Column
from pyspark.sql.functions import array, col, explode


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name, escaping the dots and backticks that CSV headers can contain."""
    return col("`" + name.replace("`", "``") + "`")


def evaluate_once(expression: Column) -> Column:
    """Wrap ``expression`` so it is evaluated once per row, regardless of downstream references.

    Predicate pushdown inlines projected expressions into filters, so an expensive parse would run once per
    reference. A generator blocks that pushdown. Use at most once per ``select``.
    """
    return explode(array(expression))
