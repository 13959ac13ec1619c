"""Change detection between two published versions of a table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, least, struct

# Well above the floating-point error caused by a different summation order.
TOLERANCE = 1e-6


def count_changed_rows(
    old_df: DataFrame, new_df: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Return a single row with the counts ``rows_before``, ``rows_after`` and ``changed_rows``.

    A row of ``new_df`` counts as changed if its key is new or any other value differs. Keys must be unique in each
    table. Doubles are compared within ``TOLERANCE`` and other types exactly. Comparisons are null-safe.
    """
    old, new = col("old"), col("new")

    def values_match(name: str, data_type: str) -> Column:
        is_close = (
            (F.abs(old[name] - new[name]) <= TOLERANCE).eqNullSafe(True)
            if data_type == "double"
            else False
        )
        return old[name].eqNullSafe(new[name]) | is_close

    is_unchanged = least(
        old.isNotNull(), *(values_match(*column) for column in new_df.dtypes)
    )
    join_condition = [old[name].eqNullSafe(new[name]) for name in key_columns]
    return (
        old_df.select(struct("*").alias("old"))
        .join(new_df.select(struct("*").alias("new")), join_condition, "full")
        .agg(
            count(old).alias("rows_before"),
            count(new).alias("rows_after"),
            count_if(new.isNotNull() & ~is_unchanged).alias("changed_rows"),
        )
    )
