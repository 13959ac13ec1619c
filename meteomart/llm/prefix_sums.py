"""Distributed prefix sums for groups that are too large for a single task."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftrightunsigned, xxhash64

from meteomart.operators.lookups import with_join_hint

ROWS_PER_SLICE = 200_000
_MIN_SLICES = 256


def slice_count(num_rows: int) -> int:
    """Return a slice count that keeps equal-sized slices of a group within ``ROWS_PER_SLICE`` rows."""
    return max(_MIN_SLICES, -(-num_rows // ROWS_PER_SLICE))


def uniform(*key_cols: Column) -> Column:
    """Hash the key columns to a deterministic pseudorandom value in the open interval (0, 1)."""
    return (shiftrightunsigned(xxhash64(*key_cols), 12) + 0.5) / 2.0**52


def with_exclusive_prefix_sum(
    df: DataFrame, amount: Column, *order_by: Column | str
) -> DataFrame:
    """Add ``total_before``, the sum of ``amount`` over the preceding rows of the same ``group``.

    ``df`` must have the integer columns ``group`` and ``slice``, with slices ascending in ``order_by`` order. Rows are
    sorted only within each slice, and their sums are then offset by the totals of the preceding slices.
    """

    def exclusive_sum(value: Column, window) -> Column:
        return (
            F.sum(value).over(
                window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            )
            - value
        )

    slice_totals = df.groupBy("group", "slice").agg(F.sum(amount).alias("total"))
    slice_offsets = slice_totals.select(
        "group",
        "slice",
        exclusive_sum(col("total"), Window.partitionBy("group").orderBy("slice")).alias(
            "total_before"
        ),
    )
    sum_within_slice = exclusive_sum(
        amount, Window.partitionBy("group", "slice").orderBy(*order_by)
    )
    joined = df.join(with_join_hint(slice_offsets), ["group", "slice"])
    return joined.withColumn("total_before", col("total_before") + sum_within_slice)
