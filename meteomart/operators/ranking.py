"""Assign global row numbers without shuffling all rows to a single partition."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    get,
    monotonically_increasing_id,
    spark_partition_id,
)

from meteomart.storage import materialize


def add_global_row_number(
    df: DataFrame, output_col: str, *sort_cols: Column
) -> DataFrame:
    """Add ``output_col``, a 1-based row number ordered by ``sort_cols``.

    Rows are range-partitioned, sorted and numbered within each partition, then offset by the row count of the
    preceding partitions. Only one count per partition is collected. The sorted rows are materialized first,
    because range bounds are sampled and would differ if the sort were recomputed.
    """
    sorted_df = materialize(
        df.orderBy(*sort_cols).withColumns(
            {
                "_partition": spark_partition_id(),
                "_position": monotonically_increasing_id(),
            }
        )
    )
    partition_stats = sorted(
        sorted_df.groupBy("_partition").agg(F.min("_position"), count("*")).collect()
    )

    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    next_row_number = 1
    for partition_id, first_position, row_count in partition_stats:
        offsets[partition_id] = next_row_number - first_position
        next_row_number += row_count

    offset = get(
        expr(f"array({', '.join(f'{offset}L' for offset in offsets)})"),
        col("_partition"),
    )
    return sorted_df.withColumn(output_col, col("_position") + offset).drop(
        "_partition", "_position"
    )
