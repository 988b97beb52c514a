"""Assign global row numbers without moving the data to a single partition."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitloom.llm.columns import unique_column_name
from transitloom.workspace import stage

# monotonically_increasing_id() stores the per-partition row index in this many low bits, and the partition id above.
_ROW_BITS = 33


def number_rows(ordered_df: DataFrame, output_col: str) -> DataFrame:
    """Add zero-based row numbers that follow the current partition and row order, e.g. after ``orderBy``."""
    df = stage(ordered_df.withColumn(output_col, F.monotonically_increasing_id()))
    partition_col = unique_column_name(df, "part")
    offset_col = unique_column_name(df, "before")
    df = df.withColumn(partition_col, F.shiftright(output_col, _ROW_BITS))
    offset = F.sum("count").over(Window.orderBy(partition_col)) - F.col("count")
    partition_offsets = (
        df.groupBy(partition_col)
        .count()
        .select(partition_col, offset.alias(offset_col))
    )
    with_offsets = df.join(F.broadcast(partition_offsets), partition_col)
    return with_offsets.withColumn(
        output_col, F.col(offset_col) + F.col(output_col) % 2**_ROW_BITS
    ).drop(partition_col, offset_col)
