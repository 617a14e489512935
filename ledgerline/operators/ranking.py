"""Global 1-based ranks without pulling the data into one task.

A window without ``partitionBy`` would move every row into a single task.
Instead the rows are range-partitioned by the sort order and written to the
reliable checkpoint folder, so the partition layout is fixed.  Each partition's
row count gives its offset (a table with one row per partition, so its size is
bounded by the partition count and it can be broadcast), and a row's rank is
its offset plus its position inside the partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.session import reliable_checkpoint

_ROW_BITS = 33  # monotonically_increasing_id keeps the partition index above bit 33


def rank_rows(df: DataFrame, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """Add ``rank_col`` = 1-based position of each row in ``order``.

    ``order`` must be a total order (ties broken down to the row), so ranks
    are distinct and cover 1 to the row count.  The result keeps the sorted
    layout: partition ``i`` holds the ranks after those of partition ``i - 1``,
    in order, so reading it partition by partition yields rank order.
    """
    sorted_rows = reliable_checkpoint(df.orderBy(*order))
    tagged = sorted_rows.select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_row_id"),
    )
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_part",
        F.coalesce(
            F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    local = F.col("_row_id") - F.shiftleft(F.col("_part").cast("bigint"), _ROW_BITS)
    ranked = tagged.join(F.broadcast(offsets), "_part").withColumn(
        rank_col, (F.col("_offset") + local + F.lit(1)).cast("bigint"))
    return ranked.drop("_part", "_row_id", "_offset")
