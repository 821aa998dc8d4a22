"""Dense 0-based ranks of distinct values, computed without a single-partition window."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldkit.session import work_root

ROW_BITS = 33  # monotonically_increasing_id keeps the partition index above bit 33


def ordered_index(values: DataFrame, col: str, index_col: str) -> DataFrame:
    """(col, index_col): each distinct value with its rank in ascending order, from 0.

    Range-partitioned sort, then a row id per partition; the sorted rows are
    checkpointed so the ids stay fixed, one small per-partition count gives
    each partition its offset (one row per partition, broadcast back).
    """
    work_root(values.sparkSession)
    tagged = (
        values.select(col).where(F.col(col).isNotNull()).distinct().orderBy(col)
        .withColumn("_row", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    part = F.shiftright(F.col("_row"), ROW_BITS)
    local = F.col("_row") - F.shiftleft(part, ROW_BITS)
    sizes = tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: the running total is tiny whatever the data size.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return tagged.withColumn("_part", part).join(F.broadcast(offsets), "_part").select(
        col, (F.col("_offset") + local).cast("long").alias(index_col)
    )
