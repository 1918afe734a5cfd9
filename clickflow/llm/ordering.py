"""Global row numbers and running totals over an ordered table, without a single big sort task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickflow.plans.workspace import store


def with_positions(rows: DataFrame, order_by: str, size_col: str) -> DataFrame:
    """``rows`` with ``row_index`` and ``size_before``: the rows, and their sizes, before each row.

    Rows are sorted by ranges of ``order_by``, NULL first. Each range has its totals taken;
    adding up those few totals gives every range its start, and the rest is counted within the
    ranges. Equal values of ``order_by`` keep some order and may fall into different ranges, so
    a value that many rows share does not gather in one task. Pass narrow rows: they are stored
    once and sorted twice.
    """
    parts = store(
        rows.withColumn("tie", F.monotonically_increasing_id())
        .repartitionByRange(order_by, "tie").withColumn("part", F.spark_partition_id()), "ranges")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (parts.groupBy("part").agg(F.count("*").alias("n"), F.sum(size_col).alias("size"))
              .select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("rows_before"),
                      F.coalesce(F.sum("size").over(before), F.lit(0)).alias("part_before")))
    within = Window.partitionBy("part").orderBy(order_by, "tie")
    earlier = within.rowsBetween(Window.unboundedPreceding, -1)
    return (parts.join(starts, "part")
            .withColumn("row_index", F.col("rows_before") + F.row_number().over(within) - 1)
            .withColumn("size_before", F.col("part_before")
                        + F.coalesce(F.sum(size_col).over(earlier), F.lit(0)))
            .drop("part", "tie", "rows_before", "part_before"))
