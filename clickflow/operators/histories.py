"""Events in the order in which they happened, however many a single visitor or session has."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickflow.functions.columns import utc_hour


def numbered(events: DataFrame, keys: list[str], order: list[str], name: str) -> DataFrame:
    """``events`` with a column ``name`` that counts the rows of equal ``keys`` from 1 in ``order``.

    ``order`` begins with a timestamp. Rows are counted within each hour, and the totals of the
    hours before are added, so a key with a large share of all rows is never sorted in one task.
    A row's neighbours are then found by an equality join on the keys and the number.
    """
    rows = events.withColumn("_hour", utc_hour(F.col(order[0])))
    slots = [*keys, "_hour"]
    before = Window.partitionBy(*keys).orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    earlier = (rows.groupBy(*slots).agg(F.count("*").alias("_size"))
               .select(*slots, F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_earlier")))
    place = F.row_number().over(Window.partitionBy(*slots).orderBy(*order))
    return (rows.withColumn("_place", place).join(earlier, slots)
            .withColumn(name, F.col("_place") + F.col("_earlier")).drop("_hour", "_place", "_earlier"))
