"""Contiguous shards of nearly equal size.

Rows are put in order and their sizes added up across the whole table; the running total is
cut at equal targets. A shard therefore differs from the mean by less than one document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.llm.ordering import with_positions
from clickflow.plans.workspace import store


def assign_shards(rows: DataFrame, n_shards: int, order_by: str, size_col: str) -> DataFrame:
    """``rows`` with ``shard`` (0 to ``n_shards - 1``) and ``slot`` (from 0, without gaps).

    ``size_col`` holds positive sizes. Shards follow the order of ``order_by`` (NULL first); rows
    with equal values there, repeated rows included, are placed one after another. A document
    larger than a shard's target leaves the shards that it spans empty. Columns named
    ``shard`` and ``slot`` are replaced.
    """
    placed = store(with_positions(rows.drop("shard", "slot"), order_by, size_col), "shards")
    total = placed.agg(F.sum(size_col)).first()[0] or 1
    cut = F.floor(F.col("size_before").cast("decimal(38,0)") * n_shards / F.lit(total))
    placed = placed.withColumn("shard", F.least(cut, F.lit(n_shards - 1)).cast("int"))
    firsts = placed.groupBy("shard").agg(F.min("row_index").alias("first_index"))
    return (placed.join(F.broadcast(firsts), "shard")
            .withColumn("slot", F.col("row_index") - F.col("first_index"))
            .drop("row_index", "size_before", "first_index"))
