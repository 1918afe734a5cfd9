"""Fewer and better arranged files for raw tables that frequent loads have cut up.

A raw table in the catalog is partitioned by ``load_month``, and the catalog names the folder of
each partition. Compaction writes a partition anew into a folder of its own and then points the
catalog there, in one update per partition: readers see its old files or its new ones. A run
that stops before leaves the old files in use. They are never deleted here; their owner can do so
once no reader is left.
"""

from __future__ import annotations

from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow import schemas as S

ROWS_PER_FILE = 2_000_000

#: Keys are cut into 2 ** BITS ranges with about equally many rows.
BITS = 6

#: Row groups are what a look-up skips, so they are kept smaller than usual.
ROW_GROUP_BYTES = 16 << 20


def partition_files(spark: SparkSession, table: str, *more: Column) -> DataFrame:
    """``(load_month, row_count, files)`` of every partition that holds rows, and ``more`` aggregates."""
    first_row = F.col("_metadata.row_index") == 0  # one in each file, also if several tasks read it
    return spark.table(table).groupBy(S.LOAD_MONTH).agg(
        F.count("*").alias("row_count"), F.count_if(first_row).alias("files"), *more)


def _leading(key: str) -> Column:
    """The first seven bytes of a text as a number, which orders like the text."""
    return F.conv(F.rpad(F.hex(F.substring(F.col(key).cast("binary"), 1, 7)), 14, "0"), 16, 10).cast("long")


def _cuts(key: str) -> Column:
    """The numbers that cut the texts of a key into ranges."""
    return F.percentile_approx(_leading(key), [i / 2 ** BITS for i in range(1, 2 ** BITS)])


def _range(leading: str, cuts: str) -> Column:
    """The number of the range that a text's leading number falls in: how many cuts are below it.

    The cuts are in order, so one comparison for each of the ``BITS`` finds it.
    """
    steps = F.lit([2 ** i for i in reversed(range(BITS))])
    below = lambda place: F.get(cuts, place - 1) < F.col(leading)
    return F.aggregate(steps, F.lit(0), lambda at, step: at + F.when(below(at + step), step).otherwise(0))


def _cell(ranges: list[str]) -> Column:
    """A place on a curve through all combinations of ranges: their bits by turns."""
    bits = [F.shiftleft(F.shiftright(r, i).bitwiseAND(F.lit(1)), len(ranges) * i + j)
            for i in range(BITS) for j, r in enumerate(ranges)]
    return reduce(Column.__add__, bits)


def arrange(rows: DataFrame, keys: list[str], months: DataFrame, total: int) -> DataFrame:
    """``rows`` dealt out and sorted so that each file holds a small range of every key.

    ``months`` has ``(load_month, files, first)`` and the cuts of each key as ``_cuts_<key>``: how
    many files each month gets, and the number of its first one when the ``total`` files of all
    months are counted from 0. Along the curve, rows that are close have close values in all keys,
    so a look-up by any of them finds most files and row groups out of range.
    """
    slot = F.floor(F.col("_cell") * F.col("files") / F.lit(2 ** (BITS * len(keys))))
    # Leading numbers are columns before the join, so that they are found once a row and not once a cut.
    return (rows.withColumns({f"_{k}": _leading(k) for k in keys})
            .join(F.broadcast(months), S.LOAD_MONTH)
            .withColumns({f"_{k}": _range(f"_{k}", f"_cuts_{k}") for k in keys})
            .withColumn("_cell", _cell([f"_{k}" for k in keys]))
            .repartitionById(total, (F.col("first") + slot).cast("int"))
            .sortWithinPartitions(S.LOAD_MONTH, "_cell", *keys).select(*rows.columns))


def compact_table(spark: SparkSession, table: str, keys: list[str], folder: str,
                  rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Merge and arrange the files of every partition of ``table`` for look-ups by ``keys``.

    ``folder`` is new. No partition gets more files than it had. Rows are the same afterwards,
    repeated ones included. Loads into the table have to wait meanwhile.

    Returns ``partition_files`` as they were before. One pass over the table finds these and the
    ranges of the keys in each month, a second one writes it.
    """
    cuts = [f"_cuts_{k}" for k in keys]
    found = partition_files(spark, table, *(_cuts(k).alias(c) for k, c in zip(keys, cuts))).collect()  # one row per month
    before = spark.createDataFrame([(m[S.LOAD_MONTH], m.row_count, m.files) for m in found],
                                   f"{S.LOAD_MONTH} int, row_count long, files long")
    if not found:
        return before
    wanted = [min(m.files, -(-m.row_count // rows_per_file)) for m in found]
    *first, total = [0, *accumulate(wanted)]
    months = spark.createDataFrame(
        [(m[S.LOAD_MONTH], n, f, *(m[c] or [] for c in cuts)) for m, n, f in zip(found, wanted, first)],
        f"{S.LOAD_MONTH} int, files long, first long, " + ", ".join(f"{c} array<long>" for c in cuts))
    (arrange(spark.table(table), keys, months, total).write.mode("errorifexists")
     .option("parquet.block.size", ROW_GROUP_BYTES).partitionBy(S.LOAD_MONTH).parquet(folder))
    for month in found:
        partition = f"{S.LOAD_MONTH}={month[S.LOAD_MONTH]}"
        location = f"{folder}/{partition}".replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(f"ALTER TABLE {table} PARTITION ({partition}) SET LOCATION '{location}'")
    return before
