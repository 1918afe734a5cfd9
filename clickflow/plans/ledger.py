"""Ingest that can be repeated: every delivered file is loaded exactly once.

The ledger is a table with one row per delivered file that was dealt with. A run writes its raw
rows into folders of its own, which no reader looks at, and then appends its files to the
ledger as one Parquet file. That file is moved into place in one step, so it commits the rows of
all four raw tables together: a run that stops before it has added nothing, and the next run
starts over with the same files. Runs are meant to follow one another, not to overlap.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickflow import schemas as S
from clickflow.functions.json_lines import ACCEPTED
from clickflow.operators import ingest as I
from clickflow.plans.layers import LEDGER_SCHEMA, Warehouse, cluster_by_key, raw_rows, read_ledger
from clickflow.plans.workspace import run_id, store

LOADED = "loaded"
COPY = "copy"
UNMAPPED = "unmapped"


def file_contents(checked: DataFrame) -> DataFrame:
    """Per file: a ``digest`` of its lines and their order, and how many are ``accepted``.

    Each line is hashed with its number and the hashes are added up, so a file is never sorted
    or gathered in one task.
    """
    hashed = lambda *parts: F.xxhash64("line_number", "line", *map(F.lit, parts))
    return checked.groupBy("file_path").agg(
        F.concat_ws("-", F.count("*"), F.sum(hashed().cast("decimal(38,0)")), F.bit_xor(hashed("again")))
        .alias("digest"),
        F.count_if(F.col("status") == ACCEPTED).alias("accepted"))


def new_files(deliveries: DataFrame, checked: DataFrame, ledger: DataFrame) -> DataFrame:
    """What becomes of each new file, as rows of the ledger without a ``run``.

    ``deliveries`` holds files that are not in the ledger, ``checked`` their mapped lines. Of
    files of one entity with equal lines only the one delivered first is loaded, and none if
    the ledger has loaded such a file before.
    """
    # Files without an entity are each on their own: they may be very many.
    first = Window.partitionBy(F.coalesce("entity", "file_path"), "digest").orderBy("delivered_at", "file_path")
    known = ledger.where(F.col("status") == LOADED).select("entity", "digest", F.lit(True).alias("known"))
    files = (deliveries.select("file_path", "delivered_at", I.topic_of("file_path").alias("entity"))
             .join(file_contents(checked), "file_path", "left")
             .withColumn("digest", F.coalesce("digest", F.lit("empty")))
             .join(known, ["entity", "digest"], "left"))
    status = (F.when(F.col("entity").isNull(), F.lit(UNMAPPED))
              .when(F.col("known") | (F.row_number().over(first) > 1), F.lit(COPY))
              .otherwise(F.lit(LOADED)))
    return (files.withColumn("status", status)
            .withColumn("rows_loaded", F.when(F.col("status") == LOADED, F.coalesce("accepted", F.lit(0)))
                        .otherwise(F.lit(0)).cast("long")))


def load_deliveries(spark: SparkSession, deliveries: DataFrame, lines: DataFrame,
                    warehouse: Warehouse) -> DataFrame:
    """Load the lines of all delivered files that the ledger lacks; the whole ledger.

    ``deliveries`` has one row per file, ``(file_path, delivered_at)``, and ``lines`` their
    lines, numbered from 1; lines of other files have not arrived. Accepted lines become
    raw rows whose load time is their file's delivery, rejected ones go to quarantine. A file
    without lines is loaded with no rows.

    Running again adds nothing twice, also after a run that stopped half-way.
    """
    ledger = read_ledger(spark, warehouse)
    waiting = store(deliveries.join(ledger, "file_path", "left_anti"), "new_deliveries")
    if waiting.isEmpty():
        return ledger
    run = run_id()
    checked = store(I.mapped_lines(lines.join(waiting.select("file_path"), "file_path", "left_semi")),
                    "checked_lines")
    files = store(new_files(waiting, checked, ledger), "new_files")
    loaded = files.where(F.col("status") == LOADED).select("file_path", "delivered_at")
    usable = checked.join(loaded, "file_path")

    def append(entity: str) -> None:
        rows = I.decode_json(usable.where((F.col("topic") == entity) & (F.col("status") == ACCEPTED)),
                             F.col("line"), entity, keep=("delivered_at",))
        rows = raw_rows(rows.withColumnRenamed("delivered_at", S.LOADED_AT), entity)
        (cluster_by_key(rows, entity).write.mode("errorifexists").partitionBy(S.LOAD_MONTH)
         .parquet(f"{warehouse.raw(entity, 'loads')}/run={run}"))

    with ThreadPoolExecutor(max_workers=1 + len(S.ENTITIES)) as pool:
        writes = [pool.submit(append, entity) for entity in S.ENTITIES]
        writes.append(pool.submit(lambda: I.rejected_lines(usable).write.mode("errorifexists")
                                  .parquet(warehouse.quarantine(run))))
    for write in writes:
        write.result()
    commit(files, run, warehouse)
    return read_ledger(spark, warehouse)


def commit(files: DataFrame, run: str, warehouse: Warehouse) -> None:
    """Append a run's files to the ledger as one Parquet file, which makes its rows visible."""
    (files.withColumn("run", F.lit(run)).select(LEDGER_SCHEMA.names)
     .coalesce(1).write.mode("append").parquet(warehouse.ledger()))
