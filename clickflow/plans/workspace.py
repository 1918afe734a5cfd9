"""Where jobs keep what they write: raw layers, marts, quarantine, topics, checkpoints.

Jobs that are handed only input tables write under the cluster's shared folder named
by ``spark.checkpoint.dir`` (or the SparkContext's checkpoint folder), so that every
executor and a restarted driver see the same files. Without one, the SQL warehouse
folder is used, unless it is local to one machine of a cluster. Each run gets a folder of
its own; nothing is ever deleted.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for job output."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
        if root.startswith(("/", "file:")) and not spark.sparkContext.master.startswith("local"):
            raise ValueError(
                "jobs need a folder that every executor shares: set spark.checkpoint.dir "
                f"(the warehouse folder {root} is local to each machine)")
    return root.rstrip("/")


def run_id(now: dt.datetime | None = None) -> str:
    """A sortable, unique name for one run: UTC time, then a random suffix."""
    now = now or dt.datetime.now(dt.timezone.utc)
    return now.strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/clickflow/{job}/{run_id()}"


def store(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` as a table in the shared folder and read it back.

    This cuts the lineage at a point that several later steps start from: they read the
    stored rows, also after executors are lost, and the planner knows their real size.
    """
    spark = df.sparkSession
    path = f"{new_run_dir(spark, job)}/table"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder, if it is not there yet, in whatever store ``path`` names."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(folder)


def now_seconds() -> dt.datetime:
    """The current UTC time truncated to whole seconds: one clock for a whole run."""
    return dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
