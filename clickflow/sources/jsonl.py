"""Reading delivered JSON-lines files as text lines.

``spark.read.text`` splits large files across tasks; ``spark.read.json`` would drop
blank lines and expand arrays, so it is not used for ingest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _folder_path(spark: SparkSession, root: str) -> str:
    """The full path of a folder as its file system writes it, without scheme or host."""
    path = spark._jvm.org.apache.hadoop.fs.Path(root)
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return files.makeQualified(path).toUri().getPath().rstrip("/")


def decoded(path: Column) -> Column:
    """A percent-encoded path as plain text."""
    return F.url_decode(F.regexp_replace(path, r"\+", "%2B"))


def has_files(spark: SparkSession, root: str, pattern: str) -> bool:
    """Whether any file under ``root`` has a matching name."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", pattern).load(root))
    return not files.select("path").isEmpty()


def read_jsonl(spark: SparkSession, root: str, pattern: str | None = None) -> DataFrame:
    """Every line of every file under ``root``, with its path relative to ``root``.

    Lines end at a line feed; a carriage return just before it is removed, any other
    character is kept, and blank lines are rows with line ''. A missing root is an
    error. ``pattern`` (a glob such as ``*.jsonl``) limits the files read.
    """
    reader = spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n")
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    text = reader.text(root)
    prefix = _folder_path(spark, root) + "/"
    full = decoded(F.col("_metadata.file_path"))
    start = F.locate(prefix, full) + F.lit(len(prefix))
    return text.select(
        F.substring(full, start, F.length(full)).alias("file_path"),
        F.regexp_replace(F.col("value"), r"\r\z", "").alias("line"),
    )


def file_name(path: Column) -> Column:
    """The text after the last '/' of a path column."""
    return F.regexp_extract(path, r"([^/]*)$", 1)
