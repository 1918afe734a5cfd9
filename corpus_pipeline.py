"""Corpus preparation: from raw documents to packed training sequences.

Each stage takes ``(spark, docs, tables_dir)`` with the documents that the stage before it
kept, and works on all of them. ``run`` applies the stages in order and stores each result, so
a later failure does not repeat earlier work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickflow.llm import mixing, packing, quality_rules, quality_trees, simhash
from clickflow.llm.jobs import read
from clickflow.plans.workspace import store


def classify_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the learned quality classifier scores as poor."""
    trees = quality_trees.fit_on_documents(docs, read(spark, tables_dir, "labels"))
    return quality_trees.keep_good(docs, trees)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that fixed limits or learned rules reject.

    Rules are learned from all documents of ``tables_dir``: ``docs`` may have lost the poor ones.
    """
    rules = quality_rules.learn_from_documents(read(spark, tables_dir, "documents"),
                                               read(spark, tables_dir, "labels"))
    return quality_rules.keep_good(docs, rules)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.keep_one_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources reach their weights."""
    return mixing.mix_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences of 1024 tokens."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality classifier", classify_quality),
    ("quality rules", apply_quality_rules),
    ("SimHash near-dedup", drop_near_duplicates),
    ("mixing sources to target weights", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``tables_dir``."""
    docs = read(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, tables_dir), "corpus")
    return docs
