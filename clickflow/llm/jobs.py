"""Document jobs over a folder of tables, one function of ``(spark, tables_dir)`` each.

``documents`` holds ``doc_id, text, lang, source, n_chars``; ``labels`` holds ``doc_id,
quality, toxic``; ``pages`` holds ``page_id, url, html``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm import (languages, licenses, mixing, packing, quality_rules, quality_trees,
                           sharding, simhash, url_filter, warc)
from clickflow.llm.columns import word_count
from clickflow.plans.workspace import new_run_dir
from clickflow.sources.tables import table_path

#: Parts of the web that crawled pages are wanted from, and exceptions to them.
ALLOWED_URLS = ["org/", "com/fr/"]
BLOCKED_URLS = ["example.org/es/", "example.org/en/1", "com/de/"]

SHARDS = 40


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text counts of every document and whether fixed limits and learned rules keep it."""
    docs = read(spark, tables_dir, "documents")
    rules = quality_rules.learn_from_documents(docs, read(spark, tables_dir, "labels"))
    return (quality_rules.judge(docs.select("doc_id", "text"), rules)
            .select("doc_id", "stats.n_words", "stats.word_chars", "stats.n_symbols",
                    "stats.n_dup_lines", "stats.n_repeat_words", "base_failed", "kept", "rule"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's URL."""
    pages = read(spark, tables_dir, "pages").select("page_id", "url")
    trie = url_filter.UrlTrie(allow=ALLOWED_URLS, block=BLOCKED_URLS)
    return url_filter.filter_urls(pages, trie).drop("url")


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of every tokenised document lies in sequences of 1024 tokens."""
    pieces = packing.pack_documents(read(spark, tables_dir, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages as deduplicated WARC archives and list the records read back."""
    path = f"{new_run_dir(spark, 'warc')}/archives"
    warc.write_archives(read(spark, tables_dir, "pages"), path)
    return warc.resolve_revisits(warc.read_archives(spark, path)).select(
        F.col("key").cast("long").alias("page_id"), "payload_bytes", "payload_digest",
        "record_type", F.col("refers_to").cast("long").alias("refers_to"))


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SimHash fingerprint of every document and the class of near-duplicates it is in."""
    return simhash.near_duplicates(read(spark, tables_dir, "documents"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in 40 contiguous shards of nearly equal size.

    A document's size is its text in UTF-8 and 16 bytes for its record. Shards are cut by
    bytes, so a document's shard depends on the whole table and ``grown_shard`` is NULL.
    """
    rows = read(spark, tables_dir, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"))
    return sharding.assign_shards(rows, SHARDS, "doc_id", "size").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def licence_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every licence statement in the documents, with its place and wording."""
    return licenses.find_licences(read(spark, tables_dir, "documents"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A learned quality score of every document; one in five is held out from learning."""
    docs = read(spark, tables_dir, "documents")
    trees = quality_trees.fit_on_documents(docs, read(spark, tables_dir, "labels"))
    return quality_trees.score_documents(docs, trees)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document; one in five is held out from learning."""
    docs = read(spark, tables_dir, "documents")
    return languages.identify_languages(docs, languages.learn_languages(docs))


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mix takes that gives its sources fixed weights."""
    sizes = read(spark, tables_dir, "documents").select(
        F.col("doc_id").alias("id"), "source", word_count("text").alias("size"))
    return mixing.draw_copies(sizes.withColumn("preference", mixing.long_ones_first("size"))).select(
        F.col("id").alias("doc_id"), "size", "source_size", "target",
        (F.col("copies") * F.col("size")).alias("taken"))
