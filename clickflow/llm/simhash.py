"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Fingerprints are cut into so few segments that two close ones agree in some segment up to
one bit. Each segment is indexed with each of its bits deleted in turn; close fingerprints
share such a variant, so an equality join finds them and a bit count verifies them. Before
that, fingerprints that differ from all others in too many segments are set aside.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickflow.llm.columns import free_name
from clickflow.operators.components import connected_components
from clickflow.operators.joins import join_split
from clickflow.plans.workspace import store

#: Seed of the 64-bit hash of a shingle.
SEED = 42

#: Variants shared by more fingerprints than this are linked through common neighbours.
CROWD = 50

#: Shingles hashed at once, which bounds the memory of a very long text.
_CHUNK = 1 << 16

_UPPER, _LOWER = (bytes(range(a, a + 26)) for a in (ord("A"), ord("a")))
_TO_LOWER = bytes.maketrans(_UPPER, _LOWER)


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The SimHash of a whole text as a signed 64-bit integer.

    ASCII letters are lower-cased. A bit is set if more than half of the hashes of all
    shingles have it, repeated shingles included. A text with fewer words than a shingle is
    one shingle; a text without words has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").translate(_TO_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    span = min(shingle_words, len(words))
    last = ends[span - 1:].tolist()
    first = [0, *(ends[:len(last) - 1] + 1).tolist()]
    hashed, set_bits = xxhash.xxh64_intdigest, np.zeros(64, dtype=np.int64)
    for at in range(0, len(last), _CHUNK):
        values = np.array([hashed(joined[a:b], SEED) for a, b in
                           zip(first[at:at + _CHUNK], last[at:at + _CHUNK])], dtype=">u8")
        set_bits += np.unpackbits(values.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > len(last)).view(">i8")[0])


def fingerprint_column(text: str, shingle_words: int = 3) -> Column:
    @F.pandas_udf("long")
    def of(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([fingerprint(t, shingle_words) for t in batch], dtype="int64")

    return of(F.col(text))


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _segments(count: int) -> list[int]:
    """Masks that cut 64 bits into ``count`` segments."""
    cuts = [64 * n // count for n in range(count + 1)]
    return [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]


def deletion_masks(max_bits: int) -> list[int]:
    """Masks of ``max_bits // 2 + 1`` segments, each with one of its bits deleted in turn.

    Two fingerprints that differ in at most ``max_bits`` bits agree under one of them.
    """
    return [segment & ~(1 << bit) for segment in _segments(max_bits // 2 + 1)
            for bit in range(64) if segment >> bit & 1]


def coarse_masks(max_bits: int) -> list[int]:
    """Masks that leave out ``max_bits`` of ``max_bits + 3`` segments, in every combination.

    Close fingerprints agree under one of them too. They are few and keep more bits than a
    deletion mask, so they tell cheaply which fingerprints can have a close one at all.
    """
    return [sum(kept) for kept in combinations(_segments(max_bits + 3), 3)]


def _agreeing(prints: DataFrame, masks: list[int]) -> DataFrame:
    """``(mask, rest, fp, members)`` where several fingerprints have equal ``rest`` under a mask.

    Groups are counted before their members are looked up, so none is gathered in one task.
    """
    variants = prints.select("fp", F.posexplode(F.array(*(
        F.col("fp").bitwiseAND(F.lit(_signed(m))) for m in masks))).alias("mask", "rest"))
    shared = store(variants.groupBy("mask", "rest").agg(F.count("*").alias("members"))
                   .where("members > 1"), "simhash-variants")
    return store(variants.join(shared, ["mask", "rest"]), "simhash-members")


def _links_in_crowds(prints: DataFrame) -> DataFrame:
    """Links of at most two bits, without comparing all pairs.

    Two fingerprints differ in at most two bits exactly if some value is within one bit of
    both. At most 65 fingerprints are within one bit of a value, so each group is small.
    """
    near = F.array(F.col("fp"), *(F.col("fp").bitwiseXOR(F.lit(_signed(1 << b))) for b in range(64)))
    groups = (prints.select("fp", F.explode(near).alias("value"))
              .groupBy("value").agg(F.collect_set("fp").alias("fps")).where(F.size("fps") > 1))
    return groups.select(F.array_min("fps").alias("a"), F.explode("fps").alias("b")).where("a < b")


def close_links(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct fingerprints ``fp`` within ``max_bits`` bits.

    Every fingerprint is connected to each close one, directly or through others that are
    close too. ``max_bits`` is 0, 1 or 2.
    """
    if not 0 <= max_bits <= 2:
        raise ValueError("max_bits must be 0, 1 or 2")
    candidates = _agreeing(prints, coarse_masks(max_bits)).select("fp").distinct()
    members = _agreeing(candidates, deletion_masks(max_bits))
    few = members.where(F.col("members") <= CROWD)
    a, b = few.alias("a"), few.select("mask", "rest", F.col("fp").alias("other")).alias("b")
    differing = F.col("fp").bitwiseXOR(F.col("other"))
    pairs = (a.join(b, ["mask", "rest"])
             .where((F.col("fp") < F.col("other")) & (F.bit_count(differing) <= max_bits))
             .select(F.col("fp").alias("a"), F.col("other").alias("b")))
    crowded = members.where(F.col("members") > CROWD).select("fp").distinct()
    return pairs.unionByName(_links_in_crowds(crowded)).distinct()


def classes(prints: DataFrame, max_bits: int) -> DataFrame:
    """``(fp, root)`` for distinct fingerprints ``fp``: linked ones have the same ``root``."""
    linked = connected_components(close_links(prints.select("fp"), max_bits), "a", "b")
    return (prints.join(linked.withColumnRenamed("node", "fp"), "fp", "left")
            .select("fp", F.coalesce("component", "fp").alias("root")))


def _class_firsts(rows: DataFrame, first: Column, max_bits: int) -> DataFrame:
    """``(fp, root, least)``: the smallest ``first`` among all ``rows`` of each class."""
    prints = store(rows.groupBy("fp").agg(F.min(first).alias("first")), "simhash-prints")
    rooted = prints.join(classes(prints, max_bits), "fp")
    return join_split(rooted, rooted.groupBy("root").agg(F.min("first").alias("least")), ["root"])


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``(id_col, fingerprint, component_id)`` of every document.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked, and
    ``component_id`` is the smallest id reachable over links, the document's own included.
    NULL texts count as empty; empty texts are linked like any others. Repeated rows are
    returned as often as they occur. A component without any id has a NULL one.

    Texts are read once. Equal fingerprints are one node of the graph, so exact copies do
    not add links.
    """
    rows = store(docs.select(F.col(id_col).alias("id"),
                             fingerprint_column(text_col, shingle_words).alias("fp")), "simhash")
    named = _class_firsts(rows, F.col("id"), max_bits).select("fp", F.col("least").alias("component_id"))
    return join_split(rows, named, ["fp"]).select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_each(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates: the one with the least ``doc_id``.

    Of rows with that id one stays, and of a group without any id too. Rows are numbered for this
    and stored, so that whole texts move only once, when the kept ones are picked.
    """
    row = free_name(docs, "row")
    docs = store(docs.withColumn(row, F.monotonically_increasing_id()), "simhash-documents")
    rows = store(docs.select(F.struct(F.col("doc_id").isNull(), "doc_id", F.col(row).alias("row")).alias("first"),
                             fingerprint_column("text", shingle_words).alias("fp")), "simhash")
    kept = _class_firsts(rows, F.col("first"), max_bits).select(F.col("least.row").alias(row)).distinct()
    return docs.join(kept, row, "left_semi").drop(row)
