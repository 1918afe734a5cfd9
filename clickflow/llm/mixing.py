"""Mixing sources to target weights by Pareto order sampling.

A source that must give ``r`` times its words wants ``r`` copies of a document on average, more
of preferred ones and fewer of others. The whole part of that number is certain. The rest is the
chance of one more copy: documents are ranked by the odds of a random number divided by the odds
of that chance, and taken from the lowest rank on until the source's words are reached.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickflow.llm.columns import free_name, word_count
from clickflow.llm.ordering import with_positions
from clickflow.plans.workspace import store

#: Ranks of a source are cut into slices of about this many documents, at most ``SLICES``.
#: Whole slices are summed; only the slice in which the target falls is taken apart, and of
#: later ones the documents that may fit into what that slice leaves over.
SLICE_ROWS = 500
SLICES = 10_000

#: Words of a document that is preferred half as much as an endless one.
HALF_PREFERRED = 200


def long_ones_first(size: str) -> Column:
    """A preference from 0 to 1 that rises with length: very short texts gain little by repetition."""
    return F.col(size) / (F.col(size) + HALF_PREFERRED)


def source_targets(sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5,
                   most: float = 2.0) -> DataFrame:
    """``(source, source_size, n_docs, liking, target)`` per source of ``(source, size, preference)``.

    Sources take the weights in turn, sorted by code point with NULL last. They split ``share``
    times all sizes by weight, but none gets more than ``most`` times its own size; what such a
    source can't take is shared among the others, until none is above. ``liking`` is the mean
    preference of its words. Sources may be as many as web hosts: only totals reach the driver.
    """
    liked = F.sum(F.col("size") * F.round(F.col("preference") * 1_000_000).cast("long"))
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"),
                                          liked.alias("liked"))
    turn = F.struct(F.col("source").isNull().alias("last"), "source")
    numbered = with_positions(sources.withColumn("turn", turn), "turn", "source_size")
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)),
                          (F.col("row_index") % len(weights) + 1).cast("int"))
    plan = store(numbered.select("source", "source_size", "n_docs", weight.alias("weight"),
                                 (F.col("source_size") * most).alias("cap"), F.try_divide(
                                     F.col("liked"), F.col("source_size") * 1_000_000).alias("liking")), "mixing-plan")
    level, full, before = 0.0, F.lit(False), -1
    while True:
        seen = plan.agg(F.sum("source_size").alias("all"), F.count_if(full).alias("full"),
                        F.sum(F.when(full, F.col("cap"))).alias("capped"),
                        F.sum(F.when(~full, F.col("weight"))).alias("open")).first()
        if seen["full"] == before or not seen["open"]:
            break
        level, before = (share * seen["all"] - (seen["capped"] or 0.0)) / seen["open"], seen["full"]
        full = F.col("weight") * level > F.col("cap")
    return plan.select("source", "source_size", "n_docs", F.coalesce("liking", F.lit(0.0)).alias("liking"),
                       F.when(full, F.col("cap")).otherwise(F.col("weight") * level).alias("target"))


def _take_what_fits(rows: pd.DataFrame) -> pd.DataFrame:
    """In order of rank, take one more copy of each document that fits into the words left.

    ``wanted`` holds the words left: before in ``rows``, afterwards in the result.
    """
    rows = rows.sort_values(["rank", "id"], ignore_index=True)
    left, more = rows["wanted"].iloc[0], []
    for size in rows["size"]:
        more.append(int(size <= left))
        left -= size * more[-1]
    return rows.assign(copies=rows["copies"] + more, wanted=float(left))


def _may_still_fit(later: DataFrame) -> DataFrame:
    """``(s, length, part_of)``: sources, sizes and slices of documents that may fit into ``wanted``.

    Documents of one size are taken in order until one does not fit, and then no more. So
    only as many of each size count as would fill the words left by themselves.
    """
    before = Window.partitionBy("s", "length").orderBy("part_of").rowsBetween(
        Window.unboundedPreceding, -1)
    return (later.where("size > 0 AND size <= wanted")
            .groupBy(F.col("source").alias("s"), F.col("size").alias("length"),
                     F.col("slice").alias("part_of"))
            .agg(F.count("*").alias("n"), F.max("wanted").alias("wanted"))
            .withColumn("earlier", F.coalesce(F.sum("n").over(before), F.lit(0)))
            .where("(earlier + 1) * length <= wanted").select("s", "length", "part_of"))


def draw_copies(sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5,
                most: float = 2.0, seed: int = 1, carry: Sequence[str] = ()) -> DataFrame:
    """``(id, source, size, source_size, target, copies)`` for rows of ``(id, source, size)``.

    ``sizes`` may have a ``preference`` from 0 to 1 per document, by which its copies differ from
    the source's average; without one all documents of a source have equal chances. Columns named
    in ``carry`` are kept as well.

    A source gets copies until its target is reached or no further document fits. The draw depends
    on ids and ``seed`` only, so reruns agree. NULL is a source of its own. Repeated ids have
    equal random numbers; each row is drawn for itself. A source without words gets no copies.
    """
    preference = F.col("preference") if "preference" in sizes.columns else F.lit(0.0)
    sizes = store(sizes.select("id", "source", "size", F.coalesce(preference, F.lit(0.0)).alias("preference"),
                               *carry), "mixing-sizes")
    plan = source_targets(sizes, weights, share, most).withColumnRenamed("source", "s").withColumn(
        "slices", F.greatest(F.lit(1), F.least(F.lit(SLICES), F.ceil(F.col("n_docs") / SLICE_ROWS))))

    # Copies stay between 0 and ``most``, and their mean over a source's words is ``ratio``.
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    wanted = F.least(F.lit(float(most)), ratio + (F.col("preference") - F.col("liking")) * F.least(ratio, most - ratio))
    chance = F.col("wanted") - F.col("copies")
    random = (F.shiftrightunsigned(F.xxhash64("id", F.lit(seed)), 11) + 0.5) / F.lit(float(1 << 53))
    odds = lambda p: p / (1 - p)
    pareto = odds(random) / odds(chance)
    ranked = (sizes.join(plan, F.col("source").eqNullSafe(F.col("s"))).drop("s")
              .withColumn("wanted", wanted).withColumn("copies", F.floor(F.col("wanted") + 1e-9))
              .withColumn("rank", F.when(chance > 1e-9, pareto / (1 + pareto)))
              .withColumn("slice", F.least(F.floor(F.col("rank") * F.col("slices")), F.col("slices") - 1)))

    # The slice in which each source reaches its words, and how many are wanted from it.
    source = Window.partitionBy("s")
    before = source.orderBy("cut").rowsBetween(Window.unboundedPreceding, -1)
    cuts = (ranked.groupBy(F.col("source").alias("s"), F.col("slice").alias("cut"))
            .agg(F.sum(F.when(F.col("rank").isNotNull(), F.col("size")).otherwise(0)).alias("words"),
                 F.max("target").alias("target"), F.sum(F.col("copies") * F.col("size")).alias("certain"))
            .withColumn("rest", F.col("target") - F.sum("certain").over(source))
            .withColumn("wanted", F.col("rest") - F.coalesce(F.sum("words").over(before), F.lit(0)))
            .where("wanted >= 0 AND words > wanted").select("s", "cut", "wanted"))
    ranked = (ranked.drop("wanted")
              .join(store(cuts, "mixing-cuts"), F.col("source").eqNullSafe(F.col("s")), "left")
              .select("id", "source", "size", *carry, "source_size", "target", "copies", "rank",
                      "slice", "cut", "wanted"))

    split = store(ranked.where("slice = cut").groupBy("source")
                  .applyInPandas(_take_what_fits, ranked.schema), "mixing-split")
    whole = (ranked.where("cut IS NULL OR slice IS NULL OR slice < cut")
             .withColumn("copies", F.col("copies") + F.coalesce(F.col("slice") < F.col("cut"), F.lit(False))
                         .cast("long")))

    # What the cut slice leaves over goes to later documents that are short enough.
    left = split.groupBy(F.col("source").alias("s")).agg(F.max("wanted").alias("left"))
    later = (ranked.where("slice > cut").join(left, F.col("source").eqNullSafe(F.col("s")))
             .withColumn("wanted", F.col("left")).select(ranked.columns))
    short = store(_may_still_fit(later), "mixing-short")
    later = later.join(short, F.col("source").eqNullSafe(F.col("s")) & (F.col("size") == F.col("length"))
                       & (F.col("slice") == F.col("part_of")), "left")
    filled = (later.where("length IS NOT NULL").select(ranked.columns).groupBy("source")
              .applyInPandas(_take_what_fits, ranked.schema))
    rest = later.where("length IS NULL").select(ranked.columns)
    return (whole.unionByName(split).unionByName(filled).unionByName(rest)
            .drop("rank", "slice", "cut", "wanted"))


def mix_documents(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs``, each as often as the mix takes it, with their own columns only.

    Documents are measured in words, and long ones are preferred. ``options`` are those of
    ``draw_copies``. Every row is drawn for itself, also if it repeats a ``doc_id``. Rows without
    one are drawn by their place in ``docs``.
    """
    row, repeats = free_name(docs, "row"), free_name(docs, "repeats")
    docs = store(docs.withColumn(row, F.monotonically_increasing_id()), "mixing-documents")
    drawn = draw_copies(docs.select(F.coalesce("doc_id", row).alias("id"), "source",
                                    word_count("text").alias("size"), F.col(row).alias("drawn_row"))
                        .withColumn("preference", long_ones_first("size")),
                        carry=["drawn_row"], **options)
    copies = drawn.where("copies > 0").select(
        "drawn_row", F.sequence(F.lit(1), F.col("copies").cast("int")).alias("n"))
    return (docs.join(copies, docs[row] == copies["drawn_row"])
            .select(*(docs[c] for c in docs.columns if c != row), F.explode(copies["n"]).alias(repeats))
            .drop(repeats))
