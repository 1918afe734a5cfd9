"""Typing variants of event types and campaign tags, and the spelling that most rows use."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickflow.functions.columns import tag_normal_form

#: Shorter values are too easily one edit apart by chance.
MIN_LENGTH = 5


def value_counts(table: DataFrame, fields: list[str]) -> DataFrame:
    """``(field, value, rows)``: how many rows have each text of each field; '' is left out."""
    counts = [table.where(F.col(f) != "").groupBy(F.lit(f).alias("field"), F.col(f).alias("value"))
              .agg(F.count("*").alias("rows")) for f in fields]
    return reduce(DataFrame.unionByName, counts)


def usual_spellings(counts: DataFrame) -> DataFrame:
    """``counts`` with ``usual``: the most frequent value among each value and those alike to it.

    Values are alike if they agree without outer spaces and in lower case, or if both then have
    at least five characters and one inserted, deleted or replaced character makes them agree.
    Of equally frequent values the smallest counts.

    Every form is indexed by what is left when one of its characters is deleted. Two forms
    that leave the same text at the same place differ in that character alone, and a form that
    equals what another leaves is one character shorter. So the best value is passed on through
    the index, and no pairs are built. What is left is kept as a digest, which keeps long values
    small. One index entry is shared by as many forms as there are characters to insert.
    """
    best = F.min(F.struct((-F.col("rows")).alias("order"), "value"))
    counts = counts.withColumn("form", tag_normal_form(F.col("value")))
    forms = counts.groupBy("field", "form").agg(best.alias("best"))
    long = forms.where(F.length("form") >= MIN_LENGTH)
    left = lambda i: F.struct(i.alias("place"), F.md5(F.concat(
        F.substring("form", F.lit(1), i - 1), F.substring(F.col("form"), i + 1, F.length("form")))).alias("left"))
    index = (long.select("*", F.explode(F.transform(F.sequence(F.lit(1), F.length("form")), left)).alias("entry"))
             .select("field", "form", "best", "entry.*")
             .unionByName(long.withColumn("left", F.md5("form")).withColumn("place", F.lit(0))))
    whole = F.col("place") == 0
    shared = Window.partitionBy("field", "left")
    passed_on = (F.when(whole, F.min(F.when(~whole & (F.length("form") > MIN_LENGTH), F.col("best"))).over(shared))
                 .otherwise(F.least(F.min("best").over(Window.partitionBy("field", "left", "place")),
                                    F.min(F.when(whole, F.col("best"))).over(shared))))
    near = index.select("field", "form", passed_on.alias("near")).groupBy("field", "form").agg(F.min("near").alias("near"))
    usual = forms.join(near, ["field", "form"], "left").select(
        "field", "form", F.least("best", "near").getField("value").alias("usual"))
    return counts.join(usual, ["field", "form"]).select("field", "value", "rows", "usual")
