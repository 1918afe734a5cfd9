"""Quality rules learned from labelled documents, as an ordered list of readable conditions.

Sequential covering learns one rule at a time for the rejected class. A rule is a
conjunction of thresholds on text statistics. It grows on two thirds of the labelled rows
by the threshold with the best information gain, is pruned on the other third, and leaves
the rows it covers out of what the next rule learns from. The list becomes one ordered
Spark ``CASE WHEN``: the first condition that holds decides.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickflow.llm.columns import free_name
from clickflow.llm.statistics import (FEATURES, RATIOS, feature_matrix, labelled_sample,
                                      text_statistics)

#: Documents with fewer words, or with a larger percentage of repeated words, always go.
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

#: Labelled documents that rules are learned from, at most.
MAX_LABELLED_ROWS = 20_000


@dataclass(frozen=True)
class Condition:
    """``feature > threshold``, or ``feature <= threshold`` if not ``above``."""

    feature: str
    above: bool
    threshold: float

    def holds(self, x: np.ndarray) -> np.ndarray:
        values = x[:, FEATURES.index(self.feature)]
        return values > self.threshold if self.above else values <= self.threshold

    def column(self, stats: str) -> Column:
        value = feature_column(self.feature, stats)
        return value > self.threshold if self.above else value <= self.threshold


Rule = tuple[Condition, ...]


def feature_column(feature: str, stats: str) -> Column:
    """A feature computed from the struct column of counts."""
    if feature not in RATIOS:
        return F.col(f"{stats}.{feature}").cast("double")
    part, whole = (F.col(f"{stats}.{c}").cast("double") for c in RATIOS[feature])
    return part / F.greatest(whole, F.lit(1.0))


def covers(rule: Rule, x: np.ndarray) -> np.ndarray:
    held = np.ones(len(x), dtype=bool)
    for condition in rule:
        held &= condition.holds(x)
    return held


def _best_condition(x: np.ndarray, bad: np.ndarray, bins: int) -> tuple[float, Condition | None]:
    """The threshold with the highest gain ``p * (log2 precision after - before)``."""
    before = np.log2(bad.mean())
    best, found = 1e-9, None
    for j, feature in enumerate(FEATURES):
        for threshold in np.unique(np.quantile(x[:, j], np.linspace(0, 1, bins))):
            above = x[:, j] > threshold
            for side, mask in ((True, above), (False, ~above)):
                hits = int(bad[mask].sum())
                if hits and (gain := hits * (np.log2(hits / mask.sum()) - before)) > best:
                    best, found = gain, Condition(feature, side, float(threshold))
    return best, found


def _grow(x: np.ndarray, bad: np.ndarray, bins: int, max_conditions: int) -> Rule:
    rule: Rule = ()
    while len(rule) < max_conditions and bad.any() and not bad.all():
        _, condition = _best_condition(x, bad, bins)
        if condition is None:
            break
        rule += (condition,)
        kept = condition.holds(x)
        x, bad = x[kept], bad[kept]
    return rule


def _prune(rule: Rule, x: np.ndarray, bad: np.ndarray) -> Rule:
    """The leading part of the rule with the best ``(p - n) / (p + n)`` on unseen rows."""
    def worth(part: Rule) -> float:
        labels = bad[covers(part, x)]
        return 2 * labels.mean() - 1 if len(labels) else -1.0

    parts = [rule[:n] for n in range(1, len(rule) + 1)]
    return max(parts, key=lambda part: (round(worth(part), 9), -len(part)))


def learn_rules(counts: pd.DataFrame, label_col: str = "label", *, min_precision: float = 0.9,
                max_rules: int = 20, max_conditions: int = 4, bins: int = 64) -> list[Rule]:
    """Ordered rules that recognise rows labelled 0 by their text statistics.

    A rule is kept if at least ``min_precision`` of the rows it covers, in the rows that
    grew it and in those that pruned it, are labelled 0. Learning ends at the first rule that
    is not, or when no row labelled 0 is left. Without rows of both labels there is no rule.
    """
    x, bad = feature_matrix(counts), counts[label_col].to_numpy() == 0
    unseen = np.arange(len(x)) % 3 == 2
    rules: list[Rule] = []
    while len(rules) < max_rules and bad[~unseen].any() and not bad[~unseen].all():
        rule = _grow(x[~unseen], bad[~unseen], bins, max_conditions)
        if not rule:
            break
        if bad[unseen].any():
            rule = _prune(rule, x[unseen], bad[unseen])
        covered = covers(rule, x)
        checks = [bad[covered & part] for part in (unseen, ~unseen)]
        if any(len(c) and c.mean() < min_precision for c in checks) or not len(checks[1]):
            break
        rules.append(rule)
        x, bad, unseen = x[~covered], bad[~covered], unseen[~covered]
    return rules


def verdict(rules: list[Rule], stats: str) -> Column:
    """The number (from 1) of the first rule that rejects a document, or NULL."""
    case = F.when(F.lit(False), F.lit(0))
    for n, rule in enumerate(rules, 1):
        condition = rule[0].column(stats)
        for more in rule[1:]:
            condition &= more.column(stats)
        case = case.when(condition, F.lit(n))
    return case


def base_failed(stats: str) -> Column:
    words, repeated = F.col(f"{stats}.n_words"), F.col(f"{stats}.n_repeat_words")
    return (words < MIN_WORDS) | (100 * repeated > MAX_REPEAT_PERCENT * words)


def judge(docs: DataFrame, rules: list[Rule], text_col: str = "text") -> DataFrame:
    """``docs`` with ``stats``, ``base_failed``, ``rule`` and ``kept``.

    A NULL text is an empty one. Columns of ``docs`` that have one of these names are
    replaced. Every row is judged by itself, so repeated rows get equal results.
    """
    judged = docs.withColumn("stats", text_statistics(text_col))
    judged = judged.withColumns({"base_failed": base_failed("stats"),
                                 "rule": verdict(rules, "stats")})
    return judged.withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())


def learn_from_documents(docs: DataFrame, labels: DataFrame,
                         max_rows: int = MAX_LABELLED_ROWS) -> list[Rule]:
    """Rules from ``labels.quality`` of a sample of at most ``max_rows`` documents.

    Documents that the fixed limits reject anyway teach nothing and are left out.
    """
    sample = labelled_sample(docs, labels, "doc_id", "text", "quality", max_rows)
    limits = (sample.n_words < MIN_WORDS) | (
        100 * sample.n_repeat_words > MAX_REPEAT_PERCENT * sample.n_words)
    return learn_rules(sample[~limits])


def keep_good(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """The rows of ``docs`` that the limits and rules keep, with their own columns only."""
    stats = free_name(docs, "stats")
    return (docs.withColumn(stats, text_statistics("text"))
            .where(~base_failed(stats) & verdict(rules, stats).isNull())
            .select(*docs.columns))
