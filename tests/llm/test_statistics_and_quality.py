"""Text statistics, learned quality rules and quality trees."""

import re

import numpy as np
import pandas as pd
from hypothesis import given
from hypothesis import strategies as st

from clickflow.llm import quality_rules as R
from clickflow.llm import quality_trees as T
from clickflow.llm.statistics import COUNTS, FEATURES, count_text, feature_matrix


@given(st.lists(st.sampled_from(["a", "b", "é!", "#1", " ", "\n", "\t", "\xa0", "A B"]), max_size=40))
def test_counts_equal_a_plain_count(parts):
    text = "".join(parts)
    got = dict(zip(COUNTS, count_text(text)))
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [words[i:i + 3] for i in range(len(words) - 2)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    assert got["n_words"] == len(words)
    assert got["word_chars"] == sum(map(len, words))
    assert got["n_symbols"] == len(re.findall(r"[#*$%&|<>]", text))
    assert got["n_dup_lines"] == sum(line in lines[:i] for i, line in enumerate(lines))
    assert got["n_repeat_words"] == len(covered)


def made_up_counts(n: int, seed: int) -> pd.DataFrame:
    """Made-up statistics in which poor documents have many symbols or shout."""
    rng = np.random.default_rng(seed)
    counts = pd.DataFrame({c: rng.integers(0, 5, n) for c in COUNTS})
    counts["n_words"], counts["word_chars"] = rng.integers(60, 900, n), 4000
    poor = rng.random(n) < 0.2
    symbols = rng.random(n) < 0.5
    counts.loc[poor & symbols, "n_symbols"] = 900
    counts.loc[poor & ~symbols, "n_upper_words"] = counts["n_words"]
    return counts.assign(label=(~poor).astype(int))


def test_rules_find_both_kinds_of_poor_documents():
    rules = R.learn_rules(made_up_counts(600, 1))
    new = made_up_counts(400, 2)
    rejected = np.logical_or.reduce([R.covers(rule, feature_matrix(new)) for rule in rules])
    assert (rejected == (new["label"] == 0)).mean() > 0.99
    assert {c.feature for rule in rules for c in rule} <= set(FEATURES)


def test_no_rule_without_both_labels():
    counts = made_up_counts(50, 3)
    assert R.learn_rules(counts[counts.label == 1]) == []
    assert R.learn_rules(counts[:0]) == []


def test_rules_as_columns_agree_with_numpy(spark):
    texts = ["word " * 30, " ".join(f"w{i}" for i in range(80)), None, "",
             " ".join(f"W{i}###" for i in range(70))]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)],
                                 "doc_id long, text string, stats string")
    rules = [(R.Condition("symbol_share", True, 0.3), R.Condition("n_words", False, 500.0))]
    rows = {r.doc_id: r for r in R.judge(docs, rules).collect()}
    assert [rows[i].base_failed for i in range(5)] == [True, False, True, True, False]
    assert [rows[i].rule for i in range(5)] == [None, None, None, None, 1]
    assert [r.doc_id for r in R.keep_good(docs, rules).collect()] == [1]
    assert R.keep_good(docs, rules).columns == docs.columns
    assert R.judge(docs.limit(0), []).count() == 0


def test_trees_on_held_out_rows():
    train, new = made_up_counts(800, 4), made_up_counts(400, 5)
    trees = T.fit(feature_matrix(train), train["label"].to_numpy(float))
    scores = trees.score(feature_matrix(new))
    assert scores.min() >= 0 and scores.max() <= 1
    assert ((scores >= T.GOOD_SCORE) == (new["label"] == 1)).mean() > 0.98


def test_flat_traversal_equals_walking_each_tree():
    counts = made_up_counts(200, 6)
    x = feature_matrix(counts)
    trees = T.fit(x, counts["label"].to_numpy(float), trees=7, depth=3)
    for row, score in zip(x[:40], trees.score(x[:40])):
        total = trees.bias
        for feature, threshold, value in zip(trees.feature, trees.threshold, trees.value):
            node = 0
            while node < len(feature):
                node = 2 * node + (2 if row[feature[node]] > threshold[node] else 1)
            total += value[node - len(feature)]
        assert np.isclose(score, 1 / (1 + np.exp(-total)))


def test_trees_without_both_labels_and_odd_documents(spark):
    one = T.fit(np.ones((5, len(FEATURES))), np.ones(5))
    assert np.allclose(one.score(np.zeros((2, len(FEATURES)))), 6 / 7)
    docs = spark.createDataFrame([(1, None, 3.0), (1, None, 3.0), (None, "a", 1.0)],
                                 "doc_id long, text string, score double")
    labels = spark.createDataFrame([(1, None), (None, 1)], "doc_id long, quality int")
    rows = T.score_documents(docs, T.fit_on_documents(docs, labels)).collect()
    assert len(rows) == 3 and all(r.score == 0.5 and r.predicted == 1 for r in rows)
    assert T.keep_good(docs, one).columns == docs.columns
