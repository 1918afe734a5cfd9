from itertools import product

import numpy as np
import pytest

from clickflow.llm import languages as L

SCHEMA = "doc_id long, text string, lang string, score string, n int"
SYLLABLES = {"aa": ["ka", "ro", "mi", "tel"], "bb": ["schu", "ent", "ger", "ö"], "cc": ["да", "ни", "ко", "ру"]}


def words(rng, lang, count):
    """Made-up words of a made-up language."""
    return ["".join(rng.choice(SYLLABLES[lang], rng.integers(1, 5))) for _ in range(count)]


def documents(rng, count):
    return [(i, " ".join(words(rng, lang, 40)), lang, None, 0)
            for i in range(count) for lang in [list(SYLLABLES)[i % 3]]]


@pytest.fixture(scope="module")
def model(spark):
    return L.learn_languages(spark.createDataFrame(documents(np.random.default_rng(1), 90), SCHEMA))


def test_forward_backward_equals_enumeration():
    rng = np.random.default_rng(2)
    lengths, start, moves = np.array([3, 0, 5, 1]), rng.normal(size=3), rng.normal(size=(3, 3))
    scores, pairs = rng.normal(size=(9, 3)), np.zeros((3, 3))
    got, at = L.posteriors(scores, lengths, start, moves, pairs), 0
    expected, moved = np.zeros((9, 3)), np.zeros((3, 3))
    for n in lengths[lengths > 0]:
        paths = list(product(range(3), repeat=int(n)))
        weight = np.array([np.exp(start[p[0]] + sum(scores[at + i, x] for i, x in enumerate(p))
                                  + sum(moves[a, b] for a, b in zip(p, p[1:]))) for p in paths])
        for p, w in zip(paths, weight / weight.sum()):
            for i, x in enumerate(p):
                expected[at + i, x] += w
            for a, b in zip(p, p[1:]):
                moved[a, b] += w
        at += n
    assert np.allclose(got, expected) and np.allclose(pairs, moved)


def test_unseen_documents_and_switched_text(spark, model):
    rng = np.random.default_rng(9)
    docs = spark.createDataFrame(documents(rng, 60), SCHEMA)
    found = {r.doc_id: r for r in L.identify_languages(docs, model).collect()}
    assert [found[i].lang_pred for i in range(60)] == ["aa", "bb", "cc"] * 20
    assert all(0.9 < r.score <= 1 for r in found.values())
    # Code-switched text: 12 words of one language, 30 of another, 8 of the first again.
    mixed = " ".join(words(rng, "bb", 12) + words(rng, "aa", 30) + words(rng, "bb", 8))
    row = spark.createDataFrame([(mixed,)], "text string").select(
        L.switches_column(model, "text").alias("runs"), L.language_column(model, "text").alias("all")).first()
    assert [r.lang for r in row.runs] == ["bb", "aa", "bb"]
    assert np.abs(np.array([r.words for r in row.runs]) - [12, 30, 8]).max() <= 1
    assert row["all"].lang == "aa" and 0.5 < row["all"].score < 0.7


def test_odd_texts(spark, model):
    rng = np.random.default_rng(4)
    long = " ".join(words(rng, "cc", 300_000))
    rows = [(1, None, "aa", None, 0), (1, "", "aa", None, 0), (2, "12 — 34!", None, None, 0),
            (3, long, None, None, 0), (4, "ro" * 700_000, None, None, 0), (None, "karo", None, None, 0)]
    got = L.identify_languages(spark.createDataFrame(rows, SCHEMA), model).collect()
    assert [r.lang_pred for r in got] == ["und", "und", "und", "cc", "aa", "aa"]
    assert [r.score for r in got[:3]] == [0, 0, 0] and got[5].held_out is False
    empty = spark.createDataFrame([], SCHEMA)
    assert L.identify_languages(empty, model).count() == 0
    unlearned = L.learn_languages(empty)
    assert [r.lang_pred for r in L.identify_languages(spark.createDataFrame(rows[4:], SCHEMA), unlearned)
            .collect()] == ["und", "und"]


def test_pieces_do_not_change_scores(model, monkeypatch):
    rng = np.random.default_rng(6)
    texts = [" ".join(words(rng, lang, n)) for lang, n in (("aa", 50), ("bb", 0), ("cc", 400), ("aa", 3))]
    whole, counts = model.label(texts)
    monkeypatch.setattr(L, "PIECE", 100)
    pieces, again = model.label(texts)
    assert (counts == again).all() and counts.tolist() == [50, 0, 400, 3]
    assert np.allclose(whole, pieces, atol=1e-5)
