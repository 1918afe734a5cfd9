"""Language identification by a linear-chain conditional random field over words.

Every word is scored for each language by its letter n-grams, its affixes and a lexicon; learned
transitions say how readily one language follows another. Forward-backward then gives the
probability of each language at each word, so texts that switch between languages are labelled
word by word, and a text's language is the one that most of its words are in.

A word is a run of letters, in lower case. All of a batch's texts are worked on at once as arrays
of code points.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickflow.llm.quality_trees import held_out

#: Spans of text that the model is fitted on: per language, in all, and their length.
LANGUAGE_SPANS = 600
ALL_SPANS = 20_000
SPAN_WORDS = 30
SPAN_CHARS = 400

#: Parts in which the documents of a language are ranked, one number of parts after the other.
RANKED_PARTS = (256, 16, 1)

#: Spans joined to one training sequence, so that languages switch within it.
JOINED_SPANS = 4

#: Weights that n-grams and affixes share by hash, and words that get weights of their own.
BUCKETS = 1 << 16
LEXICON = 20_000

#: Code points whose features are held at once, and words that a text group has, about.
PIECE = 1 << 19
GROUP_CHARS = 1 << 23

#: What a text without any letter is labelled.
UNKNOWN = "und"

_MIX = np.uint64(0x9E3779B97F4A7C15)  # odd, so that multiplying by it loses nothing


@lru_cache(maxsize=1)
def letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter(map(str.isalpha, map(chr, range(0x110000))), dtype=bool)


def _bucket(kind: int, *parts: np.ndarray) -> np.ndarray:
    value = np.full(len(parts[0]), kind, dtype=np.uint64)
    for part in parts:
        value = (value ^ part.astype(np.uint64)) * _MIX
        value ^= value >> np.uint64(29)
    return (value % np.uint64(BUCKETS)).astype(np.int64)


@dataclass(frozen=True)
class Words:
    """Features of consecutive words.

    ``grams`` has two features for every letter and the word's end, where ``first`` tells at
    which row a word begins. ``affixes`` has two features per word, ``names`` its hash.
    """

    grams: np.ndarray
    first: np.ndarray
    affixes: np.ndarray
    names: np.ndarray


def read_words(texts: Sequence[str]) -> tuple[Words, np.ndarray]:
    """The words of all texts in order, and how many each text has."""
    lowered = [text.lower() for text in texts]
    codes = np.frombuffer(("  " + " ".join(lowered) + " ").encode("utf-32-le", "surrogatepass"), "<u4")
    is_letter = letters()[codes]
    edges = np.flatnonzero(is_letter[1:] != is_letter[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    text_ends = np.cumsum([len(text) + 1 for text in lowered]) + 2
    counts = np.diff(np.searchsorted(starts, text_ends), prepend=0)

    inside = is_letter.copy()
    inside[ends] = True  # a word's end counts as a letter of its own
    at = np.flatnonzero(inside)
    shown = np.where(is_letter, codes, 0)
    here, before = shown[at], shown[at - 1]
    earlier = np.where(before > 0, shown[at - 2], 0)
    grams = np.stack([_bucket(2, before, here), _bucket(3, earlier, before, here)], axis=1)

    length = ends - starts
    first = np.cumsum(length + 1) - length - 1
    head = [np.where(length > i, shown[np.minimum(starts + i, ends - 1)], 0) for i in range(4)]
    tail = [np.where(length > i, shown[np.maximum(ends - 1 - i, starts)], 0) for i in range(4)]
    affixes = np.stack([_bucket(4, *head), _bucket(5, *tail)], axis=1)

    place = np.arange(len(at)) - np.repeat(first, length + 1)
    powers = np.cumprod(np.full(int(length.max(initial=0)) + 1, _MIX))
    names = (np.add.reduceat(here.astype(np.uint64) * powers[place], first) if len(first)
             else np.zeros(0, dtype=np.uint64))
    return Words(grams, first, affixes, names), counts


def posteriors(scores: np.ndarray, lengths: np.ndarray, start: np.ndarray, moves: np.ndarray,
               pairs: np.ndarray | None = None) -> np.ndarray:
    """The probability of each label at each word, by forward-backward over all sequences at once.

    ``scores`` holds the words of all sequences one after another, ``start`` and ``moves`` the
    scores of first labels and of transitions. Expected transitions are added to ``pairs``.
    """
    order = np.argsort(-lengths, kind="stable")
    first = (np.cumsum(lengths) - lengths)[order]
    longest = int(lengths.max(initial=0))
    running = len(lengths) - np.searchsorted(np.sort(lengths), np.arange(longest), side="right")
    seen = np.exp(scores - scores.max(axis=1, keepdims=True, initial=-np.inf))
    step, out = np.exp(moves), np.empty_like(seen)
    ahead = np.exp(start)[None, :]
    for t in range(longest):
        at = first[:running[t]] + t
        now = (ahead[:running[t]] if t else ahead) * seen[at]
        now /= now.sum(axis=1, keepdims=True)
        out[at] = now
        ahead = now @ step
    behind = np.ones((len(lengths), scores.shape[1]), dtype=seen.dtype)
    for t in range(longest - 1, -1, -1):
        at = first[:running[t]] + t
        later = seen[at] * behind[:running[t]]
        both = out[at] * behind[:running[t]]
        out[at] = both / both.sum(axis=1, keepdims=True)
        if t:
            if pairs is not None:
                joint = out[at - 1][:, :, None] * step * later[:, None, :]
                pairs += (joint / joint.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
            earlier = later @ step.T
            behind[:running[t]] = earlier / earlier.sum(axis=1, keepdims=True)
    return out


@dataclass(frozen=True)
class LanguageModel:
    """``weights`` has a row per bucket, then per word of ``lexicon``, then one for other words."""

    languages: list[str]
    weights: np.ndarray
    lexicon: np.ndarray
    start: np.ndarray
    moves: np.ndarray

    def entries(self, names: np.ndarray) -> np.ndarray:
        """The weight rows of words."""
        if not len(self.lexicon):
            return np.full(len(names), BUCKETS)
        found = np.minimum(np.searchsorted(self.lexicon, names), len(self.lexicon) - 1)
        return BUCKETS + np.where(self.lexicon[found] == names, found, len(self.lexicon))

    def word_scores(self, words: Words) -> np.ndarray:
        if not len(words.first):
            return np.zeros((0, len(self.languages)), dtype=np.float32)
        grams = self.weights[words.grams[:, 0]] + self.weights[words.grams[:, 1]]
        return (np.add.reduceat(grams, words.first, axis=0) + self.weights[words.affixes].sum(axis=1)
                + self.weights[self.entries(words.names)])

    def label(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Each word's probabilities of the languages, and how many words each text has.

        Features are made piece by piece; of a whole text only the scores are held.
        """
        scores, counts, pieces, owners, size = [], np.zeros(len(texts), dtype=np.int64), [], [], 0

        def flush() -> None:
            words, found = read_words(pieces)
            scores.append(self.word_scores(words))
            np.add.at(counts, owners, found)

        for i, text in enumerate(texts):
            for piece in cut(text):
                if size + len(piece) > PIECE:
                    flush()
                    pieces, owners, size = [], [], 0
                pieces.append(piece)
                owners.append(i)
                size += len(piece)
        flush()
        return posteriors(np.concatenate(scores), counts, self.start, self.moves), counts


def cut(text: str) -> Iterator[str]:
    """A text in pieces of at most ``PIECE`` characters, cut at spaces where there are any."""
    at = 0
    while len(text) - at > PIECE:
        end = text.rfind(" ", at, at + PIECE)
        end = end if end > at else at + PIECE
        yield text[at:end]
        at = end
    yield text[at:]


def fit(texts: Sequence[str], languages: Sequence[str], rounds: int = 60, rate: float = 0.3,
        decay: float = 1e-4) -> LanguageModel:
    """Fit the field to spans of text with known languages, in an order that mixes these.

    Several spans form one sequence, so transitions between languages are learned too. Without
    spans there is no language, and with one language every word is in it.
    """
    names = sorted(set(languages))
    words, counts = read_words(texts)
    label = np.repeat(np.searchsorted(names, languages) if names else np.zeros(0, int), counts)
    lengths = np.add.reduceat(counts, np.arange(0, len(counts), JOINED_SPANS)) if len(counts) else counts
    known, often = np.unique(words.names, return_counts=True)
    ranked = np.argsort(-often, kind="stable")[:LEXICON]
    common = np.sort(known[ranked[often[ranked] > 1]])
    size = len(names)
    model = LanguageModel(names, np.zeros((BUCKETS + len(common) + 1, size), np.float32), common,
                          np.zeros(size, np.float32), np.zeros((size, size), np.float32))
    if size < 2 or not len(label):
        return model

    # One long list of features and the words they belong to.
    of_gram = np.repeat(np.arange(len(label)), np.diff(words.first, append=len(words.grams)))
    each = np.arange(len(label))
    feature = np.concatenate([*words.grams.T, *words.affixes.T, model.entries(words.names)])
    owner = np.concatenate([of_gram, of_gram, each, each, each])
    truth = np.eye(size)[label]
    begins = (np.cumsum(lengths) - lengths)[lengths > 0]
    follows = np.setdiff1d(each, begins)
    switches = np.zeros((size, size))
    np.add.at(switches, (label[follows - 1], label[follows]), 1)

    parts = (model.weights, model.start, model.moves)
    squares = [np.full(part.shape, 1e-6) for part in parts]
    for _ in range(rounds):
        expected = np.zeros((size, size))
        error = truth - posteriors(model.word_scores(words), lengths, model.start, model.moves, expected)
        weights = np.stack([np.bincount(feature, error[owner, i], len(model.weights))
                            for i in range(size)], axis=1)
        for part, slope, square in zip(parts, (weights, error[begins].sum(axis=0), switches - expected),
                                       squares):
            slope = slope - decay * len(label) * part
            square += slope ** 2
            part += rate * slope / np.sqrt(square)
    return model


def learn_languages(docs: DataFrame, id_col: str = "doc_id") -> LanguageModel:
    """A model of the values of ``lang``, from documents that are not held out.

    It is fitted on one span of ``SPAN_WORDS`` words from each of at most ``LANGUAGE_SPANS``
    documents per language and ``ALL_SPANS`` in all, drawn by a hash of their id. The
    span lies anywhere in the text. Rows without a text, a language or an id are left out.
    """
    usable = (docs.where((F.col("lang") != "") & F.col("text").isNotNull() & ~held_out(id_col))
              .select(F.col(id_col).alias("id"), "lang", F.xxhash64(id_col).alias("draw"))
              .where("id IS NOT NULL"))
    # Small parts first: each larger one then gets 16 times LANGUAGE_SPANS rows at most.
    for parts in RANKED_PARTS:
        order = Window.partitionBy("lang", F.pmod("draw", F.lit(parts))).orderBy("draw", "id")
        usable = usable.withColumn("n", F.row_number().over(order)).where(F.col("n") <= LANGUAGE_SPANS)
    drawn = usable.orderBy("n", "draw").limit(ALL_SPANS)
    words = F.split("text", r"\s+")
    begin = F.pmod("draw", F.greatest(F.size("words") - SPAN_WORDS, F.lit(0)) + 1).cast("int") + 1
    spans = (docs.select(F.col(id_col).alias("id"), "text")
             .join(F.broadcast(drawn.select("id", "lang", "draw")), "id")
             .select("draw", "lang", words.alias("words"))
             .select("draw", "lang", F.substring(F.array_join(F.slice("words", begin, SPAN_WORDS), " "),
                                                 1, SPAN_CHARS).alias("span")))
    rows = spans.toPandas().sort_values(["draw", "lang", "span"])
    return fit(rows["span"].tolist(), rows["lang"].tolist())


def _groups(texts: pd.Series) -> Iterator[list[str]]:
    """The texts in groups of about ``GROUP_CHARS`` characters; a longer text is alone."""
    group, size = [], 0
    for text in texts:
        text = text or ""
        if group and size + len(text) > GROUP_CHARS:
            yield group
            group, size = [], 0
        group.append(text)
        size += len(text)
    if group:
        yield group


def language_column(model: LanguageModel, text: str) -> Column:
    """``(lang, score)`` of each whole text: the language of most words, and their share.

    Words count by their probabilities. Text that is NULL or has no letter is ``UNKNOWN``, with
    score 0, and so is every text if no language was learned.
    """

    def name(texts: list[str]) -> list[tuple[str, float]]:
        if not model.languages:
            return [(UNKNOWN, 0.0)] * len(texts)
        chances, counts = model.label(texts)
        owner = np.repeat(np.arange(len(counts)), counts)
        sums = np.stack([np.bincount(owner, chance, len(counts)) for chance in chances.T], axis=1)
        return [(model.languages[best], min(1.0, total[best] / n)) if n else (UNKNOWN, 0.0)
                for best, total, n in zip(sums.argmax(axis=1), sums, counts)]

    @F.pandas_udf("lang string, score double")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([row for group in _groups(texts) for row in name(group)],
                               columns=["lang", "score"])

    return of(F.col(text))


def switches_column(model: LanguageModel, text: str) -> Column:
    """The runs of words in one language that each text consists of: ``lang`` and ``words``."""

    def runs(texts: list[str]) -> Iterator[list[dict]]:
        chances, counts = model.label(texts)
        best, at = chances.argmax(axis=1), 0
        for count in counts:
            labels = best[at:at + count]
            cuts = np.flatnonzero(np.diff(labels, prepend=-1))
            yield [{"lang": model.languages[labels[i]], "words": int(n)}
                   for i, n in zip(cuts, np.diff(cuts, append=count))]
            at += count

    @F.pandas_udf("array<struct<lang string, words int>>")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([row for group in _groups(texts) for row in runs(group)], dtype=object)

    return of(F.col(text))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``(doc_id, held_out, lang_pred, score)`` of every row of ``docs``, from its text alone."""
    return (docs.select("doc_id", held_out("doc_id").alias("held_out"),
                        language_column(model, "text").alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"))
