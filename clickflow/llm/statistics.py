"""Statistics of whole document texts, and bounded samples of labelled documents.

The quality rules and the quality classifier both judge documents by these statistics.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"

#: What ``text_statistics`` counts, all longs.
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
          "n_lines", "n_upper_words", "n_unique_words", "n_marks", "n_digits"]
SCHEMA = ", ".join(f"{name} long" for name in COUNTS)

#: Shares derived from the counts; comparable between short and long texts.
RATIOS = {
    "mean_word_chars": ("word_chars", "n_words"),
    "symbol_share": ("n_symbols", "word_chars"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "repeat_share": ("n_repeat_words", "n_words"),
    "upper_share": ("n_upper_words", "n_words"),
    "unique_share": ("n_unique_words", "n_words"),
    "mark_share": ("n_marks", "n_words"),
    "digit_share": ("n_digits", "word_chars"),
}
FEATURES = ["n_words", *RATIOS]


def repeated_words(words: list[bytes]) -> int:
    """Words covered by 3-word windows that occur at least twice, first ones included."""
    windows = list(zip(words, words[1:], words[2:]))
    counts = Counter(windows)
    if len(counts) == len(windows):
        return 0
    covered = np.zeros(len(words), dtype=bool)
    again = np.fromiter((counts[w] > 1 for w in windows), dtype=bool, count=len(windows))
    for shift in range(3):
        covered[shift:shift + len(windows)] |= again
    return int(covered.sum())


def count_text(text: str | None) -> tuple[int, ...]:
    """The ``COUNTS`` of one text; NULL counts as empty."""
    text = text or ""
    words = text.encode("utf-8", "surrogatepass").split()
    lines = Counter(line for line in text.split("\n") if line.strip(WHITE_SPACE))
    return (
        len(words),
        len(text) - sum(map(text.count, WHITE_SPACE)),
        sum(map(text.count, SYMBOLS)),
        lines.total() - len(lines),
        repeated_words(words),
        lines.total(),
        sum(map(bytes.isupper, words)),
        len(set(words)),
        text.count("!") + text.count("?"),
        sum(map(text.count, "0123456789")),
    )


def count_texts(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame(map(count_text, texts), columns=COUNTS, dtype="int64")


def text_statistics(text: str) -> Column:
    """``COUNTS`` of each whole text of a column, as a struct."""

    @F.pandas_udf(SCHEMA)
    def count(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        yield from map(count_texts, texts)

    return count(F.col(text))


def feature_matrix(counts: pd.DataFrame) -> np.ndarray:
    """One row of ``FEATURES`` per row of counts; a share of nothing is 0."""
    columns = [counts["n_words"].to_numpy(float)]
    for part, whole in RATIOS.values():
        below = counts[whole].to_numpy(float)
        columns.append(counts[part].to_numpy(float) / np.where(below > 0, below, 1.0))
    return np.column_stack(columns)


def labelled_sample(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str,
                    label_col: str, max_rows: int) -> pd.DataFrame:
    """Counts and labels of at most ``max_rows`` labelled documents, on the driver.

    The rows with the lowest hash of their id are taken, so that a rerun draws the same
    sample. Rows without a label or an id are left out. The ids of the sample are broadcast:
    ``max_rows`` bounds them.
    """
    ids = (labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
           .where("id IS NOT NULL AND label IS NOT NULL")
           .orderBy(F.xxhash64("id"), "id", "label").limit(max_rows))
    rows = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .join(F.broadcast(ids), "id")
            .select("id", "label", text_statistics("text").alias("s")).select("id", "label", "s.*"))
    return rows.toPandas().sort_values("id", ignore_index=True)
