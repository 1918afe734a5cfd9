"""Packing of tokenised documents into training sequences by minimum bin slack.

Documents longer than a sequence fill whole sequences first. What remains of each is packed
with other remainders: the longest is placed, then a subset-sum over the counts of the other
lengths, kept as the bits of one integer, finds the multiset that comes closest to filling
the rest. That multiset is used as often as the counts allow.
"""

from __future__ import annotations

import os
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

#: Id that closes every document.
END_ID = 0

#: Remainders that a task packs at once. This bounds its memory; all of them are packed.
BLOCK = 8192

#: Distinct words whose ids a worker process remembers before it starts anew: about 150 MB.
CACHED_WORDS = 600_000

#: Letters that every byte-level tokenizer takes for letters.
_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
_PLAIN = re.compile(f" ?[{_LETTERS}]+")

#: A plain word before ASCII punctuation or white space, or any word with the white space
#: before it. Byte-level tokenizers never join such a part to what follows, so parts have the
#: same ids alone as in the text. Rare white space (other than ASCII) and apostrophes stay
#: inside a part.
_PART = re.compile(rf"{_PLAIN.pattern}(?=[\x00-&(-@\[-`{{-\x7f]|\Z)"
                   r"|\s*\S+(?:[^\S \t-\r]\s*\S*)*|\s+")

SCHEMA = ("doc_id long, start long, length long, ids binary, doc_tokens long, "
          "sequence_id long, offset long")


class WordIds(dict):
    """Token ids of text parts as little-endian unsigned 32-bit integers, made on first use."""

    def __init__(self, tokenizer_path: str) -> None:
        self.tokenizer = Tokenizer.from_file(tokenizer_path)
        self.model = self.tokenizer.model
        letters = re.findall(f"[ {_LETTERS}]", "".join(map(chr, range(256))))
        as_bytes = self.tokenizer.pre_tokenizer.pre_tokenize_str
        self.symbols = str.maketrans({c: as_bytes(c)[0][0] for c in letters})

    def __missing__(self, part: str) -> bytes:
        if _PLAIN.fullmatch(part):
            found = [token.id for token in self.model.tokenize(part.translate(self.symbols))]
        else:
            found = self.tokenizer.encode(part, add_special_tokens=False).ids
        ids = np.array(found, "<u4").tobytes()
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[part] = ids
        return ids

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, _PART.findall(text)))


@lru_cache(maxsize=1)
def word_ids(tokenizer_path: str) -> WordIds:
    """The ids that this worker process shares between its tasks."""
    return WordIds(tokenizer_path)


def closest_filling(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """How many of each length to take so that their sum comes closest to ``capacity``.

    Bit ``s`` of ``sums`` is set if some choice among the lengths seen so far sums to ``s``.
    The sums before each step are kept, so that walking back yields the counts.
    """
    sums, whole, steps = 1, (1 << (capacity + 1)) - 1, []
    for length in sorted((n for n in counts if n <= capacity), reverse=True):
        left, times = counts[length], 1
        while left and length * times <= capacity:
            times = min(times, left)
            steps.append((sums, length, times))
            sums |= (sums << (length * times)) & whole
            left -= times
            times *= 2
        if sums >> capacity:
            break
    rest, taken = sums.bit_length() - 1, defaultdict(int)
    for before, length, times in reversed(steps):
        if not before >> rest & 1:
            taken[length] += times
            rest -= length * times
    return dict(taken)


def fill_sequences(lengths: Iterable[int], capacity: int) -> Iterator[list[int]]:
    """Group the positions of ``lengths`` so that each group fits and has little slack."""
    waiting: dict[int, list[int]] = defaultdict(list)
    for position, length in enumerate(lengths):
        waiting[length].append(position)
    while waiting:
        longest = max(waiting)
        counts = {n: len(p) - (n == longest) for n, p in waiting.items()}
        chosen = closest_filling(counts, capacity - longest)
        chosen[longest] = chosen.get(longest, 0) + 1
        for _ in range(min(len(waiting[n]) // k for n, k in chosen.items())):
            yield [waiting[n].pop() for n, k in chosen.items() for _ in range(k)]
        for n in chosen:
            if not waiting[n]:
                del waiting[n]


def pack_rows(rows: Iterable[tuple], encode, capacity: int, first_id: int) -> Iterator[list[tuple]]:
    """Batches of pieces of ``(doc_id, text)`` rows, in the order of ``SCHEMA``.

    Sequences that a block of remainders leaves unfilled are packed again with the next
    block, unless they hold over half of the block.
    """
    sequence, out, block = first_id, [], []

    def flush(last: bool) -> None:
        nonlocal sequence, block
        groups = [[block[i] for i in g] for g in fill_sequences([p[2] for p in block], capacity)]
        short = [g for g in groups if sum(p[2] for p in g) < capacity]
        if last or sum(map(len, short)) > BLOCK // 2:
            short = []
        again = {id(g) for g in short}
        for group in groups:
            if id(group) in again:
                continue
            offset = 0
            for piece in group:
                out.append((*piece, sequence, offset))
                offset += piece[2]
            sequence += 1
        block = [piece for group in short for piece in group]

    for doc_id, text in rows:
        ids = encode(text or "") + END_ID.to_bytes(4, "little")
        tokens = len(ids) // 4
        for start in range(0, tokens, capacity):
            length = min(capacity, tokens - start)
            piece = (doc_id, start, length, ids[4 * start:4 * (start + length)], tokens)
            if length == capacity:
                out.append((*piece, sequence, 0))
                sequence += 1
            else:
                block.append(piece)
        if len(block) >= BLOCK:
            flush(last=False)
        if len(out) >= BLOCK:
            yield out
            out = []
    flush(last=True)
    yield out


def pack_documents(docs: DataFrame, tokenizer_path: str | None = None,
                   capacity: int = 1024) -> DataFrame:
    """Pack every whole text into sequences of at most ``capacity`` tokens.

    One row per piece of a document: ``doc_id``, ``start`` (ids of the document before it),
    ``length``, ``ids`` (little-endian unsigned 32-bit integers), ``doc_tokens`` (with the
    closing id), ``sequence_id`` and ``offset`` in that sequence. A NULL or empty text is its
    closing id alone. Repeated rows are packed as often as they occur.

    ``tokenizer_path`` is a byte-level BPE file for the tokenizers library; it defaults to
    ``byte_bpe_50k.json`` in the folder that ``TOKENIZER_DIR`` names. Each task packs the
    documents it reads, without a shuffle, and at most its last sequences stay unfilled.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for batch in batches for row in zip(batch["doc_id"], batch["text"]))
        columns = [field.split()[0] for field in SCHEMA.split(", ")]
        first_id = TaskContext.get().partitionId() << 33
        for pieces in pack_rows(rows, word_ids(path).encode, capacity, first_id):
            yield pd.DataFrame(pieces, columns=columns)

    return docs.select("doc_id", "text").mapInPandas(pack, SCHEMA)
