"""Document fingerprints by Order MinHash, which notice moved text as well as changed text.

A text is a sequence of k-mers of words; equal k-mers are told apart by numbering their
occurrences. For each of several orders the smallest numbered k-mers are chosen, put back
into text order and hashed together. Texts share such a hash only if they have the same
chosen k-mers in the same order. All steps are built-in array functions on one row, so a
fingerprint needs no shuffle.

Hashes and positions share one long: 34 bits of hash above 30 bits of position, so sorting
longs sorts by hash and then by position. The orders are rotations of one hash circle: order
``j`` begins at its own starting point and takes the next k-mers clockwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words per k-mer, k-mers per signature, signatures per fingerprint.
KMER_WORDS = 3
CHOSEN = 2
SIGNATURES = 32

_POSITION_BITS = 30
_POSITION = (1 << _POSITION_BITS) - 1
_HEX = 8


def _pack(hashed: Column, position: Column) -> Column:
    return hashed.bitwiseAND(F.lit(~_POSITION)).bitwiseOR(position)


def _position(packed: Column) -> Column:
    return packed.bitwiseAND(F.lit(_POSITION))


def _hash(packed: Column) -> Column:
    return F.shiftright(packed, _POSITION_BITS)


def with_fingerprint(df: DataFrame, text_col: str, into: str = "fingerprint") -> DataFrame:
    """``df`` with the fingerprint of each whole text: ``SIGNATURES`` groups of 8 hex digits.

    Equal texts have equal fingerprints. NULL counts as empty, and a text of fewer words than
    a k-mer is one k-mer. An existing column ``into`` is replaced; the working columns are
    named ``omh_...`` and dropped.
    """
    words = F.array_remove(F.split(F.coalesce(text_col, F.lit("")), r"[\x20\x09-\x0D]+"), "")
    df = df.withColumn("omh_words", F.transform(words, lambda w: F.xxhash64(w)))

    # The k-mers with their positions, sorted: equal k-mers lie side by side.
    size = F.size("omh_words")
    df = df.withColumn("omh_sorted", F.sort_array(F.transform(
        F.sequence(F.lit(0), F.greatest(size - KMER_WORDS, F.lit(0))),
        lambda i: _pack(F.xxhash64(*(F.get("omh_words", i + n) for n in range(KMER_WORDS))),
                        i.cast("long")))))

    # Where each run of equal k-mers begins; within a run the index numbers the occurrences.
    at = lambda i: F.get("omh_sorted", i)
    df = df.withColumn("omh_starts", F.filter(
        F.sequence(F.lit(0), F.size("omh_sorted") - 1),
        lambda i: (i == 0) | (_hash(at(i)) != _hash(at(i - 1)))))
    end = lambda j: F.coalesce(F.get("omh_starts", j + 1), F.size("omh_sorted"))
    numbered = F.flatten(F.transform("omh_starts", lambda start, j: F.transform(
        F.slice("omh_sorted", start + 1, end(j) - start),
        lambda x, nth: _pack(F.xxhash64(_hash(x), nth), _position(x)))))

    # The circle of numbered k-mers with the starting points, opened once more at its end.
    points = [((j << 64) // SIGNATURES - (1 << 63)) | _POSITION for j in range(SIGNATURES)]
    df = df.withColumn("omh_ring", F.sort_array(F.concat(numbered, F.array(*map(F.lit, points)))))
    reach = SIGNATURES + CHOSEN
    df = df.withColumn("omh_circle", F.concat("omh_ring", F.slice("omh_ring", 1, reach)))

    def signature(point: Column) -> Column:
        after = F.slice("omh_circle", (F.array_position("omh_ring", point) + 1).cast("int"), reach)
        chosen = F.slice(F.filter(after, lambda x: _position(x) != _POSITION), 1, CHOSEN)
        in_text_order = F.sort_array(F.transform(chosen, lambda x: F.shiftleft(
            _position(x), 64 - _POSITION_BITS).bitwiseOR(_hash(x).bitwiseAND(F.lit((1 << 34) - 1)))))
        hashed = F.xxhash64(F.transform(in_text_order, lambda x: x.bitwiseAND(F.lit((1 << 34) - 1))))
        return F.substring(F.lpad(F.hex(hashed), 16, "0"), 1, _HEX)

    df = df.withColumn(into, F.lower(F.array_join(F.transform(
        F.array(*map(F.lit, points)), signature), "")))
    return df.drop("omh_words", "omh_sorted", "omh_starts", "omh_ring", "omh_circle")


def likeness(a: str, b: str) -> Column:
    """The share of signatures that two fingerprint columns have in common, 0 to 1."""
    part = lambda c, n: F.substring(c, n * _HEX + 1, _HEX)
    equal = sum((part(a, n) == part(b, n)).cast("int") for n in range(SIGNATURES))
    return (equal / F.lit(float(SIGNATURES))).cast("double")
