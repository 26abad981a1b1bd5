"""Fixed-size document fingerprints: one-permutation MinHash over word shingles.

Every shingle is hashed once. The hash picks one of ``BINS`` bins and a value,
and each bin keeps its smallest value. An empty bin takes the value of a
non-empty one, found by a random order of the bins that is fixed for each bin
(optimal densification), so equal sets fill equal bins. Of each value the
lowest ``BITS`` bits are kept and packed. Two fingerprints agree in a bin with
probability J + (1 - J) / 2**BITS for sets of Jaccard similarity J, which
:func:`likeness` corrects for.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, functions as F, types as T

from quantlake.llm.tables import utf8
from quantlake.llm.text import CHUNKS, hashed_texts, mix, shingles

BINS = 256
BITS = 4
SHINGLE_WORDS = 5

_EMPTY = np.uint64(2**64 - 1)
_PROBES = np.random.default_rng(20240205).permuted(np.tile(np.arange(BINS), (BINS, 1)), axis=1)
_BIN_SALT = mix(np.arange(1, BINS + 1, dtype=np.uint64))


def bin_minima(hashes: np.ndarray) -> np.ndarray:
    """The smallest hash of every bin, empty bins filled from others; all bins empty for no hashes."""
    bins = np.full(BINS, _EMPTY)
    np.minimum.at(bins, (hashes & np.uint64(BINS - 1)).astype(np.intp), hashes >> np.uint64(8))
    full = bins != _EMPTY
    empty = np.flatnonzero(~full)
    if len(empty) < BINS:
        probed, width = 0, 8
        while len(empty):
            order = _PROBES[empty, probed : probed + width]
            usable = full[order]
            found = usable.any(axis=1)
            bins[empty[found]] = bins[order[found, usable[found].argmax(axis=1)]]
            empty, probed, width = empty[~found], probed + width, BINS
    return bins


def pack(minima: np.ndarray) -> bytes:
    """The low bits of each bin's value, two bins to a byte. Values are salted by bin, so that one
    value copied to many bins does not agree with another by chance in all of them at once."""
    cells = (mix(minima ^ _BIN_SALT) & np.uint64(2**BITS - 1)).astype(np.uint8)
    return (cells[0::2] << BITS | cells[1::2]).tobytes()


@F.pandas_udf(T.StringType())
def _fingerprint(texts: pd.Series) -> pd.Series:
    blank = "0" * (BINS * BITS // 4)
    return pd.Series([
        pack(bin_minima(shingles(words, SHINGLE_WORDS))).hex() if len(words) else blank
        for part in hashed_texts(texts, CHUNKS) for words in part
    ], dtype=object)


def fingerprint(text: str | Column) -> Column:
    """The fingerprint of a text as hexadecimal digits.

    Shingles are runs of five words between white space, letter case aside; a
    shorter text is one shingle. A text without words, or a missing one, has
    the fingerprint of all zeros.
    """
    return _fingerprint(utf8(text))


@F.pandas_udf(T.DoubleType())
def _likeness(left: pd.Series, right: pd.Series) -> pd.Series:
    if not len(left):
        return pd.Series(dtype=float)
    a, b = (np.frombuffer(bytes.fromhex("".join(side)), np.uint8).reshape(len(side), -1) for side in (left, right))
    differ = a ^ b
    agree = ((differ >> BITS == 0).sum(axis=1) + (differ & (2**BITS - 1) == 0).sum(axis=1)) / BINS
    chance = 0.5**BITS
    like = np.clip((agree - chance) / (1 - chance), 0, 1)
    blank_a, blank_b = (side.any(axis=1) == 0 for side in (a, b))
    return pd.Series(np.where(blank_a != blank_b, 0.0, like))


def likeness(left: str | Column, right: str | Column) -> Column:
    """Estimated Jaccard similarity (0 to 1) of the shingle sets behind two fingerprints.

    Equal fingerprints give 1, also those of two texts without words; one text
    without words is unlike any text with words. The standard error is about
    0.03. Neither fingerprint may be null.
    """
    return _likeness(left, right)
