"""Words and word hashes shared by the text operators.

Texts are handled as UTF-8 bytes: ``bytes.lower`` changes A-Z only and
``bytes.split`` splits at ASCII white space only, so results do not depend on
Unicode tables or locale settings. Two kinds of words are in use:

* plain words: runs of digits, letters a-z and non-ASCII characters
* chunks: runs between ASCII white space, punctuation included
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import xxhash

_ALNUM = b"0123456789abcdefghijklmnopqrstuvwxyz"
#: Byte tables that turn what separates words into spaces.
PLAIN = bytes(b if b >= 0x80 or b in _ALNUM else 0x20 for b in range(256))
CHUNKS = bytes(0x20 if b in b"\t\n\x0b\x0c\r" else b for b in range(256))

MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
#: Texts are hashed together until they reach this many bytes.
_TOGETHER = 1 << 18
#: Words of more bytes than this are hashed one by one.
_LONG_WORD = 256
_KEEP = np.array([2 ** (8 * size) - 1 for size in range(9)], np.uint64)  # masks of the first bytes of a word


def words_of(text: bytes | None) -> list[bytes]:
    """The plain words of a text, lower-cased; none for a missing text."""
    return (text or b"").lower().translate(PLAIN).split()


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range, one to one."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    return values


@dataclass(frozen=True)
class HashedTexts:
    """Word hashes of consecutive texts: text i has ``hashes[ends[i]:ends[i + 1]]``.

    ``rows`` gives the text of each word, ``first_bytes`` the first eight
    bytes of each word as a number.
    """

    hashes: np.ndarray
    ends: np.ndarray
    first_bytes: np.ndarray

    def __len__(self) -> int:
        return len(self.ends) - 1

    @property
    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self)), np.diff(self.ends))

    def __iter__(self) -> Iterator[np.ndarray]:
        return (self.hashes[a:b] for a, b in zip(self.ends[:-1], self.ends[1:]))

    def stems(self, size: int) -> np.ndarray:
        """Hashes of the words' first ``size`` bytes, eight at most."""
        return mix(self.first_bytes & _KEEP[size])


def hashed_texts(texts: Iterable[bytes | None], separators: bytes = PLAIN) -> Iterator[HashedTexts]:
    """64-bit hashes of all words of all texts, in order; a missing text has no words."""
    held: list[bytes] = []
    size = 0
    for text in texts:
        held.append(text or b"")
        size += len(held[-1])
        if size >= _TOGETHER:
            yield _hash(held, separators)
            held, size = [], 0
    if held:
        yield _hash(held, separators)


def _hash(texts: list[bytes], separators: bytes) -> HashedTexts:
    joined = b" ".join(texts).lower().translate(separators)
    inside = np.frombuffer(joined, np.uint8) != 0x20
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, lengths = edges[0::2], edges[1::2] - edges[0::2]
    eight = np.ndarray((len(joined) + 1,), "<u8", joined + bytes(8), strides=(1,))  # eight bytes from each position
    first = eight[starts] & _KEEP[np.minimum(lengths, 8)]
    hashes = mix(first + lengths.astype(np.uint64) * MULTIPLIER)
    done, rest = 8, np.flatnonzero(lengths > 8)
    while len(rest) and done < _LONG_WORD:
        part = eight[starts[rest] + done] & _KEEP[np.minimum(lengths[rest] - done, 8)]
        hashes[rest] = mix(hashes[rest] * MULTIPLIER + part)
        done += 8
        rest = rest[lengths[rest] > done]
    for word in rest:
        hashes[word] = xxhash.xxh64_intdigest(joined[starts[word] : starts[word] + lengths[word]])
    text_ends = np.cumsum([len(text) + 1 for text in texts])
    return HashedTexts(hashes, np.append(0, np.searchsorted(starts, text_ends)), first)


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` words, in order; a shorter text is one run of all its words."""
    if not len(hashes):
        return hashes
    size = min(size, len(hashes))
    runs = len(hashes) - size + 1
    total = hashes[:runs].copy()
    for shift in range(1, size):
        total *= MULTIPLIER
        total += hashes[shift : shift + runs]
    return mix(total + np.uint64(size))
