"""Words, word hashes and shingles of many texts at once, as numpy arrays.

Words are runs of bytes of the UTF-8 text. Both word definitions used here
break at ASCII characters only, so working on bytes gives the same words as
working on characters. The functions run inside Spark tasks on one Arrow
batch of texts; nothing here touches Spark.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Texts are worked on in groups of about so many bytes, and longer texts in pieces: hashing takes about 50 times the memory.
GROUP_BYTES = 512 << 10

_U = np.uint64


def _table(is_break) -> np.ndarray:
    return np.array([b >= 0x80 or not is_break(b) for b in range(256)])


#: Bytes of words that white space separates.
SPACED = _table(lambda b: b == 0x20 or 0x09 <= b <= 0x0D)
#: Bytes of words made of digits, small letters and non-ASCII characters; capitals are lower-cased first.
ALPHANUMERIC = _table(lambda b: not (0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A))

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20

_RANDOM = np.random.Generator(np.random.PCG64(20_011))
_BYTE_CODES = _RANDOM.integers(1, 2**63, 256, dtype=_U)
_BASE = 0x9E3779B97F4A7C13
#: Odd factors for the places of a window's words; the longest window has so many words.
_PLACES = _RANDOM.integers(1, 2**63, 64, dtype=_U) | _U(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit integers over all bits (a bijection)."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


@dataclass
class Words:
    """The words of a group of texts.

    ``hashes``, ``starts`` and ``ends`` (byte offsets into ``data``) have one
    entry for each word; words of text ``i`` are ``bounds[i]:bounds[i + 1]``.
    ``first`` is the position of the group's first text in its batch.
    """

    first: int
    data: np.ndarray
    offsets: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def run_hashes(self, size: int) -> np.ndarray:
        """Hashes of the runs of ``size`` words from each word on, also of those that reach into the next text."""
        n = max(0, len(self.hashes) - size + 1)
        total = np.full(n, size, _U)
        for place in range(size if n else 0):
            total += self.hashes[place : place + n] * _PLACES[place]
        return mix(total)

    def run_starts(self, size: int) -> np.ndarray:
        """Indices of the words from which ``size`` words follow within the same text."""
        text_end = np.repeat(self.bounds[1:], np.diff(self.bounds))
        return np.flatnonzero(np.arange(len(text_end)) + size <= text_end)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of every run of ``size`` words within a text, and the index of its first word."""
        at = self.run_starts(size)
        return self.run_hashes(size)[at], at


def sequence_hash(hashes: np.ndarray) -> int:
    """Hash of a whole short word sequence; equals its window hash."""
    total = np.array([len(hashes)], _U) + (hashes * _PLACES[: len(hashes)]).sum(dtype=_U)
    return int(mix(total)[0])


def _powers(n: int) -> np.ndarray:
    factors = np.full(n, _BASE, _U)
    factors[:1] = 1
    return np.multiply.accumulate(factors)


def run_digests(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A hash of the bytes from each start up to the next one or the end of the data."""
    sizes = np.diff(np.append(starts, len(data)))
    if not len(starts):
        return np.empty(0, _U)
    place = np.arange(len(data)) - np.repeat(starts, sizes)
    return mix(np.add.reduceat(_BYTE_CODES[data] * _powers(int(sizes.max()))[place], starts) + sizes.astype(_U))


def _text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string array and the offset of each text; nulls are empty."""
    texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return np.frombuffer(data, np.uint8) if data and data.size else np.empty(0, np.uint8), offsets


def text_groups(texts: pa.Array, group_bytes: int = GROUP_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a batch into groups of whole texts: first position, bytes, offsets."""
    data, offsets = _text_buffers(texts)
    first = 0
    while first < len(offsets) - 1:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + group_bytes, "right")) - 1)
        last = min(last, len(offsets) - 1)
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def _pieces(data: np.ndarray, inside: np.ndarray, piece_bytes: int) -> Iterator[tuple[int, int]]:
    """Cut bytes into pieces of about ``piece_bytes``, never within a word."""
    first = 0
    while first < len(data):
        last = first + piece_bytes
        while last < len(data) and inside[last]:
            breaks = np.flatnonzero(~inside[last : last + piece_bytes])
            last += int(breaks[0]) if len(breaks) else piece_bytes
        last = min(last, len(data))
        yield first, last
        first = last


def _piece_words(data: np.ndarray, inside: np.ndarray, text_starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, start and end of each word; ``text_starts`` also begin a word."""
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    opens[text_starts] = inside[text_starts]
    at, starts = np.flatnonzero(inside), np.flatnonzero(opens)
    if not len(starts):
        return np.empty(0, _U), starts, starts
    place = at - starts[np.cumsum(opens[at]) - 1]
    codes = _BYTE_CODES[data[at]] * _powers(int(place.max()) + 1)[place]
    heads = np.searchsorted(at, starts)
    return mix(np.add.reduceat(codes, heads)), starts, starts + np.diff(np.append(heads, len(at)))


def words_of(texts: pa.Array, word_bytes: np.ndarray, group_bytes: int = GROUP_BYTES, lower: bool = True) -> Iterator[Words]:
    """The words of a batch of texts, group by group; ASCII capitals are lower-cased unless told otherwise."""
    for first, data, offsets in text_groups(texts, group_bytes):
        data = _LOWER[data] if lower else data
        inside = word_bytes[data]
        text_starts = offsets[:-1][offsets[:-1] < offsets[1:]]
        parts = [(np.empty(0, _U), np.empty(0, np.int64), np.empty(0, np.int64))]
        for a, b in _pieces(data, inside, group_bytes):
            own = text_starts[np.searchsorted(text_starts, a) : np.searchsorted(text_starts, b)] - a
            hashes, starts, ends = _piece_words(data[a:b], inside[a:b], own)
            parts.append((hashes, starts + a, ends + a))
        hashes, starts, ends = (np.concatenate(x) for x in zip(*parts, strict=True))
        yield Words(first, data, offsets, hashes, starts, ends, np.searchsorted(starts, offsets))
