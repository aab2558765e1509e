"""The words of many texts at once, as numpy arrays.

Texts arrive as Arrow arrays. Their UTF-8 bytes are read in place, so a word costs a few vector operations
instead of a Python string. Words are runs of bytes other than space and 0x09 to 0x0D; A to Z count as a to z.
Equal words have equal 64-bit hashes on every machine and in every run.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are worked on in groups of about this many bytes; a longer text forms a group of its own.
CHUNK_BYTES = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_ALNUM = np.isin(np.arange(256), np.frombuffer((string.ascii_letters + string.digits).encode(), np.uint8))
_SIGNS = ~_ALNUM & (np.arange(256) < 128)
_CLOSING = np.isin(np.arange(256), np.frombuffer(b".,;:!?#$%&*", np.uint8))
_LOWER = np.arange(256)
_LOWER[65:91] += 32
_RAW = np.random.Generator(np.random.PCG64(1)).integers(1, 2**64, 256, np.uint64)
_FOLDED = _RAW[_LOWER]
_BASE = 0x9E3779B97F4A7C15
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


class Words(NamedTuple):
    """``first[i]`` to ``first[i + 1]`` are the words of text ``i``; start and end are byte positions in ``data``."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    stems: np.ndarray
    data: np.ndarray
    offsets: np.ndarray

    def owners(self) -> np.ndarray:
        """The text of each word."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and where each begins; NULL is an empty text."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[at[0]:at[-1]], at - at[0]


def groups(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts that hold about ``size`` bytes together, so that memory follows bytes and not rows."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(ends):
        stop = int(np.searchsorted(ends, (ends[start - 1] if start else 0) + size, "right"))
        stop = max(stop, start + 1)
        yield start, stop
        start = stop


def _powers_up_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse."""
    global _powers
    if len(_powers[0]) <= n:
        _powers = tuple(np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(n, b, np.uint64)]))
                        for b in (_BASE, pow(_BASE, -1, 2**64)))
    return _powers


def _running(data: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Running sums from which ``_between`` takes the hash of any stretch of bytes."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(table[data] * _powers_up_to(len(data))[0][:len(data)], out=sums[1:])
    return sums


def _between(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return mix((sums[ends] - sums[starts]) * _powers[1][starts])


def words(texts: pa.Array, stem_bytes: int = 6, signs: bool = True) -> Words:
    """Words of the texts with their hashes; ``stems`` are hashes of each word's first ``stem_bytes`` bytes.

    Without ``signs``, ASCII signs separate words as white space does.
    """
    data, offsets = utf8(texts)
    n = len(data)
    black = ~(_SPACE if signs else _SIGNS)[data]
    edge = np.zeros(n + 1, bool)
    edge[offsets] = True
    before, after = edge[:-1].copy(), edge[1:].copy()
    before[1:] |= ~black[:-1]
    after[:-1] |= ~black[1:]
    starts, ends = np.flatnonzero(black & before), np.flatnonzero(black & after) + 1
    sums = _running(data, _FOLDED)
    return Words(_between(sums, starts, ends), starts, ends, np.searchsorted(starts, offsets),
                 _between(sums, starts, np.minimum(ends, starts + stem_bytes)), data, offsets)


def _blank(data: np.ndarray) -> np.ndarray:
    """Bytes that belong to white-space characters, those beyond ASCII included."""
    blank = _SPACE[data]
    one, two = data[1:], data[2:]
    for lead, hits in ((0xC2, lambda i: (one[i] == 0x85) | (one[i] == 0xA0)),
                       (0xE1, lambda i: (one[i] == 0x9A) & (two[i] == 0x80)),
                       (0xE2, lambda i: ((one[i] == 0x80) & ((two[i] <= 0x8A) | np.isin(two[i], (0xA8, 0xA9, 0xAF))))
                        | ((one[i] == 0x81) & (two[i] == 0x9F))),
                       (0xE3, lambda i: (one[i] == 0x80) & (two[i] == 0x80))):
        at = np.flatnonzero(data == lead)
        if len(at):
            at = at[hits(at)]
            for i in range(2 if lead == 0xC2 else 3):
                blank[at + i] = True
    return blank


def pieces(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """White space with what follows it up to the next white space: hashes, byte edges, first piece of each text, bytes.

    A sign that closes a plain letter or digit starts a piece too. Pieces cover the texts without gaps, and upper
    case counts.
    """
    data, offsets = utf8(texts)
    blank = _blank(data)
    start = np.zeros(len(data) + 1, bool)
    start[1:-1] = (blank[1:] & ~blank[:-1]) | (_CLOSING[data[1:]] & _ALNUM[data[:-1]])
    start[offsets] = True
    edges = np.flatnonzero(start)
    return _between(_running(data, _RAW), edges[:-1], edges[1:]), edges, np.searchsorted(edges, offsets), data


def chained(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of ``length`` neighbouring hashes, in order; also across the ends of texts."""
    n = max(0, len(hashes) - length + 1)
    out = np.full(n, length, np.uint64)
    for i in range(length):
        out *= np.uint64(0xD6E8FEB86659FD93)
        out += hashes[i:i + n]
    return mix(out)


def rolled(hashes: np.ndarray, length: int) -> np.ndarray:
    """As ``chained``, with other values and a cost that does not grow with ``length``."""
    powers = _powers_up_to(len(hashes))
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * powers[0][:len(hashes)], out=sums[1:])
    starts = np.arange(max(0, len(hashes) - length + 1))
    return _between(sums, starts, starts + length)


def shingles(found: Words, length: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Texts and hashes of all runs of ``length`` words; a text with fewer words gives its whole sequence.

    The result is in the order of the texts. Repeated shingles are all there.
    """
    counts, owners = np.diff(found.first), found.owners()
    runs = chained(found.hashes, length)
    whole = (np.arange(len(runs)) + length) <= found.first[1:][owners[:len(runs)]]
    texts, hashes = [owners[:len(runs)][whole]], [runs[whole]]
    for short in range(1, length):
        few = np.flatnonzero(counts == short)
        if len(few):
            texts.append(few)
            hashes.append(chained(found.hashes, short)[found.first[few]])
    text, value = np.concatenate(texts), np.concatenate(hashes)
    order = np.argsort(text, kind="stable")
    return text[order], value[order]
