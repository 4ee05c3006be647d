"""Vectorised word spans and hashes over the UTF-8 bytes of many texts at once.

The functions work on a block of texts laid end to end in one byte array, with the
offsets of the texts in it, so that a task spends its time in NumPy and not in a loop
over words. Hashes are polynomials modulo 2**64 over random byte codes, finished by a
mixer, and depend only on the bytes hashed.
"""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20

_MULTIPLIER = 0x9E3779B97F4A7C15
_BASE = 0xD6E8FEB86659FD93
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


#: A 64-bit code for each byte value.
BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_MULTIPLIER))
#: The same with A-Z coded as a-z.
FOLDED_CODES = BYTE_CODES.copy()
FOLDED_CODES[65:91] = BYTE_CODES[97:123]


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the hash base and of its inverse."""
    out = []
    for base in (_BASE, _BASE_INVERSE):
        steps = np.full(n, base, np.uint64)
        steps[0] = 1
        out.append(np.multiply.accumulate(steps))
    return out[0], out[1]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    size = BLOCK_BYTES
    while size < n:
        size *= 2
    return _powers(size + 1)


def prefix_hash(data: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Running polynomial sums, one more than there are bytes; see ``span_hash``."""
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(codes[data] * powers(len(data))[0][: len(data)], out=out[1:])
    return out


def span_hash(prefix: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The hash of each byte span [start, end); equal bytes give equal hashes."""
    return mix((prefix[end] - prefix[start]) * powers(len(prefix))[1][start])


def release_memory() -> None:
    """Give back to the system what Arrow and the C library keep of memory already freed.

    Python workers outlive their tasks, so they would hold it while other steps run.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (trim := getattr(ctypes.CDLL(None), "malloc_trim", None)):
        trim(0)


def text_blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut an Arrow string or binary array into blocks of about ``limit`` bytes.

    Yields (first row, row after the last, bytes, offsets of each text in the bytes). A
    text longer than the limit is a block of its own; a null text has no bytes.

    After the last block, memory that is no longer used goes back to the system.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null(b"" if pa.types.is_binary(texts.type) or pa.types.is_large_binary(texts.type) else "")
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    if not len(texts):
        return
    _, raw, body = texts.buffers()
    offsets = np.frombuffer(raw, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(body, np.uint8) if body is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield row, stop, data[offsets[row] : offsets[stop]], offsets[row : stop + 1] - offsets[row]
        row = stop
    release_memory()


def word_spans(data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximal runs of word bytes that stay inside one text.

    Returns their starts, their ends, and for each text the number of words before it
    (one entry more than there are texts).
    """
    inside = is_word[data]
    full = offsets[:-1][np.diff(offsets) > 0]
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    starts[full] = inside[full]
    ends[:-1] &= ~inside[1:]
    if len(data):
        last = np.append(full[1:], len(data)) - 1
        ends[last] = inside[last]
    first = np.flatnonzero(starts)
    return first, np.flatnonzero(ends) + 1, np.searchsorted(first, offsets)


def gram_hash(words: np.ndarray, n: int) -> np.ndarray:
    """The hash of each run of n consecutive word hashes (none if there are fewer)."""
    count = len(words) - n + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total = words[:count].copy()
    for j in range(1, n):
        total *= np.uint64(_MULTIPLIER)
        total += words[j : j + count]
    return mix(total + np.uint64(n))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices start, start + 1, ... of every range, one after the other."""
    total = int(lengths.sum())
    if not total:
        return np.zeros(0, np.int64)
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(total)


def shingle_sets(words: np.ndarray, bounds: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-word shingles of each text, as sorted hashes and their offsets.

    ``bounds`` are the word counts before each text. A text with fewer words, but not
    none, has its whole word sequence as its one shingle.
    """
    counts = np.diff(bounds)
    sizes = np.where(counts >= n, counts - n + 1, np.minimum(counts, 1))
    offsets = np.concatenate(([0], np.cumsum(sizes)))
    out = np.empty(offsets[-1], np.uint64)
    long = counts >= n
    grams = gram_hash(words, n)
    out[ranges(offsets[:-1][long], sizes[long])] = grams[ranges(bounds[:-1][long], sizes[long])]
    for length in range(1, n):
        short = np.flatnonzero(counts == length)
        if len(short):
            out[offsets[short]] = gram_hash(words, length)[bounds[short]]
    for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        out[a:b].sort()
    keep = np.ones(len(out), bool)
    keep[1:] = out[1:] != out[:-1]
    keep[offsets[:-1][sizes > 0]] = True
    return out[keep], np.concatenate(([0], np.cumsum(keep)))[offsets]
