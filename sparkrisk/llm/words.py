"""Vectorised word scanning and hashing of Arrow text batches.

Spark hands tasks their texts as Arrow batches; these helpers split them into words and
hash words, shingles and byte windows with whole-array NumPy operations. Work goes in
chunks of about ``CHUNK_BYTES`` of text, so that the temporary arrays stay small whatever
the batch holds; a text longer than that forms a chunk of its own and is never cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 19

#: Bytes between words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = b" \t\n\x0b\x0c\r"

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)
_SHIFT_1, _SHIFT_2, _SHIFT_3 = np.uint64(30), np.uint64(27), np.uint64(31)
_NEXT_WORD = np.uint64(0xD6E8FEB86659FD93)


class Chunk(NamedTuple):
    """Texts ``first_row`` onwards as one byte array; text i is ``data[offsets[i]:offsets[i+1]]``."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Word i is ``data[starts[i]:ends[i]]`` of the chunk; text j has words ``bounds[j]`` to ``bounds[j+1]``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def chunks(texts: pa.Array | pa.ChunkedArray, limit: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """Split a text column into chunks of whole texts; a null counts as empty text."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks() if texts.num_chunks != 1 else texts.chunk(0)
    if not len(texts):
        return
    texts = pc.fill_null(texts, "") if texts.null_count else texts
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)
    offsets = offsets[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        part = offsets[first : last + 1]
        yield Chunk(first, data[part[0] : part[-1]], part - part[0])
        first = last


@lru_cache(maxsize=4)
def _is_space(spaces: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(spaces)] = True
    return table


def words(chunk: Chunk, spaces: bytes = SPACES) -> Words:
    """Maximal runs of bytes outside ``spaces``; no word crosses from one text to the next."""
    inside = ~_is_space(spaces)[chunk.data]
    size = len(inside)
    edges = chunk.offsets[:-1][np.diff(chunk.offsets) > 0]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    opens[edges] = inside[edges]
    closes = inside
    after = np.zeros(size, bool)
    after[:-1] = inside[1:]
    after[edges[1:] - 1] = False
    closes = closes & ~after
    starts = np.flatnonzero(opens)
    return Words(starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, chunk.offsets))


@lru_cache(maxsize=2)
def _byte_values(lower: bool) -> np.ndarray:
    values = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64) | np.uint64(1)
    if lower:
        values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    return values


_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2^64, grown to the longest chunk seen."""
    if len(_powers[0]) < size:
        length = max(size, 2 * CHUNK_BYTES)
        for i, base in enumerate((_BASE, _INVERSE)):
            factors = np.full(length, base, np.uint64)
            factors[0] = 1
            _powers[i] = np.multiply.accumulate(factors)
    return _powers[0], _powers[1]


def prefix_hashes(data: np.ndarray, lower: bool) -> np.ndarray:
    """Running polynomial hash: entry i covers ``data[:i]``. See ``span_hashes``."""
    power, _ = _power_tables(len(data) + 1)
    out = np.zeros(len(data) + 1, np.uint64)
    terms = _byte_values(lower)[data]
    terms *= power[: len(data)]
    np.cumsum(terms, out=out[1:])
    return out


def span_hashes(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the spans ``starts`` to ``ends``; equal bytes give equal hashes anywhere."""
    _, inverse = _power_tables(len(prefix))
    return mixed((prefix[ends] - prefix[starts]) * inverse[starts])


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word (a one-to-one mapping)."""
    values = (values ^ (values >> _SHIFT_1)) * _MIX_1
    values = (values ^ (values >> _SHIFT_2)) * _MIX_2
    return values ^ (values >> _SHIFT_3)


def word_hashes(chunk: Chunk, found: Words, lower: bool = True) -> np.ndarray:
    """64-bit hash of each word, with A-Z taken as a-z if ``lower``."""
    return span_hashes(prefix_hashes(chunk.data, lower), found.starts, found.ends)


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of the n words that start at each word, ignoring where texts end."""
    size = max(len(hashes) - n + 1, 0)
    out = hashes[:size].copy()
    for i in range(1, n):
        out *= _NEXT_WORD
        out += hashes[i : i + size]
    return mixed(out)


def texts_at(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """The texts of ``sizes`` bytes from ``starts`` on, as a string column."""
    ends = np.r_[0, np.cumsum(sizes)]
    if ends[-1] >= 1 << 31:
        raise ValueError("too much text for one batch")
    own = data[np.repeat(starts - ends[:-1], sizes) + np.arange(ends[-1])]
    return pa.Array.from_buffers(
        pa.string(), len(sizes), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(own)]
    )


def shingle_sets(chunk: Chunk, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-word shingles of each text, sorted by hash within a text.

    A text of fewer words than ``n``, but at least one, has its whole word sequence as its
    only shingle. Returns the hashes and, for text i, its range ``bounds[i]`` to ``bounds[i+1]``.
    """
    found = words(chunk)
    hashes = word_hashes(chunk, found)
    counts = np.diff(found.bounds)
    texts = np.repeat(np.arange(len(counts)), counts)
    grams = ngram_hashes(hashes, n)
    whole = texts[: len(grams)] == texts[n - 1 :] if len(grams) else np.zeros(0, bool)
    grams, owners = grams[whole], texts[: len(grams)][whole]
    short = np.flatnonzero((counts > 0) & (counts < n))
    if len(short):
        extra = np.empty(len(short), np.uint64)
        for i, text in enumerate(short):
            own = hashes[found.bounds[text] : found.bounds[text + 1]]
            extra[i] = ngram_hashes(own, len(own))[0] ^ np.uint64(len(own))
        grams, owners = np.concatenate([grams, extra]), np.concatenate([owners, short])
    order = np.lexsort((grams, owners))
    grams, owners = grams[order], owners[order]
    keep = np.ones(len(grams), bool)
    keep[1:] = (grams[1:] != grams[:-1]) | (owners[1:] != owners[:-1])
    return grams[keep], np.searchsorted(owners[keep], np.arange(len(counts) + 1))
