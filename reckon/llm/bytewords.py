"""Vectorised word splitting and hashing of Arrow text columns.

Texts are handled as the UTF-8 bytes that Arrow already holds.  A 256-entry table says
which bytes belong to words and how they are folded, so splitting, lower-casing and hashing
run as a few numpy passes over all texts of a slice, with no Python loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes of text handled at a time; one longer text is a slice of its own.
SLICE_BYTES = 2_000_000
_PIECE = 1 << 18
_BASE = 0x9E3779B97F4A7C15 | 1
_MIX = np.uint64(0xBF58476D1CE4E5B9)


class Alphabet(NamedTuple):
    """``word`` marks the bytes that words are made of; ``fold`` maps each byte before hashing."""

    word: np.ndarray
    fold: np.ndarray


def _alphabet(separators: list[tuple[int, int]], lower: bool) -> Alphabet:
    word = np.ones(256, bool)
    for first, last in separators:
        word[first:last + 1] = False
    fold = np.arange(256)
    if lower:
        fold[65:91] += 32
    return Alphabet(word, fold)


_BLANKS = [(0x20, 0x20), (0x09, 0x0D)]
#: Words between ASCII white space, as written and with A-Z lower-cased.
SPACED = _alphabet(_BLANKS, lower=False)
SPACED_LOWER = _alphabet(_BLANKS, lower=True)
#: Runs of a-z, 0-9 and non-ASCII characters, A-Z lower-cased first.
ALPHANUMERIC_LOWER = _alphabet([(0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F)], lower=True)
#: Runs of a-z and non-ASCII characters.
LETTERS_LOWER = _alphabet([(0x00, 0x40), (0x5B, 0x60), (0x7B, 0x7F)], lower=True)


class Words(NamedTuple):
    """Words of a slice of texts in order; ``rows[i]:rows[i + 1]`` are those of text ``i``."""

    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a text column into slices of about ``limit`` bytes.

    Yields first row, end row, the bytes, and the byte offset of each row and of the end.
    Nulls count as empty texts.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    offsets = np.frombuffer(offsets, kind)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    first = 0
    while first < len(texts):
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield first, end, data[offsets[first]:offsets[end]], offsets[first:end + 1] - offsets[first]
        first = end
    # Workers live on between tasks; what a batch took goes back to the system.
    pa.default_memory_pool().release_unused()


def split_words(data: np.ndarray, offsets: np.ndarray, alphabet: Alphabet) -> Words:
    """Byte positions of all words; a word never reaches over the end of its text."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = alphabet.word[data]
    before, after = inside[:-2].copy(), inside[2:].copy()
    edges = offsets[offsets < len(data)]
    before[edges] = False
    after[edges[edges > 0] - 1] = False
    starts = np.flatnonzero(inside[1:-1] & ~before)
    ends = np.flatnonzero(inside[1:-1] & ~after) + 1
    return Words(np.searchsorted(starts, offsets), starts, ends)


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, np.uint64)
    out[0] = 1
    return np.cumprod(out)


_tables: dict[str, np.ndarray] = {}


def power_tables(count: int) -> tuple[np.ndarray, np.ndarray]:
    """The first powers of the hash's base and of its inverse, modulo 2 ** 64."""
    if len(_tables.get("up", ())) < count:
        _tables["up"] = _powers(_BASE, count)
        _tables["down"] = _powers(pow(_BASE, -1, 1 << 64), count)
    return _tables["up"], _tables["down"]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all of them."""
    values = (values ^ (values >> np.uint64(30))) * _MIX
    return values ^ (values >> np.uint64(31))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span, after folding; spans are in order and do not overlap."""
    values, out = BYTE_VALUES[fold], np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        origin = int(starts[first])
        end = max(first + 1, int(np.searchsorted(ends, origin + _PIECE, "right")))
        piece = values[data[origin:ends[end - 1]]]
        up, down = power_tables(max(_PIECE, len(piece)) + 1)
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(piece * up[:len(piece)], out=sums[1:])
        at = starts[first:end] - origin
        out[first:end] = (sums[ends[first:end] - origin] - sums[at]) * down[at]
        first = end
    return mix(out)


def word_hashes(data: np.ndarray, offsets: np.ndarray, alphabet: Alphabet) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and where each text's words start and end among them."""
    words = split_words(data, offsets, alphabet)
    return hash_spans(data, words.starts, words.ends, alphabet.fold), words.rows


def row_sums(values: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Sum of ``values`` for each text, 0 for a text without any."""
    sums = np.concatenate([[0], np.cumsum(values)])
    return sums[rows[1:]] - sums[rows[:-1]]
