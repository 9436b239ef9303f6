"""Patched frame-of-reference packing of token ids, and the file layout built on it.

Ids are packed in blocks of :data:`BLOCK`.  A block stores its minimum, the differences to it in
a width that most of them fit, and the few larger ones as exceptions.

File::

    blocks   minimum u32, width u8, unused u8, exceptions u16,
             packed low bits, exception positions u16[], exception differences u32[]
    footer   documents u64, ids u64, blocks u64,
             document ids i64[] (with a null flag u8[]), end of each document in ids u64[],
             start of each block in bytes u64[]
    trailer  start of the footer u64, magic 8 bytes

With the block starts a reader can decode any range of ids alone.  All numbers are little-endian.
"""

from __future__ import annotations

from typing import BinaryIO, NamedTuple

import numpy as np

BLOCK = 1024
#: Share of a block's ids that the packed width must hold.
FITTING = 0.99
MAGIC = b"PFORIDS1"
_HEADER = np.dtype([("low", "<u4"), ("width", "u1"), ("unused", "u1"), ("exceptions", "<u2")])
_AT_ONCE = 512


def _packed_bits(values: np.ndarray, width: int) -> np.ndarray:
    """The low ``width`` bits of each value of each row, packed."""
    bits = np.unpackbits(np.ascontiguousarray(values, "<u4").view(np.uint8).reshape(*values.shape, 4), axis=2,
                         bitorder="little", count=width)
    return np.packbits(bits.reshape(len(values), -1), axis=1, bitorder="little")


def _unpacked_bits(packed: np.ndarray, width: int) -> np.ndarray:
    bits = np.zeros((len(packed), BLOCK, 32), np.uint8)
    bits[:, :, :width] = np.unpackbits(packed, axis=1, bitorder="little").reshape(len(packed), BLOCK, width)
    return np.packbits(bits, axis=2, bitorder="little").view("<u4")[:, :, 0]


def pack_blocks(ids: np.ndarray) -> list[bytes]:
    """Encode ids block by block; the last block is filled up with its first id."""
    out: list[bytes] = []
    for first in range(0, len(ids), BLOCK * _AT_ONCE):
        part = np.asarray(ids[first:first + BLOCK * _AT_ONCE], "<u4")
        if len(part) % BLOCK:
            part = np.append(part, np.full(-len(part) % BLOCK, part[len(part) // BLOCK * BLOCK], "<u4"))
        rows = part.reshape(-1, BLOCK)
        low = rows.min(axis=1)
        above = rows - low[:, None]
        at = int(np.ceil(BLOCK * FITTING)) - 1
        widths = np.ceil(np.log2(np.partition(above, at, axis=1)[:, at].astype(np.float64) + 1)).astype(np.int64)
        larger = (above.astype(np.uint64) >> widths.astype(np.uint64)[:, None]) > 0
        heads = np.zeros(len(rows), _HEADER)
        heads["low"], heads["width"], heads["exceptions"] = low, widths, larger.sum(axis=1)
        packed: list[bytes] = [b""] * len(rows)
        for width in np.unique(widths[widths > 0]).tolist():
            own = np.flatnonzero(widths == width)
            for row, data in zip(own.tolist(), _packed_bits(above[own], width)):
                packed[row] = data.tobytes()
        for row, data in enumerate(packed):
            where = np.flatnonzero(larger[row]) if heads["exceptions"][row] else np.empty(0, np.int64)
            out.append(heads[row].tobytes() + data + where.astype("<u2").tobytes() + above[row, where].tobytes())
    return out


def unpack_blocks(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Decode the blocks that begin at the byte positions ``starts`` of ``data``."""
    out = np.empty((len(starts), BLOCK), "<u4")
    heads = data[starts[:, None] + np.arange(_HEADER.itemsize)].view(_HEADER)[:, 0]
    for width in np.unique(heads["width"]).tolist():
        own = np.flatnonzero(heads["width"] == width)
        for some in np.array_split(own, len(own) // _AT_ONCE + 1):
            packed = data[starts[some, None] + _HEADER.itemsize + np.arange(BLOCK * width // 8)]
            out[some] = _unpacked_bits(packed, width) if width else 0
    for row in np.flatnonzero(heads["exceptions"]).tolist():
        count, width = int(heads["exceptions"][row]), int(heads["width"][row])
        at = int(starts[row]) + _HEADER.itemsize + BLOCK * width // 8
        where = np.frombuffer(data[at:at + 2 * count].tobytes(), "<u2")
        out[row, where] = np.frombuffer(data[at + 2 * count:at + 6 * count].tobytes(), "<u4")
    return (out + heads["low"][:, None]).reshape(-1)


class IdWriter:
    """Writes one file as its ids come in, keeping only an unfinished block and the footer in memory."""

    def __init__(self, file: BinaryIO):
        self.file, self.ids, self.documents = file, 0, 0
        self._rest = np.empty(0, np.uint32)
        self._doc_ids, self._is_null, self._ends, self._sizes = [], [], [], [np.array([len(MAGIC)])]
        file.write(MAGIC)

    def add(self, doc_ids: list[int | None], lengths: np.ndarray, ids: np.ndarray) -> None:
        """Append documents; ``lengths`` says how many of ``ids`` each has."""
        self._doc_ids.append(np.array([x or 0 for x in doc_ids], "<i8"))
        self._is_null.append(np.array([x is None for x in doc_ids], "u1"))
        self._ends.append(self.ids + np.cumsum(lengths, dtype=np.int64))
        self.documents, self.ids = self.documents + len(doc_ids), self.ids + len(ids)
        ids = np.concatenate([self._rest, ids])
        whole = len(ids) // BLOCK * BLOCK
        self._write(ids[:whole])
        self._rest = ids[whole:].copy()

    def _write(self, ids: np.ndarray) -> None:
        blocks = pack_blocks(ids)
        self._sizes.append(np.array([len(x) for x in blocks], np.int64))
        self.file.write(b"".join(blocks))

    def finish(self) -> None:
        """Write the last block and the footer; the file stays open."""
        self._write(self._rest)
        starts = np.cumsum(np.concatenate(self._sizes))
        self.file.write(np.array([self.documents, self.ids, len(starts) - 1], "<u8").tobytes())
        for parts, kind in ((self._doc_ids, "<i8"), (self._is_null, "u1"), (self._ends, "<u8"), ([starts[:-1]], "<u8")):
            for part in parts:
                self.file.write(part.astype(kind).tobytes())
        self.file.write(np.array([starts[-1]], "<u8").tobytes() + MAGIC)


class Footer(NamedTuple):
    """What a file says about its documents and blocks; ``block_starts`` ends with the footer's start."""

    doc_ids: np.ndarray
    is_null: np.ndarray
    doc_ends: np.ndarray
    block_starts: np.ndarray


def read_footer(file, size: int) -> Footer:
    """Read the footer of a file of ``size`` bytes through ``file.read_at(count, position)``."""
    tail = bytes(file.read_at(16, size - 16))
    if tail[8:] != MAGIC:
        raise ValueError("not a file of packed token ids")
    start = int.from_bytes(tail[:8], "little")
    data = bytes(file.read_at(size - 16 - start, start))
    docs, _, blocks = (int(x) for x in np.frombuffer(data, "<u8", 3))
    return Footer(np.frombuffer(data, "<i8", docs, 24), np.frombuffer(data, "u1", docs, 24 + 8 * docs).astype(bool),
                  np.frombuffer(data, "<u8", docs, 24 + 9 * docs).astype(np.int64),
                  np.append(np.frombuffer(data, "<u8", blocks, 24 + 17 * docs).astype(np.int64), start))


def read_range(file, footer: Footer, first: int, end: int) -> np.ndarray:
    """The ids at positions ``first`` to ``end`` of a file, reading only their blocks."""
    if end <= first:
        return np.empty(0, "<u4")
    blocks = footer.block_starts[first // BLOCK:(end - 1) // BLOCK + 2]
    data = np.frombuffer(file.read_at(int(blocks[-1] - blocks[0]), int(blocks[0])), np.uint8)
    ids = unpack_blocks(data, blocks[:-1] - blocks[0])
    return ids[first % BLOCK:first % BLOCK + end - first]
