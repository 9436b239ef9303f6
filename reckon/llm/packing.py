"""Pack documents into as few token sequences of a fixed length as possible.

Texts are encoded once and written as pieces: a document that fits a sequence is one piece, and a
longer one is cut into pieces of full length, of which the first may be shorter.  Which lengths
share a sequence is decided by bin completion (see :mod:`reckon.llm.bins`) over the number of pieces
of each length.  That table has one row per possible length, however many documents there are.
Pieces of one length are interchangeable, so each takes the place that its rank among them has in
the packing.  Ranks come from running counts within each task and sums over the tasks before it,
so no length gathers in one task.

Null and empty texts consist of the end id alone.  Rows that share an id, or have none, are packed
on their own.  An empty table gives an empty result, and further columns are ignored.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reckon.llm import bins
from reckon.llm.bytewords import text_slices
from reckon.llm.token_ids import PieceEncoder
from reckon.session import scratch_dir, share_package
from reckon.sources.tables import read_table

#: Ids of a sequence.
CAPACITY = 1024
END_ID = 2
PIECE_SCHEMA = "id long, piece int, start long, length int, ids binary, task int, place long"


@lru_cache(maxsize=1)
def _encoder(tokenizer_file: str, end_id: int) -> PieceEncoder:
    """One encoder for all tasks that a worker process runs."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return PieceEncoder(tokenizer_file, end_id)


def places_among_equals(lengths: np.ndarray, seen: np.ndarray) -> np.ndarray:
    """Each value's rank among equal ones, after those that ``seen`` counts; adds them to ``seen``."""
    order = np.argsort(lengths, kind="stable")
    counts = np.bincount(lengths, minlength=len(seen))
    places = np.empty(len(lengths), np.int64)
    places[order] = np.arange(len(lengths)) - np.repeat(np.cumsum(counts) - counts, counts)
    places += seen[lengths]
    seen += counts
    return places


def text_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, end_id: int = END_ID,
                id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode all texts and cut them into pieces of at most ``capacity`` ids.

    Returns id, piece, start (the document's ids before it), length, ids (unsigned 32-bit
    little-endian numbers), and place: its rank among the pieces of its length in its ``task``.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task = _encoder(tokenizer_file, end_id), TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, np.int64)
        for batch in batches:
            for first, end, data, offsets in text_slices(batch.column(1)):
                ids, sizes = encoder.encode(data, offsets)
                number = -(-sizes // capacity)
                doc = np.repeat(np.arange(len(sizes)), number)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(number) - number, number)
                short = (sizes - (number - 1) * capacity)[doc]
                start = np.where(piece > 0, short + (piece - 1) * capacity, 0)
                length = np.where(piece > 0, capacity, short)
                cuts = 4 * np.append(0, np.cumsum(length))
                values = pa.Array.from_buffers(pa.large_binary(), len(doc),
                                               [None, pa.py_buffer(cuts), pa.py_buffer(ids.astype("<u4").tobytes())])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, end - first).take(pa.array(doc)), pa.array(piece, pa.int32()),
                     pa.array(start, pa.int64()), pa.array(length, pa.int32()), values.cast(pa.binary()),
                     pa.array(np.full(len(doc), task), pa.int32()), pa.array(places_among_equals(length, seen))],
                    ["id", "piece", "start", "length", "ids", "task", "place"])

    share_package(docs.sparkSession)
    return docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(cut, PIECE_SCHEMA)


class Places:
    """Where the pieces of each length stand in a packing, by their rank among them."""

    _RANKS = 1 << 48

    def __init__(self, packing: list[bins.Filling], capacity: int):
        taken, sequence, rows = [0] * (capacity + 1), 0, []
        for filling, times in packing:
            offset = 0
            for length in filling:
                rows.append((length * self._RANKS + taken[length], sequence, offset))
                taken[length] += times
                offset += length
            sequence += times
        self.first, self.sequence, self.offset = np.array(sorted(rows), np.int64).reshape(-1, 3).T

    def of(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence number and offset of pieces."""
        key = length.astype(np.int64) * self._RANKS + rank
        at = np.searchsorted(self.first, key, "right") - 1
        return self.sequence[at] + key - self.first[at], self.offset[at]


def packed_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, end_id: int = END_ID,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pieces of all documents with the sequence that each belongs to and its offset there.

    Returns id, piece, start, length, ids, sequence_id and offset.  Sequences have no gaps.
    """
    spark, path = docs.sparkSession, scratch_dir(docs.sparkSession, "sequence-pieces")
    (text_pieces(docs, tokenizer_file, capacity, end_id, id_col, text_col)
     .write.option("compression", "zstd").parquet(path))
    pieces = spark.read.parquet(path)
    held = pieces.groupBy("task", "length").agg(F.count("*").alias("held"))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = held.select("task", "length", F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("before"))

    counts = np.zeros(capacity + 1, np.int64)
    for row in held.groupBy("length").agg(F.sum("held").alias("held")).collect():  # at most ``capacity`` rows
        counts[row["length"]] = row["held"]
    places = Places(bins.pack(counts, capacity), capacity)

    @F.pandas_udf("sequence_id long, offset int")
    def placed(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        sequence, offset = places.of(length.to_numpy(), rank.to_numpy())
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    return (pieces.join(before, ["task", "length"])
            .withColumn("placed", placed("length", F.col("place") + F.col("before")))
            .select(F.col("id").alias(id_col), "piece", "start", "length", "ids", "placed.sequence_id", "placed.offset"))


def packed_sequences(pieces: DataFrame) -> DataFrame:
    """The sequences themselves, as sequence_id and ids, from the result of :func:`packed_pieces`."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return (pieces.groupBy("sequence_id").agg(parts.alias("parts"))
            .select("sequence_id", F.aggregate("parts", F.lit(b""), lambda all_, part: F.concat(all_, part["ids"])).alias("ids")))


def document_packing(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Place of every piece of all documents in the packed sequences, with the checksum of its ids."""
    tokenizer_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    pieces = packed_pieces(read_table(spark, tables_dir, "documents"), os.path.join(tokenizer_dir, "byte_bpe_50k.json"))
    return pieces.select("doc_id", "piece", "start", F.col("length").cast("long").alias("length"),
                         F.crc32("ids").alias("ids_crc32"), "sequence_id", F.col("offset").cast("long").alias("offset"))
