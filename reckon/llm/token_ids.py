"""Encode texts to token ids and keep them in packed binary files.

Texts are range-partitioned by document id, so that the files of all tasks together hold the
documents in ascending order.  Each task encodes its texts, writes files of bounded size below
a shared folder and reports them; the report is the manifest, written as a table.  A task that
is run again writes new files, and only those that the finished task reported are ever read.

Encoding is byte-level BPE, which first splits a text wherever white space begins.  So the ids of
a text are those of its pieces, mostly a blank and the word after it, and each different piece is
encoded once for many texts.  Texts with white space outside ASCII are encoded whole.

Null and empty texts consist of the end id alone.  Null ids come first, and rows that share an
id are all written, next to each other.  An empty table gives a manifest without files.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reckon.llm import pfor
from reckon.llm.bytewords import SPACED, hash_spans, split_words, text_slices
from reckon.session import scratch_dir, share_package
from reckon.sources.tables import read_table

#: Ids and documents per file, some 100 MB, exceeded only by the slice of texts that reaches either.
FILE_IDS = 64_000_000
FILE_DOCUMENTS = 1_000_000
#: Most tasks that read files back; with more files, a task reads several.
READ_TASKS = 50_000
#: Ids of remembered pieces; beyond it a worker forgets them and starts anew.
REMEMBERED_IDS = 3_000_000
END_ID = 0
#: UTF-8 forms of the white space outside ASCII: first byte, then first and last remaining bytes.
_WIDE_BLANKS = [(0xC2, 0x85, 0x85), (0xC2, 0xA0, 0xA0), (0xE1, 0x9A80, 0x9A80), (0xE2, 0x8080, 0x808A),
                (0xE2, 0x80A8, 0x80A9), (0xE2, 0x80AF, 0x80AF), (0xE2, 0x819F, 0x819F), (0xE3, 0x8080, 0x8080)]


def _wide_blanks(data: np.ndarray) -> np.ndarray:
    """Byte positions of white space outside ASCII."""
    found = []
    for lead in (0xC2, 0xE1, 0xE2, 0xE3):
        at = np.flatnonzero(data == lead)
        rest = data[at + 1].astype(np.int64)
        if lead != 0xC2:
            rest = rest * 256 + data[at + 2]
        found += [at[(rest >= first) & (rest <= last)] for own, first, last in _WIDE_BLANKS if own == lead]
    return np.concatenate(found)


#: ASCII letters and digits, and ASCII punctuation other than the apostrophe of contractions.
_ALNUM = np.array([chr(i).isalnum() and i < 128 for i in range(256)])
_PUNCTUATION = np.array([32 < i < 127 and not _ALNUM[i] and i != 39 for i in range(256)])


class PieceEncoder:
    """Encodes slices of texts, remembering the ids of pieces seen before."""

    def __init__(self, tokenizer_file: str, end_id: int = END_ID):
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.encode_special_tokens = True
        self.end_id = end_id
        self._forget()

    def _forget(self) -> None:
        self.keys = np.empty(0, np.uint64)
        self.starts, self.lengths = np.empty(0, np.int64), np.empty(0, np.int64)
        self.pool = np.empty(0, np.uint32)

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, keys: np.ndarray, texts: list[str]) -> None:
        """Add the ids of new pieces to the pool; ``keys`` are ascending, as are all keys kept."""
        found = self._encode(texts)
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        starts = len(self.pool) + np.cumsum(lengths) - lengths
        at = np.searchsorted(self.keys, keys)
        self.keys, self.starts = np.insert(self.keys, at, keys), np.insert(self.starts, at, starts)
        self.lengths = np.insert(self.lengths, at, lengths)
        self.pool = np.append(self.pool, np.fromiter(chain.from_iterable(found), np.uint32, int(lengths.sum())))

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts of a slice in a row, each with its end id, and each text's length in ids."""
        ends, rows = _pieces(data, offsets)
        starts = np.append(0, ends)[:-1]
        different, first, which = np.unique(hash_spans(data, starts, ends, SPACED.fold),
                                            return_index=True, return_inverse=True)
        if len(self.pool) > REMEMBERED_IDS:
            self._forget()
        new = np.flatnonzero(~np.isin(different, self.keys, assume_unique=True))
        raw = data.tobytes()
        self._learn(different[new], [raw[start:end].decode("utf-8", "replace") for start, end in
                                     zip(starts[first[new]].tolist(), ends[first[new]].tolist())])
        places = np.searchsorted(self.keys, different)
        lengths = self.lengths[places][which]
        sums = np.append(0, np.cumsum(lengths))
        ids = self.pool[np.repeat(self.starts[places][which] - sums[:-1], lengths) + np.arange(sums[-1])]
        sizes = sums[rows[1:]] - sums[rows[:-1]] + 1
        is_end = np.zeros(len(ids) + len(sizes), bool)
        is_end[np.cumsum(sizes) - 1] = True
        out = np.full(len(is_end), self.end_id, np.uint32)
        out[~is_end] = ids
        whole = np.unique(np.searchsorted(offsets, _wide_blanks(data), "right") - 1)
        if len(whole):
            parts = np.split(out, np.cumsum(sizes)[:-1])
            for row, own in zip(whole, self._encode(
                    [raw[offsets[row]:offsets[row + 1]].decode("utf-8", "replace") for row in whole])):
                parts[row] = np.array([*own, self.end_id], np.uint32)
            out, sizes = np.concatenate(parts), np.array([len(x) for x in parts])
        return out, sizes


def _pieces(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ends of the pieces that texts can be encoded in, and where each text's pieces start and end.

    Pieces end where white space begins, and where punctuation follows an ASCII or Latin-1 letter
    or a digit.  The tokenizer splits at all these places, whatever stands around them.
    """
    cut = np.zeros(len(data) + 1, bool)
    cut[split_words(data, offsets, SPACED).ends] = True
    cut[offsets] = True
    at = np.flatnonzero(_PUNCTUATION[data[1:]] & ~_PUNCTUATION[data[:-1]]) + 1
    last, lead = data[at - 1], data[np.maximum(at - 2, 0)]
    latin = (lead == 0xC3) & (last >= 0x80) & (last != 0x97) & (last != 0xB7)
    cut[at[_ALNUM[last] | latin]] = True
    ends = np.flatnonzero(cut[1:]) + 1
    return ends, np.searchsorted(ends, offsets, "right")


@lru_cache(maxsize=1)
def _encoder(tokenizer_file: str, end_id: int) -> PieceEncoder:
    """One encoder for all tasks that a worker process runs."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return PieceEncoder(tokenizer_file, end_id)


def _qualified(spark: SparkSession, folder: str) -> str:
    """The URI at which Spark finds a folder, so that tasks open the same one."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path).toUri().toString()


def _file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a URI, and the path within it."""
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, id_col: str = "doc_id",
                      text_col: str = "text", end_id: int = END_ID) -> None:
    """Encode all texts into files below ``folder``, and write the manifest to ``folder/manifest``."""
    uri = _qualified(docs.sparkSession, folder)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task = _encoder(tokenizer_file, end_id), TaskContext.get().partitionId()
        system, root = _file_system(uri)
        number, name, writer = 0, "", None

        def finish() -> pa.RecordBatch:
            writer.finish()
            writer.file.close()
            return pa.RecordBatch.from_pylist([{"task": task, "number": number, "file": name, "ids": writer.ids}])

        for batch in batches:
            for first, end, data, offsets in text_slices(batch.column(1)):
                if writer is None:
                    name = f"ids-{task:06d}-{number:06d}-{uuid.uuid4().hex}.pfor"
                    system.create_dir(root, recursive=True)
                    writer = pfor.IdWriter(system.open_output_stream(f"{root}/{name}"))
                encoded, sizes = encoder.encode(data, offsets)
                writer.add(batch.column(0).slice(first, end - first).to_pylist(), sizes, encoded)
                if writer.ids >= FILE_IDS or writer.documents >= FILE_DOCUMENTS:
                    yield finish()
                    number, writer = number + 1, None
        if writer is not None:
            yield finish()

    share_package(docs.sparkSession)
    order = ["id", F.xxhash64("text")]
    (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
     .repartitionByRange(*order).sortWithinPartitions(*order)
     .mapInArrow(write, "task long, number long, file string, ids long")
     .write.parquet(os.path.join(folder, "manifest")))


def read_token_files(spark: SparkSession, folder: str, at_once: int = 2_000_000) -> DataFrame:
    """Read packed files back: doc_id, start (ids of all documents before it) and ids.

    ``ids`` holds unsigned 32-bit little-endian numbers.
    """
    share_package(spark)
    uri, manifest = _qualified(spark, folder), spark.read.parquet(os.path.join(folder, "manifest"))
    earlier = Window.orderBy("task", "number").rowsBetween(Window.unboundedPreceding, -1)
    files = manifest.select("file", F.coalesce(F.sum("ids").over(earlier), F.lit(0)).alias("start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = _file_system(uri)
        for row in (row for batch in batches for row in batch.to_pylist()):
            path = f"{root}/{row['file']}"
            with system.open_input_file(path) as file:
                footer = pfor.read_footer(file, file.size())
                ends = footer.doc_ends
                first = 0
                while first < len(ends):
                    begin = int(ends[first - 1]) if first else 0
                    end = max(first + 1, int(np.searchsorted(ends, begin + at_once, "right")))
                    ids = pfor.read_range(file, footer, begin, int(ends[end - 1]))
                    cuts = np.concatenate([[begin], ends[first:end]]) - begin
                    values = pa.Array.from_buffers(pa.large_binary(), end - first,
                                                   [None, pa.py_buffer(4 * cuts), pa.py_buffer(ids.tobytes())])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(footer.doc_ids[first:end], pa.int64(), mask=footer.is_null[first:end]),
                         pa.array(row["start"] + begin + cuts[:-1], pa.int64()), values.cast(pa.binary())],
                        ["doc_id", "start", "ids"])
                    first = end

    return (files.repartition(min(max(1, manifest.count()), READ_TASKS))
            .mapInArrow(read, "doc_id long, start long, ids binary"))


def encoded_corpus(spark: SparkSession, docs: DataFrame, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode ``docs`` into files in the shared folder and describe each document as read back.

    Returns doc_id, start, n_tokens (with the end id) and the checksum of its ids.
    """
    folder = scratch_dir(spark, "token-ids")
    tokenizer_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    write_token_files(docs, folder, os.path.join(tokenizer_dir, "byte_bpe_50k.json"))
    return read_token_files(spark, folder).select(
        "doc_id", "start", F.expr("octet_length(ids) div 4").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def document_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode the texts of all documents; see :func:`encoded_corpus`."""
    return encoded_corpus(spark, read_table(spark, tables_dir, "documents"), tables_dir)
