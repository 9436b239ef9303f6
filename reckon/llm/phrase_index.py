"""Find test passages in a corpus through a stored positional inverted index.

The index is a table of segments.  A segment covers about half a megabyte of documents and holds, for
each of their words, the ascending list of positions at which it stands.  Segments are built
where the documents are read, so nothing is shuffled, and they can be searched again for other
test sets.

A phrase is looked up in each segment from its rarest word on: that word's positions, moved back
by its offset in the phrase, are intersected with the moved position lists of the next rarer
words until none or only true occurrences are left.  Test items are broadcast in blocks of
bounded size.

Words are runs of a-z, 0-9 and non-ASCII characters after lower-casing A-Z, compared by 64-bit
hashes.  Null and empty texts have no words.  Documents are told apart by their place in the
index, so repeated and null ids are kept apart; further columns are ignored.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reckon.llm.bytewords import ALPHANUMERIC_LOWER, text_slices, word_hashes
from reckon.session import remove_scratch, scratch_dir, share_package
from reckon.sources.tables import read_table, with_row_key

#: Bytes of text in a segment: small enough that its lists are no large objects in executor memory.
SEGMENT_BYTES = 500_000
#: Words of test items that are broadcast at a time.
BLOCK_WORDS = 4_000_000
_INDEX = ("segment string, doc_ids array<long>, doc_words array<long>, "
          "terms binary, term_ends binary, positions binary")


def build_index(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write the positional index of all texts to the table ``path``."""

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_slices(batch.column(1), SEGMENT_BYTES):
                hashes, rows = word_hashes(data, offsets, ALPHANUMERIC_LOWER)
                counts = np.diff(rows)
                order = np.argsort(hashes, kind="stable")
                hashes = hashes[order]
                ends = np.flatnonzero(np.append(hashes[1:] != hashes[:-1], True)) + 1 if len(hashes) else order
                # One position is left free after each document, so that no phrase reaches over it.
                positions = order + np.repeat(np.arange(len(counts)), counts)[order]
                yield pa.RecordBatch.from_pydict({
                    "segment": [uuid.uuid4().hex], "doc_ids": [batch.column(0).slice(first, end - first)],
                    "doc_words": [counts], "terms": [hashes[ends - 1].tobytes()],
                    "term_ends": [ends.astype(np.uint32).tobytes()],
                    "positions": [positions.astype(np.uint32).tobytes()]},
                    schema=pa.schema([("segment", pa.string()), ("doc_ids", pa.list_(pa.int64())),
                                      ("doc_words", pa.list_(pa.int64())), ("terms", pa.binary()),
                                      ("term_ends", pa.binary()), ("positions", pa.binary())]))

    share_package(docs.sparkSession)
    (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
     .mapInArrow(segments, _INDEX).write.option("parquet.block.size", 32 << 20).parquet(path))


class Segment(NamedTuple):
    """Position lists of a segment; ``keys`` are all pairs of term number and position, ascending."""

    terms: np.ndarray
    ends: np.ndarray
    keys: np.ndarray
    doc_starts: np.ndarray

    @classmethod
    def load(cls, row: dict) -> "Segment":
        ends = np.frombuffer(row["term_ends"], np.uint32).astype(np.int64)
        counts = np.diff(ends, prepend=0)
        keys = np.repeat(np.arange(len(ends)) << 32, counts) + np.frombuffer(row["positions"], np.uint32)
        return cls(np.frombuffer(row["terms"], np.uint64), ends, keys,
                   np.concatenate([[0], np.cumsum(np.array(row["doc_words"], np.int64) + 1)]))

    def numbers(self, words: np.ndarray) -> np.ndarray:
        """Term numbers of words, -1 for those that the segment lacks."""
        if not len(self.terms):
            return np.full(len(words), -1)
        at = np.minimum(np.searchsorted(self.terms, words), len(self.terms) - 1)
        return np.where(self.terms[at] == words, at, -1)

    def postings(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All positions of each of ``terms``, with the index into ``terms`` they belong to."""
        first = np.where(terms > 0, self.ends[terms - 1], 0)
        counts = self.ends[terms] - first
        which = np.repeat(np.arange(len(terms)), counts)
        at = np.arange(len(which)) + np.repeat(first - (np.cumsum(counts) - counts), counts)
        return which, self.keys[at] & 0xFFFFFFFF

    def next_position(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """The first position of each term from the given one on, or a huge number."""
        wanted = (terms << 32) + np.maximum(positions, 0)
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        found = self.keys[at]
        return np.where((found >= wanted) & (found >> 32 == terms), found & 0xFFFFFFFF, 1 << 40)


def phrase_starts(segment: Segment, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Occurrences of phrases (rows of word hashes): phrase number and start position."""
    terms = segment.numbers(phrases.reshape(-1)).reshape(phrases.shape)
    alive = np.flatnonzero((terms >= 0).all(axis=1))
    if not len(alive):
        return alive, alive
    terms = terms[alive]
    frequency = segment.ends[terms] - np.where(terms > 0, segment.ends[terms - 1], 0)
    rarest_first = np.argsort(frequency, axis=1, kind="stable")
    rows = np.arange(len(terms))
    which, starts = segment.postings(terms[rows, rarest_first[:, 0]])
    starts = starts - rarest_first[which, 0]
    for step in range(1, phrases.shape[1]):
        offset = rarest_first[which, step]
        there = segment.next_position(terms[which, offset], starts + offset) == starts + offset
        which, starts = which[there & (starts >= 0)], starts[there & (starts >= 0)]
    return alive[which], starts


def near_starts(segment: Segment, phrases: np.ndarray, within: int) -> tuple[np.ndarray, np.ndarray]:
    """Places where all words of a phrase stand, in any order, among ``within`` words of one document.

    Returns the phrase number and the first position of each such stretch that begins with one
    of the phrase's words.
    """
    terms = segment.numbers(phrases.reshape(-1)).reshape(phrases.shape)
    alive = np.flatnonzero((terms >= 0).all(axis=1))
    if not len(alive):
        return alive, alive
    terms = terms[alive]
    found_phrases, found_starts = [], []
    for first in range(phrases.shape[1]):
        which, starts = segment.postings(terms[:, first])
        limit = segment.doc_starts[np.searchsorted(segment.doc_starts, starts, "right")] - 1
        limit = np.minimum(limit, starts + within)
        for step in range(phrases.shape[1]):
            there = segment.next_position(terms[which, step], starts) < limit
            which, starts, limit = which[there], starts[there], limit[there]
        found_phrases.append(which)
        found_starts.append(starts)
    both = np.unique(np.stack([np.concatenate(found_phrases), np.concatenate(found_starts)]), axis=1)
    return alive[both[0]], both[1]


def _merged(items: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Join overlapping and touching stretches of each item; all of an item have one length."""
    order = np.lexsort((starts, items))
    items, starts, ends = items[order], starts[order], ends[order]
    begins = np.ones(len(items), bool)
    begins[1:] = (items[1:] != items[:-1]) | (starts[1:] > ends[:-1])
    lasts = np.append(begins[1:], True)[:len(items)]
    return items[begins], starts[begins], ends[lasts]


def find_items(index: DataFrame, items: DataFrame, id_col: str = "item_id", text_col: str = "text",
               length: int = 13, within: int | None = None) -> DataFrame:
    """Stretches of documents that hold a window of ``length`` words of a test item.

    Items with fewer words, but not none, are one window.  With ``within`` the words of a window
    may stand in any order among so many words (a proximity match).  Returns segment,
    doc (place in the segment), item_id as text, and the stretch's first and end word.
    """
    spark = index.sparkSession
    share_package(spark)
    items = items.select(F.col(id_col).cast("string").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks, found = total // (4 * BLOCK_WORDS) + 1, None
    for block in range(blocks):
        own = items.where(F.expr(f"pmod(xxhash64(text), {blocks}) = {block}")).toArrow()
        shared = spark.sparkContext.broadcast([
            (own["id"].slice(first, end - first).to_pylist(), *word_hashes(data, offsets, ALPHANUMERIC_LOWER))
            for first, end, data, offsets in text_slices(own["text"])])
        part = index.drop("doc_ids").mapInArrow(
            _searcher(shared, length, within), "segment string, doc int, item_id string, first long, end long")
        found = part if found is None else found.union(part)
    return found


def _searcher(shared, length: int, within: int | None) -> Callable:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number in range(batch.num_rows):
                row = batch.slice(number, 1).to_pylist()[0]
                segment = Segment.load(row)
                for ids, words, rows in shared.value:
                    yield from _stretches(row["segment"], segment, ids, words, rows)

    def _stretches(name: str, segment: Segment, ids: list, words: np.ndarray, rows: np.ndarray) -> Iterator[pa.RecordBatch]:
        sizes = np.minimum(np.diff(rows), length)
        for size in np.unique(sizes[sizes > 0]).tolist():
            own = np.flatnonzero(sizes == size)
            windows = np.diff(rows)[own] - size + 1
            item = np.repeat(own, windows)
            at = np.arange(len(item)) + np.repeat(rows[own] - (np.cumsum(windows) - windows), windows)
            phrases = words[at[:, None] + np.arange(size)]
            which, starts = (near_starts(segment, phrases, within) if within else phrase_starts(segment, phrases))
            found, first, end = _merged(item[which], starts, starts + (within or size))
            if len(found):
                doc = np.searchsorted(segment.doc_starts, first, "right") - 1
                end = np.minimum(end, segment.doc_starts[doc + 1] - 1)
                yield pa.RecordBatch.from_pydict({
                    "segment": [name] * len(found), "doc": doc.astype(np.int32), "item_id": [ids[i] for i in found],
                    "first": first - segment.doc_starts[doc], "end": end - segment.doc_starts[doc]})
    return search


def contamination(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  item_id_col: str = "item_id", item_text_col: str = "text", length: int = 13,
                  index_path: str | None = None) -> DataFrame:
    """For every document, how many of its words stand inside passages of test items.

    Returns doc_id, n_words, n_hit, n_items, items_sha256 (of the sorted item ids, joined by
    commas) and contaminated, which is true from a twentieth of the words on.  The index is written
    to ``index_path``, by default a scratch folder, which the result still reads.
    """
    spark = docs.sparkSession
    path, hits_path = index_path or scratch_dir(spark, "phrase-index"), scratch_dir(spark, "phrase-hits")
    build_index(docs, path, id_col, text_col)
    index = spark.read.parquet(path)
    stretches = find_items(index, items, item_id_col, item_text_col, length)
    earlier = (Window.partitionBy("segment", "doc").orderBy("first", "end")
               .rowsBetween(Window.unboundedPreceding, -1))
    fresh = F.greatest(F.lit(0), F.col("end") - F.greatest("first", F.coalesce(F.max("end").over(earlier), F.lit(0))))
    (stretches.withColumn("fresh", fresh).groupBy("segment", "doc")
     .agg(F.sum("fresh").alias("n_hit"), F.array_sort(F.collect_set("item_id")).alias("items"))
     .write.parquet(hits_path))
    every = index.select("segment", F.posexplode(F.arrays_zip("doc_ids", "doc_words")).alias("doc", "of"))
    n_hit, items_found = F.coalesce("n_hit", F.lit(0)), F.coalesce("items", F.array().cast("array<string>"))
    return (every.join(spark.read.parquet(hits_path), ["segment", "doc"], "left")
            .select(F.col("of.doc_ids").alias(id_col), F.col("of.doc_words").alias("n_words"), n_hit.alias("n_hit"),
                    F.size(items_found).cast("long").alias("n_items"),
                    F.sha2(F.array_join(items_found, ",").cast("binary"), 256).alias("items_sha256"))
            .withColumn("contaminated", F.expr("n_hit > 0 and 20 * n_hit >= n_words")))


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge all documents by the passages they share with the benchmark."""
    return contamination(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def clean_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that are not contaminated by the benchmark, with all their columns.

    ``docs`` is as read from Parquet files.  Rows are judged on their own, also if they share an id or have none.
    """
    path, index_path = scratch_dir(spark, "contaminated"), scratch_dir(spark, "phrase-index")
    keyed = with_row_key(docs)
    found = contamination(keyed, read_table(spark, tables_dir, "benchmark"), "row_key", index_path=index_path)
    found.where("contaminated").select("row_key").write.parquet(path)
    remove_scratch(spark, index_path)
    return keyed.join(spark.read.parquet(path), "row_key", "left_anti").select(*docs.columns)
