"""Ranked search over a bit-sliced signature index, with exact scores.

The index holds documents in segments.  Every document has a Bloom signature of its terms, and the
signatures of documents of like size stand side by side as columns of a bit matrix.  So one row
of bits (a slice) says for many documents at once whether they may hold a term, and a term's rows
combined by *and* never miss one.  Terms that occur several times are entered again for higher
counts.  The weights of a query's terms, summed over these rows, thus bound every document's score
from above.  Only documents whose bound reaches the lowest score among the best found so far are
scored exactly, from the term counts that the index also keeps.  No document is left out otherwise.

Scores are those of BM25 in whole numbers (k = 1.2, b = 0.25), so ties are real and do not depend on
the order of summation.  Terms are runs of ASCII letters and digits and of characters outside
ASCII, with only A-Z lower-cased, and are compared by 64-bit hashes.

Null and empty texts hold no terms and are never found, and a query without terms finds nothing.
Rows that share an id count as documents of their own, null ids come last among equal scores, and
rows of queries that share an id are answered each.  An empty table gives an empty result.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from reckon.llm.bytewords import ALPHANUMERIC_LOWER, mix, text_slices, word_hashes
from reckon.llm.ranking import first_rows
from reckon.session import scratch_dir, share_package
from reckon.sources.tables import read_table

#: Least and most occurrences of a term that an entry of each level stands for.
LEVELS = [(1, 1), (2, 2), (3, 4), (5, 8), (9, None)]
#: Bits of a signature for each entry, at least, and bits set by an entry.
ENTRY_BITS, PROBES = 12, 5
#: Documents side by side in one bit matrix.
GROUP_DOCS = 512
#: Distinct query terms that are looked up together, and bytes of query texts in one pass over the index.
PART_TERMS, BLOCK_BYTES = 8_192, 8_000_000
#: Documents scored exactly at a time.
PAIRS = 20_000

INDEX_SCHEMA = ("segment string, doc_ids array<long>, doc_words binary, held long, words long, terms binary, term_docs binary, "
                "starts binary, term binary, times binary, widths binary, sizes binary, members binary, bits binary")


def _probes(terms: np.ndarray, level: int) -> np.ndarray:
    """Hashes that say which bits an entry sets, one row per term."""
    return mix(terms[:, None] + np.arange(1, PROBES + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
               + np.uint64(level << 40))


def _signatures(doc: np.ndarray, terms: np.ndarray, times: np.ndarray, docs: int) -> dict[str, np.ndarray]:
    """Bit matrices of documents, grouped by the width that their number of entries needs."""
    level, entry = np.nonzero(times[None, :] >= np.array([least for least, _ in LEVELS])[:, None])
    entries = np.bincount(doc[entry], minlength=docs)
    width = 1 << np.ceil(np.log2(np.maximum(entries * ENTRY_BITS, 64))).astype(np.int64)
    members = np.argsort(width, kind="stable")
    place = np.empty(docs, np.int64)
    place[members] = np.arange(docs)
    hashes = np.concatenate([_probes(terms[entry[level == i]], i) for i in range(len(LEVELS))])
    at = place[doc[entry]]
    order = np.argsort(at, kind="stable")
    hashes, at = hashes[order], at[order]
    widths, sizes, bits, first = [], [], [], 0
    while first < docs:
        own = int(width[members[first]])
        end = min(first + GROUP_DOCS, int(np.searchsorted(width[members], own, "right")))
        columns = -(-(end - first) // 8) * 8
        matrix = np.zeros(own * columns, bool)
        held = slice(*np.searchsorted(at, [first, end]))
        matrix[((hashes[held] & np.uint64(own - 1)).astype(np.int64) * columns + (at[held] - first)[:, None]).ravel()] = True
        widths.append(own)
        sizes.append(end - first)
        bits.append(np.packbits(matrix))
        first = end
    return {"widths": np.array(widths), "sizes": np.array(sizes), "members": members.astype(np.int32), "bits": np.concatenate(bits)}


def _segment(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """Term counts and signatures of a slice of texts."""
    hashes, rows = word_hashes(data, offsets, ALPHANUMERIC_LOWER)
    doc_words, docs = np.diff(rows), len(rows) - 1
    terms, term = np.unique(hashes, return_inverse=True)
    held, times = np.unique(np.repeat(np.arange(docs), doc_words) * max(1, len(terms)) + term, return_counts=True)
    doc, term = np.divmod(held, max(1, len(terms)))
    return {"doc_words": doc_words, "terms": terms, "term_docs": np.bincount(term, minlength=len(terms)).astype(np.int32),
            "starts": np.searchsorted(doc, np.arange(docs + 1)), "term": term.astype(np.uint32), "times": times.astype(np.uint32),
            **_signatures(doc, terms[term], times, docs)}


def build_index(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write the index of all documents to ``path``."""
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_slices(batch.column(1)):
                parts = _segment(data, offsets)
                row = {"segment": uuid.uuid4().hex, "doc_ids": batch.column(0).slice(first, end - first).to_pylist(),
                       "held": int((parts["doc_words"] > 0).sum()), "words": int(parts["doc_words"].sum()),
                       **{name: values.tobytes() for name, values in parts.items()}}
                yield pa.RecordBatch.from_pylist([row], _ARROW_INDEX)

    share_package(docs.sparkSession)
    (docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(index, INDEX_SCHEMA)
     .write.option("compression", "zstd").parquet(path))


_KINDS = {"string": pa.string(), "array<long>": pa.list_(pa.int64()), "binary": pa.binary(), "long": pa.int64()}
_ARROW_INDEX = pa.schema([(name, _KINDS[kind]) for name, kind in (column.split() for column in INDEX_SCHEMA.split(", "))])


class Queries(NamedTuple):
    """Some queries: their different terms, and each query's terms with weights, by query."""

    ids: pa.Array
    numbers: np.ndarray
    terms: np.ndarray
    query: np.ndarray
    term: np.ndarray
    weight: np.ndarray
    rows: np.ndarray

    @classmethod
    def of(cls, ids: pa.Array, numbers: np.ndarray, hashes: np.ndarray, rows: np.ndarray) -> Queries:
        terms, term = np.unique(hashes, return_inverse=True)
        query = np.repeat(np.arange(len(ids)), np.diff(rows))
        held, times = np.unique(query * max(1, len(terms)) + term, return_counts=True)
        query, term = np.divmod(held, max(1, len(terms)))
        return cls(ids, numbers, terms, query, term, times, np.searchsorted(query, np.arange(len(ids) + 1)))


def _parsed(block: pa.Table, block_number: int) -> Iterator[Queries]:
    """Queries of a block, a limited number of terms at a time."""
    done = 0
    for first, end, data, offsets in text_slices(block["text"]):
        hashes, rows = word_hashes(data, offsets, ALPHANUMERIC_LOWER)
        ids = block["id"].slice(first, end - first).combine_chunks()
        at = 0
        while at < len(ids):
            to = max(at + 1, int(np.searchsorted(rows, rows[at] + PART_TERMS, "right")) - 1)
            numbers = (block_number << 32) + done + np.arange(at, to)
            yield Queries.of(ids.slice(at, to - at), numbers, hashes[rows[at]:rows[to]], rows[at:to + 1] - rows[at])
            at = to
        done += len(ids)


class Best:
    """The best documents found for each query so far, and the score that a further one must reach."""

    def __init__(self, queries: int, most: int):
        self.most, self.needed = most, np.ones(queries, np.int64)
        self.rows = np.empty((4, 0), np.int64)

    def add(self, query: np.ndarray, score: np.ndarray, no_id: np.ndarray, doc_id: np.ndarray) -> None:
        good = score >= self.needed[query]
        rows = np.concatenate([self.rows, np.array([query, -score, no_id, doc_id])[:, good]], axis=1)
        rows = rows[:, np.lexsort(rows[::-1])]
        rank = np.arange(rows.shape[1]) - np.searchsorted(rows[0], rows[0])
        self.rows = rows[:, rank < self.most]
        last = rows[:, rank == self.most - 1]
        self.needed[last[0]] = -last[1]


class Segment:
    """A segment of the index, read to be searched."""

    def __init__(self, row: dict, documents: int, words: int):
        def array(name: str, kind: type) -> np.ndarray:
            return np.frombuffer(row[name], kind)

        self.no_id = np.array([x is None for x in row["doc_ids"]], np.int64)
        self.doc_ids = np.array([x or 0 for x in row["doc_ids"]], np.int64)
        self.terms, self.times = array("terms", np.uint64), array("times", np.uint32).astype(np.int64)
        starts = array("starts", np.int64)
        self.held = np.repeat(np.arange(len(self.doc_ids)), np.diff(starts)) * max(1, len(self.terms)) + array("term", np.uint32)
        self.norm = 100 - 25 + 25 * array("doc_words", np.int64) * documents // max(1, words)
        self.members, self.groups = array("members", np.int32), []
        bits, first, at = array("bits", np.uint8), 0, 0
        for width, size in zip(array("widths", np.int64).tolist(), array("sizes", np.int64).tolist()):
            end = at + width * -(-size // 8)
            self.groups.append((self.members[first:first + size], bits[at:end].reshape(width, -1)))
            first, at = first + size, end

    def gain(self, times: np.ndarray | int, docs: np.ndarray) -> np.ndarray:
        """What a term that occurs so often adds to a document's score, per unit of weight."""
        return 1_000_000_000 * times // (1000 * times + 12 * self.norm[docs])

    def scores(self, queries: Queries, query: np.ndarray, doc: np.ndarray) -> np.ndarray:
        """Exact scores of pairs of a query and a document."""
        number = np.diff(queries.rows)[query]
        ends = np.cumsum(number)
        at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(queries.rows[query] - (ends - number), number)
        place = np.minimum(np.searchsorted(self.terms, queries.terms), len(self.terms) - 1)
        known = self.terms[place] == queries.terms
        term, doc = queries.term[at], np.repeat(doc, number)
        key = doc * len(self.terms) + place[term]
        found = np.minimum(np.searchsorted(self.held, key), len(self.held) - 1)
        times = np.where(known[term] & (self.held[found] == key), self.times[found], 0)
        sums = np.append(0, np.cumsum(queries.weight[at] * self.gain(times, doc)))
        return sums[ends] - sums[ends - number]


def _bounds(segment: Segment, docs: np.ndarray, bits: np.ndarray, queries: Queries, probes: list[np.ndarray]) -> np.ndarray:
    """Upper bounds of the scores of a group's documents, one row per query."""
    bounds, before = np.zeros((len(queries.ids), len(docs)), np.int64), 0
    for (_, most), hashes in zip(LEVELS, probes):
        slices = bits[(hashes & np.uint64(len(bits) - 1)).astype(np.int64)]
        present = np.bitwise_and.reduce(slices, axis=1)
        own = np.flatnonzero(present.any(axis=1)[queries.term])
        if not len(own):
            break
        held = np.unpackbits(present, axis=1, count=len(docs))[queries.term[own]]
        query, first = np.unique(queries.query[own], return_index=True)
        gain = segment.gain(most, docs) if most else np.full(len(docs), 1_000_000)
        sums = np.add.reduceat(held * queries.weight[own, None], first, axis=0)
        bounds[query] += sums * (gain - before)
        before = gain
    return bounds


def _search_segment(segment: Segment, queries: Queries, probes: list[np.ndarray], best: Best) -> None:
    """Bring the best documents up to date with those of a segment."""
    if not len(segment.terms) or not len(queries.terms):
        return
    for docs, bits in segment.groups:
        bounds = _bounds(segment, docs, bits, queries, probes)
        # Those with the highest bounds first: their scores rule out most of the others.
        if len(docs) > best.most:
            high = np.partition(bounds, len(docs) - best.most, axis=1)[:, len(docs) - best.most, None]
        else:
            high = np.zeros((len(bounds), 1), np.int64)
        for promising in (True, False):
            query, doc = np.nonzero((bounds >= best.needed[:, None]) & ((bounds > high) == promising))
            for first in range(0, len(query), PAIRS):
                own, at = query[first:first + PAIRS], docs[doc[first:first + PAIRS]]
                still = bounds[own, doc[first:first + PAIRS]] >= best.needed[own]
                own, at = own[still], at[still]
                best.add(own, segment.scores(queries, own, at), segment.no_id[at], segment.doc_ids[at])


def _searcher(shared, most: int, documents: int, words: int) -> Callable:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = shared.value
        probes = [[_probes(queries.terms, level) for level in range(len(LEVELS))] for queries in parts]
        found = [Best(len(queries.ids), most) for queries in parts]
        for batch in batches:
            for number in range(batch.num_rows):
                segment = Segment(batch.slice(number, 1).to_pylist()[0], documents, words)
                for queries, hashes, best in zip(parts, probes, found):
                    _search_segment(segment, queries, hashes, best)
        for queries, best in zip(parts, found):
            query, score, no_id, doc_id = best.rows
            yield pa.RecordBatch.from_arrays(
                [pa.array(queries.numbers[query]), queries.ids.take(pa.array(query)), pa.array(doc_id, mask=no_id > 0), pa.array(-score)],
                ["query", "id", "doc_id", "score"])
    return search


def _document_counts(index: DataFrame, shared) -> dict[int, int]:
    """In how many documents each of the queries' terms occurs."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = shared.value
        total = np.zeros(len(terms), np.int64)
        for batch in batches:
            for own, docs in zip(*(column.to_pylist() for column in batch.columns)):
                own, docs = np.frombuffer(own, np.uint64), np.frombuffer(docs, np.int32)
                at = np.searchsorted(terms, own)
                known = (at < len(terms)) & (terms[np.minimum(at, len(terms) - 1)] == own)
                total[at[known]] += docs[known]
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["term", "docs"])

    if not len(shared.value):
        return {}
    counts = index.select("terms", "term_docs").mapInArrow(count, "term long, docs long")
    return dict(counts.groupBy("term").agg(F.sum("docs")).collect())  # one row per query term of the block at most


def search(index: DataFrame, queries: DataFrame, id_col: str = "item_id", text_col: str = "text", most: int = 20) -> DataFrame:
    """The ``most`` documents that score highest for each query, with scores above 0.

    Returns the query's id, rank, doc_id and score; equal scores are in order of doc_id.  Queries are
    taken in blocks of bounded size, each in a pass over the index.
    """
    spark = index.sparkSession
    share_package(spark)
    documents, words = index.agg(F.sum("held"), F.sum("words")).first()
    id_type = queries.schema[id_col].dataType
    queries = queries.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    total = queries.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks, found = total // BLOCK_BYTES + 1, None
    schema = StructType([StructField("query", LongType()), StructField("id", id_type or StringType()),
                         StructField("doc_id", LongType()), StructField("score", LongType())])
    for block in range(blocks):
        own = queries.where(F.expr(f"pmod(xxhash64(id, text), {blocks}) = {block}")).toArrow()
        parts = list(_parsed(own, block))
        terms = np.unique(np.concatenate([part.terms for part in parts] or [np.empty(0, np.uint64)]))
        counts = np.zeros(len(terms), np.int64)
        for term, docs in _document_counts(index, spark.sparkContext.broadcast(terms)).items():
            counts[term] = docs
        rarity = np.floor(1000 * np.log((2 * (documents or 0) + 2) / (2 * counts + 1))).astype(np.int64)
        parts = [part._replace(weight=part.weight * rarity[np.searchsorted(terms, part.terms)][part.term]) for part in parts]
        hits = index.drop("segment", "held", "words", "term_docs").mapInArrow(
            _searcher(spark.sparkContext.broadcast(parts), most, documents or 0, words or 0), schema)
        found = hits if found is None else found.union(hits)
    order = [F.desc("score"), F.asc_nulls_last("doc_id")]
    return first_rows(found, ["query"], order, most).select(
        F.col("id").alias(id_col), F.col("rank").cast(IntegerType()), "doc_id", "score")


def benchmark_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty documents most like each benchmark item by the terms they share."""
    path = scratch_dir(spark, "signature-index")
    build_index(read_table(spark, tables_dir, "documents"), path)
    return search(spark.read.parquet(path), read_table(spark, tables_dir, "benchmark"))
