"""Exact Jaccard self-join of documents as sets of word n-grams.

The method is the partition-based join of Deng, Li, Wen and Feng, "An Efficient Partition Based
Method for Exact Set Similarity Joins" (VLDB 2016), arranged for shuffles:

* A set of ``l`` n-grams differs from a smaller set that it links to in at most ``2 * l / 7``
  of them.  Sizes fall into bands; a band cuts the hash range into more segments than that, so
  linked sets agree on a whole segment.  Each set is indexed by its segments' contents in its own
  band, and in the next one if it can link to larger sets there.
* Small sets have too few n-grams for that.  In their bands the contents with any one n-gram
  deleted are indexed as well, and a segment then counts twice.
* Some contents are frequent, in groups of near copies and wherever many documents share a
  passage.  Their members are not paired.  Once all frequencies are known, each set leaves out
  its most frequent contents as far as the others still suffice, and only the cheapest of the
  rest are followed up: first by chains, which connect groups of near copies in linear time,
  then by comparing, in blocks, only what is still in different components.
* Hot contents, which very many sets have, are known from a sample before the index is shuffled.
  Their members are dealt over all tasks and counted afterwards.
* Candidate pairs are checked twice.  A parity bitmap of each set bounds the difference from
  below and drops most of them, and the remaining ones are compared in full.

N-grams and sets are told apart by 64-bit hashes.  Documents with equal sets are one node of all
these steps.  Texts without words have no n-grams and link with nothing; shorter ones than ``n``
words are a single n-gram.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from reckon.llm.bytewords import SPACED_LOWER, mix, text_slices, word_hashes
from reckon.operators.components import connected_components
from reckon.session import scratch_dir, share_package
from reckon.sources.tables import read_table, with_row_key

NGRAM = 5
#: Members of a segment content up to which all are paired at once.
FREQUENT = 16
#: Bands below this number also index contents with one n-gram deleted.
DELETION_BANDS = 4
#: Nodes that may be broadcast to pick their texts (8 bytes each); more are joined by a shuffle.
BROADCAST_NODES = 4_000_000
#: Members of a frequent content that are compared with as many others in one task.
BLOCK_MEMBERS = 4_000
#: Hot contents are looked for among one of so many sets.  The choice decides who does the work, not the result.
SAMPLED = 64
#: Sampled sets from which on a content is hot, so that its members are spread over tasks.
HOT_MEMBERS = 32
#: Most contents that can be hot (8 bytes each); tasks get a list of them.
HOT_CONTENTS = 1_000_000
#: Indexed contents that are matched at a time in one task.
GROUP_ENTRIES = 4_000_000
#: Sets at a time that are compared with all others because their signatures do not suffice.
THIN_BLOCK = 10_000
_STEP = np.uint64(0x9E3779B97F4A7C15)


def ngram_sets(data: np.ndarray, offsets: np.ndarray, n: int = NGRAM) -> list[np.ndarray]:
    """The distinct word n-grams of each text of a slice, as ascending hashes."""
    words, rows = word_hashes(data, offsets, SPACED_LOWER)
    grams = words[:max(0, len(words) - n + 1)].copy()
    for step in range(1, n):
        grams = mix(grams * _STEP + words[step:len(grams) + step])
    out = []
    for first, end in zip(rows[:-1].tolist(), rows[1:].tolist()):
        if end - first >= n:
            out.append(np.unique(grams[first:end - n + 1]))
        else:
            whole = words[first:min(first + 1, end)].copy()
            for word in words[first + 1:end]:
                whole = mix(whole * _STEP + word + np.uint64(1))
            out.append(whole)
    return out


def _set_keys(sets: list[np.ndarray]) -> np.ndarray:
    """One hash for each set, 0 for an empty one."""
    sizes = np.array([len(x) for x in sets], np.int64)
    sums = np.append(np.uint64(0), np.cumsum(mix(np.concatenate(sets)), dtype=np.uint64))
    ends = np.cumsum(sizes)
    return np.where(sizes > 0, mix(sums[ends] - sums[ends - sizes] + sizes.astype(np.uint64)), 0).astype(np.int64)


def _band(sizes: np.ndarray) -> np.ndarray:
    """Band ``k`` holds the sizes from ``3 * 2 ** k`` on; smaller sets only link to equal ones."""
    return np.floor(np.log2(np.maximum(sizes, 3) // 3)).astype(np.int64)


def _needed(sizes):
    """Segments that a set must be found by: one more than it can differ in from smaller sets."""
    return 2 * sizes // 7 + 1


def _segments(bands: np.ndarray) -> np.ndarray:
    """Segments of a band, so many that even sets of its largest size leave few of them empty."""
    most = _needed(3 * 2 ** (bands + 1) - 1)
    return np.ceil(1.1 * most + 2.7 * np.sqrt(most)).astype(np.int64)


def signatures(sets: list[np.ndarray], above: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed segment contents of sets in the band ``above`` bands over their own.

    Returns the contents, the set each belongs to, and for each set how many differences its
    contents can tell: one for each segment that is not empty, two where deletions are indexed.
    """
    sizes = np.array([len(x) for x in sets], np.int64)
    bands = _band(sizes) + above
    # Sets that have no larger partner in the next band are not indexed there.
    kept = (sizes >= 3) if not above else (sizes >= 3) & (4 * sizes >= 3 * 3 * 2 ** bands)
    own = np.flatnonzero(kept)
    if not len(own):
        return np.empty(0, np.uint64), own, np.zeros(len(sets), np.int64)
    grams, row = np.concatenate([sets[i] for i in own]), np.repeat(own, sizes[own])
    segment = ((grams >> np.uint64(32)) * _segments(bands)[row].astype(np.uint64)) >> np.uint64(32)
    begins = np.append(True, (row[1:] != row[:-1]) | (segment[1:] != segment[:-1]))
    starts = np.flatnonzero(begins)
    values = mix(grams)
    content = np.add.reduceat(values, starts)
    salt = mix((bands[row[starts]].astype(np.uint64) << np.uint64(40)) + segment[starts])
    filled = np.diff(np.append(starts, len(grams)))
    deleting = (bands[row[starts]] < DELETION_BANDS) & (filled > 1)
    of = np.cumsum(begins) - 1
    deleted = np.flatnonzero(deleting[of])
    told = np.bincount(row[starts], 1 + deleting, len(sets)).astype(np.int64)
    found = np.concatenate([mix(content + salt), mix(content[of[deleted]] - values[deleted] + salt[of[deleted]])])
    return found, np.concatenate([row[starts], row[deleted]]), told


def _parity(grams: np.ndarray) -> bytes:
    """A bitmap of about two bits for each n-gram, each bit the parity of the n-grams hashed to it."""
    bits = max(64, 1 << (2 * len(grams) - 1).bit_length())
    places = (grams & np.uint64(bits - 1)).astype(np.int64)
    return np.packbits(np.bincount(places, minlength=bits) & 1, bitorder="little").astype(np.uint8).tobytes()


def _describe(n: int):
    """Per document: size and key of its set, differences its own signatures tell, and parity bitmap."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_slices(batch.column(1)):
                sets = ngram_sets(data, offsets, n)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column(0).slice(first, end - first),
                    "size": np.array([len(x) for x in sets], np.int64), "node": _set_keys(sets),
                    "told": signatures(sets, 0)[2], "parity": [_parity(x) for x in sets]})
    return describe


def _signatures_of_sets(n: int):
    """Each signature of each set, both as numbers."""
    def list_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, offsets in text_slices(batch.column(0)):
                sets = ngram_sets(data, offsets, n)
                keys = _set_keys(sets)
                for above in (0, 1):
                    found, rows, _ = signatures(sets, above)
                    yield pa.RecordBatch.from_pydict({"signature": found.view(np.int64), "node": keys[rows]})
    return list_all


def _index(n: int, buckets: int, hot: np.ndarray):
    """Per bucket of signatures and slice of texts: the signatures with their sets, as bytes.

    ``hot`` signatures, given in ascending order, are named by their place there.  They go to as
    many further buckets, dealt by set.
    """
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, offsets in text_slices(batch.column(0)):
                sets = ngram_sets(data, offsets, n)
                keys, sizes = _set_keys(sets), np.array([len(x) for x in sets], np.int64)
                parts = [signatures(sets, above)[:2] for above in (0, 1)]
                found = np.concatenate([x for x, _ in parts])
                # An odd owner marks a set in its own band, where it can be the larger of a pair.
                owner = np.concatenate([2 * rows + 1 - above for above, (_, rows) in enumerate(parts)])
                bucket = ((found >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
                if len(hot):
                    place = np.minimum(np.searchsorted(hot, found), len(hot) - 1)
                    is_hot = hot[place] == found
                    dealt = (keys.view(np.uint64) >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
                    bucket = np.where(is_hot, buckets + dealt.astype(np.int64)[owner // 2], bucket)
                    found = np.where(is_hot, place.astype(np.uint64), found)
                order = np.lexsort((owner, bucket))
                found, owner, bucket = found[order], owner[order], bucket[order]
                cuts = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1])) if len(bucket) else bucket
                packed = []
                for start, end in zip(cuts.tolist(), [*cuts[1:].tolist(), len(bucket)]):
                    owners, counts = np.unique(owner[start:end], return_counts=True)
                    packed.append(np.uint32(len(owners)).tobytes() + keys[owners // 2].tobytes()
                                  + (2 * sizes[owners // 2] + owners % 2).astype(np.uint32).tobytes()
                                  + counts.astype(np.uint32).tobytes()
                                  + (found[start:end] & np.uint64(0xFFFFFFFF)).astype(np.uint32).tobytes()
                                  + (found[start:end] >> np.uint64(32) & np.uint64(0xFF)).astype(np.uint8).tobytes())
                yield pa.RecordBatch.from_pydict({"bucket": pa.array(bucket[cuts], pa.int64()),
                                                  "packed": pa.array(packed, pa.binary())})
    return index


def _unpack(packed: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Signature, node, and twice the size (odd in the own band) of each entry."""
    count = int(np.frombuffer(packed, np.uint32, 1)[0])
    nodes, sizes = np.frombuffer(packed, np.int64, count, 4), np.frombuffer(packed, np.uint32, count, 4 + 8 * count)
    counts = np.frombuffer(packed, np.uint32, count, 4 + 12 * count)
    total, at = int(counts.sum()), 4 + 16 * count
    low, high = np.frombuffer(packed, np.uint32, total, at), np.frombuffer(packed, np.uint8, total, at + 4 * total)
    return low + (high.astype(np.int64) << 32), np.repeat(nodes, counts), np.repeat(sizes.astype(np.int64), counts)


def _may_link(larger, smaller):
    return 4 * smaller >= 3 * larger


def _distinct_pairs(nodes: np.ndarray, codes: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The different pairs among ``codes``, which hold ``first * len(nodes) + second`` as places in ``nodes``."""
    found = np.unique(np.concatenate([np.empty(0, np.int64), *codes]))
    return nodes[found // len(nodes)], nodes[found % len(nodes)]


def _match(group: pa.Table, buckets: int) -> pa.Table:
    """Pairs of sets that share an infrequent signature, and the members of frequent ones.

    Buckets from ``buckets`` on hold some members of each hot signature, which nobody has counted yet.
    """
    bucket = group["bucket"][0].as_py()
    found, nodes, sizes = (np.concatenate(x) for x in zip(*map(_unpack, group["packed"].to_pylist())))
    order = np.lexsort((nodes, found))
    found, nodes, sizes = found[order], nodes[order], sizes[order]
    new = np.append(True, (found[1:] != found[:-1]) | (nodes[1:] != nodes[:-1]))
    found, nodes, sizes = found[new], nodes[new], sizes[new]
    starts = np.flatnonzero(np.append(True, found[1:] != found[:-1]))
    many = np.repeat(np.diff(np.append(starts, len(found))), np.diff(np.append(starts, len(found))))
    size, native = sizes // 2, sizes % 2 == 1
    different, place = np.unique(nodes, return_inverse=True)
    codes = []
    for step in range(1, FREQUENT):
        first = np.flatnonzero((found[:-step] == found[step:]) & (many[:-step] <= FREQUENT))
        second = first + step
        swap = size[first] < size[second]
        larger, smaller = np.where(swap, second, first), np.where(swap, first, second)
        ok = native[larger] & _may_link(size[larger], size[smaller])
        # Near copies share most signatures, so each step's pairs shrink a lot here.
        codes.append(np.unique(place[first[ok]] * len(different) + place[second[ok]]))
    pairs = _distinct_pairs(different, codes)
    heavy = np.flatnonzero(many > FREQUENT)
    run, uncounted = (bucket << 40) + found[heavy], np.zeros(len(heavy), bool)
    if bucket >= buckets:
        heavy, pairs = np.arange(len(found)), (nodes[:0], nodes[:0])
        run, uncounted = -1 - found, np.ones(len(found), bool)
    blank = pa.nulls(len(pairs[0]), pa.int64())
    return pa.table({
        "a": pa.chunked_array([pa.array(pairs[0]), pa.array(nodes[heavy])]),
        "b": pa.chunked_array([pa.array(pairs[1]), pa.nulls(len(heavy), pa.int64())]),
        "run": pa.chunked_array([blank, pa.array(run)]), "many": pa.chunked_array([blank, pa.array(many[heavy], mask=uncounted)]),
        "size": pa.chunked_array([blank, pa.array(size[heavy])]),
        "native": pa.chunked_array([pa.nulls(len(pairs[0]), pa.bool_()), pa.array(native[heavy])])})


@F.arrow_udf(BooleanType())
def _may_be_close(a: pa.Array, b: pa.Array, size_a: pa.Array, size_b: pa.Array) -> pa.Array:
    """False if the parity bitmaps already show too many differences."""
    def differences(x: bytes, y: bytes) -> int:
        if len(x) < len(y):
            x, y = y, x
        x, y, bits = int.from_bytes(x, "little"), int.from_bytes(y, "little"), 8 * len(y)
        while x >> bits:
            x = (x >> bits) ^ (x & ((1 << bits) - 1))
        return (x ^ y).bit_count()

    return pa.array([7 * differences(x, y) <= n + m for x, y, n, m in
                     zip(a.to_pylist(), b.to_pylist(), size_a.to_pylist(), size_b.to_pylist())], pa.bool_())


@F.arrow_udf(BooleanType())
def _linked(a: pa.Array, b: pa.Array) -> pa.Array:
    """Whether two sets, given as bytes of ascending hashes, have a similarity of 0.75 or more."""
    out = []
    for x, y in zip(a, b):
        x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
        common = len(np.intersect1d(x, y, assume_unique=True))
        out.append(100 * common >= 75 * (len(x) + len(y) - common))
    return pa.array(out, pa.bool_())


def _compare_cells(group: pa.Table) -> pa.Table:
    """Pairs of a followed and any other set of the same cell that may be linked and are not yet connected."""
    group = group.sort_by([("cell", "ascending"), ("left", "ascending")])
    cell, left, node, size, component = (group[x].to_numpy() for x in ("cell", "left", "node", "size", "component"))
    different, place = np.unique(node, return_inverse=True)
    parity, codes = group["parity"].to_pylist(), []
    cuts = np.flatnonzero(np.append(True, cell[1:] != cell[:-1]))
    for first, end in zip(cuts.tolist(), [*cuts[1:].tolist(), len(cell)]):
        width = min(map(len, parity[first:end]))
        bits = np.stack([np.bitwise_xor.reduce(np.frombuffer(x, np.uint64).reshape(-1, width // 8), axis=0)
                         for x in parity[first:end]])
        middle = first + int(np.count_nonzero(~left[first:end]))
        right = slice(first, middle)
        for at in range(middle, end):
            other = np.flatnonzero((component[right] != component[at]) & (size[right] <= size[at])
                                   & _may_link(size[at], size[right]))
            differences = np.bitwise_count(bits[other] ^ bits[at - first]).sum(axis=1)
            other = other[7 * differences <= size[at] + size[first + other]] + first
            codes.append(np.minimum(place[other], place[at]) * len(different) + np.maximum(place[other], place[at]))
    pairs = _distinct_pairs(different, codes)
    return pa.table({"a": pairs[0], "b": pairs[1]})


class JaccardJoin:
    """The steps of one join; tables between steps are written to the shared scratch folder."""

    def __init__(self, docs: DataFrame, id_col: str, text_col: str, n: int):
        self.spark, self.n = docs.sparkSession, n
        share_package(self.spark)
        self.docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
        self.described = self._written(self.docs.mapInArrow(
            _describe(n), "doc_id long, size long, node long, told long, parity binary"), "sets")
        self.nodes = self._written(self.described.where("size > 0").groupBy("node").agg(
            F.min("doc_id").alias("doc_id"), *[F.first(x).alias(x) for x in ("size", "told", "parity")]), "nodes")

    def _written(self, table: DataFrame, purpose: str) -> DataFrame:
        path = scratch_dir(self.spark, f"jaccard-{purpose}")
        table.write.parquet(path)
        return self.spark.read.parquet(path)

    def _sets(self, wanted: DataFrame) -> DataFrame:
        """The sets of the nodes in ``wanted``, read again from one text each."""
        wanted = self._written(wanted.join(self.nodes.select("node", "doc_id"), "node"), "wanted")
        few = wanted.count() <= BROADCAST_NODES
        texts = self.docs.join(F.broadcast(wanted) if few else wanted, self.docs["doc_id"].eqNullSafe(wanted["doc_id"]), "left_semi")

        def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for _, _, data, offsets in text_slices(batch.column(0)):
                    sets = ngram_sets(data, offsets, self_n)
                    yield pa.RecordBatch.from_pydict({"node": _set_keys(sets), "grams": [x.tobytes() for x in sets]})

        self_n = self.n
        return self._written(texts.select("text").mapInArrow(read, "node long, grams binary")
                             .join(F.broadcast(wanted.select("node")) if few else wanted.select("node"), "node", "left_semi")
                             .dropDuplicates(["node"]), "grams")

    def links(self, pairs: DataFrame) -> DataFrame:
        """The pairs (a, b) of nodes that are truly linked."""
        def side(name: str, table: DataFrame, *columns: str) -> DataFrame:
            return table.select(F.col("node").alias(name), *[F.col(x).alias(f"{x}_{name}") for x in columns])

        near = self._written(
            pairs.join(side("a", self.nodes, "parity", "size"), "a").join(side("b", self.nodes, "parity", "size"), "b")
            .where(_may_be_close("parity_a", "parity_b", "size_a", "size_b")).select("a", "b"), "near")
        sets = self._sets(near.select(F.explode(F.array("a", "b")).alias("node")).distinct())
        return self._written(near.join(side("a", sets, "grams"), "a").join(side("b", sets, "grams"), "b")
                             .where(_linked("grams_a", "grams_b")).select("a", "b"), "links")

    def components(self) -> DataFrame:
        """``node`` and ``component`` of all nodes with a link."""
        entries = self.described.agg(F.sum("told")).first()[0] or 0
        buckets = max(2 * int(self.spark.conf.get("spark.sql.shuffle.partitions")), 2 * entries // GROUP_ENTRIES)
        index = self.docs.select("text").mapInArrow(_index(self.n, buckets, self._hot_signatures()), "bucket long, packed binary")
        matched = self._written(index.groupBy("bucket").applyInArrow(
            lambda group: _match(group, buckets), "a long, b long, run long, many long, size long, native boolean"), "matched")
        frequent = matched.where("run is not null").select(F.col("a").alias("node"), "run", "many", "size", "native")
        hot = self._written(frequent.where("many is null").groupBy("run").agg(F.count("*").alias("members")), "hot")
        frequent = frequent.join(F.broadcast(hot), "run", "left").withColumn("many", F.coalesce("many", "members")).drop("members")
        # A set can leave out frequent signatures as long as the others tell enough differences.
        cheapest = Window.partitionBy("node").orderBy("many", "run")
        lacking = F.expr("2 * size div 7 + 1") - F.col("told")
        followed = self._written(
            frequent.where("native").withColumns({
                "rank": F.row_number().over(cheapest), "left_out": F.count("*").over(Window.partitionBy("node"))})
            .join(self.nodes.select("node", "told"), "node").where(F.col("rank") <= lacking + F.col("left_out"))
            .select("node", "run", "many", "size"), "followed")
        shuffled = F.xxhash64("node", "run")
        part = F.pmod(shuffled, F.expr("many div 10000 + 1"))
        chain = Window.partitionBy("run", part).orderBy("size", shuffled)
        chained = (followed.select(F.col("node").alias("x"), F.lead("node").over(chain).alias("y"))
                   .where("y is not null").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")))
        links = self.links(matched.where("run is null").select("a", "b").unionByName(chained).distinct())
        links = self._with_thin_links(links)
        found = self._written(connected_components(links), "components")
        if followed.isEmpty():
            return found

        # Large groups are joined and compared block by block, each followed set with all members.
        blocks = F.expr(f"cast(many div {BLOCK_MEMBERS} as int)")
        own, every_block = F.pmod(F.hash("node"), blocks + 1).alias("own"), F.explode(F.sequence(F.lit(0), blocks))
        members = self._written(
            frequent.select("*", own)
            .join(followed.select("run", "many").distinct().select("run", every_block.alias("own")), ["run", "own"], "left_semi")
            .join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
            .join(followed.select("run", "node", F.lit(True).alias("followed")), ["run", "node"], "left"), "members")
        mixed = (members.groupBy("run", "many").agg(F.min("component").alias("x"), F.max("component").alias("y"))
                 .where("x <> y").select("run", every_block.alias("own")))
        placed = members.join(mixed, ["run", "own"], "left_semi").select("*", every_block.alias("other"))
        cells = (placed.where("followed").withColumns({"cell": F.xxhash64("run", "own", "other"), "left": F.lit(True)})
                 .unionByName(placed.withColumns({"cell": F.xxhash64("run", "other", "own"), "left": F.lit(False)})))
        rest = (cells.select("cell", "left", "node", "size", "component").join(self.nodes.select("node", "parity"), "node")
                .groupBy(F.pmod("cell", F.lit(buckets)).alias("bucket")).applyInArrow(_compare_cells, "a long, b long"))
        return connected_components(links.unionByName(self.links(rest.distinct())))

    def _hot_signatures(self) -> np.ndarray:
        """Signatures of so many sets that one task should not hold them all, in ascending order.

        They are found in a sample of the different sets.  One that it misses costs time, not links.
        """
        sampled = (self.docs.select("text").where(F.pmod(F.xxhash64("text"), F.lit(SAMPLED)) == 0)
                   .mapInArrow(_signatures_of_sets(self.n), "signature long, node long").distinct())
        counted = self._written(sampled.groupBy("signature").count(), "sampled")
        # No more than HOT_CONTENTS can reach this share of all entries.
        least = max(HOT_MEMBERS, -(-(counted.agg(F.sum("count")).first()[0] or 0) // HOT_CONTENTS))
        hot = counted.where(F.col("count") >= least).select("signature").toArrow()["signature"].to_numpy()
        return np.sort(hot.view(np.uint64))

    def _with_thin_links(self, links: DataFrame) -> DataFrame:
        """Add the links of sets whose signatures cannot tell enough differences.

        That takes a rare chance of hashing.  Such sets are compared with all others, in blocks.
        """
        thin = self.nodes.where("size >= 3 and told < 2 * size div 7 + 1").select("node")
        blocks = -(-thin.count() // THIN_BLOCK)
        for block in range(blocks):
            own = self._sets(thin.where(F.expr(f"pmod(xxhash64(node), {blocks}) = {block}"))).toArrow().to_pydict()
            compare = _compare_with(own["node"], [np.frombuffer(x, np.uint64) for x in own["grams"]], self.n)
            links = links.unionByName(self._written(
                self.docs.select("text").mapInArrow(compare, "a long, b long").distinct(), "thin-links"))
        return links


def _compare_with(nodes: list[int], sets: list[np.ndarray], n: int):
    """Links between the sets of all texts and the given ones, by counting common n-grams."""
    grams, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    order = np.argsort(grams, kind="stable")
    grams, owner = grams[order], owner[order]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, offsets in text_slices(batch.column(0)):
                found = ngram_sets(data, offsets, n)
                keys, pairs = _set_keys(found), []
                for key, own in zip(keys.tolist(), found):
                    first, end = np.searchsorted(grams, own, "left"), np.searchsorted(grams, own, "right")
                    hits = [owner[i:j] for i, j in zip(first[first < end].tolist(), end[first < end].tolist())]
                    common = np.bincount(np.concatenate(hits), minlength=len(sets)) if hits else np.empty(0, int)
                    pairs += [(key, nodes[other]) for other in np.flatnonzero(common).tolist() if nodes[other] != key
                              and 100 * common[other] >= 75 * (len(own) + len(sets[other]) - common[other])]
                yield pa.RecordBatch.from_pydict({"a": pa.array([x for x, _ in pairs], pa.int64()),
                                                  "b": pa.array([x for _, x in pairs], pa.int64())})
    return compare


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", n: int = NGRAM) -> DataFrame:
    """Per document: n_shingles, and as component_id the smallest id reachable over links, its own included."""
    join = JaccardJoin(docs, id_col, text_col, n)
    grouped = (join.nodes.select("node", "doc_id").join(join.components(), "node", "left")
               .withColumn("component", F.coalesce("component", "node")))
    smallest = grouped.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    of_node = join._written(grouped.join(smallest, "component").select("node", "component_id"), "groups")
    return (join.described.select("doc_id", "size", "node").join(of_node, "node", "left")
            .select(F.col("doc_id").alias(id_col), F.col("size").alias("n_shingles"),
                    F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicate documents."""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group, with all columns.

    ``docs`` is as read from Parquet files.  Documents without words are in no group and stay.  Rows
    are judged by their texts, also if they share an id; those without an id come last in their group.
    """
    keyed, path, members_path = with_row_key(docs), scratch_dir(spark, "near-duplicates"), scratch_dir(spark, "group-members")
    (near_duplicate_groups(keyed, "row_key").select("row_key", "component_id")
     .join(keyed.select("row_key", "doc_id"), "row_key").write.parquet(members_path))
    members = spark.read.parquet(members_path)
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key"))["row_key"]
    kept = members.groupBy("component_id").agg(first.alias("row_key")).select("row_key")
    members.select("row_key").join(kept, "row_key", "left_anti").write.parquet(path)
    return keyed.join(spark.read.parquet(path), "row_key", "left_anti").select(*docs.columns)
