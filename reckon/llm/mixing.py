"""Mix the documents of several sources to target weights, measured in words.

Every document gets a random key, a hash of its id.  Within each source documents are taken
in key order until the source's budget is used up: whole epochs first, then the documents below
a cut key.  The document at the cut is taken whole if at least half of its words are still missing, and
not at all otherwise, so no text is ever cut.  The cut is found by
distributed prefix sums: word totals of key ranges first, then the documents of the one range
that holds the cut.  So no task sees all documents of a source, however large it is, and what
remains to be joined to the documents is one row per source.

Null texts have no words; null is a source of its own, ordered last.  Documents that share an id
are taken or left together, and those without an id if they share the text.  An empty table
gives an empty result.  Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reckon.session import scratch_dir
from reckon.sources.tables import read_table

#: Rows of a key range, on average over all sources.
RANGE_ROWS = 100_000
WEIGHTS = (5, 2, 1)
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _source_key(source: Column) -> Column:
    """A text that is never null and keeps null apart from every source name."""
    return F.when(source.isNull(), "null").otherwise(F.concat(F.lit("="), source.cast("string")))


def _random_key(doc_id: Column, text: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(doc_id, F.when(doc_id.isNull(), text)), 1)


def source_targets(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = 1.5,
                   max_epochs: float = 2.0) -> DataFrame:
    """Add ``target`` to one row per source (source, source_size).

    Sources in code-point order, null last, weigh ``weights`` in turn and share ``share`` times
    all words.  No target exceeds ``max_epochs`` times its source; what is above is shared again
    by weight.  That ends at min(limit, level * weight) with one level for all sources, which is
    the largest level reached when sources are filled up in order of limit per weight.
    """
    rank = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1
    order = Window.orderBy(F.col("most") / F.col("weight"), "source")
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (sources
            .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (rank % len(weights) + 1).cast("int")))
            .withColumn("most", F.col("source_size") * F.lit(max_epochs))
            .withColumn("left", F.sum("source_size").over(everything) * F.lit(share)
                        - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
            .withColumn("level", F.col("left") / F.sum("weight").over(after))
            .withColumn("target", F.least("most", F.col("weight") * F.max("level").over(everything)))
            .drop("weight", "most", "left", "level"))


def source_cuts(sized: DataFrame, rows: int, **sharing) -> DataFrame:
    """One row per source: its target, whole epochs, and where the last epoch is cut.

    ``sized`` has source_key, source, size and key for each of its ``rows`` documents.
    """
    bucket = F.expr(f"key div {(1 << 63) // (rows // RANGE_ROWS + 2) + 1}L").alias("bucket")
    ranges = sized.groupBy("source_key", bucket).agg(F.sum("size").alias("words"), F.first("source").alias("source"))
    sources = source_targets(ranges.groupBy("source_key").agg(F.first("source").alias("source"),
                                                             F.sum("words").alias("source_size")), **sharing)
    size, budget = F.col("source_size"), F.round("target").cast("long")
    sources = (sources.withColumn("epochs", F.when(size > 0, F.floor(budget / size)).otherwise(0))
               .withColumn("rest", budget - F.col("epochs") * size))

    def holding_cut(parts: DataFrame, by: str, rest: str) -> DataFrame:
        """Of each source's parts in order, the one in which the running sum passes ``rest``."""
        earlier = Window.partitionBy("source_key").orderBy(by).rowsBetween(Window.unboundedPreceding, -1)
        return (parts.withColumn("before", F.coalesce(F.sum("words").over(earlier), F.lit(0)))
                .where(f"before <= {rest} and {rest} < before + words")
                .withColumn("missing", F.expr(f"{rest} - before")).drop("before"))

    cut_range = holding_cut(ranges.select("source_key", "bucket", "words")
                            .join(sources.select("source_key", "rest"), "source_key"), "bucket", "rest")
    cut_range = cut_range.select("source_key", "bucket", F.col("missing").alias("rest_here"))
    within = (sized.select("source_key", "size", "key", bucket).join(cut_range, ["source_key", "bucket"])
              .groupBy("source_key", "key").agg(F.sum("size").alias("words"), F.first("rest_here").alias("rest_here")))
    cut = holding_cut(within, "key", "rest_here").select(
        "source_key", F.col("key").alias("cut_key"), F.col("words").alias("cut_words"), "missing")
    return sources.select("source_key", "source_size", "target", "epochs").join(cut, "source_key", "left")


def _times_taken() -> Column:
    """How many times the mix takes a document: all whole epochs, and the last one up to the cut."""
    last = F.expr("key < cut_key or (key = cut_key and 2 * missing >= cut_words)")
    return (F.col("epochs") + F.coalesce(last, F.lit(False)).cast("int")).cast("int")


def _cuts_of(docs: DataFrame, id_col: str, text_col: str, source_col: str, **sharing) -> tuple[DataFrame, DataFrame]:
    """The documents' sizes and keys, and the cuts, both as written tables."""
    spark = docs.sparkSession
    sizes_path, cuts_path = scratch_dir(spark, "mix-sizes"), scratch_dir(spark, "mix-cuts")
    docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                _source_key(F.col(source_col)).alias("source_key"), word_count(F.col(text_col)).alias("size"),
                _random_key(F.col(id_col), F.col(text_col)).alias("key")).write.parquet(sizes_path)
    sized = spark.read.parquet(sizes_path)
    source_cuts(sized, sized.count(), **sharing).coalesce(1).write.parquet(cuts_path)
    return sized, spark.read.parquet(cuts_path)


def mix_plan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
             **sharing) -> DataFrame:
    """How much of each document the mix takes: id, size, source_size, target and taken."""
    sized, cuts = _cuts_of(docs, id_col, text_col, source_col, **sharing)
    return sized.join(cuts, "source_key").select(
        F.col("id").alias(id_col), "size", "source_size", "target",
        (_times_taken() * F.col("size")).cast("long").alias("taken"))


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                    **sharing) -> DataFrame:
    """The mix itself: each document as often as the mix takes it, with the columns of ``docs``.

    Documents without words are not taken.
    """
    _, cuts = _cuts_of(docs, id_col, text_col, source_col, **sharing)
    row = F.struct(*[docs[f"`{name}`"] for name in docs.columns])
    taken = (docs.select(row.alias("row"), _source_key(docs[source_col]).alias("source_key"),
                         word_count(docs[text_col]).alias("size"), _random_key(docs[id_col], docs[text_col]).alias("key"))
             .where("size > 0").join(cuts, "source_key"))
    return taken.select("row", F.explode(F.array_repeat(F.lit(1), _times_taken()))).select(
        *[F.col("row")[name].alias(name) for name in docs.columns])


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mix all documents so that their sources share one and a half times all words by weight."""
    return mix_plan(read_table(spark, tables_dir, "documents"))


def mixed_corpus(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents of the mix, each as often as it is taken."""
    return mixed_documents(docs)
