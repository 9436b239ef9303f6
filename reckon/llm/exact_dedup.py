"""Exact deduplication with frequent texts split off before the shuffle.

Texts are compared by their SHA-256 digests, which are written once as a small table.  A
Misra-Gries summary of each partition finds the digests that may be frequent over the whole
input.  Those few are counted exactly, and the verified winners are broadcast, so that copies
of frequent texts are settled on the map side and never meet in one task.  All other digests
go through an ordinary shuffle, where no group can be large.

Null counts as the empty text.  Of equal texts the row with the largest id stays; a null id
stays only where all ids of the group are null.  Rows that share id and text are one document
delivered twice: they count in the group's size and stay or go together.  An empty table gives
an empty result, and further columns of the input are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reckon.session import scratch_dir, share_package
from reckon.sources.tables import read_table

#: Counters of a Misra-Gries summary, which is also the most digests ever broadcast.
COUNTERS = 1_000


def misra_gries(batches: Iterator[np.ndarray], counters: int) -> dict[bytes, int]:
    """Summary of a stream of values: every value with more than 1 / (counters + 1) of all is in it.

    A count in the summary is at most the true count, and below it by at most that share.
    """
    summary: dict[bytes, int] = {}
    for values in batches:
        found, counts = np.unique(values, return_counts=True)
        for value, count in zip(found.tolist(), counts.tolist()):
            summary[value] = summary.get(value, 0) + count
        if len(summary) > counters:
            least = sorted(summary.values(), reverse=True)[counters]
            summary = {value: count - least for value, count in summary.items() if count > least}
    return summary


def _summaries(counters: int):
    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Fixed-width bytes would lose trailing zeros in numpy, so values stay Python objects.
        columns = (np.array(batch.column(0).to_pylist(), object) for batch in batches)
        summary = misra_gries(columns, counters)
        yield pa.RecordBatch.from_arrays([pa.array(list(summary), pa.binary()),
                                          pa.array(list(summary.values()), pa.int64())], ["digest", "seen"])
    return summarise


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     counters: int = COUNTERS) -> DataFrame:
    """One row per input row: id, keep_id, group_size, kept and text_sha256."""
    spark = docs.sparkSession
    share_package(spark)
    path = scratch_dir(spark, "digests")
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    docs.select(F.col(id_col).alias("id"), F.unhex(F.sha2(text, 256)).alias("digest")).write.parquet(path)
    digests = spark.read.parquet(path)

    # Summed over partitions a count still misses less than 1 / (counters + 1) of all rows, so
    # at most ``counters`` digests pass, and with them every digest of twice that share.
    least = digests.count() / (counters + 1)
    frequent = (digests.select("digest").mapInArrow(_summaries(counters), "digest binary, seen long")
                .groupBy("digest").agg(F.sum("seen").alias("seen")).where(F.col("seen") > least).select("digest"))
    group = [F.max("id").alias("keep_id"), F.count("*").alias("group_size")]
    winners = digests.join(F.broadcast(frequent), "digest", "left_semi").groupBy("digest").agg(*group)
    winners_path = scratch_dir(spark, "frequent-digests")
    winners.write.parquet(winners_path)

    split = digests.join(F.broadcast(spark.read.parquet(winners_path)), "digest", "left")
    same = Window.partitionBy("digest")
    rest = (split.where("group_size is null").select("id", "digest")
            .withColumns({"keep_id": F.max("id").over(same), "group_size": F.count("*").over(same)}))
    return (split.where("group_size is not null").select("id", "digest", "keep_id", "group_size").unionByName(rest)
            .select(F.col("id").alias(id_col), "keep_id", "group_size",
                    F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
                    F.lower(F.hex("digest")).alias("text_sha256")))


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, which document stays among those with exactly its text."""
    return exact_duplicates(read_table(spark, tables_dir, "documents"))


DOCUMENT_COPIES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW same AS (PARTITION BY coalesce(text, ''))
"""
