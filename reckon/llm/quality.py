"""Quality classifier: logistic regression over hashed word n-grams.

A text is a sparse vector of hashed features in four families: its words, its pairs of
neighbouring words, the marks of its words (how they begin and end) and pairs of marks.  A
word followed by itself counts as the one pair "repeated", whatever the word.  Within each
family the values add up to one, so long and short texts are comparable.

Weights come from follow-the-regularised-leader (FTRL-proximal) updates over a bounded sample
of labelled rows, made in one task.  A score is then a sparse dot product, computed for all
texts of an Arrow batch at once.

Null and empty texts have no features and get the score of the bias alone.  Rows are scored
on their own, so repeated rows get equal scores.  A training sample without rows gives the
score 0.5 to every text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reckon.llm.bytewords import SPACED_LOWER, hash_spans, mix, split_words, text_slices
from reckon.session import share_package
from reckon.sources.tables import read_table

#: Hashed features; the last weight is the bias.
BITS = 18
#: Labelled rows that a model is fitted on, chosen by a hash of their ids.
MAX_TRAIN_ROWS = 8_000
_REPEATED = np.uint64(0x5265706561746564)
_PAIR = np.uint64(0x9E3779B97F4A7C15)


class Ftrl(NamedTuple):
    """Settings of the FTRL-proximal updates."""

    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 0.01
    l2: float = 0.01
    epochs: int = 3


def _byte_class() -> np.ndarray:
    """1 for a-z, 2 for A-Z, 3 for digits, 4 for non-ASCII, else the byte's own class."""
    kinds = np.arange(256, dtype=np.uint64) + np.uint64(8)
    for kind, first, last in ((1, 97, 122), (2, 65, 90), (3, 48, 57), (4, 128, 255)):
        kinds[first:last + 1] = kind
    return kinds


_CLASS = _byte_class()


def _families(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each feature family: buckets in text order, and where each text's start and end."""
    words = split_words(data, offsets, SPACED_LOWER)
    tokens = hash_spans(data, words.starts, words.ends, SPACED_LOWER.fold)
    second = np.minimum(words.starts + 1, words.ends - 1)
    marks = mix((_CLASS[data[words.starts]] << np.uint64(20)) + (_CLASS[data[second]] << np.uint64(10))
                + _CLASS[data[words.ends - 1]])
    first, end = words.rows[:-1], words.rows[1:]
    pair_end = np.maximum(first, end - 1)
    for salt, hashes in enumerate((tokens, marks)):
        pairs = mix(hashes[:-1] * _PAIR + hashes[1:])
        if hashes is tokens:
            pairs[hashes[:-1] == hashes[1:]] = _REPEATED
        for values, stop in ((hashes, end), (pairs, pair_end)):
            salted = mix(values + np.uint64(salt + 1))
            # There is one pair less than words, so texts without words at the end would start beyond it.
            yield ((salted >> np.uint64(64 - BITS)).astype(np.int64),
                   np.minimum(first, len(values)), np.minimum(stop, len(values)))


def _scores(data: np.ndarray, offsets: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Dot products of all texts of a slice with the weights, as probabilities."""
    total = np.full(len(offsets) - 1, float(weights[-1]))
    for buckets, first, end in _families(data, offsets):
        sums = np.concatenate([[0.0], np.cumsum(weights[buckets], dtype=np.float64)])
        total += (sums[end] - sums[first]) / np.maximum(end - first, 1)
    return 1 / (1 + np.exp(-np.clip(total, -500, 500)))


def _feature_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turn (label, text) into (label, buckets, values), equal buckets of a text added up."""
    for batch in batches:
        labels = batch.column(0)
        for start, end, data, offsets in text_slices(batch.column(1)):
            families = list(_families(data, offsets))
            buckets, values = [], []
            for row in range(end - start):
                own = [(b[f[row]:e[row]], e[row] - f[row]) for b, f, e in families]
                found, where = np.unique(np.concatenate([b for b, _ in own]), return_inverse=True)
                buckets.append(found.astype(np.int32))
                values.append(np.bincount(where, np.concatenate([np.full(n, 1 / max(n, 1)) for _, n in own]),
                                          len(found)).astype(np.float32))
            yield pa.RecordBatch.from_arrays(
                [labels.slice(start, end - start).cast(pa.int32()), pa.array(buckets, pa.list_(pa.int32())),
                 pa.array(values, pa.list_(pa.float32()))], ["label", "buckets", "weights"])


def fit_ftrl(examples: list[tuple[int, np.ndarray, np.ndarray]], settings: Ftrl) -> np.ndarray:
    """Weights (bias last) after FTRL-proximal passes over (label, buckets, values) examples."""
    z, n = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)

    def current(at: np.ndarray | slice) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - settings.l1, 0)
        return -shrunk / ((settings.beta + np.sqrt(n[at])) / settings.alpha + settings.l2)

    for _ in range(settings.epochs):
        for label, buckets, values in examples:
            at, x = np.append(buckets, 1 << BITS), np.append(values, 1.0)
            w = current(at)
            gradient = (1 / (1 + np.exp(-np.clip(w @ x, -500, 500))) - label) * x
            squared = n[at] + gradient ** 2
            z[at] += gradient - (np.sqrt(squared) - np.sqrt(n[at])) / settings.alpha * w
            n[at] = squared
    return current(slice(None)).astype(np.float32)


def train_quality_model(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        label_col: str = "quality", max_rows: int = MAX_TRAIN_ROWS,
                        settings: Ftrl = Ftrl()) -> np.ndarray:
    """Fit weights on at most ``max_rows`` rows of ``labels`` (id, 0/1 label) and their texts.

    The rows with the smallest id hashes are taken, so a rerun fits the same model.  Rows
    with a null id or label are left out.
    """
    share_package(docs.sparkSession)
    key = F.col(id_col)
    chosen = (labels.select(key.alias("id"), F.col(label_col).cast("int").alias("label"))
              .where("id is not null and label is not null")
              .orderBy(F.xxhash64("id"), "id", "label").limit(max_rows))
    texts = docs.select(key.alias("id"), F.col(text_col).alias("text"))
    rows = (texts.join(F.broadcast(chosen), "id").select("label", "text")
            .mapInArrow(_feature_rows, "label int, buckets array<int>, weights array<float>"))

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples = [(label, buckets, values) for batch in batches
                    for label, buckets, values in zip(
                        batch.column(0).to_pylist(), (x.values.to_numpy() for x in batch.column(1)),
                        (x.values.to_numpy() for x in batch.column(2)))]
        # A fixed shuffled order: it depends on the examples alone, not on how they arrived.
        examples.sort(key=lambda x: (len(x[1]), x[1].tobytes(), x[0]))
        order = np.random.default_rng(0).permutation(len(examples))
        weights = fit_ftrl([examples[i] for i in order], settings)
        yield pa.RecordBatch.from_arrays([pa.array([weights.tobytes()], pa.binary())], ["model"])

    model = rows.repartition(1).mapInArrow(fit, "model binary").collect()
    return np.frombuffer(model[0]["model"], np.float32) if model else np.zeros((1 << BITS) + 1, np.float32)


def quality_score(text: Column, weights: np.ndarray) -> Column:
    """Probability that a text is of good quality, as a column expression."""
    spark = SparkSession.active()
    share_package(spark)
    shared = spark.sparkContext.broadcast(weights)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        parts = [_scores(data, offsets, shared.value) for _, _, data, offsets in text_slices(texts)]
        return pa.array(np.concatenate(parts) if parts else np.empty(0), pa.float64())

    return score(text)


def is_held_out(doc_id: Column, folds: int, fold: int) -> Column:
    """True where the checksum of the id's text falls in the fold that models never learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))


def _trained(spark: SparkSession, docs: DataFrame, tables_dir: str) -> np.ndarray:
    labels = read_table(spark, tables_dir, "labels").where(~is_held_out(F.col("doc_id"), 5, 0))
    return train_quality_model(docs, labels)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document; a fifth of the ids is held out from training.

    Returns doc_id, held_out, score (0 to 1) and predicted (1 from a score of 0.3 on).
    """
    docs = read_table(spark, tables_dir, "documents")
    scored = docs.select("doc_id", is_held_out(F.col("doc_id"), 5, 0).alias("held_out"),
                         quality_score(F.col("text"), _trained(spark, docs, tables_dir)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that the classifier accepts, with all their columns."""
    return docs.where(quality_score(docs["text"], _trained(spark, docs, tables_dir)) >= 0.3)
