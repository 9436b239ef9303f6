"""Language identification by unigram piece models, summed over all segmentations.

A word can be cut into pieces of a fixed vocabulary in many ways.  Each language gives every
piece a probability, and a word's probability is the sum over all its segmentations, found by
a forward algorithm.  A text's language is the one under which its words are likeliest.

The vocabulary comes from a public tokenizer; the piece probabilities are learned by
expectation-maximisation on a bounded sample of labelled texts for each language.  Words are
runs of letters in lower case, however long: in scripts without spaces a word may be a sentence.  Each
different word of a slice of texts is scored once, for all languages together.  Only the fit sees
words of over :data:`WORD_BYTES` bytes in parts.

A text that is null or has no letter gets the language ``und`` with score 0, as does every text
if nothing could be learned.  Equal scores go to the first language in order.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from reckon.llm.bytewords import BYTE_VALUES, LETTERS_LOWER, hash_spans, power_tables, split_words, text_slices
from reckon.llm.quality import is_held_out
from reckon.llm.ranking import first_rows
from reckon.session import share_package
from reckon.sources.tables import read_table

#: Labelled texts of each language that its model is fitted on, chosen by a hash of their ids.
MAX_TRAIN_TEXTS = 1_000
WORD_BYTES = 32
ROUNDS = 4
#: Expected uses that every piece has besides those seen.
SMOOTHING = 0.05
_WORDS_AT_ONCE = 20_000
_START = ord(" ")


def vocabulary(model_file: str) -> list[bytes]:
    """The vocabulary's pieces of lower-case letters, and all single bytes, so every word has a segmentation.

    A blank at the start of a piece stands for the start of a word.
    """
    model = SentencePieceProcessor(model_file=model_file)
    pieces = {model.id_to_piece(i).replace("▁", " ") for i in range(model.get_piece_size())}
    kept = {x.encode() for x in pieces if x == x.lower() and x.removeprefix(" ").isalpha()}
    return sorted({x for x in kept if len(x) <= WORD_BYTES} | {bytes([i]) for i in range(256)})


class PieceTable:
    """Finds vocabulary pieces in many words at once by their hashes."""

    def __init__(self, pieces: list[bytes]):
        data = np.frombuffer(b"".join(pieces), np.uint8).astype(np.int64)
        ends = np.cumsum([len(x) for x in pieces])
        hashes = np.array([self._hashes(data[end - len(x):end, None])[-1, 0] for x, end in zip(pieces, ends)], np.uint64)
        self.order = np.argsort(hashes)
        self.hashes = hashes[self.order]
        self.longest = max(map(len, pieces))
        self.seen = np.zeros(1 << 20, bool)
        self.seen[hashes >> np.uint64(44)] = True

    @staticmethod
    def _hashes(letters: np.ndarray) -> np.ndarray:
        """Running hashes down the columns, each column being a word."""
        up, _ = power_tables(WORD_BYTES + 2)
        sums = np.zeros((len(letters) + 1, letters.shape[1]), np.uint64)
        np.cumsum(BYTE_VALUES[letters] * up[:len(letters), None], axis=0, out=sums[1:])
        return sums

    def edges(self, letters: np.ndarray, lengths: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """All pieces in words given as columns of bytes, longest word first.

        Yields start, end, the words that have a piece there, and the pieces.
        """
        sums, (_, down) = self._hashes(letters), power_tables(WORD_BYTES + 2)
        reaching = np.searchsorted(-lengths, -np.arange(len(letters) + 1), "right")
        for start in range(len(letters)):
            for end in range(start + 1, min(len(letters), start + self.longest) + 1):
                hashes = (sums[end, :reaching[end]] - sums[start, :reaching[end]]) * down[start]
                words = np.flatnonzero(self.seen[hashes >> np.uint64(44)])
                at = np.minimum(np.searchsorted(self.hashes, hashes[words]), len(self.hashes) - 1)
                found = self.hashes[at] == hashes[words]
                if found.any():
                    yield start, end, words[found], self.order[at[found]]


class Lexicon(NamedTuple):
    """Different words as columns of bytes, longest first; ``of`` gives each occurrence's column."""

    letters: np.ndarray
    lengths: np.ndarray
    of: np.ndarray


def _split(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lower-case bytes, and where their words start and end."""
    data = _folded(data)
    return data, *split_words(data, offsets, LETTERS_LOWER)[1:]


def _folded(data: np.ndarray) -> np.ndarray:
    """Lower-case ASCII and Latin-1 letters."""
    data = LETTERS_LOWER.fold.astype(np.uint8)[data]
    capital = np.flatnonzero((data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[1:] != 0x97) & (data[:-1] == 0xC3)) + 1
    data[capital] += 32
    return data


def find_words(data: np.ndarray, offsets: np.ndarray) -> tuple[Lexicon, np.ndarray]:
    """The different words of a slice of texts, long ones in parts, and where each text's words start and end."""
    data, starts, ends = _split(data, offsets)
    parts = -(-(ends - starts) // (WORD_BYTES - 1))
    part = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    starts = np.repeat(starts, parts) + part * (WORD_BYTES - 1)
    ends = np.minimum(np.repeat(ends, parts), starts + WORD_BYTES - 1)
    return _lexicon(data, starts, ends), np.searchsorted(starts, offsets)


def _lexicon(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Lexicon:
    """The different ones of short words."""
    _, first, of = np.unique(hash_spans(data, starts, ends, LETTERS_LOWER.fold), return_index=True, return_inverse=True)
    lengths = ends[first] - starts[first] + 1
    order = np.argsort(-lengths, kind="stable")
    place = np.empty_like(order)
    place[order] = np.arange(len(order))
    first, lengths = starts[first[order]], lengths[order]
    letters = np.zeros((int(lengths.max(initial=1)), len(order)), np.uint8)
    letters[0] = _START
    for at in range(1, len(letters)):
        reach = int(np.searchsorted(-lengths, -at, "left"))
        letters[at, :reach] = data[first[:reach] + at - 1]
    return Lexicon(letters, lengths, place[of])


def _blocks(lexicon: Lexicon) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    for first in range(0, len(lexicon.lengths), _WORDS_AT_ONCE):
        own = slice(first, first + _WORDS_AT_ONCE)
        yield own, lexicon.letters[:lexicon.lengths[first], own], lexicon.lengths[own]


def forward(edges: list, lengths: np.ndarray, chances: np.ndarray) -> np.ndarray:
    """Probability of each word's first letters, over all segmentations: (letters, words, languages)."""
    out = np.zeros((int(lengths[0]) + 1, len(lengths), chances.shape[1]))
    out[0] = 1
    for start, end, words, pieces in edges:
        out[end, words] += out[start, words] * chances[pieces]
    return out


def backward(edges: list, lengths: np.ndarray, chances: np.ndarray) -> np.ndarray:
    """Probability of the letters that follow, over all segmentations."""
    out = np.zeros((int(lengths[0]) + 1, len(lengths), chances.shape[1]))
    out[lengths, np.arange(len(lengths))] = 1
    for start, end, words, pieces in reversed(edges):
        out[start, words] += out[end, words] * chances[pieces]
    return out


def word_log_chances(table: PieceTable, lexicon: Lexicon, chances: np.ndarray) -> np.ndarray:
    """Logarithm of each different word's probability in each language."""
    out = np.empty((len(lexicon.lengths), chances.shape[1]))
    for own, letters, lengths in _blocks(lexicon):
        sums = forward(list(table.edges(letters, lengths)), lengths, chances)
        out[own] = np.log(sums[lengths, np.arange(len(lengths))])
    return out


def long_word_log_chances(table: PieceTable, data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                          chances: np.ndarray) -> np.ndarray:
    """As :func:`word_log_chances` for words of any length, given as byte spans.

    The sum runs over all words side by side, letter by letter, and remembers as many letters as the
    longest piece has.
    """
    order = np.argsort(starts - ends, kind="stable")
    starts, lengths = starts[order], (ends - starts)[order] + 1
    kept, languages = table.longest + 1, chances.shape[1]
    up, down = power_tables(int(lengths.max(initial=0)) + 2)
    hashes, sums = np.zeros((kept, len(starts)), np.uint64), np.zeros((kept, len(starts), languages))
    sums[0], scale, out = 1, np.zeros((len(starts), languages)), np.empty((len(starts), languages))
    reaching = np.searchsorted(-lengths, -np.arange(int(lengths.max(initial=0)) + 2), "right")
    for end in range(1, len(reaching) - 1):
        alive, going_on = int(reaching[end]), int(reaching[end + 1])
        letters = data[starts[:alive] + end - 2] if end > 1 else np.full(alive, _START, np.uint8)
        here = end % kept
        hashes[here, :alive] = hashes[(end - 1) % kept, :alive] + BYTE_VALUES[letters] * up[end - 1]
        begins = np.arange(max(0, end - table.longest), end)
        spans = (hashes[here, :alive] - hashes[begins % kept, :alive]) * down[begins, None]
        begin, word = np.nonzero(table.seen[spans >> np.uint64(44)])
        span = spans[begin, word]
        at = np.minimum(np.searchsorted(table.hashes, span), len(table.hashes) - 1)
        found = table.hashes[at] == span
        begin, word, piece = begins[begin[found]] % kept, word[found], table.order[at[found]]
        sums[here] = 0
        np.add.at(sums[here], word, sums[begin, word] * chances[piece])
        out[going_on:alive] = np.log(sums[here, going_on:alive]) + scale[going_on:alive]
        if end % 8 == 0 and going_on:
            # Keep the sums of long words from vanishing.
            most = sums[here, :going_on].copy()
            sums[:, :going_on] /= most
            scale[:going_on] += np.log(most)
    result = np.empty_like(out)
    result[order] = out
    return result


def text_log_chances(table: PieceTable, data: np.ndarray, offsets: np.ndarray, chances: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Logarithm of the probability of every word in a slice of texts, and where each text's words start and end."""
    data, starts, ends = _split(data, offsets)
    is_long = ends - starts >= WORD_BYTES
    logs = np.empty((len(starts), chances.shape[1]))
    short = _lexicon(data, starts[~is_long], ends[~is_long])
    logs[~is_long] = word_log_chances(table, short, chances)[short.of]
    if is_long.any():
        _, first, of = np.unique(hash_spans(data, starts[is_long], ends[is_long], LETTERS_LOWER.fold),
                                 return_index=True, return_inverse=True)
        logs[is_long] = long_word_log_chances(table, data, starts[is_long][first], ends[is_long][first], chances)[of]
    return logs, np.searchsorted(starts, offsets)


def fit_pieces(table: PieceTable, lexicon: Lexicon, counts: np.ndarray, rounds: int = ROUNDS) -> np.ndarray:
    """Piece probabilities (pieces, languages) from how often each language uses each word."""
    pieces = len(table.hashes)
    chances = np.full((pieces, counts.shape[1]), 1 / pieces)
    for _ in range(rounds):
        expected = np.full_like(chances, SMOOTHING)
        for own, letters, lengths in _blocks(lexicon):
            edges = list(table.edges(letters, lengths))
            before, after = forward(edges, lengths, chances), backward(edges, lengths, chances)
            share = counts[own] / after[0]
            for start, end, words, found in edges:
                uses = before[start, words] * chances[found] * after[end, words] * share[words]
                for language in range(counts.shape[1]):
                    expected[:, language] += np.bincount(found, uses[:, language], pieces)
        chances = expected / expected.sum(axis=0)
    return chances


class LanguageModel(NamedTuple):
    languages: list[str]
    pieces: list[bytes]
    chances: np.ndarray


def train_language_model(docs: DataFrame, pieces: list[bytes], id_col: str = "doc_id", text_col: str = "text",
                         lang_col: str = "lang", max_texts: int = MAX_TRAIN_TEXTS) -> LanguageModel:
    """Fit a model on at most ``max_texts`` texts of each language, those with the smallest id hashes.

    Rows with a null id or language are left out.
    """
    share_package(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.lower(text_col).alias("text"))
    chosen = first_rows(rows.select("id", "lang").where("id is not null and lang is not null"), ["lang"],
                        [F.xxhash64("id"), F.col("id")], max_texts).select("id", "lang")

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sample = pa.Table.from_batches(batches, pa.schema([("lang", pa.string()), ("text", pa.string())]))
        sample = sample.sort_by([("lang", "ascending"), ("text", "ascending")])
        if not len(sample):
            return
        encoded = sample["lang"].combine_chunks().dictionary_encode()
        size = sample["text"].nbytes + 1
        for _, _, data, offsets in text_slices(sample["text"], size):
            lexicon, ranges = find_words(data, offsets)
            lang = np.repeat(encoded.indices.to_numpy(), np.diff(ranges))
            many = len(encoded.dictionary)
            counts = np.bincount(lexicon.of * many + lang, minlength=len(lexicon.lengths) * many).reshape(-1, many)
            chances = fit_pieces(PieceTable(pieces), lexicon, counts.astype(float))
            yield pa.RecordBatch.from_pydict({"languages": [encoded.dictionary.to_pylist()], "chances": [chances.tobytes()]})

    model = (rows.join(F.broadcast(chosen), ["id", "lang"]).select("lang", "text").repartition(1)
             .mapInArrow(fit, "languages array<string>, chances binary").collect())
    languages = model[0]["languages"] if model else []
    chances = np.frombuffer(model[0]["chances"]) if model else np.empty(0)
    return LanguageModel(languages, pieces, chances.reshape(len(pieces), len(languages)))


def predicted_language(text: Column, model: LanguageModel) -> Column:
    """The likeliest language of a text and its probability, as a struct (lang, score)."""
    undecided = F.struct(F.lit("und").alias("lang"), F.lit(0.0).alias("score"))
    if not model.languages:
        return undecided
    spark = SparkSession.active()
    share_package(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang: string, score: double>")
    def predict(texts: pa.Array) -> pa.Array:
        table, best, score = PieceTable(shared.value.pieces), [], []
        for _, _, data, offsets in text_slices(texts):
            logs, rows = text_log_chances(table, data, offsets, shared.value.chances)
            sums = np.concatenate([np.zeros((1, logs.shape[1])), np.cumsum(logs, axis=0)])
            total = sums[rows[1:]] - sums[rows[:-1]]
            total -= total.max(axis=1, keepdims=True)
            best.append(total.argmax(axis=1))
            score.append(1 / np.exp(total).sum(axis=1))
        names = pa.array(shared.value.languages, pa.string())
        return pa.StructArray.from_arrays(
            [names.take(pa.array(np.concatenate(best) if best else np.empty(0, np.int64))),
             pa.array(np.concatenate(score) if score else np.empty(0))], ["lang", "score"])

    return F.when(F.coalesce(F.regexp_like(text, F.lit(r"\p{L}")), F.lit(False)), predict(F.lower(text))).otherwise(undecided)


def document_languages(spark: SparkSession, tables_dir: str, vocabulary_file: str | None = None) -> DataFrame:
    """Predict the language of every document; a quarter of the ids is held out from training.

    Returns doc_id, held_out, lang_pred and score (0 to 1).
    """
    docs = read_table(spark, tables_dir, "documents")
    vocabulary_file = vocabulary_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    held_out = is_held_out(F.col("doc_id"), 4, 2)
    model = train_language_model(docs.where(~held_out), vocabulary(vocabulary_file))
    return (docs.select("doc_id", held_out.alias("held_out"), predicted_language(F.col("text"), model).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score")))
