"""Sequence packing against brute force and the tokenizer's own ids."""

import os
import random

import numpy as np
import pytest

from reckon.llm import bins, packing
from tests.llm.test_text_operators import ODD, documents, invented

CAPACITY = 64


def fewest_bins(items, capacity):
    """The optimum, by trying every bin for every item."""
    best = len(items)

    def place(at, rooms):
        nonlocal best
        if len(rooms) >= best:
            return
        if at == len(items):
            best = len(rooms)
            return
        for i in range(len(rooms)):
            if rooms[i] >= items[at] and rooms[i] not in rooms[:i]:
                place(at + 1, [*rooms[:i], rooms[i] - items[at], *rooms[i + 1:]])
        place(at + 1, [*rooms, capacity - items[at]])

    place(0, [])
    return best


@pytest.mark.parametrize("seed", range(40))
def test_small_packings_are_optimal(seed):
    draw = random.Random(seed)
    items = sorted((draw.randint(1, draw.choice([12, 20, 30])) for _ in range(draw.randint(0, 11))), reverse=True)
    counts = np.bincount(np.array(items, int), minlength=31)
    found = bins.pack(counts, 30)
    held = sorted((x for filling, times in found for x in filling * times), reverse=True)
    assert held == items and all(sum(filling) <= 30 for filling, _ in found)
    assert sum(times for _, times in found) == fewest_bins(items, 30) >= bins.lower_bound(counts, 30)


def test_completion_beats_best_fit_on_many_items():
    counts = np.bincount(np.random.default_rng(0).integers(250, 420, 100_000), minlength=1025)
    completed = sum(times for _, times in bins.pack(counts, 1024))
    assert bins.lower_bound(counts, 1024) <= completed < sum(times for _, times in bins.best_fit(counts, 1024))


def test_sequences_hold_every_document_once(spark):
    texts = ODD + invented(1, 60, 8) + ["same text"] * 200
    docs = documents(spark, texts).unionByName(documents(spark, ["again", "no id"], 3)).repartition(3)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    found = packing.packed_pieces(docs.selectExpr("if(doc_id = 4, null, doc_id) as doc_id", "text", "score"), path, CAPACITY)
    found.cache()
    rows, sequences = found.collect(), dict(packing.packed_sequences(found).collect())
    assert all(0 < len(ids) <= 4 * CAPACITY for ids in sequences.values())
    assert sum(map(len, sequences.values())) == sum(len(row.ids) for row in rows)
    tokenizer = packing.PieceEncoder(path).tokenizer
    own = {}
    for row in rows:
        assert len(row.ids) == 4 * row.length
        assert sequences[row.sequence_id][4 * row.offset:4 * (row.offset + row.length)] == row.ids
        assert row.piece == 0 or row.length == CAPACITY
        own.setdefault(row.doc_id, []).append(row)
    for i, text in enumerate(texts):
        if i not in (3, 4):
            parts = sorted(own[i], key=lambda row: row.piece)
            assert [row.start for row in parts] == [sum(x.length for x in parts[:k]) for k in range(len(parts))]
            ids = np.frombuffer(b"".join(row.ids for row in parts), "<u4").tolist()
            assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
    # Documents that share an id, or have none, are packed on their own.
    assert len(own[3]) == 2 and len(own[None]) == 2
    assert len(sequences) <= sum(row.length for row in rows) // CAPACITY + 2


def test_no_documents_give_no_sequences(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    assert packing.packed_pieces(documents(spark, ["x"]).limit(0), path).count() == 0
