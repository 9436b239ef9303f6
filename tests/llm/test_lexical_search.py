"""Ranked search against scores of all documents worked out one by one."""

import math
import random
from collections import Counter

import pytest

from reckon.llm import lexical_search
from reckon.session import scratch_dir
from tests.llm.test_text_operators import ODD, documents, invented, words

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def ranked(texts, queries, most):
    """Every document scored for every query."""
    counts = [Counter(words(text, TERM)) for text in texts]
    held = [sum(own.values()) for own in counts]
    documents_, total = sum(1 for n in held if n), sum(held)
    seen = Counter(term for own in counts for term in own)
    result = {}
    for query, text in queries:
        found = []
        for doc, own in enumerate(counts):
            norm, score = 75 + 25 * held[doc] * documents_ // max(1, total), 0
            for term in words(text, TERM):
                if own[term]:
                    weight = math.floor(1000 * math.log((2 * documents_ + 2) / (2 * seen[term] + 1)))
                    score += weight * (10**9 * own[term] // (1000 * own[term] + 12 * norm))
            if score > 0:
                found.append((-score, doc))
        result[query] = [(rank, doc, -score) for rank, (score, doc) in enumerate(sorted(found)[:most], 1)]
    return result


@pytest.mark.parametrize("most", [3, 20])
def test_search_finds_the_highest_scores(spark, monkeypatch, most):
    draw = random.Random(most)
    texts = ODD + invented(1, 150, 30) + ["w1 w2 w3 w3 w3"] * 40 + [" ".join(["w5"] * k) for k in range(1, 30)]
    texts += [" ".join(f"w{int(draw.paretovariate(0.6)) % 400}" for _ in range(draw.randrange(1, 900))) for _ in range(100)]
    queries = [(f"q{i}", " ".join(f"W{draw.randrange(400)}" for _ in range(12))) for i in range(20)]
    queries += [("repeats", "w3 w3 w1"), ("none", "!?"), ("null", None), ("unknown", "zzz"), ("many", "w5"), ("其", "日本語 é")]
    monkeypatch.setattr(lexical_search, "PART_TERMS", 50)
    monkeypatch.setattr(lexical_search, "BLOCK_BYTES", 400)
    path = scratch_dir(spark, "test-index")
    lexical_search.build_index(documents(spark, texts).repartition(3), path)
    items = spark.createDataFrame(queries, "item_id string, text string")
    found = {query: [] for query, _ in queries}
    for row in lexical_search.search(spark.read.parquet(path), items, most=most).collect():
        found[row.item_id].append((row["rank"], row.doc_id, row.score))
    expected = ranked(texts, queries, most)
    assert {query: sorted(rows) for query, rows in found.items()} == expected


def test_odd_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a b"), (7, "a b"), (7, "a b"), (1, "c"), (2, "d")], "doc_id long, text string")
    items = spark.createDataFrame([(None, "a"), (None, "a"), ("x", "d")], "item_id string, text string")
    for rows, queries, count in ((docs, items, 7), (docs.limit(0), items, 0), (docs, items.limit(0), 0)):
        path = scratch_dir(spark, "test-index")
        lexical_search.build_index(rows, path)
        found = lexical_search.search(spark.read.parquet(path), queries).collect()
        assert len(found) == count
        assert [row.doc_id for row in found if row["rank"] == 3] == [None] * (2 * (count > 0))
