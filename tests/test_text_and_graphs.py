import collections
import os
import random
import tempfile

from reckon.operators.components import connected_components
from reckon.sources.text import read_text_files

# File contents made up for the test: a byte-order mark, carriage returns, an
# empty last line, non-ASCII text and an empty file.
FILES = {
    "orders/a.csv": ["﻿o1,p1,1", "o2,p2,2\r", "", "é,ß,3"],
    "orders/b.csv": ["x"],
    "receipts/c.csv": ["p1,wechat,1", ""],
    "receipts/empty.csv": [],
}


def _write(folder, charset):
    for name, lines in FILES.items():
        path = os.path.join(folder, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as f:
            f.write("\n".join(lines).encode(charset))


def test_text_files_round_trip_exactly(spark):
    """Every line comes back as written; an empty file is one empty line."""
    folder = tempfile.mkdtemp(prefix="reckon-text-")
    _write(folder, "utf-8")
    got = {(r["file_name"], r["line_no"]): r["value"] for r in read_text_files(spark, folder).collect()}
    want = {(n, i + 1): v for n, lines in FILES.items() for i, v in enumerate(lines or [""])}
    assert got == want
    ended = {(r["file_name"], r["line_no"]) for r in read_text_files(spark, folder, ended=True).collect()}
    assert ended == {(n, i) for n, lines in FILES.items() for i in range(1, len(lines) + (lines[-1:] != [""]))}


def test_latin1_files_decode(spark):
    folder = tempfile.mkdtemp(prefix="reckon-latin1-")
    path = os.path.join(folder, "f.csv")
    with open(path, "wb") as f:
        f.write("é,ß,3\nÿ".encode("iso-8859-1"))
    got = [r["value"] for r in read_text_files(spark, folder, "ISO-8859-1").orderBy("line_no").collect()]
    assert got == ["é,ß,3", "ÿ"]


def _union_find_components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n: min(m for m in parent if find(m) == find(n)) for n in parent}


def test_connected_components_match_union_find(spark):
    rng = random.Random(7)
    edges = [(f"n{rng.randint(0, 60):02d}", f"n{rng.randint(0, 60):02d}") for _ in range(70)]
    edges += [(f"c{i:03d}", f"c{i + 1:03d}") for i in range(40)]  # a long chain
    df = spark.createDataFrame(edges, "a string, b string")
    got = {r["node"]: r["component"] for r in connected_components(df).collect()}
    assert got == _union_find_components(edges)
