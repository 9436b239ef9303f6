"""Corpus operators on small invented texts, against brute force, round trips and held-out accuracy."""

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from reckon.llm import bytewords, exact_dedup, jaccard_join, language, pfor, phrase_index, quality, token_ids

LOWER = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})
# Made-up odd texts: nulls, blanks, white space outside ASCII, other scripts, markers, long words.
ODD = [None, "", " ", "\t\n", "A", "a b", "one two three four", "a   b", "x   y　", "<|endoftext|> it's  they'll\n\n",
       "日本語 テスト です", "é" * 3000 + " " + "z " * 2000, "w" * 100_000, "12,3!!a--b × ÷x", "\x00 \x1c a"]


def words(text, pattern=r"[^\x20\x09-\x0D]+"):
    return re.findall(pattern, (text or "").translate(LOWER))


def documents(spark, texts, start=0):
    rows = [(start + i, text, "clash") for i, text in enumerate(texts)]
    # The extra column has the name of a result column.
    return spark.createDataFrame(rows, "doc_id long, text string, score string")


def invented(seed, count, length=60, vocabulary=400):
    draw = random.Random(seed)
    return [" ".join(f"w{draw.randrange(vocabulary)}" for _ in range(length)) for _ in range(count)]


@pytest.mark.parametrize("alphabet, pattern", [
    (bytewords.SPACED_LOWER, r"[^\x20\x09-\x0D]+"),
    (bytewords.ALPHANUMERIC_LOWER, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")])
def test_words_and_hashes_agree_with_regular_expressions(alphabet, pattern):
    texts, seen = ODD + invented(1, 20), {}
    for first, end, data, offsets in bytewords.text_slices(pa.array(texts), 5_000):
        hashes, rows = bytewords.word_hashes(data, offsets, alphabet)
        for row, text in enumerate(texts[first:end]):
            own = words(text, pattern)
            assert rows[row + 1] - rows[row] == len(own)
            for word, value in zip(own, hashes[rows[row]:rows[row + 1]].tolist()):
                assert seen.setdefault(word, value) == value
    assert len(set(seen.values())) == len(seen)


def test_exact_duplicates(spark):
    texts = ODD + ["same"] * 50 + ["Same", "same "] + invented(2, 30) * 2
    found = exact_dedup.exact_duplicates(documents(spark, texts), counters=3).collect()
    assert len(found) == len(texts)
    for row in found:
        text = texts[row.doc_id] or ""
        own = [i for i, other in enumerate(texts) if (other or "") == text]
        assert (row.keep_id, row.group_size, row.kept) == (own[-1], len(own), row.doc_id == own[-1])
        assert row.text_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert exact_dedup.exact_duplicates(documents(spark, [])).count() == 0


def test_misra_gries_keeps_every_frequent_value():
    values = np.array([b"a"] * 40 + [b"b"] * 30 + [b"%d" % i for i in range(60)], object)
    np.random.default_rng(0).shuffle(values)
    summary = exact_dedup.misra_gries(iter(np.array_split(values, 7)), 5)
    assert {b"a", b"b"} <= set(summary) and len(summary) <= 5 and summary[b"a"] <= 40


def brute_groups(texts):
    sets = []
    for text in texts:
        own = words(text)
        sets.append({tuple(own[i:i + 5]) for i in range(len(own) - 4)} if len(own) >= 5 else {tuple(own)} - {()})
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if x == old else x for x in group]
    return {i: (len(own), group[i]) for i, own in enumerate(sets)}


def near_copies(seed, count, changes):
    draw, base = random.Random(seed), invented(seed, 1, 120)[0].split()
    out = []
    for _ in range(count):
        own = list(base)
        for at in draw.sample(range(len(own)), draw.randrange(changes)):
            own[at] = f"new{draw.randrange(10**6)}"
        out.append(" ".join(own))
    return out


def test_near_duplicate_groups_equal_brute_force(spark, monkeypatch):
    short = [" ".join(random.Random(i).choices("abc", k=i % 14)) for i in range(120)]
    shared = " ".join(invented(5, 1, 30))
    texts = ODD + short + near_copies(3, 60, 9) + [f"{shared} {x}" for x in invented(6, 40)] + invented(7, 20) * 2
    expected = brute_groups(texts)

    def found():
        return {x.doc_id: (x.n_shingles, x.component_id)
                for x in jaccard_join.near_duplicate_groups(documents(spark, texts)).collect()}

    assert found() == expected
    # Contents of a few sets are treated like those of very many, and compared in small blocks.
    with monkeypatch.context() as small:
        for name, value in {"SAMPLED": 1, "HOT_MEMBERS": 3, "BLOCK_MEMBERS": 5}.items():
            small.setattr(jaccard_join, name, value)
        assert found() == expected
    # If signatures told no differences at all, every set would be compared with all others.
    write = jaccard_join.JaccardJoin._written
    monkeypatch.setattr(jaccard_join.JaccardJoin, "_written", lambda self, table, purpose: write(
        self, table.withColumn("told", F.lit(0).cast("long")) if purpose == "nodes" else table, purpose))
    assert found() == expected
    assert jaccard_join.near_duplicate_groups(documents(spark, [])).count() == 0


def test_sets_without_enough_signatures_are_compared_with_all():
    texts = near_copies(9, 12, 4)
    slices = list(bytewords.text_slices(pa.array(texts)))
    sets = jaccard_join.ngram_sets(slices[0][2], slices[0][3])
    nodes = jaccard_join._set_keys(sets).tolist()
    compare = jaccard_join._compare_with(nodes[:4], sets[:4], 5)
    links = {(a, b) for batch in compare(iter([pa.RecordBatch.from_pydict({"text": texts})]))
             for a, b in zip(*batch.to_pydict().values())}
    expected = {(nodes[i], nodes[j]) for i in range(12) for j in range(4) if nodes[i] != nodes[j]
                and 100 * len(np.intersect1d(sets[i], sets[j])) >= 75 * len(np.union1d(sets[i], sets[j]))}
    assert links == expected and links


def test_contamination_equals_brute_force(spark):
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    items = [*invented(11, 6, 20), "Only Five words, right here", None, "", "..."]
    texts = ODD + invented(12, 10) + [f"start {items[0]} end", items[1].upper(), items[2][:60], f"x {items[6]} " * 3,
                                      " ".join(invented(13, 1, 900)) + items[3]]
    table = spark.createDataFrame(list(enumerate(items)), "item_id int, text string")
    windows = {}
    for number, text in enumerate(items):
        own = words(text, pattern)
        size = min(13, len(own))
        for i in range(len(own) - size + 1 if size else 0):
            windows.setdefault(tuple(own[i:i + size]), set()).add(str(number))
    for row in phrase_index.contamination(documents(spark, texts), table).collect():
        own, hit, found = words(texts[row.doc_id], pattern), set(), set()
        for window, numbers in windows.items():
            for i in range(len(own) - len(window) + 1):
                if tuple(own[i:i + len(window)]) == window:
                    hit.update(range(i, i + len(window)))
                    found |= numbers
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        assert (row.n_words, row.n_hit, row.n_items, row.items_sha256) == (len(own), len(hit), len(found), digest)
        assert row.contaminated == (len(hit) > 0 and 20 * len(hit) >= len(own))


def test_rows_that_share_an_id_or_have_none_are_kept_by_their_texts(spark, tmp_path):
    clean, copied, tested = invented(21, 3, 40), invented(22, 1, 40)[0], invented(23, 1, 40)[0]
    rows = [(1, clean[0]), (1, tested), (None, tested), (None, clean[1]), (2, copied), (3, copied), (3, clean[2]),
            (None, copied), (None, None), (4, "")]
    spark.createDataFrame(rows, "doc_id long, text string").repartition(3).write.parquet(str(tmp_path / "documents"))
    spark.createDataFrame([(1, tested)], "item_id int, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = spark.read.parquet(str(tmp_path / "documents"))

    def left(found):
        return sorted(map(tuple, found.collect()), key=repr)

    assert left(phrase_index.clean_documents(spark, docs, str(tmp_path))) == sorted(
        [row for row in rows if row[1] != tested], key=repr)
    assert left(jaccard_join.keep_one_of_each_group(spark, docs, str(tmp_path))) == sorted(
        [row for row in rows if row not in [(None, tested), (3, copied), (None, copied)]], key=repr)


def test_proximity_matches_find_words_in_any_order(spark, tmp_path):
    docs = documents(spark, ["red one two green three blue", "red x x x x x x green blue", "blue green", "red", "blue green red"])
    phrase_index.build_index(docs, str(tmp_path / "index"))
    items = spark.createDataFrame([("q", "red green blue")], "item_id string, text string")
    index = spark.read.parquet(str(tmp_path / "index"))
    found = phrase_index.find_items(index, items, within=6).collect()
    docs_of = {row.segment: row.doc_ids for row in index.collect()}
    assert {docs_of[row.segment][row.doc] for row in found} == {0, 4}


@pytest.mark.parametrize("count", [0, 1, 1023, 1024, 1025, 600_000])
def test_packed_ids_round_trip(count):
    ids = np.random.default_rng(count).zipf(1.3, count).clip(0, 2**32 - 1).astype(np.uint32)
    file = pa.BufferOutputStream()
    writer = pfor.IdWriter(file)
    writer.add([None], np.array([count // 2]), ids[:count // 2])
    writer.add([5], np.array([count - count // 2]), ids[count // 2:])
    writer.finish()
    data = file.getvalue()
    reader = pa.BufferReader(data)

    class Source:
        @staticmethod
        def read_at(size, position):
            reader.seek(position)
            return reader.read(size)

    footer = pfor.read_footer(Source, data.size)
    assert footer.doc_ends.tolist() == [count // 2, count] and footer.is_null.tolist() == [True, False]
    assert (pfor.read_range(Source, footer, 0, count) == ids).all()
    assert (pfor.read_range(Source, footer, count // 3, count // 2) == ids[count // 3:count // 2]).all()


@pytest.mark.parametrize("file_documents", [1_000_000, 1])
def test_token_files_hold_what_the_tokenizer_gives(spark, monkeypatch, file_documents):
    texts = ODD + invented(14, 20)
    monkeypatch.setattr(token_ids, "FILE_DOCUMENTS", file_documents)
    rows = token_ids.encoded_corpus(spark, documents(spark, texts), "").orderBy("doc_id").collect()
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer, start = token_ids.Tokenizer.from_file(path), 0
    tokenizer.encode_special_tokens = True
    for row, text in zip(rows, texts, strict=True):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_quality_model_tells_held_out_texts_apart(spark):
    good, bad = invented(15, 150, 30), [x.replace(" ", " | ").upper() for x in invented(16, 150, 30)]
    docs = documents(spark, good + bad + ODD)
    labels = spark.createDataFrame([(i, int(i < 150)) for i in range(0, 300, 2)] + [(None, 1), (3, None)],
                                   "doc_id long, quality int")
    model = quality.train_quality_model(docs, labels)
    scores = dict(docs.select("doc_id", quality.quality_score(docs["text"], model)).collect())
    assert all((scores[i] >= 0.5) == (i < 150) for i in range(1, 300, 2))
    assert all(0 <= x <= 1 for x in scores.values()) and len(scores) == 300 + len(ODD)
    assert quality.train_quality_model(docs, labels.limit(0)).sum() == 0


@pytest.mark.parametrize("last", [None, "", " \t\n"])
def test_texts_without_words_at_the_end_get_the_score_of_the_bias(spark, last):
    weights = np.random.default_rng(0).normal(size=(1 << quality.BITS) + 1).astype(np.float32)
    docs = documents(spark, ["one two three", "four", last, last]).coalesce(1)
    scores = dict(docs.select("doc_id", quality.quality_score(docs["text"], weights)).collect())
    alone = documents(spark, ["one two three"]).select(quality.quality_score(F.col("text"), weights)).first()[0]
    bias = 1 / (1 + np.exp(-float(weights[-1])))
    assert scores[0] == pytest.approx(alone) and scores[2] == scores[3] == pytest.approx(bias)


def test_words_sum_over_all_segmentations():
    pieces = [b" ", b" a", b"a", b"b", b"ab", b"ba", b" ab"]
    table, chances = language.PieceTable(pieces), np.random.default_rng(0).random((len(pieces), 2))

    def total(word):
        if not word:
            return np.ones(2)
        return sum((chances[i] * total(word[len(x):]) for i, x in enumerate(pieces) if word.startswith(x)), np.zeros(2))

    for _, _, data, offsets in bytewords.text_slices(pa.array(["abba a BAB"])):
        lexicon, _ = language.find_words(data, offsets)
        found = language.word_log_chances(table, lexicon, chances)[lexicon.of]
    assert np.allclose(np.exp(found), [total(b" abba"), total(b" a"), total(b" bab")])


def test_long_words_sum_over_all_segmentations():
    pieces = sorted({*(bytes([i]) for i in range(256)), b" a", b"ab", b"ba", b" abba", b"bab", "é".encode(), "éa".encode()})
    table, chances = language.PieceTable(pieces), np.random.default_rng(1).random((len(pieces), 2)) / 50
    known, draw = dict(zip(pieces, np.log(chances))), random.Random(1)

    def log_total(word):
        sums = [np.zeros(2)]
        for end in range(1, len(word) + 1):
            parts = [sums[start] + known[word[start:end]] for start in range(max(0, end - 5), end) if word[start:end] in known]
            sums.append(np.logaddexp.reduce(parts, axis=0))
        return sums[-1]

    long = ["".join(draw.choices("abé", k=size)) for size in (3, 30, 31, 32, 200, 201, 200, 5_000)]
    for _, _, data, offsets in bytewords.text_slices(pa.array([" ".join(long), "ab", "", long[4].upper()])):
        found, rows = language.text_log_chances(table, data, offsets, chances)
    assert rows.tolist() == [0, 8, 9, 9, 10]
    assert np.allclose(found, [log_total(b" " + word.encode()) for word in [*long, "ab", long[4]]])


def test_languages_of_held_out_texts(spark):
    draw = random.Random(4)
    syllables = {"aa": ["the", "ing", "wh", "ou"], "bb": ["sch", "ein", "ü", "keit"]}
    rows = [(i, " ".join("".join(draw.choices(syllables[lang], k=3)) for _ in range(20)), lang)
            for i, lang in enumerate(["aa", "bb"] * 40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    pieces = language.vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    model = language.train_language_model(docs.where("doc_id < 40"), pieces)
    found = docs.select("lang", language.predicted_language(docs["text"], model).alias("x")).collect()
    assert all(row.lang == row.x.lang and 0 <= row.x.score <= 1 for row in found)
    odd = documents(spark, [None, "", "12 !?", "\U0001F600"])
    assert {x[0] for x in odd.select(language.predicted_language(odd["text"], model)["lang"]).collect()} == {"und"}
