"""The stages of the corpus pipeline, one after another, on small tables made up for the test."""

import random

import corpus_pipeline


def test_stages_keep_whole_documents_and_their_columns(spark, tmp_path):
    draw = random.Random(1)

    def text(kind):
        return " ".join(f"{kind}{draw.randrange(20)}" for _ in range(60))

    rows = [(i, text("good" if i % 2 else "bad"), "en", f"s{i % 3}") for i in range(240)]
    tested = text("good")
    rows += [(1001, rows[1][1], "en", "s1"), (1003, tested, "en", "s0"), (1005, None, None, None)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, int(i % 2)) for i in range(240)], "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([("q", tested)], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))

    docs, kept = spark.read.parquet(str(tmp_path / "documents.parquet")), []
    columns = docs.columns
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        path = str(tmp_path / f"stage{number}")
        stage(spark, docs, str(tmp_path)).write.parquet(path)
        docs = spark.read.parquet(path)
        kept.append([row.doc_id for row in docs.collect()])
        if number < 4:
            assert docs.columns == columns
            assert {tuple(row) for row in docs.collect()} <= set(rows)

    good, different, clean, mixed, encoded = kept
    assert sum(i % 2 for i in good if i < 240) >= 115 and sum(i % 2 == 0 for i in good) <= 5
    assert set(good) - set(different) == {1001} and set(different) - set(clean) == {1003}
    assert set(mixed) <= set(clean) and sorted(encoded) == sorted(mixed)
