"""Operators over tables without rows, as the first run of a new feed may find them."""

import pytest

from reckon.llm import chat_repair, html_text, language, phrase_index, token_ids

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
    "conversations": "conv_id long, turn int, role string, text string",
}


@pytest.fixture(scope="module")
def empty_tables(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for name, schema in SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


@pytest.mark.parametrize("job", [
    chat_repair.repaired_conversations, html_text.page_texts, language.document_languages,
    phrase_index.document_contamination, token_ids.document_token_ids], ids=lambda job: job.__name__)
def test_empty_tables_give_no_rows(spark, empty_tables, job):
    result = job(spark, empty_tables)
    assert result.columns
    assert result.collect() == []
