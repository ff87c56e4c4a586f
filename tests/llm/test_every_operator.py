"""Contract tests for all operators: empty input, pass-through columns and invalid UTF-8."""

import pytest
from pyspark.sql import functions as F

from curbside.llm.bpe import encode_documents
from curbside.llm.decontamination import find_contamination
from curbside.llm.jaccard import JaccardJoin
from curbside.llm.licenses import scan_licenses
from curbside.llm.quality import assess_quality
from curbside.llm.substring_dedup import remove_repeated_passages
from curbside.llm.suffix_dedup import remove_repeated_bytes
from curbside.llm.token_files import tokenize_documents
from curbside.llm.toxicity import score_toxicity, train_toxicity_model
from tests.comparison import assert_same_rows
from tests.llm.corpora import CONFLICTING_COLUMN_NAMES, generate_corpus_with_duplicates

OPERATORS = {
    "licenses": scan_licenses,
    "bpe": lambda docs: encode_documents(docs, round_trip=True),
    "jaccard": lambda docs: JaccardJoin(docs).deduplicated(),
    "quality": assess_quality,
    "tokenizer": lambda docs: tokenize_documents(docs, word_by_word=True),
    "toxicity": lambda docs: score_toxicity(
        docs,
        train_toxicity_model(docs, docs.selectExpr("doc_id", "doc_id % 2 AS toxic")),
    ),
    "contamination": lambda docs: find_contamination(
        docs, docs.selectExpr("doc_id AS item_id", "text").where("item_id < 3")
    ),
    "repeated bytes": remove_repeated_bytes,
    "repeated passages": remove_repeated_passages,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_preserves_row_count_for_empty_and_null_input(documents, name):
    assert OPERATORS[name](documents([])).collect() == []
    assert len(OPERATORS[name](documents([(None, None)])).collect()) == 1


@pytest.mark.parametrize("name", OPERATORS)
def test_overwrites_output_columns_and_preserves_other_columns(documents, name):
    docs = documents(generate_corpus_with_duplicates(size=20))
    baseline_df = OPERATORS[name](docs)
    extra_columns = {
        column: F.array(F.lit(column))
        for column in baseline_df.columns[2:] + CONFLICTING_COLUMN_NAMES
    }
    result_df = OPERATORS[name](docs.withColumns(extra_columns))
    assert sorted(result_df.columns) == sorted(
        baseline_df.columns + CONFLICTING_COLUMN_NAMES
    )
    rows = result_df.collect()
    assert_same_rows(
        [[row[column] for column in baseline_df.columns] for row in rows],
        baseline_df.collect(),
    )
    assert all(
        row[column] == [column] for row in rows for column in CONFLICTING_COLUMN_NAMES
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_invalid_utf8_does_not_raise(documents, name):
    # Synthetic text with deliberately invalid UTF-8 bytes.
    rows = [(doc_id, b"cc by nc \xff\xfe broken \xc3 " * 20) for doc_id in (1, 2)]
    docs = documents(rows, "doc_id long, text binary").selectExpr(
        "doc_id", "string(text) AS text"
    )
    OPERATORS[name](docs).write.format("noop").mode("overwrite").save()
