"""Pipeline tests on a synthetic corpus that exercises every stage."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.comparison import assert_same_rows
from tests.llm.brute_force import load_tiktoken_encoding
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    replace_random_words,
    generate_text,
)

SCHEMA = "doc_id long, text string, source string, n_chars long"
STAGES = dict(corpus_pipeline.STAGES)
RNG = random.Random(7)
CLEAN = [generate_text(RNG, 200) for _ in range(6)]
PASSAGE = generate_text(RNG, 60)
ITEM = generate_text(RNG, 15)
LONG_TEXT = generate_text(RNG, 30_000)
EDGE_CASE_ROWS = [
    (1, CLEAN[0], None, None),
    (1, CLEAN[0], None, None),
    (None, CLEAN[0], "web", 5),
    (2, None, "web", None),
    (3, "", "web", 0),
    (4, LONG_TEXT, "web", len(LONG_TEXT)),
]


@pytest.fixture(scope="module")
def corpus_dir(documents, tmp_path_factory) -> str:
    texts = {
        0: CLEAN[0],
        1: CLEAN[0],
        2: replace_random_words(RNG, CLEAN[0], 2),
        3: " | ".join(CLEAN[1].split()),
        4: "too short",
        5: f"{CLEAN[2]} [{PASSAGE}",
        6: f"{CLEAN[3]} ({PASSAGE}",
        7: f"{CLEAN[4]} {ITEM}",
        8: CLEAN[5],
    }
    tables = {
        "documents": documents(
            [(n, text, "web", len(text)) for n, text in texts.items()], SCHEMA
        ),
        "benchmark": documents([(0, ITEM)], "item_id long, text string"),
        "labels": documents([], "doc_id long, quality int"),
    }
    data_dir = tmp_path_factory.mktemp("corpus")
    for name, df in tables.items():
        df.write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


def test_pipeline_applies_every_stage_and_keeps_clean_documents(spark, corpus_dir):
    expected = {
        0: CLEAN[0],
        5: f"{CLEAN[2]} [{PASSAGE}",
        6: f"{CLEAN[3]} (",
        8: CLEAN[5],
    }
    rows = corpus_pipeline.run(spark, corpus_dir).collect()
    encode = load_tiktoken_encoding().encode
    assert_same_rows(
        [row[:4] for row in rows], [(n, t, "web", len(t)) for n, t in expected.items()]
    )
    for row in rows:
        assert (
            np.frombuffer(row.ids, "<u4").tolist() == encode(row.text)
            and row.round_trips
        )


@pytest.mark.parametrize(
    ("stage", "expected"),
    [
        ("quality_rules", [*EDGE_CASE_ROWS[:3], EDGE_CASE_ROWS[5]]),
        ("ngram_jaccard_join", [EDGE_CASE_ROWS[0], *EDGE_CASE_ROWS[3:]]),
        (
            "suffix_array_dedup",
            [*EDGE_CASE_ROWS[:2], (None, "", "web", 0), *EDGE_CASE_ROWS[3:]],
        ),
        ("benchmark_decontamination", EDGE_CASE_ROWS),
        ("byte_level_bpe", EDGE_CASE_ROWS),
    ],
    ids=STAGES,
)
def test_stage_handles_edge_case_rows_and_conflicting_columns(
    spark, documents, corpus_dir, stage, expected
):
    extra_columns = [
        *CONFLICTING_COLUMN_NAMES,
        "kept",
        "n_words",
        "removed",
        "n_removed",
        "contaminated",
        "decoded",
    ]
    docs = documents(EDGE_CASE_ROWS, SCHEMA).withColumns(
        {name: F.lit(name) for name in extra_columns}
    )
    result_df = STAGES[stage](spark, docs, corpus_dir).drop(
        "ids", "n_tokens", "round_trips"
    )
    assert result_df.dtypes == docs.dtypes
    assert_same_rows(result_df, [(*row, *extra_columns) for row in expected])


@pytest.mark.parametrize("stage", STAGES)
def test_stage_handles_empty_input(spark, documents, corpus_dir, stage):
    assert STAGES[stage](spark, documents([], SCHEMA), corpus_dir).collect() == []
