"""Test the corpus jobs on sample data against SQL, reference tokenizers and labels."""

import hashlib
import zlib
from itertools import accumulate

import numpy as np
import pytest

from curbside.cli import main
from curbside.llm import queries
from curbside.llm.quality import assess_quality, train_line_model
from curbside.plans.registry import get_module_jobs, sql_definition
from curbside.sources.catalog import read_table
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.llm import brute_force

JOBS = get_module_jobs(queries)
BASE_PHRASES = {
    "mit": "under the mit license",
    "apache-2": "apache license version 2",
    "cc-by-nc": "cc by nc",
}


def pack_token_ids(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def sha256(content: bytes) -> str:
    return hashlib.sha256(content).hexdigest()


@pytest.mark.parametrize(
    "name", [name for name, job in JOBS.items() if sql_definition(job)]
)
def test_job_matches_sql_definition(spark, sample_dir, name):
    assert_matches_sql(
        JOBS[name](spark, sample_dir), sql_definition(JOBS[name]), sample_dir
    )


def test_license_scan_reports_all_base_phrase_matches(spark, sample_dir, sample_rows):
    def expected(text: str) -> tuple:
        words = brute_force.extract_normalized_words(text)
        matches = {
            start: label
            for label, phrase in BASE_PHRASES.items()
            for start, window in enumerate(
                brute_force.windows(words, len(phrase.split()))
            )
            if " ".join(window) == phrase
        }
        position_bounds = min(matches, default=None), max(matches, default=None)
        return (
            len(words),
            len(matches),
            *position_bounds,
            ",".join(sorted(set(matches.values()))),
        )

    actual = queries.license_scan(spark, sample_dir).collect()
    assert_same_rows(
        [row[:6] for row in actual], [(n, *expected(t)) for n, t in sample_rows()]
    )
    matched_rows = [row for row in actual if row.n_base]
    assert matched_rows and all(0 < row.score <= 1 for row in matched_rows)
    assert all(
        {*row.base_labels.split(",")} <= {*row.labels.split(",")}
        for row in matched_rows
    )


def test_bpe_digests_match_tiktoken(spark, sample_dir, sample_rows):
    encode = brute_force.load_tiktoken_encoding().encode_ordinary
    expected = [
        (
            doc_id,
            len(ids := encode(text)),
            sha256(pack_token_ids(ids)),
            sha256(text.encode()),
        )
        for doc_id, text in sample_rows()
    ]
    assert_same_rows(queries.bpe_round_trip(spark, sample_dir), expected)


def test_token_file_round_trip_matches_reference_tokenizer(
    spark, sample_dir, sample_rows
):
    encoded = [
        (n, [*ids, 1])
        for n, ids in sorted(brute_force.encode_with_reference_tokenizer(sample_rows()))
    ]
    offsets = accumulate((len(ids) for _, ids in encoded), initial=0)
    expected = [
        (n, next(offsets), len(ids), zlib.crc32(pack_token_ids(ids)))
        for n, ids in encoded
    ]
    assert_same_rows(queries.token_file_round_trip(spark, sample_dir), expected)


def test_quality_metrics_match_brute_force(spark, sample_dir, sample_rows):
    actual = queries.quality_verdicts(spark, sample_dir).collect()
    expected = [
        (doc_id, *brute_force.compute_quality_metrics(text))
        for doc_id, text in sample_rows()
    ]
    assert_same_rows([row[:6] for row in actual], expected)
    assert not any(row.base_failed and row.kept for row in actual)


def test_quality_verdicts_agree_with_held_out_labels(spark, sample_dir):
    docs, labels = (
        read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    model = train_line_model(docs, labels.where("doc_id % 2 = 0"))
    test_df = assess_quality(docs, model).join(labels.where("doc_id % 2 = 1"), "doc_id")
    grouped = (
        test_df.where("NOT base_failed")
        .selectExpr("quality", "int(kept)")
        .groupBy("quality")
    )
    retention_rates = dict(grouped.avg("kept").collect())
    assert retention_rates[1] > 0.98 and retention_rates[0] < 0.2


def test_toxicity_agrees_with_held_out_labels(spark, sample_dir, sample_rows):
    labels = dict(sample_rows("labels", "doc_id toxic"))
    scored = queries.toxicity_scores(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in scored
    )
    held_out = [row for row in scored if row.held_out and row.doc_id in labels]
    assert np.mean([row.predicted for row in held_out if labels[row.doc_id]]) > 0.8
    assert np.mean([row.predicted for row in held_out if not labels[row.doc_id]]) < 0.02


def test_cli_counts_tokens_in_flat_files(spark, warehouse, tmp_path):
    np.array([5, 6, 0, 7, 0], "<u2").tofile(tmp_path / "tokens.bin")
    command = ["flat_file_totals", str(tmp_path / "tokens.bin"), "0"]
    assert main([*command, "--save", warehouse.path("totals")], JOBS) == 0
    assert warehouse.table("totals").read().first()[1:] == (2, 3, 2, True)
