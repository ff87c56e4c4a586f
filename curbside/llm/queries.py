"""One reporting job per operator, run over the full `documents` table in a data directory.

Text and id outputs are reported as digests. If a report can be expressed in SQL, the equivalent
query is stored next to this module in a file named after the job.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.llm.bpe import encode_documents
from curbside.llm.decontamination import find_contamination
from curbside.llm.jaccard import JaccardJoin
from curbside.llm.licenses import scan_licenses
from curbside.llm.quality import assess_quality, train_line_model
from curbside.llm.substring_dedup import remove_repeated_passages
from curbside.llm.suffix_dedup import remove_repeated_bytes
from curbside.llm.tasks import ensure_min_partitions
from curbside.llm.token_counts import count_tokens, token_totals
from curbside.llm.token_files import (
    read_token_files,
    tokenize_documents,
    write_token_files,
)
from curbside.llm.toxicity import score_toxicity, train_toxicity_model
from curbside.scratch import new_scratch_path
from curbside.sources.catalog import read_table

# Signatures of three literal phrases that are reported even when a longer match suppresses them.
BASE_SIGNATURES = (
    "under the <mit> license",
    "<apache> license version 2",
    "<cc> by <nc>",
)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _join_sorted_distinct(values: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(values)), ",")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's licenses and the positions of its base signature matches."""
    base = F.filter(
        "detections", lambda detection: detection["signature"].isin(*BASE_SIGNATURES)
    )
    scanned = scan_licenses(
        ensure_min_partitions(_read_documents(spark, data_dir))
    ).withColumn("base", base)
    return scanned.select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.start").alias("first_word"),
        F.array_max("base.start").alias("last_word"),
        _join_sorted_distinct(F.col("base.label")).alias("base_labels"),
        _join_sorted_distinct(F.concat("base.label", "licenses")).alias("labels"),
        F.col("confidence").alias("score"),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document with byte-level BPE, and decode it again."""
    return encode_documents(
        ensure_min_partitions(_read_documents(spark, data_dir)), round_trip=True
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents with Jaccard similarity >= 0.85 on 4-word shingles."""
    return JaccardJoin(
        _read_documents(spark, data_dir), shingle_words=4, threshold=0.85
    ).groups()


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report quality metrics and pass/fail flags using a line model trained on `labels`."""
    docs = _read_documents(spark, data_dir)
    model = train_line_model(docs, read_table(spark, data_dir, "labels"))
    metric_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return assess_quality(ensure_min_partitions(docs), model).select(
        "doc_id", *metric_columns, "base_failed", "kept", "content_share"
    )


def flat_file_totals(
    spark: SparkSession, path: str, end_id: int, dtype: str = "<u2"
) -> DataFrame:
    """Count the documents and tokens in each flat token file under a path."""
    return token_totals(count_tokens(spark, path, end_id, dtype))


def token_file_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents to token files with end-of-document id 1 and report what is read back."""
    token_dir = output_dir or new_scratch_path(spark)
    encoded = tokenize_documents(
        ensure_min_partitions(_read_documents(spark, data_dir)), word_by_word=True
    )
    write_token_files(encoded, token_dir, end_id=1)
    return read_token_files(spark, token_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, holding out a third of the labels from training."""
    docs = _read_documents(spark, data_dir)
    held_out = F.equal_null(F.crc32(F.col("doc_id").cast("string")) % 3, F.lit(1))
    model = train_toxicity_model(
        docs, read_table(spark, data_dir, "labels").where(~held_out)
    )
    return score_toxicity(ensure_min_partitions(docs), model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"),
        F.size("toxic_sentences").alias("n_toxic_sentences"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word 10-gram overlap with the benchmark and the items it matches."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return find_contamination(
        ensure_min_partitions(_read_documents(spark, data_dir)), benchmark, window=10
    ).select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def repeated_byte_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings that also occur in a document with a lower id."""
    return remove_repeated_bytes(_read_documents(spark, data_dir), min_bytes=50).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all occurrences of 35-word sequences that appear more than once in the corpus."""
    return remove_repeated_passages(
        _read_documents(spark, data_dir), min_words=35
    ).select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
