"""Five-stage `curbside.llm` pipeline that converts raw documents to training tokens.

    python corpus_pipeline.py run <data_dir> --save <folder>

Each stage takes the SparkSession, the previous stage's output and the corpus table directory.
All stages except the last preserve the input columns exactly, regardless of their names. Text is
never truncated, nulls in other columns pass through, and empty input produces empty output.
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.cli import main
from curbside.llm.bpe import encode_documents
from curbside.llm.decontamination import drop_contaminated
from curbside.llm.jaccard import JaccardJoin
from curbside.llm.quality import drop_low_quality, train_line_model
from curbside.llm.suffix_dedup import cut_repeated_text
from curbside.llm.tasks import ensure_min_partitions
from curbside.scratch import materialize_as_parquet
from curbside.sources.catalog import read_table


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, empty, too short, repetitive or mostly boilerplate.

    The line model is trained on the `documents` and `labels` tables in `sf_dir`. Rows are
    evaluated independently, so duplicate rows are either all kept or all dropped.
    """
    model = train_line_model(
        *(read_table(spark, sf_dir, name) for name in ("documents", "labels"))
    )
    return drop_low_quality(ensure_min_partitions(docs), model)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the lowest ID, from each cluster of exact and near duplicates.

    Null IDs sort last. Rows with null or blank text are not clustered and are always kept.
    """
    return JaccardJoin(docs, shingle_words=5, threshold=0.8).deduplicated()


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove substrings that also occur in a document with a lower ID, and update `n_chars`.

    All rows are kept, even if their text becomes empty. Null text stays null, rows with the
    same ID are not deduplicated against each other, and null IDs sort last.
    """
    return cut_repeated_text(docs, min_bytes=50)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share ten consecutive words with a benchmark item.

    Rows are checked independently, and those with null or empty text are kept.
    """
    return drop_contaminated(
        ensure_min_partitions(docs), read_table(spark, sf_dir, "benchmark"), window=10
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add BPE token `ids`, `n_tokens` and a `round_trips` flag (decoding restores the text).

    Input columns with these names are overwritten. Null or empty text produces no tokens.
    """
    input_df = docs.drop("ids", "n_tokens", "round_trips")
    packed_df = ensure_min_partitions(input_df).select(
        "text", F.struct("*").alias("row")
    )
    return encode_documents(packed_df, round_trip=True).selectExpr(
        "row.*", "ids", "n_tokens", "decoded = coalesce(text, '') AS round_trips"
    )


STAGES = [
    ("quality_rules", filter_by_quality),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeats),
    ("benchmark_decontamination", decontaminate),
    ("byte_level_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet in shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    sys.exit(main(jobs={"run": run}))
