"""Tests for block partitioning, cross-block key counts and salted joins on skewed groups."""

from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from curbside.llm import groups
from curbside.llm.blocks import DocumentBlocks, decode_key_counts
from curbside.llm.groups import salted_join_groups
from curbside.llm.substring_dedup import remove_repeated_passages
from curbside.llm.suffix_dedup import remove_repeated_bytes
from curbside.llm.tasks import map_groups
from curbside.llm.texts import NON_SPACE, Texts
from tests.comparison import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpora import generate_corpus_with_duplicates, make_edge_case_rows


def test_words_are_counted_across_all_blocks(documents, small_blocks):
    def extract_words(block):
        return Texts.of(block.rows["text"]).words(NON_SPACE)

    def extract_keys(block):
        return extract_words(block).hashes, np.arange(len(extract_words(block)))

    def get_word_counts(block, encoded_counts):
        words = extract_words(block)
        return {
            "word": words.column(),
            "count": decode_key_counts(words.hashes, encoded_counts)[0],
        }

    rows = generate_corpus_with_duplicates() + make_edge_case_rows()
    blocks = DocumentBlocks(documents(rows))
    key_counts = blocks.census(extract_keys, bytes_per_key=6)
    result_df = blocks.map_with(key_counts, get_word_counts, "word binary, count long")
    expected = Counter(
        word.encode()
        for _, text in rows
        for word in brute_force.split_on_whitespace(text)
    )
    assert_same_rows(result_df.distinct(), expected.items())


def test_duplicate_rows_are_distributed_across_blocks(documents, small_blocks):
    base_rows = generate_corpus_with_duplicates()
    rows = base_rows + [(None, max((text for _, text in base_rows), key=len))] * 150
    counts_df = (
        DocumentBlocks(documents(rows))
        .frame.groupBy("block")
        .agg(F.count_if(F.isnull("doc_id")))
    )
    assert max(count for _, count in counts_df.collect()) < 30
    for dedup_fn, reference_fn in [
        (remove_repeated_bytes, brute_force.without_repeated_bytes),
        (remove_repeated_passages, brute_force.without_repeated_passages),
    ]:
        deduped_df = dedup_fn(documents(rows), 35).select("doc_id", "kept")
        assert_same_rows(
            deduped_df,
            [(doc_id, remaining) for doc_id, _, remaining in reference_fn(rows, 35)],
        )


def test_sharding_keeps_groups_intact_and_ignores_input_order(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 16)
    df = session.range(300).selectExpr(
        "id", "id % 40 AS key", "repeat('x', int(id)) AS load"
    )

    def collect_shards(input_df) -> list:
        def list_ids(shard):
            yield {"ids": [sorted(shard["id"].to_pylist())]}

        result_df = map_groups(
            input_df, ["key"], list_ids, "ids array<long>", F.length("load"), 2000
        )
        return sorted(row.ids for row in result_df.collect())

    expected = collect_shards(df)
    assert (
        len(expected) > 10
        and sum(len({id_ % 40 for id_ in ids}) for ids in expected) == 40
    )
    assert (
        collect_shards(session.createDataFrame(df.orderBy(F.desc("id")).toArrow()))
        == expected
    )


def test_salted_join_splits_hot_key_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(groups, "TASK_ROWS", 100)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    df = session.range(0, 6000, 1, 20).selectExpr("id", "if(id % 3 = 0, 0, id) AS key")
    totals_df = df.groupBy("key").agg(
        F.count("*").alias("n_rows"), F.max("id").alias("last")
    )
    joined = (
        salted_join_groups(df, totals_df, "key")
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert sorted((row.id, row.last) for row in joined) == [
        (id_, id_ if id_ % 3 else 5997) for id_ in range(6000)
    ]
    assert max(Counter(row.task for row in joined if row.key == 0).values()) <= 700
