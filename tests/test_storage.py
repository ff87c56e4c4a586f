"""Tests for table storage, table updates, CSV loads and exports."""

from csv import DictReader
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from curbside.concurrency import run_concurrently
from curbside.operators.joins import BatchKeys
from curbside.scratch import new_scratch_path, get_scratch_root
from curbside.sources import changes, files, tables
from curbside.sources.catalog import relations_by_pattern, relations_by_prefix
from curbside.sources.export import dump_table
from curbside.sources.formats import CSV, FileFormat
from curbside.sources.keyed import KeyedTable
from curbside.sources.raw_zone import profile_tables, load_csv, load_raw_zone
from tests.comparison import assert_same_rows

EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    " a ",
    '"',
    '""',
    "a\\",
    "\\N",
    "a,b",
    "a\r\nb",
    "\n",
    "#x",
    "😀",
]


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    table = warehouse.table("numbers")
    table.replace(spark.range(3), progress=1)
    failing_df = spark.range(0, 8, 1, 4).selectExpr(
        "if(id = 7, raise_error('stop'), id) AS id"
    )
    for write in (table.replace, table.append):
        with pytest.raises(Exception, match="stop"):
            write(failing_df, progress=2)
    assert (table.read().count(), table.progress()) == (3, 1)
    table.replace(table.read().where("id > 0"))
    assert (table.read().count(), table.progress()) == (2, 1)


def test_reading_missing_table_raises_without_fallback_schema(warehouse):
    table = warehouse.table("missing")
    assert not table.exists() and table.read(if_missing="id int").isEmpty()
    with pytest.raises(FileNotFoundError):
        table.read()


def test_two_writers_cannot_publish_the_same_version(spark, tmp_path):
    files.publish_text(spark, str(tmp_path / "1.json"), "é")
    with pytest.raises(FileExistsError):
        files.publish_text(spark, str(tmp_path / "1.json"), "other")
    assert files.read_text(spark, str(tmp_path / "1.json")) == "é"


def test_append_matches_columns_by_name_and_evolves_schema(frame, warehouse):
    table = warehouse.table("history")
    table.append(frame("id bigint, old string", (1, "a")))
    table.append(frame("new string, ID int", ("b", 2)))
    assert table.read().dtypes == [
        ("id", "bigint"),
        ("old", "string"),
        ("new", "string"),
    ]
    assert_same_rows(table.read(), [(1, "a", None), (2, None, "b")])


def test_append_preserves_concurrently_committed_rows(frame, warehouse, monkeypatch):
    table = warehouse.table("log")
    original_writer = FileFormat.writer

    def writer_with_concurrent_append(file_format, df):
        monkeypatch.undo()
        table.append(frame("theirs int", 1))
        return original_writer(file_format, df)

    monkeypatch.setattr(FileFormat, "writer", writer_with_concurrent_append)
    table.append(frame("ours int", 2))
    assert_same_rows(table.read().select("theirs", "ours"), [(1, None), (None, 2)])


def test_upsert_rewrites_only_affected_partitions(frame, warehouse):
    schema = "region string, id int, value string"
    table = warehouse.table("keyed", partition_by=F.col("region"))
    initial_rows = [("a/b: c", 1, "kept"), (None, 2, "old"), ("", 3, "old")]
    changes.upsert(table, frame(schema, *initial_rows), ["id"])
    initial_folders = set(table.folders())
    for _ in range(2):
        changes.upsert(table, frame(schema, (None, 2, None), ("x", 4, "new")), ["id"])
    assert_same_rows(
        table.read(),
        [initial_rows[0], (None, 2, None), initial_rows[2], ("x", 4, "new")],
    )
    assert len(initial_folders & set(table.folders())) == 1


def test_small_upserts_write_only_deltas_and_are_compacted(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_FOLDERS", 4)
    table = KeyedTable(warehouse.table("state"), ["id"])
    table.upsert(spark.range(100_000).selectExpr("id", "0 AS batch"))
    (base_folder,) = table.log.folders()
    for batch in range(1, 9):
        table.upsert(
            spark.range(batch, batch + 10, 1, 1).withColumn("batch", F.lit(batch)),
            batch,
        )
    assert base_folder in table.log.folders() and len(table.log.folders()) <= 4
    assert spark.read.parquet(f"{table.log.path}/0*").count() < 100_000 + 3 * 80
    assert (table.read().count(), table.log.progress()) == (100_000, 8)
    lookup_keys = BatchKeys.of(spark.range(0, 12, 3), ["id"])
    assert_same_rows(table.lookup(lookup_keys), [(0, 0), (3, 3), (6, 6), (9, 8)])
    assert_same_rows(table.where(F.expr("batch = 2")), [(2, 2)])


def test_table_instance_expires_only_versions_it_wrote(spark, warehouse):
    warehouse.table("numbers").replace(spark.range(1))
    table = warehouse.table("numbers", keep_versions=2)
    for row_count in range(2, 7):
        table.replace(spark.range(row_count))
    retained_versions = sorted(
        int(folder.name[:8]) for folder in Path(table.path).glob("0*")
    )
    assert retained_versions == [1, 5, 6] and table.read().count() == 6


def test_concurrent_appends_lose_no_rows_during_compaction(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_FOLDERS", 3)
    run_concurrently(
        spark, lambda n: warehouse.table("log").append(spark.range(n, n + 1)), range(20)
    )
    assert_same_rows(warehouse.table("log").read(), [(n,) for n in range(20)])


@pytest.mark.parametrize("count", [0, 1, 2, 3, 8, 1000])
def test_finds_latest_version_without_listing_directory(spark, tmp_path, count):
    for version in range(1, count + 1):
        (tmp_path / f"{version}.json").touch()
    assert files.count_numbered_files(spark, str(tmp_path), "{}.json") == count


def test_delete_and_insert_also_drops_null_keys(frame, warehouse):
    table = warehouse.table("keyed")
    table.replace(frame("key string", "stays", "goes", None))
    changes.delete_and_insert(
        table, frame("key string", "new"), frame("key string", "goes"), "key"
    )
    assert_same_rows(table.read(), [("stays",), ("new",)])
    changes.truncate_table(table)
    assert table.read().isEmpty() and table.read().columns == ["key"]


def test_sync_by_hash_is_idempotent(frame, warehouse):
    schema = "hash string, name string"
    table = warehouse.table("inventory")
    table.replace(
        frame(schema, ("a", "old spelling"), ("b", "gone"), (None, "no hash"))
    )
    source_df = frame(schema, ("a", "new spelling"), ("c", "added"))
    actions_df = changes.sync_by_hash(table, source_df, "hash").select("hash", "action")
    expected = {"a": "kept", "b": "deleted", None: "deleted", "c": "inserted"}
    assert_same_rows(actions_df, expected.items())
    assert (
        changes.sync_by_hash(table, source_df, "hash")
        .where("action != 'kept'")
        .isEmpty()
    )
    assert_same_rows(table.read(), [("a", "old spelling"), ("c", "added")])


def test_delete_duplicate_rows_removes_only_exact_duplicates(frame, warehouse):
    table = warehouse.table("lines")
    table.replace(frame("id int, note string", (1, None), (1, None), (1, "")))
    assert_same_rows(changes.delete_duplicate_rows(table), [(1, None), (1, "")])


def test_csv_load_preserves_edge_case_strings(source, warehouse, tmp_path):
    rows = [
        (franchise_id, text, text)
        for franchise_id, text in enumerate(EDGE_CASE_STRINGS)
    ]
    franchise_df = source(
        "franchise", "franchise_id first_name phone_number", *rows, rows[0]
    )
    CSV.writer(franchise_df).save(str(tmp_path / "franchise"))
    for _ in range(2):
        profile_df = load_raw_zone(warehouse, str(tmp_path), ["franchise"])
    assert_same_rows(warehouse.table("franchise").read(), franchise_df.collect())
    total_length = sum(len(text) for text in EDGE_CASE_STRINGS[1:])
    expected = ("franchise", "first_name", 14, 12, 12, total_length)
    assert_same_rows(profile_df.where("column_name = 'first_name'"), [expected])


def test_profile_handles_nulls_duplicates_and_empty_tables(frame):
    lines_df = frame(
        "id bigint, note string, size double, other_id bigint, blank string, price decimal(38,4)",
        (1, "ab", 0.0, 1, None, 1),
        (1, "ab", -0.0, 1, None, 1),
        (2, "", "NaN", 1, None, None),
        (None, None, "NaN", None, None, 2),
    ).withColumn("details", F.expr("try_parse_json(string(id))"))
    assert_same_rows(
        profile_tables(
            {"lines": lines_df, "empty": lines_df.select("id", "note").limit(0)}
        ),
        [
            ("lines", "id", 4, 3, 2, None),
            ("lines", "note", 4, 3, 2, 4),
            ("lines", "size", 4, 4, 2, None),
            ("lines", "other_id", 4, 3, 1, None),
            ("lines", "blank", 4, 0, 0, 0),
            ("lines", "price", 4, 3, 2, None),
            ("lines", "details", 4, 3, None, None),
            ("empty", "id", 0, 0, 0, None),
            ("empty", "note", 0, 0, 0, 0),
        ],
    )


def test_profile_handles_tables_without_string_columns(frame):
    profile_df = profile_tables({"keys": frame("Id bigint", 1, 1, None)})
    assert_same_rows(profile_df, [("keys", "id", 3, 2, 1, None)])
    assert dict(profile_df.dtypes)["text_length"] == "bigint"


@pytest.mark.parametrize("malformed", ["x,a,b,c,d,e,f", "2,too,few"])
def test_malformed_record_aborts_load(warehouse, tmp_path, malformed):
    input_dir = tmp_path / "franchise"
    input_dir.mkdir()
    (input_dir / "1.csv").write_text("1,a,b,c,d,e,f\n")
    load_csv(warehouse, str(input_dir), "franchise")
    (input_dir / "2.csv").write_text(f"3,a,b,c,d,e,f\n{malformed}\n")
    with pytest.raises(Exception, match="MALFORMED|FAILED_READ_FILE"):
        load_csv(warehouse, str(input_dir), "franchise")
    assert warehouse.table("franchise").read().count() == 1


def test_health_metrics_are_parsed_as_variant(source, warehouse, tmp_path):
    column = "menu_item_health_metrics_obj"
    deeply_nested_json = '{"kcal": 7, "x": ' + "[" * 1100 + "]" * 1100 + "}"
    rows = enumerate(['{"kcal": 5}', "{", '{"kcal": 1, "kcal": 6}', deeply_nested_json])
    CSV.writer(source("menu", f"menu_id {column}", *rows)).save(str(tmp_path / "menu"))
    menu_df = load_csv(warehouse, str(tmp_path / "menu"), "menu")
    calories_df = menu_df.select("menu_id", F.variant_get(column, "$.kcal", "int"))
    assert_same_rows(calories_df, enumerate([5, None, 6, 7]))


def test_export_deduplicates_before_filtering_and_overwrites_previous_export(
    frame, tmp_path
):
    until = datetime(2022, 8, 1)
    in_range_ts = datetime(2022, 7, 30, 1, 2, 3, 456789)
    log_df = frame(
        "node string, at timestamp_ntz, old int",
        ("moved on", in_range_ts, 0),
        ("moved on", datetime(2022, 8, 2), 0),
        ("at the start", datetime(2022, 7, 25), 0),
        ("inside", in_range_ts, 0),
        ("at the end", until, 0),
    )
    export_dir = tmp_path / "export"
    dump_table(log_df, str(export_dir), "at", until, since=datetime(2000, 1, 1))
    export_df = dump_table(
        log_df, str(export_dir), "at", until, latest_per=["node"], deprecated=["OLD"]
    )
    assert_same_rows(export_df, [("inside", in_range_ts), ("at the end", until)])
    lines_per_file = [
        part.read_text().splitlines() for part in export_dir.rglob("*.csv")
    ]
    nodes = [row["node"] for lines in lines_per_file for row in DictReader(lines)]
    assert sorted(nodes) == ["at the end", "inside"]
    with pytest.raises(FileExistsError, match="other than an export"):
        dump_table(log_df, str(tmp_path), "at", until)


def test_tables_are_found_by_pattern(spark):
    session = spark.newSession()
    for name in ("Find_a", "find_b", "find_b_TMP", "other"):
        session.range(1).createTempView(name)
    session.sql("CREATE SCHEMA IF NOT EXISTS shard_1")
    session.sql("CREATE OR REPLACE VIEW shard_1.find_c AS SELECT 1 AS id")
    assert list(relations_by_prefix(session, "FIND", exclude="%tmp")) == [
        "find_a",
        "find_b",
    ]
    shard_relations = relations_by_pattern(session, "find%", schema_pattern="SHARD%")
    assert list(shard_relations) == ["shard_1.find_c"]


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert new_scratch_path(spark).startswith(spark.conf.get("spark.checkpoint.dir"))


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(sparkContext=spark_context, conf={}))
