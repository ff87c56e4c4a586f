"""Test running jobs from the command line."""

from curbside.cli import build_parser, main


def test_job_parameters_map_to_cli_options():
    parser = build_parser()
    options = parser.parse_args(
        ["build_all_models", "in", "--select", "a", "b", "--resume"]
    )
    assert (options.select, options.resume, options.output_dir) == (
        ["a", "b"],
        True,
        None,
    )
    assert "follow_card_spending" in parser.format_help()


def test_saves_result_and_exits_nonzero_on_fail_condition(
    spark, tiny_dir, warehouse, capsys
):
    stale_source_command = ["source_freshness", tiny_dir, "--run-time", "2030-01-01"]
    result_args = ["--save", warehouse.path("ages"), "--fail-if", "status = 'error'"]
    assert main(stale_source_command + result_args) == 1
    assert "order_header" in capsys.readouterr().out
    assert warehouse.table("ages").read().count() == 4


def test_loads_selected_source(spark, warehouse, tmp_path):
    (tmp_path / "country").mkdir()
    (tmp_path / "country" / "1.csv").write_text("1,Utopia,UTD,UT,7,Amaurot,6000\n")
    output_args = ["--output-dir", warehouse.folder]
    assert (
        main(["load_delivery", str(tmp_path), *output_args, "--sources", "country"])
        == 0
    )
    assert warehouse.table("country").read().first().city == "Amaurot"


def test_unchanged_sources_report_no_schema_drift(spark, tiny_dir, warehouse):
    command = ["snapshot_source_schemas", tiny_dir, "--output-dir", warehouse.folder]
    for day in ("2022-07-31", "2022-08-01"):
        assert main([*command, "--run-time", day, "--fail-if", "true"]) == 0
    snapshots = warehouse.table("source_column_snapshots").read()
    assert snapshots.select("full_table_name", "detected_at").distinct().count() == 14
