"""Tests for JSON Schema validation and inference, and custom code and prompt checks."""

import json
from pathlib import Path

import pytest

from curbside.cli import build_parser
from curbside.functions.json_text import decode
from curbside.plans.run_log.contents import infer_json_schema, prompt_text_validation
from curbside.quality.custom import code_check, keyword_model, prompt_check
from curbside.quality.json_inference import (
    infer_json_nodes,
    infer_json_paths,
    schema_document,
)
from curbside.quality.json_schema import json_schema
from tests.comparison import assert_same_rows

# Synthetic, intentionally malformed JSON.
MALFORMED_JSON = [
    "",
    " ",
    "{",
    "{} x",
    "{}]",
    "1,2",
    "1] [2",
    "{'a': 1}",
    "NaN",
    "01",
    "[1,]",
]


def collect_violation_reasons(frame, schema, texts) -> dict[str, str]:
    return dict(
        json_schema("doc", schema).violations(frame("doc string", *texts)).collect()
    )


def test_valid_json_requires_exactly_one_complete_value(frame):
    actual = collect_violation_reasons(
        frame, {"type": "object"}, [*MALFORMED_JSON, None, " { } ", "null"]
    )
    assert actual == dict.fromkeys(MALFORMED_JSON, "invalid_json") | {"null": "schema"}


@pytest.mark.parametrize(
    ("schema", "fitting", "breaking"),
    [
        (
            {"type": "integer"},
            ["3", "3.0", "1e2", "1" * 30],
            ["3.5", '"3"', "true", "null"],
        ),
        ({"type": ["boolean", "null"]}, ["false", "null"], ["0", '"true"']),
        (
            {"enum": ["a", 1, None, [1]]},
            ['"a"', "1.0", "null", "[ 1 ]"],
            ['"A"', '"1"', "true"],
        ),
        ({"minLength": 2, "maxLength": 3}, ['"😀😀😀"', "5"], ['"a"', '"abcd"']),
        ({"pattern": "^a+$"}, ['"aa"', "[]"], ['"ab"', '"a\\n"']),
        ({"exclusiveMinimum": 0, "maximum": 2}, ["2", '"-1"'], ["0", "2.5"]),
        ({"required": ["a.b"]}, ['{"a.b": null}', "[]"], ["{}", '{"A.B": 1}']),
        ({"properties": {"a": {"const": 1}}}, ["{}", '{"a": 1}'], ['{"a": null}']),
        (
            {"items": {"items": {"type": "string"}}},
            ['[["a"], []]', "[1]"],
            ['[["a", null]]'],
        ),
        ({"minItems": 1, "maxProperties": 0}, ["[0]", "{}"], ["[]", '{"a": 1}']),
        (
            {"anyOf": [{"type": "string"}, {"not": {"minimum": 0}}]},
            ['"a"', "-1"],
            ["1", "null"],
        ),
    ],
)
def test_schema_keywords(frame, schema, fitting, breaking):
    assert collect_violation_reasons(
        frame, schema, fitting + breaking
    ) == dict.fromkeys(breaking, "schema")


def test_rejects_unsupported_schemas_and_missing_columns(frame):
    with pytest.raises(ValueError, match="empty"):
        json_schema("doc", "{}")
    with pytest.raises(ValueError, match=r"\$ref"):
        json_schema("doc", {"items": {"$ref": "#"}})
    with pytest.raises(ValueError, match="no column"):
        json_schema("other", {"type": "object"}).violations(frame("doc string"))


def test_infers_nested_json_paths(frame):
    texts = [
        '{"a": 1, "b": [{"c": 3.0}, {"c": 1e2, "C": null}]}',
        '{"a": "x", "b": []}',
        "",
        None,
    ]
    docs = frame("doc string", *texts, '{"a": true}')
    paths = infer_json_paths(docs, "doc")
    assert_same_rows(
        paths,
        [
            ("$", "object", 3, None),
            ("$.a", "integer", 1, True),
            ("$.a", "string", 1, True),
            ("$.a", "boolean", 1, True),
            ("$.b", "array", 2, False),
            ("$.b[]", "object", 2, None),
            ("$.b[].c", "number", 2, True),
            ("$.b[].C", "null", 1, False),
        ],
    )
    lines = schema_document(infer_json_nodes(docs, "doc")).collect()
    inferred_schema = json.loads("".join(line for (line,) in lines))
    assert inferred_schema["required"] == ["a"]
    assert collect_violation_reasons(
        frame, inferred_schema, [*texts[:2], '{"a": []}']
    ) == {'{"a": []}': "schema"}


def test_malformed_json_is_counted_and_produces_no_schema(frame):
    docs = frame("doc string", *MALFORMED_JSON, "[]")
    paths = infer_json_paths(docs, "doc")
    expected = [
        ("$", "invalid", len(MALFORMED_JSON) - 1, None),
        ("$", "array", 1, None),
    ]
    assert_same_rows(paths, expected)
    assert schema_document(infer_json_nodes(docs, "doc")) is None


def test_json_rejected_by_spark_parser_is_still_validated(frame):
    nested_json = "[" * 20_000 + "]" * 20_000
    values = [
        '"x", "n": 1',
        f'1, "deep": {nested_json}',
        "9" * 5000,
        "1e400",
        "3." + "0" * 50,
    ]
    valid_docs = [f'{{"n": {value}}}' for value in values]
    fractions = ["3.0000000000000000001", f"3.{'0' * 50}1", "1e-400"]
    values = ['1, "n": "x"', nested_json, *fractions, "-" + "9" * 5000]
    invalid_docs = [f'{{"n": {value}}}' for value in values]
    schema = {"properties": {"n": {"type": "integer", "minimum": 0}}}
    actual = collect_violation_reasons(
        frame, schema, [*valid_docs, *invalid_docs, nested_json[:-1]]
    )
    assert actual == dict.fromkeys(invalid_docs, "schema") | {
        nested_json[:-1]: "invalid_json"
    }


@pytest.mark.parametrize(
    "text", [*MALFORMED_JSON, "{1: 2}", '{"a" 1}', '{"a": 1,}', "[1 2]", "[}"]
)
def test_decode_rejects_deeply_nested_syntax_errors(text):
    with pytest.raises(ValueError):
        decode('{"a":' * 20_000 + text + "}" * 20_000)


def test_decode_parses_deeply_nested_values():
    inner_json = ' { "a" : [ ] , "b" : [ true , { } , "]" ] , "a" : null } '
    value = decode("[" * 20_000 + inner_json + "]" * 20_000)
    for _ in range(20_000):
        (value,) = value
    assert value == json.loads(inner_json)


def test_inference_handles_deep_nesting_long_integers_and_lone_surrogates(frame):
    docs = frame(
        "doc string", "[" * 3000 + "]" * 3000, "9" * 4301, r'{"\ud83d": 1, "a.b": 1}'
    )
    paths = infer_json_paths(docs, "doc")
    assert paths.where("json_type = 'array'").count() == 3000
    assert_same_rows(
        paths.where("json_type != 'array'").select("path", "json_type"),
        [
            ("$", "integer"),
            ("$", "object"),
            (r"$.\ud83d", "integer"),
            ("$.a.b", "integer"),
        ],
    )


def test_paths_and_schema_include_all_high_cardinality_keys(spark, warehouse, tmp_path):
    responses = spark.range(150_000).selectExpr(
        "to_json(map('k' || id, 1)) AS adapter_response"
    )
    responses.write.parquet(str(tmp_path / "run_results.parquet"))
    assert infer_json_schema(spark, str(tmp_path), warehouse.folder).count() == 150_001
    (schema_dir,) = warehouse.table("adapter_response_schema").folders()
    inferred_schema = json.loads(
        "".join(map(Path.read_text, sorted(Path(schema_dir).glob("part-*"))))
    )
    assert inferred_schema["properties"] == {
        f"k{n}": {"type": ["integer"]} for n in range(150_000)
    }


@pytest.mark.parametrize(
    ("answer", "failures"), [(True, 0), (False, 1), (0, 0), (3, 3)]
)
def test_code_check_accepts_boolean_or_count_result(spark, answer, failures):
    check = code_check(lambda df, given: given, given=answer)
    assert check.tally(spark.range(1)).first().failures == failures


def test_code_check_receives_only_filtered_rows(spark):
    check = code_check(lambda df, limit: df.where(df.id > limit), limit=2).where(
        "id < 5"
    )
    assert_same_rows(check.violations(spark.range(10)), [(3,), (4,)])
    with pytest.raises(TypeError):
        code_check(lambda df: "fine").violations(spark.range(1))


def test_prompt_check_sends_deduplicated_untruncated_texts(frame):
    long_text = "fine " * 5000 + "then an ERROR"
    messages = frame("message string", "OK", "OK", None, long_text, "error", "error")
    check = prompt_check(
        "message", "There is no error.", keyword_model(["error"]), batch_size=1
    )
    expected = [(long_text, 1, "false", "rejected"), ("error", 2, "false", "rejected")]
    assert_same_rows(check.violations(messages), expected)
    echo_check = prompt_check(
        "message", "Is polite.", lambda prompts: prompts, context="These are logs."
    )
    reply = echo_check.violations(messages.limit(1)).first().reply
    assert (
        reply.startswith("These are logs.")
        and "Is polite." in reply
        and reply.endswith("OK")
    )


def test_prompt_check_reports_unparseable_replies(frame):
    replies = frame(
        "message string", "True.", " **false**, since", "No.", "not false", ""
    )
    echo_check = prompt_check(
        "message", "", lambda prompts: [p.rpartition("\n")[2] for p in prompts]
    )
    assert dict(echo_check.violations(replies).select("reply", "reason").collect()) == {
        " **false**, since": "rejected",
        **dict.fromkeys(["No.", "not false", ""], "unreadable"),
    }


NO_TIMEOUTS = keyword_model(["timeout"])


def test_custom_expectation_requires_model_and_accepts_one_from_cli(spark, sources):
    data_dir = sources("run_results", "message", ("Timeout",), ("error",))
    with pytest.raises(ValueError, match="give a model"):
        prompt_text_validation(spark, data_dir, "The text is written in French.")
    argv = ["prompt_text_validation", data_dir, "--model", f"{__name__}:NO_TIMEOUTS"]
    model = build_parser().parse_args(argv).model
    rejected = prompt_text_validation(spark, data_dir, "In time.", model)
    assert_same_rows(rejected.select("text"), [("Timeout",)])
