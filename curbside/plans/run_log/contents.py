"""Search and validation of free-text and JSON columns in the run log."""

from datetime import datetime
from pkgutil import resolve_name

from pyspark.sql import DataFrame, SparkSession

from curbside.functions import text
from curbside.functions.columns import aliased
from curbside.plans.defaults import RUN_TIME
from curbside.quality.custom import LanguageModel, keyword_model, prompt_check
from curbside.quality.json_inference import (
    infer_json_nodes,
    path_report,
    schema_document,
)
from curbside.quality.json_schema import json_schema
from curbside.scratch import materialize
from curbside.sources.catalog import read_source
from curbside.sources.formats import TEXT
from curbside.sources.tables import Warehouse

ERROR_CODE = "E[0-9]{4}"
NO_PROBLEM_EXPECTATION = "The log message reports no problem."
ERROR_KEYWORDS = ("error", "fail", "timeout", "bad rows", "caused by")
RESPONSE_SCHEMA = {
    "type": "object",
    "required": ["code", "query_id"],
    "properties": {
        "code": {"enum": ["SUCCESS", "ERROR"]},
        "query_id": {"type": "string", "pattern": "^q-[0-9a-f]{8}$"},
        "rows_affected": {"type": ["null", "integer"], "minimum": 0},
        "warnings": {
            "type": "array",
            "items": {"type": "string", "minLength": 1, "maxLength": 200},
        },
    },
}


def run_message_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return error code positions, a timeout flag, the team and a label for each log message."""
    derived_columns = {
        "first_code_at": text.regexp_instr("message", ERROR_CODE),
        "second_code_at": text.regexp_instr(
            "message", ERROR_CODE, 16, occurrence=2, flags="i"
        ),
        "mentions_timeout": text.contains("message", "timeout"),
        "team": text.name_part("unique_id", 2),
        "label": text.join_values(["resource_type", "test_type", "status"]),
    }
    messages = read_source(spark, data_dir, "run_results").where("message IS NOT NULL")
    return messages.select("model_execution_id", *aliased(derived_columns))


def json_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return adapter responses that are malformed JSON or violate `RESPONSE_SCHEMA`."""
    check = json_schema("adapter_response", RESPONSE_SCHEMA)
    violations = check.violations(read_source(spark, data_dir, "run_results"))
    return violations.select("model_execution_id", "adapter_response", "reason")


def infer_json_schema(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Infer the JSON paths, types and required fields of the adapter responses.

    If all responses are well-formed, overwrite the `adapter_response_schema` text table with
    their merged JSON Schema.
    """
    responses = read_source(spark, data_dir, "run_results")
    nodes = materialize(infer_json_nodes(responses, "adapter_response"))
    if (document := schema_document(nodes)) is not None:
        table = Warehouse(spark, output_dir).table(
            "adapter_response_schema", file_format=TEXT
        )
        table.replace(document, progress=run_time.isoformat())
    return path_report(nodes)


def prompt_text_validation(
    spark: SparkSession,
    data_dir: str,
    expectation: str = NO_PROBLEM_EXPECTATION,
    model: str | LanguageModel | None = None,
) -> DataFrame:
    """Use a language model to find log messages that violate a natural-language expectation.

    `model` is a callable or an import path such as 'my_package.models:judge'. The library does not
    include a model. The fallback is a keyword search that can only detect whether a message
    reports a problem, so a custom expectation without a model raises ValueError.
    """
    if model is None and expectation != NO_PROBLEM_EXPECTATION:
        raise ValueError("give a model to judge an expectation of your own")
    resolved_model = resolve_name(model) if isinstance(model, str) else model
    check = prompt_check(
        "message", expectation, resolved_model or keyword_model(ERROR_KEYWORDS)
    )
    return check.violations(read_source(spark, data_dir, "run_results"))
