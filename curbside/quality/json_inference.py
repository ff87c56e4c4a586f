"""Infer a merged schema from a column of JSON strings."""

import json
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import islice

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbside.functions.columns import named
from curbside.functions.json_text import RawNumber, decode
from curbside.operators.frames import create_literal_df
from curbside.operators.joins import join_summary
from curbside.workers import ship_library

INVALID = "invalid"
_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    bool: "boolean",
    type(None): "null",
}
_DIALECT = "https://json-schema.org/draft/2020-12/schema"
# Sorts before any character in a path segment, so node paths sort in depth-first order.
_PATH_SEPARATOR = "\x01"
_ROWS_PER_BATCH = 1000


def infer_json_paths(df: DataFrame, column: str) -> DataFrame:
    """Return one row per `path` and `json_type` found at any depth, with its `occurrences`.

    Paths look like '$.stats.cached' and '$.warnings[]'; lone surrogates in keys are escaped.
    A property is `required` if every object at its parent path has it. Malformed JSON is counted
    under the type 'invalid'. Nulls and empty strings are skipped.
    """
    return path_report(infer_json_nodes(df, column))


def infer_json_nodes(df: DataFrame, column: str) -> DataFrame:
    """Count types per JSON node, keyed by `parent` and `step` as dotted keys make paths ambiguous."""
    documents = df.select(named(column).alias("text")).where("text != ''")
    counts = (
        _count_per_batch(documents)
        .groupBy("parent", "step", "path", "json_type")
        .agg(F.sum("occurrences").alias("occurrences"))
    )
    # Use conditional aggregation instead of filtering so both join sides share the scan above.
    object_counts = counts.groupBy(_place("parent", "step").alias("parent")).agg(
        F.expr("sum(occurrences) FILTER (WHERE json_type = 'object') AS objects")
    )
    total_occurrences = F.sum("occurrences").over(Window.partitionBy("parent", "step"))
    is_required = F.when(
        named("step").startswith('"'), total_occurrences == named("objects")
    )
    joined = join_summary(counts, object_counts, ["parent"], "left")
    return joined.withColumn("required", is_required).drop("objects")


def path_report(nodes: DataFrame) -> DataFrame:
    """Aggregate `infer_json_nodes` output by path and type, as returned by `infer_json_paths`."""
    return nodes.groupBy("path", "json_type").agg(
        F.sum("occurrences").alias("occurrences"),
        F.bool_and("required").alias("required"),
    )


def schema_document(nodes: DataFrame) -> DataFrame | None:
    """Render the nodes as ordered lines of a JSON Schema, or return None if any JSON was malformed.

    Each node emits its opening and closing lines, and a single global sort nests them, so the
    document can be of any size. After writing it as text, concatenate the part files in name order
    to get the full document.
    """
    if not nodes.where(named("json_type") == INVALID).isEmpty():
        return None
    if nodes.isEmpty():
        return create_literal_df(
            nodes.sparkSession, [(f'{{"$schema":"{_DIALECT}"}}',)], "line string"
        )
    node_types = nodes.groupBy("parent", "step", "required").agg(
        F.to_json(F.sort_array(F.collect_set("json_type"))).alias("types")
    )
    first_properties = node_types.groupBy("parent").agg(
        F.expr("min(step) FILTER (WHERE required IS NOT NULL) AS first_member"),
        F.expr("min(step) FILTER (WHERE required) AS first_required"),
    )
    opening = f"""CASE WHEN step = '$' THEN '{{"$schema":"{_DIALECT}",'
                       WHEN step = '[]' THEN ',"items":{{'
                       ELSE if(step = first_member, ',"properties":{{', ',') || step || ':{{' END"""
    required_entry = """if(step = first_required, ',"required":[', ',') || step"""
    # Keyed by sort key within the parent. Property names start with a quote, so they sort first.
    line_exprs = {
        "step": f"""{opening} || '"type":' || types""",
        "'1'": "if(step = first_member, '}', NULL)",
        "'2' || step": f"if(required, {required_entry}, NULL)",
        "'3'": "if(step = first_required, ']', NULL)",
        f"step || '{_PATH_SEPARATOR}~'": "'}'",
    }
    line_structs = (
        F.struct(
            _place("parent", sort_key).alias("place"), F.expr(line_expr).alias("line")
        )
        for sort_key, line_expr in line_exprs.items()
    )
    fragments = join_summary(node_types, first_properties, ["parent"]).select(
        F.inline(F.array(*line_structs))
    )
    return fragments.where("line IS NOT NULL").orderBy("place").select("line")


def _place(parent_expr: str, step_expr: str) -> Column:
    return F.concat(F.expr(parent_expr), F.lit(_PATH_SEPARATOR), F.expr(step_expr))


def _count_per_batch(documents: DataFrame) -> DataFrame:
    """Traverse the documents in Python, emitting only per-batch counts by node and type.

    Spark's VARIANT type is unsuitable here: it does not distinguish 3 from 3.0, and cannot be
    traversed to an arbitrary depth in a single pass.
    """

    def count_nodes(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            node_counts = Counter(
                node for text in batch["text"] for node in _walk_json(text)
            )
            rows = ((*node, count) for node, count in node_counts.items())
            while chunk := list(islice(rows, _ROWS_PER_BATCH)):
                yield pd.DataFrame(chunk)

    ship_library(documents.sparkSession)
    schema = (
        "parent string, step string, path string, json_type string, occurrences bigint"
    )
    return documents.mapInPandas(count_nodes, schema)


def _walk_json(text: str) -> Iterator[tuple[str, str, str, str]]:
    try:
        stack = [("", "$", "$", decode(text))]
    except ValueError:
        yield "", "$", "$", INVALID
        return
    while stack:
        parent, step, path, value = stack.pop()
        yield parent, step, path, _json_type(value)
        node_id = parent + _PATH_SEPARATOR + step
        if isinstance(value, dict):
            for key, child in value.items():
                escaped_key = key.encode(errors="backslashreplace").decode()
                stack.append((node_id, json.dumps(key), f"{path}.{escaped_key}", child))
        elif isinstance(value, list):
            stack.extend((node_id, "[]", f"{path}[]", element) for element in value)


def _json_type(value) -> str:
    if isinstance(value, RawNumber):
        return "integer" if value.lstrip("-").isdigit() else "number"
    return _TYPES[type(value)]
