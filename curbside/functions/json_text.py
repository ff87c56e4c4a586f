"""JSON parsing that handles deep nesting, duplicate keys and arbitrarily long numbers."""

import json
import re
import sys
from decimal import ROUND_05UP, Context, Decimal

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from curbside.functions.columns import ColumnLike, as_column
from curbside.workers import ship_library

# Spark's parser limits variant nesting depth. Deeper values are stored as JSON strings.
VARIANT_DEPTH = 500
# Matches numbers that a variant might store as a double, rounding them to an integer or infinity.
_UNSAFE_NUMBER_PATTERN = r"[0-9.]{17}|[0-9][eE][-+]?[0-9]{3,}\s*([,\]}]|\z)"
_WHITESPACE = re.compile(r"[ \t\n\r]*")
_CLOSING_BRACKETS = {list: "]", dict: "}"}


class RawNumber(str):
    """A JSON number preserved as its source text."""


def _reject_constant(word: str):
    raise ValueError(f"{word} is not JSON")


_DECODER = json.JSONDecoder(
    parse_int=RawNumber, parse_float=RawNumber, parse_constant=_reject_constant
)


def parse_json_strict(text: ColumnLike) -> Column:
    """Parse a string as a variant, returning null unless it is exactly one valid JSON value.

    Duplicate keys resolve to the last value. Spark's parser rejects duplicate keys, deep nesting
    and long numbers, so only inputs it cannot handle are normalized in a Python UDF and reparsed.
    """
    ship_library(SparkSession.active())
    text = as_column(text)
    native_result = F.when(
        ~text.rlike(_UNSAFE_NUMBER_PATTERN), _parse_with_sentinel(text)
    )
    normalize_udf = F.arrow_udf(_rewrite_each, "string")
    return F.coalesce(
        native_result,
        F.try_parse_json(normalize_udf(F.when(F.isnull(native_result), text))),
    )


def decode(text: str):
    """Decode JSON, representing numbers as `RawNumber`. Raise ValueError on malformed input."""
    try:
        return _DECODER.decode(text)
    except RecursionError:
        return _decode_with_stack(text)


def _parse_with_sentinel(text: Column) -> Column:
    """Parse JSON and reject trailing content, which Spark's parser would otherwise ignore.

    The input is wrapped in an array with its hash appended as a sentinel. The result is valid
    only if the sentinel is the second element.
    """
    sentinel = F.xxhash64(text)
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(","), sentinel.cast("string"), F.lit("]"))
    )

    def unwrap_if_valid(parsed: Column) -> Column:
        sentinel_matches = F.try_variant_get(parsed, "$[1]", "long") == sentinel
        return F.when(sentinel_matches, F.try_variant_get(parsed, "$[0]", "variant"))

    return F.get(F.transform(F.array(wrapped), unwrap_if_valid), 0)


def _decode_with_stack(text: str):
    def consume(token: str, pos: int) -> int:
        pos = _WHITESPACE.match(text, pos).end()
        if not text.startswith(token, pos):
            raise ValueError(f"expected {token!r} at {pos}")
        return _WHITESPACE.match(text, pos + len(token)).end()

    root = []
    stack, pos = [root], consume("", 0)
    while True:
        parent = stack[-1]
        if isinstance(parent, dict):
            key, pos = _DECODER.raw_decode(text, pos)
            if type(key) is not str:
                raise ValueError(f"expected a key before {pos}")
            pos = consume(":", pos)
        is_container_start = text.startswith(("[", "{"), pos)
        if is_container_start:
            value, pos = [] if text[pos] == "[" else {}, pos + 1
            stack.append(value)
        else:
            value, pos = _DECODER.raw_decode(text, pos)
        if isinstance(parent, dict):
            parent[key] = value
        else:
            parent.append(value)
        pos = consume("", pos)
        while stack[-1] is not root and text.startswith(
            _CLOSING_BRACKETS[type(stack[-1])], pos
        ):
            stack.pop()
            pos, is_container_start = consume("", pos + 1), False
        if stack[-1] is root:
            if pos < len(text):
                raise ValueError(f"more follows the value at {pos}")
            return root[0]
        pos = pos if is_container_start else consume(",", pos)


def _rewrite_each(texts: pa.Array) -> pa.Array:
    return pa.array(
        [text and _normalize_json(text) for text in texts.to_pylist()], pa.string()
    )


def _normalize_json(text: str) -> str | None:
    try:
        return _serialize_json(decode(text), VARIANT_DEPTH)
    except ValueError:
        return None


def _serialize_json(document, max_depth: int | None = None) -> str:
    parts, stack = [], [("", document, 0)]
    while stack:
        prefix, value, depth = stack.pop()
        parts.append(prefix)
        if depth is None:
            continue
        if isinstance(value, RawNumber):
            parts.append(value if max_depth is None else _fit_variant_precision(value))
        elif type(value) not in _CLOSING_BRACKETS:
            parts.append(json.dumps(value))
        elif depth == max_depth:
            parts.append(json.dumps(_serialize_json(value)))
        else:
            is_list = isinstance(value, list)
            key_prefixes = (
                [""] * len(value)
                if is_list
                else [f"{json.dumps(key)}:" for key in value]
            )
            members = zip(
                key_prefixes, value if is_list else value.values(), strict=True
            )
            parts.append("[" if is_list else "{")
            stack.append((_CLOSING_BRACKETS[type(value)], None, None))
            for index, (key_prefix, member) in reversed(list(enumerate(members))):
                stack.append(
                    (f",{key_prefix}" if index else key_prefix, member, depth + 1)
                )
    return "".join(parts)


def _fit_variant_precision(raw_number: RawNumber) -> str:
    """Round to a variant's 38-digit precision, using ROUND_05UP to keep fractions non-integral."""
    context = Context(prec=38, rounding=ROUND_05UP, Emin=0, traps=[])
    number = context.create_decimal(raw_number)
    if number.copy_abs() < Decimal("1e38"):
        return format(number, "f")
    return repr(max(-sys.float_info.max, min(float(number), sys.float_info.max)))
