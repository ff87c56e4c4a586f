"""Validate a JSON string column against a JSON Schema using Spark's variant functions."""

import json
from collections.abc import Callable, Mapping
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbside.functions.columns import all_of, any_of, is_not_false, is_true, named
from curbside.functions.json_text import parse_json_strict
from curbside.quality.check import QueryCheck

_ANNOTATIONS = {
    "$schema",
    "$id",
    "$comment",
    "title",
    "description",
    "default",
    "examples",
}


def json_schema(column: str, schema: Mapping | str) -> QueryCheck:
    """Check that every non-null string is a single JSON value that conforms to the schema.

    Violations are the input rows plus a `reason` of 'invalid_json' or 'schema'. Schemas that are
    empty or use a keyword outside `KEYWORDS` are rejected rather than partially applied.
    """
    parsed_schema = json.loads(schema) if isinstance(schema, str) else schema
    if not parsed_schema:
        raise ValueError("the JSON schema is empty")
    conforms = _conforms(named("_document"), parsed_schema)

    def find_violations(df: DataFrame) -> DataFrame:
        if column.lower() not in map(str.lower, df.columns):
            raise ValueError(f"there is no column {column!r}")
        # Wrap the parse in explode so Spark does not inline and repeat it in every condition.
        parsed = F.explode(F.array(parse_json_strict(named(column))))
        reason = F.when(F.isnull("_document"), "invalid_json").when(~conforms, "schema")
        parsed_df = df.where(named(column).isNotNull()).withColumn("_document", parsed)
        return (
            parsed_df.withColumn("reason", reason)
            .where("reason IS NOT NULL")
            .drop("_document")
        )

    return QueryCheck(name="json_schema", column=column, find=find_violations)


class _JsonValue:
    """Typed JSON accessors for a variant column. Each returns null on a type mismatch."""

    def __init__(self, variant: Column):
        self.variant = variant

    @cached_property
    def members(self) -> Column:
        return self.variant.try_cast("map<string,variant>")

    @cached_property
    def elements(self) -> Column:
        return self.variant.try_cast("array<variant>")

    @cached_property
    def text(self) -> Column:
        return F.when(self._initial == '"', self.variant.cast("string"))

    @cached_property
    def number(self) -> Column:
        return F.when(
            self._initial.isin(*"-0123456789"), self.written.try_cast("double")
        )

    @cached_property
    def written(self) -> Column:
        """The value serialized as canonical JSON."""
        return F.to_json(self.variant)

    @cached_property
    def _initial(self) -> Column:
        """The first character, which identifies the type far more cheaply than schema inference."""
        return F.substring(self.written, 1, 1)

    def member(self, key: str) -> Column:
        """Return the object member with the given key.

        A JSON path lookup avoids copying the other members, but cannot express every key.
        """
        if key.isidentifier():
            return F.try_variant_get(self.variant, f"$.{key}", "variant")
        return F.try_element_at(self.members, F.lit(key))

    def has_type(self, json_type: str) -> Column:
        match json_type:
            case "object":
                return F.isnotnull(self.variant.try_cast("struct<>"))
            case "array":
                return F.isnotnull(self.elements)
            case "string":
                return F.isnotnull(self.text)
            case "number":
                return F.isnotnull(self.number)
            case "integer":
                has_fraction = self.written.rlike(r"\.[0-9]*[1-9][0-9]*\z")
                return is_true((self.number == F.rint(self.number)) & ~has_fraction)
            case "boolean":
                return self._initial.isin("t", "f")
            case "null":
                return F.is_variant_null(self.variant)
        raise ValueError(f"unknown JSON type {json_type!r}")

    def equals(self, constant) -> Column:
        if isinstance(constant, int | float) and not isinstance(constant, bool):
            return is_true(self.number == float(constant))
        return self.written == F.to_json(F.parse_json(F.lit(json.dumps(constant))))


def _member_conforms(value: _JsonValue, key: str, schema: Mapping | bool) -> Column:
    member = value.member(key)
    return F.isnull(member) | _conforms(member, schema)


# Predicate builder for each keyword. A predicate is null, and passes, for inapplicable types.
KEYWORDS: dict[str, Callable[..., Column]] = {
    "type": lambda value, types: any_of(
        map(value.has_type, [types] if isinstance(types, str) else types)
    ),
    "enum": lambda value, constants: any_of(map(value.equals, constants)),
    "const": lambda value, constant: value.equals(constant),
    "required": lambda value, keys: F.when(
        value.has_type("object"), all_of(F.isnotnull(value.member(key)) for key in keys)
    ),
    "properties": lambda value, schemas: all_of(
        _member_conforms(value, key, schema) for key, schema in schemas.items()
    ),
    "minProperties": lambda value, limit: F.array_size(F.map_keys(value.members))
    >= limit,
    "maxProperties": lambda value, limit: F.array_size(F.map_keys(value.members))
    <= limit,
    "items": lambda value, schema: F.forall(
        value.elements, lambda item: _conforms(item, schema)
    ),
    "minItems": lambda value, limit: F.array_size(value.elements) >= limit,
    "maxItems": lambda value, limit: F.array_size(value.elements) <= limit,
    "pattern": lambda value, regex: value.text.rlike(_to_strict_end_anchor(regex)),
    "minLength": lambda value, limit: F.length(value.text) >= limit,
    "maxLength": lambda value, limit: F.length(value.text) <= limit,
    "minimum": lambda value, limit: value.number >= limit,
    "maximum": lambda value, limit: value.number <= limit,
    "exclusiveMinimum": lambda value, limit: value.number > limit,
    "exclusiveMaximum": lambda value, limit: value.number < limit,
    "allOf": lambda value, schemas: all_of(
        _conforms(value.variant, schema) for schema in schemas
    ),
    "anyOf": lambda value, schemas: any_of(
        _conforms(value.variant, schema) for schema in schemas
    ),
    "not": lambda value, schema: ~_conforms(value.variant, schema),
}


def _conforms(variant: Column, schema: Mapping | bool) -> Column:
    if isinstance(schema, bool):
        return F.lit(schema)
    if not isinstance(schema, Mapping):
        raise ValueError(f"{schema!r} is not a JSON schema")
    unsupported = sorted(set(schema) - set(KEYWORDS) - _ANNOTATIONS)
    if unsupported:
        raise ValueError(f"unsupported JSON Schema keywords: {', '.join(unsupported)}")
    value = _JsonValue(variant)
    return all_of(
        is_not_false(KEYWORDS[keyword](value, argument))
        for keyword, argument in schema.items()
        if keyword in KEYWORDS
    )


def _to_strict_end_anchor(regex: str) -> str:
    """Make a trailing $ match only at the end of input, as JSON Schema requires.

    In Java, $ also matches before a final line break.
    """
    return (
        regex[:-1] + r"\z"
        if regex.endswith("$") and not regex.endswith(r"\$")
        else regex
    )
