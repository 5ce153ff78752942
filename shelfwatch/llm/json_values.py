"""Strict JSON parsing, canonical serialisation and schema validation for tool call arguments."""

import json
import math
import operator
import re
from collections.abc import Iterator, Mapping
from typing import Any

Schema = Mapping[str, Any] | bool

_TYPES = {
    "null": (type(None),),
    "boolean": (bool,),
    "integer": (int,),
    "number": (int, float),
    "string": (str,),
    "array": (list,),
    "object": (dict,),
}
# Maps each JSON Schema limit keyword to the type it applies to and the comparison the value or its length must pass.
_LIMITS = {
    "minimum": ("number", operator.ge),
    "maximum": ("number", operator.le),
    "exclusiveMinimum": ("number", operator.gt),
    "exclusiveMaximum": ("number", operator.lt),
    "minLength": ("string", operator.ge),
    "maxLength": ("string", operator.le),
    "minItems": ("array", operator.ge),
    "maxItems": ("array", operator.le),
}
_VALIDATED_KEYWORDS = {
    "type",
    "enum",
    "const",
    "anyOf",
    "pattern",
    "items",
    "properties",
    "required",
    "additionalProperties",
}
_ANNOTATIONS = {
    "$schema",
    "$comment",
    "title",
    "description",
    "default",
    "examples",
    "format",
}
_MAX_DEPTH = 100


def parse(text: str) -> Any:
    """Parse JSON, converting whole numbers to integers.

    Raise ValueError for malformed JSON, duplicate keys, NaN, overflow, unpaired surrogates and excessive nesting.
    """

    def build_object(pairs: list[tuple[str, Any]]) -> dict:
        if len(obj := dict(pairs)) < len(pairs):
            raise ValueError("A key is given twice.")
        return obj

    def parse_number(literal: str) -> int | float:
        if not math.isfinite(value := float(literal)):
            raise ValueError(f"{literal} is not a finite number.")
        return int(value) if value.is_integer() and abs(value) <= 2**53 else value

    try:
        value = json.loads(
            text,
            object_pairs_hook=build_object,
            parse_float=parse_number,
            parse_constant=parse_number,
        )
    except RecursionError as error:
        raise ValueError("The value is nested too deeply.") from error
    if _exceeds_depth(value, _MAX_DEPTH):
        raise ValueError("The value is nested too deeply.")
    canonical(value).encode()
    return value


def canonical(value: Any) -> str:
    """Serialise to compact JSON with keys in code point order and no unnecessary escapes."""
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def require_supported_schema(schema: Schema) -> None:
    """Raise ValueError if the schema uses an unsupported keyword, which `violations` would silently ignore."""
    if isinstance(schema, bool):
        return
    if (
        unsupported := schema.keys()
        - _VALIDATED_KEYWORDS
        - _LIMITS.keys()
        - _ANNOTATIONS
    ):
        raise ValueError(
            f"These schema keywords are not supported: {', '.join(sorted(unsupported))}."
        )
    subschemas = [
        schema.get("items", True),
        schema.get("additionalProperties", True),
        *schema.get("anyOf", ()),
    ]
    for subschema in [*subschemas, *schema.get("properties", {}).values()]:
        require_supported_schema(subschema)


def violations(value: Any, schema: Schema, path: str = "$") -> Iterator[str]:
    """Validate a parsed value against a JSON Schema, yielding the path and keyword of each violation."""
    if isinstance(schema, bool):
        yield from () if schema else [f"{path} is not allowed"]
        return
    yield from (
        f"{path} breaks {keyword}"
        for keyword, rule in schema.items()
        if _violates_rule(value, keyword, rule)
    )
    if isinstance(value, list):
        for index, item in enumerate(value):
            yield from violations(item, schema.get("items", True), f"{path}[{index}]")
    if isinstance(value, dict):
        yield from (
            f"{path}.{name} is missing"
            for name in schema.get("required", ())
            if name not in value
        )
        for name in sorted(value):
            property_schema = schema.get("properties", {}).get(
                name, schema.get("additionalProperties", True)
            )
            yield from violations(value[name], property_schema, f"{path}.{name}")


def _violates_rule(value: Any, keyword: str, rule: Any) -> bool:
    if keyword == "type":
        return not any(
            type(value) in _TYPES[name]
            for name in ([rule] if isinstance(rule, str) else rule)
        )
    if keyword in ("enum", "const"):
        return canonical(value) not in map(
            canonical, parse(json.dumps(rule if keyword == "enum" else [rule]))
        )
    if keyword == "anyOf":
        return all(any(violations(value, subschema)) for subschema in rule)
    if keyword == "pattern":
        return isinstance(value, str) and not re.search(rule, value)
    if keyword in _LIMITS:
        json_type, compare = _LIMITS[keyword]
        return type(value) in _TYPES[json_type] and not compare(
            value if json_type == "number" else len(value), rule
        )
    return False


def _exceeds_depth(value: Any, max_depth: int) -> bool:
    children = (
        value.values()
        if isinstance(value, dict)
        else value if isinstance(value, list) else ()
    )
    return any(
        max_depth == 0 or _exceeds_depth(child, max_depth - 1) for child in children
    )
