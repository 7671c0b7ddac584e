"""Parse, validate and serialize individual JSON values."""

from __future__ import annotations

import json
import math
import operator
import re
from collections.abc import Iterator, Mapping
from typing import Any

# An object with only this key is a reference to the result of the named tool call.
REFERENCE_KEY = "$result"
MAX_DEPTH = 64

# The supported subset of JSON Schema: types, bounds with the types they apply to, and other keywords.
TYPES = {
    "null": (type(None),),
    "boolean": (bool,),
    "integer": (int,),
    "number": (int, float),
    "string": (str,),
    "array": (list,),
    "object": (dict,),
}
BOUNDS = {
    "minimum": ("number", operator.ge),
    "maximum": ("number", operator.le),
    "minLength": ("string", operator.ge),
    "maxLength": ("string", operator.le),
    "minItems": ("array", operator.ge),
    "maxItems": ("array", operator.le),
}
KEYWORDS = {
    "type",
    "enum",
    "pattern",
    "items",
    "properties",
    "required",
    "additionalProperties",
    "anyOf",
    *BOUNDS,
}
ANNOTATIONS = {"$schema", "title", "description", "default", "examples", "format"}


def parse_strict_json(text: str) -> Any:
    """Parse strict JSON. Also raises ValueError for duplicate keys, unpaired surrogates and excessive nesting."""

    def parse_number(literal: str) -> int | float:
        if not math.isfinite(value := float(literal)):
            raise ValueError(f"{literal} is no finite number")
        return int(value) if value.is_integer() and abs(value) <= 2**53 else value

    def build_object(pairs: list[tuple[str, Any]]) -> dict[str, Any]:
        if len(obj := dict(pairs)) < len(pairs):
            raise ValueError("a key is repeated")
        return obj

    try:
        value = json.loads(
            text,
            parse_float=parse_number,
            parse_constant=parse_number,
            object_pairs_hook=build_object,
        )
    except RecursionError as error:
        raise ValueError("the value is nested too deeply") from error
    level = [value]
    for _ in range(MAX_DEPTH):
        if not (level := [child for parent in level for child in _children(parent)]):
            to_canonical_json(value).encode()
            return value
    raise ValueError("the value is nested too deeply")


def to_canonical_json(value: Any) -> str:
    """Serialize a parsed value as canonical JSON: keys in code point order, no whitespace and minimal escaping."""
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def _children(value: Any) -> list[Any]:
    return (
        list(value.values())
        if isinstance(value, dict)
        else value if isinstance(value, list) else []
    )


def _is_reference(value: Any) -> bool:
    return (
        isinstance(value, dict)
        and len(value) == 1
        and isinstance(value.get(REFERENCE_KEY), str)
    )


def references(value: Any) -> set[str]:
    """Return the ids of the calls whose results the value references, at any depth."""
    return (
        {value[REFERENCE_KEY]}
        if _is_reference(value)
        else set().union(*map(references, _children(value)))
    )


def validate_schema_keywords(schema: Mapping[str, Any] | bool) -> None:
    """Raise ValueError if the schema uses a keyword that :func:`find_violations` does not support."""
    if isinstance(schema, bool):
        return
    if unsupported := schema.keys() - KEYWORDS - ANNOTATIONS:
        raise ValueError(f"Unsupported schema keywords: {sorted(unsupported)}")
    subschemas = [schema.get("items", True), schema.get("additionalProperties", True)]
    for subschema in (
        *subschemas,
        *schema.get("properties", {}).values(),
        *schema.get("anyOf", ()),
    ):
        validate_schema_keywords(subschema)


def find_violations(
    value: Any, schema: Mapping[str, Any] | bool, path: str = "$"
) -> Iterator[str]:
    """Yield the JSON path and keyword of each schema violation. A reference is valid wherever a value is allowed."""
    if schema is False:
        yield f"{path}: not allowed"
    if isinstance(schema, bool) or _is_reference(value):
        return
    yield from (
        f"{path}: {keyword}"
        for keyword, rule in schema.items()
        if not _satisfies_rule(value, keyword, rule)
    )
    if isinstance(value, list):
        for index, item in enumerate(value):
            yield from find_violations(
                item, schema.get("items", True), f"{path}[{index}]"
            )
    elif isinstance(value, dict):
        yield from (
            f"{path}.{name}: required"
            for name in schema.get("required", ())
            if name not in value
        )
        for name in sorted(value):
            property_schema = schema.get("properties", {}).get(
                name, schema.get("additionalProperties", True)
            )
            yield from find_violations(value[name], property_schema, f"{path}.{name}")


def _satisfies_rule(value: Any, keyword: str, rule: Any) -> bool:
    if keyword == "type":
        return any(
            type(value) in TYPES[name]
            for name in ([rule] if isinstance(rule, str) else rule)
        )
    if keyword == "enum":
        return any(
            value == option and isinstance(value, bool) == isinstance(option, bool)
            for option in rule
        )
    if keyword == "anyOf":
        return any(not any(find_violations(value, option)) for option in rule)
    if keyword == "pattern" and isinstance(value, str):
        return re.search(rule, value) is not None
    if keyword in BOUNDS and type(value) in TYPES[BOUNDS[keyword][0]]:
        return BOUNDS[keyword][1](
            len(value) if isinstance(value, (str, list)) else value, rule
        )
    return True
