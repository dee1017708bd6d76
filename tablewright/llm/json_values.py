"""Strict parsing, schema validation and canonical serialisation of JSON values."""

import json
import math
import operator
import re
from collections.abc import Iterator, Mapping
from decimal import Decimal
from typing import Any

Schema = Mapping[str, Any] | bool

_MAX_NESTING_DEPTH = 100
_LONE_SURROGATE = re.compile("[\ud800-\udfff]")

# JSON Schema type names, and the keywords that constrain numeric ranges and lengths.
_TYPE_NAMES = {
    type(None): "null",
    bool: "boolean",
    int: "number",
    float: "number",
    str: "string",
    list: "array",
    dict: "object",
}
_BOUNDS = {
    "number": {
        "minimum": operator.ge,
        "maximum": operator.le,
        "exclusiveMinimum": operator.gt,
        "exclusiveMaximum": operator.lt,
    },
    "string": {"minLength": operator.ge, "maxLength": operator.le},
    "array": {"minItems": operator.ge, "maxItems": operator.le},
}
_SUPPORTED_KEYWORDS = {
    *(keyword for bounds in _BOUNDS.values() for keyword in bounds),
    *"type enum const pattern items properties required additionalProperties anyOf".split(),
    *"$schema $comment title description default examples format".split(),
}


def parse(text: str) -> Any:
    """Parse JSON, raising ``ValueError`` on duplicate keys, non-finite numbers or nesting beyond 100 levels."""
    try:
        value = json.loads(
            text,
            object_pairs_hook=_reject_duplicate_keys,
            parse_float=_parse_finite_float,
            parse_constant=_parse_finite_float,
        )
    except RecursionError as error:
        raise ValueError("nested too deeply") from error
    if any(depth > _MAX_NESTING_DEPTH for depth, _ in walk(value)):
        raise ValueError("nested too deeply")
    return value


def walk(value: Any) -> Iterator[tuple[int, Any]]:
    """Yield ``(depth, value)`` for the root and every nested value, depth-first."""
    stack = [(0, value)]
    while stack:
        depth, value = stack.pop()
        yield depth, value
        if isinstance(value, (dict, list)):
            stack += [
                (depth + 1, child)
                for child in (value.values() if isinstance(value, dict) else value)
            ]


def canonical(value: Any) -> str:
    """Serialise a value as canonical JSON (RFC 8785), except that integers keep full precision."""
    if isinstance(value, str):
        return _LONE_SURROGATE.sub(
            lambda match: f"\\u{ord(match[0]):x}", json.encoder.encode_basestring(value)
        )
    if isinstance(value, dict):
        keys = sorted(value, key=lambda key: key.encode("utf-16-be", "surrogatepass"))
        return (
            "{"
            + ",".join(f"{canonical(key)}:{canonical(value[key])}" for key in keys)
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(map(canonical, value)) + "]"
    if isinstance(value, float):
        normalized = Decimal(repr(value + 0.0)).normalize()
        return format(normalized, "f" if -7 < normalized.adjusted() < 21 else "e")
    return json.dumps(value)


def check_schema(schema: Schema) -> None:
    """Raise ``ValueError`` if the schema uses unsupported keywords that ``iter_violations`` would silently ignore."""
    if isinstance(schema, bool):
        return
    if unsupported := sorted(schema.keys() - _SUPPORTED_KEYWORDS):
        raise ValueError(f"unsupported JSON Schema keywords: {unsupported}")
    subschemas = schema.get("items", True), schema.get("additionalProperties", True)
    for subschema in (
        *subschemas,
        *schema.get("properties", {}).values(),
        *schema.get("anyOf", ()),
    ):
        check_schema(subschema)


def iter_violations(value: Any, schema: Schema, path: str = "$") -> Iterator[str]:
    """Validate a value against a JSON Schema, yielding each violation as a ``path: keyword`` string."""
    if isinstance(schema, bool):
        yield from () if schema else [f"{path}: unexpected"]
        return
    json_type = _TYPE_NAMES[type(value)]
    yield from (
        f"{path}: {keyword}"
        for keyword, constraint in schema.items()
        if not _satisfies_keyword(value, json_type, keyword, constraint)
    )
    if json_type == "array":
        for index, item in enumerate(value):
            yield from iter_violations(
                item, schema.get("items", True), f"{path}[{index}]"
            )
    elif json_type == "object":
        yield from (
            f"{path}.{key}: required"
            for key in schema.get("required", ())
            if key not in value
        )
        for key in sorted(value):
            subschema = schema.get("properties", {}).get(
                key, schema.get("additionalProperties", True)
            )
            yield from iter_violations(
                value[key], subschema, f"{path}.{canonical(key)[1:-1]}"
            )


def _satisfies_keyword(
    value: Any, json_type: str, keyword: str, constraint: Any
) -> bool:
    if keyword == "type":
        type_names = (
            {json_type, "integer"}
            if json_type == "number" and value == int(value)
            else {json_type}
        )
        return not type_names.isdisjoint(
            [constraint] if isinstance(constraint, str) else constraint
        )
    if keyword in ("enum", "const"):
        return canonical(value) in map(
            canonical, constraint if keyword == "enum" else [constraint]
        )
    if keyword == "pattern":
        return json_type != "string" or re.search(constraint, value) is not None
    if keyword == "anyOf":
        return any(
            not any(iter_violations(value, subschema)) for subschema in constraint
        )
    compare = _BOUNDS.get(json_type, {}).get(keyword)
    return compare is None or compare(
        value if json_type == "number" else len(value), constraint
    )


def _reject_duplicate_keys(pairs: list[tuple[str, Any]]) -> dict[str, Any]:
    if len(members := dict(pairs)) < len(pairs):
        raise ValueError("a key is repeated")
    return members


def _parse_finite_float(text: str) -> float:
    if not math.isfinite(number := float(text)):
        raise ValueError(f"{text} is not finite")
    return number
