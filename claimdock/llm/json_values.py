"""Strict JSON parsing, canonical serialisation, and the subset of JSON Schema used by tools."""

import json
import math
import operator
import re
from collections.abc import Iterator, Mapping

MAX_DEPTH = 100

_TYPES = {
    "null": (type(None),),
    "boolean": (bool,),
    "integer": (int,),
    "number": (int, float),
    "string": (str,),
    "array": (list,),
    "object": (dict,),
}
# Maps each keyword to the type it constrains and a predicate on (value, keyword argument).
_CONSTRAINTS = {
    "minimum": ("number", operator.ge),
    "maximum": ("number", operator.le),
    "minLength": ("string", lambda value, bound: len(value) >= bound),
    "maxLength": ("string", lambda value, bound: len(value) <= bound),
    "pattern": ("string", lambda value, pattern: re.search(pattern, value)),
    "minItems": ("array", lambda value, bound: len(value) >= bound),
    "maxItems": ("array", lambda value, bound: len(value) <= bound),
    "required": ("object", lambda value, names: value.keys() >= set(names)),
}


def canonical_json(value: object) -> str:
    """Serialise a value to canonical JSON: sorted keys, no whitespace and minimal escaping."""
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def parse_json(text: str) -> object:
    """Parse JSON text, normalising whole numbers to integers regardless of notation.

    Raises:
        ValueError: If the text is invalid JSON, nests deeper than ``MAX_DEPTH``, or contains a
            non-finite number or a string that is not valid Unicode.
    """
    try:
        value = _normalise_value(json.loads(text), MAX_DEPTH)
    except RecursionError as error:
        raise ValueError("nested too deeply") from error
    canonical_json(value).encode()
    return value


def _normalise_value(value: object, remaining_depth: int) -> object:
    if remaining_depth < 0 or isinstance(value, float) and not math.isfinite(value):
        raise ValueError("nested too deeply, or not a finite number")
    if isinstance(value, dict):
        return {
            key: _normalise_value(child, remaining_depth - 1)
            for key, child in value.items()
        }
    if isinstance(value, list):
        return [_normalise_value(child, remaining_depth - 1) for child in value]
    if isinstance(value, float) and value.is_integer() and abs(value) < 2**53:
        return int(value)
    return value


def iter_schema_violations(
    value: object, schema: Mapping | bool, path: str = "$"
) -> Iterator[str]:
    """Yield the path and keyword of each schema violation, e.g. ``$.days maximum``.

    Supports ``type``, ``enum``, ``properties``, ``additionalProperties``, ``items`` and the
    keywords in ``_CONSTRAINTS``; others are ignored.
    """
    if isinstance(schema, bool):
        yield from () if schema else [f"{path} not allowed"]
        return
    allowed_types = schema.get("type", list(_TYPES))
    allowed_types = [allowed_types] if isinstance(allowed_types, str) else allowed_types
    if not any(type(value) in _TYPES[json_type] for json_type in allowed_types):
        yield f"{path} type"
    if "enum" in schema and canonical_json(value) not in map(
        canonical_json, schema["enum"]
    ):
        yield f"{path} enum"
    for keyword, (json_type, is_valid) in _CONSTRAINTS.items():
        if (
            keyword in schema
            and type(value) in _TYPES[json_type]
            and not is_valid(value, schema[keyword])
        ):
            yield f"{path} {keyword}"
    if isinstance(value, list):
        for index, child in enumerate(value):
            yield from iter_schema_violations(
                child, schema.get("items", True), f"{path}[{index}]"
            )
    if isinstance(value, dict):
        for key, child in sorted(value.items()):
            subschema = schema.get("properties", {}).get(
                key, schema.get("additionalProperties", True)
            )
            yield from iter_schema_violations(child, subschema, f"{path}.{key}")
