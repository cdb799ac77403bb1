"""Canonical JSON and validation against JSON Schema, as built-in expressions over variants."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_OBJECT = "map<string, variant>"
_ARRAY = "array<variant>"
# The first character of a JSON text tells its type; any other begins a number.
_TYPE_BY_FIRST_CHAR = {
    "{": "object",
    "[": "array",
    '"': "string",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}


def canonical_json(**fields: Column) -> Column:
    """An object with sorted keys at every depth, no white space and one spelling of each escape.

    Variants nest as JSON values, and null fields are left out.
    """
    record = F.struct(*(fields[name].alias(name) for name in sorted(fields)))
    return F.to_json(record, {"ignoreNullFields": "true"})


def violations(value: Column, schema: Column) -> Column:
    """What a variant breaks of a schema, as sorted ``path: keyword`` strings; none for nulls.

    The keywords are ``type``, ``enum``, ``minimum``, ``maximum``, ``required``, ``properties``,
    ``additionalProperties`` and ``items``, nested to any depth. Others are ignored.
    """

    def descend(state: Column, _: Column) -> Column:
        nodes = state["nodes"]
        found = F.concat(
            state["found"], F.flatten(F.transform(nodes, _node_violations))
        )
        children = F.flatten(F.transform(nodes, _children))
        return F.struct(children.alias("nodes"), found.alias("found"))

    root = F.array_compact(F.array(_node(F.lit("$"), value, schema)))
    nodes_type = "array<struct<path: string, value: variant, schema: variant>>"
    start = F.struct(root, F.array()).cast(
        f"struct<nodes: {nodes_type}, found: array<string>>"
    )
    # The walk follows the schema, which nests no deeper than it has objects.
    levels = F.coalesce(F.regexp_count(F.to_json(schema), F.lit(r"\{")), F.lit(0)) + 1
    return F.array_sort(
        F.aggregate(F.sequence(F.lit(1), levels), start, descend)["found"]
    )


def _node(path: Column, value: Column, schema: Column) -> Column:
    node = F.struct(path.alias("path"), value.alias("value"), schema.alias("schema"))
    return F.when(value.isNotNull() & schema.isNotNull(), node)


def _get_keyword(node: Column, name: str, sql_type: str = "variant") -> Column:
    return F.try_variant_get(node["schema"], f"$.{name}", sql_type)


def _children(node: Column) -> Column:
    """The members or elements of a value that the schema says something about."""

    def member(entry: Column) -> Column:
        declared = F.try_element_at(
            _get_keyword(node, "properties", _OBJECT), entry["key"]
        )
        schema = F.coalesce(declared, _get_keyword(node, "additionalProperties"))
        return _node(
            F.concat_ws(".", node["path"], entry["key"]), entry["value"], schema
        )

    def element(value: Column, index: Column) -> Column:
        return _node(
            F.format_string("%s[%d]", node["path"], index),
            value,
            _get_keyword(node, "items"),
        )

    members = F.transform(F.map_entries(node["value"].try_cast(_OBJECT)), member)
    elements = F.transform(node["value"].try_cast(_ARRAY), element)
    return F.array_compact(F.coalesce(members, elements, F.array()))


def _json_types(value: Column) -> Column:
    """The JSON types that a value belongs to."""
    number = value.try_cast("double")
    numeric = F.when(number % 1 == 0, F.lit(["number", "integer"])).otherwise(
        F.lit(["number"])
    )
    names = [[name] for name in _TYPE_BY_FIRST_CHAR.values()]
    by_opening = F.map_from_arrays(F.lit(list(_TYPE_BY_FIRST_CHAR)), F.lit(names))
    return F.coalesce(
        F.try_element_at(by_opening, F.substring(F.to_json(value), 1, 1)), numeric
    )


def _node_violations(node: Column) -> Column:
    """What the value itself breaks, apart from its members and elements."""
    value = node["value"]
    types = _json_types(node["value"])
    number = F.when(F.array_contains(types, "number"), value.try_cast("double"))
    one_type = F.split(_get_keyword(node, "type", "string"), ",")
    allowed_types = F.coalesce(_get_keyword(node, "type", "array<string>"), one_type)
    choices = F.transform(
        _get_keyword(node, "enum", _ARRAY), lambda choice: F.to_json(choice)
    )
    broken = {
        "not allowed": F.to_json(node["schema"]) == "false",
        "type": ~F.arrays_overlap(allowed_types, types),
        "enum": ~F.array_contains(choices, F.to_json(value)),
        "minimum": _get_keyword(node, "minimum", "double") > number,
        "maximum": _get_keyword(node, "maximum", "double") < number,
    }
    faults = [
        F.when(test, F.concat(node["path"], F.lit(f": {n}")))
        for n, test in broken.items()
    ]
    present = F.map_keys(value.try_cast(_OBJECT))
    absent = F.array_except(_get_keyword(node, "required", "array<string>"), present)
    missing = F.transform(
        absent, lambda key: F.format_string("%s.%s: required", node["path"], key)
    )
    return F.array_compact(F.concat(F.array(*faults), F.coalesce(missing, F.array())))
