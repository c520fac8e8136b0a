"""Column expressions for semi-structured JSON documents, parsed once into Spark's variant type."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from scoreloom.functions.columns import bind_once
from scoreloom.functions.values import BLANK_VALUES

# `F.aggregate` cannot exit early, so traversal runs in batches of iterations and skips the batches it does not need.
# The sizes add up to 1,000, the maximum nesting depth that Spark's JSON parser accepts.
_ITERATION_BATCH_SIZES = [4, 8, 32, 156, 800]
_VARIANT_MAP_TYPE = "map<string,variant>"
# Match an integer that may overflow 64 bits, and everything up to the next one: strings, punctuation and other numbers.
_LONG_INTEGER = r"-?[1-9]\d{18,}+(?![.eE])"
_UP_TO_LONG_INTEGER = rf'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++|(?!{_LONG_INTEGER})[-\d][-+.\deE]*+)*+)({_LONG_INTEGER})'
# Match JSON escapes for high and low surrogates, and for an unpaired surrogate after any escaped backslashes.
_HIGH_SURROGATE = r"\\u[dD][89abAB]\p{XDigit}{2}"
_LOW_SURROGATE = r"\\u[dD][c-fC-F]\p{XDigit}{2}"
_LONE_SURROGATE = rf"(?<!\\)((?:\\\\)*+)(?:{_HIGH_SURROGATE}(?!{_LOW_SURROGATE})|(?<!{_HIGH_SURROGATE}){_LOW_SURROGATE})"


def parse_document(payload: Column) -> Column:
    """Parse a JSON string into the variant that the other functions in this module take as `document`.

    Spark's parser stops after the first value and ignores trailing content. The payload is therefore parsed as the
    array `[payload, hash of payload]`, where the hash is a sentinel that lets `is_single_object` detect such content.

    A variant cannot distinguish a very long integer from a decimal, or preserve all its digits. A payload that may
    contain one is parsed with those integers quoted, plus an unquoted copy as a third element to retain the JSON types.
    """
    text = _replace_lone_surrogates(payload)
    suffix = F.concat(F.lit(","), _end_sentinel(payload))
    quoted_and_raw = F.concat(
        F.regexp_replace(text, _UP_TO_LONG_INTEGER, '$1"$2"'), suffix, F.lit(","), text
    )
    elements = F.when(payload.rlike(r":\s*+-?[0-9]{19}"), quoted_and_raw).otherwise(
        F.concat(text, suffix)
    )
    return F.try_parse_json(F.concat(F.lit("["), elements, F.lit("]")))


def is_single_value(document: Column, payload: Column) -> Column:
    """Check whether the payload is exactly one valid JSON value with no trailing content."""
    return F.try_variant_get(document, "$[1]", "string").eqNullSafe(
        _end_sentinel(payload)
    )


def is_single_object(document: Column, payload: Column) -> Column:
    return (
        is_single_value(document, payload)
        & get_value(document, "", "struct<>").isNotNull()
    )


def get_value(document: Column, path: str, data_type: str = "variant") -> Column:
    """Return the value at a dotted path, or null if it is missing or cannot be cast to `data_type`."""
    return F.try_variant_get(document, f"$[0].{path}" if path else "$[0]", data_type)


def is_non_empty_object(document: Column, path: str) -> Column:
    """Check whether the value at `path` is an object with at least one key."""
    return F.coalesce(
        F.size(get_value(document, path, "map<string,struct<>>")) > 0, F.lit(False)
    )


def get_objects(document: Column, path: str, struct_type: str) -> Column:
    """Return the objects at `path` as an array of structs, whether it holds an array, a single object or neither."""
    return to_object_array(
        get_value(document, path, f"array<{struct_type}>"),
        get_value(document, path, struct_type),
    )


def to_object_array(as_array: Column, as_object: Column) -> Column:
    """Coalesce a value's array cast and single-object cast into one array, dropping non-object elements."""
    return F.array_compact(F.coalesce(as_array, F.array(as_object)))


def json_kind(value: Column) -> Column:
    """Return the value's JSON type: 'object', 'list', 'string', 'number', 'boolean' or 'null'."""
    scalar_type_map = F.create_map(
        *map(F.lit, ("STRING", "string", "BOOLEAN", "boolean", "VOID", "null"))
    )
    scalar_type = F.coalesce(
        F.try_element_at(scalar_type_map, F.schema_of_variant(value)), F.lit("number")
    )
    return (
        F.when(_is_object(value), "object")
        .when(_is_list(value), "list")
        .otherwise(scalar_type)
    )


def json_characters(value: Column) -> Column:
    """Cast a JSON string or integer to a string. Return null for any other type."""
    return F.when(
        F.schema_of_variant(value).isin("STRING", "BIGINT"), value.try_cast("string")
    )


def json_text(value: Column) -> Column:
    """Extract an id, code or flag with `json_characters`, returning null for blank values."""
    return F.when(~value.try_cast("string").isin(*BLANK_VALUES), json_characters(value))


def json_scalar(value: Column) -> Column:
    """Cast a JSON string, number or boolean to a string. Return null for any other type."""
    return F.when(~_is_object(value) & ~_is_list(value), value.try_cast("string"))


def get_leaves(document: Column, path: str) -> Column:
    """Return `(path, value)` for every non-object field nested under `path`. Arrays are treated as leaves."""
    return _collect_leaves(_get_fields(document, path))


def get_leaf_values_by_keyword(
    document: Column, path: str, keyword: str, expected_depth: int
) -> Column:
    """Return the values from `get_leaves` that have `keyword` in any key of their path, at any depth.

    Extracting a field as a variant copies it, so a top-down traversal copies a large array once per ancestor level.
    Casting to nested maps reaches `expected_depth` (at least 2) without copying. Traversal starts there unless a
    shallower key contains the keyword, so `expected_depth` does not affect the result.
    """

    def get_start_nodes(root_map: Column) -> Column:
        objects = F.array_compact(F.array(root_map))
        ancestor_keys = []
        for _ in range(expected_depth - 1):
            ancestor_keys.append(
                F.flatten(F.transform(objects, lambda fields: F.map_keys(fields)))
            )
            objects = F.array_compact(
                F.flatten(F.transform(objects, lambda fields: F.map_values(fields)))
            )
        has_ancestor_match = F.exists(
            F.concat(*ancestor_keys), lambda key: key.contains(keyword)
        )
        deep_nodes = F.flatten(
            F.transform(objects, lambda fields: _to_field_nodes(F.lit(""), fields))
        )
        return F.when(has_ancestor_match, _get_fields(document, path)).otherwise(
            deep_nodes
        )

    nested_maps = get_value(
        document,
        path,
        "map<string," * expected_depth + "variant" + ">" * expected_depth,
    )
    return F.filter(
        _collect_leaves(bind_once(nested_maps, get_start_nodes)),
        lambda leaf: leaf["path"].contains(keyword),
    )["value"]


def get_field_types(document: Column) -> Column:
    """Return `(path, kind)` for every field in a document, including those in arrays. Paths omit array indices."""
    return _traverse(
        _get_fields(document, ""), json_kind, "kind:string", enter_lists=True
    )


def _get_fields(document: Column, path: str) -> Column:
    unquoted = F.try_variant_get(
        document, f"$[2].{path}".rstrip("."), _VARIANT_MAP_TYPE
    )
    return F.coalesce(
        _to_field_nodes(
            F.lit(""),
            F.coalesce(unquoted, get_value(document, path, _VARIANT_MAP_TYPE)),
        ),
        F.array(),
    )


def _collect_leaves(roots: Column) -> Column:
    return _traverse(
        roots,
        lambda value: F.when(~_is_object(value), value),
        "value:variant",
        enter_lists=False,
    )


def _traverse(
    roots: Column,
    extract: Callable[[Column], Column],
    field_ddl: str,
    enter_lists: bool,
) -> Column:
    """Traverse the fields in `roots` and their descendants breadth-first, to any depth, within a single row.

    Return `(path, <field_ddl>)` for each field where `extract` returns a non-null value.
    """
    result_type = f"array<struct<path:string,{field_ddl}>>"

    def get_children(node: Column) -> Column:
        fields = _to_field_nodes(
            F.concat(node["path"], F.lit(".")),
            node["value"].try_cast(_VARIANT_MAP_TYPE),
        )
        if not enter_lists:
            return fields
        elements = F.transform(
            node["value"].try_cast("array<variant>"),
            lambda item: _make_node(node["path"], item, False),
        )
        return F.coalesce(fields, elements)

    def visit_level(state: Column) -> Column:
        fields = F.filter(state["level"], lambda node: node["is_member"])
        extracted = F.transform(
            fields,
            lambda node: F.struct(node["path"], extract(node["value"]).alias("about")),
        )
        results = F.filter(extracted, lambda field: field["about"].isNotNull()).cast(
            result_type
        )
        next_level = F.flatten(
            F.array_compact(F.transform(state["level"], get_children))
        )
        return F.struct(
            next_level.alias("level"), F.concat(state["found"], results).alias("found")
        )

    initial_state = F.struct(
        roots.alias("level"), F.array().cast(result_type).alias("found")
    )
    return _repeat_while(
        initial_state, lambda state: F.size(state["level"]) > 0, visit_level
    )["found"]


def _repeat_while(
    initial_state: Column,
    condition: Callable[[Column], Column],
    step: Callable[[Column], Column],
) -> Column:
    def run_step(state: Column, _iteration: Column) -> Column:
        return F.when(condition(state), step(state)).otherwise(state)

    def run_batch(state: Column, batch_size: Column) -> Column:
        return F.when(
            condition(state),
            F.aggregate(F.sequence(F.lit(1), batch_size), state, run_step),
        ).otherwise(state)

    return F.aggregate(F.lit(_ITERATION_BATCH_SIZES), initial_state, run_batch)


def _to_field_nodes(prefix: Column, fields: Column) -> Column:
    return F.transform(
        F.map_entries(fields),
        lambda entry: _make_node(F.concat(prefix, entry["key"]), entry["value"]),
    )


def _make_node(path: Column, value: Column, is_member: bool = True) -> Column:
    return F.struct(
        path.alias("path"), value.alias("value"), F.lit(is_member).alias("is_member")
    )


def _replace_lone_surrogates(payload: Column) -> Column:
    """Replace unpaired surrogates with '?'. Spark only does so after parsing, and fails the task if keys then collide."""
    may_have_surrogates = payload.contains(r"\ud") | payload.contains(r"\uD")
    return F.when(
        may_have_surrogates, F.regexp_replace(payload, _LONE_SURROGATE, "$1?")
    ).otherwise(payload)


def _end_sentinel(payload: Column) -> Column:
    return F.xxhash64(payload).cast("string")


def _is_object(value: Column) -> Column:
    return value.try_cast("struct<>").isNotNull()


def _is_list(value: Column) -> Column:
    return value.try_cast("array<struct<>>").isNotNull()
