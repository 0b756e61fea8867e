"""Strict, lossless parsing of JSON bodies whose values may not match the expected types.

`from_json` alone is not enough for the landed feeds. It ignores content after the first value, and
one mistyped value can invalidate its siblings. When reading values as strings, it also reformats
numbers (`0.0005` becomes `5.0E-4`) and loses whether they were quoted. To avoid this, numbers are
quoted and tagged before parsing, and ambiguous strings are tagged too. Each value is then parsed
into a *token*, a string that encodes its JSON type:

    JSON     "abc"    "true"    true    1.50     [1,"a"]       {"k":1}       null
    token    abc      ~true     true    1.50~    ["1~","a"]    {"k":"1~"}    SQL null

`parse_object` and `parse_members` produce tokens; `type_of`, `as_string` and `decode` consume them.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    coalesce,
    concat,
    format_string,
    from_json,
    get,
    get_json_object,
    inline,
    lit,
    map_entries,
    map_from_entries,
    map_keys,
    regexp_replace,
    reverse,
    size,
    struct,
    substr,
    substring_index,
    transform,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegralType,
    MapType,
    StringType,
    StructType,
)

from skytally.functions.text import parse_decimal, parse_integer
from skytally.schemas import TEXT, record

_TAG = "~"
_CONTENT = r'(?:[^"\\]++|\\.)*+'
_KEY = rf'"{_CONTENT}"\s*+:'
_PLAIN_STRING = rf'"(?![{{\[]|true"|false")[^"\\{_TAG}]*"'
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+(?!\s*+:)"
_NO_STRING_OR_NUMBER = '(?>[^"0123456789-]*)'
_NEEDS_NO_TAG = (
    f"(?:{_NO_STRING_OR_NUMBER}(?:{_PLAIN_STRING}|{_KEY}))*+{_NO_STRING_OR_NUMBER}"
)
# Captures everything before the next value that needs a tag, then that number or string.
_NEXT_TO_TAG = rf'\G({_NEEDS_NO_TAG})(?:({_NUMBER})|"({_CONTENT})")'
# Captures a key, number or string inside an object or array token, without its tag.
_UNTAG_PATTERN = rf'({_KEY})|"([-+.\deE]++){_TAG}"|("){_TAG}?({_CONTENT}")'
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def parse_object(body: Column, schema: StructType) -> Column:
    """Parse the `schema` fields into a struct of tokens; null unless `body` is one JSON object."""
    return _parse_strict(body, _tokens(schema), schema.names[0])


def parse_members(body: Column) -> Column:
    """Parse `body` into a map of top-level keys to tokens; null unless it is one JSON object."""

    def deduplicate_keys(members: Column) -> Column:
        keys = map_keys(members)
        last_entries = F.filter(
            map_entries(members),
            lambda entry, i: array_position(reverse(keys), entry.key) == size(keys) - i,
        )
        has_duplicates = size(array_distinct(keys)) < size(keys)
        return when(has_duplicates, map_from_entries(last_entries)).otherwise(members)

    return _let(_parse_strict(body, MapType(TEXT, TEXT), "end"), deduplicate_keys)


def project_tokens(
    tokens: Column, projection: Callable[[Column], list[Column]]
) -> Column:
    """Expand parsed `tokens` into the named columns built by `projection`, for use in a `select`.

    The generator stops the optimizer from inlining the parse into each downstream column and filter.
    """
    return inline(
        transform(F.array(tokens), lambda parsed: struct(*projection(parsed)))
    )


def type_of(token: Column) -> Column:
    """Return the JSON type: array, boolean, float, integer, object or string; null for JSON null."""
    return (
        when(token.startswith(_TAG), "string")
        .when(token.startswith("{"), "object")
        .when(token.startswith("["), "array")
        .when(token.isin("true", "false"), "boolean")
        .when(
            token.endswith(_TAG),
            when(token.rlike("[.eE]"), "float").otherwise("integer"),
        )
        .when(token.isNotNull(), "string")
    )


def as_string(token: Column) -> Column:
    """Return the content of a JSON string, or null for any other type."""
    return when(type_of(token) == "string", _scalar_text(token))


def decode(token: Column, data_type: DataType) -> Column:
    """Decode a token as `data_type`. Mismatched values become null without affecting other values.

    Quoted numbers are accepted. `StringType` yields a string's content, or any other value's JSON
    with the original number formatting and no whitespace.
    """
    match data_type:
        case StringType():
            is_container = token.startswith("{") | token.startswith("[")
            return when(is_container, _container_text(token)).otherwise(
                _scalar_text(token)
            )
        case DoubleType():
            return parse_decimal(_scalar_text(token))
        case IntegralType():
            return parse_integer(_scalar_text(token), data_type)
        case BooleanType():
            return when(token.isin("true", "false"), token == "true")
        case StructType():
            return _decode_object(token, data_type)
        case ArrayType(elementType=StructType() as element_type):
            return _decode_objects(token, element_type)
    raise TypeError(f"Cannot decode JSON as {data_type.simpleString()}.")


def decode_fields(tokens: Column, schema: StructType) -> Column:
    """Decode a struct of tokens into a struct with the types in `schema`."""
    # Fields of the same type share a decoder, which keeps the plan small and quick to analyse.
    data_types = {field.dataType.simpleString(): field.dataType for field in schema}
    field_names = {
        dtype: [f.name for f in schema if f.dataType == data_types[dtype]]
        for dtype in data_types
    }

    def decode_type_group(dtype: str) -> Column:
        group_tokens = F.array(*(tokens[name] for name in field_names[dtype]))
        return transform(
            group_tokens, lambda token: decode(token, data_types[dtype])
        ).alias(dtype)

    def restore_field_order(decoded: Column) -> Column:
        values = {
            name: decoded[dtype][i]
            for dtype in data_types
            for i, name in enumerate(field_names[dtype])
        }
        return struct(*(values[name].alias(name) for name in schema.names))

    return when(
        tokens.isNotNull(),
        _let(struct(*map(decode_type_group, data_types)), restore_field_order),
    )


def _parse_strict(
    body: Column, schema: StructType | MapType, sentinel_key: str
) -> Column:
    # Wrap the body in two sentinels, each holding a bare tag, which cannot occur in a tagged body.
    # They parse as the first and third elements only if the body is exactly one well-formed value.
    tagged = regexp_replace(body, _NEXT_TO_TAG, f'$1"$2{_TAG}$3"')
    sentinel = f'{{"{sentinel_key}":"{_TAG}"}}'
    wrapped = concat(lit(f'{{"values":[{sentinel},'), tagged, lit(f",{sentinel}]}}"))

    def unwrap_value(parsed: Column) -> Column:
        before, value, after = (get(parsed["values"], index) for index in range(3))
        has_sentinels = (before[sentinel_key] == _TAG) & (after[sentinel_key] == _TAG)
        return when(parsed["corrupt"].isNull() & has_sentinels, value)

    envelope_schema = record(values=ArrayType(schema), corrupt=TEXT)
    return _let(from_json(wrapped, envelope_schema, _STRICT_JSON_OPTIONS), unwrap_value)


def _scalar_text(token: Column) -> Column:
    unprefixed = when(token.startswith(_TAG), substr(token, lit(2)))
    return unprefixed.otherwise(substring_index(token, _TAG, 1))


def _container_text(token: Column) -> Column:
    untagged = regexp_replace(token, _UNTAG_PATTERN, "$1$2$3$4")
    # Spark rewrites non-BMP characters such as emoji as surrogate escapes. To unescape only those,
    # parse the text as a JSON string literal with all other quotes and backslashes escaped.
    escaped = regexp_replace(untagged, r'["\\]', r"\\$0")
    literal = regexp_replace(escaped, r"(\\{4})|\\(\\uD)", "$1$2")
    return get_json_object(format_string('"%s"', literal), "$")


def _decode_object(token: Column, schema: StructType) -> Column:
    tokens = from_json(when(token.startswith("{"), token), _tokens(schema))
    return _let(tokens, lambda parsed: decode_fields(parsed, schema))


def _decode_objects(token: Column, schema: StructType) -> Column:
    array = when(token.startswith("["), token)
    token_schema = _tokens(schema)
    # Parse the whole array at once, falling back to per-element parsing if any is not an object.
    per_element = transform(
        from_json(array, ArrayType(TEXT)),
        lambda element: from_json(when(element.startswith("{"), element), token_schema),
    )
    elements = coalesce(from_json(array, ArrayType(token_schema)), per_element)
    return transform(elements, lambda tokens: decode_fields(tokens, schema))


def _tokens(schema: StructType) -> StructType:
    return record(**dict.fromkeys(schema.names, TEXT))


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once however often `func` references it."""
    return transform(F.array(value), func)[0]
