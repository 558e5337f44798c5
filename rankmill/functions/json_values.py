"""Strict JSON parsing and type checks on VARIANT values.

A typed ``from_json`` would discard a whole array over one mistyped element, and a cast would coerce ``true`` or
``2.5`` to an integer, so values are checked by their JSON type.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    coalesce,
    concat,
    from_json,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    schema_of_variant,
    struct,
    transform,
    try_variant_get,
    when,
    xxhash64,
)

from rankmill.functions import ColumnOrName

# With this setting Spark keeps the last value of a duplicate key; without it Spark rejects the object.
ALLOW_DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"

# Spark's parser rejects numbers of over 1,000 digits and keys of over 50,000 characters. The pattern matches a long
# key, any other string, or a long run of digits; its groups capture enough of each to leave the results unchanged.
_STRING_CHAR_PATTERN = r"""(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})"""
_OVERSIZED_TOKEN_PATTERN = rf"""("{_STRING_CHAR_PATTERN}{{30}}){_STRING_CHAR_PATTERN}++("[ \t]*:)|("(?:[^"\\]++|\\.)*+"?)|([0-9]{{30}})[0-9]++"""

# Matches a single bracket or brace, or all the text between two of them.
_JSON_SEGMENT_PATTERN = r"""[\[\]{}]|(?:"(?:[^"\\]++|\\.)*+"|[^"\[\]{}]++)++"""

_UNLIMITED = 2**31 - 1
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(_UNLIMITED),
}

# Spark traverses a VARIANT recursively, so many hundreds of nesting levels overflow the stack and crash the executor.
_MAX_SAFE_DEPTH = 100


def parse_json_envelope(text: ColumnOrName) -> Column:
    """Parse the text inside a JSON array envelope, ``[text, hash(text)]``.

    Spark's parser ignores trailing content after a complete value. Since a text does not contain its own hash, the
    hash is parsed as the second element only if the text is exactly one value. Well-formed JSON that exceeds the
    parser's limits is retried with oversized keys and numbers truncated and deeply nested values emptied.
    """
    text_hash = xxhash64(text)

    def parse(*parts: ColumnOrName, schema: str, max_depth: int) -> Column:
        return from_json(
            concat(*parts),
            schema,
            _STRICT_JSON_OPTIONS | {"maxNestingDepth": str(max_depth)},
        )

    def parse_envelope(content: ColumnOrName) -> Column:
        return parse(
            lit("["),
            content,
            lit(","),
            text_hash,
            lit("]"),
            schema="variant",
            max_depth=_MAX_SAFE_DEPTH,
        )

    truncated = regexp_replace(text, _OVERSIZED_TOKEN_PATTERN, "$1$2$3$4")
    # The parser validates the syntax of skipped fields, and does so without recursion.
    validated = parse(
        lit('{"":'),
        truncated,
        lit(',"seal":'),
        text_hash,
        lit("}"),
        schema="seal LONG",
        max_depth=_UNLIMITED,
    )
    is_oversized = (octet_length(text) >= 2 * _MAX_SAFE_DEPTH) & (
        validated.seal == text_hash
    )
    return coalesce(
        parse_envelope(text),
        when(is_oversized, parse_envelope(_truncate_nested_json(truncated))),
    )


def is_single_json_value(envelope: ColumnOrName, text: ColumnOrName) -> Column:
    """Check whether the text parsed by ``parse_json_envelope`` is exactly one JSON value."""
    return try_variant_get(envelope, "$[1]", "bigint").eqNullSafe(xxhash64(text))


def is_json_object(text: ColumnOrName) -> Column:
    """Check whether a JSON text is an object."""
    return regexp_like(text, lit(r"\A[ \t]*\{"))


def field(envelope: ColumnOrName, name: str) -> Column:
    """Extract a top-level field from a ``parse_json_envelope`` result. A missing key is SQL NULL; JSON null is not."""
    return try_variant_get(envelope, f"$[0].{name}", "variant")


def is_integer(value: ColumnOrName) -> Column:
    """Check whether the value is a 64-bit integer, written without a fraction or exponent."""
    return schema_of_variant(value).eqNullSafe("BIGINT")


def is_string(value: ColumnOrName) -> Column:
    """Check whether the value is a JSON string."""
    return schema_of_variant(value).eqNullSafe("STRING")


def integer_or_null(value: ColumnOrName) -> Column:
    """Return the value if it is an integer, otherwise null."""
    return when(is_integer(value), try_variant_get(value, "$", "bigint"))


def string_or_empty(value: ColumnOrName) -> Column:
    """Return the value if it is a string, otherwise the empty string."""
    return when(is_string(value), try_variant_get(value, "$", "string")).otherwise("")


def array_elements(value: ColumnOrName) -> Column:
    """Return the elements of a JSON array, or null for any other type."""
    return try_variant_get(value, "$", "array<variant>")


def integer_elements(value: ColumnOrName) -> Column:
    """Return the integer elements of a JSON array in order, or an empty array for any other type."""
    return coalesce(
        array_compact(transform(array_elements(value), integer_or_null)), array()
    )


def _truncate_nested_json(text: Column) -> Column:
    """Empty the arrays and objects nested inside each top-level field's value. Expects well-formed JSON."""

    def append_segment(acc: Column, segment: Column) -> Column:
        depth = acc.depth - segment.isin("]", "}").cast("int")
        output = when(depth <= 2, concat(acc.kept, segment)).otherwise(acc.kept)
        return struct(
            (depth + segment.isin("[", "{").cast("int")).alias("depth"),
            output.alias("kept"),
        )

    initial_state = struct(lit(0).alias("depth"), lit("").alias("kept"))
    return aggregate(
        regexp_extract_all(text, lit(_JSON_SEGMENT_PATTERN), 0),
        initial_state,
        append_segment,
    ).kept
