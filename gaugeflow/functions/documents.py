"""Parse the service's JSON documents with explicit schemas.

Leaf fields are strings, so invalid values are preserved until they are cast. Similarly, an array
can be read as raw JSON strings and parsed per element. A type mismatch then affects only that
element, whereas a nested schema would lose the whole array.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    concat,
    from_json,
    get,
    lit,
    schema_of_variant,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

READING_ITEM_SCHEMA = (
    "measure struct<`@id`: string>, dateTime string, value string, quality string"
)
STATION_ITEM_SCHEMA = (
    "`@id` string, label string, riverName string, dateOpened string,"
    " status array<string>, measures array<string>"
)
STATUS_ITEM_SCHEMA = "label string"
MEASURE_ITEM_SCHEMA = (
    "`@id` string, parameter string, notation string, unitName string, period string"
)

_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "misfit",
}


def decode(text: Column, schema: str) -> Column:
    """Parse one JSON object. Fields that are missing or do not match the schema are null."""
    return from_json(text, schema, _JSON_OPTIONS)


def parse_json_elements(json_strings: Column, schema: str) -> Column:
    """Parse each JSON string in an array, preserving element positions."""
    return transform(json_strings, lambda text: decode(text, schema))


def extract_raw_items(body: Column | str) -> Column:
    """Return the elements of a response's ``items`` array as raw JSON strings.

    The result is null unless the body is exactly one complete JSON object with such an array.
    """
    return _parse_items(body, "string")


def parse_reading_items(body: Column | str) -> Column:
    """Parse a response's items (see ``extract_raw_items``) as readings.

    A single pass is twice as fast, so per-item parsing is only a fallback for schema mismatches.
    """

    def parse_non_string(raw: Column, variant: Column) -> Column:
        # A JSON string loses its quotes as a raw item, and could then be mistaken for an object.
        return when(
            ~schema_of_variant(variant).eqNullSafe("STRING"),
            decode(raw, READING_ITEM_SCHEMA),
        )

    variants = try_variant_get(try_parse_json(body), "$.items", "array<variant>")
    fallback = zip_with(
        extract_raw_items(body), coalesce(variants, array()), parse_non_string
    )
    return coalesce(_parse_items(body, f"struct<{READING_ITEM_SCHEMA}>"), fallback)


def item_count(body: Column | str) -> Column:
    """Return the number of items in a response, or 0 if it is malformed."""
    return zeroifnull(array_size(extract_raw_items(body))).cast("bigint")


def _parse_items(body: Column | str, item_type: str) -> Column:
    """Return a body's items, or null if it is malformed or any item is not of the given type.

    Spark's parser stops after the first value and ignores trailing content. The body is therefore
    wrapped as the first element of a two-element array, where trailing content is a parse error.
    The second element is a checksum of the body, which a body that closes the wrapper by itself
    cannot contain.
    """
    checksum = xxhash64(body).cast("string")
    wrapped = concat(lit('{"frame":['), body, lit(',{"seal":"'), checksum, lit('"}]}'))
    wrapper_type = f"array<struct<items array<{item_type}>, seal string>>"
    parsed = decode(wrapped, f"frame {wrapper_type}, misfit string")

    def extract_if_valid(document: Column) -> Column:
        wrapper = document["frame"]
        checksum_matches = get(wrapper, 1)["seal"] == checksum
        return when(document["misfit"].isNull() & checksum_matches, wrapper[0]["items"])

    # Binding the document to a lambda variable parses it once, however often it is referenced.
    return transform(array(parsed), extract_if_valid)[0]
