"""Parse typed values from JSON in the JVM, with strict syntax checks and lenient typing."""

import secrets
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    floor,
    from_json,
    isnull,
    lit,
    map_keys,
    regexp_extract,
    regexp_replace,
    size,
    transform,
    when,
    zip_with,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructType,
    TimestampType,
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "doubtful",
}
_SENTINEL = f"_{secrets.token_hex(8)}"
_KEY_OR_STRING_PATTERN = r'("(?:[^"\\]++|\\.)*+"\s*:)|(")(?:[^"\\]++|\\.)*+"'
_AMBIGUOUS_ENTRY_PATTERN = r'[\[,]\s*"[ {\\]'
_NUMBER_PATTERN = r"^-?\d+(\.\d+)?([eE][+-]?\d+)?\z"
_ISO_TIMESTAMP_PATTERN = r"^(\d{4}-\d\d-\d\d)(?:[T ](\d\d:\d\d)(:\d\d(?:\.\d+)?)?(Z|[+-]\d\d(?::?\d\d)?)?)?\z"


def parse_each(texts: Column, schema: DataType) -> Column:
    """Parse each array element; null if it is not a single JSON value of the schema's type.

    ``from_json`` alone ignores trailing text and returns partial results for malformed documents.
    To detect both, the text is wrapped as a single-element array in an envelope, which must parse
    with exactly the expected keys. Random sentinel keys prevent input that closes the envelope
    from forging a new one.

    The rare input flagged as a corrupt record is reparsed as strings, so it is rejected only for
    invalid syntax and not for a schema mismatch.
    """

    def parse_envelope(envelope_json: Column, value_type: DataType) -> Column:
        payload_type = MapType(StringType(), ArrayType(value_type))
        envelope_schema = (
            StructType().add(_SENTINEL, payload_type).add("doubtful", StringType())
        )
        return from_json(envelope_json, envelope_schema, _STRICT_JSON_OPTIONS)

    def wrap_and_parse(text: Column) -> Column:
        prefix = f'{{"{_SENTINEL}":{{"values":['
        suffix = f'],"{_SENTINEL}":[]}}}}'
        return parse_envelope(concat(lit(prefix), text, lit(suffix)), schema)

    def validate_and_unwrap(parsed: Column) -> Column:
        payload = parsed[_SENTINEL]
        corrupt_record = parsed["doubtful"]
        has_expected_keys = map_keys(payload) == lit(["values", _SENTINEL])
        has_single_value = size(payload["values"]) == 1
        is_well_formed = isnull(corrupt_record) | isnull(
            parse_envelope(corrupt_record, StringType())["doubtful"]
        )
        return when(
            has_expected_keys & has_single_value & is_well_formed, payload["values"][0]
        )

    return transform(transform(texts, wrap_and_parse), validate_and_unwrap)


def parse_objects(
    entries: Column, schema: StructType, document: Column, field_name: str | None = None
) -> Column:
    """Parse the ``entries`` of a JSON array, given as strings; non-object entries become null.

    The array is ``document`` itself or its ``field_name`` field. Once extracted, a string that
    contains JSON is indistinguishable from that JSON. If an entry could be such a string, the array
    is reparsed with all string values emptied to identify the real objects.
    """
    masked_entries = extract_list_entries(
        regexp_replace(document, _KEY_OR_STRING_PATTERN, "$1$2$2"), field_name
    )
    objects = zip_with(
        entries, masked_entries, lambda text, masked: when(masked.startswith("{"), text)
    )
    return parse_each(
        when(document.rlike(_AMBIGUOUS_ENTRY_PATTERN), objects).otherwise(entries),
        schema,
    )


def extract_list_entries(document: Column, field_name: str | None = None) -> Column:
    """Extract JSON array entries as strings from ``document`` or its ``field_name`` field."""
    array_type = ArrayType(StringType())
    if field_name is None:
        return parse(document, array_type)
    return parse(document, StructType().add(field_name, array_type))[field_name]


def parse(text: Column, schema: DataType) -> Column:
    """Parse a single JSON string with the same rules as ``parse_each``."""
    return parse_each(array(text), schema)[0]


def build_nested_schema(leaf_types: Mapping[str, DataType]) -> StructType:
    """Build the minimal nested schema containing the given dotted paths."""
    schema = StructType()
    for name in dict.fromkeys(path.partition(".")[0] for path in leaf_types):
        nested_types = {
            path.partition(".")[2]: data_type
            for path, data_type in leaf_types.items()
            if path.startswith(f"{name}.")
        }
        schema.add(
            name,
            build_nested_schema(nested_types) if nested_types else leaf_types[name],
        )
    return schema


def build_string_schema(*paths: str) -> StructType:
    """Build a schema that reads the given paths as strings, which accepts any JSON type."""
    return build_nested_schema(dict.fromkeys(paths, StringType()))


def as_boolean(text: Column) -> Column:
    """Convert ``true`` and ``false`` to booleans; anything else is null."""
    return when(text == "true", True).when(text == "false", False)


def as_number(text: Column) -> Column:
    """Convert a decimal number to a double; anything else, such as ``NaN`` or ``2d``, is null."""
    return when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))


def as_integer(text: Column) -> Column:
    """Parse an integer in any notation (``30``, ``30.0``, ``3e1``); anything else is null."""
    number = text.try_cast("decimal(38, 18)")
    return when(number == floor(number), number.try_cast("bigint"))


def as_instant(text: Column) -> Column:
    """Parse an ISO-8601 timestamp, assuming UTC if it has no offset; anything else is null."""

    def extract_group(group: int, default: str) -> Column:
        value = regexp_extract(text, _ISO_TIMESTAMP_PATTERN, group)
        return when(value != "", value).otherwise(default)

    normalized = concat(
        extract_group(1, "?"),
        lit("T"),
        extract_group(2, "00:00"),
        extract_group(3, ":00"),
        extract_group(4, "Z"),
    )
    return normalized.try_cast(TimestampType())
