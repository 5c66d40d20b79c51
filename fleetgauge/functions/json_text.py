"""Strict parsing of JSON payloads with Spark's built-in parser.

`from_json` is lenient in ways that would let malformed messages into bronze: it accepts single quotes, skips
unparseable fields and ignores trailing content after the first value. Spark's casts accept dates without
a time and numbers such as `1f`. These expressions add the missing validation and run entirely in the JVM.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    from_json,
    get,
    lit,
    regexp_extract,
    regexp_replace,
    size,
    substr,
    when,
    xxhash64,
)

# The type to pass to `parse_with_sentinels` to read every field as a string.
GENERIC_OBJECT_TYPE = "map<string, string>"

_PARSER_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "true",
    "columnNameOfCorruptRecord": "unparsed",
}

_JSON_STRING = r'(?s)"((?:[^"\\]++|\\.)*+"?)'
_JSON_NUMBER = (
    r"(?:-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?|NaN|-?Infinity)(?=\s*+[,}])"
)
# Group 1: everything from the previous match to the next unquoted numeric field, strings included. Group 2: the number.
_NEXT_NUMBER = rf'(?s)\G((?:[^":]++|"(?:[^"\\]++|\\.)*+"|:(?!\s*+{_JSON_NUMBER}))*+:\s*+)({_JSON_NUMBER})'
# Matches the parser's normalized form of an unquoted number that is read as a string.
_REWRITTEN_NUMBER = r'\A(?:-?\d++\.\d++(?:E-?\d++)?|0|"NaN"|"-?Infinity")\z'

_DATE_TIME = r"\A(?:\d{4}|\+\d{5})-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d++)?+"
_ZONE = r"(?:Z|[+-]\d\d(?::?\d\d)?)"
_NUMBER = r"(?i)\A(?:[+-]?(?:(?:\d++\.?\d*+|\.\d++)(?:e[+-]?\d++)?|inf|infinity)|nan)\z"
_STRING_PREFIX = "s"

# Normalize other ISO-8601 calendar date-time formats to `_DATE_TIME`: basic format (no separators),
# omitted minutes or seconds, and a decimal comma.
_DATE_TIME_NORMALIZATION_RULES = (
    (r"\A(\d{4})(\d\d)(\d\d)T", "$1-$2-$3T"),
    (r"T(\d\d)(?=[Z+-]|\z)", "T$1:00"),
    (r"T(\d\d):?(\d\d)(?=[Z+-]|\z)", "T$1:$2:00"),
    (r"T(\d\d)(\d\d)(\d\d)", "T$1:$2:$3"),
    (",", "."),
)


def object_schema(fields: str) -> str:
    """Build the type to pass to `parse_with_sentinels` to read only `fields`, given as a Spark DDL string."""
    return f"struct<seal string, {fields}>"


def parse_with_sentinels(text: Column, object_type: str) -> Column:
    """Parse `[<sentinel>, <text>, <sentinel>]`, where each sentinel is an object containing the text's hash.

    A payload cannot embed its own hash, so the parser finds both sentinels with one element between them only if
    the text is exactly one JSON value. Pass the result to `extract_validated_object`.
    """
    sentinel = [lit('{"seal":"'), _hash(text), lit('"}')]
    wrapped = concat(
        lit('{"items":['), *sentinel, lit(","), text, lit(","), *sentinel, lit("]}")
    )
    return from_json(
        wrapped, f"items array<{object_type}>, unparsed string", _PARSER_OPTIONS
    )


def extract_validated_object(parsed: Column, text: Column) -> Column:
    """Extract the `parse_with_sentinels` payload. Null unless it is exactly one JSON object of the expected type."""
    first, payload, last = (get(parsed["items"], index) for index in range(3))
    has_sentinels = (
        (size(parsed["items"]) == 3)
        & (first["seal"] == _hash(text))
        & (last["seal"] == first["seal"])
    )
    return when(
        parsed["unparsed"].isNull() & has_sentinels & ~_has_unsupported_infinity(text),
        payload,
    )


def _hash(text: Column) -> Column:
    return xxhash64(text).cast("string")


def _has_unsupported_infinity(text: Column) -> Column:
    """Detect unquoted INF and +Infinity, which the parser also accepts when NaN and Infinity are allowed."""
    is_candidate = text.contains("INF") | text.contains("+Inf")
    return is_candidate & regexp_replace(text, _JSON_STRING, "").rlike(r"INF|\+Inf")


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO-8601 calendar date-time, assuming UTC if it has no offset. Null for any other input."""
    normalized = text
    for pattern, replacement in (
        *_DATE_TIME_NORMALIZATION_RULES,
        (rf"{_DATE_TIME}\z", "$0Z"),
    ):
        normalized = regexp_replace(normalized, pattern, replacement)
    fast_path = when(text.rlike(rf"{_DATE_TIME}\z"), concat(text, lit("Z")))
    fast_path = fast_path.when(text.rlike(rf"{_DATE_TIME}{_ZONE}\z"), text)
    return fast_path.otherwise(
        regexp_extract(normalized, rf"{_DATE_TIME}{_ZONE}\z", 0)
    ).try_cast("timestamp")


def number(text: Column) -> Column:
    """Parse a numeric string as a double. Null if it is not a valid number."""
    return when(text.rlike(_NUMBER), text).try_cast("double")


def quote_numbers(text: Column) -> Column:
    """Quote every numeric field value so that parsing preserves its original text."""
    return regexp_replace(text, _NEXT_NUMBER, '$1"$2"')


def may_be_rewritten_number(field: Column) -> Column:
    """Check whether a field read as a string could be an unquoted number that the parser normalized."""
    return field.rlike(_REWRITTEN_NUMBER)


def prefix_strings(text: Column) -> Column:
    """Prefix every key and string value so that `"1"` and `1` remain distinguishable when read as strings."""
    return regexp_replace(text, _JSON_STRING, f'"{_STRING_PREFIX}$1')


def unmarked(key: Column) -> Column:
    """Strip the prefix that `prefix_strings` added to a key."""
    return substr(key, lit(len(_STRING_PREFIX) + 1))


def marked_type(value: Column) -> Column:
    """Infer the JSON type of a value read as a string from the output of `prefix_strings`."""
    return (
        when(value.isNull(), "null")
        .when(value.startswith(_STRING_PREFIX), "string")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .otherwise("number")
    )
