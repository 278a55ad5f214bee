"""JSON wire format for transactions on the topic and in the landing folder.

Spark can read any JSON value into a string column, but ``1.50`` becomes ``1.5`` and an object is
indistinguishable from a string containing one. To preserve these differences, *tagged* parsing
first prefixes every string value with ``=`` and rewrites every number as a string of its original
literal followed by ``=``. The first character of a tagged value then identifies its JSON type.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Message fields, in serialization order.
FIELDS = (
    "transaction_id",
    "account_id",
    "amount",
    "currency",
    "merchant_category",
    "timestamp",
)
TEXT_FIELDS = tuple(name for name in FIELDS if name != "amount")

JSON_WHITESPACE = " \t\r\n"

_CORRUPT_RECORD_COLUMN = "unreadable_text"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_SPACE = r"[ \t\r\n]*+"
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
_STRING_BODY = r'(?:[^"\\]++|\\.)*+'
# Each match starts where the previous one ended and consumes entire strings, so a colon inside a
# string is never mistaken for a key-value separator.
_SCALAR_PREFIX = rf'\G((?:[^":]++|"{_STRING_BODY}"|:(?!{_SPACE}["\d-]))*+:){_SPACE}'
_SCALAR_VALUE = rf'{_SCALAR_PREFIX}(?:"({_STRING_BODY})"|({_NUMBER}))'
_MAYBE_NON_STRING = r'\A(?:[{\["]|[\d.eE+-]++\z)'


def to_message() -> Column:
    """Serialize the six message fields as one line of JSON, including null fields."""
    return F.to_json(F.struct(*FIELDS), {"ignoreNullFields": "false"})


def parse_fields(text: Column) -> Column:
    """Parse the six message fields as strings from text that starts with a strict JSON object."""
    schema = ", ".join(f"{name} string" for name in (*FIELDS, _CORRUPT_RECORD_COLUMN))
    return F.from_json(
        text,
        schema,
        {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN},
    )


def is_corrupt_record(fields: Column) -> Column:
    """Return whether ``parse_fields`` failed to parse a complete JSON object."""
    return fields.isNull() | fields[_CORRUPT_RECORD_COLUMN].isNotNull()


def has_ambiguous_type(value: Column) -> Column:
    """Return whether a field parsed without type tags could have been a number, object or array."""
    return value.rlike(_MAYBE_NON_STRING)


def tag_value_types(text: Column) -> Column:
    """Add type tags to the string and number values in JSON text. Invalid JSON stays invalid."""
    return F.regexp_replace(text, _SCALAR_VALUE, '$1"$3=$2"')


def json_type(tagged: Column) -> Column:
    """Return the JSON type name of a tagged value."""
    first_char = F.substring(tagged, 1, 1)
    return (
        F.when(tagged.isNull(), "null")
        .when(first_char == "=", "string")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )


def is_nested(tagged: Column) -> Column:
    """Return whether a tagged value is an object or an array."""
    return F.substring(tagged, 1, 1).isin("{", "[")


def strip_type_tag(tagged: Column) -> Column:
    """Strip the type tag, returning the string value or the original number or boolean literal."""
    return F.when(tagged.startswith("="), F.substr(tagged, F.lit(2))).otherwise(
        F.rtrim(tagged, F.lit("="))
    )


def to_number(text: Column) -> Column:
    """Parse a JSON number literal as a double. Return null for invalid input or on overflow."""
    number = text.try_cast("double")
    return F.when(
        text.rlike(rf"\A{_NUMBER}\z") & (F.abs(number) < float("inf")), number
    )


def parse_tagged_members(text: Column) -> Column:
    """Parse a JSON object's top-level members into (key, tagged value) pairs, preserving order."""
    return F.map_entries(
        F.from_json(tag_value_types(text), "map<string, string>", _STRICT_JSON_OPTIONS)
    )


def deduplicate_members(members: Column) -> Column:
    """Deduplicate object members by key, keeping the last value for each."""
    distinct_keys = F.array_distinct(members["key"])
    reversed_keys = F.reverse(members["key"])
    deduplicated = F.transform(
        distinct_keys,
        lambda key: F.element_at(
            members, -F.array_position(reversed_keys, key).cast("int")
        ),
    )
    return F.when(F.size(distinct_keys) == F.size(members), members).otherwise(
        deduplicated
    )
