"""Strict parsing of JSON request payloads.

Fields are parsed as variants to preserve information that a typed `from_json` loses: whether a field was absent or
null, and whether `2` was sent as a number or as a string.
"""

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_contains,
    concat,
    from_json,
    get,
    is_variant_null,
    isnotnull,
    json_object_keys,
    lit,
    regexp_extract,
    schema_of_variant,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_ISO_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_payload(payload: str, fields: Mapping[str, str]) -> Column:
    """Parse a payload into a struct, given a mapping of field names to types. Return null for a null payload.

    The struct contains `is_object`, each field cast with `strict_cast_variant`, and `<field>_sent_null`: true for an
    explicit null, false for any other value, and null if the field is absent. Presence is checked against the object's
    keys because some valid JSON, such as an object with duplicate keys, cannot be parsed as a variant.
    """

    def extract_fields(parsed: Column) -> Column:
        columns = [parsed["body"].isNotNull().alias("is_object")]
        for name, data_type in fields.items():
            raw = parsed["body"][name]
            is_present = parsed["body"].isNotNull() & array_contains(
                parsed["keys"], name
            )
            columns.append(strict_cast_variant(raw, data_type).alias(name))
            columns.append(
                when(is_present, is_variant_null(raw)).alias(f"{name}_sent_null")
            )
        return struct(*columns)

    parsed = struct(
        parse_json_object(payload, fields).alias("body"),
        json_object_keys(payload).alias("keys"),
    )
    return when(isnotnull(payload), _evaluate_once(parsed, extract_fields))


def parse_json_object(payload: str, fields: Iterable[str]) -> Column:
    """Return a struct with one variant per field, or null unless the payload is exactly one valid JSON object.

    Spark stops parsing after the first JSON value and ignores trailing text. To detect it, the payload is wrapped in a
    two-element array ending in a checksum sentinel, which is only parsed as the second element if there is no such text.
    """
    checksum = xxhash64(payload).cast("string")
    wrapped_json = concat(
        lit("["), payload, lit(',{"_checksum":"'), checksum, lit('"}]')
    )
    fields_ddl = ", ".join(
        [*(f"{field}: variant" for field in fields), "_checksum: string"]
    )
    parsed = from_json(
        wrapped_json, f"array<struct<{fields_ddl}>>", _STRICT_JSON_OPTIONS
    )

    def unwrap_if_valid(elements: Column) -> Column:
        is_valid = (size(elements) == 2) & (get(elements, 1)["_checksum"] == checksum)
        return when(is_valid, get(elements, 0))

    return _evaluate_once(parsed, unwrap_if_valid)


def strict_cast_variant(field: Column, data_type: str) -> Column:
    """Cast a variant to `string`, `int` or `date`, returning null on a type mismatch.

    Integers must have no quotes, fraction or exponent. Dates must be valid calendar dates in yyyy-MM-dd format.
    """
    variant_type = schema_of_variant(field)
    if data_type == "int":
        return when(variant_type == "BIGINT", field.try_cast("int"))
    text = when(variant_type == "STRING", field.cast("string"))
    if data_type == "date":
        return regexp_extract(text, _ISO_DATE, 0).try_cast("date")
    if data_type == "string":
        return text
    raise ValueError(f"payloads carry no values of type {data_type}")


def _evaluate_once(value: Column, expression: Callable[[Column], Column]) -> Column:
    """Return `expression(value)`, evaluating `value` only once even if it is referenced multiple times."""
    return transform(array(value), expression)[0]
