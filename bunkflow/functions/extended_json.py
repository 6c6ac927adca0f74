"""Extended JSON encoding, which lets a document store's import tool recognise types that plain JSON lacks."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import struct, transform, when
from pyspark.sql.types import (
    ArrayType,
    DataType,
    LongType,
    StructType,
    TimestampNTZType,
)

from bunkflow.functions.dates import timestamp_ntz_literal

_EPOCH = datetime(1970, 1, 1)


def to_extended_json(value: Column, data_type: DataType) -> Column:
    """Recursively wrap 64-bit integers and timestamps in Extended JSON type tags. Timestamps are treated as UTC."""
    match data_type:
        case StructType():
            fields = (
                to_extended_json(value[field.name], field.dataType).alias(field.name)
                for field in data_type
            )
            return when(value.isNotNull(), struct(*fields))
        case ArrayType():
            return transform(
                value, lambda element: to_extended_json(element, data_type.elementType)
            )
        case LongType():
            return _wrap_with_type_tag("$numberLong", value.cast("string"))
        case TimestampNTZType():
            epoch_millis = (
                (value - timestamp_ntz_literal(_EPOCH)).cast("decimal(18, 3)") * 1000
            ).cast("bigint")
            return _wrap_with_type_tag(
                "$date", to_extended_json(epoch_millis, LongType())
            )
        case _:
            return value


def to_object_id(hex_digits: Column) -> Column:
    """Encode a 24-character hex string as an ObjectId."""
    return _wrap_with_type_tag("$oid", hex_digits)


def _wrap_with_type_tag(tag: str, value: Column) -> Column:
    return when(value.isNotNull(), struct(value.alias(tag)))
