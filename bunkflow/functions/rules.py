"""Business rules shared by the jobs that apply them and the audits that validate them."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, isnull, lit, when

GENDERS = ("Male", "Female")
MIXED = "Mixed"

# Inclusive ranges.
NIGHTS_PER_BOOKING = (1, 90)
UNITS_PER_LINE = (1, 5)


def room_allows_gender(gender: Column) -> Column:
    """Check whether a room's `type_of_gender` allows `gender`. Uses exact string matching and never returns null."""
    room_type = col("type_of_gender")
    return coalesce(
        (room_type == MIXED) | (room_type.isin(*GENDERS) & (room_type == gender)),
        lit(False),
    )


def seat_status(is_occupied: Column, is_reserved: Column) -> Column:
    """Return a bed's status. A stay anywhere in its room takes precedence over a reservation of the bed itself."""
    return (
        when(is_occupied, "occupied")
        .when(is_reserved, "reserved")
        .otherwise("available")
    )


def line_cost(unit_price: str = "unit_price", quantity: str = "cnt") -> Column:
    """Compute a service line's cost as a `bigint` to avoid 32-bit overflow. Return null if either input is null."""
    return col(quantity).cast("bigint") * col(unit_price)


def first_missing_reason(column_by_reason: Mapping[str, str]) -> Column:
    """Return the first reason whose mapped column is null, or null if all columns are populated."""
    return coalesce(
        *(when(isnull(column), reason) for reason, column in column_by_reason.items())
    )
