"""Text expressions. Lengths are measured in Unicode code points."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    length,
    lit,
    lower,
    nullif,
    regexp_replace,
    substring,
    trim,
    when,
)

MIN_PHONE_DIGITS = 7


def truncate_column(column: str, max_length: int) -> Column:
    """Truncate a column to its maximum length in a report or warehouse table, keeping its name."""
    return substring(column, 1, max_length).alias(column)


def normalize_text(text: Column | str) -> Column:
    """Trim and lowercase text, returning null if the result is empty."""
    return nullif(lower(trim(text)), lit(""))


def normalize_name(name: Column | str) -> Column:
    """Trim and lowercase a person's name and collapse repeated spaces."""
    return normalize_text(regexp_replace(name, " {2,}", " "))


def normalize_phone(phone: Column | str) -> Column:
    """Strip the extension and non-digits from a phone number. Return null for placeholders with too few digits."""
    digits = regexp_replace(phone, "(?s)[xX].*|[^0-9]", "")
    return when(length(digits) >= MIN_PHONE_DIGITS, digits)
