"""Client PII fields in each stored table, and helpers to nullify them for erased clients."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from bunkflow.operators.joins import join_small_table


class PiiSpec(NamedTuple):
    """A table's PII `fields` and its client ID column."""

    fields: tuple[str, ...]
    id_column: str = "client_id"


_CLIENT_PII_FIELDS = ("full_name", "phone", "gender")
_NESTED_PII_FIELDS = ("client_info.full_name", "client_info.phone")

PII_SPECS = {
    "client_registration_card": PiiSpec(_CLIENT_PII_FIELDS, "id"),
    "client_registration_card_differences": PiiSpec(_CLIENT_PII_FIELDS, "id"),
    "client_registration_card_orphans": PiiSpec(_CLIENT_PII_FIELDS, "id"),
    "client_registration_card_by_hostel": PiiSpec(_CLIENT_PII_FIELDS, "id"),
    "client_registration_card_journal": PiiSpec(_CLIENT_PII_FIELDS),
    "client_registration_card_unusable_requests": PiiSpec(("payload",)),
    "unusable_requests": PiiSpec(("payload",)),
    "refused_requests": PiiSpec(("payload",)),
    "accepted_requests": PiiSpec(_CLIENT_PII_FIELDS),
    "client_phone_changes": PiiSpec(("phone",)),
    "dim_client": PiiSpec(_CLIENT_PII_FIELDS),
    "client_documents_parquet": PiiSpec(_CLIENT_PII_FIELDS),
    "client_documents_json": PiiSpec(_CLIENT_PII_FIELDS),
    "reservation_documents_parquet": PiiSpec(_NESTED_PII_FIELDS),
    "reservation_documents_json": PiiSpec(_NESTED_PII_FIELDS),
}


def flag_erased_clients(
    df: DataFrame, spec: PiiSpec, erased_ids: DataFrame
) -> DataFrame:
    """Add a boolean `_listed` column marking rows whose client is in `erased_ids`, which must be distinct."""
    flags_df = erased_ids.toDF(spec.id_column).withColumn("_listed", lit(True))
    return join_small_table(df, flags_df, spec.id_column, "left").fillna(
        False, "_listed"
    )


def nullify_pii(df: DataFrame, spec: PiiSpec, erased_ids: DataFrame) -> DataFrame:
    """Set PII fields to null for the clients in `erased_ids`, which must be distinct."""
    columns = {column: col(column) for column in df.columns}
    for field in spec.fields:
        column, _, nested_field = field.partition(".")
        masked_value = when(~col("_listed"), col(field))
        columns[column] = (
            columns[column].withField(nested_field, masked_value)
            if nested_field
            else masked_value
        )
    return flag_erased_clients(df, spec, erased_ids).select(
        *(expr.alias(column) for column, expr in columns.items())
    )
