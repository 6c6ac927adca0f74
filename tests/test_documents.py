import json
import re
from datetime import datetime, timedelta

import pytest
from bunkflow.plans.documents import sql, upkeep
from bunkflow.plans.warehouse.loading import dim_seat
from tests.building import day, make_minimal_tables
from tests.comparing import to_tuples

DOCUMENT_QUERIES = {
    "hostel": sql.HOSTEL_DOCUMENTS,
    "employee": sql.EMPLOYEE_DOCUMENTS,
    "client": sql.CLIENT_DOCUMENTS,
    "pricing": sql.PRICING_DOCUMENTS,
    "reservation": sql.RESERVATION_DOCUMENTS,
    "accommodation": sql.STAY_DOCUMENTS,
}


def test_single_stay_occupies_whole_room_in_documents_but_no_seat_in_warehouse(
    spark, make_source
):
    source = make_source(
        **make_minimal_tables(accommodation=[(1, 1, 1, day(-1), day(1))])
    )
    assert to_tuples(upkeep.seat_summary_from_documents(spark, source)) == [
        (1, 1, 2, 0, 0)
    ]
    assert to_tuples(dim_seat(spark, source).select("status")) == [("free",), ("free",)]


def decode_extended_json(obj: dict):
    """Decode an Extended JSON object the way a document store's import tool would."""
    match obj:
        case {"$numberLong": str(digits)}:
            return int(digits)
        case {"$date": int(milliseconds)}:
            return datetime(1970, 1, 1) + timedelta(milliseconds=milliseconds)
        case {"$oid": str(digits)}:
            return digits
    return obj
