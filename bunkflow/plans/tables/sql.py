"""DuckDB reference queries for the table jobs with default parameters. Tests compare job output against these."""

import re

from bunkflow.plans.requests.sql import REQUESTS, date_field, text_field
from bunkflow.sources.schemas import OPERATIONAL_SPECS

ALL_SERVICE_LINES = (
    "SELECT service_id, accommodation_id, cnt FROM service_accommodation"
)

STAYS_DESCENDING = """
SELECT row_number() OVER (ORDER BY accommodation_id DESC) AS row_position, * FROM accommodation ORDER BY 1
"""

PROJECTED_KEYS = """
SELECT 'rooms' AS table_name, id, type_of_gender AS gender, number_of_seats, hostel_id FROM rooms
UNION ALL SELECT 'client_registration_card', id, gender, NULL, NULL FROM client_registration_card
UNION ALL SELECT 'service', id, NULL, NULL, hostel_id FROM service
UNION ALL SELECT 'accommodation', accommodation_id, NULL, NULL, r.hostel_id
          FROM accommodation a LEFT JOIN rooms r ON r.id = a.room_id
UNION ALL SELECT 'employee', id, NULL, NULL, NULL FROM employee
UNION ALL SELECT 'hostel', id, NULL, NULL, NULL FROM hostel
UNION ALL SELECT 'comfortt', id, NULL, NULL, NULL FROM comfortt
UNION ALL SELECT 'seat', id, NULL, NULL, NULL FROM seat
UNION ALL SELECT 'price', id, NULL, NULL, NULL FROM price
"""

CLIENT_LOOKUPS = f"""
SELECT q.request_id, c.*
FROM ({REQUESTS}) q JOIN client_registration_card c ON c.id = q.client_id
WHERE verb = 'GET' AND entity = 'client_registration_card'
"""

RESERVATION_LOOKUPS = f"""
SELECT q.request_id, b.*
FROM ({REQUESTS}) q JOIN reservation b ON b.client_id = q.client_id AND b.seat_id = q.seat_id
WHERE verb = 'GET' AND entity = 'reservation'
"""

RESERVATIONS_AFTER_APPEND = f"""
SELECT * FROM reservation
UNION ALL
SELECT client_id, seat_id, {date_field("start_date")}, {date_field("end_date")}
FROM ({REQUESTS})
WHERE verb = 'POST' AND entity = 'reservation' AND client_id IS NOT NULL AND seat_id IS NOT NULL AND body IS NOT NULL
"""

UPDATED_PHONES = f"""
WITH latest AS (
    SELECT client_id, {text_field("phone")} AS phone
    FROM ({REQUESTS})
    WHERE verb = 'PUT' AND entity = 'client_registration_card' AND json_type(body, '$.phone') IN ('VARCHAR', 'NULL')
    QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY sent_at DESC, request_id DESC) = 1
)
SELECT c.id, c.full_name, if(u.client_id IS NULL, c.phone, u.phone) AS phone, c.gender, c.employee_id,
       u.client_id IS NOT NULL AS updated
FROM client_registration_card c LEFT JOIN latest u ON u.client_id = c.id
"""

UPDATED_QUANTITIES = f"""
WITH sent AS (
    SELECT *, json_type(body, '$.cnt') AS sent_as, TRY_CAST(json_extract_string(body, '$.cnt') AS INTEGER) AS cnt
    FROM ({REQUESTS}) WHERE verb = 'PUT' AND entity = 'service_accommodation'
), latest AS (
    SELECT service_id, accommodation_id, cnt
    FROM sent WHERE sent_as = 'NULL' OR sent_as IN ('BIGINT', 'UBIGINT') AND cnt IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY service_id, accommodation_id ORDER BY sent_at DESC, request_id DESC) = 1
)
SELECT l.service_id, l.accommodation_id, if(u.service_id IS NULL, l.cnt, u.cnt) AS cnt,
       u.service_id IS NOT NULL AS updated
FROM service_accommodation l
LEFT JOIN latest u ON u.service_id = l.service_id AND u.accommodation_id = l.accommodation_id
"""

SHIFTED_RESERVATIONS = f"""
WITH shifts AS (
    SELECT client_id, seat_id, count(*) AS n
    FROM ({REQUESTS}) WHERE verb = 'PUT' AND entity = 'reservation' AND json_exists(body, '$.start_date')
    GROUP BY ALL
)
SELECT client_id, seat_id, start_date - CAST(coalesce(n, 0) AS INTEGER) AS start_date, end_date,
       coalesce(n, 0) AS days_shifted
FROM reservation LEFT JOIN shifts USING (client_id, seat_id)
"""

REMAINING_CLIENTS = """
SELECT * FROM client_registration_card c
WHERE NOT EXISTS (
    FROM api_request q WHERE verb = 'DELETE' AND entity = 'client_registration_card' AND q.client_id = c.id
)
"""

REMAINING_SERVICE_LINES = """
SELECT * FROM service_accommodation l
WHERE NOT EXISTS (
    FROM api_request q
    WHERE verb = 'DELETE' AND entity = 'service_accommodation'
      AND q.service_id = l.service_id AND q.accommodation_id = l.accommodation_id
)
"""

CLIENTS_AFTER_APPEND = f"""
SELECT * FROM client_registration_card
UNION ALL (
    SELECT client_id, {text_field("full_name")}, {text_field("phone")}, {text_field("gender")}, employee_id
    FROM ({REQUESTS})
    WHERE verb = 'POST' AND entity = 'client_registration_card' AND body IS NOT NULL
      AND client_id IS NOT NULL AND client_id NOT IN (SELECT id FROM client_registration_card)
    QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY sent_at, request_id) = 1
)
"""

SERVICE_LINES_AFTER_APPEND = f"""
SELECT * FROM service_accommodation
UNION ALL
SELECT service_id, accommodation_id, CASE WHEN json_type(body, '$.cnt') IN ('BIGINT', 'UBIGINT')
                                          THEN TRY_CAST(json_extract_string(body, '$.cnt') AS INTEGER) END
FROM ({REQUESTS})
WHERE verb = 'POST' AND entity = 'service_accommodation' AND body IS NOT NULL
  AND service_id IS NOT NULL AND accommodation_id IS NOT NULL
"""

REMAINING_RESERVATIONS = """
SELECT * FROM reservation b
WHERE NOT EXISTS (
    FROM api_request q
    WHERE verb = 'DELETE' AND entity = 'reservation' AND q.client_id = b.client_id AND q.seat_id = b.seat_id
)
"""

_CHANGE_QUERIES_BY_TABLE = {
    "client_registration_card": (
        CLIENTS_AFTER_APPEND,
        UPDATED_PHONES,
        REMAINING_CLIENTS,
    ),
    "reservation": (
        RESERVATIONS_AFTER_APPEND,
        SHIFTED_RESERVATIONS,
        REMAINING_RESERVATIONS,
    ),
    "service_accommodation": (
        SERVICE_LINES_AFTER_APPEND,
        UPDATED_QUANTITIES,
        REMAINING_SERVICE_LINES,
    ),
}


def rows_after_batches_sql(*batch_filters: str) -> str:
    """Build a query for the three tables after applying batches in order. Each batch is a filter on the request log."""
    ctes, selects = [], []
    for table, change_queries in _CHANGE_QUERIES_BY_TABLE.items():
        spec, relation = OPERATIONAL_SPECS[table], table
        for batch_filter in batch_filters:
            for change_query in change_queries:
                query = re.sub(rf"FROM {table}\b", f"FROM {relation}", change_query)
                query = query.replace(
                    "FROM api_request", f"FROM (FROM api_request WHERE {batch_filter})"
                )
                relation = f"step_{len(ctes)}"
                ctes.append(
                    f"{relation} AS MATERIALIZED (SELECT {', '.join(spec.columns)} FROM ({query}))"
                )
        columns = ", ".join(
            f"{column} AS {spec.shared_name(column)}" for column in spec.columns
        )
        selects.append(f"SELECT '{table}' AS table_name, {columns} FROM {relation}")
    return f"WITH {', '.join(ctes)} {' UNION ALL BY NAME '.join(selects)}"


ROWS_AFTER_ONE_BATCH = rows_after_batches_sql("true")

RESERVATIONS_AS_JSON = (
    "SELECT b.*, CAST(to_json(b) AS VARCHAR) AS json_text FROM reservation b"
)

COLUMN_PROFILES = " UNION ALL ".join(
    f"""
    SELECT '{spec.name}' AS table_name, '{column}' AS column_name, '{data_type}' AS data_type,
           count(*) AS row_count, count(*) - count(t.{column}) AS null_count,
           CAST({f"max(length(t.{column}))" if data_type == "string" else "NULL"} AS INTEGER) AS max_length
    FROM {spec.name} t"""
    for spec in OPERATIONAL_SPECS.values()
    for column, data_type in spec.columns.items()
)

_ARCHIVE_YEAR = "if(start_date < DATE '2023-01-01' AND end_date < DATE '2023-01-01', year(end_date), NULL)"

ROWS_BY_ARCHIVE_YEAR = f"""
SELECT table_name, CAST({_ARCHIVE_YEAR} AS INTEGER) AS archive_year, count(*) AS row_count,
       min(start_date) AS first_start, max(end_date) AS last_end
FROM (
    SELECT 'accommodation' AS table_name, start_date, end_date FROM accommodation
    UNION ALL SELECT 'reservation', start_date, end_date FROM reservation
    UNION ALL SELECT 'service_accommodation', start_date, end_date
    FROM service_accommodation LEFT JOIN accommodation USING (accommodation_id)
) GROUP BY 1, 2
"""

# Per table, maps each row's `id` to its hostel dataset. Rows of the first five tables belong to exactly one dataset.
_SET_MEMBERS = {
    "rooms": "SELECT r.id, h.id FROM rooms r LEFT JOIN hostel h ON h.id = r.hostel_id",
    "seat": "SELECT s.id, set_id FROM seat s LEFT JOIN of_rooms r ON r.id = s.room_id",
    "accommodation": "SELECT accommodation_id, set_id FROM accommodation LEFT JOIN of_rooms ON id = room_id",
    "reservation": "SELECT NULL, set_id FROM reservation LEFT JOIN of_seat ON id = seat_id",
    "service_accommodation": """
        SELECT NULL, set_id FROM service_accommodation LEFT JOIN of_accommodation ON id = accommodation_id""",
    "service": """
        SELECT id, set_id FROM service LEFT JOIN (
            SELECT id, hostel_id AS set_id FROM service WHERE hostel_id IN (SELECT id FROM hostel)
            UNION
            SELECT service_id, set_id FROM service_accommodation JOIN of_accommodation ON id = accommodation_id
            WHERE set_id IS NOT NULL
        ) USING (id)""",
    "client_registration_card": """
        SELECT id, set_id FROM client_registration_card LEFT JOIN (
            SELECT client_id, set_id FROM accommodation JOIN of_rooms ON id = room_id
            UNION
            SELECT client_id, set_id FROM reservation JOIN of_seat ON id = seat_id
        ) ON client_id = id AND set_id IS NOT NULL""",
    "employee": """
        SELECT DISTINCT e.id, set_id
        FROM employee e LEFT JOIN (client_registration_card JOIN of_client_registration_card USING (id))
        ON employee_id = e.id AND set_id IS NOT NULL""",
    "comfortt": """
        SELECT DISTINCT c.id, set_id
        FROM comfortt c LEFT JOIN (rooms JOIN of_rooms USING (id)) ON type_comfort = c.id AND set_id IS NOT NULL""",
    "price": """
        SELECT DISTINCT p.id, set_id
        FROM price p LEFT JOIN (service JOIN of_service USING (id)) ON price_service = p.id AND set_id IS NOT NULL""",
    "hostel": """
        SELECT id, id FROM hostel
        UNION
        SELECT h.id, set_id FROM hostel h JOIN (service JOIN of_service USING (id)) ON hostel_id = h.id""",
}

ROWS_BY_HOSTEL_SET = f"""
WITH {", ".join(f"of_{name}(id, set_id) AS ({query})" for name, query in _SET_MEMBERS.items())},
members AS (
    SELECT *, count(id) OVER (PARTITION BY table_name, id) > 1 AS is_shared
    FROM ({" UNION ALL ".join(f"SELECT '{name}' AS table_name, * FROM of_{name}" for name in _SET_MEMBERS)})
)
SELECT s.id AS hostel_id, t.name AS table_name,
       count(is_shared) AS row_count, count(*) FILTER (is_shared) AS shared_rows
FROM (SELECT id FROM hostel UNION SELECT NULL) s CROSS JOIN unnest({list(_SET_MEMBERS)}) t(name)
LEFT JOIN members m ON m.set_id IS NOT DISTINCT FROM s.id AND m.table_name = t.name
GROUP BY ALL
"""
