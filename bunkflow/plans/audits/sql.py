"""Brute-force (per-night and pairwise) DuckDB reference queries for the audits. Tests compare job output to these."""

from bunkflow.sources.schemas import FOREIGN_KEYS, OPERATIONAL_SPECS

FOREIGN_KEY_VIOLATIONS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
           count(*) - count(c.{column}) AS null_count,
           count(c.{column}) FILTER (p.id IS NULL) AS orphan_count,
           count(DISTINCT c.{column}) FILTER (p.id IS NULL) AS missing_parents
    FROM {table} c LEFT JOIN (SELECT {OPERATIONAL_SPECS[parent].key[0]} AS id FROM {parent}) p ON p.id = c.{column}"""
    for table, column, parent in FOREIGN_KEYS
)

_GENDER_MATCH_CONDITION = "type_of_gender = 'Mixed' OR type_of_gender IN ('Male', 'Female') AND type_of_gender = gender"
_CLIENT_AND_ROOM_JOINS = (
    "JOIN client_registration_card c ON c.id = client_id JOIN rooms r ON r.id = room_id"
)

RULE_VIOLATIONS = " UNION ALL ".join(
    f"SELECT '{name}' AS rule_name, count(*) AS checked, count(*) FILTER (({rule}) IS NOT TRUE) AS broken FROM {rows}"
    for name, rule, rows in (
        (
            "stay_gender",
            _GENDER_MATCH_CONDITION,
            f"accommodation {_CLIENT_AND_ROOM_JOINS}",
        ),
        (
            "reservation_gender",
            _GENDER_MATCH_CONDITION,
            f"reservation JOIN seat s ON s.id = seat_id {_CLIENT_AND_ROOM_JOINS}",
        ),
        ("stay_length", "end_date - start_date BETWEEN 1 AND 90", "accommodation"),
        ("reservation_length", "end_date - start_date BETWEEN 1 AND 90", "reservation"),
        (
            "line_hostel",
            "v.hostel_id = r.hostel_id",
            """service_accommodation JOIN service v ON v.id = service_id
               JOIN accommodation USING (accommodation_id) JOIN rooms r ON r.id = room_id""",
        ),
        ("line_quantity", "cnt BETWEEN 1 AND 5", "service_accommodation"),
        (
            "room_seats",
            "number_of_seats = beds",
            "(SELECT *, (SELECT count(*) FROM seat WHERE room_id = r.id) AS beds FROM rooms r)",
        ),
    )
)

DROPPED_STAYS = """
WITH judged AS (
    SELECT accommodation_id, c.id AS card, e.id AS desk, r.id AS room, h.id AS site, k.id AS class, coalesce(
        (SELECT min(b.seat_id) FROM reservation b WHERE b.client_id = a.client_id AND b.start_date = a.start_date),
        (SELECT min(s.id) FROM seat s WHERE s.room_id = a.room_id)
    ) AS bed
    FROM accommodation a
    LEFT JOIN client_registration_card c ON c.id = a.client_id
    LEFT JOIN employee e ON e.id = c.employee_id
    LEFT JOIN rooms r ON r.id = a.room_id
    LEFT JOIN hostel h ON h.id = r.hostel_id
    LEFT JOIN comfortt k ON k.id = r.type_comfort
), good_beds AS (
    SELECT s.id FROM seat s JOIN rooms r ON r.id = s.room_id
    JOIN hostel h ON h.id = r.hostel_id JOIN comfortt k ON k.id = r.type_comfort
), explained AS (
    SELECT accommodation_id,
        CASE WHEN card IS NULL THEN 'no_client' WHEN desk IS NULL THEN 'no_employee' WHEN room IS NULL THEN 'no_room'
             WHEN site IS NULL THEN 'no_hostel' WHEN class IS NULL THEN 'no_comfort' WHEN bed IS NULL THEN 'no_seat'
             WHEN bed NOT IN (FROM good_beds) THEN 'bad_seat' END AS reason
    FROM judged
)
SELECT * FROM explained WHERE reason IS NOT NULL
"""

SERVICE_COST_COMPARISON = """
WITH lines AS (
    SELECT accommodation_id, CAST(cnt AS BIGINT) AS cnt, v.price_service, p.price,
           coalesce(TIMESTAMP '2025-06-15 12:00:00' BETWEEN p.start_date AND p.end_date, false) AS valid_now
    FROM service_accommodation JOIN service v ON v.id = service_id LEFT JOIN price p ON p.id = v.price_service
    WHERE accommodation_id IN (SELECT accommodation_id FROM accommodation)
)
SELECT accommodation_id,
       CAST(coalesce(sum(cnt * price_service), 0) AS BIGINT) AS cost_by_id,
       CAST(coalesce(sum(cnt * price), 0) AS BIGINT) AS cost_by_price,
       CAST(coalesce(sum(cnt * price) FILTER (valid_now), 0) AS BIGINT) AS cost_valid_now,
       count(*) FILTER (NOT valid_now) AS lines_left_out,
       cost_by_price = cost_valid_now AS prices_agree
FROM lines GROUP BY accommodation_id
"""

OVERBOOKED_RUNS = """
WITH nights AS (
    SELECT room_id, start_date + CAST(unnest(range(end_date - start_date)) AS INTEGER) AS night
    FROM accommodation WHERE end_date > start_date
), crowded AS (
    SELECT room_id, night, number_of_seats, count(*) AS guests
    FROM nights JOIN rooms r ON r.id = room_id GROUP BY ALL HAVING count(*) > number_of_seats
), runs AS (
    SELECT *, night - CAST(row_number() OVER (PARTITION BY room_id ORDER BY night) AS INTEGER) AS run FROM crowded
)
SELECT room_id, min(night) AS first_night, max(night) AS last_night, max(guests) AS peak_guests, number_of_seats
FROM runs GROUP BY room_id, run, number_of_seats
"""

CLASHING_RESERVATIONS = """
SELECT b.client_id, b.seat_id, b.start_date, b.end_date,
       count(DISTINCT o.client_id) AS rival_clients, min(greatest(b.start_date, o.start_date)) AS first_clash
FROM reservation b JOIN reservation o ON o.seat_id = b.seat_id AND o.client_id <> b.client_id
WHERE b.start_date < b.end_date AND o.start_date < o.end_date
  AND o.start_date < b.end_date AND b.start_date < o.end_date
GROUP BY ALL
"""

REPEATED_STAYS = """
SELECT a.accommodation_id, min(o.accommodation_id) AS original_id, client_id, room_id, start_date, end_date,
       k.price AS overcharge
FROM accommodation a JOIN accommodation o USING (client_id, room_id, start_date, end_date)
LEFT JOIN rooms r ON r.id = room_id LEFT JOIN comfortt k ON k.id = r.type_comfort
WHERE o.accommodation_id < a.accommodation_id GROUP BY ALL
"""


def _non_orphan_rows_sql(name: str) -> str:
    fk_conditions = (
        f"({column} IS NULL OR {column} IN (SELECT {OPERATIONAL_SPECS[parent].key[0]} {_non_orphan_rows_sql(parent)}))"
        for table, column, parent in FOREIGN_KEYS
        if table == name
    )
    return f"FROM {name} WHERE {' AND '.join(['true', *fk_conditions])}"


ORPHAN_COUNTS = " UNION ALL ".join(f"""
    SELECT '{name}' AS table_name, count(*) AS kept, (SELECT count(*) FROM {name}) - count(*) AS quarantined
    {_non_orphan_rows_sql(name)}""" for name in OPERATIONAL_SPECS)
