"""DuckDB reference queries that give tests the expected output of the streaming jobs once all input is processed."""

from bunkflow.plans.documents.sql import SEAT_STATES
from bunkflow.plans.requests.sql import MERGED_CLIENTS, MERGED_STAYS, REQUEST_EFFECTS

CHECKINS_BY_HOSTEL_AND_DAY = """
SELECT r.hostel_id, start_date AS day, count(*) AS number_of_guests
FROM accommodation LEFT JOIN rooms r ON r.id = room_id WHERE start_date IS NOT NULL GROUP BY ALL
"""

HOURLY_REQUEST_COUNTS = """
SELECT date_trunc('hour', sent_at) AS hour_start, entity, verb,
       count(DISTINCT request_id) AS request_count, max(sent_at) AS last_sent_at
FROM api_request GROUP BY ALL
"""

STAY_BILLS = """
SELECT accommodation_id, count(*) AS line_count,
       CAST(sum(CAST(cnt AS BIGINT) * p.price) AS BIGINT) AS service_cost, service_cost + k.price AS total_cost
FROM service_accommodation
JOIN accommodation USING (accommodation_id)
JOIN service v ON v.id = service_id
JOIN price p ON p.id = v.price_service
LEFT JOIN rooms r ON r.id = room_id
LEFT JOIN comfortt k ON k.id = r.type_comfort
WHERE cnt IS NOT NULL AND p.price IS NOT NULL
GROUP BY accommodation_id, k.price
"""

CONVERTED_RESERVATIONS = """
SELECT b.*, a.start_date AS arrival_date, a.accommodation_id
FROM reservation b
JOIN accommodation a ON a.client_id = b.client_id AND b.start_date <= a.start_date AND a.start_date <= b.end_date
QUALIFY row_number() OVER (
    PARTITION BY b.client_id, b.seat_id, b.start_date, b.end_date ORDER BY a.start_date, a.accommodation_id
) = 1
"""

_COVERS_NOW = "TIMESTAMP '2025-06-15 12:00:00' BETWEEN start_date AND end_date"

SEAT_BOARD = f"""
SELECT s.*, greatest(
    (SELECT max(end_date) FROM accommodation a WHERE a.room_id = s.room_id AND {_COVERS_NOW}),
    (SELECT max(end_date) FROM reservation b WHERE b.seat_id = s.seat_id AND {_COVERS_NOW})
) AS taken_until
FROM ({SEAT_STATES}) s
"""

LIVE_TABLE_SIZES = f"SELECT table_name, rows_after AS count FROM ({REQUEST_EFFECTS}) WHERE rows_after > 0"

LIVE_STAYS_AND_CLIENTS = f"""
SELECT 'accommodation' AS table_name, * FROM ({MERGED_STAYS})
UNION ALL BY NAME
SELECT 'client_registration_card' AS table_name, id AS client_id, * EXCLUDE (id) FROM ({MERGED_CLIENTS})
"""
