"""The reports in DuckDB's SQL, at their default parameters. The tests compare the jobs with these."""

STAY_DETAILS = """
SELECT a.accommodation_id, c.full_name AS client_name, c.phone AS client_phone, e.full_name AS employee_name,
       a.room_id, r.type_of_gender, r.number_of_seats, k.type AS comfort_type, k.price AS comfort_price,
       a.start_date, a.end_date
FROM accommodation a
JOIN client_registration_card c ON c.id = a.client_id
JOIN employee e ON e.id = c.employee_id
JOIN rooms r ON r.id = a.room_id
JOIN comfortt k ON k.id = r.type_comfort
WHERE a.accommodation_id IN (SELECT accommodation_id FROM api_request WHERE verb = 'GET' AND entity = 'stay_details')
"""

CLIENT_STAYS = """
SELECT a.client_id, a.accommodation_id, a.start_date, a.end_date, a.room_id, r.type_of_gender, r.number_of_seats,
       k.type AS comfort_type, k.price AS comfort_price
FROM accommodation a
JOIN rooms r ON r.id = a.room_id
JOIN comfortt k ON k.id = r.type_comfort
WHERE a.client_id IN (SELECT client_id FROM api_request WHERE verb = 'GET' AND entity = 'client_stays')
"""

CLIENT_RESERVATIONS = """
SELECT b.*, s.room_id, r.type_of_gender, r.number_of_seats, r.hostel_id, h.city
FROM reservation b
JOIN seat s ON s.id = b.seat_id
JOIN rooms r ON r.id = s.room_id
JOIN hostel h ON h.id = r.hostel_id
WHERE b.client_id IN (SELECT client_id FROM api_request WHERE verb = 'GET' AND entity = 'client_reservations')
"""

CURRENT_STAYS = """
FROM accommodation WHERE CAST(end_date AS TIMESTAMP) > TIMESTAMP '2025-06-15 12:00:00'
"""

CURRENT_RESIDENTS = f"""
SELECT a.*, c.full_name, c.phone FROM ({CURRENT_STAYS}) a JOIN client_registration_card c ON c.id = a.client_id
"""

STAYS_BY_COMFORT = """
SELECT a.*, r.* EXCLUDE (id) FROM accommodation a JOIN rooms r ON r.id = a.room_id AND r.type_comfort = 2
"""

CHECKINS_BY_DAY = """
SELECT start_date AS day, count(*) AS number_of_guests FROM accommodation GROUP BY ALL ORDER BY 1 NULLS FIRST
"""

CLIENTS_BY_GENDER = """
FROM client_registration_card WHERE left(gender, 10) = 'Female'
"""

CLIENTS_PER_EMPLOYEE = """
SELECT left(e.full_name, 100) AS full_name, count(*) AS count_clients
FROM employee e JOIN client_registration_card c ON c.employee_id = e.id
GROUP BY ALL ORDER BY 2 DESC
"""

RESERVATIONS_LAST_MONTH = """
FROM reservation WHERE start_date >= DATE '2025-06-15' - INTERVAL 1 MONTH
"""

RESERVATIONS_PER_CLIENT = """
SELECT left(c.full_name, 100) AS full_name, count(*) AS reservations_count
FROM client_registration_card c JOIN reservation b ON b.client_id = c.id
GROUP BY ALL ORDER BY 2 DESC
"""

REPORTS = {
    "stay_details": STAY_DETAILS,
    "client_stays": CLIENT_STAYS,
    "client_reservations": CLIENT_RESERVATIONS,
    "current_residence": CURRENT_STAYS,
    "current_residents": CURRENT_RESIDENTS,
    "stays_by_comfort": STAYS_BY_COMFORT,
    "checkins_by_day": CHECKINS_BY_DAY,
    "clients_by_gender": CLIENTS_BY_GENDER,
    "clients_per_employee": CLIENTS_PER_EMPLOYEE,
    "reservations_last_month": RESERVATIONS_LAST_MONTH,
    "reservations_per_client": RESERVATIONS_PER_CLIENT,
}

REPORT_SIZES = " UNION ALL ".join(
    f"SELECT '{name}' AS report, count(*) AS row_count FROM ({query})"
    for name, query in REPORTS.items()
)
