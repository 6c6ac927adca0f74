"""The documents in DuckDB's SQL, at the default moment. The tests compare the jobs with these."""

_NOW_SQL = "TIMESTAMP '2025-06-15 12:00:00'"

_DATES_STRUCT_SQL = "{'start_date': CAST(start_date AS TIMESTAMP), 'end_date': CAST(end_date AS TIMESTAMP)} AS dates"

SEAT_STATES = f"""
SELECT id AS seat_id, room_id,
       CASE WHEN room_id IN (SELECT room_id FROM accommodation WHERE start_date <= {_NOW_SQL} AND {_NOW_SQL} <= end_date)
                THEN 'occupied'
            WHEN id IN (SELECT seat_id FROM reservation WHERE start_date <= {_NOW_SQL} AND {_NOW_SQL} <= end_date)
                THEN 'reserved'
            ELSE 'available' END AS status
FROM seat
"""

HOSTEL_DOCUMENTS = f"""
WITH beds AS (
    SELECT room_id, list({{'seat_id': seat_id, 'status': status}} ORDER BY seat_id) AS seats
    FROM ({SEAT_STATES}) GROUP BY room_id
), room_lists AS (
    SELECT hostel_id, list({{
        'room_id': r.id, 'type_of_gender': type_of_gender, 'number_of_seats': number_of_seats,
        'comfort_type': {{'comfort_id': type_comfort, 'type': k.type, 'price': k.price}},
        'seats': coalesce(seats, [])
    }} ORDER BY r.id) AS rooms
    FROM rooms r LEFT JOIN comfortt k ON k.id = r.type_comfort LEFT JOIN beds ON beds.room_id = r.id
    GROUP BY hostel_id
), service_lists AS (
    SELECT hostel_id, list({{'service_id': v.id, 'name': name, 'price': p.price}} ORDER BY v.id) AS services
    FROM service v JOIN price p ON p.id = v.price_service GROUP BY hostel_id
)
SELECT h.id AS hostel_id, name, city, coalesce(r.rooms, []) AS rooms, coalesce(v.services, []) AS services
FROM hostel h LEFT JOIN room_lists r ON r.hostel_id = h.id LEFT JOIN service_lists v ON v.hostel_id = h.id
"""

EMPLOYEE_DOCUMENTS = """
WITH visited AS (
    SELECT c.employee_id, list_sort(list(DISTINCT r.hostel_id)) AS hostels
    FROM client_registration_card c JOIN accommodation a ON a.client_id = c.id JOIN rooms r ON r.id = a.room_id
    WHERE r.hostel_id IN (SELECT id FROM hostel) GROUP BY ALL
)
SELECT e.id AS employee_id, full_name, CAST(date_of_birth AS TIMESTAMP) AS date_of_birth,
       coalesce(hostels, []) AS assigned_hostels
FROM employee e LEFT JOIN visited ON visited.employee_id = e.id
"""

CLIENT_DOCUMENTS = f"""
SELECT id AS client_id, full_name, phone, gender,
       [{{'employee_id': employee_id, 'registration_date': {_NOW_SQL}}}] AS registrations
FROM client_registration_card
"""

PRICING_DOCUMENTS = """
SELECT hostel_id, [{
    'price': p.price, 'start_date': CAST(start_date AS TIMESTAMP), 'end_date': CAST(end_date AS TIMESTAMP)
}] AS prices
FROM service v JOIN price p ON p.id = v.price_service
"""

RESERVATION_DOCUMENTS = f"""
WITH copies AS (
    SELECT *, row_number() OVER (PARTITION BY client_id, seat_id, start_date, end_date) AS copy_number FROM reservation
)
SELECT left(sha256(concat(client_id, '|', seat_id, '|', start_date, '|', end_date, '|', copy_number)), 24)
           AS reservation_id,
       client_id, {{'full_name': c.full_name, 'phone': c.phone}} AS client_info,
       {{'hostel_id': h.id, 'name': h.name}} AS hostel_info,
       {{
           'room_id': r.id, 'type_of_gender': type_of_gender, 'comfort_type': if(k.id IS NULL, 'Standard', k.type)
       }} AS room_info,
       seat_id, {_DATES_STRUCT_SQL}, 'active' AS status
FROM copies
JOIN client_registration_card c ON c.id = client_id
JOIN seat s ON s.id = seat_id
JOIN rooms r ON r.id = s.room_id
JOIN hostel h ON h.id = r.hostel_id
LEFT JOIN comfortt k ON k.id = r.type_comfort
"""

CURRENT_SERVICE_LINES = f"""
SELECT accommodation_id,
       list({{'service_id': v.id, 'name': name, 'unit_price': p.price, 'quantity': cnt}} ORDER BY v.id, cnt NULLS FIRST)
           AS services,
       CAST(coalesce(sum(CAST(cnt AS BIGINT) * p.price), 0) AS BIGINT) AS service_cost
FROM service_accommodation JOIN service v ON v.id = service_id JOIN price p ON p.id = v.price_service
WHERE start_date <= {_NOW_SQL} AND {_NOW_SQL} <= end_date
GROUP BY accommodation_id
"""

STAY_DOCUMENTS = f"""
SELECT accommodation_id, client_id,
       {{'hostel_id': h.id, 'name': h.name, 'city': h.city}} AS hostel_info,
       {{'room_id': r.id, 'comfort_type': {{'type': k.type, 'price': k.price}}}} AS room_info,
       {_DATES_STRUCT_SQL},
       {{
           'base_price': k.price, 'services': coalesce(services, []), 'total_cost': k.price + coalesce(service_cost, 0)
       }} AS pricing
FROM accommodation
JOIN rooms r ON r.id = room_id
JOIN hostel h ON h.id = r.hostel_id
JOIN comfortt k ON k.id = r.type_comfort
LEFT JOIN ({CURRENT_SERVICE_LINES}) USING (accommodation_id)
WHERE client_id IN (SELECT id FROM client_registration_card)
"""

COLLECTION_SIZES = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS collection_name, count(*) AS document_count,
           CAST(coalesce(sum({elements}), 0) AS BIGINT) AS element_count
    FROM ({documents})"""
    for name, documents, elements in (
        ("hostel", HOSTEL_DOCUMENTS, "len(rooms)"),
        ("employee", EMPLOYEE_DOCUMENTS, "len(assigned_hostels)"),
        ("client", CLIENT_DOCUMENTS, "len(registrations)"),
        ("pricing", PRICING_DOCUMENTS, "len(prices)"),
        ("reservation", RESERVATION_DOCUMENTS, "0"),
        ("accommodation", STAY_DOCUMENTS, "len(pricing.services)"),
    )
)

SEAT_SUMMARY = f"""
SELECT h.id AS hostel_id, count(DISTINCT r.id) AS room_count,
       count(*) FILTER (status = 'occupied') AS occupied,
       count(*) FILTER (status = 'reserved') AS reserved,
       count(*) FILTER (status = 'available') AS available
FROM hostel h LEFT JOIN rooms r ON r.hostel_id = h.id LEFT JOIN ({SEAT_STATES}) s ON s.room_id = r.id
GROUP BY h.id
"""

SERVICE_SALES = f"""
SELECT city, sale.name AS service_name, count(DISTINCT accommodation_id) AS stay_count,
       CAST(coalesce(sum(sale.quantity), 0) AS BIGINT) AS units,
       CAST(coalesce(sum(CAST(sale.quantity AS BIGINT) * sale.unit_price), 0) AS BIGINT) AS revenue
FROM (SELECT accommodation_id, hostel_info.city AS city, unnest(pricing.services) AS sale FROM ({STAY_DOCUMENTS}))
GROUP BY ALL
"""

ROWS_LOST_IN_DOCUMENTS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, count(*) AS source_rows,
           count(*) - (SELECT CAST(coalesce(sum({rows_held}), 0) AS BIGINT) FROM ({documents}) d) AS lost_rows,
           CAST(0 AS BIGINT) AS stale_rows
    FROM {table}"""
    for table, documents, rows_held in (
        ("hostel", HOSTEL_DOCUMENTS, "1"),
        ("rooms", HOSTEL_DOCUMENTS, "len(rooms)"),
        ("seat", HOSTEL_DOCUMENTS, "list_sum([len(room.seats) FOR room IN d.rooms])"),
        ("service", HOSTEL_DOCUMENTS, "len(services)"),
        ("employee", EMPLOYEE_DOCUMENTS, "1"),
        ("client_registration_card", CLIENT_DOCUMENTS, "1"),
        ("reservation", RESERVATION_DOCUMENTS, "1"),
        ("accommodation", STAY_DOCUMENTS, "1"),
        ("service_accommodation", STAY_DOCUMENTS, "len(pricing.services)"),
    )
)
