"""Reference DuckDB SQL for the warehouse, excluding surrogate keys. Tests compare job output against these queries."""

from bunkflow.plans.requests.sql import MERGED_STAYS, REQUESTS, text_field


def _scd_columns_sql(effective_date_sql: str) -> str:
    return f"""true AS current_flag, coalesce(({effective_date_sql}), DATE '2025-06-15') AS effective_date,
               CAST(NULL AS DATE) AS expiration_date"""


_PERIOD_COLUMNS = """
CAST(strftime(start_date, '%Y%m%d') AS INTEGER) AS date_key,
CAST(strftime(start_date, '%Y%m%d') AS INTEGER) AS start_date_key,
CAST(strftime(end_date, '%Y%m%d') AS INTEGER) AS end_date_key,
CAST(end_date - start_date AS INTEGER) AS duration_days
"""

_FIRST_STAY_DATE = (
    "SELECT min(a.start_date) FROM rooms r JOIN accommodation a ON a.room_id = r.id"
)

DIM_DATE = """
SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, CAST(d AS DATE) AS full_date,
       CAST(isodow(d) AS TINYINT) AS day_of_week, dayname(d) AS day_name,
       CAST(day(d) AS TINYINT) AS day_of_month, CAST(dayofyear(d) AS SMALLINT) AS day_of_year,
       CAST(week(d) AS TINYINT) AS week_of_year, monthname(d) AS month_name,
       CAST(month(d) AS TINYINT) AS month_of_year, CAST(quarter(d) AS TINYINT) AS quarter,
       CAST(year(d) AS SMALLINT) AS year, isodow(d) > 5 AS is_weekend,
       year(d) = 2025 AND strftime(d, '%m-%d') IN (
           '01-01', '01-07', '02-23', '03-08', '05-01', '05-09', '06-12', '09-01', '11-04', '12-31'
       ) AS is_holiday
FROM generate_series(DATE '1995-01-01', DATE '2025-12-31', INTERVAL 1 DAY) days(d)
"""

DIM_CLIENT = f"""
SELECT client_id, full_name, phone, gender, effective_date AS registration_date,
       current_flag, effective_date, expiration_date
FROM (
    SELECT id AS client_id, left(full_name, 100) AS full_name, left(phone, 20) AS phone, left(gender, 1) AS gender,
           {_scd_columns_sql("SELECT min(a.start_date) FROM accommodation a WHERE a.client_id = c.id")}
    FROM client_registration_card c
)
"""

_FIRST_REGISTRATION_DATE = f"""
SELECT min(d.registration_date)
FROM client_registration_card card JOIN ({DIM_CLIENT}) d ON d.client_id = card.id WHERE card.employee_id = e.id
"""

DIM_EMPLOYEE = f"""
SELECT id AS employee_id, left(full_name, 100) AS full_name, date_of_birth,
       CAST(2025 - year(date_of_birth) AS INTEGER) AS age, {_scd_columns_sql(_FIRST_REGISTRATION_DATE)}
FROM employee e
"""

DIM_HOSTEL = f"""
SELECT id AS hostel_id, left(name, 100) AS name, left(city, 50) AS city,
       {_scd_columns_sql(f"{_FIRST_STAY_DATE} WHERE r.hostel_id = h.id")}
FROM hostel h
"""

DIM_COMFORT = f"""
SELECT id AS comfort_id, left(type, 50) AS type, price,
       {_scd_columns_sql(f"{_FIRST_STAY_DATE} WHERE r.type_comfort = k.id")}
FROM comfortt k
"""

DIM_ROOM = f"""
SELECT m.id AS room_id, m.hostel_id, left(type_of_gender, 1) AS type_of_gender, number_of_seats,
       type_comfort AS comfort_id, current_flag, effective_date, expiration_date
FROM rooms m JOIN ({DIM_HOSTEL}) USING (hostel_id)
WHERE type_comfort IN (SELECT id FROM comfortt)
"""

DIM_SEAT = f"""
SELECT s.id AS seat_id, s.room_id,
       if(s.id IN (
           SELECT b.seat_id FROM reservation b WHERE TIMESTAMP '2025-06-15 12:00:00' BETWEEN b.start_date AND b.end_date
       ), 'busy', 'free') AS status,
       current_flag, effective_date, expiration_date
FROM seat s JOIN ({DIM_ROOM}) USING (room_id)
"""

_FIRST_SALE_DATE = """
SELECT min(start_date) FROM service_accommodation l JOIN accommodation USING (accommodation_id)
WHERE l.service_id = v.id
"""

DIM_SERVICE = f"""
SELECT v.id AS service_id, left(v.name, 100) AS name, v.price_service AS price, p.price AS resolved_price, v.hostel_id,
       {_scd_columns_sql(_FIRST_SALE_DATE)}
FROM service v LEFT JOIN price p ON p.id = v.price_service
WHERE v.hostel_id IN (SELECT id FROM hostel)
"""


def _stay_fact_sql(stays_relation: str) -> str:
    return f"""
    WITH seated AS (
        SELECT a.*, coalesce(
            (SELECT min(b.seat_id) FROM reservation b WHERE b.client_id = a.client_id AND b.start_date = a.start_date),
            (SELECT min(s.id) FROM seat s WHERE s.room_id = a.room_id)
        ) AS seat_id
        FROM {stays_relation} a
    ), costs AS (
        SELECT accommodation_id, CAST(sum(cnt * v.price_service) AS BIGINT) AS by_id,
               CAST(sum(CAST(cnt AS BIGINT) * p.price) AS BIGINT) AS by_amount
        FROM service_accommodation l JOIN service v ON v.id = l.service_id LEFT JOIN price p ON p.id = v.price_service
        GROUP BY ALL
    )
    SELECT accommodation_id, client_id, room_id, seat_id, hostel_id, c.employee_id, comfort_id, {_PERIOD_COLUMNS},
           k.price AS base_price, coalesce(by_id, 0) AS total_service_cost,
           coalesce(by_amount, 0) AS resolved_service_cost, k.price + coalesce(by_id, 0) AS total_cost
    FROM seated
    JOIN client_registration_card c ON c.id = client_id
    JOIN employee e ON e.id = c.employee_id
    JOIN ({DIM_ROOM}) USING (room_id)
    JOIN comfortt k ON k.id = comfort_id
    LEFT JOIN costs USING (accommodation_id)
    WHERE seat_id IN (SELECT seat_id FROM ({DIM_SEAT}))
    """


FACT_ACCOMMODATION = _stay_fact_sql("accommodation")


def _reservation_fact_sql(stays_relation: str) -> str:
    return f"""
    WITH stays AS MATERIALIZED (FROM {stays_relation})
    SELECT client_id, seat_id, room_id, r.hostel_id, {_PERIOD_COLUMNS}, false AS is_cancelled, EXISTS (
        FROM stays a WHERE a.client_id = b.client_id AND b.start_date <= a.start_date AND a.start_date <= b.end_date
    ) AS is_converted_to_accommodation
    FROM reservation b JOIN ({DIM_SEAT}) USING (seat_id) JOIN rooms r ON r.id = room_id
    WHERE client_id IN (SELECT id FROM client_registration_card)
    """


FACT_RESERVATION = _reservation_fact_sql("accommodation")


def _service_usage_fact_sql(stay_fact_sql: str) -> str:
    return f"""
    SELECT service_id, accommodation_id, client_id, date_key, cnt AS quantity, p.price AS unit_price,
           CAST(cnt AS BIGINT) * p.price AS total_price
    FROM service_accommodation
    JOIN ({stay_fact_sql}) USING (accommodation_id)
    JOIN service v ON v.id = service_id
    JOIN hostel h ON h.id = v.hostel_id
    JOIN price p ON p.id = v.price_service
    """


FACT_SERVICE_USAGE = _service_usage_fact_sql(FACT_ACCOMMODATION)

WAREHOUSE_TABLES = {
    "dim_date": DIM_DATE,
    "dim_client": DIM_CLIENT,
    "dim_employee": DIM_EMPLOYEE,
    "dim_hostel": DIM_HOSTEL,
    "dim_comfort": DIM_COMFORT,
    "dim_room": DIM_ROOM,
    "dim_seat": DIM_SEAT,
    "dim_service": DIM_SERVICE,
    "fact_accommodation": FACT_ACCOMMODATION,
    "fact_reservation": FACT_RESERVATION,
    "fact_service_usage": FACT_SERVICE_USAGE,
}

WAREHOUSE_SIZES = " UNION ALL ".join(f"""
    SELECT '{name}' AS table_name, count(*) AS row_count, count(*) AS distinct_keys, CAST(0 AS BIGINT) AS dangling_keys
    FROM ({query})""" for name, query in WAREHOUSE_TABLES.items())

CLIENT_VERSIONS = f"""
WITH first_versions AS ({DIM_CLIENT}), daily AS (
    SELECT client_id, CAST(sent_at AS DATE) AS day, left({text_field("phone")}, 20) AS phone
    FROM ({REQUESTS})
    WHERE verb = 'PUT' AND entity = 'client_registration_card' AND json_type(body, '$.phone') IN ('VARCHAR', 'NULL')
      AND client_id IN (SELECT client_id FROM first_versions)
    QUALIFY row_number() OVER (PARTITION BY client_id, CAST(sent_at AS DATE) ORDER BY sent_at DESC, request_id DESC) = 1
), versions AS (
    FROM (
        SELECT client_id, false AS is_change, effective_date, phone FROM first_versions
        UNION ALL SELECT client_id, true, day, phone FROM daily
    )
    QUALIFY NOT is_change
         OR phone IS DISTINCT FROM lag(phone) OVER (PARTITION BY client_id ORDER BY is_change, effective_date)
)
SELECT client_id, CAST(row_number() OVER w AS INTEGER) AS version_number, phone,
       lead(effective_date) OVER w IS NULL AS current_flag, effective_date,
       lead(effective_date) OVER w AS expiration_date
FROM versions WINDOW w AS (PARTITION BY client_id ORDER BY is_change, effective_date)
"""

REFRESHED_STAY_FACT = _stay_fact_sql(f"({MERGED_STAYS})")

REFRESHED_FACTS = {
    "fact_accommodation": REFRESHED_STAY_FACT,
    "fact_reservation": _reservation_fact_sql(f"({MERGED_STAYS})"),
    "fact_service_usage": _service_usage_fact_sql(REFRESHED_STAY_FACT),
}

STAY_FACT_CHANGES = f"""
WITH old_fact AS ({FACT_ACCOMMODATION}), new_fact AS ({REFRESHED_STAY_FACT})
SELECT coalesce(o.accommodation_id, n.accommodation_id) AS accommodation_id,
       CASE WHEN o.accommodation_id IS NULL THEN 'inserted'
            WHEN n.accommodation_id IS NULL THEN 'deleted'
            ELSE 'updated' END AS change_type,
       n.seat_id, n.start_date_key, n.duration_days, n.total_cost
FROM old_fact o FULL JOIN new_fact n ON n.accommodation_id = o.accommodation_id
WHERE o IS DISTINCT FROM n
"""

_STAY_REVENUES = f"""
SELECT f.hostel_id, f.date_key, f.duration_days, f.base_price, u.services
FROM ({FACT_ACCOMMODATION}) f
LEFT JOIN (
    SELECT accommodation_id, sum(total_price) AS services FROM ({FACT_SERVICE_USAGE}) GROUP BY ALL
) u USING (accommodation_id)
"""

_REVENUE_MEASURES = """
count(*) AS stay_count,
CAST(coalesce(sum(base_price), 0) AS BIGINT) AS room_revenue,
CAST(coalesce(sum(services), 0) AS BIGINT) AS service_revenue
"""

REVENUE_ROLLUP = f"""
WITH stays AS (
    SELECT city, hostel_id, CAST(d.year AS INTEGER) AS year, base_price, services
    FROM ({_STAY_REVENUES}) JOIN ({DIM_DATE}) d USING (date_key) JOIN ({DIM_HOSTEL}) USING (hostel_id)
)
SELECT 'year' AS grain, city, hostel_id, year, {_REVENUE_MEASURES} FROM stays GROUP BY city, hostel_id, year
UNION ALL SELECT 'hostel', city, hostel_id, NULL, {_REVENUE_MEASURES} FROM stays GROUP BY city, hostel_id
UNION ALL SELECT 'city', city, NULL, NULL, {_REVENUE_MEASURES} FROM stays GROUP BY city
UNION ALL SELECT 'all', NULL, NULL, NULL, {_REVENUE_MEASURES} FROM stays
"""

REVENUE_BY_DAY_TYPE = f"""
WITH calendar AS (
    SELECT date_key, CAST(year AS INTEGER) AS year,
           CASE WHEN is_holiday THEN 'holiday' WHEN is_weekend THEN 'weekend' ELSE 'workday' END AS day_type
    FROM ({DIM_DATE})
), sold AS (
    SELECT hostel_id, date_key // 10000 AS year,
           coalesce(day_type, if(date_key IS NULL, 'undated', 'outside_calendar')) AS day_type, {_REVENUE_MEASURES}
    FROM ({_STAY_REVENUES}) LEFT JOIN calendar USING (date_key) GROUP BY 1, 2, 3
)
SELECT hostel_id, year, day_type, days, stay_count, room_revenue, service_revenue, stay_count / days AS stays_per_day
FROM sold LEFT JOIN (SELECT year, day_type, count(*) AS days FROM calendar GROUP BY ALL) USING (year, day_type)
"""

MONTHLY_LEDGER = f"""
WITH bills AS (
    SELECT hostel_id, CAST(strptime(CAST(date_key AS VARCHAR), '%Y%m%d') AS DATE) AS start_date,
           if(duration_days > 0, duration_days, 1) AS n, coalesce(base_price, 0) + coalesce(services, 0) AS bill
    FROM ({_STAY_REVENUES})
), nights AS (
    SELECT *, CAST(unnest(range(n)) AS INTEGER) AS k FROM bills
), books AS (
    SELECT hostel_id, CAST(date_trunc('month', start_date + k) AS DATE) AS month_start,
           count(start_date) AS guest_nights, CAST(sum(if(k = 0, bill, 0)) AS BIGINT) AS billed,
           CAST(sum(bill * (k + 1) // n - bill * k // n) AS BIGINT) AS earned
    FROM nights GROUP BY 1, 2
)
SELECT *, CAST(sum(billed - earned) OVER so_far AS BIGINT) AS deferred
FROM books WINDOW so_far AS (PARTITION BY hostel_id ORDER BY month_start NULLS FIRST)
"""
