"""DuckDB reference queries for the analytics jobs at default parameters. Tests compare job output against these."""

_GENDER_MATCH_CONDITION = "(type_of_gender = 'Mixed' OR type_of_gender IN ('Male', 'Female') AND type_of_gender = gender)"

ELIGIBLE_SEATS = f"""
SELECT gender, s.id AS seat_id, s.room_id
FROM seat s JOIN rooms r ON r.id = s.room_id JOIN (SELECT DISTINCT gender FROM client_registration_card) ON {_GENDER_MATCH_CONDITION}
"""

_OVERLAP_CONDITION = "start_date < DATE '2025-06-23' AND end_date > DATE '2025-06-20' AND end_date > start_date"

FREE_SEATS = f"""
WITH beds AS (
    SELECT s.id AS seat_id, r.hostel_id, r.type_of_gender, k.price,
           NOT EXISTS (FROM accommodation a WHERE a.room_id = r.id AND {_OVERLAP_CONDITION})
           AND NOT EXISTS (FROM reservation b WHERE b.seat_id = s.id AND {_OVERLAP_CONDITION}) AS is_free
    FROM seat s JOIN rooms r ON r.id = s.room_id LEFT JOIN comfortt k ON k.id = r.type_comfort
)
SELECT h.id AS hostel_id, gender, count(seat_id) AS suitable_seats, count(*) FILTER (is_free) AS free_seats,
       min(price) FILTER (is_free) AS lowest_price
FROM (SELECT id, unnest(['Male', 'Female']) AS gender FROM hostel) h
LEFT JOIN beds ON beds.hostel_id = h.id AND {_GENDER_MATCH_CONDITION}
GROUP BY h.id, gender
"""

_GUEST_NIGHTS = """
SELECT client_id, room_id, start_date + CAST(unnest(range(end_date - start_date)) AS INTEGER) AS night
FROM accommodation WHERE end_date > start_date
"""

MONTHLY_OCCUPANCY = f"""
WITH nightly AS (
    SELECT hostel_id, night, count(*) AS guests
    FROM ({_GUEST_NIGHTS}) JOIN rooms r ON r.id = room_id JOIN hostel h ON h.id = hostel_id
    WHERE night BETWEEN DATE '1995-01-01' AND DATE '2025-12-31' GROUP BY ALL
), monthly AS (
    SELECT hostel_id, CAST(date_trunc('month', night) AS DATE) AS month_start,
           CAST(sum(guests) AS BIGINT) AS guest_nights, max(guests) AS peak_guests
    FROM nightly GROUP BY ALL
), beds AS (
    SELECT hostel_id, count(*) AS beds FROM seat JOIN rooms r ON r.id = room_id GROUP BY ALL
)
SELECT monthly.*, coalesce(beds, 0) AS seat_count, guest_nights / (beds * day(last_day(month_start))) AS occupancy
FROM monthly LEFT JOIN beds USING (hostel_id)
"""

_SERVICE_COSTS = """
SELECT accommodation_id, sum(CAST(cnt AS BIGINT) * p.price) AS service_cost
FROM service_accommodation JOIN service v ON v.id = service_id JOIN price p ON p.id = v.price_service GROUP BY ALL
"""

LIFETIME_VALUES = f"""
WITH stays AS (
    SELECT client_id, start_date, r.hostel_id, k.price, service_cost
    FROM accommodation
    LEFT JOIN rooms r ON r.id = room_id
    LEFT JOIN comfortt k ON k.id = r.type_comfort
    LEFT JOIN ({_SERVICE_COSTS}) USING (accommodation_id)
)
SELECT c.id AS client_id, count(a.client_id) AS stay_count,
       (SELECT count(*) FROM reservation b WHERE b.client_id = c.id) AS reservation_count,
       min(start_date) AS first_stay, max(start_date) AS last_stay,
       CAST(coalesce(sum(price), 0) AS BIGINT) AS room_spend,
       CAST(coalesce(sum(service_cost), 0) AS BIGINT) AS service_spend,
       (
           SELECT f.hostel_id FROM stays f WHERE f.client_id = c.id AND f.hostel_id IS NOT NULL
           GROUP BY f.hostel_id ORDER BY count(*) DESC, f.hostel_id LIMIT 1
       ) AS favourite_hostel_id
FROM client_registration_card c LEFT JOIN stays a ON a.client_id = c.id
GROUP BY c.id
"""

COHORT_RETENTION = """
WITH stays AS (
    SELECT client_id, year(start_date) AS year, min(year(start_date)) OVER (PARTITION BY client_id) AS cohort
    FROM accommodation WHERE start_date IS NOT NULL AND client_id IN (SELECT id FROM client_registration_card)
), sizes AS (
    SELECT cohort, count(DISTINCT client_id) AS cohort_size FROM stays GROUP BY ALL
)
SELECT CAST(cohort AS INTEGER) AS cohort_year, CAST(year - cohort AS INTEGER) AS years_later,
       count(DISTINCT client_id) AS active_clients, cohort_size, count(DISTINCT client_id) / cohort_size AS retention
FROM stays JOIN sizes USING (cohort) GROUP BY cohort, year, cohort_size
"""

CONVERSION_RATES = """
WITH bookings AS (
    SELECT r.hostel_id, CAST(date_trunc('month', b.start_date) AS DATE) AS month_start, EXISTS (
        FROM accommodation a
        WHERE a.client_id = b.client_id AND b.start_date <= a.start_date AND a.start_date <= b.end_date
    ) AS converted
    FROM reservation b
    JOIN client_registration_card c ON c.id = b.client_id
    JOIN seat s ON s.id = b.seat_id
    JOIN rooms r ON r.id = s.room_id
    JOIN hostel h ON h.id = r.hostel_id
    JOIN comfortt k ON k.id = r.type_comfort
    WHERE b.start_date IS NOT NULL
), monthly AS (
    SELECT hostel_id, month_start, count(*) AS reservation_count, count(*) FILTER (converted) AS converted_count,
           count(*) FILTER (converted) / count(*) AS conversion_rate
    FROM bookings GROUP BY ALL
)
SELECT m.*, earlier.conversion_rate AS rate_year_before
FROM monthly m
LEFT JOIN monthly earlier ON earlier.hostel_id = m.hostel_id AND earlier.month_start = m.month_start - INTERVAL 12 MONTH
"""

TOP_SERVICES = """
WITH sales AS (
    SELECT v.hostel_id, service_id, v.name, CAST(sum(cnt) AS BIGINT) AS units,
           CAST(sum(CAST(cnt AS BIGINT) * p.price) AS BIGINT) AS revenue
    FROM service_accommodation
    JOIN accommodation USING (accommodation_id)
    JOIN service v ON v.id = service_id
    JOIN hostel h ON h.id = v.hostel_id
    JOIN price p ON p.id = v.price_service
    WHERE cnt IS NOT NULL AND p.price IS NOT NULL GROUP BY ALL
)
SELECT hostel_id,
       CAST(row_number() OVER (PARTITION BY hostel_id ORDER BY revenue DESC, service_id) AS INTEGER) AS revenue_rank,
       service_id, name, units, revenue,
       revenue / nullif(sum(revenue) OVER (PARTITION BY hostel_id), 0) AS revenue_share
FROM sales QUALIFY revenue_rank <= 3
"""

SERVICE_BUNDLES = """
WITH RECURSIVE items AS (
    SELECT DISTINCT accommodation_id, lower(trim(v.name, ' ')) AS item
    FROM service_accommodation JOIN service v ON v.id = service_id WHERE cnt > 0 AND trim(v.name, ' ') <> ''
), subsets AS (
    SELECT accommodation_id, [item] AS service_names FROM items
    UNION ALL
    SELECT accommodation_id, list_append(service_names, item)
    FROM subsets JOIN items USING (accommodation_id) WHERE item > service_names[-1]
), baskets AS (
    SELECT count(DISTINCT accommodation_id) FROM items
)
SELECT service_names, count(*) AS basket_count, count(*) / (FROM baskets) AS support
FROM subsets WHERE len(service_names) > 1 GROUP BY service_names HAVING count(*) * 200 >= (FROM baskets)
"""

ROOMMATE_PAIRS = f"""
WITH nights AS (SELECT DISTINCT * FROM ({_GUEST_NIGHTS}))
SELECT a.client_id AS client_a, b.client_id AS client_b, count(DISTINCT night) AS shared_nights,
       min(night) AS first_night, max(night) AS last_night
FROM nights a JOIN nights b USING (room_id, night) WHERE a.client_id < b.client_id GROUP BY ALL
"""

PRICES_TO_RENEW = """
SELECT v.id AS service_id, v.hostel_id, v.name,
       CASE WHEN p.price + (p.end_date - p.start_date) IS NULL THEN 'unpriced'
            WHEN p.start_date > DATE '2025-06-15' THEN 'not_started'
            WHEN p.end_date <= DATE '2025-06-15' THEN 'expired'
            WHEN p.end_date <= DATE '2025-07-15' THEN 'expiring' END AS state,
       p.price AS unit_price, p.end_date, (
           SELECT CAST(coalesce(sum(cnt), 0) AS BIGINT)
           FROM service_accommodation l JOIN accommodation a USING (accommodation_id)
           WHERE l.service_id = v.id AND a.start_date BETWEEN DATE '2024-06-16' AND DATE '2025-06-15'
       ) AS recent_units
FROM service v LEFT JOIN price p ON p.id = v.price_service WHERE state IS NOT NULL
"""

DESK_SHEET = """
WITH stays AS (
    SELECT hostel_id, start_date, end_date FROM accommodation JOIN rooms r ON r.id = room_id WHERE start_date < end_date
), bookings AS (
    SELECT b.*, hostel_id FROM reservation b JOIN seat s ON s.id = b.seat_id JOIN rooms r ON r.id = s.room_id
)
SELECT id AS hostel_id, day,
       (SELECT count(*) FROM stays a WHERE a.hostel_id = id AND start_date = day) AS arrivals,
       (SELECT count(*) FROM stays a WHERE a.hostel_id = id AND end_date = day) AS departures,
       (SELECT count(*) FROM stays a WHERE a.hostel_id = id AND start_date <= day AND day < end_date) AS guests,
       (
           SELECT count(DISTINCT seat_id) FROM bookings b
           WHERE b.hostel_id = id AND start_date <= day AND day < end_date
       ) AS reserved_seats
FROM (SELECT id, DATE '2025-06-15' + CAST(unnest(range(14)) AS INTEGER) AS day FROM hostel)
"""

TRIPS = """
WITH stays AS (
    SELECT client_id, hostel_id, start_date, end_date, max(end_date) OVER (
        PARTITION BY client_id ORDER BY start_date, accommodation_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS last_seen
    FROM accommodation JOIN rooms r ON r.id = room_id JOIN hostel h ON h.id = hostel_id
    WHERE client_id IS NOT NULL AND start_date < end_date
), numbered AS (
    SELECT *, count(*) FILTER (last_seen IS NULL OR start_date - last_seen > 2) OVER (
        PARTITION BY client_id ORDER BY start_date
    ) AS trip
    FROM stays
)
SELECT client_id, CAST(trip AS INTEGER) AS trip_number, min(n.start_date) AS start_date, max(n.end_date) AS end_date,
       count(*) AS stay_count, first(hostel_id ORDER BY n.start_date, hostel_id) AS first_hostel_id,
       first(hostel_id ORDER BY n.start_date DESC, hostel_id) AS last_hostel_id,
       CAST(max(n.start_date - last_seen) FILTER (n.start_date - last_seen > 2) AS INTEGER) AS days_since_last_trip
FROM numbered n GROUP BY client_id, trip
"""

ROOM_VACANCIES = f"""
WITH empty_nights AS (
    SELECT id AS room_id, DATE '2024-06-15' + CAST(unnest(range(365)) AS INTEGER) AS night FROM rooms
    EXCEPT SELECT room_id, night FROM ({_GUEST_NIGHTS})
), runs AS (
    SELECT *, night - CAST(row_number() OVER (PARTITION BY room_id ORDER BY night) AS INTEGER) AS run FROM empty_nights
), stretches AS (
    SELECT room_id, min(night) AS first_night, count(*) AS nights FROM runs GROUP BY room_id, run
)
SELECT r.id AS room_id, r.hostel_id, CAST(coalesce(sum(nights), 0) AS BIGINT) AS vacant_nights,
       CAST(coalesce(max(nights), 0) AS INTEGER) AS longest_vacancy,
       first(first_night ORDER BY nights DESC, first_night) AS longest_from
FROM rooms r LEFT JOIN stretches s ON s.room_id = r.id GROUP BY r.id, r.hostel_id
"""

# Exact results used to validate the approximate aggregations.

EXACT_DISTINCT_GUESTS = """
SELECT CASE grouping(hostel_id, year) WHEN 0 THEN 'year' WHEN 1 THEN 'hostel' ELSE 'all' END AS grain,
       hostel_id, year, count(*) AS stay_count, count(DISTINCT client_id) AS guests
FROM (
    SELECT hostel_id, CAST(year(start_date) AS INTEGER) AS year, client_id
    FROM accommodation JOIN rooms r ON r.id = room_id JOIN hostel h ON h.id = hostel_id
    WHERE client_id IS NOT NULL AND start_date IS NOT NULL
)
GROUP BY ROLLUP (hostel_id, year) HAVING count(*) > 0
"""

SORTED_BILLS = f"""
SELECT k.id AS comfort_id, year(start_date) AS year, list_sort(list(k.price + coalesce(service_cost, 0))) AS bills
FROM accommodation
JOIN rooms r ON r.id = room_id
JOIN comfortt k ON k.id = r.type_comfort
LEFT JOIN ({_SERVICE_COSTS}) USING (accommodation_id)
WHERE start_date IS NOT NULL AND k.price IS NOT NULL GROUP BY ALL
"""

FREQUENT_CLIENTS = """
SELECT client_id, count(*) AS estimated_count, (SELECT count(*) FROM reservation) AS total_rows
FROM reservation GROUP BY client_id HAVING count(*) * 1000 >= (SELECT count(*) FROM reservation)
"""

HOSTEL_MOVES = """
SELECT origin, destination, count(*) AS moves
FROM (
    SELECT lag(hostel_id) OVER (PARTITION BY client_id ORDER BY start_date, accommodation_id) AS origin,
           hostel_id AS destination
    FROM accommodation JOIN rooms r ON r.id = room_id JOIN hostel h ON h.id = hostel_id
    WHERE client_id IS NOT NULL AND start_date IS NOT NULL
)
WHERE origin <> destination GROUP BY ALL
"""
