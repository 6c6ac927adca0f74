"""The decisions on bookings in DuckDB's SQL, taken one at a time. The tests compare the jobs with these."""

from bunkflow.plans.requests.sql import REQUESTS, date_field

_GENDER_MATCH_CONDITION = "coalesce(type_of_gender = 'Mixed' OR type_of_gender = gender AND gender IN ('Male', 'Female'), false)"

ADMISSION_DECISIONS = f"""
WITH RECURSIVE calls AS (
    SELECT request_id, verb, client_id, seat_id,
           {date_field("start_date")} AS start_date, {date_field("end_date")} AS end_date,
           row_number() OVER (PARTITION BY seat_id ORDER BY sent_at, request_id) AS turn
    FROM ({REQUESTS})
    WHERE entity = 'reservation' AND client_id IS NOT NULL AND seat_id IS NOT NULL
      AND (verb = 'DELETE' OR verb = 'POST' AND body IS NOT NULL OR verb = 'PUT' AND json_exists(body, '$.start_date'))
), steps AS (
    SELECT q.*, CASE WHEN coalesce(end_date - start_date, 0) NOT BETWEEN 1 AND 90 THEN 'bad_dates'
                     WHEN c.id IS NULL OR r.id IS NULL THEN 'unknown_reference'
                     WHEN NOT {_GENDER_MATCH_CONDITION} THEN 'wrong_gender' END AS refusal
    FROM calls q
    LEFT JOIN client_registration_card c ON c.id = q.client_id
    LEFT JOIN seat s ON s.id = q.seat_id
    LEFT JOIN rooms r ON r.id = s.room_id
), at_first AS (
    SELECT seat_id, list(struct_pack(holder := client_id, since := start_date, until := end_date)) AS held
    FROM reservation WHERE start_date IS NOT NULL AND end_date IS NOT NULL GROUP BY seat_id
), states AS (
    SELECT seat_id, CAST(0 AS BIGINT) AS turn, CAST(NULL AS VARCHAR) AS decision, coalesce(held, []) AS held
    FROM (SELECT DISTINCT seat_id FROM steps) LEFT JOIN at_first USING (seat_id)
    UNION ALL
    SELECT seat_id, turn, decision, CASE
        WHEN verb = 'DELETE' THEN [b FOR b IN held IF b.holder <> client_id]
        WHEN verb = 'PUT' THEN [
            struct_pack(holder := b.holder, since := b.since - CAST(b.holder = client_id AS INTEGER), until := b.until)
            FOR b IN held]
        WHEN decision = 'accepted'
            THEN held || [struct_pack(holder := client_id, since := start_date, until := end_date)]
        ELSE held END
    FROM (
        SELECT q.*, held, coalesce(refusal, if(
            len([b FOR b IN held IF greatest(b.since, start_date) < least(b.until, end_date)]) > 0, 'taken', 'accepted'
        )) AS decision
        FROM states s JOIN steps q ON q.seat_id = s.seat_id AND q.turn = s.turn + 1
    )
)
SELECT request_id, client_id, seat_id, start_date, end_date, decision
FROM steps JOIN states USING (seat_id, turn) WHERE verb = 'POST'
"""

# Where the other bookings move is open, so this states only which ones keep their bed.
KEPT_BOOKINGS = f"""
WITH RECURSIVE bookings AS (
    SELECT b.*, {_GENDER_MATCH_CONDITION} AS suits,
           row_number() OVER (PARTITION BY seat_id ORDER BY start_date, client_id, end_date) AS turn
    FROM (SELECT DISTINCT * FROM reservation WHERE end_date > start_date AND end_date > DATE '2025-06-15') b
    JOIN client_registration_card c ON c.id = b.client_id
    JOIN seat s ON s.id = b.seat_id
    JOIN rooms r ON r.id = s.room_id
    JOIN hostel h ON h.id = r.hostel_id
), states AS (
    SELECT seat_id, turn, suits AS kept, if(suits, end_date, start_date) AS free_from FROM bookings WHERE turn = 1
    UNION ALL
    SELECT b.seat_id, b.turn, suits AND start_date >= free_from,
           if(suits AND start_date >= free_from, end_date, free_from)
    FROM states s JOIN bookings b ON b.seat_id = s.seat_id AND b.turn = s.turn + 1
)
SELECT client_id, seat_id, start_date, end_date, kept FROM bookings JOIN states USING (seat_id, turn)
"""
