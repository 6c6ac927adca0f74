"""DuckDB reference queries for request handling. Requests are replayed sequentially, as the service would run them."""

from bunkflow.sources.schemas import MUTABLE_SPECS, TableSpec

# Deduplicated requests. `body` is the payload if it is a JSON object, otherwise null.
REQUESTS = """
SELECT DISTINCT *,
       CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\\s*[{]') THEN payload END AS body
FROM api_request
"""


def text_field(name: str) -> str:
    return f"CASE WHEN json_type(body, '$.{name}') = 'VARCHAR' THEN json_extract_string(body, '$.{name}') END"


def date_field(name: str) -> str:
    text = text_field(name)
    return f"CASE WHEN regexp_full_match({text}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST({text} AS DATE) END"


REQUEST_STATUS = f"""
WITH routed AS (
    SELECT *,
        CASE WHEN entity IN ('stay_details', 'client_stays', 'client_reservations') THEN verb = 'GET'
             WHEN entity = 'seat' THEN verb IN ('GET', 'POST', 'DELETE')
             WHEN entity IN {tuple(MUTABLE_SPECS)} THEN verb IN ('GET', 'POST', 'PUT', 'DELETE')
             ELSE false END AS served,
        CASE entity
            WHEN 'employee' THEN employee_id IS NULL
            WHEN 'hostel' THEN hostel_id IS NULL
            WHEN 'rooms' THEN room_id IS NULL
            WHEN 'seat' THEN seat_id IS NULL
            WHEN 'price' THEN price_id IS NULL
            WHEN 'service' THEN service_id IS NULL
            WHEN 'accommodation' THEN accommodation_id IS NULL
            WHEN 'stay_details' THEN accommodation_id IS NULL
            WHEN 'reservation' THEN client_id IS NULL OR seat_id IS NULL
            WHEN 'service_accommodation' THEN service_id IS NULL OR accommodation_id IS NULL
            ELSE client_id IS NULL END AS lacks_key,
        CASE entity
            WHEN 'employee' THEN 'full_name'
            WHEN 'client_registration_card' THEN 'phone'
            WHEN 'hostel' THEN 'name'
            WHEN 'service' THEN 'name'
            WHEN 'price' THEN 'price'
            WHEN 'service_accommodation' THEN 'cnt'
            ELSE 'start_date' END AS field
    FROM ({REQUESTS})
)
SELECT request_id, verb, entity,
    CASE WHEN NOT served THEN 'unknown_route'
         WHEN lacks_key THEN 'missing_key'
         WHEN verb IN ('POST', 'PUT') AND body IS NULL THEN 'bad_payload'
         WHEN verb = 'PUT' AND entity = 'rooms' AND comfort_id IS NULL THEN 'missing_field'
         WHEN verb = 'PUT' AND entity <> 'rooms' AND NOT list_contains(json_keys(body), field) THEN 'missing_field'
         ELSE 'ok' END AS status
FROM routed
"""

MERGED_STAYS = f"""
WITH RECURSIVE steps AS (
    SELECT accommodation_id AS id, verb, json_exists(body, '$.start_date') AS shifts,
           client_id, room_id, {date_field("start_date")} AS start_date, {date_field("end_date")} AS end_date,
           row_number() OVER (PARTITION BY accommodation_id ORDER BY sent_at, request_id) AS turn
    FROM ({REQUESTS})
    WHERE entity = 'accommodation' AND accommodation_id IS NOT NULL
      AND (verb = 'DELETE' OR verb IN ('POST', 'PUT') AND body IS NOT NULL)
), states AS (
    SELECT id, CAST(0 AS BIGINT) AS turn, a.accommodation_id IS NOT NULL AS present,
           client_id, room_id, start_date, end_date
    FROM (SELECT id FROM steps UNION SELECT accommodation_id FROM accommodation)
    LEFT JOIN accommodation a ON a.accommodation_id = id
    UNION ALL
    SELECT s.id, q.turn, verb = 'POST' OR verb = 'PUT' AND present,
           if(present, s.client_id, q.client_id), if(present, s.room_id, q.room_id),
           if(present, s.start_date - CAST(verb = 'PUT' AND shifts AS INTEGER), q.start_date),
           if(present, s.end_date, q.end_date)
    FROM states s JOIN steps q ON q.id = s.id AND q.turn = s.turn + 1
)
SELECT id AS accommodation_id, client_id, room_id, start_date, end_date
FROM states QUALIFY turn = max(turn) OVER (PARTITION BY id) AND present
"""

MERGED_CLIENTS = f"""
WITH RECURSIVE steps AS (
    SELECT client_id AS id, verb, json_type(body, '$.phone') IN ('VARCHAR', 'NULL') AS sends_phone,
           {text_field("full_name")} AS full_name, {text_field("phone")} AS phone, {text_field("gender")} AS gender,
           employee_id, row_number() OVER (PARTITION BY client_id ORDER BY sent_at, request_id) AS turn
    FROM ({REQUESTS})
    WHERE entity = 'client_registration_card' AND client_id IS NOT NULL
      AND (verb = 'DELETE' OR verb IN ('POST', 'PUT') AND body IS NOT NULL)
), states AS (
    SELECT k.id, CAST(0 AS BIGINT) AS turn, c.id IS NOT NULL AS present, full_name, phone, gender, employee_id
    FROM (SELECT id FROM steps UNION SELECT id FROM client_registration_card) k
    LEFT JOIN client_registration_card c ON c.id = k.id
    UNION ALL
    SELECT s.id, q.turn, verb = 'POST' OR verb = 'PUT' AND present, if(present, s.full_name, q.full_name),
           if(NOT present OR verb = 'PUT' AND sends_phone, q.phone, s.phone),
           if(present, s.gender, q.gender), if(present, s.employee_id, q.employee_id)
    FROM states s JOIN steps q ON q.id = s.id AND q.turn = s.turn + 1
)
SELECT id, full_name, phone, gender, employee_id
FROM states QUALIFY turn = max(turn) OVER (PARTITION BY id) AND present
"""


def _request_effects_sql(spec: TableSpec) -> str:
    request_key = [spec.shared_name(column) for column in spec.key]
    supports_put = spec.editable is not None
    insert_count_sql = f"CAST(verb = 'POST' AND has_body AND {'held = 0' if spec.has_id else 'true'} AS INTEGER)"
    return f"""
    WITH RECURSIVE steps AS (
        SELECT [{", ".join(request_key)}] AS subject, verb, body IS NOT NULL AS has_body,
               row_number() OVER (PARTITION BY {", ".join(request_key)} ORDER BY sent_at, request_id) AS turn
        FROM ({REQUESTS})
        WHERE entity = '{spec.name}' AND {" AND ".join(f"{column} IS NOT NULL" for column in request_key)}
    ), held_before AS (
        SELECT [{", ".join(spec.key)}] AS subject, count(*) AS held FROM {spec.name} GROUP BY ALL
    ), states AS (
        SELECT subject, CAST(0 AS BIGINT) AS turn, coalesce(held, 0) AS held,
               0 AS inserted, CAST(0 AS BIGINT) AS deleted, 0 AS matched_put
        FROM (SELECT DISTINCT subject FROM steps) LEFT JOIN held_before USING (subject)
        UNION ALL
        SELECT s.subject, q.turn, if(verb = 'DELETE', 0, held + {insert_count_sql}),
               {insert_count_sql}, if(verb = 'DELETE', held, 0), CAST(verb = 'PUT' AND held > 0 AND {supports_put} AS INTEGER)
        FROM states s JOIN steps q ON q.subject = s.subject AND q.turn = s.turn + 1
    ), totals AS (
        SELECT '{spec.name}' AS table_name, (SELECT count(*) FROM {spec.name}) AS rows_before,
               CAST(coalesce(sum(inserted), 0) AS BIGINT) AS inserted,
               CAST(coalesce(sum(deleted), 0) AS BIGINT) AS deleted,
               CAST(coalesce(sum(matched_put), 0) AS BIGINT) AS puts_matched
        FROM states
    )
    SELECT *, rows_before + inserted - deleted AS rows_after FROM totals
    """


REQUEST_EFFECTS = " UNION ALL ".join(
    f"SELECT * FROM ({_request_effects_sql(spec)})" for spec in MUTABLE_SPECS.values()
)
