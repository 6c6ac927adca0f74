"""Builders for small test tables. All names, phone numbers and malformed payloads are synthetic."""

import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from bunkflow.sources.schemas import (
    MUTABLE_SPECS,
    OPERATIONAL_SPECS,
    REQUEST_LOG,
    get_table_spec,
)

TODAY = date(2025, 6, 15)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def day(offset: int) -> date:
    """Return the date `offset` days after TODAY."""
    return TODAY + timedelta(days=offset)


def add_file(source_dir: Path | str, name: str, rows: list[tuple]) -> None:
    """Append rows to a source table as a new Parquet part file."""
    schema = pa.schema(
        (column, _ARROW_TYPES[data_type])
        for column, data_type in get_table_spec(name).columns.items()
    )
    table_dir = Path(source_dir, f"{name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    path = table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def write_source(source_dir: Path, **tables: list[tuple]) -> str:
    for name in (*OPERATIONAL_SPECS, REQUEST_LOG.name):
        add_file(source_dir, name, tables.get(name, []))
    return str(source_dir)


def make_request(
    request_id: int,
    verb: str,
    entity: str,
    payload: dict | str | None = None,
    hour: float = 0,
    **ids,
) -> tuple:
    """Build a request log row timestamped `hour` hours after noon on TODAY."""
    values = {
        "request_id": request_id,
        "sent_at": datetime(2025, 6, 15, 12) + timedelta(hours=hour),
        "verb": verb,
        "entity": entity,
        "payload": json.dumps(payload) if isinstance(payload, dict) else payload,
        **ids,
    }
    return tuple(values.get(column) for column in REQUEST_LOG.columns)


def make_minimal_tables(**overrides: list[tuple]) -> dict[str, list[tuple]]:
    """Build valid tables for one hostel, room (with beds 5 and 6), employee and client, then apply the overrides."""
    return {
        "hostel": [(1, "Torhaven", "Sleepy Otter")],
        "comfortt": [(1, "Basic", 1000)],
        "rooms": [(1, "Mixed", 2, 1, 1)],
        "seat": [(5, 1), (6, 1)],
        "employee": [(1, "Ada Desk", date(1980, 12, 31))],
        "client_registration_card": [(1, "Bo Guest", "+999 100 200 3000", "Male", 1)],
        **overrides,
    }


def make_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Build dense tables with nulls, orphaned keys, duplicates, skew, reversed dates, huge amounts and unusual text."""
    rng = random.Random(seed)

    def or_null(value, null_rate=0.08):
        return None if rng.random() < null_rate else value

    def random_fk(parent_ids):
        """Pick a skewed foreign key: a third reference one parent, and a few reference a nonexistent parent."""
        return rng.choices(
            [parent_ids[0], rng.choice(parent_ids), 9999], weights=[33, 62, 5]
        )[0]

    def random_date_range():
        start = day(
            rng.choices(
                [rng.randint(-25, 12), rng.randint(-900, 250), -12_000],
                weights=[70, 29, 1],
            )[0]
        )
        nights = rng.choices(
            [rng.randint(1, 7), rng.randint(-3, 0), 45, 90, 91, 400],
            weights=[78, 10, 8, 1, 1, 2],
        )[0]
        return or_null(start), or_null(
            date(2099, 12, 31)
            if rng.random() < 0.004
            else start + timedelta(days=nights)
        )

    def with_duplicates(rows):
        rows += rng.choices(rows, k=len(rows) // 8) + rows[:1] * 20
        return rng.sample(rows, len(rows))

    names = [
        "Ann Lee",
        "ann  lee ",
        "ANN LEE",
        "Zoë",
        "Zoë",
        "Юна",
        "",
        " ",
        'Q"\\\n',
        "🛏" * 120,
        "🛏" * 101,
        None,
    ]
    phones = [
        "+999 (1) 23-45",
        "999 12345 x7",
        "9991234X5",
        "n/a",
        "",
        None,
        "+999 123 456 789 0123 4567",
    ]
    genders = ["Male", "Female"] * 4 + [
        "female",
        "Female ",
        "Female    x",
        "Mixed",
        "",
        None,
    ]
    amounts = [500, 1234, 5000, 0, 2_000_000_000]
    ids = {
        "hostel_id": [3, -1, 7, 8, 9, 12],
        "comfort_id": [2, 1, 3, 4],
        "room_id": list(range(1, 25)),
        "seat_id": list(range(1, 61)),
        "employee_id": [2**40, 1, 2, 3, 4, 5, 6],
        "client_id": [2**35, -5, *range(1, 70)],
        "price_id": list(range(1, 16)),
        "service_id": list(range(1, 25)),
        "accommodation_id": [2**33, *range(-3, 500)],
    }

    def nullable_fk(column):
        return or_null(random_fk(ids[column]))

    def random_phone(client_id):
        return rng.choice([*phones, *[f"999{client_id:07d}"] * 9])

    def make_stay(stay_id):
        """Build a stay row. Every fourth stay takes its client and dates from a reservation."""
        if stay_id % 4 != 1:
            return (
                stay_id,
                nullable_fk("client_id"),
                nullable_fk("room_id"),
                *random_date_range(),
            )
        client_id, _, *dates = rng.choice(reservations)
        return stay_id, client_id, nullable_fk("room_id"), *dates

    service_names = [
        "Bar",
        " bar",
        "BAR ",
        "Spa",
        "Wi-Fi",
        "Éclair",
        "Laundry",
        " ",
        None,
    ]
    room_types = ["Male", "Female", "Mixed"] * 3 + ["mixed", "female", None]
    reservations = with_duplicates(
        [
            (
                random_fk(ids["client_id"]),
                random_fk(ids["seat_id"]),
                *random_date_range(),
            )
            for _ in range(350)
        ]
    )
    line_items = [
        (
            random_fk(ids["service_id"]),
            random_fk(ids["accommodation_id"]),
            or_null(rng.randint(-1, 6)),
        )
        for _ in range(600)
    ]
    tables = {
        "hostel": [
            (n, rng.choice(["Oslo", "oslo", "🏙" * 60, None]), rng.choice(names))
            for n in ids["hostel_id"]
        ],
        "comfortt": [
            (2, "Basic", 700),
            (1, None, 2_000_000_000),
            (3, "x" * 70, None),
            (4, "Loft", 0),
            (5, "Idle", 1),
        ],
        "rooms": [
            (
                n,
                rng.choice(room_types),
                or_null(rng.randint(-1, 4)),
                nullable_fk("comfort_id"),
                nullable_fk("hostel_id"),
            )
            for n in ids["room_id"]
        ],
        "seat": [(n, nullable_fk("room_id")) for n in ids["seat_id"]],
        "employee": [
            (n, rng.choice(names), or_null(day(-rng.randint(7000, 20_000)), 0.3))
            for n in ids["employee_id"]
        ],
        "client_registration_card": [
            (
                n,
                rng.choice(names),
                random_phone(n),
                rng.choice(genders),
                nullable_fk("employee_id"),
            )
            for n in ids["client_id"]
        ],
        "price": [
            (
                n,
                or_null(rng.choice(amounts)),
                or_null(day(rng.randint(-4, 1))),
                or_null(day(rng.randint(-1, 6))),
            )
            for n in ids["price_id"]
        ],
        "service": [
            (
                n,
                rng.choice(service_names),
                nullable_fk("price_id"),
                nullable_fk("hostel_id"),
            )
            for n in ids["service_id"]
        ],
        "accommodation": [make_stay(n) for n in ids["accommodation_id"]],
        "reservation": reservations,
        "service_accommodation": with_duplicates(line_items),
    }

    def random_payload():
        values = {
            "string": [*names, *phones, 5, True, ["a"]],
            "int": [1, 2, 3, -4, None, 2**31, 2**70, 1.0, 1.5, 1e20, "2", False],
            "date": [
                "2025-06-20",
                "2025-06-02",
                "2024-02-29",
                "2025-02-29",
                "2025-6-1",
                "2025-06-20 ",
                None,
                20250620,
            ],
        }
        fields = {
            c: t
            for spec in MUTABLE_SPECS.values()
            for c, t in spec.columns.items()
            if t in values
        }
        text = json.dumps(
            {c: rng.choice(values[t]) for c, t in fields.items() if rng.random() < 0.85}
        )
        malformed = [
            None,
            "",
            text[:-1],
            text + "}",
            text + " x",
            f"[{text}]",
            "null",
            "{'phone': '1'}",
            "{}",
        ]
        return rng.choice(malformed) if rng.random() < 0.15 else text

    def random_request(request_id):
        entity = rng.choice(
            [
                *OPERATIONAL_SPECS,
                *["accommodation", "client_registration_card"] * 3,
                "Seat",
            ]
        )
        verb = rng.choices(
            ["GET", "POST", "PUT", "DELETE", "put", "PATCH"],
            weights=[15, 30, 38, 15, 1, 1],
        )[0]
        if rng.random() < 0.08:
            entity = rng.choice(["stay_details", "client_stays", "client_reservations"])
            verb = rng.choice(["GET", verb])
        keys = {
            name: or_null(rng.choice([*known_ids[:14], 7001, 7002]), 0.04)
            for name, known_ids in ids.items()
        }
        if entity in ("reservation", "service_accommodation") and rng.random() < 0.8:
            keys |= dict(
                zip(OPERATIONAL_SPECS[entity].key, rng.choice(tables[entity][:12]))
            )
        return make_request(
            request_id,
            verb,
            entity,
            random_payload(),
            hour=rng.randint(0, 40) * 2.5,
            **keys,
        )

    return {
        **tables,
        "api_request": with_duplicates(
            [random_request(n) for n in rng.sample(range(10_000), 1200)]
        ),
    }
