"""Single-machine reference implementations of the calculations that have no SQL reference query."""

import json
import re
from collections import Counter, defaultdict
from collections.abc import Iterable
from datetime import date, timedelta

import numpy as np

from bunkflow.sources.schemas import TableSpec


def components(edges: Iterable[tuple[int, int]]) -> list[tuple[int, int, int]]:
    """Return each node with the minimum node ID and size of its connected component, ignoring self-loops."""
    neighbours = defaultdict(set)
    for a, b in edges:
        if a != b:
            neighbours[a].add(b)
            neighbours[b].add(a)
    rows, visited = [], set()
    for min_node in sorted(neighbours):
        if min_node in visited:
            continue
        component, frontier = set(), {min_node}
        while frontier:
            component |= frontier
            frontier = set().union(*(neighbours[node] for node in frontier)) - component
        visited |= component
        rows += [(node, min_node, len(component)) for node in component]
    return rows


def page_rank(
    nodes: list[int], edges: Iterable[tuple[int, int, int]], damping: float = 0.85
) -> dict[int, float]:
    """Compute exact PageRank scores by solving the linear system."""
    if not nodes:
        return {}
    n_nodes = len(nodes)
    index = {node: i for i, node in enumerate(nodes)}
    weights = np.zeros((n_nodes, n_nodes))
    for src, dst, weight in edges:
        weights[index[dst], index[src]] += weight
    weights[:, weights.sum(axis=0) == 0] = 1
    teleport = np.full(n_nodes, (1 - damping) / n_nodes)
    return dict(
        zip(
            nodes,
            np.linalg.solve(
                np.eye(n_nodes) - damping * weights / weights.sum(axis=0), teleport
            ),
        )
    )


def assign_seats(stays: Iterable[tuple], seats: Iterable[tuple]) -> list[tuple]:
    available_from = defaultdict(dict)
    for seat_id, room_id in seats:
        available_from[room_id][seat_id] = date.min
    eligible_stays = [
        (start, n, room, end)
        for n, _, room, start, end in stays
        if room is not None and start and end
    ]
    rows = []
    for start, stay_id, room_id, end in sorted(eligible_stays):
        if end > start:
            seat_id = min(
                (
                    seat
                    for seat, since in available_from[room_id].items()
                    if since <= start
                ),
                default=None,
            )
            if seat_id is not None:
                available_from[room_id][seat_id] = end
            rows.append((stay_id, room_id, seat_id))
    return rows


def parse_ordered_requests(
    log: list[dict], entity: str
) -> list[tuple[dict, dict | None]]:
    """Return an entity's deduplicated requests in send order, each with its parsed JSON object payload or None."""
    deduplicated = {
        (req["sent_at"], req["request_id"]): req
        for req in log
        if req["entity"] == entity
    }
    return [
        (req, _parse_json_object(req["payload"]))
        for _, req in sorted(deduplicated.items())
    ]


def replay_table(spec: TableSpec, rows: list[dict], log: list[dict]) -> Counter:
    """Return the table's rows after replaying the request log sequentially."""
    return replay_requests(spec, rows, log)[0]


def replay_requests(
    spec: TableSpec, rows: list[dict], log: list[dict]
) -> tuple[Counter, Counter]:
    """Replay the request log and return the final table rows and the responses to GET requests."""
    rows_by_key = defaultdict(list)
    responses = Counter()
    for row in rows:
        rows_by_key[tuple(row[column] for column in spec.key)].append(dict(row))
    for req, body in parse_ordered_requests(log, spec.name):
        key = tuple(req[spec.shared_name(column)] for column in spec.key)
        if None in key:
            continue
        if req["verb"] == "GET":
            responses.update(
                (req["request_id"], *row.values()) for row in rows_by_key[key]
            )
        elif req["verb"] == "DELETE":
            rows_by_key[key] = []
        elif body is not None:
            new_row = {
                c: req.get(spec.shared_name(c), cast_value(body.get(c), t))
                for c, t in spec.columns.items()
            }
            if req["verb"] == "POST" and not (spec.has_id and rows_by_key[key]):
                rows_by_key[key].append(new_row)
            elif req["verb"] == "PUT" and spec.editable:
                for row in rows_by_key[key]:
                    _apply_update(row, spec.editable, body, new_row[spec.editable])
    return (
        Counter(
            tuple(row.values()) for key_rows in rows_by_key.values() for row in key_rows
        ),
        responses,
    )


def replay_reservations(reservations: list[dict], log: list[dict]) -> list[tuple]:
    """Replay the request log sequentially and return every booking with its cancellation timestamp, if any."""
    bookings = [{**row, "cancelled_at": None} for row in reservations]
    for req, body in parse_ordered_requests(log, "reservation"):
        key = {column: req[column] for column in ("client_id", "seat_id")}
        if req["verb"] == "POST" and body is not None and None not in key.values():
            dates = {
                column: cast_value(body.get(column), "date")
                for column in ("start_date", "end_date")
            }
            bookings.append({**key, **dates, "cancelled_at": None})
        for booking in bookings:
            if key.items() <= booking.items() and not booking["cancelled_at"]:
                if req["verb"] == "DELETE":
                    booking["cancelled_at"] = req["sent_at"]
                elif req["verb"] == "PUT" and body is not None:
                    _apply_update(booking, "start_date", body, None)
    return [tuple(booking.values()) for booking in bookings]


def _apply_update(row: dict, column: str, body: dict, value) -> None:
    if column == "start_date":
        if column in body and row[column]:
            row[column] -= timedelta(days=1)
    elif value is not None or (column in body and body[column] is None):
        row[column] = value


def _parse_json_object(payload: str | None) -> dict | None:
    try:
        body = json.loads(payload or "")
    except ValueError:
        return None
    return body if isinstance(body, dict) else None


def cast_value(value, data_type: str):
    if data_type == "int" and type(value) is int and -(2**31) <= value < 2**31:
        return value
    if data_type == "string" and isinstance(value, str):
        return value
    if (
        data_type == "date"
        and isinstance(value, str)
        and re.fullmatch(r"\d{4}-\d\d-\d\d", value)
    ):
        try:
            return date.fromisoformat(value)
        except ValueError:
            return None
    return None
