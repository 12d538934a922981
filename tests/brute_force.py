"""Brute-force reference implementations of the library's logic in plain Python."""

from __future__ import annotations

import csv
import datetime as dt
import io
import json
import math
import re
from collections.abc import Iterator
from fractions import Fraction

import pyarrow.parquet as pq

from kerbline.schemas import VIOLATION_CELLS

csv.field_size_limit(2**30)

NUMBER_PATTERN = re.compile(r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *")


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read a table's rows, sorted by its first column."""
    arrow_table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return arrow_table.sort_by(arrow_table.column_names[0]).to_pylist()


def parse_number(value) -> float:
    return float(value) if NUMBER_PATTERN.fullmatch(str(value)) else 0.0


def position(record: dict) -> tuple[float, float]:
    return parse_number(record.get("longitude")), parse_number(record.get("latitude"))


def ring_edges(rings: list) -> Iterator[tuple]:
    for ring in rings or []:
        yield from zip(ring, ring[1:] + ring[:1])


def contains(rings: list, x: float, y: float) -> bool:
    """Run an even-odd point-in-polygon test in exact arithmetic, excluding the boundary."""
    inside = False
    for start, end in ring_edges(rings):
        if min(start[1], end[1]) <= y <= max(start[1], end[1]):
            x1, y1, x2, y2 = map(Fraction, (*start, *end))
            if y1 == y2:
                if min(x1, x2) <= x <= max(x1, x2):
                    return False
                continue
            crossing_x = x1 + (x2 - x1) * (Fraction(y) - y1) / (y2 - y1)
            if crossing_x == x:
                return False
            inside ^= crossing_x > x and y < max(y1, y2)
    return inside


def find_containing_polygon(named_rings: list[tuple], x: float, y: float) -> int | None:
    matching_indices = (
        i for i, (_, rings) in enumerate(named_rings) if contains(rings, x, y)
    )
    return next(matching_indices, None) if x and y else None


class Layer:
    """Named polygons with a bounding-box prefilter to speed up labelling whole tables."""

    def __init__(self, named_rings: list[tuple]):
        self.boxed = []
        for name, rings in named_rings:
            if rings:
                xs, ys = zip(*(vertex for ring in rings for vertex in ring))
                self.boxed.append((name, rings, min(xs), max(xs), min(ys), max(ys)))

    def name_at(self, x: float, y: float) -> str | None:
        for name, rings, west, east, south, north in self.boxed:
            if (
                x
                and y
                and west < x < east
                and south < y < north
                and contains(rings, x, y)
            ):
                return name
        return None


def great_circle_metres(a: tuple, b: tuple) -> float:
    """Return the great-circle distance between (longitude, latitude) points via chord length."""

    def to_unit_vector(point: tuple) -> tuple:
        lon, lat = map(math.radians, point)
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    return (
        2
        * 6_371_000
        * math.asin(min(1, math.dist(to_unit_vector(a), to_unit_vector(b)) / 2))
    )


def csv_dicts(body: str) -> list[dict]:
    return list(csv.DictReader(io.StringIO(body.lstrip("\r\n"), newline="")))


def _parse_us_timestamp(text: str) -> dt.datetime:
    return dt.datetime.strptime(text, "%m/%d/%Y %I:%M:%S %p")


def read_crash_files(files: list[dict]) -> tuple[list[dict], list[tuple]]:
    """Return the typed records from valid files, along with all validation errors."""
    strict_parsers = {
        "crash_date": _parse_us_timestamp,
        "date_police_notified": _parse_us_timestamp,
        "posted_speed_limit": int,
    }
    records, errors = [], []
    for file in files:
        for record_no, fields in enumerate(csv_dicts(file["body"])):
            if fields.pop(None, None) is not None:
                errors.append((file["file_id"], record_no, "surplus_fields", ""))
            record = {name.lower(): text for name, text in fields.items()}
            for name in strict_parsers.keys() & record.keys():
                try:
                    record[name] = strict_parsers[name](record[name] or "")
                except ValueError:
                    errors.append(
                        (file["file_id"], record_no, name, record[name] or "")
                    )
            records.append(
                record | {"file_id": file["file_id"], "record_no": record_no}
            )
    rejected_file_ids = {error[0] for error in errors}
    return [
        record for record in records if record["file_id"] not in rejected_file_ids
    ], errors


def json_text(value) -> str | None:
    if value is None or isinstance(value, str):
        return value
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False)


def json_items(body: str, member: str | None = None) -> list | None:
    """Return the JSON array at the top level or under `member`, or None if there is none."""
    try:
        items = json.loads(body)[member] if member else json.loads(body)
    except (ValueError, LookupError, TypeError):
        return None
    return items if isinstance(items, list) else None


def read_violation_files(files: list[dict]) -> tuple[list[dict], list[tuple]]:
    """Return the entries from valid files as dicts, along with all validation errors."""
    entries, errors = [], []
    for file in files:
        data = json_items(file["body"], "data")
        if data is None:
            errors.append((file["file_id"], None, "unreadable"))
        for entry_no, cells in enumerate(data or []):
            entry = dict.fromkeys(VIOLATION_CELLS) | {"file_id": file["file_id"]}
            entry |= dict(
                zip(VIOLATION_CELLS, map(json_text, cells)), entry_no=entry_no
            )
            if entry["row_id"] is None:
                errors.append((file["file_id"], entry_no, "row_id"))
            try:
                text = entry["violation_date"] or ""
                entry["violation_date"] = dt.datetime.strptime(
                    text, "%Y-%m-%dT%H:%M:%S"
                )
            except ValueError:
                errors.append((file["file_id"], entry_no, "violation_date"))
            entries.append(entry)
    rejected_file_ids = {error[0] for error in errors}
    return [
        entry for entry in entries if entry["file_id"] not in rejected_file_ids
    ], errors


def deduplicate_by_row_id(entries: list[dict]) -> list[dict]:
    first_by_row_id = {}
    for entry in entries:
        first_by_row_id.setdefault(entry["row_id"], entry)
    return list(first_by_row_id.values())


def select_fields(records: list[dict], field_names: list[str]) -> list[tuple]:
    return [tuple(record.get(name) for name in field_names) for record in records]
