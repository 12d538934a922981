"""Builders for small test DataFrames and files. All data is synthetic."""

from __future__ import annotations

import csv
import datetime as dt
import io
import json
import struct
from collections.abc import Iterable, Sequence
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kerbline.schemas import CRASH_FIELDS, VIOLATION_CELLS

LOAD_DATE = dt.date(2024, 6, 1)

_COLUMN_TYPES = {
    "crash_seq": "bigint",
    "entry_seq": "bigint",
    "load_date": "date",
    "crash_date": "timestamp_ntz",
    "date_police_notified": "timestamp_ntz",
    "violation_date": "timestamp_ntz",
    "posted_speed_limit": "bigint",
}

parse_timestamp = dt.datetime.fromisoformat
day = dt.date.fromisoformat


def table(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from tuples via Arrow."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def _build_staged_df(
    spark: SparkSession, columns: list[str], rows: Iterable[dict]
) -> DataFrame:
    def cast_value(name: str, value):
        if value is None or name not in _COLUMN_TYPES:
            return value if value is None else str(value)
        return parse_timestamp(value) if isinstance(value, str) else value

    rows_with_defaults = (
        {columns[0]: i, "load_date": LOAD_DATE} | row for i, row in enumerate(rows)
    )
    schema = ", ".join(
        f"{name} {_COLUMN_TYPES.get(name, 'string')}" for name in columns
    )
    return table(
        spark,
        schema,
        (
            [cast_value(name, row.get(name)) for name in columns]
            for row in rows_with_defaults
        ),
    )


def crashes(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    """Build staged crashes, numbered from 0. Omitted fields default to null."""
    return _build_staged_df(spark, ["crash_seq", "load_date", *CRASH_FIELDS], rows)


def violations(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    """Build staged violations, numbered from 0. Omitted fields except `row_id` default to null."""
    rows_with_ids = ({"row_id": f"row-{i}"} | row for i, row in enumerate(rows))
    return _build_staged_df(
        spark, ["entry_seq", "load_date", *VIOLATION_CELLS], rows_with_ids
    )


def coordinates(longitude, latitude) -> dict:
    return {"longitude": longitude, "latitude": latitude}


def box(x0: float, y0: float, x1: float, y1: float) -> list:
    return [[x0, y0], [x1, y0], [x1, y1], [x0, y1], [x0, y0]]


def polygons(spark: SparkSession, named_rings: Iterable[tuple]) -> DataFrame:
    """Build a polygon layer from `(name, rings)` pairs, numbered from 0."""
    schema = "poly_seq bigint, community string, rings array<array<array<double>>>"
    return table(spark, schema, ((i, *pair) for i, pair in enumerate(named_rings)))


TOWN_POLYGONS = [
    ("ALPHA", [box(1, 1, 5, 5), box(2, 2, 3, 3)]),
    ("BETA", [box(5, 1, 9, 5)]),
    ("GAMMA", [box(4, 4, 6, 6)]),
    ("DELTA", [box(10, 1, 11, 2), box(12, 1, 13, 2)]),
    ("EPSILON", [[[1, 7], [5, 7], [5, 11], [3, 9], [1, 11], [1, 7]]]),
    ("ZETA", [box(-1, 12, 1, 14)]),
]


def text_files(
    spark: SparkSession, bodies: Iterable[str], first_id: int = 0
) -> DataFrame:
    rows = (
        (i, LOAD_DATE, f"file-{i}", body) for i, body in enumerate(bodies, first_id)
    )
    return table(
        spark, "file_id bigint, load_date date, file_name string, body string", rows
    )


def write_files(directory: Path, bodies: dict[str, str]) -> None:
    for name, body in bodies.items():
        (directory / name).parent.mkdir(exist_ok=True, parents=True)
        (directory / name).write_bytes(body.encode())


def binary_files(spark: SparkSession, files: dict[str, bytes]) -> DataFrame:
    rows = ((i, *item) for i, item in enumerate(files.items()))
    return table(spark, "file_id bigint, file_name string, file_bytes binary", rows)


def csv_body(records: Sequence[dict]) -> str:
    """Serialize records as CSV, using their upper-cased keys as the header."""
    buffer = io.StringIO()
    csv.writer(buffer).writerows(
        [map(str.upper, records[0]), *(r.values() for r in records)]
    )
    return buffer.getvalue()


def envelope(entries: Iterable[dict]) -> str:
    """Build a violations JSON payload. Omitted fields except `violation_date` default to null."""
    dated_entries = (
        {"violation_date": "2023-01-01T00:00:00"} | entry for entry in entries
    )
    return json.dumps(
        {
            "meta": {},
            "data": [[e.get(c) for c in VIOLATION_CELLS] for e in dated_entries],
        }
    )


def shapefile(
    layer_name: str,
    named_rings: Sequence[tuple],
    encoding: str = "UTF-8",
    name_field: str = "community",
) -> dict[str, bytes]:
    """Build the shp, dbf and cpg files of a polygon layer, keyed by file name."""
    records = b""
    for record_no, (_, rings) in enumerate(named_rings, start=1):
        content = struct.pack("<i", 0)
        if rings is not None:
            offsets = [0, *accumulate(map(len, rings))]
            content = struct.pack(
                f"<i32x2i{len(rings)}i", 5, len(rings), offsets[-1], *offsets[:-1]
            )
            content += b"".join(
                struct.pack("<2d", *vertex) for ring in rings for vertex in ring
            )
        records += struct.pack(">2i", record_no, len(content) // 2) + content
    shp = struct.pack(">i20xi", 9994, 50 + len(records) // 2) + struct.pack(
        "<2i64x", 1000, 5
    )

    dbf = struct.pack("<B3xIHH20x", 3, len(named_rings), 97, 45)
    dbf += struct.pack("11sc4xB15x", b"area_no", b"N", 4)
    dbf += struct.pack("11sc4xB15x", name_field.encode(), b"C", 40) + b"\r"
    dbf += b"".join(
        b"    7" + (name or "").encode(encoding).ljust(40) for name, _ in named_rings
    )
    return {
        f"{layer_name}.shp": shp + records,
        f"{layer_name}.dbf": dbf,
        f"{layer_name}.cpg": encoding.encode(),
    }
