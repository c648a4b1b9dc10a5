"""Build small table folders for tests: one Parquet file per table, rows in the given order."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq

from flightfold import schemas

_ARROW = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "timestamp": pa.timestamp("us", tz="UTC"),
}


def arrow_schema(struct) -> pa.Schema:
    return pa.schema([pa.field(f.name, _ARROW[f.dataType.simpleString()]) for f in struct.fields])


def write_table(folder: str, name: str, rows: list[dict]) -> None:
    schema = arrow_schema(schemas.TABLE_SCHEMAS[name])
    cols = {f.name: [r.get(f.name) for r in rows] for f in schema}
    pq.write_table(pa.table(cols, schema=schema), os.path.join(folder, f"{name}.parquet"))


def utc(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)


def csv_rows(text: str) -> list[dict]:
    """Rows of a small CSV block; empty cells are None; the 'note' column is dropped."""
    lines = [line for line in text.strip().splitlines()]
    header = lines[0].split(",")
    out = []
    for line in lines[1:]:
        cells = line.split(",", len(header) - 1)
        row = {h: (c if c != "" else None) for h, c in zip(header, cells)}
        row.pop("note", None)
        out.append(row)
    return out
