"""Writing small tables for a test."""

from __future__ import annotations

import re
from collections.abc import Iterable
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from prorrata.sources.schemas import TABLE_SCHEMAS

# Each column type with its Arrow type and how a value given as text is read.
TYPE_MAPPING = {
    "bigint": (pa.int64(), int),
    "int": (pa.int32(), int),
    "string": (pa.string(), str),
    "date": (pa.date32(), date.fromisoformat),
    "timestamp_ntz": (pa.timestamp("us"), datetime.fromisoformat),
    "decimal(5,2)": (pa.decimal128(5, 2), Decimal),
    "decimal(12,4)": (pa.decimal128(12, 4), Decimal),
    "decimal(18,2)": (pa.decimal128(18, 2), Decimal),
}


def write_tables(folder: Path, **tables: Iterable[tuple]) -> str:
    """Write all tables; those not given are empty, and rows may leave off their last nulls."""
    assert tables.keys() <= TABLE_SCHEMAS.keys()
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        rows = list(tables.get(name, ()))
        columns = {}
        for place, (column, kind) in enumerate(
            re.findall(r"(\w+) (\w+(?:\(.*?\))?)", schema)
        ):
            arrow_type, read = TYPE_MAPPING[kind]
            values = (row[place] if place < len(row) else None for row in rows)
            typed = [None if value is None else read(str(value)) for value in values]
            columns[column] = pa.array(typed, arrow_type)
        pq.write_table(pa.table(columns), folder / f"{name}.parquet")
    return str(folder)


def make_staged_lines(
    lines: Iterable[str], *extra: object, file: str = "f", start: int = 1
) -> list:
    """The rows that stage one delimited file: a header, then `lines`."""
    numbered = enumerate(["header", *lines])
    return [(start + n, file, n + 1, *extra, line) for n, line in numbered]
