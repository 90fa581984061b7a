"""Helpers for building small tables and comparing results."""

import json
import math
from collections.abc import Callable, Iterable, Sequence
from datetime import UTC, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from gaugehouse.schemas import TableSpec
from gaugehouse.sources.warehouse import Warehouse

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
    "decimal(5,2)": pa.decimal128(5, 2),
    "decimal(9,2)": pa.decimal128(9, 2),
    "decimal(12,8)": pa.decimal128(12, 8),
}


def at(text: str) -> datetime:
    """Parse a string such as `01-24 12:30` as a UTC timestamp in 2024."""
    return datetime.fromisoformat(f"2024-{text}").replace(tzinfo=UTC)


def write_table(
    data_dir: Path | str, spec: TableSpec, records: Iterable[Sequence]
) -> None:
    """Write a Parquet source table. Short rows are padded with nulls; timestamps and decimals may be strings."""
    schema = pa.schema(
        (name, _ARROW_TYPES[dtype])
        for name, dtype in spec.columns.items()
        if name != spec.partition
    )

    def coerce(value, dtype: pa.DataType):
        if value is not None and pa.types.is_decimal(dtype):
            return round(Decimal(str(value)), dtype.scale)
        return (
            at(value)
            if isinstance(value, str) and pa.types.is_timestamp(dtype)
            else value
        )

    records = [
        {field.name: coerce(value, field.type) for field, value in zip(schema, row)}
        for row in records
    ]
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(records, schema), f"{data_dir}/{spec.name}.parquet"
    )


def station_body(station_id, name="Somewhere", zone="UTC", coordinates=(10, 50)) -> str:
    properties = {"stationIdentifier": station_id, "name": name, "timeZone": zone}
    return json.dumps(
        {"properties": properties, "geometry": {"coordinates": coordinates}}
    )


def feature(
    instant: str | datetime, temperature=None, wind_speed=None, humidity=None
) -> dict:
    values = {
        "temperature": temperature,
        "windSpeed": wind_speed,
        "relativeHumidity": humidity,
    }
    timestamp = (at(instant) if isinstance(instant, str) else instant).isoformat()
    return {
        "properties": {"timestamp": timestamp}
        | {name: {"value": value} for name, value in values.items()}
    }


def collection_body(*features, **extra_fields) -> str:
    return json.dumps({"features": features, **extra_fields})


def run(job: Callable[..., DataFrame], warehouse: Warehouse, **options) -> DataFrame:
    """Run a job that reads from and writes to the given warehouse."""
    return job(
        warehouse.spark, warehouse.data_dir, output_dir=warehouse.output_dir, **options
    )


def rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the given columns (default: all) as tuples, sorted by non-nested columns with floats as the last keys."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    table = table.select(columns) if columns else table
    sortable = [field for field in table.schema if not pa.types.is_nested(field.type)]
    sort_keys = [
        (field.name, "ascending")
        for field in sorted(sortable, key=lambda f: pa.types.is_floating(f.type))
    ]
    return list(
        zip(*(column.to_pylist() for column in table.sort_by(sort_keys).columns))
    )


def run_duckdb_query(sql: str, data_dir: Path | str) -> pa.Table:
    """Run a SQL query in DuckDB against the Parquet tables in `data_dir`."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            conn.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{path}')")
        return pa.table(conn.sql(sql))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both results have the same columns and rows, allowing a small tolerance for floats."""
    actual, expected = (
        r.toArrow() if isinstance(r, DataFrame) else r for r in (actual, expected)
    )
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} != {expected.column_names}"
    for row, expected_row in zip(rows(actual), rows(expected)):
        assert row == expected_row or all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows != {expected.num_rows} rows"


def _values_match(a, b) -> bool:
    return (
        math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-9)
        if isinstance(a, float) and isinstance(b, float)
        else a == b
    )
