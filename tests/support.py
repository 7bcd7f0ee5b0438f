"""Test helpers for building small tables and comparing results with each other or DuckDB."""

import csv
import io
import json
import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, datetime
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hazeworks import schemas
from hazeworks.schemas import Table

INPUT_TABLES = (
    schemas.LOCATION_PAGES,
    schemas.SENSOR_PAGES,
    schemas.MEASUREMENT_PAGES,
    schemas.LOCATIONS_RAW,
    schemas.MEASUREMENTS_RAW,
    schemas.PROCESSED_FILES,
    schemas.LOCATIONS,
    schemas.MEASUREMENTS,
    schemas.MEASUREMENT_BATCHES,
    schemas.STATE_RULES,
    schemas.GAZETTEER,
    schemas.POLLUTANTS,
)


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def to_arrow_table(table: Table, records: Iterable[Mapping]) -> pa.Table:
    """Convert dicts to an Arrow table with the table's schema. Missing columns are null."""
    return pa.Table.from_pylist(
        list(records), to_arrow_schema(StructType.fromDDL(table.ddl))
    )


def frame(spark: SparkSession, table: Table, records: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(table, records), table.ddl)


def write_records(path: Path, table: Table, records: Iterable[Mapping]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(to_arrow_table(table, records), path)


def write_data_folder(folder: Path, records: Mapping[str, Iterable[Mapping]]) -> str:
    """Write all input tables as Parquet and return the folder. Tables without records are empty."""
    for table in INPUT_TABLES:
        write_records(
            folder / f"{table.name}.parquet", table, records.get(table.name, [])
        )
    return str(folder)


def tuples(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in DataFrame order, with time-zone-aware timestamps in UTC."""
    selected_df = rows.select(*columns) if columns else rows
    return [tuple(row.values()) for row in selected_df.toArrow().to_pylist()]


def sorted_tuples(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in ascending order, nulls first."""
    return sorted(
        tuples(rows, *columns), key=lambda row: [(v is not None, v) for v in row]
    )


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in INPUT_TABLES:
            path = f"{data_dir}/{table.name}.parquet"
            connection.execute(
                f"CREATE VIEW {table.name} AS SELECT * FROM read_parquet('{path}')"
            )
        return pa.table(connection.sql(statement))


def _normalize_for_comparison(rows: DataFrame | pa.Table) -> pa.Table:
    """Sort rows deterministically and drop time zones, which DuckDB results do not include."""
    table = rows.toArrow() if isinstance(rows, DataFrame) else rows
    columns = {
        name: (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for name, column in zip(table.column_names, table.columns)
    }
    exact_keys = {
        name: c for name, c in columns.items() if not pa.types.is_floating(c.type)
    }
    # Bucket doubles for sorting. The 1/pi offset keeps boundaries away from common short decimals.
    bucketed_keys = {
        name: pc.floor(pc.add(pc.multiply(column, 1e5), 1 / math.pi))
        for name, column in columns.items()
        if name not in exact_keys
    }
    tiebreakers = {f"{name} itself": columns[name] for name in bucketed_keys}
    sort_keys = pa.table({**exact_keys, **bucketed_keys, **tiebreakers})
    indices = pc.sort_indices(
        sort_keys, [(name, "ascending") for name in sort_keys.column_names]
    )
    return pa.table(columns).take(indices)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order.

    Doubles are compared with a tolerance because summation order affects their values.
    """
    actual = _normalize_for_comparison(actual)
    expected = _normalize_for_comparison(expected)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        if actual[name].equals(expected[name]):
            continue
        for index, (actual_value, expected_value) in enumerate(
            zip(actual[name].to_pylist(), expected[name].to_pylist())
        ):
            assert actual_value == expected_value or _is_close(
                actual_value, expected_value
            ), (
                f"{name} differs:\n{actual.slice(index, 1).to_pylist()}\n"
                f"{expected.slice(index, 1).to_pylist()}"
            )


def _is_close(actual: object, expected: object) -> bool:
    if not (isinstance(actual, float) and isinstance(expected, float)):
        return False
    both_nan = math.isnan(actual) and math.isnan(expected)
    return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)


def physical_plan(rows: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        rows.explain("formatted")
    return stdout.getvalue()


def get_file_mtimes(folder: Path | str, suffix: str = "") -> dict[Path, int]:
    """Return the modification time of each non-hidden file under a folder, recursively."""
    paths = sorted(Path(folder).rglob(f"[!._]*{suffix}"))
    return {path: path.stat().st_mtime_ns for path in paths if path.is_file()}


def read_csv_records(folder: Path | str) -> list[dict]:
    """Read records from a folder of CSV files with Python's csv module, in file order."""
    contents = (path.read_bytes().decode() for path in get_file_mtimes(folder, ".csv"))
    return [
        record
        for text in contents
        for record in csv.DictReader(io.StringIO(text, newline=""))
    ]


def read_json_records(folder: Path | str) -> list[dict]:
    contents = (path.read_bytes() for path in get_file_mtimes(folder))
    return [json.loads(line) for text in contents for line in text.splitlines()]


class Stopped(Exception):
    """Raised to simulate a killed job."""


@contextmanager
def stopped_at(owner: object, name: str, call: int = 1) -> Iterator[None]:
    """Patch a function to raise Stopped on the given call and assert that the block fails."""
    original = getattr(owner, name)
    call_counter = count(1)

    def inject_failure(*args, **kwargs):
        if next(call_counter) == call:
            raise Stopped("Stopped")
        return original(*args, **kwargs)

    with patch.object(owner, name, inject_failure), pytest.raises(
        Exception, match="Stopped"
    ):
        yield
