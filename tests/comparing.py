"""Helpers that inspect Spark results and compare them with Python values or DuckDB query results."""

import math
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect the rows of `df` as tuples, preserving order."""
    return [tuple(row) for row in df.collect()]


def assert_rows_equal(df: DataFrame, expected: list[tuple]) -> None:
    """Assert that `df` has exactly the `expected` rows, including duplicates, in any order."""
    assert Counter(collect_rows(df)) == Counter(expected)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan of `df` as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def snapshot_files(directory: str) -> dict[Path, bytes]:
    """Read every file under `directory`, so a test can detect whether a job changed any."""
    return {
        path: path.read_bytes() for path in Path(directory).rglob("*") if path.is_file()
    }


def great_circle_km(start: tuple[float, float], end: tuple[float, float]) -> float:
    """Compute the great-circle distance from the chord length rather than the haversine formula."""

    def to_unit_vector(latitude: float, longitude: float) -> tuple[float, float, float]:
        lat_rad = math.radians(latitude)
        lon_rad = math.radians(longitude)
        return (
            math.cos(lat_rad) * math.cos(lon_rad),
            math.cos(lat_rad) * math.sin(lon_rad),
            math.sin(lat_rad),
        )

    return (
        2
        * 6371
        * math.asin(min(1, math.dist(to_unit_vector(*start), to_unit_vector(*end)) / 2))
    )


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run `query` in DuckDB with the input tables in `data_dir` registered as views."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(file_pattern)).create_view(path.stem)
        return connection.sql(query).to_arrow_table()


def fetch_sql_rows(query: str, data_dir: str) -> list[tuple]:
    """Return the result of `run_sql` as a list of tuples."""
    return [tuple(row.values()) for row in run_sql(query, data_dir).to_pylist()]


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that `df` and `query` have the same schema and rows (any row order, doubles within 1e-9)."""
    expected = run_sql(query, data_dir)
    expected_schema = from_arrow_schema(expected.schema, prefer_timestamp_ntz=True)
    assert df.schema.simpleString() == expected_schema.simpleString()
    actual_rows = _sorted_rows(df.toArrow())
    expected_rows = _sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        exact_values = [
            repr(value) if not isinstance(value, float) else "" for value in row
        ]
        return exact_values, [
            value for value in row if isinstance(value, float) and value == value
        ]

    return sorted((tuple(row.values()) for row in table.to_pylist()), key=sort_key)


def _values_equal(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected
