"""Helpers for comparing an entry point's result with its DuckDB reference SQL."""

import importlib
import importlib.util
from collections import Counter
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from voucherflow.catalog import ENTRY_POINTS
from voucherflow.sources.schemas import SCHEMAS


def get_reference_sql(entry_point: Callable) -> str | None:
    module_name = f"{entry_point.__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(
        importlib.import_module(module_name), entry_point.__name__.upper(), None
    )


ENTRY_POINTS_WITH_SQL = [
    name for name, entry_point in ENTRY_POINTS.items() if get_reference_sql(entry_point)
]


def submit_selected_tests(
    request: pytest.FixtureRequest, check: Callable
) -> dict[pytest.Item, Future]:
    """Call ``check`` with the parameters of each selected test that uses the calling fixture.

    On small tables, single-threaded query planning dominates runtime, so checks run concurrently.
    """
    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    with ThreadPoolExecutor(max_workers=6) as pool:
        return {test: pool.submit(check, **test.callspec.params) for test in tests}


def run_sql(sql: str, source_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(source_dir, f"{table}.parquet")
            if path.exists():
                file_pattern = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {table} AS SELECT * FROM '{file_pattern}'"
                )
        return pa.table(connection.sql(sql))


def assert_matches_sql(result_df: DataFrame, sql: str, source_dir: str) -> int:
    """Assert that the schema and rows match the SQL, ignoring row order. Return the row count."""
    actual = result_df.toArrow()
    assert_same_table(actual, run_sql(sql, source_dir))
    return actual.num_rows


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    assert _column_types(actual) == _column_types(expected)
    actual_rows = _rows(actual)
    expected_rows = _rows(expected)
    extra = actual_rows - expected_rows
    missing = expected_rows - actual_rows
    assert not extra and not missing, (
        f"{extra.total()} extra rows, such as {sorted(extra, key=repr)[:3]}; "
        f"{missing.total()} missing rows, such as {sorted(missing, key=repr)[:3]}"
    )


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    def format_type(data_type: pa.DataType) -> str:
        if pa.types.is_list(data_type):
            return f"list of {format_type(data_type.value_type)}"
        return (
            "instant"
            if pa.types.is_timestamp(data_type) and data_type.tz
            else str(data_type)
        )

    return [(field.name, format_type(field.type)) for field in table.schema]


def _rows(table: pa.Table) -> Counter:
    def normalize(value):
        if isinstance(value, float):
            return f"{value:.12g}"
        return tuple(value) if isinstance(value, list) else value

    return Counter(
        zip(*[map(normalize, column.to_pylist()) for column in table.columns])
    )
