"""Compare entry point results with their reference SQL on sample and edge-case tables."""

import pytest

from tests.comparison import (
    ENTRY_POINTS_WITH_SQL,
    assert_matches_sql,
    submit_selected_tests,
    get_reference_sql,
)
from voucherflow.catalog import ENTRY_POINTS


@pytest.fixture(scope="module")
def comparisons(request, spark, awkward_tables, sample_tables):
    def compare(name: str, tables: str) -> int:
        source_dir = awkward_tables if tables == "awkward" else sample_tables(tables)
        entry_point = ENTRY_POINTS[name]
        return assert_matches_sql(
            entry_point(spark, source_dir), get_reference_sql(entry_point), source_dir
        )

    return submit_selected_tests(request, compare)


@pytest.mark.parametrize("tables", ["awkward", "sf0.01"])
@pytest.mark.parametrize("name", ENTRY_POINTS_WITH_SQL)
def test_result_matches_sql(comparisons, request, name, tables):
    n_rows = comparisons[request.node].result()
    assert n_rows > 0
