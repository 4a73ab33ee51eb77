"""Helpers for comparing a job's output with its DuckDB reference query."""

import importlib
import importlib.util
from collections.abc import Callable
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wagebasket.sources.schemas import SCHEMAS

SORTED_JOBS = {
    "gdp_growth_ratios",
    "price_list",
    "price_wage_gap",
    "ten_slowest_growing_foods",
    "wage_declines",
    "wage_league_table",
}


def get_reference_sql(job: Callable) -> str | None:
    """Return the constant named after `job` in its companion `_sql` module, or None if missing."""
    module = f"{job.__module__}_sql"
    if importlib.util.find_spec(module) is None:
        return None
    return getattr(importlib.import_module(module), job.__name__.upper(), None)


def run_sql(query: str, source_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(source_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(name)
        return connection.sql(query).to_arrow_table()


def assert_same_rows(
    result: DataFrame, expected: pa.Table, ordered: bool = False
) -> None:
    """Assert that column names, types and rows match, with a tolerance for floating-point values."""
    actual = result.toArrow()
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows

    float_cols = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    if not ordered:
        sort_cols = sorted(actual.column_names, key=lambda name: name in float_cols)
        sort_keys = [(name, "ascending") for name in sort_cols]
        actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if name in float_cols:
            assert actual_col.is_null().equals(expected_col.is_null()), name
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-12, atol=1e-10, err_msg=name
            )
        elif not actual_col.equals(expected_col):
            assert actual_col.to_pylist() == expected_col.to_pylist(), name


def assert_matches_sql(job: Callable, result: DataFrame, source_dir: str) -> int:
    """Assert that `result` matches the reference query for `job` and return the row count."""
    expected = run_sql(get_reference_sql(job), source_dir)
    assert_same_rows(result, expected, ordered=job.__name__ in SORTED_JOBS)
    return expected.num_rows
