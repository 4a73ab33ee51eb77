"""Inspect a job's physical plans, including those upstream of a checkpoint or stored table."""

import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.classic.dataframe import DataFrame

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


def get_executed_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


def assert_scalable(rows: DataFrame, forbidden: tuple[str, ...] = ()) -> None:
    plan = get_executed_plan(rows)
    assert [
        operator for operator in UNSCALABLE_OPERATORS + forbidden if operator in plan
    ] == []


def max_partition_fraction(rows: DataFrame) -> float:
    """Return the fraction of `rows` in the largest partition of the final stage."""
    partition_sizes = Counter(
        row[-1] for row in rows.select("*", spark_partition_id()).collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def find_table_scans(table_name: str, plans: list[str]) -> list[str]:
    """Return the FileScan lines in `plans` that read the given source table."""
    return re.findall(rf"FileScan .*/{table_name}\.parquet.*", "\n".join(plans))


def find_partitions_for_files(files: Iterable, table_name: str) -> set[int]:
    """Return the IDs of the stored table's partitions that contain any of `files`."""
    listing = "\n".join(map(str, files))
    return set(map(int, re.findall(rf"/{table_name}/[^/]+/part=(\d+)/", listing)))


@contextmanager
def watched_plans(inspect: Callable[[DataFrame], None]) -> Iterator[None]:
    """Call `inspect` with each DataFrame that is about to be checkpointed, written or fetched."""

    def wrap_action(action: Callable) -> Callable:
        def wrapper(df_or_writer, *args, **kwargs):
            inspect(
                df_or_writer
                if isinstance(df_or_writer, DataFrame)
                else df_or_writer._df
            )
            return action(df_or_writer, *args, **kwargs)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        for name in ("checkpoint", "collect", "count", "isEmpty", "toArrow"):
            patch.setattr(DataFrame, name, wrap_action(getattr(DataFrame, name)))
        patch.setattr(DataFrameWriter, "parquet", wrap_action(DataFrameWriter.parquet))
        yield
