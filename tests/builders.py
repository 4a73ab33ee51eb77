"""Builders for small source tables. Tests only need to specify the fields they exercise."""

import itertools
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from wagebasket import codes
from wagebasket.sources.schemas import SCHEMAS

_ids = itertools.count(1_000_000)


def to_decimal(value) -> Decimal | None:
    return None if value is None else Decimal(str(value))


def quote(category, when, value, region=None, **fields) -> dict:
    """Build a price row. `when` is a timestamp, or a year (interpreted as 1 June of that year)."""
    start = datetime(when, 6, 1) if isinstance(when, int) else when
    return {
        "id": next(_ids),
        "date_from": start,
        "date_to": start,
        "category_code": category,
        "region_code": region,
        "value": to_decimal(value),
        "loaded_at": start or datetime(2010, 1, 1),
    } | fields


def wage(industry, year, value, **fields) -> dict:
    """Build a payroll row for a full-time wage. `fields` overrides the defaults."""
    return {
        "id": next(_ids),
        "payroll_year": year,
        "payroll_quarter": 1,
        "industry_branch_code": industry,
        "value_type_code": codes.GROSS_WAGE,
        "calculation_code": codes.FULL_TIME_EQUIVALENT,
        "unit_code": codes.CURRENCY,
        "value": to_decimal(value),
        "loaded_at": datetime(2010, 1, 1),
    } | fields


def headcount(industry, year, value) -> dict:
    overrides = {
        "value_type_code": codes.HEADCOUNT,
        "unit_code": codes.THOUSAND_PERSONS,
    }
    return wage(industry, year, value, **overrides)


def make_revision(revision_id, revised_quote: dict, day, withdrawn=False) -> dict:
    """Build a revision that updates a quote to `revised_quote` on the given day of January 2020."""
    return revised_quote | {
        "revision_id": revision_id,
        "price_id": revised_quote["id"],
        "revised_at": datetime(2020, 1, day),
        "withdrawn": withdrawn,
    }


def code_list(*code_values) -> list[dict]:
    return [{"code": code, "name": f"Name {code}"} for code in code_values]


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[name]))


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows), SCHEMAS[name])


def append_source_file(folder: Path, name: str, rows: list[dict]) -> None:
    """Append `rows` to a source table as a single Parquet file."""
    table_dir = Path(folder, f"{name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    # Write to a hidden file and rename it so that a running stream never reads a partial file.
    temp_path = table_dir / ".incoming"
    pq.write_table(make_arrow_table(name, rows), temp_path)
    temp_path.rename(table_dir / f"part-{next(_ids)}.parquet")


def write_sources(folder: Path, **tables: list[dict]) -> str:
    """Write all source tables to `folder` and return its path. Omitted tables are written empty."""
    for name in SCHEMAS:
        append_source_file(folder, name, tables.get(name, []))
    return str(folder)


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, preserving order and converting decimals to floats."""
    return [
        tuple(float(field) if isinstance(field, Decimal) else field for field in row)
        for row in df.collect()
    ]


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Return the result of `collect_rows` in ascending order, nulls first."""
    return sorted(
        collect_rows(df), key=lambda row: [(field is not None, field) for field in row]
    )
