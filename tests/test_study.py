"""Tests for persisting, rerunning and resuming the study."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.awkward_tables import generate_edge_case_tables
from tests.builders import (
    make_arrow_table,
    code_list,
    append_source_file,
    quote,
    wage,
    write_sources,
)
from tests.cross_check import assert_matches_sql
from tests.interruptions import stopped_while_writing
from wagebasket.jobs import find_jobs
from wagebasket.jobs import study as jobs
from wagebasket.jobs.common import cast_decimals_to_double
from wagebasket.sources.schemas import SourceError
from wagebasket.study import MACRO_SOURCES, MART_SOURCES, Study


def count_table_writes(output_dir: Path) -> dict[str, int]:
    return {
        table_dir.name: len(list(table_dir.glob("*/_SUCCESS")))
        for table_dir in output_dir.iterdir()
    }


def test_restart_completes_run_and_rerun_replaces_outputs(spark, awkward_dir, tmp_path):
    with stopped_while_writing("price_wage_gap"):
        jobs.full_study_run(spark, awkward_dir, str(tmp_path))
    assert count_table_writes(tmp_path)["wage_price_mart"] == 1
    assert count_table_writes(tmp_path)["price_wage_gap"] == 0

    for completed_runs in (1, 2):
        summary_df = jobs.full_study_run(spark, awkward_dir, str(tmp_path))
        assert set(count_table_writes(tmp_path).values()) == {completed_runs}
        assert_matches_sql(jobs.full_study_run, summary_df, awkward_dir)
    for row in summary_df.collect():
        stored_df = Study(spark, str(tmp_path)).table(row.output_name).read()
        assert_matches_sql(
            getattr(jobs, row.output_name),
            cast_decimals_to_double(stored_df),
            awkward_dir,
        )


def test_restart_recomputes_all_outputs_when_sources_change(spark, tmp_path):
    source_dir = write_sources(
        tmp_path / "sources", **generate_edge_case_tables(seed=2)
    )
    with stopped_while_writing("macro_mart"):
        jobs.full_study_run(spark, source_dir, str(tmp_path / "study"))
    append_source_file(source_dir, "prices", [quote(1, 2030, 5)])
    append_source_file(source_dir, "payroll", [wage(None, 2030, 5)])

    summary_df = jobs.full_study_run(spark, source_dir, str(tmp_path / "study"))
    assert_matches_sql(jobs.full_study_run, summary_df, source_dir)


@pytest.mark.parametrize("kind", ["table", "view"])
def test_restart_picks_up_in_place_update_to_catalog_source(spark, tmp_path, kind):
    tables = {"payroll": [wage(None, 2010, 100)], "categories": code_list(1)}
    source_dir = write_sources(
        tmp_path / "sources", prices=[quote(1, 2010, 4)], **tables
    )
    spark.sql(f"CREATE DATABASE {kind}_sources LOCATION '{tmp_path}/database'")
    for name in (*MART_SOURCES, *MACRO_SOURCES):
        table_path = f"{source_dir}/{name}.parquet"
        ddl_clauses = {
            "table": f"USING parquet LOCATION '{table_path}'",
            "view": f"AS FROM parquet.`{table_path}`",
        }
        spark.sql(f"CREATE {kind} {kind}_sources.{name} {ddl_clauses[kind]}")
    job_args = (spark, f"catalog:{kind}_sources", str(tmp_path / "study"))
    for _ in range(2):
        with stopped_while_writing("macro_mart"):
            jobs.full_study_run(*job_args)
    assert (
        count_table_writes(tmp_path / "study")["wage_price_mart"]
        == {"table": 1, "view": 2}[kind]
    )

    (prices_file,) = tmp_path.glob("sources/prices.parquet/*")
    pq.write_table(make_arrow_table("prices", [quote(1, 2010, 9)]), prices_file)
    spark.catalog.refreshTable(f"{kind}_sources.prices")
    jobs.full_study_run(*job_args)
    assert (
        Study(spark, job_args[2]).table("wage_price_mart").read().first().avg_price == 9
    )


def test_macro_mart_reuses_stored_wage_price_mart_without_fact_tables(
    spark, awkward_dir, tmp_path
):
    jobs.wage_price_mart(spark, awkward_dir, str(tmp_path / "study"))
    for name in MACRO_SOURCES:
        append_source_file(
            tmp_path / "sources", name, generate_edge_case_tables(seed=1)[name]
        )
    macro_df = jobs.macro_mart(
        spark, str(tmp_path / "sources"), str(tmp_path / "study")
    )
    assert assert_matches_sql(jobs.macro_mart, macro_df, awkward_dir) > 0
    assert count_table_writes(tmp_path / "study") == {
        "wage_price_mart": 1,
        "macro_mart": 1,
    }


def test_missing_source_raises_before_any_write(spark, tmp_path):
    for name in (*MART_SOURCES, "economies"):
        append_source_file(tmp_path / "sources", name, [])
    with pytest.raises(SourceError, match="countries"):
        jobs.full_study_run(spark, str(tmp_path / "sources"), str(tmp_path / "study"))
    assert not (tmp_path / "study").exists()


@pytest.fixture(scope="module")
def stored_marts(spark, awkward_dir, tmp_path_factory):
    marts_dir = tmp_path_factory.mktemp("marts")
    jobs.wage_price_mart(spark, awkward_dir, str(marts_dir))
    jobs.macro_mart(spark, awkward_dir, str(marts_dir))
    return f"marts:{marts_dir}"


@pytest.mark.parametrize(
    "name",
    [
        "wage_declines",
        "purchasing_power",
        "slowest_price_growth",
        "price_wage_gap",
        "gdp_growth_ratios",
        "category_industry_gaps",
        "price_change_contributions",
        "europe_comparison",
    ],
)
def test_job_matches_sql_using_only_stored_marts(
    spark, awkward_dir, stored_marts, name
):
    job = find_jobs()[name]
    assert assert_matches_sql(job, job(spark, stored_marts), awkward_dir) > 0


def test_job_requiring_fact_tables_rejects_stored_marts(spark, stored_marts):
    with pytest.raises(SourceError, match="needs the source tables"):
        find_jobs()["annual_wages"](spark, stored_marts)


def test_stored_marts_are_sorted_and_use_decimal_types(
    spark, settings, awkward_dir, tmp_path
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    jobs.wage_price_mart(spark, awkward_dir, str(tmp_path))
    jobs.macro_mart(spark, awkward_dir, str(tmp_path))
    layouts = {
        "wage_price_mart": (
            "avg_price",
            [
                (name, "ascending")
                for name in ("year", "category_code", "industry_branch_code")
            ],
        ),
        "macro_mart": ("gdp", [("country_code", "ascending"), ("year", "descending")]),
    }
    for name, (decimal_col, sort_keys) in layouts.items():
        files = sorted(tmp_path.glob(f"{name}/*/*.parquet"))
        stored_table = pa.concat_tables(map(pq.read_table, files))
        assert len(files) > 1
        assert pa.types.is_decimal(stored_table[decimal_col].type)
        assert stored_table.equals(stored_table.sort_by(sort_keys))
