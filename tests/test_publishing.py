"""Test the marts' catalog tables across rebuilds, failures and unpublishing."""

from pathlib import Path

import pytest

from tests.builders import (
    code_list,
    append_source_file,
    to_decimal,
    quote,
    collect_rows,
    collect_sorted_rows,
    wage,
    write_sources,
)
from tests.interruptions import stopped_while_writing
from wagebasket.cli import main
from wagebasket.jobs import publishing, study
from wagebasket.published import PublishedMarts
from wagebasket.sources.catalog import name_or_trial
from wagebasket.sources.tables import Sources
from wagebasket.study import MACRO_SOURCES, MART_SOURCES


@pytest.fixture
def source_dir(tmp_path) -> str:
    return write_sources(
        tmp_path / "sources",
        prices=[quote(1, 2010, 4)],
        payroll=[wage(None, 2010, 100), wage(None, 2011, 200)],
        categories=code_list(1),
        countries=[{"country": "X", "continent": "Europe"}],
        economies=[
            {"country": "X", "year": year, "gdp": to_decimal(7)}
            for year in (2010, 2011)
        ],
    )


@pytest.fixture
def names(spark):
    with name_or_trial(spark, None) as wage_price_table, name_or_trial(
        spark, None
    ) as macro_table:
        yield wage_price_table, macro_table


def read_table_years(spark, name: str) -> list[int]:
    return [
        year
        for (year,) in collect_rows(spark.sql(f"SELECT year FROM {name} ORDER BY year"))
    ]


def test_catalog_tables_reflect_later_run_in_same_directory(
    spark, source_dir, tmp_path, names
):
    totals = publishing.publish_marts(spark, source_dir, str(tmp_path), *names)
    assert [read_table_years(spark, name) for name in names] == [[2010]] * 2
    append_source_file(source_dir, "prices", [quote(1, 2011, 5)])
    study.full_study_run(spark, source_dir, str(tmp_path))
    assert [read_table_years(spark, name) for name in names] == [[2010, 2011]] * 2
    assert collect_sorted_rows(totals) == [
        ("macro_mart", 2010, 1, None, None, 7),
        ("wage_price_mart", 2010, 1, 4, 100, None),
    ]


def test_relocated_table_ignores_rebuild_in_old_directory(
    spark, source_dir, tmp_path, names
):
    for subdir in ("one", "other"):
        publishing.publish_wage_price_mart(
            spark, source_dir, f"{tmp_path}/{subdir}", names[0]
        )
    append_source_file(source_dir, "prices", [quote(1, 2011, 5)])
    study.wage_price_mart(spark, source_dir, f"{tmp_path}/one")
    assert read_table_years(spark, names[0]) == [2010]


def test_rebuild_deletes_only_builds_from_current_run(
    spark, source_dir, tmp_path, names, capsys
):
    study.wage_price_mart(spark, source_dir, str(tmp_path))
    (previous_build_dir,) = map(str, tmp_path.glob("wage_price_mart/0*"))
    published = PublishedMarts(spark, str(tmp_path), *names)

    def rebuild():
        published.rebuild_wage_price_mart(
            *Sources(spark, source_dir).require(*MART_SOURCES)
        )

    rebuild()
    append_source_file(source_dir, "prices", [quote(1, 2011, 5)])
    with stopped_while_writing("wage_price_mart"):
        rebuild()
    assert read_table_years(spark, names[0]) == [2010]
    assert len(published.superseded()) == 2

    rebuild()
    published.rebuild_macro_mart(*Sources(spark, source_dir).require(*MACRO_SOURCES))
    assert [read_table_years(spark, name) for name in names] == [[2010, 2011]] * 2
    main(["superseded", f"{tmp_path}/wage_price_mart"])
    assert (
        capsys.readouterr().out.split()
        == published.superseded()
        == [previous_build_dir]
    )
    assert any(Path(previous_build_dir).glob("*.parquet"))


def test_republish_drops_catalog_table_before_rebuilding(
    spark, source_dir, tmp_path, names
):
    args = (spark, source_dir, str(tmp_path), names[1])
    publishing.republish_macro_mart(*args)
    with stopped_while_writing("macro_mart"):
        publishing.republish_macro_mart(*args)
    assert not spark.catalog.tableExists(names[1])
    publishing.republish_macro_mart(*args)
    assert read_table_years(spark, names[1]) == [2010]


def test_publish_without_table_name_leaves_catalog_unchanged(spark, source_dir):
    tables_before = spark.catalog.listTables()
    assert publishing.publish_wage_price_mart(spark, source_dir).count() == 1
    assert spark.catalog.listTables() == tables_before
