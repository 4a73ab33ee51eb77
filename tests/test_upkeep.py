"""Tests for the tables written by the load, repair and revision jobs, including on reruns."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import year

from tests.awkward_tables import generate_edge_case_tables
from tests.builders import (
    code_list,
    append_source_file,
    quote,
    make_revision,
    collect_rows,
    collect_sorted_rows,
    table,
    wage,
    write_sources,
)
from tests.cross_check import assert_matches_sql
from tests.interruptions import stopped_while_writing
from tests.plans import find_partitions_for_files, watched_plans
from wagebasket.jobs import study, upkeep
from wagebasket.jobs.common import cast_decimals_to_double
from wagebasket.plans import cleaning, marts, revisions
from wagebasket.sources.stored import StoredTable
from wagebasket.sources.tables import Sources
from wagebasket.streaming.mart import IncrementalMart
from wagebasket.streaming.revisions import RevisedPrices


def stored(spark, folder, name, key=()):
    return StoredTable(spark, f"{folder}/{name}", key=key).read()


def test_reloading_files_appends_only_new_lines(spark, tmp_path):
    def make_lines(file_name, id_offset):
        # The last two lines are intentionally malformed.
        valid_line = "7; 2019-01-07;2019-01-13;1;;1,5"
        texts = [
            "id;date_from",
            valid_line,
            valid_line,
            "7;2019-02-30;2019-03-01;1;;1",
            None,
        ]
        return [
            {
                "line_id": id_offset + n,
                "file_name": file_name,
                "line_no": n,
                "line_text": text,
            }
            for n, text in enumerate(texts, start=1)
        ]

    source_dir = write_sources(
        tmp_path / "sources", price_file_lines=make_lines("a.csv", 0)
    )
    with stopped_while_writing("quarantined_lines"):
        upkeep.load_price_files(spark, source_dir, str(tmp_path))
    upkeep.load_price_files(spark, source_dir, str(tmp_path))
    append_source_file(source_dir, "price_file_lines", make_lines("b.csv", 10))
    upkeep.load_price_files(spark, source_dir, str(tmp_path))

    loaded_df = stored(spark, tmp_path, "loaded_prices")
    assert set(Sources(spark, source_dir)["prices"].dtypes) <= set(loaded_df.dtypes)
    assert collect_sorted_rows(loaded_df.select("line_id", "value")) == [
        (n, 1.5) for n in (2, 3, 12, 13)
    ]
    quarantined_rows = collect_sorted_rows(stored(spark, tmp_path, "quarantined_lines"))
    assert [row[0] for row in quarantined_rows] == [4, 5, 14, 15]
    assert quarantined_rows[0] == (4, "a.csv", 4, "7;2019-02-30;2019-03-01;1;;1")


def test_every_id_is_either_clean_or_quarantined(spark, awkward_dir, tmp_path):
    for _ in range(2):
        upkeep.validate_facts(spark, awkward_dir, str(tmp_path))
    for name in ("prices", "payroll"):
        quarantined_df = stored(spark, tmp_path, f"quarantined_{name}").drop(
            "reason", "copies"
        )
        combined_df = stored(spark, tmp_path, f"clean_{name}").union(quarantined_df)
        assert collect_sorted_rows(combined_df) == collect_sorted_rows(
            Sources(spark, awkward_dir)[name].distinct()
        )


def test_unit_swap_is_self_inverse_and_job_is_idempotent(spark, awkward_dir, tmp_path):
    payroll_df = Sources(spark, awkward_dir)["payroll"]
    for _ in range(2):
        upkeep.swap_unit_codes(spark, awkward_dir, str(tmp_path))
    swapped_df = stored(spark, tmp_path, "swapped_payroll")
    assert swapped_df.schema == payroll_df.schema
    assert collect_sorted_rows(
        cleaning.swap_unit_codes(swapped_df)
    ) == collect_sorted_rows(payroll_df)


def test_unit_repair_is_idempotent(spark, awkward_dir, tmp_path):
    upkeep.repair_units_and_restate(spark, awkward_dir, str(tmp_path))
    repaired_df = stored(spark, tmp_path, "repaired_payroll")
    payroll_df = Sources(spark, awkward_dir)["payroll"]
    assert collect_sorted_rows(repaired_df.drop("unit_code")) == collect_sorted_rows(
        payroll_df.drop("unit_code")
    )
    assert collect_sorted_rows(repaired_df) != collect_sorted_rows(payroll_df)
    assert collect_sorted_rows(
        cleaning.repair_units(repaired_df)
    ) == collect_sorted_rows(repaired_df)


def test_revision_merge_handles_out_of_order_batches_and_interruption(
    spark, awkward_dir, tmp_path
):
    prices_df, revisions_df = Sources(spark, awkward_dir).require(
        "prices", "price_revisions"
    )
    oldest_df, middle_df, newest_df = (
        revisions_df.filter(F.day("revised_at") == day) for day in (1, 2, 3)
    )
    revised_prices = RevisedPrices(spark, f"{tmp_path}/merged")
    revised_prices.add(prices_df.filter(year("loaded_at") < 2013))
    revised_prices.merge(middle_df)
    committed_rows = collect_sorted_rows(revised_prices.read())
    with stopped_while_writing("merged"):
        revised_prices.merge(newest_df)

    revised_prices = RevisedPrices(spark, f"{tmp_path}/merged")
    assert collect_sorted_rows(revised_prices.read()) == committed_rows
    revised_prices.add(prices_df)
    for batch_df in (newest_df, oldest_df, middle_df):
        revised_prices.merge(batch_df)
    assert_matches_sql(
        upkeep.apply_price_revisions,
        cast_decimals_to_double(revised_prices.read()),
        awkward_dir,
    )


def test_small_merge_reads_and_writes_only_affected_partition(spark, tmp_path):
    prices = [quote(1, 2010, 4, id=n * 2**17) for n in range(6)]
    revised_prices = RevisedPrices(spark, f"{tmp_path}/merged")
    files_read = []
    revised_prices.add(table(spark, "prices", prices))
    with watched_plans(lambda df: files_read.extend(df.inputFiles())):
        revised_prices.merge(
            table(
                spark,
                "price_revisions",
                [make_revision(1, prices[3], 1, withdrawn=True)],
            )
        )
    assert find_partitions_for_files(files_read, "merged") == {3}
    assert find_partitions_for_files(
        tmp_path.glob("merged/*.upserted.*/*/*"), "merged"
    ) == {3}
    assert revised_prices.read().count() == 5


def test_quotes_support_point_in_time_reads(spark):
    original = quote(1, 2010, 10)
    changes = [
        make_revision(1, quote(1, 2010, 11, id=original["id"]), day=2),
        make_revision(2, quote(1, 2010, 12, id=original["id"]), day=2),
        make_revision(3, original, day=4, withdrawn=True),
    ]
    tables = table(spark, "prices", [original, original]), table(
        spark, "price_revisions", changes
    )
    history_df = revisions.price_versions(*tables)
    for day, expected in ((1, [(10,)]), (2, [(12,)]), (4, [])):
        as_of = datetime(2020, 1, day)
        assert (
            collect_rows(revisions.get_quotes_as_of(history_df, as_of).select("value"))
            == expected
        )
        assert (
            collect_rows(
                revisions.apply_revisions_as_of(*tables, as_of).select("value")
            )
            == expected
        )


def test_refresh_needs_only_the_increment_and_applies_it_exactly_once(spark, tmp_path):
    tables = generate_edge_case_tables(seed=4)
    source_dir = write_sources(tmp_path / "sources", **tables)

    def ingest_batch(batch_index):
        lookup_dfs = Sources(spark, source_dir).require("industries", "categories")
        mart = IncrementalMart(str(tmp_path), *lookup_dfs)
        batch_dfs = [
            table(spark, name, tables[name][batch_index::2])
            for name in ("payroll", "prices")
        ]
        mart.take_in(*batch_dfs, label=f"half-{batch_index}")
        return cast_decimals_to_double(mart.table.read())

    ingest_batch(0)
    with stopped_while_writing("price_totals"):
        ingest_batch(1)
    for batch_index in (1, 1, 0):
        assert_matches_sql(study.wage_price_mart, ingest_batch(batch_index), source_dir)


def test_new_batches_refresh_mart_without_earlier_files(spark, tmp_path):
    def make_batch(
        loaded_at: datetime, price_rows: list[tuple], payroll_rows: list[tuple]
    ) -> dict:
        return {
            "prices": [quote(*row, loaded_at=loaded_at) for row in price_rows],
            "payroll": [wage(*row, loaded_at=loaded_at) for row in payroll_rows],
        }

    batches = [
        make_batch(
            datetime(2015, 12, 31), [(1, 2010, 4), (2, 2010, 7)], [(None, 2010, 100)]
        ),
        make_batch(
            datetime(2016, 1, 1), [(1, 2010, 6), (2, 2010, 7), (1, 2011, 9)], []
        ),
        make_batch(datetime(2016, 1, 1), [], [(None, 2011, 200)]),
    ]
    expected = [
        [(2010, 1, None, 4, 100, "unchanged"), (2010, 2, None, 7, 100, "unchanged")],
        [(2010, 1, None, 5, 100, "updated"), (2010, 2, None, 7, 100, "unchanged")],
    ]
    expected.append([*expected[1], (2011, 1, None, 9, 200, "inserted")])

    archive_dir = write_sources(tmp_path / "archive", categories=code_list(1, 2))
    for batch_index, tables in enumerate(batches):
        inbox_dir = write_sources(
            tmp_path / f"inbox-{batch_index}", categories=code_list(1, 2), **tables
        )
        with stopped_while_writing("wage_price_mart"):
            upkeep.refresh_mart(spark, inbox_dir, str(tmp_path))
        for _ in range(2):
            assert (
                collect_sorted_rows(
                    upkeep.refresh_mart(spark, inbox_dir, str(tmp_path))
                )
                == expected[batch_index]
            )
        for name, rows in tables.items():
            append_source_file(archive_dir, name, rows)
        mart_df = stored(
            spark, tmp_path, "refresh_mart/wage_price_mart", marts.MART_KEY
        )
        assert_matches_sql(
            study.wage_price_mart, cast_decimals_to_double(mart_df), archive_dir
        )


def test_rows_arriving_after_interruption_are_included_in_next_increment(
    spark, tmp_path
):
    def make_late_quotes(value: int, load_year: int) -> list[dict]:
        return [quote(1, 2010, value, loaded_at=datetime(load_year, 1, 1))]

    tables = {"payroll": [wage(None, 2010, 100)], "categories": code_list(1)}
    source_dir = write_sources(
        tmp_path / "sources", prices=make_late_quotes(4, 2017), **tables
    )
    with stopped_while_writing("wage_price_mart", occurrence=2):
        upkeep.refresh_mart(spark, source_dir, str(tmp_path))
    append_source_file(source_dir, "prices", make_late_quotes(10, 2018))
    refreshed_df = upkeep.refresh_mart(spark, source_dir, str(tmp_path))
    assert collect_rows(refreshed_df) == [(2010, 1, None, 7, 100, "inserted")]


def test_price_files_are_applied_to_study_exactly_once(spark, tmp_path):
    week = "2010-01-04;2010-01-10"
    # The last line is intentionally malformed.
    texts = [
        "id;date_from",
        f"1;{week};1;;99",
        f"2;{week};1;;6",
        f"2;{week};1;;50",
        "2;oops",
    ]
    lines = [
        {"line_id": n, "file_name": "a.csv", "line_no": n, "line_text": text}
        for n, text in enumerate(texts, start=1)
    ]
    source_dir = write_sources(
        tmp_path / "sources",
        price_file_lines=lines,
        prices=[quote(1, 2010, 4, id=1), quote(2, 2010, 7)],
        payroll=[wage(None, 2010, 100)],
        categories=code_list(1, 2),
    )
    with stopped_while_writing("macro_mart"):
        upkeep.extend_study_from_files(spark, source_dir, str(tmp_path))
    summary_df = upkeep.extend_study_from_files(spark, source_dir, str(tmp_path))
    assert collect_sorted_rows(summary_df.filter("rows_after > 0")) == [
        ("prices", 2, 3, 0, 1),
        ("wage_price_mart", 2, 2, 1, 1),
    ]
    folder = tmp_path / "extend_study_from_files"
    rejected_df = stored(spark, folder, "quarantined_lines").select("line_no", "reason")
    assert collect_sorted_rows(rejected_df) == [
        (2, "id_taken"),
        (4, "id_taken"),
        (5, "unreadable"),
    ]
    changes_df = stored(spark, folder, "changes/wage_price_mart").select(
        "avg_price", "change"
    )
    assert collect_sorted_rows(changes_df) == [(4, "removed"), (5, "added")]


def test_refresh_rejects_mart_with_different_cutoff(spark, awkward_dir, tmp_path):
    with stopped_while_writing("wage_totals", occurrence=2):
        upkeep.refresh_mart(spark, awkward_dir, str(tmp_path))
    with pytest.raises(ValueError, match="another cut-off"):
        upkeep.refresh_mart(spark, awkward_dir, str(tmp_path), cutoff=date(2012, 1, 1))


def test_cleaned_mart_is_written_with_full_mart_schema(spark, awkward_dir, tmp_path):
    result_df = upkeep.cleaned_mart(spark, awkward_dir, str(tmp_path))
    mart_df = stored(spark, tmp_path, "cleaned_mart")
    assert dict(mart_df.dtypes) == marts.MART_COLUMNS
    shared_columns = result_df.columns[:5]
    assert collect_sorted_rows(mart_df.select(shared_columns)) == collect_sorted_rows(
        result_df.select(shared_columns)
    )
