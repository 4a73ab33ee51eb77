"""Test that streams match batch results regardless of batching, arrival order or interruptions."""

import random
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

import pytest

from tests.awkward_tables import generate_edge_case_tables
from tests.builders import (
    code_list,
    append_source_file,
    quote,
    make_revision,
    collect_rows,
    wage,
    write_sources,
)
from tests.cross_check import assert_matches_sql
from tests.interruptions import stopped_while_writing
from tests.plans import find_partitions_for_files, watched_plans
from wagebasket.jobs import streams
from wagebasket.sources.schemas import SourceError
from wagebasket.streaming.runner import Pace

# (job, streaming source tables, last table written in each micro-batch)
CASES = [
    (streams.stream_price_intake, ["prices"], "received_prices"),
    (streams.stream_annual_prices, ["prices"], "annual_prices"),
    (streams.stream_wage_price_mart, ["payroll", "prices"], "wage_price_mart"),
    (streams.stream_wage_declines, ["payroll"], "wage_declines"),
    (streams.stream_price_jumps, ["prices"], "price_jumps"),
    (streams.stream_total_mismatches, ["prices"], "total_mismatches"),
    (streams.stream_revised_prices, ["price_revisions"], "counted_quotes"),
]


@pytest.mark.parametrize(
    "job, streamed, last_table", CASES, ids=[c[0].__name__ for c in CASES]
)
def test_interrupted_stream_resumes_with_exactly_once_results(
    spark, tmp_path, job, streamed, last_table
):
    tables = generate_edge_case_tables(seed=3)
    initial_rows = {name: tables[name][0::3] for name in streamed}
    source_dir = write_sources(tmp_path / "sources", **(tables | initial_rows))
    job_args = (spark, source_dir, str(tmp_path / "output"), Pace(files_per_batch=1))

    append_source_file(source_dir, streamed[0], tables[streamed[0]][1::3])
    with stopped_while_writing(last_table, occurrence=2):
        job(*job_args)
    append_source_file(source_dir, streamed[-1], tables[streamed[-1]][2::3])

    assert assert_matches_sql(job, job(*job_args), source_dir) > 0


@pytest.fixture
def feed(spark, tmp_path):
    """Return a function that appends source rows, runs a streaming job and collects its result."""
    source_dir = write_sources(tmp_path / "sources", categories=code_list(1))

    def append_and_run(job, table_name, *rows):
        append_source_file(source_dir, table_name, list(rows))
        return collect_rows(job(spark, source_dir, str(tmp_path / "output")))

    return append_and_run


def test_late_quote_between_periods_retracts_jump(feed):
    job = streams.stream_price_jumps
    alerts = feed(job, "prices", quote(1, 2010, 100), quote(1, 2012, 125))
    assert alerts == [(1, None, datetime(2012, 6, 1), 125, datetime(2010, 6, 1), 100)]
    assert feed(job, "prices", quote(1, 2011, "100.0000000001")) == []


def test_new_period_is_compared_with_previous_and_preserves_existing_jumps(feed):
    job = streams.stream_price_jumps
    feed(job, "prices", quote(1, 2009, 50), quote(1, 2010, 200), quote(1, 2011, 100))
    alerts = feed(job, "prices", quote(1, 2015, 75))
    assert sorted(alert[2].year for alert in alerts) == [2010, 2011, 2015]


def test_initial_load_counts_duplicates_and_skips_invalid_quotes(feed):
    invalid_quotes = [
        quote(None, 2011, 9),
        quote(1, None, 9),
        quote(1, 2011, 0),
        quote(1, 2011, None),
    ]
    national_quotes = [quote(1, 2010, 1)] * 2 + [quote(1, 2010, 4), quote(1, 2012, 3)]
    alerts = feed(
        streams.stream_price_jumps,
        "prices",
        *invalid_quotes,
        *national_quotes,
        quote(1, 2011, 9, ""),
    )
    assert alerts == [(1, None, datetime(2012, 6, 1), 3, datetime(2010, 6, 1), 2)]


def test_jumps_are_detected_after_empty_initial_load(feed):
    job = streams.stream_price_jumps
    assert feed(job, "prices") == []
    assert len(feed(job, "prices", quote(1, 2010, 4), quote(1, 2011, 3))) == 1


def test_jumps_match_sql_when_batches_span_noncontiguous_quarters(spark, tmp_path):
    rng = random.Random(1)
    source_dir = write_sources(tmp_path / "sources")
    for batch_size in (80, 12, 12, 12):
        dates = [
            datetime(rng.randint(2005, 2012), rng.randint(1, 12), 1)
            for _ in range(batch_size)
        ]
        rows = [
            quote(1, day, rng.randint(5, 9), rng.choice([None, "R1", "R2"]))
            for day in dates
        ]
        append_source_file(source_dir, "prices", rows)
    alerts_df = streams.stream_price_jumps(
        spark, source_dir, pace=Pace(files_per_batch=1)
    )
    assert assert_matches_sql(streams.stream_price_jumps, alerts_df, source_dir) > 20


@pytest.mark.parametrize(
    "job, source, state, read, written",
    [
        (streams.stream_price_intake, "prices", "received_prices", {5}, {5}),
        (
            streams.stream_price_jumps,
            "prices",
            "price_points",
            {8017, 8021, 8025},
            {8021},
        ),
        (streams.stream_revised_prices, "price_revisions", "counted_quotes", {5}, {5}),
    ],
)
def test_small_batch_reads_and_writes_only_relevant_partitions(
    spark, tmp_path, job, source, state, read, written
):
    """The batch maps to ID range partition 5 and quarter partition 8021 (2005 Q2)."""
    prices = [quote(1, 2000 + n, 4, id=n * 2**17) for n in range(10)]
    source_dir = write_sources(
        tmp_path / "sources", prices=prices, categories=code_list(1)
    )
    job(spark, source_dir, str(tmp_path))
    existing_files = set(tmp_path.rglob("*.parquet"))
    files_read = []

    row = quote(1, 2005, 9, id=5 * 2**17 + 1)
    append_source_file(
        source_dir,
        source,
        [row if source == "prices" else make_revision(1, row, day=1)],
    )
    with watched_plans(lambda df: files_read.extend(df.inputFiles())):
        result_df = job(spark, source_dir, str(tmp_path))
    assert find_partitions_for_files(files_read, state) == read
    assert (
        find_partitions_for_files(
            set(tmp_path.rglob("*.parquet")) - existing_files, state
        )
        == written
    )
    assert_matches_sql(job, result_df, source_dir)


def test_late_payroll_record_retracts_decline(feed):
    job = streams.stream_wage_declines
    declines = feed(job, "payroll", wage("A", 2010, 100), wage("A", 2012, 90))
    assert declines == [("A", 2012, 90, 2010, 100, -10)]
    assert feed(job, "payroll", wage("A", 2010, 80)) == []


def test_mart_year_requires_both_streams_and_updates_on_late_wages(feed):
    job = streams.stream_wage_price_mart
    assert feed(job, "prices", quote(1, 2010, 4), quote(1, 2011, 5)) == []
    feed(job, "payroll", wage(None, 2010, 100), wage(None, 2011, 200))
    mart_rows = feed(job, "payroll", wage(None, 2010, 101))
    assert sorted((row[0], *row[-2:]) for row in mart_rows) == [
        (2010, 4, 100.5),
        (2011, 5, 200),
    ]


def test_late_regional_quote_resolves_mismatch_at_exactly_one_percent(feed):
    job = streams.stream_total_mismatches
    mismatches = feed(job, "prices", quote(1, 2010, 101), quote(1, 2010, 90, "R1"))
    assert mismatches == [(1, datetime(2010, 6, 1), 101, 90)]
    assert feed(job, "prices", quote(1, 2010, 110, "")) == []


def test_older_revision_does_not_undo_withdrawal(feed):
    job = streams.stream_revised_prices
    missing_quote = quote(1, 2010, 7)
    assert feed(job, "price_revisions", make_revision(1, missing_quote, day=1)) == [
        (2010, 1, 1, 7)
    ]
    assert (
        feed(
            job,
            "price_revisions",
            make_revision(2, missing_quote, day=9, withdrawn=True),
        )
        == []
    )
    assert feed(job, "price_revisions", make_revision(3, missing_quote, day=5)) == []


def test_stream_accepts_empty_folder_but_rejects_invalid_schema(spark, tmp_path):
    payroll_dir = tmp_path / "payroll.parquet"
    payroll_dir.mkdir()
    assert collect_rows(streams.stream_wage_declines(spark, str(tmp_path))) == []
    spark.range(1).write.mode("append").parquet(str(payroll_dir))
    with pytest.raises(SourceError, match="payroll_year is missing"):
        streams.stream_wage_declines(spark, str(tmp_path))


def test_stream_with_trigger_interval_waits_for_new_files(spark, tmp_path):
    source_dir = write_sources(tmp_path / "sources", categories=code_list(1))
    job_args = (
        spark,
        source_dir,
        str(tmp_path / "output"),
        Pace(interval="200 milliseconds"),
    )

    def wait_for_batch(batch_id):
        deadline = time.monotonic() + 120
        while not any(tmp_path.glob(f"output/**/*.batch-{batch_id}.*/_SUCCESS")):
            assert time.monotonic() < deadline
            time.sleep(0.1)

    with ThreadPoolExecutor() as pool:
        future = pool.submit(streams.stream_annual_prices, *job_args)
        try:
            wait_for_batch(0)
            append_source_file(
                source_dir, "prices", [quote(1, 2010, 4), quote(1, 2010, 5)]
            )
            wait_for_batch(1)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert collect_rows(future.result()) == [(2010, 1, 2, 4.5, 4, 5)]
