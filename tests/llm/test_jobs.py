"""Test corpus jobs for parity with DuckDB, empty input handling and scalable query plans."""

import duckdb
import pyarrow as pa
import pytest

from tests.cross_check import assert_same_rows
from tests.llm.corpora import SCHEMAS, generate_edge_case_rows, write_corpus
from tests.plans import assert_scalable, watched_plans
from wagebasket.llm import jobs, jobs_sql

REFERENCE_SQL_BY_JOB = {
    jobs.shared_line_removal: jobs_sql.SHARED_LINE_REMOVAL,
    jobs.exact_copy_groups: jobs_sql.EXACT_COPY_GROUPS,
    jobs.repeated_passage_removal: jobs_sql.REPEATED_PASSAGE_REMOVAL,
    jobs.benchmark_contamination: jobs_sql.BENCHMARK_CONTAMINATION,
    jobs.license_summary: jobs_sql.BASE_LICENSE_PHRASES,
    jobs.near_copy_components: jobs_sql.NEAR_COPY_COMPONENTS,
}
PER_DOCUMENT_JOBS = (
    jobs.language_model_scores,
    jobs.pseudonymised_documents,
    jobs.toxicity_scores,
)
JVM_ONLY_JOBS = (
    jobs.exact_copy_groups,
    jobs.pseudonymised_documents,
    jobs.license_summary,
)


def run_sql(query: str, corpus_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{corpus_dir}/{name}.parquet").create_view(name)
        return connection.sql(query).to_arrow_table()


@pytest.mark.parametrize("corpus", ["awkward_corpus", "sample_dir", "empty_corpus"])
@pytest.mark.parametrize("job", REFERENCE_SQL_BY_JOB)
def test_job_matches_reference_sql(spark, request, job, corpus):
    corpus_dir = request.getfixturevalue(corpus)
    expected = run_sql(REFERENCE_SQL_BY_JOB[job], corpus_dir)
    result_df = job(spark, corpus_dir)
    assert_same_rows(
        result_df.select(result_df.columns[: expected.num_columns]), expected
    )


@pytest.mark.parametrize("job", [*PER_DOCUMENT_JOBS, jobs.packed_sequences])
def test_empty_input_returns_no_rows(spark, empty_corpus, job):
    assert job(spark, empty_corpus).collect() == []


@pytest.mark.parametrize("job", [*REFERENCE_SQL_BY_JOB, *PER_DOCUMENT_JOBS])
def test_job_preserves_row_count_and_uses_scalable_operators(
    spark, awkward_corpus, job
):
    forbidden_operators = ("Python", "Arrow", "Pandas") if job in JVM_ONLY_JOBS else ()
    with watched_plans(lambda df: assert_scalable(df, forbidden_operators)):
        assert job(spark, awkward_corpus).toArrow().num_rows == len(
            generate_edge_case_rows()
        )


@pytest.fixture(scope="module")
def long_corpus(tmp_path_factory) -> str:
    """Write a short document and a 240,000-word one that triggers each job on alternate lines."""
    # The IP address is synthetic.
    shared_line = "Under the MIT License from 10.1.2.3"
    text = "".join(
        f"own{n} words{n} on{n} line{n} no{n} {n}\n{shared_line}\n"
        for n in range(20_000)
    )
    return write_corpus(
        tmp_path_factory.mktemp("long"), [(1, shared_line), (2, text)], [(1, "license")]
    )


@pytest.mark.parametrize(
    ("job", "column", "expected"),
    [
        (jobs.language_model_scores, "n_tokens", 240_001),
        (jobs.shared_line_removal, "n_dropped", 20_000),
        (jobs.exact_copy_groups, "group_size", 1),
        (jobs.repeated_passage_removal, "n_words", 240_000),
        (jobs.benchmark_contamination, "n_hit", 20_000),
        (jobs.pseudonymised_documents, "n_replaced", 20_000),
        (jobs.toxicity_scores, "predicted", 0),
        (jobs.packed_sequences, "n_tokens", 240_001),
        (jobs.license_summary, "n_base", 20_000),
        (jobs.near_copy_components, "n_shingles", 160_002),
    ],
)
def test_long_document_is_not_truncated(spark, long_corpus, job, column, expected):
    rows = job(spark, long_corpus).collect()
    assert sum(row[column] for row in rows if row.doc_id == 2) == expected


def test_pseudonymisation_warns_when_using_default_key(spark, empty_corpus):
    with pytest.warns(UserWarning, match=jobs.KEY_SETTING):
        jobs.pseudonymised_documents(spark, empty_corpus)
