import multiprocessing
import os
from concurrent.futures import ProcessPoolExecutor
from pathlib import Path

import pytest

from tests.awkward_tables import generate_edge_case_tables
from tests.builders import collect_sorted_rows, write_sources
from tests.interruptions import rows_without_and_with_losses
from wagebasket.session import create_local_session


@pytest.fixture(scope="session")
def spark():
    return create_local_session(cores=4)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Directory of realistic source tables with 80,000 quotes and 1,000 documents."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Directory of small source tables with many nulls, duplicates, ties, gaps and unknown codes."""
    return write_sources(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="module")
def without_and_with_losses(sample_dir):
    """Callable that returns a job's rows on the sample tables, without and with shuffle file loss."""
    with ProcessPoolExecutor(1, multiprocessing.get_context("spawn")) as pool:
        yield lambda job: pool.submit(
            rows_without_and_with_losses, job, sample_dir
        ).result()


@pytest.fixture
def answer(spark, tmp_path):
    """Callable that runs a job on the given source tables and returns its sorted rows."""
    return lambda job, **tables: collect_sorted_rows(
        job(spark, write_sources(tmp_path, **tables))
    )


@pytest.fixture
def settings(spark):
    """Callable that overrides Spark session config for the duration of the test."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in reversed(original_conf.items()):
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def like_a_large_run(settings):
    """Disable AQE partition coalescing and automatic broadcast joins to simulate a large run."""
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "7",
        }
    )
