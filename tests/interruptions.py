"""Fault injection helpers for testing job recovery."""

import itertools
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from wagebasket.session import create_local_session


@contextmanager
def stopped_while_writing(table_name: str, occurrence: int = 1) -> Iterator[None]:
    """Fail one write to `table_name`, leaving a partially written file behind."""
    original_write = DataFrameWriter.parquet
    write_counter = itertools.count(1)

    def write_or_fail(writer: DataFrameWriter, path: str) -> None:
        if Path(path).parent.name == table_name and next(write_counter) == occurrence:
            Path(path).mkdir(parents=True)
            # Simulate a corrupt Parquet file.
            Path(path, "part-00000.parquet").write_bytes(b"PAR1")
            raise RuntimeError("stopped on purpose")
        original_write(writer, path)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="on purpose"
    ):
        patch.setattr(DataFrameWriter, "parquet", write_or_fail)
        yield


def rows_without_and_with_losses(
    job: Callable[[SparkSession, str], DataFrame], source_dir: str
) -> tuple[Counter, Counter]:
    """Return the rows from a baseline run of `job` and from a run with shuffle file loss.

    Must run in a separate process. When the files are lost, a local session removes its only block
    manager and can afterwards receive only direct task results.
    """
    spark = create_local_session(
        cores=4, settings={"spark.task.maxDirectResultSize": "100m"}
    )
    baseline = Counter(map(tuple, job(spark, source_dir).collect()))
    with _simulate_shuffle_file_loss(spark):
        return baseline, Counter(map(tuple, job(spark, source_dir).collect()))


@contextmanager
def _simulate_shuffle_file_loss(spark: SparkSession) -> Iterator[None]:
    """Simulate executor loss by deleting each shuffle's files once they are written.

    Asserts that Spark retried at least one stage.
    """
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    map_output_tracker = spark_env.mapOutputTracker()
    shuffle_manager = spark_env.shuffleManager()
    stop_event = threading.Event()
    tag = uuid.uuid4().hex

    def get_shuffle_ids() -> set[int]:
        return set(
            map(int, map_output_tracker.shuffleStatuses().keys().mkString(" ").split())
        )

    def delete_each_shuffle_once(skip_ids: set[int]) -> None:
        while not stop_event.wait(0.002):
            for shuffle_id in get_shuffle_ids() - skip_ids:
                missing_partitions = map_output_tracker.findMissingPartitions(
                    shuffle_id
                )
                if (
                    missing_partitions.isDefined()
                    and missing_partitions.get().isEmpty()
                ):
                    shuffle_manager.unregisterShuffle(shuffle_id)
                    skip_ids.add(shuffle_id)

    spark.sparkContext.addJobTag(tag)
    with ThreadPoolExecutor() as pool:
        deletion_future = pool.submit(delete_each_shuffle_once, get_shuffle_ids())
        try:
            yield
        finally:
            stop_event.set()
            spark.sparkContext.removeJobTag(tag)
    deletion_future.result()
    assert _count_retried_stages(spark, tag) > 0


def _count_retried_stages(spark: SparkSession, tag: str) -> int:
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    tracker = spark.sparkContext.statusTracker()
    jobs = map(tracker.getJobInfo, context.statusTracker().getJobIdsForTag(tag))
    store = context.statusStore()
    stages = {
        stage
        for job in jobs
        if job
        for stage in job.stageIds
        if tracker.getStageInfo(stage)
    }
    return sum(store.lastStageAttempt(stage).attemptId() > 0 for stage in stages)
