"""Helpers for Hadoop file system paths and for checkpointing to shared storage."""

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors, setting it if needed.

    On a cluster, `spark.checkpoint.dir` must be configured. Only a local session falls back to a
    temporary directory.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise ValueError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="wagebasket-"))
    return configured_dir or sc.getCheckpointDir()


def pin(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to shared storage so the result survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_to_parquet(rows: DataFrame) -> DataFrame:
    """Write `rows` to Parquet and read them back. Use instead of `pin` in iterative computations.

    A checkpoint inherits its plan's size estimate, and joins multiply those estimates. After about
    twenty iterations they are so large that Spark spends minutes computing them. A Parquet table
    reports its actual size.
    """
    spark = rows.sparkSession
    path = f"{resolve_output_folder(spark, None)}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(escape_glob(path))


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return `output_dir` if given, or a new shared folder that is deleted on application exit."""
    if output_dir is not None:
        return output_dir
    folder = f"{get_shared_folder(spark)}/run-{uuid.uuid4().hex}"
    file_system, path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return folder


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether `location` is a single file rather than a folder."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.isFile(path)


def escape_glob(location: str) -> str:
    """Escape glob metacharacters so that Spark reads `location` as a literal path."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", location)


def find_paths(spark: SparkSession, folder: str, pattern: str) -> list[list[str]]:
    """Return the paths matching the glob `pattern`, as lists of components relative to `folder`."""
    file_system, glob_path = _resolve_hadoop_path(
        spark, f"{escape_glob(folder)}/{pattern}"
    )
    depth = pattern.count("/") + 1
    matches = file_system.globStatus(glob_path) or []
    return [match.getPath().toString().split("/")[-depth:] for match in matches]


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete `folder`. Use only on folders the caller created in this run."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    file_system.delete(path, True)


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
