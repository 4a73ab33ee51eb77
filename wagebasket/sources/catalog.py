"""Register stored marts as external tables in the session catalog for SQL access."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from wagebasket.folders import escape_glob
from wagebasket.sources.stored import StoredTable

# Table property holding the path of the stored table that backs a catalog table.
_SOURCE_TABLE_PROPERTY = "wagebasket.follows"


def save_mart(mart: DataFrame, name: str, path: str) -> DataFrame:
    """Write `mart` to `path`, then publish the committed files as catalog table `name`."""
    table = StoredTable(mart.sparkSession, path)
    table.replace(mart)
    return publish(table, name)


def publish(table: StoredTable, name: str) -> DataFrame:
    """Point `name` at the latest build of `table` and register it for `refresh_published_tables`."""
    spark = table.spark
    registry = _get_name_registry(table)
    if not _is_published(spark, name):
        spark.catalog.createTable(
            name, _get_latest_build_path(table), "parquet", table.read().schema
        )
    set_source_sql = f"ALTER TABLE IDENTIFIER(:name) SET TBLPROPERTIES ('{_SOURCE_TABLE_PROPERTY}' = :path)"
    spark.sql(set_source_sql, args={"name": name, "path": table.path})
    if registry.read().filter(col("name") == name).isEmpty():
        registry.append(
            spark.range(0, 1, numPartitions=1).select(lit(name).alias("name"))
        )
    refresh_published_tables(table)
    return spark.table(name)


def refresh_published_tables(table: StoredTable) -> None:
    """Point every catalog table backed by `table` at its latest build. Each update is atomic."""
    spark = table.spark
    registry = _get_name_registry(table)
    for (name,) in registry.read().collect() if registry.labels() else []:
        if not spark.catalog.tableExists(name):
            continue
        properties = spark.sql(
            "SHOW TBLPROPERTIES IDENTIFIER(:name)", args={"name": name}
        )
        if dict(properties.collect()).get(_SOURCE_TABLE_PROPERTY) == table.path:
            set_location_sql = "ALTER TABLE IDENTIFIER(:name) SET LOCATION :folder"
            spark.sql(
                set_location_sql,
                args={"name": name, "folder": _get_latest_build_path(table)},
            )


def drop_mart(spark: SparkSession, name: str) -> None:
    """Drop `name` from the catalog if it exists, leaving its data files in place."""
    if _is_published(spark, name):
        spark.sql("DROP TABLE IDENTIFIER(:name)", args={"name": name})


@contextmanager
def name_or_trial(spark: SparkSession, name: str | None) -> Iterator[str]:
    """Yield `name` if given, otherwise a unique temporary table name that is dropped on exit."""
    if name is not None:
        yield name
        return
    temp_name = f"trial_{uuid.uuid4().hex[:12]}"
    try:
        yield temp_name
    finally:
        drop_mart(spark, temp_name)


def _is_published(spark: SparkSession, name: str) -> bool:
    """Return whether `name` exists. Raise if it is not external, as a managed table would lose data."""
    if not spark.catalog.tableExists(name):
        return False
    if spark.catalog.getTable(name).tableType != "EXTERNAL":
        raise ValueError(f"{name} is not an external table, so it is not a saved mart")
    return True


def _get_name_registry(table: StoredTable) -> StoredTable:
    return StoredTable(table.spark, f"{table.path}/_names", "name string")


def _get_latest_build_path(table: StoredTable) -> str:
    (folder,) = table.folders()
    return escape_glob(folder)
