"""Jobs that publish the marts as catalog tables so analysts can query them by name.

A published table reflects all later builds in the same output folder. If no table name is given,
the job uses a temporary table and drops it, so a trial run leaves the catalog unchanged.
"""

from pyspark.sql import DataFrame, SparkSession

from wagebasket.folders import resolve_output_folder
from wagebasket.jobs.common import cast_decimals_to_double
from wagebasket.mart_views import open_marts
from wagebasket.plans import marts
from wagebasket.published import PublishedMarts
from wagebasket.sources.catalog import drop_mart, name_or_trial, save_mart
from wagebasket.sources.tables import Sources
from wagebasket.study import MACRO_SOURCES, MART_SOURCES


def publish_marts(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    table: str | None = None,
    macro_table: str | None = None,
) -> DataFrame:
    """Rebuild both marts under stable table names and return their control totals."""
    sources = Sources(spark, source_dir)
    sources.require(*MART_SOURCES, *MACRO_SOURCES)
    with name_or_trial(spark, table) as table_name, name_or_trial(
        spark, macro_table
    ) as macro_table_name:
        published = PublishedMarts(
            spark,
            resolve_output_folder(spark, output_dir),
            table_name,
            macro_table_name,
        )
        published.rebuild_wage_price_mart(*sources.require(*MART_SOURCES))
        published.rebuild_macro_mart(*sources.require(*MACRO_SOURCES))
        return cast_decimals_to_double(published.totals())


def publish_wage_price_mart(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    table: str | None = None,
) -> DataFrame:
    """Write the wage-price mart and register it in the catalog once the write completes."""
    mart = marts.wage_price_mart(*Sources(spark, source_dir).require(*MART_SOURCES))
    path = f"{resolve_output_folder(spark, output_dir)}/wage_price_mart"
    with name_or_trial(spark, table) as table_name:
        return cast_decimals_to_double(save_mart(mart, table_name, path))


def republish_macro_mart(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    table: str | None = None,
) -> DataFrame:
    """Drop a faulty macro mart from the catalog immediately, then rebuild and publish it."""
    path = f"{resolve_output_folder(spark, output_dir)}/macro_mart"
    with name_or_trial(spark, table) as table_name:
        drop_mart(spark, table_name)
        return cast_decimals_to_double(
            save_mart(open_marts(spark, source_dir).macro(), table_name, path)
        )
