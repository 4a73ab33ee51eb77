"""Build the study before and after a batch of new quotes and diff the outputs."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when, zeroifnull

from wagebasket.folders import pin
from wagebasket.operators.joins import filter_by_keys
from wagebasket.operators.sizing import (
    DEFAULT_LIMITS,
    Limits,
    repartition_for_aggregation,
)
from wagebasket.parallel import map_concurrently
from wagebasket.plans import annual, marts
from wagebasket.sources.stored import StoredTable
from wagebasket.sources.tables import Sources
from wagebasket.study import MART_SOURCES, Study


def compare_editions(
    sources: Sources, new_quotes_df: DataFrame, folder: str
) -> DataFrame:
    """Build the study without and with the already materialized `new_quotes_df` and diff the two.

    Writes the editions under `old_edition` and `new_edition`, and each output's added and removed
    rows under `changes`. Both editions reuse the same fact table aggregates. Returns the row counts
    (before, after, removed and added) for each output and for the prices table.
    """
    spark = sources.spark
    key_columns = list(annual.PRICE_KEY)
    payroll_df, industries_df, prices_df, categories_df = sources.require(*MART_SOURCES)
    totals_dfs = [
        annual.aggregate_value_totals(annual.select_national_quotes(df), key_columns)
        for df in (prices_df, new_quotes_df)
    ]
    wages_df = annual.annual_wages(payroll_df, industries_df)
    wages_df, old_totals_df, added_totals_df = map_concurrently(
        spark, pin, [wages_df, *totals_dfs]
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("value_total", "value_count")]
    totals_by_edition = {
        "old_edition": old_totals_df,
        "new_edition": old_totals_df.union(added_totals_df)
        .groupBy(key_columns)
        .agg(*sum_exprs),
    }

    def build_edition(edition: str) -> dict[str, DataFrame]:
        annual_prices_df = pin(
            annual.prices_from_totals(totals_by_edition[edition], categories_df)
        )
        study = Study(spark, f"{folder}/{edition}")
        return study.build_around(
            marts.sorted_mart(annual_prices_df, wages_df), sources
        )

    old_outputs, new_outputs = map_concurrently(spark, build_edition, totals_by_edition)

    def diff_output(name: str) -> DataFrame:
        edition_dfs = [old_outputs[name], new_outputs[name]]
        if name == "wage_price_mart":
            # Only the (category, year) keys that received a new quote can differ.
            edition_dfs = [
                filter_by_keys(df, added_totals_df.select(key_columns), "left_semi")
                for df in edition_dfs
            ]
        changes_df = StoredTable(spark, f"{folder}/changes/{name}").replace(
            diff_rows(*edition_dfs)
        )
        return _summarize_changes(name, old_outputs[name], changes_df)

    price_changes_df = new_quotes_df.select(
        lit("added").alias("change"), lit(1).alias("copies")
    )
    summary_dfs = map_concurrently(spark, diff_output, old_outputs)
    return reduce(
        DataFrame.union,
        summary_dfs,
        _summarize_changes("prices", prices_df, price_changes_df),
    )


def diff_rows(
    old_df: DataFrame, new_df: DataFrame, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Return the rows whose occurrence counts differ between the two DataFrames.

    `change` is "added" or "removed", and `copies` is the absolute difference in counts.
    """
    signed_df = old_df.withColumn("surplus", lit(-1)).unionByName(
        new_df.withColumn("surplus", lit(1))
    )
    repartitioned_df = repartition_for_aggregation(signed_df, old_df.columns, limits)
    net_counts_df = repartitioned_df.groupBy(old_df.columns).agg(
        F.sum("surplus").alias("surplus")
    )
    change_type = when(col("surplus") > 0, "added").otherwise("removed")
    return net_counts_df.filter("surplus != 0").select(
        *old_df.columns, change_type.alias("change"), F.abs("surplus").alias("copies")
    )


def _summarize_changes(
    name: str, old_df: DataFrame, changes_df: DataFrame
) -> DataFrame:
    rows_before = lit(old_df.count()).cast("long")
    rows_removed, rows_added = (
        zeroifnull(F.sum(when(col("change") == change_type, col("copies"))))
        for change_type in ("removed", "added")
    )
    return changes_df.agg(
        lit(name).alias("output_name"),
        rows_before.alias("rows_before"),
        (rows_before - rows_removed + rows_added).alias("rows_after"),
        rows_removed.alias("rows_removed"),
        rows_added.alias("rows_added"),
    )
