"""Streaming jobs.

Each job reads unprocessed source files, updates its output tables and returns their current
state. Tables are stored in a subfolder of `output_dir` named after the job. Rerunning with the
same `output_dir` resumes from the previous run.
"""

from pyspark.sql import DataFrame, SparkSession

from wagebasket.folders import resolve_output_folder
from wagebasket.jobs.common import cast_decimals_to_double
from wagebasket.sources.tables import Sources
from wagebasket.streaming import alerts, annual, intake, revisions
from wagebasket.streaming.mart import IncrementalMart
from wagebasket.streaming.runner import AVAILABLE_NOW, Pace


def stream_price_intake(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Append incoming quotes, deduplicated and enriched with food and region names."""
    folder = f"{resolve_output_folder(spark, output_dir)}/stream_price_intake"
    sources = Sources(spark, source_dir)
    prices = sources.stream("prices", pace.files_per_batch)
    lookup_tables = sources.require("categories", "price_regions")
    return cast_decimals_to_double(
        intake.ingest_prices(prices, *lookup_tables, folder, pace).drop("loaded_at")
    )


def stream_annual_prices(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain the mean, minimum and maximum national price per food and year."""
    folder = f"{resolve_output_folder(spark, output_dir)}/stream_annual_prices"
    sources = Sources(spark, source_dir)
    prices = sources.stream("prices", pace.files_per_batch)
    return cast_decimals_to_double(
        annual.follow_annual_prices(prices, sources["categories"], folder, pace)
    )


def stream_wage_price_mart(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally update the wage-price mart from the payroll and price streams."""
    folder = f"{resolve_output_folder(spark, output_dir)}/stream_wage_price_mart"
    sources = Sources(spark, source_dir)
    payroll, prices = (
        sources.stream(name, pace.files_per_batch) for name in ("payroll", "prices")
    )
    mart = IncrementalMart(folder, sources["industries"], sources["categories"])
    mart.follow(payroll, prices, pace)
    return cast_decimals_to_double(mart.table.read())


def stream_wage_declines(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain a table of annual wage declines, retracting those invalidated by later records."""
    folder = f"{resolve_output_folder(spark, output_dir)}/stream_wage_declines"
    payroll = Sources(spark, source_dir).stream("payroll", pace.files_per_batch)
    return cast_decimals_to_double(annual.follow_wage_declines(payroll, folder, pace))


def stream_price_jumps(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain alerts for period-over-period price changes of 25% or more."""
    folder = f"{resolve_output_folder(spark, output_dir)}/stream_price_jumps"
    prices = Sources(spark, source_dir).stream("prices", pace.files_per_batch)
    return alerts.follow_price_jumps(prices, folder, pace)


def stream_total_mismatches(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain a table of national prices that differ from the regional mean by more than 1%."""
    folder = f"{resolve_output_folder(spark, output_dir)}/stream_total_mismatches"
    prices = Sources(spark, source_dir).stream("prices", pace.files_per_batch)
    return alerts.follow_total_mismatches(prices, folder, pace)


def stream_revised_prices(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally update annual national prices from a stream of quote revisions."""
    folder = f"{resolve_output_folder(spark, output_dir)}/stream_revised_prices"
    sources = Sources(spark, source_dir)
    prices, categories = sources.require("prices", "categories")
    price_revisions = sources.stream("price_revisions", pace.files_per_batch)
    return cast_decimals_to_double(
        revisions.follow_revised_prices(
            prices, price_revisions, categories, folder, pace
        )
    )
