"""Jobs that build the two data marts and answer the study's five research questions."""

from pyspark.sql import DataFrame, SparkSession

from wagebasket.folders import resolve_output_folder
from wagebasket.jobs.common import cast_decimals_to_double
from wagebasket.mart_views import open_marts
from wagebasket.plans import questions
from wagebasket.sources.tables import Sources
from wagebasket.study import DEFAULT_SCOPE, Scope, Study


def full_study_run(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """Write both marts and all five results, resuming any interrupted run, and list the outputs."""
    return Study(spark, resolve_output_folder(spark, output_dir), scope).run(
        Sources(spark, source_dir)
    )


def wage_price_mart(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the mart of national food prices joined to industry wages by year."""
    study = Study(spark, resolve_output_folder(spark, output_dir))
    return cast_decimals_to_double(
        study.build_wage_price_mart(Sources(spark, source_dir))
    )


def macro_mart(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write GDP, Gini and population by European country for the years in the wage-price mart."""
    study = Study(spark, resolve_output_folder(spark, output_dir))
    return cast_decimals_to_double(study.build_macro_mart(Sources(spark, source_dir)))


def wage_declines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count annual wage declines per industry, with the first and last decline year."""
    return questions.wage_declines_by_name(
        open_marts(spark, source_dir).industry_years()
    )


def purchasing_power(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute how much bread and milk the national wage buys in the mart's first and last year."""
    views = open_marts(spark, source_dir)
    years = views.boundary_years()
    return cast_decimals_to_double(
        questions.purchasing_power(views.national(), years=years)
    )


def slowest_price_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the food with the lowest mean annual price growth."""
    return cast_decimals_to_double(
        questions.slowest_price_growth(open_marts(spark, source_dir).national())
    )


def price_wage_gap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return years when food prices grew faster than the national wage, with the rates and gap."""
    return cast_decimals_to_double(
        questions.price_wage_gap(open_marts(spark, source_dir).national())
    )


def significant_gap_years(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flag the years in `price_wage_gap` where the gap exceeds ten percentage points."""
    gaps = questions.price_wage_gap(open_marts(spark, source_dir).national())
    return cast_decimals_to_double(questions.flag_significant_gap_years(gaps))


def gdp_growth_ratios(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the ratios of wage and price growth to same-year and previous-year GDP growth."""
    return cast_decimals_to_double(
        questions.gdp_growth_ratios(*open_marts(spark, source_dir).gdp_inputs())
    )


def growth_ratio_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Classify each ratio in `gdp_growth_ratios` as faster, equal, slower or opposite."""
    ratios = questions.gdp_growth_ratios(*open_marts(spark, source_dir).gdp_inputs())
    return cast_decimals_to_double(questions.growth_ratio_labels(ratios))
