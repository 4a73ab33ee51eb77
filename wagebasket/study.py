"""Resumable study pipeline that builds two marts, then derives five answer tables from them."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from wagebasket import codes
from wagebasket.operators.sizing import (
    DEFAULT_LIMITS,
    Limits,
    repartition_for_aggregation,
)
from wagebasket.parallel import map_concurrently
from wagebasket.plans import annual, marts, questions
from wagebasket.plans.facts import is_total_wage
from wagebasket.sources.catalog import refresh_published_tables
from wagebasket.sources.stored import StoredTable
from wagebasket.sources.tables import Sources, short_digest

MART_SOURCES = ("payroll", "industries", "prices", "categories")
MACRO_SOURCES = ("economies", "countries")
_SUMMARY_TABLE = "run_summary"


@dataclass(frozen=True)
class Scope:
    """The country, continent and foods that the study covers."""

    country_code: str = codes.HOME_COUNTRY
    continent: str = codes.HOME_CONTINENT
    foods: tuple[str, ...] = codes.STAPLE_FOODS


DEFAULT_SCOPE = Scope()


class Study:
    """Build and store the study's outputs under `folder`, one table per output.

    Published catalog tables are refreshed each time their output is rebuilt.
    """

    def __init__(self, spark: SparkSession, folder: str, scope: Scope = DEFAULT_SCOPE):
        self.spark = spark
        self.folder = folder
        self.scope = scope

    def table(self, name: str) -> StoredTable:
        return StoredTable(self.spark, f"{self.folder}/{name}")

    def build_wage_price_mart(
        self, sources: Sources, run_label: str | None = None
    ) -> DataFrame:
        """Store the wage-price mart and return it."""
        tables = [sources[name] for name in MART_SOURCES]
        return self._produce(
            "wage_price_mart", run_label, marts.wage_price_mart, *tables
        )

    def build_macro_mart(
        self, sources: Sources, run_label: str | None = None
    ) -> DataFrame:
        """Store the macro mart for the years of the stored wage-price mart and return it.

        If the wage-price mart is not stored, the years are derived from the annual wages and prices.
        """
        mart_table = self.table("wage_price_mart")
        years = (
            mart_table.read()
            if mart_table.labels()
            else _get_mart_years(*sources.require(*MART_SOURCES))
        )
        tables = [*sources.require(*MACRO_SOURCES), years]
        return self._produce(
            "macro_mart", run_label, marts.macro_mart, *tables, self.scope.continent
        )

    def answer_questions(
        self, run_label: str | None = None, limits: Limits = DEFAULT_LIMITS
    ) -> dict[str, DataFrame]:
        """Store the five answers and return them by name. Reads only the two stored marts."""
        mart = self.table("wage_price_mart").read()
        macro_mart = self.table("macro_mart").read()
        foods = self.scope.foods
        country = self.scope.country_code
        steps = {
            "wage_declines": (questions.wage_declines, mart),
            "purchasing_power": (questions.purchasing_power, mart, foods),
            "slowest_price_growth": (_find_slowest_price_growth, mart, limits),
            "price_wage_gap": (questions.price_wage_gap, mart),
            "gdp_growth_ratios": (
                questions.gdp_growth_ratios,
                mart,
                macro_mart,
                country,
            ),
        }
        answers = map_concurrently(
            self.spark, lambda name: self._produce(name, run_label, *steps[name]), steps
        )
        return dict(zip(steps, answers))

    def build_around(self, mart: DataFrame, sources: Sources) -> dict[str, DataFrame]:
        """Store the given wage-price mart and its six downstream outputs, and return all seven."""
        return {
            "wage_price_mart": self._produce("wage_price_mart", None, lambda: mart),
            "macro_mart": self.build_macro_mart(sources),
            **self.answer_questions(),
        }

    def run(self, sources: Sources) -> DataFrame:
        """Build all seven outputs and return the row count and year range of each.

        If the previous run was interrupted, its completed outputs are reused, unless the sources
        or the scope have changed, or a source is a view, whose changes cannot be detected.
        """
        run_label = self._run_label(sources)
        outputs = {
            "wage_price_mart": self.build_wage_price_mart(sources, run_label),
            "macro_mart": self.build_macro_mart(sources, run_label),
            **self.answer_questions(run_label),
        }
        return self._produce(_SUMMARY_TABLE, run_label, _summarise, outputs)

    def _run_label(self, sources: Sources) -> str:
        """Validate the sources and return the run label. A run is complete once its summary is stored."""
        source_names = (*MART_SOURCES, *MACRO_SOURCES)
        sources.require(*source_names)
        input_digest = short_digest((self.scope, sources.fingerprint(*source_names)))
        finished_runs = len(self.table(_SUMMARY_TABLE).labels())
        return f"run-{finished_runs + 1}-{input_digest}"

    def _produce(
        self,
        name: str,
        run_label: str | None,
        build_plan: Callable[..., DataFrame],
        *inputs: object,
    ) -> DataFrame:
        table = self.table(name)
        if table.labels()[-1:] != [run_label]:
            table.replace(build_plan(*inputs), run_label)
        refresh_published_tables(table)
        return table.read()


def _get_mart_years(
    payroll: DataFrame, industries: DataFrame, prices: DataFrame, categories: DataFrame
) -> DataFrame:
    annual_dfs = annual.annual_prices(prices, categories), annual.annual_wages(
        payroll, industries
    )
    return marts.industry_years(*annual_dfs).select("year")


def _find_slowest_price_growth(mart: DataFrame, limits: Limits) -> DataFrame:
    """Find the slowest price growth, sizing partitions by row count.

    This is the only question that sorts one row per food category and year.
    """
    by_category = repartition_for_aggregation(
        mart.filter(is_total_wage()), ["category_code"], limits
    )
    return questions.slowest_price_growth(by_category)


def _summarise(outputs: dict[str, DataFrame]) -> DataFrame:
    def summarise_output(name: str, df: DataFrame) -> DataFrame:
        year = col("year") if "year" in df.columns else lit(None).cast("int")
        return df.agg(
            lit(name).alias("output_name"),
            count("*").alias("row_count"),
            F.min(year).alias("first_year"),
            F.max(year).alias("last_year"),
        )

    return reduce(
        DataFrame.union, [summarise_output(name, df) for name, df in outputs.items()]
    )
