"""Mart views used by the analyses, read from stored marts or derived from the source tables."""

from pyspark.sql import DataFrame, SparkSession

from wagebasket.folders import pin
from wagebasket.operators import series
from wagebasket.operators.joins import join_calendar
from wagebasket.operators.sizing import partitions_before_fan_out
from wagebasket.parallel import map_concurrently
from wagebasket.plans import annual, marts, questions
from wagebasket.plans.facts import is_total_wage
from wagebasket.sources.tables import MARTS_PREFIX, Sources
from wagebasket.study import MACRO_SOURCES, MART_SOURCES, Study


class DerivedMarts:
    """Computes only the requested view, scanning each fact table once."""

    def __init__(self, sources: Sources):
        self._sources = sources
        self._pinned: list[DataFrame] = []

    def annual_tables(self, reused: bool = False) -> list[DataFrame]:
        """Return annual prices and wages for all years, pinning them if `reused` is set."""
        if self._pinned:
            return self._pinned
        payroll, industries, prices, categories = self._sources.require(*MART_SOURCES)
        tables = [
            annual.annual_prices(prices, categories),
            annual.annual_wages(payroll, industries),
        ]
        if reused:
            tables = self._pinned = map_concurrently(self._sources.spark, pin, tables)
        return tables

    def food_years(self) -> DataFrame:
        """Return annual prices for the mart's years, without the fan-out by industry."""
        prices, wages = self.annual_tables(reused=True)
        return join_calendar(prices, series.distinct_years(wages), "year", "left_semi")

    def boundary_years(self) -> DataFrame:
        """Return the first and last years of the wage-price mart."""
        return series.boundary_years(self.food_years())

    def indicators(self) -> DataFrame:
        """Return the macro mart's indicators for all years."""
        economies, countries = self._sources.require(*MACRO_SOURCES)
        return marts.country_indicators(
            economies, countries, marts.continent_members(countries)
        )

    def whole(self) -> DataFrame:
        """Return the full wage-price mart."""
        return marts.align_on_year(*self.annual_tables(reused=True))

    def by_food(self, years: DataFrame | None = None) -> DataFrame:
        """Return the wage-price mart, optionally filtered to `years`.

        Prices are repartitioned by food category before the join fans them out by industry.
        """
        prices, wages = self.annual_tables(reused=True)
        prices = _filter_years(prices, years)
        partitioned_prices = prices.repartition(
            partitions_before_fan_out(prices), "category_code"
        )
        return marts.align_on_year(partitioned_prices, wages)

    def national(self, reused: bool = False) -> DataFrame:
        """Return the wage-price mart rows for the all-industry wage."""
        return marts.national_rows(*self.annual_tables(reused))

    def industry_years(self) -> DataFrame:
        """Return the wage-price mart aggregated to one row per industry and year."""
        return marts.industry_years(*self.annual_tables())

    def macro(self) -> DataFrame:
        """Return the macro mart."""
        economies, countries, *_ = self._sources.require(*MACRO_SOURCES, *MART_SOURCES)
        return marts.macro_mart(economies, countries, self.industry_years())

    def gdp_inputs(self) -> tuple[DataFrame, DataFrame]:
        """Return the national rows and the indicators that the GDP comparison joins on year."""
        self._sources.require(*MART_SOURCES, *MACRO_SOURCES)
        return self.national(), self.indicators()


class StoredMarts:
    """Provides the same views from a study's stored marts, without reading any source table."""

    def __init__(self, study: Study):
        self._study = study

    def whole(self) -> DataFrame:
        return self._study.table("wage_price_mart").read()

    def boundary_years(self) -> DataFrame:
        return series.boundary_years(self.whole())

    def by_food(self, years: DataFrame | None = None) -> DataFrame:
        return _filter_years(self.whole(), years)

    def national(self, reused: bool = False) -> DataFrame:
        df = self.whole().filter(is_total_wage())
        return pin(df) if reused else df

    def industry_years(self) -> DataFrame:
        return questions.aggregate_by_industry_and_year(self.whole())

    def macro(self) -> DataFrame:
        return self._study.table("macro_mart").read()

    def gdp_inputs(self) -> tuple[DataFrame, DataFrame]:
        return self.national(), self.macro()


def open_marts(spark: SparkSession, location: str) -> DerivedMarts | StoredMarts:
    """Open stored marts for `marts:FOLDER`, or derive them from the sources at `location`."""
    if str(location).startswith(MARTS_PREFIX):
        return StoredMarts(Study(spark, location.removeprefix(MARTS_PREFIX)))
    return DerivedMarts(Sources(spark, location))


def _filter_years(df: DataFrame, years: DataFrame | None) -> DataFrame:
    return df if years is None else join_calendar(df, years, "year", "left_semi")
