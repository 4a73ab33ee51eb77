"""Publishing of both marts under stable catalog names, with zero-downtime rebuilds and cleanup."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from wagebasket.folders import pin
from wagebasket.plans import marts
from wagebasket.sources.catalog import publish
from wagebasket.sources.stored import StoredTable


class PublishedMarts:
    """Marts stored under `folder` and exposed to readers through their catalog names.

    A name switches to a new build only once it is complete, so a failed rebuild leaves the previous
    build in place. Builds created by this instance are deleted when it replaces them. Builds from
    other runs are retained and listed by `superseded`.
    """

    def __init__(
        self, spark: SparkSession, folder: str, wage_price_name: str, macro_name: str
    ):
        self._spark = spark
        self._names = {"wage_price_mart": wage_price_name, "macro_mart": macro_name}
        self._tables = {
            mart: StoredTable(spark, f"{folder}/{mart}") for mart in self._names
        }

    def rebuild_wage_price_mart(
        self,
        payroll: DataFrame,
        industries: DataFrame,
        prices: DataFrame,
        categories: DataFrame,
    ) -> None:
        df = marts.wage_price_mart(payroll, industries, prices, categories)
        self._replace("wage_price_mart", df)

    def rebuild_macro_mart(self, economies: DataFrame, countries: DataFrame) -> None:
        """Rebuild the macro mart using the years of the published wage-price mart."""
        df = marts.macro_mart(economies, countries, self._read("wage_price_mart"))
        self._replace("macro_mart", df)

    def superseded(self) -> list[str]:
        """List the folders of replaced or incomplete builds that have not been deleted."""
        return [
            folder for table in self._tables.values() for folder in table.superseded()
        ]

    def totals(self) -> DataFrame:
        """Compute control totals per mart and year from the currently published tables."""
        measures = {
            "price_sum": "avg_price",
            "salary_sum": "avg_salary",
            "gdp_sum": "gdp",
        }
        wage_price, macro = (
            self._read(m).withColumn("mart_name", lit(m)) for m in self._names
        )
        grouped = wage_price.unionByName(macro, allowMissingColumns=True).groupBy(
            "mart_name", "year"
        )
        sums = [F.sum(column).alias(name) for name, column in measures.items()]
        return pin(grouped.agg(count("*").alias("row_count"), *sums))

    def _read(self, mart: str) -> DataFrame:
        return self._spark.table(self._names[mart])

    def _replace(self, mart: str, df: DataFrame) -> None:
        table = self._tables[mart]
        table.replace(df)
        publish(table, self._names[mart])
        table.free()
