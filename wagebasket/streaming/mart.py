"""A stored wage-price mart updated incrementally, without reprocessing old source rows."""

from datetime import date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from wagebasket.operators.joins import join_calendar
from wagebasket.operators.series import distinct_years
from wagebasket.parallel import map_concurrently
from wagebasket.plans import annual, marts
from wagebasket.sources.stored import StoredTable
from wagebasket.streaming.runner import AVAILABLE_NOW, Pace, consume_rows
from wagebasket.streaming.totals import TOTALS_SCHEMA, merge_totals

_WAGE_TOTALS_SCHEMA = f"year int, industry_branch_code string, {TOTALS_SCHEMA}"
_PRICE_TOTALS_SCHEMA = f"year int, category_code bigint, {TOTALS_SCHEMA}"
_WATERMARKS_SCHEMA = "payroll timestamp_ntz, prices timestamp_ntz"


class IncrementalMart:
    """The mart under `folder`, stored alongside the sums and counts used to compute its means.

    Load a given folder with only one of `take_in`, `catch_up` and `follow`. The lookup tables must
    not change between loads.
    """

    def __init__(self, folder: str, industries: DataFrame, categories: DataFrame):
        spark = industries.sparkSession
        self._folder = folder
        self._industries = industries
        self._categories = categories
        self._wages = StoredTable(
            spark, f"{folder}/wage_totals", _WAGE_TOTALS_SCHEMA, annual.WAGE_KEY
        )
        self._prices = StoredTable(
            spark, f"{folder}/price_totals", _PRICE_TOTALS_SCHEMA, annual.PRICE_KEY
        )
        self.table = StoredTable(
            spark, f"{folder}/wage_price_mart", marts.MART_SCHEMA, marts.MART_KEY
        )

    def take_in(self, payroll: DataFrame, prices: DataFrame, label: str) -> None:
        """Ingest new source rows for any year. An already committed `label` is a no-op."""
        self._add(
            annual.select_wage_records(payroll),
            annual.select_national_quotes(prices),
            label,
        )

    def catch_up(self, payroll: DataFrame, prices: DataFrame, cutoff: date) -> str:
        """Backfill the rows loaded before `cutoff` once, then ingest those loaded since the last call.

        Returns the label of the initial load. Each increment's `loaded_at` high watermarks, one per
        table, are stored before its rows, so a restart resumes the same increment. Rows up to the
        watermarks are never read again and may be archived. If old rows are redelivered with their
        original `loaded_at`, use `follow`, which tracks files instead.
        """
        initial_label = f"before-{cutoff}"
        watermarks = StoredTable(
            self.table.spark, f"{self._folder}/increment_bounds", _WATERMARKS_SCHEMA
        )
        if watermarks.labels()[:1] not in ([], [initial_label]):
            raise ValueError(f"{self._folder} holds a mart of another cut-off")
        sources = (payroll, prices)
        loaded_at = col("loaded_at")

        def read_after_watermarks(label: str) -> list[DataFrame]:
            lower_bounds = watermarks.read(label).first()
            return [
                df.filter(loaded_at > _timestamp_literal(bound))
                for df, bound in zip(sources, lower_bounds)
            ]

        def save_watermarks(label: str, upper_bounds: list[datetime]) -> None:
            watermark_df = self.table.spark.range(0, 1, numPartitions=1).select(
                *map(_timestamp_literal, upper_bounds)
            )
            watermarks.replace(watermark_df.toDF("payroll", "prices"), label)

        def ingest_pending_increment() -> None:
            *prior_labels, label = watermarks.labels()
            if label not in self.table.labels():
                pending = zip(
                    (
                        read_after_watermarks(prior_labels[-1])
                        if prior_labels
                        else sources
                    ),
                    watermarks.read().first(),
                )
                self.take_in(
                    *(
                        df.filter(loaded_at <= _timestamp_literal(bound))
                        for df, bound in pending
                    ),
                    label,
                )

        if not watermarks.labels():
            save_watermarks(
                initial_label,
                [datetime.combine(cutoff, time.min) - timedelta.resolution] * 2,
            )
        ingest_pending_increment()
        max_loaded_at = [
            df.agg(F.max(loaded_at)).first()[0]
            for df in read_after_watermarks(watermarks.labels()[-1])
        ]
        if any(max_loaded_at):
            upper_bounds = [
                new or old for new, old in zip(max_loaded_at, watermarks.read().first())
            ]
            save_watermarks(f"increment-{len(watermarks.labels())}", upper_bounds)
            ingest_pending_increment()
        return initial_label

    def follow(
        self, payroll: DataFrame, prices: DataFrame, options: Pace = AVAILABLE_NOW
    ) -> None:
        """Ingest the payroll and price streams in one query, so the mart has a single writer."""
        wage_records = annual.select_wage_records(payroll).withColumn(
            "is_wage", lit(True)
        )
        quotes = annual.select_national_quotes(prices).withColumn("is_wage", lit(False))

        def ingest_batch(batch: DataFrame, label: str) -> None:
            batch.persist()
            try:
                self._add(batch.filter("is_wage"), batch.filter("NOT is_wage"), label)
            finally:
                batch.unpersist()

        consume_rows(
            wage_records.unionByName(quotes, allowMissingColumns=True),
            ingest_batch,
            self._folder,
            options,
        )

    def changes_since(self, label: str) -> DataFrame:
        """Return the mart's rows, marked inserted, updated or unchanged since increment `label`."""
        comparison = marts.join_marts_for_comparison(
            *self._annual_tables(None), *self._annual_tables(label)
        )
        change_kind = (
            when(col("other").isNull(), "inserted")
            .when(
                struct("avg_price", "avg_salary").eqNullSafe(col("other")), "unchanged"
            )
            .otherwise("updated")
        )
        return comparison.withColumn("change_kind", change_kind).drop("other")

    def _add(self, wage_records: DataFrame, quotes: DataFrame, label: str) -> None:
        committed_labels = self.table.labels()
        if label in committed_labels:
            return
        increments = {self._wages: wage_records, self._prices: quotes}

        def upsert_totals(totals: StoredTable) -> DataFrame:
            increment = annual.aggregate_value_totals(increments[totals], totals.key)
            totals.upsert(merge_totals(totals, increment), label)
            return totals.rows_written(label)

        updated_wages, updated_prices = map_concurrently(
            self.table.spark, upsert_totals, increments
        )
        changes = self._mart_rows(updated_prices, self._wages.read())
        if committed_labels:
            # An updated wage also affects that year's rows for categories with no new quotes.
            same_year_prices = join_calendar(
                self._prices.read(), distinct_years(updated_wages), "year", "semi"
            )
            unchanged_prices = same_year_prices.join(
                updated_prices, self._prices.key, "left_anti"
            )
            changes = changes.union(self._mart_rows(unchanged_prices, updated_wages))
        self.table.upsert(changes, label)

    def _mart_rows(self, price_totals: DataFrame, wage_totals: DataFrame) -> DataFrame:
        return marts.sorted_mart(*self._means(price_totals, wage_totals))

    def _annual_tables(self, as_of: str | None) -> tuple[DataFrame, DataFrame]:
        return self._means(self._prices.read(as_of), self._wages.read(as_of))

    def _means(
        self, price_totals: DataFrame, wage_totals: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        return (
            annual.prices_from_totals(price_totals, self._categories),
            annual.wages_from_totals(wage_totals, self._industries),
        )


def _timestamp_literal(at: datetime) -> Column:
    return lit(at.isoformat()).cast("timestamp_ntz")
