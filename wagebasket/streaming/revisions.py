"""Stored price tables that are kept up to date with revisions.

Both quote tables track the latest revision for each id, including withdrawals, so out-of-order and
duplicate revisions have no effect. The tables are range-partitioned by id, and each batch reads and
writes only the partitions that contain its ids.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when
from pyspark.sql.types import StructType

from wagebasket.folders import pin
from wagebasket.functions.exact import divide_rounded
from wagebasket.functions.predicates import not_null
from wagebasket.plans import facts
from wagebasket.plans.annual import PRICE_KEY, aggregate_value_totals
from wagebasket.plans.revisions import (
    RECENCY_COLUMNS,
    get_latest_revisions,
    filter_newer_revisions,
)
from wagebasket.sources.schemas import QUOTE_COLUMNS, SCHEMAS
from wagebasket.sources.stored import StoredTable, partition_by_range
from wagebasket.streaming.runner import AVAILABLE_NOW, Pace, consume_rows
from wagebasket.streaming.totals import merge_totals

_INITIAL_LOAD_LABEL = "delivered"

_REVISED_SCHEMA = StructType(
    [
        SCHEMAS["prices"]["id"],
        *(
            SCHEMAS["price_revisions"][name]
            for name in (*QUOTE_COLUMNS, *RECENCY_COLUMNS, "withdrawn")
        ),
    ]
).add("delivered", "boolean")


def _with_null_revision_columns(quotes: DataFrame) -> DataFrame:
    return quotes.withColumns(
        {
            "revised_at": lit(None).cast("timestamp_ntz"),
            "revision_id": lit(None).cast("long"),
        }
    )


class RevisedPrices:
    """A stored copy of the prices into which revisions are merged.

    Quotes and revisions may arrive in any order and with any batching. Each call atomically
    upserts only the changed rows.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = StoredTable(
            spark, path, _REVISED_SCHEMA, ["id"], partition=partition_by_range("id")
        )

    def add(self, prices: DataFrame) -> None:
        """Insert quotes not previously delivered, preserving any revisions that arrived first."""
        quotes = _with_null_revision_columns(
            self._table.gather(prices.select("id", *QUOTE_COLUMNS))
        )
        changes = quotes.withColumn("withdrawn", lit(False))
        is_initial_load = not self._table.labels()
        if not is_initial_load:
            changes = pin(changes)
            existing = self._table.lookup(changes.select("id"))
            early_revisions = existing.filter(~col("delivered")).drop("delivered")
            changes = changes.join(existing, "id", "left_anti").unionByName(
                early_revisions
            )
        self._store(
            changes.withColumn("delivered", lit(True)), gathered=is_initial_load
        )

    def merge(self, revisions: DataFrame) -> None:
        """Apply the revisions that are newer than the stored rows."""
        latest = pin(get_latest_revisions(revisions))
        existing = self._table.lookup(latest.select("id")).select(
            "id", *RECENCY_COLUMNS, "delivered"
        )
        changes = filter_newer_revisions(latest, existing)
        delivered = coalesce("superseded.delivered", lit(False))
        self._store(changes.withColumn("delivered", delivered))

    def _store(self, changes: DataFrame, gathered: bool = False) -> None:
        self._table.upsert(changes.select(_REVISED_SCHEMA.names), gathered=gathered)

    def read(self) -> DataFrame:
        """Return the active (non-withdrawn) quotes with their `origin` and `revision_id`."""
        origin = (
            when(col("revision_id").isNull(), "original")
            .when(col("delivered"), "updated")
            .otherwise("inserted")
        )
        active_quotes = self._table.read().filter(~col("withdrawn"))
        return active_quotes.select(
            "id", *QUOTE_COLUMNS, origin.alias("origin"), "revision_id"
        )


def follow_revised_prices(
    prices: DataFrame,
    revisions: DataFrame,
    categories: DataFrame,
    folder: str,
    options: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally update `revised_annual_prices` from a stream of `revisions` and return it.

    Each revision subtracts the quote's old value from its previous year and category and adds the
    new value, so groups are never rescanned. `prices` is read only during the initial load.
    """
    is_eligible = facts.is_national_price() & not_null(
        "category_code", "date_from", "value"
    )
    group_columns = [facts.quote_year(), "category_code"]
    initial_quotes = _with_null_revision_columns(
        prices.filter(is_eligible).select("id", *group_columns, "value")
    )
    spark = prices.sparkSession
    path = f"{folder}/counted_quotes"
    quotes_table = StoredTable(
        spark, path, initial_quotes.schema, ["id"], partition=partition_by_range("id")
    )
    annual_table = StoredTable(spark, f"{folder}/revised_annual_prices", key=PRICE_KEY)

    def upsert_annual_prices(totals: DataFrame, label: str) -> None:
        avg_price = divide_rounded(col("value_total"), col("value_count"))
        listed_totals = facts.filter_listed_codes(
            totals.filter("value_count > 0"), "category_code", categories
        )
        annual_table.upsert(
            listed_totals.withColumn("avg_price", avg_price),
            label,
            totals.filter("value_count = 0"),
        )

    def apply_revisions(batch: DataFrame, label: str) -> None:
        latest = pin(get_latest_revisions(batch))
        changes = pin(
            filter_newer_revisions(
                latest, quotes_table.lookup(latest.select("id"))
            ).select(
                "id",
                *group_columns,
                when(is_eligible & ~col("withdrawn"), col("value")).alias("value"),
                *RECENCY_COLUMNS,
                "superseded",
            )
        )
        # Write the aggregates first: a retried batch must still find the old quote values to subtract.
        upsert_annual_prices(
            pin(merge_totals(annual_table, _compute_net_deltas(changes))), label
        )
        quotes_table.upsert(changes.drop("superseded"), label)

    if _INITIAL_LOAD_LABEL not in quotes_table.labels():
        quotes_table.upsert(
            quotes_table.gather(initial_quotes), _INITIAL_LOAD_LABEL, gathered=True
        )
    if not annual_table.labels():
        upsert_annual_prices(
            aggregate_value_totals(quotes_table.read(), PRICE_KEY), _INITIAL_LOAD_LABEL
        )
    consume_rows(revisions, apply_revisions, folder, options)
    return annual_table.read().drop("value_total")


def _compute_net_deltas(changes: DataFrame) -> DataFrame:
    added = changes.select(*PRICE_KEY, "value", lit(1).alias("sign"))
    removed = changes.select("superseded.*").select(*PRICE_KEY, -col("value"), lit(-1))
    return (
        added.union(removed)
        .filter(not_null("value"))
        .groupBy(*PRICE_KEY)
        .agg(F.sum("value").alias("value_total"), F.sum("sign").alias("value_count"))
    )
