"""Exactly-once ingestion of streamed price quotes."""

from pyspark.sql import DataFrame

from wagebasket.folders import pin
from wagebasket.operators.sizing import fits_broadcast
from wagebasket.plans.facts import is_national_price, join_fact_names, select_code_names
from wagebasket.sources.stored import StoredTable, partition_by_range
from wagebasket.streaming.runner import AVAILABLE_NOW, Pace, consume_rows

_ENRICHMENT_SCHEMA = "category_name string, region_name string, is_national boolean"


def ingest_prices(
    prices: DataFrame,
    categories: DataFrame,
    regions: DataFrame,
    folder: str,
    options: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Enrich new quotes with names, append them to `received_prices` and return that table.

    Ids are deduplicated against the table itself, so a duplicate is detected however late it
    arrives. The table is partitioned by id range, and a batch scans only the ranges of its ids.
    """
    schema = f"{prices.schema.toDDL()}, {_ENRICHMENT_SCHEMA}"
    path = f"{folder}/received_prices"
    received = StoredTable(
        prices.sparkSession, path, schema, partition=partition_by_range("id")
    )

    def append_new_quotes(batch: DataFrame, label: str) -> None:
        quotes = batch
        if received.labels():
            quotes = pin(
                batch.join(received.lookup(batch.select("id")), "id", "left_anti")
            )
        quotes = received.gather(quotes)
        with_names = join_fact_names(
            join_fact_names(quotes, "category", categories), "region", regions
        )
        enriched = with_names.select(
            *batch.columns,
            "category_name",
            "region_name",
            is_national_price().alias("is_national"),
        )
        # The joins preserve partitioning unless a lookup table is too large to broadcast.
        lookup_tables = select_code_names(categories, "category"), select_code_names(
            regions, "region"
        )
        received.append(
            enriched, label, gathered=all(map(fits_broadcast, lookup_tables))
        )

    consume_rows(prices, append_new_quotes, folder, options)
    return received.read()
