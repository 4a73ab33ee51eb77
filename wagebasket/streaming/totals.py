"""Running sums and counts for incremental aggregation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagebasket.folders import pin
from wagebasket.sources.stored import StoredTable

TOTALS_SCHEMA = "value_total decimal(38,10), value_count bigint"


def merge_totals(table: StoredTable, increment: DataFrame) -> DataFrame:
    """Return the totals in `increment` (one row per key) plus the stored totals for the same keys."""
    if not table.labels():
        return increment
    increment = pin(increment)
    existing = table.lookup(increment.select(table.key)).select(increment.columns)
    sum_exprs = [
        F.sum(name).alias(name) for name in increment.columns if name not in table.key
    ]
    return increment.unionByName(existing).groupBy(table.key).agg(*sum_exprs)
