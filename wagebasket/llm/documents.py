"""Build document keys and join results back to the source rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

from wagebasket.operators.joins import join_skewed
from wagebasket.operators.sizing import DEFAULT_LIMITS, Limits

# Ids may be null or duplicated, so documents use a composite key of id and text hash.
KEY = ("doc_id", "text_key")
KEY_SCHEMA = "doc_id bigint, text_key bigint"


def text_or_empty(col_name: str = "text") -> Column:
    """Return the text column with nulls replaced by an empty string."""
    return coalesce(col(col_name), lit(""))


def key_columns() -> list[Column]:
    return [col("doc_id").cast("long"), xxhash64(text_or_empty()).alias("text_key")]


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select only the key columns and `text`, with null text replaced by an empty string."""
    return docs.select(*key_columns(), text_or_empty().alias("text"))


def select_keyed_rows(docs: DataFrame) -> DataFrame:
    """Select the key columns and nest all input columns in a `row` struct to avoid name clashes."""
    return docs.select(struct("*").alias("row"), *key_columns())


def join_results(
    rows: DataFrame, results: DataFrame, how: str, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Join checkpointed `results` to `rows` on the document key, broadcasting small results.

    Otherwise `rows` is shuffled once, and heavily duplicated rows are spread across several tasks.
    """
    return join_skewed(rows, results, KEY, how, limits, null_safe=True, spread_by=())
