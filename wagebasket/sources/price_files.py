"""Parse and load the lines of raw price files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    get,
    lit,
    localtimestamp,
    nullif,
    replace,
    split,
    trim,
    when,
)

from wagebasket.folders import pin
from wagebasket.functions.exact import RAW_DECIMAL
from wagebasket.functions.predicates import not_null
from wagebasket.operators.joins import filter_by_keys, drop_existing_keys
from wagebasket.operators.ordering import top_n_per_group
from wagebasket.operators.sizing import (
    DEFAULT_LIMITS,
    Limits,
    repartition_for_aggregation,
)
from wagebasket.sources.schemas import QUOTE_COLUMNS
from wagebasket.sources.stored import StoredTable

FIELDS = ("id", *QUOTE_COLUMNS)
_LINE_KEY = ["line_id", "file_name", "line_no"]

# A line is id;date_from;date_to;category_code;region_code;value, with optional spaces around each
# field and no quoting.
_HEADER_PREFIX = "id;"
_CODE_PATTERN = "[0-9]{1,18}"
_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_REGION_PATTERN = "[^;]*+"
_VALUE_PATTERN = "-?[0-9]{1,18}(?:[.,][0-9]{1,10})?"
_LINE_PATTERN = (
    r"\A *+"
    + " *+; *+".join(
        [
            _CODE_PATTERN,
            _DATE_PATTERN,
            _DATE_PATTERN,
            _CODE_PATTERN,
            _REGION_PATTERN,
            _VALUE_PATTERN,
        ]
    )
    + r" *+\z"
)


def parse_price_lines(lines: DataFrame) -> DataFrame:
    """Add a `status` (header, ok or bad) and the typed fields, which are null unless it is ok."""

    def get_field(name: str) -> Column:
        return trim(get("fields", FIELDS.index(name)))

    def parse_date_as_timestamp(name: str) -> Column:
        return get_field(name).try_cast("date").cast("timestamp_ntz")

    text = col("line_text")
    typed = lines.withColumn(
        "fields", when(text.rlike(_LINE_PATTERN), split(text, ";"))
    ).withColumns(
        {
            "id": get_field("id").cast("long"),
            "date_from": parse_date_as_timestamp("date_from"),
            "date_to": parse_date_as_timestamp("date_to"),
            "category_code": get_field("category_code").cast("long"),
            "region_code": nullif(get_field("region_code"), lit("")),
            "value": replace(get_field("value"), lit(","), lit(".")).cast(RAW_DECIMAL),
        }
    )
    is_valid = not_null("date_from", "date_to")
    status = (
        when(is_valid, "ok")
        .when(text.startswith(_HEADER_PREFIX), "header")
        .otherwise("bad")
    )
    return typed.select(
        *lines.columns,
        status.alias("status"),
        *[when(is_valid, col(name)).alias(name) for name in FIELDS],
    )


def store_price_lines(parsed: DataFrame, folder: str) -> None:
    """Append new lines to `loaded_prices` or `quarantined_lines` under `folder`, based on status."""
    rows_by_table = {
        "loaded_prices": parsed.filter(col("status") == "ok").select(
            *_LINE_KEY, *FIELDS, localtimestamp().alias("loaded_at")
        ),
        "quarantined_lines": parsed.filter(col("status") == "bad").select(
            *_LINE_KEY, "line_text"
        ),
    }
    for name, df in rows_by_table.items():
        table = StoredTable(parsed.sparkSession, f"{folder}/{name}", df.schema)
        table.append(drop_existing_keys(df, table.read(), _LINE_KEY))


def new_quotes(
    parsed: DataFrame, prices: DataFrame, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Return the first valid line for each id not in `prices`. Materialize `parsed` with `pin` first."""
    valid_lines = parsed.filter(col("status") == "ok").select(*_LINE_KEY, *FIELDS)
    repartitioned = repartition_for_aggregation(valid_lines, ["id"], limits)
    deduplicated = pin(
        top_n_per_group(repartitioned, ["id"], ["line_id"], 1, "place").drop("place")
    )
    return drop_existing_keys(deduplicated, prices, ["id"], limits)


def get_rejected_lines(
    parsed: DataFrame, accepted: DataFrame, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Return the non-header lines missing from `accepted`, each with a rejection `reason`."""
    reason = when(col("status") == "bad", "unreadable").otherwise("id_taken")
    data_lines = parsed.filter(col("status") != "header")
    rejected = filter_by_keys(
        data_lines, accepted.select(_LINE_KEY), "left_anti", limits
    )
    return rejected.select(*_LINE_KEY, "line_text", reason.alias("reason"))
