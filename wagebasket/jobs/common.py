"""Input and output helpers shared across jobs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import DecimalType

from wagebasket.plans import annual
from wagebasket.sources.stored import StoredTable
from wagebasket.sources.tables import Sources


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast decimal columns to double for easier use in charts and spreadsheets."""
    decimal_columns = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns({name: col(name).cast("double") for name in decimal_columns})


def overwrite_table(df: DataFrame, base_dir: str, table_name: str) -> DataFrame:
    """Overwrite `table_name` under `base_dir` and return the stored table."""
    return StoredTable(df.sparkSession, f"{base_dir}/{table_name}").replace(df)


def load_annual_wages(sources: Sources) -> DataFrame:
    return annual.annual_wages(*sources.require("payroll", "industries"))


def load_annual_prices(sources: Sources) -> DataFrame:
    return annual.annual_prices(*sources.require("prices", "categories"))
