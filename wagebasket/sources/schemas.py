"""Source table schemas and schema validation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    IntegralType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from wagebasket.functions.exact import RAW_DECIMAL

_INT = IntegerType()
_LONG = LongType()
_TEXT = StringType()
_TIME = TimestampNTZType()

_QUOTE_COLUMN_TYPES = {
    "date_from": _TIME,
    "date_to": _TIME,
    "category_code": _LONG,
    "region_code": _TEXT,
    "value": RAW_DECIMAL,
}

# The payload columns of a price quote, excluding its id and load timestamp.
QUOTE_COLUMNS = tuple(_QUOTE_COLUMN_TYPES)


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS = {
    "prices": _schema(id=_LONG, **_QUOTE_COLUMN_TYPES, loaded_at=_TIME),
    "price_revisions": _schema(
        revision_id=_LONG,
        price_id=_LONG,
        revised_at=_TIME,
        withdrawn=BooleanType(),
        **_QUOTE_COLUMN_TYPES,
    ),
    "price_file_lines": _schema(
        line_id=_LONG, file_name=_TEXT, line_no=_INT, line_text=_TEXT
    ),
    "payroll": _schema(
        id=_LONG,
        payroll_year=_INT,
        payroll_quarter=_INT,
        industry_branch_code=_TEXT,
        value_type_code=_LONG,
        calculation_code=_LONG,
        unit_code=_LONG,
        value=RAW_DECIMAL,
        loaded_at=_TIME,
    ),
    "categories": _schema(
        code=_LONG, name=_TEXT, price_value=DoubleType(), price_unit=_TEXT
    ),
    "countries": _schema(country=_TEXT, iso3=_TEXT, continent=_TEXT),
    "economies": _schema(
        country=_TEXT, year=_INT, gdp=RAW_DECIMAL, gini=RAW_DECIMAL, population=_LONG
    ),
    "industries": _schema(code=_TEXT, name=_TEXT),
    "price_regions": _schema(code=_TEXT, name=_TEXT),
    "payroll_value_types": _schema(code=_LONG, name=_TEXT),
    "payroll_units": _schema(code=_LONG, name=_TEXT),
    "payroll_calculations": _schema(code=_LONG, name=_TEXT),
}

# Maps each declared type to the source types that may be cast to it.
_COMPATIBLE_TYPES = {
    IntegerType: IntegralType,
    LongType: IntegralType,
    DoubleType: NumericType,
    DecimalType: NumericType,
    TimestampNTZType: (TimestampNTZType, TimestampType, DateType),
    StringType: StringType,
    BooleanType: BooleanType,
}


class SourceError(ValueError):
    """A source table is missing, lacks a column or has a column of an incompatible type."""


def conform_to_schema(df: DataFrame, name: str) -> DataFrame:
    """Select the declared columns of source table `name` and cast them to their declared types.

    Raises `SourceError` listing every column that is missing or has an incompatible type.
    """
    actual_types = {field.name.lower(): field.dataType for field in df.schema}
    errors = []
    for field in SCHEMAS[name]:
        actual_type = actual_types.get(field.name)
        if actual_type is None:
            errors.append(f"column {field.name} is missing")
        elif not isinstance(actual_type, _COMPATIBLE_TYPES[type(field.dataType)]):
            expected_type = field.dataType.simpleString()
            errors.append(
                f"column {field.name} is {actual_type.simpleString()}, not {expected_type}"
            )
    if errors:
        raise SourceError(f"Source table {name}: {'; '.join(errors)}")
    if df.schema == SCHEMAS[name]:
        return df
    return df.select(
        [_cast_column(field, actual_types[field.name]) for field in SCHEMAS[name]]
    )


def _cast_column(field: StructField, actual_type: DataType) -> Column:
    column = col(field.name)
    if isinstance(actual_type, FloatType):
        # Cast via string: widening the 32-bit float 16.12 directly would give 16.1200008392.
        column = column.cast("string").cast("double")
    return column.cast(field.dataType).alias(field.name)
