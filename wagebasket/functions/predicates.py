"""Filter predicates shared by the analyses."""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import col


def not_null(*columns: str) -> Column:
    """Match rows where all `columns` are non-null. Unlike `dropna`, this pushes down to Parquet."""
    return reduce(operator.and_, [col(column).isNotNull() for column in columns])
