"""DuckDB queries for the expected rows of the published marts."""

from wagebasket.jobs.study_sql import MACRO_MART, WAGE_PRICE_MART

PUBLISH_WAGE_PRICE_MART = WAGE_PRICE_MART

REPUBLISH_MACRO_MART = MACRO_MART
