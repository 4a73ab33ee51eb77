"""DuckDB queries that cross-check the source data extracts."""

from wagebasket.jobs.common_sql import IS_FULL_TIME_WAGE, STAPLE_NAMES

_SELECT_ALL_COLUMNS = "SELECT * REPLACE (value::DOUBLE AS value)"
_IS_SWAPPED = "(value_type_code || '/' || unit_code IN ('5958/80403', '316/200'))"

CHECKED_PAYROLL = f"{_SELECT_ALL_COLUMNS} FROM payroll"

LABELLED_PAYROLL = """
SELECT id, payroll_year, payroll_quarter,
       (SELECT name FROM industries WHERE code = industry_branch_code) AS industry_branch_name,
       (SELECT name FROM payroll_value_types WHERE code = value_type_code) AS value_type_name,
       (SELECT name FROM payroll_calculations WHERE code = calculation_code) AS calculation_name,
       (SELECT name FROM payroll_units WHERE code = unit_code) AS unit_name,
       value::DOUBLE AS value
FROM payroll
"""

WAGE_RETURNS = f"""
SELECT payroll_year AS year, industry_branch_code, value::DOUBLE AS value
FROM payroll WHERE {IS_FULL_TIME_WAGE}
"""

NAMED_WAGE_RETURNS = f"""
SELECT industry_branch_code, year, value,
       (SELECT name FROM industries WHERE code = industry_branch_code) AS industry_branch_name
FROM ({WAGE_RETURNS})
"""

SWAPPED_UNIT_FLAGS = f"""
SELECT id, value_type_code, unit_code, if({_IS_SWAPPED}, 1, 0) AS swapped_flag FROM payroll
"""

UNIT_REPAIR_PREVIEW = f"""
SELECT * REPLACE (if(value_type_code = 5958, 200, 80403)::BIGINT AS unit_code)
FROM ({CHECKED_PAYROLL}) WHERE {_IS_SWAPPED}
"""

NATIONAL_QUOTES = """
SELECT year(date_from)::INT AS year, category_code, value::DOUBLE AS value
FROM prices WHERE region_code IS NULL
"""

NAMED_NATIONAL_QUOTES = f"""
SELECT category_code, year, value, name AS category_name
FROM ({NATIONAL_QUOTES}) JOIN categories ON code = category_code
"""

STAPLE_QUOTES = f"{NAMED_NATIONAL_QUOTES} WHERE name IN {STAPLE_NAMES}"

REGIONAL_QUOTES = f"{_SELECT_ALL_COLUMNS} FROM prices WHERE region_code IS NOT NULL AND value IS NOT NULL"

REVERSED_PERIODS = f"{_SELECT_ALL_COLUMNS} FROM prices WHERE date_from > date_to"

QUOTE_YEARS = "SELECT id, year(date_from)::INT AS year, year(date_to)::INT AS end_year FROM prices"

QUOTE_DELAYS = """
SELECT id, category_code, region_code, (loaded_at::DATE - date_to::DATE)::INT AS delay_days
FROM prices
"""

ROUNDED_QUOTES = """
SELECT id, value::DOUBLE AS value, round(prices.value, 2)::DOUBLE AS price,
       round(prices.value)::DOUBLE AS whole_price
FROM prices
"""
