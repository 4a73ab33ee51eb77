"""DuckDB queries that cross-check the audits."""

from wagebasket.functions.exact_sql import to_unscaled_integer
from wagebasket.jobs.common_sql import HAS_QUARTER, IS_HEADCOUNT, IS_WAGE, MART_CTES
from wagebasket.plans.audits import FOREIGN_KEYS
from wagebasket.sources.schemas import SCHEMAS

PAYROLL_CODE_AUDIT = """
SELECT value_type_code, unit_code, t.name AS value_type_name, u.name AS unit_name,
       count(*) AS row_count,
       CASE WHEN value_type_code || '/' || unit_code IN ('5958/200', '316/80403') THEN 'ok'
            WHEN value_type_code || '/' || unit_code IN ('5958/80403', '316/200') THEN 'swapped'
            ELSE 'unknown' END AS status
FROM payroll
LEFT JOIN payroll_value_types t ON t.code = value_type_code
LEFT JOIN payroll_units u ON u.code = unit_code
GROUP BY ALL
"""


def build_column_profile_sql(table: str, column: str) -> str:
    """Build a query for the row, null and distinct counts of one column."""
    return f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
           count(*) - count({column}) AS null_count, count(DISTINCT {column}) AS distinct_count
    FROM {table}
    """


SOURCE_PROFILE = " UNION ALL ".join(
    build_column_profile_sql(table, column)
    for table in (
        "payroll",
        "industries",
        "prices",
        "categories",
        "economies",
        "countries",
    )
    for column in SCHEMAS[table].names
)

SOURCE_COVERAGE = f"""
WITH facts(table_name, level, value, period) AS (
    SELECT 'payroll', if(industry_branch_code IS NULL, 'total', 'detail'), value,
           if({HAS_QUARTER}, payroll_year::BIGINT * 100 + [1, 4, 7, 10][payroll_quarter], NULL)
    FROM payroll
    UNION ALL
    SELECT 'prices', if(region_code IS NULL, 'total', 'detail'), value,
           year(date_from) * 100 + month(date_from)
    FROM prices
    UNION ALL
    SELECT 'economies', 'detail', gdp, year::BIGINT * 100 + 1 FROM economies
)
SELECT table_name, level, count(*) AS row_count, count(*) - count(value) AS null_values,
       count(*) - count(period) AS undated_rows, count(DISTINCT period) AS period_count,
       min(period) AS first_period, max(period) AS last_period
FROM facts GROUP BY ALL
"""

LOOKUP_LINK_AUDIT = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, f.{column}::VARCHAR AS code,
           'unlisted' AS problem, count(*) AS row_count
    FROM {table} f ANTI JOIN {lookup_table} l ON f.{column} = l.{lookup_key}
    WHERE f.{column} IS NOT NULL GROUP BY f.{column}
    UNION ALL
    SELECT DISTINCT '{table}', '{column}', l.{lookup_key}::VARCHAR, 'unused', 0
    FROM {lookup_table} l ANTI JOIN {table} f ON f.{column} = l.{lookup_key}
    WHERE l.{lookup_key} IS NOT NULL
    """ for table, column, lookup_table, lookup_key in FOREIGN_KEYS)

REPEATED_PRICE_KEYS = """
SELECT category_code, region_code, date_from, count(*) AS row_count,
       count(DISTINCT id) AS id_count, count(DISTINCT value) AS value_count,
       min(value)::DOUBLE AS min_value, max(value)::DOUBLE AS max_value,
       CASE WHEN id_count = 1 THEN 'resent' WHEN value_count > 1 THEN 'conflicting'
            ELSE 'agreeing' END AS kind
FROM prices GROUP BY 1, 2, 3 HAVING count(*) >= 2
"""

PAYROLL_MISSING_QUARTERS = f"""
WITH dated AS (
    SELECT *, payroll_year::BIGINT * 4 + payroll_quarter - 1 AS step
    FROM payroll WHERE {HAS_QUARTER}
),
steps AS (SELECT unnest(generate_series(min(step), max(step))) AS step FROM dated),
cells AS (
    SELECT step, i.code AS industry, t.code AS value_type, c.code AS calculation
    FROM steps, (SELECT code FROM industries UNION ALL SELECT NULL) i,
         payroll_value_types t, payroll_calculations c
)
SELECT (cells.step // 4)::INT AS payroll_year, (cells.step % 4 + 1)::INT AS payroll_quarter,
       industry AS industry_branch_code, value_type AS value_type_code,
       calculation AS calculation_code, if(count(id) = 0, 'absent', 'null_only') AS problem
FROM cells LEFT JOIN dated
  ON dated.step = cells.step AND dated.industry_branch_code IS NOT DISTINCT FROM industry
 AND dated.value_type_code = value_type AND dated.calculation_code = calculation
GROUP BY cells.step, industry, value_type, calculation HAVING count(value) = 0
"""


def build_price_reconciliation_sql(group_keys: str) -> str:
    """Build a query reconciling national and regional prices by a select list of two group keys."""
    return f"""
WITH sides AS (
    SELECT {group_keys},
           count(value) FILTER (region_code IS NULL) AS national_count,
           count(value) FILTER (region_code IS NOT NULL) AS regional_count,
           avg(value) FILTER (region_code IS NULL) AS national_price,
           avg(value) FILTER (region_code IS NOT NULL) AS regional_price,
           {to_unscaled_integer("sum(value) FILTER (region_code IS NULL)")} * regional_count AS stated,
           {to_unscaled_integer("sum(value) FILTER (region_code IS NOT NULL)")} * national_count AS found
    FROM prices WHERE category_code IS NOT NULL AND date_from IS NOT NULL GROUP BY 1, 2
)
SELECT * EXCLUDE (stated, found),
       CASE WHEN national_price IS NULL THEN 'no_total' WHEN regional_price IS NULL THEN 'no_detail'
            WHEN 100 * abs(stated - found) > abs(found) THEN 'mismatch' ELSE 'match' END AS status
FROM sides
"""


RECONCILE_PRICE_TOTALS = build_price_reconciliation_sql("category_code, date_from")

RECONCILE_WAGE_TOTALS = f"""
WITH branches AS (
    SELECT payroll_year, payroll_quarter, calculation_code, industry_branch_code AS industry,
           avg(value) FILTER {IS_WAGE} AS wage, avg(value) FILTER {IS_HEADCOUNT} AS heads
    FROM payroll WHERE {HAS_QUARTER} AND calculation_code IN (100, 200) GROUP BY ALL
)
SELECT payroll_year, payroll_quarter, calculation_code,
       max(wage) FILTER (industry IS NULL) AS total_wage, count(industry) AS industry_count,
       avg(wage) FILTER (industry IS NOT NULL) AS plain_mean,
       sum(wage * heads) FILTER (industry IS NOT NULL AND heads > 0)
           / sum(heads) FILTER (industry IS NOT NULL AND heads > 0) AS weighted_mean,
       total_wage = weighted_mean
           OR round(abs(total_wage / weighted_mean - 1), 14) <= 0.01 AS is_match
FROM branches WHERE wage IS NOT NULL GROUP BY 1, 2, 3
"""

MART_ROW_ACCOUNTING = f"""
WITH {MART_CTES},
source_rows AS (
    SELECT 'payroll' AS table_name, payroll_year AS year, value,
           CASE WHEN value_type_code IS DISTINCT FROM 5958 THEN 'not_wage'
                WHEN calculation_code IS DISTINCT FROM 200 THEN 'not_full_time'
                WHEN unit_code IS DISTINCT FROM 200 THEN 'wrong_unit' END AS reason
    FROM payroll
    UNION ALL
    SELECT 'prices', year(date_from)::INT, value,
           CASE WHEN region_code IS NOT NULL THEN 'regional'
                WHEN code IS NULL THEN 'unlisted_category' END
    FROM prices LEFT JOIN categories ON code = category_code
),
judged AS (
    SELECT table_name, year,
           CASE WHEN reason IS NOT NULL THEN reason WHEN year IS NULL THEN 'undated'
                WHEN year NOT IN (SELECT year FROM mart) THEN 'year_not_shared'
                WHEN value IS NULL THEN 'no_value' ELSE 'used' END AS fate
    FROM source_rows
)
SELECT *, count(*) AS row_count FROM judged GROUP BY ALL
"""
