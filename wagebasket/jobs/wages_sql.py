"""DuckDB queries that cross-check the wage analyses."""

from wagebasket.functions.exact_sql import growth, mean_hundredths, to_double
from wagebasket.jobs.basket_sql import CHAINED_FOOD_INDEX
from wagebasket.jobs.common_sql import HAS_QUARTER, IS_HEADCOUNT, IS_WAGE, MART_CTES

ANNUAL_WAGES = f"""
WITH {MART_CTES}
SELECT year, industry AS industry_branch_code, industry_name AS industry_branch_name,
       {to_double("wage")} AS avg_salary, returns AS value_count
FROM wage_years
"""

WAGE_CHANGES = f"""
WITH {MART_CTES},
steps AS (
    SELECT *, lag(year) OVER w AS prev_year, lag(wage) OVER w AS wage0
    FROM wage_years WHERE year IS NOT NULL WINDOW w AS (PARTITION BY industry ORDER BY year)
)
SELECT industry AS industry_branch_code, year, industry_name AS industry_branch_name,
       {to_double("wage")} AS avg_salary, prev_year, {to_double("wage0")} AS prev_salary,
       {to_double("wage - wage0")} AS salary_diff,
       {to_double(growth("wage", "wage0"))} AS salary_growth_pct,
       if(wage < wage0, 1, 0) AS salary_decline_flag
FROM steps WHERE wage0 IS NOT NULL
"""

QUARTERLY_PAYROLL = f"""
WITH kinds AS (
    SELECT industry_branch_code, payroll_year, payroll_quarter, value_type_code = 5958 AS is_wage,
           calculation_code = 200 AS is_fte, {mean_hundredths("value")} AS mean
    FROM payroll
    WHERE {HAS_QUARTER} AND value IS NOT NULL AND calculation_code IN (100, 200)
      AND ({IS_WAGE} OR {IS_HEADCOUNT})
    GROUP BY ALL
),
quarters AS (
    SELECT industry_branch_code, payroll_year, payroll_quarter,
           max(mean) FILTER (is_wage AND is_fte) AS wage, {to_double("wage")} AS wage_fte,
           {to_double("max(mean) FILTER (is_wage AND NOT is_fte)")} AS wage_physical,
           {to_double("max(mean) FILTER (NOT is_wage AND is_fte)")} AS headcount_fte,
           {to_double("max(mean) FILTER (NOT is_wage AND NOT is_fte)")} AS headcount_physical
    FROM kinds GROUP BY 1, 2, 3
)
SELECT now.* EXCLUDE (wage), {to_double(growth("now.wage", "past.wage"))} AS wage_yoy_pct
FROM quarters now LEFT JOIN quarters past
  ON past.industry_branch_code IS NOT DISTINCT FROM now.industry_branch_code
 AND past.payroll_year = now.payroll_year - 1 AND past.payroll_quarter = now.payroll_quarter
"""

REAL_WAGES = f"""
WITH deflated AS (
    SELECT industry_branch_code, year, avg_salary, 100 * avg_salary / index_value AS real_salary
    FROM ({ANNUAL_WAGES}) JOIN ({CHAINED_FOOD_INDEX}) USING (year)
)
SELECT now.*, 100 * (now.real_salary / nullif(past.real_salary, 0) - 1) AS real_growth_pct
FROM deflated now LEFT JOIN deflated past
  ON past.industry_branch_code IS NOT DISTINCT FROM now.industry_branch_code
 AND past.year = now.year - 1
"""
