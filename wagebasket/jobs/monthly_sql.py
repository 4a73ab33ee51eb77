"""DuckDB queries that cross-check the monthly analyses."""

from wagebasket.functions.exact_sql import (
    growth,
    mean_of_scaled_values,
    mean_hundredths,
    nearest,
    to_double,
)
from wagebasket.jobs.common_sql import HAS_QUARTER, IS_FULL_TIME_WAGE, MONTHLY_CTES

_SELECT_MONTH_PAIRS = """
    SELECT category_code, here.month_start, here.price, there.price AS other,
           date_diff('month', there.month_start, here.month_start) AS age
"""

MONTHLY_PRICE_INFLATION = f"""
WITH {MONTHLY_CTES},
pairs AS (
    {_SELECT_MONTH_PAIRS} FROM all_months here JOIN all_months there USING (category_code)
    WHERE age BETWEEN 0 AND 12
)
SELECT category_code, month_start, {to_double("price")} AS avg_price,
       {to_double(growth("price", "max(other) FILTER (age = 1)"))} AS mom_pct,
       {to_double(growth("price", "max(other) FILTER (age = 12)"))} AS yoy_pct,
       {to_double(mean_of_scaled_values("if(age < 12, other, NULL)"))} AS mean_12m
FROM pairs GROUP BY category_code, month_start, price
"""

MONTHLY_PURCHASING_POWER = f"""
WITH {MONTHLY_CTES},
quarters AS (
    SELECT payroll_year, payroll_quarter, {mean_hundredths("value")} AS wage,
           payroll_year::BIGINT * 100 + payroll_quarter * 3 AS last_month
    FROM payroll
    WHERE {HAS_QUARTER} AND {IS_FULL_TIME_WAGE} AND industry_branch_code IS NULL
      AND value IS NOT NULL
    GROUP BY ALL
)
SELECT category_code, month_start, {to_double("price")} AS avg_price, payroll_year AS wage_year,
       payroll_quarter AS wage_quarter, {to_double("wage")} AS avg_salary,
       {nearest("wage", "price")}::DOUBLE AS purchasable_units
FROM months ASOF LEFT JOIN quarters ON year(month_start) * 100 + month(month_start) > last_month
"""

FILL_MONTHLY_PRICES = f"""
WITH observed AS (
    SELECT category_code, region_code, date_trunc('month', date_from) AS seen,
           {mean_hundredths("value")} AS mean,
           dense_rank() OVER (ORDER BY category_code, region_code) AS series
    FROM prices WHERE category_code IS NOT NULL AND date_from IS NOT NULL AND value > 0
    GROUP BY 1, 2, 3
),
grid AS (
    SELECT series, unnest(generate_series(min(seen), max(seen), INTERVAL 1 MONTH)) AS wanted
    FROM observed GROUP BY series
)
SELECT category_code, region_code, wanted::DATE AS month_start, {to_double("mean")} AS price,
       date_diff('month', seen, wanted)::INT AS months_carried
FROM grid ASOF JOIN observed ON grid.series = observed.series AND wanted >= seen
"""

SEASONAL_PRICE_FACTORS = f"""
WITH {MONTHLY_CTES},
pairs AS (
    {_SELECT_MONTH_PAIRS} FROM months here JOIN months there USING (category_code) WHERE abs(age) <= 6
),
ratios AS (
    SELECT category_code, month_start, 24 * price / sum(other * if(abs(age) = 6, 1, 2)) AS ratio
    FROM pairs GROUP BY category_code, month_start, price HAVING count(*) = 13
)
SELECT category_code, month(month_start)::INT AS month_of_year, count(*) AS ratio_count,
       median(ratio) AS seasonal_factor
FROM ratios GROUP BY ALL
"""
