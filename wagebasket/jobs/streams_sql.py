"""DuckDB queries for the expected state of each streaming job after it has processed all input."""

from wagebasket.functions.exact_sql import (
    mean_hundredths,
    to_double,
    to_unscaled_integer,
)
from wagebasket.jobs.audits_sql import RECONCILE_PRICE_TOTALS
from wagebasket.jobs.common_sql import QUOTE_COLUMNS, REVISED_CTE
from wagebasket.jobs.study_sql import WAGE_PRICE_MART
from wagebasket.jobs.wages_sql import WAGE_CHANGES

STREAM_PRICE_INTAKE = f"""
SELECT DISTINCT id, {QUOTE_COLUMNS}::DOUBLE AS value, c.name AS category_name, r.name AS region_name,
       region_code IS NULL AS is_national
FROM prices
LEFT JOIN categories c ON c.code = category_code
LEFT JOIN price_regions r ON r.code = region_code
"""

STREAM_ANNUAL_PRICES = f"""
SELECT year(date_from)::INT AS year, category_code, count(*) AS value_count,
       {to_double(mean_hundredths("value"))} AS avg_price,
       min(value)::DOUBLE AS min_price, max(value)::DOUBLE AS max_price
FROM prices SEMI JOIN categories ON code = category_code
WHERE region_code IS NULL AND date_from IS NOT NULL AND value IS NOT NULL
GROUP BY 1, 2
"""

STREAM_WAGE_PRICE_MART = WAGE_PRICE_MART

STREAM_WAGE_DECLINES = f"""
SELECT industry_branch_code, year, avg_salary, prev_year, prev_salary, salary_diff
FROM ({WAGE_CHANGES}) WHERE industry_branch_code IS NOT NULL AND salary_diff < 0
"""

STREAM_PRICE_JUMPS = f"""
WITH points AS (
    SELECT category_code, region_code, date_from, avg(value) AS price,
           {to_unscaled_integer("sum(value)")} AS total, count(*) AS n
    FROM prices WHERE category_code IS NOT NULL AND date_from IS NOT NULL AND value > 0
    GROUP BY ALL
)
SELECT category_code, region_code, date_from, price, lag(date_from) OVER w AS prev_date_from,
       lag(price) OVER w AS prev_price
FROM points WINDOW w AS (PARTITION BY category_code, region_code ORDER BY date_from)
QUALIFY 4 * total * lag(n) OVER w >= 5 * n * lag(total) OVER w
     OR 4 * total * lag(n) OVER w <= 3 * n * lag(total) OVER w
"""

STREAM_TOTAL_MISMATCHES = f"""
SELECT category_code, date_from, national_price, regional_price
FROM ({RECONCILE_PRICE_TOTALS}) WHERE status = 'mismatch'
"""

STREAM_REVISED_PRICES = f"""
WITH {REVISED_CTE}
SELECT year(date_from)::INT AS year, category_code, count(*) AS value_count,
       {to_double(mean_hundredths("value"))} AS avg_price
FROM revised SEMI JOIN categories ON code = category_code
WHERE region_code IS NULL AND date_from IS NOT NULL AND value IS NOT NULL
GROUP BY 1, 2
"""
