"""DuckDB queries that cross-check the regional analyses."""

from wagebasket.functions.exact_sql import (
    growth,
    mean_of_scaled_values,
    nearest,
    to_double,
)
from wagebasket.jobs.common_sql import MART_CTES, REGIONAL_CTES

REGIONAL_PRICE_GROWTH = f"""
WITH {REGIONAL_CTES}
SELECT category_code, region_code, year, {to_double("price")} AS avg_price, year0 AS prev_year,
       {to_double("price0")} AS prev_price, {to_double(growth("price", "price0"))} AS growth_pct
FROM regional_steps
"""

REGIONAL_PRICE_DECLINES = f"""
WITH {REGIONAL_CTES},
marked AS (
    SELECT category_code, region_code, if(price < price0, year, NULL) AS fall,
           count(*) FILTER (price >= price0)
               OVER (PARTITION BY category_code, region_code ORDER BY year) AS run
    FROM regional_steps WHERE price0 IS NOT NULL
),
runs AS (
    SELECT category_code, region_code, count(fall) AS falls, min(fall) AS opens, max(fall) AS closes
    FROM marked GROUP BY category_code, region_code, run
)
SELECT category_code, region_code, sum(falls)::BIGINT AS decline_count,
       min(opens) AS first_decline_year, max(closes) AS last_decline_year,
       max(falls) AS longest_run, first(opens ORDER BY falls DESC, opens) AS run_start_year
FROM runs GROUP BY ALL
"""

SLOWEST_GROWTH_BY_REGION = f"""
WITH {REGIONAL_CTES},
rates AS (SELECT *, {growth("price", "price0")} AS rate FROM regional_steps WHERE price0 <> 0),
means AS (
    SELECT region_code, category_code, {mean_of_scaled_values("rate")} AS mean, count(*) AS rate_count
    FROM rates GROUP BY ALL
)
SELECT region_code,
       (row_number() OVER (PARTITION BY region_code ORDER BY mean, category_code))::INT AS place,
       r.name AS region_name, category_code, c.name AS category_name,
       {to_double("mean")} AS avg_yoy_growth, rate_count
FROM means JOIN price_regions r ON r.code = region_code JOIN categories c ON c.code = category_code
QUALIFY place <= 3
"""

REGIONAL_PURCHASING_POWER = f"""
WITH {REGIONAL_CTES}, {MART_CTES}
SELECT category_code, year, region_code, {to_double("price")} AS avg_price,
       {to_double("wage")} AS avg_salary, {nearest("wage", "price")}::DOUBLE AS purchasable_units,
       (rank() OVER (PARTITION BY category_code, year ORDER BY purchasable_units DESC))::INT
           AS region_rank
FROM regional JOIN wage_years USING (year)
WHERE industry IS NULL AND wage IS NOT NULL AND price > 0
"""
