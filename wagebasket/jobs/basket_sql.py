"""DuckDB queries that cross-check the food category analyses."""

from wagebasket.functions.exact_sql import growth, nearest, rate_difference, to_double
from wagebasket.jobs.common_sql import MART_CTES
from wagebasket.jobs.study_sql import FOOD_GROWTH_CTES

ANNUAL_PRICES = f"""
WITH {MART_CTES}
SELECT year, food AS category_code, food_name AS category_name, price_value, price_unit,
       {to_double("price")} AS avg_price, quotes AS value_count
FROM price_years
"""

PRICE_GROWTH_RANKING = f"""
WITH {FOOD_GROWTH_CTES},
compound AS (
    SELECT food,
           100 * (pow(arg_max(price, year) / arg_min(price, year), 1 / (max(year) - min(year))) - 1)
               AS rate
    FROM food_years WHERE price > 0 GROUP BY food HAVING count(*) >= 2
)
SELECT food AS category_code, food_name AS category_name, {to_double("mean_rate")} AS avg_yoy_growth,
       rate_count,
       if(mean_rate IS NULL, NULL, rank() OVER (ORDER BY mean_rate NULLS LAST)) AS growth_rank,
       rate AS compound_growth_pct
FROM food_growth LEFT JOIN compound USING (food)
"""

BASKET_GAPS = f"""
WITH {MART_CTES},
priced AS (SELECT DISTINCT food, year FROM mart WHERE price IS NOT NULL),
years AS (SELECT DISTINCT year FROM mart),
gaps AS (SELECT code AS food, year FROM categories, years EXCEPT FROM priced),
lives AS (SELECT food, min(year) AS born, max(year) AS gone FROM priced GROUP BY food)
SELECT food AS category_code, year, name AS category_name,
       CASE WHEN year < born THEN 'before_first' WHEN year > gone THEN 'after_last'
            WHEN born IS NULL THEN 'never' ELSE 'inside' END AS gap_kind
FROM gaps LEFT JOIN lives USING (food) JOIN categories ON code = food
"""

CHAINED_FOOD_INDEX = f"""
WITH {MART_CTES},
priced AS (SELECT *, dense_rank() OVER (ORDER BY year) AS step FROM food_years WHERE price > 0),
links AS (
    SELECT now.year, now.step, count(past.price) AS matched_count,
           geomean(now.price / past.price) AS link
    FROM priced now LEFT JOIN priced past ON past.food = now.food AND past.step = now.step - 1
    GROUP BY ALL
)
SELECT year, matched_count, link,
       if(count(link) OVER w = step - 1, 100 * ifnull(product(link) OVER w, 1), NULL) AS index_value
FROM links WINDOW w AS (ORDER BY year)
"""

PRICE_CHANGE_CONTRIBUTIONS = f"""
WITH {MART_CTES},
shares AS (
    SELECT food, year, dense_rank() OVER (ORDER BY year) AS step, price,
           price / count(*) OVER (PARTITION BY year) AS share
    FROM food_years WHERE price IS NOT NULL
),
means AS (SELECT step, year, avg(price) AS mean FROM shares GROUP BY ALL),
moves AS (
    SELECT food, step, share, 1 AS side FROM shares
    UNION ALL SELECT food, step + 1, -share, -1 FROM shares
)
SELECT now.year, food AS category_code,
       CASE sum(side) WHEN 1 THEN 'entered' WHEN -1 THEN 'left' ELSE 'continuing' END AS status,
       100 * sum(share) / nullif(past.mean, 0) AS contribution_pct
FROM moves JOIN means now ON now.step = moves.step JOIN means past ON past.step = moves.step - 1
GROUP BY now.year, food, past.mean
"""

INDUSTRY_PURCHASING_POWER = f"""
WITH {MART_CTES},
bought AS (SELECT food, industry, year, {nearest("wage", "price")} AS units FROM mart)
SELECT a.food AS category_code, a.industry AS industry_branch_code,
       a.units::DOUBLE AS first_units, z.units::DOUBLE AS last_units,
       {to_double(growth("z.units", "a.units"))} AS change_pct
FROM bought a JOIN bought z ON a.food = z.food AND a.industry IS NOT DISTINCT FROM z.industry
WHERE a.year = (SELECT min(year) FROM mart) AND z.year = (SELECT max(year) FROM mart)
"""

CATEGORY_INDUSTRY_GAPS = f"""
WITH {MART_CTES},
steps AS (
    SELECT food, industry, year, price, wage, lag(price) OVER w AS price0, lag(wage) OVER w AS wage0
    FROM mart WINDOW w AS (PARTITION BY food, industry ORDER BY year)
),
gaps AS (SELECT *, {rate_difference("price", "price0", "wage", "wage0")} AS gap FROM steps)
SELECT food AS category_code, industry AS industry_branch_code, count(*) AS years_compared,
       count(*) FILTER (gap > 1000) AS significant_years, {to_double("max(gap)")} AS max_gap,
       first(year ORDER BY gap DESC, year) AS max_gap_year
FROM gaps WHERE gap IS NOT NULL GROUP BY food, industry
"""
