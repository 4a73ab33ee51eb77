"""DuckDB queries that cross-check the marts and the five research questions."""

from wagebasket.functions.exact_sql import (
    growth,
    mean_of_scaled_values,
    nearest,
    rate_difference,
    rate_ratio,
    rounded_rate_ratio,
    to_double,
)
from wagebasket.jobs.common_sql import MACRO_CTES, MART_CTES, STAPLE_NAMES

WAGE_PRICE_MART = f"""
WITH {MART_CTES}
SELECT year, food AS category_code, food_name AS category_name, price_value, price_unit,
       industry AS industry_branch_code, industry_name AS industry_branch_name,
       {to_double("price")} AS avg_price, {to_double("wage")} AS avg_salary
FROM mart
"""

MACRO_MART = f"""
WITH {MACRO_CTES}
SELECT year, country, iso3 AS country_code, continent,
       {to_double("gdp")} AS gdp, {to_double("gini")} AS gini, population
FROM macro
"""

WAGE_DECLINES = f"""
WITH {MART_CTES},
outlook AS (
    SELECT industry_name, wage, count(*) AS foods,
           lead(year) OVER w AS next_year, lead(wage) OVER w AS next_wage
    FROM mart WHERE industry IS NOT NULL
    GROUP BY industry, industry_name, year, wage
    WINDOW w AS (PARTITION BY industry ORDER BY year)
),
falls AS (
    SELECT industry_name, if(next_wage < wage, next_year, NULL) AS fall
    FROM outlook WHERE wage IS NOT NULL AND (next_year IS NOT NULL OR foods >= 2)
)
SELECT industry_name AS industry_branch_name, count(fall) AS years_with_salary_decline,
       min(fall) AS first_decline_year, max(fall) AS last_decline_year
FROM falls GROUP BY 1 ORDER BY 2 DESC, 1
"""

PURCHASING_POWER = f"""
WITH {MART_CTES}
SELECT year, food_name AS category_name, price_value, price_unit, {to_double("price")} AS avg_price,
       {nearest("wage", "100")}::DOUBLE AS avg_salary,
       {nearest("wage", "price")}::DOUBLE AS purchasable_units
FROM mart
QUALIFY (year = min(year) OVER () OR year = max(year) OVER ()) AND industry IS NULL
    AND food_name IN {STAPLE_NAMES}
ORDER BY 2, 1
"""

FOOD_GROWTH_CTES = f"""{MART_CTES},
food_steps AS (
    SELECT *, lag(price) OVER (PARTITION BY food ORDER BY year) AS price0 FROM food_years
),
food_rates AS (
    SELECT *, {growth("price", "price0")} AS rate FROM food_steps WHERE price0 IS NOT NULL
),
food_growth AS (
    SELECT food, food_name, {mean_of_scaled_values("rate")} AS mean_rate, count(rate) AS rate_count
    FROM food_rates GROUP BY ALL
)"""

SLOWEST_PRICE_GROWTH = f"""
WITH {FOOD_GROWTH_CTES}
SELECT food AS category_code, food_name AS category_name, {to_double("mean_rate")} AS avg_yoy_growth
FROM food_growth QUALIFY row_number() OVER (ORDER BY mean_rate NULLS LAST, food) = 1
"""

YEARLY_GAPS = f"""
WITH {MART_CTES}
SELECT now.year, {to_double(growth("now.price", "past.price"))} AS price_growth_pct,
       {to_double(growth("now.wage", "past.wage"))} AS salary_growth_pct,
       {to_double(rate_difference("now.price", "past.price", "now.wage", "past.wage"))}
           AS diff_growth_pct
FROM nation now ASOF JOIN nation past ON now.year > past.year
"""

PRICE_WAGE_GAP = (
    f"SELECT * FROM ({YEARLY_GAPS}) WHERE diff_growth_pct > 0 ORDER BY year"
)

SIGNIFICANT_GAP_YEARS = (
    f"SELECT *, diff_growth_pct > 10 AS is_significant FROM ({PRICE_WAGE_GAP})"
)

GDP_GROWTH_RATIOS = f"""
WITH {MACRO_CTES}
SELECT year,
       {to_double(rounded_rate_ratio("wage", "wage0", "gdp", "gdp0"))} AS salary_vs_gdp_growth,
       {to_double(rounded_rate_ratio("price", "price0", "gdp", "gdp0"))} AS price_vs_gdp_growth,
       {to_double(rate_ratio("wage", "wage0", "gdp0", "gdp00"))} AS salary_vs_gdp_growth_lag,
       {to_double(rate_ratio("price", "price0", "gdp0", "gdp00"))} AS price_vs_gdp_growth_lag
FROM nation_steps WHERE wage0 + price0 + gdp0 + gdp00 IS NOT NULL ORDER BY year
"""


def ratio_label(ratio: str) -> str:
    """Return a SQL CASE expression that classifies a ratio to GDP growth."""
    return f"""
    CASE WHEN {ratio} < 0 THEN 'opposite' WHEN {ratio} < 1 THEN 'slower'
         WHEN {ratio} = 1 THEN 'equal' WHEN {ratio} > 1 THEN 'faster' END
    """


GROWTH_RATIO_LABELS = f"""
SELECT year, ratio_name, ratio, {ratio_label("ratio")} AS label
FROM ({GDP_GROWTH_RATIOS})
UNPIVOT INCLUDE NULLS (ratio FOR ratio_name IN (COLUMNS(* EXCLUDE (year))))
"""

_SUMMARY_AGGREGATES = (
    "count(*) AS row_count, min(year) AS first_year, max(year) AS last_year"
)

FULL_STUDY_RUN = f"""
SELECT 'wage_price_mart' AS output_name, {_SUMMARY_AGGREGATES} FROM ({WAGE_PRICE_MART})
UNION ALL SELECT 'macro_mart', {_SUMMARY_AGGREGATES} FROM ({MACRO_MART})
UNION ALL SELECT 'wage_declines', count(*), NULL, NULL FROM ({WAGE_DECLINES})
UNION ALL SELECT 'purchasing_power', {_SUMMARY_AGGREGATES} FROM ({PURCHASING_POWER})
UNION ALL SELECT 'slowest_price_growth', count(*), NULL, NULL FROM ({SLOWEST_PRICE_GROWTH})
UNION ALL SELECT 'price_wage_gap', {_SUMMARY_AGGREGATES} FROM ({PRICE_WAGE_GAP})
UNION ALL SELECT 'gdp_growth_ratios', {_SUMMARY_AGGREGATES} FROM ({GDP_GROWTH_RATIOS})
"""
