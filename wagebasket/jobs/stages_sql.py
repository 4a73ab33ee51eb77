"""DuckDB queries that cross-check the study's intermediate results."""

from wagebasket.functions.exact_sql import (
    to_hundredths,
    nearest,
    rate_ratio,
    rounded_rate_ratio,
    to_double,
)
from wagebasket.jobs import study_sql
from wagebasket.jobs.common_sql import MACRO_CTES, MART_CTES, STAPLE_NAMES
from wagebasket.jobs.study_sql import FOOD_GROWTH_CTES

MART_PREVIEW = study_sql.WAGE_PRICE_MART

MART_YEARS = f"WITH {MART_CTES} SELECT year FROM mart GROUP BY year"

MART_END_YEARS = f"""
SELECT year, year = min(year) OVER () AS is_first, year = max(year) OVER () AS is_last
FROM ({MART_YEARS}) QUALIFY is_first OR is_last
"""

EUROPEAN_COUNTRIES = "SELECT country FROM countries WHERE continent = 'Europe'"

EUROPEAN_HISTORY = f"""
SELECT year, country, iso3 AS country_code, continent, {to_double(to_hundredths("gdp"))} AS gdp,
       {to_double(to_hundredths("gini"))} AS gini, population
FROM ({EUROPEAN_COUNTRIES}) JOIN countries USING (country) JOIN economies USING (country)
WHERE year IS NOT NULL
"""

STAPLE_PURCHASING_POWER = f"""
WITH {MART_CTES}
SELECT year, food_name AS category_name, price_value, price_unit, {to_double("price")} AS avg_price,
       {nearest("wage", "100")}::DOUBLE AS avg_salary,
       {nearest("wage", "price")}::DOUBLE AS purchasable_units
FROM food_years WHERE food_name IN {STAPLE_NAMES}
"""

_FOOD_HISTORY_COLUMNS = f"""
    food AS category_code, food_name AS category_name, year,
    {to_double("price")} AS avg_price, {to_double("price0")} AS prev_price
"""

FOOD_PRICE_HISTORY = (
    f"WITH {FOOD_GROWTH_CTES} SELECT {_FOOD_HISTORY_COLUMNS} FROM food_steps"
)

FOOD_PRICE_CHANGES = f"""
WITH {FOOD_GROWTH_CTES}
SELECT {_FOOD_HISTORY_COLUMNS}, {to_double("price - price0")} AS price_diff,
       if(price < price0, 1, 0) AS price_decline_flag
FROM food_rates
"""

FOOD_PRICE_DECLINES = f"""
WITH {FOOD_GROWTH_CTES}
SELECT food AS category_code, count(fall) AS decline_count,
       min(fall) AS first_decline_year, max(fall) AS last_decline_year
FROM (SELECT food, if(price < price0, year, NULL) AS fall FROM food_steps) GROUP BY food
"""

FOOD_PRICE_GROWTH = f"""
WITH {FOOD_GROWTH_CTES} SELECT {_FOOD_HISTORY_COLUMNS}, {to_double("rate")} AS price_growth_pct FROM food_rates
"""

MEAN_FOOD_PRICE_GROWTH = f"""
WITH {FOOD_GROWTH_CTES}
SELECT food AS category_code, food_name AS category_name, {to_double("mean_rate")} AS avg_yoy_growth,
       rate_count
FROM food_growth
"""

_NATIONAL_LEVEL_COLUMNS = f"""
    year, {to_double("wage")} AS avg_salary, {to_double("price")} AS avg_price, foods AS category_count
"""

NATIONAL_LEVELS = f"WITH {MART_CTES} SELECT {_NATIONAL_LEVEL_COLUMNS} FROM nation"

YEARLY_GAPS = study_sql.YEARLY_GAPS

NATIONAL_LEVELS_WITH_GDP = f"""
WITH {MACRO_CTES} SELECT {_NATIONAL_LEVEL_COLUMNS}, {to_double("gdp")} AS gdp FROM nation_steps
"""

NATIONAL_HISTORY = f"""
WITH {MACRO_CTES}
SELECT {_NATIONAL_LEVEL_COLUMNS}, {to_double("gdp")} AS gdp, {to_double("wage0")} AS prev_salary,
       {to_double("price0")} AS prev_price, {to_double("gdp0")} AS prev_gdp
FROM nation_steps
"""

SAME_YEAR_GDP_RATIOS = f"""
WITH {MACRO_CTES}
SELECT year,
       {to_double(rounded_rate_ratio("wage", "wage0", "gdp", "gdp0"))} AS salary_vs_gdp_growth,
       {to_double(rounded_rate_ratio("price", "price0", "gdp", "gdp0"))} AS price_vs_gdp_growth
FROM nation_steps WHERE wage0 + price0 + gdp0 IS NOT NULL
"""

LAGGED_GDP_RATIOS = f"""
WITH {MACRO_CTES}
SELECT year,
       {to_double(rate_ratio("wage", "wage0", "gdp0", "gdp00"))} AS salary_vs_gdp_growth_lag,
       {to_double(rate_ratio("price", "price0", "gdp0", "gdp00"))} AS price_vs_gdp_growth_lag
FROM nation_steps WHERE gdp00 IS NOT NULL
"""
