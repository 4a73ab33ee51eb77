"""CTEs shared by the cross-check queries. Amounts are expressed in hundredths."""

from wagebasket.functions.exact_sql import (
    growth,
    to_hundredths,
    mean_of_scaled_values,
    mean_hundredths,
)

IS_WAGE = "(value_type_code = 5958 AND unit_code = 200)"
IS_HEADCOUNT = "(value_type_code = 316 AND unit_code = 80403)"
IS_FULL_TIME_WAGE = f"({IS_WAGE} AND calculation_code = 200)"
STAPLE_NAMES = "('Mléko polotučné pasterované', 'Chléb konzumní kmínový')"
HAS_QUARTER = "(payroll_year IS NOT NULL AND payroll_quarter IN (1, 2, 3, 4))"


def build_mart_ctes(
    payroll_table: str = "payroll", prices_table: str = "prices", prefix: str = ""
) -> str:
    """Build the `{prefix}wage_years`, `{prefix}price_years` and `{prefix}mart` CTEs."""
    return f"""
{prefix}wage_years AS (
    SELECT w.*, (SELECT name FROM industries WHERE code = w.industry) AS industry_name
    FROM (
        SELECT payroll_year AS year, industry_branch_code AS industry,
               {mean_hundredths("value")} AS wage, count(value) AS returns
        FROM {payroll_table} WHERE {IS_FULL_TIME_WAGE} GROUP BY ALL
    ) w
),
{prefix}price_years AS (
    SELECT q.*, name AS food_name, price_value, price_unit
    FROM (
        SELECT year(date_from)::INT AS year, category_code AS food,
               {mean_hundredths("value")} AS price, count(value) AS quotes
        FROM {prices_table} WHERE region_code IS NULL GROUP BY ALL
    ) q JOIN categories ON code = food
),
{prefix}mart AS (
    SELECT * REPLACE (ifnull(industry_name, 'Celkem odvětví ČR') AS industry_name)
    FROM {prefix}price_years JOIN {prefix}wage_years USING (year)
)"""


MART_CTES = f"""{build_mart_ctes()},
food_years AS (FROM mart WHERE industry IS NULL),
nation AS (
    SELECT year, any_value(wage) AS wage, {mean_of_scaled_values("price")} AS price, count(price) AS foods
    FROM food_years GROUP BY year
)"""

MACRO_CTES = f"""{MART_CTES},
macro AS (
    SELECT year, country, listing.iso3, listing.continent, population,
           {to_hundredths("gdp")} AS gdp, {to_hundredths("gini")} AS gini
    FROM countries membership
    JOIN countries listing USING (country)
    JOIN economies USING (country)
    SEMI JOIN mart USING (year)
    WHERE membership.continent = 'Europe'
),
home_gdp AS (SELECT year, max(gdp) AS gdp FROM macro WHERE iso3 = 'CZE' GROUP BY year),
nation_steps AS (
    SELECT *, lag(wage) OVER w AS wage0, lag(price) OVER w AS price0, lag(gdp) OVER w AS gdp0,
           if(lag(year) OVER w = year - 1, lag(gdp, 2) OVER w, NULL) AS gdp00
    FROM nation JOIN home_gdp USING (year) WINDOW w AS (ORDER BY year)
),
gdp_rates AS (
    SELECT year, {growth("gdp", "gdp0")} AS gdp_rate, {growth("gdp0", "gdp00")} AS gdp_rate0
    FROM nation_steps
)"""

REGIONAL_CTES = f"""
regional AS (
    SELECT category_code, region_code, year(date_from)::INT AS year,
           {mean_hundredths("value")} AS price
    FROM prices
    WHERE date_from IS NOT NULL AND value IS NOT NULL
      AND category_code IN (SELECT code FROM categories)
      AND region_code IN (SELECT code FROM price_regions)
    GROUP BY ALL
),
regional_steps AS (
    SELECT *, lag(year) OVER w AS year0, lag(price) OVER w AS price0
    FROM regional WINDOW w AS (PARTITION BY category_code, region_code ORDER BY year)
)"""

MONTHLY_CTES = f"""
all_months AS (
    SELECT category_code, date_trunc('month', date_from)::DATE AS month_start,
           {mean_hundredths("value")} AS price
    FROM prices
    WHERE region_code IS NULL AND date_from IS NOT NULL AND value > 0
      AND category_code IN (SELECT code FROM categories)
    GROUP BY ALL
),
months AS (FROM all_months WHERE price > 0)"""

QUOTE_COLUMNS = "date_from, date_to, category_code, region_code, value"

REVISED_CTE = f"""
revised AS (
    SELECT DISTINCT id, {QUOTE_COLUMNS}, 'original' AS origin, NULL::BIGINT AS revision_id
    FROM prices WHERE id NOT IN (SELECT price_id FROM price_revisions)
    UNION ALL
    SELECT price_id, {QUOTE_COLUMNS}, if(price_id IN (SELECT id FROM prices), 'updated', 'inserted'),
           revision_id
    FROM price_revisions
    QUALIFY row_number() OVER (PARTITION BY price_id ORDER BY revised_at DESC, revision_id DESC) = 1
        AND NOT withdrawn
)"""
