"""DuckDB queries that cross-check the summary jobs."""

from wagebasket.functions.exact_sql import (
    growth,
    mean_of_scaled_values,
    mean_hundredths,
    nearest,
    to_double,
)
from wagebasket.jobs.audits_sql import (
    PAYROLL_CODE_AUDIT,
    build_column_profile_sql,
    build_price_reconciliation_sql,
)
from wagebasket.jobs.basket_sql import ANNUAL_PRICES
from wagebasket.jobs.common_sql import IS_HEADCOUNT, MART_CTES, REGIONAL_CTES
from wagebasket.jobs.gdp_sql import CATEGORY_GDP_RATIOS
from wagebasket.jobs.stages_sql import MEAN_FOOD_PRICE_GROWTH
from wagebasket.jobs.study_sql import WAGE_PRICE_MART, ratio_label
from wagebasket.plans.marts import MART_COLUMNS

_WAGES = f"""
WITH {MART_CTES}
SELECT year, industry AS industry_branch_code, {to_double("wage")} AS avg_salary
FROM wage_years WHERE year IS NOT NULL
"""

PAYROLL_YEAR_SPAN = (
    f"SELECT min(year) AS first_year, max(year) AS last_year FROM ({_WAGES})"
)

ANNUAL_HEADCOUNTS = f"""
SELECT payroll_year AS year, industry_branch_code,
       {to_double(mean_hundredths("value"))} AS avg_headcount
FROM payroll WHERE {IS_HEADCOUNT} AND calculation_code = 200 GROUP BY 1, 2
"""

INDUSTRY_LABELS = f"""
WITH {MART_CTES}
SELECT DISTINCT industry AS industry_branch_code,
       ifnull(industry_name, 'Celkem odvětví ČR') AS industry_branch_name
FROM wage_years
"""

WAGE_HISTORY = f"""
SELECT *, lag(year) OVER w AS prev_year, lag(avg_salary) OVER w AS prev_salary
FROM ({_WAGES}) WINDOW w AS (PARTITION BY industry_branch_code ORDER BY year)
"""

WAGE_LEAGUE_TABLE = (
    f"{_WAGES} ORDER BY year DESC, wage DESC NULLS LAST, industry NULLS LAST"
)

WAGE_PREMIUMS = f"""
WITH {MART_CTES}
SELECT year, own.industry AS industry_branch_code, {to_double("own.wage - total.wage")} AS premium,
       {to_double(growth("own.wage", "total.wage"))} AS premium_pct
FROM wage_years own JOIN wage_years total USING (year)
WHERE own.industry IS NOT NULL AND total.industry IS NULL
"""

MEAN_INDUSTRY_WAGE = f"""
WITH {MART_CTES}
SELECT year, {to_double("max(wage) FILTER (industry IS NULL)")} AS total_wage,
       {to_double(mean_of_scaled_values("if(industry IS NULL, NULL, wage)"))} AS industry_mean
FROM wage_years WHERE year IS NOT NULL GROUP BY year
"""

COMPARABLE_WAGES = f"""
SELECT DISTINCT year, industry_branch_code, avg_salary FROM ({WAGE_PRICE_MART})
"""

WAGE_AND_GDP = f"""
SELECT year, avg_salary, max(gdp)::DOUBLE AS gdp
FROM ({_WAGES}) JOIN economies USING (year) JOIN countries USING (country)
WHERE industry_branch_code IS NULL AND iso3 = 'CZE' GROUP BY 1, 2
"""

CODE_PAIRS_AFTER_REPAIR = f"""
WITH repaired AS (
    SELECT value_type_code, value_type_name, row_count, replace(status, 'swapped', 'ok') AS verdict,
           if(status = 'swapped', if(unit_code = 200, 80403, 200), unit_code) AS unit
    FROM ({PAYROLL_CODE_AUDIT})
)
SELECT value_type_code, unit AS unit_code, value_type_name, name AS unit_name,
       sum(row_count)::BIGINT AS row_count, verdict AS status
FROM repaired LEFT JOIN payroll_units ON code = unit GROUP BY ALL
"""

PRICE_SERIES_LIST = "SELECT category_code, region_code FROM prices GROUP BY ALL"

NON_POSITIVE_QUOTES = """
SELECT category_code, count(value) AS value_count,
       count(*) FILTER (value <= 0) AS non_positive_count
FROM prices GROUP BY 1
"""

NATIONAL_QUOTE_SPANS = """
SELECT category_code, min(date_from) FILTER (region_code IS NULL) AS first_quote,
       max(date_from) FILTER (region_code IS NULL) AS last_quote
FROM prices GROUP BY 1
"""

PACK_SIZES = """
SELECT TRY_CAST(price_value AS DECIMAL(28, 10))::DOUBLE AS quantity, price_unit,
       count(*) AS category_count
FROM categories GROUP BY 1, 2
"""

PRICE_LIST = f"{ANNUAL_PRICES} ORDER BY food_name NULLS LAST, food, year NULLS LAST"

REGIONAL_ANNUAL_PRICES = f"""
WITH {REGIONAL_CTES} SELECT category_code, region_code, year, {to_double("price")} AS avg_price FROM regional
"""

RECONCILE_ANNUAL_PRICES = build_price_reconciliation_sql(
    "year(date_from)::INT AS year, category_code"
)

END_YEAR_PRICES = f"""
SELECT year, category_code, avg_price FROM ({ANNUAL_PRICES})
QUALIFY year = min(year) OVER () OR year = max(year) OVER ()
"""

PRICES_AGAINST_LAST_YEAR = f"""
WITH {MART_CTES}
SELECT own.year, food AS category_code,
       {to_double(nearest("10000 * own.price", "base.price"))} AS price_index
FROM price_years own JOIN price_years base USING (food)
WHERE own.year IS NOT NULL AND base.year = (SELECT max(year) FROM price_years)
"""

CONSECUTIVE_YEAR_GROWTH = f"""
WITH {MART_CTES},
steps AS (
    SELECT *, lag(price) OVER w AS price0 FROM price_years
    WINDOW w AS (PARTITION BY food ORDER BY year) QUALIFY lag(year) OVER w = year - 1
)
SELECT year, food AS category_code, {to_double("price")} AS avg_price, {to_double("price0")} AS prev_price,
       {to_double(growth("price", "price0"))} AS price_growth_pct
FROM steps
"""

TEN_SLOWEST_GROWING_FOODS = f"""
SELECT * EXCLUDE (rate_count) FROM ({MEAN_FOOD_PRICE_GROWTH})
ORDER BY avg_yoy_growth NULLS LAST, category_code LIMIT 10
"""

UNITS_PER_NATIONAL_WAGE = f"""
WITH {MART_CTES}
SELECT year, food AS category_code, {nearest("wage", "price")}::DOUBLE AS purchasable_units
FROM food_years
"""

FOOD_COST_SHARES = f"""
WITH {MART_CTES}
SELECT year, food AS category_code, industry AS industry_branch_code,
       {to_double(nearest("100000 * price", "wage"))} AS wage_per_mille
FROM mart
"""

FOOD_RATIO_LABELS = f"""
SELECT *, {ratio_label("price_vs_gdp_growth")} AS price_vs_gdp_growth_label,
       {ratio_label("price_vs_gdp_growth_lag")} AS price_vs_gdp_growth_lag_label
FROM ({CATEGORY_GDP_RATIOS})
"""

MART_PROFILE = f"WITH wage_price_mart AS ({WAGE_PRICE_MART})" + " UNION ALL ".join(
    build_column_profile_sql("wage_price_mart", column) for column in MART_COLUMNS
)
