"""DuckDB queries that cross-check the GDP analyses."""

from wagebasket.functions.exact_sql import (
    growth,
    nearest,
    rate_ratio,
    rounded_rate_ratio,
    to_double,
)
from wagebasket.jobs.common_sql import MACRO_CTES

NATIONAL_GROWTH_RATES = f"""
WITH {MACRO_CTES}
SELECT year, {to_double("gdp")} AS gdp, {to_double("wage")} AS avg_salary, {to_double("price")} AS avg_price,
       foods AS category_count, {to_double("gdp_rate")} AS gdp_growth_pct,
       {to_double(growth("wage", "wage0"))} AS salary_growth_pct,
       {to_double(growth("price", "price0"))} AS price_growth_pct,
       {to_double("gdp_rate0")} AS gdp_growth_pct_lag
FROM nation_steps JOIN gdp_rates USING (year)
"""

CATEGORY_GDP_RATIOS = f"""
WITH {MACRO_CTES},
steps AS (
    SELECT food, year, price, gdp, lag(year) OVER w AS year0, lag(price) OVER w AS price0,
           lag(gdp) OVER w AS gdp0, lag(gdp, 2) OVER w AS gdp00
    FROM food_years JOIN home_gdp USING (year) WINDOW w AS (PARTITION BY food ORDER BY year)
)
SELECT food AS category_code, year, {to_double(growth("price", "price0"))} AS price_growth_pct,
       {to_double(rounded_rate_ratio("price", "price0", "gdp", "gdp0"))} AS price_vs_gdp_growth,
       {to_double(rate_ratio("price", "price0", "gdp0", "gdp00"))} AS price_vs_gdp_growth_lag
FROM steps WHERE year0 = year - 1 AND price0 + gdp0 + gdp00 IS NOT NULL
"""

_SERIES_RATES_CTES = f"""{MACRO_CTES},
levels AS (
    SELECT 'wage' AS series_kind, NULL::BIGINT AS category_code, industry AS industry_branch_code,
           year, wage AS level
    FROM wage_years
    UNION ALL SELECT 'price', food, NULL, year, price FROM price_years
),
level_steps AS (
    SELECT *, lag(level) OVER w AS level0 FROM levels
    WINDOW w AS (PARTITION BY series_kind, category_code, industry_branch_code ORDER BY year)
    QUALIFY lag(year) OVER w = year - 1
),
rates AS (
    SELECT *, {growth("level", "level0")} AS rate FROM level_steps WHERE rate IS NOT NULL
)"""

GDP_GROWTH_CORRELATION = f"""
WITH {_SERIES_RATES_CTES}
SELECT series_kind, category_code, industry_branch_code, rates.year - g.year AS lag_years,
       count(*) AS pair_count,
       if(min(rate) = max(rate) OR min(gdp_rate) = max(gdp_rate), NULL,
          round(corr(rate, gdp_rate), 4)) AS correlation
FROM rates JOIN gdp_rates g ON rates.year - g.year IN (0, 1)
WHERE gdp_rate IS NOT NULL GROUP BY 1, 2, 3, 4 HAVING count(*) >= 3
"""

GDP_RESPONSE_MODEL = f"""
WITH {_SERIES_RATES_CTES},
sums AS (
    SELECT series_kind, category_code, industry_branch_code, count(*) AS n,
           sum(rate) AS y, sum(gdp_rate) AS a, sum(gdp_rate0) AS b,
           n * sum(rate * rate) - y * y AS yy,
           n * sum(gdp_rate * gdp_rate) - a * a AS aa, n * sum(gdp_rate * rate) - a * y AS ay,
           n * sum(gdp_rate0 * gdp_rate0) - b * b AS bb, n * sum(gdp_rate0 * rate) - b * y AS yb,
           n * sum(gdp_rate * gdp_rate0) - a * b AS ab
    FROM rates JOIN gdp_rates USING (year)
    WHERE gdp_rate + gdp_rate0 IS NOT NULL GROUP BY 1, 2, 3 HAVING n >= 5
),
slopes AS (
    SELECT *, (ay * bb - yb * ab) / nullif(aa * bb - ab * ab, 0) AS on_a,
           (yb * aa - ay * ab) / nullif(aa * bb - ab * ab, 0) AS on_b
    FROM sums
)
SELECT series_kind, category_code, industry_branch_code, n AS year_count,
       round((y - on_a * a - on_b * b) / n / 100, 4) AS intercept,
       round(on_a, 4) AS same_year_effect, round(on_b, 4) AS lagged_effect,
       round((on_a * ay + on_b * yb) / nullif(yy, 0), 4) AS r_squared
FROM slopes
"""

EUROPE_COMPARISON = f"""
WITH {MACRO_CTES},
states AS (
    SELECT country, year, max(gdp) AS output, max(gini) AS inequality,
           if(max(population) > 0, {nearest("max(gdp)", "max(population)")}, NULL) AS per_head
    FROM macro GROUP BY country, year
)
SELECT now.country, now.year, {to_double("now.per_head")} AS gdp_per_capita,
       if(now.per_head IS NULL, NULL,
          1 + (SELECT count(*) FROM states WHERE year = now.year AND per_head > now.per_head))::INT
           AS per_capita_rank,
       {to_double(growth("now.output", "past.output"))} AS gdp_growth_pct,
       {to_double("known.inequality")} AS latest_gini, known.year AS gini_year
FROM states now
LEFT JOIN states past ON past.country = now.country AND past.year = now.year - 1
ASOF LEFT JOIN (FROM states WHERE inequality IS NOT NULL) known
  ON known.country = now.country AND now.year >= known.year
"""
