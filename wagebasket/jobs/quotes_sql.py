"""A DuckDB query that cross-checks price outlier detection."""

PRICE_OUTLIERS = """
WITH quotes AS (
    SELECT DISTINCT id, category_code, year(date_from)::INT AS year, region_code, value
    FROM prices WHERE category_code IS NOT NULL AND date_from IS NOT NULL AND value IS NOT NULL
),
middles AS (
    SELECT category_code, year, list(value ORDER BY value) AS sorted, count(*) AS n,
           sorted[(n + 1) // 2] + sorted[n // 2 + 1] AS twice
    FROM quotes GROUP BY 1, 2
)
SELECT id, category_code, year, region_code, value::DOUBLE AS value,
       twice::DOUBLE / 2 AS median_value, if(2 * quotes.value > twice, 'high', 'low') AS direction
FROM quotes JOIN middles USING (category_code, year)
WHERE n >= 5 AND twice > 0 AND (2 * quotes.value > 5 * twice OR 10 * quotes.value < twice)
"""
