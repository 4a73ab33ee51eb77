"""DuckDB queries that cross-check the load, repair and revision jobs."""

from wagebasket.functions.exact_sql import growth, mean_hundredths, to_double
from wagebasket.jobs import study_sql
from wagebasket.jobs.common_sql import (
    HAS_QUARTER,
    IS_HEADCOUNT,
    IS_WAGE,
    MART_CTES,
    QUOTE_COLUMNS,
    REVISED_CTE,
    build_mart_ctes,
)

_PARSED_LINES = r"""
WITH fields AS (
    SELECT line_id, line_text, [trim(part, ' ') FOR part IN string_split(line_text, ';')] AS f
    FROM price_file_lines
),
parsed AS (
    SELECT line_id, TRY_CAST(f[1] AS BIGINT) AS id, TRY_CAST(f[2] AS TIMESTAMP) AS date_from,
           TRY_CAST(f[3] AS TIMESTAMP) AS date_to, TRY_CAST(f[4] AS BIGINT) AS category_code,
           nullif(f[5], '') AS region_code, replace(f[6], ',', '.') AS value
    FROM fields
    WHERE len(f) = 6 AND f[1] SIMILAR TO '\d{1,18}' AND f[4] SIMILAR TO '\d{1,18}'
      AND f[2] SIMILAR TO '\d{4}-\d\d-\d\d' AND year(date_from) >= 1
      AND f[3] SIMILAR TO '\d{4}-\d\d-\d\d' AND year(date_to) >= 1
      AND f[6] SIMILAR TO '-?\d{1,18}([.,]\d{1,10})?'
)
SELECT line_id,
       CASE WHEN line_text LIKE 'id;%' THEN 'header' WHEN id IS NULL THEN 'bad' ELSE 'ok' END
           AS status,
       parsed.* EXCLUDE (line_id)
FROM fields LEFT JOIN parsed USING (line_id)
"""

LOAD_PRICE_FILES = (
    f"SELECT * REPLACE (TRY_CAST(value AS DOUBLE) AS value) FROM ({_PARSED_LINES})"
)


def _build_edition_diff_sql(output_name: str, query: str) -> str:
    return f"""(
    WITH earlier AS MATERIALIZED (FROM ({query})),
    later AS MATERIALIZED (WITH prices AS (FROM extended) FROM ({query}))
    SELECT '{output_name}' AS output_name,
           (SELECT count(*) FROM earlier) AS rows_before,
           (SELECT count(*) FROM later) AS rows_after,
           (SELECT count(*) FROM (FROM earlier EXCEPT ALL FROM later)) AS rows_removed,
           (SELECT count(*) FROM (FROM later EXCEPT ALL FROM earlier)) AS rows_added
    )"""


_EDITION_QUERIES = {
    "prices": "FROM prices",
    "wage_price_mart": study_sql.WAGE_PRICE_MART,
    "macro_mart": study_sql.MACRO_MART,
    "wage_declines": study_sql.WAGE_DECLINES,
    "purchasing_power": study_sql.PURCHASING_POWER,
    "slowest_price_growth": study_sql.SLOWEST_PRICE_GROWTH,
    "price_wage_gap": study_sql.PRICE_WAGE_GAP,
    "gdp_growth_ratios": study_sql.GDP_GROWTH_RATIOS,
}

EXTEND_STUDY_FROM_FILES = f"""
WITH extended AS MATERIALIZED (
    FROM prices
    UNION ALL BY NAME
    SELECT * EXCLUDE (line_id, status) REPLACE (TRY_CAST(value AS DECIMAL(28, 10)) AS value)
    FROM ({_PARSED_LINES}) WHERE status = 'ok' AND id NOT IN (SELECT id FROM prices)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY line_id) = 1
)
{" UNION ALL ".join(_build_edition_diff_sql(name, query) for name, query in _EDITION_QUERIES.items())}
"""

VALIDATE_FACTS = f"""
WITH verdicts AS (
    SELECT 'prices' AS table_name, id,
           CASE WHEN date_from IS NULL OR date_to < date_from THEN 'bad_period'
                WHEN category_code IS NULL OR category_code NOT IN (SELECT code FROM categories)
                  OR region_code IS NOT NULL AND region_code NOT IN (SELECT code FROM price_regions)
                    THEN 'unknown_code'
                WHEN ifnull(value, 0) <= 0 THEN 'bad_value' END AS reason
    FROM prices
    UNION ALL
    SELECT 'payroll', id,
           CASE WHEN {HAS_QUARTER} IS NOT TRUE THEN 'bad_period'
                WHEN (value_type_code IN (SELECT code FROM payroll_value_types)
                      AND calculation_code IN (SELECT code FROM payroll_calculations)
                      AND unit_code IN (SELECT code FROM payroll_units)
                      AND (industry_branch_code IS NULL
                           OR industry_branch_code IN (SELECT code FROM industries))) IS NOT TRUE
                    THEN 'unknown_code'
                WHEN NOT ({IS_WAGE} OR {IS_HEADCOUNT}) THEN 'wrong_unit'
                WHEN ifnull(value, 0) <= 0 THEN 'bad_value' END
    FROM payroll
)
SELECT table_name, id, count(*) AS copies, reason
FROM verdicts WHERE reason IS NOT NULL GROUP BY ALL
"""

SWAP_UNIT_CODES = """
SELECT * REPLACE (
    CASE unit_code WHEN 200 THEN 80403 WHEN 80403 THEN 200 ELSE unit_code END AS unit_code,
    value::DOUBLE AS value
)
FROM payroll
"""

REPAIR_UNITS_AND_RESTATE = f"""
SELECT payroll_year AS year, industry_branch_code,
       count(*) FILTER (unit_code = 80403) AS repaired_rows,
       {to_double(mean_hundredths("if(unit_code = 200, value, NULL)"))} AS salary_before,
       {to_double(mean_hundredths("value"))} AS salary_after
FROM payroll WHERE value_type_code = 5958 AND calculation_code = 200 AND unit_code IN (200, 80403)
GROUP BY 1, 2
"""

APPLY_PRICE_REVISIONS = (
    f"WITH {REVISED_CTE} SELECT * REPLACE (value::DOUBLE AS value) FROM revised"
)

PRICE_VERSIONS = f"""
WITH versions AS (
    SELECT id, NULL::TIMESTAMP AS revised_at, NULL::BIGINT AS revision_id, loaded_at AS valid_from,
           false AS withdrawn, {QUOTE_COLUMNS}
    FROM prices
    UNION SELECT price_id, revised_at, revision_id, revised_at, withdrawn, {QUOTE_COLUMNS}
    FROM price_revisions
)
SELECT id, (row_number() OVER w)::INT AS version_no, valid_from,
       lead(valid_from) OVER w AS valid_to, withdrawn, {QUOTE_COLUMNS}::DOUBLE AS value
FROM versions WINDOW w AS (PARTITION BY id ORDER BY revised_at NULLS FIRST, revision_id)
"""

PRICES_AT_CUTOFF = f"""
SELECT id, {QUOTE_COLUMNS} FROM ({PRICE_VERSIONS})
WHERE NOT withdrawn AND valid_from <= '2016-01-01' AND ifnull(valid_to > '2016-01-01', true)
"""

ANNUAL_PRICE_RESTATEMENTS = f"""
WITH quotes AS (
    SELECT year(date_from)::INT AS year, category_code, value,
           loaded_at >= make_date(year + 1, 2, 1) AS late
    FROM prices SEMI JOIN categories ON code = category_code
    WHERE region_code IS NULL AND date_from IS NOT NULL AND value IS NOT NULL
),
means AS (
    SELECT year, category_code, count(*) FILTER (late) AS late_count,
           {mean_hundredths("if(late, NULL, value)")} AS early, {mean_hundredths("value")} AS whole
    FROM quotes GROUP BY ALL
)
SELECT year, category_code, late_count, {to_double("early")} AS first_price,
       {to_double("whole")} AS final_price, {to_double(growth("whole", "early"))} AS change_pct
FROM means WHERE late_count > 0
"""

REFRESH_MART = f"""
WITH early_payroll AS (FROM payroll WHERE year(loaded_at) < 2016),
early_prices AS (FROM prices WHERE year(loaded_at) < 2016),
{MART_CTES}, {build_mart_ctes("early_payroll", "early_prices", "early_")}
SELECT m.year, m.food AS category_code, m.industry AS industry_branch_code,
       {to_double("m.price")} AS avg_price, {to_double("m.wage")} AS avg_salary,
       CASE WHEN e.year IS NULL THEN 'inserted'
            WHEN m.price IS DISTINCT FROM e.price OR m.wage IS DISTINCT FROM e.wage THEN 'updated'
            ELSE 'unchanged' END AS change_kind
FROM mart m LEFT JOIN early_mart e
  ON e.year = m.year AND e.food = m.food AND e.industry IS NOT DISTINCT FROM m.industry
"""

CLEANED_MART = f"""
WITH {REVISED_CTE},
clean_prices AS (FROM revised WHERE value > 0),
clean_payroll AS (
    SELECT DISTINCT * REPLACE (if(unit_code = 80403, 200, unit_code) AS unit_code) FROM payroll
    WHERE value > 0 AND value_type_code = 5958
      AND (industry_branch_code IS NULL OR industry_branch_code IN (SELECT code FROM industries))
),
{MART_CTES}, {build_mart_ctes("clean_payroll", "clean_prices", "clean_")}
SELECT c.year, c.food AS category_code, c.industry AS industry_branch_code,
       {to_double("c.price")} AS avg_price, {to_double("c.wage")} AS avg_salary,
       {to_double("m.price")} AS raw_avg_price, {to_double("m.wage")} AS raw_avg_salary
FROM clean_mart c LEFT JOIN mart m
  ON m.year = c.year AND m.food = c.food AND m.industry IS NOT DISTINCT FROM c.industry
"""
