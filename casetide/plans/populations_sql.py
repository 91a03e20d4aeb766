"""DuckDB SQL queries for the population tables.

SQL cannot parse HTML, so these queries also require a ``page_rows(page_id, row_no, cells)`` table.
"""

from casetide.plans.inputs_sql import WITH_INPUTS, parse_bigint_sql, trim_sql

COUNTRY_NAME_EXPR = trim_sql(r"regexp_replace(cells[1], '\[.+\]', '')")

WITH_POPULATIONS = f"""{WITH_INPUTS},
fetched_rows AS (
    SELECT *, cells[2] AS province, {parse_bigint_sql("replace(cells[-3], ',', '')")} AS population
    FROM (SELECT * EXCLUDE (html) FROM population_pages) JOIN page_rows USING (page_id)
),
listed_countries AS (
    SELECT {COUNTRY_NAME_EXPR} AS country, {parse_bigint_sql("replace(cells[5], ',', '')")} AS population
    FROM fetched_rows WHERE topic = 'country'
    QUALIFY rank() OVER (ORDER BY fetched_at DESC, page_id DESC) = 1
),
countries AS (
    SELECT country, (population - (
        SELECT coalesce(sum(e.population), 0) FROM population_extras e WHERE e.carved_from = c.country
    ))::BIGINT AS population
    FROM (FROM listed_countries UNION ALL SELECT country, population FROM population_extras) c
),
provinces AS (
    SELECT url, row_no, province, population FROM fetched_rows WHERE topic = 'province'
    QUALIFY rank() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) = 1
)"""

HTML_TABLE_EXTRACT = "SELECT page_id, row_no, cells FROM page_rows"

COUNTRY_POPULATION = f"{WITH_POPULATIONS} FROM countries"

PROVINCE_POPULATION = f"{WITH_POPULATIONS} FROM provinces"

POPULATION_DISCREPANCIES = f"""{WITH_POPULATIONS}
SELECT province, c.population AS census, count(url) AS listings, max(p.population) AS listed,
    max(p.population) / nullif(c.population, 0) AS ratio
FROM census c FULL JOIN provinces p USING (province) WHERE province IS NOT NULL GROUP BY 1, 2"""

POPULATION_REVISIONS = f"""{WITH_POPULATIONS},
entries AS (
    SELECT url, page_id, province, population, true AS listed,
        dense_rank() OVER (PARTITION BY url ORDER BY fetched_at, page_id) AS turn
    FROM fetched_rows WHERE topic = 'province' AND len(cells) >= 3
    QUALIFY row_number() OVER (PARTITION BY page_id, province ORDER BY row_no) = 1
),
compared AS (
    SELECT url, turn, province, a.population AS old_population, b.population AS new_population,
        CASE WHEN a.listed IS NULL THEN 'added' WHEN b.listed IS NULL THEN 'removed'
            WHEN a.population IS DISTINCT FROM b.population THEN 'changed' END AS change
    FROM (SELECT * REPLACE (turn + 1 AS turn) FROM entries) a FULL JOIN entries b USING (url, turn, province)
)
SELECT url, page_id, province, change, old_population, new_population
FROM compared JOIN (SELECT DISTINCT url, turn, page_id FROM entries) USING (url, turn)
WHERE turn > 1 AND change IS NOT NULL"""
