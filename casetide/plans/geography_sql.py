"""DuckDB reference queries for the geography jobs."""

from casetide.plans.inputs_sql import WITH_INPUTS, week_start_sql

_WITH_PLACES = f"""{WITH_INPUTS},
placed AS (
    SELECT case_id, date, {week_start_sql("date")} AS week_start, province,
        coalesce(health_region, 'Not Reported') AS health_region
    FROM case_rows
)"""

GEOGRAPHY_ROLLUP = f"""{_WITH_PLACES}
SELECT CASE WHEN health_region IS NOT NULL THEN 'region' WHEN province IS NOT NULL THEN 'province'
        WHEN week_start IS NOT NULL THEN 'week' ELSE 'all' END AS grain,
    week_start, province, health_region, count(*) AS n_rows, count(DISTINCT case_id) AS n_cases
FROM placed GROUP BY ROLLUP (week_start, province, health_region) HAVING count(*) > 0"""

EXACT_DISTINCT_CASES = f"""{_WITH_PLACES}
SELECT province, week_start, count(*) AS n_rows, count(DISTINCT case_id) AS cases
FROM placed GROUP BY GROUPING SETS (province, week_start, ())"""

HEAVY_HEALTH_REGIONS = f"""{WITH_INPUTS}
SELECT province, health_region, count(*) AS reports, (sum(count(*)) OVER ())::BIGINT AS total_reports
FROM all_cases WHERE province IS NOT NULL AND health_region <> 'Not Reported'
GROUP BY province, health_region QUALIFY reports * 200 >= total_reports"""

OUTBREAK_EPISODES = f"""{_WITH_PLACES},
days AS (
    SELECT province, health_region, date, count(*) AS count, count(*) OVER (
        PARTITION BY province, health_region ORDER BY date RANGE INTERVAL 14 DAYS PRECEDING
    ) = 1 AS opens
    FROM placed GROUP BY province, health_region, date
)
SELECT province, health_region, episode_no, min(date) AS start_date, max(date) AS end_date,
    sum(count)::BIGINT AS cases, count(*) AS active_days,
    first(date ORDER BY count DESC, date) AS peak_date, max(count) AS peak_count
FROM (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY province, health_region ORDER BY date) AS episode_no
    FROM days
) GROUP BY ALL"""
