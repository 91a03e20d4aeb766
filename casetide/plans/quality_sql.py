"""DuckDB SQL equivalents of the data quality checks for line lists and cumulative totals."""

from casetide.plans.inputs_sql import WITH_INPUTS, parse_bigint_sql, week_start_sql

_WITH_DATASETS = f"""{WITH_INPUTS},
line_lists AS (
    SELECT 'cases' AS dataset, case_id AS record_id, * FROM all_cases
    UNION ALL BY NAME SELECT 'deaths' AS dataset, death_id AS record_id, * FROM all_deaths
),
totals AS (
    SELECT 'recovered' AS dataset, row_id, province, date, cumulative_recovered AS text FROM all_recovered
    UNION ALL SELECT 'testing', row_id, province, date, cumulative_testing FROM all_testing
)"""

AGE_BAND_AUDIT = f"""{_WITH_DATASETS}
SELECT dataset, age AS raw_age, band, coalesce(band = 'N/A' AND age <> 'Not Reported', false) AS rejected,
    count(*) AS n_rows
FROM line_lists GROUP BY ALL"""

VALIDATE_LINE_LISTS = f"""{_WITH_DATASETS}
SELECT dataset, record_id, received_at, list_filter(faults, lambda fault: fault IS NOT NULL) AS reasons
FROM (
    SELECT *, [
        CASE WHEN province IS NULL THEN 'no_province' END,
        CASE WHEN province IS NOT NULL AND province NOT IN (SELECT province FROM census)
            THEN 'unknown_province' END,
        CASE WHEN date_text IS NULL THEN 'no_date' WHEN date IS NULL THEN 'bad_date'
            WHEN date > received_at::DATE THEN 'future_date' END,
        CASE WHEN age <> 'Not Reported' AND band = 'N/A' THEN 'bad_age' END
    ] AS faults FROM line_lists
) WHERE len(reasons) > 0"""

VALIDATE_CUMULATIVE_TOTALS = f"""{_WITH_DATASETS},
checked AS (
    SELECT *, {parse_bigint_sql("text")} AS total, CASE WHEN province IS NULL OR date IS NULL THEN 'no_key'
        WHEN text IS NULL OR text = 'NA' THEN 'missing'
        WHEN text LIKE '%*' AND {parse_bigint_sql("text[:-2]")} IS NOT NULL THEN 'flagged'
        WHEN total IS NULL THEN 'not_a_number' END AS issue
    FROM totals
),
passing AS (
    SELECT *, row_id = max(row_id) OVER (PARTITION BY dataset, province, date) AS wins
    FROM checked WHERE issue IS NULL
)
SELECT dataset, row_id, issue, NULL::BIGINT AS fall FROM checked WHERE issue IS NOT NULL
UNION ALL SELECT dataset, row_id, 'superseded', NULL FROM passing WHERE NOT wins
UNION ALL SELECT dataset, row_id, 'decrease',
    lag(total) OVER (PARTITION BY dataset, province ORDER BY date) - total AS fall
FROM passing WHERE wins QUALIFY fall > 0"""

RECONCILE_COUNTS_WITH_TOTALS = f"""{WITH_INPUTS},
steps AS (
    SELECT *, cumsum - lag(cumsum) OVER reports AS step,
        cumsum - lag(cumsum IGNORE NULLS) OVER reports AS jump
    FROM recovered_rows WINDOW reports AS (PARTITION BY province ORDER BY date, row_id)
)
SELECT province, first(cumsum ORDER BY date, row_id) AS opening,
    coalesce(sum(step) FILTER (step > 0), 0)::BIGINT AS published,
    coalesce(sum(step) FILTER (step < 0), 0)::BIGINT AS dropped_falls,
    coalesce(sum(jump) FILTER (step IS NULL), 0)::BIGINT AS lost_at_missing,
    last(cumsum ORDER BY date, row_id) AS closing
FROM steps WHERE cumsum IS NOT NULL GROUP BY province"""

REPORTING_GAPS = f"""{_WITH_DATASETS},
gaps AS (
    SELECT dataset, province, date + 1 AS gap_start,
        lead(date) OVER (PARTITION BY dataset, province ORDER BY date) - 1 AS gap_end
    FROM totals WHERE province IS NOT NULL AND date IS NOT NULL AND regexp_matches(text, '^[0-9]')
)
SELECT *, gap_end - gap_start + 1 AS days, (
    SELECT count(DISTINCT date) FROM totals t
    WHERE t.dataset = g.dataset AND t.province = g.province AND date BETWEEN gap_start AND gap_end
) AS placeholder_days
FROM gaps g WHERE gap_start <= gap_end"""

FIELD_COMPLETENESS = f"""{WITH_INPUTS},
flags AS (
    SELECT *, date IS NOT NULL AS has_date, regexp_matches(coalesce(age, ''), '[0-9]') AS has_age,
        coalesce(sex, '') NOT IN ('', 'Not Reported') AS has_sex,
        coalesce(health_region, '') NOT IN ('', 'Not Reported') AS has_region
    FROM all_cases
)
SELECT province, {week_start_sql("received_at")} AS week_start, count(*) AS n_rows,
    count(DISTINCT case_id) AS n_cases,
    count(*) FILTER (NOT has_date) AS no_date, count(*) FILTER (NOT has_age) AS no_age,
    count(*) FILTER (NOT has_sex) AS no_sex, count(*) FILTER (NOT has_region) AS no_region,
    avg((has_date AND has_age AND has_sex AND has_region)::INT) AS complete_share
FROM flags GROUP BY ALL"""
