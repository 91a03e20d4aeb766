"""DuckDB reference queries for the reporting delay jobs."""

from casetide.plans.inputs_sql import WITH_INPUTS

REPORTING_DELAY_TRIANGLE = f"""{WITH_INPUTS},
firsts AS (
    FROM all_cases WHERE date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY case_id ORDER BY received_at, date) = 1
)
SELECT *, (sum(cases) OVER (PARTITION BY date ORDER BY delay_days))::BIGINT AS known,
    known / sum(cases) OVER (PARTITION BY date) AS known_share
FROM (SELECT date, received_at::DATE - date AS delay_days, count(*) AS cases FROM firsts GROUP BY ALL)"""

SORTED_DELAY_MINUTES = f"""{WITH_INPUTS}
SELECT province, list_sort(list(floor((epoch_us(received_at) - epoch_us(date)) / 60000000)::BIGINT)) AS delays
FROM case_rows GROUP BY ROLLUP (province)"""

LINK_DEATHS_TO_CASES = f"""{WITH_INPUTS},
died AS (
    SELECT death_id, last(case_id ORDER BY received_at, case_id) FILTER (case_id IS NOT NULL) AS case_id,
        min(date) AS death_date
    FROM all_deaths GROUP BY death_id
),
listed AS (SELECT case_id, min(date) AS case_date, true AS known FROM all_cases GROUP BY case_id)
SELECT death_id, case_id, death_date, case_date, death_date - case_date AS days,
    CASE WHEN case_id IS NULL THEN 'no_link' WHEN known IS NULL THEN 'unknown_case'
        WHEN count(*) OVER (PARTITION BY case_id) > 1 THEN 'shared_case'
        WHEN days IS NULL THEN 'undated' WHEN days < 0 THEN 'before_case' ELSE 'linked' END AS status
FROM died LEFT JOIN listed USING (case_id)"""

DELAY_ADJUSTED_FATALITY = f"""{WITH_INPUTS},
links AS (FROM ({LINK_DEATHS_TO_CASES}) WHERE status = 'linked' AND death_date <= '2024-03-01'),
aged AS (SELECT *, DATE '2024-03-01' - date AS age FROM daily_cases WHERE age >= 0),
counted AS (
    SELECT province, sum(count)::BIGINT AS cases,
        sum(count * (SELECT coalesce(avg((days <= age)::INT), 0) FROM links)) AS resolved_cases
    FROM aged GROUP BY province
),
lost AS (SELECT province, count(*) AS n FROM death_rows WHERE date <= '2024-03-01' GROUP BY province)
SELECT counted.*, coalesce(n, 0) AS deaths, deaths / cases AS naive, deaths / nullif(resolved_cases, 0) AS adjusted
FROM counted LEFT JOIN lost USING (province)"""
