"""DuckDB SQL full rebuilds that define the expected results of the incremental jobs."""

from casetide.plans.inputs_sql import WITH_INPUTS, parse_dmy_sql, series_from_counts_sql

BACKFILL_DEATH_SERIES = f"""{WITH_INPUTS}
SELECT strftime(date, '%Y-%m') AS month, province, date, num_days, count, cumsum
FROM ({series_from_counts_sql("daily_deaths")})"""

APPEND_WORLD_DAYS = f"""{WITH_INPUTS}
SELECT report, country, date, num_days, count, cumsum,
    date IN (SELECT DISTINCT date FROM world_cells ORDER BY date DESC LIMIT 3) AS appended
FROM country_series"""

MERGE_SERIES_INCREMENT = f"""{WITH_INPUTS},
early AS (
    SELECT province, date, count(*) AS count FROM case_rows WHERE received_at < '2024-03-01' GROUP BY ALL
)
SELECT province, date, b.num_days, b.count, b.cumsum, CASE WHEN a.count IS NULL THEN 'inserted'
    WHEN (a.num_days, a.count, a.cumsum) = (b.num_days, b.count, b.cumsum) THEN 'unchanged'
    ELSE 'updated' END AS action
FROM case_series b LEFT JOIN ({series_from_counts_sql("early")}) a USING (province, date)"""

UPSERT_CASE_REGISTER = """
SELECT case_id, province, health_region, age, sex, date_report, received_at,
    min(received_at) OVER (PARTITION BY case_id) AS first_received_at
FROM case_reports
QUALIFY row_number() OVER (
    PARTITION BY case_id ORDER BY received_at DESC, date_report DESC NULLS LAST, province DESC NULLS LAST,
        health_region DESC NULLS LAST, age DESC NULLS LAST, sex DESC NULLS LAST
) = 1"""

UPSERT_RECOVERED_TOTALS = f"""{WITH_INPUTS}
SELECT province, date, row_id, cumsum,
    coalesce(cumsum - lag(cumsum) OVER (PARTITION BY province ORDER BY date), 0) AS count
FROM (
    FROM recovered_rows
    QUALIFY row_number() OVER (PARTITION BY province, date ORDER BY received_at DESC, row_id DESC) = 1
) WHERE cumsum IS NOT NULL"""

CASE_VERSION_HISTORY = """
WITH kept AS (
    FROM case_reports QUALIFY row_number() OVER (
        PARTITION BY case_id, received_at
        ORDER BY date_report DESC NULLS LAST, province DESC NULLS LAST, age DESC NULLS LAST
    ) = 1
),
starts AS (
    FROM kept QUALIFY [province, age, date_report]
        IS DISTINCT FROM lag([province, age, date_report]) OVER (PARTITION BY case_id ORDER BY received_at)
)
SELECT case_id, row_number() OVER reports AS version, province, age, date_report,
    received_at AS valid_from, lead(received_at) OVER reports AS valid_to
FROM starts WINDOW reports AS (PARTITION BY case_id ORDER BY received_at)"""

CASE_SERIES_AS_OF = f"""
WITH counts AS (
    SELECT coalesce(canonical_name, h.province) AS province, {parse_dmy_sql("date_report")} AS date, count(*) AS count
    FROM ({CASE_VERSION_HISTORY}) h LEFT JOIN name_aliases ON kind = 'province' AND raw_name = h.province
    WHERE valid_from <= '2024-03-01' AND (valid_to IS NULL OR valid_to > '2024-03-01')
        AND h.province IS NOT NULL AND date IS NOT NULL
    GROUP BY ALL
)
SELECT province, date, num_days, count, cumsum FROM ({series_from_counts_sql("counts")})"""
