"""DuckDB reference queries for the expected output of the case streams after all input is processed."""

from casetide.plans.inputs_sql import WITH_INPUTS, rate

STREAM_PROVINCE_SERIES = f"""{WITH_INPUTS}
SELECT province, date, num_days, count, cumsum, {rate("cumsum")} AS cumsum_per_MM
FROM case_series LEFT JOIN census USING (province)"""

STREAM_AGE_COUNTS = f"""{WITH_INPUTS}
SELECT spelling AS province, date, band AS age, count(*) FILTER (received_at::DATE - date <= 7) AS count,
    count(*) FILTER (received_at::DATE - date > 7) AS late
FROM case_rows GROUP BY spelling, date, band"""

STREAM_DISTINCT_REPORTS = """
SELECT DISTINCT case_id, province, health_region, age, sex, date_report FROM case_reports"""

STREAM_SLIDING_INCIDENCE = f"""{WITH_INPUTS},
windows AS (
    SELECT province, window_start, count(*) AS reports
    FROM (SELECT province, received_at::DATE - unnest(range(7))::INT AS window_start FROM all_cases)
    WHERE province IS NOT NULL GROUP BY ALL
)
SELECT windows.*, {rate("reports")} AS reports_per_MM FROM windows LEFT JOIN census USING (province)"""

STREAM_CASE_DEATH_JOIN = """
SELECT DISTINCT death_id, case_id, d.received_at AS death_received_at, c.received_at AS case_received_at,
    d.received_at::DATE - c.received_at::DATE AS gap_days
FROM death_reports d JOIN case_reports c USING (case_id)
WHERE d.received_at BETWEEN c.received_at - INTERVAL 14 DAYS AND c.received_at + INTERVAL 60 DAYS"""
