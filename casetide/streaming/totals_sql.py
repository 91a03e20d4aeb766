"""DuckDB reference queries for the expected output of the totals streams after all input is processed."""

from casetide.plans.inputs_sql import WITH_INPUTS
from casetide.plans.staging_sql import SOURCE_CTES

STREAM_CUMULATIVE_TO_DAILY = f"""{WITH_INPUTS},
compared AS (
    SELECT *, date - max(date) OVER (
        PARTITION BY province ORDER BY received_at, row_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS ahead
    FROM recovered_rows WHERE cumsum IS NOT NULL AND date <= received_at::DATE
),
judged AS (
    SELECT *, CASE WHEN ahead > 0 THEN 'new' WHEN ahead = 0 THEN 'revised' WHEN ahead < 0 THEN 'late'
        ELSE 'first' END AS status
    FROM compared
)
SELECT row_id, province, date, status, cumsum, CASE WHEN status <> 'late' THEN coalesce(
    cumsum - lag(cumsum) OVER (PARTITION BY province, status = 'late' ORDER BY received_at, row_id), 0
) END AS count
FROM judged"""

STREAM_SILENT_PROVINCES = f"""{WITH_INPUTS}
SELECT province, received_at AS silent_from,
    lead(received_at) OVER (PARTITION BY province ORDER BY received_at) AS resumed_at
FROM (SELECT DISTINCT province, received_at FROM all_testing WHERE province IS NOT NULL)
QUALIFY coalesce(resumed_at, (SELECT max(received_at) FROM testing_totals))
    > silent_from + INTERVAL 72 HOURS"""

STREAM_WORLD_DOWNLOADS = f"""WITH {SOURCE_CTES}
SELECT feed_id, report, coalesce(canonical_name, country_region) AS country, file_id, date AS as_of,
    coalesce(sum(cumsum), 0)::BIGINT AS cumsum
FROM (FROM file_cells WHERE turn = 1 QUALIFY date = max(date) OVER (PARTITION BY file_id))
LEFT JOIN name_aliases ON kind = 'country' AND raw_name = country_region
WHERE country_region IS NOT NULL GROUP BY ALL"""
