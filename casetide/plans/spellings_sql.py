"""DuckDB SQL for the name audits. Fuzzy matching is omitted because DuckDB's edit distance is byte-based."""

from casetide.plans.inputs_sql import WITH_INPUTS

UNMATCHED_PROVINCES = f"""{WITH_INPUTS}
SELECT dataset, province, count(*) AS series_rows, min(date) AS first_date, max(date) AS last_date
FROM (
    SELECT 'cases' AS dataset, province, date FROM daily_cases
    UNION ALL SELECT 'deaths', province, date FROM daily_deaths
    UNION ALL SELECT 'recovered', province, date FROM recovery_series
) ANTI JOIN province_census USING (province) GROUP BY ALL"""

RESOLVE_ALIAS_CHAINS = f"""{WITH_INPUTS},
renames AS (FROM name_aliases WHERE kind = 'province' AND raw_name <> canonical_name),
walks AS (
    SELECT province, count(*) AS n_rows, [province] AS path, false AS looped
    FROM case_reports WHERE province IS NOT NULL GROUP BY province
    UNION ALL
    SELECT province, n_rows, list_append(path, canonical_name), list_contains(path, canonical_name)
    FROM walks JOIN renames ON raw_name = path[-1] WHERE NOT looped
)
SELECT province, CASE WHEN NOT looped THEN path[-1] END AS resolved,
    CASE WHEN NOT looped THEN len(path) - 1 END AS hops, looped,
    NOT looped AND path[-1] IN (SELECT province FROM census) AS in_census, n_rows
FROM walks QUALIFY len(path) = max(len(path)) OVER (PARTITION BY province)"""
