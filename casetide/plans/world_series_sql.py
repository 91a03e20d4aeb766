"""DuckDB SQL equivalents of the world time series queries."""

from casetide.plans.inputs_sql import WITH_INPUTS, series_from_totals_sql, rate
from casetide.plans.populations_sql import WITH_POPULATIONS

SERIES_FROM_WIDE = f"""{WITH_POPULATIONS}
SELECT country, date, num_days, count, cumsum,
    {rate("count")} AS count_per_MM, {rate("cumsum")} AS cumsum_per_MM
FROM country_series LEFT JOIN countries USING (country) WHERE report = 'confirmed'"""

UNMATCHED_COUNTRY_SUMMARY = f"""{WITH_POPULATIONS},
moving AS (SELECT report, country FROM country_totals GROUP BY ALL HAVING min(cumsum) < max(cumsum))
SELECT report, count(*) AS unmatched, string_agg(country, ', ' ORDER BY country) || ' not matched.' AS message
FROM moving ANTI JOIN countries USING (country) GROUP BY report"""

SUBREGION_SERIES = f"""{WITH_INPUTS},
totals AS (
    SELECT report, country, province_state, date, coalesce(sum(cell), 0)::BIGINT AS cumsum
    FROM world_cells WHERE country IS NOT NULL GROUP BY ALL
)
SELECT report, country, province_state, date, num_days, count, cumsum,
    count / nullif(sum(count) OVER (PARTITION BY report, country, date), 0) AS share
FROM ({series_from_totals_sql("totals", "report, country, province_state", "<> 0")})"""

UNPIVOT_WORLD_TOTALS = f"""{WITH_INPUTS}
SELECT report, province_state, country_region AS country, date, cell AS cumsum FROM world_cells"""
