"""DuckDB SQL queries for cross-country comparisons."""

from casetide.plans.inputs_sql import WITH_INPUTS, rate
from casetide.plans.populations_sql import WITH_POPULATIONS

WORLD_CORRECTIONS = f"""{WITH_INPUTS},
causes AS (
    SELECT report, country, date, coalesce(sum(cell - earlier), 0)::BIGINT AS from_revisions,
        sum(CASE WHEN cell - earlier IS NULL THEN coalesce(cell, -earlier, 0) ELSE 0 END)::BIGINT
            AS from_blanks
    FROM (SELECT *, lag(cell) OVER (PARTITION BY line ORDER BY date) AS earlier FROM world_cells)
    GROUP BY ALL
)
SELECT report, country, date, cumsum, count, from_revisions, from_blanks, (
    SELECT min(t.date) FROM country_totals t
    WHERE t.report = s.report AND t.country = s.country AND t.date > s.date AND t.cumsum >= s.cumsum - s.count
) AS regained_on
FROM country_series s JOIN causes USING (report, country, date) WHERE count < 0"""

ALIGNED_WORLD_CURVES = f"""{WITH_INPUTS},
origins AS (
    SELECT report, country, min(date) AS origin, arg_min(cumsum, date) AS opening FROM country_totals
    WHERE cumsum >= CASE report WHEN 'confirmed' THEN 100 WHEN 'deaths' THEN 10 END GROUP BY ALL
)
SELECT report, country, date - origin AS day_no, date, cumsum, cumsum / opening AS multiple,
    median(cumsum / opening) OVER (PARTITION BY report, date - origin) AS median_multiple
FROM country_totals JOIN origins USING (report, country) WHERE date >= origin"""

WORLD_SNAPSHOT = f"""{WITH_INPUTS},
league AS (
    SELECT country, max(cumsum) FILTER (report = 'confirmed' AND ago = 0) AS confirmed,
        max(cumsum) FILTER (report = 'deaths' AND ago = 0) AS deaths,
        max(cumsum) FILTER (report = 'recovered' AND ago = 0) AS recovered,
        max(cumsum) FILTER (report = 'confirmed' AND ago = 7) AS earlier
    FROM (SELECT *, max(date) OVER () - date AS ago FROM country_totals)
    WHERE report IN ('confirmed', 'deaths', 'recovered') GROUP BY country
)
SELECT country, confirmed, deaths, recovered, confirmed - earlier AS new_7d,
    confirmed - coalesce(deaths, 0) - coalesce(recovered, 0) AS active,
    deaths / nullif(confirmed, 0) AS fatality,
    CASE WHEN confirmed IS NOT NULL THEN rank() OVER (ORDER BY confirmed DESC NULLS LAST) END AS place
FROM league"""

WEEKLY_GROWTH = f"""{WITH_INPUTS},
sundays AS (FROM country_totals WHERE report = 'confirmed' AND isodow(date) = 7),
weekly AS (
    SELECT a.country, a.date AS week_end, a.cumsum, a.cumsum - b.cumsum AS new_cases, b.cumsum AS earlier
    FROM sundays a JOIN sundays b ON a.country = b.country AND a.date = b.date + 7
)
SELECT a.* EXCLUDE (earlier), CASE WHEN b.new_cases > 0 THEN a.new_cases / b.new_cases END AS growth,
    CASE WHEN a.earlier > 0 AND a.new_cases > 0 THEN 7 * ln(2) / ln(a.cumsum / a.earlier) END AS doubling_days
FROM weekly a LEFT JOIN weekly b ON a.country = b.country AND a.week_end = b.week_end + 7"""


def _rates_at_horizons_sql(from_clause: str, key_col: str) -> str:
    return f"""SELECT {key_col}, horizon, first(level ORDER BY num_days DESC, level) AS level
    FROM (SELECT *, {rate("cumsum")} AS level, unnest([7, 14, 28, 56])::BIGINT AS horizon FROM {from_clause})
    WHERE level IS NOT NULL AND num_days <= horizon GROUP BY ALL"""


PROVINCES_VERSUS_WORLD = f"""{WITH_POPULATIONS},
ours AS ({_rates_at_horizons_sql("case_series JOIN census USING (province)", "province")}),
theirs AS ({_rates_at_horizons_sql("country_series JOIN countries USING (country) WHERE report = 'confirmed'", "country")})
SELECT province, horizon, ours.level AS cumsum_per_MM, count(country) AS countries,
    count(country) FILTER (theirs.level > ours.level) AS countries_above,
    first(country ORDER BY theirs.level, country) FILTER (theirs.level > ours.level) AS next_country
FROM ours LEFT JOIN theirs USING (horizon) GROUP BY ALL"""
