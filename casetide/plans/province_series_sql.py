"""DuckDB SQL queries for the province series."""

from casetide.plans.inputs_sql import (
    WITH_INPUTS,
    series_from_totals_sql,
    rate,
    series_from_counts_sql,
)

_SERIES_COLUMNS_WITH_RATES = f"""province, date, strftime(date, '%Y-%m-%d') AS date_str, num_days, count, cumsum,
    {rate("count")} AS count_per_MM, {rate("cumsum")} AS cumsum_per_MM"""

SERIES_FROM_LINE_LIST = f"{WITH_INPUTS} SELECT {_SERIES_COLUMNS_WITH_RATES} FROM case_series LEFT JOIN census USING (province)"

SERIES_FROM_CUMULATIVE = f"""{WITH_INPUTS}
SELECT {_SERIES_COLUMNS_WITH_RATES} FROM recovery_series LEFT JOIN census USING (province)"""

SERIES_BY_AGE = f"""{WITH_INPUTS},
counts AS (SELECT spelling, date, band, count(*) AS count FROM case_rows GROUP BY ALL)
SELECT spelling AS province, date, strftime(date, '%Y-%m-%d') AS date_str, num_days,
    band AS age, count, cumsum
FROM ({series_from_counts_sql("counts", "spelling", ", band")})"""

TESTING_SERIES = f"""{WITH_INPUTS},
winners AS (FROM testing_rows QUALIFY row_id = max(row_id) OVER (PARTITION BY province, date))
SELECT province, date, num_days, count, cumsum, ends_with(cumulative_testing, '*') AS flagged,
    {rate("cumsum")} AS cumsum_per_MM
FROM ({series_from_totals_sql("winners", "province", "<> 0")}) LEFT JOIN census USING (province)"""

DENSE_DAILY_SERIES = f"""{WITH_INPUTS},
smoothed AS (
    SELECT province, date, count, (sum(count) OVER days)::BIGINT AS cumsum,
        CASE WHEN day >= 6 THEN sum(count) OVER (days ROWS 6 PRECEDING) / 7 END AS mean_7d
    FROM dense_cases WINDOW days AS (PARTITION BY province ORDER BY date)
)
SELECT smoothed.*, {rate("mean_7d")} AS mean_7d_per_MM FROM smoothed LEFT JOIN census USING (province)"""

ACTIVE_CASES = f"""{WITH_INPUTS},
days AS (
    SELECT province, date FROM daily_cases UNION SELECT province, date FROM daily_deaths
    UNION SELECT province, date FROM daily_recovered
),
totals AS (
    SELECT n.province, n.date, coalesce(c.cumsum, 0) AS cases, coalesce(d.cumsum, 0) AS deaths,
        r.cumsum AS recovered, r.date AS recovered_as_of
    FROM days n
    ASOF LEFT JOIN case_series c ON n.province = c.province AND n.date >= c.date
    ASOF LEFT JOIN ({series_from_counts_sql("daily_deaths")}) d ON n.province = d.province AND n.date >= d.date
    ASOF LEFT JOIN daily_recovered r ON n.province = r.province AND n.date >= r.date
)
SELECT *, cases - deaths - coalesce(recovered, 0) AS active FROM totals"""
