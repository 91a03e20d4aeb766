"""DuckDB SQL equivalents of the recovery total repairs."""

from casetide.plans.inputs_sql import END, START_DATE, WITH_INPUTS

INTERPOLATE_MISSING_TOTALS = f"""{WITH_INPUTS},
seen AS (FROM daily_recovered WHERE date BETWEEN {START_DATE} AND {END}),
days AS (
    SELECT province, min(date) + unnest(range(max(date) - min(date) + 1))::INT AS date
    FROM seen GROUP BY province
),
filled AS (
    SELECT d.province, d.date, a.date = d.date AS observed,
        a.cumsum + (b.cumsum - a.cumsum) * (d.date - a.date) / greatest(b.date - a.date, 1) AS cumsum
    FROM days d
    ASOF JOIN seen a ON d.province = a.province AND d.date >= a.date
    ASOF JOIN seen b ON d.province = b.province AND d.date <= b.date
)
SELECT *, coalesce(cumsum - lag(cumsum) OVER (PARTITION BY province ORDER BY date), 0) AS count FROM filled"""

# Max-min formula for isotonic regression: fitted[i] = max over s <= i of min over t >= i of mean(cumsum[s..t]).
MONOTONE_TOTALS = f"""{WITH_INPUTS},
stretches AS (
    SELECT province, a.date AS start, b.date, b.cumsum,
        avg(b.cumsum) OVER (PARTITION BY province, a.date ORDER BY b.date) AS mean
    FROM daily_recovered a JOIN daily_recovered b USING (province) WHERE a.date <= b.date
)
SELECT province, date, cumsum, max(lowest) AS fitted
FROM (SELECT *, min(mean) OVER (PARTITION BY province, start ORDER BY date DESC) AS lowest FROM stretches)
GROUP BY ALL"""
