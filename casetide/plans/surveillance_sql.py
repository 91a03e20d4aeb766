"""DuckDB SQL equivalents of the outbreak surveillance metrics."""

from casetide.plans.inputs_sql import END, START_DATE, WITH_INPUTS, week_start_sql, rate

_DAYS_WINDOW = "WINDOW days AS (PARTITION BY province ORDER BY date)"

TOP_PROVINCES_PER_DAY = f"""{WITH_INPUTS},
weeks AS (SELECT *, (sum(count) OVER (days ROWS 6 PRECEDING))::BIGINT AS cases_7d FROM dense_cases {_DAYS_WINDOW})
SELECT date, row_number() OVER (PARTITION BY date ORDER BY {rate("cases_7d")} DESC, province) AS place,
    province, cases_7d, {rate("cases_7d")} AS cases_7d_per_MM
FROM weeks JOIN census USING (province) WHERE cases_7d > 0 AND population > 0 QUALIFY place <= 10"""

SPIKE_ALERTS = f"""{WITH_INPUTS},
recent AS (
    SELECT *, list(count) OVER (days ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING) AS earlier
    FROM dense_cases {_DAYS_WINDOW}
)
SELECT province, date, count, list_avg(earlier) AS baseline, greatest(list_stddev_samp(earlier), 1) AS spread,
    (count - baseline) / spread AS score
FROM recent WHERE day >= 14 AND count >= 5 AND score > 3.000001"""

REPRODUCTION_NUMBER = f"""{WITH_INPUTS},
pressures AS (
    SELECT province, date + delay::INT AS date, sum(count * weight) / 16 AS pressure
    FROM (SELECT *, unnest(range(1, 8)) AS delay, unnest([1, 2, 3, 4, 3, 2, 1]) AS weight FROM dense_cases)
    GROUP BY 1, 2
)
SELECT province, date, (sum(count) OVER (days ROWS 6 PRECEDING))::BIGINT AS cases_7d,
    sum(pressure) OVER (days ROWS 6 PRECEDING) AS pressure_7d, cases_7d / pressure_7d AS r
FROM dense_cases LEFT JOIN pressures USING (province, date) {_DAYS_WINDOW} QUALIFY day >= 13 AND pressure_7d > 0"""

CASE_DEATH_LAG = f"""{WITH_INPUTS},
pairs AS (
    SELECT c.province, lag_days, c.count AS x, coalesce(d.count, 0) AS y
    FROM (SELECT *, unnest(range(22)) AS lag_days FROM dense_cases) c
    LEFT JOIN daily_deaths d ON d.province = c.province AND d.date = c.date + lag_days::INT
    WHERE c.date + lag_days::INT <= {END}
        AND c.province IN (SELECT province FROM daily_deaths WHERE date BETWEEN {START_DATE} AND {END})
)
SELECT province, lag_days, CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
FROM pairs GROUP BY province, lag_days"""

WEEKLY_TEST_POSITIVITY = f"""{WITH_INPUTS},
closings AS (
    SELECT province, {week_start_sql("date")} AS week_start, last(cumsum ORDER BY date, row_id) AS total
    FROM testing_rows WHERE cumsum IS NOT NULL GROUP BY ALL
),
weekly AS (SELECT province, {week_start_sql("date")} AS week_start, count(*) AS count FROM case_rows GROUP BY ALL)
SELECT province, week_start, b.total - a.total AS tests, coalesce(count, 0) AS cases,
    CASE WHEN tests > 0 THEN cases / tests END AS positivity
FROM (SELECT * REPLACE (week_start + 7 AS week_start) FROM closings) a
JOIN closings b USING (province, week_start) LEFT JOIN weekly USING (province, week_start)"""
