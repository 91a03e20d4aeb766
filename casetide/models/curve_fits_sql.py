"""DuckDB SQL for the growth rate fit, the only curve fit with a closed-form solution."""

from casetide.plans.inputs_sql import WITH_INPUTS, series_from_counts_sql

GROWTH_RATE_FIT = f"""{WITH_INPUTS},
starts AS (
    SELECT province, min(date) AS start_date FROM ({series_from_counts_sql("dense_cases")}) WHERE cumsum >= 10 GROUP BY ALL
),
points AS (SELECT *, date - start_date AS x, ln(count + 1) AS y FROM dense_cases JOIN starts USING (province))
SELECT province, start_date, regr_slope(y, x) AS growth_rate, regr_intercept(y, x) AS intercept,
    CASE WHEN count(DISTINCT count) > 1 THEN corr(y, x) ** 2 END AS r_squared
FROM points WHERE x BETWEEN 0 AND 27 GROUP BY province, start_date HAVING count(*) = 28"""
