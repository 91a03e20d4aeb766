"""DuckDB reference queries for the demographics jobs."""

from casetide.plans.inputs_sql import WITH_INPUTS, week_start_sql, rate

_WITH_BANDS = f"""{WITH_INPUTS},
case_bands AS (SELECT province, band AS age_band, count(*) AS cases FROM all_cases GROUP BY ALL),
death_bands AS (SELECT province, band AS age_band, count(*) AS deaths FROM all_deaths GROUP BY ALL)"""

FATALITY_BY_AGE = f"""{_WITH_BANDS}
SELECT province, age_band AS age, coalesce(cases, 0) AS cases, coalesce(deaths, 0) AS deaths,
    coalesce(deaths, 0) / cases AS fatality, {rate("coalesce(deaths, 0)")} AS deaths_per_MM
FROM case_bands FULL JOIN death_bands USING (province, age_band)
LEFT JOIN province_census USING (province, age_band) WHERE province IS NOT NULL"""

AGE_STANDARDISED_RATES = f"""{_WITH_BANDS},
cells AS (
    SELECT province, population, coalesce(cases, 0) AS cases,
        sum(population) OVER (PARTITION BY age_band) / sum(population) OVER () AS weight
    FROM province_census LEFT JOIN case_bands USING (province, age_band) WHERE population > 0
),
summed AS (
    SELECT province, sum(population)::BIGINT AS population, sum(cases)::BIGINT AS cases,
        sum(weight * {rate("cases")}) AS standardised_per_MM
    FROM cells GROUP BY ALL
)
SELECT province, population, cases,
    (SELECT count(*) FROM all_cases c WHERE c.province = summed.province) - cases AS unplaced,
    {rate("cases")} AS crude_per_MM, standardised_per_MM
FROM summed"""

AGE_MIX_BY_WEEK = f"""{WITH_INPUTS},
weekly AS (SELECT province, {week_start_sql("date")} AS week_start, band FROM case_rows),
totals AS (
    SELECT province, week_start, count(*) AS total, count(*) FILTER (band <> 'N/A') AS known
    FROM weekly GROUP BY ALL
)
SELECT province, week_start, band AS age, count, CASE WHEN band <> 'N/A' THEN count / known END AS share,
    CASE WHEN band <> 'N/A' THEN count * total / known WHEN known = 0 THEN count ELSE 0 END AS allocated
FROM (SELECT *, count(*) AS count FROM weekly GROUP BY ALL) JOIN totals USING (province, week_start)"""

SMOOTHED_DEATH_RATES = f"""{WITH_INPUTS},
counted AS (
    SELECT province, population, count(death_id) AS deaths
    FROM census LEFT JOIN all_deaths USING (province) WHERE population > 0 GROUP BY ALL
),
rated AS (SELECT *, deaths / population AS r, sum(deaths) OVER () / sum(population) OVER () AS m FROM counted),
varied AS (
    SELECT *, sum(population * (r - m) ** 2) OVER () / sum(population) OVER ()
        - m / avg(population) OVER () AS v
    FROM rated
)
SELECT province, population, deaths, r * 1000000 AS raw_per_MM,
    CASE WHEN v > 0 THEN v / (v + m / population) ELSE 0 END AS weight,
    (m + weight * (r - m)) * 1000000 AS smoothed_per_MM
FROM varied"""
