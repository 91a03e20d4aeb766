"""DuckDB SQL queries for the published datasets."""

from casetide.plans.inputs_sql import (
    START_DATE,
    WITH_INPUTS,
    rate,
    series_from_counts_sql,
)
from casetide.plans.populations_sql import WITH_POPULATIONS
from casetide.presets import OUTBREAK_PERIOD

RATE_EXPRS = f"round({rate('count')}, 10) AS count_per_MM, round({rate('cumsum')}, 10) AS cumsum_per_MM"
WORLD_DATASET_EXPR = """CASE report WHEN 'confirmed' THEN 'worldCases' WHEN 'deaths' THEN 'worldMortality'
    WHEN 'recovered' THEN 'worldRecovered' END"""

PUBLISH_WORLD = f"""{WITH_POPULATIONS}
SELECT {WORLD_DATASET_EXPR} AS dataset, country, epoch_ms(date) AS date, num_days, count, cumsum, {RATE_EXPRS}
FROM country_series LEFT JOIN countries USING (country) WHERE dataset IS NOT NULL"""

PUBLISH_PROVINCES = f"""{WITH_POPULATIONS},
events AS (
    SELECT 'provinceCases' AS dataset, province, spelling, date, band FROM case_rows
    UNION ALL SELECT 'provinceMortality', province, spelling, date, band FROM death_rows
),
counts AS (SELECT dataset, province, date, count(*) AS count FROM events GROUP BY ALL),
banded AS (
    SELECT dataset || 'Age' AS dataset, spelling AS province, date, band AS age, count(*) AS count
    FROM events GROUP BY ALL
),
published AS (
    FROM (
        ({series_from_counts_sql("counts", "dataset, province")})
        UNION ALL SELECT 'provinceRecovered', province, date, count, cumsum, num_days FROM recovery_series
    ) LEFT JOIN provinces USING (province)
    UNION ALL BY NAME ({series_from_counts_sql("banded", "dataset, province", ", age")})
)
SELECT dataset, province, epoch_ms(date) AS date, strftime(date, '%Y-%m-%d') AS date_str,
    num_days, age, count, cumsum, {RATE_EXPRS}
FROM published"""

SORTED_JSON_EXPORT = f"""{WITH_INPUTS}
SELECT row_number() OVER (ORDER BY spelling, date, band) AS position,
    spelling AS province, epoch_ms(date) AS date, band AS age, count
FROM (SELECT spelling, date, band, count(*) AS count FROM death_rows GROUP BY ALL)"""

LINE_LIST_TO_WIDE_REPORT = f"""{WITH_INPUTS},
cells AS (
    SELECT province, day, coalesce(sum(count) FILTER (date - {START_DATE} <= day), 0)::BIGINT AS total
    FROM (SELECT *, unnest(range({OUTBREAK_PERIOD.days})) AS day FROM daily_cases) GROUP BY ALL
)
SELECT province, list(total ORDER BY day) AS totals FROM cells GROUP BY province"""
