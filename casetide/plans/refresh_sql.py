"""DuckDB SQL for the records published by a full refresh."""

from casetide.plans.inputs_sql import (
    band,
    series_from_totals_sql,
    parse_bigint_sql,
    parse_dmy_sql,
    series_from_counts_sql,
)
from casetide.plans.populations_sql import WITH_POPULATIONS
from casetide.plans.publishing_sql import RATE_EXPRS, WORLD_DATASET_EXPR
from casetide.plans.staging_sql import SOURCE_CTES, cell_by_header_sql

_ENTITY_KEYS = "dataset, source_id, entity"

FULL_REFRESH = f"""{WITH_POPULATIONS}, {SOURCE_CTES},
feed_totals AS (
    SELECT {WORLD_DATASET_EXPR} AS dataset, feed_id AS source_id,
        coalesce(canonical_name, country_region) AS entity, date, coalesce(sum(cumsum), 0)::BIGINT AS cumsum
    FROM staged_cells LEFT JOIN name_aliases ON kind = 'country' AND raw_name = country_region
    WHERE country_region IS NOT NULL GROUP BY ALL
),
named AS (
    SELECT 'province' || sheet AS dataset, workbook_id AS source_id, sheet, row_no,
        {cell_by_header_sql("province")} AS spelling, {cell_by_header_sql("age")} AS raw_age,
        list_contains(header, 'age') AS has_age, {cell_by_header_sql("cumulative_recovered")} AS total,
        CASE sheet WHEN 'Cases' THEN {cell_by_header_sql("date_report")}
            WHEN 'Mortality' THEN {cell_by_header_sql("date_death_report")}
            WHEN 'Recovered' THEN {cell_by_header_sql("date_recovered")} END AS date_text
    FROM tab_rows WHERE loads
),
typed AS (
    SELECT named.*, coalesce(canonical_name, spelling) AS entity, {parse_dmy_sql("date_text")} AS date,
        {parse_bigint_sql("total")} AS cumsum
    FROM named LEFT JOIN name_aliases ON kind = 'province' AND raw_name = spelling
    WHERE spelling IS NOT NULL AND date IS NOT NULL
),
counts AS (SELECT {_ENTITY_KEYS}, date, count(*) AS count FROM typed WHERE sheet <> 'Recovered' GROUP BY ALL),
banded AS (
    SELECT dataset || 'Age' AS dataset, source_id, spelling AS entity, date,
        {band("raw_age")} AS age, count(*) AS count
    FROM typed WHERE sheet <> 'Recovered' AND has_age GROUP BY ALL
),
published AS (
    FROM ({series_from_totals_sql("feed_totals", _ENTITY_KEYS, "<> 0")}) LEFT JOIN countries ON country = entity
    UNION ALL BY NAME
    FROM ({series_from_counts_sql("counts", _ENTITY_KEYS)}) LEFT JOIN provinces ON province = entity
    UNION ALL BY NAME
    SELECT {_ENTITY_KEYS}, date, num_days, count, cumsum, population
    FROM ({series_from_totals_sql("typed WHERE sheet = 'Recovered'", _ENTITY_KEYS, "> 0", "date, row_no")})
    LEFT JOIN provinces ON province = entity
    UNION ALL BY NAME ({series_from_counts_sql("banded", _ENTITY_KEYS, ", age")})
)
SELECT {_ENTITY_KEYS}, epoch_ms(date) AS date,
    CASE WHEN dataset LIKE 'province%' THEN strftime(date, '%Y-%m-%d') END AS date_str,
    num_days, age, count, cumsum, {RATE_EXPRS}
FROM published"""
