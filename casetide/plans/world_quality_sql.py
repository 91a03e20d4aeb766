"""DuckDB SQL equivalent of the world report consistency checks."""

from casetide.plans.inputs_sql import WITH_INPUTS

_SUBREGION_KEYS = "report, country, province_state"

VALIDATE_WORLD_REPORTS = f"""{WITH_INPUTS},
cells AS (FROM world_cells WHERE report IN ('confirmed', 'deaths', 'recovered')),
listed AS (SELECT {_SUBREGION_KEYS}, count(DISTINCT line) AS lines FROM cells GROUP BY ALL),
compared AS (
    SELECT *, count(total) OVER (PARTITION BY {_SUBREGION_KEYS} ORDER BY date DESC) AS known_later,
        sum(CASE WHEN report <> 'confirmed' THEN total END) OVER (PARTITION BY country, province_state, date) AS ended
    FROM (SELECT {_SUBREGION_KEYS}, date, sum(cell) AS total FROM cells GROUP BY ALL)
),
dated AS (
    SELECT {_SUBREGION_KEYS}, date, CASE WHEN total IS NULL THEN if(known_later > 0, 'gap', 'stopped')
        WHEN report = 'confirmed' AND total < coalesce(ended, 0) THEN 'outnumbered' END AS issue
    FROM compared
)
SELECT {_SUBREGION_KEYS}, issue, count(*) AS days, min(date) AS first_date FROM dated WHERE issue IS NOT NULL GROUP BY ALL
UNION ALL SELECT {_SUBREGION_KEYS}, 'no_country', NULL, NULL FROM listed WHERE country IS NULL
UNION ALL SELECT {_SUBREGION_KEYS}, 'repeated', NULL, NULL FROM listed WHERE lines > 1
UNION ALL SELECT *, 'absent', NULL, NULL FROM (
    SELECT unnest(['confirmed', 'deaths', 'recovered']), country, province_state FROM listed
    EXCEPT SELECT {_SUBREGION_KEYS} FROM listed
)"""
