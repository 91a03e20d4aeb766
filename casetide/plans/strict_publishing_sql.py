"""DuckDB SQL equivalent of the strict publishing status report."""

from casetide.plans.inputs_sql import band, parse_dmy_sql
from casetide.plans.refresh_sql import FULL_REFRESH
from casetide.plans.staging_sql import SOURCE_CTES, null_if_missing_sql

STRICT_PUBLISH_WORKBOOKS = f"""WITH {SOURCE_CTES},
books AS (SELECT DISTINCT workbook_id FROM sheet_rows),
needs (turn, sheet, date_name, value_name) AS (
    VALUES (1, 'Cases', 'date_report', 'age'), (2, 'Mortality', 'date_death_report', 'age'),
        (3, 'Recovered', 'date_recovered', 'cumulative_recovered')
),
checked AS (
    SELECT *, coalesce(loads AND list_has_all(header, ['province', date_name, value_name]), false) AS sound
    FROM (FROM books, needs) LEFT JOIN tabs USING (workbook_id, sheet)
),
typed_in AS (
    SELECT *, {null_if_missing_sql("cells[list_position(header, date_name)]")} AS day,
        {null_if_missing_sql("cells[list_position(header, 'age')]")} AS age
    FROM checked JOIN sheet_rows USING (workbook_id, sheet) WHERE sound AND row_no > 3
),
found AS (
    SELECT workbook_id, turn, sheet, row_no, CASE WHEN day IS NOT NULL AND {parse_dmy_sql("day")} IS NULL THEN 'bad_date'
        WHEN turn < 3 AND age <> 'Not Reported' AND {band("age")} = 'N/A' THEN 'bad_age' END AS fault
    FROM typed_in WHERE fault IS NOT NULL
    UNION ALL SELECT workbook_id, turn, sheet, NULL, 'bad_tab' FROM checked WHERE NOT sound
),
stopped AS (
    SELECT *, count(*) OVER (PARTITION BY workbook_id) AS n FROM found
    QUALIFY row_number() OVER (PARTITION BY workbook_id ORDER BY turn, row_no) = 1
),
sizes AS (
    SELECT source_id AS workbook_id, count(*) AS size FROM ({FULL_REFRESH}) WHERE dataset LIKE 'province%' GROUP BY ALL
)
SELECT workbook_id, if(n IS NULL, 'published', 'stopped') AS status, coalesce(n, 0) AS faults, sheet, row_no, fault,
    if(n IS NULL, coalesce(size, 0), 0) AS records
FROM books LEFT JOIN stopped USING (workbook_id) LEFT JOIN sizes USING (workbook_id)"""
