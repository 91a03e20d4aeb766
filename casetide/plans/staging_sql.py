"""DuckDB SQL equivalents of the staging plans."""

from casetide.plans.inputs_sql import (
    series_from_totals_sql,
    parse_bigint_sql,
    parse_dmy_sql,
    parse_mdy_sql,
    series_from_counts_sql,
)


def null_if_missing_sql(expr: str) -> str:
    return f"nullif(nullif({expr}, ''), 'NA')"


def cell_by_header_sql(*header_names: str) -> str:
    positions = ", ".join(f"list_position(header, '{name}')" for name in header_names)
    return null_if_missing_sql(f"cells[least({positions})]")


_CSV_RECORDS_EXPR = r"""regexp_extract_all(replace(csv_text, chr(13) || chr(10), chr(10)), '(?:"[^"]*"|[^"\n])+')"""
_CSV_FIELDS_EXPR = """list_transform(regexp_extract_all(',' || record, ',((?:"[^"]*"|[^",])*)', 1),
    lambda f: CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END)"""

SOURCE_CTES = f"""
tabs AS (
    SELECT workbook_id, sheet, any_value(cells) FILTER (row_no = 3) AS header,
        count(*) FILTER (row_no > 3) AS n_rows, sheet NOT IN ('Codebook', 'Contributors') AS wanted,
        coalesce(max(len(cells)) FILTER (row_no = 3) = max(len(cells)) FILTER (row_no >= 3), false) AS loads
    FROM sheet_rows GROUP BY workbook_id, sheet
),
tab_rows AS (FROM sheet_rows JOIN tabs USING (workbook_id, sheet) WHERE row_no > 3),
good_files AS (
    SELECT feed_id, report, file_id, fetched_at, {_CSV_RECORDS_EXPR} AS records,
        row_number() OVER (PARTITION BY feed_id, report ORDER BY fetched_at DESC, file_id DESC) AS turn
    FROM report_files WHERE starts_with(csv_text, 'Province/State,Country/Region,Lat,Long,')
),
file_lines AS (
    SELECT feed_id, report, file_id, turn, line_no, {_CSV_FIELDS_EXPR} AS fields
    FROM (SELECT *, unnest(records) AS record, unnest(range(len(records))) AS line_no FROM good_files)
),
file_labels AS (
    SELECT feed_id, report, file_id, turn, unnest(fields) AS label, unnest(range(len(fields))) + 1 AS place
    FROM file_lines WHERE line_no = 0
),
file_dates AS (
    SELECT feed_id, report, file_id, turn, {parse_mdy_sql("label")} AS date, min(place) AS place
    FROM file_labels WHERE date IS NOT NULL GROUP BY ALL
),
file_cells AS (
    SELECT feed_id, report, file_id, turn, line_no, {null_if_missing_sql("fields[1]")} AS province_state,
        {null_if_missing_sql("fields[2]")} AS country_region, date, {parse_bigint_sql("fields[place]")} AS cumsum
    FROM file_lines JOIN file_dates USING (feed_id, report, file_id, turn) WHERE line_no > 0
),
staged_cells AS (
    SELECT * EXCLUDE (turn) FROM file_cells WHERE turn = 1 AND report IN ('confirmed', 'deaths', 'recovered')
)"""

STAGE_WORKBOOKS = f"""WITH {SOURCE_CTES}
SELECT workbook_id, sheet, row_no, header,
    list_transform(list_resize(cells, len(header)), lambda cell: nullif(cell, '')) AS fields
FROM tab_rows WHERE wanted AND loads"""

STAGE_WORLD_REPORTS = f"WITH {SOURCE_CTES} FROM staged_cells"

INGEST_MANIFEST = f"""WITH {SOURCE_CTES},
last_files AS (
    SELECT feed_id, report, first(file_id ORDER BY fetched_at DESC, file_id DESC) AS last_id
    FROM report_files GROUP BY ALL
)
SELECT 'report' AS kind, feed_id AS source_id, report AS source_name,
    CASE WHEN last_id IS NULL THEN 'missing' WHEN file_id IS NULL THEN 'failed'
        WHEN file_id = last_id THEN 'loaded' ELSE 'stale' END AS status,
    coalesce(len(records) - 1, 0) AS n_rows, strftime(fetched_at, '%B %d, %Y') AS retrieved_on
FROM (SELECT DISTINCT feed_id, unnest(['confirmed', 'deaths', 'recovered']) AS report FROM report_files)
LEFT JOIN last_files USING (feed_id, report)
LEFT JOIN (FROM good_files WHERE turn = 1) USING (feed_id, report)
UNION ALL
SELECT 'tab', workbook_id, sheet, CASE loads WHEN true THEN 'loaded' WHEN false THEN 'failed'
    ELSE 'missing' END, CASE WHEN loads THEN n_rows ELSE 0 END, CASE WHEN loads THEN 'April 08, 2024' END
FROM (SELECT DISTINCT workbook_id, unnest(['Cases', 'Mortality', 'Recovered']) AS sheet FROM sheet_rows)
FULL JOIN (FROM tabs WHERE wanted) USING (workbook_id, sheet)"""

_ENTITY_KEYS = "workbook_id, sheet, province"

DISPATCH_BY_SCHEMA = f"""WITH {SOURCE_CTES},
named AS (
    SELECT workbook_id, sheet, row_no, {cell_by_header_sql("province")} AS province,
        {cell_by_header_sql("date_report", "date_death_report", "date_recovered")} AS date_text,
        {cell_by_header_sql("cumulative_recovered")} AS total,
        list_contains(header, 'cumulative_recovered') AS has_totals
    FROM tab_rows
),
typed AS (
    FROM (SELECT *, {parse_dmy_sql("date_text")} AS date, {parse_bigint_sql("total")} AS cumsum FROM named)
    WHERE province IS NOT NULL AND date IS NOT NULL
),
counts AS (SELECT {_ENTITY_KEYS}, date, count(*) AS count FROM typed WHERE NOT has_totals GROUP BY ALL)
SELECT workbook_id, sheet, 'line_list' AS shape, province, date, num_days, count, cumsum
FROM ({series_from_counts_sql("counts", _ENTITY_KEYS)})
UNION ALL
SELECT workbook_id, sheet, 'cumulative', province, date, num_days, count, cumsum
FROM ({series_from_totals_sql("typed WHERE has_totals", _ENTITY_KEYS, "> 0", "date, row_no")})"""

WORLD_REPORT_REVISIONS = f"""WITH {SOURCE_CTES},
shared AS (
    SELECT feed_id, report, date FROM file_dates WHERE turn = 1
    INTERSECT SELECT feed_id, report, date FROM file_dates WHERE turn = 2
)
SELECT feed_id, report, country_region AS country, date,
    (sum(coalesce(cumsum, 0)) FILTER (turn = 2))::BIGINT AS old_total,
    (sum(coalesce(cumsum, 0)) FILTER (turn = 1))::BIGINT AS new_total
FROM file_cells JOIN shared USING (feed_id, report, date) WHERE country_region IS NOT NULL
GROUP BY ALL HAVING old_total IS DISTINCT FROM new_total"""

LINE_LIST_CSV_ROUND_TRIP = f"""
SELECT case_id, {null_if_missing_sql("COLUMNS(* EXCLUDE (case_id, received_at))")}, received_at,
    {parse_dmy_sql("date_report")} AS date
FROM case_reports"""
