"""DuckDB SQL equivalents of the single-step queries."""

from casetide.plans.inputs_sql import (
    WITH_INPUTS,
    parse_mdy_sql,
    rate,
    series_from_counts_sql,
    trim_sql,
)
from casetide.plans.populations_sql import WITH_POPULATIONS
from casetide.plans.staging_sql import (
    SOURCE_CTES,
    cell_by_header_sql,
    null_if_missing_sql,
)

_WITH_STEPS = f"""{WITH_INPUTS},
banded_deaths AS (SELECT province, date, band, count(*) AS count FROM death_rows GROUP BY ALL),
country_changes AS (
    SELECT *, coalesce(cumsum - lag(cumsum) OVER (PARTITION BY report, country ORDER BY date), 0) AS count
    FROM country_totals
),
populated AS (SELECT province, date, count, population FROM daily_cases LEFT JOIN census USING (province))"""

PROMOTE_HEADER = f"""WITH {SOURCE_CTES}
SELECT workbook_id, row_no, {cell_by_header_sql("province")} AS province, {cell_by_header_sql("date_testing")} AS date_testing,
    {cell_by_header_sql("cumulative_testing")} AS cumulative_testing
FROM tab_rows WHERE loads AND sheet = 'Testing' """

SPLIT_SHEETS = "FROM sheet_rows WHERE sheet NOT IN ('Codebook', 'Contributors')"

CSV_SINK = f"""
SELECT death_id, case_id, {null_if_missing_sql("COLUMNS(* EXCLUDE (death_id, case_id, received_at))")}, received_at
FROM death_reports"""

JSON_SINK = f"""{_WITH_STEPS}
SELECT province, epoch_ms(date) AS date, count, round({rate("count")}, 10) AS count_per_MM FROM populated"""

SELECT_COLUMNS = "SELECT province, age, date_report FROM case_reports"

SELECT_BY_POSITION = """
SELECT report, country_region AS country, totals[-1] AS last_total
FROM (SELECT report, country_region, list_value(*COLUMNS('^d_')) AS totals FROM world_totals)"""

RENAME_COLUMNS = "SELECT * RENAME (date_recovered AS date, cumulative_recovered AS cumsum) FROM recovered_totals"

RENAME_BY_PATTERN = "SELECT * RENAME (date_death_report AS date) FROM death_reports"

CONSTANT_COLUMN = (
    "SELECT case_id, province, date_report, 1::BIGINT AS count FROM case_reports"
)

CANONICALIZE_KEYS = f"{WITH_INPUTS} SELECT case_id, spelling, province FROM all_cases"

PARSE_DATE_DMY = f"{WITH_INPUTS} SELECT case_id, date_report, date FROM all_cases"

PARSE_DATE_MDY = f"WITH {SOURCE_CTES} SELECT file_id, label, {parse_mdy_sql('label')} AS date FROM file_labels"

FORMAT_DATE_ISO = f"{WITH_INPUTS} SELECT case_id, strftime(date, '%Y-%m-%d') AS date_str FROM all_cases"

DATE_TO_EPOCH_MS = (
    f"{WITH_INPUTS} SELECT case_id, epoch_ms(date) AS epoch_ms FROM all_cases"
)

FORMAT_DATE_LONG = "SELECT file_id, strftime(fetched_at, '%B %d, %Y') AS retrieved_on FROM report_files"

DAY_DIFFERENCE = (
    f"{WITH_INPUTS} SELECT case_id, received_at::DATE - date AS days FROM all_cases"
)

AGE_BAND = f"{WITH_INPUTS} SELECT case_id, age, band FROM all_cases"

_STRIP_FOOTNOTES_EXPR = trim_sql(r"regexp_replace(province, '\[.+\]', '')")

STRIP_FOOTNOTES = f"{WITH_POPULATIONS} SELECT url, row_no, province, {_STRIP_FOOTNOTES_EXPR} AS name FROM provinces"

DAILY_COUNTS = f"{WITH_INPUTS} FROM daily_cases"

DAILY_COUNTS_BY_BAND = f"{_WITH_STEPS} FROM banded_deaths"

RUNNING_TOTAL = f"{WITH_INPUTS} SELECT * EXCLUDE (num_days) FROM case_series"

RUNNING_TOTAL_BY_BAND = f"""{_WITH_STEPS}
SELECT * EXCLUDE (num_days) FROM ({series_from_counts_sql("banded_deaths", bands=", band")})"""

DAYS_SINCE_FIRST = f"{WITH_INPUTS} SELECT * EXCLUDE (cumsum) FROM case_series"

SORT_SERIES = f"{DAILY_COUNTS_BY_BAND} ORDER BY province, date, band"

UNPIVOT_DATES = f"""{WITH_INPUTS}
SELECT report, country, province_state, date, cell AS cumsum FROM world_cells WHERE country IS NOT NULL"""

SUM_SUBREGIONS = f"{WITH_INPUTS} FROM country_totals"

CUMULATIVE_TO_DAILY = f"{_WITH_STEPS} FROM country_changes"

FILTER_CHANGED = f"{CUMULATIVE_TO_DAILY} WHERE count <> 0"

FILTER_INCREASED = f"{CUMULATIVE_TO_DAILY} WHERE count > 0"

FILL_MISSING = f"""{WITH_INPUTS}
SELECT *, coalesce(cumsum - lag(cumsum) OVER (PARTITION BY province ORDER BY date), 0) AS count
FROM (SELECT province, date, last(cumsum ORDER BY row_id) AS cumsum FROM testing_rows GROUP BY ALL)"""

ATTACH_POPULATION = f"{_WITH_STEPS} FROM populated"

PER_MILLION = f"{_WITH_STEPS} SELECT province, date, count, {rate('count')} AS count_per_MM FROM populated"

DISTINCT_KEYS = f"{WITH_INPUTS} SELECT DISTINCT province FROM case_rows"

UNMATCHED_KEYS = f"{WITH_INPUTS} SELECT province FROM case_rows EXCEPT SELECT province FROM province_census"

UNMATCHED_SUMMARY = f"""{WITH_POPULATIONS}
SELECT count(*) AS unmatched, string_agg(country, ', ' ORDER BY country) || ' not matched.' AS message
FROM (SELECT country FROM country_totals EXCEPT SELECT country FROM listed_countries) HAVING count(*) > 0"""

APPEND_SUPPLEMENTS = f"""{WITH_POPULATIONS}
FROM listed_countries UNION ALL SELECT country, population FROM population_extras"""

CARVE_OUT_POPULATION = f"""
SELECT country, (population - coalesce(carved, 0))::BIGINT AS population, population AS listed
FROM ({APPEND_SUPPLEMENTS}) LEFT JOIN (
    SELECT carved_from AS country, sum(population) AS carved FROM population_extras GROUP BY ALL
) USING (country)"""
