"""Shared DuckDB SQL expressions and CTEs for the cleaned inputs."""

from casetide.presets import OUTBREAK_PERIOD


def parse_dmy_sql(expr: str) -> str:
    return f"""CASE WHEN regexp_full_match({expr}, '[0-9][0-9]?-[0-9][0-9]?-[0-9]{{4}}')
        AND {expr} NOT LIKE '%-0000' THEN try_strptime({expr}, '%d-%m-%Y')::DATE END"""


def parse_mdy_sql(expr: str) -> str:
    return f"""CASE WHEN regexp_full_match({expr}, '[0-9][0-9]?/[0-9][0-9]?/[0-9][0-9]')
        THEN try_strptime({expr}, '%m/%d/%y')::DATE END"""


def parse_bigint_sql(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '[0-9]{{1,15}}') THEN TRY_CAST({expr} AS BIGINT) END"


def band(age: str) -> str:
    decade = f"(TRY_CAST(regexp_extract({age}, '[0-9]+') AS BIGINT) // 10 - starts_with({age}, '<')::INT)"
    return f"""CASE WHEN {decade} < 2 THEN '<20'
        WHEN {decade} <= 11 THEN {decade} || '0-' || {decade} || '9' ELSE 'N/A' END"""


def trim_sql(expr: str) -> str:
    whitespace = r"[\pZ\t-\r\x85]+"
    return f"regexp_replace({expr}, '^{whitespace}|{whitespace}$', '', 'g')"


def rate(value: str) -> str:
    return f"({value})::DOUBLE / nullif(population, 0) * 1000000"


def week_start_sql(date: str) -> str:
    return f"date_trunc('week', {date})::DATE"


def series_from_counts_sql(
    counts: str, partition_by: str = "province", bands: str = ""
) -> str:
    """Build a query that extends daily counts with a running total and the days since each key's first date."""
    return f"""SELECT *, (sum(count) OVER (PARTITION BY {partition_by}{bands} ORDER BY date))::BIGINT AS cumsum,
        date - min(date) OVER (PARTITION BY {partition_by}) AS num_days FROM {counts}"""


def series_from_totals_sql(
    totals: str, partition_by: str, predicate: str, order_by: str = "date"
) -> str:
    """Build a query for the ``cumsum`` deltas matching ``predicate``, with the days since each key's first match."""
    return f"""SELECT *, date - min(date) OVER (PARTITION BY {partition_by}) AS num_days FROM (
        SELECT *, cumsum - lag(cumsum) OVER (PARTITION BY {partition_by} ORDER BY {order_by}) AS count FROM {totals}
    ) WHERE count {predicate}"""


def _normalized_records_sql(table_name: str, date_col: str, parsed_expr: str) -> str:
    return f"""SELECT t.* EXCLUDE (province), t.province AS spelling,
        coalesce(canonical_name, t.province) AS province, {date_col} AS date_text, {parse_dmy_sql(date_col)} AS date, {parsed_expr}
    FROM {table_name} t LEFT JOIN name_aliases ON kind = 'province' AND raw_name = t.province"""


START_DATE = f"DATE '{OUTBREAK_PERIOD.start}'"
END = f"DATE '{OUTBREAK_PERIOD.end}'"

_AGE_BAND_EXPR = f"{band('age')} AS band"
_RECOVERED_TOTAL_EXPR = f"{parse_bigint_sql('cumulative_recovered')} AS cumsum"
_TESTING_TOTAL_EXPR = (
    parse_bigint_sql("regexp_replace(replace(cumulative_testing, ',', ''), '[*]$', '')")
    + " AS cumsum"
)

WITH_INPUTS = f"""WITH RECURSIVE
all_cases AS ({_normalized_records_sql("case_reports", "date_report", _AGE_BAND_EXPR)}),
all_deaths AS ({_normalized_records_sql("death_reports", "date_death_report", _AGE_BAND_EXPR)}),
all_recovered AS ({_normalized_records_sql("recovered_totals", "date_recovered", _RECOVERED_TOTAL_EXPR)}),
all_testing AS ({_normalized_records_sql("testing_totals", "date_testing", _TESTING_TOTAL_EXPR)}),
case_rows AS (FROM all_cases WHERE province IS NOT NULL AND date IS NOT NULL),
death_rows AS (FROM all_deaths WHERE province IS NOT NULL AND date IS NOT NULL),
recovered_rows AS (FROM all_recovered WHERE province IS NOT NULL AND date IS NOT NULL),
testing_rows AS (FROM all_testing WHERE province IS NOT NULL AND date IS NOT NULL),
daily_cases AS (SELECT province, date, count(*) AS count FROM case_rows GROUP BY ALL),
daily_deaths AS (SELECT province, date, count(*) AS count FROM death_rows GROUP BY ALL),
daily_recovered AS (
    SELECT province, date, arg_max(cumsum, row_id) AS cumsum
    FROM recovered_rows WHERE cumsum IS NOT NULL GROUP BY ALL
),
case_series AS ({series_from_counts_sql("daily_cases")}),
recovery_series AS ({series_from_totals_sql("recovered_rows", "province", "> 0", "date, row_id")}),
census AS (SELECT province, sum(population)::BIGINT AS population FROM province_census GROUP BY ALL),
dense_cases AS (
    SELECT province, date, date - {START_DATE} AS day, coalesce(count, 0) AS count
    FROM (
        SELECT province, {START_DATE} + unnest(range({OUTBREAK_PERIOD.days}))::INT AS date
        FROM (SELECT DISTINCT province FROM daily_cases WHERE date BETWEEN {START_DATE} AND {END})
    ) LEFT JOIN daily_cases USING (province, date)
),
world_cells AS (
    SELECT line, report, province_state, country_region, coalesce(canonical_name, country_region) AS country,
        strptime(label, 'd_%m_%d_%y')::DATE AS date, cell
    FROM (
        FROM (SELECT row_number() OVER () AS line, * FROM world_totals)
        UNPIVOT INCLUDE NULLS (cell FOR label IN (COLUMNS('^d_')))
    ) LEFT JOIN name_aliases ON kind = 'country' AND raw_name = country_region
),
country_totals AS (
    SELECT report, country, date, coalesce(sum(cell), 0)::BIGINT AS cumsum
    FROM world_cells WHERE country IS NOT NULL GROUP BY ALL
),
country_series AS ({series_from_totals_sql("country_totals", "report, country", "<> 0")})"""
