"""Default source layouts and analysis period used by the jobs."""

import datetime as dt

from casetide.period import Period

OUTBREAK_PERIOD = Period(dt.date(2023, 11, 20), dt.date(2024, 4, 7))

# Workbook grids have no timestamp column, so their retrieval date is recorded here.
WORKBOOKS_RETRIEVED_ON = dt.date(2024, 4, 8)

# Strings that represent missing values.
NULL_TOKEN = "NA"
LOOSE_NULL_TOKENS = (NULL_TOKEN, "", "N/A", "NaN", "null")
NOT_REPORTED = "Not Reported"

# Workbooks: three banner rows precede the header, and two tabs contain no data.
HEADER_ROW = 3
SKIPPED_TABS = ("Codebook", "Contributors")
EXPECTED_TABS = ("Cases", "Mortality", "Recovered")

# Column names in the provincial sources.
SERIES_DATE_COLUMNS = ("date_report", "date_death_report", "date_recovered")
DATE_COLUMNS = (*SERIES_DATE_COLUMNS, "date_testing")
DATE_COLUMN_BY_TAB = dict(zip(EXPECTED_TABS, SERIES_DATE_COLUMNS, strict=True))
CUMULATIVE_COLUMN = "cumulative_recovered"

# Wide reports: the header prefix of a valid download, and the output dataset name for each report.
WIDE_HEADER_PREFIX = "Province/State,Country/Region,Lat,Long,"
WORLD_DATASETS = {
    "confirmed": "worldCases",
    "deaths": "worldMortality",
    "recovered": "worldRecovered",
}
REPORTS = tuple(WORLD_DATASETS)

# Population pages: the attribute that identifies the target table, and its name and population column indexes.
COUNTRY_TABLE_SELECTOR = ("id", "main")
COUNTRY_COLUMNS = {"country": 0, "population": 4}
PROVINCE_TABLE_SELECTOR = ("class", "wikitable sortable")
PROVINCE_COLUMNS = {"province": 1, "population": -3}

# Relative probabilities of a 1- to 7-day delay between an infection and its report, or the next infection.
DELAY_WEIGHTS = (1, 2, 3, 4, 3, 2, 1)

# Place names in real-world reports, mapped to the canonical names used in the population tables.
COUNTRY_ALIASES = {
    "Burma": "Myanmar",
    "Cabo Verde": "Cape Verde",
    "Congo (Kinshasa)": "DR Congo",
    "Congo (Brazzaville)": "Congo",
    "Cote d'Ivoire": "Ivory Coast",
    "Czechia": "Czech Republic",
    "Holy See": "Vatican City",
    "Korea, South": "South Korea",
    "Taiwan*": "Taiwan",
    "US": "United States",
    "Timor-Leste": "East Timor",
}
PROVINCE_ALIASES = {
    "NL": "Newfoundland and Labrador",
    "BC": "British Columbia",
    "NWT": "Northwest Territories",
    "PEI": "Prince Edward Island",
}

# Real-world ships and territories missing from the population tables: name, population, and the
# country whose listed population includes them.
POPULATION_EXTRAS = (
    ("Diamond Princess", 3711, None),
    ("MS Zaandam", 1829, None),
    ("West Bank and Gaza", 4543126, None),
    ("Kosovo", 1797086, "Serbia"),
)
