"""Synthetic edge-case rows for every input table, some of them deliberately malformed."""

from tests.table_builder import (
    alias,
    case,
    death,
    make_download_row,
    page,
    recovered,
    residents,
    swabbed,
    tab,
    format_report_date,
)

EDGE_CASE_NAMES = [
    "",
    "NA",
    " Arden",
    "Arden\xa0",
    "ARDEN",
    'a,"b"\\',
    "two\nlines",
    "\U0001f30d",
    "\ufb01",
    "x" * 300,
]
EDGE_CASE_DATES = [
    None,
    "",
    "1-1-2024\n",
    " 1-1-2024",
    "30-02-2024",
    "1-1-0000",
    "1-1-1900",
    "31-12-2999",
    "\u0661-1-2024",
]
EDGE_CASE_AGES = [
    None,
    "",
    "<",
    "<0",
    "007",
    "0" * 40 + "55",
    "9" * 40,
    "\u0664\u0660",
    "-35",
    "<129",
    " <50",
    "NA",
]
EDGE_CASE_NOTES = [
    "a\r\nb",
    "a\rb",
    '"',
    '""',
    "ends\\",
    " ",
    "NA",
    " NA",
    "#first",
    "\ufeffmark",
    "n" * 70_000,
]
EDGE_CASE_TOTALS = [
    None,
    "",
    "NA",
    "5*",
    "5**",
    "*",
    "1,2",
    "-4",
    "+4",
    "4 ",
    "4\n",
    "0",
    "007",
    "1" * 16,
    "4.0",
]

# Falls in the DST gap of the test time zone, where clocks skip from 02:00 to 03:00 on this day.
DST_GAP_TIMESTAMP = "2024-03-10T02:30:00.000001"


def _make_totals_rows(make_row):
    hot_key_rows = [
        make_row(
            1000 + n,
            format_report_date(70 + n % 9),
            "NA" if n % 11 == 0 else str(n + n % 7 * 3),
            "Busy",
            _resend_timestamp(n),
        )
        for n in range(900)
    ]
    return [
        *hot_key_rows,
        *(
            make_row(n, format_report_date(75 + n), total)
            for n, total in enumerate(EDGE_CASE_TOTALS)
        ),
        *(make_row(100 + n, date, str(n)) for n, date in enumerate(EDGE_CASE_DATES)),
        *(
            make_row(200 + n, format_report_date(80 + n), str(n), name)
            for n, name in enumerate([*EDGE_CASE_NAMES, *EDGE_CASE_NAMES])
        ),
        make_row(-(2**63), None, None, None, "2024-05-20"),
        make_row(301, format_report_date(90), "1", "Edge", "2024-03-08T12:00"),
        make_row(302, format_report_date(91), "2", "Edge", "2024-03-11T12:00"),
        make_row(
            303, format_report_date(92), "3", "Edge", "2024-03-14T12:00:00.000001"
        ),
    ]


def _resend_timestamp(n):
    return f"2024-03-{1 + n * 7 % 28:02d}T{n % 24:02d}:{n % 50:02d}"


EDGE_CASE_ROWS = {
    "case_reports": [
        *(
            case(
                77,
                "Busy",
                format_report_date(60 + n % 3),
                _resend_timestamp(n),
                age=f"{n // 400}0",
            )
            for n in range(2400)
        ),
        *(case(100 + n, name) for n, name in enumerate(EDGE_CASE_NAMES)),
        *(case(200 + n, date=date) for n, date in enumerate(EDGE_CASE_DATES)),
        *(
            case(300 + n, age=age, sex="", health_region="")
            for n, age in enumerate(EDGE_CASE_AGES)
        ),
        *(
            case(400 + n, additional_info=note)
            for n, note in enumerate(EDGE_CASE_NOTES)
        ),
        *(
            case(500 + n, name)
            for n, name in enumerate(
                ["Ring A", "Into ring", "Itself", "Step 0", "Nobody"]
            )
        ),
        case(2**63 - 1, None, None),
        case(-(2**63), "Only later", "01-06-2024", DST_GAP_TIMESTAMP),
        case(600, received="2024-03-01T12:00"),
    ],
    "death_reports": [
        *(
            death(n, 77, "Busy", format_report_date(70), _resend_timestamp(n))
            for n in range(5)
        ),
        *(death(10 + n, 200 + n, date=date) for n, date in enumerate(EDGE_CASE_DATES)),
        *(
            death(30 + n, None, name, age=age)
            for n, (name, age) in enumerate(zip(EDGE_CASE_NAMES, EDGE_CASE_AGES))
        ),
        death(50, None, None, None),
        death(51, 600, received="2024-04-30T12:00"),
        death(52, 600, received="2024-04-30T12:00:00.000001"),
        death(53, 600, received="2024-02-16T12:00"),
        death(54, 600, received="2024-02-16T11:59:59.999999"),
        death(55, -(2**63), received=DST_GAP_TIMESTAMP),
    ],
    "recovered_totals": _make_totals_rows(recovered),
    "testing_totals": _make_totals_rows(swabbed),
    "world_totals": [
        {"report": "confirmed"},
        {"report": "confirmed", "country_region": "Blank"},
        {
            "report": "confirmed",
            "country_region": "",
            "d_1_1_24": 500,
            "d_1_2_24": -3,
            "d_4_7_24": 2**40,
        },
        {
            "report": "deaths",
            "country_region": "Only deaths",
            "d_11_20_23": 12,
            "d_4_7_24": 30,
        },
        {"report": "suspected", "country_region": "Other report", "d_2_29_24": 1},
    ],
    "report_files": [
        make_download_row(1, "1/1/24,1/2/24"),
        make_download_row(2, "Remarks\n,A,0,0,none\n", report="deaths"),
        make_download_row(3, None, report="recovered"),
        make_download_row(
            4,
            '1/2/24,01/02/24,1/1/24,1/1/69\r\n"a\nb","K, ""S""",0,0,5,6,1,x\r\n\r\n \n,NA\n,A,,,7,,3,4,9',
            2,
        ),
        make_download_row(5, "1/3/24,1/2/24\n,A,0,0,9,8\n,B,0,0,,\n,B,0,0, 1,-1\n", 2),
        make_download_row(6, "1/1/24\n,A,0,0,1\n", 3, "suspected"),
        make_download_row(7, "1/1/24\n", 3, "suspected"),
    ],
    "sheet_rows": [
        *tab(
            1,
            "Cases",
            ["date_report", "province", "province"],
            *([format_report_date(1), name, "B"] for name in EDGE_CASE_NAMES),
            [],
        ),
        *tab(
            1,
            "Mortality",
            ["province", "age", "date_report"],
            ["Arden", "50", format_report_date(2)],
        ),
        *tab(
            1,
            "Recovered",
            ["cumulative_recovered", "", "province", "date_recovered", "date_report"],
            *(
                [
                    str(n + n % 5 * 4),
                    "",
                    "Busy",
                    format_report_date(n % 4),
                    format_report_date(9),
                ]
                for n in range(400)
            ),
        ),
        *tab(2, "Cases", ["province"], ["Arden", "surplus"]),
        *tab(2, "Mortality"),
        *tab(
            2,
            "Recovered",
            ["province", "date_recovered"],
            ["Arden", format_report_date(3)],
        ),
        *tab(2, "Only header", ["a", "b"]),
        *tab(2, "No columns", [], [], []),
        *tab(2, "", ["note"], *([note] for note in EDGE_CASE_NOTES), [], [None]),
        *tab(2, "../a=b/%20 \xe9*", ["x"], ["1"]),
        *tab(
            3, "Codebook", ["province", "date_report"], ["Arden", format_report_date(4)]
        ),
    ],
    "population_pages": [
        page(
            1,
            "province",
            [
                ["1", "Busy", "1,000", "", ""],
                ["2", "Busy", "0", "", ""],
                ["3", "Arden", "?", "", ""],
            ],
        ),
        page(
            2,
            "province",
            [
                ["1", "Busy", "2,000", "", ""],
                ["2", "Busy", "7", "", ""],
                ["3", "", "5", "", ""],
            ],
        ),
        page(3, "province", [], fetched="2024-04-09"),
        page(4, "province", [["one cell"]], url="https://figures.example/narrow"),
    ],
    "province_census": [
        residents("Busy", 50_000, "<20"),
        residents("Busy", None, "20-29"),
        residents("Arden", 900),
        residents("Nobody", 0),
        residents("x" * 299 + "yz", 10),
    ],
    "name_aliases": [
        alias("Ring A", "Ring B"),
        alias("Ring B", "Ring C"),
        alias("Ring C", "Ring A"),
        alias("Into ring", "Ring B"),
        alias("Itself", "Itself"),
        alias("Arden", "Elsewhere", "country"),
        *(alias(f"Step {n}", f"Step {n + 1}") for n in range(37)),
    ],
}
