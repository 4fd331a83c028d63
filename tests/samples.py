"""Small input tables for the tests. All data is synthetic, including the malformed values."""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from farebox.plans.warehouse.master import REQUIRED_HEADERS
from farebox.sources.tables import SCHEMAS

BOM = "\N{BYTE ORDER MARK}"
HEADER = ",".join(REQUIRED_HEADERS)

# Seven rows that cover every warehouse rule. The header includes a padded and a blank column name.
GOLDEN_SHEET = "\n".join(
    [
        BOM + HEADER.replace("Agency", " Agency ") + ",1/2022,11/2022,2022 Total,",
        '1,Zeta Transit,Active," Austin ",tx,City,Bus,MB,DO,10 sq mi,"1,000",4.125,"$1,000.00","$4,000.00",'
        '$8.00,$2.00,"2,000","1,200",12345678,1,',
        "1,Alpha Transit,Inactive,Austin,TX,City,Rail,LR,PT,10,1000,3,$50.00,$0.00,$1.005,$0.50,0,300,,1,",
        '1,Zulu Transit,ACTIVE,austin,TX,Authority,Bus,DR,TX,10.0,"1,000",,($20.00),$80.00,,$1.00,1.6,,40.0,1,',
        '2,,Inactive,Reno,NV,State,Ferry,FB,TN,12.,-,1.5,"-$1,234.50","$2,469.00",$1.00,$3.00,100,12.5,0,1,',
        '2,Lake Lines,,Reno,NV,Authority,Rapid,HR,XDO,.5,"2,500",,none,$10.00,,,4,-7,,1,',
        '3,Hill Cars,Active,"  ",N/A,,Other,OR,ZZ,unknown,,,,,,,,none,5,1,',
        ',Total,,,,Summary,,,,,,,$9.00,$9.00,,,9,"1,500",,1,',
        "",
    ]
)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

MONTH_TYPES = {
    f"m_{month}_{year}": ("string", "double", "bigint")[(month + year) % 3]
    for year in (2019, 2020, 2022, 2023, 2024)
    for month in range(1, 13)
} | {"m_01_2020": "string", "m_13_2022": "string"}

MASTER_TYPES = {
    **dict.fromkeys(REQUIRED_HEADERS.values(), "string"),
    "ntd_id": "bigint",
    "avg_trip_length_fy": "double",
    "prior_ntd_id": "bigint",
    **MONTH_TYPES,
    "m_1_22": "bigint",
    "total_2023": "string",
    "notes": "string",
    "never_filled": "string",
}


def write_table(
    data_dir: Path, name: str, rows: list[dict], part: str | None = None
) -> str:
    """Write rows as an input table, or as an additional part file, and return the data directory."""
    types = (
        dict(field.split() for field in SCHEMAS[name].split(", "))
        if name in SCHEMAS
        else MASTER_TYPES
    )
    schema = pa.schema({column: _ARROW_TYPES[dtype] for column, dtype in types.items()})
    path = (
        data_dir / f"{name}.parquet" / f"{part}.parquet"
        if part
        else data_dir / f"{name}.parquet"
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)
    return str(data_dir)


def edge_case_master() -> list[dict]:
    """Return master rows with a range of data quality issues, skewed so that agency 1 has a third of them."""
    rng = random.Random(1)
    counts = [
        "1,200*",
        "-",
        "12.5",
        "5+",
        "10-20",
        "-7",
        "none",
        "",
        "１２０",
        "9" * 20,
        "(31)",
        "4e3",
        "0",
        None,
    ]
    amounts = [
        "($20.00)",
        " $ - ",
        "-$1.005",
        "12.",
        ".5",
        "4e3",
        "1.2.3",
        "$0.00",
        "9" * 13,
        "5+",
        "",
        None,
    ]
    areas = [
        "10",
        "10.0",
        "10 sq mi",
        "10 sq. mi.",
        ".5",
        "12.",
        "unknown",
        "-3",
        "9" * 30,
        "1,000",
        "",
        None,
    ]
    choices = {
        "agency": [
            "Zeta",
            "zeta ",
            "Zetta",
            "Alpha Lines",
            "Éclair",
            "𝔸 Bus",
            "Straße",
            "",
            None,
        ],
        "service_status": [
            "Active",
            "ACTIVE",
            "active (seasonal)",
            " Active",
            "Inactive",
            None,
        ],
        "hq_city": [
            " Austin ",
            "austin",
            "\tAustin",
            "Weißach",
            "WEISSACH",
            "Reno\N{NBSP}",
            "  ",
            None,
        ],
        "hq_state": ["tx", "TX ", " nv", "Texas", "", None],
        "organization_type": ["City", "City ", "CITY", "Authority", "Régie", "", None],
        "three_mode": [
            "Bus",
            " Bus",
            "bus",
            "Rail",
            "Rapid",
            "Streetcar",
            "Ferry     ",
            "𝔸ir",
            "",
            None,
        ],
        "mode_code": ["MB", "MB", "MB", "DR", "DR", "mb", "MBX", None],
        "tos": ["DO", "DO", "PT", "TX", "TN", "XDO", "DO ", "do", "", None],
        "service_area_sq_miles": areas,
        "service_area_population": areas,
        "avg_trip_length_fy": [
            4.125,
            1.005,
            0.0004,
            3.0,
            999999999.0,
            float("nan"),
            None,
        ],
        "total_2023": ["6,000", "-", None],
        "notes": ['line one\nline "two"', " 12 ", "12\n", "\v1.5", None],
    }
    cell_factories = {
        "string": lambda n: f"{n:,}" if rng.random() > 0.1 else rng.choice(counts),
        "double": lambda n: (
            float(n)
            if rng.random() > 0.1
            else rng.choice([12.5, 12345678.0, 0.0, None])
        ),
        "bigint": lambda n: n if rng.random() > 0.1 else rng.choice([-40, 0, None]),
    }

    def make_row() -> dict:
        ntd_id = rng.choices([1, None, rng.randint(2, 70)], [34, 6, 60])[0]
        values = {name: rng.choice(options) for name, options in choices.items()}
        values |= {
            "ntd_id": ntd_id,
            "prior_ntd_id": rng.choice([None, None, ntd_id, rng.randint(1, 80)]),
        }
        for name in (
            "fares_fy",
            "operating_expenses_fy",
            "avg_cost_per_trip_fy",
            "avg_fares_per_trip_fy",
        ):
            values[name] = (
                f"${rng.randint(1, 12) * 250:,}.00"
                if rng.random() > 0.3
                else rng.choice(amounts)
            )
        values["passenger_miles_fy"] = cell_factories["string"](rng.randint(1, 4) * 500)
        return values | {
            name: cell_factories[dtype](rng.randint(900, 1200))
            for name, dtype in MONTH_TYPES.items()
        }

    rows = [make_row() for _ in range(240)]
    cycle = [
        {"ntd_id": 100 + step, "prior_ntd_id": 100 + (step + 1) % 3}
        for step in range(4)
    ]
    chain = [{"ntd_id": 200 + step, "prior_ntd_id": 201 + step} for step in range(9)]
    return [*rows, *rows[:9], *cycle, *chain, {}]


def edge_case_records() -> list[dict]:
    """Return revised, duplicate and late-arriving records in random order. Report 1 has a third of them."""
    rng = random.Random(2)
    # Falls in the spring DST gap of the test time zone.
    start = datetime(2025, 3, 9, 2, 30)

    def make_record(record_id: int) -> dict:
        updated_at = start + timedelta(days=rng.randint(-3, 3) * 20)
        delay = rng.choice([-0.5, 0, 3600, 86400.9, 86401, 70 * 86400])
        return {
            "record_id": record_id,
            "report_id": 1 if rng.random() < 0.33 else rng.randint(2, 90),
            "ntd_id": rng.choice([1, 1, 1, 2, 3, 4, 999, None]),
            "agency": rng.choice(["Straße", " STRASSE", "Zeta", "zeta ", "", None]),
            "hq_state": rng.choice(["tx", " TX", "NV", "  ", None]),
            "mode_code": rng.choice(["MB", "mb", None]),
            "tos": rng.choice(["DO", None]),
            "report_date": rng.choice(
                [
                    date(2024, 7, 1),
                    date(2024, 7, 31),
                    date(2025, 1, 1),
                    date(2021, 5, 1),
                    None,
                ]
            ),
            "riders": rng.choice([0, 100, 150, 151, 49, 50, -100, None]),
            "vehicle_miles": rng.choice([7, None]),
            "vehicle_hours": rng.choice([0, 3, -1, None]),
            "updated_at": updated_at,
            "received_at": updated_at + timedelta(seconds=delay),
        }

    records = [make_record(record_id) for record_id in range(1, 301)]
    return rng.sample([*records, *records[::7]], len(records) + len(records[::7]))


def edge_case_sheets() -> list[dict]:
    """Return sheets that cover CSV parsing edge cases."""

    def make_line(ntd_id: str, miles: str, *extra_cells: str) -> str:
        return ",".join(
            [ntd_id, "Name", *["x"] * 10, "1.005", "2.50", "", "", miles, *extra_cells]
        )

    ids = [
        "007",
        "7.0",
        " 6.5 ",
        "7.5",
        "-0.5",
        "6.50000000000000000000000001",
        "9" * 19,
        "R1",
        "1e3",
        "7.",
        "+8",
    ]
    csv_texts = [
        GOLDEN_SHEET,
        GOLDEN_SHEET.replace("\n", "\r\n"),
        "",
        BOM + "\r\n\n",
        HEADER,
        "\n\n" + HEADER + "\n\n1,Short\n \n\r\n" + '""\n',
        "\n".join([HEADER, *[make_line(ntd_id, "10.0") for ntd_id in ids]]),
        "\n".join([HEADER, make_line("1", "1"), make_line("2", "1", "")]),
        HEADER.replace("Agency", "agency").replace(",TOS", "") + "\n1,a",
        "\n".join(
            [
                HEADER
                + ',01/2024,1/2024,13/2024,1/24," 1/2024\t",Agency,m 2 2024,File ID,,,NA,a,a,a.1,A',
                make_line(
                    "5",
                    "1.50",
                    "40.0",
                    "40.0",
                    " 100.00 ",
                    "1",
                    "2",
                    "b",
                    "3",
                    "4",
                    "null",
                    "x",
                    *"12345",
                ),
                make_line(
                    "5",
                    "200",
                    "1.50",
                    '"1,200"',
                    "-0.0",
                    "true",
                    "False",
                    "NULL",
                    "1e5",
                    "9" * 19,
                ),
                make_line(
                    "6",
                    "0.0",
                    "-",
                    "9" * 20,
                    "10",
                    "TRUE",
                    "TRUE",
                    '"N/A"',
                    ".5",
                    " +3 ",
                ),
            ]
        ),
        HEADER
        + '\n3,"two\r\nlines, ""quoted""",a"b,"c"d"e,back\\,lone\rreturn," ",""""\n4,"never closed,\nx\r\n',
        '"a\nb",\N{NBSP}c\N{NBSP},"",Unnamed: 2\n1,2,3',
    ]
    modified_at = datetime(2025, 1, 1)
    return [
        {
            "file_id": n,
            "file_name": f"sheet_{n}.csv",
            "modified_at": modified_at,
            "csv_text": text,
        }
        for n, text in enumerate(csv_texts)
    ]


def split_into_chunks(text: str, size: int) -> list[dict]:
    """Split text into ``large_sheet`` rows of at most ``size`` characters."""
    return [
        {"piece_id": start, "piece_text": text[start : start + size]}
        for start in range(0, len(text), size)
    ]


def edge_case_snapshots() -> list[dict]:
    """Return files that cover tied modification times, the freshness cutoff and non-snapshot file names."""
    cutoff = datetime(2025, 7, 3)
    recent = datetime(2025, 8, 20)
    old_csv = ",report_id,riders,agency\n0,1,10,A\n1,2,20,B\n2,2,20,B\n3,3,30,C\n4,,40,D\n5,5,NaN,E\n"
    new_csv = 'agency,fleet.size,report_id,riders,tos\r\nB,7,2,20\r\nC,,3,31\r\n"x\ny",,4, 4\r\nE,,5\r\n'
    dates = ["2024-02-30", "2024-7-01", "2024-07-01 ", "2024-02-29"]
    typed_csv = "report_id,report_date\n" + "\n".join(
        map(",".join, zip(["+1", "1.0", "9" * 19, "-007"], dates))
    )
    files = [
        (1, "b.csv", recent, old_csv),
        (1, "a.csv", recent, new_csv),
        (1, "c.csv.tmp", recent + timedelta(days=1), old_csv),
        (1, "d.CSV", recent + timedelta(days=1), old_csv),
        (2, "a.csv", cutoff, typed_csv),
        (3, "a.csv", cutoff - timedelta(microseconds=1), old_csv),
        (3, "b.csv", cutoff - timedelta(days=1), ""),
        (4, "notes.txt", recent, "bytes: 1"),
        (20, "a.csv", recent, ""),
    ]
    columns = ("file_id", "feed_id", "file_name", "modified_at", "csv_text")
    return [dict(zip(columns, (file_id, *file))) for file_id, file in enumerate(files)]


def edge_case_pages() -> list[dict]:
    """Return download pages with retries, gaps, malformed responses and unusual values. The page size is two."""
    full_page = json.dumps(
        [
            {"report_id": "1", "riders": 5},
            {"report_id": "2", "agency": 'a,"b"\r\nc', "tos": "N/A"},
        ]
    )
    short_page = json.dumps(
        [
            {
                "report_id": "3",
                "fleet.size": "9",
                "Riders": "1",
                "feed_id": "x",
                "riders": None,
            }
        ]
    )
    edge_case_page = (
        ' [ {"riders": 1.50, "ntd_id": -0, "vehicle_miles": 1E3, "report_id": "a\\": 2.0", "tos": "",'
        ' "footnote": {"é": [1, true]}, "b": false, "a b": "", "a": "1", "a": "2"} ] '
    )
    invalid = [
        '{"error": true}',
        full_page[:-5],
        full_page + " x",
        "[1]",
        "[null]",
        "[{'a': 1}]",
        "[[]]",
        "",
        "null",
        None,
    ]
    downloads = {
        (1, 1): [(0, 200, full_page), (1, 200, short_page)],
        (3, 2): [
            (0, 200, short_page),
            (0, 200, full_page),
            (0, 500, "[]"),
            (1, 200, edge_case_page),
            (2, 200, full_page),
        ],
        (4, 3): [
            (0, 200, full_page),
            (1, 200, full_page),
            (2, 200, "[]"),
            (-1, 200, short_page),
        ],
        (5, 4): [(0, 200, "[]"), (1, 200, full_page)],
        (6, 5): [(0, 200, short_page)],
        (6, 6): [
            (0, 200, full_page),
            *[(1, 200, text) for text in invalid],
            (1, None, short_page),
            (2, 200, short_page),
        ],
        (7, 6): [(1, 200, short_page)],
        (8, 7): [(0, 200, full_page), (1, 200, full_page)],
        (9, 8): [(0, 200, "[{}]")],
        (10, 9): [(0, 200, '[{"agency": null}, {"agency": "x"}]'), (1, 200, "[]")],
    }
    responses = [
        (*download, *response)
        for download, pages in downloads.items()
        for response in pages
    ]
    columns = ("feed_id", "download_id", "page_no", "http_status", "response_text")
    start = datetime(2025, 3, 9, 2, 0, 59, 999999)
    return [
        dict(
            zip(columns, response),
            page_id=n,
            page_limit=2,
            fetched_at=start + timedelta(minutes=20 * n),
        )
        for n, response in enumerate(responses)
    ]


def edge_case_tables() -> dict[str, list[dict]]:
    """Return edge-case rows for every input table, keyed by table name."""
    agencies = [
        (1, "Zeta", None, "tx", 2),
        (2, "Old", "Reno", "NV", None),
        (3, "Hill", "x", "y", 99),
        (500, "Gone", "", "", 98),
    ]
    return {
        "curated_master": edge_case_master(),
        "feed_records": edge_case_records(),
        "master_files": edge_case_sheets(),
        "large_sheet": split_into_chunks(
            GOLDEN_SHEET.replace("Hill Cars", '"Hill\r\n""Cars"""'), 7
        ),
        "snapshot_files": edge_case_snapshots(),
        "feed_pages": edge_case_pages(),
        "stored_agencies": [
            dict(zip(("agency_id", "agency", "city", "state", "org_type_id"), row))
            for row in agencies
        ],
        "stored_org_types": [
            {"org_type_id": n, "org_type": name}
            for n, name in ((2, "City"), (5, "Unused"), (7, "Authority"))
        ],
    }


def write_edge_case_tables(data_dir: Path) -> str:
    """Write every input table with edge-case rows and return the data directory."""
    for name, rows in edge_case_tables().items():
        write_table(data_dir, name, rows)
    return str(data_dir)


def write_empty_tables(data_dir: Path) -> str:
    """Write every input table with no rows and return the data directory."""
    for name in edge_case_tables():
        write_table(data_dir, name, [])
    return str(data_dir)
