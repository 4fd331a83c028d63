"""Simple, unoptimized reference parsers for CSV files and feed pages, used to verify the Spark jobs."""

from __future__ import annotations

import json
import re
from collections import defaultdict
from dataclasses import dataclass
from fractions import Fraction
from itertools import count

import pyarrow.parquet as pq
from pandas._libs.parsers import STR_NA_VALUES

from farebox.plans.warehouse.master import REQUIRED_HEADERS
from tests.samples import BOM


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def split_csv(text: str) -> list[list[str]]:
    """Parse CSV text into records, one character at a time."""
    records, cells, state = [], [""], "line start"
    for token in re.findall(r"(?s)\r\n|.", text.removeprefix(BOM)):
        if state == "quoted":
            state = "closed" if token == '"' else state
            cells[-1] += token.strip('"')
        elif token == '"' and state != "plain":
            cells[-1] += '"' if state == "closed" else ""
            state = "quoted"
        elif token == ",":
            cells, state = [*cells, ""], "cell start"
        elif token in ("\n", "\r\n"):
            records += [] if state == "line start" else [cells]
            cells, state = [""], "line start"
        else:
            cells[-1] += token
            state = "plain"
    return records if state == "line start" else [*records, cells]


class CsvFile:
    def __init__(self, text: str):
        self.raw_header, *lines = split_csv(text) or [[]]
        names = [
            name.strip() or f"Unnamed: {index}"
            for index, name in enumerate(self.raw_header)
        ]
        self.header = []
        for name in names:
            unused_names = (
                f"{name}.{n}"
                for n in count(1)
                if f"{name}.{n}" not in names + self.header
            )
            self.header.append(next(unused_names) if name in self.header else name)
        self.overlong = sum(len(line) > len(names) for line in lines)
        self.records = [
            [
                None if cell in STR_NA_VALUES else cell
                for cell in (line + [""] * len(names))[: len(names)]
            ]
            for line in lines
        ]
        self.missing = sorted(set(REQUIRED_HEADERS) - set(self.header))
        self.accepted = not self.missing and not self.overlong

    def cells(self, position: int) -> list[str | None]:
        return [record[position] for record in self.records]

    def column(self, name: str) -> list[str | None]:
        return (
            self.cells(self.header.index(name))
            if name in self.header
            else [None] * len(self.records)
        )

    def columns(self, names) -> list[tuple]:
        return list(zip(*map(self.column, names)))

    def inferred_column(self, name: str) -> list[str | None]:
        """Return a column's values, stripping trailing fractional zeros if all non-null values are numeric."""
        cells = self.column(name)
        if not all(cell is None or is_numeric(cell) for cell in cells):
            return cells
        return [
            re.sub(r"\.?0* *$", "", cell) if cell and "." in cell else cell
            for cell in cells
        ]


def sheets(data_dir: str) -> dict[int, CsvFile]:
    return {
        row["file_id"]: CsvFile(row["csv_text"])
        for row in read_table_rows(data_dir, "master_files")
    }


def infer_type(cells: list[str | None]) -> str:
    number_pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    if all(cell and as_bigint(cell.strip(" ")) is not None for cell in cells):
        return "bigint"
    if all(cell is None or re.fullmatch(number_pattern, cell) for cell in cells):
        return "double"
    return (
        "boolean"
        if all(cell and cell.lower() in ("true", "false") for cell in cells)
        else "string"
    )


def is_numeric(cell: str | None) -> bool:
    return cell is not None and bool(
        re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", cell.strip(" "))
    )


def as_bigint(text: str | None) -> int | None:
    return (
        int(text)
        if text and re.fullmatch("[+-]?[0-9]+", text) and -(2**63) <= int(text) < 2**63
        else None
    )


def agency_id(cell: str | None) -> int | None:
    return as_bigint(str(round(Fraction(cell)))) if is_numeric(cell) else None


def strip_non_numeric(cell: str | None, allowed_chars: str) -> str:
    return "".join(char for char in cell or "" if char in "0123456789" + allowed_chars)


def parse_response_records(response: dict) -> list[dict] | None:
    """Parse a response into records with string values. Return None for a failed or malformed response."""
    try:
        body = json.loads(response["response_text"])
        raw_body = json.loads(response["response_text"], parse_int=str, parse_float=str)
    except (TypeError, ValueError):
        return None
    if (
        response["http_status"] != 200
        or not isinstance(body, list)
        or any(type(item) is not dict for item in body)
    ):
        return None

    def stringify(value, raw_value):
        is_str_or_null = raw_value is None or isinstance(raw_value, str)
        return (
            raw_value
            if is_str_or_null
            else json.dumps(value, separators=(",", ":"), ensure_ascii=False)
        )

    return [
        {key: stringify(item[key], raw_item[key]) for key in item}
        for item, raw_item in zip(body, raw_body)
    ]


@dataclass
class Download:
    responses: list[dict]

    def __post_init__(self):
        valid_responses = [
            row for row in self.responses if parse_response_records(row) is not None
        ]
        pages = {
            row["page_no"]: row
            for row in sorted(valid_responses, key=lambda row: row["page_id"])
        }
        self.records, self.next_page, self.offset, self.complete = [], 0, 0, False
        while self.next_page in pages and not self.complete:
            page = pages[self.next_page]
            self.records += parse_response_records(page)
            self.complete = len(parse_response_records(page)) < page["page_limit"]
            self.next_page, self.offset = (
                self.next_page + 1,
                self.offset + page["page_limit"],
            )


def downloads(data_dir: str) -> dict[tuple[int, int], Download]:
    responses = defaultdict(list)
    for row in read_table_rows(data_dir, "feed_pages"):
        responses[row["feed_id"], row["download_id"]].append(row)
    return {key: Download(rows) for key, rows in sorted(responses.items())}


def snapshots_by_feed(data_dir: str) -> dict[int, list[dict]]:
    """Return the CSV snapshot files grouped by feed, oldest first."""
    snapshots = defaultdict(list)
    for row in sorted(
        read_table_rows(data_dir, "snapshot_files"),
        key=lambda row: (row["modified_at"], row["file_id"]),
    ):
        if row["file_name"].endswith(".csv"):
            snapshots[row["feed_id"]].append(row)
    return snapshots


def edit_distance(left: str, right: str) -> int:
    distances = list(range(len(right) + 1))
    for row, a in enumerate(left, start=1):
        previous_row, distances = distances, [row]
        for column, b in enumerate(right):
            distances.append(
                min(
                    previous_row[column] + (a != b),
                    previous_row[column + 1] + 1,
                    distances[-1] + 1,
                )
            )
    return distances[-1]
