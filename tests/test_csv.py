"""Tests for CSV import and export. The malformed lines and edge-case values are synthetic."""

import gzip
from datetime import date
from pathlib import PurePosixPath

import pytest

from costline import schemas
from costline.errors import MissingInputError
from costline.schemas import BOOLEAN, DOUBLE, TELEMETRY_FIELDS, STRING, LONG, layout
from costline.sources import csv_drops
from tests.builders import make_df, setting

HEADER = ",".join(TELEMETRY_FIELDS)


def line(names=TELEMETRY_FIELDS, **fields):
    return ",".join(fields.get(name, "") for name in names)


def parse(spark, *lines):
    rows = [
        {"file_name": "a.csv", "line_no": line_no, "line_text": text}
        for line_no, text in enumerate(lines, start=1)
    ]
    parsed_df = csv_drops.parse_lines(make_df(spark, schemas.CSV_LINES_SCHEMA, rows))
    return sorted(parsed_df.collect(), key=lambda row: row.line_no)[1:]


@pytest.mark.parametrize(
    ("column", "readings"),
    [
        (
            "client",
            {
                '"a, ""b"""': 'a, "b"',
                '"ends in \\"': "ends in \\",
                '5" pipe': '5" pipe',
                " NA ": " NA ",
                '"NA"': None,
                '""': None,
                "None": None,
                "none": "none",
                '"' + 'x""' * 50_000 + '"': 'x"' * 50_000,
            },
        ),
        (
            "labor_hours",
            {"-1.5": -1.5, "+.5": 0.5, "2.": 2.0, '"1E3"': 1000.0, "nan": None},
        ),
        (
            "fleet_size",
            {"12": 12, "12.0": 12, "1.2e1": 12, "9007199254740993": 2**53 + 1},
        ),
        ("is_spike_day", {"TRUE": True, "false": False, "#N/A": None}),
    ],
)
def test_parses_valid_values(spark, column, readings):
    rows = parse(spark, HEADER, *[line(**{column: text}) for text in readings])
    assert [(row.reason, row[column]) for row in rows] == [
        (None, v) for v in readings.values()
    ]


def test_malformed_lines_have_rejection_reason(spark):
    reasons = {
        line(client='"never closed'): "bad_quoting",
        line(client='"closed" early'): "bad_quoting",
        line(is_spike_day='"true'): "bad_quoting",
        line() + ",": "wrong_field_count",
        " ": "wrong_field_count",
        line(labor_hours=" 1"): "unreadable_value",
        line(labor_hours="1d"): "unreadable_value",
        line(labor_hours="Infinity"): "unreadable_value",
        line(fleet_size="12.5"): "unreadable_value",
        line(fleet_size="1e30"): "unreadable_value",
        line(is_spike_day="yes"): "unreadable_value",
        HEADER: "unreadable_value",
    }
    assert [row.reason for row in parse(spark, HEADER, *reasons)] == list(
        reasons.values()
    )


def test_columns_are_matched_by_name(spark):
    reversed_fields = TELEMETRY_FIELDS[::-1]
    header = "\N{BYTE ORDER MARK}" + ",".join(reversed_fields)
    blank_row, row = parse(
        spark, header, "", line(reversed_fields, project_id="A", fleet_size="3")
    )
    assert (blank_row.is_data, blank_row.reason) == (False, None)
    assert (row.reason, row.project_id, row.fleet_size) == (None, "A", 3)


def test_duplicate_column_name_rejects_whole_file(spark):
    [row] = parse(spark, HEADER.replace("region", "client"), line())
    assert (row.header_ok, row.reason) == (False, "bad_header")


def test_line_numbers_are_continuous_across_file_splits(spark, tmp_path):
    lines = [
        "" if line_no % 7 == 0 else f"line {line_no}" for line_no in range(1, 2001)
    ]
    (tmp_path / "long.csv").write_bytes("\r\n".join(lines).encode())
    (tmp_path / "short.csv.gz").write_bytes(gzip.compress(b"one\ntwo\n"))
    with setting(spark, "spark.sql.files.maxPartitionBytes", 2000):
        rows = csv_drops.read_lines(spark, str(tmp_path)).collect()
    actual = sorted((PurePosixPath(row.file_name).name, *row[1:]) for row in rows)
    expected = [
        ("long.csv", line_no, text) for line_no, text in enumerate(lines, start=1)
    ]
    assert actual == [*expected, ("short.csv.gz", 1, "one"), ("short.csv.gz", 2, "two")]


def test_missing_files_raise_missing_input_error(spark, tmp_path):
    for path in ("absent.csv", "*.csv"):
        with pytest.raises(MissingInputError, match="input not found"):
            csv_drops.read_lines(spark, str(tmp_path / path))
