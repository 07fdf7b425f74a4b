"""End-to-end tests for the publishing jobs and their CLI, using real files."""

import csv
import re
from pathlib import Path

import pytest

from costline.cli import main
from costline.plans import refresh
from costline.schemas import ACTUAL_SPEND, ALERT_LOG_SCHEMA, TELEMETRY_FIELDS
from costline.sources import files
from costline.sources.versions import VersionedFolder
from tests.builders import reports, make_report_series


def read_published_rows(table_dir):
    """Read a published table's CSV part files in name order, as an external consumer would."""
    rows = []
    for part_file in sorted(Path(table_dir).glob("*.csv")):
        with part_file.open(encoding="utf-8", newline="") as file:
            rows += csv.DictReader(file)
    return rows


def write_input_csv(path, rows, *extra_lines):
    path.parent.mkdir(exist_ok=True)
    with path.open("w", encoding="utf-8-sig", newline="") as file:
        writer = csv.DictWriter(file, TELEMETRY_FIELDS, extrasaction="ignore")
        writer.writeheader()
        writer.writerows(rows)
        file.writelines(f"{line}\n" for line in extra_lines)


@pytest.mark.usefixtures("spark")
def test_cli_refreshes_and_reports_status(tmp_path, capsys):
    input_path = tmp_path / "drops" / "january.csv"
    output_dir = str(tmp_path / "out")
    assert main(["refresh", "--input", str(input_path), "--output", output_dir]) == 1
    assert "input not found" in capsys.readouterr().err

    write_input_csv(
        input_path,
        make_report_series("A", actual=[103.0], date=["31.01.2024"])
        + make_report_series("B", actual=[90.0]),
    )
    options = [
        "--warning-above",
        "0.01",
        "--critical-above",
        "0.02",
        "--format",
        "parquet",
    ]
    options += ["--strict", "--date-format", "dd.MM.yyyy"]
    assert (
        main(["refresh", "--input", str(input_path), "--output", output_dir, *options])
        == 0
    )
    assert main(["status", "--output", output_dir]) == 0
    stdout = capsys.readouterr().out
    assert (
        "CRITICAL: Project A exceeds burn rate by 3.0%. Mitigation required." in stdout
    )


def test_cli_runs_queries_and_streams(spark, awkward_dir, tmp_path, capsys):
    data_args = ["--data", str(awkward_dir)]
    output_dir = str(tmp_path / "cards")
    assert main(["list"]) == 0
    assert "kpi_cards" in capsys.readouterr().out
    assert main(["query", "kpi_cards", *data_args, "--output", output_dir]) == 0
    assert spark.read.parquet(output_dir).count() == 1
    assert (
        main(["stream", "live-burn", *data_args, "--state", str(tmp_path / "state")])
        == 0
    )
    assert (
        VersionedFolder(spark, str(tmp_path / "state" / "positions")).latest().number
        == 1
    )
