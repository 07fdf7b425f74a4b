"""Generate a small synthetic dataset of edge cases, deliberately dirtier than real data.

Values are sampled from small pools, so that ties, duplicates and gaps are common.
"""

import random
from datetime import datetime, timedelta
from math import inf, nan

import pyarrow.parquet as pq

from costline import schemas
from tests.builders import make_arrow_table, day, assign_report_ids, make_report_series

TABLE_SCHEMAS = {
    "raw_telemetry": schemas.RAW_REPORTS_SCHEMA,
    "telemetry_csv_lines": schemas.CSV_LINES_SCHEMA,
    "telemetry_corrections": schemas.CORRECTIONS_SCHEMA,
    "projects": schemas.CATALOGUE_SCHEMA,
    "budget_revisions": schemas.BUDGET_REVISIONS_SCHEMA,
    "project_selections": schemas.SELECTIONS_SCHEMA,
    "alert_policies": schemas.ALERT_POLICIES_SCHEMA,
}

_PROJECTS = [
    "BIG",
    "P-1",
    "P-2",
    "P-3",
    "P-4",
    "P-5",
    "p-1",
    " P-1",
    "#6",
    "NA",
    " ",
    'Ü,"7"',
]
_CLIENTS = [
    "Acme",
    " Acme\t",
    "acme",
    'Back\\slash, "Quoted"\\',
    "Two\nLines",
    "倉庫" * 900,
    "null",
]
_REGIONS = ["North", "north\N{NO-BREAK SPACE}", "\N{IDEOGRAPHIC SPACE}Süd", "East"]
_STATUSES = ["Planning", "UAT", " UAT ", "uat", "Go-Live", "Closed", "On Hold"]
_BAD_DATES = [
    None,
    "",
    "2024-02-30",
    "2024-1-5",
    " 2024-01-05",
    "2024-01-05\n",
    "0000-01-01",
    "x",
]


def _random_telemetry(rng, project_id):
    def maybe_corrupt(value, *edge_cases):
        return rng.choice(edge_cases) if rng.random() < 0.12 else value

    def random_amount(baseline):
        amount = round(baseline * rng.uniform(0.8, 1.3), 2)
        return maybe_corrupt(
            amount, None, None, nan, inf, -inf, 0.0, -amount / 2, amount * 10
        )

    report_date = day(rng.randint(50, 135))
    return {
        "date": maybe_corrupt(report_date.isoformat(), "2024-12-30", *_BAD_DATES),
        "project_id": maybe_corrupt(project_id, project_id, None, ""),
        "client": maybe_corrupt(rng.choice(_CLIENTS), None, "", " "),
        "region": maybe_corrupt(rng.choice(_REGIONS), None, "", "\t"),
        "fleet_size": maybe_corrupt(12, None, 0, -1, 20),
        "deployment_status": maybe_corrupt(rng.choice(_STATUSES), None, ""),
        schemas.PLANNED_SPEND: random_amount(100),
        schemas.ACTUAL_SPEND: random_amount(100),
        schemas.HARDWARE_ACTUAL: random_amount(62),
        schemas.HARDWARE_PLANNED: random_amount(60),
        schemas.LABOUR_HOURS: random_amount(90),
        schemas.SHIPPING_DELAY: maybe_corrupt(
            rng.choice([0.0, 0.0, 1.0]), None, nan, -4.0, 3.0, 14.0
        ),
        "cumulative_planned_usd": random_amount(5000),
        "cumulative_actual_usd": random_amount(5000),
        "is_spike_day": maybe_corrupt(False, True, None),
    }


def _random_timestamp(rng):
    return datetime(2024, 2, 20) + timedelta(hours=12 * rng.randint(0, 300))


def _reports(rng):
    row_counts = {
        project_id: 300 if project_id == "BIG" else rng.randint(1, 90)
        for project_id in _PROJECTS
    }
    rows = [
        _random_telemetry(rng, project_id) | {"received_at": _random_timestamp(rng)}
        for project_id, row_count in row_counts.items()
        for _ in range(row_count)
    ]
    rows += make_report_series("FLAT", actual=[1234.57] * 30, planned=[1100.1] * 30)
    rows += make_report_series("NO-ACTUAL", actual=[None, nan])
    rows += make_report_series(
        "NO-PLAN", planned=[None] * 3, region=[None] * 3, client=[None] * 3
    )
    rows += make_report_series(
        "NO-DELAY", actual=[107.0, 120.0], delay=[None] * 2, region=[None] * 2
    )
    rows += make_report_series("FREE", actual=[0.0] * 3, planned=[0.0, 0.0, 10.0])
    rows += make_report_series(
        "MISDATED", date=["1970-01-01", "2025-06-01"], actual=[200.0, 20.0]
    )
    rows += make_report_series(None, received_at=[datetime(2024, 7, 25)])
    rows += [
        row | {"received_at": _random_timestamp(rng)} for row in rng.sample(rows, 40)
    ]
    rng.shuffle(rows)
    return assign_report_ids(rows)


def _random_csv_lines(rng):
    def format_field(value):
        text = rng.choice(["", "NA", "null", "#N/A"]) if value is None else str(value)
        text = text.replace("\n", " ")
        needs_quotes = any(char in text for char in ',"') or rng.random() < 0.3
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    rows = []
    for file_index in range(12):
        columns = rng.sample(schemas.TELEMETRY_FIELDS, len(schemas.TELEMETRY_FIELDS))
        header = ",".join(columns)
        header_overrides = {
            0: "\N{BYTE ORDER MARK}" + header,
            1: header + ",extra",
            2: None,
        }
        lines = [header_overrides.get(file_index, header)]
        for _ in range(rng.randint(0, 60)):
            report = _random_telemetry(rng, rng.choice(["BIG", "BIG", *_PROJECTS[-4:]]))
            line = ",".join(format_field(report[name]) for name in columns)
            bad_lines = [
                None,
                "",
                header,
                line + ",",
                line[: len(line) // 2],
                '"' + line,
                lines[-1],
            ]
            lines.append(rng.choice(bad_lines) if rng.random() < 0.15 else line)
        rows += [
            {
                "file_name": f"drop {file_index}.csv",
                "line_no": line_no,
                "line_text": text,
            }
            for line_no, text in enumerate(lines, start=2 if file_index == 3 else 1)
        ]
    return rows


def _random_corrections(rng, report_count):
    report_ids = rng.sample(range(1, report_count + 1), 12) + [
        report_count + 1,
        report_count + 2,
    ]
    rows = [
        {
            "change_id": change_id,
            "report_id": rng.choice(report_ids),
            "change_type": rng.choice(
                ["upsert", "upsert", "upsert", "delete", "UPSERT"]
            ),
            "changed_at": datetime(2024, 9, rng.randint(1, 3)),
            **_random_telemetry(rng, rng.choice(["BIG", "P-1", "NEW"])),
        }
        for change_id in range(45)
    ]
    return rows + rng.sample(rows, 10)


def _random_catalogue(rng):
    project_ids = [*_PROJECTS[:8], "FLAT", "FREE", "NO-ACTUAL", "SILENT-1", "SILENT-2"]
    budgets = [20.0, 20.0, 99.99, 33.335, 0.0, -5.0, nan, None]
    return [
        {
            "project_id": project_id,
            "client": rng.choice([*_CLIENTS, None]),
            "start_date": rng.choice(
                [day(1), day(45), day(45), day(60), day(80), None]
            ),
            "end_date": rng.choice(
                [day(60), day(65), day(100), day(100), day(700), None]
            ),
            "planned_daily_budget": rng.choice(budgets),
            "fleet_size": rng.choice([12, 7, None]),
            "region": rng.choice([*_REGIONS, "", None]),
            "parent_project_id": rng.choice([*project_ids, "UNKNOWN", None]),
        }
        for project_id in project_ids
    ]


def _random_revisions(rng):
    return [
        {
            "revision_id": revision_id,
            "project_id": rng.choice([*_PROJECTS[:4], "NA", "UNKNOWN"]),
            "effective_date": rng.choice([day(1), day(70), day(90), day(900), None]),
            "planned_daily_budget": rng.choice([80.0, 125.25, 0.0, inf, None]),
            "approved_at": datetime(2024, 6, rng.randint(1, 2)),
        }
        for revision_id in range(50)
    ]


def write_tables(data_dir, **rows_by_table):
    """Write every input table to ``data_dir`` as Parquet. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, rows_by_table.get(name, [])),
            data_dir / f"{name}.parquet",
        )
    return data_dir


def write_edge_case_tables(data_dir, seed=7):
    rng = random.Random(seed)
    raw_reports = _reports(rng)
    selections = [
        {
            "selection_id": rng.randint(1, 6),
            "project_id": rng.choice([*_PROJECTS, None, "?"]),
        }
        for _ in range(15)
    ]
    thresholds = [(0.05, 0.10), (0.0, 0.05), (0.1, 0.1), (0.3, 0.2), (-2.0, 1e6)]
    return write_tables(
        data_dir,
        raw_telemetry=raw_reports,
        telemetry_csv_lines=_random_csv_lines(rng),
        telemetry_corrections=_random_corrections(rng, len(raw_reports)),
        projects=_random_catalogue(rng),
        budget_revisions=_random_revisions(rng),
        project_selections=[*selections, {"selection_id": 7, "project_id": None}],
        alert_policies=[
            {
                "policy_id": policy_id,
                "warning_above": warning,
                "critical_above": critical,
            }
            for policy_id, (warning, critical) in enumerate(thresholds)
        ],
    )
