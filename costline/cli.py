"""Run the refresh, the streaming jobs and the ready-made queries from a shell."""

import argparse
import logging
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from costline.config import DEFAULT_BURN, BurnRules, CleaningRules
from costline.errors import MissingInputError, ValidationError
from costline.operators import alerts, charts, measures, summary
from costline.plans import publish, refresh
from costline.queries.catalog import discover_queries
from costline.session import build_session
from costline.sources.formats import FORMATS
from costline.sources.tables import InputTables
from costline.streaming.alerts import NotifyingAlertLog
from costline.streaming.corrections import CorrectionSink
from costline.streaming.exhaustion import BudgetExhaustionMonitor
from costline.streaming.landing import ReportLanding
from costline.streaming.silences import InactivityMonitor
from costline.streaming.totals import LiveBurn, WeeklySpend

_REPORT_JOBS = {
    "landing": ReportLanding,
    "alerts": NotifyingAlertLog,
    "live-burn": LiveBurn,
    "weekly-spend": WeeklySpend,
    "silences": InactivityMonitor,
}


def _run_refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    refresh.full_refresh(
        spark,
        args.input,
        args.output,
        phases=(args.phase,) if args.phase else refresh.PHASES,
        cleaning_rules=CleaningRules(symmetric=args.symmetric_caps),
        burn_rules=BurnRules(args.warning_above, args.critical_above),
        file_format=args.format,
        date_formats=args.date_format,
        strict=args.strict,
    )


def _status(spark: SparkSession, args: argparse.Namespace) -> None:
    tables = publish.read_star_schema(spark, args.output)
    measures.kpi_cards(tables.fact, tables.order).show(vertical=True)
    top_overruns = summary.sort_by_overrun_desc(tables.summary).limit(args.top)
    charts.status_matrix(top_overruns).show(args.top, truncate=40)
    project_alerts = tables.alerts.join(top_overruns, "project_id", "left_semi")
    for row in alerts.alert_messages(alerts.sort_by_severity(project_alerts)).collect():
        print(row.message)


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    result = discover_queries()[args.name](spark, args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    tables = InputTables(spark, args.data, args.files_per_batch)
    if args.job == "corrections":
        job = CorrectionSink(spark, args.state)
        source = tables.correction_stream()
        job.store.initialize(tables.reports())
    elif args.job == "exhaustion":
        job = BudgetExhaustionMonitor(spark, args.state, tables.catalogue)
        source = tables.report_stream()
    else:
        job = _REPORT_JOBS[args.job](spark, args.state)
        source = tables.report_stream()
    job.start(source, args.every).awaitTermination()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="costline", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)

    command = commands.add_parser(
        "refresh", help="turn dropped CSV files into dashboard tables"
    )
    command.add_argument(
        "--input", help="file, folder or pattern of telemetry CSV files"
    )
    command.add_argument("--output", required=True, help="folder to publish in")
    command.add_argument("--phase", choices=refresh.PHASES, help="run only this phase")
    command.add_argument("--format", choices=list(FORMATS), default="csv")
    command.add_argument(
        "--warning-above", type=float, default=DEFAULT_BURN.warning_above
    )
    command.add_argument(
        "--critical-above", type=float, default=DEFAULT_BURN.critical_above
    )
    command.add_argument(
        "--symmetric-caps", action="store_true", help="keep low outliers low"
    )
    command.add_argument(
        "--date-format",
        action="append",
        default=[],
        help="further pattern, such as dd/MM/yyyy",
    )
    command.add_argument(
        "--strict", action="store_true", help="refuse rather than quarantine"
    )
    command.set_defaults(run=_run_refresh)

    command = commands.add_parser(
        "status", help="print the headline cards and worst projects"
    )
    command.add_argument(
        "--output", required=True, help="folder that refresh published in"
    )
    command.add_argument(
        "--top", type=int, default=20, help="number of projects to show"
    )
    command.set_defaults(run=_status)

    commands.add_parser("list", help="name the ready-made queries")

    command = commands.add_parser("query", help="run a ready-made query")
    command.add_argument("name", choices=sorted(discover_queries()), metavar="name")
    command.add_argument("--data", required=True, help="folder of input tables")
    command.add_argument(
        "--output", help="new Parquet folder for the result; else a preview"
    )
    command.set_defaults(run=_run_query)

    command = commands.add_parser("stream", help="start or resume a streaming job")
    command.add_argument("job", choices=[*_REPORT_JOBS, "exhaustion", "corrections"])
    command.add_argument("--data", required=True, help="folder of input tables")
    command.add_argument(
        "--state", required=True, help="folder for its checkpoint and tables"
    )
    command.add_argument(
        "--every", help="interval such as '5 minutes'; else stop once caught up"
    )
    command.add_argument(
        "--files-per-batch", type=int, help="most input files in one batch"
    )
    command.set_defaults(run=_stream)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        print(
            "\n".join(
                f"{name:<28} {query.__doc__}"
                for name, query in discover_queries().items()
            )
        )
        return 0
    logging.basicConfig(format="%(levelname)s %(message)s")
    try:
        args.run(build_session(), args)
    except (FileExistsError, MissingInputError, ValidationError) as error:
        print(f"costline: {error}", file=sys.stderr)
        return 1
    return 0
