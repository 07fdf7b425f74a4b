"""Tests for the streaming jobs with multiple micro-batches, out-of-order data and restarts."""

from datetime import datetime, timedelta
from math import nan

import pyarrow.parquet as pq
import pytest

from costline import schemas
from costline.sources.tables import stream_parquet
from costline.streaming.alerts import NotifyingAlertLog, LiveAlertLog
from costline.streaming.corrections import CorrectionSink
from costline.streaming.exhaustion import BudgetExhaustionMonitor
from costline.streaming.silences import InactivityMonitor
from tests.builders import (
    make_arrow_table,
    make_correction,
    day,
    make_df,
    override_group_limit,
    assign_report_ids,
    reports,
    make_report_series,
)
from tests.faults import stopped_at_commit, watching_copies


class FileStreamSource:
    """A directory-backed streaming source in which each Parquet file becomes one micro-batch."""

    def __init__(self, spark, source_dir, schema=schemas.RAW_REPORTS_SCHEMA):
        self.spark = spark
        self.folder = source_dir
        self.schema = schema
        self.files = 0
        source_dir.mkdir()

    def deliver(self, rows):
        self.files += 1
        staging_path = self.folder / ".incoming"
        pq.write_table(make_arrow_table(self.schema, rows), staging_path)
        staging_path.rename(self.folder / f"{self.files}.parquet")
        return self.stream()

    def stream(self):
        return stream_parquet(
            self.spark, self.schema, str(self.folder), max_files_per_batch=1
        )


@pytest.fixture
def inbox(spark, tmp_path):
    return FileStreamSource(spark, tmp_path / "inbox")


@pytest.fixture
def state(tmp_path):
    return str(tmp_path / "state")


@pytest.fixture
def shuffled_halves(awkward_dir):
    rows = pq.read_table(awkward_dir / "raw_telemetry.parquet").to_pylist()
    return rows[1::2], rows[::2]


def test_late_row_splits_inactivity_period(spark, inbox, state):
    start = datetime(2024, 3, 7, 12)

    def ingest_and_get_gaps(project_id, *hour_offsets):
        batch = make_report_series(
            project_id,
            received_at=[start + timedelta(hours=offset) for offset in hour_offsets],
        )
        gaps = (
            InactivityMonitor(spark, state)
            .catch_up(inbox.deliver(assign_report_ids(batch)))
            .collect()
        )
        return sorted((row.silent_hours, row.resumed_at is None) for row in gaps)

    assert ingest_and_get_gaps("A", 0, 200) == [(200, False)]
    assert ingest_and_get_gaps("A", 72) == [(128, False)]
    assert ingest_and_get_gaps(None, 280) == [(80, True), (128, False)]
    assert ingest_and_get_gaps("A", 140, 250) == []


def test_threshold_crossing_changes_only_for_earlier_report_or_new_budget(
    spark, inbox, state
):
    project = {"project_id": "A", "start_date": day(1), "end_date": day(11)}
    project["planned_daily_budget"] = 10.0
    job = BudgetExhaustionMonitor(
        spark, state, lambda: make_df(spark, schemas.CATALOGUE_SCHEMA, [project])
    )
    rows = assign_report_ids(
        make_report_series("A", actual=[6.0, 100.0, 1.0, -50.0, 52.0, 1.0])
    )

    def ingest_and_get_crossings(batch):
        crossings = job.catch_up(inbox.deliver(batch)).collect()
        return sorted(
            (row.budget_pct, row.report_id, row.spent_usd) for row in crossings
        )

    assert ingest_and_get_crossings(rows[1:3]) == [(100, 3, 101)]
    assert ingest_and_get_crossings(rows[3:5]) == [(100, 3, 101)]
    assert ingest_and_get_crossings(rows[:1]) == [(100, 2, 106), (105, 2, 106)]
    project["planned_daily_budget"] = 10.8
    assert ingest_and_get_crossings(rows[5:]) == [(100, 5, 109)]


def test_stale_correction_does_not_overwrite_newer_one(spark, tmp_path, state):
    change_feed = FileStreamSource(spark, tmp_path / "feed", schemas.CORRECTIONS_SCHEMA)
    job = CorrectionSink(spark, state)
    job.store.initialize(reports(spark, make_report_series("A", actual=[1.0, 2.0])))

    def ingest_and_get_change_ids(*changes):
        stored_df = job.catch_up(change_feed.deliver(changes))
        return dict(stored_df.select("report_id", "last_change_id").collect())

    deletion = make_correction(5, report_id=1, change_type="delete", on_day=10)
    assert ingest_and_get_change_ids(deletion) == {2: None}
    assert ingest_and_get_change_ids(
        make_correction(9, 1, on_day=9), make_correction(4, 1, on_day=10)
    ) == {2: None}
    assert ingest_and_get_change_ids(make_correction(6, 1, on_day=10)) == {
        1: 6,
        2: None,
    }
    assert ingest_and_get_change_ids(deletion) == {1: 6, 2: None}


def test_each_alert_change_emits_exactly_one_notification(spark, inbox, state):
    job = NotifyingAlertLog(spark, state)
    first, second, third, fourth = assign_report_ids(
        make_report_series("A", actual=[10.0, 130.0, 120.0, 125.0])
    )
    job.catch_up(inbox.deliver([third]))
    with stopped_at_commit("alerts"):
        job.catch_up(inbox.deliver([second, fourth]))
    outbox = job.catch_up(inbox.deliver([first])).orderBy("batch_id").collect()

    assert [(notice.change_kind, notice.message) for notice in outbox] == [
        (
            "raised",
            "CRITICAL: Project A exceeds burn rate by 20.0%. Mitigation required.",
        ),
        (
            "moved",
            "REVISED CRITICAL: Project A exceeds burn rate by 30.0%. Mitigation required.",
        ),
        (
            "withdrawn",
            "WITHDRAWN: the CRITICAL alert of 2024-01-02 for project A no longer holds.",
        ),
    ]
    assert len({notice.notice_id for notice in outbox}) == 3
    assert job.log.read().isEmpty()


def test_unchanged_oversized_project_is_not_reprocessed(spark, inbox, state):
    small_projects = [
        make_report_series(f"small {n}", actual=[100.0] * 4) for n in range(30)
    ]
    LiveAlertLog(spark, state).catch_up(
        inbox.deliver(
            assign_report_ids(
                make_report_series("giant", actual=[120.0] * 20), *small_projects
            )
        )
    )
    with override_group_limit(spark, 10), watching_copies() as copies:
        late_batch = make_report_series("small 1", report_id=[1000], actual=[500.0])
        alerts = (
            LiveAlertLog(spark, state).catch_up(inbox.deliver(late_batch)).collect()
        )
    assert sorted(alert.project_id for alert in alerts) == ["giant", "small 1"]
    assert copies == []
