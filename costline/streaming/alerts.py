"""Streaming jobs that maintain the alert log and queue notifications when it changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from costline import schemas
from costline.functions.text import fill_template
from costline.operators.alerts import ALERT_KEY, diff_alerts, alert_log, format_notice
from costline.operators.cleaning import build_report_panel, rejection_reason
from costline.operators.fact import build_fact_panel
from costline.operators.relationships import filter_projects
from costline.schemas import (
    ACTUAL_SPEND,
    SHIPPING_DELAY,
    DOUBLE,
    PLANNED_SPEND,
    STRING,
    LONG,
    layout,
)
from costline.sources.stored import BatchLog, KeyedTable, ProjectLog
from costline.streaming.job import StreamJob
from costline.workspace import discarding_spools, materialize, spool

_LABEL_COLUMNS = ("client", "region", "deployment_status")
_ALERT_INPUT_COLUMNS = (
    "report_id",
    "date",
    "project_id",
    *_LABEL_COLUMNS,
    PLANNED_SPEND,
    ACTUAL_SPEND,
    SHIPPING_DELAY,
)
_STORED_REPORT_SCHEMA = layout(
    **{name: schemas.RAW_REPORTS_SCHEMA[name].dataType for name in _ALERT_INPUT_COLUMNS}
)
_NOTICE_SCHEMA = layout(
    notice_id=STRING,
    batch_id=LONG,
    project_id=STRING,
    alert_type=STRING,
    change_kind=STRING,
    old_alert_date=STRING,
    new_alert_date=STRING,
    old_overrun_usd=DOUBLE,
    new_overrun_usd=DOUBLE,
    message=STRING,
)
_WITHDRAWAL_TEMPLATE = (
    "WITHDRAWN: the {alert_type} alert of {old_alert_date} for project {project_id}"
    " no longer holds."
)


class LiveAlertLog(StreamJob):
    """Maintains an alert log that matches the batch job's output for all reports received.

    A single new report can shift its project's medians and outlier bounds, and so change an
    alert from months ago, which rules out running aggregates. Instead, the alert input columns
    are stored, and each micro-batch recomputes the affected projects from their full history.
    Only the files that contain those projects are read.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        super().__init__(spark, base_dir)
        self.history = ProjectLog(
            spark, f"{base_dir}/reports", _STORED_REPORT_SCHEMA, time="date"
        )
        self.log = KeyedTable(
            spark, f"{base_dir}/alerts", schemas.ALERT_LOG_SCHEMA, ("project_id",)
        )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        valid_df = stream_df.where(rejection_reason().isNull()).select(
            *_ALERT_INPUT_COLUMNS
        )
        return valid_df.writeStream.foreachBatch(self._apply)

    def result(self) -> DataFrame:
        """Return the current alerts."""
        return self.log.read()

    @discarding_spools()
    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.log.has_batch(batch_id):
            return
        self.history.append(batch_df, batch_id)
        projects_df = spool(batch_df.select("project_id").distinct())
        history_panel = build_report_panel(self.history.read_files_of(projects_df))
        alerts_df = build_fact_panel(filter_projects(history_panel, projects_df)).apply(
            alert_log
        )
        self._replace_alerts(projects_df, alerts_df, batch_id)

    def _replace_alerts(
        self, projects_df: DataFrame, alerts_df: DataFrame, batch_id: int
    ) -> None:
        self.log.upsert(alerts_df, clearing=projects_df, batch_id=batch_id)


class NotifyingAlertLog(LiveAlertLog):
    """A live alert log that also queues a notice whenever it raises, revises or withdraws an alert.

    Notices are written to the outbox before the log is updated. If the job fails between the two
    writes, the retried batch finds its notices in the outbox and does not duplicate them.
    ``notice_id`` is deterministic, so downstream senders can use it as an idempotency key.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        super().__init__(spark, base_dir)
        self.outbox = BatchLog(spark, f"{base_dir}/outbox", _NOTICE_SCHEMA)

    def result(self) -> DataFrame:
        """Return all notices. Replaying them in ``batch_id`` order yields the current alerts."""
        return self.outbox.read()

    def _replace_alerts(
        self, projects_df: DataFrame, alerts_df: DataFrame, batch_id: int
    ) -> None:
        alerts_df = materialize(alerts_df)
        previous_alerts_df = self.log.read(only=projects_df)
        change_kind = F.col("change_kind")
        message = (
            F.when(change_kind == "raised", F.col("_text"))
            .when(change_kind == "withdrawn", fill_template(_WITHDRAWAL_TEMPLATE))
            .otherwise(F.concat(F.lit("REVISED "), "_text"))
        )
        notices_df = (
            diff_alerts(previous_alerts_df, alerts_df)
            .join(
                alerts_df.select(*ALERT_KEY, format_notice().alias("_text")),
                list(ALERT_KEY),
                "left",
            )
            .withColumns(
                {
                    "notice_id": F.concat_ws(
                        "/", F.lit(str(batch_id)), "alert_type", "project_id"
                    ),
                    "batch_id": F.lit(batch_id).cast(LONG),
                    "message": message,
                }
            )
        )
        self.outbox.append(notices_df, batch_id)
        super()._replace_alerts(projects_df, alerts_df, batch_id)
