"""Apply corrections incrementally to the stored telemetry, summary and fact tables."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costline import schemas
from costline.functions.columns import alias_columns, explode_structs, named_struct
from costline.functions.labels import budget_status
from costline.functions.numeric import as_amount, exact, exact_sum, zero_if_null
from costline.operators.cleaning import build_report_panel
from costline.operators.corrections import (
    DELETE,
    TouchedProjects,
    corrected_reports,
    is_actionable,
    winning_changes,
)
from costline.operators.fact import build_fact, build_fact_panel
from costline.operators.summary import executive_summary
from costline.schemas import ACTUAL_SPEND, BOOLEAN, TIMESTAMP_NTZ, LONG, layout
from costline.skew.keys import filter_by_keys
from costline.sources.stored import KeyedTable, MonthlyTable
from costline.workspace import discarding_spools, materialize, spool

_STORED_REPORT_SCHEMA = layout(
    layout(report_id=LONG),
    schemas.TELEMETRY_SCHEMA,
    last_change_id=LONG,
    changed_at=TIMESTAMP_NTZ,
    is_withdrawn=BOOLEAN,
)


class TelemetryStore:
    """Persistent store of raw reports with all merged corrections applied.

    Each row records the last change applied to it, and deleted reports are kept as
    tombstones. This makes merges idempotent and order-independent.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.reports = KeyedTable(
            spark, f"{path}/reports", _STORED_REPORT_SCHEMA, ("report_id",)
        )
        self.set_aside = KeyedTable(
            spark, f"{path}/set_aside", schemas.CORRECTIONS_SCHEMA, ("change_id",)
        )

    def initialize(self, raw_df: DataFrame) -> None:
        """Write the uncorrected reports if the table does not exist yet."""
        if not self.reports.exists():
            metadata_defaults = {
                "last_change_id": F.lit(None).cast(LONG),
                "changed_at": F.lit(None).cast(TIMESTAMP_NTZ),
                "is_withdrawn": F.lit(False),
            }
            self.reports.overwrite(raw_df.withColumns(metadata_defaults))

    def merge(self, changes_df: DataFrame) -> None:
        """Apply upserts and deletes newer than the stored rows, and quarantine other change types."""
        self.set_aside.upsert(
            changes_df.where(~is_actionable()).dropDuplicates(["change_id"])
        )
        version = F.struct("changed_at", "last_change_id")
        applied_df = self.reports.read().where(F.col("last_change_id").isNotNull())
        updates_df = (
            winning_changes(changes_df)
            .withColumnRenamed("change_id", "last_change_id")
            .join(
                applied_df.select("report_id", version.alias("_applied")),
                "report_id",
                "left",
            )
            .where(F.col("_applied").isNull() | (version > F.col("_applied")))
        )
        self.reports.upsert(
            updates_df.withColumn("is_withdrawn", F.col("change_type") == DELETE)
        )

    def read(self) -> DataFrame:
        """Return non-deleted reports with their ``last_change_id`` (null if never changed)."""
        return (
            self.reports.read()
            .where(~F.col("is_withdrawn"))
            .drop("changed_at", "is_withdrawn")
        )


@contextmanager
def _track_touched_projects(
    raw_df: DataFrame, changes_df: DataFrame, path: str
) -> Iterator[TouchedProjects]:
    """Yield the projects to recompute in a derived table, accounting for earlier changes.

    Applied changes are stored alongside the table, so the same ``raw_df`` can be passed for
    every change set. They are recorded last, so an interrupted run is fully redone on retry.
    """
    change_schema = winning_changes(changes_df).schema
    applied_table = KeyedTable(
        raw_df.sparkSession, f"{path}/applied_changes", change_schema, ("report_id",)
    )
    if applied_table.exists():
        raw_df = corrected_reports(raw_df, applied_table.read())
        changes_df = changes_df.select(*change_schema.names).union(
            applied_table.read(only=changes_df)
        )
    yield TouchedProjects.of(raw_df, changes_df)
    applied_table.upsert(winning_changes(changes_df))


def open_summary_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the executive summary table. ``recomputed`` flags rows affected by corrections."""
    return KeyedTable(
        spark, path, layout(schemas.SUMMARY_SCHEMA, recomputed=BOOLEAN), ("project_id",)
    )


@discarding_spools()
def refresh_summary(raw_df: DataFrame, changes_df: DataFrame, path: str) -> DataFrame:
    """Apply changes to the stored summary of ``raw_df`` and return the updated summary.

    The table is initialized from ``raw_df`` if it does not exist. Only affected projects
    are recomputed, and projects with no remaining reports are deleted.
    Changes from earlier refreshes are preserved.
    """

    def summarize(reports_df: DataFrame, recomputed: bool) -> DataFrame:
        summary_df = build_fact_panel(build_report_panel(reports_df)).apply(
            executive_summary
        )
        return summary_df.withColumn("recomputed", F.lit(recomputed))

    table = open_summary_table(raw_df.sparkSession, path)
    if not table.exists():
        table.overwrite(summarize(raw_df, recomputed=False))
    with _track_touched_projects(raw_df, changes_df, path) as affected:
        table.upsert(summarize(affected.after, recomputed=True), clearing=affected.ids)
    return table.read()


def open_fact_table(spark: SparkSession, path: str) -> MonthlyTable:
    """Open the fact table, which is partitioned by month."""
    return MonthlyTable(spark, path, schemas.build_fact_schema())


@discarding_spools()
def restate_fact(raw_df: DataFrame, changes_df: DataFrame, path: str) -> DataFrame:
    """Apply changes to the stored fact table of ``raw_df`` and return a monthly restatement report.

    The table is initialized from ``raw_df`` if it does not exist. Only partitions with changed
    rows are rewritten. They are committed atomically with the report, so rerunning the
    backfill returns the same report. Changes from earlier backfills are preserved.
    """
    spark = raw_df.sparkSession
    table = open_fact_table(spark, path)
    if not table.exists():
        table.overwrite(build_fact(raw_df))
    stored_df = table.read()
    commit_metadata = table.folder.latest().notes
    change_set_hash = (
        winning_changes(changes_df).agg(F.bit_xor(F.xxhash64("change_id"))).first()[0]
    )

    with _track_touched_projects(raw_df, changes_df, path) as affected:
        old_df = filter_by_keys(stored_df, affected.ids, "left_semi")
        new_df = spool(build_fact(affected.after).select(*stored_df.columns))
        deltas_df = materialize(
            _compute_monthly_deltas(_diff_fact_rows(old_df, new_df))
        )
        report_df = materialize(_build_restatement_report(stored_df, deltas_df))
        if months := [row.month for row in deltas_df.select("month").collect()]:
            unaffected_df = filter_by_keys(
                table.read_months(months), affected.ids, "left_anti"
            )
            restated_df = unaffected_df.unionByName(
                new_df.where(F.col("month").isin(months))
            )
            table.replace_months(
                months,
                restated_df,
                change_set=change_set_hash,
                report=report_df.collect(),
            )
        elif (
            "report" in commit_metadata
            and commit_metadata["change_set"] == change_set_hash
        ):
            report_df = spark.createDataFrame(
                commit_metadata["report"], report_df.schema
            )
    return report_df


def _diff_fact_rows(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return ``old`` and ``new`` structs for each report whose fact row differs in any column.

    Month, actual spend and the overrun flags are compared directly. The other columns are
    compared by a 64-bit row hash.
    """

    def select_comparison_struct(fact_df: DataFrame, side: str) -> DataFrame:
        # xxhash64 skips nulls, so also hash a null indicator for each column.
        row_hash = F.xxhash64(*fact_df.columns, *map(F.isnull, fact_df.columns)).alias(
            "digest"
        )
        comparison = F.struct(
            "month", ACTUAL_SPEND, "is_critical_overrun", "is_warning_overrun", row_hash
        )
        return fact_df.select("report_id", comparison.alias(side))

    joined_df = select_comparison_struct(old_df, "old").join(
        select_comparison_struct(new_df, "new"), "report_id", "full"
    )
    return joined_df.where(~F.col("old").eqNullSafe(F.col("new")))


def _compute_monthly_deltas(diff_df: DataFrame) -> DataFrame:
    """Compute added, removed and reflagged row counts and the net spend change per month."""
    is_same_month = F.col("old.month").eqNullSafe(F.col("new.month"))
    old_status, new_status = (
        budget_status(f"{side}.is_critical_overrun", f"{side}.is_warning_overrun")
        for side in ("old", "new")
    )
    signed_entries = explode_structs(
        named_struct(
            month="old.month",
            entering=F.lit(False),
            amount=-exact(f"old.{ACTUAL_SPEND}"),
        ),
        named_struct(
            month="new.month", entering=F.lit(True), amount=exact(f"new.{ACTUAL_SPEND}")
        ),
    )
    is_new_side = F.col("entering")
    return (
        diff_df.select("*", signed_entries)
        .where(F.col("month").isNotNull())
        .groupBy("month")
        .agg(
            F.count_if(is_new_side & ~is_same_month).alias("added_rows"),
            F.count_if(~is_new_side & ~is_same_month).alias("removed_rows"),
            F.count_if(is_new_side & is_same_month & (old_status != new_status)).alias(
                "reflagged_rows"
            ),
            F.sum("amount").alias("moved_usd"),
        )
    )


def _build_restatement_report(
    old_fact_df: DataFrame, deltas_df: DataFrame
) -> DataFrame:
    old_totals_df = old_fact_df.groupBy("month").agg(
        F.count("*").alias("old_rows"), exact_sum(ACTUAL_SPEND).alias("old_usd")
    )
    counts = {
        name: zero_if_null(name)
        for name in ("added_rows", "removed_rows", "reflagged_rows")
    }
    return old_totals_df.join(deltas_df, "month", "full").select(
        "month",
        zero_if_null("old_rows").alias("old_rows"),
        (
            zero_if_null("old_rows") + counts["added_rows"] - counts["removed_rows"]
        ).alias("new_rows"),
        *alias_columns(counts),
        as_amount("old_usd").alias("old_actual_usd"),
        as_amount(zero_if_null("old_usd") + zero_if_null("moved_usd")).alias(
            "new_actual_usd"
        ),
    )
