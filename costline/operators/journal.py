"""A spend journal that never reopens a closed month: changes are posted when they become known."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costline.functions.columns import alias_columns, named_struct
from costline.functions.dates import month_label, parse_day
from costline.functions.numeric import as_amount, finite, round_to_cents
from costline.operators.cleaning import has_project_id
from costline.operators.corrections import UPSERT, is_actionable
from costline.schemas import ACTUAL_SPEND
from costline.skew.panel import Panel
from costline.skew.running import MergeableAggregate
from costline.workspace import spool

CURRENT = "current"
LATE = "late"
CORRECTIONS = "corrections"


def _posting_struct() -> Column:
    """Return a report version's project ID and amount rounded to cents, or null if not postable."""
    amount = round_to_cents(finite(ACTUAL_SPEND))
    is_postable = has_project_id() & parse_day("date").isNotNull() & amount.isNotNull()
    return F.when(is_postable, named_struct(project_id="project_id", amount_usd=amount))


def build_spend_journal(raw: DataFrame, changes: DataFrame) -> DataFrame:
    """Return one row per posting or reversal, with month, project, report, change and ``category``.

    A raw report is posted, uncleaned, in the month it was received, as ``late`` if it is dated
    before that month. Each upsert or delete reverses the report's previous posting, and an
    upsert posts its own amount, in the month of the change but never before the report arrived.
    """
    month = month_label("received_at")
    originals = raw.select(
        month.alias("month"),
        _posting_struct().alias("posting"),
        "report_id",
        F.lit(False).alias("is_reversal"),
        F.when(month_label("date") < month, LATE).otherwise(CURRENT).alias("category"),
    )
    amount = F.col("posting.amount_usd")
    return (
        originals.unionByName(
            _build_correcting_entries(originals, changes), allowMissingColumns=True
        )
        .where(F.col("posting").isNotNull())
        .select(
            "month",
            "posting.project_id",
            "report_id",
            "change_id",
            "is_reversal",
            "category",
            F.when(F.col("is_reversal"), -amount).otherwise(amount).alias("amount_usd"),
        )
    )


def _build_correcting_entries(originals: DataFrame, changes: DataFrame) -> DataFrame:
    """Emit a reversal, then a posting, per change. Each uses the latest version as of its row."""
    version = named_struct(
        changed_at="changed_at",
        change_id="change_id",
        posting=F.when(F.col("change_type") == UPSERT, _posting_struct()),
    )
    entries = spool(
        changes.where(is_actionable())
        .select("report_id", "changed_at", "change_id", version.alias("version"))
        .dropDuplicates(["change_id"])
        .withColumn("is_posting", F.explode(F.lit([False, True])))
    )
    changed_originals = originals.select("report_id", "month", "posting").join(
        entries, "report_id", "semi"
    )
    history = (
        Panel.of(entries, ("report_id",), ("changed_at", "change_id", "is_posting"))
        .join(changed_originals)
        .accumulate(
            {
                "latest": MergeableAggregate.max(
                    F.when(F.col("is_posting"), F.col("version"))
                )
            }
        )
    )
    effective_posting = F.when(F.col("latest").isNull(), F.col("posting")).otherwise(
        F.col("latest.posting")
    )
    return history.rows.select(
        F.greatest(month_label("changed_at"), "month").alias("month"),
        effective_posting.alias("posting"),
        "report_id",
        "change_id",
        (~F.col("is_posting")).alias("is_reversal"),
        F.lit(CORRECTIONS).alias("category"),
    )


def monthly_close(journal: DataFrame) -> DataFrame:
    """Return the entry count, totals by category and closing balance per project and month."""
    amount = F.col("amount_usd")
    category_totals = {
        f"{category}_usd": as_amount(
            F.sum(F.when(F.col("category") == category, amount))
        )
        for category in (CURRENT, LATE, CORRECTIONS)
    }
    monthly = journal.groupBy("project_id", "month").agg(
        F.count("*").alias("entries"),
        *alias_columns(category_totals),
        F.sum(amount).alias("closing_usd"),
    )
    running_window = Window.partitionBy("project_id").orderBy("month")
    return monthly.withColumn(
        "closing_usd", as_amount(F.sum("closing_usd").over(running_window))
    )
