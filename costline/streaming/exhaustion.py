"""Streaming job that detects the report at which a project exhausts its total budget."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import DecimalType

from costline.functions.columns import alias_columns, explode_structs, named_struct
from costline.functions.numeric import as_amount, zero_if_null, round_to_cents
from costline.operators.cleaning import usable_reports
from costline.operators.schedule import scheduled_projects
from costline.schemas import ACTUAL_SPEND, TIMESTAMP_NTZ, STRING, LONG, layout
from costline.skew.panel import Panel
from costline.skew.running import MergeableAggregate
from costline.sources.stored import KeyedTable, ProjectLog
from costline.streaming.job import StreamJob
from costline.workspace import discarding_spools, spool

# Spend thresholds to monitor, as percentages of the total budget.
BUDGET_THRESHOLDS_PCT = (100, 105, 110)

_MONEY_TYPE = DecimalType(28, 2)
_ARRIVAL_ORDER = ("received_at", "report_id")
_SPEND_ENTRY_SCHEMA = layout(
    project_id=STRING, received_at=TIMESTAMP_NTZ, report_id=LONG, amount=_MONEY_TYPE
)
_CROSSING_SCHEMA = layout(received_at=TIMESTAMP_NTZ, report_id=LONG, spent=_MONEY_TYPE)
_BUDGET_STATE_SCHEMA = layout(
    project_id=STRING,
    budget=_MONEY_TYPE,
    balance=_MONEY_TYPE,
    opened_at=TIMESTAMP_NTZ,
    **{f"crossed_{pct}": _CROSSING_SCHEMA for pct in BUDGET_THRESHOLDS_PCT},
)


class BudgetExhaustionMonitor(StreamJob):
    """Records the first report at which each project's spend exceeds each budget threshold.

    Spend accumulates in ``received_at`` order, which may differ from the order in which files are
    read. Amounts are therefore appended to a ledger, and each micro-batch replays every affected
    project from its earliest new entry. When files arrive in order, only the batch is replayed.
    The catalogue is reloaded for every batch, so new projects and budgets are picked up.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        read_catalogue: Callable[[], DataFrame],
    ):
        super().__init__(spark, base_dir)
        self.read_catalogue = read_catalogue
        self.ledger = ProjectLog(
            spark, f"{base_dir}/ledger", _SPEND_ENTRY_SCHEMA, time="received_at"
        )
        self.accounts = KeyedTable(
            spark, f"{base_dir}/accounts", _BUDGET_STATE_SCHEMA, ("project_id",)
        )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        spend_df = usable_reports(stream_df).where(F.col(ACTUAL_SPEND).isNotNull())
        entries_df = spend_df.withColumn("amount", round_to_cents(ACTUAL_SPEND)).select(
            *_SPEND_ENTRY_SCHEMA.names
        )
        return entries_df.writeStream.foreachBatch(self._apply)

    def result(self) -> DataFrame:
        """Return one row per project and crossed threshold, even if spend later fell below it."""
        crossings = [
            named_struct(budget_pct=F.lit(pct).cast(LONG), crossing=f"crossed_{pct}")
            for pct in BUDGET_THRESHOLDS_PCT
        ]
        return (
            self.accounts.read()
            .select("project_id", "budget", explode_structs(*crossings))
            .where(F.col("crossing").isNotNull())
            .select(
                "project_id",
                "budget_pct",
                as_amount("budget").alias("total_budget_usd"),
                "crossing.report_id",
                "crossing.received_at",
                as_amount("crossing.spent").alias("spent_usd"),
            )
        )

    @discarding_spools()
    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.accounts.has_batch(batch_id):
            return
        self.ledger.append(batch_df, batch_id)
        affected_df = spool(self._touched_accounts(batch_df))

        def resolve_crossing(pct: int) -> Column:
            previous = F.col(f"crossed_{pct}")
            is_still_valid = previous["received_at"] < F.col("replay_from")
            return F.when(is_still_valid, previous).otherwise(F.col(f"replayed_{pct}"))

        accounts_df = affected_df.join(
            self._replay(affected_df), "project_id", "left"
        ).withColumns(
            {f"crossed_{pct}": resolve_crossing(pct) for pct in BUDGET_THRESHOLDS_PCT}
        )
        self.accounts.upsert(accounts_df, batch_id=batch_id)

    def _touched_accounts(self, batch_df: DataFrame) -> DataFrame:
        """Return the batch's projects with their updated balance and replay start time."""
        total_budget = (
            round_to_cents("planned_daily_budget") * F.col("planned_days")
        ).cast(_MONEY_TYPE)
        budgets_df = (
            scheduled_projects(self.read_catalogue())
            .where(F.col("planned_daily_budget") > 0)
            .select("project_id", total_budget.alias("_budget"))
        )
        opened_at = F.least("opened_at", "_earliest")
        # A budget change shifts every threshold, so that project is replayed from its first report.
        same_budget = F.col("budget").eqNullSafe(F.col("_budget"))
        batch_totals_df = spool(
            batch_df.groupBy("project_id").agg(
                F.sum("amount").alias("_added"), F.min("received_at").alias("_earliest")
            )
        )
        return (
            batch_totals_df.join(
                self.accounts.read(only=batch_totals_df), "project_id", "left"
            )
            .join(budgets_df, "project_id", "left")
            .withColumns(
                {
                    "replay_from": F.when(same_budget, F.col("_earliest")).otherwise(
                        opened_at
                    ),
                    "budget": F.col("_budget"),
                    "balance": (zero_if_null("balance") + F.col("_added")).cast(
                        _MONEY_TYPE
                    ),
                    "opened_at": opened_at,
                }
            )
        )

    def _replay(self, affected_df: DataFrame) -> DataFrame:
        """Find each project's first entry above each threshold, starting at ``replay_from``."""
        ledger_df = self.ledger.read_files_of(
            affected_df.dropna(subset="budget"), since="replay_from"
        )
        amount_sum = MergeableAggregate.sum("amount")
        replayed_df = (
            Panel.of(ledger_df, order=_ARRIVAL_ORDER)
            .dealt()
            .join(
                affected_df.select("project_id", "budget", "balance", "replay_from"),
                "inner",
            )
            .where(
                F.col("budget").isNotNull()
                & (F.col("received_at") >= F.col("replay_from"))
            )
            .accumulate(
                so_far={"_so_far": amount_sum}, overall={"_replayed": amount_sum}
            )
            .rows
        )
        running_spend = (F.col("balance") - F.col("_replayed") + F.col("_so_far")).cast(
            _MONEY_TYPE
        )
        entry = F.struct(*_ARRIVAL_ORDER, running_spend.alias("spent"))
        first_crossings = {
            f"replayed_{pct}": F.min(
                F.when(running_spend * 100 > F.col("budget") * pct, entry)
            )
            for pct in BUDGET_THRESHOLDS_PCT
        }
        return replayed_df.groupBy("project_id").agg(*alias_columns(first_crossings))
