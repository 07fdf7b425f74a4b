"""Streaming job that detects projects that have stopped reporting."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from costline.functions.dates import clock_micros
from costline.operators.cleaning import has_project_id
from costline.schemas import TIMESTAMP_NTZ, STRING, layout
from costline.sources.stored import KeyedTable
from costline.streaming.job import StreamJob
from costline.workspace import discarding_spools, spool

_SESSION_SCHEMA = layout(
    project_id=STRING, first_arrival=TIMESTAMP_NTZ, last_arrival=TIMESTAMP_NTZ
)

_MICROSECOND = timedelta(microseconds=1)


def _aggregate_sessions(sessions_df: DataFrame, group_key: Column | str) -> DataFrame:
    """Merge rows into one session per project and group key, from first to last arrival."""
    start = F.min("first_arrival")
    end = F.max("last_arrival")
    merged_df = sessions_df.groupBy("project_id", group_key).agg(
        start.alias("first"), end.alias("last")
    )
    return merged_df.select("project_id", "first", "last").toDF(*_SESSION_SCHEMA.names)


class InactivityMonitor(StreamJob):
    """Detects gaps longer than ``max_gap`` in which no report arrived from a project.

    Only the activity sessions between gaps are stored, so a project that reports regularly has
    one row regardless of its history. Each micro-batch merges its arrivals into the sessions of
    the affected projects, so an out-of-order row can split or close a gap.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        max_gap: timedelta = timedelta(hours=72),
    ):
        super().__init__(spark, base_dir)
        self.patience = max_gap // _MICROSECOND
        self.spells = KeyedTable(
            spark, f"{base_dir}/spells", _SESSION_SCHEMA, ("project_id",)
        )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        # Keep reports without a project under an empty ID, since they also advance event time.
        arrivals_df = stream_df.select(
            F.coalesce("project_id", F.lit("")), "received_at", "received_at"
        )
        return arrivals_df.toDF(*_SESSION_SCHEMA.names).writeStream.foreachBatch(
            self._apply
        )

    def result(self) -> DataFrame:
        """Return one row per gap. Open gaps have a null ``resumed_at`` and run to the latest arrival."""
        sessions_df = self.spells.read()
        window = Window.partitionBy("project_id").orderBy("first_arrival")
        gaps_df = sessions_df.select(
            "project_id",
            F.col("last_arrival").alias("silent_from"),
            F.lead("first_arrival").over(window).alias("resumed_at"),
        )
        max_event_time = sessions_df.agg(F.max(clock_micros("last_arrival"))).scalar()
        gap_micros = F.coalesce(
            clock_micros("resumed_at"), max_event_time
        ) - clock_micros("silent_from")
        gap_hours = gap_micros / (timedelta(hours=1) // _MICROSECOND)
        long_gaps_df = gaps_df.where(has_project_id() & (gap_micros > self.patience))
        return long_gaps_df.withColumn("silent_hours", gap_hours)

    @discarding_spools()
    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        # No reportable gap fits in a time bucket, so a hot key pre-aggregates to a few rows per task.
        buckets_df = spool(
            _aggregate_sessions(
                batch_df, F.floor(clock_micros("first_arrival") / self.patience)
            )
        )
        window = Window.partitionBy("project_id").orderBy(
            "first_arrival", "last_arrival"
        )
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        previous_end = F.max(clock_micros("last_arrival")).over(preceding_window)
        is_new_session = clock_micros("first_arrival") - previous_end > self.patience
        sessionized_df = (
            self.spells.read(only=buckets_df)
            .union(buckets_df)
            .withColumn("_resumes", is_new_session)
            .withColumn("_spell", F.count_if("_resumes").over(window))
        )
        self.spells.upsert(
            _aggregate_sessions(sessionized_df, "_spell"), batch_id=batch_id
        )
