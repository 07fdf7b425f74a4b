"""Streaming job that applies the corrections change feed to the stored telemetry."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from costline.plans.restate import TelemetryStore
from costline.streaming.job import StreamJob


class CorrectionSink(StreamJob):
    """Merges each micro-batch of changes into the stored telemetry.

    The store ignores any change that is not newer than the stored one, so duplicate deliveries,
    out-of-order changes and replayed batches need no streaming state.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        super().__init__(spark, base_dir)
        self.store = TelemetryStore(spark, f"{base_dir}/telemetry")

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.foreachBatch(
            lambda batch_df, _: self.store.merge(batch_df)
        )

    def result(self) -> DataFrame:
        """Return the current reports, excluding deleted ones."""
        return self.store.read()
