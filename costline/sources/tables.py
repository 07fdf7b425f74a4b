"""Readers for the Parquet input tables in a data directory, each with an explicit schema."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from costline import schemas
from costline.sources.files import require_path


def read_parquet(spark: SparkSession, schema: StructType, *paths: str) -> DataFrame:
    """Read the Parquet paths, or return an empty DataFrame with the schema if none are given."""
    if not paths:
        columns = [
            F.lit(None).cast(field.dataType).alias(field.name) for field in schema
        ]
        return spark.range(1).select(*columns).limit(0)
    return spark.read.schema(schema).parquet(*paths)


def stream_parquet(
    spark: SparkSession,
    schema: StructType,
    path: str,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Read existing and newly arriving Parquet files at a path as a stream."""
    reader = spark.readStream.schema(schema)
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    # The file source requires a plain path to be a directory. A glob can also match a single file.
    parent, _, name = require_path(spark, path).rstrip("/").rpartition("/")
    return reader.parquet(f"{parent}/{{{name}}}" if parent else path)


@dataclass(frozen=True)
class InputTables:
    """Reads input tables, each stored in ``folder`` as a ``<name>.parquet`` file or directory."""

    spark: SparkSession
    folder: str
    max_files_per_batch: int | None = None

    def reports(self) -> DataFrame:
        """Read the raw daily cost reports."""
        return self._read("raw_telemetry", schemas.RAW_REPORTS_SCHEMA)

    def csv_lines(self) -> DataFrame:
        """Read the numbered lines from projects that send their reports as CSV files."""
        return self._read("telemetry_csv_lines", schemas.CSV_LINES_SCHEMA)

    def corrections(self) -> DataFrame:
        """Read the change feed of cost audit corrections."""
        return self._read("telemetry_corrections", schemas.CORRECTIONS_SCHEMA)

    def catalogue(self) -> DataFrame:
        """Read the project catalogue, with planned dates, budgets and parent projects."""
        return self._read("projects", schemas.CATALOGUE_SCHEMA)

    def budget_revisions(self) -> DataFrame:
        """Read the approved revisions to daily budgets."""
        return self._read("budget_revisions", schemas.BUDGET_REVISIONS_SCHEMA)

    def selections(self) -> DataFrame:
        """Read the projects selected by each saved dashboard filter."""
        return self._read("project_selections", schemas.SELECTIONS_SCHEMA)

    def alert_policies(self) -> DataFrame:
        """Read the candidate pairs of alert thresholds."""
        return self._read("alert_policies", schemas.ALERT_POLICIES_SCHEMA)

    def report_stream(self) -> DataFrame:
        """Read the :meth:`reports` table as a stream."""
        return self._stream("raw_telemetry", schemas.RAW_REPORTS_SCHEMA)

    def correction_stream(self) -> DataFrame:
        """Read the :meth:`corrections` table as a stream."""
        return self._stream("telemetry_corrections", schemas.CORRECTIONS_SCHEMA)

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def _read(self, name: str, schema: StructType) -> DataFrame:
        return read_parquet(
            self.spark, schema, require_path(self.spark, self._path(name))
        )

    def _stream(self, name: str, schema: StructType) -> DataFrame:
        return stream_parquet(
            self.spark, schema, self._path(name), self.max_files_per_batch
        )
