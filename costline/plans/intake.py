"""Small ingestion jobs that persist incoming data independently of publishing."""

from pyspark.sql import DataFrame

from costline.operators.screening import quarantine
from costline.operators.sketches import build_monthly_sketches
from costline.sources import csv_drops
from costline.sources.stored import StoredTable


def _write_and_read_back(df: DataFrame, path: str) -> DataFrame:
    table = StoredTable(df.sparkSession, path, df.schema)
    table.overwrite(df)
    return table.read()


def store_parsed_lines(lines_df: DataFrame, path: str) -> DataFrame:
    """Parse input CSV lines once and write them all, including rejected lines and their reasons."""
    return _write_and_read_back(csv_drops.parse_lines(lines_df), path)


def store_quarantine(raw_df: DataFrame, path: str) -> DataFrame:
    """Write the full reports excluded from the master dataset so their senders can fix them."""
    return _write_and_read_back(quarantine(raw_df), path)


def store_monthly_sketches(raw_df: DataFrame, path: str) -> DataFrame:
    """Write mergeable monthly sketches so longer periods can be aggregated without a rescan."""
    return _write_and_read_back(build_monthly_sketches(raw_df), path)
