"""Typed ingest of raw CSV export files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelterstar.session import new_run_dir
from shelterstar.sources.export_csv import parse_export_lines
from shelterstar.sources.tables import read_export_lines, table_replace


def csv_ingest_typed(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Parse the raw export lines of the data folder; quarantine bad records under target.

    Returns the typed good records.
    """
    target = target or new_run_dir(spark, "csv_ingest")
    good, bad = parse_export_lines(read_export_lines(spark, root))
    table_replace(bad, f"{target}/quarantine")
    return good
