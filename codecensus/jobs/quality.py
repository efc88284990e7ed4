"""Quality report over the raw extract tables under a source folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from codecensus.operators.quality import PROFILED, quality_report
from codecensus.sources.model import read_tables


def extract_quality_report(spark: SparkSession, source: str) -> DataFrame:
    """Repeated rows, NULLs per column, duplicate ids and dangling callees per table and snapshot."""
    return quality_report(read_tables(spark, source, PROFILED))
