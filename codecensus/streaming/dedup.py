"""Ingesting an extract stream into a clean snapshot table without repeated rows.

The extractor repeats rows, sometimes days later, so a repeat can arrive long
after the row it copies; no watermark may drop the memory of a row. The stream
keeps one state entry per distinct row (all columns compared, the extraction
time included) and writes each distinct row once to a Parquet table
partitioned by `snap`. The file sink's commit log and the query checkpoint make
a restart after a stop resume without losing or repeating rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from codecensus.session import keep_state_on_disk
from codecensus.sources import schemas
from codecensus.streaming.census_streams import extract_stream


def distinct_rows(stream: DataFrame) -> DataFrame:
    """Each distinct row of a stream once, however late its repeats arrive."""
    return stream.dropDuplicates(stream.columns)


def start_extract_dedup(spark: SparkSession, source: str, out: str, table: str = "acc",
                        checkpoint: str | None = None, trigger: dict | None = None,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start writing the distinct rows of `<source>/<table>/` to `out`, partitioned by snap."""
    keep_state_on_disk(spark)
    rows = distinct_rows(extract_stream(spark, source, table, max_files_per_trigger))
    return (rows.writeStream.format("parquet").partitionBy("snap")
            .option("checkpointLocation", checkpoint or f"{out.rstrip('/')}/_checkpoint")
            .trigger(**(trigger or {"availableNow": True}))
            .start(f"{out.rstrip('/')}/rows"))


def clean_table(spark: SparkSession, out: str, table: str = "acc") -> DataFrame:
    """The clean table written by start_extract_dedup, in the extract's column order."""
    schema = schemas.EXTRACTS[table]
    return spark.read.schema(schema).parquet(f"{out.rstrip('/')}/rows").select(*schema.fieldNames())
