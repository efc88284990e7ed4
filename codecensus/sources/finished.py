"""Which of the stored rows count.

Steps that replace rows never delete any. The tables are ordinary Parquet, with
`version` among the columns that they are partitioned by, and each step appends
its rows under a new version. Once all its rows are written, the step appends one
row for each part it replaced to the table `finished_versions`. Readers join the
two and take the newest finished version of each part, so all of a step shows at
once or, if it stopped half-way, nothing does. One writer at a time is assumed.
"""

from __future__ import annotations

import time

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A part is a table, a run (or another number) of it and a stage of that; what a table lacks is null.
FINISHED = "table_name string, id int, stage string, version bigint"


def new_version() -> int:
    """A version that sorts after every earlier one of this writer."""
    return time.time_ns()


def stored(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """The Parquet table at `path` as it is now; without rows if nothing has been written."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def finished(spark: SparkSession, root: str, table: str) -> DataFrame:
    """(id, stage, version) of every finished step on `table`."""
    return stored(spark, f"{root}/finished_versions", FINISHED).where(F.col("table_name") == table).drop("table_name")


def newest(spark: SparkSession, root: str, table: str, *part: str) -> DataFrame:
    """The newest finished version for each value of the columns `part`."""
    return finished(spark, root, table).groupBy(*part).agg(F.max("version").alias("version"))


def finish(spark: SparkSession, root: str, entries: list[tuple]) -> None:
    """Let (table, id, stage, version) entries count from now on, all in one file."""
    if entries:
        spark.createDataFrame(entries, FINISHED).coalesce(1).write.mode("append").parquet(f"{root}/finished_versions")
