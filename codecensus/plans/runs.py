"""Run ledger and high-water marks.

A run is one before/after pair, identified by an integer id and tagged
"Upgrade to <base version> at <time>". The high-water marks of a capture are the
largest object id and link id of the unfiltered extracts; the object mark of the
before capture is the cutoff of the retained census.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from codecensus.functions.constants import (
    BASE_PACKAGE, RUN_TAG_PREFIX, RUN_TAG_TIME_FORMAT, RUN_TAG_TIME_SEPARATOR)
from codecensus.sources import schemas
from codecensus.sources.model import Snapshot


def high_water_marks(snapshot: Snapshot, snap: int = 1) -> DataFrame:
    """(name, value): largest idkey and largest idacc of snapshot `snap`, 0 when empty."""
    keys = snapshot.code_keys.where(F.col("snap") == snap).agg(
        F.lit("idkey").alias("name"), F.coalesce(F.max("idkey"), F.lit(0)).cast("bigint").alias("value"))
    links = snapshot.acc.where(F.col("snap") == snap).agg(
        F.lit("idacc").alias("name"), F.coalesce(F.max("idacc"), F.lit(0)).cast("bigint").alias("value"))
    return keys.unionByName(links)


def largest_object_id(snapshot: Snapshot, snap: int) -> int | None:
    """Largest idkey of snapshot `snap` over all objects, or None without any."""
    row = snapshot.code_keys.where(F.col("snap") == snap).agg(F.max("idkey").alias("m")).first()
    return None if row is None else row["m"]


def base_version(snapshot: Snapshot, snap: int) -> Column:
    """The BASE_LOCAL version of snapshot `snap` as a scalar column (NULL without one)."""
    packages = snapshot.base_version().where(
        (F.col("snap") == snap) & (F.col("package_name") == F.lit(BASE_PACKAGE)))
    return packages.select(F.max("version")).scalar()


def clock_seconds(now: Column | None = None) -> Column:
    """A timestamp rounded (not truncated) to whole seconds; the current time by default."""
    now = F.current_timestamp() if now is None else now
    return F.timestamp_micros((F.round(F.unix_micros(now) / F.lit(1_000_000)) * 1_000_000).cast("bigint"))


def run_tag(version: Column, now: Column | None = None) -> Column:
    """'Upgrade to <version> at yyyy-MM-dd HH:mm:ss<offset>'; NULL when the version is NULL."""
    return F.concat(F.lit(RUN_TAG_PREFIX), version, F.lit(RUN_TAG_TIME_SEPARATOR),
                    F.date_format(clock_seconds(now), RUN_TAG_TIME_FORMAT))


def next_run(ledger: DataFrame, snapshot: Snapshot, snap: int, now: Column | None = None) -> DataFrame:
    """(id, tag) of a new run: largest ledger id plus 1 (1 when empty), tagged with the
    snapshot's base version and the time."""
    version = base_version(snapshot, snap)
    return ledger.agg(F.coalesce(F.max("id") + 1, F.lit(1)).cast("int").alias("id")).select(
        "id", run_tag(version, now).alias("tag"))


def _version_prefix(version: Column) -> Column:
    return F.concat(F.lit(RUN_TAG_PREFIX), version)


def latest_run(ledger: DataFrame, snapshot: Snapshot, snap: int, exact_version: bool = False) -> DataFrame:
    """(id): the newest run for the snapshot's base version, 0 when none.

    By default a tag matches when it starts with 'Upgrade to <version>' (so 8.3.1
    also matches 8.3.10). With `exact_version`, the text between 'Upgrade to ' and
    the next ' at ' must equal the version.
    """
    version = base_version(snapshot, snap)
    if exact_version:
        rest = F.expr(f"substr(tag, {len(RUN_TAG_PREFIX) + 1})")
        named = F.substring_index(rest, RUN_TAG_TIME_SEPARATOR, 1)
        match = (F.col("tag").startswith(F.lit(RUN_TAG_PREFIX))
                 & (F.instr(rest, RUN_TAG_TIME_SEPARATOR) > 0) & (named == version))
    else:
        match = F.col("tag").startswith(_version_prefix(version))
    return ledger.where(match).agg(F.coalesce(F.max("id"), F.lit(0)).cast("int").alias("id"))


def empty_ledger(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], schemas.RUNS_SCHEMA)
