"""Upgrade difference jobs: the before snapshot (0) against the after snapshot (1).

Every job reads each extract once for all three states it compares (before,
after, and after limited to objects up to the before snapshot's largest id).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from codecensus.operators import churn, hotspots, impact, object_changes, value_drift
from codecensus.plans import reports
from codecensus.sources import schemas
from codecensus.sources.model import load_snapshot


def _both(spark: SparkSession, source: str, tables):
    return load_snapshot(spark, source, (0, 1), tables)


def _family_differences(spark: SparkSession, source: str, family: schemas.Family,
                        exact_totals: bool = False) -> DataFrame:
    snapshots = _both(spark, source, schemas.FAMILY_TABLES[family])
    return reports.family_differences(snapshots, family, exact_totals=exact_totals)


def object_differences(spark: SparkSession, source: str) -> DataFrame:
    """Object types whose count changed, that appeared or that vanished."""
    return _family_differences(spark, source, schemas.OBJECT)


def string_property_differences(spark: SparkSession, source: str) -> DataFrame:
    """String property groups whose count changed, appeared or vanished."""
    return _family_differences(spark, source, schemas.STRING_PROPERTY)


def numeric_property_differences(spark: SparkSession, source: str) -> DataFrame:
    """Numeric property groups whose count or stored total changed, appeared or vanished."""
    return _family_differences(spark, source, schemas.NUMERIC_PROPERTY)


def numeric_differences_exact_totals(spark: SparkSession, source: str) -> DataFrame:
    """As the numeric differences, with exact 64-bit totals in every state."""
    return _family_differences(spark, source, schemas.NUMERIC_PROPERTY, exact_totals=True)


def link_differences(spark: SparkSession, source: str) -> DataFrame:
    """Link groups whose count changed or that appeared; vanished groups are not reported."""
    return _family_differences(spark, source, schemas.LINK)


def removed_link_groups(spark: SparkSession, source: str) -> DataFrame:
    """Link groups of the before census missing from the after census ('D' rows)."""
    return reports.removed_groups(_both(spark, source, schemas.FAMILY_TABLES[schemas.LINK]), schemas.LINK)


def dynamic_link_differences(spark: SparkSession, source: str) -> DataFrame:
    """Dynamic-link groups compared like the others, equal visible keys summed first."""
    return _family_differences(spark, source, schemas.DYNAMIC_LINK)


def upgrade_churn_report(spark: SparkSession, source: str) -> DataFrame:
    """How many members each census group gained and lost, even if its count stayed the same."""
    return churn.census_churn(_both(spark, source, schemas.CENSUS_TABLES))


def upgrade_impact(spark: SparkSession, source: str) -> DataFrame:
    """Objects that depend on a removed or retyped object, with their distance from it."""
    return impact.upgrade_impact(_both(spark, source, (*schemas.SCOPE_TABLES, "acc")))


def numeric_value_drift(spark: SparkSession, source: str) -> DataFrame:
    """How far the distribution of each numeric property moved, which counts and sums can hide."""
    return value_drift.numeric_value_drift(_both(spark, source, schemas.NUMERIC_PROPERTY_TABLES))


def drift_hotspots(spark: SparkSession, source: str) -> DataFrame:
    """The few slices by project, language and type in which most object changes lie."""
    return hotspots.drift_hotspots(_both(spark, source, schemas.OBJECT_TABLES))


def upgrade_object_changes(spark: SparkSession, source: str) -> DataFrame:
    """Every object that was added, removed or altered, and in which respects."""
    tables = (*schemas.SCOPE_TABLES, "objdsc", "objinf", "acc")
    return object_changes.object_changes(_both(spark, source, tables))
