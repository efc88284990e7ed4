"""Census jobs over the extract tables under a source folder.

Each job takes a Spark session and the folder holding the `<table>.parquet`
extracts and returns a DataFrame; optional arguments default to the later
snapshot (1) with no id cutoff.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codecensus.operators import census, labels, scope
from codecensus.operators.scope import State
from codecensus.plans import reports, runs
from codecensus.sources import schemas
from codecensus.sources.model import load_snapshot


def _census(spark: SparkSession, source: str, family: schemas.Family, snap: int, cutoff: int | None,
            exact_totals: bool = False) -> DataFrame:
    snapshot = load_snapshot(spark, source, snap, schemas.FAMILY_TABLES[family])
    return reports.labelled_census(snapshot, family, snap, cutoff, exact_totals=exact_totals)


def scoped_objects(spark: SparkSession, source: str, snap: int = 1, cutoff: int | None = None) -> DataFrame:
    """Objects every census counts: within the cutoff and in at least one project."""
    return scope.scoped_objects(load_snapshot(spark, source, snap, schemas.SCOPE_TABLES), snap, cutoff)


def measurable_properties(spark: SparkSession, source: str, snap: int = 1) -> DataFrame:
    """Numeric property rows the numeric census measures."""
    return scope.measurable_properties(load_snapshot(spark, source, snap, ("objinf",)), snap)


def scoped_links(spark: SparkSession, source: str, snap: int = 1, cutoff: int | None = None) -> DataFrame:
    """Ordinary links whose two ends are scoped, with each end's type."""
    return scope.scoped_links(load_snapshot(spark, source, snap, (*schemas.SCOPE_TABLES, "acc")), snap, cutoff)


def object_census(spark: SparkSession, source: str, snap: int = 1, cutoff: int | None = None) -> DataFrame:
    """Scoped objects per type, labelled."""
    return _census(spark, source, schemas.OBJECT, snap, cutoff)


def string_property_census(spark: SparkSession, source: str, snap: int = 1,
                           cutoff: int | None = None) -> DataFrame:
    """String properties of scoped objects per object type and property kind, labelled."""
    return _census(spark, source, schemas.STRING_PROPERTY, snap, cutoff)


def numeric_property_census(spark: SparkSession, source: str, snap: int = 1,
                            cutoff: int | None = None) -> DataFrame:
    """Count and sum of numeric properties per group; sums outside 32 bits stored as 0."""
    return _census(spark, source, schemas.NUMERIC_PROPERTY, snap, cutoff)


def numeric_census_exact_totals(spark: SparkSession, source: str, snap: int = 1,
                                cutoff: int | None = None) -> DataFrame:
    """As the numeric census, keeping exact 64-bit sums."""
    return _census(spark, source, schemas.NUMERIC_PROPERTY, snap, cutoff, exact_totals=True)


def overflow_groups(spark: SparkSession, source: str, snap: int = 1, cutoff: int | None = None) -> DataFrame:
    """Numeric groups, labelled or not, whose raw sum leaves the 32-bit range."""
    return census.overflow_groups(load_snapshot(spark, source, snap, schemas.NUMERIC_PROPERTY_TABLES), snap, cutoff)


def link_census(spark: SparkSession, source: str, snap: int = 1, cutoff: int | None = None) -> DataFrame:
    """Ordinary links between scoped objects per caller type, kind and called type."""
    return _census(spark, source, schemas.LINK, snap, cutoff)


def dynamic_link_census(spark: SparkSession, source: str, snap: int = 1,
                        cutoff: int | None = None) -> DataFrame:
    """Dynamic links between scoped objects per group and raw dynamic code, with status."""
    return _census(spark, source, schemas.DYNAMIC_LINK, snap, cutoff)


def high_water_marks(spark: SparkSession, source: str, snap: int = 1) -> DataFrame:
    """Largest object id and largest link id of the unfiltered snapshot."""
    return runs.high_water_marks(load_snapshot(spark, source, snap, ("code_keys", "acc")), snap)


def retained_census_cutoff(spark: SparkSession, source: str, before_snap: int = 0) -> DataFrame:
    """The id cutoff of a retained capture: the largest object id of the before snapshot."""
    snapshot = load_snapshot(spark, source, before_snap, ("code_keys",))
    return snapshot.code_keys.agg(F.max("idkey").cast("bigint").alias("cutoff"))


def label_object_types(spark: SparkSession, source: str, snap: int = 1) -> DataFrame:
    """Unlabelled object counts of the snapshot with type label and language attached."""
    snapshot = load_snapshot(spark, source, snap, schemas.OBJECT_TABLES)
    wide = census.object_wide(snapshot, [State("S", snap)])
    counts = wide.select("object_type", F.col(census.value(0)).alias("value"))
    return labels.label_types(counts, snapshot, "object_type", "object_type_str", "language")


def label_property_kinds(spark: SparkSession, source: str, snap: int = 1) -> DataFrame:
    """Unlabelled string-property counts with type and property labels attached."""
    snapshot = load_snapshot(spark, source, snap, schemas.STRING_PROPERTY_TABLES)
    wide = census.string_property_wide(snapshot, [State("S", snap)])
    counts = wide.select("object_type", "prop_type", "prop_sub_type", F.col(census.value(0)).alias("value"))
    typed = labels.label_types(counts, snapshot, "object_type", "object_type_str", "language")
    return labels.label_properties(typed, snapshot).select(
        "object_type", "prop_type", "prop_sub_type", "value", "object_type_str", "prop_type_str", "language")


def label_link_kinds(spark: SparkSession, source: str, snap: int = 1) -> DataFrame:
    """Link kinds used by the snapshot's link censuses, with their checked labels."""
    snapshot = load_snapshot(spark, source, snap, schemas.LINK_TABLES)
    by_code = census.link_wide_by_code(snapshot, [State("S", snap)])
    return labels.used_link_kinds(by_code.where(F.col(census.value(0)) > 0), snapshot)


def load_snapshot_model(spark: SparkSession, source: str, snap: int = 1) -> DataFrame:
    """Rows of each of the ten tables in the snapshot once repeats are taken once."""
    from codecensus.sources.model import snapshot_row_counts

    return snapshot_row_counts(load_snapshot(spark, source, snap))
