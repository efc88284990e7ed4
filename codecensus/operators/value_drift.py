"""How far the values of numeric properties moved between two snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from codecensus.operators import labels
from codecensus.operators.scope import State, join_scope, measurable_properties, stored_scope
from codecensus.sources import schemas
from codecensus.sources.model import Snapshot

# Quantiles that stand for a distribution, and the accuracy of each: shares are right to about 0.0012.
QUANTILES = 500
ACCURACY = 5000


def numeric_value_drift(snapshot: Snapshot, before: int = 0, after: int = 1) -> DataFrame:
    """Property groups with values in both snapshots: number and median of the values, and the largest gap.

    The gap is the largest difference, over all numbers, between the shares of
    values up to that number: 0 for equal distributions, 1 if their ranges don't
    overlap. Each distribution is reduced to quantiles by sketches that merge, so
    values are read once and no group meets in one task. Null values and groups
    without labels are left out.
    """
    scope = stored_scope(snapshot, [State("S", before), State("S", after)]).select("idkey", "snap", "objtyp")
    values = join_scope(measurable_properties(snapshot).where("infval is not null"), scope, "idobj", "object_type")
    shares = [(i + 0.5) / QUANTILES for i in range(QUANTILES)]
    group = list(schemas.PROPERTY_KEY)
    sketches = (values.withColumnsRenamed({"inftyp": "prop_type", "infsubtyp": "prop_sub_type"}).groupBy(*group, "snap")
                .agg(F.count("*").alias("n"), F.percentile_approx("infval", shares, ACCURACY).alias("quantiles")))

    points = sketches.select(*group, F.when(F.col("snap") == after, 1).otherwise(-1).alias("sign"), "n", "quantiles",
                             F.explode("quantiles").alias("value"))
    median = F.col("quantiles")[QUANTILES // 2]

    def of(sign: int, column) -> F.Column:
        return F.max(F.when(F.col("sign") == sign, column))

    steps = points.groupBy(*group, "value").agg(
        F.sum("sign").alias("step"), of(-1, F.col("n")).alias("n_before"), of(1, F.col("n")).alias("n_after"),
        of(-1, median).alias("median_before"), of(1, median).alias("median_after"))
    # A group has at most twice QUANTILES different values here.
    gap = F.abs(F.sum("step").over(Window.partitionBy(*group).orderBy("value"))) / QUANTILES
    drift = steps.withColumn("gap", gap).groupBy(*group).agg(
        *(F.max(c).alias(c) for c in ("n_before", "n_after")),
        *(F.max(c).cast("double").alias(c) for c in ("median_before", "median_after")), F.max("gap").alias("gap"))
    drift = drift.where("n_before is not null and n_after is not null")
    labelled = labels.label_properties(labels.label_types(drift, snapshot, "object_type", "object_type_str"), snapshot)
    return labelled.select(*drift.columns)
