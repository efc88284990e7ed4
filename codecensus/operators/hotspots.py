"""The few slices of a system in which most of an upgrade's object changes lie."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codecensus.operators import labels
from codecensus.operators.scope import State, flagged_scope
from codecensus.session import staged
from codecensus.sources.model import Snapshot

# What each kind of slice fixes, from fine to coarse, and the kinds that may lie within it.
SLICES = {
    "project_type": (("idpro", "language", "object_type"), ()),
    "project_language": (("idpro", "language"), ("project_type",)),
    "type": (("language", "object_type"), ("project_type",)),
    "project": (("idpro",), ("project_type", "project_language")),
    "language": (("language",), ("project_type", "project_language", "type")),
    "all": ((), ("project_type", "project_language", "type", "project", "language")),
}


def drift_hotspots(snapshot: Snapshot, before: int = 0, after: int = 1, least_percent: int = 5) -> DataFrame:
    """(idpro, language, object_type, gained, lost, rest): slices that explain much of the change by themselves.

    An object with its type counts once for each project it belongs to; what only
    one snapshot has is a change. Slices fix a project, and a type or a language, or
    less, and are null elsewhere. `rest` counts a slice's changes outside all finer
    slices already reported; from `least_percent` of all changes, it is reported.
    """
    scope = flagged_scope(snapshot, [State("S", before), State("S", after)])
    members = snapshot.memberships().select(F.col("idobj").alias("idkey"), "snap", "idpro")
    units = scope.join(members, ["idkey", "snap"]).groupBy("idkey", F.col("objtyp").alias("object_type"), "idpro").agg(
        F.min("snap").alias("snap"), F.max("snap").alias("last")).where("snap = last")
    cells = units.groupBy("idpro", "object_type").agg(F.count_if(F.col("snap") == after).alias("gained"),
                                                      F.count_if(F.col("snap") == before).alias("lost"))
    cells = staged(labels.label_types(cells, snapshot, "object_type", "label", "language").drop("label"), "cells")
    enough = F.lit(least_percent) * F.lit(cells.agg(F.sum(F.col("gained") + F.col("lost"))).first()[0])

    found = []
    for name, (fixed, finer) in SLICES.items():
        covered = reduce(lambda a, b: a | b, (F.col(f"in_{f}") for f in finer), F.lit(False))
        changes = F.col("gained") + F.col("lost")
        slices = cells.groupBy(*fixed).agg(F.sum("gained").alias("gained"), F.sum("lost").alias("lost"),
                                           F.sum(F.when(covered, 0).otherwise(changes)).alias("rest"))
        slices = staged(slices.where(F.col("rest") * 100 >= enough), "slices")
        found.append(slices.select(*(F.col(c) if c in fixed else F.lit(None).cast(cells.schema[c].dataType).alias(c)
                                     for c in ("idpro", "language", "object_type")), "gained", "lost", "rest"))
        if fixed:
            # Slices of one kind share no changes, so at most 100 / least_percent of them are reported.
            mark = F.broadcast(slices.select(*fixed, F.lit(True).alias(f"in_{name}")))
            cells = cells.join(mark, list(fixed), "left").fillna(False, [f"in_{name}"])
    return reduce(DataFrame.unionByName, found)
