"""Members that census groups gained and lost between two snapshots.

A count can stay the same while its members change. Here the members themselves
are compared: objects and links by id, properties by object and value. Equal
members of both snapshots pair off one to one; what is left was gained or lost.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codecensus.operators import labels
from codecensus.operators.scope import State, join_scope, measurable_properties, stored_scope
from codecensus.sources import schemas
from codecensus.sources.model import Snapshot

GROUP = ("object_type", "prop_type", "prop_sub_type", "caller_type", "link_type_lo", "link_type_hi", "called_type")


def group_churn(members: DataFrame, group: tuple, identity: list[str], after: int) -> DataFrame:
    """The group columns, gained and lost, from members of two snapshots told apart by `snap`."""
    change = F.sum(F.when(F.col("snap") == after, 1).otherwise(-1)).alias("change")
    left_over = members.groupBy(*group, *identity).agg(change).where("change <> 0")
    return left_over.groupBy(*group).agg(F.sum(F.greatest("change", F.lit(0))).alias("gained"),
                                         F.sum(F.greatest(-F.col("change"), F.lit(0))).alias("lost"))


def census_churn(snapshot: Snapshot, before: int = 0, after: int = 1) -> DataFrame:
    """(census, group columns, gained, lost) of every group whose members changed.

    `snapshot` holds both snapshots, so each extract is read once. Groups without
    an object-type or property label are left out, as in the censuses.
    """
    scope = stored_scope(snapshot, [State("S", before), State("S", after)]).select("idkey", "snap", "objtyp")

    def properties(rows: DataFrame) -> DataFrame:
        return join_scope(rows, scope, "idobj", "object_type").withColumnsRenamed(
            {"inftyp": "prop_type", "infsubtyp": "prop_sub_type"})

    links = snapshot.links(where=(F.col("accknd") == 0) & (F.col("prop") == 0))
    links = join_scope(join_scope(links, scope, "idclr", "caller_type"), scope, "idcle", "called_type")
    families = (
        (schemas.OBJECT, scope.withColumnRenamed("objtyp", "object_type"), ["idkey"]),
        (schemas.STRING_PROPERTY, properties(snapshot.string_properties()), ["idobj", "infval_digest"]),
        (schemas.NUMERIC_PROPERTY, properties(measurable_properties(snapshot)), ["idobj", "infval"]),
        (schemas.LINK, links.withColumnsRenamed({"acctyplo": "link_type_lo", "acctyphi": "link_type_hi"}), ["idacc"]),
    )
    parts = []
    for family, members, identity in families:
        groups = group_churn(members, family.key, identity, after)
        for code in ("object_type", "caller_type", "called_type"):
            if code in family.key:
                groups = labels.label_types(groups, snapshot, code, f"{code}_str")
        if "prop_type" in family.key:
            groups = labels.label_properties(groups, snapshot)
        columns = [F.col(c) if c in family.key else F.lit(None).cast("int").alias(c) for c in GROUP]
        parts.append(groups.select(F.lit(family.name).alias("census"), *columns, "gained", "lost"))
    return reduce(DataFrame.unionByName, parts)
