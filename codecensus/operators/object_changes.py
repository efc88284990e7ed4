"""What happened to every single object between two snapshots.

Census differences name groups; this names the objects behind them. Rows that an
object has in both snapshots pair off one to one by their content, in groups of
equal rows, so an object with very many properties or links is spread over tasks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codecensus.sources.model import Snapshot, text_digest

ASPECTS = ("projects_differ", "texts_differ", "numbers_differ", "links_differ")


def owners_of_changes(rows: DataFrame, owner: str, after: int) -> DataFrame:
    """(idkey): objects whose rows in the two snapshots, told apart by `snap`, aren't the same."""
    content = [c for c in rows.columns if c != "snap"]
    surplus = F.sum(F.when(F.col("snap") == after, 1).otherwise(-1))
    return rows.groupBy(*content).agg(surplus.alias("surplus")).where("surplus <> 0").select(F.col(owner).alias("idkey"))


def object_changes(snapshot: Snapshot, before: int = 0, after: int = 1) -> DataFrame:
    """(idkey, change, type_differs, name_differs, projects_differ, texts_differ, numbers_differ, links_differ).

    One row per object with a project that is in one snapshot only ('added' or
    'removed', with null flags) or that differs between both ('altered'). Links
    count for their caller. All kinds of properties and links count, and two
    equal properties differ from one. `snapshot` holds both snapshots.
    """
    members = snapshot.memberships()
    owned = members.select(F.col("idobj").alias("idkey"), "snap")
    objects = (snapshot.code_keys.select("idkey", "snap", "objtyp", text_digest("keynam").alias("name"))
               .join(owned, ["idkey", "snap"], "left_semi"))

    def values(column: str, snap: int):
        # In a struct, a null is a value like any other.
        return F.sort_array(F.collect_set(F.when(F.col("snap") == snap, F.struct(column))))

    objects = objects.groupBy("idkey").agg(
        F.max(F.col("snap") == before).alias("was"), F.max(F.col("snap") == after).alias("is"),
        (values("objtyp", before) != values("objtyp", after)).alias("type_differs"),
        (values("name", before) != values("name", after)).alias("name_differs"))
    changed = (
        owners_of_changes(members.distinct(), "idobj", after),
        owners_of_changes(snapshot.string_properties(), "idobj", after),
        owners_of_changes(snapshot.numeric_properties(), "idobj", after),
        owners_of_changes(snapshot.links(), "idclr", after),
    )
    found = reduce(DataFrame.union, (ids.withColumn("aspect", F.lit(a)) for a, ids in zip(ASPECTS, changed, strict=True)))
    found = found.groupBy("idkey").agg(*(F.max(F.col("aspect") == a).alias(a) for a in ASPECTS))
    both = F.col("was") & F.col("is")
    flags = {a: F.coalesce(a, F.lit(False)) for a in ("type_differs", "name_differs", *ASPECTS)}
    change = F.when(both, "altered").when(F.col("is"), "added").otherwise("removed")
    return (objects.join(found, "idkey", "left").where(~both | reduce(lambda a, b: a | b, flags.values()))
            .select("idkey", change.alias("change"), *(F.when(both, flag).alias(a) for a, flag in flags.items())))
