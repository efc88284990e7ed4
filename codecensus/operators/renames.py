"""Objects that vanished in an upgrade and came back under another id.

Ids and names may change while an object keeps its surroundings. Two objects are
compared by their traits: the links that they have with objects known in both
snapshots, and their properties.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from codecensus.operators.scope import State, stored_scope
from codecensus.session import staged
from codecensus.sources.model import Snapshot

OBJECT = ["snap", "objtyp", "idkey"]


def trait(kind: str, *columns: str) -> Column:
    """A 64-bit hash of a trait that tells a null from any value."""
    return F.xxhash64(F.lit(kind), *(part for c in columns for part in (F.isnull(c), F.col(c)))).alias("trait")


def object_traits(snapshot: Snapshot, before: int, after: int) -> DataFrame:
    """(snap, objtyp, idkey, trait), each once, of the objects that only one of the two snapshots has.

    Very many links can share one end, and adaptive execution splits their join only
    once it is very large. So the objects are hashed here and the links pass by them:
    a task needs memory for its part of the objects alone.
    """
    scope = stored_scope(snapshot, [State("S", before), State("S", after)]).select(*OBJECT)
    sides = scope.groupBy("idkey").agg(F.count_distinct("snap").alias("snaps"))
    kept = staged(sides.where("snaps = 2").select("idkey"), "kept").hint("shuffle_hash")
    single = staged(scope.join(sides.where("snaps = 1"), "idkey").select(*OBJECT), "single").hint("shuffle_hash")

    links, parts = snapshot.acc.where("accknd = 0"), []
    for role, own, other in (("caller", "idclr", "idcle"), ("callee", "idcle", "idclr")):
        ends = links.select("snap", F.col(own).alias("idkey"), "acctyplo", "acctyphi", other).join(single, ["snap", "idkey"])
        known = ends.join(kept.withColumnRenamed("idkey", other), other, "left_semi")
        parts.append(known.select(*OBJECT, trait(role, "acctyplo", "acctyphi", other)))
    for kind, rows in (("text", snapshot.objdsc), ("number", snapshot.objinf)):
        properties = rows.select("snap", F.col("idobj").alias("idkey"), trait(kind, "inftyp", "infsubtyp", "infval"))
        parts.append(properties.join(single, ["snap", "idkey"]).select(*OBJECT, "trait"))
    return parts[0].union(parts[1]).union(parts[2]).union(parts[3]).distinct()


def renamed_objects(snapshot: Snapshot, before: int = 0, after: int = 1, least: float = 0.7) -> DataFrame:
    """(old_idkey, new_idkey, objtyp, similarity): vanished objects and the new ones that they probably are.

    The similarity is the share of their traits that both have. A pair is returned
    if it reaches `least` and neither object has another partner at least as
    similar; all such pairs are found.

    Objects with the same traits are compared once for all of them. Two sets can
    only be similar enough if they share one of the rarest traits of each, so sets
    meet on those alone, and a trait that very many objects have joins nothing
    unless they have no rarer ones.
    """
    traits = staged(object_traits(snapshot, before, after), "traits")
    # Objects with equal traits form a class, named after its smallest id.
    sets = traits.groupBy(*OBJECT).agg(F.count("*").alias("size"), F.bit_xor("trait").alias("mix"),
                                       F.sum(F.col("trait").cast("decimal(38,0)")).alias("sum"))
    classes = staged(sets.groupBy("snap", "objtyp", "size", "mix", "sum")
                     .agg(F.min("idkey").alias("idkey"), F.count("*").alias("members")).drop("mix", "sum"), "classes")
    traits = staged(traits.join(classes, OBJECT), "traits")

    # How rare traits are is told by the logarithm of their number, so each class has few steps to add up.
    rarity = traits.groupBy("trait").agg(F.floor(F.log2(F.count("*"))).cast("int").alias("step"),
                                         F.count_distinct("snap").alias("snaps"))
    placed = staged(traits.join(rarity, "trait"), "placed")
    steps = placed.groupBy(*OBJECT, "step").agg(F.count("*").alias("n")).alias("s")
    rarer = (steps.join(steps.alias("t"), OBJECT).where("t.step < s.step")
             .groupBy(*OBJECT, "s.step").agg(F.sum("t.n").alias("rarer")))
    needed = F.col("size") - F.ceil(F.lit(least) * F.col("size") - 1e-9) + 1
    rare = (placed.where("snaps = 2").join(rarer, [*OBJECT, "step"], "left")
            .where(F.coalesce("rarer", F.lit(0)) < needed).select(*OBJECT, "trait", "size"))

    def side(rows: DataFrame, snap: int, name: str, *columns: str) -> DataFrame:
        return rows.where(F.col("snap") == snap).select(
            "objtyp", F.col("idkey").alias(f"{name}_idkey"), *(F.col(c).alias(f"{name}_{c}") for c in columns), "trait")

    near = F.least("old_size", "new_size") >= least * F.greatest("old_size", "new_size") - 1e-9
    pairs = staged(side(rare, before, "old", "size").join(side(rare, after, "new", "size"), ["objtyp", "trait"]).where(near)
                   .select("objtyp", "old_idkey", "new_idkey").distinct(), "pairs")
    both = (pairs.join(side(traits, before, "old", "size", "members"), ["objtyp", "old_idkey"])
            .join(side(traits, after, "new", "size", "members"), ["objtyp", "new_idkey", "trait"]))
    shared = F.count("*")
    scored = staged(both.groupBy("objtyp", "old_idkey", "new_idkey").agg(
        (shared / (F.max("old_size") + F.max("new_size") - shared)).alias("similarity"),
        F.max("old_members").alias("old_members"), F.max("new_members").alias("new_members")).where(
        F.col("similarity") >= least), "scored")
    # The best similarity of each object, and how many partners have it.
    for own, other in (("old", "new"), ("new", "old")):
        best = scored.groupBy("objtyp", f"{own}_idkey").agg(F.max("similarity").alias(f"{own}_best"))
        scored_best = scored.join(best, ["objtyp", f"{own}_idkey"])
        partners = (scored_best.where(f"similarity = {own}_best").groupBy("objtyp", f"{own}_idkey")
                    .agg(F.sum(f"{other}_members").alias(f"{own}_partners")))
        scored = scored_best.join(partners, ["objtyp", f"{own}_idkey"])
    return scored.where("old_members = 1 and new_members = 1 and old_partners = 1 and new_partners = 1 "
                        "and similarity = old_best and similarity = new_best").select(
        "old_idkey", "new_idkey", "objtyp", "similarity")
