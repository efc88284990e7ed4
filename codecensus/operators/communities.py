"""Communities in the graph of links, and how they agree with the projects.

Every object starts as a community of its own and joins the neighbouring one that
raises modularity most: the weight of links inside communities, beyond what the
same objects would have if links fell at random. Sums over links are taken for
each object and community before any object's candidates meet, so an object that
nearly all others use doesn't gather their links in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codecensus.operators.link_graph import dealt, graph_nodes, links_between
from codecensus.session import staged
from codecensus.sources.model import Snapshot

# In each step every object may move with this chance, so that neighbours don't keep swapping places.
MOVING = 2


def communities(pairs: DataFrame, least_gain: float = 0.001) -> tuple[DataFrame, float]:
    """((node, community), modularity): groups of nodes with more links among themselves than by chance.

    `pairs` has node, other and weight, once in each direction. A community is named
    by one of its first members. Steps go on until two in a row raise modularity by less
    than `least_gain` together; the best state found is returned.
    """
    degrees = pairs.groupBy("node").agg(F.sum("weight").alias("degree"))
    state = staged(degrees.withColumn("community", F.col("node")), "communities")
    whole = state.agg(F.sum("degree")).first()[0]
    ways = dealt(pairs.join(state, "node").select("other", "node", "degree", "weight"), "other")
    best, best_score, waited, step = state, float("-inf"), 0, 0
    while whole and waited < 2:
        totals = staged(state.groupBy("community").agg(F.sum("degree").alias("total")), "totals")
        places = staged(state.join(totals, "community").select("node", "degree", "community", "total"), "places")
        there = places.select(F.col("node").alias("other"), "community", "total")
        # A row without weight lets every node also consider the community that it is in.
        offers = (ways.join(there, "other").select("node", "degree", "community", "total", "weight", F.lit(False).alias("stays"))
                  .union(places.select("*", F.lit(0), F.lit(True)))
                  .groupBy("node", "degree", "community", "total")
                  .agg(F.sum("weight").alias("weight"), F.max("stays").alias("stays")))
        stays = F.col("stays")
        others = F.col("total") - F.when(stays, F.col("degree")).otherwise(0)
        gain = F.col("weight") - F.col("degree") * others / whole
        moves = F.pmod(F.xxhash64("node", F.lit(step)), F.lit(MOVING)) == 0
        choice = F.max(F.struct(gain.alias("gain"), stays.alias("stays"), (-F.col("community")).alias("least")))
        moved = staged(offers.where(moves | stays).groupBy("node", "degree")
                       .agg(choice.alias("choice"), F.sum(F.when(stays, F.col("weight"))).alias("inside"))
                       .select("node", "degree", (-F.col("choice.least")).alias("community"), "inside"), "communities")
        inside = moved.agg(F.sum("inside")).first()[0]
        by_chance = totals.agg(F.sum((F.col("total") / whole) ** 2)).first()[0]
        score = inside / whole - by_chance
        waited = 0 if score >= best_score + least_gain else waited + 1
        if score > best_score:
            best, best_score = state, score
        state = moved.drop("inside")
        step += 1
    ways.unpersist()
    return best.select("node", "community"), max(best_score, 0.0)


def link_communities(snapshot: Snapshot, snap: int = 1) -> DataFrame:
    """(idkey, objtyp, community, size, main_project, share, at_home, modularity) for every scoped object.

    `main_project` owns most objects of the community (the smallest id of equals; null if
    none is owned), `share` is its part of them, and `at_home` tells whether it owns
    this object too. Objects without links are communities of one.
    """
    nodes = graph_nodes(snapshot, snap)
    links = links_between(snapshot, snap, nodes)
    both = links.select(F.col("idclr").alias("node"), F.col("idcle").alias("other")).union(links.select("idcle", "idclr"))
    # Objects that link to each other are twice as close as those with a link in one direction.
    found, modularity = communities(staged(both.groupBy("node", "other").agg(F.count("*").alias("weight")), "pairs"))
    placed = staged(nodes.join(found, nodes.idkey == found.node, "left")
                    .select("idkey", "objtyp", F.coalesce("community", "idkey").alias("community")), "placed")
    owners = (snapshot.memberships().where((F.col("snap") == snap) & (F.col("prop") == 0))
              .select(F.col("idobj").alias("idkey"), "idpro").distinct())
    owned = placed.join(owners, "idkey").groupBy("community", "idpro").agg(F.count("*").alias("objects"))
    main = owned.groupBy("community").agg(F.max(F.struct("objects", (-F.col("idpro")).alias("least"))).alias("main")).select(
        "community", (-F.col("main.least")).alias("main_project"), F.col("main.objects").alias("objects"))
    sizes = placed.groupBy("community").agg(F.count("*").alias("size")).join(main, "community", "left")
    at_home = owners.select("idkey", F.col("idpro").alias("main_project"), F.lit(True).alias("at_home"))
    return (placed.join(sizes, "community").join(at_home, ["idkey", "main_project"], "left")
            .select("idkey", "objtyp", "community", "size", "main_project",
                    (F.coalesce("objects", F.lit(0)) / F.col("size")).alias("share"),
                    F.coalesce("at_home", F.lit(False)).alias("at_home"), F.lit(modularity).alias("modularity")))
