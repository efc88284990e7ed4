"""The graph that links form between scoped objects, and what can be read from its shape.

Links are followed in steps. They are dealt out once by the object that a step starts
from, so a step only moves what it tells the objects at the other end, and that
is reduced where it starts as well as where it arrives. Every few steps the state is
written to the shared folder, which cuts the lineage. The number of steps grows with
the longest shortest path, not with the number of objects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from codecensus.operators.scope import State, stored_scope
from codecensus.session import staged
from codecensus.sources.model import Snapshot

# Steps that one job takes before its result is written and compared.
HOPS = 4
# Links that lead nowhere are dropped again as long as that leaves less than this part of them.
WORTHWHILE = 0.9


def graph_nodes(snapshot: Snapshot, snap: int) -> DataFrame:
    """(idkey, objtyp): the scoped objects of a snapshot, as a written table."""
    return stored_scope(snapshot, [State("S", snap)]).select("idkey", "objtyp")


def links_between(snapshot: Snapshot, snap: int, nodes: DataFrame, *columns: str) -> DataFrame:
    """(idclr, idcle, *columns), once each: ordinary links between two different `nodes`."""
    links = (snapshot.acc.where((F.col("snap") == snap) & (F.col("accknd") == 0) & (F.col("idclr") != F.col("idcle")))
             .select("idclr", "idcle", *columns).distinct())
    for end in ("idclr", "idcle"):
        links = links.join(nodes.select(F.col("idkey").alias(end)), end, "left_semi")
    return links


def dealt(rows: DataFrame, *columns: str) -> DataFrame:
    """The rows dealt out and sorted by `columns`, held by the executors: joins on these move and sort only the other side."""
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(parts, *columns).sortWithinPartitions(*columns).persist(StorageLevel.MEMORY_AND_DISK)


def between_others(links: DataFrame) -> DataFrame:
    """The links without most of those that no other link leads to or leads on from, as these are on no circle."""
    count, before = links.count(), None
    while count and (before is None or count < WORTHWHILE * before):
        reached = links.select("graph", F.col("target").alias("source")).distinct()
        left = links.select("graph", F.col("source").alias("target")).distinct()
        links = staged(links.join(reached, ["graph", "source"], "left_semi").join(left, ["graph", "target"], "left_semi"),
                       "links")
        before, count = count, links.count()
    return links


def least_behind(links: DataFrame) -> DataFrame:
    """(graph, node, label): the least node that leads to each node, itself included.

    What leads to a node's label leads to the node too, so every few steps
    along the links, each node first takes over the label of its label. That makes
    long ways short.
    """
    nodes = staged(links.select("graph", F.explode(F.array("source", "target")).alias("node")).distinct(), "nodes")
    # Over a link to itself, each node tells itself its own label; to others, it only tells a new one.
    ways = dealt(links.union(nodes.select("graph", "node", "node")), "graph", "source")
    itself = F.col("source") == F.col("target")
    labels = nodes.select("graph", "node", F.col("node").alias("label"), F.lit(True).alias("new"))
    while not labels.where("new").isEmpty():
        further = labels.where("node <> label").select("graph", F.col("node").alias("label"), F.col("label").alias("further"))
        labels = (labels.join(further, ["graph", "label"], "left")
                  .select("graph", F.col("node").alias("source"), F.coalesce("further", "label").alias("label"),
                          (F.col("new") | F.isnotnull("further") & (F.col("further") < F.col("label"))).alias("new")))
        for _ in range(HOPS):
            told = ways.join(labels, ["graph", "source"]).where(F.col("new") | itself)
            labels = (told.groupBy("graph", "target").agg(F.min("label").alias("label"), F.min(F.when(itself, F.col("label"))).alias("own"))
                      .select("graph", F.col("target").alias("source"), "label", (F.col("label") < F.col("own")).alias("new")))
        labels = staged(labels.withColumnRenamed("source", "node"), "labels")
    ways.unpersist()
    return labels


def strong_components(links: DataFrame) -> DataFrame:
    """(graph, node, component): every node on a circle, with the least node of the circles it shares.

    `links` has graph (text), source and target; graphs don't touch each other. Two
    nodes are in one component if each leads to the other. If the least node that
    leads to a node is also the least that it leads to, both are in one component.
    Of the other nodes, only those that agree in both labels can still belong
    together, so all other links are dropped, and what is left is labelled again.
    """
    links, found = between_others(staged(links.where("source <> target").distinct(), "links")), None
    while found is None or not links.isEmpty():
        # Turned round, the links are further graphs beside their own, so one pass finds both labels.
        turned = links.select(F.concat(F.lit("<"), "graph"), "target", "source")
        labels = least_behind(links.select(F.concat(F.lit(">"), "graph").alias("graph"), "source", "target").union(turned))
        forward = F.col("graph").startswith(">")
        labels = staged(labels.groupBy(F.substring("graph", 2, 1 << 30).alias("graph"), "node").agg(
            F.min(F.when(forward, F.col("label"))).alias("behind"), F.min(F.when(~forward, F.col("label"))).alias("ahead")),
            "labels")
        settled = labels.where("behind = ahead").select("graph", "node", F.col("ahead").alias("component"))
        found = settled if found is None else found.union(settled)
        waiting = labels.where("behind <> ahead")
        start = waiting.select("graph", F.col("node").alias("source"), "behind", "ahead")
        end = waiting.select("graph", F.col("node").alias("target"), "behind", "ahead")
        links = between_others(staged(links.join(start, ["graph", "source"]).join(end, ["graph", "target", "behind", "ahead"])
                                      .select("graph", "source", "target"), "links"))
    sizes = found.groupBy("graph", "component").count().where("count > 1").drop("count")
    return staged(found.join(sizes, ["graph", "component"]).select("graph", "node", "component"), "components")


def dependency_cycles(snapshot: Snapshot, snap: int = 1) -> DataFrame:
    """Objects that depend on each other in a circle, over all links and within each link kind.

    One row per object and group it is in: the link kind (null for all links
    together), the object, the smallest id of the group and its size. A link of an
    object to itself makes no circle.
    """
    nodes = graph_nodes(snapshot, snap)
    links = staged(links_between(snapshot, snap, nodes, "acctyplo", "acctyphi"), "links")
    ends = [F.col("idclr").alias("source"), F.col("idcle").alias("target")]
    kind = F.concat_ws(",", "acctyplo", "acctyphi").alias("graph")
    found = strong_components(links.select(F.lit("").alias("graph"), *ends).union(links.select(kind, *ends)))
    sizes = found.groupBy("graph", "component").agg(F.count("*").alias("size"))
    part = F.split("graph", ",")
    return found.join(sizes, ["graph", "component"]).select(
        F.when(F.col("graph") != "", part[0]).cast("int").alias("link_type_lo"),
        F.when(F.col("graph") != "", F.get(part, F.lit(1))).cast("int").alias("link_type_hi"),
        F.col("node").alias("idkey"), F.col("component").alias("first_idkey"), "size")


def layers_of(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """(idkey, objtyp, layer): how many steps down the longest way from each node leads.

    Nodes on a common circle count as one.
    """
    circles = strong_components(links.select(F.lit("").alias("graph"), F.col("idclr").alias("source"),
                                             F.col("idcle").alias("target"))).select("node", "component")
    part = F.coalesce("component", "idkey")
    parts = staged(nodes.join(circles, nodes.idkey == circles.node, "left").select("idkey", "objtyp", part.alias("part")),
                   "parts")
    upper = parts.select(F.col("idkey").alias("idclr"), F.col("part").alias("upper"))
    lower = parts.select(F.col("idkey").alias("idcle"), F.col("part").alias("part"))
    steps = staged(links.join(upper, "idclr").join(lower, "idcle").where("upper <> part").select("upper", "part").distinct(),
                   "steps")
    layers = staged(parts.select("part", F.lit(0).alias("layer"), F.lit(True).alias("new")).distinct(), "layers")
    # Over a step to itself, each part tells itself its own layer; to others, it only tells a new one.
    ways = dealt(steps.union(layers.select("part", "part")), "part")
    itself = F.col("upper") == F.col("part")
    while not layers.where("new").isEmpty():
        for _ in range(HOPS):
            told = ways.join(layers, "part").where(F.col("new") | itself)
            own = F.when(itself, F.col("layer"))
            layers = (told.groupBy("upper").agg(F.max(F.coalesce(own, F.col("layer") + 1)).alias("layer"), F.max(own).alias("own"))
                      .select(F.col("upper").alias("part"), "layer", (F.col("layer") > F.col("own")).alias("new")))
        layers = staged(layers, "layers")
    ways.unpersist()
    return parts.join(layers, "part").select("idkey", "objtyp", "layer")


def architecture_layers(snapshot: Snapshot, before: int = 0, after: int = 1) -> DataFrame:
    """(idkey, objtyp, layer, upward_links): the layers of `before`, and the links of `after` that run against them.

    Objects that only link to lower layers hold a system apart; a link from a lower
    to a higher layer would close a new circle or turn the order round.
    """
    nodes = graph_nodes(snapshot, before)
    layers = staged(layers_of(nodes, staged(links_between(snapshot, before, nodes), "links")), "layers")
    links = links_between(snapshot, after, graph_nodes(snapshot, after), "idacc")
    caller = layers.select(F.col("idkey").alias("idclr"), F.col("layer").alias("from_layer"))
    callee = layers.select(F.col("idkey").alias("idcle"), F.col("layer").alias("to_layer"))
    upward = (links.join(caller, "idclr").join(callee, "idcle").where("to_layer > from_layer")
              .groupBy(F.col("idclr").alias("idkey")).agg(F.sort_array(F.collect_set("idacc")).alias("upward_links")))
    none = F.array().cast("array<bigint>")
    return layers.join(upward, "idkey", "left").select("idkey", "objtyp", "layer",
                                                       F.coalesce("upward_links", none).alias("upward_links"))


def central_objects(snapshot: Snapshot, snap: int = 1, follow: float = 0.85, tolerance: float = 0.001) -> DataFrame:
    """(idkey, objtyp, centrality): how much of the system depends on each object, directly or through others.

    Someone starts at any object and follows one of its links after the other, but
    with a chance of 1 - `follow`, or where no link leads on, starts anew. The
    centrality is how often they are at the object. Parallel links count once.

    Starting anew adds the same to every object, so it's enough to sum up where
    walks from each object lead and to divide by the total. The sums only grow. Once
    every object gains less than in the steps before, by some factor at least, that
    factor bounds what it is still to gain. So does what all objects gain together, which
    shrinks by `follow` in each step. The steps go on until one of the bounds is within half
    of `tolerance` of each object's value.
    """
    nodes = graph_nodes(snapshot, snap)
    links = staged(links_between(snapshot, snap, nodes), "links")
    uses = links.groupBy("idclr").agg(F.count("*").alias("uses"))
    ways = dealt(links.join(uses, "idclr").select(F.col("idclr").alias("idkey"), "idcle",
                                                  (follow / F.col("uses")).alias("share")), "idkey")
    # What each object has received from others, beside the 1 that it starts with, and what of it came last.
    sums, missing = nodes.select("idkey", F.lit(0.0).alias("received"), F.lit(0.0).alias("gain")).limit(0), 1.0
    while missing > tolerance / 2:
        after = sums.select("idkey", "received")
        for _ in range(HOPS):
            passed = F.col("share") * (1 + F.coalesce("received", F.lit(0.0)))
            after = (ways.join(after, "idkey", "left").groupBy(F.col("idcle").alias("idkey"))
                     .agg(F.sum(passed).alias("received")))
        gain = F.col("received") - F.coalesce("before", F.lit(0.0))
        # Below this part of a sum, a gain is a matter of rounding.
        gain = F.when(gain > 1e-12 * F.col("received"), gain).otherwise(0.0)
        earlier = sums.select("idkey", F.col("received").alias("before"), F.col("gain").alias("earlier"))
        sums = staged(after.join(earlier, "idkey", "left").select("idkey", "received", gain.alias("gain"), "earlier"), "sums")
        slower = F.when(F.col("earlier") > 0, F.col("gain") / F.col("earlier")).otherwise(float("inf"))
        factor, most, together = sums.where("gain > 0").agg(
            F.max(slower), F.max(F.col("gain") / (1 + F.col("received"))), F.sum("gain")).first()
        if factor is None:
            break
        missing = together * follow ** HOPS / (1 - follow ** HOPS)
        if factor < 1:
            missing = min(missing, most * factor / (1 - factor))
    ways.unpersist()
    values = staged(nodes.join(sums, "idkey", "left").select("idkey", "objtyp", (1 + F.coalesce("received", F.lit(0.0)))
                                                             .alias("value")), "values")
    whole = values.agg(F.sum("value")).first()[0]
    return values.select("idkey", "objtyp", (F.col("value") / F.lit(whole)).alias("centrality"))


def object_triangles(snapshot: Snapshot, snap: int = 1) -> DataFrame:
    """(type_a, type_b, type_c, triangles): triples of objects that are all linked, by their types in ascending order.

    Every pair points from the object with fewer neighbours to the one with more.
    From there no object has more pairs than the square root of twice their number,
    so an object that nearly all others use doesn't multiply rows.
    """
    nodes = graph_nodes(snapshot, snap)
    pairs = staged(links_between(snapshot, snap, nodes)
                   .select(F.least("idclr", "idcle").alias("a"), F.greatest("idclr", "idcle").alias("b")).distinct(), "pairs")
    degrees = pairs.select("a").union(pairs.select("b")).groupBy(F.col("a").alias("idkey")).agg(F.count("*").alias("degree"))
    # Objects compare by degree, then id.
    ends = staged(nodes.join(degrees, "idkey").select("idkey", F.struct("degree", "idkey", "objtyp").alias("end")), "ends")
    first, second = F.least("a.end", "b.end"), F.greatest("a.end", "b.end")
    pairs = staged(pairs.join(ends.alias("a"), F.col("a") == F.col("a.idkey"))
                   .join(ends.alias("b"), F.col("b") == F.col("b.idkey"))
                   .select(first.alias("low"), second.alias("high")), "pairs")
    corner = pairs.select(F.col("low.idkey").alias("corner"), F.col("low.objtyp").alias("type"), "high")
    # Open triangles are counted before they meet the pairs that close them.
    open_ones = (corner.alias("x").join(corner.alias("y"), "corner").where("x.high < y.high")
                 .groupBy(F.col("x.high").alias("low"), F.col("y.high").alias("high"), F.col("x.type").alias("type"))
                 .agg(F.count("*").alias("n")))
    types = F.array_sort(F.array("type", "low.objtyp", "high.objtyp"))
    return (open_ones.join(pairs, ["low", "high"]).groupBy(types.alias("types")).agg(F.sum("n").alias("triangles"))
            .select(*(F.col("types")[i].alias(f"type_{c}") for i, c in enumerate("abc")), "triangles"))
