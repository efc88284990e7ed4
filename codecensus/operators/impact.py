"""What an upgrade may have broken: objects that depend on a removed or retyped one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codecensus.operators.scope import State, stored_scope
from codecensus.session import scratch_path, staged
from codecensus.sources.model import Snapshot


def upgrade_impact(snapshot: Snapshot, before: int = 0, after: int = 1) -> DataFrame:
    """(idkey, objtyp, hops): scoped objects of `before` from which links lead to a changed one.

    An object is changed if `after` lacks its id or gives it another type. `hops`
    is the fewest links to such an object, 0 for itself. Callers are found one
    distance at a time: each step joins the links with the objects reached last
    and keeps callers not seen yet, so cycles end, and the number of steps is the
    largest distance. Every step is written to the shared folder.
    """
    spark = snapshot.code_keys.sparkSession
    nodes = stored_scope(snapshot, [State("S", before)]).select("idkey", "objtyp")
    links = (snapshot.acc.where((F.col("snap") == before) & (F.col("accknd") == 0) & (F.col("idclr") != F.col("idcle")))
             .select("idclr", "idcle").distinct())
    for end in ("idclr", "idcle"):
        links = links.join(nodes.select(F.col("idkey").alias(end)), end, "left_semi")
    links = staged(links, "links")

    folder = scratch_path(spark, "impact")
    unchanged = snapshot.code_keys.where(F.col("snap") == after).select("idkey", "objtyp")
    found, hops = nodes.join(unchanged, ["idkey", "objtyp"], "left_anti").select("idkey"), 0
    while True:
        found.write.parquet(f"{folder}/hops={hops}")
        reached = spark.read.schema("idkey bigint, hops int").parquet(folder)
        last = spark.read.schema("idkey bigint").parquet(f"{folder}/hops={hops}")
        if last.isEmpty():
            return nodes.join(reached, "idkey").select("idkey", "objtyp", "hops")
        found = (links.join(last.withColumnRenamed("idkey", "idcle"), "idcle", "left_semi")
                 .select(F.col("idclr").alias("idkey")).distinct().join(reached, "idkey", "left_anti"))
        hops += 1
