"""Jobs on the graph of links: what hangs together, what is central, and what runs against the grain."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from codecensus.operators import communities, link_graph
from codecensus.sources import schemas
from codecensus.sources.model import Snapshot, load_snapshot


def _graph(spark: SparkSession, source: str, snap) -> Snapshot:
    return load_snapshot(spark, source, snap, (*schemas.SCOPE_TABLES, "acc"))


def dependency_cycles(spark: SparkSession, source: str, snap: int = 1) -> DataFrame:
    """Objects that depend on each other in a circle, over all links and within each link kind."""
    return link_graph.dependency_cycles(_graph(spark, source, snap), snap)


def architecture_layers(spark: SparkSession, source: str) -> DataFrame:
    """Each object's layer before the upgrade, and its links after the upgrade that run against the layers."""
    return link_graph.architecture_layers(_graph(spark, source, (0, 1)))


def central_objects(spark: SparkSession, source: str, snap: int = 1) -> DataFrame:
    """All objects with the share of the system that depends on them."""
    return link_graph.central_objects(_graph(spark, source, snap), snap)


def object_triangles(spark: SparkSession, source: str, snap: int = 1) -> DataFrame:
    """Triangles of linked objects by their types, which shows where tight clusters form."""
    return link_graph.object_triangles(_graph(spark, source, snap), snap)


def link_communities(spark: SparkSession, source: str, snap: int = 1) -> DataFrame:
    """Groups of closely linked objects, and whether the project that owns most of a group owns each of its objects."""
    return communities.link_communities(_graph(spark, source, snap), snap)
