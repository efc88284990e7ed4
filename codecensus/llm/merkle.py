"""A hash tree over a dataset that shows, row by row, whether anything has changed.

Each row is a leaf: the SHA-256 of its fields. Leaves of one group, in order of
their key, are hashed three at a time into parents, those again, and so on up to
the group's subroot; the subroots, in order of the group's name, are hashed
likewise up to the root. Whoever holds the root can check a row with nothing but
the digests beside its path.

Trees are built in blocks of 2187 neighbouring nodes, whatever group they belong
to, so a group that holds most rows is spread over as many tasks as any others.
Parents keep a copy of their hash state from before each child. To see where a
changed leaf leads, folding goes on from that copy with the new digest and the
children to its right, and never hashes those to its left again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from codecensus.session import staged

ARITY = 3
# Levels that one task builds at once.
LEVELS = 7
BLOCK = ARITY ** LEVELS


def row_digest(columns: Iterable[Column]) -> Column:
    """SHA-256 of the columns' text forms, each with its length, so that no two rows share an input."""
    fields = [F.coalesce(F.concat(F.octet_length(c.cast("string")), F.lit(":"), c.cast("string")), F.lit("-"))
              for c in columns]
    return F.sha2(F.concat(*fields), 256)


def numbered(rows: DataFrame, name: str) -> DataFrame:
    """`rows` with `place`, their position within their tree by key, and `size`, the tree's number of rows.

    Rows are sorted by ranges over all tasks and counted by task, so no task meets a whole tree.
    """
    order = ["tree", "key", "digest"]
    ordered = staged(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                     .withColumn("row", F.monotonically_increasing_id()), name)
    # The upper bits of the id number the task that wrote the row.
    ordered = ordered.withColumn("part", F.shiftright("row", 33))
    runs = ordered.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count("*").alias("rows"))
    tree = Window.partitionBy("tree")
    earlier = F.sum("rows").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    runs = runs.select("tree", "part", (F.coalesce(earlier, F.lit(0)) - F.col("first")).alias("shift"),
                       F.sum("rows").over(tree).alias("size"))
    return (ordered.join(runs, ["tree", "part"])
            .select(*rows.columns, (F.col("row") + F.col("shift")).alias("place"), "size"))


class BlockTree:
    """The part of a tree above a block of neighbouring nodes.

    `whole` means that the block holds the entire tree, which then ends at its
    only top node; otherwise it has LEVELS levels, even if the last block is small.
    """

    def __init__(self, digests: list[str], whole: bool):
        self.levels, self.states = [[d.encode() for d in digests]], []
        while len(self.levels[-1]) > 1 if whole else len(self.states) < LEVELS:
            children, before, parents = self.levels[-1], [], []
            for start in range(0, len(children), ARITY):
                state = hashlib.sha256()
                for child in children[start:start + ARITY]:
                    before.append(state.copy())
                    state.update(child)
                parents.append(state.hexdigest().encode())
            self.states.append(before)
            self.levels.append(parents)

    @property
    def top(self) -> str:
        return self.levels[-1][0].decode()

    def paths(self, above: str) -> list[str]:
        """For each node the digests beside its path, `left:right` a level, up to the root."""
        steps = [above]
        for children in reversed(self.levels[:-1]):
            text = [child.decode() for child in children]
            found = []
            for i in range(len(text)):
                start = i - i % ARITY
                step = "".join(text[start:i]) + ":" + "".join(text[i + 1:start + ARITY])
                found.append(f"{step},{steps[i // ARITY]}" if steps[i // ARITY] else step)
            steps = found
        return steps

    def fold(self, node: int, digest: str) -> str:
        """The top digest if `node` had another digest."""
        new = digest.encode()
        for children, before in zip(self.levels, self.states):
            state = before[node].copy()
            state.update(new)
            state.update(b"".join(children[node + 1:node - node % ARITY + ARITY]))
            new = state.hexdigest().encode()
            node //= ARITY
        return new.decode()


def resumable(path: str) -> list:
    """The hash states of a path's parents before the slot of the path, with what is hashed after it."""
    steps = [step.split(":") for step in path.split(",")] if path else []
    return [(hashlib.sha256(left.encode()), right.encode()) for left, right in steps]


def resume(steps: list, digest: str) -> str:
    for before, right in steps:
        state = before.copy()
        state.update(digest.encode() + right)
        digest = state.hexdigest()
    return digest


def block_tree(nodes: pa.Table) -> tuple[pa.Table, BlockTree]:
    nodes = nodes.sort_by("place")
    return nodes, BlockTree(nodes["digest"].to_pylist(), nodes["size"][0].as_py() <= BLOCK)


def parents_of(nodes: DataFrame) -> DataFrame:
    """The top node of every block, numbered within its tree."""
    def top(nodes: pa.Table) -> pa.Table:
        nodes, tree = block_tree(nodes)
        place, size = nodes["place"][0].as_py(), nodes["size"][0].as_py()
        return pa.table({"tree": nodes["tree"][:1], "place": [place // BLOCK], "size": [-(-size // BLOCK)],
                         "digest": [tree.top]})

    return (nodes.select("tree", "place", "size", "digest").groupBy("tree", F.expr(f"place div {BLOCK}"))
            .applyInArrow(top, "tree string, place bigint, size bigint, digest string"))


def with_paths(nodes: DataFrame, above: DataFrame) -> DataFrame:
    """Every node with its path to the root, its tree's top digest, and the root that `candidate` leads to.

    `above` has the same for the nodes that `parents_of` made of them.
    """
    key = nodes.schema["key"].dataType.simpleString()

    def describe(nodes: pa.Table, above: pa.Table) -> pa.Table:
        nodes, tree = block_tree(nodes)
        path, top = above["path"][0].as_py(), above["top"][0].as_py()
        steps = resumable(path)
        folded = [resume(steps, tree.fold(i, new)) if new else None
                  for i, new in enumerate(nodes["candidate"].to_pylist())]
        return pa.table({"tree": nodes["tree"], "place": nodes["place"], "key": nodes["key"], "digest": nodes["digest"],
                         "path": tree.paths(path), "top": [top] * len(nodes), "folded": pa.array(folded, pa.string())})

    return (nodes.groupBy("tree", F.expr(f"place div {BLOCK}")).cogroup(above.groupBy("tree", "place"))
            .applyInArrow(describe, f"tree string, place bigint, key {key}, digest string, path string, top string, "
                                    "folded string"))


def grown(leaves: DataFrame) -> list[DataFrame]:
    """The leaves, the tops of their blocks, the tops of those, and so on, until each tree has one node."""
    tiers, largest = [leaves], leaves.agg(F.max("size")).first()[0] or 0
    while largest > 1 or len(tiers) == 1:
        tiers.append(staged(parents_of(tiers[-1]), "tops"))
        largest = -(-largest // BLOCK)
    return tiers


def described(tiers: list[DataFrame], tops: DataFrame) -> DataFrame:
    """Paths of the first tier's nodes, given those of the last tier's."""
    for nodes in reversed(tiers[:-1]):
        if "key" not in nodes.columns:
            nodes = nodes.withColumn("key", F.lit(None).cast("string")).withColumn("candidate", F.lit(None).cast("string"))
        tops = with_paths(nodes, tops)
    return tops


def dataset_manifest(rows: DataFrame, group: Column, key: Column, leaf: Column, candidate: Column) -> DataFrame:
    """(key, leaf, subroot, root, proof, folded_root) of every row.

    `leaf` is the row's digest. `candidate` is a digest to check against the
    manifest, such as that of the row as another copy of the dataset has it:
    `folded_root` is the root that it leads to with the other rows as they are,
    and equals `root` only if the row is the same. `proof` lists the digests
    beside the row's path, `left:right` for each level, from the leaf up.

    A null group is a group of its own and comes first. Null keys come first in
    their group, and rows of equal key are ordered by digest; repeated rows are
    leaves of their own. The last parent of a level may have one child or two, and
    a group of one row has its leaf as subroot. Without rows the result is empty.
    """
    # A mark before the name keeps a null group apart from an empty name, and first.
    tree = F.coalesce(F.concat(F.lit("="), group.cast("string")), F.lit(""))
    leaves = staged(rows.select(tree.alias("tree"), key.alias("key"), leaf.alias("digest"),
                                candidate.alias("candidate")), "leaves")
    groups = grown(numbered(leaves, "leaves"))
    names = groups[-1].select(F.lit("").alias("tree"), F.col("tree").alias("key"), "digest",
                              F.lit(None).cast("string").alias("candidate"))
    whole = grown(numbered(names, "groups"))
    root = whole[-1].first()
    root = F.lit(root and root["digest"]).cast("string")
    subroots = described(whole, whole[-1].select("tree", "place", F.lit("").alias("path"), F.col("digest").alias("top")))
    subroots = subroots.select(F.col("key").alias("tree"), F.lit(0).cast("bigint").alias("place"), "path",
                               F.col("digest").alias("top"))
    return described(groups, subroots).select(
        "key", F.col("digest").alias("leaf"), F.col("top").alias("subroot"), root.alias("root"),
        F.col("path").alias("proof"), F.col("folded").alias("folded_root"))
