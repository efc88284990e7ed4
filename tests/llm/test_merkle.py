"""The dataset manifest equals a plain tree built in memory."""

from __future__ import annotations

import hashlib
from collections import defaultdict

from pyspark.sql import functions as F

from codecensus.llm import merkle


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(*fields):
    return digest(*("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields))


def plain_tree(nodes):
    """The top digest, and for each node the digests beside its path as (left, right) pairs."""
    paths, owners = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        for start in range(0, len(nodes), 3):
            run = nodes[start:start + 3]
            for i, below in enumerate(owners[start:start + 3]):
                for n in below:
                    paths[n].append(("".join(run[:i]), "".join(run[i + 1:])))
        owners = [sum(owners[s:s + 3], []) for s in range(0, len(nodes), 3)]
        nodes = [digest(*nodes[s:s + 3]) for s in range(0, len(nodes), 3)]
    return nodes[0] if nodes else None, paths


def plain_manifest(rows):
    """Rows are (group, key, leaf, candidate)."""
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda r: (r[0] is not None, (r[0] or "").encode(), r[1] is not None, r[1] or 0, r[2])):
        groups[row[0]].append(row)
    trees = [plain_tree([r[2] for r in members]) for members in groups.values()]
    root, above = plain_tree([top for top, _ in trees])
    for members, (subroot, paths), path in zip(groups.values(), trees, above):
        for (_, key, own, candidate), below in zip(members, paths):
            folded = candidate
            for left, right in below + path:
                folded = digest(left, folded, right)
            yield key, own, subroot, root, ",".join(map(":".join, below + path)), folded


def check(spark, rows):
    df = spark.createDataFrame(rows, "g string, k bigint, text string, copy string, tree string, digest string, path string")
    made = merkle.dataset_manifest(df, F.col("g"), F.col("k"), merkle.row_digest([F.col("k"), F.col("text")]),
                                   merkle.row_digest([F.col("k"), F.col("copy")]))
    assert made.columns == ["key", "leaf", "subroot", "root", "proof", "folded_root"]
    want = plain_manifest([(r[0], r[1], leaf(r[1], r[2]), leaf(r[1], r[3])) for r in rows])
    got = sorted(map(tuple, made.collect()), key=str)
    assert got == sorted(want, key=str)
    return made


def made_up(group, keys, changed=()):
    return [(group, k, f"text {k}\né", "other" if k in changed else f"text {k}\né", "t", "d", "p") for k in keys]


def test_every_size_of_a_group(spark):
    check(spark, [row for size in range(1, 12) for row in made_up(f"g{size}", range(size), changed=(0, 4))])


def test_a_group_of_several_blocks(spark):
    rows = made_up("hot", range(merkle.BLOCK * 3 + 1), changed=(5, merkle.BLOCK, merkle.BLOCK * 3)) + made_up("b", [7])
    found = check(spark, rows)
    assert found.where("folded_root <> root").count() == 3


def test_nulls_repeats_and_empty_texts(spark):
    rows = made_up(None, [3, 1]) + made_up("", [2]) + made_up("é", [4, 4]) + [
        (None, None, None, None, None, None, None), ("", 9, None, "", None, None, None), ("x", 8, "", "", None, None, None),
        ("x", 10, "long " * 100_000, "long", None, None, None)]
    check(spark, rows)


def test_one_row_and_no_rows(spark):
    check(spark, made_up("only", [1]))
    check(spark, [])


def test_more_groups_than_a_block_holds(spark):
    check(spark, [row for k in range(merkle.BLOCK + 2) for row in made_up(f"g{k}", [k], changed=(3,))])
