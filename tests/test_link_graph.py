"""Results on the link graph equal plain searches over the same objects and links."""

from __future__ import annotations

from collections import defaultdict
from itertools import combinations

import pytest

from codecensus.jobs import structure
from codecensus.operators import link_graph
from codecensus.sources.model import Snapshot
from tests.conftest import duck, rows_of, source

SCALES = ["sf0.001", "odd"]


def plain_graph(src, snap):
    """Scoped objects with their types, and links between them as (id, caller, callee, kind)."""
    con = duck(src)
    con.execute(f"""create temp table node as select distinct idkey, objtyp from code_keys where snap = {snap}
                    and idkey in (select idobj from objpro where snap = {snap})""")
    links = con.sql(f"""select distinct idacc, idclr, idcle, acctyplo, acctyphi from acc where snap = {snap} and accknd = 0
                        and idclr in (select idkey from node) and idcle in (select idkey from node)""").fetchall()
    return dict(con.sql("from node").fetchall()), links


def reachable(links):
    """For each caller, all objects that its links lead to, itself included if it's on a circle."""
    follows = defaultdict(set)
    for a, b in links:
        follows[a].add(b)
    found = {}
    for start in list(follows):
        seen, stack = set(), [start]
        while stack:
            for b in follows[stack.pop()] - seen:
                seen.add(b)
                stack.append(b)
        found[start] = seen
    return found


def plain_circles(links):
    """The circle of each object that is on one with another object."""
    reach = reachable(links)
    circles = {a: frozenset(b for b in seen if a in reach.get(b, ())) for a, seen in reach.items()}
    return {a: circle for a, circle in circles.items() if len(circle) > 1}


@pytest.mark.parametrize("scale", SCALES)
def test_dependency_cycles(spark, scale):
    _, links = plain_graph(source(scale), 1)
    graphs = defaultdict(list)
    for _, a, b, low, high in links:
        graphs[None, None].append((a, b))
        graphs[low, high].append((a, b))
    want = {(*kind, a, min(circle), len(circle)) for kind, ends in graphs.items() for a, circle in plain_circles(ends).items()}
    columns, got = rows_of(structure.dependency_cycles(spark, source(scale)))
    assert columns == ["link_type_lo", "link_type_hi", "idkey", "first_idkey", "size"]
    assert set(got) == want and max(got.values()) == 1 and want


def test_circles_that_touch_stay_apart(spark):
    # Two circles, a bridge between them, a long tail, and a link of an object to itself.
    ends = [(9, 5), (5, 7), (7, 9), (7, 2), (2, 3), (3, 2), (3, 10), *((i, i + 1) for i in range(10, 30)), (30, 30)]
    links = spark.createDataFrame([("x", a, b) for a, b in ends] + [("y", b, a) for a, b in ends + ends],
                                  "graph string, source bigint, target bigint")
    found = {tuple(row) for row in link_graph.strong_components(links).collect()}
    assert found == {(g, node, least) for g in "xy" for node, least in ((5, 5), (7, 5), (9, 5), (2, 2), (3, 2))}
    assert link_graph.strong_components(links.limit(0)).collect() == []


@pytest.mark.parametrize("scale", SCALES)
def test_architecture_layers(spark, scale):
    types, links = plain_graph(source(scale), 0)
    ends = {(a, b) for _, a, b, _, _ in links}
    circles = plain_circles(ends)
    part = {node: min(circles.get(node, {node})) for node in types}
    below = defaultdict(set)
    for a, b in ends:
        if part[a] != part[b]:
            below[part[a]].add(part[b])

    def layer(p):
        if p not in layers:
            layers[p] = max((layer(q) + 1 for q in below[p]), default=0)
        return layers[p]

    layers, upward = {}, defaultdict(set)
    for node in types:
        layer(part[node])
    for link, a, b, _, _ in plain_graph(source(scale), 1)[1]:
        if a in part and b in part and layers[part[b]] > layers[part[a]]:
            upward[a].add(link)
    got = {row[:3]: row[3] for row in map(tuple, structure.architecture_layers(spark, source(scale)).collect())}
    assert got == {(node, kind, layers[part[node]]): sorted(upward[node]) for node, kind in types.items()}


@pytest.mark.parametrize("scale", SCALES)
def test_central_objects(spark, scale):
    types, links = plain_graph(source(scale), 1)
    uses = defaultdict(set)
    for _, a, b, _, _ in links:
        if a != b:
            uses[a].add(b)
    n, value = len(types), dict.fromkeys(types, 1 / len(types))
    for _ in range(200):
        idle = sum(v for node, v in value.items() if not uses[node])
        new = dict.fromkeys(types, 0.15 / n + 0.85 * idle / n)
        for a, targets in uses.items():
            for b in targets:
                new[b] += 0.85 * value[a] / len(targets)
        value = new
    got = structure.central_objects(spark, source(scale)).collect()
    assert {(r.idkey, r.objtyp) for r in got} == set(types.items()) and len(got) == n
    assert all(abs(r.centrality / value[r.idkey] - 1) < 0.001 for r in got)
    assert abs(sum(r.centrality for r in got) - 1) < 1e-9


def test_links_beside_circles_are_dropped_before_any_search(spark):
    # A circle, with objects that only link to it or are only linked from it.
    circle = {(1, 2), (2, 3), (3, 1)}
    ends = [*circle, *((i, 1) for i in range(10, 40)), *((2, i) for i in range(40, 70))]
    links = spark.createDataFrame([("x", a, b) for a, b in ends], "graph string, source bigint, target bigint")
    assert {(r.source, r.target) for r in link_graph.between_others(links).collect()} == circle


def writes_of(monkeypatch, job):
    """The tables that a job writes on its way, by name, and its rows."""
    names = []
    with monkeypatch.context() as patch:
        staged = link_graph.staged
        patch.setattr(link_graph, "staged", lambda rows, name="staged": names.append(name) or staged(rows, name))
        rows = job().collect()
    return names, rows


def test_steps_to_a_centrality_do_not_grow_with_objects_that_change_nothing(spark, monkeypatch):
    def snapshot(objects):
        ids = spark.range(1, objects + 1)
        links = spark.createDataFrame([(1, 2), (2, 1), (3, 1)], "idclr bigint, idcle bigint")
        return Snapshot((1,), code_keys=ids.selectExpr("id as idkey", "1 as snap", "5 as objtyp"),
                        objpro=ids.selectExpr("id as idobj", "1 as snap", "1L as idpro", "0 as prop"),
                        acc=links.selectExpr("*", "1 as snap", "0 as accknd"))

    few, _ = writes_of(monkeypatch, lambda: link_graph.central_objects(snapshot(10), 1))
    many, rows = writes_of(monkeypatch, lambda: link_graph.central_objects(snapshot(200_000), 1))
    assert few == many and len(rows) == 200_000


def test_layers_of_a_chain_take_few_writes(spark, monkeypatch):
    nodes = spark.range(13).selectExpr("id as idkey", "5 as objtyp")
    links = spark.range(12).selectExpr("id + 1 as idclr", "id as idcle")
    names, rows = writes_of(monkeypatch, lambda: link_graph.layers_of(nodes, links))
    assert {r.idkey: r.layer for r in rows} == {i: i for i in range(13)}
    assert names.count("layers") <= 5


@pytest.mark.parametrize("scale", SCALES)
def test_object_triangles(spark, scale):
    types, links = plain_graph(source(scale), 1)
    near = defaultdict(set)
    for _, a, b, _, _ in links:
        if a != b:
            near[a].add(b)
            near[b].add(a)
    want = defaultdict(int)
    for a in near:
        for b, c in combinations([x for x in near[a] if x > a], 2):
            if c in near[b]:
                want[tuple(sorted((types[a], types[b], types[c])))] += 1
    columns, got = rows_of(structure.object_triangles(spark, source(scale)))
    assert columns == ["type_a", "type_b", "type_c", "triangles"]
    assert {row[:3]: row[3] for row in got} == want
