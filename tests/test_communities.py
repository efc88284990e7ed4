"""Communities of linked objects, on small made-up graphs and on the extracts."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import combinations

import pytest

from codecensus.jobs import structure
from codecensus.operators import communities as module
from codecensus.operators.communities import communities
from tests.conftest import source
from tests.test_link_graph import plain_graph


def test_dense_groups_with_few_links_between(spark):
    groups = [range(start, start + 8) for start in (1, 11, 21)]
    ends = [pair for group in groups for pair in combinations(group, 2)] + [(1, 11), (12, 21)]
    pairs = spark.createDataFrame([(a, b, 1) for x, y in ends for a, b in ((x, y), (y, x))],
                                  "node bigint, other bigint, weight bigint")
    found, score = communities(pairs)
    members = defaultdict(set)
    for node, community in found.collect():
        members[community].add(node)
    assert sorted(map(sorted, members.values())) == [list(group) for group in groups]
    assert 0.6 < score < 0.67
    assert communities(pairs.limit(0))[0].collect() == []


def test_steps_write_objects_but_no_links(spark, monkeypatch):
    # A star of 40 objects: each table that a step writes has a row for each object at most.
    written, staged = [], module.staged
    monkeypatch.setattr(module, "staged", lambda rows, name="staged": written.append(staged(rows, name)) or written[-1])
    pairs = spark.createDataFrame([(a, b, 1) for i in range(1, 40) for a, b in ((0, i), (i, 0))],
                                  "node bigint, other bigint, weight bigint")
    communities(pairs)
    assert max(table.count() for table in written) == 40


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_communities_of_an_extract(spark, scale):
    types, links = plain_graph(source(scale), 1)
    rows = structure.link_communities(spark, source(scale)).collect()
    place = {r["idkey"]: r["community"] for r in rows}
    assert len(rows) == len(place) and place.keys() == types.keys()
    assert Counter(place.values()) == {r["community"]: r["size"] for r in rows}
    # The modularity by its definition, over links counted once for each direction.
    ends = {(a, b) for _, a, b, *_ in links if a != b}
    degree = Counter(node for pair in ends for node in pair)
    total = Counter()
    for node, n in degree.items():
        total[place[node]] += n
    inside = sum(place[a] == place[b] for a, b in ends) / len(ends)
    want = inside - sum((n / (2 * len(ends))) ** 2 for n in total.values())
    assert rows[0]["modularity"] == pytest.approx(want) and want > 0.1
    assert all(0 <= r["share"] <= 1 and (r["share"] > 0) >= r["at_home"] for r in rows)
