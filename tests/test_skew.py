"""Hot keys: one callee holding a third of all links, one object holding a third
of all properties, one link row repeated many times. Results must stay exact
with every join forced to sort-merge and adaptive skew splitting enabled.
All rows are made up."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from codecensus.jobs import censuses
from codecensus.operators import renames
from codecensus.sources.model import load_snapshot
from tests import fixtures

N_OBJECTS = 600
HOT = 7


@pytest.fixture
def skew_conf(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        # Rows this few would otherwise come from one task, whose output cannot be split.
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def _snapshot(rng):
    types = {i: rng.choice([100, 102, 200]) for i in range(1, N_OBJECTS + 1)}
    keys = [(i, t, f"o{i}") for i, t in types.items()]
    members = [(i, 1, 0) for i in types if i % 11]
    links = []
    for n in range(1, 4501):
        callee = HOT if n % 3 == 0 else rng.randint(1, N_OBJECTS + 20)
        links.append((n, rng.randint(1, N_OBJECTS), callee, rng.choice([1, 2]), 0, 0, rng.choice([0, 0, 1, 2])))
    links += [links[5]] * 300
    props = [(HOT if n % 3 == 0 else rng.randint(1, N_OBJECTS), 1, n % 2, f"t{n}") for n in range(3000)]
    return types, members, links, props


def test_hot_callee_and_hot_object_counts_are_exact(spark, skew_conf, tmp_path):
    rng = random.Random(5)
    types, members, links, props = _snapshot(rng)
    tables = {
        "code_keys": ([], [], [(i, t, f"o{i}") for i, t in types.items()]),
        "objpro": ([], [], members), "acc": ([], [], links), "objdsc": ([], [], props),
        "objinf": ([], [], []), "objects": ([], [], []),
        "sys_package_version": ([("BASE_LOCAL", "1")], [], []),
    }
    lookups = dict(fixtures.LOOKUPS, csv_linktype=[(1, 0, "call"), (2, 0, "use")])
    src = fixtures.write_snapshots(spark, str(tmp_path / "skew"), tables, lookups)

    links_of_both_ends = censuses.scoped_links(spark, src)
    links_of_both_ends.collect()
    plan = links_of_both_ends._jdf.queryExecution().executedPlan().toString()
    assert "skew=true" in plan

    scoped = {i for i, _, _ in members}
    expected = Counter()
    for idacc, clr, cle, lo, hi, knd, prop in set(links):
        if prop == 0 and clr in scoped and cle in scoped:
            expected[(types[clr], lo, hi, types[cle])] += 1
    got = {(r["caller_type"], r["link_type_lo"], r["link_type_hi"], r["called_type"]): r["value"]
           for r in censuses.link_census(spark, src).collect()}
    assert got == dict(expected)

    labelled = {(t, s) for t, s, _ in fixtures.LOOKUPS["objdscref"]}
    expected_props = Counter((types[o], t, s) for o, t, s, _ in props if o in scoped and (t, s) in labelled)
    got_props = {(r["object_type"], r["prop_type"], r["prop_sub_type"]): r["value"]
                 for r in censuses.string_property_census(spark, src).collect()}
    assert got_props == dict(expected_props)


def test_links_of_a_hot_callee_pass_by_without_being_sorted(spark, skew_conf, tmp_path):
    callers = range(100, 400)
    old, new = [(i, 102, f"o{i}") for i in callers], [(i + 1000, 102, f"o{i}") for i in callers]
    before, after = ([(i, i, HOT, 1, 0, 0, 0) for i, _, _ in rows] for rows in (old, new))
    tables = {"code_keys": ([(HOT, 100, "log")], old, new),
              "objpro": ([(HOT, 1, 0)], [(i, 1, 0) for i, _, _ in old], [(i, 1, 0) for i, _, _ in new]),
              "acc": ([], before * 2, after), "objdsc": ([], [], []), "objinf": ([], [], [])}
    src = fixtures.write_snapshots(spark, str(tmp_path / "hot"), tables, {})
    traits = renames.object_traits(load_snapshot(spark, src, (0, 1), tables), 0, 1)
    plan = traits._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan
    rows = traits.collect()
    assert Counter((r.snap, r.objtyp, r.idkey) for r in rows) == Counter(
        [(0, 102, i) for i, _, _ in old] + [(1, 102, i) for i, _, _ in new])
    assert len({r.trait for r in rows}) == 1
