"""Laws of the upgrade differences on small random snapshots (made up by Hypothesis)."""

from __future__ import annotations

import uuid
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from codecensus.plans import reports
from codecensus.sources import schemas
from codecensus.sources.model import load_snapshot
from tests import fixtures

TYPES = [100, 102, 200, 300, 999]


@st.composite
def snapshots(draw):
    ids = list(range(1, 25))
    def state(new_from):
        keys = [(i, draw(st.sampled_from(TYPES)), f"k{i}") for i in ids
                if draw(st.booleans()) or i < new_from]
        members = [(i, 1, draw(st.sampled_from([0, 1]))) for i, _, _ in keys if draw(st.integers(0, 4))]
        members += members[: draw(st.integers(0, 2))]
        links = [(n, draw(st.sampled_from(ids)), draw(st.sampled_from(ids)), draw(st.sampled_from([1, 2])), 0,
                  draw(st.sampled_from([0, 0, 1])), draw(st.sampled_from([0, 0, 1, 2, -1])))
                 for n in range(draw(st.integers(0, 30)))]
        return keys, members, links
    before = state(10)
    after = state(10)
    return before, after


def _write(spark, folder, before, after):
    tables = {
        "code_keys": ([], before[0], after[0]), "objpro": ([], before[1], after[1]),
        "acc": ([], before[2], after[2]), "objdsc": ([], [], []), "objinf": ([], [], []),
        "objects": ([], [], []), "sys_package_version": ([("BASE_LOCAL", "1")], [], []),
    }
    lookups = dict(fixtures.LOOKUPS, csv_linktype=[(1, 0, "call"), (2, 0, "use")])
    return fixtures.write_snapshots(spark, folder, tables, lookups)


def _census(spark, src, family, snap):
    rows = reports.labelled_census(load_snapshot(spark, src, snap), family, snap=snap).collect()
    return Counter({tuple(r[c] for c in family.key): r["value"] for r in rows})


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(snapshots())
def test_before_plus_differences_equals_after(spark, tmp_path_factory, states):
    before, after = states
    src = _write(spark, str(tmp_path_factory.mktemp(f"prop-{uuid.uuid4().hex[:6]}")), before, after)
    snapshot = load_snapshot(spark, src, (0, 1))
    for family in (schemas.OBJECT, schemas.LINK):
        b, a = _census(spark, src, family, 0), _census(spark, src, family, 1)
        diffs = reports.family_differences(snapshot, family, include_removed=True).collect()
        by_type = {code: Counter() for code in "XxNnD"}
        for r in diffs:
            by_type[r["type"]][tuple(r[c] for c in family.key)] += r["value"]
        for key in set(a) | set(b):
            assert b[key] + by_type["X"][key] + by_type["N"][key] + by_type["D"][key] == a[key], key
        assert all(v > 0 for v in by_type["x"].values())
        assert set(by_type["n"]) <= set(by_type["N"])


def test_equal_states_give_no_differences(spark, tmp_path):
    both = fixtures.UPGRADE
    same = {t: (b + before, [], []) for t, (b, before, _) in both.items()}
    src = fixtures.write_snapshots(spark, str(tmp_path / "same"), same)
    snapshot = load_snapshot(spark, src, (0, 1))
    for family in schemas.FAMILIES:
        assert reports.family_differences(snapshot, family, include_removed=True).count() == 0
