"""Churn, impact, totals modes, interrupted steps and checked dependency tables. All rows are made up."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from codecensus.jobs import differences, history
from codecensus.plans import capture
from tests import fixtures


@pytest.fixture
def upgrade(spark, tmp_path):
    return fixtures.write_upgrade(spark, str(tmp_path / "src"))


def test_churn_explains_every_change_of_a_count(spark, upgrade):
    got = {(r.census, r.object_type or r.caller_type, r.prop_type or r.called_type): (r.gained, r.lost)
           for r in differences.upgrade_churn_report(spark, upgrade).collect()}
    assert got[("object", 102, None)] == (1, 0)
    assert got[("object", 200, None)] == (0, 1)
    # Object 13's only value changed from 2 to 5: the count is the same.
    assert got[("numeric_property", 102, 3)] == (1, 1)
    assert got[("link", 102, 102)] == (2, 0)
    assert ("string_property", 100, 1) not in got


def test_impact_takes_the_shortest_way_through_cycles(spark, tmp_path):
    keys = [(i, 102, f"m{i}") for i in range(1, 9)]
    # 1 is removed; 2 -> 1, 3 -> 2, 4 -> 3, 4 -> 2, 2 -> 4 (a cycle), 5 -> 5, 6 -> 7; 8 is in no project.
    links = [(2, 1), (3, 2), (4, 3), (4, 2), (2, 4), (5, 5), (6, 7), (8, 1)]
    tables = {
        "code_keys": (keys[1:], keys[:1], []), "objpro": ([(i, 1, 0) for i in range(1, 8)], [], []),
        "acc": ([(n, a, b, 1, 0, 0, None) for n, (a, b) in enumerate(links)], [], []),
        "objdsc": ([], [], []), "objinf": ([], [], []), "objects": ([], [], []),
        "sys_package_version": ([("BASE_LOCAL", "1")], [], []),
    }
    src = fixtures.write_snapshots(spark, str(tmp_path / "src"), tables)
    got = {r.idkey: r.hops for r in differences.upgrade_impact(spark, src).collect()}
    assert got == {1: 0, 2: 1, 3: 2, 4: 2}


def test_an_interrupted_step_shows_nothing(spark, upgrade):
    rows = history.interrupted_after_capture(spark, upgrade)
    found = {code: Counter(tuple(r) for r in rows.where(F.col("type") == code).drop("type").collect())
             for code in "BAM"}
    marks = {(r.type, r.name, r.value) for r in rows.where("census = 'mark'").collect()}
    assert marks == {("B", "idkey", 18), ("B", "idacc", 9), ("A", "idkey", 18), ("A", "idacc", 9)}
    assert found["B"] == found["A"] and len(found["M"]) == len(found["B"]) - 2
    assert rows.count() == sum(sum(c.values()) for c in found.values())


def test_a_retained_capture_without_mark_stores_nothing(spark, upgrade):
    rows = history.retained_capture_without_mark(spark, upgrade)
    assert {(r.id, r.type) for r in rows.select("id", "type").distinct().collect()} == {(1, "B"), (2, "A")}
    assert rows.where("census = 'mark'").count() == 4
    expected = sum(len(family["B"]) + len(family["A"]) for family in fixtures.UPGRADE_EXPECTED.values())
    assert rows.where("census <> 'mark'").count() == expected
