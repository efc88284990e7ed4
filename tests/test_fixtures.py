"""Golden results on small hand-built snapshots: one full before/after run and
the project-dependency case."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F
from codecensus.plans import capture, reports
from codecensus.sources import schemas
from codecensus.sources.model import load_snapshot
from tests import fixtures


@pytest.fixture(scope="module")
def upgrade(spark, tmp_path_factory):
    return fixtures.write_upgrade(spark, str(tmp_path_factory.mktemp("upgrade")))


def _measures(family, rows):
    cols = list(family.key) + list(family.measures)
    return Counter(tuple(r[c] for c in cols) for r in rows)


def _expected(family, code):
    return Counter(fixtures.UPGRADE_EXPECTED[family.name][code])


@pytest.mark.parametrize("family", schemas.FAMILIES[:4], ids=lambda f: f.name)
def test_in_memory_differences_match_stored_ones(spark, upgrade, family):
    rows = reports.family_differences(load_snapshot(spark, upgrade, (0, 1)), family).collect()
    for code in "XxNnD":
        got = _measures(family, [r for r in rows if r["type"] == code])
        assert got == _expected(family, code), (family.name, code)


def test_exact_totals_keep_the_sum(spark, upgrade):
    census = reports.labelled_census(load_snapshot(spark, upgrade, 0), schemas.NUMERIC_PROPERTY, snap=0,
                                     exact_totals=True)
    row = census.where((F.col("object_type") == 100) & (F.col("prop_type") == 5)).first()
    assert row["total"] == 2147483648


def test_removed_links_option(spark, upgrade):
    rows = reports.family_differences(load_snapshot(spark, upgrade, (0, 1)), schemas.LINK,
                                      include_removed=True).where(F.col("type") == "D").collect()
    assert _measures(schemas.LINK, rows) == Counter([(102, 2, 0, 200, -1), (300, 1, 0, 102, -1)])


def test_dynamic_link_differences_option(spark, upgrade):
    rows = reports.family_differences(load_snapshot(spark, upgrade, (0, 1)), schemas.DYNAMIC_LINK).collect()
    assert _measures(schemas.DYNAMIC_LINK, rows) == Counter([(102, 2, 0, 200, "E", 1)] * 2)
    assert sorted(r["type"] for r in rows) == ["X", "x"]


@pytest.fixture(scope="module")
def signatures(spark, tmp_path_factory):
    return fixtures.write_signatures(spark, str(tmp_path_factory.mktemp("signatures")))


def _tokens(df):
    out = {}
    for r in df.collect():
        out.setdefault(r["idkey"], []).append(r["arg"])
    return {k: sorted(v) for k, v in out.items()}
