"""Physical plan properties: built-in expressions only, no pairwise products,
filters and column pruning at the Parquet scan."""

from __future__ import annotations

import re

import pytest

from codecensus.jobs import censuses, quality
from codecensus.operators.scope import State
from codecensus.plans import capture, checks
from codecensus.sources.model import load_snapshot
from tests.conftest import source

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin",
             "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _scans(plan: str, column: str) -> list[str]:
    return [line for line in plan.splitlines() if "FileScan" in line and f"[{column}#" in line]


def test_capture_plan_is_built_in_only(spark):
    snapshot = load_snapshot(spark, source("sf0.001"), 1)
    plan = _plan(capture.census_rows(snapshot, [State("A", 1), State("M", 1, 1000)], 1))
    for name in FORBIDDEN:
        assert name not in plan, name


def test_cutoff_and_snapshot_reach_the_scan(spark, full_scan_text):
    df = censuses.object_census(spark, source("sf0.001"), snap=1, cutoff=1234)
    plan = df._jdf.queryExecution().sparkPlan().toString()
    keys = _scans(plan, "idkey")
    assert keys and all("LessThanOrEqual(idkey,1234)" in line and "EqualTo(snap,1)" in line for line in keys)
    members = _scans(plan, "idobj")
    assert members and all("LessThanOrEqual(idobj,1234)" in line for line in members)


@pytest.fixture
def full_scan_text(spark):
    """Plan strings with scan metadata (pushed filters, read schema) in full."""
    key = "spark.sql.maxMetadataStringLength"
    before = spark.conf.get(key)
    spark.conf.set(key, "10000")
    yield
    spark.conf.set(key, before)


def test_censuses_read_only_the_columns_they_need(spark, full_scan_text):
    plan = censuses.object_census(spark, source("sf0.001"))._jdf.queryExecution().sparkPlan().toString()
    for line in _scans(plan, "idkey"):
        schema = re.search(r"ReadSchema: (struct<[^>]*>)", line).group(1)
        assert "keynam" not in schema and "extracted_at" not in schema
    links = censuses.link_census(spark, source("sf0.001"))._jdf.queryExecution().sparkPlan().toString()
    for line in _scans(links, "idacc"):
        assert "extracted_at" not in re.search(r"ReadSchema: (struct<[^>]*>)", line).group(1)
        assert "EqualTo(accknd,0)" in line


def test_links_are_read_once_for_both_link_censuses(spark):
    snapshot = load_snapshot(spark, source("sf0.001"), 1)
    for df in (capture.census_rows(snapshot, [State("A", 1), State("M", 1, 1000)], 1), checks.census_problems(snapshot)):
        plan = df._jdf.queryExecution().optimizedPlan().toString()
        assert sum("Relation [" in line and "idacc#" in line for line in plan.splitlines()) == 1


def test_quality_report_reads_each_table_once(spark):
    plan = quality.extract_quality_report(spark, source("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    scans = [line for line in plan.splitlines() if "Relation [" in line]
    assert len(scans) == 7  # six tables, and code_keys once more to look up callees
