"""Edge cases: missing runs, version prefixes, empty snapshots, 32-bit bounds,
NULL values, label problems and interrupted runs. All rows are made up."""

from __future__ import annotations

import copy

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from codecensus.jobs import censuses
from codecensus.plans import capture, checks, reports, runs
from codecensus.sources import schemas
from codecensus.sources.model import load_snapshot
from tests import fixtures


def _tables(**changes):
    tables = copy.deepcopy(fixtures.UPGRADE)
    tables.update(changes)
    return tables


def _write(spark, tmp_path, tables, lookups=fixtures.LOOKUPS):
    return fixtures.write_snapshots(spark, str(tmp_path / "src"), tables, lookups)


def _ledger(spark, rows):
    return spark.createDataFrame(rows, schemas.RUNS_SCHEMA)


def test_version_lookup_by_prefix_and_exactly(spark, tmp_path):
    src = _write(spark, tmp_path, _tables())
    snapshot = load_snapshot(spark, src, 1)
    ledger = _ledger(spark, [(1, "Upgrade to 8.2.1 at 2026-03-02 10:00:00+00"),
                             (2, "Upgrade to 8.2.10 at 2026-03-03 10:00:00+00"),
                             (3, "Upgrade to 9.0 at 2026-03-04 10:00:00+00")])
    assert runs.latest_run(ledger, snapshot, 1).first()["id"] == 2
    assert runs.latest_run(ledger, snapshot, 1, exact_version=True).first()["id"] == 1
    assert runs.latest_run(_ledger(spark, []), snapshot, 1).first()["id"] == 0


def test_next_run_tag_and_id(spark, tmp_path):
    src = _write(spark, tmp_path, _tables())
    clock = F.lit("2026-03-02 10:15:29.6").cast("timestamp")
    row = runs.next_run(_ledger(spark, [(4, "t")]), load_snapshot(spark, src, 0), 0, clock).first()
    assert row["id"] == 5
    assert row["tag"] == "Upgrade to 8.2.1 at 2026-03-02 10:15:30+00"
    first = runs.next_run(_ledger(spark, []), load_snapshot(spark, src, 0), 0, clock).first()
    assert first["id"] == 1


def test_empty_snapshot_has_zero_marks(spark, tmp_path):
    empty = {t: ([], [], []) for t in fixtures.UPGRADE}
    src = _write(spark, tmp_path, empty)
    marks = {r["name"]: r["value"] for r in runs.high_water_marks(load_snapshot(spark, src, 1), 1).collect()}
    assert marks == {"idkey": 0, "idacc": 0}
    assert censuses.retained_census_cutoff(spark, src).first()["cutoff"] is None


def _numeric(spark, tmp_path, before_values, after_values):
    keys = ([(1, 900, "p")], [(5, 100, "A"), (6, 100, "B")], [(5, 100, "A"), (6, 100, "B")])
    member = ([(5, 1, 0), (6, 1, 0)], [], [])
    inf = ([], [(5, 2, 0, v) if i == 0 else (6, 2, 0, v) for i, v in enumerate(before_values)],
           [(5, 2, 0, v) if i == 0 else (6, 2, 0, v) for i, v in enumerate(after_values)])
    tables = _tables(code_keys=keys, objpro=member, objinf=inf, objdsc=([], [], []), acc=([], [], []))
    return _write(spark, tmp_path, tables)


def _total(spark, src, snap, exact=False):
    census = reports.labelled_census(load_snapshot(spark, src, snap), schemas.NUMERIC_PROPERTY, snap=snap,
                                     exact_totals=exact)
    row = census.first()
    return row["value"], row["total"]


def test_sums_at_the_32_bit_bounds_are_kept(spark, tmp_path):
    src = _numeric(spark, tmp_path, [2147483640, 7], [-2147483640, -8])
    assert _total(spark, src, 0) == (2, 2147483647)
    assert _total(spark, src, 1) == (2, -2147483648)


def test_sums_one_beyond_the_bounds_are_zero(spark, tmp_path):
    src = _numeric(spark, tmp_path, [2147483640, 8], [-2147483640, -9])
    assert _total(spark, src, 0) == (2, 0)
    assert _total(spark, src, 1) == (2, 0)
    assert _total(spark, src, 0, exact=True) == (2, 2147483648)
    overflow = censuses.overflow_groups(spark, src, snap=1).collect()
    assert [(r["object_type"], r["raw_total"]) for r in overflow] == [(100, -2147483649)]


def test_null_values_are_counted_but_not_summed(spark, tmp_path):
    src = _numeric(spark, tmp_path, [None, 5], [None, 6])
    assert _total(spark, src, 0) == (2, 5)


def test_differences_beyond_32_bits(spark, tmp_path):
    src = _numeric(spark, tmp_path, [-1000000000, -1000000000], [1000000000, 1000000000])
    rows = reports.family_differences(load_snapshot(spark, src, (0, 1)), schemas.NUMERIC_PROPERTY,
                                      exact_totals=True).where(F.col("type") == "X").collect()
    assert [(r["value"], r["total"]) for r in rows] == [(0, 4000000000)]


def test_link_kind_without_label_row_fails_and_is_reported(spark, tmp_path):
    lookups = dict(fixtures.LOOKUPS, csv_linktype=[(1, 0, "call")])
    src = _write(spark, tmp_path, _tables(), lookups)
    with pytest.raises(PySparkException, match=r"link kind has no label row: \(2,0\)"):
        reports.labelled_census(load_snapshot(spark, src, 1), schemas.LINK).collect()
    problems = {(r["census"], r["problem"]): r["n"]
                for r in checks.census_problems(load_snapshot(spark, src, 1), 1).collect()}
    assert problems[("link", "missing_link_label")] == 1
    assert problems[("dynamic_link", "missing_link_label")] == 3


def test_doubled_type_label_fails_and_is_reported(spark, tmp_path):
    lookups = dict(fixtures.LOOKUPS, objtypstr=fixtures.LOOKUPS["objtypstr"] + [(500, "View 2", "SQL")])
    src = _write(spark, tmp_path, _tables(), lookups)
    with pytest.raises(PySparkException, match="more than one label row"):
        reports.labelled_census(load_snapshot(spark, src, 1), schemas.OBJECT).collect()
    problems = {(r["census"], r["problem"]): r["n"]
                for r in checks.census_problems(load_snapshot(spark, src, 1), 1).collect()}
    assert problems[("object", "duplicate_label")] == 1
    assert problems[("object", "duplicate_key")] == 1


def test_rows_repeated_exactly_count_once(spark, tmp_path):
    base = fixtures.UPGRADE
    doubled = {t: (both + both, before + before, after + after) for t, (both, before, after) in base.items()}
    plain = _write(spark, tmp_path / "plain", _tables())
    twice = _write(spark, tmp_path / "twice", doubled)
    for family in schemas.FAMILIES:
        a = sorted(tuple(r) for r in reports.family_differences(load_snapshot(spark, plain, (0, 1)), family).collect())
        b = sorted(tuple(r) for r in reports.family_differences(load_snapshot(spark, twice, (0, 1)), family).collect())
        assert a == b, family.name


def test_schema_mismatch_fails_the_load(spark, tmp_path):
    src = _write(spark, tmp_path, _tables())
    bad = spark.createDataFrame([(1, 2)], "idobj bigint, idpro bigint")
    bad.write.mode("overwrite").parquet(f"{src}/objpro.parquet")
    from codecensus.sources.model import SchemaMismatch

    with pytest.raises(SchemaMismatch, match="objpro"):
        load_snapshot(spark, src, 1)
