"""Replacing stored content keeps every earlier version and shows only the newest
committed one. All rows are made up."""

from __future__ import annotations

import os

import pytest

from codecensus.plans import capture
from codecensus.sources.finished import finish, new_version, newest, stored


def _versions(folder):
    return sorted(d for d in os.listdir(folder) if d.startswith("version="))


def test_versions_sort_in_writing_order():
    names = [new_version() for _ in range(50)]
    assert names == sorted(names) and len(set(names)) == 50


def _append(spark, root, value, done=True):
    """Append a row to table t under a new version, and finish that unless the step dies before."""
    version = new_version()
    spark.createDataFrame([(value, version)], "a int, version bigint").write.mode("append") \
        .partitionBy("version").parquet(f"{root}/t")
    if done:
        finish(spark, root, [("t", None, None, version)])


def _current(spark, root):
    rows = stored(spark, f"{root}/t", "a int, version bigint")
    return [r.a for r in rows.join(newest(spark, root, "t"), "version").collect()]


def test_a_second_write_adds_a_version_and_hides_the_first(spark, tmp_path):
    assert _current(spark, str(tmp_path)) == []
    _append(spark, str(tmp_path), 1)
    assert _current(spark, str(tmp_path)) == [1]
    _append(spark, str(tmp_path), 2)
    assert len(_versions(tmp_path / "t")) == 2
    assert _current(spark, str(tmp_path)) == [2]


def test_an_unfinished_write_stays_invisible(spark, tmp_path):
    _append(spark, str(tmp_path), 1)
    # A write that never got to its end, as after a crash mid-job.
    _append(spark, str(tmp_path), 9, done=False)
    assert _current(spark, str(tmp_path)) == [1]


def _object_rows(spark, code, n):
    return spark.createDataFrame([(code, 7, n)], "type string, object_type int, value bigint")
