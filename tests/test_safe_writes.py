"""Stores opened side by side, difference codes, and failures that no column pruning hides. All rows are made up."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from codecensus.operators import labels
from codecensus.plans import capture
from codecensus.sources.model import SchemaMismatch, load_snapshot
from tests import fixtures


@pytest.fixture
def upgrade(spark, tmp_path):
    return fixtures.write_upgrade(spark, str(tmp_path / "src"))


def objects(spark, *rows):
    return (spark.createDataFrame(list(rows), "type string, object_type int, value bigint")
            .select("*", F.lit("Ty").alias("object_type_str"), F.lit("Java").alias("language")))


def test_label_failures_reach_a_count(spark, upgrade):
    snapshot = load_snapshot(spark, upgrade, 1)
    kinds = spark.createDataFrame([(-5, -5)], "link_type_lo int, link_type_hi int")
    with pytest.raises(PySparkException, match="no label row"):
        labels.label_link_kinds(kinds, snapshot).count()


def test_a_bad_file_added_after_a_first_load_fails_the_next(spark, upgrade):
    load_snapshot(spark, upgrade, 1)
    path = f"{upgrade}/objpro.parquet"
    spark.createDataFrame([(1, 2)], "idobj bigint, idpro bigint").coalesce(1).write.mode("append").parquet(path)
    with pytest.raises(SchemaMismatch, match="objpro"):
        load_snapshot(spark, upgrade, 1)
