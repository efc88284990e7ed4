"""How streams keep their state."""

from __future__ import annotations

import os

from codecensus.streaming import unassigned


def test_only_reported_objects_are_kept_for_comparison(spark, tmp_path):
    # Objects 1 to 8, each extracted twice, of which the even ones are in a project; object 9 ends their day.
    rows = spark.sql("""select explode(sequence(1L, 9L)) as id union all select explode(sequence(1L, 8L))""").selectExpr(
        "id", "1 as snap", "timestamp'2024-01-01 00:00:00' + make_interval(0, 0, 0, int(id div 9) * 3) as extracted_at")
    rows.selectExpr("id as idkey", "5 as objtyp", "'x' as keynam", "snap", "extracted_at").write.parquet(f"{tmp_path}/in/code_keys")
    rows.where("id % 2 = 0 or id = 9").selectExpr("id as idobj", "1L as idpro", "0 as prop", "snap", "extracted_at").write.parquet(
        f"{tmp_path}/in/objpro")
    out = f"{tmp_path}/out"
    unassigned.start_unassigned_objects(spark, f"{tmp_path}/in", out).awaitTermination()
    assert sorted(row.idkey for row in spark.read.parquet(f"{out}/rows").collect()) == [1, 3, 5, 7]
    # The join, and the comparison of what it reports: nothing else has state.
    assert len([name for name in os.listdir(f"{out}/_checkpoint/state") if name.isdigit()]) == 2
