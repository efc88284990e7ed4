"""Profiling the raw extracts before any census is taken.

For every extract table and snapshot the report counts:

* 'repeated_row': copies beyond the first of rows identical in every column;
* 'null_<column>': distinct rows where that column is NULL, for every column;
* 'duplicate_id': id values held by more than one distinct row of the snapshot
  (idkey for code_keys and objects, idacc for acc);
* 'dangling_callee' (acc only): distinct rows whose callee has no code_keys row
  in the same snapshot.

Each table is read once and grouped on all its columns (long texts as digests,
which keep NULLs NULL), which both removes repeats and counts them; copies
collapse in each task before the shuffle, so a row repeated a billion times costs
one row per task. The grouped rows are then counted per id, and these counts are
added up. In acc, each row is also counted under its callee, so that a callee of
very many links is looked up once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codecensus.sources import schemas
from codecensus.sources.model import text_digest

# Tables profiled, with the column that identifies a row (None: no id column).
PROFILED = {
    "code_keys": "idkey",
    "objpro": None,
    "objdsc": None,
    "objinf": None,
    "acc": "idacc",
    "objects": "idkey",
}


def _fingerprint(df: DataFrame, table: str) -> DataFrame:
    cols = []
    for field in schemas.EXTRACTS[table].fields:
        if field.dataType.typeName() == "string":
            cols.append(text_digest(field.name).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


def table_profile(raw: DataFrame, table: str, code_keys: DataFrame | None = None) -> DataFrame:
    """(table_name, snap, problem, n) for one raw extract table, problems with n above 0."""
    columns = schemas.EXTRACTS[table].fieldNames()
    rows = _fingerprint(raw, table).groupBy(*columns).agg(F.count(F.lit(1)).alias("copies"))
    own = {"repeated_row": F.col("copies") - 1,
           **{f"null_{c}": F.col(c).isNull().cast("bigint") for c in columns}}
    id_column = PROFILED[table]
    if id_column:
        roles = {"id": id_column}
        if table == "acc" and code_keys is not None:
            roles["callee"] = "idcle"
        rows = rows.select("*", F.inline(F.array(*[F.struct(F.lit(role).alias("role"), F.col(c).alias("key"))
                                                   for role, c in roles.items()])))
        is_id = F.col("role") == "id"
        rows = rows.groupBy("snap", "role", "key").agg(
            F.count(F.lit(1)).alias("n_rows"), *[F.sum(F.when(is_id, n)).alias(name) for name, n in own.items()])
        own = {name: F.col(name) for name in own}
        own["duplicate_id"] = (is_id & F.col("key").isNotNull() & (F.col("n_rows") > 1)).cast("bigint")
        if "callee" in roles:
            known = code_keys.select(F.col("idkey").alias("key"), "snap", F.lit(True).alias("known")).distinct()
            rows = rows.join(known, ["key", "snap"], "left")
            own["dangling_callee"] = F.when((F.col("role") == "callee") & F.col("known").isNull(), F.col("n_rows"))
    counts = rows.groupBy("snap").agg(*[F.sum(n).alias(name) for name, n in own.items()])
    problems = F.inline(F.array(*[F.struct(F.lit(name).alias("problem"), F.col(name).alias("n")) for name in own]))
    return counts.select(F.lit(table).alias("table_name"), "snap", problems).where("n > 0")


def quality_report(tables: dict[str, DataFrame]) -> DataFrame:
    """The profile of every extract table in `tables` (raw, both snapshots)."""
    parts = [table_profile(tables[name], name, tables.get("code_keys")) for name in PROFILED if name in tables]
    return reduce(DataFrame.unionByName, parts)
