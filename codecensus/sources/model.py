"""Reading one snapshot of the code graph extracts.

Each extract table holds both snapshots; a snapshot is the rows with `snap = s`.
Rows identical in every column (the extraction time included) count once; rows
that differ only in their extraction time are distinct rows. Nothing is
deduplicated eagerly: each accessor below removes repeats on exactly the columns
its consumer needs, so column pruning and filter pushdown still reach the
Parquet scan, and long texts are shuffled only as fixed-size digests.

A model may hold several snapshots at once (`snap` stays a column), so that a
comparison of two states reads every extract once rather than once per state.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, fields, replace
from datetime import datetime

import pyarrow as pa
from pyarrow import fs, parquet
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from codecensus.sources import schemas


class SchemaMismatch(ValueError):
    """An input file's columns do not match the fixed schema of its table."""


# Files whose footers one task reads, and how many bad ones of a task an error names.
FOOTERS_PER_TASK = 50
REPORTED = 10


def table_path(source: str, table: str) -> str:
    return f"{source.rstrip('/')}/{table}.parquet"


def check_schemas(tables: dict[str, DataFrame]) -> None:
    """Raise SchemaMismatch unless every file of every table has exactly the table's columns and types.

    One Spark job reads all file footers, on every load, since a file may have
    been replaced. In a store that only Spark can open, Spark merges the schemas
    of a table's files instead; a column that just some of them lack goes
    unnoticed there.
    """
    files = [(name, file) for name, rows in tables.items() for file in rows.inputFiles()]
    if not files:
        return
    spark = next(iter(tables.values())).sparkSession
    if _opens(files[0][1]):
        found = (spark.createDataFrame(files, "name string, file string").coalesce(1 + len(files) // FOOTERS_PER_TASK)
                 .mapInArrow(_footer_problems, "problem string").collect())
        problems = [row["problem"] for row in found]
    else:
        merged = {name: spark.read.option("mergeSchema", True).parquet(*rows.inputFiles()).schema
                  for name, rows in tables.items() if rows.inputFiles()}
        problems = [problem for name, schema in merged.items() if (problem := _column_problems(schema, name))]
    if problems:
        raise SchemaMismatch("\n".join(problems))


def _opens(file: str) -> bool:
    """Whether tasks can open the file without Spark's readers."""
    try:
        fs.FileSystem.from_uri(file)
        return True
    except (pa.ArrowInvalid, OSError, ImportError):
        return False


def _footer_problems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        problems = []
        for name, file in zip(*(column.to_pylist() for column in batch.columns)):
            store, path = fs.FileSystem.from_uri(file)
            if problem := _column_problems(from_arrow_schema(parquet.read_schema(path, filesystem=store)), name):
                problems.append(f"{problem} ({file})")
        yield pa.RecordBatch.from_pydict({"problem": pa.array(problems[:REPORTED], pa.string())})


def _column_problems(schema: StructType, table: str) -> str:
    expected = {f.name: f.dataType for f in schemas.TABLES[table].fields}
    found = {f.name: f.dataType for f in schema.fields}
    # Parquet timestamps may be stored with or without a zone; both read as instants.
    problems = []
    for name, kind in expected.items():
        if name not in found:
            problems.append(f"missing column {name}")
        elif found[name].typeName() != kind.typeName() and not (
                kind.typeName().startswith("timestamp") and found[name].typeName().startswith("timestamp")):
            problems.append(f"column {name} is {found[name].simpleString()}, expected {kind.simpleString()}")
    problems += [f"unexpected column {name}" for name in found if name not in expected]
    return f"{table}: " + "; ".join(problems) if problems else ""


def read_tables(spark: SparkSession, source: str, tables: Iterable[str], validate: bool = True) -> dict[str, DataFrame]:
    """Read input tables whole, with their fixed schemas."""
    frames = {name: spark.read.schema(schemas.TABLES[name]).parquet(table_path(source, name)) for name in tables}
    if validate:
        check_schemas(frames)
    return frames


def read_table(spark: SparkSession, source: str, table: str, validate: bool = True) -> DataFrame:
    """Read one input table whole, with its fixed schema."""
    return read_tables(spark, source, [table], validate)[table]


def text_digest(column: str) -> Column:
    """A 256-bit digest standing in for a text when rows are compared; NULL stays NULL."""
    return F.unhex(F.sha2(F.col(column), 256))


@dataclass(frozen=True)
class Snapshot:
    """The input tables restricted to the snapshots `snaps`, lazily read; None for tables that weren't loaded.

    Extract accessors keep `snap` as a column; lookup tables have none.
    """

    snaps: tuple
    code_keys: DataFrame | None = None
    objpro: DataFrame | None = None
    objdsc: DataFrame | None = None
    objinf: DataFrame | None = None
    acc: DataFrame | None = None
    objects: DataFrame | None = None
    sys_package_version: DataFrame | None = None
    objtypstr: DataFrame | None = None
    objdscref: DataFrame | None = None
    csv_linktype: DataFrame | None = None

    def until(self, moment: datetime) -> Snapshot:
        """The rows extracted up to `moment`; tables that don't say when stay whole."""
        tables = {f.name: getattr(self, f.name) for f in fields(self) if f.name != "snaps"}
        return replace(self, **{name: rows.where(F.col("extracted_at") <= F.lit(moment)) for name, rows in tables.items()
                                if rows is not None and "extracted_at" in rows.columns})

    # -- deduplicated projections used by the operators ---------------------

    def keys(self) -> DataFrame:
        """(idkey, objtyp) once per object. Rows equal in (idkey, snap) are copies,
        so repeats collapse on these two columns without reading the names."""
        return self.code_keys.select("idkey", "snap", "objtyp").distinct()

    def named_keys(self) -> DataFrame:
        """(idkey, objtyp, keynam) once per object."""
        return self.code_keys.select("idkey", "snap", "objtyp", "keynam").distinct()

    def memberships(self) -> DataFrame:
        """(idobj, idpro, prop) as extracted; callers only test existence or take distinct sets."""
        return self.objpro.select("idobj", "snap", "idpro", "prop")

    def string_properties(self) -> DataFrame:
        """(idobj, inftyp, infsubtyp, infval_digest): one row per distinct string-property row.
        The text is compared as a digest, which stands for it."""
        return (self.objdsc
                .select("idobj", "snap", "inftyp", "infsubtyp",
                        text_digest("infval").alias("infval_digest"),
                        "extracted_at")
                .distinct()
                .drop("extracted_at"))

    def numeric_properties(self) -> DataFrame:
        """(idobj, inftyp, infsubtyp, infval): one row per distinct numeric-property row."""
        return (self.objinf.select("idobj", "snap", "inftyp", "infsubtyp", "infval", "extracted_at")
                .distinct().drop("extracted_at"))

    def links(self, where: Column | None = None) -> DataFrame:
        """(idacc, idclr, idcle, acctyplo, acctyphi, accknd, prop) once per link.
        Rows equal in (idacc, snap) are copies. `where` is applied before the
        deduplication so that it reaches the scan."""
        acc = self.acc if where is None else self.acc.where(where)
        return acc.select("idacc", "snap", "idclr", "idcle", "acctyplo", "acctyphi", "accknd",
                          "prop").distinct()

    def signatures(self) -> DataFrame:
        """(idkey, objtyp, idshortnam) once per object."""
        return self.objects.select("idkey", "snap", "objtyp", "idshortnam").distinct()

    def base_version(self) -> DataFrame:
        """(package_name, version) rows of this snapshot, once each."""
        return self.sys_package_version.select("snap", "package_name", "version").distinct()

    # -- whole tables, as the censuses see them ---------------------------

    def tables(self) -> dict[str, DataFrame]:
        """Every table of a single snapshot, repeats taken once and bookkeeping columns dropped."""
        out = {}
        for name in schemas.INPUTS:
            df = getattr(self, name).distinct()
            keep = [c for c in df.columns if c not in schemas.BOOKKEEPING]
            out[name] = df.select(*keep)
        return out


def load_snapshot(spark: SparkSession, source: str, snap, tables: Iterable[str] = schemas.INPUTS,
                  validate: bool = True) -> Snapshot:
    """Read snapshot `snap` (an int, or a tuple of them) of `tables` under `source`, all ten by default.

    `source` holds one `<table>.parquet` per table. With `validate`, a file whose
    columns differ from the fixed schema fails the load; only `tables` are checked.
    """
    snaps = tuple(sorted(set(snap))) if isinstance(snap, (tuple, list, set)) else (int(snap),)
    where = (F.col("snap") == F.lit(snaps[0])) if len(snaps) == 1 else F.col("snap").isin(*snaps)
    return Snapshot(snaps=snaps, **{name: rows.where(where) if name in schemas.EXTRACTS else rows.distinct()
                                    for name, rows in read_tables(spark, source, tables, validate).items()})


def snapshot_row_counts(snapshot: Snapshot) -> DataFrame:
    """(table_name, rows): rows of each table of the snapshot once repeats are taken once."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
             for name, df in snapshot.tables().items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
