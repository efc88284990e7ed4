"""Small extract tables built by the tests, with hand-derived expected results.

All names, codes and versions below are made up for the tests.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import SparkSession

from codecensus.sources import schemas

T0 = datetime(2026, 3, 2, 10, 0, 0, tzinfo=timezone.utc)
T1 = datetime(2026, 3, 16, 10, 0, 0, tzinfo=timezone.utc)

LOOKUPS = {
    "objtypstr": [(100, "Class", "Java"), (102, "Method", "Java"), (200, "Table", "SQL"),
                  (300, "Page", "HTML"), (400, "Script", "JS"), (500, "View", "SQL")],
    "objdscref": [(1, 0, "Comment"), (2, 0, "Lines"), (3, 0, "Skipped A"), (3, 1, "Depth"),
                  (4, 0, "Skipped B"), (5, 0, "Checksum")],
    "csv_linktype": [(1, 0, "call"), (2, 0, None)],
}

# (rows in both snapshots, before only, after only); tuples without snap/extracted_at.
UPGRADE = {
    "code_keys": (
        [(1, 900, "app"), (2, 900, "lib"), (10, 100, "Order"), (11, 100, "Money"), (12, 102, "pay"),
         (13, 102, "ship"), (14, 200, "ORDERS"), (17, 100, "Orphan"), (18, 999, "Mystery")],
        [(15, 300, "index"), (16, 200, "SALES")],
        [(16, 500, "SALES"), (19, 102, "refund"), (20, 400, "main")]),
    "objpro": (
        [(10, 1, 0), (11, 2, 0), (11, 1, 1), (12, 1, 0), (13, 1, 0), (14, 2, 1), (16, 2, 0), (18, 1, 0)],
        [(15, 1, 0)], [(19, 1, 0), (20, 1, 0)]),
    # Object 10 has the same property kind twice, with different texts.
    "objdsc": (
        [(10, 1, 0, "first"), (10, 1, 0, "second"), (12, 1, 0, "x"), (12, 9, 9, "x"), (16, 1, 0, "x"),
         (17, 1, 0, "x")],
        [(15, 1, 0, "x")], [(19, 1, 0, "x"), (20, 1, 0, "x")]),
    "objinf": (
        [(10, 5, 0, 2147483647), (11, 5, 0, 1), (12, 3, 0, 7), (12, 4, 0, 7), (12, 2, 0, 10), (16, 2, 0, 4)],
        [(13, 3, 1, 2), (15, 2, 0, 30)], [(13, 3, 1, 5), (19, 2, 0, 6), (20, 2, 0, 8)]),
    "acc": (
        [(1, 12, 13, 1, 0, 0, 0), (2, 12, 16, 2, 0, 0, 0), (3, 12, 17, 1, 0, 0, 0), (4, 12, 13, 1, 0, 1, 0),
         (5, 13, 14, 2, 0, 0, 1), (6, 13, 14, 2, 0, 0, 2), (7, 13, 14, 2, 0, 0, 3), (8, 13, 14, 2, 0, 0, -1)],
        [(9, 15, 12, 1, 0, 0, 0)],
        [(10, 13, 12, 1, 0, 0, 0), (11, 19, 12, 1, 0, 0, 0), (12, 20, 12, 1, 0, 0, 0), (13, 19, 14, 2, 0, 0, 2)]),
    "objects": ([], [], []),
    "sys_package_version": ([("BASE_LOCAL", "8.2.1"), ("OTHER", "1.0")], [], []),
}

# Expected history rows: key columns then measures, per family and type code.
UPGRADE_EXPECTED = {
    "object": {
        "B": [(100, 2), (102, 2), (200, 2), (300, 1)],
        "A": [(100, 2), (102, 3), (200, 1), (400, 1), (500, 1)],
        "M": [(100, 2), (102, 2), (200, 1), (500, 1)],
        "X": [(102, 1), (200, -1)], "x": [(102, 1)], "N": [(400, 1), (500, 1)], "n": [(500, 1)],
        "D": [(300, -1)],
    },
    "string_property": {
        "B": [(100, 1, 0, 2), (102, 1, 0, 1), (200, 1, 0, 1), (300, 1, 0, 1)],
        "A": [(100, 1, 0, 2), (102, 1, 0, 2), (400, 1, 0, 1), (500, 1, 0, 1)],
        "M": [(100, 1, 0, 2), (102, 1, 0, 1), (500, 1, 0, 1)],
        "X": [(102, 1, 0, 1)], "x": [(102, 1, 0, 1)], "N": [(400, 1, 0, 1), (500, 1, 0, 1)],
        "n": [(500, 1, 0, 1)], "D": [(200, 1, 0, -1), (300, 1, 0, -1)],
    },
    "numeric_property": {
        "B": [(100, 5, 0, 2, 0), (102, 2, 0, 1, 10), (102, 3, 1, 1, 2), (200, 2, 0, 1, 4), (300, 2, 0, 1, 30)],
        "A": [(100, 5, 0, 2, 0), (102, 2, 0, 2, 16), (102, 3, 1, 1, 5), (400, 2, 0, 1, 8), (500, 2, 0, 1, 4)],
        "M": [(100, 5, 0, 2, 0), (102, 2, 0, 1, 10), (102, 3, 1, 1, 5), (500, 2, 0, 1, 4)],
        "X": [(102, 2, 0, 1, 6), (102, 3, 1, 0, 3)], "x": [(102, 2, 0, 1, 6)],
        "N": [(400, 2, 0, 1, 8), (500, 2, 0, 1, 4)], "n": [(500, 2, 0, 1, 4)],
        "D": [(200, 2, 0, -1, -4), (300, 2, 0, -1, -30)],
    },
    "link": {
        "B": [(102, 1, 0, 102, 1), (102, 2, 0, 200, 1), (300, 1, 0, 102, 1)],
        "A": [(102, 1, 0, 102, 3), (102, 2, 0, 500, 1), (400, 1, 0, 102, 1)],
        "M": [(102, 1, 0, 102, 2), (102, 2, 0, 500, 1)],
        "X": [(102, 1, 0, 102, 2)], "x": [(102, 1, 0, 102, 1)],
        "N": [(102, 2, 0, 500, 1), (400, 1, 0, 102, 1)], "n": [(102, 2, 0, 500, 1)], "D": [],
    },
    "dynamic_link": {
        "B": [(102, 2, 0, 200, "I", 1), (102, 2, 0, 200, "E", 1), (102, 2, 0, 200, "E", 1)],
        "A": [(102, 2, 0, 200, "I", 1), (102, 2, 0, 200, "E", 2), (102, 2, 0, 200, "E", 1)],
        "M": [(102, 2, 0, 200, "I", 1), (102, 2, 0, 200, "E", 1), (102, 2, 0, 200, "E", 1)],
        "X": [], "x": [], "N": [], "n": [], "D": [],
    },
}

UPGRADE_MARKS = [(1, "B", "idkey", 18), (1, "B", "idacc", 9), (1, "A", "idkey", 20), (1, "A", "idacc", 13)]

# Projects 1-4, classes 10-13 (two classes named Money), methods 21-30 (30 has no object row).
SIGNATURE_PROJECTS = [(1, "app"), (2, "lib"), (3, "util"), (4, "tax")]
SIGNATURE_CLASSES = [(10, "Order", 1), (11, "Money", 2), (12, "Money", 3), (13, "Tax", 4)]
SIGNATURE_METHODS = [
    (21, 1, "pay(Order,Money)"), (22, 4, "run()"), (23, 3, "add(int,long)"),
    (24, 1, "fmt(java.lang.String,String,long[])"), (25, 1, "bad(Tax,99?)"), (26, 1, "gap(int, Tax)"),
    (27, 1, "gen(Map<Order,Tax>)"), (28, 2, "Orders"), (29, 1, "two(C99,C99)"), (30, 1, "ghost(Tax)"),
]
SIGNATURE_TOKENS = {
    21: ["Order", "Money"], 23: ["int", "long"], 24: ["java.lang.String", "String", "long[]"],
    26: ["int", " Tax"], 27: ["Map<Order", "Tax>"], 28: ["Order"], 29: ["C99", "C99"],
}
SIGNATURE_KEPT = {
    21: ["Order", "Money"], 24: ["String", "long[]"], 26: [" Tax"], 27: ["Map<Order", "Tax>"],
    28: ["Order"], 29: ["C99", "C99"],
}


def _stamp(rows, snap):
    when = T0 if snap == 0 else T1
    return [tuple(r) + (snap, when) for r in rows]


def write_table(spark: SparkSession, folder: str, table: str, rows) -> None:
    schema = schemas.TABLES[table]
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{table}.parquet")


def _extract_rows(table: str, rows, snap: int):
    """Put tuples given in the documented column order into the stored column order."""
    if table == "sys_package_version":
        return [(snap,) + tuple(r) for r in rows]
    stamped = _stamp(rows, snap)
    if table == "code_keys":
        return [(r[0], r[3], r[1], r[2], r[4]) for r in stamped]
    return stamped


def write_snapshots(spark: SparkSession, folder: str, tables: dict, lookups: dict = LOOKUPS) -> str:
    """Write extract tables given as (both, before only, after only) plus lookups."""
    for table, (both, before, after) in tables.items():
        rows = _extract_rows(table, both + before, 0) + _extract_rows(table, both + after, 1)
        write_table(spark, folder, table, rows)
    for table, rows in lookups.items():
        write_table(spark, folder, table, rows)
    return folder


def write_upgrade(spark: SparkSession, folder: str) -> str:
    return write_snapshots(spark, folder, UPGRADE)


def write_signatures(spark: SparkSession, folder: str) -> str:
    """The signatures case as snapshot 1 (snapshot 0 holds the same rows)."""
    keys = [(i, 900, name) for i, name in SIGNATURE_PROJECTS]
    keys += [(i, 100, name) for i, name, _ in SIGNATURE_CLASSES]
    keys += [(i, 102, f"m{i}") for i, _, _ in SIGNATURE_METHODS if i != 30]
    owners = [(i, owner, 0) for i, _, owner in SIGNATURE_CLASSES]
    owners += [(i, owner, 0) for i, owner, _ in SIGNATURE_METHODS]
    owners += [(10, 4, 1), (21, 4, 1)]
    objects = [(i, 102, text) for i, _, text in SIGNATURE_METHODS]
    tables = {
        "code_keys": (keys, [], []), "objpro": (owners, [], []), "objects": (objects, [], []),
        "objdsc": ([], [], []), "objinf": ([], [], []), "acc": ([], [], []),
        "sys_package_version": ([("BASE_LOCAL", "8.2.1")], [], []),
    }
    return write_snapshots(spark, folder, tables)


def write_signature_drift(spark: SparkSession, folder: str) -> str:
    """Before: method 28 is missing and project 3 has a method taking Tax (made up);
    after: the signatures case as it is. Edge (2, 1) appears, edge (3, 4) vanishes."""
    keys = [(i, 900, name) for i, name in SIGNATURE_PROJECTS]
    keys += [(i, 100, name) for i, name, _ in SIGNATURE_CLASSES]
    keys += [(i, 102, f"m{i}") for i, _, _ in SIGNATURE_METHODS if i not in (28, 30)]
    owners = [(i, owner, 0) for i, _, owner in SIGNATURE_CLASSES]
    owners += [(i, owner, 0) for i, owner, _ in SIGNATURE_METHODS if i != 28]
    objects = [(i, 102, text) for i, _, text in SIGNATURE_METHODS if i != 28]
    tables = {
        "code_keys": (keys, [(31, 102, "m31")], [(28, 102, "m28")]),
        "objpro": (owners, [(31, 3, 0)], [(28, 2, 0)]),
        "objects": (objects, [(31, 102, "calc(Tax)")], [(28, 102, "Orders")]),
        "objdsc": ([], [], []), "objinf": ([], [], []), "acc": ([], [], []),
        "sys_package_version": ([("BASE_LOCAL", "8.2.1")], [], []),
    }
    return write_snapshots(spark, folder, tables)
