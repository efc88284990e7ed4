"""Value drift, hotspots and argument sets equal plain counts over the same tables."""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from codecensus.jobs import differences
from codecensus.operators.argument_sets import common_argument_sets
from tests.conftest import duck, source

SCALES = ["sf0.01", "odd"]
SCOPED = """(select distinct snap, idkey, objtyp from code_keys
             where (snap, idkey) in (select (snap, idobj) from objpro)) o"""


@pytest.mark.parametrize("scale", SCALES)
def test_numeric_value_drift(spark, scale):
    values = defaultdict(lambda: ([], []))
    for kind, snap, value in duck(source(scale)).sql(f"""
            select (objtyp, inftyp, infsubtyp), snap, infval from {SCOPED}
            join (select distinct * from objinf) i on i.snap = o.snap and idobj = idkey
            where infval is not null and (inftyp, infsubtyp) not in ((3, 0), (4, 0))
            and objtyp in (select objtyp from objtypstr) and (inftyp, infsubtyp) in (select (inftyp, infsubtyp) from objdscref)
            """.replace("snap, infval", "o.snap, infval")).fetchall():
        values[tuple(kind.values()) if isinstance(kind, dict) else tuple(kind)][snap].append(value)
    got = {tuple(r)[:3]: r for r in differences.numeric_value_drift(spark, source(scale)).collect()}
    assert set(got) == {kind for kind, sides in values.items() if all(sides)} and got
    for kind, row in got.items():
        before, after = map(sorted, values[kind])
        assert (row.n_before, row.n_after) == (len(before), len(after))
        gap = max(abs(bisect_right(before, v) / len(before) - bisect_right(after, v) / len(after)) for v in before + after)
        assert abs(row.gap - gap) <= 0.01
        for median, side in ((row.median_before, before), (row.median_after, after)):
            assert sum(v < median for v in side) <= 0.51 * len(side) and sum(v > median for v in side) <= 0.51 * len(side)


@pytest.mark.parametrize("scale", SCALES)
def test_drift_hotspots(spark, scale):
    units = duck(source(scale)).sql(f"""
        select idkey, objtyp, idpro, lngstr, min(snap) from (
            select distinct o.snap, idkey, o.objtyp, idpro, lngstr from {SCOPED}
            join objpro p on p.snap = o.snap and idobj = idkey join objtypstr l on l.objtyp = o.objtyp)
        group by all having count(*) = 1""").fetchall()
    # A change lies in six slices; each is (project, language, type).
    kinds = [lambda p, g, t: (p, g, t), lambda p, g, t: (p, g, None), lambda p, g, t: (None, g, t),
             lambda p, g, t: (p, None, None), lambda p, g, t: (None, g, None), lambda p, g, t: (None, None, None)]
    finer = [(), (0,), (0,), (0, 1), (0, 1, 2), (0, 1, 2, 3, 4)]
    reported = [set() for _ in kinds]
    want = {}
    for i, kind in enumerate(kinds):
        gained, lost, rest = Counter(), Counter(), Counter()
        for _, objtyp, project, language, snap in units:
            cell = (project, language, objtyp)
            (gained if snap else lost)[kind(*cell)] += 1
            rest[kind(*cell)] += not any(kinds[j](*cell) in reported[j] for j in finer[i])
        for name in gained.keys() | lost.keys():
            if rest[name] * 20 >= len(units):
                reported[i].add(name)
                want[name] = (gained[name], lost[name], rest[name])
    got = {tuple(r)[:3]: tuple(r)[3:] for r in differences.drift_hotspots(spark, source(scale)).collect()}
    assert got == want and want


def test_no_changes_no_hotspots(spark, tmp_path):
    src = source("sf0.001")
    for name in ("code_keys", "objpro"):
        rows = spark.read.parquet(f"{src}/{name}.parquet").where("snap = 0")
        rows.union(rows.withColumn("snap", rows.snap + 1)).write.parquet(f"{tmp_path}/{name}.parquet")
    spark.read.parquet(f"{src}/objtypstr.parquet").write.parquet(f"{tmp_path}/objtypstr.parquet")
    assert differences.drift_hotspots(spark, str(tmp_path)).collect() == []


def plain_sets(methods):
    least = max(3, -(-len(methods) // 1000))
    counts = Counter(s for args in methods.values() for n in range(1, len(args - {""}) + 1)
                     for s in combinations(sorted(args - {""}), n))
    for items, n in counts.items():
        for item in items if len(items) > 1 and n >= least else ():
            others = tuple(x for x in items if x != item)
            confidence = n / counts[others]
            yield others, item, n, round(confidence, 9), round(confidence / (counts[item,] / len(methods)), 9)


def found_sets(df):
    return sorted((tuple(r.others), r.item, r.methods, round(r.confidence, 9), round(r.lift, 9)) for r in df.collect())


def test_common_argument_sets_of_small_signatures(spark):
    # Made-up argument lists with blanks, repeats, empty ones and a set of four.
    lists = [["A", "B", " B", ""]] * 3 + [["A", "B", "A"]] * 2 + [["é", "Z", "a", "A"]] * 4 + [[""]] * 2 + [["B"]]
    rows = [(i, arg) for i, args in enumerate(lists) for arg in args]
    got = found_sets(common_argument_sets(spark.createDataFrame(rows, "idkey bigint, arg string")))
    assert got == sorted(plain_sets({i: set(args) for i, args in enumerate(lists)}))
    assert common_argument_sets(spark.createDataFrame([], "idkey bigint, arg string")).collect() == []
