"""Comparing censuses: which groups changed, appeared or vanished.

Groups match on their codes, never on their labels. With B the earlier census,
A the later one and M the later one limited to old objects, the difference rows
of a key are:

* 'X' when the key is in A and B and a measure differs: A - B, labels of A;
* 'x' when the key is in A and M and a measure differs: A - M, labels of A;
* 'N' when the key is in A and not in B: A's row;
* 'n' when the key is in M and not in B: M's row;
* 'D' when the key is in B and not in A: B's measures negated, labels of B.

The comparison works on one *wide* row per key holding every state's measures,
so the five kinds of rows come from a single pass with no joins: directly from a
multi-state census, or from stored census rows pivoted on their type code.
Differences are 64-bit and cannot overflow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codecensus.functions.constants import (
    AFTER, BEFORE, CHANGED, CHANGED_BY_NEW, NEW, NEW_ON_OLD, REMOVED, RETAINED)
from codecensus.operators.census import total, value
from codecensus.sources import schemas


def _label(wide: DataFrame, name: str, i: int):
    per_state = f"{name}__{i}"
    return F.col(per_state) if per_state in wide.columns else F.col(name)


def sum_visible_key(wide: DataFrame, family, n_states: int) -> DataFrame:
    """Dynamic-link groups of different raw codes that share a visible key, summed."""
    fixed = [c for c in family.key + family.flags + family.labels if c in wide.columns]
    return wide.groupBy(*fixed).agg(*[F.sum(value(i)).cast("bigint").alias(value(i)) for i in range(n_states)])


def wide_differences(wide: DataFrame, family, before: int, after: int, retained: int,
                     include_removed: bool = True) -> DataFrame:
    """Difference rows (type, then the family's columns) from a wide census.

    `before`, `after` and `retained` are the state indices of B, A and M;
    `retained` may be None when no M census exists.
    """
    numeric = "total" in family.measures

    def present(i):
        return F.coalesce(F.col(value(i)), F.lit(0)) > 0

    def measures(i, sign=1):
        out = [(F.col(value(i)) * sign).cast("bigint").alias("value")]
        if numeric:
            out.append((F.col(total(i)) * sign).cast("bigint").alias("total"))
        return out

    def delta(i, j):
        out = [(F.col(value(i)) - F.col(value(j))).cast("bigint").alias("value")]
        if numeric:
            out.append((F.col(total(i)) - F.col(total(j))).cast("bigint").alias("total"))
        return out

    def differs(i, j):
        cond = ~F.col(value(i)).eqNullSafe(F.col(value(j)))
        if numeric:
            cond = cond | ~F.col(total(i)).eqNullSafe(F.col(total(j)))
        return cond

    def row(code, when, measure_cols, label_state):
        labels = [_label(wide, name, label_state).alias(name) for name in family.labels]
        return F.struct(F.lit(code).alias("type"), when.alias("emit"), *measure_cols, *labels)

    a, b, m = after, before, retained
    rows = [
        row(CHANGED, present(a) & present(b) & differs(a, b), delta(a, b), a),
        row(NEW, present(a) & ~present(b), measures(a), a),
    ]
    if m is not None:
        rows += [
            row(CHANGED_BY_NEW, present(a) & present(m) & differs(a, m), delta(a, m), a),
            row(NEW_ON_OLD, present(m) & ~present(b), measures(m), m),
        ]
    if include_removed:
        rows.append(row(REMOVED, present(b) & ~present(a), measures(b, -1), b))
    fixed = [c for c in family.key + family.flags if c in wide.columns]
    out = wide.select(*fixed, F.inline(F.array(*rows))).where("emit")
    return out.select("type", *family.columns)


def pivot_stored(rows: DataFrame, family, codes: list[str]) -> DataFrame:
    """Stored census rows (type, family columns) as one wide row per key.

    Measures of equal keys within a type are summed (dynamic links repeat keys);
    each state keeps its own labels in `<label>__<i>` columns.
    """
    fixed = list(family.key + family.flags)
    aggs = []
    for i, code in enumerate(codes):
        is_state = F.col("type") == F.lit(code)
        aggs.append(F.sum(F.when(is_state, F.col("value"))).cast("bigint").alias(value(i)))
        if "total" in family.measures:
            aggs.append(F.sum(F.when(is_state, F.col("total"))).cast("bigint").alias(total(i)))
        aggs += [F.max(F.when(is_state, F.col(name))).alias(f"{name}__{i}") for name in family.labels]
    return rows.where(F.col("type").isin(*codes)).groupBy(*fixed).agg(*aggs)


def stored_differences(rows: DataFrame, family, include_removed: bool | None = None) -> DataFrame:
    """Difference rows of one run from its stored B, A and M census rows.

    Links report no 'D' rows unless `include_removed` is set; other families do.
    """
    if include_removed is None:
        include_removed = family is not schemas.LINK
    wide = pivot_stored(rows, family, [BEFORE, AFTER, RETAINED])
    return wide_differences(wide, family, before=0, after=1, retained=2, include_removed=include_removed)
