"""Censuses: counts (and sums) of scoped objects, properties and links by type.

Every census is first computed *wide*: one row per group with one measure
column per state (`value_0`, `value_1`, ... and, for numeric properties,
`total_0`, ...). A state's census is the groups whose `value_i` is above 0, so an
empty group never yields a row. `to_long` turns a wide census into the stored
form, one row per (state, group) with the state's type code.

Counts are row counts (never distinct counts) of deduplicated extract rows.
All aggregation is partial-then-final, so a hot group costs one row per task
before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from codecensus.functions.constants import (
    DYNAMIC_LINK_RF, DYNAMIC_STATUS_EXPLICIT, DYNAMIC_STATUS_IMPLICIT, INT32_MAX, INT32_MIN)
from codecensus.operators.scope import (
    State, flag, flagged_scope, join_scope, measurable_properties, stored_scope)
from codecensus.sources import schemas
from codecensus.sources.model import Snapshot


def value(i: int) -> str:
    return f"value_{i}"


def total(i: int) -> str:
    return f"total_{i}"


def nonnull(i: int) -> str:
    return f"nonnull_{i}"


def _counts(n: int) -> list[Column]:
    return [F.count_if(F.col(flag(i))).alias(value(i)) for i in range(n)]


def object_wide(snapshot: Snapshot, states: list[State], scope: DataFrame | None = None) -> DataFrame:
    """object_type, value_i: scoped objects per type."""
    scope = scope if scope is not None else flagged_scope(snapshot, states)
    return (scope.groupBy(F.col("objtyp").alias("object_type"))
            .agg(*_counts(len(states))))


def string_property_wide(snapshot: Snapshot, states: list[State], scope: DataFrame | None = None) -> DataFrame:
    """object_type, prop_type, prop_sub_type, value_i: distinct string-property rows
    of scoped objects. The text is never compared, only counted.

    Repeats are removed before the join (spread on every column, so a row
    repeated a billion times costs one row per task); a heavily described object
    is then a skewed join key, which adaptive execution splits as the scope is stored."""
    scope = scope if scope is not None else stored_scope(snapshot, states)
    joined = join_scope(snapshot.string_properties(), scope, "idobj", "objtyp")
    return (joined.groupBy(F.col("objtyp").alias("object_type"), F.col("inftyp").alias("prop_type"),
                           F.col("infsubtyp").alias("prop_sub_type"))
            .agg(*_counts(len(states))))


def numeric_property_wide(snapshot: Snapshot, states: list[State], exact_totals: bool = False,
                          strict: bool = True, scope: DataFrame | None = None) -> DataFrame:
    """object_type, prop_type, prop_sub_type, value_i, total_i, nonnull_i.

    value_i counts rows (NULL values included); total_i sums the non-NULL values.
    By default a sum outside the 32-bit range is stored as 0 (both bounds kept);
    with `exact_totals` the 64-bit sum is kept. Sums run on 64-bit integers with
    overflow detection, so no group can overflow silently. A group whose values
    are all NULL has a NULL total, which fails the job when `strict`.
    """
    scope = scope if scope is not None else stored_scope(snapshot, states)
    joined = join_scope(measurable_properties(snapshot), scope, "idobj", "objtyp")
    aggs = []
    for i in range(len(states)):
        in_state = F.col(flag(i))
        aggs += [F.count_if(in_state).alias(value(i)),
                 F.count(F.when(in_state, F.col("infval"))).alias(nonnull(i)),
                 F.try_sum(F.when(in_state, F.col("infval"))).alias(f"raw_{i}")]
    wide = joined.groupBy(F.col("objtyp").alias("object_type"), F.col("inftyp").alias("prop_type"),
                          F.col("infsubtyp").alias("prop_sub_type")).agg(*aggs)
    cols = ["object_type", "prop_type", "prop_sub_type"]
    for i in range(len(states)):
        raw, count, nn = F.col(f"raw_{i}"), F.col(value(i)), F.col(nonnull(i))
        beyond_64 = (nn > 0) & raw.isNull()
        if exact_totals:
            stored = F.when(beyond_64, F.raise_error(F.lit(
                "numeric property sum exceeds 64 bits"))).otherwise(raw)
        else:
            stored = F.when(beyond_64 | (raw < INT32_MIN) | (raw > INT32_MAX), F.lit(0).cast("bigint")) \
                .otherwise(raw)
        stored = F.when(nn == 0, F.lit(None).cast("bigint")).otherwise(stored)
        if strict:  # as a filter, the check runs even if no total is read
            wide = wide.where(F.when((count > 0) & (nn == 0), F.raise_error(F.concat(
                F.lit("numeric property group has only NULL values: object type "),
                F.col("object_type").cast("string"), F.lit(", kind ("),
                F.col("prop_type").cast("string"), F.lit(","),
                F.col("prop_sub_type").cast("string"), F.lit(")"))).cast("boolean")).otherwise(True))
        cols += [count.alias(value(i)), stored.cast("bigint").alias(total(i)), nn.alias(nonnull(i))]
    return wide.select(*cols)


def overflow_groups(snapshot: Snapshot, snap: int = 1, cutoff: int | None = None) -> DataFrame:
    """Numeric groups (labelled or not) whose raw sum leaves the 32-bit range, with that sum."""
    wide = numeric_property_wide(snapshot, [State("S", snap, cutoff)], exact_totals=True, strict=False)
    return (wide.where((F.col(value(0)) > 0) & ((F.col(total(0)) < INT32_MIN) | (F.col(total(0)) > INT32_MAX)))
            .select("object_type", "prop_type", "prop_sub_type", F.col(total(0)).alias("raw_total")))


def link_wide_by_code(snapshot: Snapshot, states: list[State], scope: DataFrame | None = None) -> DataFrame:
    """caller_type, link_type_lo, link_type_hi, called_type, prop, value_i.

    Links of ordinary kind with a non-negative dynamic code whose two ends are
    scoped in the state. Plan: join the deduplicated links to the scope on the
    caller, pre-aggregate per callee (a heavily called object collapses to one
    row per caller type, kind and code in each task before the shuffle), then
    join the much smaller result to the scope on the callee and aggregate.
    """
    n = len(states)
    scope = scope if scope is not None else stored_scope(snapshot, states)
    links = snapshot.links(where=(F.col("accknd") == 0) & (F.col("prop") >= 0))
    with_caller = join_scope(links, scope, "idclr", "caller_type", "c_")
    per_callee = (with_caller.groupBy("idcle", "snap", "caller_type", "acctyplo", "acctyphi", "prop")
                  .agg(*[F.count_if(F.col(f"c_{i}")).alias(f"n_{i}") for i in range(n)]))
    both = join_scope(per_callee, scope, "idcle", "called_type", "e_")
    return (both.groupBy("caller_type", F.col("acctyplo").alias("link_type_lo"),
                         F.col("acctyphi").alias("link_type_hi"), "called_type", "prop")
            .agg(*[F.sum(F.when(F.col(f"e_{i}"), F.col(f"n_{i}")).otherwise(0)).cast("bigint")
                 .alias(value(i)) for i in range(n)]))


def link_wide(by_code: DataFrame, n_states: int) -> DataFrame:
    """Ordinary links (dynamic code 0) per caller type, kind and called type."""
    return by_code.where(F.col("prop") == 0).select(*schemas.LINK_KEY,
                                                    *[value(i) for i in range(n_states)])


def all_links_wide(by_code: DataFrame, n_states: int) -> DataFrame:
    """Ordinary and dynamic links together, told apart by `census`, so that one
    plan for both reads the links once. Ordinary links have no status and flag;
    dynamic ones have one row per raw code: status 'I' for code 1, 'E' otherwise,
    flag 'Y'. Codes 2 and 3 give two rows with the same visible key."""
    code = F.col("prop")
    return by_code.select(
        F.when(code > 0, F.lit(schemas.DYNAMIC_LINK.name)).otherwise(F.lit(schemas.LINK.name)).alias("census"),
        *schemas.LINK_KEY,
        F.when(code == 1, F.lit(DYNAMIC_STATUS_IMPLICIT)).when(code > 1, F.lit(DYNAMIC_STATUS_EXPLICIT))
        .alias("link_status"),
        F.when(code > 0, F.lit(DYNAMIC_LINK_RF)).alias("link_rf"), "prop", *[value(i) for i in range(n_states)])


def dynamic_link_wide(by_code: DataFrame, n_states: int) -> DataFrame:
    """Dynamic links (code above 0), one row per raw code."""
    return all_links_wide(by_code.where(F.col("prop") > 0), n_states).drop("census")


def family_wide(snapshot: Snapshot, states: list[State], family, exact_totals: bool = False,
                strict: bool = True, by_code: DataFrame | None = None,
                scope: DataFrame | None = None) -> DataFrame:
    """Unlabelled wide census of one family; pass `scope` (and for links
    `by_code`) to share them between the families of one plan."""
    n = len(states)
    if family is schemas.OBJECT:
        return object_wide(snapshot, states, scope)
    if family is schemas.STRING_PROPERTY:
        return string_property_wide(snapshot, states, scope)
    if family is schemas.NUMERIC_PROPERTY:
        return numeric_property_wide(snapshot, states, exact_totals, strict, scope)
    by_code = by_code if by_code is not None else link_wide_by_code(snapshot, states, scope)
    if family is schemas.LINK:
        return link_wide(by_code, n)
    if family is schemas.DYNAMIC_LINK:
        return dynamic_link_wide(by_code, n)
    raise ValueError(f"unknown census family {family!r}")


def to_long(wide: DataFrame, family, states: list[State]) -> DataFrame:
    """One row per state and group present in it: type, then the family's columns
    (`census` too if `wide` has it)."""
    fixed = [c for c in ("census",) + family.key + family.flags + family.labels if c in wide.columns]
    structs = []
    for i, state in enumerate(states):
        fields = [F.lit(state.code).alias("type"), F.col(value(i)).alias("value")]
        if "total" in family.measures:
            fields.append(F.col(total(i)).alias("total"))
        fields.append((F.col(value(i)) > 0).alias("present"))
        structs.append(F.struct(*fields))
    exploded = wide.select(*fixed, F.inline(F.array(*structs)))
    return exploded.where("present").select("type", *[c for c in ("census",) + family.columns if c in exploded.columns])
