"""Which objects, properties and links a census counts.

An object is *scoped* in a state when it belongs to the state's snapshot, its id
is within the state's cutoff, and it has at least one project membership (any
kind, any project) in that snapshot.

A `State` names one census: its type code, its snapshot and its optional id
cutoff. Several states are evaluated in one pass by flagging each scoped object
with one boolean column per state (`in_0`, `in_1`, ...), so an after capture and
its retained capture, or all three states of a drift report, share one scan and
one shuffle of every extract.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from codecensus.functions.constants import EXCLUDED_NUMERIC_KINDS
from codecensus.session import staged
from codecensus.sources.model import Snapshot


@dataclass(frozen=True)
class State:
    """One census of one snapshot: type code, snapshot and id cutoff.

    `cutoff=None` means no limit. `empty=True` marks a retained state whose
    baseline mark is missing: it counts nothing.
    """

    code: str
    snap: int
    cutoff: int | None = None
    empty: bool = False

    def includes(self, idkey: Column, snap: Column) -> Column:
        if self.empty:
            return F.lit(False)
        cond = snap == F.lit(self.snap)
        if self.cutoff is not None:
            cond = cond & (idkey <= F.lit(self.cutoff))
        return cond


def flag(i: int) -> str:
    return f"in_{i}"


def flagged_scope(snapshot: Snapshot, states: list[State]) -> DataFrame:
    """(idkey, snap, objtyp, in_0..in_k): objects scoped in at least one state.

    Object ids are unique within a snapshot, so there is no hot key here: the
    objects are hash-partitioned once on (idkey, snap) for the semi-join, and
    repeats are removed within those partitions.
    """
    keys = snapshot.code_keys.select("idkey", "snap", "objtyp")
    live = [s for s in states if not s.empty]
    if live and all(s.cutoff is not None for s in live):
        # Every state is limited: the widest cutoff reaches the Parquet scan.
        keys = keys.where(F.col("idkey") <= F.lit(max(s.cutoff for s in live)))
    members = snapshot.memberships().select("idobj", F.col("snap").alias("member_snap"))
    scoped = keys.join(members, (keys.idkey == members.idobj) & (keys.snap == members.member_snap),
                       "left_semi").distinct()
    flags = [s.includes(F.col("idkey"), F.col("snap")).alias(flag(i)) for i, s in enumerate(states)]
    out = scoped.select("idkey", "snap", "objtyp", *flags)
    any_state = F.lit(False)
    for i in range(len(states)):
        any_state = any_state | F.col(flag(i))
    return out.where(any_state)


def stored_scope(snapshot: Snapshot, states: list[State]) -> DataFrame:
    """The scope as a written table, for joins with rows that may crowd on one object.

    Such a join shuffles the scope on its own, so that adaptive execution can
    split a caller, callee or described object that very many rows share.
    """
    return staged(flagged_scope(snapshot, states), "scope")


def scoped_objects(snapshot: Snapshot, snap: int = 1, cutoff: int | None = None) -> DataFrame:
    """(idkey, objtyp) of the objects every census of snapshot `snap` counts."""
    return flagged_scope(snapshot, [State("S", snap, cutoff)]).select("idkey", "objtyp")


def measurable_properties(snapshot: Snapshot, snap: int | None = None) -> DataFrame:
    """Numeric property rows the numeric census measures: all but the excluded kinds.

    Rows keep `snap` unless a single snapshot `snap` is asked for.
    """
    excluded = F.lit(False)
    for inftyp, infsubtyp in EXCLUDED_NUMERIC_KINDS:
        excluded = excluded | ((F.col("inftyp") == inftyp) & (F.col("infsubtyp") == infsubtyp))
    rows = snapshot.numeric_properties().where(~excluded)
    if snap is not None:
        rows = rows.where(F.col("snap") == F.lit(snap)).drop("snap")
    return rows


def join_scope(rows: DataFrame, scope: DataFrame, id_column: str, type_name: str,
               flag_prefix: str | None = None) -> DataFrame:
    """Rows whose `id_column` is a scoped object of the same snapshot, with that
    object's type as `type_name` (and its state flags as `<flag_prefix><i>`).

    The scope is joined as it is and renamed afterwards, so that every join of
    one plan against the same scope shares its exchanges.
    """
    r, s = rows.alias("r"), scope.alias("s")
    joined = r.join(s, (F.col(f"r.{id_column}") == F.col("s.idkey")) & (F.col("r.snap") == F.col("s.snap")))
    n_flags = len([c for c in scope.columns if c.startswith("in_")])
    flags = [F.col(f"s.{flag(i)}").alias(f"{flag_prefix}{i}") for i in range(n_flags)] if flag_prefix else \
        [F.col(f"s.{flag(i)}") for i in range(n_flags)]
    return joined.select(*[F.col(f"r.{c}") for c in rows.columns], F.col("s.objtyp").alias(type_name), *flags)


def scoped_links(snapshot: Snapshot, snap: int = 1, cutoff: int | None = None) -> DataFrame:
    """Ordinary links (accknd = 0) of snapshot `snap` whose two ends are scoped.

    One row per distinct link: idacc, caller and callee types, link kind and the
    raw dynamic code `prop` (NULL stays NULL). Self-loops and parallel links stay.
    """
    scope = stored_scope(snapshot, [State("S", snap, cutoff)])
    links = snapshot.links(where=F.col("accknd") == 0)
    with_caller = join_scope(links, scope, "idclr", "caller_type", "c_")
    both = join_scope(with_caller, scope, "idcle", "called_type", "e_")
    return both.select("idacc", "caller_type", F.col("acctyplo").alias("link_type_lo"),
                       F.col("acctyphi").alias("link_type_hi"), "called_type", "prop")
