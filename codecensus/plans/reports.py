"""Censuses and upgrade differences computed straight from the extracts.

These build the same rows the capture jobs store, without a history store: a
census of one snapshot, or the differences between the before snapshot (B), the
after snapshot (A) and the after snapshot limited to objects that existed before
(M). All three states come from one pass over each extract.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codecensus.functions.constants import AFTER, BEFORE, RETAINED
from codecensus.operators import census, compare, labels
from codecensus.operators.scope import State
from codecensus.plans.runs import largest_object_id
from codecensus.sources import schemas
from codecensus.sources.model import Snapshot


def labelled_census(snapshot: Snapshot, family, snap: int = 1, cutoff: int | None = None,
                    exact_totals: bool = False) -> DataFrame:
    """One family's labelled census of snapshot `snap` (columns as stored, no id/type)."""
    states = [State("S", snap, cutoff)]
    wide = census.family_wide(snapshot, states, family, exact_totals=exact_totals)
    labelled = labels.label_family(wide, snapshot, family)
    return census.to_long(labelled, family, states).drop("type")


def upgrade_states(snapshot: Snapshot, before_snap: int = 0, after_snap: int = 1) -> list[State]:
    """B, A and M states; M's cutoff is the largest object id of the before snapshot."""
    cutoff = largest_object_id(snapshot, before_snap)
    return [State(BEFORE, before_snap), State(AFTER, after_snap),
            State(RETAINED, after_snap, cutoff, empty=cutoff is None)]


def family_differences(snapshot: Snapshot, family, exact_totals: bool = False,
                       include_removed: bool | None = None, states: list[State] | None = None) -> DataFrame:
    """Difference rows of one family between the before and after snapshots.

    Links report no 'D' rows unless `include_removed` is set. Dynamic-link groups
    sharing a visible key are summed before comparing.
    """
    states = states or upgrade_states(snapshot)
    if include_removed is None:
        include_removed = family is not schemas.LINK
    wide = census.family_wide(snapshot, states, family, exact_totals=exact_totals)
    labelled = labels.label_family(wide, snapshot, family)
    if family is schemas.DYNAMIC_LINK:
        labelled = compare.sum_visible_key(labelled, family, len(states))
    return compare.wide_differences(labelled, family, before=0, after=1, retained=2,
                                    include_removed=include_removed)


def removed_groups(snapshot: Snapshot, family) -> DataFrame:
    """Only the 'D' rows of a family: groups of the before census missing after."""
    diffs = family_differences(snapshot, family, include_removed=True)
    return diffs.where(F.col("type") == "D")
