"""Capturing censuses into the run history and comparing them.

* `capture` stores the five labelled censuses of one snapshot under a run and a
  type code, with the high-water marks unless the code is the retained state 'M',
  whose censuses are limited to ids up to the run's stored before mark.
* `before` opens a new run and captures 'B'.
* `after` finds the run of the current base version, captures 'A' and 'M' in one
  pass over the snapshot, and rebuilds the run's difference rows.
* `restate_before` redoes 'B' with rows that arrived late, and reports what changed.
* `compare` rebuilds a run's difference rows from its stored censuses alone.

Every capture is computed as one Spark plan (the scope is shuffled once and
shared by all families), staged as a written table in the session's shared
checkpoint folder, checked for NULLs and repeated keys, and only then written,
so a failing capture writes nothing. Stages are replaced whole, so every step
can be repeated; the ledger row of a new run is written last, so a failed run
stays invisible.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from codecensus.functions.constants import AFTER, BEFORE, DIFFERENCE_CODES, RETAINED
from codecensus.operators import census, compare as comparing, labels
from codecensus.operators.scope import State, stored_scope
from codecensus.plans import runs
from codecensus.session import staged
from codecensus.sources import schemas
from codecensus.sources.history import HistoryStore, InvalidRows, require_valid, stage_of
from codecensus.sources.model import Snapshot


def _conform(df: DataFrame, census_name: str | None, run_id: int | None, columns=schemas.STAGED_SCHEMA) -> DataFrame:
    """Rows in the union layout: missing columns are typed NULLs. Rows of several
    families hold their own `census` and need no name."""
    present = set(df.columns)
    exprs = []
    for field in columns.fields:
        kind = field.dataType.simpleString()
        if field.name == "census" and census_name:
            exprs.append(f"'{census_name}' AS census")
        elif field.name == "id":
            exprs.append(f"CAST({'NULL' if run_id is None else int(run_id)} AS INT) AS id")
        elif field.name in present:
            exprs.append(f"CAST(`{field.name}` AS {kind}) AS `{field.name}`")
        else:
            exprs.append(f"CAST(NULL AS {kind}) AS `{field.name}`")
    return df.selectExpr(*exprs)


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def census_rows(snapshot: Snapshot, states: list[State], run_id: int | None = None,
                exact_totals: bool = False) -> DataFrame:
    """All five labelled censuses of every state, one plan, in the staged layout.

    Label problems (a link kind without exactly one lookup row, a code with two
    label rows) fail the job; a numeric group with only NULL values keeps a NULL
    total for the constraint check to report.
    """
    scope = stored_scope(snapshot, states)
    parts = []
    for family in (schemas.OBJECT, schemas.STRING_PROPERTY, schemas.NUMERIC_PROPERTY):
        wide = census.family_wide(snapshot, states, family, exact_totals=exact_totals, strict=False, scope=scope)
        labelled = labels.label_family(wide, snapshot, family, strict=True)
        parts.append(_conform(census.to_long(labelled, family, states), family.name, run_id))
    links = census.all_links_wide(census.link_wide_by_code(snapshot, states, scope), len(states))
    labelled = labels.label_family(links, snapshot, schemas.DYNAMIC_LINK, strict=True)
    parts.append(_conform(census.to_long(labelled, schemas.DYNAMIC_LINK, states), None, run_id))
    return _union(parts)


def validate_rows(rows: DataFrame, what: str) -> None:
    """Every stored column is NOT NULL and keys are unique within (census, type);
    dynamic-link keys may repeat. One job over the staged rows (one per group):
    per key, its row count and NULL counts, then their totals; only the totals
    reach the driver."""
    keyed = [f for f in schemas.FAMILIES if f is not schemas.DYNAMIC_LINK]
    key_cols = sorted({k for f in keyed for k in f.key})
    null_checks = [(family.name, c) for family in schemas.FAMILIES for c in ("id", "type", *family.columns)]
    per_key = rows.groupBy("census", "type", *key_cols).agg(
        F.count(F.lit(1)).alias("n"),
        *[F.count_if((F.col("census") == name) & F.col(c).isNull()).alias(f"{name}__{c}")
          for name, c in null_checks])
    totals = per_key.agg(
        *[F.sum(f"{name}__{c}").alias(f"{name}__{c}") for name, c in null_checks],
        *[F.count_if((F.col("census") == f.name) & (F.col("n") > 1)).alias(f"{f.name}__repeated") for f in keyed])
    counts = totals.first().asDict()
    problems = [f"{name.replace('__', ': NULL ')}={n}" for name, n in counts.items()
                if n and not name.endswith("__repeated")]
    problems += [f"{name.removesuffix('__repeated')}: duplicate_key={n}" for name, n in counts.items()
                 if n and name.endswith("__repeated")]
    if problems:
        raise InvalidRows(f"{what}: " + ", ".join(problems))


def _marks(snapshot: Snapshot, snap: int, run_id: int, code: str) -> DataFrame:
    return runs.high_water_marks(snapshot, snap).select(
        F.lit(run_id).cast("int").alias("id"), F.lit(code).alias("type"), "name", "value")


def read_run(store: HistoryStore, run_id: int, codes=None, families=schemas.FAMILIES,
             columns=schemas.CAPTURE_SCHEMA) -> DataFrame:
    """Stored rows of a run across census families, in the union layout (no labels)."""
    names = [family.name for family in families]
    return store.run_rows(run_id, codes).where(F.col("census").isin(*names)).select(
        *[F.col(f.name).cast(f.dataType) for f in columns.fields])


def read_runs_and_marks(store: HistoryStore, run_ids: list[int]) -> DataFrame:
    """All that is stored for runs: their census and difference rows, and their
    marks as rows of the census 'mark' with the mark's `name`."""
    rows = _union([read_run(store, run_id) for run_id in run_ids])
    marks = store.marks().where(F.col("id").isin(*run_ids)).withColumn("census", F.lit("mark"))
    first = ["id", "census", "type", "name"]
    return (rows.unionByName(marks, allowMissingColumns=True)
            .select(*first, *[c for c in rows.columns if c not in first]))


class TotalsMismatch(ValueError):
    """A capture would mix exact totals with totals limited to 32 bits in one run."""


def _fix_totals(store: HistoryStore, run_id: int, exact_totals: bool, pending: list) -> None:
    """Store the totals mode with the run's first capture; refuse another mode later."""
    stored = store.exact_totals(run_id)
    if stored is None:
        store.write_exact_totals(run_id, exact_totals, pending)
    elif stored != exact_totals:
        raise TotalsMismatch(f"run {run_id} was opened with exact_totals={stored}")


def _capture_states(spark: SparkSession, snapshot: Snapshot, store: HistoryStore, run_id: int,
                    states: list[State], marks_for: list[str], exact_totals: bool, pending: list) -> DataFrame:
    """Write the states' censuses and marks, and return the rows; the caller commits `pending`."""
    _fix_totals(store, run_id, exact_totals, pending)
    rows = staged(census_rows(snapshot, states, run_id, exact_totals))
    validate_rows(rows, f"capture of run {run_id}")
    store.write_codes(run_id, [s.code for s in states], rows, pending)
    # Marks are two maxima per capture, 0 for an empty table: never NULL, never
    # repeated. They are written straight to their new version: nothing of the
    # capture is visible until the commit, so a failure here changes nothing.
    for state in states:
        if state.code in marks_for:
            store.write_marks(run_id, stage_of(state.code), _marks(snapshot, state.snap, run_id, state.code), pending)
    return rows


def retained_state(store: HistoryStore, run_id: int, snap: int) -> State:
    """The 'M' state of a run: its stored before mark as cutoff, or nothing without one."""
    cutoff = store.mark(run_id, BEFORE, "idkey")
    return State(RETAINED, snap, cutoff, empty=cutoff is None)


def capture(spark: SparkSession, snapshot: Snapshot, store: HistoryStore, run_id: int, code: str,
            snap: int, exact_totals: bool = False) -> DataFrame:
    """Store one census capture of snapshot `snap` under (run_id, code) and return its rows.

    Code 'M' uses the run's stored before mark as cutoff and stores no marks;
    any other code is a full capture that also stores the snapshot's marks.
    Repeating a capture replaces its rows.
    """
    if code == RETAINED:
        states = [retained_state(store, run_id, snap)]
        marks_for = []
    else:
        states = [State(code, snap)]
        marks_for = [code]
    pending: list = []
    _capture_states(spark, snapshot, store, run_id, states, marks_for, exact_totals, pending)
    store.commit(pending)
    return read_run(store, run_id, [code])


def before(spark: SparkSession, snapshot: Snapshot, store: HistoryStore, snap: int = 0,
           now: Column | None = None, exact_totals: bool = False) -> int:
    """Open a new run, capture the before state 'B' of snapshot `snap`, return the run id."""
    run = runs.next_run(store.runs(), snapshot, snap, now).first()
    if run is None or run["tag"] is None:
        raise ValueError("no base version: the run tag would be NULL")
    run_id = int(run["id"])
    pending: list = []
    _capture_states(spark, snapshot, store, run_id, [State(BEFORE, snap)], [BEFORE], exact_totals, pending)
    store.commit(pending)
    store.append_run(run_id, run["tag"])
    return run_id


def restate_before(spark: SparkSession, snapshot: Snapshot, store: HistoryStore, run_id: int,
                   snap: int = 0, exact_totals: bool = False) -> DataFrame:
    """Redo run `run_id`'s before capture, once late rows have arrived, and return what had been wrong.

    The 'B' censuses and marks are replaced; the run keeps its id and tag. One row
    per group of objects, properties or static links whose stored value or total
    changed, with the old and the new figures. A group that one side lacks has 0
    there; only numeric properties have totals.
    """
    families = [family for family in schemas.FAMILIES if family is not schemas.DYNAMIC_LINK]
    group = ["census", *dict.fromkeys(column for family in families for column in family.key)]
    old = staged(read_run(store, run_id, [BEFORE], families), "old_figures").withColumn("side", F.lit("old"))
    capture(spark, snapshot, store, run_id, BEFORE, snap, exact_totals)
    new = read_run(store, run_id, [BEFORE], families).withColumn("side", F.lit("new"))
    figures = [F.coalesce(F.sum(F.when(F.col("side") == side, F.col(measure))), F.lit(0)).alias(f"{side}_{measure}")
               for measure in ("value", "total") for side in ("old", "new")]
    has_total = F.col("census") == schemas.NUMERIC_PROPERTY.name
    return (old.unionByName(new).groupBy(*group).agg(*figures)
            .where("old_value <> new_value OR old_total <> new_total")
            .select(*group, "old_value", "new_value",
                    *(F.when(has_total, F.col(c)).alias(c) for c in ("old_total", "new_total"))))


def compare(spark: SparkSession, store: HistoryStore, run_id: int, removed_links: bool = False,
            diff_dynamic_links: bool = False) -> DataFrame:
    """Rebuild run `run_id`'s difference rows from its stored B, A and M censuses.

    Links get no 'D' rows unless `removed_links`; dynamic links are compared
    only with `diff_dynamic_links`. Returns the stored difference rows.
    """
    pending: list = []
    censuses = store.run_rows(run_id, [BEFORE, AFTER, RETAINED])
    _write_differences(store, run_id, censuses, removed_links, diff_dynamic_links, pending)
    store.commit(pending)
    return read_run(store, run_id, list(DIFFERENCE_CODES))


def _write_differences(store: HistoryStore, run_id: int, censuses: DataFrame, removed_links: bool,
                       diff_dynamic_links: bool, pending: list) -> None:
    """Write the differences between a run's censuses; the caller commits `pending`."""
    parts = []
    for family in schemas.FAMILIES:
        if family is schemas.DYNAMIC_LINK and not diff_dynamic_links:
            continue
        include_removed = removed_links if family is schemas.LINK else True
        stored = censuses.where(F.col("census") == family.name).select("id", "type", *family.columns)
        diffs = comparing.stored_differences(stored, family, include_removed)
        parts.append(_conform(diffs, family.name, run_id))
    rows = staged(_union(parts))
    validate_rows(rows, f"differences of run {run_id}")
    store.write_codes(run_id, list(DIFFERENCE_CODES), rows, pending)


def capture_after(spark: SparkSession, snapshot: Snapshot, store: HistoryStore, run_id: int,
                  snap: int = 1, exact_totals: bool = False) -> None:
    """Replace run `run_id`'s 'A' and 'M' censuses (and 'A' marks) in one pass over `snap`."""
    pending: list = []
    _capture_after(spark, snapshot, store, run_id, snap, exact_totals, pending)
    store.commit(pending)


def _capture_after(spark: SparkSession, snapshot: Snapshot, store: HistoryStore, run_id: int, snap: int,
                   exact_totals: bool, pending: list) -> DataFrame:
    states = [State(AFTER, snap), retained_state(store, run_id, snap)]
    return _capture_states(spark, snapshot, store, run_id, states, [AFTER], exact_totals, pending)


def after(spark: SparkSession, snapshot: Snapshot, store: HistoryStore, snap: int = 1,
          exact_version: bool = False, run_id: int | None = None, exact_totals: bool = False,
          removed_links: bool = False, diff_dynamic_links: bool = False,
          before_commit: Callable[[], None] | None = None) -> int | None:
    """Capture the after state of the current version's run and rebuild its differences.

    The run is the newest whose tag matches the snapshot's base version (by
    prefix, or exactly with `exact_version`), unless `run_id` is given. Returns
    the run id, or None (nothing written) when no run matches. `before_commit`
    is called once all rows are written; if it raises, the run stays as it was.
    """
    if run_id is None:
        run_id = int(runs.latest_run(store.runs(), snapshot, snap, exact_version).first()["id"])
    if not run_id:
        return None
    # The censuses and their differences become current in one commit: a step that
    # dies before it leaves the run as it was.
    pending: list = []
    captured = _capture_after(spark, snapshot, store, run_id, snap, exact_totals, pending)
    censuses = store.run_rows(run_id, [BEFORE]).drop("stage").unionByName(captured)
    _write_differences(store, run_id, censuses, removed_links, diff_dynamic_links, pending)
    if before_commit:
        before_commit()
    store.commit(pending)
    return run_id


def append_census(store: HistoryStore, family, rows: DataFrame, run_id: int, code: str) -> DataFrame:
    """Add labelled census rows to a family's table under (run_id, code).

    Rows of other runs and codes are untouched. A NULL anywhere, or a key that
    (run_id, code) already holds, fails the write with nothing written.
    """
    stage = stage_of(code)
    new = rows.select(F.lit(int(run_id)).cast("int").alias("id"), F.lit(code).alias("type"), *family.columns)
    combined = staged(_conform(store.stage_rows(family, run_id, stage).unionByName(new), family.name, run_id))
    key = None if family is schemas.DYNAMIC_LINK else ["type", *family.key]
    require_valid(combined, ["id", "type", *family.columns], key, f"append to {family.table}")
    store.write_family(family, run_id, stage, combined)
    return store.rows(family, run_id, [code])


def replace_stage(store: HistoryStore, family, run_id: int, codes, rows: DataFrame) -> DataFrame:
    """Make run `run_id`'s rows of the type codes `codes` exactly `rows` (which hold
    `type` and the family's columns); all other rows stay. Rows of any other type
    code fail the write with nothing written. Returns the run's rows."""
    codes = list(codes)
    strays = rows.where(F.col("type").isNull() | ~F.col("type").isin(*codes)).select("type").first()
    if strays:
        raise InvalidRows(f"replace in {family.table}: a row of type {strays['type']} is not in {codes}")
    parts = []
    for stage in sorted({stage_of(c) for c in codes}):
        mine = [c for c in codes if stage_of(c) == stage]
        kept = store.stage_rows(family, run_id, stage).where(~F.col("type").isin(*mine))
        new = rows.where(F.col("type").isin(*mine)).select(
            F.lit(int(run_id)).cast("int").alias("id"), "type", *family.columns)
        parts.append((stage, staged(_conform(kept.unionByName(new), family.name, run_id))))
    key = None if family is schemas.DYNAMIC_LINK else ["type", *family.key]
    for stage, combined in parts:
        require_valid(combined, ["id", "type", *family.columns], key, f"replace in {family.table}")
    pending: list = []
    for stage, combined in parts:
        store.write_family(family, run_id, stage, combined, pending)
    store.commit(pending)
    return store.history(family).where(F.col("id") == F.lit(int(run_id)))
