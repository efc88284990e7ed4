"""Run-history jobs: captures, comparisons and ledger lookups.

Each job works in a history store folder; by default a fresh one under the
session's shared checkpoint folder, so a job always starts from an empty
history. The before state is snapshot 0 and the after state snapshot 1.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codecensus.functions.constants import AFTER, BEFORE, DIFFERENCE_CODES, RETAINED
from codecensus.operators import census, labels
from codecensus.operators.scope import State
from codecensus.plans import capture as plan
from codecensus.plans import checks, reports, runs
from codecensus.session import scratch_path
from codecensus.sources import schemas
from codecensus.sources.history import HistoryStore, stage_column
from codecensus.sources.model import Snapshot, load_snapshot

# Columns of a drift report: the union of the families' keys and measures.
DRIFT_COLUMNS = ["id", "census", "type", "object_type", "prop_type", "prop_sub_type", "caller_type",
                 "link_type_lo", "link_type_hi", "called_type", "value", "total"]


VERSION = ("sys_package_version",)

# The before snapshot was extracted on the day before; rows that came later are late.
FIRST_EXTRACT_END = datetime(2026, 3, 3, tzinfo=UTC)


def _extracts(spark: SparkSession, source: str, snap: int) -> Snapshot:
    return load_snapshot(spark, source, snap, schemas.CENSUS_TABLES)


def _store(spark: SparkSession, store: str | None) -> HistoryStore:
    return HistoryStore(spark, store or scratch_path(spark, "history"))


def upgrade_before_capture(spark: SparkSession, source: str, store: str | None = None) -> DataFrame:
    """Open a run and store the before-state censuses and marks; return the run's rows."""
    history = _store(spark, store)
    run_id = plan.before(spark, _extracts(spark, source, 0), history, snap=0)
    return plan.read_run(history, run_id)


def restated_before_capture(spark: SparkSession, source: str, store: str | None = None,
                            until: datetime = FIRST_EXTRACT_END) -> DataFrame:
    """Open a run with the rows extracted up to `until`, redo it with all rows, and return the figures that changed."""
    history, extracts = _store(spark, store), _extracts(spark, source, 0)
    run_id = plan.before(spark, extracts.until(until), history, snap=0)
    return plan.restate_before(spark, extracts, history, run_id)


def census_capture(spark: SparkSession, source: str, run_id: int = 1, code: str = BEFORE,
                   snap: int = 0, store: str | None = None) -> DataFrame:
    """Store one capture of snapshot `snap` under (run_id, code); return its rows."""
    history = _store(spark, store)
    return plan.capture(spark, _extracts(spark, source, snap), history, run_id, code, snap)


def _before_and_after(spark: SparkSession, source: str, history: HistoryStore, repeat: int = 1) -> int | None:
    plan.before(spark, _extracts(spark, source, 0), history, snap=0)
    run_id = None
    for _ in range(repeat):
        run_id = plan.after(spark, _extracts(spark, source, 1), history, snap=1)
    return run_id


def upgrade_after_capture(spark: SparkSession, source: str, store: str | None = None) -> DataFrame:
    """Before capture, then the after step; return every stored row of the run."""
    history = _store(spark, store)
    run_id = _before_and_after(spark, source, history)
    if run_id is None:
        return spark.createDataFrame([], schemas.CAPTURE_SCHEMA)
    return plan.read_run(history, run_id)


def upgrade_after_rerun(spark: SparkSession, source: str, store: str | None = None) -> DataFrame:
    """The after step run twice; the run's rows equal those of one clean attempt."""
    history = _store(spark, store)
    run_id = _before_and_after(spark, source, history, repeat=2)
    if run_id is None:
        return spark.createDataFrame([], schemas.CAPTURE_SCHEMA)
    return plan.read_run(history, run_id)


def upgrade_drift_report(spark: SparkSession, source: str, store: str | None = None) -> DataFrame:
    """Store B, A and M censuses, then rebuild the difference rows from them alone."""
    history = _store(spark, store)
    run_id = plan.before(spark, _extracts(spark, source, 0), history, snap=0)
    plan.capture_after(spark, _extracts(spark, source, 1), history, run_id, snap=1)
    plan.compare(spark, history, run_id)
    return plan.read_run(history, run_id, list(DIFFERENCE_CODES)).select(*DRIFT_COLUMNS)


def read_run_history(spark: SparkSession, source: str, store: str | None = None,
                     codes=(BEFORE, AFTER, RETAINED)) -> DataFrame:
    """After a full before/after run, the object history rows of the run with types in `codes`."""
    history = _store(spark, store)
    run_id = _before_and_after(spark, source, history)
    return history.rows(schemas.OBJECT, run_id, list(codes))


def append_census_history(spark: SparkSession, source: str, run_id: int = 1, code: str = BEFORE,
                          store: str | None = None) -> DataFrame:
    """Add the object census of snapshot 0 to the object history under (run_id, code)."""
    history = _store(spark, store)
    rows = reports.labelled_census(_extracts(spark, source, 0), schemas.OBJECT, snap=0)
    return plan.append_census(history, schemas.OBJECT, rows, run_id, code)


def replace_run_stage(spark: SparkSession, source: str, store: str | None = None) -> DataFrame:
    """After a before capture, replace the run's object rows of types A and M with the
    object censuses of snapshot 1 (M limited to the before mark); return the run's rows."""
    history = _store(spark, store)
    run_id = plan.before(spark, _extracts(spark, source, 0), history, snap=0)
    snapshot = _extracts(spark, source, 1)
    states = [State(AFTER, 1), plan.retained_state(history, run_id, 1)]
    wide = labels.label_family(census.object_wide(snapshot, states), snapshot, schemas.OBJECT)
    rows = census.to_long(wide, schemas.OBJECT, states)
    return plan.replace_stage(history, schemas.OBJECT, run_id, [AFTER, RETAINED], rows)


def census_write_check(spark: SparkSession, source: str, snap: int = 1) -> DataFrame:
    """Problems storing the censuses of snapshot `snap` would hit; no rows when none."""
    return checks.census_problems(_extracts(spark, source, snap), snap)


def next_run(spark: SparkSession, source: str) -> DataFrame:
    """Id and tag of a new run on an empty ledger, tagged with snapshot 0's base version."""
    return runs.next_run(runs.empty_ledger(spark), load_snapshot(spark, source, 0, VERSION), 0)


def _first_run(spark: SparkSession, source: str) -> DataFrame:
    """The ledger of a new store once snapshot 0's run is opened."""
    return runs.next_run(runs.empty_ledger(spark), load_snapshot(spark, source, 0, VERSION), 0)


def latest_run(spark: SparkSession, source: str) -> DataFrame:
    """The run an after capture of snapshot 1 belongs to, by version prefix."""
    return runs.latest_run(_first_run(spark, source), load_snapshot(spark, source, 1, VERSION), 1)


def latest_run_exact_version(spark: SparkSession, source: str) -> DataFrame:
    """As latest_run, matching the tag's version exactly."""
    return runs.latest_run(_first_run(spark, source), load_snapshot(spark, source, 1, VERSION), 1, exact_version=True)


def run_marks(spark: SparkSession, source: str, store: str | None = None) -> DataFrame:
    """High-water marks stored by a full before/after run (B and A, none for M)."""
    history = _store(spark, store)
    run_id = _before_and_after(spark, source, history)
    return history.marks(run_id).where(F.lit(run_id is not None))


def census_history_summary(spark: SparkSession, source: str, store: str | None = None) -> DataFrame:
    """Audit of a run after its after step was run twice: per census family and
    type code, the rows the run holds, the stage holding them and how many
    committed versions that stage has kept (2 for the rerun stages, 1 for 'B')."""
    history = _store(spark, store)
    run_id = _before_and_after(spark, source, history, repeat=2)
    if run_id is None:
        return spark.createDataFrame([], "id int, census string, type string, stage string, rows bigint, "
                                         "versions bigint")
    counts = (plan.read_run(history, run_id).groupBy("id", "census", "type")
              .agg(F.count(F.lit(1)).alias("rows"))
              .withColumn("stage", stage_column(F.col("type"))))
    return (counts.join(history.stage_versions(), ["id", "stage"], "left")
            .select("id", "census", "type", "stage", "rows", "versions"))


def upgrade_exact_totals(spark: SparkSession, source: str, store: str | None = None) -> DataFrame:
    """A whole upgrade comparison with exact totals. The run also refuses an after
    step that would limit totals to 32 bits, and stays as it was."""
    history = _store(spark, store)
    run_id = plan.before(spark, _extracts(spark, source, 0), history, snap=0, exact_totals=True)
    after = _extracts(spark, source, 1)
    try:
        plan.after(spark, after, history, snap=1, run_id=run_id)
    except plan.TotalsMismatch:
        plan.after(spark, after, history, snap=1, run_id=run_id, exact_totals=True)
        return plan.read_run(history, run_id)
    raise RuntimeError(f"run {run_id} accepted an after step of another totals mode")


class Interrupted(RuntimeError):
    """An after step was stopped before its commit."""


def _interrupt() -> None:
    raise Interrupted("stopped before the commit")


def interrupted_after_capture(spark: SparkSession, source: str, store: str | None = None) -> DataFrame:
    """What a run holds after a complete upgrade step on snapshot 0 and one on
    snapshot 1 that is stopped when its rows are written but not committed:
    nothing of snapshot 1."""
    history = _store(spark, store)
    start = _extracts(spark, source, 0)
    run_id = plan.before(spark, start, history, snap=0)
    plan.after(spark, start, history, snap=0, run_id=run_id)
    try:
        plan.after(spark, _extracts(spark, source, 1), history, snap=1, run_id=run_id,
                   before_commit=_interrupt)
    except Interrupted:
        return plan.read_runs_and_marks(HistoryStore(spark, history.root), [run_id])
    raise RuntimeError(f"the after step of run {run_id} was not stopped")


def retained_capture_without_mark(spark: SparkSession, source: str, store: str | None = None) -> DataFrame:
    """Everything stored by a before capture (run 1), an after capture (run 2) and a
    retained capture of run 2, which stores nothing as that run has no before mark."""
    history = _store(spark, store)
    for run_id, code, snap in ((1, BEFORE, 0), (2, AFTER, 1), (2, RETAINED, 1)):
        plan.capture(spark, _extracts(spark, source, snap), history, run_id, code, snap)
    return plan.read_runs_and_marks(history, [1, 2])
