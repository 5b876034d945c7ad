"""Merging snapshots into the stored deal state.

The merge rule: a new deal id is inserted whole; a known id keeps its eleven
proposal columns and takes the three state columns of the incoming row, even
when they are older; ids absent from the snapshot stay as they are.  There is
no version check, so applying an older snapshot after a newer one moves state
backwards (see ``state_regressions``).

Applying snapshots 1..k one after another has a closed form, which lets every
"state after snapshot k" be computed in one pass instead of k sequential
joins: the proposal of a deal comes from the stored row, else from the first
applied snapshot holding it; its state comes from the last applied snapshot
holding it, else from the stored row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pieceledger.config import DEAL_COLUMNS, PROPOSAL_COLUMNS, STATE_COLUMNS


def upsert_deals(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge one collapsed snapshot (one row per deal_id) into the stored state.

    A full outer join on deal_id: both sides are hash-partitioned on the key,
    and the result stays partitioned on it for the write that follows.
    """
    s = stored.select(*DEAL_COLUMNS).alias("s")
    i = incoming.select(*DEAL_COLUMNS).alias("i")
    merged = s.join(i, F.col("s.deal_id") == F.col("i.deal_id"), "full")
    return merged.select(
        F.coalesce(F.col("s.deal_id"), F.col("i.deal_id")).alias("deal_id"),
        *[F.coalesce(F.col(f"s.{c}"), F.col(f"i.{c}")).alias(c) for c in PROPOSAL_COLUMNS],
        *[F.coalesce(F.col(f"i.{c}"), F.col(f"s.{c}")).alias(c) for c in STATE_COLUMNS],
    )


def apply_order_by_arrival(files: DataFrame) -> DataFrame:
    """Apply snapshots in the order their files landed, ties by snapshot_id."""
    w = Window.orderBy(F.col("arrived_at").asc(), F.col("snapshot_id").asc())
    return files.select("snapshot_id", F.row_number().over(w).cast("long").alias("step"))


def _with_steps(incoming: DataFrame, order: DataFrame | None) -> DataFrame:
    """``incoming`` with the apply step of each row's snapshot: its place in ``order``, else the snapshot id itself."""
    if order is None:
        return incoming.withColumn("step", F.col("snapshot_id").cast("long"))
    return incoming.join(F.broadcast(order), "snapshot_id")


def _apply_key(rows: DataFrame) -> F.Column:
    """Order of incoming rows: apply step, then position in the file when present."""
    return F.struct("step", "seq") if "seq" in rows.columns else F.struct("step")


def merge_through(stored: DataFrame, incoming: DataFrame, order: DataFrame | None, last_step: int | None) -> DataFrame:
    """State after applying, in ``order``, every snapshot with step <= ``last_step``.

    ``incoming`` holds deal rows tagged with ``snapshot_id``: either one row
    per (snapshot_id, deal_id), or the accepted members themselves with
    their ``seq``.  Given members, one aggregation keyed by deal_id takes the
    proposal with the smallest (step, seq) and the state with the largest,
    which is what collapsing each snapshot and applying them in turn would
    give, with one shuffle instead of two.  ``order`` maps each snapshot to
    its apply step; it has one row per snapshot file, so it is broadcast.
    Without it, snapshots are applied by ascending id.
    With ``last_step`` None, all snapshots are applied.
    """
    steps = _with_steps(incoming, order)
    if last_step is not None:
        steps = steps.filter(F.col("step") <= F.lit(int(last_step)))
    key = _apply_key(steps)
    latest = steps.groupBy("deal_id").agg(
        F.min_by(F.struct(*PROPOSAL_COLUMNS), key).alias("_p"),
        F.max_by(F.struct(*STATE_COLUMNS), key).alias("_s"),
    )
    latest = latest.select(
        "deal_id",
        *[F.col(f"_p.{c}").alias(c) for c in PROPOSAL_COLUMNS],
        *[F.col(f"_s.{c}").alias(c) for c in STATE_COLUMNS],
    )
    return upsert_deals(stored, latest)


def _no_steps() -> F.Column:
    """An empty list of (step, state) entries."""
    state = ",".join(f"{c}:int" for c in STATE_COLUMNS)
    return F.array().cast(f"array<struct<k:bigint,st:struct<{state}>>>")


def _held(first: F.Column, last: F.Column, state: F.Column) -> F.Column:
    """(step, state) for every step from ``first`` to ``last``."""
    return F.transform(F.sequence(first, F.greatest(last, first)), lambda k: F.struct(k.alias("k"), state.alias("st")))


def states_by_step(
    stored: DataFrame, incoming: DataFrame, last_step: int, proposal: list[str] = PROPOSAL_COLUMNS, order: DataFrame | None = None
) -> DataFrame:
    """The state after every apply step up to ``last_step``, as rows (step, deal_id, ``proposal`` and state columns).

    Only the named proposal columns are read and carried along.

    Step 0 is the stored state.  ``incoming`` is as for ``merge_through``.
    A deal's incoming rows, ordered by (step, seq), each hold from their step
    until the step of the next row; rows followed by another of the same step
    hold for no step.  One window over each deal's rows gives those spans and
    the deal's first proposal, and one outer join with the stored row adds
    the stored values (kept for the proposal; used for the state until the
    deal first appears), so the work is one shuffle of each side and linear
    in deals x steps.
    """
    steps = _with_steps(incoming, order)
    max_step = F.lit(int(last_step)).cast("long")

    key = _apply_key(steps)
    w = Window.partitionBy("deal_id").orderBy(key)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    spans = steps.select(
        "deal_id",
        "step",
        F.struct(*STATE_COLUMNS).alias("_state"),
        F.lead("step").over(w).alias("_next"),
        F.first(F.struct(*proposal)).over(whole).alias("_p"),
        F.min("step").over(whole).alias("_first"),
        (F.row_number().over(w) == 1).alias("_is_first"),
    )
    s = stored.select(
        "deal_id", F.struct(*proposal).alias("_sp"), F.struct(*STATE_COLUMNS).alias("_ss")
    )
    joined = s.join(spans, "deal_id", "full")
    end = F.coalesce(F.col("_next") - 1, max_step)
    span_steps = F.when(
        F.col("step").isNotNull() & (end >= F.col("step")), _held(F.col("step"), end, F.col("_state"))
    ).otherwise(_no_steps())
    stored_end = F.coalesce(F.col("_first") - 1, max_step)
    stored_steps = F.when(
        F.col("_sp").isNotNull() & (F.col("_is_first") | F.col("step").isNull()) & (stored_end >= 0),
        _held(F.lit(0).cast("long"), stored_end, F.col("_ss")),
    ).otherwise(_no_steps())
    rows = joined.select(
        "deal_id",
        F.coalesce(F.col("_sp"), F.col("_p")).alias("_prop"),
        F.explode(F.concat(stored_steps, span_steps)).alias("_r"),
    )
    return rows.select(
        "deal_id",
        F.col("_r.k").alias("step"),
        *[F.col(f"_prop.{c}").alias(c) for c in proposal],
        *[F.col(f"_r.st.{c}").alias(c) for c in STATE_COLUMNS],
    )


def _numbered_rows(stored: DataFrame, collapsed: DataFrame, order: DataFrame | None) -> DataFrame:
    """Every source row of a deal's state with its apply step: stored rows at step 0."""
    steps = _with_steps(collapsed, order).select("snapshot_id", "step", "deal_id", *STATE_COLUMNS)
    base = stored.select(
        F.lit(None).cast("long").alias("snapshot_id"), F.lit(0).cast("long").alias("step"), "deal_id", *STATE_COLUMNS
    )
    return base.unionByName(steps)


def state_versions(stored: DataFrame, collapsed: DataFrame, order: DataFrame | None) -> DataFrame:
    """Versions of each deal's state: (deal_id, valid_from, valid_to, state columns).

    Between its rows a deal's state is constant, so a version can only start
    at a step that holds a row for it.  A row opens a version when it is the
    deal's first or when its state differs from the row before; both windows
    are partitioned by deal, so each deal's few rows are handled together.
    """
    rows = _numbered_rows(stored, collapsed, order)
    w = Window.partitionBy("deal_id").orderBy("step")
    prev = [F.lag(c).over(w) for c in STATE_COLUMNS]
    changed = F.lit(False)
    for c, p in zip(STATE_COLUMNS, prev):
        changed = changed | p.isNull() | (F.col(c) != p)
    versions = rows.withColumn("_opens", changed).filter("_opens")
    return versions.select(
        "deal_id",
        F.col("step").cast("int").alias("valid_from"),
        F.lead("step").over(w).cast("int").alias("valid_to"),
        *STATE_COLUMNS,
    )


def state_regressions(stored: DataFrame, collapsed: DataFrame, order: DataFrame) -> DataFrame:
    """Merges that lower a deal's last_updated_epoch below its value just before."""
    rows = _numbered_rows(stored, collapsed, order)
    w = Window.partitionBy("deal_id").orderBy("step")
    with_prev = rows.withColumn("_before", F.lag("last_updated_epoch").over(w))
    return with_prev.filter((F.col("step") > 0) & (F.col("last_updated_epoch") < F.col("_before"))).select(
        "snapshot_id",
        "deal_id",
        F.col("_before").alias("before_last_updated_epoch"),
        F.col("last_updated_epoch").alias("after_last_updated_epoch"),
    )


def snapshot_state_changes(collapsed: DataFrame, snapshot_ids: DataFrame) -> DataFrame:
    """Deals added, removed or changed between snapshot k-1 and k.

    Each snapshot is joined to the one before by shifting its id by one, so
    one full outer join on (snapshot_id, deal_id) compares every pair of
    neighbours at once.  ``snapshot_ids`` lists the snapshots (one row per
    file); only k whose predecessor k-1 is also listed are compared.
    """
    cur = collapsed.select("snapshot_id", "deal_id", *[F.col(c).alias(f"new_{c}") for c in STATE_COLUMNS])
    prev = collapsed.select(
        (F.col("snapshot_id") + 1).alias("snapshot_id"), "deal_id", *[F.col(c).alias(f"old_{c}") for c in STATE_COLUMNS]
    )
    ids = snapshot_ids.select("snapshot_id")
    pairs = ids.join(ids.select((F.col("snapshot_id") + 1).alias("snapshot_id")), "snapshot_id")
    joined = cur.join(prev, ["snapshot_id", "deal_id"], "full").join(F.broadcast(pairs), "snapshot_id", "left_semi")
    differs = F.lit(False)
    for c in STATE_COLUMNS:
        differs = differs | (F.col(f"new_{c}") != F.col(f"old_{c}"))
    change = (
        F.when(F.col("old_slash_epoch").isNull(), "added")
        .when(F.col("new_slash_epoch").isNull(), "removed")
        .when(differs, "changed")
    )
    out = joined.withColumn("change", change).filter(F.col("change").isNotNull())
    return out.select(
        "snapshot_id",
        "deal_id",
        "change",
        *[f"old_{c}" for c in STATE_COLUMNS],
        *[f"new_{c}" for c in STATE_COLUMNS],
    )
