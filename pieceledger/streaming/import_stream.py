"""Apply snapshots to the stored state as they arrive, one snapshot per batch.

Arrivals are announced by small manifest files, one per snapshot, each a
JSON line ``{"snapshot_id": k, "path": "<folder of members>"}`` dropped into
a manifest folder.  The file source takes manifests oldest first by
modification time and ``maxFilesPerTrigger=1`` makes every micro-batch one
snapshot, so snapshots are merged in arrival order.  The members themselves
stay in their own (multi-file) folders and are read in parallel by the
batch; only the one-line manifest rows reach the driver.

Each batch commits a version of the ranged state, which lists the snapshots applied so
far.  Progress is also kept in the stream's checkpoint folder.  After a stop, the stream
resumes at the first snapshot whose batch was not committed; a replayed batch finds its
snapshot on the list and changes nothing.

With an as-of epoch, the per-piece duplicate report follows the state: each batch adds
what its changed deals bring, and lists the pieces that are in the report for the first
time (see ``duplicate_log``).
"""

from __future__ import annotations

import json
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pieceledger.operators import clients, deals
from pieceledger.plans import import_job
from pieceledger.plans.publish_job import land_members
from pieceledger.sources.duplicate_log import DuplicateLog
from pieceledger.sources.ranged_state import RangedState
from pieceledger.sources.store import Store, committed

MANIFEST_SCHEMA = "snapshot_id bigint, path string"


def announce_snapshot(
    spark: SparkSession, manifest_dir: str, snapshot_id: int, path: str, arrived_at_ms: int | None = None
) -> str:
    """Drop the manifest announcing one snapshot; returns the manifest's path.

    The file is created whole (never appended to), so the stream never sees
    a partial manifest.  ``arrived_at_ms`` sets its modification time, which
    is the order the stream applies snapshots in; by default it is now.
    Manifests with equal times are taken as the file system lists them.  Names
    hold the id with leading zeros, so a listing by name (HDFS, object stores)
    is in id order.
    """
    jvm = spark.sparkContext._jvm
    note = jvm.org.apache.hadoop.fs.Path(f"{manifest_dir.rstrip('/')}/snapshot-{int(snapshot_id):019d}.json")
    fs = note.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = fs.create(note, False)
    out.write(bytearray(json.dumps({"snapshot_id": int(snapshot_id), "path": path}).encode() + b"\n"))
    out.close()
    if arrived_at_ms is not None:
        fs.setTimes(note, int(arrived_at_ms), -1)
    return str(note)


def _done_marker(checkpoint_location: str, batch_id: int) -> str:
    """Batch numbers belong to one stream, so its markers lie in its own checkpoint."""
    return f"{checkpoint_location.rstrip('/')}/applied_batches/batch={batch_id}"


def duplicate_log(store: Store, as_of_epoch: int) -> DuplicateLog:
    """The store's incremental duplicate report for ``as_of_epoch``."""
    return DuplicateLog(store.spark, store.report_path("duplicate_log"), as_of_epoch)


def current_duplicates(store: Store, as_of_epoch: int) -> DataFrame:
    """The per-piece duplicate report after the last applied snapshot."""
    return duplicate_log(store, as_of_epoch).report(RangedState(store.spark, store.ranged_state_path).latest().step)


def duplicate_alerts(store: Store, as_of_epoch: int) -> DataFrame:
    """Every piece that came to be held by several clients, with the snapshot that first showed it."""
    return duplicate_log(store, as_of_epoch).alerts(RangedState(store.spark, store.ranged_state_path).latest().step)


def run_import_stream(
    spark: SparkSession,
    manifest_dir: str,
    store: Store,
    checkpoint_location: str,
    resolver: clients.Resolver | None = None,
    attach: Callable[[DataFrame], DataFrame] | None = None,
    report_as_of_epoch: int | None = None,
    read_members: Callable[[SparkSession, str], DataFrame] | None = None,
    initial_state: DataFrame | None = None,
    initial_mapping: DataFrame | None = None,
) -> int:
    """Apply every announced snapshot not applied yet; returns the batches run now.

    With ``resolver``, clients still lacking an address are looked up after
    each snapshot.  With ``report_as_of_epoch``, the per-piece duplicate
    report is kept current.  The initial tables only count in a new store.
    """
    state = RangedState(spark, store.ranged_state_path)
    if not state.exists():
        state.create(initial_state if initial_state is not None else state.empty())
    store.bootstrap_mapping(initial_mapping)
    log = None
    if report_as_of_epoch is not None:
        log = duplicate_log(store, report_as_of_epoch)
        log.start(state.read(), state.latest().step)
    reader = read_members or (lambda s, path: s.read.parquet(path))
    ran = []

    def apply(batch: DataFrame, batch_id: int) -> None:
        if committed(spark, _done_marker(checkpoint_location, batch_id)):
            return
        for note in batch.orderBy("snapshot_id").collect():
            members = reader(spark, note.path).filter(F.col("snapshot_id") == note.snapshot_id)
            if note.snapshot_id not in state.applied():
                landed, _ = land_members(store, members, note.snapshot_id)
                follower = None if log is None else partial(log.record, snapshot_id=note.snapshot_id)
                state.apply(deals.collapse_repeated_keys(landed), note.snapshot_id, follower=follower)
            if resolver is not None:
                import_job.resolve_addresses(store, state.read(), members, resolver, attach, run=f"snapshot-{note.snapshot_id}")
        spark.createDataFrame([(batch_id,)], "batch_id long").write.mode("errorifexists").parquet(
            _done_marker(checkpoint_location, batch_id)
        )
        ran.append(batch_id)

    query = (
        spark.readStream.schema(MANIFEST_SCHEMA)
        .option("maxFilesPerTrigger", 1)
        .option("maxFileAge", "36500d")  # an announcement is never too old to apply
        .json(manifest_dir)
        .writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint_location)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return len(ran)
