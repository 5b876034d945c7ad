"""The deal state in ranges of deal ids, of which a new version rewrites only the changed ones.

- ``parts/write-<id>/range=<r>/`` holds the deals of one range, laid out for lookups by
  piece, client and provider.  A finished folder is never written again.
- ``versions/v=<n>/`` is a small list: the folders that make up the state, and the
  snapshots applied and withdrawn so far.  A version is committed when Spark's
  ``_SUCCESS`` marker is there.  Folders of a write that was stopped are on no list, so
  they are never read.

That a snapshot was applied and what it changed are committed together, so none is
applied twice.  Tables that follow the state are told of each change just before it is
committed, with its step: the number of changes up to it.  Entries of a step that is not
committed are written again when it is repeated.  One writer at a time is assumed.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pieceledger.config import DEAL_COLUMNS, DEAL_SCHEMA, STATE_COLUMNS
from pieceledger.operators.merge import upsert_deals
from pieceledger.session import cached
from pieceledger.sources.lookup_layout import lookup_key
from pieceledger.sources.store import commit_next, committed, latest_committed, partitions, versions

#: Deal ids are 32-bit integers, so there are at most 215 ranges.
IDS_PER_RANGE = 10_000_000

_LIST = "range bigint, folder string, applied array<bigint>, withdrawn array<bigint>"

#: Called with the step, and the changed deals as they were and as they will be.
Follower = Callable[[int, DataFrame, DataFrame], None]


class Version(NamedTuple):
    """What one committed version consists of."""

    folders: dict[int, str]
    applied: list[int]
    withdrawn: list[int]

    @property
    def step(self) -> int:
        return len(self.applied) + len(self.withdrawn)


class RangedState:
    def __init__(self, spark: SparkSession, root: str, ids_per_range: int = IDS_PER_RANGE):
        self.spark = spark
        self.root = root.rstrip("/")
        self.ids_per_range = ids_per_range

    def _version(self, path: str | None) -> Version:
        if path is None:
            raise FileNotFoundError(f"no committed state under {self.root}")
        rows = self.spark.read.schema(_LIST).parquet(path).collect()
        (snapshots,) = (r for r in rows if r["folder"] is None)
        return Version({r["range"]: r["folder"] for r in rows if r["folder"]}, list(snapshots["applied"]), list(snapshots["withdrawn"] or []))

    def latest(self) -> Version:
        return self._version(latest_committed(self.spark, f"{self.root}/versions"))

    def _commit(self, version: Version) -> None:
        rows = [(None, None, version.applied, version.withdrawn), *((r, folder, None, None) for r, folder in sorted(version.folders.items()))]
        commit_next(self.spark.createDataFrame(rows, _LIST).coalesce(1), f"{self.root}/versions")

    def _read(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self.empty()
        return self.spark.read.schema(DEAL_SCHEMA).parquet(*(f"{self.root}/{folder}" for folder in folders)).select(*DEAL_COLUMNS)

    def _range(self) -> Column:
        return F.floor(F.col("deal_id") / self.ids_per_range)

    def _write(self, rows: DataFrame, like: DataFrame, ranges: list[int], files: int | None) -> dict[int, str]:
        """Write the rows of ``ranges``; ``like`` has the values to lay them out by."""
        if not ranges:
            return {}
        folder = f"parts/write-{uuid.uuid4().hex}"
        placed = rows.withColumn("range", self._range()).withColumn("_place", lookup_key(like))
        keys = [F.col("range"), F.col("_place"), F.col("piece_cid")]
        spread = placed.repartitionByRange(files, *keys) if files else placed.repartitionByRange(*keys)
        spread.sortWithinPartitions(*keys).drop("_place").write.partitionBy("range").parquet(f"{self.root}/{folder}")
        return {r: f"{folder}/range={r}" for r in partitions(self.spark, f"{self.root}/{folder}", "range")}

    def _ranges(self, rows: DataFrame) -> list[int]:
        return [r["range"] for r in rows.select(self._range().alias("range")).distinct().collect()]

    def empty(self) -> DataFrame:
        return self.spark.createDataFrame([], DEAL_SCHEMA)

    def exists(self) -> bool:
        return latest_committed(self.spark, f"{self.root}/versions") is not None

    def create(self, initial: DataFrame, files: int | None = None) -> None:
        """Store ``initial`` as the first version, unless there is one."""
        if not self.exists():
            rows = initial.select(*DEAL_COLUMNS)
            self._commit(Version(self._write(rows, rows, self._ranges(rows), files), [], []))

    def read(self) -> DataFrame:
        return self._read(list(self.latest().folders.values()))

    def read_first(self) -> DataFrame:
        """The state before any snapshot was applied."""
        folder = f"{self.root}/versions"
        first = next((v for v in versions(self.spark, folder) if committed(self.spark, f"{folder}/v={v}")), None)
        return self._read(list(self._version(None if first is None else f"{folder}/v={first}").folders.values()))

    def applied(self) -> list[int]:
        """Snapshots applied so far, in their order; withdrawn ones stay listed, so they are not applied again."""
        return self.latest().applied

    def apply(self, incoming: DataFrame, snapshot_id: int, files: int | None = None, follower: Follower | None = None) -> list[int]:
        """Merge one collapsed snapshot and commit it; returns the ranges that were written.

        Only ranges with a new deal or a changed state are written.  To find them the
        ids and states of all deals are read, and no other column.
        """
        now = self.latest()
        if snapshot_id in now.applied:
            return []
        before = self._read(list(now.folders.values())).select("deal_id", F.struct(*STATE_COLUMNS).alias("_before"))
        changed = incoming.join(before, "deal_id", "left").filter(~F.struct(*STATE_COLUMNS).eqNullSafe(F.col("_before")))
        changed = cached(changed.select(*DEAL_COLUMNS))
        ranges = self._ranges(changed)
        stored = self._read([now.folders[r] for r in ranges if r in now.folders])
        folders = now.folders | self._write(upsert_deals(stored, changed), stored.union(changed), ranges, files)
        after = Version(folders, [*now.applied, snapshot_id], now.withdrawn)
        if follower is not None:
            old = stored.join(changed.select("deal_id"), "deal_id", "semi")
            follower(after.step, old, upsert_deals(old, changed))
        self._commit(after)
        changed.unpersist()
        return sorted(ranges)

    def withdraw(self, snapshot_id: int, held: DataFrame, corrected: DataFrame, files: int | None = None, follower: Follower | None = None) -> list[int]:
        """Take back an applied snapshot and commit the result; returns the ranges that were written.

        ``held`` has the ids of the snapshot's deals, and ``corrected`` those deals as
        they are without it; deals missing there leave the state.
        """
        now = self.latest()
        if snapshot_id not in now.applied or snapshot_id in now.withdrawn:
            return []
        ids = held.select("deal_id").distinct()
        ranges = self._ranges(ids)
        stored = self._read([now.folders[r] for r in ranges if r in now.folders])
        kept = stored.join(ids, "deal_id", "anti").select(*DEAL_COLUMNS).union(corrected.select(*DEAL_COLUMNS))
        untouched = {r: folder for r, folder in now.folders.items() if r not in ranges}
        after = Version(untouched | self._write(kept, stored, ranges, files), now.applied, [*now.withdrawn, snapshot_id])
        if follower is not None:
            follower(after.step, stored.join(ids, "deal_id", "semi"), corrected)
        self._commit(after)
        return sorted(ranges)
