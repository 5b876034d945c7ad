"""The per-piece duplicate report, kept current by what each change of the state brings.

Every step of the state adds three small tables under the log's folder:

- ``counts/change=<step>/``: signed changes to the number and bytes of active deals per
  piece, client and provider.
- ``pieces/change=<step>/``: new report rows of the pieces that the step touched.  A piece
  that left the report has a row with fewer than two clients.
- ``alerts/step=<step>/``: pieces that are in the report for the first time.

To refresh the report, a step reads its own changed deals, and the counts of the pieces
they are on.  Counts are cut into parts by piece, so a small change reads few parts.
After every ``steps_between_bases`` changes, counts and rows are added up in a new base
(``base=<step>``), and readers start there.

A step is written before the state commits it and replaces its own folders when it is
repeated.  Readers name the step they want, so they never see one that is not committed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pieceledger.config import SUM_TYPE
from pieceledger.operators.filters import active_deals
from pieceledger.operators.reports import exact_sum
from pieceledger.session import cached
from pieceledger.sources.store import committed, partitions

PARTY = ["piece_cid", "client", "provider"]
_COUNTS = "piece_cid string, client string, provider string, deals bigint, bytes decimal(38,0), part int"
_PIECES = "piece_cid string, num_distinct_clients bigint, total_piece_size decimal(38,0), num_deals bigint, num_distinct_providers bigint"
_ALERTS = "piece_cid string, snapshot_id bigint, clients array<string>, num_deals bigint, total_piece_size decimal(38,0)"


def party_counts(deals: DataFrame, as_of_epoch: int) -> DataFrame:
    """Number and bytes of the active deals of each client and provider on each piece."""
    return active_deals(deals, as_of_epoch).groupBy(*PARTY).agg(F.count(F.lit(1)).alias("deals"), exact_sum("piece_size").alias("bytes"))


def _added_up(counts: DataFrame) -> DataFrame:
    total = counts.groupBy(*PARTY).agg(F.sum("deals").alias("deals"), F.sum("bytes").cast(SUM_TYPE).alias("bytes"))
    return total.filter((F.col("deals") != 0) | (F.col("bytes") != 0))


def count_changes(before: DataFrame, after: DataFrame, as_of_epoch: int) -> DataFrame:
    """What changes in ``party_counts`` when the deals ``before`` become those ``after``."""
    gone = party_counts(before, as_of_epoch).withColumns({"deals": -F.col("deals"), "bytes": (-F.col("bytes")).cast(SUM_TYPE)})
    return _added_up(party_counts(after, as_of_epoch).unionByName(gone))


def piece_rows(counts: DataFrame) -> DataFrame:
    """Report rows from added-up counts, also of pieces with a single client."""
    return counts.groupBy("piece_cid").agg(
        F.count_distinct("client").alias("num_distinct_clients"), F.sum("bytes").cast(SUM_TYPE).alias("total_piece_size"),
        F.sum("deals").alias("num_deals"), F.count_distinct("provider").alias("num_distinct_providers"),
    )


class DuplicateLog:
    def __init__(self, spark: SparkSession, root: str, as_of_epoch: int, parts: int = 16, steps_between_bases: int = 32):
        """``parts`` must stay the same for the life of a log."""
        self.spark = spark
        self.root = f"{root.rstrip('/')}/as_of={int(as_of_epoch)}"
        self.as_of_epoch = int(as_of_epoch)
        self.parts = parts
        self.steps_between_bases = steps_between_bases

    def _write_counts(self, counts: DataFrame, name: str) -> None:
        placed = counts.withColumn("part", F.pmod(F.xxhash64("piece_cid"), F.lit(self.parts)).cast("int"))
        # By range, so that several tasks share the part of a piece with very many parties.
        placed.repartitionByRange("part", "piece_cid", "client").write.mode("overwrite").partitionBy("part").parquet(f"{self.root}/counts/{name}")

    def _base(self, step: int) -> int | None:
        """The last base that readers of ``step`` can start from."""
        bases = partitions(self.spark, f"{self.root}/pieces", "base")
        return max((b for b in bases if b <= step and committed(self.spark, f"{self.root}/pieces/base={b}")), default=None)

    def _read(self, table: str, schema: str, step: int) -> DataFrame:
        """Rows of the base and all changes after it up to ``step``, with the step that wrote them."""
        base = self._base(step)
        rows = self.spark.read.schema(schema).parquet(f"{self.root}/{table}/base={base}").withColumn("step", F.lit(base))
        for k in range(base + 1, step + 1):
            rows = rows.unionByName(self.spark.read.schema(schema).parquet(f"{self.root}/{table}/change={k}").withColumn("step", F.lit(k)))
        return rows

    def _write_base(self, counts: DataFrame, step: int) -> None:
        self._write_counts(counts, f"base={step}")
        stored = self.spark.read.schema(_COUNTS).parquet(f"{self.root}/counts/base={step}")
        piece_rows(stored).filter("num_distinct_clients > 1").write.mode("overwrite").parquet(f"{self.root}/pieces/base={step}")

    def _known(self, before_step: int) -> DataFrame:
        steps = [k for k in partitions(self.spark, f"{self.root}/alerts", "step") if k < before_step]
        paths = [f"{self.root}/alerts/step={k}" for k in steps]
        return self.spark.read.schema(_ALERTS).parquet(*paths) if paths else self.spark.createDataFrame([], _ALERTS)

    def follows(self, step: int) -> bool:
        """Whether the log holds every change up to ``step``."""
        base = self._base(step)
        return base is not None and all(committed(self.spark, f"{self.root}/pieces/change={k}") for k in range(base + 1, step + 1))

    def start(self, state: DataFrame, step: int) -> None:
        """Count the whole state at ``step``, unless the log has followed it so far.

        Pieces that are in the report now count as known and give no alert later.
        """
        if self.follows(step):
            return
        self._write_base(party_counts(state, self.as_of_epoch), step)
        known = self.report(step).join(self._known(step).select("piece_cid"), "piece_cid", "anti").select("piece_cid")
        self.spark.createDataFrame([], _ALERTS).unionByName(known, allowMissingColumns=True).write.mode("overwrite").parquet(f"{self.root}/alerts/step={step}")

    def record(self, step: int, before: DataFrame, after: DataFrame, snapshot_id: int) -> None:
        """Add the change of the state that ``snapshot_id`` brings at ``step``."""
        if step - 1 - self._base(step - 1) >= self.steps_between_bases:
            self._write_base(_added_up(self._read("counts", _COUNTS, step - 1)), step - 1)
        self._write_counts(count_changes(before, after, self.as_of_epoch), f"change={step}")
        changed = self.spark.read.schema(_COUNTS).parquet(f"{self.root}/counts/change={step}")
        touched = partitions(self.spark, f"{self.root}/counts/change={step}", "part")
        pieces = changed.select("piece_cid").distinct()
        counts = self._read("counts", _COUNTS, step).filter(F.col("part").isin(touched)).join(pieces, "piece_cid", "semi")
        counts = cached(_added_up(counts))
        rows = pieces.join(piece_rows(counts), "piece_cid", "left").fillna(0)
        rows.write.mode("overwrite").parquet(f"{self.root}/pieces/change={step}")

        shared = self.spark.read.schema(_PIECES).parquet(f"{self.root}/pieces/change={step}").filter("num_distinct_clients > 1")
        new = shared.join(self._known(step).select("piece_cid"), "piece_cid", "anti")
        clients = counts.join(new.select("piece_cid"), "piece_cid", "semi").groupBy("piece_cid").agg(F.array_sort(F.collect_set("client")).alias("clients"))
        alerts = new.join(clients, "piece_cid").select("piece_cid", F.lit(snapshot_id).cast("long").alias("snapshot_id"), "clients", "num_deals", "total_piece_size")
        alerts.write.mode("overwrite").parquet(f"{self.root}/alerts/step={step}")
        counts.unpersist()

    def report(self, step: int) -> DataFrame:
        """Pieces with active deals of two clients or more after ``step``, as in the full report."""
        rows = self._read("pieces", _PIECES, step)
        values = [c for c in rows.columns if c not in ("piece_cid", "step")]
        last = rows.groupBy("piece_cid").agg(F.max_by(F.struct(*values), "step").alias("last"))
        return last.select("piece_cid", "last.*").filter("num_distinct_clients > 1")

    def alerts(self, step: int) -> DataFrame:
        """Each piece that came into the report up to ``step``, as it was right after the snapshot that brought it."""
        return self._known(step + 1).filter("snapshot_id IS NOT NULL")
