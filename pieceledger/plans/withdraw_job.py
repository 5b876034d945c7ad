"""Take one bad snapshot back after later ones were applied.

The deals that the snapshot held are built anew from the first state and all other
landed snapshots, in the order they were applied.  All other deals keep their rows, and
ranges of the state without such deals are not written.  The new version records the
withdrawal, so a restarted import does not apply the snapshot again, and withdrawing it
twice changes nothing.

Command line::

    spark-submit --py-files pieceledger.zip pieceledger/plans/withdraw_job.py \\
        --store <folder> --snapshot-id <k>
"""

from __future__ import annotations

import argparse

from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from pieceledger.config import DEAL_SCHEMA
from pieceledger.operators import merge
from pieceledger.sources.ranged_state import RangedState
from pieceledger.sources.store import Store

LANDED_SCHEMA = StructType([StructField("snapshot_id", LongType()), StructField("seq", LongType()), *DEAL_SCHEMA.fields])


def withdraw_snapshot(store: Store, snapshot_id: int) -> list[int]:
    """Commit the state as if ``snapshot_id`` had never arrived; returns the ranges that were written.

    The duplicate report of the stream counts the new state at its next run.
    """
    spark = store.spark
    state = RangedState(spark, store.ranged_state_path)
    now = state.latest()
    if snapshot_id not in now.applied or snapshot_id in now.withdrawn:
        return []
    landed = spark.read.schema(LANDED_SCHEMA).parquet(store.landing_path)
    held = landed.filter(F.col("snapshot_id") == snapshot_id).select("deal_id").distinct()
    others = [k for k in now.applied if k != snapshot_id and k not in now.withdrawn]
    order = spark.createDataFrame(list(zip(others, range(len(others)))), "snapshot_id bigint, step bigint")
    first = state.read_first().join(held, "deal_id", "semi")
    later = landed.filter(F.col("snapshot_id").isin(others)).join(held, "deal_id", "semi")
    return state.withdraw(snapshot_id, held, merge.merge_through(first, later, order, None))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Withdraw one applied snapshot from the stored state.")
    parser.add_argument("--store", required=True, help="Root folder of the table store")
    parser.add_argument("--snapshot-id", type=int, required=True)
    args = parser.parse_args(argv)
    from pieceledger.session import build_session

    print(f"ranges written: {withdraw_snapshot(Store(build_session('pieceledger-withdraw'), args.store), args.snapshot_id)}")


if __name__ == "__main__":
    main()
