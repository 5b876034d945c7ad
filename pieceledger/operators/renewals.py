"""Deals that renew an earlier deal of the same client and piece."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Seven days of 30-second epochs.
RENEWAL_WINDOW = 20_160


def all_deals(stored: DataFrame, past: DataFrame) -> DataFrame:
    """The stored deals and the archived ones that are not stored."""
    return stored.select(*past.columns).unionByName(past.join(stored.select("deal_id"), "deal_id", "left_anti"))


def client_deal_renewals(deals: DataFrame, window: int = RENEWAL_WINDOW) -> DataFrame:
    """Each deal that starts at most ``window`` epochs after another one ended, with the latest such deal.

    Ends and starts are put on one time line per client and piece, and every
    start looks back to the last end, so no pairs are built.  The time line is
    cut into stretches one window long; an end also counts in the stretch after
    its own.  A client that stores one piece very often is thus spread over many
    groups.
    """
    length = int(window) + 1
    stretch = lambda epoch: F.floor(F.col(epoch) / F.lit(length))
    sealed = deals.filter("verified_deal AND sector_start_epoch > 0 AND slash_epoch < 0")
    ended = F.struct(F.col("end_epoch").alias("epoch"), "deal_id", "provider")
    ends = sealed.select(
        "client", "piece_cid", F.explode(F.array(stretch("end_epoch"), stretch("end_epoch") + 1)).alias("_stretch"),
        F.col("end_epoch").alias("_at"), F.lit(0).alias("_kind"), "deal_id", ended.alias("_end"),
    )
    starts = sealed.select(
        "client", "piece_cid", stretch("start_epoch").alias("_stretch"),
        F.col("start_epoch").alias("_at"), F.lit(1).alias("_kind"), "deal_id", "provider", "piece_size",
    )
    line = Window.partitionBy("client", "piece_cid", "_stretch").orderBy("_at", "_kind", "deal_id")
    so_far = line.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    events = ends.unionByName(starts, allowMissingColumns=True)
    # A deal of no length ends where it starts; it then renews the deal before itself.
    earlier = line.rowsBetween(Window.unboundedPreceding, -1)
    events = events.withColumn("_before", F.when(F.col("_kind") == 0, F.last("_end", ignorenulls=True).over(earlier)))
    last = F.last("_end", ignorenulls=True).over(so_far)
    second = F.last(F.when(F.col("_kind") == 0, F.struct("_before")), ignorenulls=True).over(so_far)["_before"]
    found = events.withColumn("_last", last).withColumn("_second", second).filter("_kind = 1")
    found = found.withColumn("_renewed", F.when(F.col("_last.deal_id") == F.col("deal_id"), F.col("_second")).otherwise(F.col("_last")))
    gap = F.col("_at") - F.col("_renewed.epoch")
    return found.filter(gap <= int(window)).select(
        "deal_id", "client", "piece_cid", "provider", "piece_size",
        F.col("_renewed.deal_id").alias("previous_deal_id"),
        gap.cast("long").alias("gap_epochs"),
        (F.col("provider") == F.col("_renewed.provider")).alias("same_provider"),
    )
