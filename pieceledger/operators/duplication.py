"""How content came to be stored by several clients: who copied whom, and how much on each day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pieceledger.config import SUM_TYPE
from pieceledger.operators.reports import exact_sum

#: The first whole day (UTC) after epoch 0, the epoch it begins at, and the epochs of a day.
FIRST_DAY, FIRST_DAY_EPOCH, EPOCHS_PER_DAY = "2020-08-25", 240, 2880


def client_copy_flows(deals: DataFrame) -> DataFrame:
    """What each client stored of the pieces that another client was the first to store.

    Verified deals with a sector start count, also when they have ended since.  Deals are
    added up per piece and client before they meet the piece's first client.
    """
    sealed = deals.filter("verified_deal AND sector_start_epoch > 0")
    first = sealed.groupBy("piece_cid").agg(F.min_by("client", F.struct("sector_start_epoch", "deal_id")).alias("first_client"))
    stored = sealed.groupBy("piece_cid", "client").agg(F.count(F.lit(1)).alias("deals"), exact_sum("piece_size").alias("bytes"))
    return stored.join(first, "piece_cid").filter("client <> first_client").groupBy("first_client", F.col("client").alias("copying_client")).agg(
        F.count(F.lit(1)).alias("pieces"), F.sum("deals").alias("deals"), F.sum("bytes").cast(SUM_TYPE).alias("bytes")
    )


def _first_day_from(epoch: Column) -> Column:
    """Number of the first day that begins at ``epoch`` or later."""
    return F.ceil(F.greatest(epoch - FIRST_DAY_EPOCH, F.lit(0)) / EPOCHS_PER_DAY)


def duplicate_storage_by_day(deals: DataFrame, last_epoch: int) -> DataFrame:
    """Active deals and bytes at the beginning of every day, and those on pieces of several clients.

    A deal is a plus on the day it becomes active and a minus on the day it no longer is,
    so its days are never listed.  Changes are added up per piece, client and day, then per
    piece and day, then per day; each window has at most one row for each day.
    """
    stop = F.when(F.col("slash_epoch") >= 0, F.least("end_epoch", "slash_epoch")).otherwise(F.col("end_epoch"))
    spans = deals.filter("verified_deal AND sector_start_epoch > 0").select(
        "piece_cid", "client", "piece_size", _first_day_from(F.col("sector_start_epoch")).alias("_from"), _first_day_from(stop).alias("_to")
    ).filter("_from < _to")
    ends = F.explode(F.array(F.struct(F.col("_from").alias("n"), F.lit(1).alias("sign")), F.struct(F.col("_to").alias("n"), F.lit(-1).alias("sign"))))
    last_day = (int(last_epoch) - FIRST_DAY_EPOCH) // EPOCHS_PER_DAY
    changes = spans.select("piece_cid", "client", F.col("piece_size").cast(SUM_TYPE).alias("size"), ends.alias("_end")).filter(F.col("_end.n") <= last_day)
    by_client = changes.groupBy("piece_cid", "client", F.col("_end.n").alias("n")).agg(
        F.sum("_end.sign").alias("deals"), F.sum(F.col("size") * F.col("_end.sign")).cast(SUM_TYPE).alias("bytes")
    )

    client_days = Window.partitionBy("piece_cid", "client").orderBy("n")
    held = F.sum("deals").over(client_days)
    came_or_left = (held > 0).cast("int") - (held - F.col("deals") > 0).cast("int")
    by_piece = by_client.withColumn("clients", came_or_left).groupBy("piece_cid", "n").agg(
        F.sum("deals").alias("deals"), F.sum("bytes").cast(SUM_TYPE).alias("bytes"), F.sum("clients").alias("clients")
    )

    piece_days = Window.partitionBy("piece_cid").orderBy("n")
    shared = F.sum("clients").over(piece_days) > 1
    running = by_piece.select("*", shared.cast("int").alias("_shared"), F.when(shared, F.sum("bytes").over(piece_days)).otherwise(0).cast(SUM_TYPE).alias("_bytes"))
    before = lambda c: F.coalesce(F.lag(c).over(piece_days), F.lit(0))
    changed = running.select("n", "deals", "bytes", (F.col("_shared") - before("_shared")).alias("pieces"), (F.col("_bytes") - before("_bytes")).alias("shared"))
    by_day = changed.groupBy("n").agg(*(F.sum(c).alias(c) for c in ("deals", "bytes", "pieces", "shared")))

    days = Window.orderBy("n")  # one row for each day
    total = lambda c, kind: F.sum(c).over(days).cast(kind)
    levels = by_day.select(
        "n", F.coalesce(F.lead("n").over(days) - 1, F.lit(last_day).cast("long")).alias("_last"), total("deals", "long").alias("active_deals"),
        total("bytes", SUM_TYPE).alias("active_bytes"), total("pieces", "long").alias("shared_pieces"), total("shared", SUM_TYPE).alias("shared_bytes"),
    ).withColumn("_day", F.explode(F.sequence("n", "_last")))
    day = F.date_add(F.lit(FIRST_DAY).cast("date"), F.col("_day").cast("int"))
    return levels.filter("active_deals > 0").select(day.alias("day"), "active_deals", "active_bytes", "shared_pieces", "shared_bytes")
