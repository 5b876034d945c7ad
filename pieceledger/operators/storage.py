"""Who stores what: per provider, per client and per day summaries.

Every report here is one or two hash aggregations over active (or started,
or sealed) deals.  Partial aggregation runs before each shuffle, so a client
or provider owning a large share of the deals adds map-side work, not a
straggling reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pieceledger.config import SUM_TYPE
from pieceledger.functions.epochs import epoch_to_date
from pieceledger.operators.filters import is_started_unslashed, is_unexpired
from pieceledger.operators.reports import exact_sum


def piece_replication(active: DataFrame) -> DataFrame:
    """Per piece with an active deal: copies, distinct providers and clients, bytes."""
    per_party = active.groupBy("piece_cid", "client", "provider").agg(
        F.count(F.lit(1)).alias("n"), exact_sum("piece_size").alias("s")
    )
    return per_party.groupBy("piece_cid").agg(
        F.sum("n").alias("active_deals"),
        F.count_distinct("provider").alias("distinct_providers"),
        F.count_distinct("client").alias("distinct_clients"),
        F.sum("s").cast(SUM_TYPE).alias("total_piece_size"),
    )


def provider_active_storage(active: DataFrame) -> DataFrame:
    return active.groupBy("provider").agg(
        F.count(F.lit(1)).alias("active_deals"),
        exact_sum("piece_size").alias("active_bytes"),
        F.count_distinct("client").alias("distinct_clients"),
        F.count_distinct("piece_cid").alias("distinct_pieces"),
    )


def client_active_storage(active: DataFrame) -> DataFrame:
    return active.groupBy("client").agg(
        F.count(F.lit(1)).alias("active_deals"),
        exact_sum("piece_size").alias("active_bytes"),
        F.count_distinct("provider").alias("distinct_providers"),
        F.count_distinct("piece_cid").alias("distinct_pieces"),
    )


def provider_client_bytes(active: DataFrame) -> DataFrame:
    """Active storage per (provider, client) and its share of the provider's bytes."""
    pairs = active.groupBy("provider", "client").agg(
        F.count(F.lit(1)).alias("active_deals"),
        exact_sum("piece_size").alias("active_bytes"),
        F.count_distinct("piece_cid").alias("distinct_pieces"),
    )
    totals = pairs.groupBy("provider").agg(F.sum("active_bytes").alias("_total"))
    return pairs.join(totals, "provider").select(
        "provider",
        "client",
        "active_deals",
        "active_bytes",
        "distinct_pieces",
        F.when(F.col("_total") != 0, F.col("active_bytes").cast("double") / F.col("_total").cast("double")).alias("share_of_provider"),
    )


def provider_client_concentration(active: DataFrame) -> DataFrame:
    """Per provider: its bytes, clients, and the share of its largest client."""
    pairs = active.groupBy("provider", "client").agg(exact_sum("piece_size").alias("b"))
    per_provider = pairs.groupBy("provider").agg(
        F.sum("b").cast(SUM_TYPE).alias("active_bytes"),
        F.count(F.lit(1)).alias("distinct_clients"),
        F.max("b").alias("top_client_bytes"),
    )
    # The largest client; among equal bytes the smallest client id wins.
    top = pairs.join(per_provider.select("provider", "top_client_bytes"), "provider").filter(
        F.col("b") == F.col("top_client_bytes")
    )
    top = top.groupBy("provider").agg(F.min("client").alias("top_client"))
    return per_provider.join(top, "provider").select(
        "provider",
        "active_bytes",
        "distinct_clients",
        "top_client",
        F.col("top_client_bytes").cast(SUM_TYPE).alias("top_client_bytes"),
        F.when(
            F.col("active_bytes") != 0,
            F.col("top_client_bytes").cast("double") / F.col("active_bytes").cast("double"),
        ).alias("top_share"),
    )


def top_clients_by_active_bytes(active: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` clients with the most active bytes (ties by client id).

    The limit is the feature: each partition keeps its own top ``k`` before
    the final merge (TakeOrderedAndProject).
    """
    per_client = active.groupBy("client").agg(
        exact_sum("piece_size").alias("active_bytes"), F.count(F.lit(1)).alias("active_deals")
    )
    top = per_client.orderBy(F.col("active_bytes").desc(), F.col("client").asc()).limit(int(k))
    w = Window.orderBy(F.col("active_bytes").desc(), F.col("client").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "client", "active_bytes", "active_deals")


def client_duplicate_share(active: DataFrame) -> DataFrame:
    """Per client: the part of its active bytes on pieces another client also stores."""
    per_pc = active.groupBy("piece_cid", "client").agg(exact_sum("piece_size").alias("b"))
    clients_per_piece = per_pc.groupBy("piece_cid").agg(F.count(F.lit(1)).alias("_k"))
    flagged = per_pc.join(clients_per_piece, "piece_cid").withColumn("_shared", F.col("_k") > 1)
    out = flagged.groupBy("client").agg(
        F.sum("b").cast(SUM_TYPE).alias("active_bytes"),
        F.coalesce(F.sum(F.when(F.col("_shared"), F.col("b"))), F.lit(0)).cast(SUM_TYPE).alias("shared_bytes"),
        F.count_if(F.col("_shared")).alias("shared_pieces"),
    )
    return out.withColumn(
        "shared_fraction",
        F.when(F.col("active_bytes") != 0, F.col("shared_bytes").cast("double") / F.col("active_bytes").cast("double")),
    )


def provider_slash_rate(deals: DataFrame) -> DataFrame:
    """Per provider, the share of its started verified deals that were slashed."""
    started = deals.filter(F.col("verified_deal") & (F.col("sector_start_epoch") > 0))
    slashed = F.col("slash_epoch") >= 0
    out = started.groupBy("provider").agg(
        F.count(F.lit(1)).alias("started_deals"),
        F.count_if(slashed).alias("slashed_deals"),
        F.coalesce(F.sum(F.when(slashed, F.col("piece_size").cast(SUM_TYPE))), F.lit(0)).cast(SUM_TYPE).alias(
            "slashed_bytes"
        ),
    )
    return out.withColumn("slash_rate", F.col("slashed_deals").cast("double") / F.col("started_deals").cast("double"))


def provider_collateral_exposure(active: DataFrame) -> DataFrame:
    return active.groupBy("provider").agg(
        F.count(F.lit(1)).alias("active_deals"),
        exact_sum("provider_collateral").alias("provider_collateral"),
        exact_sum("client_collateral").alias("client_collateral"),
    )


def provider_price_summary(deals: DataFrame, as_of_epoch: int) -> DataFrame:
    """Per provider, prices of its active paid (unverified) deals."""
    paid = deals.filter(~F.col("verified_deal") & is_started_unslashed() & is_unexpired(as_of_epoch))
    term = F.col("end_epoch").cast("long") - F.col("start_epoch").cast("long")
    value = F.col("storage_price_per_epoch").cast(SUM_TYPE) * term.cast(SUM_TYPE)
    return paid.groupBy("provider").agg(
        F.count(F.lit(1)).alias("paid_deals"),
        F.min("storage_price_per_epoch").alias("min_price"),
        F.max("storage_price_per_epoch").alias("max_price"),
        exact_sum("piece_size").alias("paid_bytes"),
        F.sum(value.cast(SUM_TYPE)).cast(SUM_TYPE).alias("contract_value"),
    )


def deal_expiry_schedule(active: DataFrame) -> DataFrame:
    """Active deals, bytes and clients by UTC day of expiry."""
    return (
        active.withColumn("expiry_date", epoch_to_date("end_epoch"))
        .groupBy("expiry_date")
        .agg(
            F.count(F.lit(1)).alias("deals"),
            exact_sum("piece_size").alias("bytes"),
            F.count_distinct("client").alias("distinct_clients"),
        )
    )


def deal_activation_schedule(deals: DataFrame) -> DataFrame:
    """Sealed deals by UTC day of sector start, split into verified bytes."""
    sealed = deals.filter(F.col("sector_start_epoch") > 0)
    return (
        sealed.withColumn("activation_date", epoch_to_date("sector_start_epoch"))
        .groupBy("activation_date")
        .agg(
            F.count(F.lit(1)).alias("deals"),
            exact_sum("piece_size").alias("bytes"),
            F.coalesce(F.sum(F.when(F.col("verified_deal"), F.col("piece_size").cast(SUM_TYPE))), F.lit(0))
            .cast(SUM_TYPE)
            .alias("verified_bytes"),
            F.count_distinct("provider").alias("distinct_providers"),
        )
    )
