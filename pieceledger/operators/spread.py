"""How active content is spread over providers, regions, clients and piece ids.

Every report first reduces deals to one row per distinct combination of the ids
it compares, so a very popular piece costs its distinct holders, not its deals.
Whether a group holds more than one value is told by its smallest and largest
value, which needs no list of the values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pieceledger.config import SUM_TYPE
from pieceledger.operators.reports import exact_sum

UNKNOWN_REGION = "unknown"


def _total(amount: Column | str) -> Column:
    """Exact sum, 0 when no row counts."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(SUM_TYPE)


def _holdings(active: DataFrame) -> DataFrame:
    """Deals ``n`` and bytes ``s`` of every (piece, provider, client)."""
    return active.groupBy("piece_cid", "provider", "client").agg(F.count(F.lit(1)).alias("n"), exact_sum("piece_size").alias("s"))


def piece_copies_by_region(active: DataFrame, regions: DataFrame) -> DataFrame:
    """Active copies of every piece in every region its providers name.

    Providers that are not listed or name no region count as ``unknown``, which
    is not one of the regions counted in ``piece_regions``.
    """
    held = active.groupBy("piece_cid", "provider").agg(F.count(F.lit(1)).alias("n"), exact_sum("piece_size").alias("s"))
    placed = held.join(regions.select("provider", "region"), "provider", "left").withColumn(
        "region", F.coalesce("region", F.lit(UNKNOWN_REGION))
    )
    copies = placed.groupBy("piece_cid", "region").agg(
        F.sum("n").alias("copies"),
        F.count(F.lit(1)).alias("distinct_providers"),
        F.sum("s").cast(SUM_TYPE).alias("total_piece_size"),
    )
    spread = copies.groupBy("piece_cid").agg(F.count_if(F.col("region") != UNKNOWN_REGION).alias("piece_regions"))
    return copies.join(spread, "piece_cid")


def provider_exit_impact(active: DataFrame) -> DataFrame:
    """What would have no active copy left without each provider, and how many clients that would hit."""
    held = _holdings(active)
    sole = held.groupBy("piece_cid").agg((F.min("provider") == F.max("provider")).alias("_sole"))
    # Pieces of one provider and client are counted first, then clients of one provider.
    per_client = held.join(sole, "piece_cid").filter("_sole").groupBy("provider", "client").agg(F.sum("s").alias("s"))
    hit = per_client.groupBy("provider").agg(F.sum("s").alias("sole_bytes"), F.count(F.lit(1)).alias("affected_clients"))
    pieces = held.select("piece_cid", "provider").distinct().join(sole, "piece_cid").groupBy("provider").agg(
        F.count(F.lit(1)).alias("active_pieces"), F.count_if("_sole").alias("sole_pieces")
    )
    return pieces.join(hit, "provider", "left").select(
        "provider",
        "active_pieces",
        "sole_pieces",
        F.coalesce("sole_bytes", F.lit(0)).cast(SUM_TYPE).alias("sole_bytes"),
        F.coalesce("affected_clients", F.lit(0)).cast("long").alias("affected_clients"),
    )


def client_audit_report(active: DataFrame, mapping: DataFrame) -> DataFrame:
    """One row per client: its active bytes by how they are spread, repeated and shared."""
    held = _holdings(active)
    repeated = held.groupBy("piece_cid", "provider").agg((F.sum("n") > 2).alias("_repeated"))
    shared = held.groupBy("piece_cid").agg((F.min("client") != F.max("client")).alias("_shared"))
    single = held.groupBy("piece_cid", "client").agg((F.min("provider") == F.max("provider")).alias("_single"))
    marked = held.join(repeated, ["piece_cid", "provider"]).join(single, ["piece_cid", "client"]).join(shared, "piece_cid")
    per_provider = marked.groupBy("client", "provider").agg(
        F.sum("s").alias("s"), *[F.sum(F.when(F.col(c), F.col("s"))).alias(c) for c in ("_single", "_repeated", "_shared")]
    )
    per_client = per_provider.groupBy("client").agg(
        _total("s").alias("active_bytes"),
        F.count(F.lit(1)).alias("distinct_providers"),
        F.max("s").cast(SUM_TYPE).alias("top_provider_bytes"),
        _total("_single").alias("single_provider_bytes"),
        _total("_repeated").alias("repeated_bytes"),
        _total("_shared").alias("shared_bytes"),
    )
    columns = per_client.columns[1:]
    return per_client.join(mapping, "client", "left").select("client", "client_address", *columns)


def repacked_content(active: DataFrame) -> DataFrame:
    """Labels that active deals carry on several pieces: the same content under different piece ids.

    Labels can be kilobytes long, so the counting works on their digests and
    the texts are joined back for the few labels reported.
    """
    labelled = active.filter(F.col("label") != "").withColumn("_digest", F.sha2("label", 256))
    several = labelled.groupBy("_digest").agg(F.min("piece_cid").alias("_a"), F.max("piece_cid").alias("_b")).filter("_a <> _b")
    counts = labelled.select("_digest", "piece_cid", "client", "provider", "piece_size").join(several.select("_digest"), "_digest").groupBy("_digest").agg(
        F.count_distinct("piece_cid").alias("distinct_pieces"),
        F.count_distinct("client").alias("distinct_clients"),
        F.count_distinct("provider").alias("distinct_providers"),
        F.count(F.lit(1)).alias("num_deals"),
        exact_sum("piece_size").cast(SUM_TYPE).alias("total_piece_size"),
    )
    columns = counts.columns[1:]
    return labelled.select("_digest", "label").distinct().join(counts, "_digest").select("label", *columns)
