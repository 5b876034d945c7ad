"""Estimating jobs over active deals, and the client grouping by shared content."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pieceledger.config import DEFAULT_AS_OF_EPOCH
from pieceledger.operators import estimates, filters
from pieceledger.sources import tables


def _active(spark: SparkSession, base: str, as_of_epoch: int) -> DataFrame:
    return filters.active_deals(tables.deal_state(spark, base), as_of_epoch)


def approx_distinct_counts_per_piece(spark: SparkSession, base: str, as_of_epoch: int = DEFAULT_AS_OF_EPOCH) -> DataFrame:
    return estimates.approx_distinct_counts_per_piece(_active(spark, base, as_of_epoch))


def approx_distinct_pieces_per_client(spark: SparkSession, base: str, as_of_epoch: int = DEFAULT_AS_OF_EPOCH) -> DataFrame:
    return estimates.approx_distinct_pieces_per_client(_active(spark, base, as_of_epoch))


def approx_deal_duration_median(spark: SparkSession, base: str, as_of_epoch: int = DEFAULT_AS_OF_EPOCH) -> DataFrame:
    return estimates.approx_deal_duration_median(_active(spark, base, as_of_epoch))


def approx_top_pieces_by_copies(
    spark: SparkSession, base: str, as_of_epoch: int = DEFAULT_AS_OF_EPOCH, phi: float = 0.001
) -> DataFrame:
    return estimates.top_pieces_by_copies(_active(spark, base, as_of_epoch), phi)


def approx_client_overlap(spark: SparkSession, base: str, as_of_epoch: int = DEFAULT_AS_OF_EPOCH) -> DataFrame:
    return estimates.approx_client_overlap(_active(spark, base, as_of_epoch))


def client_share_components(spark: SparkSession, base: str, as_of_epoch: int = DEFAULT_AS_OF_EPOCH) -> DataFrame:
    return estimates.share_components(_active(spark, base, as_of_epoch))


