"""The active-deal tests every duplicate report starts from.

Each test is a plain comparison, so Catalyst pushes it into the Parquet scan
(``PushedFilters``) and row groups whose statistics fail it are skipped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pieceledger.config import DEFAULT_AS_OF_EPOCH


def is_verified() -> Column:
    return F.col("verified_deal")


def is_started_unslashed() -> Column:
    # Zero fails both tests: a sector start of 0 is not a start, a slash of 0 is a slash.
    return (F.col("sector_start_epoch") > 0) & (F.col("slash_epoch") < 0)


def is_unexpired(as_of_epoch: int | Column = DEFAULT_AS_OF_EPOCH) -> Column:
    t = as_of_epoch if isinstance(as_of_epoch, Column) else F.lit(int(as_of_epoch))
    return F.col("end_epoch") > t


def is_active(as_of_epoch: int | Column = DEFAULT_AS_OF_EPOCH) -> Column:
    return is_verified() & is_started_unslashed() & is_unexpired(as_of_epoch)


def filter_verified(deals: DataFrame) -> DataFrame:
    return deals.filter(is_verified())


def filter_started_unslashed(deals: DataFrame) -> DataFrame:
    return deals.filter(is_started_unslashed())


def filter_unexpired(deals: DataFrame, as_of_epoch: int = DEFAULT_AS_OF_EPOCH) -> DataFrame:
    return deals.filter(is_unexpired(as_of_epoch))


def active_deals(deals: DataFrame, as_of_epoch: int = DEFAULT_AS_OF_EPOCH) -> DataFrame:
    """Verified, started, unslashed deals ending strictly after ``as_of_epoch``."""
    return deals.filter(is_active(as_of_epoch))


def lifecycle_status(deals: DataFrame, as_of_epoch: int = DEFAULT_AS_OF_EPOCH) -> DataFrame:
    """Each deal with the first active-deal test it fails, or 'active'."""
    status = (
        F.when(~F.col("verified_deal"), "unverified")
        .when(F.col("sector_start_epoch") <= 0, "not_started")
        .when(F.col("slash_epoch") >= 0, "slashed")
        .when(F.col("end_epoch") <= F.lit(int(as_of_epoch)), "expired")
        .otherwise("active")
    )
    return deals.select("deal_id", "client", "provider", status.alias("status"))
