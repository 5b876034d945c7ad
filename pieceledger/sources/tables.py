"""Readers for the stored tables.

Each reader takes the folder holding the tables and returns a DataFrame with
only the cleaning every consumer needs (exact repeated log rows dropped).
Column pruning and filters of later steps reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pieceledger.config import DEAL_COLUMNS


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base, name))


def deal_state(spark: SparkSession, base: str) -> DataFrame:
    """The stored current deal state, fifteen columns in table order."""
    return read_table(spark, base, "deal_state").select(*DEAL_COLUMNS)


def client_mapping(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "client_mapping").select("client", "client_address")


def snapshot_members(spark: SparkSession, base: str, dedupe: bool = True) -> DataFrame:
    """Raw snapshot members, one row per (snapshot_id, seq).

    Rows repeated with the same (snapshot_id, seq) are copies of one member;
    the shuffle keyed on both columns spreads every snapshot evenly.  Jobs
    whose result cannot change with exact copies (first/last by seq, distinct
    ids, joins on ids) pass ``dedupe=False`` and skip that shuffle of the
    whole member table.
    """
    members = read_table(spark, base, "market_snapshot").select("snapshot_id", "seq", "deal_key", "body")
    if dedupe:
        return members.dropDuplicates(["snapshot_id", "seq"])
    return spread_for_parsing(members)


def spread_for_parsing(df: DataFrame) -> DataFrame:
    """``df`` spread over at least as many tasks as the cluster has cores.

    Parsing JSON bodies is CPU-bound.  A large input already arrives in many
    splits and is left as it is; an input of fewer splits than cores (one
    big row group, a compressed file) is spread round-robin first.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df if df.rdd.getNumPartitions() >= cores else df.repartition(cores)


def address_lookups(spark: SparkSession, base: str) -> DataFrame:
    """The lookup log, one row per lookup_id."""
    return read_table(spark, base, "address_lookups").dropDuplicates(["lookup_id"])


def snapshot_files(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "snapshot_files")
