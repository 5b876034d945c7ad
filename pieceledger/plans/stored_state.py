"""Reports over the stored deal state.

Every job here reads ``deal_state`` only (plus ``client_mapping`` for the
account-level pair report).  The active-deal filter is a set of plain
comparisons, so it reaches the Parquet scan as pushed filters, and only the
columns a report uses are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pieceledger.config import DEFAULT_AS_OF_EPOCH
from pieceledger.functions.epochs import epoch_to_unix
from pieceledger.operators import filters, reports, storage
from pieceledger.sources import tables

# The active-deal test shared by the SQL statements below ({t} is the as-of epoch).
ACTIVE_SQL = "verified_deal AND sector_start_epoch > 0 AND slash_epoch < 0 AND end_epoch > {t}"


def _active(spark: SparkSession, base: str, as_of_epoch: int) -> DataFrame:
    return filters.active_deals(tables.deal_state(spark, base), as_of_epoch)


def stored_table_scan(spark: SparkSession, base: str) -> DataFrame:
    """The stored deal state as it is."""
    return tables.deal_state(spark, base)


STORED_TABLE_SCAN_SQL = "SELECT * FROM deal_state"


def filter_verified(spark: SparkSession, base: str) -> DataFrame:
    return filters.filter_verified(tables.deal_state(spark, base))


FILTER_VERIFIED_SQL = "SELECT * FROM deal_state WHERE verified_deal"


def filter_started_unslashed(spark: SparkSession, base: str) -> DataFrame:
    return filters.filter_started_unslashed(tables.deal_state(spark, base))


FILTER_STARTED_UNSLASHED_SQL = "SELECT * FROM deal_state WHERE sector_start_epoch > 0 AND slash_epoch < 0"


def filter_unexpired(spark: SparkSession, base: str, as_of_epoch: int = DEFAULT_AS_OF_EPOCH) -> DataFrame:
    return filters.filter_unexpired(tables.deal_state(spark, base), as_of_epoch)


FILTER_UNEXPIRED_SQL = f"SELECT * FROM deal_state WHERE end_epoch > {DEFAULT_AS_OF_EPOCH}"


def active_deals(spark: SparkSession, base: str, as_of_epoch: int = DEFAULT_AS_OF_EPOCH) -> DataFrame:
    return _active(spark, base, as_of_epoch)


ACTIVE_DEALS_SQL = f"SELECT * FROM deal_state WHERE {ACTIVE_SQL.format(t=DEFAULT_AS_OF_EPOCH)}"


def deal_lifecycle_status(spark: SparkSession, base: str, as_of_epoch: int = DEFAULT_AS_OF_EPOCH) -> DataFrame:
    return filters.lifecycle_status(tables.deal_state(spark, base), as_of_epoch)


DEAL_LIFECYCLE_STATUS_SQL = f"""
SELECT deal_id, client, provider,
       CASE WHEN NOT verified_deal THEN 'unverified'
            WHEN sector_start_epoch <= 0 THEN 'not_started'
            WHEN slash_epoch >= 0 THEN 'slashed'
            WHEN end_epoch <= {DEFAULT_AS_OF_EPOCH} THEN 'expired'
            ELSE 'active' END AS status
FROM deal_state
"""


def distinct_clients(spark: SparkSession, base: str) -> DataFrame:
    return tables.deal_state(spark, base).select("client").distinct()


DISTINCT_CLIENTS_SQL = "SELECT DISTINCT client FROM deal_state"


def epoch_to_timestamp(spark: SparkSession, base: str) -> DataFrame:
    """Unix seconds of every stored epoch, the -1 sentinel as 0."""
    d = tables.deal_state(spark, base)
    return d.select(
        "deal_id",
        epoch_to_unix("start_epoch").alias("start_unix"),
        epoch_to_unix("end_epoch").alias("end_unix"),
        epoch_to_unix("sector_start_epoch").alias("sector_start_unix"),
        epoch_to_unix("last_updated_epoch").alias("last_updated_unix"),
        epoch_to_unix("slash_epoch").alias("slash_unix"),
    )


def _unix_sql(c: str) -> str:
    return f"CASE WHEN {c} = -1 THEN 0 ELSE 1598306400 + 30 * CAST({c} AS BIGINT) END"


EPOCH_TO_TIMESTAMP_SQL = f"""
SELECT deal_id, {_unix_sql('start_epoch')} AS start_unix, {_unix_sql('end_epoch')} AS end_unix,
       {_unix_sql('sector_start_epoch')} AS sector_start_unix,
       {_unix_sql('last_updated_epoch')} AS last_updated_unix, {_unix_sql('slash_epoch')} AS slash_unix
FROM deal_state
"""


def duplicate_deals_per_cid(spark: SparkSession, base: str, as_of_epoch: int = DEFAULT_AS_OF_EPOCH) -> DataFrame:
    """Pieces held by two or more clients, largest total first."""
    report = reports.duplicate_deals_per_cid(_active(spark, base, as_of_epoch))
    return report.orderBy(F.col("total_piece_size").desc(), F.col("piece_cid").asc())


DUPLICATE_DEALS_PER_CID_SQL = f"""
SELECT piece_cid, COUNT(DISTINCT client) AS num_distinct_clients,
       SUM(CAST(piece_size AS DECIMAL(38,0))) AS total_piece_size,
       COUNT(*) AS num_deals, COUNT(DISTINCT provider) AS num_distinct_providers
FROM deal_state WHERE {ACTIVE_SQL.format(t=DEFAULT_AS_OF_EPOCH)}
GROUP BY piece_cid HAVING COUNT(DISTINCT client) > 1
"""


def pieces_by_size(spark: SparkSession, base: str, as_of_epoch: int = DEFAULT_AS_OF_EPOCH) -> DataFrame:
    return reports.pieces_by_size(reports.duplicate_deals_per_cid(_active(spark, base, as_of_epoch)))


PIECES_BY_SIZE_SQL = f"""
SELECT row_number() OVER (ORDER BY total_piece_size DESC, piece_cid) AS rank, piece_cid, total_piece_size
FROM ({DUPLICATE_DEALS_PER_CID_SQL}) r
"""


def repeated_pieces_per_provider(spark: SparkSession, base: str, as_of_epoch: int = DEFAULT_AS_OF_EPOCH) -> DataFrame:
    return reports.repeated_pieces_per_provider(_active(spark, base, as_of_epoch))


REPEATED_PIECES_PER_PROVIDER_SQL = f"""
SELECT piece_cid, provider, COUNT(*) AS num_deals, SUM(CAST(piece_size AS DECIMAL(38,0))) AS total_piece_size
FROM deal_state WHERE {ACTIVE_SQL.format(t=DEFAULT_AS_OF_EPOCH)}
GROUP BY piece_cid, provider HAVING COUNT(*) > 2
"""


def duplicate_deals_per_sp(spark: SparkSession, base: str, as_of_epoch: int = DEFAULT_AS_OF_EPOCH) -> DataFrame:
    return reports.duplicate_deals_per_sp(_active(spark, base, as_of_epoch))


DUPLICATE_DEALS_PER_SP_SQL = f"""
SELECT provider, CAST(SUM(num_deals) AS DECIMAL(38,0)) AS num_deals,
       CAST(SUM(total_piece_size) AS DECIMAL(38,0)) AS total_piece_size,
       COUNT(*) AS num_distinct_piece_cids
FROM ({REPEATED_PIECES_PER_PROVIDER_SQL}) g
GROUP BY provider
"""


def cross_client_matches(spark: SparkSession, base: str, as_of_epoch: int = DEFAULT_AS_OF_EPOCH) -> DataFrame:
    return reports.cross_client_matches(_active(spark, base, as_of_epoch))


CROSS_CLIENT_MATCHES_SQL = f"""
WITH a AS (SELECT * FROM deal_state WHERE {ACTIVE_SQL.format(t=DEFAULT_AS_OF_EPOCH)})
SELECT x.piece_cid, x.deal_id AS deal_id1, x.client AS client1,
       y.deal_id AS deal_id2, y.client AS client2, y.piece_size AS piece_size2
FROM a x JOIN a y ON x.piece_cid = y.piece_cid AND x.client <> y.client
"""


def duplicate_deals_across_clients(spark: SparkSession, base: str, as_of_epoch: int = DEFAULT_AS_OF_EPOCH) -> DataFrame:
    return reports.duplicate_deals_across_clients(_active(spark, base, as_of_epoch))


DUPLICATE_DEALS_ACROSS_CLIENTS_SQL = f"""
WITH a AS (SELECT * FROM deal_state WHERE {ACTIVE_SQL.format(t=DEFAULT_AS_OF_EPOCH)})
SELECT x.client AS client1, y.client AS client2,
       SUM(CAST(y.piece_size AS DECIMAL(38,0))) AS total_piece_size,
       COUNT(*) AS num_deals, COUNT(DISTINCT x.piece_cid) AS distinct_piece_cids
FROM a x JOIN a y ON x.piece_cid = y.piece_cid AND x.client <> y.client
GROUP BY x.client, y.client
"""


def client_pairs_by_address(spark: SparkSession, base: str, as_of_epoch: int = DEFAULT_AS_OF_EPOCH) -> DataFrame:
    return reports.client_pairs_by_address(_active(spark, base, as_of_epoch), tables.client_mapping(spark, base))


CLIENT_PAIRS_BY_ADDRESS_SQL = f"""
WITH a AS (SELECT d.piece_cid, d.piece_size, COALESCE(m.client_address, d.client) AS account
           FROM deal_state d LEFT JOIN client_mapping m ON d.client = m.client
           WHERE {ACTIVE_SQL.format(t=DEFAULT_AS_OF_EPOCH)})
SELECT x.account AS account1, y.account AS account2,
       SUM(CAST(y.piece_size AS DECIMAL(38,0))) AS total_piece_size,
       COUNT(*) AS num_deals, COUNT(DISTINCT x.piece_cid) AS distinct_piece_cids
FROM a x JOIN a y ON x.piece_cid = y.piece_cid AND x.account <> y.account
GROUP BY x.account, y.account
"""


def client_pair_containment(spark: SparkSession, base: str, as_of_epoch: int = DEFAULT_AS_OF_EPOCH) -> DataFrame:
    """Per ordered client pair: the share of client1's active pieces that client2 also stores actively."""
    return reports.client_pair_containment(_active(spark, base, as_of_epoch))


CLIENT_PAIR_CONTAINMENT_SQL = f"""
WITH h AS (SELECT DISTINCT piece_cid, client FROM deal_state WHERE {ACTIVE_SQL.format(t=DEFAULT_AS_OF_EPOCH)}),
o AS (SELECT client, COUNT(*) AS n FROM h GROUP BY client)
SELECT x.client AS client1, y.client AS client2, COUNT(*) AS shared_pieces, o.n AS client1_pieces,
       CAST(COUNT(*) AS DOUBLE) / CAST(o.n AS DOUBLE) AS containment
FROM h x JOIN h y ON x.piece_cid = y.piece_cid AND x.client <> y.client JOIN o ON o.client = x.client
GROUP BY x.client, y.client, o.n
"""


def piece_replication(spark: SparkSession, base: str, as_of_epoch: int = DEFAULT_AS_OF_EPOCH) -> DataFrame:
    return storage.piece_replication(_active(spark, base, as_of_epoch))


PIECE_REPLICATION_SQL = f"""
SELECT piece_cid, COUNT(*) AS active_deals, COUNT(DISTINCT provider) AS distinct_providers,
       COUNT(DISTINCT client) AS distinct_clients, SUM(CAST(piece_size AS DECIMAL(38,0))) AS total_piece_size
FROM deal_state WHERE {ACTIVE_SQL.format(t=DEFAULT_AS_OF_EPOCH)} GROUP BY piece_cid
"""


def provider_active_storage(spark: SparkSession, base: str, as_of_epoch: int = DEFAULT_AS_OF_EPOCH) -> DataFrame:
    return storage.provider_active_storage(_active(spark, base, as_of_epoch))


PROVIDER_ACTIVE_STORAGE_SQL = f"""
SELECT provider, COUNT(*) AS active_deals, SUM(CAST(piece_size AS DECIMAL(38,0))) AS active_bytes,
       COUNT(DISTINCT client) AS distinct_clients, COUNT(DISTINCT piece_cid) AS distinct_pieces
FROM deal_state WHERE {ACTIVE_SQL.format(t=DEFAULT_AS_OF_EPOCH)} GROUP BY provider
"""


def client_active_storage(spark: SparkSession, base: str, as_of_epoch: int = DEFAULT_AS_OF_EPOCH) -> DataFrame:
    return storage.client_active_storage(_active(spark, base, as_of_epoch))


CLIENT_ACTIVE_STORAGE_SQL = f"""
SELECT client, COUNT(*) AS active_deals, SUM(CAST(piece_size AS DECIMAL(38,0))) AS active_bytes,
       COUNT(DISTINCT provider) AS distinct_providers, COUNT(DISTINCT piece_cid) AS distinct_pieces
FROM deal_state WHERE {ACTIVE_SQL.format(t=DEFAULT_AS_OF_EPOCH)} GROUP BY client
"""


def provider_client_bytes(spark: SparkSession, base: str, as_of_epoch: int = DEFAULT_AS_OF_EPOCH) -> DataFrame:
    return storage.provider_client_bytes(_active(spark, base, as_of_epoch))


PROVIDER_CLIENT_BYTES_SQL = f"""
WITH p AS (SELECT provider, client, COUNT(*) AS active_deals,
                  SUM(CAST(piece_size AS DECIMAL(38,0))) AS active_bytes,
                  COUNT(DISTINCT piece_cid) AS distinct_pieces
           FROM deal_state WHERE {ACTIVE_SQL.format(t=DEFAULT_AS_OF_EPOCH)} GROUP BY provider, client)
SELECT provider, client, active_deals, active_bytes, distinct_pieces,
       CAST(active_bytes AS DOUBLE) / CAST(SUM(active_bytes) OVER (PARTITION BY provider) AS DOUBLE)
         AS share_of_provider
FROM p
"""


def provider_client_concentration(spark: SparkSession, base: str, as_of_epoch: int = DEFAULT_AS_OF_EPOCH) -> DataFrame:
    return storage.provider_client_concentration(_active(spark, base, as_of_epoch))


PROVIDER_CLIENT_CONCENTRATION_SQL = f"""
WITH p AS (SELECT provider, client, SUM(CAST(piece_size AS DECIMAL(38,0))) AS b
           FROM deal_state WHERE {ACTIVE_SQL.format(t=DEFAULT_AS_OF_EPOCH)} GROUP BY provider, client),
r AS (SELECT *, row_number() OVER (PARTITION BY provider ORDER BY b DESC, client) AS rn,
             SUM(b) OVER (PARTITION BY provider) AS total, COUNT(*) OVER (PARTITION BY provider) AS k FROM p)
SELECT provider, CAST(total AS DECIMAL(38,0)) AS active_bytes, k AS distinct_clients, client AS top_client,
       b AS top_client_bytes,
       CASE WHEN total <> 0 THEN CAST(b AS DOUBLE) / CAST(total AS DOUBLE) END AS top_share
FROM r WHERE rn = 1
"""


def top_clients_by_active_bytes(
    spark: SparkSession, base: str, as_of_epoch: int = DEFAULT_AS_OF_EPOCH, k: int = 10
) -> DataFrame:
    return storage.top_clients_by_active_bytes(_active(spark, base, as_of_epoch), k)


TOP_CLIENTS_BY_ACTIVE_BYTES_SQL = f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY active_bytes DESC, client) AS INTEGER) AS rank,
         client, active_bytes, active_deals
  FROM (SELECT client, SUM(CAST(piece_size AS DECIMAL(38,0))) AS active_bytes, COUNT(*) AS active_deals
        FROM deal_state WHERE {ACTIVE_SQL.format(t=DEFAULT_AS_OF_EPOCH)} GROUP BY client) c
) WHERE rank <= 10
"""


def client_duplicate_share(spark: SparkSession, base: str, as_of_epoch: int = DEFAULT_AS_OF_EPOCH) -> DataFrame:
    return storage.client_duplicate_share(_active(spark, base, as_of_epoch))


CLIENT_DUPLICATE_SHARE_SQL = f"""
WITH a AS (SELECT * FROM deal_state WHERE {ACTIVE_SQL.format(t=DEFAULT_AS_OF_EPOCH)}),
s AS (SELECT piece_cid FROM a GROUP BY piece_cid HAVING COUNT(DISTINCT client) > 1),
f AS (SELECT a.*, s.piece_cid IS NOT NULL AS shared FROM a LEFT JOIN s ON a.piece_cid = s.piece_cid),
g AS (SELECT client, SUM(CAST(piece_size AS DECIMAL(38,0))) AS active_bytes,
             COALESCE(SUM(CASE WHEN shared THEN CAST(piece_size AS DECIMAL(38,0)) END), 0) AS shared_bytes,
             COUNT(DISTINCT CASE WHEN shared THEN piece_cid END) AS shared_pieces
      FROM f GROUP BY client)
SELECT client, CAST(active_bytes AS DECIMAL(38,0)) AS active_bytes, CAST(shared_bytes AS DECIMAL(38,0)) AS shared_bytes,
       shared_pieces,
       CASE WHEN active_bytes <> 0 THEN CAST(shared_bytes AS DOUBLE) / CAST(active_bytes AS DOUBLE) END
         AS shared_fraction
FROM g
"""


def provider_slash_rate(spark: SparkSession, base: str) -> DataFrame:
    return storage.provider_slash_rate(tables.deal_state(spark, base))


PROVIDER_SLASH_RATE_SQL = """
SELECT provider, COUNT(*) AS started_deals, COUNT(*) FILTER (WHERE slash_epoch >= 0) AS slashed_deals,
       CAST(COALESCE(SUM(CASE WHEN slash_epoch >= 0 THEN CAST(piece_size AS DECIMAL(38,0)) END), 0)
            AS DECIMAL(38,0)) AS slashed_bytes,
       CAST(COUNT(*) FILTER (WHERE slash_epoch >= 0) AS DOUBLE) / CAST(COUNT(*) AS DOUBLE) AS slash_rate
FROM deal_state WHERE verified_deal AND sector_start_epoch > 0 GROUP BY provider
"""


def provider_collateral_exposure(spark: SparkSession, base: str, as_of_epoch: int = DEFAULT_AS_OF_EPOCH) -> DataFrame:
    return storage.provider_collateral_exposure(_active(spark, base, as_of_epoch))


PROVIDER_COLLATERAL_EXPOSURE_SQL = f"""
SELECT provider, COUNT(*) AS active_deals,
       SUM(CAST(provider_collateral AS DECIMAL(38,0))) AS provider_collateral,
       SUM(CAST(client_collateral AS DECIMAL(38,0))) AS client_collateral
FROM deal_state WHERE {ACTIVE_SQL.format(t=DEFAULT_AS_OF_EPOCH)} GROUP BY provider
"""


def provider_price_summary(spark: SparkSession, base: str, as_of_epoch: int = DEFAULT_AS_OF_EPOCH) -> DataFrame:
    return storage.provider_price_summary(tables.deal_state(spark, base), as_of_epoch)


PROVIDER_PRICE_SUMMARY_SQL = f"""
SELECT provider, COUNT(*) AS paid_deals, MIN(storage_price_per_epoch) AS min_price,
       MAX(storage_price_per_epoch) AS max_price, SUM(CAST(piece_size AS DECIMAL(38,0))) AS paid_bytes,
       SUM(CAST(storage_price_per_epoch AS DECIMAL(38,0))
           * CAST(CAST(end_epoch AS BIGINT) - CAST(start_epoch AS BIGINT) AS DECIMAL(38,0))) AS contract_value
FROM deal_state
WHERE NOT verified_deal AND sector_start_epoch > 0 AND slash_epoch < 0 AND end_epoch > {DEFAULT_AS_OF_EPOCH}
GROUP BY provider
"""


def deal_expiry_schedule(spark: SparkSession, base: str, as_of_epoch: int = DEFAULT_AS_OF_EPOCH) -> DataFrame:
    return storage.deal_expiry_schedule(_active(spark, base, as_of_epoch))


DEAL_EXPIRY_SCHEDULE_SQL = f"""
SELECT CAST(to_timestamp(1598306400 + 30 * CAST(end_epoch AS BIGINT)) AT TIME ZONE 'UTC' AS DATE) AS expiry_date,
       COUNT(*) AS deals, SUM(CAST(piece_size AS DECIMAL(38,0))) AS bytes,
       COUNT(DISTINCT client) AS distinct_clients
FROM deal_state WHERE {ACTIVE_SQL.format(t=DEFAULT_AS_OF_EPOCH)} GROUP BY 1
"""


def deal_activation_schedule(spark: SparkSession, base: str) -> DataFrame:
    return storage.deal_activation_schedule(tables.deal_state(spark, base))


DEAL_ACTIVATION_SCHEDULE_SQL = """
SELECT CAST(to_timestamp(1598306400 + 30 * CAST(sector_start_epoch AS BIGINT)) AT TIME ZONE 'UTC' AS DATE)
         AS activation_date,
       COUNT(*) AS deals, SUM(CAST(piece_size AS DECIMAL(38,0))) AS bytes,
       CAST(COALESCE(SUM(CASE WHEN verified_deal THEN CAST(piece_size AS DECIMAL(38,0)) END), 0) AS DECIMAL(38,0))
         AS verified_bytes,
       COUNT(DISTINCT provider) AS distinct_providers
FROM deal_state WHERE sector_start_epoch > 0 GROUP BY 1
"""
