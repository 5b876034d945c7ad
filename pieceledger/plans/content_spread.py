"""Jobs on where active content lies, who depends on it, which deals renew others, and who copied whom."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pieceledger.config import DEFAULT_AS_OF_EPOCH
from pieceledger.operators import duplication, filters, renewals, spread
from pieceledger.plans.stored_state import ACTIVE_SQL as _ACTIVE_SQL
from pieceledger.sources import tables

_ACTIVE = f"a AS (SELECT * FROM deal_state WHERE {_ACTIVE_SQL.format(t=DEFAULT_AS_OF_EPOCH)})"


def _active(spark: SparkSession, base: str, as_of_epoch: int) -> DataFrame:
    return filters.active_deals(tables.deal_state(spark, base), as_of_epoch)


def piece_copies_by_region(spark: SparkSession, base: str, as_of_epoch: int = DEFAULT_AS_OF_EPOCH) -> DataFrame:
    """Active copies of each piece per provider region."""
    return spread.piece_copies_by_region(_active(spark, base, as_of_epoch), tables.read_table(spark, base, "provider_regions"))


PIECE_COPIES_BY_REGION_SQL = f"""
WITH {_ACTIVE},
r AS (SELECT a.*, COALESCE(region, 'unknown') AS region FROM a LEFT JOIN provider_regions p ON a.provider = p.provider)
SELECT piece_cid, region, COUNT(*) AS copies, COUNT(DISTINCT provider) AS distinct_providers,
       SUM(CAST(piece_size AS DECIMAL(38,0))) AS total_piece_size,
       (SELECT COUNT(DISTINCT q.region) FROM r q WHERE q.piece_cid = r.piece_cid AND q.region <> 'unknown') AS piece_regions
FROM r GROUP BY piece_cid, region
"""


def provider_exit_impact(spark: SparkSession, base: str, as_of_epoch: int = DEFAULT_AS_OF_EPOCH) -> DataFrame:
    """Per provider, the content that only it stores and the clients of that content."""
    return spread.provider_exit_impact(_active(spark, base, as_of_epoch))


PROVIDER_EXIT_IMPACT_SQL = f"""
WITH {_ACTIVE},
s AS (SELECT piece_cid FROM a GROUP BY piece_cid HAVING COUNT(DISTINCT provider) = 1),
m AS (SELECT a.*, a.piece_cid IN (SELECT piece_cid FROM s) AS sole FROM a)
SELECT provider, COUNT(DISTINCT piece_cid) AS active_pieces, COUNT(DISTINCT piece_cid) FILTER (WHERE sole) AS sole_pieces,
       CAST(COALESCE(SUM(CAST(piece_size AS DECIMAL(38,0))) FILTER (WHERE sole), 0) AS DECIMAL(38,0)) AS sole_bytes,
       COUNT(DISTINCT client) FILTER (WHERE sole) AS affected_clients
FROM m GROUP BY provider
"""


def client_audit_report(spark: SparkSession, base: str, as_of_epoch: int = DEFAULT_AS_OF_EPOCH) -> DataFrame:
    """Per client, how its active storage is spread over providers, repeated at one, and shared with other clients."""
    return spread.client_audit_report(_active(spark, base, as_of_epoch), tables.client_mapping(spark, base))


CLIENT_AUDIT_REPORT_SQL = f"""
WITH {_ACTIVE},
m AS (SELECT client, provider, CAST(piece_size AS DECIMAL(38,0)) AS b,
             (SELECT COUNT(DISTINCT x.provider) FROM a x WHERE x.piece_cid = a.piece_cid AND x.client = a.client) = 1 AS single,
             (SELECT COUNT(*) FROM a x WHERE x.piece_cid = a.piece_cid AND x.provider = a.provider) > 2 AS repeated,
             (SELECT COUNT(DISTINCT x.client) FROM a x WHERE x.piece_cid = a.piece_cid) > 1 AS shared
      FROM a),
t AS (SELECT client, MAX(b) AS top FROM (SELECT client, provider, SUM(b) AS b FROM m GROUP BY ALL) p GROUP BY client)
SELECT m.client, ANY_VALUE(c.client_address) AS client_address, SUM(b) AS active_bytes, COUNT(DISTINCT provider) AS distinct_providers,
       ANY_VALUE(t.top) AS top_provider_bytes,
       CAST(COALESCE(SUM(b) FILTER (WHERE single), 0) AS DECIMAL(38,0)) AS single_provider_bytes,
       CAST(COALESCE(SUM(b) FILTER (WHERE repeated), 0) AS DECIMAL(38,0)) AS repeated_bytes,
       CAST(COALESCE(SUM(b) FILTER (WHERE shared), 0) AS DECIMAL(38,0)) AS shared_bytes
FROM m JOIN t ON m.client = t.client LEFT JOIN client_mapping c ON m.client = c.client
GROUP BY m.client
"""


def repacked_content(spark: SparkSession, base: str, as_of_epoch: int = DEFAULT_AS_OF_EPOCH) -> DataFrame:
    """Labels carried by active deals on two or more pieces."""
    return spread.repacked_content(_active(spark, base, as_of_epoch))


REPACKED_CONTENT_SQL = f"""
WITH {_ACTIVE}
SELECT label, COUNT(DISTINCT piece_cid) AS distinct_pieces, COUNT(DISTINCT client) AS distinct_clients,
       COUNT(DISTINCT provider) AS distinct_providers, COUNT(*) AS num_deals,
       SUM(CAST(piece_size AS DECIMAL(38,0))) AS total_piece_size
FROM a WHERE label <> '' GROUP BY label HAVING COUNT(DISTINCT piece_cid) > 1
"""


def client_deal_renewals(spark: SparkSession, base: str, window: int = renewals.RENEWAL_WINDOW) -> DataFrame:
    """Deals that start within ``window`` epochs after an earlier deal of the same client and piece ended."""
    deals = renewals.all_deals(tables.deal_state(spark, base), tables.read_table(spark, base, "past_deals"))
    return renewals.client_deal_renewals(deals, window)


_DEAL = "deal_id, piece_cid, piece_size, verified_deal, client, provider, start_epoch, end_epoch, sector_start_epoch, slash_epoch"

CLIENT_DEAL_RENEWALS_SQL = f"""
WITH d AS (SELECT * FROM (
             SELECT {_DEAL} FROM deal_state UNION ALL
             SELECT {_DEAL} FROM past_deals WHERE deal_id NOT IN (SELECT deal_id FROM deal_state)) u
           WHERE verified_deal AND sector_start_epoch > 0 AND slash_epoch < 0)
SELECT b.deal_id, b.client, b.piece_cid, b.provider, b.piece_size,
       arg_max(a.deal_id, (a.end_epoch, a.deal_id)) AS previous_deal_id,
       CAST(b.start_epoch - MAX(a.end_epoch) AS BIGINT) AS gap_epochs,
       arg_max(a.provider, (a.end_epoch, a.deal_id)) = b.provider AS same_provider
FROM d b JOIN d a ON a.client = b.client AND a.piece_cid = b.piece_cid AND a.deal_id <> b.deal_id
 AND b.start_epoch - a.end_epoch BETWEEN 0 AND {renewals.RENEWAL_WINDOW}
GROUP BY b.deal_id, b.client, b.piece_cid, b.provider, b.piece_size, b.start_epoch
"""

_ALL_DEALS = f"""d AS (SELECT {_DEAL} FROM deal_state UNION ALL
      SELECT {_DEAL} FROM past_deals WHERE deal_id NOT IN (SELECT deal_id FROM deal_state))"""


def client_copy_flows(spark: SparkSession, base: str) -> DataFrame:
    """Per pair of clients, what the second stored of content that the first had stored before anyone else."""
    deals = renewals.all_deals(tables.deal_state(spark, base), tables.read_table(spark, base, "past_deals"))
    return duplication.client_copy_flows(deals)


CLIENT_COPY_FLOWS_SQL = f"""
WITH {_ALL_DEALS},
s AS (SELECT * FROM d WHERE verified_deal AND sector_start_epoch > 0),
f AS (SELECT DISTINCT ON (piece_cid) piece_cid, client AS first_client FROM s ORDER BY piece_cid, sector_start_epoch, deal_id)
SELECT first_client, client AS copying_client, COUNT(DISTINCT piece_cid) AS pieces, COUNT(*) AS deals,
       SUM(CAST(piece_size AS DECIMAL(38,0))) AS bytes
FROM s JOIN f USING (piece_cid) WHERE client <> first_client GROUP BY ALL
"""

#: The time of the stored state.
STATE_EPOCH = 2_985_600


def duplicate_storage_by_day(spark: SparkSession, base: str, last_epoch: int = STATE_EPOCH) -> DataFrame:
    """Per day since the first deal, the active storage and how much of it lay on content of several clients."""
    deals = renewals.all_deals(tables.deal_state(spark, base), tables.read_table(spark, base, "past_deals"))
    return duplication.duplicate_storage_by_day(deals, last_epoch)


DUPLICATE_STORAGE_BY_DAY_SQL = f"""
WITH {_ALL_DEALS},
t AS (SELECT CAST(range AS INT) AS n, 240 + 2880 * range AS e FROM range(0, 5000) WHERE 240 + 2880 * range <= {STATE_EPOCH}),
p AS (SELECT n, piece_cid, COUNT(*) AS deals, SUM(CAST(piece_size AS DECIMAL(38,0))) AS bytes, COUNT(DISTINCT client) > 1 AS shared
      FROM t JOIN d ON verified_deal AND sector_start_epoch > 0 AND sector_start_epoch <= e AND end_epoch > e AND (slash_epoch < 0 OR slash_epoch > e)
      GROUP BY ALL)
SELECT DATE '2020-08-25' + n AS day, CAST(SUM(deals) AS BIGINT) AS active_deals, SUM(bytes) AS active_bytes,
       COUNT(*) FILTER (WHERE shared) AS shared_pieces, COALESCE(SUM(bytes) FILTER (WHERE shared), CAST(0 AS DECIMAL(38,0))) AS shared_bytes
FROM p GROUP BY n
"""
