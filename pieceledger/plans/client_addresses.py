"""Jobs that find clients without an account address and track lookups.

The mapping table is append-only: a client, once mapped, keeps its address.
Jobs that change it work on a copy under the session's checkpoint folder, so
the input tables are only read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pieceledger.operators import clients
from pieceledger.session import scratch_folder
from pieceledger.sources import tables


def _snapshot(spark: SparkSession, base: str, snapshot_id: int) -> DataFrame:
    # Distinct client names only: repeated member rows cannot change the result.
    members = tables.snapshot_members(spark, base, dedupe=False)
    return members.filter(F.col("snapshot_id") == F.lit(int(snapshot_id)))


def filter_resolved(spark: SparkSession, base: str) -> DataFrame:
    return clients.filter_resolved(tables.address_lookups(spark, base))


FILTER_RESOLVED_SQL = """
SELECT DISTINCT lookup_id, client, result AS client_address FROM address_lookups
WHERE error IS NULL AND http_status = 200 AND result IS NOT NULL AND result <> ''
"""


def unmapped_stored_clients(spark: SparkSession, base: str) -> DataFrame:
    return clients.unmapped_stored_clients(tables.deal_state(spark, base), tables.client_mapping(spark, base))


UNMAPPED_STORED_CLIENTS_SQL = """
SELECT DISTINCT client FROM deal_state WHERE client NOT IN (SELECT client FROM client_mapping)
"""


def unmapped_incoming_clients(spark: SparkSession, base: str, snapshot_id: int = 6) -> DataFrame:
    return clients.unmapped_incoming_clients(_snapshot(spark, base, snapshot_id), tables.client_mapping(spark, base))


UNMAPPED_INCOMING_CLIENTS_SQL = """
SELECT DISTINCT json_extract_string(body, '$.Proposal.Client') AS client
FROM market_snapshot
WHERE snapshot_id = 6 AND json_valid(body) AND json_type(body, '$.Proposal.Client') = 'VARCHAR'
  AND json_extract_string(body, '$.Proposal.Client') NOT IN (SELECT client FROM client_mapping)
"""


def clients_to_resolve(spark: SparkSession, base: str, snapshot_id: int = 6) -> DataFrame:
    return clients.clients_to_resolve(
        tables.deal_state(spark, base), _snapshot(spark, base, snapshot_id), tables.client_mapping(spark, base)
    )


CLIENTS_TO_RESOLVE_SQL = f"""
SELECT client FROM ({UNMAPPED_INCOMING_CLIENTS_SQL}) i
UNION
SELECT client FROM ({UNMAPPED_STORED_CLIENTS_SQL}) s
"""


def lookup_attempt_summary(spark: SparkSession, base: str) -> DataFrame:
    return clients.lookup_attempt_summary(tables.address_lookups(spark, base))


LOOKUP_ATTEMPT_SUMMARY_SQL = """
WITH l AS (SELECT DISTINCT ON (lookup_id) *,
                  COALESCE(error IS NULL AND http_status = 200 AND result <> '', false) AS ok
           FROM address_lookups ORDER BY lookup_id)
SELECT client, COUNT(DISTINCT lookup_id) AS attempts, COUNT(*) FILTER (WHERE ok) AS successes,
       COUNT(*) FILTER (WHERE NOT ok) AS failures, MIN(requested_at) AS first_requested_at,
       MAX(requested_at) AS last_requested_at, arg_max(ok, (requested_at, lookup_id)) AS last_succeeded,
       MIN(CASE WHEN ok THEN result END) AS address
FROM l GROUP BY client
"""


def client_address_consistency(spark: SparkSession, base: str) -> DataFrame:
    return clients.client_address_consistency(tables.client_mapping(spark, base), tables.address_lookups(spark, base))


CLIENT_ADDRESS_CONSISTENCY_SQL = """
WITH s AS (SELECT client, list_sort(list(DISTINCT result)) AS looked_up FROM address_lookups
           WHERE error IS NULL AND http_status = 200 AND result <> '' GROUP BY client),
j AS (SELECT s.client, m.client_address AS mapped, s.looked_up FROM s LEFT JOIN client_mapping m USING (client))
SELECT client,
       CASE WHEN len(looked_up) >= 2 THEN 'lookups_disagree'
            WHEN mapped IS NOT NULL AND NOT list_contains(looked_up, mapped) THEN 'mapping_differs'
            WHEN mapped IS NULL THEN 'not_stored' END AS status,
       mapped, looked_up
FROM j
WHERE len(looked_up) >= 2 OR (mapped IS NOT NULL AND NOT list_contains(looked_up, mapped)) OR mapped IS NULL
"""


def unresolved_clients(spark: SparkSession, base: str, snapshot_id: int = 6) -> DataFrame:
    to_resolve = clients_to_resolve(spark, base, snapshot_id)
    return clients.unresolved_clients(to_resolve, tables.address_lookups(spark, base))


UNRESOLVED_CLIENTS_SQL = f"""
WITH r AS ({CLIENTS_TO_RESOLVE_SQL}),
l AS (SELECT DISTINCT ON (lookup_id) * FROM address_lookups ORDER BY lookup_id)
SELECT r.client, COUNT(DISTINCT l.lookup_id) AS attempts, MAX(l.requested_at) AS last_requested_at
FROM r LEFT JOIN l ON r.client = l.client
GROUP BY r.client
HAVING COUNT(*) FILTER (WHERE l.error IS NULL AND l.http_status = 200 AND l.result <> '') = 0
"""


def append_to_mapping(spark: SparkSession, mapping_path: str, resolved: DataFrame) -> DataFrame:
    """Append resolved clients that the stored mapping lacks; returns the rows appended.

    The new rows are computed against the table as stored and written with
    ``mode("append")``, so existing rows are never rewritten.  The rows are
    staged first: the anti-join must not read files the append is adding.
    """
    current = spark.read.parquet(mapping_path)
    new = resolved.select("client", "client_address").dropDuplicates(["client"])
    new = new.join(current.select("client"), "client", "left_anti")
    staging = scratch_folder(spark, "mapping-append")
    new.write.parquet(staging)
    staged = spark.read.parquet(staging)
    staged.write.mode("append").parquet(mapping_path)
    return staged


def copy_mapping(spark: SparkSession, base: str) -> str:
    """A working copy of the input mapping, for jobs that append to it."""
    path = scratch_folder(spark, "client-mapping")
    tables.client_mapping(spark, base).write.parquet(path)
    return path


def client_mapping_append(spark: SparkSession, base: str) -> DataFrame:
    """The mapping after appending every client with a successful lookup in the log."""
    path = copy_mapping(spark, base)
    append_to_mapping(spark, path, clients.successful_addresses(tables.address_lookups(spark, base)))
    return spark.read.parquet(path)


CLIENT_MAPPING_APPEND_SQL = """
SELECT client, client_address FROM client_mapping
UNION ALL
SELECT client, MIN(result) FROM address_lookups
WHERE error IS NULL AND http_status = 200 AND result <> ''
  AND client NOT IN (SELECT client FROM client_mapping)
GROUP BY client
"""
