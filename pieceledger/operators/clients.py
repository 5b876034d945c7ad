"""Client address enrichment: who still needs an address, lookups, and the log.

A lookup asks the account-key service for the address of one client id.
Replies land in a log with one row per attempt; a *success* is a reply with
no error, HTTP status 200 and a non-empty result.  Everything here is a
join or aggregation keyed by client, so it scales with the number of
clients, and the mapping (one row per client) is never collected.
"""

from __future__ import annotations

import json
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pieceledger.operators.deals import incoming_clients


def is_success() -> Column:
    """True for a usable reply, false otherwise (never null, so counts stay exact)."""
    ok = F.col("error").isNull() & (F.col("http_status") == 200) & (F.col("result") != "")
    return F.coalesce(ok, F.lit(False))


def filter_resolved(lookups: DataFrame) -> DataFrame:
    """Lookups that returned a usable address."""
    return lookups.filter(is_success()).select("lookup_id", "client", F.col("result").alias("client_address"))


def unmapped_stored_clients(stored: DataFrame, mapping: DataFrame) -> DataFrame:
    return stored.select("client").distinct().join(mapping.select("client"), "client", "left_anti")


def unmapped_incoming_clients(members: DataFrame, mapping: DataFrame) -> DataFrame:
    return incoming_clients(members).join(mapping.select("client"), "client", "left_anti")


def clients_to_resolve(stored: DataFrame, members: DataFrame, mapping: DataFrame) -> DataFrame:
    """Each unmapped client of the stored deals or of a snapshot, once."""
    candidates = stored.select("client").unionByName(incoming_clients(members))
    return candidates.distinct().join(mapping.select("client"), "client", "left_anti")


def successful_addresses(lookups: DataFrame) -> DataFrame:
    """One address per client with a success (all successes of a client agree)."""
    return filter_resolved(lookups).groupBy("client").agg(F.min("client_address").alias("client_address"))


def append_new_clients(mapping: DataFrame, resolved: DataFrame) -> DataFrame:
    """The mapping plus resolved clients it does not hold yet; existing rows never change."""
    new = resolved.select("client", "client_address").join(mapping.select("client"), "client", "left_anti")
    return mapping.select("client", "client_address").unionByName(new)


def lookup_attempt_summary(lookups: DataFrame) -> DataFrame:
    """Per client: attempts, successes, failures, first and last request, latest outcome."""
    ok = is_success()
    latest = F.struct(F.col("requested_at"), F.col("lookup_id"), ok.alias("ok"))
    return lookups.groupBy("client").agg(
        F.count_distinct("lookup_id").alias("attempts"),
        F.count_if(ok).alias("successes"),
        F.count_if(~ok).alias("failures"),
        F.min("requested_at").alias("first_requested_at"),
        F.max("requested_at").alias("last_requested_at"),
        F.max(latest).getField("ok").alias("last_succeeded"),
        F.min(F.when(ok, F.col("result"))).alias("address"),
    )


def client_address_consistency(mapping: DataFrame, lookups: DataFrame) -> DataFrame:
    """Clients whose successful lookups disagree, differ from the mapping, or were never stored."""
    looked = filter_resolved(lookups).groupBy("client").agg(
        F.array_sort(F.collect_set("client_address")).alias("looked_up")
    )
    joined = looked.join(mapping.select("client", F.col("client_address").alias("mapped")), "client", "left")
    status = (
        F.when(F.size("looked_up") >= 2, "lookups_disagree")
        .when(F.col("mapped").isNotNull() & ~F.array_contains("looked_up", F.col("mapped")), "mapping_differs")
        .when(F.col("mapped").isNull(), "not_stored")
    )
    out = joined.withColumn("status", status).filter(F.col("status").isNotNull())
    return out.select("client", "status", "mapped", "looked_up")


def unresolved_clients(to_resolve: DataFrame, lookups: DataFrame) -> DataFrame:
    """Clients to resolve with no success in the log, with attempts and the last request."""
    per_client = lookups.groupBy("client").agg(
        F.count_distinct("lookup_id").alias("attempts"),
        F.max("requested_at").alias("last_requested_at"),
        F.count_if(is_success()).alias("_ok"),
    )
    joined = to_resolve.join(per_client, "client", "left").filter(F.coalesce(F.col("_ok"), F.lit(0)) == 0)
    return joined.select(
        "client", F.coalesce(F.col("attempts"), F.lit(0)).cast("long").alias("attempts"), "last_requested_at"
    )


# A resolver takes a pandas DataFrame of requests (column ``client``, plus any
# columns the caller attached to the clients) and returns a DataFrame with
# columns client_address and error, one row per request, in order.  It runs
# on executors, so it must be importable there and hold no driver state.
Resolver = Callable[[pd.DataFrame], pd.DataFrame]

REPLY_SCHEMA = "client string, client_address string, error string"


def lookup_client_addresses(clients: DataFrame, resolver: Resolver, parallelism: int) -> DataFrame:
    """Ask the service for each client's address, one call per client.

    Clients are spread over ``parallelism`` tasks (the number of concurrent
    callers the service tolerates); each task sends its clients in Arrow
    batches to ``resolver``.  A failing client comes back as a row with an
    error message, never as a task failure.  The result is lazy: write it
    once (``record_replies``) before using it, or a retried task or a second
    action would call the service again.
    """

    def call(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if batch.empty:
                continue
            try:
                replies = resolver(batch)
                addresses = replies["client_address"].astype(object).values
                errors = replies["error"].astype(object).values
            except Exception as exc:  # the whole batch failed: every client gets the error
                addresses = [None] * len(batch)
                errors = [f"{type(exc).__name__}: {exc}"] * len(batch)
            yield pd.DataFrame({"client": batch["client"].values, "client_address": addresses, "error": errors})

    spread = clients.repartition(int(parallelism), "client")
    return spread.mapInPandas(call, REPLY_SCHEMA)


def record_replies(replies: DataFrame, path: str) -> DataFrame:
    """Write replies once and read them back, so later steps never repeat a call."""
    replies.write.mode("errorifexists").parquet(path)
    return replies.sparkSession.read.parquet(path)


def resolved_from_replies(replies: DataFrame) -> DataFrame:
    ok = F.col("error").isNull() & F.col("client_address").isNotNull() & (F.col("client_address") != "")
    return replies.filter(ok).select("client", "client_address")


def json_rpc_resolver(endpoint: str, timeout_seconds: float = 30.0, method: str = "Filecoin.StateAccountKey") -> Resolver:
    """A resolver that asks a JSON-RPC 2.0 node for each client's account key.

    Each request is ``{"id": 1, "jsonrpc": "2.0", "method": method,
    "params": [client, null]}`` POSTed to ``endpoint``.  A reply with
    ``result`` is a success; an ``error`` reply, a transport failure or a
    timeout becomes that client's error message.
    """

    def ask(client: str) -> tuple[str | None, str | None]:
        payload = json.dumps({"id": 1, "jsonrpc": "2.0", "method": method, "params": [client, None]}).encode()
        request = urllib.request.Request(endpoint, data=payload, headers={"Content-Type": "application/json"})
        try:
            with urllib.request.urlopen(request, timeout=timeout_seconds) as response:
                reply = json.loads(response.read().decode("utf-8"))
        except Exception as exc:
            return None, f"{type(exc).__name__}: {exc}"
        if not isinstance(reply, dict):
            return None, "unexpected reply"
        if (error := reply.get("error")) is not None:
            return None, str(error.get("message", error) if isinstance(error, dict) else error)
        result = reply.get("result")
        if not isinstance(result, str) or result == "":
            return None, "empty result"
        return result, None

    def resolve(requests: pd.DataFrame) -> pd.DataFrame:
        answers = [ask(c) for c in requests["client"]]
        return pd.DataFrame(answers, columns=["client_address", "error"])

    return resolve
