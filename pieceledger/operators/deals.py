"""From raw snapshot members to typed deal rows.

A member is ``(snapshot_id, seq, deal_key, body)`` where ``body`` is the JSON
text of one deal.  The body is parsed once into a VARIANT and each of the
fifteen deal values is read with a strict type check, so flattening,
validation and quarantine share one projection and never reparse the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pieceledger.config import DEAL_COLUMNS, PROPOSAL_COLUMNS, STATE_COLUMNS
from pieceledger.functions.json_values import (
    json_amount,
    json_boolean,
    json_int32,
    json_string,
    parse_body,
    parse_deal_key,
)

MEMBER_KEY = ["snapshot_id", "seq"]

# Where each deal column sits in a member body, and how it is read.
_FIELDS: list[tuple[str, str, str]] = [
    ("piece_cid", "$.Proposal.PieceCID['/']", "string"),
    ("piece_size", "$.Proposal.PieceSize", "amount"),
    ("verified_deal", "$.Proposal.VerifiedDeal", "boolean"),
    ("client", "$.Proposal.Client", "string"),
    ("provider", "$.Proposal.Provider", "string"),
    ("label", "$.Proposal.Label", "string"),
    ("start_epoch", "$.Proposal.StartEpoch", "int32"),
    ("end_epoch", "$.Proposal.EndEpoch", "int32"),
    ("storage_price_per_epoch", "$.Proposal.StoragePricePerEpoch", "amount"),
    ("provider_collateral", "$.Proposal.ProviderCollateral", "amount"),
    ("client_collateral", "$.Proposal.ClientCollateral", "amount"),
    ("sector_start_epoch", "$.State.SectorStartEpoch", "int32"),
    ("last_updated_epoch", "$.State.LastUpdatedEpoch", "int32"),
    ("slash_epoch", "$.State.SlashEpoch", "int32"),
]

_READERS = {
    "string": json_string,
    "boolean": json_boolean,
    "int32": json_int32,
    "amount": json_amount,
}


def _field(v: Column, path: str, kind: str) -> Column:
    return _READERS[kind](v, path)


def flatten_members(members: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Fifteen deal columns per member, null where a value is absent or unusable.

    Nothing is rejected here.  ``body_valid`` tells whether the body parsed
    as JSON; ``keep`` lists extra input columns to carry along.
    """
    keep = keep or []
    parsed = members.select(*MEMBER_KEY, "deal_key", *keep, parse_body("body").alias("_v"))
    return parsed.select(
        *MEMBER_KEY,
        "deal_key",
        *keep,
        parse_deal_key("deal_key").alias("deal_id"),
        *[_field(F.col("_v"), path, kind).alias(name) for name, path, kind in _FIELDS],
        F.col("_v").isNotNull().alias("body_valid"),
    )


def _reject_reason() -> Column:
    """Name of the first failed check of a flattened member, null when it passes."""
    reason = F.when(~F.col("body_valid"), F.lit("body is not valid JSON")).when(
        F.col("deal_id").isNull(), F.lit("deal key is not an int32 decimal")
    )
    for name, _, kind in _FIELDS:
        reason = reason.when(F.col(name).isNull(), F.lit(f"{name} missing or not a valid {kind}"))
    return reason


def classify_members(members: DataFrame) -> DataFrame:
    """Flattened members with a ``reject_reason`` (null for accepted ones).

    The row is passed through a one-element ``inline``: a filter on the
    reason then stays above it, instead of being pushed down and inlined,
    which would parse each body once per field it tests.
    """
    classified = flatten_members(members).withColumn("reject_reason", _reject_reason())
    return classified.select(F.inline(F.array(F.struct(*classified.columns))))


def validate_deals(members: DataFrame) -> DataFrame:
    """Members whose fifteen values are all present and valid, as typed rows."""
    classified = classify_members(members)
    return classified.filter(F.col("reject_reason").isNull()).select(*MEMBER_KEY, *DEAL_COLUMNS)


def quarantine_deals(members: DataFrame) -> DataFrame:
    """Members validation refuses, with the first failed check as the reason."""
    classified = classify_members(members)
    return classified.filter(F.col("reject_reason").isNotNull()).select(*MEMBER_KEY, "deal_key", "reject_reason")


def flatten_deals(members: DataFrame) -> DataFrame:
    return flatten_members(members).select(*MEMBER_KEY, *DEAL_COLUMNS)


def collapse_repeated_keys(accepted: DataFrame) -> DataFrame:
    """One row per (snapshot_id, deal_id): first proposal, last state.

    ``min_by``/``max_by`` over ``seq`` are ordinary aggregates, so Spark
    combines them map-side before the shuffle on (snapshot_id, deal_id).
    """
    proposal = F.struct(*PROPOSAL_COLUMNS)
    state = F.struct(*STATE_COLUMNS)
    collapsed = accepted.groupBy("snapshot_id", "deal_id").agg(
        F.min_by(proposal, "seq").alias("_p"),
        F.max_by(state, "seq").alias("_s"),
    )
    return collapsed.select(
        "snapshot_id",
        "deal_id",
        *[F.col(f"_p.{c}").alias(c) for c in PROPOSAL_COLUMNS],
        *[F.col(f"_s.{c}").alias(c) for c in STATE_COLUMNS],
    )


def import_counts(members: DataFrame) -> DataFrame:
    """Per snapshot: members read, accepted, rejected and distinct deals accepted."""
    classified = classify_members(members).select("snapshot_id", "deal_id", "reject_reason")
    accepted = F.col("reject_reason").isNull()
    return classified.groupBy("snapshot_id").agg(
        F.count(F.lit(1)).alias("members_read"),
        F.count_if(accepted).alias("accepted"),
        F.count_if(~accepted).alias("rejected"),
        F.count_distinct(F.when(accepted, F.col("deal_id"))).alias("distinct_deals"),
    )


def repeated_key_audit(members: DataFrame) -> DataFrame:
    """Keys held by two or more members of one snapshot, before any collapse."""
    return (
        members.groupBy("snapshot_id", "deal_key")
        .agg(
            F.count(F.lit(1)).alias("members"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
        )
        .filter(F.col("members") > 1)
    )


def incoming_clients(members: DataFrame) -> DataFrame:
    """Distinct Client strings named by members, whether or not they validate.

    As in ``classify_members``, a one-element ``inline`` keeps each body from being parsed several times.
    """
    parsed = members.select(parse_body("body").alias("_v"))
    client = json_string(F.col("_v"), "$.Proposal.Client").alias("client")
    return parsed.select(F.inline(F.array(F.struct(client)))).filter(F.col("client").isNotNull()).distinct()
