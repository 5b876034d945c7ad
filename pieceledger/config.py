"""Constants and schemas shared by every job."""

from __future__ import annotations

from pyspark.sql import types as T

# Chain time: epoch 0 starts at this Unix second and every epoch lasts 30 s.
GENESIS_UNIX_SECONDS = 1598306400
EPOCH_SECONDS = 30

# As-of epoch used by the reports when the caller gives none
# (2023-07-02 14:00:00 UTC).
DEFAULT_AS_OF_EPOCH = 3_000_000

# Largest deal id: ids are 32-bit integers.
INT32_MAX = 2_147_483_647

# The eleven columns a re-import never changes, in table order.
PROPOSAL_COLUMNS = [
    "piece_cid",
    "piece_size",
    "verified_deal",
    "client",
    "provider",
    "label",
    "start_epoch",
    "end_epoch",
    "storage_price_per_epoch",
    "provider_collateral",
    "client_collateral",
]

# The three columns a re-import replaces.
STATE_COLUMNS = ["sector_start_epoch", "last_updated_epoch", "slash_epoch"]

DEAL_COLUMNS = ["deal_id", *PROPOSAL_COLUMNS, *STATE_COLUMNS]

DEAL_SCHEMA = T.StructType(
    [
        T.StructField("deal_id", T.LongType(), False),
        T.StructField("piece_cid", T.StringType(), False),
        T.StructField("piece_size", T.LongType(), False),
        T.StructField("verified_deal", T.BooleanType(), False),
        T.StructField("client", T.StringType(), False),
        T.StructField("provider", T.StringType(), False),
        T.StructField("label", T.StringType(), False),
        T.StructField("start_epoch", T.IntegerType(), False),
        T.StructField("end_epoch", T.IntegerType(), False),
        T.StructField("storage_price_per_epoch", T.LongType(), False),
        T.StructField("provider_collateral", T.LongType(), False),
        T.StructField("client_collateral", T.LongType(), False),
        T.StructField("sector_start_epoch", T.IntegerType(), False),
        T.StructField("last_updated_epoch", T.IntegerType(), False),
        T.StructField("slash_epoch", T.IntegerType(), False),
    ]
)

CLIENT_MAPPING_SCHEMA = T.StructType(
    [
        T.StructField("client", T.StringType(), False),
        T.StructField("client_address", T.StringType(), False),
    ]
)

# Exact sums: a sum of bigints can pass 2^63, so it is widened first.
SUM_TYPE = "decimal(38,0)"
