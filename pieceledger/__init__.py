"""Storage-deal analytics on Spark.

The package reads market-deal snapshots (one JSON object mapping deal id to
deal), validates and flattens their members, merges them into a current-state
table, enriches clients with account addresses and reports content that is
stored more than once.  Every step is a DataFrame transformation, so Catalyst
plans the scans, shuffles and joins.
"""

from pieceledger.config import (
    DEAL_COLUMNS,
    DEFAULT_AS_OF_EPOCH,
    GENESIS_UNIX_SECONDS,
    PROPOSAL_COLUMNS,
    STATE_COLUMNS,
)

__all__ = [
    "DEAL_COLUMNS",
    "DEFAULT_AS_OF_EPOCH",
    "GENESIS_UNIX_SECONDS",
    "PROPOSAL_COLUMNS",
    "STATE_COLUMNS",
]
