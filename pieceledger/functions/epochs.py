"""Conversions between chain epochs, Unix seconds and dates.

All arithmetic is done on longs: 30 times an int epoch overflows an int
(epoch 36744320 is a real value) and ANSI mode raises on overflow.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pieceledger.config import EPOCH_SECONDS, GENESIS_UNIX_SECONDS


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_unix_seconds(epoch: Column | str) -> Column:
    """Unix second at which ``epoch`` starts (no sentinel handling)."""
    e = _col(epoch).cast("long")
    return F.lit(GENESIS_UNIX_SECONDS).cast("long") + F.lit(EPOCH_SECONDS).cast("long") * e


def epoch_to_unix(epoch: Column | str) -> Column:
    """Unix seconds of an epoch column, with the -1 "not yet" sentinel as 0."""
    e = _col(epoch)
    return F.when(e == -1, F.lit(0).cast("long")).otherwise(epoch_unix_seconds(e))


def epoch_to_date(epoch: Column | str) -> Column:
    """UTC calendar date of an epoch."""
    seconds = epoch_unix_seconds(epoch)
    days = F.floor(seconds / F.lit(86400)).cast("int")
    return F.date_add(F.lit("1970-01-01").cast("date"), days)


def timestamp_to_epoch(ts: Column | str) -> Column:
    """Epoch of a timestamp: whole seconds (half rounds up), minus genesis, / 30 truncating."""
    micros = F.unix_micros(_col(ts))
    seconds = F.floor((micros + F.lit(500_000)) / F.lit(1_000_000)).cast("long")
    return truncating_div(seconds - F.lit(GENESIS_UNIX_SECONDS), EPOCH_SECONDS).cast("int")


def truncating_div(numerator: Column, divisor: int) -> Column:
    """Integer division rounding toward zero, like SQL ``div``."""
    q = F.floor(F.abs(numerator) / F.lit(divisor)).cast("long")
    return F.when(numerator < 0, -q).otherwise(q)


def current_epoch(now_seconds: float | None = None) -> int:
    """The chain epoch at ``now_seconds`` (default: the clock, read once), truncated."""
    import time

    seconds = int(time.time() if now_seconds is None else now_seconds)
    return (seconds - GENESIS_UNIX_SECONDS) // EPOCH_SECONDS


def epoch_argument(text: str) -> int:
    """An epoch given on the command line: a number, or ``now``."""
    return current_epoch() if text == "now" else int(text)
