"""A row order in which lookups by any of several text columns read few files.

Rows are sorted along a space-filling curve through the columns.  Every column is cut
into ranges that hold about equally many rows, and the bits of the range numbers are
interleaved into one key, those of the first column in front.  Each file then covers a small box: its least and greatest
value are close together in all columns, so Parquet statistics rule it out for most
values of each.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LOOKUP_COLUMNS = ("piece_cid", "client", "provider")
#: Each column has two to this power ranges.
RANGE_BITS = 6
#: Bytes of a text, after what all texts of the column begin with, that tell its range.
TEXT_BYTES = 7


def _as_number(column: str, shared: int) -> Column:
    """A number that grows with the text: its bytes after the first ``shared`` ones."""
    padded = F.expr(f"rpad(substring(encode(`{column}`, 'UTF-8'), {shared + 1}, {TEXT_BYTES}), {TEXT_BYTES}, x'00')")
    return F.conv(F.hex(padded), 16, 10).cast("long")


def _spread_bits(part: int, columns: int, place: int) -> int:
    """The bits of a range number at the places that the column has in the key."""
    return sum((part >> bit & 1) << (bit * columns + columns - 1 - place) for bit in range(RANGE_BITS))


def _by_halving(number: Column, ends: list[int], values: list[int]) -> Column:
    """The value of the range that holds the number, found with one comparison for each doubling of the ranges."""
    if not ends:
        return F.lit(values[0]).cast("long")
    half = len(ends) // 2
    return F.when(number > ends[half], _by_halving(number, ends[half + 1 :], values[half + 1 :])).otherwise(
        _by_halving(number, ends[:half], values[: half + 1])
    )


def _value_of_range(number: Column, ends: list[int], values: list[int]) -> Column:
    """As ``_by_halving``; as the element of an array the number is computed once, not for every comparison."""
    return F.get(F.transform(F.array(number), lambda n: _by_halving(n, ends, values)), F.lit(0))


def lookup_key(rows: DataFrame, columns: tuple[str, ...] = LOOKUP_COLUMNS) -> Column:
    """The place of a row on the curve; the ranges are learned from all of ``rows``.

    Only the ends of the ranges reach the driver: a fixed number for each column.
    """
    ends = rows.agg(*(F.struct(F.min(c), F.max(c)) for c in columns)).first()
    shared = [len(os.path.commonprefix([(x or "").encode() for x in pair])) for pair in ends]
    numbers = [_as_number(c, n) for c, n in zip(columns, shared)]
    steps = [i / (1 << RANGE_BITS) for i in range(1, 1 << RANGE_BITS)]
    found = rows.agg(*(F.percentile_approx(x, steps) for x in numbers)).first()
    key = F.lit(0).cast("long")
    for place, (number, bounds) in enumerate(zip(numbers, found)):
        bounds = [int(b) for b in bounds or []]
        values = [_spread_bits(part, len(columns), place) for part in range(len(bounds) + 1)]
        key = key + _value_of_range(number, bounds, values)
    return key
