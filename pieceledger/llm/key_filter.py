"""A filter of fixed size that keeps most rows without a partner out of a join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The filter has this many bits: at most 2**18 rows of 64 bits each, whatever the size of the input.
FILTER_BITS = 24


def likely_partners(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The rows whose ``key`` may occur in ``keys``: all that do, and few others.

    The rows are filtered where they lie.  With very many keys the filter lets
    more rows pass, so the join behind it moves more, but stays right.
    """

    def bit(column: str) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(1 << FILTER_BITS))

    marks = keys.select(bit(key).alias("_bit")).select(F.shiftright("_bit", 6).alias("_word"), F.expr("shiftleft(1L, cast(_bit & 63 as int))").alias("_mask"))
    marks = F.broadcast(marks.groupBy("_word").agg(F.bit_or("_mask").alias("_mask")))
    return (
        rows.withColumn("_bit", bit(key)).withColumn("_word", F.shiftright("_bit", 6)).join(marks, "_word")
        .filter(F.expr("(shiftright(_mask, cast(_bit & 63 as int)) & 1) = 1")).drop("_bit", "_word", "_mask")
    )
