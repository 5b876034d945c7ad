"""Mixing text sources to target weights.

Documents may belong to several sources at once.  They are counted by
membership pattern (the set of their sources), and a minimum-cost flow sends
the patterns' words to the sources' quotas.  The first pass over a pattern is
cheapest and each repetition costs more, so text is repeated only where a quota
cannot be met otherwise.  A seeded order then selects the documents that get
the last, incomplete repetition of their pattern.

The driver sees one row per source and one per pattern, never documents.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pieceledger.llm.stored import stored

MAX_REPEATS = 3
#: Cost of a word's first, second and later use.
REPEAT_COSTS = (0, 1, 4, 9, 16, 25)
#: Documents are grouped by hash into this many bins to find where a selection ends.
SELECTION_BINS = 1 << 16


def word_count(text: Column) -> Column:
    """Number of runs of characters other than white space; null counts as none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def capped_targets(sizes: dict, weights: dict, max_repeats: int = MAX_REPEATS) -> dict:
    """Share the total size by weight; what exceeds ``max_repeats`` times a source's size is shared again among the others."""
    left, open_, targets = float(sum(sizes.values())), {s for s in sizes if sizes[s] > 0}, dict.fromkeys(sizes, 0.0)
    while open_ and left > 0:
        weight = sum(weights[s] for s in open_)
        full = {s for s in open_ if left * weights[s] / weight > max_repeats * sizes[s]}
        for s in full or open_:
            targets[s] = float(max_repeats * sizes[s]) if full else left * weights[s] / weight
        if not full:
            break
        left -= sum(targets[s] for s in full)
        open_ -= full
    return targets


def least_cost_flow(capacity: dict[tuple, int], quotas: dict, max_repeats: int = MAX_REPEATS) -> dict[tuple, int]:
    """Words to take from each pattern so that the sources' quotas are filled at the least repetition cost.

    ``capacity`` maps a pattern (tuple of sources) to its words.  Quotas are
    filled along cheapest augmenting paths; a path may move words that another
    source took earlier to a pattern that only that source can use.
    """
    taken = dict.fromkeys(capacity, 0)
    flow = {(p, s): 0 for p in capacity for s in p}
    patterns_of: dict = {}
    for p, s in flow:
        patterns_of.setdefault(s, []).append(p)

    def next_cost(p: tuple) -> tuple[float, int]:
        """Cost of one more word of p, and how many words have that cost."""
        size, used = capacity[p], taken[p]
        if size == 0 or used >= max_repeats * size:
            return math.inf, 0
        repeat = used // size
        return REPEAT_COSTS[min(repeat, len(REPEAT_COSTS) - 1)], (repeat + 1) * size - used

    for source in sorted(quotas, key=lambda s: (s is None, s)):
        need = round(quotas[source])
        while need > 0:
            # Sources reachable by handing over patterns already in use, breadth first; handing over is free.
            came: dict = {source: None}
            queue, best = [source], (math.inf, 0, None, None)
            for s in queue:
                for p in patterns_of.get(s, ()):
                    cost, room = next_cost(p)
                    if cost < best[0]:
                        best = (cost, room, p, s)
                    for other in p:
                        if other not in came and flow[p, other] > 0:
                            came[other] = (s, p)
                            queue.append(other)
            cost, room, pattern, s = best
            if pattern is None:
                break
            path, at = [], s
            while came[at]:
                to, p = came[at]
                path.append((p, at, to))
                at = to
            step = min([need, room, *(flow[p, giver] for p, giver, _ in path)])
            taken[pattern] += step
            flow[pattern, s] += step
            for p, giver, taker in path:
                flow[p, giver] -= step
                flow[p, taker] += step
            need -= step
    return taken


def mix_sources(
    docs: DataFrame, sources: Column, size: Column, weights: Sequence[float] | dict, seed: int = 0, max_repeats: int = MAX_REPEATS, id_column: str = "doc_id",
) -> DataFrame:
    """One row per row of ``docs``: id, sources, size, taken, repeats (whole uses of the document).

    ``sources`` is an array column (null is a source of its own).  ``weights``
    maps a source to its weight, or is a sequence dealt out to the sources in
    code-point order, null last, again and again.  Empty documents are never
    taken; an empty table gives an empty result.
    """
    rows = stored(
        docs.select(
            F.col(id_column).alias("id"), F.array_sort(F.array_distinct(sources)).alias("sources"), size.cast("long").alias("size"),
            F.xxhash64(F.lit(seed), F.col(id_column)).alias("draw"),
        ),
        "document-sizes",
    )
    patterns = {tuple(r["sources"]): r["size"] or 0 for r in rows.groupBy("sources").agg(F.sum("size").alias("size")).collect()}
    sizes: dict = {}
    for pattern, words in patterns.items():
        for s in pattern:
            sizes[s] = sizes.get(s, 0) + words
    names = sorted(sizes, key=lambda s: (s is None, s))
    if not isinstance(weights, dict):
        weights = dict(zip(names, itertools.cycle(weights)))
    targets = capped_targets(sizes, weights, max_repeats)
    taken = least_cost_flow(patterns, targets, max_repeats)

    spark = docs.sparkSession
    plan = [
        (list(p), taken[p] // words if words else 0, taken[p] % words if words else 0, [sizes[s] for s in p], [targets[s] for s in p])
        for p, words in patterns.items()
    ]
    schema = "sources array<string>, whole bigint, rest bigint, source_sizes array<bigint>, targets array<double>"
    plan_rows = F.broadcast(spark.createDataFrame(plan, schema))  # one row per pattern
    key = F.to_json(F.struct("sources"))
    placed = rows.withColumn("pattern", key).join(plan_rows.withColumn("pattern", key).drop("sources"), "pattern")

    # The last repetition goes to the documents first in seeded order: find the bin in which it ends, then the place within it.
    bin_ = F.shiftright("draw", 48)
    bins = placed.filter("rest > 0").groupBy("pattern", "rest", bin_.alias("bin")).agg(F.sum("size").alias("words"))
    before = F.sum("words").over(Window.partitionBy("pattern").orderBy("bin")) - F.col("words")
    last = bins.withColumn("before", before).filter("before < rest and before + words >= rest").select("pattern", "bin", "before")
    at_end = placed.join(F.broadcast(last), "pattern").filter(bin_ == F.col("bin"))
    upto = F.col("before") + F.sum("size").over(Window.partitionBy("pattern").orderBy("draw", "id").rowsBetween(Window.unboundedPreceding, 0))
    ends = (
        at_end.withColumn("upto", upto).filter(F.col("upto") - F.col("size") / 2 <= F.col("rest"))
        .groupBy("pattern").agg(F.max("draw").alias("last_draw"))
    )
    ends = F.broadcast(last.join(ends, "pattern", "left").select("pattern", F.coalesce("last_draw", F.shiftleft("bin", 48)).alias("last_draw")))
    extra = F.when(F.col("draw") <= F.col("last_draw"), 1).otherwise(0)
    return placed.join(ends, "pattern", "left").select(
        F.col("id").alias(id_column), "sources", "size", "source_sizes", "targets",
        F.when(F.col("size") > 0, F.col("whole") + extra).otherwise(0).alias("repeats"),
    ).withColumn("taken", F.col("repeats") * F.col("size"))
