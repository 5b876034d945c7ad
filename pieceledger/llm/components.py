"""Connected components of large graphs, and of small ones inside a task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pieceledger.llm.stored import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of the edges ``a``, ``b``.

    Every round takes the smallest label among a node's neighbours and then
    follows that label's own label, so the rounds grow with the logarithm of
    the longest path.  Each round is stored, which keeps the plan short.
    """
    both = stored(edges.select("a", "b").union(edges.select("b", "a")).distinct(), "graph-edges")
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("label")), "graph-labels")
    while True:
        near = both.join(labels, both["b"] == labels["node"]).groupBy("a").agg(F.min("label").alias("near"))
        lower = labels.join(near, labels["node"] == near["a"]).select("node", F.least("label", "near").alias("next"), "label")
        jump = labels.select(F.col("node").alias("next"), F.col("label").alias("further"))
        after = stored(lower.join(jump, "next").select("node", F.least("next", "further").alias("label"), F.col("label").alias("before")), "graph-labels")
        labels = after.select("node", "label")
        if after.filter("label <> before").isEmpty():
            return labels.withColumnRenamed("label", "component")


def local_components(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For rows 0 to size - 1 the first row of each one's component, given the edges (a[i], b[i])."""
    label = np.arange(size)
    while len(a):
        low = np.minimum(label[a], label[b])
        if (low == label[a]).all() and (low == label[b]).all():
            break
        np.minimum.at(label, a, low)
        np.minimum.at(label, b, low)
        label = label[label]
    return label
