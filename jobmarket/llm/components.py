"""Connected components of links between integer nodes."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobmarket.session import checkpoint_root


def smallest_reachable(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For each of ``n`` nodes the smallest node that the links ``a``-``b`` reach, within one task."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        after = label.copy()
        for ends in (a, b):
            np.minimum.at(after, ends, low)
            np.minimum.at(after, label[ends], low)
        after = after[after]
        if np.array_equal(after, label):
            return label
        label = after


def connected_components(links: DataFrame) -> DataFrame:
    """(``node``, ``component``) for every node of ``links`` (``a``, ``b``); the component is its smallest node.

    Links are rewired towards smaller nodes until each component is a star around
    its smallest one.  Every step joins two written tables, so adaptive execution
    can split the links of a much linked node, and a lost executor costs one step.
    Self-links and null ends are ignored.
    """
    checkpoint_root(links.sparkSession)
    edges = (
        links.filter("a <> b")
        .select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
        .distinct()
        .checkpoint()
    )
    before = None
    while True:
        # Large step: the higher neighbours of each node move to the smallest node next to it.
        both = edges.select(F.col("low").alias("centre"), F.col("high").alias("other")).unionAll(
            edges.select("high", "low")
        )
        smallest = (
            both.groupBy("centre")
            .agg(F.min("other").alias("least"))
            .filter("least < centre")  # other nodes keep their links
            .checkpoint()
        )
        edges = (
            edges.join(smallest, edges["low"] == smallest["centre"], "left")
            .select("high", F.coalesce("least", "low").alias("low"))
            .distinct()
            .checkpoint()
        )
        # Small step: the lower neighbours of each node meet at the smallest of them.
        smallest = (
            edges.groupBy("high").agg(F.min("low").alias("least"), F.count(F.lit(1)).alias("n")).filter("n > 1")
            .select(F.col("high").alias("centre"), "least").checkpoint()
        )
        edges = (
            edges.join(smallest, edges["high"] == smallest["centre"], "left")
            .select(
                F.explode(
                    F.when(F.col("least").isNull() | (F.col("least") == F.col("low")), F.array(F.struct("high", "low")))
                    .otherwise(F.array(F.struct(F.col("low").alias("high"), F.col("least").alias("low"))))
                ).alias("e")
            )
            .select("e.high", "e.low")
            .distinct()
            .checkpoint()
        )
        state = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low"))).first()
        if state == before:
            break
        before = state
    stars = edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
    return stars.unionAll(edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())
