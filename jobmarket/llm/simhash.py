"""SimHash near-deduplication by an exact comparison in tiles.

A document's fingerprint has a bit set where more than half of its word shingles'
hashes have it set.  Two fingerprints that differ in at most r bits also differ by
at most r in their population counts, summed over the four 16-bit quarters.  Equal
quarter counts make a tile, and only tiles whose counts differ by r or less are
compared, fingerprint by fingerprint, with exclusive-or and a bit count.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobmarket.llm.arrow import slices
from jobmarket.llm.components import connected_components, smallest_reachable
from jobmarket.session import checkpoint_root

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
#: Fingerprints in one block; larger tiles are cut into several.
BLOCK = 4096
_QUARTERS = 4
_COUNTS = 17  # a 16-bit quarter has 0 to 16 bits set


def _fingerprints(texts: list[str | None], words_each: int) -> np.ndarray:
    digest = xxhash.xxh64_intdigest
    hashes, counts = [], []
    for text in texts:
        words = (text or "").encode("utf-8", "surrogatepass").lower().split()
        if len(words) > words_each:
            shingles = map(b" ".join, zip(*(words[i:] for i in range(words_each))))
        else:
            shingles = [b" ".join(words)] if words else []
        before = len(hashes)
        hashes.extend([digest(s, SEED) for s in shingles])
        counts.append(len(hashes) - before)
    counts = np.array(counts)
    out = np.zeros(len(texts), np.uint64)
    full = counts > 0
    if full.any():
        bits = np.unpackbits(np.array(hashes, np.uint64).view(np.uint8).reshape(-1, 8), axis=1)
        starts = (np.cumsum(counts) - counts)[full]
        ones = np.add.reduceat(bits, starts, axis=0, dtype=np.uint32)
        out[full] = np.packbits(2 * ones > counts[full, None], axis=1).view(np.uint64).ravel()
    return out.view(np.int64)


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The 64-bit SimHash of a text as a long; 0 for a null text or one without words.

    A-Z are lower-cased, words are split at ASCII white space, repeated shingles
    count each time, and a text of fewer words is one shingle.
    """

    def batches(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in columns:
            parts = [_fingerprints(part.to_pylist(), shingle_words) for part in slices(texts, 1 << 20)]
            yield pa.array(np.concatenate(parts) if parts else [], pa.int64())

    batches.__annotations__ = {"columns": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(batches, "bigint").asNondeterministic()(text)


def _quarter_counts(value: Column) -> list[Column]:
    return [
        F.bit_count(F.shiftrightunsigned(value, 16 * i).bitwiseAND(F.lit(0xFFFF))).cast("int")
        for i in range(_QUARTERS)
    ]


def _tile(counts: list[Column]) -> Column:
    out = counts[0]
    for c in counts[1:]:
        out = out * _COUNTS + c
    return out


def _neighbours(max_bits: int) -> list[tuple[int, ...]]:
    """Differences of quarter counts to compare, each unordered pair of tiles once."""
    steps = product(range(-max_bits, max_bits + 1), repeat=_QUARTERS)
    zero = (0,) * _QUARTERS
    return [s for s in steps if s >= zero and sum(map(abs, s)) <= max_bits]


def _close_pairs(a: np.ndarray, b: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what close pairs of ``a`` and ``b`` connect, at most one per fingerprint."""
    values = np.concatenate([a, b])
    left, right = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    step = max(1, (1 << 18) // len(b))
    for at in range(0, len(a), step):
        i, j = np.nonzero(np.bitwise_count(a[at : at + step, None] ^ b) <= max_bits)
        if len(i) > step + len(b):  # a dense group: keep what connects it, not all its pairs
            label = smallest_reachable(i, j + step, step + len(b))
            nodes = np.flatnonzero(label != np.arange(len(label)))
            place = lambda x: np.where(x < step, x + at, x - step + len(a))
            left.append(place(nodes))
            right.append(place(label[nodes]))
        else:
            left.append(i + at)
            right.append(j + len(a))
    i, j = np.concatenate(left), np.concatenate(right)
    if not len(i):
        return values[:0], values[:0]
    _, first, same = np.unique(values, return_index=True, return_inverse=True)  # a block may meet itself
    label = smallest_reachable(same[i], same[j], len(first))
    nodes = np.flatnonzero(label != np.arange(len(label)))
    return values[first[nodes]], values[first[label[nodes]]]


def close_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct ``fingerprint`` values within ``max_bits`` of each other."""
    checkpoint_root(prints.sparkSession)
    counts = [f"c{i}" for i in range(_QUARTERS)]
    tiled = prints.select("fingerprint").distinct().select(
        "fingerprint", *(c.alias(n) for c, n in zip(_quarter_counts(F.col("fingerprint")), counts))
    )
    tiled = tiled.withColumn("tile", _tile([F.col(c) for c in counts])).checkpoint()
    # One row for each tile: at most 17^4 rows whatever the input, so it may be sent to every executor.
    sizes = tiled.groupBy("tile").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks")).checkpoint()
    blocks = (
        tiled.join(F.broadcast(sizes), "tile")
        .groupBy("tile", *counts, F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).alias("block"))
        .agg(F.collect_list("fingerprint").alias("prints"))
        .checkpoint()
    )
    steps = F.array(*(F.array(*map(F.lit, s)) for s in _neighbours(max_bits)))
    moved = [F.col(c) + F.col("step")[i] for i, c in enumerate(counts)]
    inside = [m.between(0, _COUNTS - 1) for m in moved]
    left = (
        blocks.withColumn("step", F.explode(steps))
        .filter(inside[0] & inside[1] & inside[2] & inside[3])
        .select(F.col("tile").alias("from_tile"), F.col("block").alias("from_block"), F.col("prints").alias("a"),
                _tile(moved).alias("tile"))
        .join(F.broadcast(sizes.select("tile")), "tile")
    )
    right = blocks.select("tile", "block", F.col("prints").alias("b"))
    pairs = left.join(right, "tile").filter("from_tile <> tile or from_block <= block").select("a", "b")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = []
            for column in batch.columns:
                flat = column.values.to_numpy().view(np.uint64)
                sides.append((flat, column.offsets.to_numpy()))
            (a, a_at), (b, b_at) = sides
            found = [
                _close_pairs(a[a_at[k] : a_at[k + 1]], b[b_at[k] : b_at[k + 1]], max_bits)
                for k in range(batch.num_rows)
            ]
            found = [f for f in found if len(f[0])]
            if found:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(side).view(np.int64)) for side in zip(*found)], ["a", "b"]
                )

    return pairs.mapInArrow(compare, "a bigint, b bigint")


def near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
) -> DataFrame:
    """(``doc_id``, ``fingerprint``, ``component_id``), one row for each row of ``docs``.

    Documents are linked when their fingerprints differ in at most ``max_bits``
    bits; ``component_id`` is the smallest id reached over links.  Texts without
    words share fingerprint 0.  Rows that repeat an id are copies of one document;
    rows without an id get a component id only through documents that have one.
    """
    checkpoint_root(docs.sparkSession)
    prints = docs.select(
        F.col(id_column).alias("doc_id"), fingerprint(F.col(text_column), shingle_words).alias("fingerprint")
    ).checkpoint()
    first = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")).checkpoint()
    links = close_fingerprints(first, max_bits).checkpoint()
    reached = connected_components(links)
    lowest = (
        reached.join(first, reached["node"] == first["fingerprint"])
        .groupBy("component").agg(F.min("first_id").alias("lowest_id")).checkpoint()
    )
    classes = (
        reached.join(lowest, "component").select(F.col("node").alias("fingerprint"), "lowest_id").checkpoint()
    )
    classes = (
        first.join(classes, "fingerprint", "left")
        .select("fingerprint", F.coalesce("lowest_id", "first_id").alias("component_id"))
        .checkpoint()
    )
    return prints.join(classes, "fingerprint").select("doc_id", "fingerprint", "component_id")
