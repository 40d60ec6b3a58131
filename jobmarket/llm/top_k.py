"""Exact top-k search by inner product: branch and bound over vertical blocks.

Candidates are stored dimension by dimension.  A query adds up its products one block
of dimensions at a time, the heaviest first.  What the dimensions still to come can add
is bounded by the remaining length of both vectors, so candidates that can no longer
reach the k best are dropped and the rest compacted before the next block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobmarket.session import checkpoint_root

DIMENSIONS = 16  # in one block
QUERY_BLOCK = 4096


def _packed(vectors: DataFrame) -> DataFrame:
    """Blocks of vectors of one length: ``size``, ``ids`` and ``data``, the matrix with one row for each dimension."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(1)
            sizes = lists.value_lengths().to_numpy()
            for size in np.unique(sizes):
                rows = np.flatnonzero(sizes == size)
                matrix = lists.take(pa.array(rows)).flatten().to_numpy().reshape(len(rows), size)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([size], pa.int32()), pa.array([batch.column(0).take(pa.array(rows)).to_pylist()], pa.list_(pa.int64())),
                     pa.array([np.ascontiguousarray(matrix.T).tobytes()], pa.binary())],
                    ["size", "ids", "data"],
                )

    return vectors.mapInArrow(pack, "size int, ids array<bigint>, data binary")


def search_block(query: np.ndarray, own: int, matrix: np.ndarray, ids: np.ndarray, masses: np.ndarray, k: int):
    """The k best (ids, scores) of one block for one query, smaller ids first among equals.

    ``masses`` holds the squared length of every candidate within each block of dimensions.
    """
    cuts = range(0, len(query), DIMENSIONS)
    weights = np.array([np.square(query[c : c + DIMENSIONS].astype(float)).sum() for c in cuts])
    alive = np.flatnonzero(ids != own)
    score = np.zeros(len(alive), np.int64)
    rest, query_rest = masses.sum(axis=0)[alive], weights.sum()
    for block in np.argsort(-weights, kind="stable"):
        part = slice(block * DIMENSIONS, (block + 1) * DIMENSIONS)
        score += query[part] @ matrix[part][:, alive]
        rest, query_rest = rest - masses[block, alive], query_rest - weights[block]
        if len(alive) > k:
            # A little slack keeps rounding from dropping a candidate.
            reach = np.sqrt(np.maximum(rest, 0) * max(query_rest, 0)) * (1 + 1e-9) + 1e-6 * np.sqrt(rest.max(initial=0) + 1)
            least = np.partition(score - reach, len(alive) - k)[len(alive) - k]
            stays = score + reach >= least
            alive, score, rest = alive[stays], score[stays], rest[stays]
    best = np.lexsort((ids[alive], -score))[:k]
    return ids[alive][best], score[best]


def _block_pairs(queries: DataFrame, vectors: DataFrame) -> DataFrame:
    """Every block of queries beside every block of vectors, a task for each pair of their partitions.

    Blocks of different vector lengths meet too.  A condition on the length would make Spark
    send all blocks of one length, often all there are, to a single task.
    """
    checkpoint_root(vectors.sparkSession)
    queries = queries.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    blocks = max(1, -(-queries.count() // QUERY_BLOCK))
    asked = _packed(queries.repartition(blocks)).checkpoint()
    stored = _packed(vectors.select("vec_id", "vector")).checkpoint()
    return asked.toDF("size", "query_ids", "queries").hint("shuffle_replicate_nl").crossJoin(
        stored.withColumnRenamed("size", "stored_size")
    )


def top_k(queries: DataFrame, vectors: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest inner products for each query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs have ``vec_id`` (long) and ``vector`` (array of long, no nulls).  Vectors are
    compared with those of the same length, never with a row of the query's own id.  Ties
    go to the smaller id; a query id given more than once is answered once, by its smallest
    vector.  Queries meet candidates block by block, not row by row.
    """
    pairs = _block_pairs(queries, vectors)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                size, query_ids, asked_for, stored_size, ids, data = (c[row] for c in batch.columns)
                if size != stored_size:
                    continue
                size = size.as_py()
                query_ids, ids = query_ids.values.to_numpy(), ids.values.to_numpy()
                wanted = np.frombuffer(asked_for.as_buffer(), np.int64).reshape(size, len(query_ids)).T
                matrix = np.frombuffer(data.as_buffer(), np.int64).reshape(size, len(ids))
                squares = np.square(matrix.astype(float))
                masses = np.array([squares[c : c + DIMENSIONS].sum(axis=0) for c in range(0, size, DIMENSIONS)])
                masses = masses.reshape(-1, len(ids))
                found = [search_block(q, own, matrix, ids, masses, k) for q, own in zip(wanted, query_ids)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(query_ids, [len(f[0]) for f in found])),
                     pa.array(np.concatenate([f[0] for f in found])), pa.array(np.concatenate([f[1] for f in found]))],
                    ["query_id", "vec_id", "score"],
                )

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        pairs.mapInArrow(search, "query_id bigint, vec_id bigint, score bigint")
        .withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
