"""Reversible line deduplication: exact reference counts behind sharded cuckoo filters.

The index knows which documents hold a line and counts them.  Keys of lines that at
least two documents hold also sit in cuckoo filters, one for each shard of the keys;
documents test their lines there, and only lines that pass are looked up in the exact
table.  Documents can be added and deleted at any time: the counts say which keys
enter or leave the filters, so the index always equals one built from scratch.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobmarket.llm.arrow import slices
from jobmarket.session import checkpoint_root

WHITE_SPACE = b" \t\n\x0b\f\r"
MIN_LENGTH = 10
#: A filter has 2^14 buckets of four 16-bit marks: 128 KB.
BUCKETS = 1 << 14
SLOTS = 4
#: Keys that a filter is planned for, half of what it can hold; there are as many shards as that takes.
CAPACITY = BUCKETS * SLOTS // 2
#: So many filters, 32 MB, are sent to every task; where there are more, keys are sent to their filters instead.
SENT = 256
#: Tasks that share the keys of one filter, so that a line of very many documents is no single task's work.
SPREAD = 16
_KICKS = 500


def _line_key(line: bytes) -> bytes | None:
    """A 128-bit digest of the stripped, lower-cased line; None if it is too short to count."""
    line = line.strip(WHITE_SPACE).lower()
    if len(line) < MIN_LENGTH or len(line) < 4 * MIN_LENGTH and len(line.decode("utf-8", "replace")) < MIN_LENGTH:
        return None
    return xxhash.xxh3_128_digest(line)


def _keys(text: str | None) -> list[bytes]:
    """The distinct keys of a text's lines."""
    found = dict.fromkeys(map(_line_key, (text or "").encode("utf-8", "surrogatepass").split(b"\n")))
    found.pop(None, None)
    return list(found)


def _marks(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of 16-byte keys: the mark (never 0) and the two buckets it may sit in."""
    parts = keys.view("<u2").reshape(-1, 8).astype(np.int64)
    mark = np.maximum(parts[:, 1], 1)
    bucket = parts[:, 2] % BUCKETS
    return mark, bucket, bucket ^ _jump(mark)


def _jump(mark):
    return mark * 0x5BD1 % BUCKETS


def update_filter(data: bytes | None, added: list[bytes], removed: list[bytes]) -> bytes | None:
    """The shard's filter after keys entered and left; None when it overflows."""
    slots = array("H", data or bytes(2 * BUCKETS * SLOTS))
    for keys, entering in ((removed, False), (added, True)):
        if not keys:
            continue
        for mark, one, two in zip(*(x.tolist() for x in _marks(np.frombuffer(b"".join(keys), np.uint8)))):
            want = 0 if entering else mark
            for _ in range(_KICKS):
                at = next((i for b in (one, two) for i in range(SLOTS * b, SLOTS * b + SLOTS) if slots[i] == want), -1)
                if at >= 0 or not entering:
                    break
                at = SLOTS * one + mark % SLOTS  # both full: this mark takes a slot, its owner moves on
                slots[at], mark = mark, slots[at]
                one, two, at = one ^ _jump(mark), one, -1
            if at >= 0:
                slots[at] = mark if entering else 0
            elif entering:
                return None
    return slots.tobytes()


@dataclass
class LineIndex:
    """``holders`` (``key``, ``doc_id``), ``counts`` (``key``, ``documents``, ``first_id``), ``filters`` (``shard``, ``data``)
    and the number of ``shards``.  A shard without keys may have no filter; one that overflowed has empty ``data``,
    and all its lines are looked up in the exact table.
    """

    holders: DataFrame
    counts: DataFrame
    filters: DataFrame
    shards: int


def _shard(key: Column, shards: int) -> Column:
    # The last four bytes, which the marks do not use.
    return (F.conv(F.hex(F.substring(key, 13, 4)), 16, 10).cast("bigint") % shards).cast("int")


def _holders(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    def batches(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in columns:
            yield pa.array([_keys(t) for part in slices(texts, 1 << 22) for t in part.to_pylist()], pa.list_(pa.binary()))

    batches.__annotations__ = {"columns": Iterator[pa.Array], "return": Iterator[pa.Array]}
    keys = F.arrow_udf(batches, "array<binary>").asNondeterministic()
    return docs.filter(F.col(id_column).isNotNull()).select(
        F.col(id_column).alias("doc_id"), F.explode(keys(F.col(text_column))).alias("key")
    )


def _count(holders: DataFrame) -> DataFrame:
    return holders.groupBy("key").agg(F.count(F.lit(1)).alias("documents"), F.min("doc_id").alias("first_id"))


def _indexed(holders: DataFrame, counts: DataFrame, old: LineIndex | None = None) -> LineIndex:
    """The index of these counts: filters of ``old`` brought up to date, or new ones where there are too few."""
    shared = counts.filter("documents > 1").select("key")
    shards = 1 << max(0, -(-shared.count() // CAPACITY) - 1).bit_length()
    if old is None or shards > old.shards:
        moves, filters = shared.withColumn("enters", F.lit(True)), None
    else:
        shards, filters = old.shards, old.filters
        earlier = old.counts.filter("documents > 1").select("key")
        moves = shared.join(earlier, "key", "left_anti").withColumn("enters", F.lit(True)).unionAll(
            earlier.join(shared, "key", "left_anti").withColumn("enters", F.lit(False))
        )
    # No more keys in a group than its filter was or is planned for.
    changed = moves.groupBy(_shard(F.col("key"), shards).alias("shard")).agg(
        F.collect_list(F.when(F.col("enters"), F.col("key"))).alias("added"),
        F.collect_list(F.when(~F.col("enters"), F.col("key"))).alias("removed"),
    )
    if filters is None:
        held = changed.withColumn("data", F.lit(None).cast("binary"))
    else:
        held = filters.join(changed, "shard", "full")

    def build(added: pa.Array, removed: pa.Array, data: pa.Array) -> pa.Array:
        rows = zip(added.to_pylist(), removed.to_pylist(), data.to_pylist())
        # An overflowed filter stays empty: its marks are not all known.
        return pa.array([b"" if d == b"" else update_filter(d, a or [], r or []) or b"" for a, r, d in rows], pa.binary())

    build.__annotations__ = {"added": pa.Array, "removed": pa.Array, "data": pa.Array, "return": pa.Array}
    made = held.select("shard", F.arrow_udf(build, "binary").asNondeterministic()("added", "removed", "data").alias("data"))
    return LineIndex(holders, counts, made.checkpoint(), shards)


def build_index(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> LineIndex:
    """Index the lines of ``docs``.  Rows that repeat an id are one document; rows without an id are left out."""
    checkpoint_root(docs.sparkSession)
    holders = _holders(docs, id_column, text_column).distinct().checkpoint()
    counts = _count(holders).checkpoint()
    return _indexed(holders, counts)


def insert(index: LineIndex, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> LineIndex:
    """The index with the documents added; lines it already knows for an id are not counted twice."""
    fresh = _holders(docs, id_column, text_column).distinct().join(index.holders, ["key", "doc_id"], "left_anti")
    fresh = fresh.select("doc_id", "key").checkpoint()
    counts = (
        index.counts.unionAll(_count(fresh)).groupBy("key")
        .agg(F.sum("documents").alias("documents"), F.min("first_id").alias("first_id")).checkpoint()
    )
    holders = index.holders.select("doc_id", "key").unionAll(fresh)
    return _indexed(holders, counts, index)


def delete(index: LineIndex, ids: DataFrame, id_column: str = "doc_id") -> LineIndex:
    """The index without the documents whose ids are given."""
    gone = ids.select(F.col(id_column).alias("doc_id")).distinct()
    holders = index.holders.join(gone, "doc_id", "left_anti").select("doc_id", "key").checkpoint()
    counts = _count(holders).checkpoint()
    return _indexed(holders, counts, index)


def _passing(keys: np.ndarray, table: np.ndarray, shard: np.ndarray | int = 0) -> np.ndarray:
    """Which of the flat 16-byte keys have their mark in the filter of their shard."""
    mark, one, two = _marks(keys)
    return ((table[shard, one] == mark[:, None]) | (table[shard, two] == mark[:, None])).any(axis=1)


def _table(data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.uint16).reshape(1, BUCKETS, SLOTS)


def _tested_in_place(index: LineIndex, docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Lines that pass their filter, tested where the documents are; all filters are sent there."""
    shards = index.shards
    shared = docs.sparkSession.sparkContext.broadcast({row.shard: row.data for row in index.filters.collect()})

    def suspects(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = np.zeros((shards, BUCKETS, SLOTS), np.uint16)
        always = np.zeros(shards, bool)
        for number, data in shared.value.items():
            if data:
                table[number] = _table(data)
            else:
                always[number] = True
        for texts in columns:
            out = []
            for part in slices(texts, 1 << 22):
                keys = [_keys(t) for t in part.to_pylist()]
                flat = np.frombuffer(b"".join(k for row in keys for k in row), np.uint8)
                shard = flat.view(">u4")[3::4].astype(np.int64) % shards
                passed = iter((always[shard] | _passing(flat, table, shard)).tolist())
                out += [[k for k in row if next(passed)] for row in keys]
            yield pa.array(out, pa.list_(pa.binary()))

    suspects.__annotations__ = {"columns": Iterator[pa.Array], "return": Iterator[pa.Array]}
    tested = F.arrow_udf(suspects, "array<binary>").asNondeterministic()
    return docs.filter(F.col(id_column).isNotNull()).select(
        F.col(id_column).alias("doc_id"), F.explode(tested(F.col(text_column))).alias("key")
    )


def _tested_by_shard(index: LineIndex, docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Lines that pass their filter, each sent to a task that holds it; a task holds one filter at a time."""
    lines = _holders(docs, id_column, text_column).select(
        _shard(F.col("key"), index.shards).alias("shard"), F.pmod(F.xxhash64("doc_id"), F.lit(SPREAD)).cast("int").alias("part"),
        F.lit(None).cast("binary").alias("data"), "doc_id", "key",
    )
    copies = index.filters.select("shard", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("part"), "data")

    def test(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, data = None, None
        for batch in batches:
            if not batch.num_rows:
                continue
            shard, part = (batch.column(i).to_numpy().astype(np.int64) for i in (0, 1))
            at = shard * SPREAD + part
            starts = np.flatnonzero(np.append(True, at[1:] != at[:-1])).tolist()
            for start, stop in zip(starts, [*starts[1:], len(at)]):
                if place != at[start]:  # the filter comes first; a shard without one has no repeated lines
                    place, data = at[start], batch.column(2)[start].as_py()
                rows = batch.slice(start, stop - start).select([3, 4])
                rows = rows.filter(rows.column(1).is_valid())
                if data and rows.num_rows:
                    flat = np.frombuffer(b"".join(rows.column(1).to_pylist()), np.uint8)
                    rows = rows.filter(pa.array(_passing(flat, _table(data))))
                if data is not None and rows.num_rows:
                    yield rows

    together = lines.unionByName(copies, allowMissingColumns=True).repartition("shard", "part")
    return together.sortWithinPartitions("shard", "part", F.col("data").isNull()).mapInArrow(
        test, lines.select("doc_id", "key").schema
    )


def drop_repeated_lines(
    index: LineIndex, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``docs`` without the lines that a document of smaller id in the index holds too.

    Replaces the text and adds ``n_lines`` (before) and ``n_dropped``, replacing columns
    of those names.  Lines are equal when they agree after stripping ASCII white space and
    lower-casing A-Z; shorter ones than ``MIN_LENGTH`` characters always stay.  A null or
    empty text is one empty line.  Rows without an id keep their text.
    """
    tested = _tested_in_place if index.shards <= SENT else _tested_by_shard
    repeated = (
        tested(index, docs, id_column, text_column)
        .join(index.counts.filter("documents > 1"), "key")
        .filter("first_id < doc_id")
        .groupBy(F.col("doc_id").alias("of_id"))
        .agg(F.collect_set("key").alias("drop_keys"))
    )

    def without(texts: pa.Array, keys: pa.Array) -> pa.Array:
        rows = []
        for text, drop in zip(texts, keys):
            text, drop = text.as_py() or "", set(drop.as_py() or ())
            lines = text.split("\n")
            kept = [x for x in lines if _line_key(x.encode("utf-8", "surrogatepass")) not in drop] if drop else lines
            rows.append(("\n".join(kept), len(lines), len(lines) - len(kept)))
        names = ["text", "n_lines", "n_dropped"]
        return pa.array([dict(zip(names, r)) for r in rows],
                        pa.struct([("text", pa.string()), ("n_lines", pa.int64()), ("n_dropped", pa.int64())]))

    without.__annotations__ = {"texts": pa.Array, "keys": pa.Array, "return": pa.Array}
    cut = F.arrow_udf(without, "struct<text: string, n_lines: bigint, n_dropped: bigint>").asNondeterministic()
    rows = docs.select(F.struct(*docs.columns).alias("row"))
    joined = rows.join(repeated, F.col(f"row.{id_column}") == F.col("of_id"), "left")
    result = joined.select("row", cut(F.col(f"row.{text_column}"), F.col("drop_keys")).alias("cut"))
    others = [c for c in docs.columns if c not in (text_column, "n_lines", "n_dropped")]
    return result.select(
        *(F.col("row")[c].alias(c) for c in others),
        F.col("cut.text").alias(text_column), F.col("cut.n_lines").alias("n_lines"), F.col("cut.n_dropped").alias("n_dropped"),
    )
