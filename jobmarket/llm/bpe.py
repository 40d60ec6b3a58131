"""Byte-level BPE encoding and decoding with given merge ranks.

A text is split by a pattern; each piece is encoded by merging, again and again, its
leftmost pair of lowest rank.  Distinct pieces are encoded together: pieces of
similar length form one padded matrix of token ids, each round merges one pair in
every row, and rows without a pair to merge leave the matrix.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from jobmarket.llm.arrow import Remembered, binary_array, ranges, slices

#: How a text is split into pieces before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space as the pattern's \\s has it, and the stretches that no match of the pattern crosses.
_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
STRETCHES = rf" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+"
NEVER = np.int32(2**31 - 1)
#: Distinct stretches whose ids a task remembers before it starts anew.
REMEMBERED = 400_000
#: Longer pieces are merged one by one with a heap: a matrix round costs a piece's whole length.
WIDEST = 512
_SLOTS_LOG2 = 20
_SLICE = 1 << 21


def read_ranks(path: str) -> list[bytes]:
    """Tokens by id from a rank file: one base64 token and its rank on each line."""
    with open(path, "rb") as file:
        ranks = {int(rank): base64.b64decode(token) for token, rank in (line.split() for line in file if line.strip())}
    if sorted(ranks) != list(range(len(ranks))):
        raise ValueError(f"{path}: ranks must run from 0 without gaps")
    return [ranks[i] for i in range(len(ranks))]


class PairTable:
    """A hash table from a pair of token ids to the id of the token they merge into."""

    def __init__(self, tokens: list[bytes], slots_log2: int = _SLOTS_LOG2):
        ids = {token: i for i, token in enumerate(tokens)}
        pairs = [
            (ids[token[:cut]] * (len(tokens) + 1) + ids[token[cut:]], i)
            for i, token in enumerate(tokens)
            for cut in range(1, len(token))
            if token[:cut] in ids and token[cut:] in ids
        ]
        while 2 * len(pairs) > 1 << slots_log2:
            slots_log2 += 1
        self.base, self.shift, self.mask = len(tokens) + 1, np.uint64(64 - slots_log2), (1 << slots_log2) - 1
        self.keys = np.full(1 << slots_log2, -1, np.int64)
        self.ids = np.full(1 << slots_log2, NEVER, np.int32)
        keys, merged = np.array(pairs, np.int64).reshape(-1, 2).T
        slots = self._slot(keys)
        while len(keys):  # one pair takes each free slot, the others try the next one
            free = self.keys[slots] == -1
            self.keys[slots[free]] = keys[free]
            placed = self.keys[slots] == keys
            self.ids[slots[placed]] = merged[placed]
            keys, merged, slots = keys[~placed], merged[~placed], slots[~placed] + 1 & self.mask

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> self.shift).astype(np.int64)

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The id each pair merges into, ``NEVER`` where it doesn't.  The id is also the pair's rank."""
        keys = left.astype(np.int64) * self.base + right
        slots = self._slot(keys)
        there = self.keys[slots]
        out = np.where(there == keys, self.ids[slots], NEVER)
        open_ = np.flatnonzero((there != keys) & (there != -1))
        while len(open_):
            slots[open_] = slots[open_] + 1 & self.mask
            there = self.keys[slots[open_]]
            hit = there == keys[open_]
            out[open_[hit]] = self.ids[slots[open_[hit]]]
            open_ = open_[~hit & (there != -1)]
        return out


def merge_rows(ids: np.ndarray, table: PairTable) -> tuple[np.ndarray, np.ndarray]:
    """Merge every row of a padded matrix to the end: (rows' ids one after the other, ids in each row).

    The padding is an id that merges with nothing.
    """
    pad = table.base - 1
    count, number = len(ids), np.arange(len(ids))
    done: list[tuple[np.ndarray, np.ndarray]] = []
    ranks = table.merged(ids[:, :-1].ravel(), ids[:, 1:].ravel()).reshape(len(ids), -1)
    while len(ids):
        at = ranks.argmin(axis=1) if ranks.shape[1] else np.zeros(len(ids), np.int64)
        rows = np.arange(len(ids))
        lowest = ranks[rows, at] if ranks.shape[1] else np.full(len(ids), NEVER)
        going = lowest != NEVER
        if not going.all():
            done.append((number[~going], ids[~going]))
            ids, ranks, at, lowest, number = ids[going], ranks[going], at[going], lowest[going], number[going]
            rows = rows[: len(ids)]
            if not len(ids):
                break
        ids[rows, at] = lowest
        keep = np.ones(ids.shape, bool)
        keep[rows, at + 1] = False
        ids = ids[keep].reshape(len(ids), -1)
        ranks = ranks[keep[:, 1:]].reshape(len(ids), -1)
        before, after = np.flatnonzero(at > 0), np.flatnonzero(at < ids.shape[1] - 1)
        pairs = table.merged(
            np.concatenate([ids[before, at[before] - 1], ids[after, at[after]]]),
            np.concatenate([ids[before, at[before]], ids[after, at[after] + 1]]),
        )
        ranks[before, at[before] - 1] = pairs[: len(before)]
        ranks[after, at[after]] = pairs[len(before) :]
    lengths = np.zeros(count, np.int64)
    for rows, part in done:
        lengths[rows] = (part != pad).sum(axis=1)
    starts = np.cumsum(lengths) - lengths
    out = np.empty(int(lengths.sum()), np.int32)
    for rows, part in done:
        out[ranges(starts[rows], lengths[rows])] = part[part != pad]
    return out, lengths


def merge_long(ids: list[int], table: PairTable) -> list[int]:
    """The same merges for one long piece, with a heap of pairs and links between neighbours."""
    ids = list(ids)
    follow, lead = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
    ranks = table.merged(np.array(ids[:-1]), np.array(ids[1:])).tolist()
    heap = [(rank, i, ids[i], ids[i + 1]) for i, rank in enumerate(ranks) if rank != NEVER]
    heapify(heap)
    while heap:
        merged, i, left, right = heappop(heap)
        j = follow[i]
        if ids[i] != left or j == len(ids) or ids[j] != right:
            continue  # an earlier merge took one of the two
        ids[i], ids[j], follow[i] = merged, -1, follow[j]
        if follow[i] < len(ids):
            lead[follow[i]] = i
        for a, b in ((lead[i], i), (i, follow[i])):
            if a >= 0 and b < len(ids):
                rank = int(table.merged(np.array([ids[a]]), np.array([ids[b]]))[0])
                if rank != NEVER:
                    heappush(heap, (rank, a, ids[a], ids[b]))
    return [i for i in ids if i >= 0]


def encode_pieces(pieces: list[bytes], ids: dict[bytes, int], table: PairTable) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all pieces, one after the other, and how many each has."""
    sizes = np.array([len(p) for p in pieces])
    whole = np.array([ids.get(p, -1) for p in pieces])
    lengths = np.where(whole >= 0, 1, 0)
    found = [(np.flatnonzero(whole >= 0), whole[whole >= 0])]
    single = np.array([ids[bytes([b])] for b in range(256)], np.int32)
    rest = np.flatnonzero(whole < 0)
    for i in rest[sizes[rest] > WIDEST]:
        merged = merge_long(single[np.frombuffer(pieces[i], np.uint8)].tolist(), table)
        lengths[i] = len(merged)
        found.append((np.array([i]), np.array(merged)))
    # Widths step by a quarter, so little of a matrix is padding.
    width, start = 4, 1
    while start <= WIDEST:
        rows = rest[(sizes[rest] >= start) & (sizes[rest] <= min(width, WIDEST))]
        if len(rows):
            data = np.frombuffer(b"".join([pieces[i] for i in rows]), np.uint8)
            matrix = np.full((len(rows), width), table.base - 1, np.int32)
            matrix[np.arange(width) < sizes[rows, None]] = single[data]
            merged, lengths[rows] = merge_rows(matrix, table)
            found.append((rows, merged))
        start, width = width + 1, width + max(1, width // 4)
    starts = np.cumsum(lengths) - lengths
    out = np.empty(int(lengths.sum()), np.uint32)
    for rows, merged in found:
        out[ranges(starts[rows], lengths[rows])] = merged
    return out, lengths


def encode_stretches(
    stretches: list[str], ids: dict[bytes, int], table: PairTable
) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all stretches, one after the other, and how many each has."""
    split = regex.compile(PATTERN).findall
    pieces: list[str] = []
    counts = []
    for stretch in stretches:
        if stretch.isalpha() or stretch[0] == " " and stretch[1:].isalpha():
            pieces.append(stretch)  # a whole word is one match
            counts.append(1)
        else:
            found = split(stretch)
            pieces += found
            counts.append(len(found))
    flat, sizes = encode_pieces([p.encode("utf-8", "surrogatepass") for p in pieces], ids, table)
    starts = np.cumsum(counts) - counts
    return flat, np.add.reduceat(sizes, starts)


def encode(text: Column, tokens: list[bytes], spark: SparkSession) -> Column:
    """Token ids of a text as packed little-endian unsigned 32-bit integers.

    Every match of ``PATTERN`` is encoded by itself and nothing in the text is taken
    for a special token.  A null or empty text has no tokens.
    """
    shared = spark.sparkContext.broadcast(tokens)

    def batches(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        split = re.compile(STRETCHES).findall
        vocabulary = {token: i for i, token in enumerate(shared.value)}
        table = PairTable(shared.value)
        words = Remembered(lambda new: encode_stretches(new, vocabulary, table), REMEMBERED)
        for texts in columns:
            data, ends, total = [], [], 0
            for part in slices(texts, _SLICE):
                ids, stops = words.ids(split(text) if text else [] for text in part.to_pylist())
                data.append(ids)
                ends.append(total + stops)
                total = int(ends[-1][-1])
            yield binary_array(_joined(data, np.uint32).view(np.uint8), 4 * _joined(ends, np.int64))

    batches.__annotations__ = {"columns": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(batches, "binary").asNondeterministic()(text)


def decode(ids: Column, tokens: list[bytes], spark: SparkSession) -> Column:
    """The bytes that packed token ids stand for; null stays null."""
    shared = spark.sparkContext.broadcast(tokens)

    def batches(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = np.frombuffer(b"".join(shared.value), np.uint8)
        sizes = np.array([len(t) for t in shared.value], np.int64)
        starts = np.cumsum(sizes) - sizes
        for packed in columns:
            data, ends, total = [], [], 0
            for part in slices(packed, _SLICE):
                rows = part.to_pylist()
                codes = np.frombuffer(b"".join([r or b"" for r in rows]), np.uint32)
                counts = np.array([len(r or b"") // 4 for r in rows], np.int64)
                lengths = sizes[codes]
                data.append(table[ranges(starts[codes], lengths)])
                ends.append(total + np.concatenate([[0], np.cumsum(lengths)])[np.cumsum(counts)])
                total = int(ends[-1][-1])
            out = binary_array(_joined(data, np.uint8), _joined(ends, np.int64))
            yield pa.compute.if_else(packed.is_valid(), out, None) if packed.null_count else out

    batches.__annotations__ = {"columns": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(batches, "binary").asNondeterministic()(ids)


def _joined(parts: list[np.ndarray], kind: type) -> np.ndarray:
    return np.concatenate(parts).astype(kind, copy=False) if parts else np.zeros(0, kind)
