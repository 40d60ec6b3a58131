"""A vocabulary as minimal acyclic transducers that turn a term into its place in sorted order.

Terms that share beginnings share states, and so do terms that share endings.  Every arrow
knows how many terms come before those behind it, so the numbers along a term's path add up
to its ordinal.  A vocabulary of any size is cut into ranges of sorted terms, one transducer
each; no task and no broadcast holds all of it.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobmarket.llm.arrow import slices
from jobmarket.session import written

#: Terms in one transducer.
RANGE_TERMS = 1 << 18
#: Copies of each transducer, so that the terms of one range are spread over as many tasks.
COPIES = 32
#: Distinct terms that a task counts before it passes them on.
HELD_TERMS = 1 << 18
_PARTS = ("arrows", "targets", "before", "final")
_MACHINE = "struct<" + ", ".join(f"{p}: binary" for p in _PARTS) + ">"
_TABLE = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


def terms_of(text: str) -> list[bytes]:
    """Runs of letters and of characters beyond ASCII, with A-Z lower-cased, as UTF-8."""
    return text.encode("utf-8", "surrogatepass").translate(_TABLE).split()


@dataclass
class Transducer:
    """Arrows are ``state * 256 + byte``, ascending; the last state is where every term starts."""

    arrows: np.ndarray
    targets: np.ndarray
    before: np.ndarray
    final: np.ndarray

    def ordinals(self, terms: pa.Array) -> np.ndarray:
        """The place of each term (binary or string) among the sorted ones, -1 for terms not held."""
        offsets = np.frombuffer(terms.buffers()[1], np.int32)[terms.offset : terms.offset + len(terms) + 1].astype(np.int64)
        data = np.frombuffer(terms.buffers()[2] or b"", np.uint8)
        out = np.full(len(terms), -1, np.int64)
        who, state = np.arange(len(terms)), np.full(len(terms), len(self.final) - 1)
        at, ends, place = offsets[:-1], offsets[1:], np.zeros(len(terms), np.int64)
        while len(who):
            done = at == ends
            held = done & self.final[state]
            out[who[held]] = place[held]
            on = np.flatnonzero(~done)
            who, state, at, ends, place = (x[on] for x in (who, state, at, ends, place))
            if not len(self.arrows):
                break
            wanted = state * 256 + data[at]
            arrow = np.minimum(np.searchsorted(self.arrows, wanted), len(self.arrows) - 1)
            on = np.flatnonzero(self.arrows[arrow] == wanted)
            arrow = arrow[on]
            who, at, ends, place = who[on], at[on] + 1, ends[on], place[on] + self.before[arrow]
            state = self.targets[arrow]
        return out


def build(terms: list[bytes]) -> Transducer:
    """The minimal transducer of distinct terms in ascending order."""
    known: dict[tuple, int] = {}
    path: list[list] = [[False]]  # states of the latest term: whether a term ends there, then its arrows

    def settle(depth: int) -> None:
        """States below ``depth`` are complete: each becomes an equal one that is known, or a new one."""
        while len(path) > depth + 1:
            state = tuple(path.pop())
            path[-1][-1] = (path[-1][-1], known.setdefault(state, len(known)))

    last = b""
    for term in terms:
        shared = 0
        for a, b in zip(last, term):
            if a != b:
                break
            shared += 1
        settle(shared)
        for byte in term[shared:]:
            path[-1].append(byte)
            path.append([False])
        path[-1][0] = True
        last = term
    settle(0)
    states = [*known, tuple(path[0])]
    arrows, targets, before, counts = [], [], [], []
    for number, (final, *out) in enumerate(states):
        seen = int(final)
        for byte, target in out:
            arrows.append(number * 256 + byte)
            targets.append(target)
            before.append(seen)
            seen += counts[target]
        counts.append(seen)
    return Transducer(
        np.array(arrows, np.int64), np.array(targets, np.int64), np.array(before, np.int64), np.array([s[0] for s in states], bool)
    )


def _held_by(docs: DataFrame) -> DataFrame:
    """How many documents of a language hold each term: partial sums ``n``, to be added up."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, Counter] = {}

        def passed_on() -> Iterator[pa.RecordBatch]:
            for lang, found in counts.items():
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(found), pa.string()), pa.array(found.keys(), pa.binary()).cast(pa.string()),
                     pa.array(found.values(), pa.int64())],
                    ["lang", "term", "n"],
                )
            counts.clear()

        for batch in batches:
            at = 0
            for texts in slices(batch.column(0), 1 << 20):
                for lang, text in zip(batch.column(1).slice(at, len(texts)).to_pylist(), texts.to_pylist()):
                    counts.setdefault(lang, Counter()).update(set(terms_of(text)))
                at += len(texts)
                if sum(map(len, counts.values())) > HELD_TERMS:
                    yield from passed_on()
        yield from passed_on()

    return docs.select("text", "lang").mapInArrow(count, "lang string, term string, n bigint")


class _Tally:
    """Occurrences of terms for each source of one language, as numbers until they are passed on."""

    def __init__(self):
        self.terms: dict[bytes, int] = {}
        self.sources: dict[str, int] = {}
        self.keys, self.counts, self.new = np.zeros(0, np.int64), np.zeros(0, np.int64), []

    def add(self, source: str, terms: list[bytes]) -> None:
        number = self.terms
        found = np.fromiter((number.setdefault(t, len(number)) for t in terms), np.int64, len(terms))
        self.new.append(found << 24 | self.sources.setdefault(source, len(self.sources)))

    def settle(self) -> None:
        """Add up what is new; keys are a term's number and, in the lower 24 bits, its source's."""
        fresh, n = np.unique(np.concatenate([np.zeros(0, np.int64), *self.new]), return_counts=True)
        both = np.concatenate([self.keys, fresh])
        order = np.argsort(both, kind="stable")
        first = np.flatnonzero(np.diff(both[order], prepend=-1))
        self.counts = np.add.reduceat(np.concatenate([self.counts, n])[order], first) if len(first) else self.counts
        self.keys, self.new = both[order][first], []

    def rows(self, lang: str, find: Callable[[str, bytes], int]) -> pa.RecordBatch:
        """A row for each term: the number of its range, and how often each source has it."""
        self.settle()
        edges = np.searchsorted(self.keys >> 24, np.arange(len(self.terms) + 1)).astype(np.int32)
        names = pa.array(self.sources, pa.string()).take(pa.array(self.keys & ((1 << 24) - 1)))
        return pa.RecordBatch.from_arrays(
            [pa.array((find(lang, t) for t in self.terms), pa.int32()), pa.array([lang] * len(self.terms), pa.string()),
             pa.array(self.terms, pa.binary()).cast(pa.string()), pa.ListArray.from_arrays(edges, names),
             pa.ListArray.from_arrays(edges, self.counts)],
            ["number", "lang", "term", "sources", "counts"],
        )


def kept_terms(docs: DataFrame, least: int) -> DataFrame:
    """(``lang``, ``term``) of every term that at least ``least`` documents of a language hold."""
    counted = _held_by(docs).groupBy("lang", "term").agg(F.sum("n").alias("n"))
    return counted.filter(F.col("n") >= least).select("lang", "term")


def transducers(terms: DataFrame) -> DataFrame:
    """Transducers of sorted ranges of ``terms`` (``lang``, ``term``), written down.

    ``base`` is the ordinal of a range's first term among all of its language, ``size`` how
    many terms it has, and ``number`` tells the ranges apart.
    """
    spark = terms.sparkSession
    ranges = max(1, -(-terms.count() // RANGE_TERMS))

    def build_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lang, held = None, []

        def built() -> Iterator[pa.RecordBatch]:
            if held:
                machine = build(held)
                parts = [pa.array([getattr(machine, p).tobytes()], pa.binary()) for p in _PARTS]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang], pa.string()), pa.array([held[0]], pa.binary()).cast(pa.string()), pa.array([len(held)], pa.int64()),
                     pa.StructArray.from_arrays(parts, _PARTS)],
                    ["lang", "first", "size", "machine"],
                )

        for batch in batches:
            for of, term in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist()):
                if of != lang or len(held) >= RANGE_TERMS:
                    yield from built()
                    lang, held = of, []
                held.append(term)
        yield from built()

    ordered = terms.repartitionByRange(ranges, "lang", "term").sortWithinPartitions("lang", "term")
    made = written(ordered.mapInArrow(build_ranges, f"lang string, first string, size bigint, machine {_MACHINE}"), "transducers")
    # One short row for each range of RANGE_TERMS terms.
    listed = sorted(made.select("lang", "first", "size").collect(), key=lambda r: (r.lang.encode(), r["first"].encode()))
    rows, base, lang = [], 0, None
    for number, row in enumerate(listed):
        base = base if row.lang == lang else 0
        rows.append((row.lang, row["first"], number, base))
        base, lang = base + row["size"], row.lang
    places = spark.createDataFrame(rows, "lang string, first string, number int, base bigint")
    return made.join(places, ["lang", "first"])


def _range_finder(machines: DataFrame) -> Callable[[str, bytes], int]:
    """Tells the number of the range that a term of a language falls into, -1 for none."""
    firsts: dict[str, tuple[list, list]] = {}
    for row in sorted(machines.select("lang", "first", "number").collect(), key=lambda r: r.number):
        starts, numbers = firsts.setdefault(row.lang, ([], [-1]))
        starts.append(row["first"].encode())
        numbers.append(row.number)

    def find(lang: str, term: bytes) -> int:
        starts, numbers = firsts.get(lang, ([], [-1]))
        return numbers[bisect_right(starts, term)]

    return find


def recount(docs: DataFrame, machines: DataFrame) -> DataFrame:
    """How often each source of a language has each of its kept terms: ``lang``, ``source``, ``ordinal``, ``term``, ``n``.

    The texts' terms stream through the transducer of their range, which comes first in its
    partition; terms that it doesn't hold end there.
    """
    find = _range_finder(machines)
    row = "number int, lang string, term string, sources array<string>, counts array<bigint>"

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, _Tally] = {}
        for batch in batches:
            at = 0
            for texts in slices(batch.column(0), 1 << 21):
                langs, sources = (c.slice(at, len(texts)).to_pylist() for c in batch.columns[1:])
                for lang, source, text in zip(langs, sources, texts.to_pylist()):
                    held.setdefault(lang, _Tally()).add(source, terms_of(text))
                for found in held.values():
                    found.settle()
                at += len(texts)
                if sum(len(x.keys) + 4 * len(x.terms) for x in held.values()) > 8 * HELD_TERMS:
                    yield from (x.rows(lang, find) for lang, x in held.items())
                    held.clear()
        yield from (x.rows(lang, find) for lang, x in held.items())

    terms = docs.select("text", "lang", "source").mapInArrow(tally, row).filter("number >= 0")
    copy = F.pmod(F.xxhash64("term"), F.lit(COPIES)).cast("int")
    copies = machines.select("number", "lang", F.explode(F.sequence(F.lit(0), F.lit(COPIES - 1))).alias("copy"), "machine", "base")
    stream = (
        terms.withColumn("copy", copy).unionByName(copies, allowMissingColumns=True)
        .repartition("number", "copy")
        .sortWithinPartitions("number", "copy", F.col("machine").isNull())
    )

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine, base = None, 0
        for batch in batches:
            made = batch.column("machine")
            starts = np.flatnonzero(made.is_valid().to_numpy(zero_copy_only=False)).tolist()
            for start, stop in zip([0, *starts], [*starts, batch.num_rows]):
                if start in starts and stop > start:
                    parts = made[start].as_py()
                    kinds = (np.int64, np.int64, np.int64, bool)
                    machine = Transducer(*(np.frombuffer(parts[p], kind) for p, kind in zip(_PARTS, kinds)))
                    base = batch.column("base")[start].as_py()
                    start += 1
                if stop > start:
                    part = batch.slice(start, stop - start)
                    ordinal = machine.ordinals(part.column("term").cast(pa.string()))
                    held = pa.array(np.flatnonzero(ordinal >= 0))
                    columns = [part.column(c).take(held) for c in ("lang", "term", "sources", "counts")]
                    yield pa.RecordBatch.from_arrays([pa.array(ordinal + base).take(held), *columns], ["ordinal", "lang", "term", "sources", "counts"])

    found = stream.select("machine", "base", "lang", "term", "sources", "counts").mapInArrow(walk, row.replace("number int", "ordinal bigint"))
    each = found.select("lang", "ordinal", "term", F.explode(F.arrays_zip("sources", "counts")).alias("x"))
    return each.groupBy("lang", F.col("x.sources").alias("source"), "ordinal", "term").agg(F.sum("x.counts").alias("n"))
