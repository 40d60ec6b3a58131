"""Near-duplicate texts by the Jaccard similarity of their word n-grams, joined fragment by fragment.

All n-grams have one global order, that of their hashes, and are cut into fragments of it.
Each fragment counts overlaps on its own, and the counts are summed.  This happens twice:

* for single texts, over the first part of their n-grams: a text similar to another must
  share a certain number there, which few texts do, and only these go on;
* for pairs of the texts that are left.

Pairs are not formed within a group of near copies.  Every n-gram names one leading text that
holds it, and texts that reach the threshold with a leader join its class.  Then only pairs of
texts from different classes can be missing, and only texts whose n-grams are mostly held by
other classes can be in such a pair; these are compared pair by pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobmarket.llm.arrow import slices
from jobmarket.llm.components import connected_components
from jobmarket.session import written

WORDS = 5
#: Texts are linked if their shared n-grams are at least this percentage of all they hold.
PERCENT = 80
#: N-grams in one fragment, about, once there are more than the fewest fragments hold.
FRAGMENT = 1 << 19
FEWEST_BITS = 8
#: Fragments of the n-grams of a pair.
PAIR_FRAGMENTS = 8
_SEEN = 1 << 20


def ngram_sets(texts: list[str | None], words_each: int = WORDS) -> list[np.ndarray]:
    """The hashes of each text's distinct word n-grams, ascending.

    A-Z are lower-cased and words are split at ASCII white space.  A text of fewer words is one
    n-gram, a null text or one without words has none.
    """
    digest = xxhash.xxh64_intdigest
    split = [(text or "").encode("utf-8", "surrogatepass").lower().split() for text in texts]
    words = np.array([digest(w) for row in split for w in row], np.uint64)
    mixed = np.zeros(max(0, len(words) - words_each + 1), np.uint64)
    for i in range(words_each):
        mixed = (mixed ^ words[i : i + len(mixed)]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    out, at = [], 0
    for row in split:
        if len(row) >= words_each:
            out.append(np.unique(mixed[at : at + len(row) - words_each + 1]))
        else:
            out.append(np.array([digest(b" ".join(row), 1)] if row else [], np.uint64))
        at += len(row)
    return out


def _spare(n: int) -> int:
    """How many of ``n`` n-grams a similar text may lack."""
    return n * (100 - PERCENT) // 100


def _least_shared(n: int) -> int:
    """How many n-grams of the kept beginning a text of ``n`` shares with any similar one, at least."""
    return _spare(-(-n * PERCENT // 100)) + 1


def _outlines(docs: DataFrame) -> DataFrame:
    """Per row its id, the number of its n-grams, a digest of their set, and the first of them in the global order.

    The beginning is left out where the task has met the same set before.
    """

    def outline(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[bytes] = set()
        for batch in batches:
            at = 0
            for texts in slices(batch.column(1), 1 << 21):
                counts, digests, starts = [], [], []
                for grams in ngram_sets(texts.to_pylist()):
                    digest = xxhash.xxh3_128_digest(grams.tobytes())
                    counts.append(len(grams))
                    digests.append(digest)
                    starts.append(None if digest in seen or not len(grams) else grams[: 2 * _spare(len(grams)) + 1].tobytes())
                    seen.add(digest)
                if len(seen) > _SEEN:
                    seen.clear()
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(texts)), pa.array(counts, pa.int64()), pa.array(digests, pa.binary()),
                     pa.array(np.array([int.from_bytes(d[:8], "little", signed=True) for d in digests], np.int64)),
                     pa.array(starts, pa.binary())],
                    ["doc_id", "n", "digest", "owner", "start"],
                )
                at += len(texts)

    return docs.select("doc_id", "text").mapInArrow(outline, "doc_id bigint, n bigint, digest binary, owner bigint, start binary")


def _groups(values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.diff(values, prepend=values[:1] ^ np.uint64(1)) != 0)


def _shared_counts(outlines: DataFrame) -> DataFrame:
    """(``owner``, ``shared``): how many n-grams of a set's beginning also begin another set, or more.

    A task sends each n-gram once for each batch, however many sets of the batch hold it; those
    sets are credited at once.  So no n-gram is too frequent for its fragment.
    """
    total = outlines.agg(F.sum(F.octet_length("start"))).first()[0] or 0
    bits = max(FEWEST_BITS, (total // 8 // FRAGMENT).bit_length())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            starts = batch.column(1).to_pylist()
            grams = np.frombuffer(b"".join(starts), np.uint64)
            if not len(grams):
                continue
            owners = np.repeat(batch.column(0).to_numpy(), [len(s) // 8 for s in starts])
            order = np.argsort(grams)
            grams, owners = grams[order], owners[order]
            first = _groups(grams)
            several = np.minimum.reduceat(owners, first) != np.maximum.reduceat(owners, first)
            settled = owners[np.repeat(several, np.diff(first, append=len(grams)))]
            grams, owners = grams[first], owners[first]
            fragment = (grams >> np.uint64(64 - bits)).astype(np.int64)
            edges = np.flatnonzero(np.diff(fragment, prepend=-1))
            parts = list(zip(edges, [*edges[1:], len(grams)]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(fragment[edges]), *(pa.array([x[a:b].tobytes() for a, b in parts], pa.binary()) for x in (grams, owners, several)),
                 pa.array([settled.tobytes()] + [b""] * (len(parts) - 1), pa.binary())],
                ["fragment", "grams", "owners", "several", "settled"],
            )

    def count(table: pa.Table) -> pa.Table:
        grams, owners, several, settled = (
            np.frombuffer(b"".join(table.column(c).to_pylist()), kind)
            for c, kind in (("grams", np.uint64), ("owners", np.int64), ("several", bool), ("settled", np.int64))
        )
        order = np.lexsort((owners, grams))
        grams, owners, several = grams[order], owners[order], several[order]
        first = _groups(grams)
        shared = np.minimum.reduceat(owners, first) != np.maximum.reduceat(owners, first)
        shared |= np.logical_or.reduceat(several, first)
        credited = np.repeat(shared, np.diff(first, append=len(grams))) & ~several
        found, counts = np.unique(np.concatenate([owners[credited], settled]), return_counts=True)
        return pa.table({"owner": found, "shared": counts})

    pieces = outlines.filter("start is not null").select("owner", "start").mapInArrow(
        cut, "fragment bigint, grams binary, owners binary, several binary, settled binary"
    )
    counted = pieces.groupBy("fragment").applyInArrow(count, "owner bigint, shared bigint")
    return counted.groupBy("owner").agg(F.sum("shared").alias("shared"))


def _similar(pairs: DataFrame, grams: DataFrame) -> DataFrame:
    """Those of ``pairs`` (``a``, ``b``) that reach the threshold, their overlap counted fragment by fragment."""
    fragment = F.pmod("gram", F.lit(PAIR_FRAGMENTS)).alias("fragment")
    segments = written(
        grams.groupBy("id", fragment).agg(F.first("n").alias("n"), F.collect_list("gram").alias("segment")), "segments"
    )
    left, right = (segments.select(F.col("id").alias(x), "fragment", F.col("n").alias(f"n_{x}"), F.col("segment").alias(f"s_{x}")) for x in "ab")
    counted = pairs.join(left, "a").join(right, ["b", "fragment"]).groupBy("a", "b", "n_a", "n_b")
    shared = counted.agg(F.sum(F.size(F.array_intersect("s_a", "s_b"))).alias("shared"))
    return shared.filter(f"100 * shared >= {PERCENT} * (n_a + n_b - shared)").select("a", "b")


def _contested(grams: DataFrame) -> DataFrame:
    """Of ``grams`` (``id``, ``n``, ``gram``, ``class``) what other classes hold too, for texts that can be similar to one of them."""
    held = grams.groupBy("gram").agg(F.min("class").alias("low"), F.max("class").alias("high")).filter("low <> high")
    left = grams.join(held.select("gram"), "gram", "left_semi")
    sizes = left.groupBy("id").agg(F.count(F.lit(1)).alias("held"), F.first("n").alias("of")).filter(f"100 * held >= {PERCENT} * of")
    return written(left.join(sizes.select("id", "held"), "id"), "contested")


def _led(grams: DataFrame, turn: int) -> DataFrame:
    """Links (``a``, ``b``) of texts with the text that leads most of their n-grams.

    At first the text leads of which others hold the largest part, as they do of an original
    among its changed copies; in later turns any other.
    """
    order = F.col("held") / F.col("n") if turn == 0 else F.xxhash64("id", F.lit(turn)).cast("double")
    leaders = grams.groupBy("gram").agg(F.max(F.struct(order.alias("order"), "id", "class")).alias("by"))
    votes = grams.join(leaders, "gram").filter("class <> by.class").groupBy("id", F.col("by.id").alias("leader")).count()
    chosen = votes.groupBy("id").agg(F.max_by("leader", F.struct("count", "leader")).alias("b"))
    return _similar(chosen.select(F.col("id").alias("a"), "b"), grams)


def _paired(grams: DataFrame) -> DataFrame:
    """Links of texts of different classes, from all pairs that can be similar.

    With rare n-grams first, similar texts share one of the first few.
    """
    frequency = written(grams.groupBy("gram").agg(F.count(F.lit(1)).alias("texts")), "frequencies")
    place = F.row_number().over(Window.partitionBy("id").orderBy("texts", "gram"))
    few = grams.join(frequency, "gram").withColumn("place", place).filter(f"place <= held - ceil({PERCENT} * n / 100) + 1")
    few = written(few.select("gram", "id", "n", "class", (F.col("held") - F.col("place") + 1).alias("rest")), "rare-first")
    other = few.select("gram", *(F.col(c).alias(f"other_{c}") for c in ("id", "n", "class", "rest")))
    # At the first n-gram that two texts share, neither can share more than it has left from there on.
    reach = F.least("rest", "other_rest")
    pairs = few.join(other, "gram").filter("id < other_id and class <> other_class").filter(
        100 * reach >= PERCENT * (F.col("n") + F.col("other_n") - reach)
    )
    return _similar(pairs.select(F.col("id").alias("a"), F.col("other_id").alias("b")).distinct(), grams)


def similar_texts(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` (distinct word n-grams) and ``component_id`` for every row of ``docs``.

    ``docs`` has ``doc_id`` (long) and ``text``; other columns play no part.  The component is the
    smallest id that links reach from the row, its own included.  Texts without words link with
    nothing, and a row without an id gets no component.  Repeated ids count as one text for each
    of their texts.
    """
    outlines = written(_outlines(docs), "outlines")
    sets = written(
        outlines.filter("n > 0 and doc_id is not null").groupBy("digest")
        .agg(F.min("doc_id").alias("id"), F.first("n").alias("n"), F.first("owner").alias("owner")),
        "ngram-sets",
    )
    least = F.expr(f"ceil({PERCENT} * n / 100) * {100 - PERCENT} div 100 + 1")
    likely = written(sets.join(_shared_counts(outlines), "owner").filter(F.col("shared") >= least).select("digest", "id", "n"), "likely")

    def spelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch.column(0), 1 << 20):
                grams = ngram_sets(texts.to_pylist())
                ends = np.cumsum([0, *map(len, grams)]).astype(np.int32)
                flat = np.concatenate([*grams, np.zeros(0, np.uint64)]).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([xxhash.xxh3_128_digest(g.tobytes()) for g in grams], pa.binary()), pa.ListArray.from_arrays(ends, flat)],
                    ["digest", "grams"],
                )

    texts = docs.select("doc_id", "text").join(likely.select(F.col("id").alias("doc_id")), "doc_id", "left_semi")
    full = texts.select("text").mapInArrow(spelled, "digest binary, grams array<bigint>").dropDuplicates(["digest"])
    grams = full.join(likely, "digest").select("id", "n", F.explode("grams").alias("gram"), F.col("id").alias("class"))
    grams = _contested(written(grams, "ngrams"))

    links, turn = None, 0
    classes = docs.sparkSession.createDataFrame([], "node bigint, component bigint")
    while texts_left := grams.select("id").distinct().count():
        # Leaders go on as long as they place a tenth of the texts that are left; then pairs decide.
        found = written(_led(grams, turn), "links")
        last = found.count() * 10 < texts_left
        if last:
            found = written(found.unionAll(_paired(grams)), "links")
        links = found if links is None else links.unionAll(found)
        classes = written(connected_components(links), "classes")
        if last:
            break
        moved = grams.drop("class", "held").join(classes, F.col("id") == F.col("node"), "left")
        grams = _contested(moved.select("id", "n", "gram", F.coalesce("component", "id").alias("class")))
        turn += 1

    known = sets.join(classes, F.col("id") == F.col("node"), "left").select("digest", F.coalesce("component", "id").alias("component_id"))
    return outlines.join(known, "digest", "left").select(
        "doc_id", F.col("n").alias("n_shingles"),
        F.when(F.col("n") == 0, F.col("doc_id")).when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"),
    )
