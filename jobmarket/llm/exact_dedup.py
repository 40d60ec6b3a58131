"""Exact deduplication: a two-pass Bloom filter keeps unique documents out of the shuffle.

Pass one hashes every normalised text to two slots of a fixed-size filter and
keeps the slots that more than one row sets.  Pass two looks both slots of every
row up: a row with a slot of its own has no copy and passes straight through.
Only the rest, possible copies, is shuffled by the SHA-256 of the whole
normalised text, which decides.  A fuller filter lets more rows through to the
shuffle and changes no result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobmarket.session import checkpoint_root

WHITE_SPACE = " \t\n\x0b\f\r"
#: Slots of the filter: at most 2 million 64-bit words, so a lookup table of about 80 MB.
FILTER_BITS = 1 << 27


def normalised(text: Column) -> Column:
    """The text without any white space; a missing text counts as empty."""
    out = F.coalesce(text, F.lit(""))
    for space in WHITE_SPACE:  # several times faster than translate() or a regular expression
        out = F.replace(out, F.lit(space), F.lit(""))
    return out


def _slots(digest: Column) -> list[Column]:
    """Two slots for a digest, from the two halves of a 64-bit hash of it."""
    return [F.pmod(F.xxhash64(digest, F.lit(i)), F.lit(FILTER_BITS)) for i in (1, 2)]


def repeated_slots(digests: DataFrame) -> DataFrame:
    """The filter's words (``word``, ``bits``): a bit is set where two or more rows hit its slot."""
    slots = digests.select(F.explode(F.array(*_slots(F.col("digest")))).alias("slot"))
    return (
        slots.groupBy("slot")
        .agg(F.count(F.lit(1)).alias("n"))
        .filter("n > 1")
        .select(F.expr("slot div 64").alias("word"), F.expr("shiftleft(1L, cast(slot % 64 as int))").alias("bit"))
        .groupBy("word")
        .agg(F.bit_or("bit").alias("bits"))
    )


def exact_dedup(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", carry: list[str] | None = None
) -> DataFrame:
    """Every row of ``docs`` with the decision on it.

    Adds ``keep_id`` (id of the row that stays for this text), ``group_size``
    (rows with this text), ``kept`` and ``text_sha256`` (of the normalised text)
    to the columns named in ``carry`` (default: all), replacing columns of those
    names.  Texts are equal when they differ in white space only; a null text is
    an empty one.  Of equal texts the longest original stays, then the smallest
    id; a row without an id yields to rows with one, and of fully repeated rows
    exactly one stays.
    """
    checkpoint_root(docs.sparkSession)
    added = ["keep_id", "group_size", "kept", "text_sha256"]
    kept_columns = [c for c in (carry or docs.columns) if c not in added]
    digest = F.sha2(normalised(F.col(text_column)), 256)
    seen = repeated_slots(docs.select(digest.alias("digest"))).checkpoint()

    rows = docs.select(
        F.struct(*kept_columns).alias("row"),
        F.col(id_column).alias("id"),
        F.coalesce(F.length(text_column), F.lit(0)).alias("size"),
        digest.alias("digest"),
    )
    first, second = _slots(F.col("digest"))
    rows = rows.withColumns({"slot1": first, "slot2": second})
    for i in (1, 2):
        # The filter has a fixed size, so it is safe to send to every executor.
        words = F.broadcast(seen.select(F.col("word").alias(f"word{i}"), F.col("bits").alias(f"bits{i}")))
        rows = rows.join(words, F.expr(f"slot{i} div 64") == F.col(f"word{i}"), "left")
    hit = " and ".join(
        f"coalesce(shiftright(bits{i}, cast(slot{i} % 64 as int)) & 1, 0) = 1" for i in (1, 2)
    )
    fields = ["row", "id", "size", "digest"]
    alone = rows.filter(f"not ({hit})").select(
        "row.*",
        F.col("id").alias("keep_id"),
        F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )

    # Written once: the row number must not change, and both reads below start from the same rows.
    candidates = rows.filter(hit).select(*fields, F.monotonically_increasing_id().alias("number")).checkpoint()
    best = F.max_by(F.struct("id", "number"), F.struct("size", F.bitwise_not("id"), F.bitwise_not("number")))
    groups = (
        candidates.groupBy("digest").agg(best.alias("best"), F.count(F.lit(1)).alias("group_size"))
        .checkpoint()  # a table of its own, so that a much copied text can be split among tasks in the join
    )
    decided = candidates.join(groups, "digest").select(
        "row.*",
        F.col("best.id").alias("keep_id"),
        "group_size",
        (F.col("number") == F.col("best.number")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )
    return alone.unionAll(decided)
