"""How far sources of one language differ in their vocabulary, and by which terms.

Shares are whole numbers (parts of a billion, smoothed by two occurrences), so every
figure is exact and does not depend on the order in which it is added up.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobmarket.llm.vocabulary import kept_terms, recount, transducers
from jobmarket.session import written

LEAST_DOCUMENTS = 10
TOP_TERMS = 10
#: Terms and sources that one task compares at a time.
CHUNK_TERMS = 1024
TILE_SOURCES = 256


def share(n: str, total: str, terms: str) -> Column:
    """One more than the smoothed share of ``n`` among ``total`` occurrences of ``terms`` terms, in billionths."""
    return F.expr(f"1 + (1000000000 * cast({n} + 2 as decimal(28,0))) div cast({total} + 2 * {terms} as decimal(28,0))")


def _compared(counts: DataFrame, groups: DataFrame) -> DataFrame:
    """(``lang``, ``first``, ``second``, ``value``): differences summed over all terms, for source numbers first < second.

    Sources are compared in tiles and terms in chunks, so a task's memory has a bound.
    """
    tile = F.expr(f"number div {TILE_SOURCES}")
    tiles = F.expr(f"sequence(0L, (sources - 1) div {TILE_SOURCES})")
    known = groups.filter("terms > 0")
    absent = known.select(
        "lang", "number", "terms", tile.alias("tile"), tiles.alias("tiles"), F.lit(None).cast("bigint").alias("ordinal"),
        share("0", "total", "terms").alias("p"), F.explode(F.expr(f"sequence(0L, (terms - 1) div {CHUNK_TERMS})")).alias("chunk"),
    )
    present = counts.join(known, ["lang", "source"]).select(
        "lang", "number", "terms", tile.alias("tile"), tiles.alias("tiles"), "ordinal", share("n", "total", "terms").alias("p"),
        F.expr(f"ordinal div {CHUNK_TERMS}").alias("chunk"),
    )
    rows = absent.unionByName(present).withColumn("other", F.explode("tiles"))
    rows = rows.select("lang", "chunk", F.least("tile", "other").alias("a"), F.greatest("tile", "other").alias("b"), "number", "terms", "ordinal", "p")

    def compare(table: pa.Table) -> pa.Table:
        lang, chunk, terms = (table.column(c)[0].as_py() for c in ("lang", "chunk", "terms"))
        start = chunk * CHUNK_TERMS
        known = table.column("ordinal").is_valid().to_numpy()
        number, p = table.column("number").to_numpy(), table.column("p").to_numpy()
        sources, row = np.unique(number, return_inverse=True)
        shares = np.zeros((len(sources), min(CHUNK_TERMS, terms - start)), np.int64)
        shares[row[~known]] = p[~known, None]
        shares[row[known], table.column("ordinal").filter(pa.array(known)).to_numpy() - start] = p[known]
        a, b = table.column("a")[0].as_py(), table.column("b")[0].as_py()
        first, second, value = [], [], []
        for i in np.flatnonzero(sources // TILE_SOURCES == a):
            others = np.flatnonzero((sources // TILE_SOURCES == b) & (sources > sources[i]))
            apart = np.square(shares[others] - shares[i]) // (shares[others] + shares[i])
            first.append(np.full(len(others), sources[i]))
            second.append(sources[others])
            value.append(apart.sum(axis=1))
        return pa.table({
            "lang": pa.array([lang] * sum(map(len, first)), pa.string()), "first": np.concatenate(first),
            "second": np.concatenate(second), "value": np.concatenate(value),
        })

    parts = rows.groupBy("lang", "a", "b", "chunk").applyInArrow(compare, "lang string, first bigint, second bigint, value bigint")
    return parts.groupBy("lang", "first", "second").agg(F.sum("value").alias("value"))


def source_divergence(docs: DataFrame, least: int = LEAST_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """For every source of every language, how far each other source is from it and its most typical terms.

    ``docs`` has ``text``, ``lang`` and ``source``; nulls count as empty text.  Terms are runs of
    letters and characters beyond ASCII, with A-Z lower-cased; a language keeps those that at
    least ``least`` of its rows hold, repeated rows included.

    Rows of part ``pair`` name another source of the language as ``item`` and give the difference
    summed over all kept terms, 0 if there are none.  Rows of part ``term`` give the ``top`` terms
    by which a source exceeds its language most.  ``rank`` orders them by falling value; equal ones
    follow the order of their text.  A source alone in its language has no pairs.
    """
    docs = docs.select(*(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("text", "lang", "source")))
    machines = transducers(written(kept_terms(docs, least), "terms"))
    counts = written(recount(docs, machines), "term-counts")

    sizes = machines.groupBy("lang").agg(F.sum("size").alias("terms"))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    numbered = docs.select("lang", "source").distinct().withColumn(
        "number", F.row_number().over(Window.partitionBy("lang").orderBy("source")).cast("bigint") - 1
    )
    groups = numbered.join(totals, ["lang", "source"], "left").join(sizes, "lang", "left").fillna(0, ["total", "terms"])
    groups = written(groups.withColumn("sources", F.count(F.lit(1)).over(Window.partitionBy("lang"))), "groups")

    apart = written(_compared(counts, groups), "differences")
    other = groups.select("lang", F.col("source").alias("item"), F.col("number").alias("other"))
    pairs = (
        groups.join(other, "lang").filter("number <> other")
        .withColumns({"first": F.least("number", "other"), "second": F.greatest("number", "other")})
        .join(apart, ["lang", "first", "second"], "left")
        .select("lang", "source", "item", F.coalesce("value", F.lit(0)).cast("bigint").alias("value"))
    )
    ranked = Window.partitionBy("lang", "source")
    pairs = pairs.withColumn("rank", F.row_number().over(ranked.orderBy(F.desc("value"), "item")))

    language = counts.groupBy("lang", "ordinal").agg(F.sum("n").alias("all_n"))
    all_total = groups.groupBy("lang").agg(F.sum("total").alias("all_total"))
    typical = (
        counts.join(language, ["lang", "ordinal"]).join(groups, ["lang", "source"]).join(all_total, "lang")
        .select("lang", "source", F.col("term").alias("item"), "ordinal", share("n", "total", "terms").alias("p"),
                share("all_n", "all_total", "terms").alias("q"))
        .filter("p > q")
        .select("lang", "source", "item", "ordinal", F.expr("((p - q) * (p - q)) div (p + q)").alias("value"))
        .withColumn("rank", F.row_number().over(ranked.orderBy(F.desc("value"), "ordinal")))
        .filter(F.col("rank") <= top)
    )
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return pairs.withColumn("part", F.lit("pair")).select(columns).unionAll(typical.withColumn("part", F.lit("term")).select(columns))
