"""Mixing a corpus to target shares by iterative proportional fitting.

Documents fall into cells by source, language and topic.  Raking scales the cells'
token weights until the shares of every source, language and topic meet their targets;
documents are then drawn with probabilities in proportion to their cell's weight.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobmarket.session import written

#: Topics and words that point to them, in order of precedence; other texts are "general".
TOPICS = {
    "legal": ["license", "copyright", "rights reserved", "terms of"],
    "contact": ["@", "phone", "http"],
    "code": ["def ", "import ", "{", "();"],
    "table": [" | ", "\t"],
}
#: Targets are the current tokens to this power, unless a margin has its own.
POWER = 0.9


def topic(text: Column, topics: dict[str, list[str]] = TOPICS) -> Column:
    """The first topic one of whose words a text contains, ignoring case."""
    lower = F.lower(F.coalesce(text, F.lit("")))
    out = None
    for name, words in topics.items():
        found = F.lit(False)
        for word in words:
            found = found | lower.contains(word)
        out = F.when(found, name) if out is None else out.when(found, name)
    return out.otherwise("general")


def with_goal(cells: DataFrame, name: str, power: float, given: dict[str, float] | None) -> DataFrame:
    """``cells`` with the share of all tokens that their value of margin ``name`` is to get, as ``goal_`` and the name.

    That is the share ``given`` for the value, or else its current tokens to a power: one below 1
    moves weight from large values to small ones.  Shares are scaled to a sum of 1 over the values present.
    """
    values = cells.groupBy(name).agg((F.sum("tokens").cast("double") ** power).alias("share"))
    if given is not None:
        wanted = cells.sparkSession.createDataFrame(
            [(value, float(share)) for value, share in given.items()], f"{name} string, share double"
        )
        values = values.drop("share").join(wanted, name, "left").fillna(0.0, ["share"])
    values = written(values, "mixture")
    total = values.agg(F.sum("share")).first()[0] or 1.0
    return cells.join(values.select(name, (F.col("share") / total).alias(f"goal_{name}")), name)


def rake(cells: DataFrame, names: list[str], rounds: int = 200, tolerance: float = 1e-6) -> DataFrame:
    """``cells`` with the ``weight`` at which each margin in ``names`` has the shares of its ``goal_`` column.

    Stops when every margin is met within ``tolerance`` or after ``rounds``; targets that
    contradict each other are met as well as the last round does.
    """
    total = cells.agg(F.sum("tokens")).first()[0] or 1
    cells = cells.withColumn("weight", F.col("tokens") / F.lit(float(total)))
    for _ in range(rounds):
        off = []
        for name in names:
            now = cells.groupBy(name).agg(F.sum("weight").alias("now"))
            factor = F.when(F.col("now") > 0, F.col(f"goal_{name}") / F.col("now"))  # null where no weight is left
            off.append(F.abs(F.col(f"factor_{name}") - 1))
            cells = (
                cells.drop(f"factor_{name}").join(now, name).withColumn(f"factor_{name}", factor)
                .withColumn("weight", F.col("weight") * F.coalesce(f"factor_{name}", F.lit(0.0))).drop("now")
            )
        cells = written(cells, "mixture")  # once for all margins, so that a round does not repeat those before it
        if (cells.agg(F.max(F.greatest(*off, F.lit(0.0)))).first()[0] or 0.0) < tolerance:
            break
    return cells


def mix(
    docs: DataFrame, margins: dict[str, Column], tokens: Column, key: list[str],
    targets: dict[str, dict[str, float]] | None = None, powers: dict[str, float] | None = None, seed: int = 7,
) -> DataFrame:
    """Every row of ``docs`` with its calibrated ``probability`` and whether it is ``sampled``.

    ``margins`` names the columns to rake by and how to compute them; ``targets`` gives a
    margin's shares by value, by default its current shares tempered by its entry in
    ``powers`` or else ``POWER`` (1 holds them as they are).  The sample is the largest whose expected tokens meet the targets.  Draws depend on the
    columns in ``key`` and the seed only, so a retried task draws alike and repeated rows
    stay or go together.  Null margins are a value of their own; documents without tokens
    follow their cell, and a cell without any tokens stays.  Adds ``tokens``, the margins prefixed ``mix_``, ``probability`` and
    ``sampled``, replacing columns of those names.
    """
    names = list(margins)
    added = {"tokens": F.coalesce(tokens, F.lit(0)).cast("long")} | {
        f"mix_{n}": F.coalesce(c.cast("string"), F.lit("")) for n, c in margins.items()
    }
    draw = (F.pmod(F.xxhash64(F.lit(seed), *key), F.lit(1 << 52)) / float(1 << 52)).alias("draw")
    rows = docs.select(
        F.struct(*(c for c in docs.columns if c not in {*added, "probability", "sampled"})).alias("row"),
        draw, *(c.alias(n) for n, c in added.items()),
    )
    columns = [f"mix_{n}" for n in names]
    cells = written(rows.groupBy(*columns).agg(F.sum("tokens").alias("tokens")).filter("tokens > 0"), "mixture")
    for name in names:
        cells = with_goal(cells, f"mix_{name}", (powers or {}).get(name, POWER), (targets or {}).get(name))
    rates = rake(written(cells, "mixture"), columns).select(*columns, (F.col("weight") / F.col("tokens")).alias("rate"))
    highest = rates.agg(F.max("rate")).first()[0] or 1.0
    rates = rates.select(*columns, (F.col("rate") / highest).alias("probability"))
    return rows.join(rates, columns, "left").fillna(1.0, ["probability"]).select(
        "row.*", *added, "probability", (F.col("draw") < F.col("probability")).alias("sampled")
    )
