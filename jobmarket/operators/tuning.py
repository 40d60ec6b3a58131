"""Reports for tuning the text rules: how often each phrase and each years rule fires."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobmarket.functions.rules import MAX_YEARS, SKILL_PHRASE_CATALOG, YEAR_RULES
from jobmarket.functions.text import (
    decided_rule,
    first_year_match,
    matched_number,
    normalize_text,
    phrase_found,
    words_of,
)


def skill_phrase_hits(raw: DataFrame, catalog=SKILL_PHRASE_CATALOG) -> DataFrame:
    """Per listed phrase (long forms included): raw rows whose description holds it on its own."""
    phrases = [(label, phrase) for label, group in catalog for phrase in group]
    text = raw.select(normalize_text("description").alias("_t"))
    worded = text.withColumn("_w", words_of("_t", [p for _, p in phrases]))
    wide = worded.agg(
        *[
            F.count_if(phrase_found(F.col("_t"), F.col("_w"), [p])).alias(f"p{i}")
            for i, (_, p) in enumerate(phrases)
        ]
    )
    rows = F.array(
        *[
            F.struct(F.lit(label).alias("skill"), F.lit(p).alias("phrase"), F.col(f"p{i}").cast("long").alias("postings"))
            for i, (label, p) in enumerate(phrases)
        ]
    )
    return wide.select(F.inline(rows))


def year_rule_hits(raw: DataFrame, rules=YEAR_RULES, max_value: int = MAX_YEARS) -> DataFrame:
    """Per years rule: raw rows it decided (first rule with a match) and how many of those it capped."""
    first = raw.select(first_year_match(normalize_text("description"), rules).alias("_m"))
    decided = first.select(decided_rule(F.col("_m")).alias("rule"), matched_number(F.col("_m"), max_value).alias("years"))
    aggs = []
    for i in range(1, len(rules) + 1):
        aggs.append(F.count_if(F.col("rule") == i).alias(f"d{i}"))
        aggs.append(F.count_if((F.col("rule") == i) & F.col("years").isNull()).alias(f"c{i}"))
    rows = F.array(
        *[
            F.struct(F.lit(i).alias("rule"), F.col(f"d{i}").cast("long").alias("decided"), F.col(f"c{i}").cast("long").alias("capped"))
            for i in range(1, len(rules) + 1)
        ]
    )
    return decided.agg(*aggs).select(F.inline(rows))
