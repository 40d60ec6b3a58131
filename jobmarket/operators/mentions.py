"""Which phrases of a large list occur in which texts.

A phrase can occur only where its rarest pair of neighbouring words does, or its word if it
has but one.  So texts and phrases are joined on that, and only the candidates are looked up
in the text.  The list is a table, not a part of the plan, so it may hold any number of phrases.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobmarket.functions.text import NON_WORD_RUN, SPACE, WORD
from jobmarket.session import written

#: Characters that Unicode keeps out of texts: they mark where words start and end.
WORD_START, WORD_END = "\ufdd0", "\ufdd1"


def as_phrase(name: Column) -> Column:
    """Lowercased, without white space at the ends; NULL where nothing is left."""
    return F.nullif(F.lower(F.regexp_replace(name, f"^{SPACE}+|{SPACE}+$", "")), F.lit(""))


def _pairs(words: Column) -> Column:
    """Neighbouring words, joined by a space."""
    rest = F.slice(words, F.lit(2), F.greatest(F.size(words) - 1, F.lit(0)))
    return F.filter(F.zip_with(words, rest, lambda a, b: F.concat(a, F.lit(" "), b)), lambda pair: pair.isNotNull())


def _marked(text: Column) -> Column:
    return F.regexp_replace(text, f"({WORD}+)", f"{WORD_START}$1{WORD_END}")


def mentions(texts: DataFrame, phrases: DataFrame) -> DataFrame:
    """(``id``, ``phrase``) for every phrase that occurs in a text at word edges, once each.

    ``texts`` has ``id``, unique, and ``text``; ``phrases`` has ``phrase`` as ``as_phrase`` gives
    it.  Letter case doesn't matter.  A phrase starts and ends where no letter, number or ``_``
    adjoins it, and all its characters stand for themselves.
    """
    texts = texts.where(F.col("text").isNotNull()).select("id", F.lower("text").alias("text"))
    phrases = phrases.where(F.col("phrase").isNotNull()).select("phrase").distinct()
    words = F.array_remove(F.split("phrase", NON_WORD_RUN), "")
    # Phrases without any word are looked for in every text, under the empty word.
    parts = F.when(F.size(words) > 1, _pairs(words)).when(F.size(words) == 1, words).otherwise(F.array(F.lit("")))
    spelled = written(phrases.select("phrase", F.explode(F.array_distinct(parts)).alias("part")), "phrase-parts")

    split = texts.select("id", F.array_remove(F.split("text", NON_WORD_RUN), "").alias("words"))
    held = F.array_distinct(F.concat("words", _pairs(F.col("words")), F.array(F.lit(""))))
    found = split.select("id", F.explode(held).alias("part")).join(spelled.select("part").distinct(), "part", "left_semi")
    found = written(found, "phrase-parts-found")
    frequency = found.groupBy("part").agg(F.count(F.lit(1)).alias("texts"))
    rarest = (
        spelled.join(frequency, "part", "left").groupBy("phrase")
        .agg(F.min(F.struct(F.coalesce("texts", F.lit(0)).alias("texts"), "part")).alias("key"))
        .where("key.texts > 0")
    )
    # Marks tell where a phrase begins and ends with a word; the few others need a pattern.
    literal = F.concat(F.lit(r"\Q"), F.replace("phrase", F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))
    pattern = F.when(~F.rlike("phrase", F.lit(f"^{WORD}(.*{WORD})?$")), F.concat(F.lit(f"(?<!{WORD})"), literal, F.lit(f"(?!{WORD})")))
    sought = F.struct("phrase", _marked(F.col("phrase")).alias("marked"), pattern.alias("pattern")).alias("sought")
    keys = written(rarest.select(F.col("key.part").alias("part"), sought), "phrase-keys")
    candidates = found.join(keys, "part").groupBy("id").agg(F.collect_list("sought").alias("sought"))
    marked = candidates.join(texts, "id").select("id", "text", "sought", _marked(F.col("text")).alias("marked"))
    occurring = F.filter(
        "sought", lambda s: F.contains("marked", s["marked"]) & (s["pattern"].isNull() | F.regexp_like("text", s["pattern"]))
    )
    return marked.select("id", F.explode(occurring).alias("found")).select("id", F.col("found.phrase").alias("phrase"))


def posting_concepts(postings: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """(``job_id``, ``concept``, ``phrases``): how many different phrases of a concept a posting's description holds."""
    named = taxonomy.select("concept", as_phrase(F.col("phrase")).alias("phrase")).distinct()
    found = mentions(postings.select(F.col("job_id").alias("id"), F.col("description").alias("text")), named)
    return found.join(named, "phrase").groupBy(F.col("id").alias("job_id"), "concept").agg(F.count(F.lit(1)).alias("phrases"))


def fill_locations(postings: DataFrame) -> DataFrame:
    """Postings that lack a region or municipality, with the one place that fits them filled in.

    A posting's own municipality decides, or else the municipalities that its description
    mentions, within its region if it has one.  With no candidate, or several, nothing changes.
    """
    places = written(
        postings.where("region is not null and municipality is not null")
        .select(F.col("region").alias("to_region"), F.col("municipality").alias("to_municipality")).distinct(),
        "places",
    )
    lacking = written(postings.where("region is null or municipality is null").select("job_id", "region", "municipality", "description"), "lacking")
    by_name = lacking.where("municipality is not null").join(places, F.col("municipality") == F.col("to_municipality"))
    without = lacking.where("municipality is null")
    named = places.withColumn("phrase", as_phrase(F.col("to_municipality")))
    found = mentions(without.select(F.col("job_id").alias("id"), F.col("description").alias("text")), named)
    by_text = (
        without.join(found, F.col("job_id") == F.col("id")).join(named, "phrase")
        .where(F.col("region").isNull() | (F.col("region") == F.col("to_region")))
    )
    columns = ["job_id", "to_region", "to_municipality"]
    candidates = by_name.select(*columns, F.lit("municipality").alias("filled_from")).unionAll(
        by_text.select(*columns, F.lit("description").alias("filled_from"))
    )
    one = candidates.groupBy("job_id").agg(*(F.first(c).alias(c) for c in (*columns[1:], "filled_from")), F.count(F.lit(1)).alias("n")).where("n = 1")
    return lacking.join(one, "job_id", "left").select(
        "job_id", F.coalesce("to_region", "region").alias("region"), F.coalesce("to_municipality", "municipality").alias("municipality"), "filled_from"
    )
