"""The paged search scan, over landed result pages.

A collector asks the search service for each term's results 100 hits at a time
and lands every response as a row of ``search_pages``.  The service's paging
rules decide which landed pages are real results:

* per (run, term), offsets 0, 100, 200, ... are looked at in turn;
* a page is good when its status is 200 and its body is a JSON object with a
  non-empty ``hits`` array;
* the first offset that is missing or not good stops the term (that page is not
  accepted);
* after accepting the page at offset o, the term also stops when
  o + 100 >= total (``total.value``, 0 when absent).

The rules are evaluated without ordering a term's pages in one task: every page
proposes the offset at which it would stop its term (a "barrier"), and the
first barrier of each term is a plain ``min`` aggregate.  A page is accepted
when it is good and lies before that barrier.  All keys involved are unique per
page or per term, so no single task receives a hot group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobmarket.schemas import BODY_OUTLINE_SCHEMA, BODY_SCHEMA, HIT_FIELDS, HIT_SCHEMA, HITS_AS_TEXT_SCHEMA, RAW_SCHEMA
from jobmarket.session import checkpoint_root

PAGE_SIZE = 100
TERM_KEYS = ["run_id", "term_rank"]
PAGE_KEYS = ["run_id", "term_rank", "page_offset"]

STOP_REASONS = ("total", "status", "malformed", "empty", "gap")
#: JSON as its standard has it, which Spark's reader is laxer about.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _hits_as_text(body: F.Column) -> F.Column:
    return F.from_json(body, HITS_AS_TEXT_SCHEMA, STRICT_JSON).getField("hits")


def parsed_hits(body: F.Column) -> F.Column:
    """The hits array of a body as structs of ``HIT_SCHEMA``.

    The typed parse drops the whole array when one element is not an object
    (say a bare number), so only then each element is parsed on its own from
    its JSON text; an element that is not an object becomes a hit whose fields
    are all NULL, and the places of the others are kept.
    """
    typed = F.from_json(body, BODY_SCHEMA, STRICT_JSON).getField("hits")
    one_by_one = F.transform(_hits_as_text(body), lambda h: F.from_json(h, HIT_SCHEMA, STRICT_JSON))
    return F.coalesce(typed, one_by_one)


def is_json_object(body: F.Column) -> F.Column:
    """Whether a body is one JSON object by the JSON standard and nothing else; never NULL.

    Spark reports text it can't read, and any value but an object, as a corrupt record.  It
    stops reading at the end of the first value, though.  Inside an array, text after the
    object makes the array malformed or longer than one.
    """
    read = F.from_json(body, "nothing int, _corrupt_record string", STRICT_JSON)
    alone = F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1
    return F.coalesce(body.rlike(r"^\s*\{") & read["_corrupt_record"].isNull() & alone, F.lit(False))


def page_outline(pages: DataFrame) -> DataFrame:
    """Per landed page row: paging facts read from the body, without the body.

    Adds ``is_object`` (body is a JSON object), ``hits`` (length of the hits
    array, NULL when absent), ``total`` and ``good``.
    """
    outline = F.from_json("body", BODY_OUTLINE_SCHEMA, STRICT_JSON)
    is_object = is_json_object(F.col("body"))
    return (
        pages.select(
            "page_id", "run_id", "term_rank", "search_term", "page_offset", "status", "fetched_at",
            "body",
            is_object.alias("is_object"),
            F.when(is_object, outline).alias("_outline"),
        )
        .select(
            "*",
            F.when(F.col("_outline.hits").isNotNull(), F.size("_outline.hits"))
            .otherwise(F.when(F.col("is_object"), F.size(_hits_as_text(F.col("body")))))
            .alias("_n"),
            F.col("_outline.total.value").alias("total"),
        )
        .select(
            "page_id", "run_id", "term_rank", "search_term", "page_offset", "status", "fetched_at",
            "is_object",
            F.when(F.col("_n") >= 0, F.col("_n").cast("int")).alias("hits"),
            "total",
        )
        .withColumn(
            "good",
            (F.col("status") == 200) & F.col("is_object") & F.coalesce(F.col("hits") > 0, F.lit(False)),
        )
    )


def _one_page_per_offset(outline: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """One page per (run, term, offset): the earliest fetched, then the lowest page_id.

    Exact copies of a page row collapse here too.  Offsets that the paging rules
    never ask for (negative or not a multiple of the page size) are left out.
    """
    facts = ["page_id", "search_term", "status", "is_object", "hits", "total", "good"]
    return (
        outline.where((F.col("page_offset") >= 0) & (F.col("page_offset") % page_size == 0))
        .groupBy(*PAGE_KEYS)
        .agg(F.min(F.struct("fetched_at", *facts)).alias("p"))
        .select(*PAGE_KEYS, *[F.col(f"p.{c}").alias(c) for c in ["fetched_at", *facts]])
    )


def _reason_bad() -> F.Column:
    return (
        F.when(F.col("status") != 200, F.lit("status"))
        .when(~F.col("is_object"), F.lit("malformed"))
        .otherwise(F.lit("empty"))
    )


def page_barriers(outline: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Candidate pages of each term with the term's first stop.

    Returns one row per (run, term, offset) with the page facts plus
    ``stop_offset`` (the first offset not accepted) and ``stop_reason`` of its term.

    ``outline`` is read from the bodies once and checkpointed: it is a
    few numbers per page, while the bodies are the bulk of the input, and the
    self-join and aggregates below all read it.
    """
    checkpoint_root(outline.sparkSession)
    page = _one_page_per_offset(outline, page_size).checkpoint(eager=True)
    successor = page.select(
        "run_id", "term_rank", (F.col("page_offset") - page_size).alias("page_offset"),
        F.lit(True).alias("has_next"),
    )
    o = F.col("page_offset")
    barrier = F.array_min(
        F.array(
            F.when(~F.col("good"), F.struct(o.alias("at"), F.lit(1).alias("prio"), _reason_bad().alias("why"))),
            F.when(
                F.col("good") & (o + page_size >= F.coalesce(F.col("total"), F.lit(0))),
                F.struct((o + page_size).alias("at"), F.lit(0).alias("prio"), F.lit("total").alias("why")),
            ),
            F.when(
                F.col("has_next").isNull(),
                F.struct((o + page_size).alias("at"), F.lit(2).alias("prio"), F.lit("gap").alias("why")),
            ),
        )
    )
    with_barrier = page.join(successor, PAGE_KEYS, "left").withColumn("barrier", barrier)
    first = with_barrier.groupBy(*TERM_KEYS).agg(
        F.min("barrier").alias("b"), F.min("page_offset").alias("first_offset")
    )
    first = first.select(
        *TERM_KEYS,
        F.when(F.col("first_offset") > 0, F.lit(0)).otherwise(F.col("b.at")).alias("stop_offset"),
        F.when(F.col("first_offset") > 0, F.lit("gap")).otherwise(F.col("b.why")).alias("stop_reason"),
    )
    return with_barrier.drop("has_next", "barrier").join(first, TERM_KEYS)


def accepted_pages(pages: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Pages the paging rules accept: one row per (run_id, term_rank, page_offset)."""
    return (
        page_barriers(page_outline(pages), page_size)
        .where(F.col("good") & (F.col("page_offset") < F.col("stop_offset")))
        .select(
            "run_id", "term_rank", "search_term", "page_offset", "page_id",
            F.col("hits").cast("int").alias("hits"), F.col("total").cast("long").alias("total"),
        )
    )


def paging_report(pages: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Per (run, term) with any landed page: pages landed and accepted, hits, why paging stopped."""
    return outline_report(page_outline(pages), page_size)


def outline_report(outline: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """``paging_report`` from the outlines of the landed pages."""
    barriers = page_barriers(outline, page_size)
    landed = outline.groupBy(*TERM_KEYS).agg(
        F.min("search_term").alias("search_term"),
        F.count_distinct("page_offset").alias("pages_landed"),
    )
    accepted = F.col("good") & (F.col("page_offset") < F.col("stop_offset"))
    decided = barriers.groupBy(*TERM_KEYS).agg(
        F.count(F.when(accepted, 1)).alias("pages_accepted"),
        F.coalesce(F.sum(F.when(accepted, F.col("hits"))), F.lit(0)).cast("long").alias("hits_accepted"),
        F.min("stop_reason").alias("stop_reason"),
    )
    return landed.join(decided, TERM_KEYS, "left").select(
        *TERM_KEYS,
        "search_term",
        "pages_landed",
        F.coalesce("pages_accepted", F.lit(0)).cast("long").alias("pages_accepted"),
        F.coalesce("hits_accepted", F.lit(0)).cast("long").alias("hits_accepted"),
        # A term whose every page sits at an offset never asked for stops before offset 0.
        F.coalesce("stop_reason", F.lit("gap")).alias("stop_reason"),
    )


def pages_to_refetch(pages: DataFrame, terms: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Series of result pages that a run lacks, per run and search term, for fetching them again.

    A term's greatest total says which offsets there should be; without a readable page that
    is the first one.  Gaps are found between the neighbours that landed with hits, so the
    work follows the pages, not the total.  Every run is held against every search term, a
    short list, since a term without any page is missing as well.
    """
    readable = page_outline(pages).where((F.col("status") == 200) & F.col("is_object"))
    expected = readable.groupBy(*TERM_KEYS).agg(F.greatest(F.max("total"), F.lit(0)).alias("total"))
    names = terms.groupBy("term_rank").agg(F.min("search_term").alias("search_term"))
    searched = pages.select("run_id").distinct().crossJoin(names).join(expected, TERM_KEYS, "left")
    end = F.ceil(F.coalesce("total", F.lit(1)) / page_size).cast("long") * page_size
    searched = searched.select(*TERM_KEYS, "search_term", end.alias("end"))
    offset = F.col("page_offset").cast("long")
    have = (
        readable.where((F.col("hits") > 0) & (offset >= 0) & (offset % page_size == 0))
        .select(*TERM_KEYS, offset.alias("at"))
        .distinct()
        .join(searched, TERM_KEYS)
        .where("at < end")
    )
    edges = searched.select(*TERM_KEYS, F.explode(F.array(F.lit(-page_size).cast("long"), "end")).alias("at"), "search_term", "end")
    following = F.lead("at").over(Window.partitionBy(*TERM_KEYS).orderBy("at"))
    gaps = edges.unionByName(have).withColumn("next", following).where(F.col("next") > F.col("at") + page_size)
    return gaps.select(
        *TERM_KEYS, "search_term", (F.col("at") + page_size).alias("first_offset"),
        (F.col("next") - page_size).alias("last_offset"),
        ((F.col("next") - F.col("at")) / page_size - 1).cast("long").alias("pages"),
    )


def quarantine_bad_pages(pages: DataFrame, keep_body: bool = False) -> DataFrame:
    """Distinct landed pages that cannot be used: error status or a body that is not a JSON object."""
    is_object = is_json_object(F.col("body"))
    reason = F.when(F.col("status") != 200, F.lit("status")).when(~is_object, F.lit("malformed"))
    cols = ["page_id", "run_id", "term_rank", "page_offset", "status", "fetched_at"]
    if keep_body:
        cols.append("body")
    # Rows with the same page_id are exact copies, so distinct rows are distinct pages;
    # a hash aggregate on the rows avoids sorting bodies.
    return pages.select(*cols, reason.alias("reason")).where(F.col("reason").isNotNull()).distinct()


def json_type(value: F.Column) -> F.Column:
    """string, number, boolean, object, array, null, or absent, for a value read as variant."""
    kind = F.schema_of_variant(value)
    return (
        F.when(value.isNull(), F.lit("absent"))
        .when(kind == "VOID", F.lit("null"))
        .when(kind == "STRING", F.lit("string"))
        .when(kind == "BOOLEAN", F.lit("boolean"))
        .when(kind.startswith("OBJECT"), F.lit("object"))
        .when(kind.startswith("ARRAY"), F.lit("array"))
        .otherwise(F.lit("number"))
    )


def _typed(value: F.Column, kind: str, target: str) -> F.Column:
    """The value if it has this type in JSON, otherwise NULL."""
    return F.when(F.schema_of_variant(value) == kind, F.try_variant_get(value, "$", target))


def _text(value: F.Column) -> F.Column:
    return F.nullif(_typed(value, "STRING", "string"), F.lit(""))


def _timestamp(c: F.Column) -> F.Column:
    """``YYYY-MM-DDTHH:MM:SS`` text as timestamp_ntz; any other text, or an invalid date, gives NULL."""
    pattern = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\z"
    return F.when(c.rlike(pattern), c.try_cast("timestamp_ntz"))


def unnest_hits(pages_with_body: DataFrame) -> DataFrame:
    """One row per hit of each page: page keys, ``pos`` (0-based place in the hits array) and the parsed ``hit``."""
    return pages_with_body.select(
        "run_id", "term_rank", "page_offset", "search_term",
        F.posexplode(parsed_hits(F.col("body"))).alias("pos", "hit"),
    )


def hit_values(hit: F.Column) -> dict[str, F.Column]:
    """The 13 posting fields of a hit as they are in JSON, by column name; NULL where a key is absent."""
    values = {}
    for name, path in HIT_FIELDS.items():
        values[name] = hit
        for key in path.split("."):
            values[name] = values[name][key]
    return values


def posting_fields(values: dict[str, F.Column]) -> dict[str, F.Column]:
    """The posting columns from the values of a hit.  JSON null, a value of the wrong JSON type and
    empty text give NULL; other text is kept exactly."""
    read = {"timestamp_ntz": lambda v: _timestamp(_text(v)), "string": _text, "boolean": lambda v: _typed(v, "BOOLEAN", "boolean"),
            "int": lambda v: _typed(v, "BIGINT", "int")}
    return {name: read[RAW_SCHEMA[name].dataType.simpleString()](value) for name, value in values.items()}


def flatten_hits(hits: DataFrame) -> DataFrame:
    """The place of each unnested hit and its 13 posting fields."""
    fields = posting_fields(hit_values(F.col("hit")))
    return hits.select(
        "run_id", "term_rank", "page_offset", F.col("pos").cast("int").alias("pos"), "search_term",
        *(column.alias(name) for name, column in fields.items()),
    )


def tag_search_term(hits: DataFrame, term: str, rank: int) -> DataFrame:
    """Label rows with the search term that found them and its rank (for hits landed without them)."""
    return hits.withColumns({"search_term": F.lit(term), "term_rank": F.lit(rank).cast("int")})


def union_searches(frames_by_term: list[DataFrame]) -> DataFrame:
    """UNION ALL of per-term hit frames, in term order; each frame must carry ``term_rank``."""
    out = frames_by_term[0]
    for frame in frames_by_term[1:]:
        out = out.unionByName(frame)
    return out


def accepted_bodies(pages: DataFrame, accepted: DataFrame) -> DataFrame:
    """The landed rows of accepted pages, one per page (copies of a page row collapse)."""
    cols = ["page_id", "run_id", "term_rank", "search_term", "page_offset", "body"]
    # Rows with the same page_id are exact copies: a hash aggregate on whole rows
    # collapses them without sorting the bodies.
    return pages.join(accepted.select("run_id", "page_id"), ["run_id", "page_id"], "left_semi").select(*cols).distinct()


def flatten_postings(pages: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """One flat posting row per hit of every accepted page, in arrival-order keys."""
    acc = accepted_pages(pages, page_size)
    return flatten_hits(unnest_hits(accepted_bodies(pages, acc)))


def service_change_report(current: DataFrame, preview: DataFrame) -> DataFrame:
    """JSON types of the posting fields in two sets of result pages, to compare versions of the service.

    Per field and type: how many hits of either set have it, and how many of them would keep a
    value.  All hits of readable pages count, whatever the paging rules say of the page.
    """

    def types(pages: DataFrame, name: str) -> DataFrame:
        # Rows with the same page_id are exact copies.
        readable = pages.where((F.col("status") == 200) & is_json_object(F.col("body"))).dropDuplicates(["page_id"])
        hits = readable.select(F.explode(parsed_hits(F.col("body"))).alias("hit"))
        values = hit_values(F.col("hit"))
        kept = posting_fields(values)
        found = F.array(*(F.struct(F.lit(f).alias("field"), json_type(v).alias("json_type"), kept[f].isNotNull().alias("kept"))
                          for f, v in values.items()))
        counts = hits.select(F.explode(found).alias("x")).groupBy("x.field", "x.json_type")
        return counts.agg(F.count(F.lit(1)).alias(f"{name}_hits"), F.count_if("x.kept").alias(f"{name}_kept"))

    both = types(current, "current").join(types(preview, "preview"), ["field", "json_type"], "full")
    figures = ["current_hits", "preview_hits", "current_kept", "preview_kept"]
    return both.select("field", "json_type", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in figures))
