"""Declared schemas.  Nothing in the library infers a schema from data."""

from __future__ import annotations

from pyspark.sql import types as T

# The raw zone: one row per posting per saved collection run, in file order.
RAW_SCHEMA = T.StructType(
    [
        T.StructField("job_id", T.StringType()),
        T.StructField("job_title", T.StringType()),
        T.StructField("employer", T.StringType()),
        T.StructField("publication_date", T.TimestampNTZType()),
        T.StructField("application_deadline", T.TimestampNTZType()),
        T.StructField("municipality", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("hours", T.StringType()),
        T.StructField("experience", T.BooleanType()),
        T.StructField("number_of_vacancies", T.IntegerType()),
        T.StructField("description", T.StringType()),
        T.StructField("search_term", T.StringType()),
        T.StructField("collected_date", T.TimestampNTZType()),
    ]
)
RAW_COLUMNS = [f.name for f in RAW_SCHEMA.fields]
RAW_TEXT_COLUMNS = [f.name for f in RAW_SCHEMA.fields if isinstance(f.dataType, T.StringType)]

# Landed result pages.
PAGES_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("term_rank", T.IntegerType()),
        T.StructField("search_term", T.StringType()),
        T.StructField("page_offset", T.IntegerType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("body", T.StringType()),
    ]
)

RUNS_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("started_at", T.TimestampNTZType()),
        T.StructField("collected_at", T.TimestampNTZType()),
        T.StructField("status", T.StringType()),
    ]
)

TERMS_SCHEMA = T.StructType(
    [T.StructField("term_rank", T.IntegerType()), T.StructField("search_term", T.StringType())]
)


def _within(parent: str, *keys: str) -> T.StructField:
    return T.StructField(parent, T.StructType([T.StructField(key, T.VariantType()) for key in keys]))


# One hit of a result page, limited to the fields that are read.  The values keep their JSON
# type, so that a number can be told from text that looks like one.
HIT_SCHEMA = T.StructType(
    [
        *(T.StructField(key, T.VariantType()) for key in ("id", "headline", "publication_date", "application_deadline")),
        _within("employer", "name"),
        _within("workplace_address", "municipality", "region"),
        *(_within(parent, "label") for parent in ("occupation", "employment_type", "working_hours_type")),
        *(T.StructField(key, T.VariantType()) for key in ("experience_required", "number_of_vacancies")),
        _within("description", "text"),
    ]
)

# Where each posting column lies in a hit.
HIT_FIELDS = {
    "job_id": "id",
    "job_title": "headline",
    "employer": "employer.name",
    "publication_date": "publication_date",
    "application_deadline": "application_deadline",
    "municipality": "workplace_address.municipality",
    "region": "workplace_address.region",
    "category": "occupation.label",
    "type": "employment_type.label",
    "hours": "working_hours_type.label",
    "experience": "experience_required",
    "number_of_vacancies": "number_of_vacancies",
    "description": "description.text",
}

_TOTAL = T.StructField("total", T.StructType([T.StructField("value", T.LongType())]))

# A result body read in full.
BODY_SCHEMA = T.StructType([_TOTAL, T.StructField("hits", T.ArrayType(HIT_SCHEMA))])

# A result body read for paging decisions only: the parser skips every hit field but one.
BODY_OUTLINE_SCHEMA = T.StructType(
    [_TOTAL, T.StructField("hits", T.ArrayType(T.StructType([T.StructField("id", T.StringType())])))]
)

# The jobs table: kept raw columns plus the three derived features.
JOBS_COLUMNS = [
    "job_id",
    "job_title",
    "employer",
    "municipality",
    "region",
    "publication_date",
    "search_term",
    "experience_required",
    "skills",
    "workplace_type",
    "years_experience",
]
JOBS_EXPORT_COLUMNS = [c for c in JOBS_COLUMNS if c != "skills"]

JOBS_SCHEMA = T.StructType(
    [
        T.StructField("job_id", T.StringType()),
        T.StructField("job_title", T.StringType()),
        T.StructField("employer", T.StringType()),
        T.StructField("municipality", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("publication_date", T.TimestampNTZType()),
        T.StructField("search_term", T.StringType()),
        T.StructField("experience_required", T.BooleanType()),
        T.StructField("skills", T.ArrayType(T.StringType(), containsNull=False)),
        T.StructField("workplace_type", T.StringType()),
        T.StructField("years_experience", T.IntegerType()),
    ]
)
JOBS_EXPORT_SCHEMA = T.StructType([f for f in JOBS_SCHEMA.fields if f.name != "skills"])

# ``hits`` with each element kept as its JSON text, whatever its JSON type.
HITS_AS_TEXT_SCHEMA = T.StructType([T.StructField("hits", T.ArrayType(T.StringType()))])
