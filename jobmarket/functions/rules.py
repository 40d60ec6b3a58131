"""Default rule sets of the text operators.

The values below must stay exactly as they are for results to match the job-market
dashboard's definitions: phrase lists, label order, priorities and the cap.  Each
rule set is plain data; the operators in ``jobmarket.functions.text`` take any
rule set of the same shape as a parameter.

Phrase syntax: a phrase is literal text matched in the lowercased description
where the characters just before and after it are not Unicode letters, numbers or
``_`` (or are the edge of the text).  A space in a phrase is exactly one U+0020.
"""

from __future__ import annotations

# Search terms of a collection run, in the order a run searches them (term rank 0 first).
SEARCH_TERMS: tuple[str, ...] = (
    "data engineer",
    "data analyst",
    "ai engineer",
    "python developer",
    "machine learning",
)

# Skill dictionary: label -> phrases, in dictionary order.  A label is reported once
# per posting when any of its phrases occurs.  Some long forms ("sql server",
# "apache spark", ...) contain a shorter phrase of the same label, so they never
# change a label; they are kept because phrase-level reports count them on their own.
SKILL_PHRASE_CATALOG: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("python", ("python",)),
    ("sql", ("sql", "sql server", "mysql", "postgresql", "postgres")),
    ("pyspark", ("pyspark", "py spark")),
    ("spark", ("spark", "apache spark")),
    ("databricks", ("databricks",)),
    ("airflow", ("airflow", "apache airflow")),
    ("azure", ("azure", "microsoft azure")),
    ("aws", ("aws", "amazon web services")),
    ("gcp", ("gcp", "google cloud", "google cloud platform")),
    ("snowflake", ("snowflake",)),
    ("dbt", ("dbt",)),
    ("power bi", ("power bi", "powerbi", "power-bi")),
)


def _contains_phrase(longer: str, shorter: str) -> bool:
    """True when ``shorter`` occurs in ``longer`` with a word edge on both sides."""
    start = longer.find(shorter)
    while start >= 0:
        end = start + len(shorter)
        before_ok = start == 0 or not (longer[start - 1].isalnum() or longer[start - 1] == "_")
        after_ok = end == len(longer) or not (longer[end].isalnum() or longer[end] == "_")
        if before_ok and after_ok:
            return True
        start = longer.find(shorter, start + 1)
    return False


def minimal_phrases(phrases: tuple[str, ...]) -> tuple[str, ...]:
    """Drop phrases that contain another phrase of the same label: they never add a match."""
    return tuple(
        p for p in phrases if not any(q != p and _contains_phrase(p, q) for q in phrases)
    )


# The dictionary the tagger evaluates: the same labels with their redundant long forms removed.
SKILL_DICTIONARY: tuple[tuple[str, tuple[str, ...]], ...] = tuple(
    (label, minimal_phrases(phrases)) for label, phrases in SKILL_PHRASE_CATALOG
)

# Workplace keywords.  Hybrid wins over remote wherever they occur; "hybrid work" and
# "remote work" are long forms of "hybrid" and "remote" and need no separate phrase.
HYBRID_PHRASES: tuple[str, ...] = ("hybrid", "hybridarbete")
REMOTE_PHRASES: tuple[str, ...] = ("distans", "remote", "arbeta hemifrån", "hemarbete")

# Workplace labels, in priority order, with the label for no match and for a missing text.
WORKPLACE_RULES: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("hybrid", HYBRID_PHRASES),
    ("remote", REMOTE_PHRASES),
)
WORKPLACE_DEFAULT = "not_specified"
WORKPLACE_IF_NULL = "unknown"

# Years-of-experience rules R1..R10 in priority order.  Notation, expanded by
# ``jobmarket.functions.text.year_pattern``: "_" is one or more whitespace
# characters, "~" zero or more, "N" the captured run of decimal digits; other
# characters are literal, a space being one U+0020.  No word boundaries apply.
YEAR_RULES: tuple[str, ...] = (
    "minst_N_års erfarenhet",
    "minst_N_år",
    "N~+~(års erfarenhet|years)",
    "N_(års erfarenhet|år erfarenhet)",
    "N_års_relevant_erfarenhet",
    "N_års_arbetslivserfarenhet",
    "N_år_inom",
    "at least_N_years",
    "minimum_N_years",
    "N_years( of)? experience",
)

# Stated years above this value are treated as noise: the rule that found them yields NULL.
MAX_YEARS = 20
