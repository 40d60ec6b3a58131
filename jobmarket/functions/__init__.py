"""Column-level functions: the text rules and the constants they default to."""

from jobmarket.functions.rules import (
    HYBRID_PHRASES,
    REMOTE_PHRASES,
    SEARCH_TERMS,
    SKILL_DICTIONARY,
    SKILL_PHRASE_CATALOG,
    YEAR_RULES,
    MAX_YEARS,
)
from jobmarket.functions.text import (
    classify_workplace,
    extract_number,
    extract_years,
    normalize_text,
    phrase_pattern,
    phrase_found,
    words_of,
    tag_keywords,
    tag_skills,
    year_rule_decided,
)

__all__ = [
    "HYBRID_PHRASES",
    "REMOTE_PHRASES",
    "SEARCH_TERMS",
    "SKILL_DICTIONARY",
    "SKILL_PHRASE_CATALOG",
    "YEAR_RULES",
    "MAX_YEARS",
    "extract_number",
    "normalize_text",
    "phrase_pattern",
    "phrase_found",
    "words_of",
    "tag_keywords",
    "year_rule_decided",
]
