"""Text operators over the posting description, as native Spark column expressions.

All three operators read the lowercased description only.  They are built from
``lower``, ``split``, ``array_intersect``, ``contains``, ``rlike`` and
``regexp_substr`` so that they run inside whole-stage code generation with no
Python worker in the plan.  One-word phrases are looked up among the words of
the text (one split per row); other phrases and the years rules use a regex
guarded by a cheap ``contains`` test of a substring every match must hold,
which skips the regex engine for most rows of a long description.

Boundaries and classes are spelled out so that they mean the same on every row:

* word edge: the neighbour is not a Unicode letter, number or ``_``;
* whitespace: ``[\\t-\\r\\x1c-\\x1f\\x85\\p{Z}]`` (no-break spaces included);
* digit: ``\\p{Nd}`` (any script; values are read with a decimal ``try_cast``).
"""

from __future__ import annotations

import unicodedata
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobmarket.functions.rules import (
    MAX_YEARS,
    SKILL_DICTIONARY,
    WORKPLACE_DEFAULT,
    WORKPLACE_IF_NULL,
    WORKPLACE_RULES,
    YEAR_RULES,
)

WORD = r"[\p{L}\p{N}_]"
SPACE = r"[\t-\r\x1c-\x1f\x85\p{Z}]"
DIGITS = r"(\p{Nd}+)"
#: Every decimal digit of another script, in blocks of ten from 0 to 9.
FOREIGN_DIGITS = "".join(chr(c) for c in range(0x80, 0x20000) if unicodedata.category(chr(c)) == "Nd")
NON_WORD_RUN = r"[^\p{L}\p{N}_]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_text(text: Column | str) -> Column:
    """Lowercased text, with the empty string read as NULL."""
    return F.lower(F.nullif(_col(text), F.lit("")))


def _quote(literal: str) -> str:
    return r"\Q" + literal + r"\E"


def phrase_pattern(phrases: tuple[str, ...] | list[str]) -> str:
    """Java regex matching any phrase with a word edge on both sides."""
    alternation = "|".join(_quote(p) for p in phrases)
    return f"(?<!{WORD})(?:{alternation})(?!{WORD})"


def _any_contains(text: Column, literals) -> Column:
    return reduce(lambda a, b: a | b, [text.contains(x) for x in literals])


def phrase_match(text: Column, phrases) -> Column:
    """True when ``text`` (already lowercased) holds any phrase at word edges (guarded regex)."""
    return _any_contains(text, phrases) & text.rlike(phrase_pattern(phrases))


def is_one_word(phrase: str) -> bool:
    """A phrase that is a single run of word characters (no space, hyphen, ...)."""
    return bool(phrase) and all(ch.isalnum() or ch == "_" for ch in phrase)


def words_of(text: Column | str, vocabulary) -> Column:
    """The one-word phrases of ``vocabulary`` that occur in ``text`` as whole words.

    Splitting on runs of non-word characters yields exactly the maximal runs of
    word characters, and a one-word phrase occurs with a word edge on both sides
    exactly when it equals one of them.  One split per row replaces a regex scan
    per label.
    """
    singles = sorted({p for p in vocabulary if is_one_word(p)})
    if not singles:
        return F.array().cast("array<string>")
    return F.array_intersect(F.split(_col(text), NON_WORD_RUN), F.array(*[F.lit(p) for p in singles]))


def phrase_found(text: Column, words: Column, phrases) -> Column:
    """True when any phrase occurs at word edges: one-word phrases are looked up in
    ``words`` (from ``words_of``), the others are matched with a guarded regex."""
    singles = [p for p in phrases if is_one_word(p)]
    others = [p for p in phrases if not is_one_word(p)]
    conds = []
    if singles:
        # The substring test is a necessary condition and short-circuits, so where the
        # word set is an inlined expression (e.g. a filter pushed below the projection)
        # the split only runs for rows that can match.
        found = F.coalesce(F.arrays_overlap(words, F.array(*[F.lit(p) for p in singles])), F.lit(False))
        conds.append(_any_contains(text, singles) & found)
    if others:
        conds.append(phrase_match(text, others))
    return reduce(lambda a, b: a | b, conds) if conds else F.lit(False)


def _phrases(rules) -> list[str]:
    return [p for _, phrases in rules for p in phrases]


def tag_keywords(text: Column | str, dictionary=SKILL_DICTIONARY, words: Column | None = None) -> Column:
    """array<string> of every label with a matching phrase, once each, in dictionary order.

    ``text`` must already be lowercased; NULL gives an empty array.  ``words``
    may pass a precomputed ``words_of`` column covering the dictionary.
    """
    t = _col(text)
    w = words if words is not None else words_of(t, _phrases(dictionary))
    tagged = [
        F.when(phrase_found(t, w, phrases), F.lit(label)).otherwise(F.lit(""))
        for label, phrases in dictionary
    ]
    return F.array_remove(F.array(*tagged), "")


def classify_text(
    text: Column | str,
    rules=WORKPLACE_RULES,
    default: str = WORKPLACE_DEFAULT,
    if_null: str = WORKPLACE_IF_NULL,
    words: Column | None = None,
) -> Column:
    """First label in priority order with a matching phrase; ``if_null`` for a NULL text."""
    t = _col(text)
    w = words if words is not None else words_of(t, _phrases(rules))
    expr = F.when(t.isNull(), F.lit(if_null))
    for label, phrases in rules:
        expr = expr.when(phrase_found(t, w, phrases), F.lit(label))
    return expr.otherwise(F.lit(default))


# --- years rules -----------------------------------------------------------------


def _tokens(rule: str):
    """Split a year rule into ('lit', text) / ('meta', char) tokens."""
    out, buf = [], []
    for ch in rule:
        if ch in "_~N()|?":
            if buf:
                out.append(("lit", "".join(buf)))
                buf = []
            out.append(("meta", ch))
        else:
            buf.append(ch)
    if buf:
        out.append(("lit", "".join(buf)))
    return out


def year_pattern(rule: str) -> str:
    """Java regex of a year rule (see ``rules.YEAR_RULES`` for the notation)."""
    parts = []
    for kind, value in _tokens(rule):
        if kind == "lit":
            parts.append(_quote(value))
        elif value == "_":
            parts.append(SPACE + "+")
        elif value == "~":
            parts.append(SPACE + "*")
        elif value == "N":
            parts.append(DIGITS)
        elif value == "(":
            parts.append("(?:")
        else:
            parts.append(value)
    return "".join(parts)


def year_guard(text: Column, rule: str) -> Column:
    """A necessary condition for ``rule`` to match: its required literals all occur."""
    tokens = _tokens(rule)
    conds, depth, group, i = [], 0, [], 0
    while i < len(tokens):
        kind, value = tokens[i]
        if kind == "meta" and value == "(":
            depth, group = depth + 1, [""]
        elif kind == "meta" and value == ")":
            depth -= 1
            optional = i + 1 < len(tokens) and tokens[i + 1] == ("meta", "?")
            if not optional and all(group):
                conds.append(_any_contains(text, group))
        elif depth > 0:
            if kind == "meta" and value == "|":
                group.append("")
            elif kind == "lit":
                group[-1] += value
            else:
                group[-1] = ""
        elif kind == "lit":
            conds.append(text.contains(value))
        i += 1
    return reduce(lambda a, b: a & b, conds) if conds else F.lit(True)


def first_year_match(text: Column | str, rules=YEAR_RULES) -> Column:
    """``"NN|<match>"``: the number of the first rule with a match and its leftmost match text.

    Each rule yields NULL when it does not match (``regexp_substr``, and
    ``concat`` of NULL), so ``coalesce`` stops at the first rule that matches and
    no later regex runs for that row.  The rule number and the value both come
    from this one pass.
    """
    t = _col(text)
    tagged = [
        F.when(year_guard(t, r), F.concat(F.lit(f"{i + 1:02d}|"), F.regexp_substr(t, F.lit(year_pattern(r)))))
        for i, r in enumerate(rules)
    ]
    return F.coalesce(*tagged)


def decided_rule(first_match: Column) -> Column:
    """Rule number (1-based) of a ``first_year_match`` value, NULL when no rule matched."""
    return F.substring(first_match, 1, 2).cast("int")


def matched_number(first_match: Column, max_value: int = MAX_YEARS) -> Column:
    """The number of a ``first_year_match`` value, NULL when absent, unreadable or over ``max_value``.

    The number is the first digit run of the match, since no rule has digits in
    its literal parts.  Digits of any script are read as their ASCII
    counterparts, and a decimal ``try_cast`` gives NULL instead of an error for huge values.
    """
    digits = F.regexp_extract(F.substring(first_match, 4, 1 << 30), DIGITS, 1)
    ascii_digits = "".join(str(unicodedata.digit(c)) for c in FOREIGN_DIGITS)
    value = F.translate(digits, FOREIGN_DIGITS, ascii_digits).try_cast("decimal(38,0)")
    # Values 0..max_value looked up by position: a value over the cap (or too large for
    # an int) falls outside the array and gives NULL.  The value is referenced once, so
    # a filter on the result does not evaluate the rules twice.
    allowed = F.array(*[F.lit(i) for i in range(max_value + 1)])
    return F.try_element_at(allowed, F.try_add(value.try_cast("int"), F.lit(1)))


def extract_number(text: Column | str, rules=YEAR_RULES, max_value: int = MAX_YEARS) -> Column:
    """int from the first rule with a match; NULL when none matches or it exceeds ``max_value``.

    The matched text is chosen first, then its number is read, then capped, so a
    value over the cap (or too large to read) ends the search with NULL instead of
    falling through to a later rule.
    """
    return matched_number(first_year_match(text, rules), max_value)


def year_rule_decided(text: Column | str, rules=YEAR_RULES) -> Column:
    """1-based number of the first rule with a match, NULL when none matches."""
    return decided_rule(first_year_match(text, rules))


# --- convenience wrappers over a raw description column ---------------------------


def tag_skills(description: Column | str, dictionary=SKILL_DICTIONARY) -> Column:
    return tag_keywords(normalize_text(description), dictionary)


def classify_workplace(description: Column | str) -> Column:
    return classify_text(normalize_text(description))


def extract_years(description: Column | str) -> Column:
    return extract_number(normalize_text(description))
