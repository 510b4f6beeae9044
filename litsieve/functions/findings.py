"""Sentence and clause splitting, and effect direction classification."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from litsieve.functions import ColumnOrName

DIRECTIONS = ("none", "mixed", "decrease", "increase")

# Patterns for each effect direction, matched as word prefixes.
DIRECTION_PATTERNS = {
    "none": r"(no|without)( \w+)? (relation|effect|association|difference|change)|negligible",
    "mixed": r"mixed|uneven|inconsistent|heterogeneous|ambiguous",
    "decrease": r"reduc|decreas|lower(s|ed|ing)|dampen|offset|mitigat(e|ing)|declin|weaken|fell\b",
    "increase": r"rais(e|ing)|increas(e|ing\b)|amplif|accelerat|worsen|strengthen|rose\b",
}
# Fallback when no increase or decrease pattern matches. Ignored if the word describes a group.
COMPARATIVES = {"decrease": "lower", "increase": "higher"}
_NOT_AFTER_PREPOSITION = r"(?<!\b(?:in|of|among|at|for|from)\s(?:the\s)?)"
_NEGATION = r"\b(not(?! only)|no|never|neither|nor|cannot|fail(s|ed)? to)\b|n['’]t\b"
_OPEN_QUESTION = r"\bwhether\b|\?"

# A sentence ends at '.', '!' or '?', optionally followed by a closing quote or a citation like [12].
SENTENCE_END = r"""[.!?]["”')]?(?:\[[0-9, –-]{1,40}\])?"""
_CLAUSE_BREAK = r"(?i);|,? \b(?:but|whereas|while|although|though)\b(?! also)|, and\b"


def split_sentences(text: ColumnOrName) -> Column:
    """Split text into sentences. Unterminated trailing text counts as a sentence."""
    parts = F.split(
        F.trim(F.regexp_replace(text, r"\s+", " ")), f"(?<={SENTENCE_END}) (?![a-z])"
    )
    return F.array_remove(parts, "")


def clauses(sentence: ColumnOrName) -> Column:
    """Split a sentence into clauses, each of which may report a separate effect."""
    return F.split(sentence, _CLAUSE_BREAK)


def direction(clause: Column) -> Column:
    """Classify the effect reported by a clause as one of `DIRECTIONS`.

    Returns null if the clause mentions no effect or only asks about one. A negated effect is
    'none', and a clause with both directions is 'mixed'.
    """

    def matches(pattern: str) -> Column:
        return clause.rlike(f"(?i){pattern}")

    has_direction = {
        name: matches(rf"\b({regex})") for name, regex in DIRECTION_PATTERNS.items()
    }
    use_fallback = ~has_direction["decrease"] & ~has_direction["increase"]
    is_decrease, is_increase = (
        has_direction[name]
        | (use_fallback & matches(rf"\b{_NOT_AFTER_PREPOSITION}{word}\b(?!-)"))
        for name, word in COMPARATIVES.items()
    )
    effect_regex = "|".join(
        [
            DIRECTION_PATTERNS["decrease"],
            DIRECTION_PATTERNS["increase"],
            *COMPARATIVES.values(),
        ]
    )
    is_negated = (is_decrease | is_increase) & matches(
        rf"({_NEGATION})[^,]*?\b({effect_regex})"
    )
    return (
        F.when(matches(_OPEN_QUESTION), F.lit(None))
        .when(has_direction["none"] | is_negated, "none")
        .when(has_direction["mixed"] | (is_decrease & is_increase), "mixed")
        .when(is_decrease, "decrease")
        .when(is_increase, "increase")
    )
