"""Text rules for clinical notes and chat messages, as Spark ``Column`` expressions.

All rules are regular-expression and array functions that run inside the JVM
(no Python UDF), so they stay vectorized and work on streams. Word lists,
patterns and lemma maps are parameters with the defaults below.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from clinrisk.functions.clinical import col_

# Unicode white space (what Python's str.split() splits on), as a regex class body.
WS = r"\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}"

# Tokens for TF-IDF: runs of two or more letters, digits or underscores in any script.
TERM_PATTERN = r"[\p{L}\p{Nd}_]{2,}"

# Sepsis-related words flagged in notes.
NOTE_KEYWORDS = ("sepsis", "infection", "fever", "hypotension", "tachycardia", "tachypnea", "wbc", "lactate")

# Medical keywords listed for chat messages, in report order.
MESSAGE_KEYWORDS = ("fever", "infection", "blood", "pressure", "heart", "rate", "temperature", "breathing",
                    "pain", "hospital", "doctor", "medicine", "antibiotic", "test", "lab", "result")

# Rule-based chat intents, checked in this order; the first match wins.
INTENT_PATTERNS: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("greeting", ("hello", "hi", "hey", "good morning", "good afternoon", "good evening", "how are you")),
    ("sepsis_risk", ("risk", "predict", "sepsis", "chance", "probability")),
    ("explanation", ("why", "explain", "reason", "cause", "factor", "how come", "what caused")),
    ("symptoms", ("symptom", "sign", "indication", "feel", "experience", "how do i know")),
    ("prevention", ("prevent", "avoid", "stop", "reduce risk", "what can i do")),
    ("treatment", ("treatment", "cure", "medicine", "drug", "therapy", "how is it treated")),
    ("help", ("help", "assist", "support", "what can you do")),
    ("goodbye", ("bye", "goodbye", "see you", "thank you", "thanks")),
)
# Intents whose patterns must match whole words (the others match at a word start).
WHOLE_WORD_INTENTS = ("greeting",)
# Fallback keywords when no pattern matched.
SEPSIS_FALLBACK_WORDS = ("sepsis", "infection", "blood", "poisoning")
QUESTION_FALLBACK_WORDS = ("what", "how", "why", "when", "where")
DEFAULT_INTENT = "general_query"

# Symptom stems searched in raw chat text, in report order.
SYMPTOM_STEMS = ("fever", "chills", "shivering", "pain", "ache", "confus", "dizzy", "breath",
                 "rapid heartbeat", "sweat", "cold", "clammy")
# Unit groups for measurements and time periods, each scanned in this order.
MEASUREMENT_UNITS = ("degrees|°C|°F", "bpm|beats", "mmhg|pressure", "breaths|respirations")
TIME_UNITS = ("hours|hour|hrs|hr", "days|day|d", "weeks|week|wks|wk")

# Default lemma map for chat tokens (plural and inflected forms to their base form).
DEFAULT_LEMMAS = {
    "symptoms": "symptom", "signs": "sign", "fevers": "fever", "infections": "infection",
    "chills": "chill", "pains": "pain", "aches": "ache", "headaches": "headache", "doctors": "doctor",
    "nurses": "nurse", "medicines": "medicine", "drugs": "drug", "antibiotics": "antibiotic",
    "tests": "test", "results": "result", "levels": "level", "rates": "rate", "readings": "reading",
    "factors": "factor", "causes": "cause", "reasons": "reason", "risks": "risk", "chances": "chance",
    "treatments": "treatment", "therapies": "therapy", "patients": "patient", "days": "day",
    "hours": "hour", "weeks": "week", "breaths": "breath", "beats": "beat", "values": "value",
    "scores": "score", "predictions": "prediction", "questions": "question", "thanks": "thank",
    "feelings": "feeling", "indications": "indication", "labs": "lab", "cultures": "culture",
}

_DEFAULT_STOP: list[str] | None = None


def default_stop_words() -> list[str]:
    """Spark's built-in English stop-word list."""
    global _DEFAULT_STOP
    if _DEFAULT_STOP is None:
        from pyspark.ml.feature import StopWordsRemover
        _DEFAULT_STOP = list(StopWordsRemover.loadDefaultStopWords("english"))
    return _DEFAULT_STOP


def split_ws(text: Column) -> Column:
    """Tokens separated by runs of white space, empty tokens dropped."""
    return F.filter(F.split(text, f"[{WS}]+"), lambda t: t != "")


def strip_ws(text: Column) -> Column:
    return F.regexp_replace(text, f"^[{WS}]+|[{WS}]+$", "")


def drop_words(tokens: Column, words: Sequence[str]) -> Column:
    words = list(words)
    if not words:
        return tokens
    return F.filter(tokens, lambda t: ~t.isin(words))


def clean_tokens(text: str | Column, stop_words: Sequence[str] | None = None) -> Column:
    """Lower-case; delete everything but ASCII letters and white space; split; drop stop words."""
    stop = default_stop_words() if stop_words is None else stop_words
    t = F.regexp_replace(F.lower(F.coalesce(col_(text), F.lit(""))), f"[^a-z{WS}]", "")
    return drop_words(split_ws(t), stop)


def normalized_tokens(text: str | Column, stop_words: Sequence[str] | None = None,
                      lemmas: Mapping[str, str] | None = None) -> Column:
    """Lower-case; non-alphanumerics to spaces; split; drop stop words and tokens with digits; lemmatize."""
    stop = default_stop_words() if stop_words is None else stop_words
    lem = DEFAULT_LEMMAS if lemmas is None else lemmas
    t = F.regexp_replace(F.lower(F.coalesce(col_(text), F.lit(""))), f"[^a-z0-9{WS}]", " ")
    toks = F.filter(drop_words(split_ws(t), stop), lambda x: ~x.rlike("[0-9]"))
    if lem:
        m = F.create_map(*[F.lit(x) for kv in sorted(lem.items()) for x in kv])
        toks = F.transform(toks, lambda x: F.coalesce(F.try_element_at(m, x), x))
    return toks


def intent_text(text: str | Column) -> Column:
    """Lower-case, non-alphanumerics to spaces, spaces collapsed and trimmed."""
    t = F.regexp_replace(F.lower(F.coalesce(col_(text), F.lit(""))), "[^a-z0-9]", " ")
    return F.trim(F.regexp_replace(t, " +", " "))


def _alt(words: Iterable[str]) -> str:
    return "|".join(words)


def rule_intent(text: str | Column,
                patterns: Sequence[tuple[str, Sequence[str]]] = INTENT_PATTERNS,
                whole_word: Sequence[str] = WHOLE_WORD_INTENTS) -> Column:
    """First intent whose pattern occurs at a word start (whole words for greetings), with keyword fallbacks."""
    t = intent_text(text)
    expr = None
    for intent, pats in patterns:
        rx = f"(^| )({_alt(pats)})( |$)" if intent in whole_word else f"(^| )({_alt(pats)})"
        expr = F.when(t.rlike(rx), F.lit(intent)) if expr is None else expr.when(t.rlike(rx), F.lit(intent))
    toks = F.split(t, " ")
    expr = (expr.when(F.arrays_overlap(toks, F.array(*[F.lit(w) for w in SEPSIS_FALLBACK_WORDS])), "sepsis_risk")
            .when(F.arrays_overlap(toks, F.array(*[F.lit(w) for w in QUESTION_FALLBACK_WORDS])), "explanation")
            .otherwise(DEFAULT_INTENT))
    return expr


def contained_words(text: str | Column, words: Sequence[str]) -> Column:
    """The words that occur as substrings of the lower-cased text, in list order."""
    t = F.lower(F.coalesce(col_(text), F.lit("")))
    return F.array_compact(F.array(*[F.when(t.contains(w), F.lit(w)) for w in words]))


def value_unit_matches(text: str | Column, groups: Sequence[str]) -> Column:
    """All (value, unit) matches of 'digits, optional space, unit', one scan per unit group, in group order."""
    t = F.coalesce(col_(text), F.lit(""))
    parts = []
    for g in groups:
        rx = f"(?i)([0-9]+)[ \\t\\n\\x0B\\f\\r]*({g})"
        vals = F.regexp_extract_all(t, F.lit(rx), 1)
        units = F.regexp_extract_all(t, F.lit(rx), 2)
        parts.append(F.zip_with(vals, units, lambda v, u: F.struct(v.alias("value"), u.alias("unit"))))
    return F.concat(*parts)


def sanitize(text: str | Column, max_chars: int = 10000) -> Column:
    """Strip tags; keep word characters, white space and . , ! ? -; cap the length; trim."""
    t = F.regexp_replace(F.coalesce(col_(text), F.lit("")), "<[^>]*>", "")
    t = F.regexp_replace(t, f"[^\\p{{L}}\\p{{N}}_{WS}.,!?\\-]", "")
    t = F.when(F.length(t) > max_chars, F.concat(F.substring(t, 1, max_chars), F.lit("..."))).otherwise(t)
    return strip_ws(t)
