"""Note and chat-message jobs: cleaning, TF-IDF, keyword flags, intents and entities.

TF-IDF is computed from per-note term counts summed per admission, so an
admission's notes are never concatenated into one string in one task; the
vocabulary is a top-k cut whose size is the caller's ``vocab_size``, so it is
safe to ship to every executor.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinrisk.functions import text as TX

FLAG_PREFIX = "contains_"


def valid_notes(noteevents: DataFrame) -> DataFrame:
    """Notes attached to an admission and not marked as entered in error."""
    return noteevents.filter(F.col("hadm_id").isNotNull()
                             & (F.col("iserror").isNull() | (F.col("iserror") != "1")))


def clean_notes(noteevents: DataFrame, stop_words: Sequence[str] | None = None) -> DataFrame:
    toks = TX.clean_tokens("text", stop_words)
    return noteevents.select("row_id", F.array_join(toks, " ").alias("clean"), toks.alias("tokens"))


def keyword_flag_columns(clean_text, words: Sequence[str] = TX.NOTE_KEYWORDS):
    return [F.when(clean_text.contains(w), 1).otherwise(0).alias(FLAG_PREFIX + w) for w in words]


def keyword_flags(noteevents: DataFrame, words: Sequence[str] = TX.NOTE_KEYWORDS,
                  stop_words: Sequence[str] | None = None) -> DataFrame:
    clean = F.array_join(TX.clean_tokens("text", stop_words), " ")
    return noteevents.select("row_id", *keyword_flag_columns(clean, words))


def sanitize_text(noteevents: DataFrame, max_chars: int = 10000) -> DataFrame:
    return noteevents.select("row_id", TX.sanitize("text", max_chars).alias("sanitized"))


def note_term_counts(notes: DataFrame, stop_words: Sequence[str] | None = None) -> DataFrame:
    """(hadm_id, term, count) over the admission documents."""
    stop = TX.default_stop_words() if stop_words is None else list(stop_words)
    terms = notes.select("hadm_id", F.explode(F.regexp_extract_all(F.lower(F.col("text")),
                                                                   F.lit(TX.TERM_PATTERN), 0)).alias("term"))
    if stop:
        terms = terms.filter(~F.col("term").isin(stop))
    return terms.groupBy("hadm_id", "term").agg(F.count(F.lit(1)).alias("count"))


def tfidf(noteevents: DataFrame, vocab_size: int = 100, stop_words: Sequence[str] | None = None) -> DataFrame:
    """(hadm_id, term, weight): TF-IDF of the ``vocab_size`` most frequent terms, L2-normalised per document."""
    notes = valid_notes(noteevents).select("hadm_id", "text")
    counts = note_term_counts(notes, stop_words)
    n_docs = notes.select("hadm_id").distinct().count()
    vocab = (counts.groupBy("term").agg(F.sum("count").alias("total"), F.count(F.lit(1)).alias("df"))
             .orderBy(F.desc("total"), "term").limit(vocab_size).collect())
    if not vocab:
        return counts.select("hadm_id", "term", F.col("count").cast("double").alias("weight")).limit(0)
    idf = F.create_map(*[x for r in vocab for x in (F.lit(r["term"]),
                                                   F.log(F.lit((1.0 + n_docs) / (1.0 + r["df"]))) + 1.0)])
    raw = (counts.filter(F.col("term").isin([r["term"] for r in vocab]))
           .select("hadm_id", "term", (F.col("count") * F.element_at(idf, F.col("term"))).alias("w")))
    norm = F.sqrt(F.sum(F.col("w") * F.col("w")).over(Window.partitionBy("hadm_id")))
    out = raw.select("hadm_id", "term", F.when(norm > 0, F.col("w") / norm).otherwise(F.col("w")).alias("weight"))
    return out.filter(F.col("weight") > 0)


def note_counts(noteevents: DataFrame, stop_words: Sequence[str] | None = None) -> DataFrame:
    """(hadm_id, note_counts): how often each term occurs in the admission's notes, for every admission with a valid note."""
    counts = note_term_counts(valid_notes(noteevents).select("hadm_id", "text"), stop_words).groupBy("hadm_id").agg(
        F.map_from_entries(F.collect_list(F.struct("term", "count"))).alias("note_counts"))
    no_terms = F.create_map().cast("map<string,bigint>")
    return valid_notes(noteevents).select("hadm_id").distinct().join(counts, "hadm_id", "left").withColumn("note_counts", F.coalesce("note_counts", no_terms))


def note_flags(noteevents: DataFrame, stop_words: Sequence[str] | None = None) -> DataFrame:
    """(hadm_id, contains_...): keywords found in any of the admission's valid notes."""
    clean = F.array_join(TX.clean_tokens("text", stop_words), " ")
    return (valid_notes(noteevents).select("hadm_id", *keyword_flag_columns(clean))
            .groupBy("hadm_id").agg(*[F.max(FLAG_PREFIX + w).alias(FLAG_PREFIX + w) for w in TX.NOTE_KEYWORDS]))


def note_features(noteevents: DataFrame, admissions: DataFrame, vocab_size: int = 100,
                  stop_words: Sequence[str] | None = None) -> DataFrame:
    """Per admission: TF-IDF weights as a term -> weight map and keyword flags of its notes."""
    weights = tfidf(noteevents, vocab_size, stop_words)
    terms = weights.groupBy("hadm_id").agg(
        F.map_from_entries(F.collect_list(F.struct("term", "weight"))).alias("terms"))
    flag_cols = [FLAG_PREFIX + w for w in TX.NOTE_KEYWORDS]
    flags = note_flags(noteevents, stop_words)
    empty = F.create_map().cast("map<string,double>")
    return (admissions.select("hadm_id").join(terms, "hadm_id", "left").join(flags, "hadm_id", "left")
            .select("hadm_id", F.coalesce("terms", empty).alias("terms"),
                    *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in flag_cols]))


# --- chat messages ------------------------------------------------------------

def user_messages(chat_messages: DataFrame) -> DataFrame:
    return chat_messages.filter(F.lower(TX.strip_ws(F.col("message_type"))) == "user")


def normalize_messages(chat_messages: DataFrame, stop_words=None, lemmas=None) -> DataFrame:
    toks = TX.normalized_tokens("message_text", stop_words, lemmas)
    return user_messages(chat_messages).select("id", F.array_join(toks, " ").alias("normalized"))


def rule_intents(chat_messages: DataFrame) -> DataFrame:
    return user_messages(chat_messages).select("id", TX.rule_intent("message_text").alias("rule_intent"))


def entity_columns(text: str = "message_text"):
    return [TX.contained_words(text, TX.SYMPTOM_STEMS).alias("symptoms"),
            TX.value_unit_matches(text, TX.MEASUREMENT_UNITS).alias("measurements"),
            TX.value_unit_matches(text, TX.TIME_UNITS).alias("time_periods")]


def extract_entities(chat_messages: DataFrame) -> DataFrame:
    return user_messages(chat_messages).select("id", *entity_columns())


def extract_keywords(chat_messages: DataFrame, words: Sequence[str] = TX.MESSAGE_KEYWORDS) -> DataFrame:
    return chat_messages.select("id", TX.contained_words("message_text", words).alias("keywords"))


def chat_message_analysis(chat_messages: DataFrame, stop_words=None, lemmas=None) -> DataFrame:
    toks = TX.normalized_tokens("message_text", stop_words, lemmas)
    return user_messages(chat_messages).select(
        "id", "conversation_id", F.array_join(toks, " ").alias("normalized"),
        TX.rule_intent("message_text").alias("rule_intent"), *entity_columns())


def intent_distribution(chat_messages: DataFrame) -> DataFrame:
    """Count and share of each rule-based intent; ``is_top`` marks the most common (ties: name)."""
    counts = rule_intents(chat_messages).groupBy("rule_intent").agg(F.count(F.lit(1)).alias("count"))
    # The windows below run over the per-intent counts (a handful of rows), not over messages.
    everything = Window.partitionBy(F.lit(1))
    rank = Window.partitionBy(F.lit(1)).orderBy(F.desc("count"), "rule_intent")
    return counts.select(F.col("rule_intent").alias("intent"), "count",
                         (F.col("count") * 100.0 / F.sum("count").over(everything)).alias("percentage"),
                         F.sum("count").over(everything).alias("total"),
                         (F.row_number().over(rank) == 1).alias("is_top"))


def augment_examples(chat_messages: DataFrame) -> DataFrame:
    """Each annotated example plus question, capitalised, upper-case and polite variants."""
    t = F.col("message_text")
    cap = F.concat(F.upper(F.substring(t, 1, 1)), F.lower(F.substring(t, 2, 1 << 30)))
    variants = F.array_compact(F.array(
        F.struct(F.lit("original").alias("variant"), t.alias("text")),
        F.when(~t.endswith("?"), F.struct(F.lit("question").alias("variant"), F.concat(t, F.lit("?")).alias("text"))),
        F.struct(F.lit("capitalized").alias("variant"), cap.alias("text")),
        F.struct(F.lit("upper").alias("variant"), F.upper(t).alias("text")),
        F.when(~t.startswith("please"),
               F.struct(F.lit("please").alias("variant"), F.concat(F.lit("please "), t).alias("text")))))
    return (chat_messages.filter(F.col("intent").isNotNull())
            .select("id", "intent", F.inline(variants)).select("id", "variant", "text", "intent"))
