"""Dropping boilerplate lines by a log-template tree.

A line descends by its number of tokens, then by its leading tokens, then by the rest. Tokens that hold digits count as
variable fields, and so does either half of what follows the leading tokens as long as the other half stays the same; in
short lines one token does. A template that recurs in documents which otherwise differ is boilerplate. Documents differ by the runs of words that no text
before them holds, in the order of the texts' hashes: of a group of near copies only the first has many of these, so the
group counts as one document, and lines that unrelated documents share make none of them look like a copy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .rows import discard, saved

#: Depth of the tree below the token count, and the fewest tokens that each half of the rest must hold to stand for all.
LEADING, HALF = 3, 3
#: In shorter lines: leading tokens, and the fewest tokens that must stay the same for one other to be a field.
SHORT_LEADING, FIXED = 2, 3
#: Different documents in which a template must recur, and in how many if it has so few tokens that it also recurs by chance.
DOCUMENTS, MORE_DOCUMENTS = 3, 20
#: Words in a run, runs sampled from a text, and the share of these that must be new, outside the line in question.
RUN, SAMPLE, NEW = 5, 64, 0.25


def _code(line: Column) -> Column:
    """(keys, runs): the line's leaves in the template tree, variable fields masked, and hashes of its runs of words."""
    masked = F.when(line.rlike("[0-9]"), F.regexp_replace(line, r"\S*[0-9]\S*", "<*>")).otherwise(line)
    return F.transform(F.array(F.split(F.trim(masked), r"\s+")), lambda tokens: F.struct(_leaves(tokens).alias("keys"), _runs(tokens).alias("runs")))[0]


def _leaves(tokens: Column) -> Column:
    """Keys of the templates; odd ones need ``MORE_DOCUMENTS``. A blank line has none."""
    size = F.size(tokens)
    half = F.floor((size - LEADING) / 2).cast("int")
    leading = F.slice(tokens, 1, LEADING)
    halves = F.array(F.xxhash64(size, leading, F.lit(1), F.slice(tokens, LEADING + 1, half)),
                     F.xxhash64(size, leading, F.lit(2), F.slice(tokens, half + LEADING + 1, size)))
    often = lambda key: key.bitwiseAND(F.lit(-2))
    by_chance = lambda key: key.bitwiseOR(F.lit(1))
    whole = F.xxhash64(size, tokens)
    fields = F.transform(F.sequence(F.lit(SHORT_LEADING + 1), size), lambda i: F.xxhash64(size, i, F.slice(tokens, 1, i - 1), F.slice(tokens, i + 1, size)))
    return (F.when(half >= HALF, F.transform(halves, often))
            .when(size > FIXED + 1, F.transform(fields, often))
            .when(size == FIXED + 1, F.concat(F.array(often(whole)), F.transform(fields, by_chance)))
            .when(size == FIXED, F.array(often(whole)))
            .when(F.array_join(tokens, "") == "", F.array().cast("array<bigint>"))
            .otherwise(F.array(by_chance(whole))))


def _runs(tokens: Column) -> Column:
    """A shorter line is one run; a blank one has none."""
    starts = F.sequence(F.lit(1), F.greatest(F.size(tokens) - RUN + 1, F.lit(1)))
    return F.when(F.array_join(tokens, "") == "", F.array().cast("array<bigint>")).otherwise(F.transform(starts, lambda i: F.xxhash64(F.slice(tokens, i, RUN))))


def coded_lines(docs: DataFrame) -> DataFrame:
    """(doc_id, text_id, keys, runs): the templates of every line, and the text's runs of smallest hash with their lines."""
    coded = docs.select("doc_id", F.xxhash64("text").alias("text_id"), F.transform(F.split("text", "\n"), _code).alias("codes"))
    runs = F.flatten(F.transform("codes", lambda code, line: F.transform(code["runs"], lambda run: F.struct(run.alias("run"), line.alias("line")))))
    return coded.select("doc_id", "text_id", F.col("codes.keys").alias("keys"), F.slice(F.sort_array(runs), 1, SAMPLE).alias("runs"))


def line_keys(coded: DataFrame) -> DataFrame:
    """(doc_id, text_id, line, key) of every line and template."""
    return coded.select("doc_id", "text_id", F.posexplode("keys").alias("line", "keys")).select("doc_id", "text_id", "line", F.explode("keys").alias("key"))


def recurring(coded: DataFrame) -> DataFrame:
    """Templates found in enough texts that are not near copies of each other."""
    runs = coded.select("text_id", F.explode("runs").alias("run")).select("run.run", F.struct("text_id", "run.line").alias("place"))
    first = runs.groupBy("run").agg(F.min("place").alias("place"))
    new = first.groupBy(F.col("place.text_id").alias("of_text")).agg(F.collect_list("place.line").alias("new"))
    texts = coded.join(new, F.col("text_id") == F.col("of_text"))
    differs = lambda keys, line: F.when(F.size(F.filter("new", lambda own: own != line)) >= NEW * F.size("runs"), keys)
    keys = texts.select("text_id", F.explode(F.flatten(F.filter(F.transform("keys", differs), F.isnotnull))).alias("key"))
    enough = F.when(F.col("key").bitwiseAND(F.lit(1)) == 1, MORE_DOCUMENTS).otherwise(DOCUMENTS)
    return keys.distinct().groupBy("key").count().where(F.col("count") >= enough).select("key")


def drop_recurring_lines(docs: DataFrame) -> DataFrame:
    """The documents without their boilerplate lines, with n_lines and n_dropped.

    All other columns stay as they are, except existing ones named n_lines or n_dropped, which are replaced. A null text
    stays null with 0 lines; an empty text has one empty line; a text whose lines all go becomes empty but its row stays;
    repeated rows are treated alike. An empty table gives no rows.
    """
    coded = saved(coded_lines(docs), "lines")
    found = saved(recurring(coded), "templates")  # as a plain table, its join can split a template that very many lines share
    dropped = line_keys(coded).join(found, "key").groupBy("doc_id", "text_id").agg(F.collect_set("line").alias("dropped_lines"))
    found = dropped.select(F.col("doc_id").alias("_of_doc"), F.col("text_id").alias("_of_text"), F.col("dropped_lines").alias("_dropped"))
    rows = docs.drop("n_lines", "n_dropped").withColumn("_text_id", F.xxhash64("text"))
    rows = rows.join(found, rows["doc_id"].eqNullSafe(found["_of_doc"]) & (rows["_text_id"] == found["_of_text"]), "left")
    kept = F.array_join(F.filter(F.split("text", "\n"), lambda _, i: ~F.array_contains("_dropped", i)), "\n")
    return (rows.withColumn("n_lines", F.when(F.col("text").isNull(), 0).otherwise(F.length("text") - F.length(F.replace("text", F.lit("\n"))) + 1))
            .withColumn("n_dropped", F.coalesce(F.size("_dropped"), F.lit(0)))
            .withColumn("text", F.when(F.col("_dropped").isNull(), F.col("text")).otherwise(kept))
            .drop("_text_id", "_of_doc", "_of_text", "_dropped"))
