"""Grouping spelling variants: words one edit apart, each led to its more frequent form.

Two words one edit apart share their first or their last half, so each word joins two groups, where only the rest between
the shared parts is compared. A crowded group is split again in the same way, which ends, at the latest, at groups that
differ in a single letter. Each group is a sorted list, searched by dynamic programming: words with a common prefix share
their band of the edit matrix up to there, and a prefix that is more than one edit away rules out its whole range.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .rows import CACHE_ENTRIES, discard, saved, slices

_WORD, _NO_LETTER = re.compile("[a-zÀ-ÿ]+"), re.compile("[^a-zÀ-ÿ]")
#: Characters of a text that are looked through at once; a word is never cut.
STRETCH = 1 << 20
#: Words in a group before it is split, words compared at once, and words that search their groups at once.
GROUP, TOGETHER, SEARCHING = 4096, 50_000, 10_000
_GROUP_KEYS = ["size", "head", "tail"]


def _stretches(text: str) -> Iterator[list[str]]:
    start = 0
    while start < len(text):
        gap = _NO_LETTER.search(text, start + STRETCH)
        end = gap.start() if gap else len(text)
        yield _WORD.findall(text, start, end)
        start = end


def count_words(docs: DataFrame, min_length: int = 5, min_count: int = 3) -> DataFrame:
    """(word, n) of all words in ``text``: runs of Latin letters, with A to Z in lower case, frequent and long enough."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()
        for batch in slices(batches):
            for text in batch.column("text"):
                # As bytes, only A to Z change.
                for words in _stretches(text.as_buffer().to_pybytes().lower().decode() if text.is_valid else ""):
                    found.update(words)
            if len(found) > CACHE_ENTRIES:
                yield _counted(found, min_length)
                found.clear()
        yield _counted(found, min_length)
    return docs.select("text").mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _counted(found: Counter[str], min_length: int) -> pa.RecordBatch:
    long = {word: n for word, n in found.items() if len(word) >= min_length}
    return pa.RecordBatch.from_pydict({"word": pa.array(long.keys(), pa.string()), "n": pa.array(long.values(), pa.int64())})


def _halves(rows: DataFrame) -> DataFrame:
    """Each row twice: with the first and with the last half of its middle moved to the shared part."""
    half, length = F.floor(F.col("size") / 2).cast("int"), F.length("middle")
    part = lambda start, n: F.substring("middle", start, n)
    first = F.struct(F.concat("head", part(F.lit(1), half)).alias("head"), part(half + 1, length).alias("middle"), F.col("tail"))
    last = F.struct(F.col("head"), part(F.lit(1), length - half).alias("middle"), F.concat(part(length - half + 1, half), "tail").alias("tail"))
    return rows.select((F.col("size") - half).alias("size"), "n", F.explode(F.array(first, last)).alias("part")).select("size", "part.head", "part.middle", "part.tail", "n")


def _groups(words: DataFrame) -> DataFrame:
    """Groups of at most ``GROUP`` words, or of words that differ in one letter; ``size`` is the greatest length of a middle."""
    length, nothing = F.length("word"), F.lit("")
    rows = _halves(words.select(F.explode(F.array(length, length + 1)).alias("size"), nothing.alias("head"), F.col("word").alias("middle"), nothing.alias("tail"), "n"))
    settled = None
    while True:
        rows = saved(rows, "word-groups")
        crowded = saved(rows.where("size > 1").groupBy(*_GROUP_KEYS).count().where(F.col("count") > GROUP).drop("count"), "crowded-groups")
        fitting = rows.join(crowded, _GROUP_KEYS, "left_anti")
        settled = fitting if settled is None else settled.unionByName(fitting)
        if crowded.isEmpty():
            return settled
        rows = _halves(rows.join(crowded, _GROUP_KEYS))


def _one_edit_apart(size: np.ndarray, group: np.ndarray, middles: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Places (a, b), a < b, of middles one edit apart in the same group. Rows come sorted by group and middle."""
    length = np.fromiter(map(len, middles), np.int64, len(middles))
    width = max(int(length.max()), 1)
    letters = np.zeros((len(middles), width + 3), np.uint32)  # the columns added stand for letters before and after the word
    letters[:, 1 : width + 1] = np.array(middles, f"<U{width}").view(np.uint32).reshape(-1, width)
    new_group = np.concatenate([[True], group[1:] != group[:-1]])
    edges = np.append(np.flatnonzero(new_group), len(middles))
    group_end = edges[np.cumsum(new_group)]
    shared = np.where(new_group, 0, 1 + np.concatenate([[0], np.cumprod(letters[1:, 1 : width + 1] == letters[:-1, 1 : width + 1], axis=1).sum(1)]))
    starts = [np.append(np.flatnonzero(shared <= depth + 1), len(middles)) for depth in range(width)]
    found = []
    for first in range(0, len(middles), SEARCHING):
        word = np.arange(first, min(first + SEARCHING, len(middles)))
        low, high = edges[np.cumsum(new_group)[word] - 1], group_end[word]
        # The band: edits between the current prefix and the word's prefix that is one letter shorter, as long, one longer.
        shorter, equal, longer = np.full(len(word), 2, np.int8), np.zeros(len(word), np.int8), np.ones(len(word), np.int8)
        for depth in range(width + 1):
            ends = length[low] == depth
            difference = length[word] - depth
            edits = np.select([difference == -1, difference == 0, difference == 1], [shorter, equal, longer], 2)
            hit = ends & (edits == 1) & (low > word)
            found.append((word[hit], low[hit]))
            if depth == width:
                break
            low = low + ends
            a, b = np.searchsorted(starts[depth], low), np.searchsorted(starts[depth], high)
            times = b - a
            of = np.repeat(np.arange(len(word)), times)
            at = np.arange(len(of)) - np.repeat(np.cumsum(times) - times, times) + a[of]
            low, high, word = starts[depth][at], starts[depth][at + 1], word[of]
            letter = letters[low, depth + 1]
            nearer = np.minimum(equal[of] + 1, shorter[of] + (letter != letters[word, depth]))
            same = np.minimum(np.minimum(longer[of], nearer) + 1, equal[of] + (letter != letters[word, depth + 1]))
            farther = np.minimum(same + 1, longer[of] + (letter != letters[word, depth + 2]))
            open_ = (np.minimum(np.minimum(nearer, same), farther) < 2) & (high > word + 1)
            low, high, word = low[open_], high[open_], word[open_]
            shorter, equal, longer = (np.minimum(x[open_], 2).astype(np.int8) for x in (nearer, same, farther))
    a, b = (np.concatenate(side) for side in zip(*found, strict=True))
    apart = np.maximum(length[a], length[b]) == size[a]  # two shorter words meet in the groups of their own size
    return a[apart], b[apart]


def _neighbours(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pairs of near words, both ways round, from rows sorted by group; the last group waits for the rows that follow."""
    def pairs(rows: pd.DataFrame) -> pd.DataFrame:
        group = rows.groupby(_GROUP_KEYS, sort=False).ngroup().to_numpy()
        a, b = _one_edit_apart(rows["size"].to_numpy(), group, rows["middle"].tolist())
        words, n = (rows["head"] + rows["middle"] + rows["tail"]).to_numpy(), rows["n"].to_numpy()
        one, other = np.concatenate([a, b]), np.concatenate([b, a])
        return pd.DataFrame({"word": words[one], "near": words[other], "near_n": n[other]})

    waiting: list[pd.DataFrame] = []
    for frame in frames:
        waiting.append(frame)
        if sum(map(len, waiting)) >= TOGETHER:
            rows = pd.concat(waiting, ignore_index=True)
            last = (rows[_GROUP_KEYS] == rows[_GROUP_KEYS].iloc[-1]).all(axis=1).to_numpy()
            if not last.all():
                yield pairs(rows[~last].reset_index(drop=True))
            waiting = [rows[last]]
    if sum(map(len, waiting)):
        yield pairs(pd.concat(waiting, ignore_index=True))


def near_words(words: DataFrame) -> DataFrame:
    """(word, near, near_n) of all words that differ by exactly one inserted, deleted or replaced code point; pairs may repeat."""
    grouped = _groups(words).repartition(*_GROUP_KEYS).sortWithinPartitions(*_GROUP_KEYS, "middle")
    return grouped.mapInPandas(_neighbours, "word string, near string, near_n long")


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root): where following the forms ends. Each round doubles the steps taken, and a form is at least twice as frequent as its word."""
    ends = saved(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        onward = ends.select(F.col("word").alias("root"), F.col("root").alias("further"))
        following = saved(ends.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "roots")
        discard(ends)
        ends = following.select("word", "root")
        if following.where("moved").isEmpty():
            return ends


def variants(docs: DataFrame, min_length: int = 5, min_count: int = 3, ratio: int = 2) -> DataFrame:
    """Every frequent word of ``text`` with its form, the root that forms lead to, and its number of near words.

    Returns word, form, root, n, n_near, form_n. The form is the most frequent word one edit away, the first in code-point
    order of equals, if it is at least ``ratio`` (above 1) times as frequent as the word; otherwise form and form_n are
    null and the root is the word itself. Null and empty texts hold no words, repeated rows count each time, other columns
    are not read, and an empty table gives no rows. A text of any length is read in stretches that end between words.
    """
    words = saved(count_words(docs, min_length, min_count), "words")
    around = near_words(words).groupBy("word").agg(F.collect_set(F.struct((-F.col("near_n")).alias("rank"), F.col("near").alias("form"))).alias("near"))
    best = F.array_min("near")
    forms = saved(words.join(around, "word", "left").select(
        "word", "n", F.coalesce(F.size("near"), F.lit(0)).cast("long").alias("n_near"),
        F.when(-best["rank"] >= ratio * F.col("n"), F.struct(best["form"].alias("form"), (-best["rank"]).alias("form_n"))).alias("best")), "forms")
    discard(words, around)
    forms = forms.select("word", "n", "n_near", "best.form", "best.form_n")
    roots = _roots(forms.where("form IS NOT NULL"))
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
