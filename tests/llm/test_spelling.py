"""Spelling variants against a comparison of all pairs of words, with crowded groups and odd texts made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from clinrisk.llm import spelling


def near(a: str, b: str) -> bool:
    """Exactly one inserted, deleted or replaced code point."""
    a, b = sorted((a, b), key=len)
    start = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and len(b) - len(a) <= 1 and a[start + (len(a) == len(b)) :] == b[start + 1 :]


def texts() -> list[str | None]:
    r = random.Random(3)
    stems = ["".join(r.choices("abcé", k=r.randint(4, 9))) for _ in range(60)]
    words = [stem[:at] + r.choice(["", "a", "ß", "ÿ", stem[at : at + 1]]) + stem[at + r.randint(0, 1) :] for stem in stems for at in range(len(stem)) for _ in range(2)]
    words += [f"{'ab' * 30}{x}{'cd' * 40}" for x in ("", "a", "e")] + ["aaaaa", "aaaaaa", "aaaaaaa"]
    odd = [None, "", "ÀBCDE àbcde Àbcde", "one,two;abcab-abcab_abcab 123", "日本語 abcab\0abcab", "x" * 3000]
    return [*odd, *(" ".join(r.choices(words, k=40)).title() for _ in range(150)), " ".join(words * 3)]


@pytest.mark.parametrize("group, stretch, searching", [(4096, 1 << 20, 10_000), (3, 64, 7)])
def test_variants_equal_a_comparison_of_all_pairs(spark, monkeypatch, group, stretch, searching):
    for name, value in (("GROUP", group), ("STRETCH", stretch), ("SEARCHING", searching), ("TOGETHER", 5 * searching)):
        monkeypatch.setattr(spelling, name, value)
    docs = spark.createDataFrame([(t, "w", 1) for t in texts()], "text string, word string, n int")
    n = Counter(w.translate({c: c + 32 for c in range(65, 91)}) for t in texts() for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    n = {w: count for w, count in n.items() if len(w) >= 5 and count >= 3}
    around = {w: [o for o in n if near(w, o)] for w in n}
    best = {w: min(own, key=lambda o: (-n[o], o), default=None) for w, own in around.items()}
    form = {w: b if b and n[b] >= 2 * n[w] else None for w, b in best.items()}

    def root(word: str) -> str:
        return root(form[word]) if form[word] else word

    found = spelling.variants(docs).collect()
    assert len(n) > 300 and sum(f is not None for f in form.values()) > 30
    assert sorted(map(tuple, found)) == sorted((w, form[w], root(w), n[w], len(around[w]), n[form[w]] if form[w] else None) for w in n)


def test_no_words(spark):
    assert spelling.variants(spark.createDataFrame([(None,), ("",), ("a b",)], "text string")).count() == 0
    assert spelling.variants(spark.createDataFrame([], "text string")).count() == 0
