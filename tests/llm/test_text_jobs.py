"""Each text operator against a brute-force version, an exact round trip or held-out labels, odd rows included.

All texts here are made up for the tests.
"""

from __future__ import annotations

import collections
import hashlib
import math
import os
import random
import zlib

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from clinrisk.llm import (byte_bpe, fingerprints, jobs, language_model, line_templates, near_duplicates, packing, quality,
                          repeats, top_k, toxicity)
from clinrisk.llm.labelled import crc_remainder
from clinrisk.llm.rows import discard, saved

SYLLABLES = "an be co da el fi go hu in jo ka lu mo ne or pa qui ro sa tu".split()
SCHEMA = "doc_id long, text string, lang string, key string, range int, chunk string"


def words(seed: int, n: int) -> str:
    r = random.Random(seed)
    return " ".join("".join(r.choices(SYLLABLES, k=r.randint(1, 4))) for _ in range(n))


BASE = words(1, 150)
TEXTS = [None, "", "", "short", "a  b\n\n c \t é ß 12345 it's!! ", "x" * 700, BASE, BASE, BASE.replace(BASE.split()[70], "changed", 1),
         BASE[:500] + words(2, 80), words(3, 4000), words(4, 90) + "\n" + BASE[300:620], "\0 nul  and\x1c odd", "日本語 " * 120]


@pytest.fixture(scope="module")
def docs(spark):
    """Nulls, empty and long texts, copies, a repeated row, a repeated and a null id, and columns with names that steps use inside."""
    rows = [(i, t, None, "k", 1, "c") for i, t in enumerate(TEXTS)] + [(6, BASE, None, "k", 1, "c"), (None, "no id here", None, None, None, None), (3, "same id, other text", None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def rows(docs):
    return [(r["doc_id"], r["text"] or "") for r in docs.collect()]


@pytest.fixture(scope="module")
def encoding():
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}), ranks


def sha(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def test_byte_bpe_equals_the_reference_encoder_and_round_trips(docs, rows, encoding):
    known, ranks = encoding
    found = byte_bpe.encode_documents(docs, ranks).collect()
    ids = [(i, known.encode_ordinary(t), t) for i, t in rows]
    expected = [(i, len(x), sha(" ".join(map(str, x)).encode()), sha(t.encode())) for i, x, t in ids]
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)
    assert byte_bpe.encode_documents(docs.limit(0), ranks).count() == 0


def test_prefix_tokens_append_and_replace_exactly(encoding):
    known, ranks = encoding
    vocabulary = byte_bpe.Vocabulary(ranks)
    own = byte_bpe.PrefixTokens(vocabulary, b"understan")
    own.append(b"dable")
    assert own.ids() == known.encode_ordinary("understandable")
    own.replace(5, 10, b"ground")
    assert own.ids() == known.encode_ordinary("undergroundable")


def test_packing_places_every_token_once(docs, rows, encoding):
    known, _ = encoding
    pieces = [r.asDict() for r in packing.pack(docs, jobs.read_tokenizer(), capacity=256).collect()]
    ids = collections.Counter()
    for doc_id, text in rows:
        own = known.encode_ordinary(text) + [2]
        edges = [0, *range((len(own) - 1) % 256 + 1, len(own) + 1, 256)]
        ids.update((doc_id, i, a, b - a, zlib.crc32(np.array(own[a:b], "<u4").tobytes())) for i, (a, b) in enumerate(zip(edges, edges[1:])))
    assert collections.Counter(tuple(p[c] for c in ("doc_id", "piece", "start", "length", "ids_crc32")) for p in pieces) == ids
    bins = collections.defaultdict(list)
    for p in pieces:
        bins[p["sequence_id"]].append((p["offset"], p["length"]))
    for places in bins.values():
        ends = np.cumsum([n for _, n in sorted(places)])
        assert [at for at, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 256
    assert packing.pack(docs.limit(0), jobs.read_tokenizer()).count() == 0


def test_best_two_fit_fills_sequences():
    """Nearly full with lengths as documents have them; never worse than best fit in falling order if most are long."""
    random_lengths = np.random.default_rng(0)
    short = np.minimum(random_lengths.geometric(1 / 300, 3000), 1023)
    sequence, _ = packing.best_two_fit(short, 1024)
    assert np.bincount(sequence, short).max() <= 1024 and sequence.max() + 1 <= 1.01 * short.sum() / 1024 + 1
    long = random_lengths.integers(1, 1024, 3000)
    gaps: list[int] = []
    for length in sorted(long.tolist(), reverse=True):
        at = min((i for i, gap in enumerate(gaps) if gap >= length), key=gaps.__getitem__, default=None)
        if at is None:
            gaps.append(1024 - length)
        else:
            gaps[at] -= length
    sequence, _ = packing.best_two_fit(long, 1024)
    assert np.bincount(sequence, long).max() <= 1024 and sequence.max() + 1 <= len(gaps)


@pytest.mark.parametrize("crowded", [4096, 1])
def test_repeated_passages_equal_brute_force(docs, rows, monkeypatch, crowded):
    monkeypatch.setattr(repeats, "STRETCHES", crowded)
    found = repeats.remove_recurring_passages(docs)
    assert found.columns[:6] == docs.columns
    data = [(i, t.encode()) for i, t in rows]
    seen = collections.Counter(b[i : i + 200] for _, b in data for i in range(len(b) - 199))
    expected = []
    for doc_id, b in data:
        gone = np.zeros(len(b), bool)
        for i in range(len(b) - 199):
            if seen[b[i : i + 200]] > 1:
                gone[i : i + 200] = True
        runs = int((np.diff(np.concatenate([[0], gone.astype(int)])) == 1).sum())
        expected.append((doc_id, len(b), int(gone.sum()), runs, sha(np.frombuffer(b, "uint8")[~gone].tobytes())))
    got = found.select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256").collect()
    assert sorted(map(tuple, got), key=str) == sorted(expected, key=str)
    assert repeats.remove_recurring_passages(docs.limit(0)).count() == 0


@pytest.mark.parametrize("block", [256, 2])
def test_similar_documents_equal_brute_force(docs, rows, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    found = near_duplicates.similar_documents(docs).collect()
    def grams(text):
        w = text.lower().split()
        return frozenset(tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))) if w else frozenset()
    sets = {grams(t) for _, t in rows}
    links = {s: sum(bool(s) and s != o and len(s & o) >= 0.8 * len(s | o) for o in sets) for s in sets}
    assert sorted((str(i), links[grams(t)]) for i, t in rows) == sorted((str(r["doc_id"]), r["n_links"]) for r in found)
    assert {r["class_id"] for r in found if r["doc_id"] in (6, 7, 8)} == {6}
    assert near_duplicates.one_of_each(docs).count() == len({(r["class_id"], r["class_id"] is None) for r in found}) + 1  # two texts have id 3
    assert near_duplicates.similar_documents(docs.limit(0)).count() == 0


def test_boilerplate_lines_go_and_copies_stay(spark, docs):
    notice = "Page {} of the archive was printed for members only"
    rows = [(i, f"{words(10 + i, 30)}\n{notice.format(i)}\n{words(50 + i, 30)}") for i in range(8)]
    copied = [(100 + i, "\n".join(words(90 + j, 20) for j in range(5))) for i in range(6)]
    found = {r["doc_id"]: r for r in line_templates.drop_recurring_lines(spark.createDataFrame(rows + copied, "doc_id long, text string")).collect()}
    assert all(found[i]["text"] == "\n".join(t.split("\n")[::2]) and found[i]["n_dropped"] == 1 for i, t in rows)
    assert all(found[i]["text"] == t for i, t in copied)
    odd = line_templates.drop_recurring_lines(docs)
    assert odd.count() == docs.count() and odd.columns == [*docs.columns, "n_lines", "n_dropped"]
    assert line_templates.drop_recurring_lines(docs.limit(0)).count() == 0


def test_boilerplate_goes_however_many_near_copies_hold_it(spark):
    notice, body = "This archive was printed for members of the old society only", [words(200 + i, 20) for i in range(5)]
    apart = [(i, f"{words(300 + i, 30)}\n{notice}\n{words(400 + i, 30)}") for i in range(4)]
    copied = [(100 + i, "\n".join([*body, notice]).replace(body[i % 5].split()[9], words(500 + i, 1), 1)) for i in range(60)]
    found = {r["doc_id"]: r for r in line_templates.drop_recurring_lines(spark.createDataFrame(apart + copied, "doc_id long, text string")).collect()}
    assert all(found[i]["text"] == "\n".join(line for line in t.split("\n") if line != notice) for i, t in apart + copied)


@pytest.mark.parametrize("shared, own", [(10, 5), (1, 1), (1, 3)])
def test_unrelated_documents_lose_a_shared_block(spark, shared, own):
    block = "\n".join(words(600 + i, 10) for i in range(shared))
    texts = {i: "\n\n".join(words(700 + 10 * i + j, 10) for j in range(own)) for i in range(40)}
    docs = spark.createDataFrame([(i, f"{block}\n\n{t}") for i, t in texts.items()], "doc_id long, text string")
    assert {r["doc_id"]: r["text"] for r in line_templates.drop_recurring_lines(docs).collect()} == {i: f"\n{t}" for i, t in texts.items()}


def test_short_lines_go_with_one_field_or_in_many_documents(spark):
    texts = [[words(2000 + i, 30), f"Posted by {words(3000 + i, 1)} in News", words(4000 + i, 30), "Read more", *["Of course."] * (i < 5)] for i in range(30)]
    docs = spark.createDataFrame([(i, "\n".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {r["doc_id"]: r["text"].split("\n") for r in line_templates.drop_recurring_lines(docs).collect()}
    assert found == {i: [t[0], t[2], *t[4:]] for i, t in enumerate(texts)}


@pytest.mark.parametrize("chunk_words", [500_000, 300])
def test_backoff_scores_equal_a_direct_count(spark, docs, rows, monkeypatch, chunk_words):
    """Also with ids far apart, and with one id on a third of all rows."""
    monkeypatch.setattr(language_model, "CHUNK_WORDS", chunk_words)
    more = [(10**15 * i if i % 2 else 77, words(5000 + i % 9, 40)) for i in range(20)]
    docs, rows = docs.select("doc_id", "text").union(spark.createDataFrame(more, "doc_id long, text string")), rows + more

    def grams(x, n):
        return collections.Counter(tuple(x[i : i + n]) for i in range(len(x) - n + 1))
    texts = [(i, t.lower().split()) for i, t in rows]
    counts = {n: sum((grams(x, n) for _, x in texts), collections.Counter()) for n in (1, 2, 3)}
    total, expected = sum(counts[1].values()), []
    for doc_id, x in texts:
        own = {n: grams(x, n) for n in counts}
        def elsewhere(gram):
            return counts[len(gram)][gram] - own[len(gram)][gram]
        def share(gram):
            if len(gram) == 1:
                return max(0.5, elsewhere(gram)) / max(1, total - len(x))
            return elsewhere(gram) / elsewhere(gram[:-1]) if elsewhere(gram) else 0.4 * share(gram[1:])
        score = sum(math.log10(share(tuple(x[max(0, i - 2) : i + 1]))) for i in range(len(x)))
        triples = sum(elsewhere(g) > 0 and n for g, n in own[3].items())
        expected.append((str(doc_id), len(x), triples, round(score, 6) + 0.0))
    found = [(str(r["doc_id"]), r["n_words"], r["n_triples_found"], round(r["log10_score"], 6) + 0.0) for r in language_model.score_documents(docs).collect()]
    assert sorted(found) == sorted(expected)
    assert language_model.score_documents(docs.limit(0)).count() == 0


def test_fingerprints_follow_the_next_document(spark, docs):
    plain = docs.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"])
    texts = [r["text"] or "" for r in plain.orderBy(F.desc("doc_id")).collect()]
    found = fingerprints.fingerprint(plain).orderBy(F.desc("doc_id")).collect()
    edited = [a[: len(a) - len(a) // 3] + b[: len(a) // 3] for a, b in zip(texts, texts[1:] + texts[:1])]
    assert [r["edited_sha256"] for r in found] == [sha(e.encode()) for e in edited]
    assert all(r["near_edited"] == 1 for r, t, e in zip(found, texts, edited) if t == e)
    by_id = {r["doc_id"]: r for r in found}
    assert by_id[6]["fingerprint"] == by_id[7]["fingerprint"] and by_id[7]["near_next"] == 1 and by_id[8]["near_next"] > 0.7 > 0.2 > by_id[11]["near_next"]
    assert fingerprints.fingerprint(docs).count() == docs.count()
    assert fingerprints.fingerprint(docs.limit(0)).count() == 0


def test_anchors_are_closed_syncmers_and_show_small_changes():
    text = words(31, 120)
    codes = np.frombuffer(text.encode("utf-32-le"), "<u4").astype("uint64")
    k, s = fingerprints.LENGTH, fingerprints.INNER
    inner = [int(fingerprints._gram_hashes(codes[i : i + s], s)[0]) for i in range(len(text) - s + 1)]
    closed = [i for i in range(len(text) - k + 1) if min(inner[i : i + k - s + 1]) in (inner[i], inner[i + k - s])]
    assert fingerprints.syncmers(codes)[1].tolist() == closed
    long = words(32, 20_000)
    cut = len(long) // 2
    changed = long[:cut] + words(33, 200) + long[cut + len(long) // 100 :]
    own, other = fingerprints.anchors(long), fingerprints.anchors(changed)
    assert len(own) > 10 * len(fingerprints.anchors(text)) and 0.95 < fingerprints.likeness(own, other) < 1
    assert fingerprints.likeness(own, own) == 1 > 0.05 > fingerprints.likeness(own, fingerprints.anchors(words(34, 20_000)))


def test_quality_scores_equal_the_mean_of_all_features():
    """Also for a text longer than what is looked up at once."""
    model = quality.SubwordModel(np.random.default_rng(3).normal(size=(quality.BUCKETS, quality.WIDTH)), np.random.default_rng(4).normal(size=(quality.WIDTH, 2)), np.zeros(2))
    margins = model.bucket_margins()
    for text in (words(41, 12_000) + " so so", "one", "", None):
        w = (text or "").split()
        features = [b for x in w + [quality.REPEATED for a, b in zip(w, w[1:]) if a == b] for b in quality.word_buckets(x)]
        features += [int(quality.pair_buckets(np.array([zlib.crc32(x.encode()) for x in pair], "uint64"))[0]) for pair in zip(w, w[1:])]
        assert quality._WordMargins(margins).of(text) == pytest.approx(margins[features].sum() / max(1, len(features)))


def test_top_k_equals_a_full_scan(spark, monkeypatch):
    monkeypatch.setattr(top_k, "CANDIDATE_BLOCK", 40)
    random_rows = np.random.default_rng(5).normal(0, 0.2, (150, 10)).round(3).tolist()
    data = [(i, v) for i, v in enumerate(random_rows)] + [(150, random_rows[0]), (200, None), (201, [float("nan")] * 10), (202, [None] * 10), (203, [float("inf")] * 10), (None, random_rows[1])]
    vectors = spark.createDataFrame(data, "vec_id long, embedding array<double>")
    found = top_k.top_k(vectors, F.col("vec_id") % 50 == 0)
    whole = {i: np.floor(np.array(v) * 256).astype(int) for i, v in data[:151]}
    expected = [(q, n + 1, i, s) for q in whole if q % 50 == 0
                for n, (s, i) in enumerate(sorted(((int(whole[q] @ v), i) for i, v in whole.items() if i != q), key=lambda x: (-x[0], x[1]))[:5])]
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    assert top_k.top_k(vectors.limit(0), F.lit(True)).count() == 0


def test_classifiers_on_held_out_labels(spark):
    """Toxic texts hold one of a few marked words; poor ones have signs after every word."""
    rows = []
    for i in range(600):
        toxic, poor = i % 5 == 0, i % 4 == 0
        text = words(1000 + i, 60) + (f" {('zorkling', 'blaxter', 'zorkled')[i % 3]} you" if toxic else "")
        rows.append((i, " ".join(w + "$$" for w in text.split()) if poor else text, int(toxic), int(not poor)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int, quality int")
    docs, labels = table.select("doc_id", "text"), table.select("doc_id", "toxic", "quality")
    learn = crc_remainder(F.col("doc_id"), 3) != 1
    scored = table.where(~learn).select("toxic", "quality", toxicity.scorer(spark, toxicity.fit(docs, labels, learn))("text").alias("t"),
                                        quality.scorer(spark, quality.fit(docs, labels, learn))("text").alias("q")).collect()
    assert np.mean([(r["t"] >= 0.5) == r["toxic"] for r in scored]) > 0.95
    assert np.mean([(r["q"] >= 0.5) == r["quality"] for r in scored]) > 0.95
    none = labels.limit(0)
    odd = spark.createDataFrame([(None,), ("",), ("word",)], "text string")
    for module in (toxicity, quality):
        scores = odd.select(module.scorer(spark, module.fit(docs, none, learn))("text").alias("s")).collect()
        assert all(0 <= r["s"] <= 1 for r in scored and scores)


def test_only_own_saved_tables_are_discarded(spark, tmp_path):
    spark.range(5).write.parquet(str(tmp_path / "given"))
    given = spark.read.parquet(str(tmp_path / "given"))
    kept, gone = saved(given, "kept"), saved(given, "gone")
    both = gone.join(given, "id")
    folders = [os.path.dirname(df.inputFiles()[0].removeprefix("file://")) for df in (given, kept, gone)]
    discard(both)
    assert [os.path.exists(folder) for folder in folders] == [True, True, False]
