"""The corpus pipeline on a small corpus whose result after each stage is known. All texts are made up for the test."""

from __future__ import annotations

import random

from tokenizers import Tokenizer

import corpus_pipeline
from clinrisk.llm.jobs import read_tokenizer

SYLLABLES = "an be co da el fi go hu in jo ka lu mo ne or pa qui ro sa tu".split()


def words(seed: int, n: int) -> str:
    r = random.Random(seed)
    return " ".join("".join(r.choices(SYLLABLES, k=r.randint(1, 4))) for _ in range(n))


NOTICE = "Page {} of the archive was printed for members only"
PASSAGE = words(900, 60)


def corpus() -> dict[int, str | None]:
    """Every fifth of 300 texts holds a marked toxic word; some clean ones share a notice, a passage or nearly all of their text."""
    texts = {i: "\n".join(words(10_000 + 3 * i + j, 30) for j in range(3)) + (" zorkling you" if i % 5 == 0 else "") for i in range(300)}
    for i in range(11, 200, 20):
        texts[i] += "\n" + NOTICE.format(i)
    changed = texts[1].split(" ")
    changed[40] = "changed"
    return texts | {400: " ".join(changed), 410: f"{words(901, 40)} {PASSAGE} {words(902, 40)}", 411: f"{words(903, 40)} {PASSAGE} {words(904, 40)}", 420: None, 421: ""}


def test_each_stage_takes_out_what_it_should(spark, tmp_path, monkeypatch):
    texts = corpus()
    rows = [(i, t, "en", "web", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(i, 1, int(i % 5 == 0)) for i in range(300)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    monkeypatch.setattr(corpus_pipeline, "shared_folder", lambda _: str(tmp_path / "out"))

    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    (folder,) = (tmp_path / "out").iterdir()
    after = {}
    for name, _ in corpus_pipeline.STAGES[:-1]:
        stage = spark.read.parquet(str(folder / name))
        assert stage.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        after[name] = {r["doc_id"]: r["text"] for r in stage.collect()}

    expected = {i: t for i, t in texts.items() if i >= 300 or i % 5}
    assert after["toxicity"] == expected
    expected = {i: t and "\n".join(line for line in t.split("\n") if line != NOTICE.format(i)) for i, t in expected.items()}
    assert {i: t or "" for i, t in after["line_dedup"].items()} == {i: t or "" for i, t in expected.items()}
    kept = after["near_duplicates"]
    assert len({1, 400} & kept.keys()) == 1 and {i for i, t in expected.items() if t} - kept.keys() < {1, 400}
    found = after["repeated_passages"]
    assert found.keys() == kept.keys() and all(PASSAGE[5:-5] not in (t or "") for t in found.values())
    assert all((found[i] or "") == (t or "") for i, t in kept.items() if i not in (410, 411))
    assert all(found[i].startswith(texts[i][:100]) and found[i].endswith(texts[i][-100:]) for i in (410, 411))

    tokenizer = Tokenizer.from_str(read_tokenizer())
    lengths = {i: len(tokenizer.encode(t or "", add_special_tokens=False).ids) + 1 for i, t in found.items()}
    assert {i: sum(r["length"] for r in packed if r["doc_id"] == i) for i in found} == lengths
    assert {r["doc_id"] for r in packed} == found.keys()
