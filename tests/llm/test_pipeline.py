"""The pipeline's stages on rows with NULLs, repeats, missing ids and columns of their own, and on no rows.
All texts and keys are made up for the tests."""

import random

import pytest

import corpus_pipeline as pipeline

RANDOM = random.Random(3)
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, hits string"
TEXTS = {"en": "the cat and the dog went with their friends to the old house when it was raining",
         "de": "der Hund und die Katze gingen mit ihren Freunden zum alten Haus als es geregnet hat"}


def prose(lang, n=120):
    return " ".join(RANDOM.choices(TEXTS[lang].split(), k=n))


def tables(spark, folder, docs, items=()):
    spark.createDataFrame(docs, COLUMNS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(list(items), "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return spark.read.parquet(f"{folder}/documents.parquet")


def row(doc_id, text, lang=None):
    return (doc_id, text, lang, None, len(text or ""), "own")


def by_id(df):
    return sorted((r["doc_id"] is not None, r["doc_id"] or 0, r["text"] or "") for r in df.collect())


def test_each_stage(spark, tmp_path):
    texts = [prose(lang) for lang in ("en", "de") for _ in range(20)]
    item = prose("en", 30)
    key = "ghp_R7kQz2LmX9vTb4WnYc8HdJf3Gs6PaE1uKo5i"
    given = [row(n, text, "en" if n < 20 else "de") for n, text in enumerate(texts)]
    odd = [row(50, None), row(51, ""), row(None, texts[3]), row(None, prose("en")), row(52, f"{texts[4]} end"), row(5, texts[5]),
           row(6, prose("de")), row(53, f"{prose('en')} {item} {prose('en')}"), row(54, f"{prose('en')} {key}")]
    docs = tables(spark, tmp_path, given + odd, [("a", item), ("b", None)])
    stages = dict(pipeline.STAGES)

    known = stages["language_id"](spark, docs, str(tmp_path))
    assert known.columns == docs.columns and {r["lang"] for r in known.collect()} == {"en", "de"}
    assert {50, 51}.isdisjoint(r["doc_id"] for r in known.collect()) and known.count() >= len(given)

    one = stages["ngram_join"](spark, docs, str(tmp_path))
    ids = [r["doc_id"] for r in one.collect()]
    assert one.columns == docs.columns and sorted(n for n in ids if n is not None) == [*range(40), 50, 51, 53, 54] and ids.count(None) == 2

    clean = stages["benchmark_decontamination"](spark, docs, str(tmp_path))
    text = {r["doc_id"]: r for r in clean.collect()}
    assert clean.columns == docs.columns and item not in text[53]["text"] and text[53]["n_chars"] == len(text[53]["text"])
    assert clean.count() == docs.count() and text[0]["text"] == texts[0] and text[50]["text"] is None

    masked = stages["secret_scan"](spark, docs, str(tmp_path))
    text = {r["doc_id"]: r["text"] for r in masked.collect()}
    assert masked.columns == docs.columns and text[54].endswith(" [secret]") and text[0] == texts[0] and text[50] is None

    packed = stages["packing"](spark, docs, str(tmp_path)).collect()
    assert {r["doc_id"] for r in packed} == {r["doc_id"] for r in docs.collect()}


@pytest.mark.parametrize("docs", [[], [row(1, None), row(1, None), row(None, "")]])
def test_without_texts(spark, tmp_path, docs):
    tables(spark, tmp_path, docs)
    assert pipeline.run(spark, str(tmp_path)).collect() == []
