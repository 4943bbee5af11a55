"""The stages on a small made-up corpus: every decision takes effect, clean documents stay whole."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = random.Random(9)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(2000)]

    def prose(n):
        return "".join(w + rng.choice([" ", " ", " ", " ", " ", " ", ".\n"]) for w in rng.choices(words, k=n)).strip()

    clean = {i: prose(200) for i in range(40)}
    item = " ".join(rng.choices(words, k=25))
    shared = "\n".join(prose(30).replace("\n", " ") for _ in range(4))
    rows = dict(clean)
    rows[50] = " ".join(f"{w}###" for w in rng.choices(words, k=100)) + "\n" + "&&& ***\n" * 20  # boilerplate
    rows[51] = "too short"
    rows[52], rows[53] = f"{prose(60)}\n{shared}\n{prose(60)}", f"{prose(70)}\n{shared}\n{prose(70)}"
    rows[54] = clean[3]  # an exact copy
    one_line = prose(300).replace("\n", " ")
    rows[55], rows[56] = one_line, one_line.replace(one_line.split()[150], "changed", 1)
    rows[57] = f"{prose(80)} {item} {prose(80)}"
    rows[58], rows[59] = None, ""
    path = str(tmp_path_factory.mktemp("corpus"))
    docs = [(i, t, "en", "made up", len(t or ""), 7) for i, t in rows.items()]
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint, kept int"
    spark.createDataFrame(docs, schema).write.parquet(f"{path}/documents.parquet")
    labels = [(i, 1) for i in range(20)] + [(50, 0)]
    spark.createDataFrame(labels, "doc_id bigint, quality bigint").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_each_stage_takes_effect(spark, folder, tmp_path):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, texts, removed = docs.columns, {}, {}
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        before = {r["doc_id"]: r["text"] for r in docs.collect()}
        stage(spark, docs, folder).write.parquet(f"{tmp_path}/{number}")
        docs = spark.read.parquet(f"{tmp_path}/{number}")
        if name == "packing":
            break
        assert docs.columns == columns
        texts = {r["doc_id"]: r["text"] for r in docs.collect()}
        removed[name] = set(before) - set(texts)
        if name == "line dedup":
            assert len(texts[52]) - len(texts[53]) > 100 and texts[52] == before[52]
            assert all(r["n_chars"] == len(r["text"]) for r in docs.collect())
    assert removed == {
        "quality rules": {50, 51, 58, 59}, "line dedup": {54}, "near-duplicates": {56}, "benchmark decontamination": {57}
    }
    originals = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    assert all(texts[i] == originals[i] for i in range(40))
    assert {r["doc_id"] for r in docs.collect()} == set(texts)


def test_run_equals_the_stages_one_by_one(spark, folder):
    packed = corpus_pipeline.run(spark, folder)
    assert {r["doc_id"] for r in packed.collect()} == {*range(40), 52, 53, 55}


def test_empty_corpus(spark, folder, tmp_path):
    for table in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{folder}/{table}.parquet").limit(0).write.parquet(f"{tmp_path}/{table}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
