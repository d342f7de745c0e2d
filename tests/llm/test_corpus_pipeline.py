"""The corpus pipeline from documents to packed sequences, on small made-up documents."""

from __future__ import annotations

import random

import corpus_pipeline


def test_all_stages_apply_and_keep_odd_rows_whole(spark, tmp_path):
    chosen = random.Random(5)
    words = "the of and river stone letter garden winter music paper market open under".split()

    def prose() -> str:
        sentences = (" ".join(chosen.choices(words, k=12)).capitalize() for _ in range(12))
        return ". ".join(sentences) + "."

    rows, labels = [], []
    for i in range(0, 120, 2):
        rows += [(i, prose(), "en"), (i + 1, "$$$ 99 ### " * chosen.randint(5, 60), "en")]
        labels += [(i, 1), (i + 1, 0)]
    # The credential is made up for this test.
    rows += [(200, rows[0][1], None), (201, rows[2][1] + ' password="made-up-value"', "en")]
    rows += [(202, None, "en"), (203, "", None), rows[4]]
    # Extra columns whose names the stages might use themselves.
    columns = "doc_id long, text string, lang string, source string, n_chars long, score double, id string"
    table = [(i, text, lang, None, len(text or ""), 7.0, "own") for i, text, lang in rows]
    spark.createDataFrame(table, columns).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")

    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, str(tmp_path))
        assert kept.columns == docs.columns
        docs = kept
    left = {r["doc_id"]: r for r in docs.collect()}
    assert set(left) == set(range(0, 120, 2))
    assert {(r["score"], r["id"]) for r in left.values()} == {(7.0, "own")}
    assert all(r["n_chars"] == len(r["text"]) for r in left.values())

    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r["doc_id"] for r in packed} == set(left)
    filled: dict[int, int] = {}
    for piece in sorted(packed, key=lambda r: (r["sequence_id"], r["offset"])):
        assert piece["offset"] == filled.get(piece["sequence_id"], 0)
        filled[piece["sequence_id"]] = piece["offset"] + piece["length"]
    assert max(filled.values()) <= 1024


def test_texts_in_an_unknown_script_are_dropped(spark):
    rows = [(1, "the river and the stone", "en"), (2, "el río y la piedra", "es"), (3, "მდინარე და ქვა", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert {r["doc_id"] for r in kept.collect()} == {1, 2}
