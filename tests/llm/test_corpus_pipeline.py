"""Stages of the corpus pipeline on made-up rows with odd ids."""

import random

import corpus_pipeline


def test_missing_and_shared_ids_keep_their_texts(spark):
    rng = random.Random(3)
    texts = [" ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(40)) for _ in range(4)]
    rows = [(None, texts[0]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (7, texts[3]), (9, texts[3])]
    docs = spark.createDataFrame([(k, t, "en") for k, t in rows], "doc_id long, text string, lang string")
    labelled = corpus_pipeline.label_languages(spark, docs, "")
    assert sorted(r.text for r in labelled.collect()) == sorted(t for _, t in rows)
    good = corpus_pipeline.keep_good_texts(spark, docs, "")
    assert sorted(r.text for r in good.collect()) == sorted(t for _, t in rows)
    left = corpus_pipeline.keep_one_of_each(spark, docs, "").collect()
    assert {(r.doc_id, r.text) for r in left} == set(rows[:4]) and len(left) == 4
