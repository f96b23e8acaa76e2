"""The pipeline keeps clean documents and drops toxic ones and copies, on made-up texts."""

import random

import corpus_pipeline


def test_clean_documents_survive_and_copies_go(spark, tmp_path):
    rng = random.Random(3)
    text = lambda: " ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(60)) + "."
    clean = [(i, text()) for i in range(300)]
    copies = [(1000 + i, t.replace(" ", "\n ", 3)) for i, t in clean[:50]]
    toxic = [(2000 + i, text() + " You are an awful fool.") for i in range(150)]
    rows = [(i, t, "en", "web", len(t)) for i, t in clean + copies + toxic]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, 1, int(i >= 2000)) for i, *_ in rows]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, str(tmp_path))
    assert sorted(r.doc_id for r in docs.collect()) == list(range(300))
    # Mixing draws how often each document occurs, once on average.
    mixed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in mixed} <= set(range(300)) and 230 < len(mixed) < 370
    assert all(len(r.piece_ids) > 60 for r in mixed)
