"""All stages of the corpus pipeline on a small folder of tables, made up for the test."""

import random

import corpus_pipeline


def test_clean_documents_reach_the_sequences_without_copies_benchmark_text_or_addresses(spark, tmp_path):
    rng = random.Random(5)
    prose = [" ".join(f"w{rng.randint(0, 900)}" for _ in range(90)) for _ in range(30)]
    texts = [*prose, prose[3], None, "", prose[7] + " write to ann@example.org or call", prose[8] + " " + " ".join(f"item{i}" for i in range(15)) + " end"]
    docs = spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([("q", " ".join(f"item{i}" for i in range(15)))], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    kept, seen = docs, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == docs.columns
        seen[name] = {r.doc_id: r.text for r in kept.collect()}
    assert set(seen["quality classifier"]) == set(range(len(texts)))  # nothing is known to be bad
    assert set(range(30)) - set(seen["near duplicates"]) == set() and 30 not in seen["near duplicates"]
    assert "item7" not in " ".join(t or "" for t in seen["benchmark decontamination"].values())
    assert "ann@example.org" not in " ".join(t or "" for t in seen["personal data"].values())
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in packed} == set(seen["personal data"]) and len({r.sequence_id for r in packed}) <= -(-sum(r.length for r in packed) // 1024) + 1
