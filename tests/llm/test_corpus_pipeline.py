"""The stages one after the other: each keeps clean documents, and its decisions hold in the next."""

import random

import corpus_pipeline


def test_pipeline(spark, tmp_path):
    rng = random.Random(2)

    def text():
        return "\n".join(" ".join(f"w{rng.randrange(3000)}" for _ in range(100)) for _ in range(3))

    clean = [text() for _ in range(20)]
    item = " ".join(f"b{i}" for i in range(15))
    changed = "\n".join(" ".join(["x1", "x2", *line.split()[2:]]) for line in clean[0].split("\n"))
    texts = [*clean, "too short", clean[1], changed, f"{text()} {item}", None]
    rows = [(i, t, "en", "s", len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(0, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))
    assert {r["doc_id"] for r in packed.collect()} == set(range(20))
    kept = {name: {r["doc_id"] for r in spark.read.parquet(str(tmp_path / "out" / name)).select("doc_id").collect()}
            for name, _ in corpus_pipeline.STAGES}
    everything = set(range(len(texts)))
    assert kept["quality_rules"] == everything - {20, 24}
    assert kept["line_dedup"] == everything - {20, 21, 24}
    assert kept["near_dedup"] == everything - {20, 21, 22, 24}
