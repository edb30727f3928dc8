"""The whole corpus pipeline on a small table with odd rows."""

from __future__ import annotations

import corpus_pipeline
from tests.llm.test_corpus import SCHEMA, prose


def test_pipeline_keeps_clean_documents_once(spark, tmp_path):
    """Null and empty texts, copies and texts with a benchmark item go; all others are packed whole."""
    texts = [prose(lang, 90) for lang in ("en", "fr") * 15]
    item = prose("en", 60)
    texts += [None, "", texts[0], texts[1], f"{prose('en', 30)} {item} {prose('en', 30)}"]
    rows = [(i, t, "en" if i % 2 == 0 else "fr", None, None if t is None else len(t), 0.5, 1, "u") for i, t in enumerate(texts)]
    spark.createDataFrame([*rows, rows[5]], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item), (2, None), (3, "")], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    whole = [r.doc_id for r in packed if r.piece == 0]
    assert len(whole) == len(set(whole)) == 30
    assert set(range(2, 30)) <= set(whole) and len({0, 32} & set(whole)) == len({1, 33} & set(whole)) == 1
    assert all(r.offset + r.length <= 1024 for r in packed)
