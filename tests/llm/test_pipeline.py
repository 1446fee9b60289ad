"""The stages of the corpus pipeline on a few made-up documents."""

from __future__ import annotations

import sys
from pathlib import Path

from llm.conftest import prose


def test_each_stage_takes_effect(spark, tmp_path):
    sys.path.insert(0, str(Path(__file__).parents[2]))
    import corpus_pipeline

    item, passage = prose(1, 30), prose(2, 60)
    texts = {0: "123 !!!", 1: prose(3, 200), 2: prose(3, 200) + " end", 3: prose(4, 90) + " " + passage,
             4: passage + " " + prose(5, 90), 5: item, 6: prose(6, 5000), 7: None, 8: ""}
    rows = [(k, text, "en", "made up", len(text or "")) for k, text in texts.items()]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path)).cache()
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
        kept.append({row.doc_id: row.text for row in docs.collect()})
    assert [sorted(x) for x in kept] == [[1, 2, 3, 4, 5, 6], [1, 3, 4, 5, 6], [1, 3, 4, 5, 6], [1, 3, 4, 6]]
    assert kept[2][3] == texts[3] and passage not in kept[2][4] and kept[2][4].endswith(prose(5, 90))
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {row.doc_id for row in packed} == {1, 3, 4, 6}
