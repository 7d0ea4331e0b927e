"""The stages of the corpus pipeline, over small made-up documents."""

from collections import Counter

import pytest

from corpus_pipeline import drop_exact_copies, drop_near_duplicates


@pytest.mark.parametrize("stage", [drop_exact_copies, drop_near_duplicates])
def test_one_document_of_each_group_stays(spark, stage):
    texts = [" ".join(f"{name}{i}" for i in range(50)) for name in ("red", "green", "blue", "grey")]
    rows = [(1, texts[0]), (1, texts[0]), (2, texts[0]), (None, texts[1]), (None, texts[1]), (3, texts[2]), (3, texts[3]), (3, texts[3]), (None, texts[3])]
    found = stage(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert found.columns == ["doc_id", "text"]
    assert Counter(map(tuple, found.collect())) == Counter([(1, texts[0]), (None, texts[1]), (3, texts[2]), (3, texts[3])])
