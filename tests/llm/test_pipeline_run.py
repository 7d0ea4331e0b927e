"""The corpus pipeline as a whole, over small made-up documents."""

import os
import random
import tempfile
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from corpus_pipeline import STAGES, drop_toxic, mix, run


def test_pipeline_packs_clean_documents_once(spark):
    # Made-up words stand for insults and for plain speech.
    draw = random.Random(4)
    plain, insults = [f"w{i}" for i in range(400)], [f"bad{i}" for i in range(6)]
    rows = []
    for i in range(600):
        text = draw.choices(plain, k=draw.randrange(40, 90)) + (draw.sample(insults, 3) if i % 4 == 0 else [])
        rows.append((i, " ".join(text), "en", "a" if i % 3 else "b"))
    original = next(r for r in rows if r[0] == 303)
    rows += [(1000 + i, original[1], "en", "a") for i in range(5)] + [(2000, original[1].upper(), "en", "a")]
    folder = tempfile.mkdtemp(prefix="marketlake-pipeline-")
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(600)], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")

    clean = drop_toxic(spark, docs, folder)
    assert clean.columns == mix(spark, docs, folder).columns == docs.columns
    kept = {r.doc_id for r in clean.select("doc_id").collect()}
    assert len([i for i in kept if i < 600 and i % 4 == 0]) <= 5 and len(kept) >= 440

    pieces = run(spark, folder).toPandas()
    found = set(pieces.doc_id)
    assert found <= kept
    assert not found & set(range(1000, 2001))
    # Source b has twice the weight of a and fewer words, so the mix takes all its documents.
    assert {i for i in kept if i < 600 and i % 3 == 0} <= found
    filled = pieces.groupby("sequence_id").length.sum().sort_index()
    assert (filled.iloc[:-1] == 4096).all()

    # Every reading of a document is its text, or the beginning of it where the mix stops.
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    width = len(pieces.ids.iloc[0]) // pieces.length.iloc[0]
    whole = defaultdict(list)
    for r in pieces[pieces.length == pieces.doc_tokens].itertuples():
        whole[r.doc_id].append(np.frombuffer(r.ids, f"<u{width}").tolist())
    texts = {r[0]: tokenizer.encode(r[1], add_special_tokens=False).ids for r in rows}
    assert len(whole) > 100
    assert all(ids[-1] == 2 and texts[i][: len(ids) - 1] == ids[:-1] for i, readings in whole.items() for ids in readings)
    assert [name for name, _ in STAGES] == ["toxicity", "exact copies", "near-duplicates", "source mix", "packing"]
