"""Lexical search and spelling variants against brute force."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from marketlake.llm import lexical_search
from marketlake.llm.lexical_search import search
from marketlake.llm.spelling import spelling_variants

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
ODD_TEXTS = [None, "", " \t\n", "...", "É é E e", "a" * 5000, "foo_bar-BAZ 12,5 ß東京"]


def terms(text: str | None) -> list[str]:
    return [t.encode().lower().decode() for t in TERM.findall(text or "")]


def scores_in_plain_python(docs: list[tuple], query: str | None) -> list[tuple]:
    counted = [(doc, terms(text)) for doc, text in docs]
    counted = [(doc, len(ts), Counter(ts)) for doc, ts in counted if ts]
    n_docs, total = len(counted), sum(n for _, n, _ in counted)
    found = []
    for doc, n, held in counted:
        m, score = 100 - 90 + (90 * n * n_docs) // total, 0
        for term in set(terms(query)):
            df = sum(term in h for _, _, h in counted)
            if held[term]:
                score += math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) * (10**9 * held[term] // (1000 * held[term] + 8 * m))
        if score:
            found.append((-score, doc is None, doc or 0))
    return [(i + 1, None if null else doc, -score) for i, (score, null, doc) in enumerate(sorted(found)[:10])]


def test_search_equals_scoring_every_document(spark, monkeypatch):
    draw = random.Random(3)
    words = [f"w{i}" for i in range(60)]
    texts = [" ".join(draw.choices(words, [1 / (i + 1) for i in range(60)], k=draw.randrange(1, 60))) for _ in range(300)]
    docs = [*enumerate(ODD_TEXTS + texts + texts[:40]), (None, texts[0]), (3, texts[1])]
    queries = [*enumerate(draw.choices(texts, k=12) + ODD_TEXTS + ["W1 w59 w58 nowhere"]), (None, "w7"), (0, "w59")]
    expected = {}
    for item in dict.fromkeys(q for q, _ in queries):
        asked = " ".join(t or "" for q, t in queries if q == item)
        expected |= {(item, rank): (doc, score) for rank, doc, score in scores_in_plain_python(docs, asked)}
    monkeypatch.setattr(lexical_search, "SEGMENT_POSTINGS", 500)
    monkeypatch.setattr(lexical_search, "STRIDE", 16)
    draw.shuffle(docs)
    table = spark.createDataFrame([(d, t, "x", 0) for d, t in docs], "doc_id long, text string, score string, rank int")
    asked = spark.createDataFrame(queries, "item_id long, text string")
    found = search(table.repartition(3), asked).collect()
    assert {(r.item_id, r["rank"]): (r.doc_id, r.score) for r in found} == expected and len(found) == len(expected)


def test_search_in_several_passes_and_in_empty_tables(spark, monkeypatch):
    docs = spark.createDataFrame([("a", "one two"), ("b", "two")], "doc_id string, text string")
    queries = spark.createDataFrame([(i, t) for i, t in enumerate(["one", "two", "two one", "three"])], "item_id int, text string")
    whole = sorted(map(tuple, search(docs, queries, 1).collect()))
    assert [r[:3] for r in whole] == [(0, 1, "a"), (1, 1, "b"), (2, 1, "a")]
    monkeypatch.setattr(lexical_search, "QUERY_BYTES", 6)
    assert sorted(map(tuple, search(docs, queries, 1).collect())) == whole
    assert search(docs.limit(0), queries).count() == search(docs, queries.limit(0)).count() == 0


def near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_variants_equal_comparing_all_words(spark):
    draw = random.Random(4)
    words = {"".join(draw.choices("aabé", k=draw.randrange(3, 7))) for _ in range(300)} | {"aaaa", "aaaaa", "aaaaaa", "ébéb"}
    counts = {w: draw.choice([1, 2, 3, 3, 10, 60, 400]) for w in sorted(words)}
    occurrences = [w.replace("b", "B") if draw.random() < 0.5 else w for w, n in counts.items() for _ in range(n)]
    draw.shuffle(occurrences)
    texts = ["; ".join(occurrences[i::7]) for i in range(7)] + [None, "", "É" * 4 + "1"]
    counts = {w: n for w, n in (counts | {"ÉÉÉÉ": 1}).items() if n >= 2 and len(w) >= 3}
    expected = {}
    for word, n in counts.items():
        others = [(-counts[w], w) for w in counts if near(word, w)]
        most = min(others, default=(0, None))
        leads = -most[0] >= 5 * n and bool(others)
        expected[word] = (most[1] if leads else None, n, len(others), -most[0] if leads else None)
    found = spelling_variants(spark.createDataFrame([(t,) for t in texts], "text string"), "text", 3, 2, 5).collect()
    assert {r.word: (r.form, r.n, r.n_near, r.form_n) for r in found} == expected and len(found) == len(expected)
    for r in found:
        root = r.word
        while expected[root][0]:
            root = expected[root][0]
        assert r.root == root
    assert any(r.form and r.root != r.form for r in found)
    assert spelling_variants(spark.createDataFrame([(None,)], "text string")).count() == 0
