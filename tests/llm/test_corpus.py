"""Filtering, mixing and packing operators, over small made-up rows."""

import os
import random
import re
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from marketlake.llm.packing import pack_documents, wide_ids
from marketlake.llm.personal_data import ALWAYS, find_personal_data
from marketlake.llm.source_mixing import mixed_documents, plan_mix
from marketlake.llm.toxicity import copies_for, labelled_words, mark_toxic, train_toxicity
from marketlake.llm.url_filter import judge_urls

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
DOCS = "doc_id long, text string, source string, size string"


def passes_luhn(digits):
    doubled = (int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits)))
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def plain_spans(text):
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    checks = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and passes_luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15),
    }
    return [(k, *m.span()) for k, (p, check) in checks.items() for m in re.finditer(p, text or "") if check(m)]


def test_personal_data_matches_the_plain_patterns(spark):
    # All addresses and numbers are made up; the card and bank numbers are public test values.
    texts = [
        None,
        "",
        "a@b.com_x@y.org é𝒜 z@q.de. x@y@z.com a@b c@d.e.f..g",
        "1.2.3.4.5.6.7.8 999.1.1.1 0001.2.3.4 1.2.3",
        "+1 (222) 333-4444 +1 2 4111 1111 1111 1111 4111111111111111x 4111 1111 1111 1112 +12345678901234567",
        "9" * 20000 + " @" * 300 + "a" * 30000 + "1." * 9000,
        "é 10.0.0.1 a@b.de +12 345 678 90\n" * 3000,
    ]
    rng = random.Random(5)
    texts += ["".join(rng.choices("a@.+1 4-", k=300)) for _ in range(60)]
    rows = find_personal_data(spark.createDataFrame([(t, "x") for t in texts], "text string, spans string")).collect()
    for row in rows:
        assert [(s.kind, s.start, s.end) for s in row.spans if s.kind in ALWAYS] == plain_spans(row.text)


def test_context_and_checksums_decide_on_further_kinds(spark):
    texts = ["IBAN DE89 3704 0044 0532 0130 00.", "IBAN DE88 3704 0044 0532 0130 00.", "SSN 123-45-6789", "part 123-45-6789"]
    rows = find_personal_data(spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, text string")).collect()
    assert {r.id: [(s.kind, s.start, s.end) for s in r.spans] for r in rows} == {0: [("iban", 5, 32)], 1: [], 2: [("ssn", 4, 15)], 3: []}


def test_context_is_found_wherever_a_long_text_is_cut(spark):
    # Made-up numbers, with the telling word just before or after them, or 41 characters away.
    texts = []
    for n in [0, *range(970, 1030, 7), 2040]:
        pad = "𝒜" * n + " "
        texts += [(f"{pad}ssn 123-45-6789", 1), (f"{pad}123-45-6789 ssn", 1), (f"{pad}ssn{' ' * 41}123-45-6789{' ' * 41}ssn", 0)]
    texts.append((" ".join(f"ssn {i:03}-45-6789 10.0.0.{i}" for i in range(100, 250)), 300))
    rows = find_personal_data(spark.createDataFrame(texts, "text string, n int")).collect()
    assert [len([s for s in r.spans if s.kind in ("ssn", "ip")]) for r in rows] == [n for _, n in texts]
    assert all(r.text[s.start : s.end].count("-") == 2 for r in rows for s in r.spans if s.kind == "ssn")


def test_bank_numbers_end_at_their_country_length(spark):
    # Public example numbers of banks, in made-up sentences.
    texts = {
        "DE89 3704 0044 0532 0130 00 Please pay": (0, 27),
        "DE89370400440532013000 BIC COBADEFF": (0, 22),
        "IBAN GB82 WEST 1234 5698 7654 32 2024": (5, 32),
        "to NO93 8601 1117 947 A": (3, 21),
        "MT84 MALT 0110 0001 2345 MTLC AST0 01S Malta": (0, 38),
        "DE89 3704 0044 0532 0130 001": None,
    }
    rows = find_personal_data(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    assert {r.text: next(((s.start, s.end) for s in r.spans if s.kind == "iban"), None) for r in rows} == texts


def test_mix_takes_from_sources_smaller_than_a_slot(spark):
    sizes = {f"s{i:02}": 3 + i % 7 for i in range(60)} | {"large": 5000}
    docs = spark.createDataFrame([(i, "w " * n, s, "x") for i, (s, n) in enumerate(sizes.items())], DOCS)
    plan = plan_mix(docs, slot_bits=4).collect()
    assert all(abs(r.taken - r.target) <= 0.5 and len(r.slots) == -(-r.taken // int(r.size)) for r in plan)
    mixed = defaultdict(int)
    for r in mixed_documents(docs, slot_bits=4).collect():
        mixed[r.source] += len(r.text.split())
    assert mixed == {r.source: r.taken for r in plan}


def test_mix_reaches_its_targets(spark):
    rng = random.Random(2)
    sizes = {"a": 6000, "b": 3000, "c": 200, None: 1000}
    rows = []
    for source, words in sizes.items():
        while words > 0:
            n = min(words, rng.randrange(1, 90))
            rows.append((len(rows), "w\n" * n, source, "x"))
            words -= n
    rows += [(len(rows), None, "a", "x"), (0, rows[0][1], "a", "x")]
    sizes["a"] += len(rows[0][1].split())
    docs = spark.createDataFrame(rows, DOCS)
    plan = plan_mix(docs).collect()
    total = sum(sizes.values())
    # c and the null source fill up at 3 times their sizes; a and b share the rest by 1 and 2.
    rest = total - 600
    level = rest / 4
    capped = level > 3000
    expected = {"a": (rest - 3000) / 3 if capped else level, "b": (rest - 3000) * 2 / 3 if capped else 2 * level, "c": 600, None: 3000 if capped else level}
    taken = defaultdict(int)
    for r in plan:
        taken[r.source] += r.taken
        assert abs(r.target - expected[r.source]) < 1e-6 * total and r.taken <= 3 * int(r.size)
    assert all(abs(taken[s] - expected[s]) <= 2 for s in sizes)
    mixed = mixed_documents(docs)
    assert mixed.columns == ["doc_id", "text", "source"]
    assert sum(len((r.text or "").split()) for r in mixed.collect()) == sum(taken.values())


def test_packing_round_trip(spark):
    texts = [None, "", "Don't É İstanbul 12ab x² <|endoftext|>b 中文字 ΑΣ a\x1cb", "word " * 9000] + [f"text {i} " * (i % 70) for i in range(300)]
    rows = [(i, t, f"s{i % 3}" if i % 7 else None, "x") for i, t in enumerate(texts)]
    packed = pack_documents(spark.createDataFrame(rows, DOCS), TOKENIZER)
    pieces = packed.withColumn("ids", wide_ids(packed["ids"], TOKENIZER)).toPandas()
    tokenizer = Tokenizer.from_file(TOKENIZER)
    for i, text in enumerate(texts):
        own = pieces[pieces.doc_id == i].sort_values("start")
        ids = np.frombuffer(b"".join(own.ids), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert own.start.tolist() == [0, *own.length.cumsum()[:-1]] and set(own.doc_tokens) == {len(ids)}
    pieces = pieces.sort_values(["sequence_id", "offset"])
    filled = pieces.groupby("sequence_id").length.sum()
    assert (filled.iloc[:-1] == 4096).all() and (pieces.groupby("sequence_id").length.cumsum() - pieces.length == pieces.offset).all()


def test_toxicity_on_held_out_texts(spark):
    # Made-up words stand for insults and for plain speech.
    rng = random.Random(8)
    plain, bad = [f"w{i}" for i in range(400)], [f"bad{i}" for i in range(6)]

    def text(toxic):
        found = rng.choices(plain, k=rng.randrange(20, 80))
        return " ".join(found + (rng.sample(bad, 3) if toxic else []))

    rows = [(text(i % 4 == 0), int(i % 4 == 0), "en") for i in range(900)]
    learn = [(i, *r) for i, r in enumerate(rows[:600] + [(None, None, None), (None, 0, None)])]
    docs = spark.createDataFrame(learn, "doc_id long, text string, toxic int, lang string")
    model = train_toxicity(docs.drop("toxic"), docs.select("doc_id", "toxic"))
    scored = mark_toxic(spark.createDataFrame([(t, y, lang) for t, y, lang in rows[600:]], "text string, y int, lang string"), model).collect()
    assert sum((r.toxicity >= 0.5) == (r.y == 1) for r in scored) >= 0.97 * len(scored)
    empty = mark_toxic(spark.createDataFrame([(None, None), ("", "xx")], "text string, lang string"), model).collect()
    assert all(0 <= r.toxicity < 0.5 and not r.toxic for r in empty)


def test_toxicity_learns_from_every_labelled_text(spark):
    # Made-up words stand for insults and for plain speech.  Each insult is in four texts only.
    rng = random.Random(3)
    plain = [f"w{i}" for i in range(300)]
    rows = [(i, " ".join(rng.choices(plain, k=5) + [f"bad{i // 8}"] * (i % 2)), i % 2, "en") for i in range(16_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int, lang string")
    model = train_toxicity(docs.drop("toxic"), docs.select("doc_id", "toxic"))
    new = [(" ".join(rng.choices(plain, k=5) + [f"bad{i}"] * toxic), toxic) for i in range(2000) for toxic in (0, 1)]
    scored = mark_toxic(spark.createDataFrame(new, "text string, y int"), model, lang_col="text").collect()
    assert sum((r.toxicity >= 0.5) == (r.y == 1) for r in scored) >= 0.97 * len(scored)


def test_toxicity_moves_each_text_once_and_merges_few_copies(spark):
    # Made-up texts; few enough that their labels could be sent to every task.
    docs = spark.createDataFrame([(i, f"word{i}", "en", i % 2) for i in range(100)], "doc_id long, text string, lang string, toxic int")
    texts = labelled_words(docs.drop("toxic"), docs.where("doc_id < 60"), "doc_id", "text", "toxic", "lang", 1)
    assert texts.count() == 60
    plan = texts._jdf.queryExecution().sparkPlan().toString()
    assert "ShuffledHashJoin" in plan and "RepartitionByExpression" not in plan and "Exchange" not in plan
    assert copies_for(0) == 1 and copies_for(4e8) > copies_for(4e6)
    assert copies_for(4e8) <= 10 * copies_for(4e6)


def test_toxicity_without_labels(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, toxic int, lang string")
    model = train_toxicity(docs, docs)
    assert mark_toxic(spark.createDataFrame([("a b", "en")], "text string, lang string"), model).first().toxicity < 0.5


def test_url_rules_and_models(spark):
    urls = {
        "HTTP://WWW.Example.org/en/12?x=/y": ("www.example.org", "/en/12", "example.org/en/1", "block"),
        "http://example.org/es/1": ("example.org", "/es/1", "example.org/es/", "block"),
        "http://badexample.org/es/1#a": ("badexample.org", "/es/1", "org/", "allow"),
        "x://a.com/FR/": ("a.com", "/FR/", None, None),
        "x://a.com/fr/": ("a.com", "/fr/", "com/fr/", "allow"),
        "http://a.org?b": ("a.org", "", None, None),
        "a.org/es/": ("", "", None, None),
        None: ("", "", None, "allow"),
    }
    rows = [(u, "x") for u in urls]
    learn = [(f"http://shop{i}.net/win-casino/{i}", False) for i in range(60)] + [(f"http://shop{i}.net/news/{i}", True) for i in range(60)]
    rows += [("http://shop99.net/casino-win/7", "x"), ("http://shop99.net/news/world", "x")]
    labelled = spark.createDataFrame(learn, "url string, accepted boolean")
    found = {r.url: r for r in judge_urls(spark.createDataFrame(rows, "url string, host string"), labelled).collect()}
    for url, (host, path, rule, verdict) in urls.items():
        r = found[url]
        assert (r.host, r.path, r.rule) == (host, path, rule)
        assert r.verdict in ("allow", "block") and verdict in (None, r.verdict)
    assert (found["http://shop99.net/casino-win/7"].verdict, found["http://shop99.net/news/world"].verdict) == ("block", "allow")


def test_empty_tables(spark):
    docs = spark.createDataFrame([], DOCS)
    assert plan_mix(docs).count() == mixed_documents(docs).count() == find_personal_data(docs).count() == 0
    assert pack_documents(docs, TOKENIZER).count() == 0
    assert judge_urls(spark.createDataFrame([], "url string")).count() == 0
