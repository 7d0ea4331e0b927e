"""The queries over whole tables: every count and digest against plain Python, on a small folder of tables."""

from __future__ import annotations

import os
import re
import tempfile
from collections import Counter, defaultdict
from hashlib import sha256
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from marketlake.llm import queries
from test_dedup import simhash

# Made-up texts; the addresses, numbers and names in them belong to nobody.
PASSAGE = " ".join(f"passage{i}" for i in range(60))
PERSONAL = (
    "Écrivez à jo.doe@example.org, ou x@y ou a@b.co.uk.  10.0.0.1 et 300.1.1.1; carte 4111 1111 1111 1111, "
    "4111 1111 1111 1112, tél. +33 (0)1 23 45 67 89 ou +12 34."
)
TEXTS = [
    None, "", " \n", "One  two\tthree", "One two three", "one", f"{PASSAGE} Start é", f"Other start. {PASSAGE}", PERSONAL,
    f"{PASSAGE} Start é", " ".join(f"word{i % 97}" for i in range(9000)), "ß東京 " * 5,
]


@pytest.fixture(scope="module")
def folder(spark) -> str:
    folder = tempfile.mkdtemp(prefix="marketlake-corpus-")
    rows = [(i, t, "en", f"s{i % 3}" if i % 4 else None, 0) for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int")
    docs.repartition(2).write.parquet(f"{folder}/documents.parquet")
    return folder


def rows_by_id(df) -> dict:
    found = df.collect()
    assert len({r.doc_id for r in found}) == len(found) == len(TEXTS)
    return {r.doc_id: r for r in found}


def test_exact_copies(spark, folder):
    found = rows_by_id(queries.exact_copies(spark, folder))
    plain = [re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for t in TEXTS]
    for i, text in enumerate(plain):
        first = plain.index(text)
        assert tuple(found[i]) == (i, first, plain.count(text), i == first, sha256(text.encode()).hexdigest())


def test_simhash_groups(spark, folder):
    found = rows_by_id(queries.simhash_groups(spark, folder))
    prints = [simhash(t) for t in TEXTS]
    groups = list(range(len(prints)))
    for _ in prints:
        groups = [min(groups[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 3) for p in prints]
    assert [(found[i].fingerprint, found[i].component_id) for i in range(len(prints))] == [(f"{p:016x}", g) for p, g in zip(prints, groups, strict=True)]


def test_repeated_passages(spark, folder):
    found = rows_by_id(queries.repeated_passages(spark, folder))
    texts = [(t or "").encode() for t in TEXTS]
    starts = Counter(t[i : i + 400] for t in texts for i in range(len(t) - 399))
    removals = 0
    for n, text in enumerate(texts):
        covered = np.zeros(len(text) + 1, bool)
        for i in range(len(text) - 399):
            if starts[text[i : i + 400]] > 1:
                covered[i : i + 400] = True
        kept = bytes(b for b, c in zip(text, covered) if not c)
        spans = int((covered[1:] & ~covered[:-1]).sum() + covered[0])
        removals += spans
        assert tuple(found[n])[:5] == (n, len(text), int(covered.sum()), spans, sha256(kept).hexdigest())
    assert removals >= 4


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def test_personal_data(spark, folder):
    patterns = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda s: 16 <= len(d := re.sub("[^0-9]", "", s)) <= 19 and luhn(d)),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 8 <= len(re.sub("[^0-9]", "", s)) <= 15),
    }
    found = rows_by_id(queries.personal_data_spans(spark, folder))
    for i, text in enumerate(TEXTS):
        spans = [(k, *m.span()) for k, (p, valid) in patterns.items() for m in re.finditer(p, text or "") if valid(m[0])]
        counts = Counter(k for k, *_ in spans)
        listed = ",".join(f"{k}:{a}:{b}" for k, a, b in spans)
        assert tuple(found[i])[:6] == (i, *[counts[k] for k in patterns], sha256(listed.encode()).hexdigest())
        assert set(listed.split(",")) <= set(found[i].spans.split(","))
    assert found[TEXTS.index(PERSONAL)].n_email == 2 and found[TEXTS.index(PERSONAL)].n_card == 1


def test_packed_pieces(spark, folder):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    ids = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2] for i, t in enumerate(TEXTS)}
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in queries.packed_pieces(spark, folder).collect():
        assert r.doc_tokens == len(ids[r.doc_id])
        assert r.ids_crc32 == crc32(np.array(ids[r.doc_id][r.start : r.start + r.length], "<u4").tobytes())
        pieces[r.doc_id].append((r.start, r.length))
        sequences[r.sequence_id].append((r.offset, r.length))
    lengths = {i: len(x) for i, x in ids.items()}
    for found, total in [(pieces[i], n) for i, n in lengths.items()] + [(s, None) for s in sequences.values()]:
        end = 0
        for start, length in sorted(found):
            assert start == end and length > 0
            end += length
        assert end == total if total is not None else end <= 4096
    assert sorted(pieces) == sorted(ids)


def test_source_mix(spark, folder):
    found = rows_by_id(queries.source_mix(spark, folder))
    sizes = [len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for t in TEXTS]
    sources = [f"s{i % 3}" if i % 4 else None for i in range(len(TEXTS))]
    totals = Counter()
    for source, size in zip(sources, sizes, strict=True):
        totals[source] += size
    order = sorted(totals, key=lambda s: (s is None, s or ""))
    weights = {s: 1 + i % 3 for i, s in enumerate(order)}
    targets, open_, left = {}, set(order), float(sum(sizes))
    while open_:
        shares = {s: left * weights[s] / sum(weights[o] for o in open_) for s in open_}
        above = [s for s in open_ if shares[s] > 3 * totals[s]]
        for s in above or open_.copy():
            targets[s] = 3.0 * totals[s] if above else shares[s]
            left -= targets[s] if above else 0
            open_.discard(s)
    taken = Counter()
    for i, (source, size) in enumerate(zip(sources, sizes, strict=True)):
        assert (found[i].size, found[i].source_size) == (size, totals[source])
        assert found[i].target == pytest.approx(targets[source]) and 0 <= found[i].taken <= 3 * size
        taken[source] += found[i].taken
    assert all(abs(taken[s] - targets[s]) <= 1 for s in order)
