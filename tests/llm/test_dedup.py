"""De-duplication operators against brute-force versions, over small made-up rows."""

import hashlib
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from marketlake.llm.components import connected_components
from marketlake.llm.embedding_dedup import near_duplicate_vectors
from marketlake.llm.exact_dedup import mark_exact_copies
from marketlake.llm.repeated_text import remove_repeated_passages
from marketlake.llm.simhash_dedup import list_positions, near_duplicates
from marketlake.llm.site_lines import drop_boilerplate

DOCS = "doc_id long, text string, _text string, kept string"


def words(n, seed):
    rng = random.Random(seed)
    return [rng.choice(["red", "green", "blé", "ist", "of"]) + str(rng.randrange(900)) for _ in range(n)]


def groups(n, links):
    """Smallest member reachable from each of n nodes."""
    label = list(range(n))
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_components_of_chains_stars_and_pairs(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 200 + i) for i in range(30)] + [(7, 7), (300, 301), (301, 300)]
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {**dict.fromkeys(range(41), 0), 100: 100, **dict.fromkeys(range(200, 230), 100), 300: 300, 301: 300}


def test_components_of_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_exact_copies(spark):
    long = "x" * 300
    rows = [(5, "a  b"), (3, "a\tb"), (4, "a b "), (9, None), (8, ""), (1, long + "1"), (2, long + "2"), (6, long + "1"), (3, "a b"), (None, "a b")]
    found = mark_exact_copies(spark.createDataFrame([(*r, "x", "y") for r in rows], DOCS)).collect()
    expected = Counter(
        [(5, 3, 4, False), (3, 3, 4, True), (3, 3, 4, True), (None, 3, 4, False), (4, 4, 1, True), (9, 8, 2, False)]
        + [(8, 8, 2, True), (1, 1, 2, True), (6, 1, 2, False), (2, 2, 1, True)]
    )
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.kept) for r in found) == expected


def simhash(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(found[i : i + 3]) for i in range(max(len(found) - 2, min(len(found), 1)))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_match_all_pairs(spark):
    texts = [None, "", " \n", "One", "one two", "ONE TWO three", "É É é"]
    for seed in range(12):
        base = words(300, seed)
        for edits in range(6):
            changed = list(base)
            for i in range(edits):
                changed[31 * i + seed] = "new"
            texts.append(" ".join(changed))
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], DOCS)
    found = {r.doc_id: r for r in near_duplicates(docs).collect()}
    prints = [simhash(t) for t in texts]
    links = [(a, b) for a in range(len(texts)) for b in range(a) if (prints[a] ^ prints[b]).bit_count() <= 3]
    assert len(links) > 10
    assert [found[i].simhash % (1 << 64) for i in range(len(texts))] == prints
    assert [found[i].component_id for i in range(len(texts))] == groups(len(texts), links)


def covered(texts, depth):
    seen = Counter(t[i : i + depth] for t in texts for i in range(len(t) - depth + 1))
    for text in texts:
        mask = np.zeros(len(text), bool)
        for i in range(len(text) - depth + 1):
            if seen[text[i : i + depth]] > 1:
                mask[i : i + depth] = True
        yield mask


@pytest.mark.parametrize("depth", [5, 20, 120])
def test_short_repeated_passages_match_all_substrings(spark, depth):
    a, b = " ".join(words(60, 1)), " ".join(words(60, 2))
    texts = [a[:300], "X" + a[3:200], b[:130] + a[40:170], b[1:125], "ab", "abcde", a[150:290]]
    found = remove_repeated_passages(spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], DOCS), depth=depth).collect()
    texts = [r.text.encode() for r in found]
    for row, text, mask in zip(found, texts, covered(texts, depth), strict=True):
        assert row.kept_bytes == np.frombuffer(text, np.uint8)[~mask].tobytes()


def test_repeated_passages_match_all_substrings(spark):
    a, b = " ".join(words(200, 1)), " ".join(words(100, 2))
    texts = [a, a[:450] + "X" + a[451:], b + a[100:700], None, "", "a" * 900, "ab" * 500, a, a[:399], a[200:] + a[:650], b[:400], b[:401]]
    docs = [(i, t, "x", "y") for i, t in enumerate(texts)] + [(3, a, "x", "y")]
    found = remove_repeated_passages(spark.createDataFrame(docs, DOCS)).collect()
    texts = [(r.text or "").encode() for r in found]
    for row, text, mask in zip(found, texts, covered(texts, 400), strict=True):
        got = np.zeros(len(text), bool)
        for span in row.removed:
            assert not got[max(span.start - 1, 0) : span.end].any()
            got[span.start : span.end] = True
        assert (got == mask).all()
        assert hashlib.sha256(row.kept_bytes).digest() == hashlib.sha256(np.frombuffer(text, np.uint8)[~mask]).digest()


def test_boilerplate_lines(spark):
    pages = [(i, "a", f"Menu\nown {i}\n\n Menu ") for i in range(10)] + [(20, "b", "Menu\nfoot"), (21, None, None), (22, None, "")]
    found = {r.doc_id: r for r in drop_boilerplate(spark.createDataFrame(pages, "doc_id long, source string, text string"), ratio=0.5).collect()}
    assert (found[4].text, found[4].n_lines, found[4].n_dropped) == ("own 4\n", 4, 2)
    assert (found[20].text, found[20].n_dropped) == ("Menu\nfoot", 0)
    assert (found[21].text, found[21].n_lines, found[22].text) == (None, 0, "")


def test_copied_pages_keep_their_lines(spark):
    pages = [(i, "a", f"Menu\nown {i}") for i in range(20)] + [(20 + i, "a", "Menu\nstory\nend") for i in range(5)]
    found = drop_boilerplate(spark.createDataFrame(pages, "doc_id long, source string, text string")).collect()
    assert {r.text for r in found if r.doc_id >= 20} == {"story\nend"}
    assert {r.text for r in found if r.doc_id < 20} == {f"own {i}" for i in range(20)}


def test_embedding_groups_match_all_pairs(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 16))
    near = [(c + rng.normal(size=16) * 0.12).tolist() for c in centres for _ in range(25)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None, *[1.0] * 15], [1.0, 0.0], near[0], near[0]]
    vectors = near + odd
    found = {r.vec_id: r for r in near_duplicate_vectors(spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")).collect()}
    usable = [i for i in range(len(vectors)) if i < len(near) or i >= len(vectors) - 2]
    unit = np.array([vectors[i] for i in usable]) / np.linalg.norm([vectors[i] for i in usable], axis=1, keepdims=True)
    links = [(usable[a], usable[b]) for a, b in np.argwhere(unit @ unit.T >= 0.9) if a != b]
    counts, labels = Counter(a for a, _ in links), groups(len(vectors), links)
    assert [found[i].n_links for i in range(len(vectors))] == [counts[i] for i in range(len(vectors))]
    assert [found[i].component_id for i in range(len(vectors))] == labels


def test_embedding_pairs_within_a_dense_cluster(spark):
    rng = np.random.default_rng(4)

    def unit(x):
        return x / np.linalg.norm(x, axis=1, keepdims=True)

    # All vectors have cosines near 0.8 with each other; the last 300 repeat others at about 0.905.
    own = unit(rng.normal(size=(5000, 64)))
    own[4700:] = unit(0.525 * own[:300] + 0.851 * own[4700:])
    vectors = unit(np.eye(64)[0] * 0.8**0.5 + own * 0.2**0.5)
    found = near_duplicate_vectors(spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>"))
    links = np.argwhere(np.triu(vectors @ vectors.T >= 0.9, 1)).tolist()
    expected = groups(len(vectors), links)
    wrong = sum(r.component_id != expected[r.vec_id] for r in found.collect())
    assert len(links) > 150 and wrong <= 0.001 * len(links)


@pytest.mark.parametrize("operator", [mark_exact_copies, near_duplicates, remove_repeated_passages, drop_boilerplate])
def test_empty_tables(spark, operator):
    assert operator(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0


def test_no_vectors(spark):
    assert near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_close_fingerprints_share_a_posting_list():
    for max_bits in range(8):
        for differ in combinations(range(8), max_bits):
            assert any(not set(differ) & set(kept) for kept in list_positions(max_bits))
    assert len(list_positions(3)) == 14
