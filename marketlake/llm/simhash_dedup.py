"""SimHash near-duplicate detection with an inverted index on byte positions."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations
from operator import xor

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.components import connected_components, merge_labels
from marketlake.llm.frames import checkpointed, columns_of, saved, text_of, without_names

SEED = 42
BYTES = 8


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """The 64-bit SimHash of a UTF-8 text as a signed integer; 0 for a text without words.

    Words are runs of anything but ASCII white space, with A-Z lower-cased.
    Shingles are ``shingle`` words joined by a space, repeats included; a
    shorter text is one shingle.  A bit is set if over half the shingles'
    XXH64 values have it."""
    words = text.lower().split()
    if not words:
        return 0
    joined, n = b" ".join(words), max(len(words) - shingle + 1, 1)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = [0, *(ends[: n - 1] + 1).tolist()]
    values = [xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts, ends[-n:].tolist(), strict=True)]
    bits = np.unpackbits(np.array(values, "<u8").view(np.uint8), bitorder="little").reshape(n, 64)
    votes = bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > n, bitorder="little").view("<i8")[0])


def with_fingerprint(docs: DataFrame, text_col: str = "text", shingle: int = 3) -> DataFrame:
    """Add the column ``simhash`` (long)."""

    @F.pandas_udf("long")
    def simhash(texts):
        return texts.map(lambda t: fingerprint(t, shingle)).astype("int64")

    return docs.withColumn("simhash", simhash(text_of(text_col).cast("binary")))


def list_positions(max_bits: int) -> list[tuple[int, ...]]:
    """The sets of byte positions that key the posting lists: a pair within ``max_bits`` bits agrees on all of at least one.

    Up to three differing bytes i, j and k always leave four that agree and whose
    numbers cancel out under exclusive or: those but i, j, k and i ^ j ^ k.  So
    the 14 sets of that kind suffice.  More differing bytes take every choice of
    those that must agree."""
    if max_bits > 3:
        return list(combinations(range(BYTES), BYTES - max_bits))
    return [four for four in combinations(range(BYTES), 4) if reduce(xor, four) == 0]


def linked_fingerprints(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links (a, b) that join all distinct ``simhash`` values within ``max_bits`` bits of each other into the same components.

    At most ``max_bits`` of the 8 bytes of such a pair differ, so it shares at
    least ``8 - max_bits`` bytes at equal positions.  The inverted index holds
    each fingerprint under its bytes at each of ``list_positions``.  In each
    posting list the shared positional bytes of a pair are counted; pairs with
    too few are rejected, the others verified bit by bit.  A list emits links to the
    smallest member of each set it connects, never all its pairs, so output
    stays below the number of postings however dense a group is."""
    if not 0 <= max_bits < BYTES:
        raise ValueError("max_bits must lie between 0 and 7")
    masks = [sum(0xFF << 8 * i for i in kept) for kept in list_positions(max_bits)]
    masks = F.array(*[F.lit(m - (1 << 64) if m >> 63 else m) for m in masks])
    postings = (
        prints.select("simhash")
        .distinct()
        .select("simhash", F.posexplode(masks).alias("positions", "mask"))
        .select("positions", F.col("simhash").bitwiseAND(F.col("mask")).alias("bytes"), "simhash")
        .repartition("positions", "bytes")
        .sortWithinPartitions("positions", "bytes", "simhash")
    )

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = [np.empty(0, np.int64)] * 3
        for batch in batches:
            rows = [np.concatenate([k, c.to_numpy()]) for k, c in zip(kept, batch.columns, strict=True)]
            # The last posting list may go on in the next batch.
            same = (rows[0] == rows[0][-1]) & (rows[1] == rows[1][-1])
            cut = int(np.argmax(same))
            yield _links_in_lists(*(r[:cut] for r in rows), max_bits)
            kept = [r[cut:] for r in rows]
        yield _links_in_lists(*kept, max_bits)

    return postings.select(F.col("positions").cast("long"), "bytes", "simhash").mapInArrow(links, "a long, b long")


def _links_in_lists(positions: np.ndarray, shared: np.ndarray, prints: np.ndarray, max_bits: int) -> pa.RecordBatch:
    """Compare all pairs within each posting list: rows one apart, then two apart, and so on."""
    n = len(prints)
    new = np.flatnonzero(np.r_[True, (positions[1:] != positions[:-1]) | (shared[1:] != shared[:-1])]) if n else []
    ends = np.repeat(np.r_[new[1:], n], np.diff(np.r_[new, n])) if n else np.empty(0, np.int64)
    labels, here, step = np.arange(n), np.arange(n), 1
    while len(here := here[here + step < ends[here]]):
        differ = prints[here] ^ prints[here + step]
        tally = (differ.view(np.uint8).reshape(-1, BYTES) == 0).sum(axis=1)
        close = (tally >= BYTES - max_bits) & (np.bitwise_count(differ.view(np.uint64)) <= max_bits)
        labels = merge_labels(labels, here[close], here[close] + step)
        step += 1
    linked = np.flatnonzero(labels != np.arange(n))
    return pa.RecordBatch.from_arrays([pa.array(prints[labels[linked]]), pa.array(prints[linked])], names=["a", "b"])


def group_fingerprints(marked: DataFrame, id_col: str = "doc_id", max_bits: int = 3) -> DataFrame:
    """Add ``component_id``, the smallest id reachable over links of at most ``max_bits`` bits, to rows with ``simhash``.

    ``component`` is added too: the component's smallest fingerprint, which no
    other component has even if ids repeat."""
    prints = checkpointed(marked.groupBy("simhash").agg(F.min(id_col).alias("_first")))
    components = connected_components(linked_fingerprints(prints, max_bits))
    labelled = prints.join(components, prints["simhash"] == components["node"], "left").select(
        "simhash", "_first", F.coalesce("component", "simhash").alias("_component")
    )
    smallest = labelled.groupBy("_component").agg(F.min("_first").alias("component_id"))
    ids = checkpointed(labelled.join(smallest, "_component").select("simhash", "component_id", F.col("_component").alias("component")))
    return marked.join(ids, "simhash")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, max_bits: int = 3
) -> DataFrame:
    """Add ``simhash``, ``component_id`` and ``component`` (see ``with_fingerprint`` and ``group_fingerprints``).

    Texts without words have fingerprint 0 and link like any other.  A null id
    is never a component's id unless all its ids are null.  Columns of ``docs``
    named like the new ones, or beginning with an underscore, are left out."""
    docs = without_names(docs, "simhash", "component_id", "component")
    marked = saved(with_fingerprint(docs, text_col, shingle), "fingerprints")
    grouped = group_fingerprints(marked, id_col, max_bits)
    return grouped.select(*columns_of(docs), "simhash", "component_id", "component")
