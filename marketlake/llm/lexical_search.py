"""Ranked search of a text table by words, exact to the last place.

Documents stay where they are.  Every task indexes the documents that it reads,
a segment at a time, and answers all queries from that index; only each query's
best documents of each task are shuffled.

Within a segment a query's terms fall into two kinds.  The short posting lists
are added up term at a time into accumulators.  The accumulators then act as one
more list, with a known largest value, in a walk over the documents in order:
the long lists are only looked up for documents that can still get among the
best, and whole lists are passed over once they can't lift a document there alone.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.llm.frames import saved, text_of

#: Bytes of query text that one pass over the documents answers.
QUERY_BYTES = 1 << 25
#: Postings that a task indexes at once.
SEGMENT_POSTINGS = 2_000_000
#: A list is short if it holds at most one in so many of a segment's documents.
SHORT = 16
#: Documents that the walk handles at once.
STRIDE = 4096

#: ASCII letters in lower case, digits and all bytes of other characters stay; every other byte parts two terms.
TERM_BYTES = bytes(b if chr(b).isalnum() or b > 127 else 32 for b in bytes(range(256)).lower())


def terms_of(text: bytes) -> list[bytes]:
    """Maximal runs of ASCII letters and digits and of non-ASCII characters; only A to Z are lower-cased."""
    return text.translate(TERM_BYTES).split()


def search(
    docs: DataFrame,
    queries: DataFrame,
    k: int = 10,
    id_col: str = "doc_id",
    text_col: str = "text",
    query_id: str = "item_id",
    query_text: str = "text",
) -> DataFrame:
    """The ``k`` best documents of each query: (query id, rank, document id, score).

    A term weighs more the fewer documents hold it, and counts less the longer the
    document is; all of this is integer arithmetic, so that equal documents have
    equal scores, which are ordered by document id.  Only documents with a score
    above 0 are returned.

    A null or empty text has no terms.  Query rows that share an id are one query
    with the terms of all of them.  Each row of ``docs`` is a document of its own,
    even if its id repeats; a null id comes last among equal scores.  All queries'
    terms travel with the job, so a large query table is answered in several
    passes, each for the queries that fit in ``QUERY_BYTES``."""
    asked = queries.select(F.col(query_id).alias("_query"), text_of(query_text).alias("_text"))
    size = asked.agg(F.sum(F.octet_length("_text"))).first()[0] or 0
    passes = size // QUERY_BYTES + 1
    part = F.pmod(F.xxhash64("_query"), F.lit(passes))
    found = [_search_once(docs, asked.where(part == i), k, id_col, text_col) for i in range(passes)]
    best = found[0]
    for more in found[1:]:
        best = best.union(more)
    return best.select(F.col("_query").alias(query_id), F.col("_rank").alias("rank"), F.col("_doc").alias(id_col), F.col("_score").alias("score"))


def _search_once(docs: DataFrame, asked: DataFrame, k: int, id_col: str, text_col: str) -> DataFrame:
    wanted: dict[object, set[bytes]] = {}
    for query, text in asked.collect():
        wanted.setdefault(query, set()).update(terms_of(text.encode()))
    numbers = {term: i for i, term in enumerate(sorted(set().union(*wanted.values())))}
    postings = saved(_count_terms(docs, numbers, id_col, text_col), "postings")
    total = postings.agg(F.count("*"), F.sum("_length")).first()
    held = dict(_documents_per_term(postings, len(numbers)).collect())
    n_docs, n_terms = total[0], total[1] or 0
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held.get(i, 0) + 1))) for i in range(len(numbers))], np.int64)
    terms = [np.array(sorted(numbers[t] for t in ts), np.int64) for ts in wanted.values()]
    found = _best_of_each_task(postings, terms, weights, n_docs, n_terms, k)
    names = docs.sparkSession.createDataFrame(
        list(enumerate(wanted)), asked.select(F.lit(0).alias("_number"), "_query").schema, verifySchema=False
    )
    order = Window.partitionBy("_number").orderBy(F.desc("_score"), F.asc_nulls_last("_doc"))
    ranked = found.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= k)
    return ranked.join(names, "_number").select("_query", "_rank", "_doc", "_score")


def _count_terms(docs: DataFrame, numbers: dict[bytes, int], id_col: str, text_col: str) -> DataFrame:
    """(_doc, _length, _terms, _counts) of each document that has a term: its number of terms, and which of the queries' terms it holds how often."""
    chosen = docs.select(F.col(id_col).alias("_doc"), text_of(text_col).cast("binary").alias("_text"))
    schema = chosen.select("_doc", F.lit(0).cast("long").alias("_length"), F.lit(b"").alias("_terms"), F.lit(b"").alias("_counts")).schema

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, terms, counts = [], [], []
            for text in batch.column(1):
                words = terms_of(text.as_py())
                held = Counter(map(numbers.get, words))
                held.pop(None, None)
                lengths.append(len(words))
                terms.append(np.fromiter(held.keys(), "<u4", len(held)).tobytes())
                counts.append(np.fromiter(held.values(), "<u4", len(held)).tobytes())
            columns = [batch.column(0), pa.array(lengths, pa.int64()), pa.array(terms, pa.binary()), pa.array(counts, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names).filter(pc.greater(columns[1], 0))

    return chosen.mapInArrow(count, schema)


def _documents_per_term(postings: DataFrame, n: int) -> DataFrame:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(n, np.int64)
        for batch in batches:
            held += np.bincount(joined(batch.column(0)), minlength=n)
        term = held.nonzero()[0]
        yield pa.RecordBatch.from_arrays([pa.array(term), pa.array(held[term])], names=["term", "n"])

    return postings.select("_terms").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n"))


def joined(values: pa.Array) -> np.ndarray:
    """The 32-bit numbers that the binary values hold, one after another."""
    return np.frombuffer(b"".join(values.to_pylist()), "<u4").astype(np.int64)


def _best_of_each_task(
    postings: DataFrame, queries: list[np.ndarray], weights: np.ndarray, n_docs: int, n_terms: int, k: int
) -> DataFrame:
    """(_number, _doc, _score): each query's ``k`` best documents among those that one task reads."""
    schema = postings.select(F.lit(0).alias("_number"), "_doc", F.lit(0).cast("long").alias("_score")).schema

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list[tuple[int, object]]] = [[] for _ in queries]
        id_type = None
        for table in segments(batches):
            id_type = table["_doc"].type
            segment = Segment(table, weights, n_docs, n_terms)
            for number, terms in enumerate(queries):
                floor = best[number][-1][0] if len(best[number]) == k else 1
                positions, scores = segment.best(terms, k, floor)
                if len(positions):
                    ids = segment.ids.take(pa.array(positions)).to_pylist()
                    both = best[number] + list(zip(scores.tolist(), ids, strict=True))
                    best[number] = sorted(both, key=lambda x: (-x[0], x[1] is None, x[1]))[:k]
        rows = [(number, doc, score) for number, found in enumerate(best) for score, doc in found]
        if rows:
            arrays = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.int32(), id_type, pa.int64()), strict=True)]
            yield pa.RecordBatch.from_arrays(arrays, names=schema.names)

    return postings.mapInArrow(answer, schema)


def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows in tables of about ``SEGMENT_POSTINGS`` postings, ordered by document id."""
    waiting, held = [], 0
    for batch in batches:
        waiting.append(batch)
        held += pc.sum(pc.binary_length(batch["_terms"])).as_py() or 0
        if held > 4 * SEGMENT_POSTINGS:
            yield pa.Table.from_batches(waiting).sort_by("_doc")
            waiting, held = [], 0
    if waiting:
        yield pa.Table.from_batches(waiting).sort_by("_doc")


class Segment:
    """An index of some documents, which are known by their position in the order of ids."""

    def __init__(self, table: pa.Table, weights: np.ndarray, n_docs: int, n_terms: int):
        self.ids, self.size = table["_doc"].combine_chunks(), len(table)
        terms, counts = joined(table["_terms"]), joined(table["_counts"])
        per_doc = np.array([len(t) // 4 for t in table["_terms"].to_pylist()], np.int64)
        length_part = 100 - 90 + (90 * table["_length"].to_numpy() * n_docs) // n_terms
        docs = np.repeat(np.arange(self.size), per_doc)
        scores = weights[terms] * ((1_000_000_000 * counts) // (1000 * counts + 8 * length_part[docs]))
        by_term = np.argsort(terms, kind="stable")
        self.docs, self.scores = docs[by_term], scores[by_term]
        self.starts = np.searchsorted(terms[by_term], np.arange(len(weights) + 1))

    def best(self, terms: np.ndarray, k: int, floor: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions and scores of the ``k`` best documents that reach ``floor``."""
        lists = [(self.docs[a:b], self.scores[a:b]) for a, b in zip(self.starts[terms], self.starts[terms + 1], strict=True) if b > a]
        short = [x for x in lists if len(x[0]) * SHORT <= self.size]
        # The least valuable lists come first: they are the first that can't lift a document alone.
        long = sorted(((int(s.max()), d, s) for d, s in lists if len(d) * SHORT > self.size), key=lambda x: x[0])
        sums = np.zeros(self.size, np.int64)
        for docs, scores in short:
            sums[docs] += scores
        summed = sums.nonzero()[0]
        reach = np.cumsum([0] + [bound for bound, _, _ in long])
        best_docs = best_scores = np.zeros(0, np.int64)
        for start in range(0, self.size, STRIDE):
            end = min(start + STRIDE, self.size)
            candidates = [summed[slice(*np.searchsorted(summed, [start, end]))]]
            candidates += [d[slice(*np.searchsorted(d, [start, end]))] for (_, d, _), r in zip(long, reach[1:], strict=True) if r >= floor]
            docs = candidates[0] if len(candidates) == 1 else np.unique(np.concatenate(candidates))
            scores = sums[docs]
            for (_, held, values), left in zip(reversed(long), reach[:0:-1], strict=True):
                open_ = scores + left >= floor
                docs, scores = docs[open_], scores[open_]
                at = np.minimum(np.searchsorted(held, docs), len(held) - 1)
                scores = scores + np.where(held[at] == docs, values[at], 0)
            good = scores >= floor
            docs, scores = np.concatenate([best_docs, docs[good]]), np.concatenate([best_scores, scores[good]])
            order = np.lexsort((docs, -scores))[:k]
            best_docs, best_scores = docs[order], scores[order]
            if len(order) == k:
                floor = max(floor, int(best_scores[-1]))
        return best_docs, best_scores
