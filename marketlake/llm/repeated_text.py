"""Removing long repeated passages: a radix sort of all suffixes, only as deep as the threshold."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.frames import checkpointed, columns_of, saved, text_of, without_names

GRAM = 8
#: Suffixes handled together in each pass, at most as many as the depth; the last pass looks at single ones.
WIDTHS = (256, 16, 1)


def anchored_runs(text: bytes, depth: int) -> np.ndarray:
    """All suffixes of at least ``depth`` bytes, as rows (anchor, nearest, farthest).

    A suffix's anchor is the 8-byte string with the lowest hash among those in
    its first ``depth`` bytes, the leftmost of equals.  It depends on those
    bytes alone, so equal suffixes stand at equal distances before their
    anchors.  Neighbouring suffixes mostly share one and form a row.  With a
    ``depth`` below 8, each suffix is its own anchor."""
    starts = len(text) - depth + 1
    if starts <= 0:
        return np.empty((0, 3), np.int64)
    if depth < GRAM:
        return np.arange(starts)[:, None] * np.array([1, 0, 0])
    grams = np.ndarray(len(text) - GRAM + 1, "<u8", text, strides=(1,))
    ranks = ((grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32) << np.uint64(32)) | np.arange(len(grams), dtype=np.uint64)
    # Lowest rank of each stretch of `span` strings, from running minima in blocks of that length.
    span = depth - GRAM + 1
    blocks = np.full(-(-len(ranks) // span) * span, np.iinfo(np.uint64).max)
    blocks[: len(ranks)] = ranks
    blocks = blocks.reshape(-1, span)
    ahead = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()[:starts]
    behind = np.minimum.accumulate(blocks, axis=1).ravel()[span - 1 : span - 1 + starts]
    anchors = (np.minimum(ahead, behind) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.r_[True, anchors[1:] != anchors[:-1]])
    last = np.r_[first[1:], starts] - 1
    return np.stack([anchors[first], anchors[first] - last, anchors[first] - first], axis=1)


def hashed_blocks(text: bytes, runs: np.ndarray, width: int, depth: int) -> Iterator[tuple[int, int, int, int, int]]:
    """Cut runs into blocks of up to ``width`` suffixes: (anchor, nearest, farthest, shared, whole).

    ``shared`` hashes the bytes that all suffixes of a full block have within
    their first ``depth``, ``whole`` all the bytes that this block's have."""
    for anchor, nearest, farthest in runs.tolist():
        for block in range(nearest // width, farthest // width + 1):
            low, high = max(nearest, block * width), min(farthest, block * width + width - 1)
            at = anchor - block * width
            shared = xxhash.xxh64_intdigest(text[at : at - width + 1 + depth], block)
            whole = xxhash.xxh64_intdigest(text[anchor - high : anchor - low + depth], low << 32 | high)
            yield anchor, low, high, shared, whole


def _sort_pass(texts: DataFrame, width: int, depth: int) -> tuple[DataFrame, DataFrame]:
    """One pass over the suffixes that are still undecided: those found repeated, and those to look at more closely.

    Blocks whose shared bytes occur once hold no repeated suffix and drop out.
    If all of a block's bytes occur again, all its suffixes are repeated.  One
    block of each such set stays in its group while others there are undecided,
    as they may repeat a part of it."""
    first = "runs" not in texts.columns

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, found = [], []
            for i, (key, text) in enumerate(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True)):
                runs = anchored_runs(text, depth) if first else np.array(batch.column(2)[i].as_py()).reshape(-1, 3)
                rows = list(hashed_blocks(text, runs, width, depth))
                keys += [key] * len(rows)
                found += rows
            columns = np.array(found, np.uint64).reshape(-1, 5).view(np.int64).T
            names = ["key", "anchor", "nearest", "farthest", "shared", "whole"]
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), *map(pa.array, columns)], names=names)

    schema = "key binary, anchor long, nearest long, farthest long, shared long, whole long"
    rows = saved(texts.mapInArrow(blocks, schema), "suffix-blocks")
    shared = checkpointed(rows.groupBy("shared").agg(F.count("*").alias("n")).where("n > 1").select("shared"))
    alive = saved(rows.join(shared, "shared", "left_semi").select(rows.columns), "suffix-groups")
    whole = checkpointed(alive.groupBy("whole").agg(F.count("*").alias("n")).where("n > 1").select("whole"))
    repeated, undecided = alive.join(whole, "whole", "left_semi"), alive.join(whole, "whole", "left_anti")
    block = ["key", "anchor", "nearest", "farthest"]
    open_groups = checkpointed(undecided.select("shared").distinct())
    examples = repeated.join(open_groups, "shared", "left_semi")
    examples = examples.groupBy("shared", "whole").agg(F.min(F.struct(*block)).alias("block")).select("block.*")
    return repeated, undecided.select(*block).union(examples)


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", depth: int = 400) -> DataFrame:
    """Remove each byte that lies in a ``depth``-byte string which also starts anywhere else in the table.

    Suffixes are sorted most significant bytes first, but only through
    ``depth`` bytes: each pass compares a longer beginning of the suffixes and
    keeps the groups that still have several members.  After the last pass equal
    groups are exactly the repeated strings.  Most suffixes drop out in the first
    pass, which handles neighbours together, so that a table's text is never
    multiplied by the number of its suffixes.

    Adds to ``docs``: removed, an array of (start, end) in bytes of UTF-8, not
    touching each other, and kept_bytes, the rest of the text (binary, as a cut
    may fall inside a character).  Overlapping strings count, as do repeats in
    one text; all are judged on the input.  A null text is empty.  Rows that
    repeat an id are texts of their own.  Columns of ``docs`` named like the new
    ones, or beginning with an underscore, are left out."""
    docs = without_names(docs, "removed", "kept_bytes")
    text = text_of(text_col)
    keyed = docs.withColumns({"_key": F.unhex(F.md5(F.concat_ws(":", F.col(id_col).cast("string"), text))), "_text": text.cast("binary")})
    texts, found = keyed.select(F.col("_key").alias("key"), F.col("_text").alias("text")), []
    texts = texts.where(F.length("text") >= depth)
    for width in (w for w in WIDTHS if w <= depth):
        repeated, undecided = _sort_pass(texts, width, depth)
        found.append(repeated.select("key", (F.col("anchor") - F.col("farthest")).alias("start"), (F.col("anchor") - F.col("nearest") + depth).alias("end")))
        if width > 1:
            runs = undecided.distinct().groupBy("key").agg(F.flatten(F.collect_list(F.array("anchor", "nearest", "farthest"))).alias("runs"))
            texts = saved(texts.select("key", "text").join(runs, "key"), "repeating-texts")

    spans = reduce(DataFrame.union, found).distinct().groupBy("key").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("_spans"))

    @F.pandas_udf("struct<removed: array<struct<start: long, end: long>>, kept_bytes: binary>")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = []
        for text, found in zip(texts, spans, strict=True):
            removed = []
            for span in found if found is not None else []:
                if removed and span["start"] <= removed[-1]["end"]:
                    removed[-1]["end"] = max(removed[-1]["end"], span["end"])
                else:
                    removed.append(dict(span))
            edges = [0, *(x for s in removed for x in (s["start"], s["end"])), len(text)]
            rows.append((removed, b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))))
        return pd.DataFrame(rows, columns=["removed", "kept_bytes"])

    joined = keyed.join(spans.withColumnRenamed("key", "_key"), "_key", "left").withColumn("_cut", cut("_text", "_spans"))
    return joined.select(*columns_of(docs), "_cut.removed", "_cut.kept_bytes")
