"""Packing tokenised documents into training windows under mixture control."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marketlake.llm.frames import BUCKETS, checkpointed, running_total, saved, source_key, without_names
from marketlake.llm.tokens import id_type, with_token_ids

WINDOW = 4096


def wide_ids(ids: Column, tokenizer_path: str) -> Column:
    """Packed ids as unsigned 32-bit integers, whatever the vocabulary."""
    narrow = id_type(Tokenizer.from_file(tokenizer_path)).str

    @F.pandas_udf("binary")
    def widened(pieces: pd.Series) -> pd.Series:
        return pieces.map(lambda piece: np.frombuffer(piece, narrow).astype("<u4").tobytes())

    return widened(ids)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    end_id: int = 2,
    window: int = WINDOW,
    serving: int = 512,
) -> DataFrame:
    """Lay all tokens of ``docs`` into windows that each hold the sources in the corpus' proportions.

    Sources are queues of documents, and deficit round-robin serves them.  In
    each round a source earns credit for its share of one window's tokens.  It
    gives its next ``serving`` tokens of a document (or the document's rest) in
    the round in which its credit covers them; credit it can't use yet stays,
    over as many rounds and windows as it takes.  A serving's round follows from
    its place in the queue alone, so every partition continues exactly where the
    one before it stops.  Servings are laid end to end in that order and cut
    where a window is full: only the last window has room left.

    Returns one row per piece: the id column, start (tokens of its document
    before it), length, doc_tokens (with the end token), sequence_id, offset
    (its place in the window) and ids (little-endian unsigned integers, of 16 bits
    if the vocabulary fits, else 32; see ``wide_ids``).
    A null text has the end token only, a null source is a source of its own,
    and rows that repeat an id are documents of their own."""
    docs = without_names(docs.select(F.col(id_col), F.col(text_col), source_key(source_col).alias("source_key")))
    width = id_type(Tokenizer.from_file(tokenizer_path)).itemsize
    encoded = with_token_ids(docs, text_col, "ids", tokenizer_path, end_id)
    encoded = saved(encoded.withColumn("row", F.monotonically_increasing_id()), "token-ids")

    size = (F.length("ids") / width).cast("long")
    order = F.xxhash64("row", F.lit("queue"))
    queued = encoded.select(
        "row", "source_key", size.alias("size"), order.alias("order"), F.pmod(order, F.lit(BUCKETS)).alias("bucket")
    )
    queued = checkpointed(running_total(queued, ["source_key"], "bucket", ["order", "row"], "size", "queue_start"))

    shares = queued.groupBy("source_key").agg(F.sum("size").alias("source_tokens"))
    tokens = queued.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    rounds = max(1, -(-tokens // window))
    servings = queued.select("*", F.explode(F.sequence(F.lit(0), F.col("size") - 1, F.lit(serving))).alias("start"))
    servings = servings.withColumn("length", F.least(F.lit(serving), F.col("size") - F.col("start"))).join(shares, "source_key")
    covered = (F.col("queue_start") + F.col("start") + F.col("length")) / F.col("source_tokens")
    servings = servings.select(
        "row", "start", "length", "source_key", "queue_start", F.ceil(covered * rounds).alias("round")
    ).withColumn("stretch", F.floor(F.col("round") * BUCKETS / (rounds + 1)))
    laid = running_total(servings, [], "stretch", ["round", "source_key", "queue_start", "start"], "length", "place")

    first, last = F.floor(F.col("place") / window), F.floor((F.col("place") + F.col("length") - 1) / window)
    cut = laid.select("row", "start", "length", "place", F.explode(F.sequence(first, last)).alias("sequence_id"))
    begin = F.greatest("place", F.col("sequence_id") * window)
    end = F.least(F.col("place") + F.col("length"), (F.col("sequence_id") + 1) * window)
    pieces = cut.select(
        "row",
        (F.col("start") + begin - F.col("place")).alias("start"),
        (end - begin).alias("length"),
        "sequence_id",
        (begin - F.col("sequence_id") * window).alias("offset"),
    )

    part = F.substring("ids", (F.col("start") * width + 1).cast("int"), (F.col("length") * width).cast("int"))
    return (
        encoded.withColumn("doc_tokens", size)
        .join(pieces, "row")
        .select(id_col, "start", "length", "doc_tokens", "sequence_id", "offset", part.alias("ids"))
    )
