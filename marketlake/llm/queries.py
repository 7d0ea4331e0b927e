"""The corpus operators applied to whole tables.

Each function takes the session and the folder that holds ``<table>.parquet``,
and returns the operator's result as counts, labels and digests, one row per
document, vector, page or piece.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm import personal_data, toxicity
from marketlake.llm.embedding_dedup import near_duplicate_vectors
from marketlake.llm.exact_dedup import mark_exact_copies, normalized
from marketlake.llm.frames import checkpointed, text_of
from marketlake.llm.hidden_markov import score_texts
from marketlake.llm.lexical_search import search
from marketlake.llm.packing import pack_documents, wide_ids
from marketlake.llm.repeated_text import remove_repeated_passages
from marketlake.llm.simhash_dedup import group_fingerprints, with_fingerprint
from marketlake.llm.site_lines import drop_boilerplate
from marketlake.llm.source_mixing import plan_mix
from marketlake.llm.url_filter import judge_urls


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash and the group of near-duplicates that it belongs to."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = group_fingerprints(checkpointed(with_fingerprint(docs).drop("text")))
    return found.select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document lies in passages of 400 bytes or more that occur elsewhere, and a digest of the rest."""
    cleaned = remove_repeated_passages(_table(spark, folder, "documents").select("doc_id", "text"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, span: n + span["end"] - span["start"])
    return cleaned.select(
        "doc_id",
        (F.length("kept_bytes") + removed).cast("long").alias("n_bytes"),
        removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def boilerplate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that its source repeats on too many pages."""
    return drop_boilerplate(_table(spark, folder, "documents").select("doc_id", "source", "text"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document; a fifth of the documents, chosen by id, takes no part in training."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = _table(spark, folder, "labels").where(~held_out)
    model = toxicity.train_toxicity(docs, labels)
    scored = toxicity.mark_toxic(docs, model)
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
        "toxic",
    )


def packed_pieces(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of each document lies in the training windows.

    ``tokenizer_dir`` holds ``word_bpe_49k.json``; by default, the folder that TOKENIZER_DIR names."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = pack_documents(_table(spark, folder, "documents"), path)
    return pieces.select(
        "doc_id",
        F.col("start").cast("long"),
        F.col("length").cast("long"),
        F.crc32(wide_ids(F.col("ids"), path)).alias("ids_crc32"),
        "doc_tokens",
        F.col("sequence_id").cast("long"),
        F.col("offset").cast("long"),
    )


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each vector's near-duplicates: how many it links to, and its group."""
    return near_duplicate_vectors(_table(spark, folder, "embeddings"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays for each one, of all documents with the same text."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    digest = F.sha2(normalized(text_of("text")).cast("binary"), 256)
    marked = mark_exact_copies(docs.withColumn("text_sha256", digest))
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in each document: counts by kind and the places of all spans."""
    found = personal_data.find_personal_data(_table(spark, folder, "documents").select("doc_id", "text"))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [
        F.size(F.array_remove(F.transform(kinds, lambda k: k == kind), False)).cast("long").alias(f"n_{kind}")
        for kind in personal_data.ALWAYS
    ]
    base = F.filter("spans", lambda s: s["kind"].isin(*personal_data.ALWAYS))
    return found.select("doc_id", *counts, F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of the sources by weights 1, 2, 3 takes, and in which slots of its schedule."""
    plan = plan_mix(_table(spark, folder, "documents").select("doc_id", "source", "text"))
    return plan.select("doc_id", "size", "source_size", "target", "taken", "slots")


def best_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that share most with each benchmark item, by the weight of common words."""
    return search(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """How probable each document's text is; a tenth of the documents, chosen by id, is not learnt from."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    return score_texts(docs.withColumn("held_out", held_out), ~F.col("held_out"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed, by site rules or by the language models."""
    judged = judge_urls(_table(spark, folder, "pages").select("page_id", "url"))
    return judged.select("page_id", "host", "path", "rule", "verdict", "score")
