"""From raw documents to packed training windows: filter, de-duplicate, mix and pack.

Each stage takes the session, the documents that the stage before it kept, and
the folder of tables; ``run`` applies them one after another.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.exact_dedup import without_exact_copies
from marketlake.llm.frames import columns_of, one_of_each, saved
from marketlake.llm.packing import pack_documents
from marketlake.llm.simhash_dedup import near_duplicates
from marketlake.llm.source_mixing import mixed_documents
from marketlake.llm.toxicity import mark_toxic, train_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents below their language's toxicity threshold; the classifier learns from the table ``labels``."""
    model = train_toxicity(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return mark_toxic(docs, model).where("not toxic").select(*columns_of(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The first document of each group with equal texts, once even if its id repeats or is null."""
    return without_exact_copies(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The first document of each group with nearly equal fingerprints, once even if its id repeats or is null."""
    first = near_duplicates(docs).where("doc_id <=> component_id")
    return one_of_each(first, F.col("component")).select(*columns_of(docs))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The sources in proportion to their weights; documents of scarce sources repeat."""
    return mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of documents in full training windows, with their token ids."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_exact_copies),
    ("near-duplicates", drop_near_duplicates),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents``, each one's result written before the next begins."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
