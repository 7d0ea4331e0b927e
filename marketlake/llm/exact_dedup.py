"""Exact de-duplication of texts by progressive refinement."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.frames import WHITESPACE, checkpointed, columns_of, one_of_each, text_of, without_names


def normalized(text: Column) -> Column:
    """The text with each run of ASCII white space as one space."""
    return F.regexp_replace(text, WHITESPACE, " ")


#: Keys shared by several rows are passed on as so many marks at most; rows whose key only meets the mark of another are sorted out by their whole content.
MARKS = 1 << 18


def _shared(rows: DataFrame, *keys: str) -> DataFrame:
    """Marks of the values of ``keys`` that more than one row has."""
    several = rows.groupBy(*keys).agg(F.count("*").alias("_n")).where("_n > 1")
    return checkpointed(several.select(_mark(*keys).alias("_shared")).distinct())


def _mark(*keys: str) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(MARKS))


def _refined(docs: DataFrame, text_col: str, prefix: int) -> DataFrame:
    """Add ``_length`` and ``_hash``, the hash of the whole text; null if no other text has the length and the first characters.

    The marks are few whatever the table's size, so they are broadcast and texts are never shuffled for this."""
    text = normalized(text_of(text_col))
    keyed = docs.withColumns({"_text": text, "_length": F.length(text), "_prefix": F.xxhash64(F.substring(text, 1, prefix))})
    narrow = checkpointed(keyed.select("_length", "_prefix"))
    lengths = F.broadcast(_shared(narrow, "_length"))
    same_length = narrow.join(lengths, _mark("_length") == F.col("_shared"), "left_semi")
    starts = F.broadcast(_shared(same_length, "_length", "_prefix"))
    hashed = F.when(F.col("_shared").isNotNull(), F.sha2("_text", 256))
    return keyed.join(starts, _mark("_length", "_prefix") == F.col("_shared"), "left").select(
        *columns_of(docs), "_length", hashed.alias("_hash")
    )


def _with_copies(refined: DataFrame, id_col: str) -> DataFrame:
    """The rows whose whole text was hashed, with ``keep_id`` and ``group_size`` if other rows have the same text."""
    hashed = refined.where("_hash is not null")
    groups = hashed.groupBy("_length", "_hash").agg(F.min(id_col).alias("keep_id"), F.count("*").alias("group_size"))
    return hashed.join(checkpointed(groups.where("group_size > 1")), ["_length", "_hash"], "left")


def mark_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", prefix: int = 256) -> DataFrame:
    """Add ``keep_id``, ``group_size`` and ``kept`` to every row of ``docs``.

    Texts are equal when they agree after each run of white space is replaced
    by one space; a null text is empty, and empty texts are equal.  Of equal
    texts the row with the smallest id stays; a null id counts as larger than
    any other, and rows that repeat the id that stays all stay.

    Rows are first grouped by length, then by a hash of their first ``prefix``
    characters.  Only rows that still share a group have their whole content
    hashed.  Columns of ``docs`` that are named like the new ones, or begin with
    an underscore, are left out."""
    docs = without_names(docs, "keep_id", "group_size", "kept")
    refined = _refined(docs, text_col, prefix)
    alone = refined.where("_hash is null").withColumn("group_size", F.lit(None).cast("long"))
    found = _with_copies(refined, id_col).unionByName(alone, allowMissingColumns=True)
    first = F.when(F.col("group_size").isNull(), F.col(id_col)).otherwise(F.col("keep_id"))
    return found.select(
        *columns_of(docs),
        first.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col(id_col).eqNullSafe(first).alias("kept"),
    )


def without_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", prefix: int = 256) -> DataFrame:
    """One row of each group of equal texts: the one that ``mark_exact_copies`` keeps, once even if its id repeats or is null.

    Only texts that may have a copy are shuffled; the others stay where they are.
    Columns that begin with an underscore are left out."""
    docs = without_names(docs)
    refined = _refined(docs, text_col, prefix)
    found = _with_copies(refined, id_col)
    first = found.where(F.col("group_size").isNull() | F.col(id_col).eqNullSafe(F.col("keep_id"))).drop("keep_id", "group_size")
    kept = one_of_each(first, F.col("_length"), F.col("_hash"))
    return refined.where("_hash is null").unionByName(kept).select(*columns_of(docs))
