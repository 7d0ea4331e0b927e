"""Dropping boilerplate lines: lines that too many of a site's pages repeat."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.frames import checkpointed, columns_of, source_key, text_of, without_names

#: Boilerplate lines that may be sent to every executor: 16 bytes each, so 16 MB.
BROADCAST_LINES = 1_000_000


def _line_hash(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def boilerplate_lines(docs: DataFrame, text_col: str, site_col: str, ratio: float, min_pages: int) -> DataFrame:
    """(_site, _lines): hashes of the lines that at least ``min_pages`` and more than ``ratio`` of a site's pages contain.

    Pages of a site with the same lines are copies and count as one page.
    A site has at most (lines per page / ratio) of them, however many pages it has."""
    pages = docs.select(
        source_key(site_col).alias("_site"),
        F.array_distinct(F.transform(F.filter(F.split(text_of(text_col), "\n"), lambda x: F.trim(x) != ""), _line_hash)).alias("_found"),
    ).distinct()
    # The site's total is counted as line null, in the same pass over the text.
    lines = pages.select("_site", F.explode(F.array_append("_found", F.lit(None).cast("long"))).alias("_line"))
    counts = checkpointed(lines.groupBy("_site", "_line").agg(F.count("*").alias("_n")).where(F.col("_line").isNull() | (F.col("_n") >= min_pages)))
    totals = counts.where("_line is null").select("_site", F.col("_n").alias("_pages"))
    common = counts.where("_line is not null").join(totals, "_site").where(F.col("_n") / F.col("_pages") > ratio)
    return common.groupBy("_site").agg(F.collect_list("_line").alias("_lines"))


def drop_boilerplate(
    docs: DataFrame, text_col: str = "text", site_col: str = "source", ratio: float = 0.02, min_pages: int = 3
) -> DataFrame:
    """Remove lines found on more than ``ratio`` of their site's pages (and on ``min_pages`` or more) from every text.

    Lines are compared without spaces around them; blank lines stay, and a line
    that a page repeats counts once for it.  Copies of a page, with all lines the
    same, count as one page, so that a page does not lose its text for having
    been copied.  Adds n_lines and n_dropped to
    ``docs``.  A null text stays null and has no lines; a null site is a site of
    its own.  Columns of ``docs`` named like the new ones, or beginning with an
    underscore, are left out."""
    docs = without_names(docs, "n_lines", "n_dropped")
    common = checkpointed(boilerplate_lines(docs, text_col, site_col, ratio, min_pages))
    size = common.agg(F.coalesce(F.sum(F.size("_lines")), F.lit(0))).first()[0]
    joined = docs.withColumn("_site", source_key(site_col)).join(
        F.broadcast(common) if size <= BROADCAST_LINES else common, "_site", "left"
    )
    lines = F.split(text_col, "\n")
    kept = F.filter(lines, lambda x: ~F.array_contains("_lines", _line_hash(x)) | (F.trim(x) == ""))
    cleaned = joined.withColumn("_kept", F.when(F.col("_lines").isNull(), lines).otherwise(kept))
    n_lines = F.coalesce(F.size(lines), F.lit(0))
    text = F.when(F.size("_kept") < F.size(lines), F.array_join("_kept", "\n")).otherwise(F.col(text_col))
    return cleaned.withColumns(
        {
            "n_lines": F.when(F.col(text_col).isNull(), 0).otherwise(n_lines).cast("long"),
            "n_dropped": F.when(F.col(text_col).isNull(), 0).otherwise(F.size(lines) - F.size("_kept")).cast("long"),
            "_cleaned": text,
        }
    ).select(
        *[F.col("_cleaned").alias(text_col) if c == text_col else e for c, e in zip(docs.columns, columns_of(docs), strict=True)],
        "n_lines",
        "n_dropped",
    )
