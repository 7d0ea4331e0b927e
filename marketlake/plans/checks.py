"""Validation of built stars before publishing, and per-build stage counts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.operators.keys import foreign_key_orphans, primary_key_violations
from marketlake.plans.silver import Star


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def star_tables(stars: list[Star]) -> dict[str, DataFrame]:
    """Every stored table of the given stars, by name."""
    out: dict[str, DataFrame] = {}
    for s in stars:
        out.update(s.tables())
    return out


def primary_key_checks(stars: list[Star], written: dict[str, DataFrame] | None = None) -> DataFrame:
    """(constraint, violations) for the primary key of every fact and dimension.

    Tables in ``written`` are read there instead of being built for the check."""
    tables = star_tables(stars) | (written or {})
    frames = [
        primary_key_violations(tables[t], key, f"{t}.{key}") for s in stars for t, key in s.primary_keys.items()
    ]
    return union_all(frames)


def foreign_key_checks(stars: list[Star], written: dict[str, DataFrame] | None = None) -> DataFrame:
    """(constraint, violations) for every declared foreign key.

    Tables in ``written`` are read there: stored tables of the stars, and parents
    not among them (the company fact of the review star, when checked alone)."""
    tables = star_tables(stars) | (written or {})
    frames = [
        foreign_key_orphans(tables[child], col, tables[parent], pcol, f"{child}.{col}->{parent}.{pcol}")
        for s in stars
        for child, col, parent, pcol in s.foreign_keys
    ]
    return union_all(frames)


def stage_counts(stars: list[Star], index_raw: DataFrame, index_kept: DataFrame) -> DataFrame:
    """(job, stage, rows): rows extracted and kept by every build; 0 is a valid count."""
    jobs = {"company": "company_star", "reviews": "review_star", "risk": "risk_star",
            "prices": "price_star", "history": "history_star"}
    frames = []
    for s in stars:
        job = jobs[s.name]
        frames.append(s.extracted.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(job).alias("job"), F.lit("extracted").alias("stage"), "rows"))
        # The cleaned rows are the fact's rows, before keys are looked up and numbered.
        kept = s.fact if s.cleaned is None else s.cleaned
        frames.append(kept.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(job).alias("job"), F.lit("kept").alias("stage"), "rows"))
    frames.append(index_raw.agg(F.count(F.lit(1)).alias("rows")).select(F.lit("index_clean").alias("job"), F.lit("extracted").alias("stage"), "rows"))
    frames.append(index_kept.agg(F.count(F.lit(1)).alias("rows")).select(F.lit("index_clean").alias("job"), F.lit("kept").alias("stage"), "rows"))
    return union_all(frames).select("job", "stage", F.col("rows").cast("long"))
