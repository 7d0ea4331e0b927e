"""Matching employer reviews to listed companies by name keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.text import company_name_key, review_name_key


def match_reviews_to_companies(reviews: DataFrame, companies: DataFrame) -> DataFrame:
    """Inner equi-join of reviews and companies on their asymmetric name keys.

    The review key comes from ``name``; the company key from ``shortname``, or
    ``company_name`` where shortname is null.  Equal keys on either side multiply
    rows.  Returns every review column plus ``company_id`` and ``company_symbol``.
    Company profiles are one row per company, so AQE normally broadcasts them."""
    review_cols = reviews.columns
    r = reviews.withColumn("_name_key", review_name_key(F.col("name")))
    c = companies.select(
        company_name_key(F.coalesce(F.col("shortname"), F.col("company_name"))).alias("_name_key"),
        F.col("company_id"),
        F.col("symbol").alias("company_symbol"),
    ).where(F.col("_name_key").isNotNull())
    return r.join(c, "_name_key", "inner").select(*[F.col(f"`{x}`") for x in review_cols], "company_id", "company_symbol")
