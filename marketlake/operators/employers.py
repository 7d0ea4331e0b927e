"""How employees judge listed companies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.parsing import to_number
from marketlake.functions.text import symbol_key
from marketlake.operators.matching import match_reviews_to_companies
from marketlake.sources.documents import document_map

#: Review columns that hold a JSON object from aspect to score.
SURVEYS = ["happiness", "ratings", "interview_experience"]


def _scores(reviews: DataFrame, *keys: str) -> DataFrame:
    """(keys..., survey, aspect, score) for every number in a review's surveys."""
    surveys = F.create_map(*[x for c in SURVEYS for x in (F.lit(c), document_map(F.col(c)))])
    each = reviews.select(*keys, F.explode(surveys).alias("survey", "answers")).select(*keys, "survey", F.explode("answers").alias("aspect", "text"))
    return each.select(*keys, "survey", "aspect", to_number(F.col("text")).alias("score")).where("score is not null")


def employer_scores(reviews: DataFrame, companies: DataFrame) -> DataFrame:
    """Mean score of each listed company for each aspect of each survey, beside that of all reviewed employers.

    Repeated review rows count once, and a review counts once for a symbol however
    many of its company rows match.  Scales differ between surveys."""
    once = reviews.distinct()
    everyone = _scores(once).groupBy("survey", "aspect").agg(F.avg("score").alias("all_score"))
    matched = match_reviews_to_companies(once, companies).withColumn("symbol", symbol_key(F.col("company_symbol")))
    listed = matched.where("symbol is not null").select(*reviews.columns, "symbol").distinct()
    scores = _scores(listed, "symbol").groupBy("symbol", "survey", "aspect")
    return scores.agg(F.count("*").alias("reviews"), F.avg("score").alias("score")).join(everyone, ["survey", "aspect"]).select(
        "symbol", "survey", "aspect", "reviews", "score", "all_score"
    )
