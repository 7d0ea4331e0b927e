"""Decision rules of the report pages, as native ``when`` chains.

Labels are output values of the pages and stay in Spanish.  Every comparison
with null is false, exactly as SQL evaluates it, so the first rule whose
condition is true wins and null inputs fall through to the 'otherwise' rule.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Price-trend labels: up, down and neutral.
TREND_UP = "ALCISTA"
TREND_DOWN = "BAJISTA"
TREND_NEUTRAL = "NEUTRA"

# Recommendation labels and their display colours.
BUY = "COMPRA"
STRONG_BUY = "COMPRA FUERTE"
MODERATE_BUY = "COMPRA MODERADA"
HOLD = "MANTENER"
NEUTRAL = "NEUTRA"
AVOID = "EVITAR"
SELL = "VENTA / EVITAR"
GREEN, RED, BLACK, ORANGE = "green", "red", "black", "orange"

# Analyst-style rating bands, ESG bands and return directions.
RATING_STRONG_BUY = "Compra Fuerte"
RATING_HOLD = "Mantener"
RATING_SELL = "Venta"
ESG_HIGH = "Riesgo Alto"
ESG_MODERATE = "Riesgo Moderado"
GROWTH = "Crecimiento"
DECLINE = "Caída"


def trend_label(trend_pct: Column, threshold: float = 5.0) -> Column:
    """'ALCISTA' at or above +threshold percent, 'BAJISTA' at or below -threshold,
    else 'NEUTRA'; null stays null.  Judged on the unrounded value."""
    return (
        F.when(trend_pct >= threshold, F.lit(TREND_UP))
        .when(trend_pct <= -threshold, F.lit(TREND_DOWN))
        .when(trend_pct.isNotNull(), F.lit(TREND_NEUTRAL))
    )


def _decision(label: str, color: str, reason: str) -> Column:
    return F.struct(F.lit(label).alias("recommendation"), F.lit(color).alias("color"), F.lit(reason).alias("reason"))


def recommend(trend: Column, ret: Column, esg: Column) -> Column:
    """Base buy/hold/sell decision from the price trend, the annual return in
    percent and the ESG risk score, as a struct (recommendation, color, reason);
    reason names the rule that fired."""
    neutral = trend.isNull() | (trend == TREND_NEUTRAL)
    up = trend == TREND_UP
    down = trend == TREND_DOWN
    return (
        F.when(neutral & (ret > 10) & (esg.isNull() | (esg < 20)), _decision(BUY, GREEN, "rule1"))
        .when(neutral & ((ret < 0) | (esg > 35)), _decision(AVOID, RED, "rule2"))
        .when(neutral, _decision(NEUTRAL, BLACK, "rule3"))
        .when(up & (ret > 20) & (esg.isNull() | (esg < 30)), _decision(STRONG_BUY, GREEN, "rule4"))
        .when(up, _decision(HOLD, ORANGE, "rule5"))
        .when(down & (esg > 30) & (ret.isNull() | (ret < 0)), _decision(SELL, RED, "rule6"))
        .when(down, _decision(HOLD, ORANGE, "rule7"))
    )


def recommend_with_sentiment(base: Column, color: Column, reason: Column, positive_pct: Column) -> Column:
    """Adjust a base decision by the share of positive headlines ``positive_pct``.

    Bands are exclusive and the first matching case applies; every other pair,
    and a null share, keeps the base decision ('EVITAR' never changes)."""
    p = positive_pct
    keep = F.struct(base.alias("recommendation"), color.alias("color"), reason.alias("reason"))
    return (
        F.when((p >= 75) & base.isin(BUY, HOLD), _decision(STRONG_BUY, GREEN, "sent1"))
        .when((p >= 75) & (base == NEUTRAL), _decision(BUY, GREEN, "sent2"))
        .when((p <= 25) & base.isin(SELL, HOLD), _decision(SELL, RED, "sent3"))
        .when((p <= 25) & (base == STRONG_BUY), _decision(HOLD, ORANGE, "sent4"))
        .when((p > 60) & (p < 75) & (base == HOLD), _decision(MODERATE_BUY, GREEN, "sent5"))
        .when((p > 25) & (p < 40) & (base == STRONG_BUY), _decision(HOLD, ORANGE, "sent6"))
        .otherwise(keep)
    )


def rating_band(rating: Column) -> Column:
    """'Compra Fuerte' from 4.5, 'Mantener' from 3.0, else 'Venta'; null stays null."""
    return (
        F.when(rating >= 4.5, F.lit(RATING_STRONG_BUY))
        .when(rating >= 3.0, F.lit(RATING_HOLD))
        .when(rating.isNotNull(), F.lit(RATING_SELL))
    )


def esg_band(esg: Column) -> Column:
    """'Riesgo Alto' above 30, else 'Riesgo Moderado'; null stays null."""
    return F.when(esg > 30, F.lit(ESG_HIGH)).when(esg.isNotNull(), F.lit(ESG_MODERATE))


def return_direction(ret: Column) -> Column:
    """'Crecimiento' for a positive return, 'Caída' for a negative one, null for 0 or null."""
    return F.when(ret > 0, F.lit(GROWTH)).when(ret < 0, F.lit(DECLINE))
