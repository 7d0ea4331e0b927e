"""Scalar Column functions: parsing, text keys, display formatting and decision rules."""

from marketlake.functions.formatting import esg_text, fixed, format_metric, price_text, rating_text, return_text
from marketlake.functions.parsing import (
    MISSING_TOKENS,
    null_missing,
    to_day,
    to_int_or_zero,
    to_long,
    to_number,
    to_number_lenient,
    to_utc_day,
    to_utc_instant,
    utc_date,
)
from marketlake.functions.rules import (
    esg_band,
    rating_band,
    recommend,
    recommend_with_sentiment,
    return_direction,
    trend_label,
)
from marketlake.functions.text import (
    company_name_key,
    fill_unknown,
    name_key,
    null_sentinels,
    review_name_key,
    strip_text,
    symbol_key,
    title_case,
)

__all__ = [
    "MISSING_TOKENS",
    "company_name_key",
    "esg_band",
    "esg_text",
    "fill_unknown",
    "fixed",
    "format_metric",
    "name_key",
    "null_missing",
    "null_sentinels",
    "price_text",
    "rating_band",
    "rating_text",
    "recommend",
    "return_direction",
    "return_text",
    "review_name_key",
    "strip_text",
    "symbol_key",
    "title_case",
    "to_day",
    "to_int_or_zero",
    "to_long",
    "to_number",
    "to_number_lenient",
    "to_utc_day",
    "to_utc_instant",
    "trend_label",
    "utc_date",
]
