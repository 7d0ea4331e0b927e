"""Display texts for the company page.

``format_number`` rounds the exact binary value of the double to nearest (ties
to even), which is how printf-style formatting rounds, so 2.675 prints as
'2.67'; its thousands separators are removed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fixed(c: Column, digits: int) -> Column:
    """Fixed-point text of a double with ``digits`` decimals; null stays null."""
    return F.translate(F.format_number(c, digits), ",", "")


def format_metric(c: Column, digits: int, prefix: str = "", suffix: str = "", missing: str = "N/A") -> Column:
    """``prefix + fixed(c, digits) + suffix``, with ``missing`` in place of the number when null."""
    return F.concat(F.lit(prefix), F.coalesce(fixed(c, digits), F.lit(missing)), F.lit(suffix))


def rating_text(rating: Column) -> Column:
    """'4.2 / 5.0', or 'N/A / 5.0' when there is no rating."""
    return format_metric(rating, 1, suffix=" / 5.0")


def esg_text(esg: Column) -> Column:
    """ESG score with one decimal, or 'N/A'."""
    return format_metric(esg, 1)


def price_text(price: Column) -> Column:
    """'$' and the price with two decimals, or '$N/A'."""
    return format_metric(price, 2, prefix="$")


def return_text(ret: Column) -> Column:
    """Return with two decimals and '%', or 'N/A'."""
    return F.when(ret.isNull(), F.lit("N/A")).otherwise(F.concat(fixed(ret, 2), F.lit("%")))
