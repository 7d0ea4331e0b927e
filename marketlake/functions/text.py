"""Text cleaning and key functions for names, symbols and categories.

All are native Column expressions (Java regular expressions run inside the JVM),
applied to whole tables at once.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.strip sees it: tab, newline, vertical tab, form
# feed, carriage return, the information separators U+001C..U+001F, space,
# next line, no-break space, ogham space, the spaces U+2000..U+200A, line and
# paragraph separators, narrow no-break space, medium mathematical space and
# ideographic space.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Letters that have case (Python's notion of "cased"), used by title_case.
_CASED = r"\p{IsUppercase}\p{IsLowercase}\p{IsTitlecase}"

# Substrings removed from review employer names before matching, in this order
# (after ' and ' is deleted and ' & ' becomes 'and'); case-sensitive.
REVIEW_NAME_DELETIONS = [
    " services",
    " stores",
    " solutions",
    " global",
    " technologies",
    ",",
    ".",
    " inc",
    " corp",
    " co",
]

# Texts that mean "missing" in review count and interview columns (any case).
REVIEW_NULL_SENTINELS = ["nan", "none"]


def strip_text(c: Column) -> Column:
    """Remove all leading and trailing Unicode white space (tabs, newlines and
    no-break spaces included); inner characters are kept."""
    return F.trim(c, F.lit(WHITE_SPACE))


def symbol_key(c: Column) -> Column:
    """Canonical symbol: stripped and upper-cased; an empty result is null."""
    s = F.upper(strip_text(c))
    return F.when(s != "", s)


def name_key(c: Column) -> Column:
    """Lookup key for company names: stripped and lower-cased."""
    return F.lower(strip_text(c))


def fill_unknown(c: Column) -> Column:
    """Null or empty category text becomes 'Unknown'."""
    return F.when(c.isNull() | (c == ""), F.lit("Unknown")).otherwise(c)


def title_case(c: Column) -> Column:
    """Python-style title case: a cased letter directly after a cased letter is
    lower-cased, any other cased letter is upper-cased, everything else is kept.

    ``'at&t'`` gives ``'At&T'`` and ``"o'reilly auto"`` gives ``"O'Reilly Auto"``
    (unlike Spark's initcap, which only capitalises after spaces).  The first
    letter of a run is title-cased, so ``'ß'`` becomes ``'Ss'``.
    """
    runs = F.regexp_extract_all(c, F.lit(f"([{_CASED}]+|[^{_CASED}]+)"), 1)

    def cap(run: Column) -> Column:
        head = F.upper(F.substring(run, 1, 1))
        titled = F.concat(F.substring(head, 1, 1), F.lower(F.substring(head, 2, 8)), F.lower(F.substring(run, 2, 1 << 30)))
        return F.when(run.rlike(f"^[{_CASED}]"), titled).otherwise(run)

    return F.when(c.isNotNull(), F.array_join(F.transform(runs, cap), ""))


def null_sentinels(c: Column) -> Column:
    """Stripped text, except that 'nan' and 'none' in any case become null."""
    s = strip_text(c)
    return F.when(~F.lower(s).isin(REVIEW_NULL_SENTINELS), s)


def review_name_key(c: Column) -> Column:
    """Matching key of a review's employer name.

    Case-sensitive, in order: delete ' and ', replace ' & ' by 'and', delete each
    of REVIEW_NAME_DELETIONS, then lower-case.  No stripping, so ' Inc' survives
    and ' corp' also matches inside words (asymmetric on purpose: it is the
    matching rule the review feed was curated against)."""
    k = F.replace(c, F.lit(" and "), F.lit(""))
    k = F.replace(k, F.lit(" & "), F.lit("and"))
    for part in REVIEW_NAME_DELETIONS:
        k = F.replace(k, F.lit(part), F.lit(""))
    return F.lower(k)


def company_name_key(c: Column) -> Column:
    """Matching key of a listed company's name: delete ',' and '.', lower-case."""
    return F.lower(F.translate(c, ",.", ""))
