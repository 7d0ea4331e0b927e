"""Finding personal data: patterns propose spans, checksums confirm them, context words adjust their score."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.frames import columns_of, text_of, without_names


@dataclass(frozen=True)
class Kind:
    """A kind of personal data.

    ``pattern`` matches leftmost and without overlap; it never backtracks into
    what it has read, so its cost grows with the text alone.  ``confirm``
    checks a match.  ``score`` rises by CONTEXT_BONUS if ``context`` (a
    pattern over lower-cased text) occurs just before or after the span."""

    name: str
    pattern: str
    confirm: Callable[[Column], Column]
    score: float
    context: str


CONTEXT_BONUS = 0.3
CONTEXT_CHARACTERS = 40
ACCEPTED = 0.5
MATCHES_IN_BLOCK = 64
#: Texts with matches are cut into pages, as finding a place in a long text means counting its characters from the start.
PAGE_CHARACTERS = 1024


def digits_of(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """The Luhn checksum of payment cards, over a text of digits."""
    doubled = F.transform(
        F.split(F.reverse(digits), ""),
        lambda c, i: F.when(i % 2 == 0, c.cast("int")).otherwise(c.cast("int") * 2 - F.when(c.cast("int") > 4, 9).otherwise(0)),
    )
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + d) % 10 == 0


def passes_mod_97(account: Column) -> Column:
    """The ISO 7064 mod-97 checksum of bank account numbers: first four characters last, A to Z as 10 to 35, remainder 1."""
    plain = F.replace(account, F.lit(" "), F.lit(""))
    moved = F.concat(F.substr(plain, F.lit(5)), F.substring(plain, 1, 4))
    remainder = F.aggregate(
        F.split(moved, ""),
        F.lit(0),
        lambda r, c: F.when(c >= "A", r * 100 + F.ascii(c) - 55).otherwise(r * 10 + F.ascii(c) - 48) % 97,
    )
    return remainder == 1


def _ip_parts_fit(match: Column) -> Column:
    return F.forall(F.split(match, r"\."), lambda part: part.cast("double") <= 255)


def _card_number(match: Column) -> Column:
    digits = digits_of(match)
    return F.when(F.length(digits).between(16, 19), passes_luhn(digits)).otherwise(False)


#: Characters of a bank account number (IBAN) by its country code, both included.
IBAN_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK FI FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST",
    26: "DZ IR IS TR",
    27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}


def _iban_pattern() -> str:
    """Account numbers in the length of their country, so that a match ends there whatever follows."""
    countries = [rf"(?:{codes.replace(' ', '|')})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{n - 4}}}+" for n, codes in IBAN_LENGTHS.items()]
    return rf"\b(?=[A-Z]{{2}}[0-9]{{2}})(?:{'|'.join(countries)})\b"


KINDS = (
    Kind(
        "email",
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda match: F.lit(True),
        0.9,
        "mail|contact",
    ),
    Kind("ip", r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _ip_parts_fit, 0.6, r"\bip\b|address|server|host"),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", _card_number, 0.7, "card|visa|master|credit|pay"),
    Kind(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: F.length(digits_of(match)).between(8, 15),
        0.6,
        "phone|call|tel|mobile|fax",
    ),
    Kind("iban", _iban_pattern(), passes_mod_97, 0.9, "iban|bank|account|konto"),
    Kind(
        "ssn",
        r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])",
        lambda match: F.lit(True),
        0.3,
        r"\bssn\b|social security|tax id",
    ),
)

#: Kinds whose confirmed matches are reported whatever their score.
ALWAYS = ("email", "ip", "card", "phone")


def _matches(gaps: Column, hits: Column) -> Column:
    """Each match with its place: (start, end, hit), from the matches and the texts between them.

    Appending to an array copies it, so matches are placed in blocks and the blocks
    joined at the end: the time grows with the number of matches, not with its square."""
    placed = "array<struct<start:int,end:int,hit:string>>"

    def after(spans: Column, otherwise: Column) -> Column:
        return F.coalesce(F.try_element_at(spans, F.lit(-1))["end"], otherwise)

    def place(spans: Column, i: Column, offset: Column) -> Column:
        start = after(spans, offset) + F.length(F.get(gaps, i))
        hit = F.get(hits, i)
        return F.array_append(spans, F.struct(start.alias("start"), (start + F.length(hit)).alias("end"), hit.alias("hit")))

    def place_block(blocks: Column, first: Column) -> Column:
        offset = after(F.try_element_at(blocks, F.lit(-1)), F.lit(0))
        block = F.sequence(first, F.least(first + MATCHES_IN_BLOCK, F.size(hits)) - 1)
        return F.array_append(blocks, F.aggregate(block, F.array().cast(placed), lambda spans, i: place(spans, i, offset)))

    firsts = F.sequence(F.lit(0), F.size(hits) - 1, F.lit(MATCHES_IN_BLOCK))
    return F.flatten(F.aggregate(firsts, F.array().cast(f"array<{placed}>"), place_block))


def _context(pages: Column, start: Column, length: Column) -> Column:
    """``length`` characters of a text, at most a page, from ``start``, from the one or two of its pages that hold them."""
    page = F.floor(start / PAGE_CHARACTERS).cast("int")
    both = F.concat(F.coalesce(F.get(pages, page), F.lit("")), F.coalesce(F.get(pages, page + 1), F.lit("")))
    return F.substr(both, start - page * PAGE_CHARACTERS + 1, length)


def find_personal_data(docs: DataFrame, text_col: str = "text", kinds: tuple[Kind, ...] = KINDS) -> DataFrame:
    """Add ``spans``: an array of (kind, start, end, score), by kind in the order of ``kinds``, then by start.

    Places count code points from 0, the end is exclusive.  A match that its
    checksum or range check rejects is dropped, and the search goes on after
    it.  Confirmed matches of the kinds in ALWAYS are all reported, others from
    a score of ACCEPTED on.  A null or empty text has no spans.  Columns of
    ``docs`` named ``spans``, or beginning with an underscore, are left out."""
    docs = without_names(docs, "spans")
    found = docs.withColumn("_text", text_of(text_col))
    found = found.withColumns({f"_{k.name}": F.regexp_extract_all("_text", F.lit(k.pattern), F.lit(0)) for k in kinds})
    # Most texts have no match of a kind, and then are not split.
    some = {k.name: F.size(f"_{k.name}") > 0 for k in kinds}
    pages = F.regexp_extract_all("_text", F.lit(f"(?s).{{1,{PAGE_CHARACTERS}}}"), F.lit(0))
    found = found.withColumns(
        {f"_{k.name}_gaps": F.when(some[k.name], F.split("_text", k.pattern, -1)) for k in kinds}
        | {"_pages": F.when(reduce(or_, some.values()), pages)}
    )

    def confirmed(kind: Kind) -> Column:
        hits = F.col(f"_{kind.name}")

        def scored(m: Column) -> Column:
            before = F.greatest(m["start"] - CONTEXT_CHARACTERS, F.lit(0))
            near = F.concat(
                _context(F.col("_pages"), before, m["start"] - before), m["hit"], _context(F.col("_pages"), m["end"], F.lit(CONTEXT_CHARACTERS))
            )
            bonus = F.when(F.lower(near).rlike(kind.context), CONTEXT_BONUS).otherwise(0.0)
            return F.struct(
                F.lit(kind.name).alias("kind"),
                m["start"].cast("long").alias("start"),
                m["end"].cast("long").alias("end"),
                F.least(F.lit(1.0), F.lit(kind.score) + bonus).alias("score"),
            )

        spans = F.transform(F.filter(_matches(F.col(f"_{kind.name}_gaps"), hits), lambda m: kind.confirm(m["hit"])), scored)
        if kind.name not in ALWAYS:
            spans = F.filter(spans, lambda s: s["score"] >= ACCEPTED)
        return F.when(some[kind.name], spans).otherwise(F.array())

    return found.select(*columns_of(docs), F.concat(*[confirmed(k) for k in kinds]).alias("spans"))
