"""Filtering URLs by site rules and by a character language-model ratio."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.frames import checkpointed, columns_of, without_names

#: (host and path prefix, verdict). A rule fits its host and all subdomains.
RULES = (
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
)

#: Characters that the models tell apart; digits count as 0, all others as ~.
#: At most len(ALPHABET) ** 3 contexts exist, which bounds the model's table.
ALPHABET = "abcdefghijklmnopqrstuvwxyz0-._/:?#[]@!$&'()*+,;=%^~"


def ascii_lower(text: Column) -> Column:
    """A-Z lower-cased, every other character as it is."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def with_host_and_path(urls: DataFrame, url_col: str = "url") -> DataFrame:
    """Add host (lower-cased A-Z) and path; both empty for a null URL or one without ``://``."""
    rest = F.regexp_extract(F.coalesce(F.col(url_col), F.lit("")), r"(?s)^.*?://(.*)$", 1)
    return urls.withColumns(
        {
            "host": ascii_lower(F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1)),
            "path": F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1),
        }
    )


def matching_rule(rules: tuple[tuple[str, str], ...]) -> Column:
    """The longest rule (text, verdict) that fits host and path, or null."""
    found = F.lit(None)
    for rule, verdict in sorted(rules, key=lambda r: len(r[0])):
        host, slash, path = rule.partition("/")
        fits = (F.col("host") == host) | F.endswith("host", F.lit("." + host))
        fits &= F.startswith("path", F.lit(slash + path))
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _grams(urls: DataFrame, key: list[str]) -> DataFrame:
    """One row per character of each URL's normalised text: ``gram``, the character and the two before it."""
    known = F.regexp_replace(ascii_lower(F.col("_url")), "[0-9]", "0")
    others = "[^" + "".join("\\" + c if not c.isalnum() else c for c in ALPHABET) + "]"
    text = F.concat(F.lit("^^"), F.regexp_replace(known, others, "~"), F.lit("^"))
    return urls.withColumn("_text", text).select(
        *key, F.explode(F.transform(F.sequence(F.lit(1), F.length("_text") - 2), lambda i: F.substr("_text", i, F.lit(3)))).alias("gram")
    )


def train_url_model(labelled: DataFrame, smoothing: float = 0.5) -> DataFrame:
    """Fit two smoothed variable-order Markov models, one on accepted and one on rejected URLs.

    ``labelled`` holds _url and _accepted (boolean).  Each model predicts a
    character from the two before it.  A context seen n times gives weight
    n / (n + k) to its own counts and the rest to the next shorter context,
    down to equal chances, so the order follows the evidence at every place.

    Returns (gram, weight): the log-likelihood difference of the gram's last
    character, for every gram that either class has, at most 51 ** 3 of them."""
    grams = _grams(labelled, ["_accepted"])
    counts = checkpointed(
        grams.groupBy("gram").agg(
            F.count_if("_accepted").cast("double").alias("n_accepted"), F.count_if(~F.col("_accepted")).cast("double").alias("n_rejected")
        )
    )
    table = counts.select("gram")
    strength = smoothing * len(ALPHABET)
    chances = {"accepted": F.lit(1.0 / len(ALPHABET)), "rejected": F.lit(1.0 / len(ALPHABET))}
    for order in range(3):
        seen, context = F.substr("gram", F.lit(3 - order)), F.substring("gram", 3 - order, order)
        for label, column in ((f"_seen{order}", seen), (f"_context{order}", context)):
            sums = counts.groupBy(column.alias("_key")).agg(*[F.sum(f"n_{c}").alias(f"{label}_{c}") for c in chances])
            table = table.withColumn("_key", column).join(sums, "_key").drop("_key")
        chances = {
            c: (F.col(f"_seen{order}_{c}") + strength * shorter) / (F.col(f"_context{order}_{c}") + strength)
            for c, shorter in chances.items()
        }
    return table.select("gram", (F.log(chances["accepted"]) - F.log(chances["rejected"])).alias("weight"))


def score_urls(urls: DataFrame, model: DataFrame) -> DataFrame:
    """(_url, score): the log-likelihood difference per character of each distinct URL; above 0, accepted is likelier."""
    distinct = urls.select("_url").where("_url != ''").distinct()
    # The model's table has a fixed greatest size, so it can go to every executor.
    weights = _grams(distinct, ["_url"]).join(F.broadcast(model), "gram", "left")
    return weights.groupBy("_url").agg(F.avg(F.coalesce("weight", F.lit(0.0))).alias("score"))


def calibrated_threshold(scored: DataFrame, bins: int = 1000) -> float:
    """The score that best separates labelled URLs, by the mean of both classes' hit rates.

    ``scored`` holds _accepted and score.  Only the counts of ``bins`` score
    ranges reach the driver.  0 if a class is missing."""
    span = scored.agg(F.min("score"), F.max("score")).first()
    if span[0] is None or span[0] == span[1]:
        return 0.0
    low, width = span[0], (span[1] - span[0]) / bins
    place = F.least(F.floor((F.col("score") - low) / width), F.lit(bins - 1))
    counts = scored.groupBy(place.alias("bin")).agg(F.count_if("_accepted").alias("a"), F.count_if(~F.col("_accepted")).alias("r"))
    rows = sorted(counts.collect())
    accepted, rejected = sum(r.a for r in rows), sum(r.r for r in rows)
    if not accepted or not rejected:
        return 0.0
    best, threshold, a, r = 1.0, low, accepted, 0
    for row, above in pairwise(rows):
        a, r = a - row.a, r + row.r
        if a / accepted + r / rejected > best:
            # In the middle of the gap between the two score ranges.
            best, threshold = a / accepted + r / rejected, low + (row.bin + 1 + above.bin) / 2 * width
    return threshold


def judge_urls(
    pages: DataFrame, labelled: DataFrame | None = None, url_col: str = "url", rules: tuple[tuple[str, str], ...] = RULES
) -> DataFrame:
    """Add host, path, rule, score and verdict (allow or block) to every row of ``pages``.

    The longest rule that fits a URL decides.  Where none fits, the language
    models do: they learn from ``labelled`` (columns url and accepted), or by
    default from the URLs of ``pages`` that rules decide, and so extend the
    rules' policy to the rest.  A null or empty URL has no score and is allowed;
    without labelled URLs of both kinds the threshold is 0.  Columns of
    ``pages`` named like the new ones, or beginning with an underscore, are
    left out."""
    pages = without_names(pages, "host", "path", "rule", "score", "verdict")
    judged = with_host_and_path(pages, url_col).withColumns(
        {"_rule": matching_rule(rules), "_url": F.coalesce(F.col(url_col), F.lit(""))}
    )
    if labelled is None:
        known = judged.where("_rule is not null").select("_url", (F.col("_rule.verdict") == "allow").alias("_accepted"))
    else:
        known = labelled.select(F.coalesce("url", F.lit("")).alias("_url"), F.coalesce("accepted", F.lit(True)).alias("_accepted"))
    known = checkpointed(known.distinct())
    model = checkpointed(train_url_model(known))
    threshold = calibrated_threshold(known.join(score_urls(known, model), "_url"))
    scored = judged.join(score_urls(judged, model), "_url", "left")
    verdict = F.when(F.col("score") < threshold, "block").otherwise("allow")
    return scored.select(
        *columns_of(pages),
        "host",
        "path",
        F.col("_rule.rule").alias("rule"),
        "score",
        F.coalesce("_rule.verdict", verdict).alias("verdict"),
    )
