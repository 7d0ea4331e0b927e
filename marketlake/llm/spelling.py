"""Grouping spelling variants: words that differ by one letter, led by the form that is used most."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.llm.frames import checkpointed
from marketlake.llm.words import count_words

#: Runs of Latin letters, all of them in the first 256 code points.
LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
#: Marks the end of a word in its rotations.
END = " "


def letter_runs(text: bytes, min_length: int = 1) -> list[bytes]:
    """The runs of letters of at least ``min_length``, with A to Z in lower case."""
    return [run.encode() for run in LETTERS.findall(text.lower().decode()) if len(run) >= min_length]


def spelling_variants(docs: DataFrame, text_col: str = "text", min_length: int = 6, min_count: int = 5, ratio: int = 5) -> DataFrame:
    """Every word of the texts with the form it is a variant of: (word, form, root, n, n_near, form_n).

    Words are runs of Latin letters with at least ``min_length`` letters and
    ``min_count`` occurrences (n).  Two words are near if one letter inserted,
    deleted or replaced turns one into the other; n_near counts a word's near
    words.  Its form is the near word with most occurrences, the first in
    code-point order of equal ones, if that has at least ``ratio`` times the word's
    own; otherwise form and form_n are null.  The root is the last form that
    following forms leads to, or the word itself.  Null and empty texts have no words."""
    runs = count_words(docs, text_col, lambda text: letter_runs(text, min_length))
    words = checkpointed(runs.where(F.col("n") >= min_count))
    near = near_words(words)
    leads = F.col("most_n") >= F.col("n") * ratio
    formed = words.join(near, "word", "left").select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(leads, F.col("most")).alias("form"),
        F.when(leads, F.col("most_n")).alias("form_n"),
    )
    formed = checkpointed(formed)
    roots = last_forms(formed.where("form is not null").select("word", "form"))
    return formed.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def near_words(words: DataFrame) -> DataFrame:
    """(word, n_near, most, most_n) for each of the distinct ``words`` (word, n) that has a near word; most is the most frequent one.

    Each word is written with an end mark and rotated.  If a letter of a word is
    left out, the rotation that starts after it reads the same for every word that
    has another letter in that place, and is a whole rotation of the word that has
    none there.  So near words meet where the sorted rotations agree.  At most one
    word for each letter of the alphabet shares such a place, and each learns there
    how many others there are and which is the most frequent; pairs are never listed."""
    length = F.length("word")

    def rotation(start: Column, gap: int) -> Column:
        rest = F.substring(F.col("word"), start + 1 + gap, length)
        return F.concat(rest, F.lit(END), F.substring(F.col("word"), F.lit(1), start))

    def letter(at: Column) -> Column:
        return F.substring(F.col("word"), at, F.lit(1))

    def without_letter(at: Column) -> Column:
        # Leaving out any letter of a run such as "ss" gives the same shorter word; the run's first one stands for it.
        counts = (at == 0) | (letter(at) != letter(at + 1))
        return F.struct(rotation(at, 1).alias("place"), F.lit(False).alias("whole"), counts.alias("counts"))

    def whole(at: Column) -> Column:
        return F.struct(rotation(at, 0).alias("place"), F.lit(True).alias("whole"), F.lit(True).alias("counts"))

    places = F.concat(
        F.transform(F.sequence(F.lit(0), length - 1), without_letter), F.transform(F.sequence(F.lit(0), length), whole)
    )
    rotations = words.select("word", "n", F.inline(places))

    use = F.struct((-F.col("n")).alias("less"), F.col("word").alias("word"))
    longer, shorter = F.when(~F.col("whole"), use), F.when(F.col("whole"), use)
    dropped = F.when(F.col("counts"), longer)
    sorted_ = Window.partitionBy("place").orderBy(F.desc("n"), "word")
    first, last = Window.unboundedPreceding, Window.unboundedFollowing
    every, earlier, later = sorted_.rowsBetween(first, last), sorted_.rowsBetween(first, -1), sorted_.rowsBetween(1, last)
    replaced = F.least(F.min(longer).over(earlier), F.min(longer).over(later))
    seen = rotations.select(
        "word",
        F.when(F.col("whole"), F.count(dropped).over(every))
        .otherwise(F.count(longer).over(every) - 1 + F.when(F.col("counts"), F.count(shorter).over(every)).otherwise(0))
        .alias("others"),
        F.when(F.col("whole"), F.min(dropped).over(every))
        .otherwise(F.least(replaced, F.when(F.col("counts"), F.min(shorter).over(every))))
        .alias("most"),
    )
    found = seen.where("others > 0").groupBy("word").agg(F.sum("others").alias("n_near"), F.min("most").alias("most"))
    return found.select("word", "n_near", F.col("most")["word"].alias("most"), (-F.col("most")["less"]).alias("most_n"))


def last_forms(forms: DataFrame) -> DataFrame:
    """(word, root) for each (word, form): where following forms ends.

    A form is used more than its word, so there are no circles.  Each round
    doubles the steps that a row has gone."""
    steps = checkpointed(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = checkpointed(steps.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"))
        steps = joined.drop("next")
        if joined.where("next is not null").isEmpty():
            return steps
