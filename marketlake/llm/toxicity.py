"""Toxicity scores from a small convolutional text classifier, trained on all labelled texts where they lie."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.llm.frames import saved, text_of, without_names

#: Upper case becomes lower case and ASCII punctuation a space.
_PLAIN = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)
)
WIDTHS = (1, 2, 3)
#: Of n times as many words, the square root of n copies of the model learn side by side.
WORDS_OF_ONE_COPY = 1_000_000


def words_of(text: bytes) -> list[bytes]:
    return text.translate(_PLAIN).split()


def hashes_of(text: bytes) -> np.ndarray:
    return np.array([xxhash.xxh32_intdigest(w) for w in words_of(text)], np.uint32)


def _parameters(table: np.ndarray, slots: int, filters: int) -> tuple[np.ndarray, list[np.ndarray], np.ndarray, np.ndarray]:
    """The words' vectors, filters, outputs and bias of a model, as views of the table that holds them all."""
    size, rest, at, banks = table.shape[1], table[slots:].reshape(-1), 0, []
    for width in WIDTHS:
        banks.append(rest[at : at + width * size * filters].reshape(width, size, filters))
        at += width * size * filters
    end = at + filters * len(WIDTHS)
    return table[:slots], banks, rest[at:end], rest[end : end + 1].reshape(())


@dataclass
class ToxicityModel:
    """Hashed word embeddings, filters over one to three words, the highest value of each filter, and a logistic layer.

    ``owners`` holds the hash of the word that owns each embedding row; words
    without a row share row 0, which stays zero.  ``thresholds`` has the score
    from which a text counts as toxic in each language, at None for all others."""

    owners: np.ndarray
    words: np.ndarray
    filters: list[np.ndarray]
    outputs: np.ndarray
    bias: float = 0.0
    thresholds: dict[str | None, float] = field(default_factory=lambda: {None: 0.5})

    def pooled(self, rows: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Each filter's highest value in a text, and the word it starts at.  ``rows`` ends with padding."""
        vectors, n = self.words[rows], len(rows) - max(WIDTHS) + 1
        tops, places = [], []
        for bank in self.filters:
            out = vectors[:n] @ bank[0]
            for j in range(1, len(bank)):
                out += vectors[j : j + n] @ bank[j]
            places.append(at := out.argmax(axis=0))
            tops.append(out[at, np.arange(len(at))])
        return np.maximum(np.concatenate(tops), 0), places

    def rows_of(self, hashes: np.ndarray) -> np.ndarray:
        """The embedding row of each hashed word, and padding."""
        slots = hashes % np.uint32(len(self.owners))
        rows = np.where(self.owners[slots] == hashes, slots, 0).astype(np.int32)
        return np.r_[rows, np.zeros(max(WIDTHS), np.int32)]

    def log_odds(self, hashes: np.ndarray) -> float:
        """The logarithm of the odds that a text of these hashed words is toxic."""
        return float(np.clip(self.pooled(self.rows_of(hashes))[0] @ self.outputs + self.bias, -30, 30))


def _sigmoid(x: float) -> float:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _first_table(owners: np.ndarray, size: int, filters: int, seed: int) -> np.ndarray:
    """The parameters of an untrained model."""
    rng, slots = np.random.default_rng(seed), len(owners)
    others = sum(WIDTHS) * size * filters + len(WIDTHS) * filters + 1
    table = np.zeros((slots - (-others // size), size), np.float32)
    words, banks, outputs, _ = _parameters(table, slots, filters)
    words[:] = rng.normal(0, 0.005, words.shape)
    words[owners == 0] = words[0] = 0
    for bank in banks:
        bank[:] = rng.normal(0, (len(bank) * size) ** -0.5, bank.shape)
    outputs[:] = 0.5
    return table


def _learn(model: ToxicityModel, table: np.ndarray, squares: np.ndarray, rows: list[np.ndarray], labels: list[int], weight: dict[int, float], rate: float, rng: np.random.Generator) -> None:
    """Adagrad, one text at a time, on ``table``, whose views the model's parameters are.

    ``squares`` has the sum of squared slopes of each parameter."""
    slots, size = model.words.shape
    used = sum(bank.size for bank in model.filters) + len(model.outputs) + 1
    others, past_others = table[slots:].reshape(-1)[:used], squares[slots:].reshape(-1)[:used]
    past_words, spans = squares[:slots], [np.arange(len(bank)) for bank in model.filters]
    for i in rng.permutation(len(rows)):
        top, places = model.pooled(rows[i])
        slope = weight[labels[i]] * (_sigmoid(top @ model.outputs + model.bias) - labels[i])
        if abs(slope) < 1e-3:
            continue
        back = np.split(slope * model.outputs * (top > 0), len(WIDTHS))
        near, moves, change = [], [], []
        for bank, at, span, delta in zip(model.filters, places, spans, back, strict=True):
            near.append(found := rows[i][at[:, None] + span])
            moves.append((bank.transpose(2, 0, 1) * delta[:, None, None]).reshape(-1, size))
            change.append((model.words[found].transpose(1, 2, 0) * delta).ravel())
        where, inverse = np.unique(np.concatenate([x.ravel() for x in near]), return_inverse=True)
        move = (np.arange(len(where))[:, None] == inverse).astype(np.float32) @ np.concatenate(moves)
        past_words[where] += move**2
        table[where] -= rate * move / np.sqrt(past_words[where])
        table[0] = 0
        step = np.concatenate([*change, slope * top, [slope]])
        past_others += step**2
        others -= rate * step / np.sqrt(past_others)


def labelled_words(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str, lang_col: str, seed: int) -> DataFrame:
    """The hashed words, label and language of each text with a label, in an order that a hash of the ids gives.

    A text moves once, to where its label is, and is sorted there."""

    @F.pandas_udf("binary")
    def hashed(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: hashes_of(t).tobytes())

    known = labels.select(F.col(id_col), F.col(label_col).cast("int").alias("label")).where("label in (0, 1)")
    order = F.xxhash64(F.col(id_col).cast("string"), F.lit(seed))
    texts = docs.select(F.col(id_col), hashed(text_of(text_col).cast("binary")).alias("words"), F.col(lang_col).alias("lang"))
    texts = texts.join(known.hint("shuffle_hash"), id_col).select("words", "label", "lang", order.alias("order"))
    return texts.sortWithinPartitions("order", "words", "label")


def copies_for(words: float) -> int:
    """How many copies of the model share the learning from so many words.

    Every copy sends its parameters in every pass.  As copies get more words each
    the more words there are, merging takes an ever smaller part of the work."""
    return max(1, math.isqrt(int(words) // WORDS_OF_ONE_COPY))


def _word_owners(texts: DataFrame, slots: int, min_texts: int) -> np.ndarray:
    """The hashed word that owns each slot: of those that name it, the one in most texts, if in ``min_texts`` or more."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distinct = [np.unique(np.frombuffer(t, np.uint32)) for t in batch.column(0).to_pylist()]
            found, n = np.unique(np.concatenate([np.empty(0, np.uint32), *distinct]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.astype(np.int64)), pa.array(n.astype(np.int64))], names=["word", "n"])

    counts = texts.select("words").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    best = counts.where(F.col("n") >= min_texts).groupBy((F.col("word") % slots).alias("slot"))
    rows = best.agg(F.max(F.struct("n", "word"))["word"].alias("word")).toPandas()
    owners = np.zeros(slots, np.uint32)
    owners[rows.slot.to_numpy(np.int64)] = rows.word.to_numpy(np.int64)
    return owners


def _one_pass(texts: DataFrame, owners: np.ndarray, table: np.ndarray, squares: np.ndarray, filters: int, weight: dict[int, float], rate: float, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Parameters and their squared slopes after one more pass over all texts.

    Each partition goes on with a copy of the model.  A parameter's new value is
    the mean of the copies', each weighing as much as it had to learn there, so
    a word that only one partition holds loses nothing."""
    slots, size = len(owners), table.shape[1]
    gains, moves = [f"gain{i}" for i in range(size)], [f"move{i}" for i in range(size)]

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mine, past, rng = table.copy(), squares.copy(), np.random.default_rng(seed)
        model = ToxicityModel(owners, *_parameters(mine, slots, filters))
        for batch in batches:
            rows = [model.rows_of(np.frombuffer(t, np.uint32)) for t in batch.column(0).to_pylist()]
            _learn(model, mine, past, rows, batch.column(1).to_pylist(), weight, rate, rng)
        gain = (past - squares).astype(np.float64)
        used = np.flatnonzero(gain.any(axis=1))
        columns = [used, *gain[used].T, *(gain * (mine - table))[used].T]
        yield pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(c)) for c in columns], names=["row", *gains, *moves])

    schema = ", ".join(["row long", *(f"{c} double" for c in gains + moves)])
    merged = texts.select("words", "label").mapInArrow(learn, schema).groupBy("row")
    found = merged.agg(F.count("*").alias("copies"), *[F.sum(c).alias(c) for c in gains + moves]).toPandas()
    at, gain = found.row.to_numpy(), found[gains].to_numpy()
    table, squares = table.copy(), squares.copy()
    table[at] += np.divide(found[moves].to_numpy(), gain, out=np.zeros_like(gain), where=gain > 0)
    squares[at] += gain / found[["copies"]].to_numpy()
    return table, squares


def best_cuts(scored: DataFrame, least: int = 20) -> dict[str | None, float]:
    """The log-odds with the fewest wrong decisions over all texts (at None), and in each language.

    ``scored`` has log_odds, label and lang.  A cut lies in the middle between two
    neighbouring values, which are counted by thousandths, so that however many
    texts there are, few rows meet.  Languages with fewer than ``least`` toxic or
    other texts have no cut of their own."""
    everywhere = F.struct(F.lit(True).alias("all"), F.lit(None).cast("string").alias("lang"))
    own = F.struct(F.lit(False).alias("all"), F.col("lang").cast("string").alias("lang"))
    counts = (
        scored.select(F.explode(F.array(everywhere, own)).alias("group"), F.round("log_odds", 3).alias("at"), "label")
        .where("group.all or group.lang is not null")
        .groupBy("group", "at")
        .agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("others"))
    )
    ordered = Window.partitionBy("group").orderBy("at")
    following = F.lead("at").over(ordered)
    cuts = counts.select(
        "group",
        "toxic",
        "others",
        F.when(following.isNotNull(), F.sum(F.col("others") - F.col("toxic")).over(ordered)).alias("right"),
        ((F.col("at") + F.coalesce(following, "at")) / 2).alias("cut"),
    )
    best = cuts.groupBy("group").agg(
        F.max(F.struct("right", (-F.col("cut")).alias("below")))["below"].alias("below"),
        F.least(F.sum("toxic"), F.sum("others")).alias("fewest"),
    )
    return {r.group.lang: -r.below for r in best.where(F.col("group.all") | (F.col("fewest") >= least)).collect()}


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    lang_col: str = "lang",
    slots: int = 1 << 17,
    size: int = 8,
    filters: int = 8,
    min_texts: int = 3,
    epochs: int = 6,
    rate: float = 0.02,
    seed: int = 1,
) -> ToxicityModel:
    """Fit a model on all texts of ``docs`` that ``labels`` marks by id as toxic (1) or not (0).

    The texts stay on the executors, as hashed words.  In each of ``epochs``
    passes every partition trains a copy of the model on its texts, and the copies
    are merged; only parameters and counts come to the driver.  Both classes weigh
    the same in total, and rows without a label are left out.  The model learns
    from four fifths of the texts, dealt by a hash of their ids, and all others
    calibrate it: the bias, so that a score of 0.5 separates best, then a threshold
    for each language with at least 20 toxic and 20 other texts there.  The
    language only chooses the threshold; it is no input of a score."""

    texts = saved(labelled_words(docs, labels, id_col, text_col, label_col, lang_col, seed), "labelled-words")
    texts = texts.withColumn("held", F.col("order") % 5 == 0)
    counts = texts.groupBy("held", "label").agg(F.count("*").alias("n"), F.sum(F.length("words") / 4).alias("words")).collect()

    owners = _word_owners(texts, slots, min_texts)
    table = _first_table(owners, size, filters, seed)
    if len({r.label for r in counts}) < 2:
        model = ToxicityModel(owners, *_parameters(table, slots, filters))
        model.bias = 30.0 if any(r.label for r in counts) else -30.0
        return model
    fitted = checked = texts
    if len({(r.held, r.label) for r in counts}) == 4:
        fitted, checked = texts.where("not held"), texts.where("held")
        counts = [r for r in counts if not r.held]
    n = {label: sum(r.n for r in counts if r.label == label) for label in (0, 1)}
    weight = {label: sum(n.values()) / (2 * n[label]) for label in n}
    copies = fitted.coalesce(copies_for(sum(r.words for r in counts)))
    squares = np.full_like(table, 1e-3)
    for epoch in range(epochs):
        table, squares = _one_pass(copies, owners, table, squares, filters, weight, rate, seed + epoch)
    model = ToxicityModel(owners, *_parameters(table, slots, filters))

    @F.pandas_udf("double")
    def log_odds(words: pd.Series) -> pd.Series:
        return words.map(lambda t: model.log_odds(np.frombuffer(t, np.uint32))).astype("float64")

    cuts = best_cuts(checked.select(log_odds("words").alias("log_odds"), "label", "lang"))
    middle = cuts.pop(None)
    model.bias = float(model.bias) - middle
    model.thresholds |= {lang: float(_sigmoid(cut - middle)) for lang, cut in sorted(cuts.items())}
    return model


def mark_toxic(docs: DataFrame, model: ToxicityModel, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Add ``toxicity`` (0 to 1, from the text alone) and ``toxic``: whether it reaches its language's threshold.

    Whole texts are scored; a null text is empty and a null language has the
    general threshold.  Columns of ``docs`` named like the new ones, or
    beginning with an underscore, are left out."""
    docs = without_names(docs, "toxicity", "toxic")

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: _sigmoid(model.log_odds(hashes_of(t)))).astype("float64")

    threshold = F.lit(model.thresholds[None])
    for lang, value in model.thresholds.items():
        if lang is not None:
            threshold = F.when(F.col(lang_col) == lang, value).otherwise(threshold)
    scored = docs.withColumn("toxicity", score(text_of(text_col).cast("binary")))
    return scored.withColumn("toxic", F.col("toxicity") >= threshold)
