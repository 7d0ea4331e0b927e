"""How probable texts are under a hidden Markov model learnt from the corpus.

A text is a walk through a few hidden states, each with its own word
frequencies; the states come to stand for languages, topics and kinds of words.
The words themselves are counted over the whole corpus, however many there are.
The model that travels with the jobs stays small: frequent words are symbols of
their own, and all others share the symbols of ``CLASSES`` word endings.  Which
word of its class a rare word is doesn't depend on the state, so that part of a
text's probability is a plain sum over a join with the word counts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.frames import columns_of, saved, text_of, without_names
from marketlake.llm.words import count_words

STATES = 8
#: Symbols for the endings of words that have no symbol of their own.
CLASSES = 4096
#: Symbols in all: the end of a text, frequent words, and the classes.
SYMBOLS = 1 << 15
END = 0
#: Words at most whose counts travel with the jobs; rarer ones are looked up by a join.
REMEMBERED = 400_000
#: Occurrences that every word is credited with.
EXTRA = 0.1
#: The first pass over the corpus improves the model after each of so many parts; ``FULL_PASSES`` more use all of it at once.
PARTS, FULL_PASSES = 8, 2
#: Words of the overall frequencies that each state starts from, so that none rules a word out.
PRIOR = 200.0
#: Training runs through stretches of so many words, so many stretches side by side.
STRETCH, SIDE_BY_SIDE = 64, 4096

COLUMNS = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]


def words_of(text: bytes) -> list[bytes]:
    """What lies between ASCII white space, with A to Z in lower case."""
    return text.lower().split()


class Model(NamedTuple):
    """Probabilities of the first state, of each state after another, and of each symbol (rows) in each state."""

    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray


class Lexicon(NamedTuple):
    """What the tasks know of the words: plain values, so that they can be broadcast."""

    #: Position of each remembered word in the arrays.
    numbers: dict[bytes, int]
    symbol: np.ndarray
    #: log10 probability by frequency alone, and given the symbol.
    base: np.ndarray
    within: np.ndarray
    #: The same two for a word that must be looked up, without the logarithm of its count: one value, and one for each class.
    rare_base: float
    rare_within: np.ndarray
    #: For the end of a text.
    end_base: float
    tokens: int
    symbol_counts: np.ndarray
    #: Rank of frequency below which words are not remembered.
    least: int


def score_texts(docs: DataFrame, learn: Column, text_col: str = "text") -> DataFrame:
    """Every row of ``docs`` without its text, with the log10 probability of that text.

    The model learns from the rows for which ``learn`` holds.  New columns:
    n_tokens, the words and the end of the text; n_known, how many of them occur
    in the texts learnt from; train_tokens, how many those hold in all;
    base_score, by word frequencies alone; and score, by the hidden Markov model.

    A null text is empty: it has only its end.  Words that never occurred keep a
    small probability.  Columns of ``docs`` that are named like the new ones, or
    begin with an underscore, are left out."""
    others = without_names(docs.drop(text_col), *COLUMNS)
    learning = F.coalesce(learn, F.lit(False)).alias("_learn")
    texts = docs.select(*columns_of(others), text_of(text_col).cast("binary").alias("_text"), learning)
    learnt = texts.where("_learn")
    counts = saved(count_words(learnt.select(F.col("_text").cast("string").alias("text")), "text", words_of), "word-counts")
    lexicon = read_lexicon(counts, learnt.count())
    encoded = saved(encode(texts, lexicon), "encoded-texts")
    model = train(encoded.where("_learn"), lexicon.symbol_counts)
    rare = rare_words(encoded, counts.where(frequency_rank() < lexicon.least))
    scored = with_probability(encoded.drop("_rare"), model).join(rare, "_row", "left")
    missing = F.coalesce("_log_counts", F.lit(0.0))
    return scored.select(
        *columns_of(others),
        "n_tokens",
        (F.col("_known") + F.coalesce("_rare_known", F.lit(0))).alias("n_known"),
        F.lit(lexicon.tokens).cast("long").alias("train_tokens"),
        (F.col("_base") + missing).alias("base_score"),
        (F.col("_states") + F.col("_within") + missing).alias("score"),
    )


def frequency_rank() -> Column:
    """A coarse logarithm of the count n: few values, however large the corpus."""
    return F.floor(F.log2("n") * 16)


def word_class(word: bytes) -> int:
    return crc32(word.decode()[-3:].encode()) % CLASSES


def read_lexicon(counts: DataFrame, n_texts: int) -> Lexicon:
    """The lexicon of (word, n); all that is collected has a fixed bound."""
    ranks = counts.groupBy(frequency_rank().alias("rank")).agg(F.count("*"), F.sum("n")).orderBy(F.desc("rank")).collect()
    n_words, total = sum(r[1] for r in ranks), sum(r[2] for r in ranks) + n_texts
    everything = total + EXTRA * (n_words + (n_texts > 0) + 1)

    def least_rank(room: int) -> int:
        """The lowest rank down to which at most ``room`` words lie."""
        least = 1 << 20
        for rank, words, _ in ranks:
            room -= words
            if room < 0:
                break
            least = rank
        return least

    own, least = least_rank(SYMBOLS - CLASSES - 1), least_rank(REMEMBERED)
    ending = F.crc32(F.right("word", F.lit(3)).cast("binary")) % CLASSES
    classes = counts.where(frequency_rank() < own).groupBy(ending).agg(F.sum("n"), F.count("*")).collect()
    class_counts, class_words = np.zeros(CLASSES), np.zeros(CLASSES)
    for c, n, words in classes:
        class_counts[c], class_words[c] = n, words
    rare_within = -np.log10(class_counts + EXTRA * (class_words + 1))

    remembered = counts.where(frequency_rank() >= least)
    known = remembered.select(F.col("word").cast("binary"), "n", frequency_rank() >= own).toArrow()
    known = known.sort_by([("n", "descending"), ("word", "ascending")])
    words, n, is_own = known.column(0).to_pylist(), known.column(1).to_numpy(), known.column(2).to_numpy()
    n_own = int(is_own.sum())
    in_class = np.array([word_class(w) for w in words[n_own:]], np.int64)
    symbol = np.concatenate([np.arange(1, n_own + 1), SYMBOLS - CLASSES + in_class]).astype(np.uint16)
    logs = np.log10(n + EXTRA)
    symbol_counts = np.zeros(SYMBOLS)
    symbol_counts[END], symbol_counts[1 : n_own + 1], symbol_counts[-CLASSES:] = n_texts, n[:n_own], class_counts
    return Lexicon(
        numbers={w: i for i, w in enumerate(words)},
        symbol=symbol,
        base=logs - np.log10(everything),
        within=np.concatenate([np.zeros(n_own), logs[n_own:] + rare_within[in_class]]),
        rare_base=-float(np.log10(everything)),
        rare_within=rare_within,
        end_base=float(np.log10((n_texts + EXTRA) / everything)),
        tokens=total,
        symbol_counts=symbol_counts,
        least=least,
    )


class Numbers(dict):
    """Positions of the remembered words, -1 for others."""

    def __missing__(self, word: bytes) -> int:
        return -1


def encode(texts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Replace ``_text`` by its symbols, the sums that need no look-up, and the words that do (``_rare``)."""
    rows = texts.withColumn("_row", F.monotonically_increasing_id())
    others = rows.drop("_text")
    rare_type = "array<struct<word:string,times:int>>"
    added = {"_symbols": "binary", "n_tokens": "long", "_known": "long", "_base": "double", "_within": "double", "_rare": rare_type}
    schema = others.withColumns({name: F.lit(None).cast(t) for name, t in added.items()}).schema
    spark = texts.sparkSession
    shared = spark.sparkContext.broadcast(lexicon._asdict())

    def encoded(text: bytes, lexicon: Lexicon, numbers: Numbers) -> tuple:
        words = words_of(text)
        at = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
        symbols = np.full(len(words) + 1, END, "<u2")
        missing = np.flatnonzero(at < 0)
        found = at[at >= 0]
        symbols[:-1][at >= 0] = lexicon.symbol[found]
        base = lexicon.base[found].sum() + lexicon.end_base + len(missing) * lexicon.rare_base
        within = lexicon.within[found].sum()
        rare: Counter = Counter()
        if len(missing):
            unknown = [words[i] for i in missing]
            classes = np.fromiter(map(word_class, unknown), np.int64, len(unknown))
            symbols[missing] = SYMBOLS - CLASSES + classes
            within += lexicon.rare_within[classes].sum()
            rare.update(unknown)
        return symbols.tobytes(), len(words) + 1, len(found) + (lexicon.symbol_counts[END] > 0), base, within, rare

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = Lexicon(**shared.value)
        numbers = Numbers(lexicon.numbers)
        for batch in batches:
            *columns, rare = zip(*[encoded(text.as_py(), lexicon, numbers) for text in batch.column(0)], strict=True)
            words = pa.array([w for r in rare for w in r], pa.binary()).cast(pa.string())
            times = pa.array([n for r in rare for n in r.values()], pa.int32())
            offsets = pa.array(np.cumsum([0, *map(len, rare)]), pa.int32())
            lists = pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays([words, times], ["word", "times"]))
            types = [pa.binary(), pa.int64(), pa.int64(), pa.float64(), pa.float64()]
            new = [pa.array(c, t) for c, t in zip(columns, types, strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], *new, lists], names=schema.names)

    return rows.select("_text", *columns_of(others)).mapInArrow(run, schema)


def rare_words(encoded: DataFrame, counts: DataFrame) -> DataFrame:
    """(_row, _rare_known, _log_counts): what the counts of each text's rare words add to its sums."""
    occurrences = encoded.select("_row", F.inline("_rare")).join(counts, "word", "left")
    return occurrences.groupBy("_row").agg(
        F.sum(F.when(F.col("n").isNotNull(), F.col("times")).otherwise(0)).alias("_rare_known"),
        F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + EXTRA)).alias("_log_counts"),
    )


def train(encoded: DataFrame, symbol_counts: np.ndarray, seed: int = 7) -> Model:
    """Baum-Welch training on the ``_symbols`` of all rows.

    Each round, every task works out how often it expects each state with each
    symbol and after each other state; Spark adds the tables up, and the sums are
    the next model.  The first rounds use a part of the rows each, which brings the
    states apart sooner."""
    shares = (symbol_counts + EXTRA) / (symbol_counts + EXTRA).sum()
    noise = np.random.default_rng(seed).gamma(2, size=(SYMBOLS, STATES))
    expected = np.vstack([shares[:, None] * noise * 1e6, np.eye(STATES) * 20 + 1, np.ones((1, STATES))])
    model = model_of(expected, shares)
    parts = [encoded.where(F.pmod("_row", F.lit(PARTS)) == i) for i in range(PARTS)]
    for rows in [*parts, *[encoded] * FULL_PASSES]:
        expected = np.zeros((SYMBOLS + STATES + 1, STATES))
        for number, *values in expected_counts(rows.select("_symbols"), model).collect():
            expected[number] = values
        model = model_of(expected, shares)
    return model


def model_of(expected: np.ndarray, shares: np.ndarray) -> Model:
    """Probabilities from expected counts: a row for each symbol, each state moved from, and the first state."""
    emit, move, start = expected[:SYMBOLS] + PRIOR * shares[:, None], expected[SYMBOLS:-1] + EXTRA, expected[-1] + EXTRA
    return Model(
        (start / start.sum()).astype(np.float32),
        (move / move.sum(1, keepdims=True)).astype(np.float32),
        (emit / emit.sum(0)).astype(np.float32),
    )


def expected_counts(symbols: DataFrame, model: Model) -> DataFrame:
    """(number, s0, s1, ...): the rows of ``model_of`` that aren't empty, summed over all texts."""
    states = [f"s{i}" for i in range(STATES)]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        expected = np.zeros((SYMBOLS + STATES + 1, STATES))
        for batch in batches:
            add_expected(expected, model, np.frombuffer(b"".join(batch.column(0).to_pylist()), "<u2"))
        used = np.flatnonzero(expected.any(1))
        yield pa.RecordBatch.from_arrays([pa.array(used), *map(pa.array, expected[used].T)], names=["number", *states])

    counted = symbols.mapInArrow(count, "number long, " + ", ".join(f"{s} double" for s in states))
    return counted.groupBy("number").agg(*[F.sum(s) for s in states])


def add_expected(expected: np.ndarray, model: Model, text: np.ndarray) -> None:
    """Forward-backward over texts that follow one another, cut into stretches.

    A stretch that begins inside a text starts from the states' overall shares."""
    whole = len(text) // STRETCH * STRETCH
    ended = np.concatenate([[True], text[:-1] == END]) if len(text) else text
    for length, part in ((STRETCH, slice(0, whole)), (len(text) - whole, slice(whole, None))):
        if length:
            symbols, begins = text[part].reshape(-1, length), ended[part].reshape(-1, length)
            for i in range(0, len(symbols), SIDE_BY_SIDE):
                _add_stretches(expected, model, symbols[i : i + SIDE_BY_SIDE].T.copy(), begins[i : i + SIDE_BY_SIDE].T.copy())


def _add_stretches(expected: np.ndarray, model: Model, symbols: np.ndarray, begins: np.ndarray) -> None:
    """``symbols`` and ``begins`` (whether a text begins there) have a row for each step and a column for each stretch."""
    start, move, emit = model
    steps, n = symbols.shape
    ones = np.ones((STATES, 1), np.float32)
    overall = np.linalg.matrix_power(move.astype(np.float64), 64)[0].astype(np.float32)
    seen = emit[symbols]
    forward = np.empty_like(seen)
    any_begins = begins.any(1)
    state = np.broadcast_to(overall, (n, STATES))
    for t in range(steps):
        state = state @ move if t else state.copy()
        if any_begins[t]:
            state[begins[t]] = start
        state *= seen[t]
        scale = state @ ones
        state /= scale
        seen[t] /= scale
        forward[t] = state
    backward = np.ones((n, STATES), np.float32)
    before = forward[:-1].copy()
    for t in range(steps - 1, -1, -1):
        forward[t] *= backward
        seen[t] *= backward
        backward = seen[t] @ move.T
        if any_begins[t]:
            backward[begins[t]] = 1
            seen[t][begins[t]] = 0
    expected[SYMBOLS:-1] += move * (before.reshape(-1, STATES).T @ seen[1:].reshape(-1, STATES))
    expected[-1] += forward[begins].sum(0)
    flat = symbols.ravel()
    for k, weights in enumerate(forward.reshape(-1, STATES).T):
        expected[:SYMBOLS, k] += np.bincount(flat, weights, SYMBOLS)


def with_probability(encoded: DataFrame, model: Model) -> DataFrame:
    """Replace ``_symbols`` by ``_states``, the log10 probability of the whole sequence, summed over all walks through the states."""
    others = encoded.drop("_symbols")
    schema = others.withColumn("_states", F.lit(0.0)).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = log_probabilities(model, [np.frombuffer(s, "<u2") for s in batch.column(0).to_pylist()])
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(found)], names=schema.names)

    return encoded.select("_symbols", *columns_of(others)).mapInArrow(run, schema)


def log_probabilities(model: Model, texts: list[np.ndarray]) -> np.ndarray:
    """Forward recursion over all ``texts`` at once, scaled at each step; the longest come first, so those still running are a prefix."""
    lengths = np.array([len(t) for t in texts], np.int64)
    order = np.argsort(-lengths, kind="stable")
    flat = np.concatenate([texts[i] for i in order])
    at = np.cumsum(lengths[order]) - lengths[order]
    running = np.searchsorted(-lengths[order], -np.arange(lengths.max()), side="left")
    ones = np.ones((STATES, 1), np.float32)
    total = np.zeros(len(texts))
    state = np.broadcast_to(model.start, (len(texts), STATES))
    for t, n in enumerate(running):
        state = (state[:n] @ model.move if t else state) * model.emit[flat[at[:n] + t]]
        scale = state @ ones
        state /= scale
        total[:n] += np.log10(scale[:, 0])
    found = np.empty(len(texts))
    found[order] = total
    return found
