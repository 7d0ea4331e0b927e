"""Words of texts and how often they occur."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.frames import text_of

#: Different words that a task counts before it hands them on.
COUNTED_AT_ONCE = 400_000


def count_words(docs: DataFrame, text_col: str, words_of: Callable[[bytes], Iterable[bytes]]) -> DataFrame:
    """(word, n): how often each word occurs in all texts.

    ``words_of`` splits a text, given in UTF-8.  Each task adds up its own words
    before they are shuffled, and holds at most ``COUNTED_AT_ONCE`` of them and
    one text's."""

    def handed_on(seen: Counter) -> pa.RecordBatch:
        words = pa.array(seen.keys(), pa.binary()).cast(pa.string())
        return pa.RecordBatch.from_arrays([words, pa.array(seen.values(), pa.int64())], names=["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                seen.update(words_of(text.as_py()))
                if len(seen) > COUNTED_AT_ONCE:
                    yield handed_on(seen)
                    seen.clear()
        yield handed_on(seen)

    counted = docs.select(text_of(text_col).cast("binary")).mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))
