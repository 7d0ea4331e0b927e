"""Token ids of texts, by a tokenizer of the ``tokenizers`` library."""

from __future__ import annotations

import re
import struct
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marketlake.llm.frames import columns_of, text_of

#: Words whose ids a worker remembers: the first that it meets, then those that it meets for the third time, so that
#: rare words take little room.
REMEMBERED_AT_ONCE, REMEMBERED = 30_000, 120_000
#: Texts that a worker handles at once.
TEXTS = 1000


class WordIds(dict):
    """The ids of each white-space-delimited word, as little-endian bytes, worked out when first asked for.

    Only for tokenizers that drop white space, whose ids of a text are those of
    its words one after another.  A leading run of letters goes straight to the
    vocabulary model, without the text normalisation that makes up most of the
    cost; whatever is not plainly a run of letters takes the tokenizer's full path."""

    letters = re.compile(r"[^\W\d_]+")

    def __init__(self, tokenizer: Tokenizer, dtype: np.dtype):
        super().__init__()
        self.tokenizer, self.dtype, self.model = tokenizer, dtype, tokenizer.model
        self.characters = Characters(tokenizer)
        self.meetings = bytearray(1 << 22)

    def packed(self, ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}{self.dtype.char}", *ids)

    def __missing__(self, utf8: bytes) -> bytes:
        ids = self.packed([t.id for t in self.model.tokenize(utf8.lower().decode())]) if utf8.isalpha() else self.worked_out(utf8)
        if len(self) < REMEMBERED_AT_ONCE:
            self[utf8] = ids
        elif len(self) < REMEMBERED:
            place = hash(utf8) % len(self.meetings)
            if self.meetings[place] == 2:
                self[utf8] = ids
            else:
                self.meetings[place] += 1
        return ids

    def worked_out(self, utf8: bytes) -> bytes:
        """The ids of a word that is not plainly a run of ASCII letters."""
        word = utf8.decode(errors="replace")
        run = self.letters.match(word)
        if run is None or not run[0].lower().isalpha() or not unicodedata.is_normalized("NFC", word):
            return self.packed(self.tokenizer.encode(word, add_special_tokens=False).ids)
        if run.end() < len(word):
            return self[run[0].encode()] + self[word[run.end() :].encode()]
        small = word.lower() if word.isascii() else word.translate(self.characters)
        return self.packed([t.id for t in self.model.tokenize(small)])


class Characters(dict):
    """What the tokenizer's normalisation and byte alphabet make of each character."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenizer = tokenizer

    def __missing__(self, code: int) -> str:
        text = self.tokenizer.normalizer.normalize_str(chr(code))
        self[code] = out = "".join(piece for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text))
        return out


def id_type(tokenizer: Tokenizer) -> np.dtype:
    """The narrowest unsigned integer that holds every id."""
    return np.dtype("<u2" if tokenizer.get_vocab_size() <= 1 << 16 else "<u4")


@lru_cache(maxsize=1)
def word_ids(definition: str) -> WordIds:
    """The ids of words by the tokenizer of this definition; a worker keeps them for its next tasks."""
    tokenizer = Tokenizer.from_str(definition)
    return WordIds(tokenizer, id_type(tokenizer))


def with_token_ids(docs: DataFrame, text_col: str, out: str, tokenizer_path: str, end_id: int | None) -> DataFrame:
    """Replace the text column by ``out``: the ids of the text and ``end_id``, packed as integers of ``id_type``.

    The tokenizer's file is read here and travels with the job.  A null text is empty."""
    definition = Tokenizer.from_file(tokenizer_path).to_str()
    others = docs.drop(text_col)
    schema = others.withColumn(out, F.lit(b"")).schema
    names = schema.names

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = word_ids(definition)
        end = b"" if end_id is None else ids.packed([end_id])
        for batch in (whole.slice(at, TEXTS) for whole in batches for at in range(0, len(whole), TEXTS)):
            packed = [b"".join(map(ids.__getitem__, text.split())) + end for text in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(packed, pa.binary())], names=names)

    return docs.select(text_of(text_col).cast("binary"), *columns_of(others)).mapInArrow(encode, schema)
