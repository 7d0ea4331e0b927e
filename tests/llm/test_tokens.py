"""Token ids of words."""

import os

from tokenizers import Tokenizer

from marketlake.llm import tokens
from marketlake.llm.tokens import word_ids


def test_a_worker_keeps_the_ids_of_words():
    definition = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).to_str()
    first = word_ids(definition)[b"packing"]
    assert b"packing" in word_ids(definition) and word_ids(definition)[b"packing"] == first


def test_rare_words_take_little_room(monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_AT_ONCE", 2)
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    ids = tokens.WordIds(tokenizer, tokens.id_type(tokenizer))
    words = ["Early", "words", *(f"rare{chr(97 + i)}" for i in range(20)), *["Often"] * 3]
    for word in words:
        assert list(memoryview(ids[word.encode()]).cast("H")) == tokenizer.encode(word, add_special_tokens=False).ids
    assert set(ids) == {b"Early", b"words", b"Often"}
