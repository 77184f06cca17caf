"""What a tokenizer that remembers many pieces takes for the next texts."""

from __future__ import annotations

import tracemalloc

from tokenizers import Tokenizer

from lexispark.llm.queries import tokenizer_file
from lexispark.llm.word_tokenizer import WordTokenizer


def test_a_new_word_takes_little_memory_however_many_are_known():
    encoder = WordTokenizer(tokenizer_file("word_bpe_49k.json"))
    encoder.encode([" ".join(f"{k:x}" for k in range(100_000))])
    tracemalloc.start()
    encoder.encode(["a word unheard of"])
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 500_000


def test_ids_stay_right_when_pieces_are_forgotten_or_one_text_has_too_many():
    path = tokenizer_file("word_bpe_49k.json")
    encoder, plain = WordTokenizer(path, max_pieces=50), Tokenizer.from_file(path)
    texts = [" ".join(f"w{k}" for k in range(a, a + n)) for a, n in ((0, 30), (20, 30), (0, 2000), (10, 30), (0, 40))]
    for text in texts:
        ids = b"".join(i.to_bytes(4, "little") for i in plain.encode(text, add_special_tokens=False).ids)
        assert encoder.encode([text]) == [ids]
