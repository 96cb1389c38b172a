"""Token ids against the tokenizer's own encoding of whole texts."""

from __future__ import annotations

import string
from array import array

from sinistral.llm.tokens import WordEncoder, read_vocabulary

TEXTS = [
    "Hello, World. it's don't DON'T, a.b x,, y.. 12,3 É. ÉCOLE, straße K İ <|endoftext|>x <|ENDOFTEXT|> <|startoftext|>",
    "Hello, World. DON'T, The. THE,", "", "   ", " a b\x1cc d\x85e f", "日本語。 é, 👍🏽 ", "a" * 3000 + " ab, . , ., .a ,b \x00",
]


def test_ids_equal_whole_text_encoding():
    encoder = WordEncoder(read_vocabulary(None))
    for _ in range(2):
        found = [array("I", ids).tolist() for ids in encoder.encode_all(t.encode() for t in TEXTS)]
        assert found == [encoder._tokenizer.encode(t, add_special_tokens=False).ids for t in TEXTS]
        encoder._held = 1 << 40  # the second time, half of the known words are given up first


def test_accented_words_and_marks_skip_the_whole_text_encoding():
    encoder = WordEncoder(read_vocabulary(None))
    whole, slow = encoder._whole, set()
    encoder._whole = lambda chunks: slow.update(chunks) or whole(chunks)
    # Every letter of Latin-1 in words, and every pair of ASCII marks after them.
    letters = " ".join(f"x{chr(c)}s {chr(c)}" for c in range(0xC0, 0x100) if chr(c).isalpha())
    marks = " ".join(f"né{a}{b} ab{a}" for a in string.punctuation for b in string.punctuation if a + b != "<|")
    for text in (letters, marks):
        found = array("I", next(encoder.encode_all([text.encode()]))).tolist()
        assert found == encoder._tokenizer.encode(text, add_special_tokens=False).ids
    assert all(chunk.strip(string.punctuation.encode()) == b"" for chunk in slow)
