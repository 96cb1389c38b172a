"""Token ids of whole texts, for vocabularies that drop white space.

Such a vocabulary never joins characters across white space, so a text's ids
are the ids of its space-separated chunks in a row.  Each chunk is encoded by
the ``tokenizers`` library once per worker and then looked up.
"""

from __future__ import annotations

import os
import re
import string
from array import array
from collections.abc import Iterable, Iterator
from itertools import islice

import pyarrow as pa

VOCABULARY = "word_bpe_49k.json"
# Bytes of chunks and ids that a worker keeps before it starts afresh.
CACHE_BYTES = 24 << 20
# Bytes of text whose new chunks are encoded in one call.
RUN_BYTES = 4 << 20
# A word with letters of Latin-1 beyond ASCII, in UTF-8, and the second bytes of their capitals and small forms.
_ACCENTED = re.compile(rb"[a-z]*+(?:(?:\xc3[\x80-\x96\x98-\xb6\xb8-\xbf])++[a-z]*+)++")
_SMALL = bytes.maketrans(bytes(range(0x80, 0x9F)), bytes(range(0xA0, 0xBF)))
_ACCENTS = "ÀÉÞßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ".encode()
# ASCII marks; a run of them after a word is a word of its own.
_MARKS = string.punctuation.encode()

_encoders: dict[str, WordEncoder] = {}


def default_vocabulary() -> str:
    """The vocabulary file in the folder that the TOKENIZER_DIR variable names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


class WordEncoder:
    """Encodes UTF-8 texts to little-endian 32-bit ids with a bounded cache of chunks."""

    def __init__(self, vocabulary: bytes):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_buffer(vocabulary)
        self._model = self._tokenizer.model
        # Only vocabularies over bytes know accented letters by the names of their bytes.
        self._over_bytes = self._whole([_ACCENTS])[0] == self._merged(_ACCENTS)
        self._known: dict[bytes, bytes] = {}
        self._held = 0

    def _whole(self, chunks: list[bytes]) -> list[bytes]:
        found = self._tokenizer.encode_batch_fast([c.decode("utf-8", "replace") for c in chunks], add_special_tokens=False)
        return [array("I", x.ids).tobytes() for x in found]

    def _merged(self, word: bytes) -> bytes:
        """The ids of one word of letters, straight from the merge model.

        The model names a byte by the Latin-1 character of its value, or by a later letter if that is not printable.
        """
        name = word.decode("latin-1") if word.isascii() else word.translate(_SMALL).decode("latin-1").replace("\x9f", "\u0141").replace("\xa0", "\u0142").replace("\xad", "\u0143")
        return array("I", [t.id for t in self._model.tokenize(name)]).tobytes()

    def _keep(self, chunk: bytes, ids: bytes) -> bytes:
        self._known[chunk] = ids
        self._held += len(chunk) + len(ids)
        return ids

    def _learn(self, chunks: set[bytes]) -> None:
        """Encode chunks not known yet.

        A run of letters is one word to the vocabulary, so it goes straight
        to the merge model; the marks after it are a word of their own.
        """
        if self._held > CACHE_BYTES:  # common words came first, so the first half stays
            self._known = dict(islice(self._known.items(), len(self._known) // 2))
            self._held = sum(map(len, self._known)) + sum(map(len, self._known.values()))
        known, accented, others = self._known, _ACCENTED.fullmatch if self._over_bytes else lambda word: None, []
        for chunk in chunks - known.keys():
            word = chunk.rstrip(_MARKS)
            if not (word.isalpha() and word.islower() or accented(word)):
                others.append(chunk)
                continue
            ids = known.get(word) or self._keep(word, self._merged(word))
            if len(word) < len(chunk):
                marks = chunk[len(word) :]
                self._keep(chunk, ids + (known.get(marks) or self._keep(marks, self._whole([marks])[0])))
        for chunk, ids in zip(others, self._whole(others)):
            self._keep(chunk, ids)

    def _run(self, texts: list[bytes]) -> Iterator[bytes]:
        split = [text.split() for text in texts]
        self._learn(set().union(*split))
        for chunks in split:
            yield b"".join(map(self._known.__getitem__, chunks))

    def encode_all(self, texts: Iterable[bytes]) -> Iterator[bytes]:
        """The ids of each text, in order.

        The vocabulary ignores case, so chunks are kept in lower case, unless a
        text may name a special token.
        """
        run, size = [], 0
        for text in texts:
            run.append(text if b"<|" in text else text.lower())
            size += len(text)
            if size >= RUN_BYTES:
                yield from self._run(run)
                run, size = [], 0
        yield from self._run(run)


def encoder(vocabulary: bytes) -> WordEncoder:
    """This worker's encoder of a vocabulary (the content of its file)."""
    key = hash(vocabulary)
    if key not in _encoders:
        _encoders[key] = WordEncoder(vocabulary)
    return _encoders[key]


def read_vocabulary(path: str | None) -> bytes:
    """The vocabulary file's content, read where the job is declared and sent along with it."""
    with open(path or default_vocabulary(), "rb") as file:
        return file.read()


def text_bytes(column: pa.Array) -> Iterator[bytes]:
    """The UTF-8 bytes of each text; nulls are empty."""
    for value in column.cast(pa.large_binary()):
        yield value.as_py() or b""
