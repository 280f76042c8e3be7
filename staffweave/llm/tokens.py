"""Byte-level BPE token ids, as flat little-endian buffers."""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator

import numpy as np
from tokenizers import Tokenizer

from staffweave.llm.byte_bpe import PieceMemo
from staffweave.llm.word_scan import pieces

TOKENIZER = "byte_bpe_50k.json"


def byte_alphabet() -> dict[int, str]:
    """How the vocabulary writes each byte: printable ones as themselves, the others from U+0100 on."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(0x100 + i) for i, b in enumerate(others)}


class TokenEncoder:
    """Encodes texts to the ids of the tokenizer in ``folder``, by default that of TOKENIZER_DIR.

    The strings of special tokens get the ids of these tokens, or count as ordinary text if
    ``special_as_text``, so that no text can hold a separator.
    """

    def __init__(self, folder: str | None = None, dtype: str = "<u4", special_as_text: bool = False):
        self.dtype = np.dtype(dtype)
        self._bpe = Tokenizer.from_file(os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER))
        special = {} if special_as_text else {t.content: i for i, t in self._bpe.get_added_tokens_decoder().items()}
        self._special = {text: self._bytes([i]) for text, i in special.items()}
        model, letters = self._bpe.model, byte_alphabet()
        self._memo = PieceMemo(lambda piece: self._bytes([t.id for t in model.tokenize(piece.encode().decode("latin-1").translate(letters))]))

    def _bytes(self, ids: list[int]) -> bytes:
        return array(self.dtype.char, ids).tobytes()

    def encode_all(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text, each ``dtype.itemsize`` bytes long.

        Each different word goes through the tokenizer once and is looked up from then on.
        """
        if any(mark in text for mark in self._special for text in texts):
            yield from map(self._with_special, texts)
        else:
            yield from self._ordinary(texts)

    def encode(self, text: str) -> bytes:
        """The ids of one text."""
        return next(self.encode_all([text]))

    def _ordinary(self, texts: list[str]) -> Iterator[bytes]:
        known = self._memo.__getitem__
        for found in pieces(texts):
            yield b"".join(map(known, found))

    def _with_special(self, text: str) -> bytes:
        """Ids of a text whose special strings, cut out first, are tokens of their own."""
        for mark, ids in self._special.items():
            if mark in text:
                return ids.join(map(self._with_special, text.split(mark)))
        return next(self._ordinary([text]))

    def token_lengths(self) -> np.ndarray:
        """For each id, the bytes that its token stands for."""
        vocabulary = self._bpe.get_vocab()
        lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
        lengths[list(vocabulary.values())] = [len(token) for token in vocabulary]
        return lengths

    def sentence_ends(self) -> np.ndarray:
        """For each id, whether its token closes a sentence or a line."""
        vocabulary = self._bpe.get_vocab()
        ends = np.zeros(max(vocabulary.values()) + 1, bool)
        # The vocabulary writes a line feed as Ċ.
        ends[[i for token, i in vocabulary.items() if token.endswith((".", "!", "?", "Ċ"))]] = True
        return ends
