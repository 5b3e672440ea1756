"""Token ids of texts from a ``tokenizers`` vocabulary file."""

from __future__ import annotations

import os
import string
import unicodedata

import numpy as np
from tokenizers import Tokenizer

_PROBE = ["The cat,", "sat.", "on\nit", "Ünder,", "x1", "...and"]
_MIXED = "\0"  # stands for characters that cannot be part of a word


class _Letters(dict):
    """How the model spells each letter; the tokenizer itself tells which characters are letters."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        super().__init__()
        self.tokenizer = tokenizer

    def __missing__(self, code_point: int) -> str:
        parts = self.tokenizer.pre_tokenizer.pre_tokenize_str(f"a{self.tokenizer.normalizer.normalize_str(chr(code_point))}a")
        self[code_point] = spelled = parts[0][0][1:-1] if len(parts) == 1 else _MIXED
        return spelled


class TextEncoder(dict):
    """Encodes texts to little-endian unsigned 32-bit ids, as bytes.

    Many tokenizers drop white space and never merge across it, so the ids of a text are
    those of its space-separated pieces, and each piece is then encoded once and kept.
    Where the tokenizer also ignores case and cuts words from the marks after them, pieces
    are lower-cased first and words go straight to its model. Whether a tokenizer is of
    that kind is tried out when it is loaded; others encode whole texts.

    Up to ``limit`` pieces used last are kept, and up to as many used before these.
    """

    def __init__(self, path: str, limit: int = 400_000) -> None:
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.limit = limit
        self.earlier: dict[str, bytes] = {}
        self.as_bytes = [i.to_bytes(4, "little") for i in range(self.tokenizer.get_vocab_size())]
        joined = self._ids(" ".join(_PROBE))
        self.by_piece = joined == b"".join(map(self._ids, _PROBE)) and self._ids("a  b") == self._ids("a") + self._ids("b")
        self.letters = _Letters(self.tokenizer)
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.by_word = self.by_piece and bool(self.tokenizer.normalizer and self.tokenizer.pre_tokenizer) and all(
            self._ids(word + marks) == (self._word(word.lower()) or b"") + self._ids(marks) for word in ("The", "Étude") for marks in (",", ".)", "***", "'", "")
        )

    def _ids(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _word(self, piece: str) -> bytes | None:
        """Ids of a piece that is one word of letters only; of others, None."""
        if not (piece.isascii() and piece.isalpha() and piece.islower()):
            if not unicodedata.is_normalized("NFC", piece):
                return None
            piece = piece.translate(self.letters)
            if _MIXED in piece:
                return None
        as_bytes = self.as_bytes
        return b"".join([as_bytes[token.id] for token in self.tokenizer.model.tokenize(piece)])

    def __missing__(self, piece: str) -> bytes:
        ids = self.earlier.get(piece)
        if ids is None and self.by_word and (word := piece.rstrip(string.punctuation)):
            ids = self.get(word) or self._word(word)
            if ids is not None and word != piece:
                ids = ids + self[piece[len(word) :]] if word.isalpha() else None
        if ids is None:
            ids = self._ids(piece)
        if len(piece) <= 50:
            if len(self) >= self.limit:
                self.earlier = dict(self)
                self.clear()
            self[piece] = ids
        return ids

    def forget(self) -> None:
        """Drop all kept pieces."""
        self.clear()
        self.earlier = {}

    def encode(self, text: str) -> bytes:
        if not self.by_piece:
            return self._ids(text)
        if self.by_word and "Σ" not in text and unicodedata.is_normalized("NFC", text):  # the tokenizer lowers Σ without regard to its place
            lower = text.lower()
            text = text if any(token in lower for token in self.special) else lower
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


_encoders: dict[str, TextEncoder] = {}


def encoder(path: str | None = None) -> TextEncoder:
    """The encoder of a vocabulary file, loaded once per Python process.

    Without a path: ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    if path not in _encoders:
        _encoders[path] = TextEncoder(path)
    return _encoders[path]
