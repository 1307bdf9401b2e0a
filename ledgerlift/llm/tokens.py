"""Byte-pair encoding of whole texts, with the ids of each word kept per Python worker.

Texts repeat their words, so a text is cut where the tokenizer always cuts it,
and only pieces not seen before go through the byte-pair merges.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import regex
from tokenizers import Tokenizer

# The split pattern of byte-level BPE vocabularies of this kind.
PIECES = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# A space between two white-space characters, or at the end after one, may
# belong to the piece before it: such texts are not cut at single spaces.
JOINED_SPACES = regex.compile(r"\s \s|\s \Z")
# Entries of a table of known ids before its older half goes.
MAX_KEPT = 200_000


def default_tokenizer() -> str:
    """Path of the 50k byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _byte_letters() -> dict[int, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: b for b in shown} | {b: 256 + i for i, b in enumerate(hidden)}


class _Kept(dict):
    """Ids of what was encoded lately, as little-endian 32-bit integers.

    When the table is full it becomes the older half of a new one. What is
    used again moves over, so frequent words stay and rare ones go.
    """

    def __init__(self):
        super().__init__()
        self.older: dict[str, bytes] = {}

    def __missing__(self, text: str) -> bytes:
        ids = self.older.get(text)
        if ids is None:
            ids = self.encoded(text)
        if len(self) >= MAX_KEPT:
            self.older = dict(self)
            self.clear()
        self[text] = ids
        return ids


class _Pieces(_Kept):
    """Ids of each piece of the split pattern."""

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.letters = _byte_letters()

    def encoded(self, piece: str) -> bytes:
        seen = piece.encode("utf-8", "replace").decode("latin-1").translate(self.letters)
        return np.array([t.id for t in self.model.tokenize(seen)], "<u4").tobytes()


class _Words(_Kept):
    """Ids of a space and the text up to the next space."""

    def __init__(self, pieces: _Pieces):
        super().__init__()
        self.pieces = pieces

    def encoded(self, word: str) -> bytes:
        # A word is one piece as a rule, which need not be kept a second time.
        found = PIECES.findall(" " + word)
        return self.pieces.encoded(found[0]) if len(found) == 1 else b"".join(map(self.pieces.__getitem__, found))


class Encoder:
    """Encodes texts exactly as the tokenizer file does without special tokens."""

    def __init__(self, path: str):
        self.pieces = _Pieces(path)
        self.words = _Words(self.pieces)
        added = self.pieces.tokenizer.get_added_tokens_decoder()
        self.added = {token.content: i.to_bytes(4, "little") for i, token in added.items()}
        longest_first = sorted(self.added, key=len, reverse=True)
        self.cuts = regex.compile(f"({'|'.join(map(regex.escape, longest_first))})")

    def encode(self, text: str | None) -> bytes:
        """Ids of the whole text as little-endian unsigned 32-bit integers; null is empty.

        Tokens that the file adds to the vocabulary, such as end markers, keep
        their own ids, and the text between them is encoded by itself.
        """
        if not text:
            return b""
        if any(token in text for token in self.added):
            return b"".join(self.added.get(part) or self._between(part) for part in self.cuts.split(text) if part)
        return self._between(text)

    def _between(self, text: str) -> bytes:
        """Ids of a text without added tokens."""
        if JOINED_SPACES.search(text):
            return b"".join(map(self.pieces.__getitem__, PIECES.findall(text)))
        head, *rest = text.split(" ")
        first = b"".join(map(self.pieces.__getitem__, PIECES.findall(head)))
        return first + b"".join(map(self.words.__getitem__, rest))


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The encoder of a tokenizer file, one per Python worker."""
    return Encoder(path)
