"""Tokenizing whole texts with a cache of words.

Both tokenizer files split a text at spaces before they merge, so a text's ids
are the ids of its space-separated pieces, one after another. Frequent pieces
come from a dictionary; only new ones reach the tokenizer.
"""

from __future__ import annotations

import os
import re
from array import array

import numpy as np

#: Pieces remembered per Python worker, twice over, and their longest: some 200 MB at most.
CACHE_PIECES, CACHED_CHARS = 600_000, 64
#: Places for the hashes of pieces met once; a power of two.
MET_PLACES = 1 << 22

# A space belongs to the piece that follows it; only before a non-space is it a sure border.
_BORDER = re.compile(r" (?=\S)")
_UNSURE = re.compile(r" (?!\S)")
# Pieces made of these parts alone are cut here; each part is a word to the tokenizer.
_LETTERS, _SIGNS = "A-Za-zÀ-ÖØ-öø-ÿ", re.escape('!"#$%&()*+,-./:;<=>?@[]^_{|}~')
_PART = re.compile(f" ?[{_LETTERS}]+| ?[{_SIGNS}]+|\n(?=[{_LETTERS}{_SIGNS}])")
_PLAIN = re.compile(f"(?:{_PART.pattern})+")
# Byte-level vocabularies write printable Latin-1 bytes as themselves, the others from U+0100 on.
_PRINTED = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_WRITTEN = {b: 0x100 + i for i, b in enumerate(b for b in range(256) if b not in _PRINTED)}
_SPACE = chr(_WRITTEN[0x20])


class _AfterSpace(dict):
    """Ids of pieces that follow a space (keys are without it), found when first asked for.
    Most pieces never come again, so one is remembered from its second time on. ``before``
    holds those of an earlier time; they come back when they are met again."""

    def __init__(self, find):
        super().__init__()
        self.find, self.before, self.met = find, {}, bytearray(MET_PLACES)

    def forget(self) -> None:
        self.before = dict(self)
        self.clear()
        self.met = bytearray(MET_PLACES)

    def __missing__(self, piece: str) -> bytes:
        if (found := self.before.get(piece)) is None:
            found, place = self.find(" " + piece), hash(piece) & (MET_PLACES - 1)
            if not self.met[place]:
                self.met[place] = 1
                return found
        if len(piece) <= CACHED_CHARS:
            self[piece] = found
        return found


class WordTokenizer:
    """``encode`` gives little-endian 32-bit ids, as ``bytes``, for each text."""

    def __init__(self, path: str, cache_pieces: int = CACHE_PIECES):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark deals out the cores
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.lower = self._ids("A") == self._ids("a")
        self.spaced = self._ids(" a") != self._ids("a")
        self.cache_pieces = cache_pieces
        self.words: dict[str, bytes] = {}
        self.pieces = _AfterSpace(self._piece)

    def _ids(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _word(self, part: str) -> bytes:
        word = part if self.spaced else part.strip()
        word = word.lower() if self.lower else word
        if word.isascii() and word[1:].isalnum() and (word[0] == " " or word[0].isalnum()):
            word = word.replace(" ", _SPACE)  # all other bytes stand for themselves
        else:
            word = word.encode().decode("latin-1").translate(_WRITTEN)
        return array("I", [t.id for t in self.model.tokenize(word)]).tobytes() if word else b""

    def _part(self, part: str) -> bytes:
        """A word within a longer piece; one after a space is remembered as a piece."""
        if part[0] == " ":
            return self.pieces[part[1:]]
        if (found := self.words.get(part)) is None:
            found = self._word(part)
            if len(part) <= CACHED_CHARS:
                self.words[part] = found
        return found

    def _piece(self, piece: str) -> bytes:
        if piece[1:].isalpha() and piece.isascii() and (piece[0] == " " or piece[0].isalpha()):
            return self._word(piece)
        if _PLAIN.fullmatch(piece) and "<|" not in piece:
            parts = _PART.findall(piece)
            return b"".join(map(self._part, parts)) if len(parts) > 1 else self._word(piece)
        return self._ids(piece) if piece else b""

    def encode(self, texts: list[str | None]) -> list[bytes]:
        found, get = [], self.pieces.__getitem__
        for text in texts:
            if len(self.pieces) + len(self.words) > self.cache_pieces:
                self.pieces.forget()
                self.words.clear()
            first, *others = _BORDER.split(text or "") if _UNSURE.search(text or "") else (text or "").split(" ")
            found.append(self._piece(first) + b"".join(map(get, others)))
        return found


_loaded: dict[tuple[str, int], WordTokenizer] = {}


def word_tokenizer(path: str, cache_pieces: int = CACHE_PIECES) -> WordTokenizer:
    """This worker's tokenizer for ``path``; later tasks find its cache warm."""
    if (path, cache_pieces) not in _loaded:
        _loaded[path, cache_pieces] = WordTokenizer(path, cache_pieces)
    return _loaded[path, cache_pieces]
