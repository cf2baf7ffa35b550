"""Token ids of whole texts, with the ids of recurring pieces looked up instead of encoded again.

Both kinds of vocabulary cut a text at white space before they merge bytes, so a text's ids
are the ids of its space-separated pieces in a row.  The tokenizer encodes each piece once
per worker; after that a piece costs one dictionary lookup.  A piece of Latin letters alone is one
word to the vocabulary, so it goes straight to the merge model; marks behind it and a line break
inside a piece are tokens of their own.
"""

from __future__ import annotations

import os
import re
import struct
from functools import lru_cache

from tokenizers import Tokenizer

#: White space around a space forms one token in byte-level vocabularies; such texts are encoded whole.
WHITE_RUN = re.compile(r"\s \s|\s $")
#: A Latin word and the marks behind it.  An apostrophe is no such mark: it may open a contraction.
WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")
LINES = re.compile(r"\S+(?:\n\S+)+")
#: Pieces that a worker remembers, twice: the current ones and those before them.
REMEMBERED = 450_000


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class Pieces(dict):
    """Ids of pieces as little-endian unsigned 32-bit integers; ``lead`` stands before each piece.

    ``opening`` holds the ids of pieces that begin a text or a line.
    """

    def __init__(self, tokenizer: Tokenizer, lead: str, opening: Pieces | None = None):
        super().__init__()
        self.tokenizer, self.model, self.lead, self.older = tokenizer, tokenizer.model, lead, {}
        self.opening = self if opening is None else opening
        latin = [c for c in map(chr, range(256)) if c.isalpha()]
        self.letters = {ord(c): self._word(c) for c in latin}
        self.mark = self._word(lead + "a").removesuffix(self.letters[ord("a")])
        self.line_break = _packed(tokenizer, "\n")

    def _word(self, text: str) -> str:
        """The form in which the merge model sees a single word."""
        normalizer = self.tokenizer.normalizer
        return self.tokenizer.pre_tokenizer.pre_tokenize_str(normalizer.normalize_str(text) if normalizer else text)[0][0]

    def __missing__(self, piece: str) -> bytes:
        ids = self.older.get(piece)
        if ids is None:
            word = WORD.fullmatch(piece)
            if word and word[2]:
                ids = self[word[1]] + self.opening[word[2]]
            elif word:
                ids = _bytes([t.id for t in self.model.tokenize(self.mark + piece.translate(self.letters))])
            elif LINES.fullmatch(piece):
                first, *rest = piece.split("\n")
                return self.line_break.join([self[first], *map(self.opening.__getitem__, rest)])  # rarely recurs
            else:
                ids = _packed(self.tokenizer, self.lead + piece)
        if len(self) >= REMEMBERED:
            self.older = dict(self)
            self.clear()
        self[piece] = ids
        return ids


def _packed(tokenizer: Tokenizer, text: str) -> bytes:
    return _bytes(tokenizer.encode(text, add_special_tokens=False).ids)


def _bytes(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class TextEncoder:
    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.first = Pieces(self.tokenizer, "")
        self.rest = Pieces(self.tokenizer, " ", self.first)

    def encode(self, text: str) -> bytes:
        """The ids of a text, equal to those that the tokenizer gives for the whole text."""
        if WHITE_RUN.search(text) or any(t in text for t in self.special):
            return _packed(self.tokenizer, text)
        first, *rest = text.split(" ")
        return self.first[first] + b"".join(map(self.rest.__getitem__, rest))


@lru_cache(maxsize=2)
def text_encoder(path: str) -> TextEncoder:
    """The worker's encoder for a vocabulary file, kept between tasks."""
    return TextEncoder(path)
