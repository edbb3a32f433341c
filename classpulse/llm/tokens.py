"""Token ids of whole texts, with the ids of repeated words remembered per worker."""

from __future__ import annotations

import json
import os
import re
import struct

import numpy as np

# White space other than single spaces and line feeds, where words may not be encoded one by one.
OTHER_SPACE = re.compile("[\t\x0b\x0c\r\x1c-\x1f\x85\xa0  -     　]")
# Letters with punctuation after them; apostrophes can start a contraction and are left out.
PLAIN_WORD = re.compile("(\n?)([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\\[-`{-~]*)")
REMEMBERED = 500_000  # words in each of two generations per worker

_encoders: dict[str, "WordEncoder"] = {}


def tokenizer_json(path: str) -> str:
    with open(path, encoding="utf-8") as f:
        return f.read()


def _byte_characters() -> dict[int, str]:
    """How byte-level vocabularies spell bytes: printable ones as themselves, others from U+0100 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) if b in printable else chr(256 + others.index(b)) for b in range(256)}


class WordEncoder:
    """Encodes texts exactly as the tokenizer does, one distinct word at a time.

    Byte-pair merges stay within the pieces that a pre-tokenizer makes, and no
    piece reaches past the single space or line feed before a word.  Texts with
    other white space or the name of a special token are encoded whole.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model
        names = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(names), re.IGNORECASE) if names else None
        self.folds = "Lowercase" in json.dumps(json.loads(definition).get("normalizer"))
        self.spelling = _byte_characters()
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _piece(self, piece: str) -> bytes:
        """Ids of a piece that the pre-tokenizer leaves whole, straight from the merges."""
        spelled = piece if piece.isascii() and piece.isalpha() else "".join([self.spelling[b] for b in piece.encode()])
        ids = [t.id for t in self.model.tokenize(spelled)]
        return struct.pack(f"<{len(ids)}I", *ids)

    def _word(self, word: str) -> bytes:
        """Ids of a word after a space, or after the line feed that it starts with."""
        ids = self.known.get(word) or self.older.get(word)
        if ids is None:
            ids = self._new_word(word)
        self.known[word] = ids
        return ids

    def _new_word(self, word: str) -> bytes:
        plain = PLAIN_WORD.fullmatch(word)
        if not plain:
            return self.whole(word if word[0] == "\n" else " " + word)
        line, letters, stop = plain.groups()
        if stop:
            return self._word(line + letters) + self._piece(stop)
        if self.folds:
            folded = letters.lower()
            return self._piece(folded) if folded == word else self._word(folded)
        return self._piece(line) + self._piece(letters) if line else self._piece(" " + letters)

    def encode(self, text: str | None) -> bytes:
        """The text's ids as little-endian unsigned 32-bit integers; none for NULL."""
        if not text:
            return b""
        if "  " in text or "\n\n" in text or "\n " in text or " \n" in text or text[-1] in " \n" or text[0] in " \n":
            return self.whole(text)
        if OTHER_SPACE.search(text) or (self.special and self.special.search(text)):
            return self.whole(text)
        first, *words = text.replace("\n", " \n").split(" ")
        known = map(self.known.get, words)
        out = [self._word(word) if ids is None else ids for word, ids in zip(words, known)]
        if len(self.known) > REMEMBERED:
            self.known, self.older = {}, self.known
        return self.whole(first) + b"".join(out)


def encoder(definition: str) -> WordEncoder:
    """This worker's encoder for a tokenizer's JSON definition."""
    if definition not in _encoders:
        _encoders[definition] = WordEncoder(definition)
    return _encoders[definition]
