"""Tokenizing whole texts piece by piece, with a bounded memory of pieces.

Running text repeats its words, so a worker need not tokenize each of them
again. A text is cut at places where the tokenizer itself always ends a token,
and what a piece gives is remembered.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable
from functools import lru_cache

from tokenizers import Tokenizer

#: Pieces that a worker remembers as new, and as many older ones (about 200 MB).
MAX_REMEMBERED = 400_000

#: White space other than a space or a line feed.
RARE_SPACES = "\t\r\x0b\x0c\x1c\x1d\x1e\x1f\x85\xa0\u1680\u2028\u2029\u202f\u205f\u3000" + "".join(
    map(chr, range(0x2000, 0x200B))
)
SPACE_PAIRS = ("  ", "\n\n", " \n", "\n ")
LONG_SPACE = re.compile(r"\s{3}|\s\s\Z")
#: A word of Latin letters with the marks after it: two words to every tokenizer
#: used here, the first with the space before it.
MARKED_WORD = re.compile(r"( ?[A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")
SPACED = re.compile(r"\s\S*|\S+")


def cut_at_spaces(text: str) -> list[str]:
    """Cuts before each space and around each line feed; the pieces join to
    the text. A text with three white spaces in a row, or two at its end,
    stays whole: tokenizers may take such a run as one token."""
    if "\0" in text:
        return [text]
    if any(c in text for c in RARE_SPACES) or text[-1:].isspace() or any(p in text for p in SPACE_PAIRS):
        if LONG_SPACE.search(text):
            return [text]
    return text.replace(" ", "\0 ").replace("\n", "\0\n\0").split("\0")


def cut_before_spaces(text: str) -> list[str]:
    """Cuts before every white space, for tokenizers that drop white space."""
    if "\0" in text or any(c in text for c in RARE_SPACES):
        return SPACED.findall(text)
    return text.replace(" ", "\0 ").replace("\n", "\0\n").split("\0")


class Remembered(dict):
    """What each piece gives, made by ``make_word`` for a word of Latin letters
    (with or without the space before it) and by ``make`` for any other piece.

    Once ``limit`` pieces are known they become the old ones, which are
    forgotten at the next such turn unless they were asked for. Pieces of over
    100 characters are made each time.
    """

    def __init__(
        self, make: Callable[[str], bytes], make_word: Callable[[str], bytes] | None = None, limit: int = MAX_REMEMBERED
    ):
        super().__init__()
        self.make, self.make_word, self.limit = make, make_word or make, limit
        self.old: dict[str, bytes] = {}

    def __missing__(self, piece: str) -> bytes:
        if (made := self.old.get(piece)) is None:
            found = MARKED_WORD.fullmatch(piece)
            if not found:
                made = self.make(piece)
            elif found[2]:
                made = self[found[1]] + self[found[2]]
            else:
                made = self.make_word(piece)
        if len(piece) <= 100:
            if len(self) >= self.limit:
                self.old = dict(self)
                self.clear()
            self[piece] = made
        return made


class SpecialSplitter:
    """Parts a text at the strings of a tokenizer's special tokens."""

    def __init__(self, tokenizer_json: str):
        self.ids = {t["content"]: t["id"] for t in json.loads(tokenizer_json)["added_tokens"]}
        longest_first = sorted(self.ids, key=len, reverse=True)
        self.pattern = re.compile("(" + "|".join(map(re.escape, longest_first)) + ")")

    def split(self, text: str) -> list[str]:
        """Ordinary parts at even places, special strings at odd ones."""
        if not any(s in text for s in self.ids):
            return [text]
        return self.pattern.split(text)


def encode_by_pieces(text: str, special: SpecialSplitter, ids_of: Remembered) -> bytes:
    """The ids of a whole text as little-endian unsigned 32-bit integers;
    ``ids_of`` gives those of a piece."""
    out: list[bytes] = []
    for k, part in enumerate(special.split(text)):
        if k % 2:
            out.append(special.ids[part].to_bytes(4, "little"))
        elif part:
            out += map(ids_of.__getitem__, cut_at_spaces(part))
    return b"".join(out)


def read_tokenizer(path: str) -> str:
    """The text of a tokenizer file. The caller's process reads it once and
    sends it to the workers; it is a few MB whatever the corpus."""
    with open(path, encoding="utf-8") as f:
        return f.read()


@lru_cache(maxsize=2)
def library_tokenizer(tokenizer_json: str) -> Tokenizer:
    """The library's tokenizer, without truncation or padding."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer
