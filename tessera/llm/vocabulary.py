"""Byte-level BPE vocabularies of the ``tokenizers`` library, read on the
driver and handed to the tasks as text."""

from __future__ import annotations

import os

import regex
from tokenizers import Tokenizer


def read_vocabulary(name: str, folder: str | None = None) -> str:
    """The JSON text of a vocabulary file in ``folder`` ($TOKENIZER_DIR)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def byte_letters() -> str:
    """The letter that stands for each byte value, by the byte-level rule:
    printable Latin-1 bytes stand for themselves, the others are numbered on
    from 256."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in plain]
    return "".join(chr(b if b in plain else 256 + others.index(b)) for b in range(256))


LETTERS = byte_letters()
#: White space of Unicode, for character classes.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Longer pieces of text are encoded each time, so that caches stay small.
HELD_LENGTH = 64


def to_letters(word: str) -> str:
    """A word's UTF-8 bytes as byte letters."""
    return word.encode("utf-8", "replace").decode("latin-1").translate(LETTERS)


def special_pattern(tokenizer: Tokenizer) -> regex.Pattern:
    """Matches the special tokens that are recognised inside texts."""
    names = [token.content for token in tokenizer.get_added_tokens_decoder().values()]
    return regex.compile("(" + "|".join(map(regex.escape, sorted(names, key=len, reverse=True))) + ")")
