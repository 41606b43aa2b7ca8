"""Word lists of texts, as column expressions."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

NOT_A_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Each byte of UTF-8 text in lower case, or a blank where it is no part of a word.
WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def lower_ascii(text: Column) -> Column:
    """The text with A-Z in lower case and every other letter unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def plain_words(text: Column) -> Column:
    """Lower-case words of ASCII letters and digits and of any non-ASCII
    characters.  A null text has none."""
    return F.array_remove(F.split(lower_ascii(F.coalesce(text, F.lit(""))), NOT_A_WORD), "")


def split_words(text: bytes | None) -> list[bytes]:
    """The words that ``plain_words`` gives, for UTF-8 text inside a task."""
    return (text or b"").translate(WORD_BYTES).split()
