"""Cut texts into subwords of at most two bytes, whole batches at a time.

The vocabulary is all bytes and the commonest two-byte tokens of a public BPE
vocabulary.  A word, with a blank before it, is cut into pairs from its start; a
pair that is no token gives two single bytes.  Array operations on the joined
texts do this, so no word is looked at by itself.
"""

from __future__ import annotations

import json

import numpy as np

from tessera.llm.vocabulary import LETTERS

#: Stands for the end of a text: a word cannot hold a line break.
END = b"\n"


class Subwords:
    """Ids 0 to 255 are bytes, those from 256 on pairs, the last one the end."""

    def __init__(self, vocabulary: str, size: int):
        merges = (pair if isinstance(pair, list) else pair.split(" ")
                  for pair in json.loads(vocabulary)["model"]["merges"])
        pairs = [[LETTERS.index(letter) for letter in pair] for pair in merges
                 if len(pair[0]) == len(pair[1]) == 1][:size - 257]
        self.end = size - 1
        self.ids = np.full(1 << 16, -1, np.int16)
        self.starts = np.zeros(size, np.float32)
        self.starts[[ord(" "), self.end]] = 1
        for number, (first, second) in enumerate(pairs, 256):
            self.ids[first << 8 | second] = number
            self.starts[number] = first == ord(" ")

    def cut(self, texts: list[list[bytes]]) -> np.ndarray:
        """The ids of texts given as lists of words, each text with its end."""
        joined = b"".join(b" " + b" ".join(words) + END if words else END for words in texts)
        byte = np.frombuffer(joined + END, np.uint8)
        starts = (byte == 32) | (byte == 10)
        place = np.arange(len(byte), dtype=np.int32)
        even = (place - np.maximum.accumulate(np.where(starts, place, 0))) & 1 == 0
        pair = self.ids[byte[:-1].astype(np.uint16) << 8 | byte[1:]]
        pair[~even[:-1] | starts[1:]] = -1
        single = byte[:-1].astype(np.int16)
        single[single == 10] = self.end
        kept = np.ones(len(pair), bool)
        kept[1:] = pair[:-1] < 0
        return np.where(pair < 0, single, pair)[kept]
