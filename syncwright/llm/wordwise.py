"""Token ids of whole texts, with each word encoded once."""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np

from syncwright.llm.common import Remembered

_UNEVEN = re.compile(r"\s\s|^\s|\s$").search


class Wordwise:
    """Encodes texts under byte-level vocabularies that split before a lone space or line break.

    ``encode`` gives the ids of any text without special tokens, as bytes of 32-bit integers."""

    def __init__(self, encode: Callable[[str], bytes], special: dict[str, int]):
        self.encode_part, self.special = encode, special
        self.word = Remembered(lambda w: encode(w if w[:1] == "\n" else " " + w))
        strings = "|".join(map(re.escape, sorted(special, key=len, reverse=True)))
        self.parts = re.compile(f"({strings})").split if special else lambda text: [text]

    def ids(self, text: str | None) -> np.ndarray:
        out = []
        for part in self.parts(text or ""):
            if part in self.special:
                out.append(np.array([self.special[part]], np.int32).tobytes())
            elif _UNEVEN(part):
                out.append(self.encode_part(part))
            elif part:
                first, *rest = part.replace("\n", " \n").split(" ")
                out.append(self.encode_part(first))
                out.extend(map(self.word.__getitem__, rest))
        return np.frombuffer(b"".join(out), np.int32)
