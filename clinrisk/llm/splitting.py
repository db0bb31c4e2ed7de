"""Cutting texts into chunks that tokens never cross, so that each distinct chunk is encoded once per process."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from itertools import filterfalse

from .rows import CACHE_ENTRIES

_BLANK_THEN_SPACE = re.compile(r"\s |\0")
_CHUNK_START = re.compile(r"(?<=\S)(?= )")
#: Longer chunks are rare and not worth remembering.
LONGEST_CACHED = 64


def chunks(text: str) -> list[str]:
    """Split before each space that follows a non-blank: byte-level BPE patterns never join across such a place."""
    if _BLANK_THEN_SPACE.search(text):
        return _CHUNK_START.split(text)
    return text.replace(" ", "\0 ").split("\0")


class ChunkIds(dict):
    """Token ids of each chunk as little-endian unsigned 32-bit bytes. ``encode`` gets distinct chunks and returns such bytes."""

    def __init__(self, encode: Callable[[list[str]], Iterable[bytes]]):
        super().__init__()
        self._encode = encode

    def of(self, texts: list[str]) -> list[bytes]:
        if len(self) > CACHE_ENTRIES:
            self.clear()
        parts = [chunks(text) for text in texts]
        unseen: set[str] = set()
        for own in parts:
            unseen.update(filterfalse(self.__contains__, own))
        new = list(unseen)
        self.update(zip(new, self._encode(new), strict=True))
        out = [b"".join(map(self.__getitem__, own)) for own in parts]
        for part in new:
            if len(part) > LONGEST_CACHED:
                del self[part]
        return out
