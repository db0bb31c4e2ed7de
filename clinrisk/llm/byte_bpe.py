"""Byte-level BPE by dynamic programming over prefixes.

Every prefix of a byte string has exactly one encoding, hence one last token. Storing that token for each prefix is enough
to read off the encoding, to append bytes exactly, and to encode anew only from the place of an edit.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .rows import CACHE_ENTRIES, kept_in_process, slices
from .splitting import ChunkIds

#: How this vocabulary splits a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_NEVER = 1 << 40


def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Vocabulary:
    """Merge ranks, with the tokens that each token's first and last byte grow through while it is merged."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks, self.token = ranks, {rank: token for token, rank in ranks.items()}
        self._first: dict[int, tuple[int, ...]] = {}
        self._last: dict[int, tuple[int, ...]] = {}
        self.known: dict[tuple[int, int], bool] = {}
        for rank, token in sorted(self.token.items()):
            left, right = self._halves(token, rank)
            self._first[rank] = (*self._first.get(left, ()), rank)
            self._last[rank] = (*self._last.get(right, ()), rank)

    def _halves(self, token: bytes, rank: int) -> tuple[int, int]:
        """The two tokens whose merge makes this one; (-1, -1) for a single byte."""
        for cut in range(1, len(token)):
            left, right = self.ranks.get(token[:cut], rank), self.ranks.get(token[cut:], rank)
            if left < rank and right < rank and self._stays_apart(left, right, rank):
                return left, right
        return -1, -1

    def _stays_apart(self, left: int, right: int, below: int) -> bool:
        """Whether merging by ranks under ``below`` never joins bytes of the two neighbours.

        Merges happen in order of rank, the leftmost first. At each moment only the last token inside ``left`` and the first
        inside ``right`` touch; they join if that merge comes before the next one on either side.
        """
        ends, starts = self._last[left], self._first[right]
        i = j = 0
        while True:
            joined = self.ranks.get(self.token[ends[i]] + self.token[starts[j]], below)
            next_end = ends[i + 1] if i + 1 < len(ends) else _NEVER
            next_start = starts[j + 1] if j + 1 < len(starts) else _NEVER
            if joined < below and joined < next_end and joined <= next_start:
                return False
            if next_end == next_start == _NEVER:
                return True
            if next_end <= next_start:
                i += 1
            else:
                j += 1

    def neighbours(self, left: int, right: int) -> bool:
        """Whether the two tokens can follow each other in an encoding."""
        if (left, right) not in self.known:
            self.known[left, right] = self._stays_apart(left, right, _NEVER)
        return self.known[left, right]


class PrefixTokens:
    """The last token of every prefix of a byte string that merges as a whole."""

    def __init__(self, vocabulary: Vocabulary, data: bytes = b""):
        self._vocabulary, self.data, self._last = vocabulary, b"", [-1]
        self.append(data)

    def append(self, data: bytes) -> None:
        """Add bytes at the end; what is stored for earlier prefixes stays as it is."""
        self.data += data
        text, last, rank_of = self.data, self._last, self._vocabulary.ranks.get
        known, fits = self._vocabulary.known, self._vocabulary.neighbours
        for end in range(len(last), len(text) + 1):
            for start in range(end - 1, -1, -1):  # only one token can come last; short ones are the likelier
                token = rank_of(text[start:end])
                if token is not None:
                    if start == 0:
                        last.append(token)
                        break
                    pair = last[start], token
                    if known[pair] if pair in known else fits(*pair):
                        last.append(token)
                        break

    def replace(self, start: int, stop: int, data: bytes) -> None:
        """Exchange bytes; prefixes that end before the edit are kept."""
        rest = data + self.data[stop:]
        self.data, self._last = self.data[:start], self._last[: start + 1]
        self.append(rest)

    def ids(self) -> list[int]:
        out, end = [], len(self.data)
        while end:
            out.append(self._last[end])
            end -= len(self._vocabulary.token[out[-1]])
        return out[::-1]


def _encoder(ranks: dict[bytes, int], pattern: str) -> tuple[Vocabulary, ChunkIds]:
    vocabulary, find, known = Vocabulary(ranks), regex.compile(pattern).findall, {}

    def of_word(word: str) -> bytes:
        ids = known.get(word)
        if ids is None:
            if len(known) > CACHE_ENTRIES:
                known.clear()
            ids = known[word] = np.array(PrefixTokens(vocabulary, word.encode()).ids(), "<u4").tobytes()
        return ids

    return vocabulary, ChunkIds(lambda new: (b"".join(map(of_word, find(part))) for part in new))


def encode_documents(docs: DataFrame, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Encode every whole text and decode it again.

    Returns doc_id, n_tokens, ids_sha256 (decimal ids joined by one space) and decoded_sha256 (the decoded bytes). A null
    text counts as empty: no tokens and the digests of nothing. Repeated rows and null ids pass through; an empty table
    gives no rows.
    """
    shared, version = docs.sparkSession.sparkContext.broadcast(ranks), uuid.uuid4().hex

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, ids_of = kept_in_process("byte bpe", version, lambda: _encoder(shared.value, pattern))
        digits = [str(i) for i in range(max(vocabulary.token) + 1)]
        for batch in slices(batches):
            rows = []
            for blob in ids_of.of([t or "" for t in batch.column("text").to_pylist()]):
                ids = np.frombuffer(blob, "<u4").tolist()
                written = " ".join(map(digits.__getitem__, ids)).encode()
                decoded = b"".join(map(vocabulary.token.__getitem__, ids))
                rows.append((len(ids), hashlib.sha256(written).hexdigest(), hashlib.sha256(decoded).hexdigest()))
            n, ids_sha, decoded_sha = zip(*rows, strict=True)
            yield pa.record_batch([batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(ids_sha), pa.array(decoded_sha)],
                                  names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
