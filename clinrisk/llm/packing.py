"""Packing tokenized documents into fixed-length training sequences by best-two-fit."""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .rows import kept_in_process, saved, slices
from .splitting import ChunkIds

#: Pieces that are packed together. More would save under one sequence in a thousand.
SHARD_PIECES = 4000


def _encoder(tokenizer_json: str) -> ChunkIds:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True
    lengths = np.zeros(tokenizer.get_vocab_size(), "int64")
    for token, i in tokenizer.get_vocab().items():
        lengths[i] = len(token)  # one character stands for one byte
    encode = lambda texts: [np.array(x.ids, "<u4") for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode_new(new: list[str]) -> list[bytes]:
        """Chunks that start with a space and end in a non-blank are encoded as one text, whose ids are then cut by bytes."""
        joined = [part for part in new if part[:1] == " " and not part[-1:].isspace()]
        ids = encode(["".join(joined)])[0]
        ends = np.searchsorted(lengths[ids].cumsum(), np.cumsum([len(part.encode()) for part in joined]), "left") + 1
        found = {part: ids[a:b].tobytes() for part, a, b in zip(joined, [0, *ends.tolist()], ends.tolist(), strict=False)}
        alone = [part for part in new if part not in found]
        found.update(zip(alone, (x.tobytes() for x in encode(alone)), strict=True))
        return [found[part] for part in new]

    return ChunkIds(encode_new)


def token_pieces(docs: DataFrame, tokenizer_json: str, capacity: int, end_id: int) -> DataFrame:
    """Tokenize whole texts, append ``end_id``, and cut what exceeds ``capacity``; only a first piece may be shorter then.

    Returns doc_id, piece, start, length, ids_crc32 per piece. A null text counts as empty and gives the end id alone.
    """
    tokenizer_text, version = docs.sparkSession.sparkContext.broadcast(tokenizer_json), uuid.uuid4().hex
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = kept_in_process("tokenizer", version, lambda: _encoder(tokenizer_text.value))
        for batch in slices(batches):
            rows = []
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), ids_of.of([t or "" for t in batch.column("text").to_pylist()]), strict=True):
                ids += end
                total = len(ids) // 4
                cut = (total - 1) % capacity + 1
                edges = [0, *range(cut, total + 1, capacity)]
                rows += [(doc_id, i, a, b - a, zlib.crc32(ids[4 * a : 4 * b])) for i, (a, b) in enumerate(zip(edges, edges[1:], strict=False))]
            columns = zip(*rows, strict=True)
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()), strict=True)],
                                  names=["doc_id", "piece", "start", "length", "ids_crc32"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(run, "doc_id long, piece int, start long, length long, ids_crc32 long")


def best_two_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each length.

    A sequence takes the longest piece left and then, again and again, the longest that still fits. If a gap remains, its
    smallest piece gives way to two unpacked ones that fill the widened gap better.
    """
    order = np.argsort(lengths, kind="stable")
    left = np.bincount(lengths, minlength=capacity + 1)
    first = np.concatenate([[0], np.cumsum(left)[:-1]])
    sizes = np.arange(capacity + 1)
    fits = np.maximum.accumulate(np.where(left > 0, sizes, 0))  # the longest piece left of at most this length

    def take(size: int, by: int = 1) -> None:
        left[size] -= by
        if left[size] == 0 or by < 0:
            fits[:] = np.maximum.accumulate(np.where(left > 0, sizes, 0))

    sequence, offset = np.empty(len(lengths), "int64"), np.empty(len(lengths), "int64")
    number = 0
    while longest := int(fits[capacity]):
        held, gap = [longest], capacity - longest
        take(longest)
        while best := int(fits[gap]):
            held.append(best)
            take(best)
            gap -= best
        if gap and len(held) > 1:
            room = gap + held[-1]
            larger = sizes[1:room]
            smaller = fits[np.minimum(room - larger, larger - 1)]
            smaller = np.where((left[larger] > 1) & (2 * larger <= room), larger, smaller)
            sums = np.where((left[larger] > 0) & (smaller > 0), larger + smaller, 0)
            if sums.size and sums.max() > held[-1]:
                pick = int(sums.argmax())
                take(held.pop(), -1)
                for size in (int(larger[pick]), int(smaller[pick])):
                    held.append(size)
                    take(size)
        at = 0
        for size in held:
            row = order[first[size]]
            first[size] += 1
            sequence[row], offset[row] = number, at
            at += size
        number += 1
    return sequence, offset


def pack(docs: DataFrame, tokenizer_json: str, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens.

    Returns one row per piece: doc_id, piece, start, length, ids_crc32, sequence_id, offset. Repeated rows and repeated or
    null ids are packed like any others; an empty table gives no rows. Pieces are dealt by hash into shards of a few
    thousand, each packed by itself, so the work spreads over any number of tasks and one long document over many shards.
    """
    pieces = saved(token_pieces(docs, tokenizer_json, capacity, end_id), "pieces")
    shards = max(1, -(-pieces.count() // SHARD_PIECES))

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "piece", "ids_crc32"], ignore_index=True)
        sequence, offset = best_two_fit(rows["length"].to_numpy(), capacity)
        return rows.assign(sequence_id=(rows["shard"].to_numpy() << 32) + sequence, offset=offset).drop(columns="shard")

    dealt = pieces.withColumn("shard", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(shards)))
    return dealt.groupBy("shard").applyInPandas(run, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")
