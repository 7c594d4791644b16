"""Packing of token ids into training sequences of one length.

Documents become token ids, those longer than a sequence are split without loss, and the pieces are packed by
best-fit decreasing: the longest piece first, each into the open sequence with the least room that still holds it.  A
segment tree over the room left finds that sequence in logarithmic time.

Each task packs its own documents in blocks of bounded size and writes the sequences as little-endian id matrices with
the cumulative lengths of their segments and positions that restart at every segment.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plateau.llm.common import map_rows, read

SEQUENCE = 2048
BLOCK_TOKENS = 4 << 20
RANKS_FILE = "byte_bpe_50k.tiktoken"
# The split pattern that belongs to the rank file.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

COLUMNS = {
    "input_ids": "binary", "position_ids": "binary", "cu_seqlens": "array<int>", "doc_ids": "array<long>",
    "doc_offsets": "array<int>", "n_tokens": "int",
}


class RoomTree:
    """Segment tree over the room left in open bins: finds the least room that is enough."""

    def __init__(self, capacity: int):
        self.size = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.size)
        self.bins: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, room: int, bin_: int) -> None:
        self.bins[room].append(bin_)
        self._change(room, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return the fullest bin with room for `length`, as (room, bin)."""
        at, count = length + self.size, self.count
        if not count[at]:
            while at > 1 and (at & 1 or not count[at + 1]):
                at >>= 1
            if at <= 1:
                return None
            at += 1
            while at < self.size:
                at = 2 * at if count[2 * at] else 2 * at + 1
        room = at - self.size
        self._change(room, -1)
        return room, self.bins[room].pop()

    def _change(self, room: int, by: int) -> None:
        at = room + self.size
        while at:
            self.count[at] += by
            at >>= 1


def best_fit_decreasing(lengths: list[int], capacity: int) -> list[list[int]]:
    """Bins of indices into `lengths`; no length may exceed the capacity."""
    tree, bins = RoomTree(capacity), []
    for piece in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        found = tree.take(lengths[piece])
        room, at = found or (capacity, len(bins))
        if found is None:
            bins.append([])
        bins[at].append(piece)
        if room > lengths[piece]:
            tree.add(room - lengths[piece], at)
    return bins


def pack(documents: Iterable[tuple[int | None, np.ndarray]], sequence: int, pad: int) -> Iterator[tuple]:
    """Packed sequences of some documents, as rows of COLUMNS."""
    pieces = [(doc, at, ids[at : at + sequence]) for doc, ids in documents for at in range(0, len(ids), sequence)]
    for bin_ in best_fit_decreasing([len(ids) for _, _, ids in pieces], sequence):
        own = [pieces[i] for i in bin_]
        ends = np.cumsum([0] + [len(ids) for _, _, ids in own])
        tokens, positions = np.full(sequence, pad, np.dtype("<u4")), np.zeros(sequence, np.dtype("<u4"))
        for (_, _, ids), start, end in zip(own, ends, ends[1:], strict=False):
            tokens[start:end] = ids
            positions[start:end] = np.arange(end - start)
        yield tokens.tobytes(), positions.tobytes(), ends.tolist(), [doc for doc, _, _ in own], [at for _, at, _ in own], int(ends[-1])


def read_ranks(path: str | None = None) -> bytes:
    """A tiktoken rank file; by default the 50k one in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as file:
        return file.read()


def byte_encoder(ranks: bytes) -> Callable[[str], np.ndarray]:
    merges = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in ranks.splitlines() if line)}
    encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=merges, special_tokens={})
    return lambda text: np.array(encoding.encode_ordinary(text), np.uint32)


def pack_documents(documents: DataFrame, ranks: bytes, sequence: int = SEQUENCE, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """Packed sequences of all rows of `documents` (doc_id, text).

    Per sequence: `input_ids` and `position_ids` (uint32, little endian, `sequence` long), `cu_seqlens` (where segments
    start, and the end of the last), and for each segment its doc_id and its first token's place in the document.  Room
    left over holds the id after the last rank.  Null and empty texts have no tokens and appear in no sequence.
    """
    shared = documents.sparkSession.sparkContext.broadcast(ranks)

    def rows(rows):
        encode, pad = byte_encoder(shared.value), shared.value.count(b"\n")
        held, size = [], 0
        for doc, text in rows:
            held.append((doc, encode(text or "")))
            size += len(held[-1][1])
            if size >= block_tokens:
                yield from pack(held, sequence, pad)
                held, size = [], 0
        yield from pack(held, sequence, pad)

    return map_rows(documents.select(F.col("doc_id").cast("long"), "text"), rows, COLUMNS)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as packed training sequences."""
    return pack_documents(read(spark, folder, "documents", "doc_id", "text"), read_ranks())
