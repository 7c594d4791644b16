"""Alignment of two tokenizers over a corpus: which tokens cover the same bytes, and how common each pairing is.

Both token sequences of a text cover the same bytes.  Offsets where both have a token end cut them into groups, and two
tokens are linked if their byte ranges overlap.  Most groups are one token on each side with equal bytes.  An array from
A id to the B id of the same bytes, made once, knows these links by their A id, so they are counted in vectors as long as
the vocabulary.  Only links outside it are counted and looked up by shuffling pairs.

Texts that are null, empty or not covered by both sides byte for byte have no tokens.  Repeated rows stay rows of their
own and count as documents of their own.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plateau.llm.common import map_rows, read, small_or_shuffled, stored
from plateau.llm.piece_tokenizer import SPACE, read_model
from plateau.llm.word_tokenizer import byte_names, read_vocabulary

VOCABULARY_FILE = "byte_bpe_50k.json"
# The split pattern of byte-level vocabularies that name none.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@dataclass
class Alignment:
    """One text: ids on both sides, the group of each token, and each link as positions in A and B."""

    a: np.ndarray
    b: np.ndarray
    group_a: np.ndarray
    group_b: np.ndarray
    link_a: np.ndarray
    link_b: np.ndarray

    @property
    def n_groups(self) -> int:
        return int(self.group_a[-1]) + 1 if len(self.a) else 0


NOTHING = np.zeros(0, np.int64)
UNALIGNED = Alignment(*[NOTHING] * 6)


class Aligner:
    """Tokenizes with a byte-level BPE vocabulary (A) and a SentencePiece model (B) and aligns the tokens.

    A gets a space before the text, which B adds by itself.  Strings of special tokens are plain text.
    """

    def __init__(self, vocabulary: str, model: bytes):
        described = json.loads(vocabulary)
        if described["normalizer"] or described["pre_tokenizer"]["type"] != "ByteLevel" or described["model"]["end_of_word_suffix"]:
            raise ValueError("the vocabulary is not plain byte-level BPE")
        byte_of = {ord(name): value for value, name in enumerate(byte_names())}
        ids = {token.translate(byte_of).encode("latin-1"): i for token, i in described["model"]["vocab"].items()}
        self.encode_a = tiktoken.Encoding("a", pat_str=WORDS, mergeable_ranks=ids, special_tokens={}).encode_ordinary
        self.library = library = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [library.id_to_piece(i) for i in range(library.get_piece_size())]
        self.bytes_a = [b""] * (max(ids.values()) + 1)
        for token, i in ids.items():
            self.bytes_a[i] = token
        self.bytes_b = [bytes([int(piece[1:-1], 16)]) if library.is_byte(i) else piece.replace(SPACE, " ").encode() for i, piece in enumerate(pieces)]
        self.length_a, self.length_b = (np.array(list(map(len, known)), np.int64) for known in (self.bytes_a, self.bytes_b))
        # A plain piece stands for its bytes before a byte token does.
        same = {token: i for i, token in sorted(enumerate(self.bytes_b), key=lambda item: not library.is_byte(item[0]))}
        self.same_bytes = np.array([same.get(token, -1) for token in self.bytes_a], np.int64)
        # Ids as text with what follows them: a comma inside a group's side, else the end of the side.
        self.text = [f"{i}{end}" for size, ends in ((len(self.bytes_a), ",|"), (len(self.bytes_b), ",;")) for end in ends for i in range(size)]

    def align(self, text: str | None) -> Alignment:
        if not text:
            return UNALIGNED
        ids_a, ids_b = self.encode_a(" " + text), self.library.encode(text)
        if not b"".join(map(self.bytes_a.__getitem__, ids_a)) == b"".join(map(self.bytes_b.__getitem__, ids_b)) == b" " + text.encode():
            return UNALIGNED
        a, b = np.array(ids_a, np.int64), np.array(ids_b, np.int64)
        end_a, end_b = np.cumsum(self.length_a[a]), np.cumsum(self.length_b[b])
        first = np.searchsorted(end_b, end_a - self.length_a[a], "right")
        beyond = np.searchsorted(end_b - self.length_b[b], end_a, "left")
        links = beyond - first
        link_a = np.repeat(np.arange(len(a)), links)
        link_b = np.arange(len(link_a)) + np.repeat(first - np.cumsum(links) + links, links)
        meets_a = end_b[beyond - 1] == end_a
        meets_b = np.zeros(len(b), bool)
        meets_b[beyond[meets_a] - 1] = True
        return Alignment(a, b, np.cumsum(meets_a) - meets_a, np.cumsum(meets_b) - meets_b, link_a, link_b)

    def groups(self, found: Alignment) -> str:
        """The groups as `a1,a2|b1;a3|b2,b3`."""
        if not len(found.a):
            return ""
        last_a, last_b = (np.append(group[1:] != group[:-1], True) for group in (found.group_a, found.group_b))
        before_b = np.append(0, np.flatnonzero(last_b) + 1)
        until_a = np.flatnonzero(last_a) + 1
        codes = np.empty(len(found.a) + len(found.b), np.int64)
        codes[np.arange(len(found.a)) + before_b[found.group_a]] = found.a + last_a * len(self.bytes_a)
        codes[np.arange(len(found.b)) + until_a[found.group_b]] = found.b + last_b * len(self.bytes_b) + 2 * len(self.bytes_a)
        return "".join(map(self.text.__getitem__, codes.tolist()))[:-1]


_aligner: tuple[tuple[str, bytes], Aligner] | None = None


def aligner_of(files: tuple[str, bytes]) -> Aligner:
    """The aligner of two vocabulary files, built once per Python worker."""
    global _aligner
    if _aligner is None or _aligner[0] != files:
        _aligner = (files, Aligner(*files))
    return _aligner[1]


def align_documents(documents: DataFrame, vocabulary: str, model: bytes) -> DataFrame:
    """doc_id and the groups of its tokens, as `a1,a2|b1;a3|b2,b3`, a row for each row."""
    shared = documents.sparkSession.sparkContext.broadcast((vocabulary, model))

    def rows(rows):
        aligner = aligner_of(shared.value)
        for doc, text in rows:
            yield doc, aligner.groups(aligner.align(text))

    return map_rows(documents.select(F.col("doc_id").cast("long"), "text"), rows, {"doc_id": "long", "groups": "string"})


def linked_documents(documents: DataFrame, vocabulary: str, model: bytes) -> DataFrame:
    """Per row its counts, the digest of its groups and its distinct links with their numbers.

    `same` has the A ids of links to the token of the same bytes; `pairs` has the others as A id times size of B plus B id.
    """
    shared = documents.sparkSession.sparkContext.broadcast((vocabulary, model))

    def rows(rows):
        aligner = aligner_of(shared.value)
        for doc, text in rows:
            found = aligner.align(text)
            a, b = found.a[found.link_a], found.b[found.link_b]
            plain = aligner.same_bytes[a] == b
            same, same_links = np.unique(a[plain], return_counts=True)
            pairs, pair_links = np.unique((a * len(aligner.bytes_b) + b)[~plain], return_counts=True)
            groups = aligner.groups(found)
            digest = hashlib.sha256(groups.encode()).hexdigest() if groups else ""
            yield doc, len(found.a), len(found.b), found.n_groups, len(a), digest, same, same_links, pairs, pair_links

    return map_rows(documents.select(F.col("doc_id").cast("long"), "text"), rows, {
        "doc_id": "long", "n_a": "long", "n_b": "long", "n_groups": "long", "n_links": "long", "groups_sha256": "string",
        "same": "array<int>", "same_links": "array<int>", "pairs": "array<long>", "pair_links": "array<int>"})


def count_same(linked: DataFrame, size: int) -> np.ndarray:
    """For each A id, the documents that link it to the token of the same bytes; each task adds up one vector."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            total += np.bincount(batch.column(0).flatten(), minlength=size)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["a", "n"])

    counts = np.zeros(size, np.int64)
    for row in linked.select("same").mapInArrow(count, "a long, n long").groupBy("a").agg(F.sum("n").alias("n")).collect():
        counts[row.a] = row.n
    return counts


def alignment_digests(documents: DataFrame, vocabulary: str, model: bytes) -> DataFrame:
    """Per row: tokens, groups and links, how many links are the commonest of their A id, and the sum of their counts.

    The count of a pair of ids is the number of documents that link it.  What comes to the driver is a number for each id of
    a vocabulary.
    """
    aligner = Aligner(vocabulary, model)
    size_a, size_b = len(aligner.bytes_a), len(aligner.bytes_b)
    linked = stored(linked_documents(documents, vocabulary, model).withColumn("row", F.monotonically_increasing_id()))
    same = count_same(linked, size_a)
    counted = stored(linked.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("count")))
    highest = same.copy()
    for row in counted.groupBy(F.expr(f"pair div {size_b}").alias("a")).agg(F.max("count").alias("count")).collect():
        highest[row.a] = max(highest[row.a], row["count"])
    shared = documents.sparkSession.sparkContext.broadcast((same, highest))

    def add_highest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        highest = shared.value[1]
        for batch in batches:
            a = batch.column("pair").to_numpy() // size_b
            yield batch.append_column("best", pa.array(batch.column("count").to_numpy() == highest[a]))

    def add_same(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        same, highest = shared.value
        best = same == highest
        for batch in batches:
            a, links = (batch.column(name).flatten().to_numpy() for name in ("same", "same_links"))
            ends = np.cumsum(batch.column("same").value_lengths().to_numpy())
            sums = (np.diff(np.append(0, np.cumsum(values))[np.append(0, ends)]) for values in (links * best[a], links * same[a]))
            yield pa.RecordBatch.from_arrays([*(batch.column(name) for name in kept), *map(pa.array, sums)], [*kept, "same_best", "same_sum"])

    kept = ["row", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]
    pairs = counted.mapInArrow(add_highest, "pair long, count long, best boolean")
    links = linked.select("row", F.inline(F.arrays_zip("pairs", "pair_links"))).withColumnRenamed("pairs", "pair")
    others = links.join(small_or_shuffled(stored(pairs)), "pair").groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("pair_links")).otherwise(0)).alias("best"), F.sum(F.col("pair_links") * F.col("count")).alias("sum"))
    counts = linked.select(*kept, "same", "same_links").mapInArrow(
        add_same, "row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, same_best long, same_sum long")
    return counts.join(others, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", (F.col("same_best") + F.coalesce("best", F.lit(0))).alias("n_best"),
        (F.col("same_sum") + F.coalesce("sum", F.lit(0))).alias("count_sum"), "groups_sha256")


def alignment_report(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a 50k byte-level vocabulary and a 32k piece model align in every document."""
    vocabulary = read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
    return alignment_digests(read(spark, folder, "documents", "doc_id", "text"), vocabulary, read_model())
