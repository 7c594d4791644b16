"""Removal of repeated passages through a compacted de Bruijn graph of words.

A window of 20 consecutive words is removed when the same words also start earlier in the corpus.  The windows are
the edges of a de Bruijn graph.  Most of its paths don't branch, so they are compacted before anything is compared:

* Each window belongs to the smallest hash among its six-word grams.  Consecutive windows with the same smallest gram
  form a path, about one for eight words, and only paths are sent through the shuffle.
* Grams whose paths are equal in every document don't branch: the first document keeps the whole path, all later ones
  lose it.  Grams that occur in one document only are dropped at once.
* Only where paths of a gram differ, at the ends of repeated passages, are single windows compared.

Only the grams of repeated paths come back to a document.  Its text gives their places and lengths.  Repeats inside one document are found there, without a shuffle.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plateau.llm.common import read, row_iterator, stored
from plateau.llm.word_hashes import MULTIPLIER, mix, sequence_hashes, split_words, word_hashes
from plateau.session import checkpoint_dir

WINDOW = 20
GRAM = 6
LAST_KEY = (1 << 63) - 1


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the multiplier and of its inverse modulo 2^64."""
    inverse = pow(MULTIPLIER, -1, 1 << 64)
    up, down = np.full(n, MULTIPLIER, np.uint64), np.full(n, inverse, np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


_table = _powers(1 << 15)


def find_paths(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Gram, content hash, first window and number of windows of each path of a document."""
    global _table
    if len(hashes) < WINDOW:
        none = np.empty(0, np.int64)
        return none, none, none, none
    smallest = _sliding_min(sequence_hashes(hashes, GRAM), WINDOW - GRAM + 1)
    starts = np.concatenate(([0], np.flatnonzero(smallest[1:] != smallest[:-1]) + 1))
    counts = np.diff(np.append(starts, len(smallest)))
    if len(hashes) >= len(_table[0]):
        _table = _powers(2 * len(hashes))
    up, down = _table
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(hashes * up[: len(hashes)])))
    content = mix((sums[starts + counts + WINDOW - 1] - sums[starts]) * down[starts] + counts.astype(np.uint64))
    return smallest[starts].view(np.int64), content.view(np.int64), starts, counts


def _paths(frame: DataFrame, with_content: bool) -> DataFrame:
    """Gram and document of each path of the documents (key, text), and its content if asked for."""
    names = ["gram", "key", "content"][: 2 + with_content]

    def batch_of(held: list) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(part)) for part in zip(*held, strict=True)], names=names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for key, text in row_iterator(batches):
            gram, content, _, _ = find_paths(word_hashes(split_words(text)))
            if not with_content:
                gram = np.unique(gram)
            held.append((gram, np.full(len(gram), key, np.int64), content)[: len(names)])
            size += len(gram)
            if size >= 100_000:
                yield batch_of(held)
                held, size = [], 0
        if size:
            yield batch_of(held)

    return frame.mapInArrow(run, ", ".join(f"{name} long" for name in names))


def _repeated_paths(texts: DataFrame) -> DataFrame:
    """Per document key, the grams of paths to remove and of those whose windows must be compared one by one."""
    grams = _paths(texts, True).groupBy("gram").agg(
        F.min("key").alias("first"), F.max("key").alias("last"), F.min("content").alias("low"), F.max("content").alias("high")
    ).filter("first < last").select("gram", "first", (F.col("low") != F.col("high")).alias("branches"))
    repeated = _paths(texts, False).join(stored(grams), "gram").filter("branches or first < key")
    return repeated.groupBy("key").agg(F.collect_list(F.struct("gram", "branches")).alias("paths"))


def _map_texts(frame: DataFrame, schema: str, batch: Callable[[pa.RecordBatch], pa.RecordBatch]) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                yield batch(whole.slice(at, 500))

    return frame.mapInArrow(run, schema)


def _column(batch: pa.RecordBatch, name: str) -> list:
    return batch.column(batch.schema.get_field_index(name)).to_pylist()


def _windows_of(hashes: np.ndarray, paths: list[dict] | None, branches: bool) -> np.ndarray:
    """First words of the windows on the reported paths that branch, or on those that don't."""
    wanted = [path["gram"] for path in paths or () if path["branches"] == branches]
    if not wanted:
        return np.empty(0, np.int64)
    gram, _, _, counts = find_paths(hashes)
    return np.flatnonzero(np.repeat(np.isin(gram, np.array(wanted, np.int64)), counts))


def _branching_windows(batch: pa.RecordBatch) -> pa.RecordBatch:
    found, keys = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
    for key, text, paths in zip(_column(batch, "__key"), _column(batch, "text"), _column(batch, "__paths"), strict=True):
        hashes = word_hashes(split_words(text))
        windows = np.unique(sequence_hashes(hashes, WINDOW)[_windows_of(hashes, paths, True)])
        found.append(windows)
        keys.append(np.full(len(windows), key, np.int64))
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(found).view(np.int64)), pa.array(np.concatenate(keys))], names=["window", "key"])


def removed_words(words: list[bytes], paths: list[dict] | None, late: list[int] | None) -> np.ndarray:
    """Which words of a document are covered by windows that start earlier, there or in this document."""
    hashes = word_hashes(words)
    windows = sequence_hashes(hashes, WINDOW)
    gone = np.ones(len(windows), bool)
    gone[np.unique(windows, return_index=True)[1]] = False
    gone[_windows_of(hashes, paths, False)] = True
    if late:
        gone |= np.isin(windows.view(np.int64), np.array(late, np.int64))
    edges = np.zeros(len(words) + 1, np.int64)
    at = np.flatnonzero(gone)
    np.add.at(edges, at, 1)
    np.add.at(edges, at + WINDOW, -1)
    return np.cumsum(edges[:-1]) > 0


def with_repeats(documents: DataFrame) -> DataFrame:
    """`documents` with what is needed to remove repeats: the columns __key, __paths and __late.

    The order of documents is that of doc_id, with null after all others.  Rows that share a doc_id don't count as
    earlier than each other.
    """
    checkpoint_dir(documents.sparkSession)
    keyed = documents.withColumn("__key", F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST_KEY)))
    paths = _repeated_paths(keyed.select("__key", "text")).select(F.col("key").alias("__key"), F.col("paths").alias("__paths")).checkpoint()
    found = keyed.join(paths, "__key", "left")
    branching = found.filter(F.exists("__paths", lambda path: path["branches"]))
    windows = stored(_map_texts(branching, "window long, key long", _branching_windows))
    firsts = windows.groupBy("window").agg(F.min("key").alias("first"), F.max("key").alias("last")).filter("first < last")
    late = windows.join(stored(firsts), "window").filter("first < key").groupBy(F.col("key").alias("__key")).agg(F.collect_set("window").alias("__late"))
    return found.join(late, "__key", "left")


def repeat_digests(documents: DataFrame) -> DataFrame:
    """Per row of `documents` (doc_id, text): its words, those removed, and a digest of those kept.

    A null text has no words.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept_sha256", pa.string())])

    def digests(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = []
        for text, paths, late in zip(*(_column(batch, name) for name in ("text", "__paths", "__late")), strict=True):
            words = split_words(text)
            gone = removed_words(words, paths, late)
            kept = [word for word, out in zip(words, gone.tolist(), strict=True) if not out] if gone.any() else words
            rows.append((len(words), len(words) - len(kept), hashlib.sha256(b" ".join(kept)).hexdigest()))
        n, removed, digest = zip(*rows, strict=True) if rows else ((), (), ())
        return pa.RecordBatch.from_arrays([batch.column(batch.schema.get_field_index("doc_id")), pa.array(n, pa.int64()), pa.array(removed, pa.int64()), pa.array(digest, pa.string())], schema=schema)

    frame = with_repeats(documents.select(F.col("doc_id").cast("long"), "text"))
    return _map_texts(frame, "doc_id long, n_words long, n_removed long, kept_sha256 string", digests)


def repeat_report(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated words of every document."""
    return repeat_digests(read(spark, folder, "documents", "doc_id", "text"))


def cut_repeats(documents: DataFrame) -> DataFrame:
    """`documents` (doc_id, text, n_chars, ...) without the repeated words of their texts.

    Kept words stay with the white space after them.  A document that repeats as a whole stays as a row without text.
    """
    columns, schema = documents.columns, documents.schema

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts, lengths = [], []
        for text, length, paths, late in zip(*(_column(batch, name) for name in ("text", "n_chars", "__paths", "__late")), strict=True):
            gone = removed_words(split_words(text), paths, late)
            if gone.any():
                parts = re.findall(r"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*", text)
                text = "".join(part for part, out in zip(parts, gone.tolist(), strict=True) if not out)
                length = len(text)
            texts.append(text)
            lengths.append(length)
        new = {"text": pa.array(texts, pa.string()), "n_chars": pa.array(lengths, pa.int64())}
        return pa.RecordBatch.from_arrays([new.get(name, batch.column(batch.schema.get_field_index(name))) for name in columns], names=columns)

    return _map_texts(with_repeats(documents), schema, cut)
