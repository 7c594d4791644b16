"""Language identification with error-correcting output codes.

Every language has a codeword, and one binary classifier predicts each bit of it from the text's byte trigrams.  The
language whose codeword has the least loss over all bits wins, so a few wrong bits are corrected.  When the second
codeword is almost as near, the text is marked as ambiguous.

The classifiers are log odds of trigram frequencies.  Their counts cover all training documents and are summed by
Spark; the driver gets one table of languages by trigram buckets, whatever the size of the corpus.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plateau.llm.common import map_rows, read, row_iterator

BUCKETS = 1 << 13
SMOOTHING = 0.5
SHARPNESS = 4.0
AMBIGUOUS = 0.2
UNKNOWN = "und"

_LETTERS = bytes(c if c >= 128 or 97 <= c <= 122 else 32 for c in range(256))


def trigram_counts(text: str) -> np.ndarray:
    """Counts of hashed byte trigrams of the lower-case text; all but letters is a space."""
    data = np.frombuffer(b" " + text.lower().encode("utf-8", "surrogatepass").translate(_LETTERS) + b" ", np.uint8).astype(np.uint32)
    code = (data[:-2] << np.uint32(16)) | (data[1:-1] << np.uint32(8)) | data[2:]
    bucket = (code[code != 0x202020] * np.uint32(2654435761)) >> np.uint32(32 - BUCKETS.bit_length() + 1)
    return np.bincount(bucket, minlength=BUCKETS)


def codewords(languages: int) -> np.ndarray:
    """A codeword of +1 and -1 per language, as far apart as possible.

    Up to six languages get every split into two sides; more get the best of 200 random codes.
    """
    if languages <= 6:
        splits = [[1] + [1 if split >> at & 1 else -1 for at in range(languages - 1)] for split in range(2 ** (languages - 1) - 1)]
        return np.array(splits, np.float32).T.reshape(languages, -1)
    random, best, apart = np.random.default_rng(7), None, -1
    for _ in range(200):
        code = random.choice(np.array([-1, 1], np.float32), (languages, math.ceil(10 * math.log2(languages))))
        agree = code @ code.T - 2 * code.shape[1] * np.eye(languages, dtype=np.float32)
        if (distance := code.shape[1] - agree.max()) > apart and (np.abs(code.sum(axis=0)) < languages).all():
            best, apart = code, distance
    return best


class LanguageModel:
    """Bit classifiers and codewords of the learned languages."""

    def __init__(self, counts: dict[str, np.ndarray]):
        self.languages = sorted(counts)
        self.code = codewords(len(self.languages)) if self.languages else np.empty((0, 0), np.float32)
        shares = np.array([(counts[x] + SMOOTHING) / (counts[x].sum() + SMOOTHING * BUCKETS) for x in self.languages])
        weights = [np.log(shares[bit > 0].mean(axis=0) / shares[bit < 0].mean(axis=0)) for bit in self.code.T]
        self.weights = np.array(weights, np.float32).reshape(-1, BUCKETS).T

    def predict(self, text: str) -> tuple[str, float]:
        """The nearest language and how much nearer it is than the second, from 0 to 1."""
        if len(self.languages) < 2:
            return (self.languages[0], 1.0) if self.languages else (UNKNOWN, 0.0)
        counts = trigram_counts(text).astype(np.float32)
        margins = counts @ self.weights / max(1.0, counts.sum())
        losses = np.logaddexp(0, -SHARPNESS * self.code * margins).sum(axis=1)
        first, second = np.argsort(losses, kind="stable")[:2]
        return self.languages[first], float(1 - losses[first] / losses[second])


def train(labelled: DataFrame) -> LanguageModel:
    """Learn from rows of (lang, text); rows with a null in either are left out."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for lang, text in row_iterator(batches):
            if lang not in totals:
                totals[lang] = np.zeros(BUCKETS, np.int64)
            totals[lang] += trigram_counts(text)
        for lang, total in totals.items():
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(used), pa.string()), pa.array(used.astype(np.int32)), pa.array(total[used])], names=["lang", "bucket", "n"])

    parts = labelled.select("lang", "text").filter("lang is not null and text is not null").mapInArrow(count, "lang string, bucket int, n long")
    counts: dict[str, np.ndarray] = {}
    for lang, bucket, n in parts.groupBy("lang", "bucket").agg(F.sum("n")).collect():
        counts.setdefault(lang, np.zeros(BUCKETS, np.int64))[bucket] = n
    return LanguageModel(counts)


def identify(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Language, score and ambiguity of every row of `documents` (doc_id, held_out, text).

    A text that is null or has no letter is `und` with score 0.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def rows(rows):
        model = shared.value
        for doc, held_out, text in rows:
            lang, score = model.predict(text) if text is not None else (UNKNOWN, 0.0)
            yield doc, held_out, lang, score, lang != UNKNOWN and score < AMBIGUOUS

    with_letters = F.when(F.col("text").rlike(r"\p{L}"), F.col("text"))
    return map_rows(documents.select(F.col("doc_id").cast("long"), "held_out", with_letters), rows, {"doc_id": "long", "held_out": "boolean", "lang_pred": "string", "score": "double", "ambiguous": "boolean"})


def is_held_out(doc_id: Column) -> Column:
    """A third of the documents, by the checksum of their id, is kept from training."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def language_report(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from the documents that are not held out."""
    documents = read(spark, folder, "documents", "doc_id", "text", "lang").withColumn("held_out", is_held_out(F.col("doc_id")))
    return identify(documents, train(documents.filter("not held_out")))
