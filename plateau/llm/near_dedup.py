"""Near duplicates by BagMinHash signatures.

A document is the multiset of its five-word shingles, and two documents are near duplicates when the weighted Jaccard
similarity of their multisets is 0.8 or more.

* BagMinHash: every shingle runs Poisson processes over its multiplicity, one for each interval (0,1], (1,2], (2,4], ...
  The points of a process have a time, a register and a place in the interval; those beyond the multiplicity don't
  count.  A register keeps its earliest point, so two documents agree in a register with a probability equal to their
  weighted Jaccard similarity.  A process ends as soon as its next point is later than every register.
* Banding: documents that agree in a band of registers share a bucket.  In every bucket each document is paired with
  the smallest id, and in the part of the bucket that also agrees in the next band with the smallest id there, so pairs
  grow with the documents, not with the square of a bucket.
* Verification: the pairs' multisets are compared word for word, and linked documents form classes.
* Rest: where a bucket then still holds several classes, the documents outside its largest class are compared with all
  others of the bucket.  Only groups of texts that are alike but no near duplicates need many comparisons.

Equal texts are reduced to one document before banding.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plateau.llm.common import map_rows, read, row_iterator, small_or_shuffled
from plateau.llm.components import components
from plateau.llm.word_hashes import mix, sequence_hashes, split_words, word_hashes
from plateau.session import checkpoint_dir

SHINGLE = 5
SIMILARITY = 0.8
BANDS = 32
ROWS = 6
REGISTERS = BANDS * ROWS
SHINGLES_AT_ONCE = 200_000
BLOCK = 256
COLUMNS = 4096


def shingle_hashes(text: str | None) -> np.ndarray:
    """Hashes of the five-word shingles; a shorter text is one shingle, one without words has none."""
    hashes = word_hashes(split_words(text))
    return sequence_hashes(hashes, min(SHINGLE, len(hashes))) if len(hashes) else hashes


def _processes(document: np.ndarray, shingle: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, ...]:
    """A process per shingle and interval of its multiplicity: document, seed, length of the interval, share that counts."""
    levels = np.ceil(np.log2(count)).astype(np.int64) + 1
    at = np.repeat(np.arange(len(count)), levels)
    level = np.arange(len(at)) - np.repeat(np.cumsum(levels) - levels, levels)
    low = np.where(level == 0, 0, 1 << np.maximum(level - 1, 0))
    length = np.maximum(low, 1)
    share = np.minimum(1.0, (count[at] - low) / length)
    return document[at], mix(shingle[at] + level.astype(np.uint64)), length.astype(np.float64), share


def signatures(bags: list[np.ndarray]) -> np.ndarray:
    """BagMinHash signatures of documents given as shingle hashes: a row of register times for each."""
    parts = [np.unique(bag, return_counts=True) for bag in bags]
    document = np.repeat(np.arange(len(bags)), [len(p[0]) for p in parts])
    document, seed, rate, share = _processes(document, np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts]))
    times = np.full(len(bags) * REGISTERS, np.inf)
    time = np.zeros(len(seed))
    step = 0
    while len(seed):
        step += 1
        draw = mix(seed + np.uint64(step * 0x9E3779B97F4A7C15 % (1 << 64)))
        time = time - np.log(((draw >> np.uint64(11)).astype(np.float64) + 0.5) / (1 << 53)) / rate
        place = mix(draw)
        counts = (place >> np.uint64(32)).astype(np.float64) < share * (1 << 32)
        register = document * REGISTERS + ((place & np.uint64(0xFFFFFFFF)) % np.uint64(REGISTERS)).astype(np.int64)
        np.minimum.at(times, register[counts], time[counts])
        latest = times.reshape(-1, REGISTERS).max(axis=1)
        alive = time < latest[document]
        document, seed, rate, share, time = (x[alive] for x in (document, seed, rate, share, time))
    return times.reshape(-1, REGISTERS)


def band_keys(times: np.ndarray) -> np.ndarray:
    """A key per band of a signature."""
    bits = mix(times.view(np.uint64)).reshape(len(times), BANDS, ROWS)
    keys = np.zeros((len(times), BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
    for row in range(ROWS):
        keys = mix(keys + bits[:, :, row])
    return keys.view(np.int64)


def _banded(texts: DataFrame) -> DataFrame:
    """doc_id, its band keys and number of shingles, for every document with words."""

    def batch_of(ids: list[int], bags: list[np.ndarray]) -> pa.RecordBatch:
        keys = band_keys(signatures(bags))
        offsets = pa.array(np.arange(0, keys.size + 1, BANDS, dtype=np.int32))
        return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.ListArray.from_arrays(offsets, pa.array(keys.ravel())), pa.array([len(bag) for bag in bags], pa.int64())], names=["doc_id", "bands", "shingles"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, bags, size = [], [], 0
        for doc, text in row_iterator(batches):
            bag = shingle_hashes(text)
            if len(bag):
                ids.append(doc)
                bags.append(bag)
                size += len(bag)
            if size >= SHINGLES_AT_ONCE:
                yield batch_of(ids, bags)
                ids, bags, size = [], [], 0
        if ids:
            yield batch_of(ids, bags)

    return texts.mapInArrow(run, "doc_id long, bands array<long>, shingles long")


def similarity(a: Counter, b: Counter) -> float:
    """Weighted Jaccard similarity of two multisets."""
    common = (a & b).total()
    return common / (a.total() + b.total() - common)


def similar_pairs(bags: list[np.ndarray]) -> Iterator[tuple[int, int]]:
    """Places i < j of all similar documents among some given as shingle hashes."""
    elements = []
    for bag in map(np.sort, bags):
        # The n-th copy of a shingle is an element of its own, which makes sets of the multisets.
        copy = np.arange(len(bag)) - np.searchsorted(bag, bag)
        elements.append(mix(bag + copy.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)))
    sizes = np.array([len(bag) for bag in bags], np.float64)
    _, column, holders = np.unique(np.concatenate(elements), return_inverse=True, return_counts=True)
    document, shared = np.repeat(np.arange(len(bags)), sizes.astype(np.int64)), holders > 1
    kept = shared[column]
    document, column = document[kept], (np.cumsum(shared) - 1)[column[kept]]
    order = np.argsort(column)
    document, column = document[order], column[order]
    common = np.zeros((len(bags), len(bags)))
    for start in range(0, int(shared.sum()), COLUMNS):
        part = slice(*np.searchsorted(column, [start, start + COLUMNS]))
        table = np.zeros((len(bags), COLUMNS), np.float32)
        table[document[part], column[part] - start] = 1
        common += table @ table.T
    yield from np.argwhere(np.triu(common / (sizes[:, None] + sizes - common) >= SIMILARITY, 1)).tolist()


def _candidates(banded: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Pairs (doc, leader) that share a bucket, leader being the smaller id; and the members of all buckets."""
    keys = banded.select("doc_id", "shingles", F.posexplode("bands").alias("band", "key"), "bands").select(
        "doc_id", "shingles", "key", F.xxhash64("key", F.get("bands", (F.col("band") + 1) % BANDS)).alias("narrow"))
    leaders = keys.groupBy("key").agg(F.min("doc_id").alias("leader"), F.max("doc_id").alias("last")).filter("leader < last").drop("last")
    members = keys.join(leaders, "key").select("key", "doc_id", "shingles", "leader", "narrow").checkpoint()
    nearer = members.groupBy("narrow").agg(F.min("doc_id").alias("leader"), F.max("doc_id").alias("last")).filter("leader < last").drop("last")
    pairs = members.select("doc_id", "leader").union(members.select("doc_id", "narrow").join(nearer, "narrow").select("doc_id", "leader"))
    return pairs.filter("leader < doc_id").distinct().checkpoint(), members


def _verified(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs whose multisets are similar enough."""
    linked = pairs.select(F.explode(F.array("doc_id", "leader")).alias("doc_id")).distinct().checkpoint()
    keyed = texts.join(small_or_shuffled(linked), "doc_id", "left_semi").select(F.coalesce("doc_id", F.lit(0)).alias("id"), "text")
    both = pairs.join(keyed.select(F.col("id").alias("doc_id"), F.col("text").alias("text")), "doc_id").join(
        keyed.select(F.col("id").alias("leader"), F.col("text").alias("leader_text")), "leader").select("doc_id", "text", "leader", "leader_text")

    def bag(text: str) -> Counter:
        return Counter(shingle_hashes(text).tolist())

    def check(rows):
        held, held_text = Counter(), None
        for doc, text, leader, leader_text in rows:
            if leader_text != held_text:
                held, held_text = bag(leader_text), leader_text
            if similarity(bag(text), held) >= SIMILARITY:
                yield doc, leader

    return map_rows(both, check, {"a": "long", "b": "long"})


def _links_between_classes(members: DataFrame, roots: DataFrame, texts: DataFrame) -> DataFrame:
    """Links that join the classes which still share a bucket.

    A bucket's largest class, and the rest, are dealt into blocks.  Each block of the rest meets every block.
    """
    classed = members.join(small_or_shuffled(roots.withColumnRenamed("node", "doc_id")), "doc_id", "left").select(
        "key", "doc_id", "shingles", F.coalesce("root", "doc_id").alias("class"))
    sizes = classed.groupBy("key", "class").agg(F.count("*").alias("n"), F.sum("shingles").alias("shingles"))
    buckets = sizes.groupBy("key").agg(F.max(F.struct("n", "class", "shingles")).alias("top"), F.sum("n").alias("n"), F.sum("shingles").alias("shingles"))

    def blocks(n, shingles):
        return F.ceil(F.greatest(n / BLOCK, shingles / SHINGLES_AT_ONCE)).cast("int")

    # The two documents of a pair have been compared.
    shared = buckets.filter("n > 2 and n > top.n").select(
        "key", F.col("top.class").alias("top"), blocks(F.col("top.n"), F.col("top.shingles")).alias("top_blocks"),
        blocks(F.col("n") - F.col("top.n"), F.col("shingles") - F.col("top.shingles")).alias("blocks")).checkpoint()
    settled, deal = F.col("class") == F.col("top"), F.xxhash64("doc_id")
    block = F.when(settled, F.col("blocks") + F.pmod(deal, "top_blocks")).otherwise(F.pmod(deal, "blocks")).cast("int")
    others = F.sequence(F.lit(0), F.col("blocks") + F.when(settled, 0).otherwise(F.col("top_blocks")) - 1)
    cells = classed.join(small_or_shuffled(shared), "key").select("key", "doc_id", "class", block.alias("block"), F.explode(others).alias("other")).select(
        "key", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "doc_id", "class").checkpoint()
    needed = texts.join(small_or_shuffled(cells.select("doc_id").distinct().checkpoint()), "doc_id", "left_semi")
    met = cells.join(needed, "doc_id").select("key", "low", "high", "doc_id", "class", "text")

    def check(rows):
        for _, cell in groupby(rows, lambda row: row[:3]):
            held = [(doc, root, bag) for *_, doc, root, text in cell if len(bag := shingle_hashes(text))]
            heads = {root: root for _, root, _ in held}

            def head(root):
                while heads[root] != root:
                    heads[root] = root = heads[heads[root]]
                return root

            if len(heads) > 1:
                for i, j in similar_pairs([bag for *_, bag in held]):
                    a, b = head(held[i][1]), head(held[j][1])
                    if a != b:
                        heads[a] = b
                        yield held[i][0], held[j][0]

    return map_rows(met.repartition("key", "low", "high").sortWithinPartitions("key", "low", "high"), check, {"a": "long", "b": "long"})


def near_duplicates(documents: DataFrame) -> DataFrame:
    """Class and number of links for every row of `documents` (doc_id, text).

    The class is the smallest doc_id that links of near-duplicate texts lead to.  The links counted are those that were
    used to find the class, not all pairs in it, whose number grows with its square.  Equal texts share the class without
    links.  A document without words, or without a doc_id, is alone.
    Rows that share a doc_id share a class.
    """
    checkpoint_dir(documents.sparkSession)
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    copies = texts.select("doc_id", F.when(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.unhex(F.md5("text"))).alias("digest"))
    firsts = copies.filter("digest is not null").groupBy("digest").agg(F.min("doc_id").alias("first")).filter("first is not null")
    banded = _banded(texts.filter("doc_id is not null")).join(firsts.select(F.col("first").alias("doc_id")), "doc_id", "left_semi").checkpoint()
    pairs, members = _candidates(banded)
    links = _verified(pairs, texts).distinct().checkpoint()
    further = _links_between_classes(members, components(links), texts)
    links = links.union(further).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    roots = components(links)
    degrees = links.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").agg(F.count("*").alias("n_links"))
    classes = firsts.join(roots.withColumnRenamed("node", "first"), "first", "left").join(degrees.withColumnRenamed("node", "first"), "first", "left")
    classes = classes.select("digest", F.coalesce("root", "first").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))
    return copies.join(classes, "digest", "left").select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))


def near_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate class of every document."""
    return near_duplicates(read(spark, folder, "documents", "doc_id", "text"))


def keep_one_each(documents: DataFrame) -> DataFrame:
    """One document of each near-duplicate class, that with the smallest doc_id, with all its columns.

    Documents without a doc_id all stay.  A repeated row stays once.
    """
    classes = near_duplicates(documents).checkpoint()
    later = classes.filter("doc_id <> class_id").select("doc_id").distinct().checkpoint()
    kept = documents.join(small_or_shuffled(later), "doc_id", "left_anti").select(documents.columns)
    repeated = classes.groupBy("doc_id").count().filter("count > 1 and doc_id is not null").select("doc_id").checkpoint()
    if repeated.isEmpty():
        return kept
    once = kept.join(small_or_shuffled(repeated), "doc_id", "left_semi").select(documents.columns).distinct()
    return kept.join(small_or_shuffled(repeated), "doc_id", "left_anti").select(documents.columns).union(once)
