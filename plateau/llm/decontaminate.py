"""Benchmark decontamination by Wu-Manber multi-pattern search.

A benchmark item is cut into windows of ten consecutive words, and every document is searched for all windows at
once.  The search looks at the last block of the shortest window length: a shift table says how far it may jump when
no window can end there, a bucket per suffix block selects the windows to test, and a direct comparison confirms them.

Items travel to the tasks in blocks of bounded size.  Each block is one pass over the documents, of which only the hits
are kept, so a large benchmark takes more passes but no more memory.
"""

from __future__ import annotations

import hashlib
import math
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plateau.llm.common import keep_rows, map_rows, read, stored

WINDOW_WORDS = 10
BLOCK = 8
ITEM_BYTES_PER_PASS = 4 << 20

# ASCII letters become lower case, other ASCII characters but digits separate words, all else belongs to words.
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))


def folded_words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(_FOLD).split()


class WuManber:
    """Finds every occurrence of any of the given byte strings."""

    def __init__(self, patterns: Iterable[bytes]):
        patterns = list(patterns)
        self.reach = reach = min(map(len, patterns))
        self.block = block = min(BLOCK, reach)
        self.shifts: dict[bytes, int] = {}
        self.buckets: dict[bytes, dict[bytes, list[bytes]]] = defaultdict(lambda: defaultdict(list))
        for pattern in patterns:
            for end in range(block, reach + 1):
                part = pattern[end - block : end]
                self.shifts[part] = min(reach - end, self.shifts.get(part, reach))
            self.buckets[pattern[reach - block : reach]][pattern[:reach]].append(pattern)

    def find(self, text: bytes) -> Iterator[tuple[int, bytes]]:
        shifts, block, reach = self.shifts.get, self.block, self.reach
        at, last, far = reach - block, len(text) - block, reach - block + 1
        while at <= last:
            part = text[at : at + block]
            step = shifts(part, far)
            if step:
                at += step
                continue
            start = at + block - reach
            for pattern in self.buckets[part].get(text[start : start + reach], ()):
                if text.startswith(pattern, start):
                    yield start, pattern
            at += 1


class ItemIndex:
    """The windows of some benchmark items, ready to be searched for."""

    def __init__(self, items: Iterable[tuple[str, str | None]]):
        self.items_of: dict[bytes, set[str]] = defaultdict(set)
        groups: dict[int, set[bytes]] = defaultdict(set)
        for item, text in items:
            words = folded_words(text)
            for at in range(max(1, len(words) - WINDOW_WORDS + 1) if words else 0):
                window = b" " + b" ".join(words[at : at + WINDOW_WORDS]) + b" "
                self.items_of[window].add(item)
                # Short items are searched apart, by length, so that they don't shorten the jumps for full windows.
                groups[0 if len(words) >= WINDOW_WORDS else len(window).bit_length()].add(window)
        self.searches = [WuManber(group) for group in groups.values()]

    def scan(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Spans of word positions that windows cover, and the items found."""
        text = b" " + b" ".join(words) + b" "
        found = [hit for search in self.searches for hit in search.find(text)]
        if not found:
            return [], set()
        starts = [at for at, c in enumerate(text) if c == 32]
        spans = []
        for at, window in found:
            first = bisect_left(starts, at)
            spans.append((first, first + window.count(b" ") - 1))
        return spans, set().union(*(self.items_of[window] for _, window in found))


def covered(spans: Iterable[tuple[int, int]]) -> int:
    total = end = 0
    for first, stop in sorted(spans):
        total += max(0, stop - max(first, end))
        end = max(end, stop)
    return total


def item_blocks(benchmark: DataFrame, limit: int = ITEM_BYTES_PER_PASS) -> list[DataFrame]:
    """Benchmark items (item, text) in blocks of about `limit` bytes of text; at least one block.

    Items without text are left out; a null item_id counts as the empty string.
    """
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), "text").filter("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(size / limit))
    return [items.filter(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block) for block in range(blocks)]


_index: tuple[int, ItemIndex] | None = None


def _index_of(broadcast) -> ItemIndex:
    """The index of a broadcast block of items, built once per Python worker."""
    global _index
    if _index is None or _index[0] != broadcast.value[0]:
        _index = (broadcast.value[0], ItemIndex(broadcast.value[1]))
    return _index[1]


def _broadcast(block: DataFrame):
    items = [tuple(row) for row in block.collect()]
    return block.sparkSession.sparkContext.broadcast((hashlib.sha256(repr(items).encode("utf-8", "surrogatepass")).digest(), items))


def _stored_hits(documents: DataFrame, blocks: list[DataFrame]) -> DataFrame:
    """The texts that hold windows of some blocks, as (digest of the text, spans, items).

    Each block is a job of its own that keeps only its hits, so memory and disk don't grow with the number of blocks.
    Copies of a text are kept once.
    """
    texts = documents.select(F.sha2("text", 256).alias("digest"), "text").filter("text is not null")
    passes = []
    for block in blocks:
        items = _broadcast(block)

        def search(rows, items=items):
            index = _index_of(items)
            for digest, text in rows:
                spans, found = index.scan(folded_words(text))
                if found:
                    yield digest, [x for span in spans for x in span], sorted(found)

        hits = map_rows(texts, search, {"digest": "string", "spans": "array<int>", "items": "array<string>"})
        passes.append(stored(hits.dropDuplicates(["digest"])))
        items.unpersist()
    hits = reduce(DataFrame.unionByName, passes).groupBy("digest").agg(
        F.flatten(F.collect_list("spans")).alias("spans"), F.flatten(F.collect_list("items")).alias("items"))
    return stored(hits)


def find_contamination(documents: DataFrame, benchmark: DataFrame, item_bytes: int = ITEM_BYTES_PER_PASS) -> DataFrame:
    """Per row of `documents` (doc_id, text): its words, the words inside benchmark windows and the items found.

    Documents without words have no hits.  Repeated rows are searched one by one; repeated items count once.
    """
    *earlier, last = item_blocks(benchmark, item_bytes)
    nothing = {"spans": F.array().cast("array<int>"), "items": F.array().cast("array<string>")}
    state = documents.select("doc_id", "text")
    if earlier:
        hits = _stored_hits(documents, earlier)
        state = state.withColumn("digest", F.sha2("text", 256)).join(hits, "digest", "left").select(
            "doc_id", "text", *[F.coalesce(F.col(name), none).alias(name) for name, none in nothing.items()])
    else:
        state = state.select("doc_id", "text", *[none.alias(name) for name, none in nothing.items()])
    items = _broadcast(last)

    def search(rows):
        index = _index_of(items)
        for doc, text, spans, found in rows:
            more, hit = index.scan(folded_words(text))
            yield doc, text, [*spans, *(x for span in more for x in span)], sorted({*found, *hit})

    def summary(rows):
        for doc, text, spans, items in rows:
            hits = covered(zip(spans[::2], spans[1::2], strict=True))
            yield doc, len(folded_words(text)), hits, len(items), hashlib.sha256(",".join(items).encode()).hexdigest(), hits > 0, items

    state = map_rows(state, search, {"doc_id": "long", "text": "string", "spans": "array<int>", "items": "array<string>"})
    return map_rows(state, summary, {"doc_id": "long", "n_words": "long", "n_hit": "long", "n_items": "long", "items_sha256": "string", "contaminated": "boolean", "items": "array<string>"})


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark contamination of every document."""
    return find_contamination(read(spark, folder, "documents", "doc_id", "text"), read(spark, folder, "benchmark", "item_id", "text"))


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, item_bytes: int = ITEM_BYTES_PER_PASS) -> DataFrame:
    """The documents without any benchmark window, with all their columns."""
    *earlier, last = item_blocks(benchmark, item_bytes)
    if earlier:
        hits = _stored_hits(documents, earlier).select(F.col("digest").alias("_hit_digest"))
        documents = documents.join(hits, F.sha2(documents["text"], 256) == hits["_hit_digest"], "left_anti")
    items = _broadcast(last)

    def clean():
        index = _index_of(items)
        return lambda text: not index.scan(folded_words(text))[0]

    return keep_rows(documents, clean)
