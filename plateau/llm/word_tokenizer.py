"""Encoding and decoding with a byte-level BPE vocabulary that marks word ends, in batched merge rounds.

The symbols of many words lie in one flat numpy array.  In each round every word merges its pair of lowest rank, at all
places where it stands; ranks are found by binary search over the sorted pair keys.  A word leaves the array when no pair
is left to merge.  Normalisation and the split into words are the vocabulary file's own.

Texts are cut at ASCII white space first, which no word crosses, and the ids of repeated parts are kept per task.  The
memory needed grows with the longest text, not with the table.
"""

from __future__ import annotations

import hashlib
import itertools
import json
import os
import re

import numpy as np
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from plateau.llm.common import map_rows, read, text_blocks

VOCABULARY_FILE = "word_bpe_49k.json"
PARTS = re.compile(r"[^\t-\r ]+")
LATIN = re.compile("[\x00-\u024f]*").fullmatch
CACHED_PARTS = 300_000
LONGEST_CACHED = 64
NO_MERGE = np.iinfo(np.int32).max
ID = np.dtype("<u4")


def byte_names() -> list[str]:
    """The character that stands for each byte in byte-level vocabularies: itself where it is visible, else one from U+0100 on."""
    spare = itertools.count(256)
    return [chr(value) if chr(value).isprintable() and value != 32 else chr(next(spare)) for value in range(256)]


class WordEncoder:
    """Encodes as the tokenizers library does for BPE vocabularies without a decoder of their own.

    The strings of special tokens count as those tokens where they stand in a text.
    """

    def __init__(self, vocabulary: str):
        described = json.loads(vocabulary)
        model, special = described["model"], described["added_tokens"]
        if described["decoder"] or model["continuing_subword_prefix"] or model["byte_fallback"] or model["ignore_merges"] or model["dropout"]:
            raise ValueError("the vocabulary has a decoder or BPE options that are not supported")
        if any(token["lstrip"] or token["rstrip"] or token["single_word"] or token["normalized"] for token in special):
            raise ValueError("the vocabulary has special tokens that take in their surroundings")
        library = Tokenizer.from_str(vocabulary)
        self.normalise, self.library_words = library.normalizer.normalize_str, library.pre_tokenizer.pre_tokenize_str
        self.plain_words = regex.compile(described["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).findall
        ids: dict[str, int] = model["vocab"]
        self.special = {token["content"]: np.array([token["id"]], ID).tobytes() for token in special}
        self.special_text = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")")
        self.tokens = [""] * (max(itertools.chain(ids.values(), (token["id"] for token in special))) + 1)
        for token, i in itertools.chain(ids.items(), ((token["content"], token["id"]) for token in special)):
            self.tokens[i] = token
        end = model["end_of_word_suffix"] or ""
        names = byte_names()
        self.byte_of = {ord(name): value for value, name in enumerate(names)}
        self.inner, self.last = (np.array([ids[name + suffix] for name in names], np.int64) for suffix in ("", end))

        pairs = [pair if isinstance(pair, list) else pair.split(" ") for pair in model["merges"]]
        left, right = (np.array([ids[pair[side]] for pair in pairs], np.int64) for side in (0, 1))
        self.merged = np.array([ids[a + b] for a, b in pairs], np.int64)
        made = np.full(len(self.tokens), -1)
        made[self.merged] = np.arange(len(pairs))
        if (np.maximum(made[left], made[right]) >= np.arange(len(pairs))).any():
            raise ValueError("the vocabulary merges tokens before it makes them")
        keys = left * len(self.tokens) + right
        self.rank_of = np.argsort(keys)
        self.keys = keys[self.rank_of]
        self.parts = dict(self.special)

    def ranks(self, symbols: np.ndarray, word: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Rank of the pairs that start at the given places; NO_MERGE where no merge or no pair is."""
        after = np.minimum(at + 1, len(symbols) - 1)
        key = symbols[at] * len(self.tokens) + symbols[after]
        found = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        known = (self.keys[found] == key) & (word[at] == word[after]) & (after > at)
        return np.where(known, self.rank_of[found], NO_MERGE)

    def merge(self, symbols: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge all words to their tokens; `word` numbers the word of each symbol, in ascending order."""
        rank = self.ranks(symbols, word, np.arange(len(symbols)))
        done = []
        while len(symbols):
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            best = np.repeat(np.minimum.reduceat(rank, starts), np.diff(starts, append=len(word)))
            open_ = best < NO_MERGE
            if not open_.all():
                done.append((symbols[~open_], word[~open_]))
                symbols, word, rank, best = symbols[open_], word[open_], rank[open_], best[open_]
            picked = np.flatnonzero(rank == best)
            if not len(picked):
                break
            # Equal symbols in a row overlap: from the left, every second pair merges.
            order = np.arange(len(picked))
            run = np.maximum.accumulate(np.where(np.diff(picked, prepend=-2) > 1, order, 0))
            picked = picked[(order - run) % 2 == 0]
            symbols[picked] = self.merged[best[picked]]
            stays = np.ones(len(symbols), bool)
            stays[picked + 1] = False
            symbols, word, rank = symbols[stays], word[stays], rank[stays]
            changed = picked - np.arange(len(picked))
            changed = np.concatenate([changed, np.maximum(changed - 1, 0)])
            rank[changed] = self.ranks(symbols, word, changed)
        symbols, word = (np.concatenate(arrays) for arrays in zip(*done, strict=True)) if done else (symbols, word)
        order = np.argsort(word, kind="stable")
        return symbols[order], word[order]

    def words(self, part: str) -> list[bytes]:
        """The words of a part of a text.

        The vocabulary's pattern splits Latin text directly.  Whether rarer characters are letters depends on the Unicode
        version, so the library splits those.
        """
        text = part.lower() if part.isascii() else self.normalise(part)
        if LATIN(text):
            return [word.encode() for word in self.plain_words(text)]
        return [word.translate(self.byte_of).encode("latin-1") for word, _ in self.library_words(text)]

    def learn(self, parts: list[str]) -> None:
        """Encode parts of texts together and keep their ids."""
        split = list(map(self.words, parts))
        words = list(itertools.chain.from_iterable(split))
        flat = np.frombuffer(b"".join(words), np.uint8)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        symbols = self.inner[flat]
        ends = np.cumsum(sizes) - 1
        symbols[ends] = self.last[flat[ends]]
        ids, word = self.merge(symbols, np.repeat(np.arange(len(words)), sizes))
        stops = np.searchsorted(word, np.cumsum([len(part) for part in split])) * ID.itemsize
        data = ids.astype(ID).tobytes()
        start = 0
        for part, stop in zip(parts, stops.tolist(), strict=True):
            self.parts[part] = data[start:stop]
            start = stop

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian 32-bit numbers."""
        if len(self.parts) > CACHED_PARTS:
            self.parts = dict(self.special)
        split = [list(itertools.chain.from_iterable(map(PARTS.findall, self.special_text.split(text)))) for text in texts]
        new = set(itertools.chain.from_iterable(split)).difference(self.parts)
        if new:
            self.learn(list(new))
        ids = [b"".join(map(self.parts.__getitem__, parts)) for parts in split]
        for part in new:
            if len(part) > LONGEST_CACHED:
                del self.parts[part]
        return ids

    def decode(self, ids: bytes) -> str:
        """Tokens joined by spaces, which is how a vocabulary without a decoder reads."""
        return " ".join(map(self.tokens.__getitem__, np.frombuffer(ids, ID).tolist()))


_encoder: tuple[str, WordEncoder] | None = None


def encoder_of(vocabulary: str) -> WordEncoder:
    """The encoder of a vocabulary, built once per Python worker."""
    global _encoder
    if _encoder is None or _encoder[0] != vocabulary:
        _encoder = (vocabulary, WordEncoder(vocabulary))
    return _encoder[1]


def read_vocabulary(path: str | None = None) -> str:
    """The vocabulary file; by default the 49k word BPE in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), encoding="utf-8") as file:
        return file.read()


def encode_documents(documents: DataFrame, vocabulary: str) -> DataFrame:
    """doc_id, number of tokens, token ids and the text decoded from them, a row for each row; null and empty texts have no tokens."""
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def rows(rows):
        encoder = encoder_of(shared.value)
        for block in text_blocks(rows):
            for (doc, _), ids in zip(block, encoder.encode([text or "" for _, text in block]), strict=True):
                yield doc, len(ids) // ID.itemsize, np.frombuffer(ids, ID), encoder.decode(ids)

    return map_rows(documents.select(F.col("doc_id").cast("long"), "text"), rows, {"doc_id": "long", "n_tokens": "long", "ids": "array<int>", "decoded": "string"})


def token_digests(documents: DataFrame, vocabulary: str) -> DataFrame:
    """Per row: number of tokens, digest of the ids as little-endian 32-bit numbers, and digest of the decoded text.

    Null and empty texts have no tokens and the digests of nothing; repeated rows stay.
    """
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def rows(rows):
        encoder = encoder_of(shared.value)
        for block in text_blocks(rows):
            for (doc, _), ids in zip(block, encoder.encode([text or "" for _, text in block]), strict=True):
                yield doc, len(ids) // ID.itemsize, hashlib.sha256(ids).hexdigest(), hashlib.sha256(encoder.decode(ids).encode()).hexdigest()

    return map_rows(documents.select(F.col("doc_id").cast("long"), "text"), rows, {"doc_id": "long", "n_tokens": "long", "ids_sha256": "string", "decoded_sha256": "string"})


def token_report(spark: SparkSession, folder: str) -> DataFrame:
    """Token count, id digest and round-trip digest of every document."""
    return token_digests(read(spark, folder, "documents", "doc_id", "text"), read_vocabulary())
