"""Encoding and decoding with a SentencePiece BPE model, by a table of last tokens.

The BPE encoding of a text has one property that makes it computable from left to right: each prefix has exactly one
last token.  An automaton lists the pieces that end at a position, and the right one is the piece that may follow the
last token of the prefix before it, that is, the two stay apart when BPE encodes them together.  Following the table
from the end gives the ids.  The work is linear in the length of the text, without a merge queue.

No piece continues past a space or a line break, so texts are cut there and repeated words are encoded once per task.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Callable
from itertools import chain

import ahocorasick
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plateau.llm.common import map_rows, read

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"
WORDS = re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n")
CACHED_WORDS = 200_000
CACHED_PAIRS = 200_000
LONGEST_CACHED = 64


class WordCache(dict[str, tuple[int, ...]]):
    """Ids of the words met so far; a new word is encoded when it is looked up."""

    def __init__(self, encode_word: Callable[[str], tuple[int, ...]]):
        super().__init__()
        self.encode_word = encode_word

    def __missing__(self, word: str) -> tuple[int, ...]:
        ids = self.encode_word(word)
        if len(word) <= LONGEST_CACHED:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[word] = ids
        return ids


class PieceEncoder:
    """Encodes as the library does for BPE models with byte fallback, a space prefix and no other normalisation."""

    def __init__(self, model: bytes):
        self.library = library = sentencepiece.SentencePieceProcessor(model_proto=model)
        normal = [i for i in range(library.get_piece_size()) if not (library.is_control(i) or library.is_unknown(i) or library.is_byte(i) or library.is_unused(i))]
        self.ids = {library.id_to_piece(i): i for i in normal}
        self.pieces = {i: piece for piece, i in self.ids.items()}
        self.scores = {piece: library.get_score(i) for piece, i in self.ids.items()}
        self.bytes = [library.piece_to_id(f"<0x{value:02X}>") for value in range(256)]
        if library.normalize("a  ﬁ ") != SPACE + "a" + SPACE * 2 + "ﬁ" + SPACE or not library.is_byte(self.bytes[0]):
            raise ValueError("the model normalises text or has no byte pieces")
        if any(re.search(f"[^{SPACE}]{SPACE}|\n", piece) for piece in self.ids):
            raise ValueError("the model has pieces that continue past a space or line break")
        self.automaton = ahocorasick.Automaton()
        for piece, i in self.ids.items():
            self.automaton.add_word(piece, (i, len(piece)))
        self.automaton.make_automaton()
        self.halves: dict[str, tuple[str, str] | None] = {}
        self.follows: dict[tuple[int, int], bool] = {}
        self.words = WordCache(self.encode_word)
        self.numerals = [str(i) for i in range(library.get_piece_size())]

    def split(self, piece: str) -> tuple[str, str] | None:
        """The two parts whose merge completes the piece; None if BPE never builds it.

        Found by the definition of BPE: merge the best neighbours, the leftmost of equals, until two parts are left.
        """
        if piece in self.halves:
            return self.halves[piece]
        parts, score = list(piece), self.scores.get
        while len(parts) > 2:
            best, at = None, -1
            for i in range(len(parts) - 1):
                if (found := score(parts[i] + parts[i + 1])) is not None and (best is None or found > best):
                    best, at = found, i
            if at < 0:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        halves = (parts[0], parts[1]) if len(parts) == 2 else None
        if halves and any(len(half) > 1 and self.scores[half] < self.scores[piece] for half in halves):
            raise ValueError(f"the model scores {piece!r} above its own parts")
        self.halves[piece] = halves
        return halves

    def stay_apart(self, left: str, right: str) -> bool:
        """Whether BPE keeps two pieces apart.

        Goes back in time from the finished pieces, undoing the latest merge at their border each time.  They stay apart
        if the parts that met there never had a merge that came before the one undone.  Of equal merges the left comes first.
        """
        score = self.scores.get
        if score(left + right) is not None:
            return False
        while len(left) > 1 or len(right) > 1:
            if len(right) == 1 or (len(left) > 1 and self.scores[left] < self.scores[right]):
                undone = self.scores[left]
                left = self.split(left)[1]
                joined = score(left + right)
                if joined is not None and joined > undone:
                    return False
            else:
                undone = self.scores[right]
                right = self.split(right)[0]
                joined = score(left + right)
                if joined is not None and joined >= undone:
                    return False
        return True

    def may_follow(self, before: int, piece: int) -> bool:
        """Whether `piece` can be the token after `before`; -1 stands for no piece there."""
        if len(self.follows) >= CACHED_PAIRS:
            self.follows.clear()
        text = self.pieces[piece]
        known = (len(text) == 1 or self.split(text) is not None) and (before < 0 or self.stay_apart(self.pieces[before], text))
        self.follows[before, piece] = known
        return known

    def encode_word(self, word: str) -> tuple[int, ...]:
        n = len(word)
        last, size = [-1] * (n + 1), [1] * n  # last[-1] stays -1: nothing comes before the word
        follows = self.follows
        done = -1
        for end, (piece, length) in self.automaton.iter(word):
            if end == done:
                continue
            before = last[end - length]
            known = follows.get((before, piece))
            if known or (known is None and self.may_follow(before, piece)):
                last[end], size[end], done = piece, length, end
        ids: list[int] = []
        at = n - 1
        while at >= 0:
            if last[at] >= 0:
                ids.append(last[at])
            else:
                ids.extend(self.bytes[value] for value in reversed(word[at].encode()))
            at -= size[at]
        ids.reverse()
        return tuple(ids)

    def encode(self, text: str) -> list[int]:
        if not text:
            return []
        words = WORDS.findall(SPACE + text.replace(" ", SPACE))
        return list(chain.from_iterable(map(self.words.__getitem__, words)))

    def digest(self, ids: list[int]) -> str:
        """SHA-256 of the decimal ids joined by commas."""
        return hashlib.sha256(",".join(map(self.numerals.__getitem__, ids)).encode()).hexdigest()

    def decode(self, ids: list[int]) -> str:
        return self.library.decode(ids) if ids else ""


_encoder: tuple[bytes, PieceEncoder] | None = None


def encoder_of(model: bytes) -> PieceEncoder:
    """The encoder of a model, built once per Python worker."""
    global _encoder
    key = hashlib.sha256(model).digest()
    if _encoder is None or _encoder[0] != key:
        _encoder = (key, PieceEncoder(model))
    return _encoder[1]


def read_model(path: str | None = None) -> bytes:
    """The model file; by default the 32k BPE model in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        return file.read()


def encode_documents(documents: DataFrame, model: bytes) -> DataFrame:
    """doc_id, token ids, their number and the digest of the text decoded from them; null and empty texts have no tokens."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def rows(rows):
        encoder = encoder_of(shared.value)
        for doc, text in rows:
            ids = encoder.encode(text or "")
            yield doc, len(ids), ids, hashlib.sha256(encoder.decode(ids).encode()).hexdigest()

    return map_rows(documents.select(F.col("doc_id").cast("long"), "text"), rows, {"doc_id": "long", "n_tokens": "long", "ids": "array<int>", "decoded_sha256": "string"})


def token_digests(documents: DataFrame, model: bytes) -> DataFrame:
    """Per row: number of tokens, digest of the ids, and digest of the text decoded from them."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def rows(rows):
        encoder = encoder_of(shared.value)
        for doc, text in rows:
            ids = encoder.encode(text or "")
            decoded = encoder.decode(ids)
            yield doc, len(ids), encoder.digest(ids), hashlib.sha256(decoded.encode()).hexdigest()

    return map_rows(documents.select(F.col("doc_id").cast("long"), "text"), rows, {"doc_id": "long", "n_tokens": "long", "ids_sha256": "string", "decoded_sha256": "string"})


def token_report(spark: SparkSession, folder: str) -> DataFrame:
    """Token count, id digest and round-trip digest of every document."""
    return token_digests(read(spark, folder, "documents", "doc_id", "text"), read_model())
