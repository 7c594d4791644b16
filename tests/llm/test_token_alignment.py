"""Token alignment against a version that compares all pairs of tokens."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer

from plateau.llm import token_alignment
from plateau.llm.piece_tokenizer import read_model
from plateau.llm.word_tokenizer import byte_names, read_vocabulary

# Made-up texts; the one with U+2581 is not covered byte for byte.
TEXTS = [None, "", "   ", "a", "tab\t\tx \n\n y", "▁x", "<|endoftext|> <s> hi", "é\U0001f600漢字 mixed", "x" * 3_000, "same words here", "same words here"]


@pytest.fixture(scope="module")
def files():
    return read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], token_alignment.VOCABULARY_FILE)), read_model()


@pytest.fixture(scope="module")
def rows():
    r = random.Random(5)
    texts = TEXTS + ["".join(r.choice(["a", "b", "c", " the", "ing", "er", "\n ", "  ", "é", "1", ",."]) for _ in range(r.randrange(1, 60))) for _ in range(60)]
    return [*enumerate(texts), (3, "a"), (None, "no id")]


def _spans(tokens):
    ends, at = [], 0
    for token in tokens:
        ends.append((at, at := at + len(token)))
    return ends


def _aligned(text, a_library, b_library):
    """Numbers of tokens and groups, links as pairs of ids, and the groups as text."""
    if not text:
        return 0, 0, 0, [], ""
    encoded, ids = a_library.encode(" " + text, add_special_tokens=False), b_library.encode(text)
    byte_of = {ord(name): value for value, name in enumerate(byte_names())}
    left = [token.translate(byte_of).encode("latin-1") for token in encoded.tokens]
    right = [bytes([int(b_library.id_to_piece(i)[1:-1], 16)]) if b_library.is_byte(i) else b_library.id_to_piece(i).replace("▁", " ").encode() for i in ids]
    if not b"".join(left) == b"".join(right) == (" " + text).encode():
        return 0, 0, 0, [], ""
    left, right = list(zip(encoded.ids, _spans(left), strict=True)), list(zip(ids, _spans(right), strict=True))
    links = [(i, j) for i, (start, end) in left for j, (from_, to) in right if start < to and from_ < end]
    cuts = sorted({end for _, (_, end) in left} & {end for _, (_, end) in right})
    groups = [[",".join(str(i) for i, (_, end) in side if before < end <= cut) for side in (left, right)] for before, cut in zip([0, *cuts], cuts, strict=False)]
    return len(left), len(right), len(cuts), links, ";".join(map("|".join, groups))


def test_alignment(spark, files, rows):
    a_library, b_library = Tokenizer.from_str(files[0]), sentencepiece.SentencePieceProcessor(model_proto=files[1])
    a_library.encode_special_tokens = True
    found = [(doc, *_aligned(text, a_library, b_library)) for doc, text in rows]
    counts, highest = Counter(), defaultdict(int)
    for row in found:
        counts.update(set(row[4]))
    for (a, _), count in counts.items():
        highest[a] = max(highest[a], count)
    expected = [(doc, n_a, n_b, n_groups, len(links), sum(counts[link] == highest[link[0]] for link in links), sum(counts[link] for link in links),
                 hashlib.sha256(groups.encode()).hexdigest() if groups else "") for doc, n_a, n_b, n_groups, links, groups in found]
    documents = spark.createDataFrame([(doc, text, 0) for doc, text in rows], "doc_id long, text string, pair int")
    assert Counter(map(tuple, token_alignment.alignment_digests(documents, *files).collect())) == Counter(expected)
    assert Counter(map(tuple, token_alignment.align_documents(documents, *files).collect())) == Counter((row[0], row[-1]) for row in found)


def test_no_documents_and_no_tokens(spark, files):
    documents = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    assert [tuple(row) for row in token_alignment.alignment_digests(documents, *files).orderBy("doc_id").collect()] == [(d, 0, 0, 0, 0, 0, 0, "") for d in (1, 2)]
    assert token_alignment.alignment_digests(documents.limit(0), *files).count() == 0
