"""The batched word tokenizer against the tokenizers library."""

import hashlib
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from plateau.llm import word_tokenizer

# Made-up texts: contractions, case that changes length, combining marks, rare white space, special tokens, long runs.
CHARACTERS = "aaabcdeorstin 's'll \t\n\r\x0b\x1c\x85\xa0　ΣςßİǅЖж漢字ñ\U0001f600̀̕▁ﬁ½٣#$_-​\x00"
TEXTS = [None, "", " \n\t ", "don't DON'T we'll", "x" * 30_000, "ab" * 5_000, "word " * 5_000, "<|endoftext|>a <|startoftext|><|endoftext|>", "<|endoftext"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], word_tokenizer.VOCABULARY_FILE))


@pytest.fixture(scope="module")
def texts():
    r = random.Random(4)
    return TEXTS + ["".join(r.choice(CHARACTERS) for _ in range(r.randrange(60))) for _ in range(3_000)] + TEXTS


def test_ids_and_decoded_texts_equal_the_library(library, texts):
    encoder = word_tokenizer.WordEncoder(word_tokenizer.read_vocabulary())
    plain = [text or "" for text in texts]
    for text, ids, expected in zip(plain, encoder.encode(plain), library.encode_batch(plain, add_special_tokens=False), strict=True):
        assert np.frombuffer(ids, word_tokenizer.ID).tolist() == expected.ids, text[:80]
        assert encoder.decode(ids) == library.decode(expected.ids, skip_special_tokens=False)


def test_kept_parts_stay_bounded(monkeypatch):
    monkeypatch.setattr(word_tokenizer, "CACHED_PARTS", 50)
    encoder = word_tokenizer.WordEncoder(word_tokenizer.read_vocabulary())
    first = encoder.encode([f"made{i} up{i}" for i in range(40)] + ["long" * 50])
    assert "long" * 50 not in encoder.parts
    assert encoder.encode([f"made{i} up{i}" for i in range(40)]) == first[:-1] and len(encoder.parts) == 82


def test_documents(spark, library, texts):
    rows = [*enumerate(texts), (3, "again"), (3, "again"), (None, "no id")]
    documents = spark.createDataFrame([(d, t, 1) for d, t in rows], "doc_id long, text string, n_tokens int")
    expected = [(d, library.encode(t or "", add_special_tokens=False).ids) for d, t in rows]
    vocabulary = word_tokenizer.read_vocabulary()
    got = word_tokenizer.token_digests(documents, vocabulary).collect()
    wanted = [(d, len(i), hashlib.sha256(np.array(i, "<u4").tobytes()).hexdigest(), hashlib.sha256(library.decode(i, skip_special_tokens=False).encode()).hexdigest()) for d, i in expected]
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, wanted))
    encoded = word_tokenizer.encode_documents(documents, vocabulary).collect()
    assert sorted(str((row.doc_id, row.ids)) for row in encoded) == sorted(map(str, expected))
    assert word_tokenizer.token_digests(documents.limit(0), vocabulary).count() == 0
