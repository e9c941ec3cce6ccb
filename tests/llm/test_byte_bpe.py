"""Encoding and decoding, held against the tokenizer library that defines the vocabulary."""

import hashlib
import random

import numpy as np
import pytest
import tiktoken

from graphdocs.llm.byte_bpe import Merges, read_vocabulary, token_digests

PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


@pytest.fixture(scope="module")
def merges():
    return Merges(read_vocabulary())


@pytest.fixture(scope="module")
def library(merges):
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=merges.ids, special_tokens={})


def odd_texts():
    """Made-up texts of letters, marks, digits and every kind of white space."""
    pick = random.Random(5)
    alphabet = "abcdeaaatheinger    \n\t\r\x1c\x1f\x85　 'sé9١３²½漢字😀é-.,"
    texts = ["".join(pick.choices(alphabet, k=pick.randint(0, 70))) for _ in range(3000)]
    return [*texts, "", " ", "  a", "a ", "a" * 5001, "ab" * 3000, "the" * 2000, "1" * 999, "aaa aa aaaa"]


def test_ids_are_those_of_the_library(merges, library):
    texts = odd_texts()
    for text, ids in zip(texts, merges.encode(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(text), repr(text)
        assert merges.decode(ids) == text.encode()


def test_digests_of_rows(spark, library):
    rows = [(1, "To be, or not to be."), (2, None), (3, ""), (3, ""), (4, "é " * 40_000)]
    documents = spark.createDataFrame([(*r, b"x") for r in rows], "doc_id BIGINT, text STRING, ids BINARY")
    got = sorted(map(tuple, token_digests(documents, read_vocabulary()).collect()))
    want = []
    for doc_id, text in rows:
        ids = np.array(library.encode_ordinary(text or ""), dtype="<u4")
        sha = [hashlib.sha256(x).hexdigest() for x in (ids.tobytes(), (text or "").encode())]
        want.append((doc_id, len(ids), *sha))
    assert got == sorted(want)


def test_empty_table(spark):
    assert token_digests(spark.createDataFrame([], "doc_id BIGINT, text STRING"), read_vocabulary()).count() == 0
