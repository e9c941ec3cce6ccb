"""Token ids and decoded texts against the tokenizers library on whole texts, made up for the test."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from graphdocs.llm import word_bpe as wb


@pytest.fixture(scope="module")
def vocabulary():
    return wb.read_vocabulary()


@pytest.fixture(scope="module")
def whole(vocabulary):
    return Tokenizer.from_str(vocabulary)


def test_documents_that_share_passages(spark, vocabulary, whole):
    pick = random.Random(4)
    word = lambda: "".join(pick.choices("abcdeéß'1 ,\t", k=pick.randrange(1, 9)))
    text = lambda n: " ".join(word() for _ in range(n))
    passages = [text(2500) for _ in range(4)]
    documents = [(i, text(pick.randrange(300)) + pick.choice(["", " ", "\n", "x"]) + pick.choice(passages) + text(90), "x") for i in range(60)]
    odd = [None, "", " ", "\n\n", "a", "x" * 5000, "ab " * 3000, "á é  b", "It's <|endoftext|>now<|startoftext|>", "\x1c\x1f\x85 z", "İstanbul ΑΣ ǅ", "\U0001f600️"]
    documents += [(100 + i, t, None) for i, t in enumerate(odd)] + [(None, passages[0], "n"), (0, passages[1], "same id"), documents[5]]
    frame = spark.createDataFrame(documents, "doc_id BIGINT, text STRING, digest STRING")
    got = sorted((-1 if r.doc_id is None else r.doc_id, np.frombuffer(r.ids, "<u4").tolist(), r.decoded) for r in wb.tokenized(frame, vocabulary).collect())
    want = [whole.encode(t or "", add_special_tokens=False).ids for _, t, _ in documents]
    assert got == sorted((-1 if i is None else i, ids, whole.decode(ids, skip_special_tokens=False)) for (i, _, _), ids in zip(documents, want, strict=True))

    sharing = wb.Sharing(frame)
    repeated = wb.repeated_chunks(frame).count()
    assert repeated >= 4
    assert len(sharing.rows(frame.select("doc_id", "text").toPandas(), True)) >= 60
    lent = wb.lent_chunks(frame, sharing, spark.sparkContext.broadcast(vocabulary)).collect()
    assert len({c.digest for r in lent for c in r.lent}) == repeated < sum(len(r.lent) for r in lent) / 4


def test_no_documents(spark, vocabulary):
    assert wb.token_digests(spark.createDataFrame([], "doc_id BIGINT, text STRING"), vocabulary).count() == 0


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(alphabet=st.one_of(st.characters(exclude_categories=["Cs"]), st.sampled_from(" \n'sS<|>é́")), max_size=12), max_size=8))
def test_words_are_encoded_as_in_the_whole_text(vocabulary, whole, words):
    encoder, text = wb.encoder_of(vocabulary), " ".join(words)
    ids = np.frombuffer(encoder.encode([text.encode()])[0], "<u4").tolist()
    assert ids == whole.encode(text, add_special_tokens=False).ids


def test_a_passage_is_cut_alike_wherever_it_stands():
    pick = random.Random(2)
    passage = " ".join("".join(pick.choices("abcdefgh", k=6)) for _ in range(3000)).encode()
    alone, within = ({text[a:b] for a, b in wb.chunks(text)} for text in (passage, b"some words before " * 50 + passage))
    assert len(alone & within) > 0.8 * len(alone) > 5
