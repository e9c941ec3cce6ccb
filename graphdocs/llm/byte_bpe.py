"""Byte-level BPE: texts to token ids and back, merging over all distinct words of a batch at once.

Texts repeat a small set of words, so each batch collects the pieces it has
not met yet and merges them together.  An inverted index holds, for every
token pair that can merge, the places where it stands.  Merges are replayed
in rank order: one step takes all places of the lowest pair, joins them, and
re-indexes only the pairs next to them.

Token ids travel as binary columns of little-endian unsigned 32-bit numbers.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"

# How the vocabulary's tokenizer cuts a text before merging.  White space is
# spelled as the Unicode property because \s also covers separators 1C-1F here.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"
    r"| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)

# A worker forgets its words beyond this number, which bounds its memory, and meets them again.
REMEMBERED_WORDS = 600_000
PORTION = 5_000_000

_LEFT = 1 << 32


class Merges:
    """The ranks of a vocabulary, the pairs that merge, and words encoded so far."""

    def __init__(self, vocabulary: bytes):
        lines = (line.split() for line in vocabulary.splitlines() if line.strip())
        self.ids = {base64.b64decode(token): int(rank) for token, rank in lines}
        self.tokens = {i: token for token, i in self.ids.items()}
        pairs = np.array(sorted(
            (self.ids[token[:cut]] * _LEFT + self.ids[token[cut:]], i)
            for token, i in self.ids.items()
            for cut in range(1, len(token))
            if token[:cut] in self.ids and token[cut:] in self.ids
        ), dtype=np.int64).reshape(-1, 2)
        self.pair_keys, self.pair_ranks = np.append(pairs[:, 0], np.iinfo(np.int64).max), np.append(pairs[:, 1], -1)
        # Tokens that can go on to merge at a lower rank than their own.
        left, right = pairs[:, 0] // _LEFT, pairs[:, 0] % _LEFT
        self.turns_back = set(left[pairs[:, 1] < left].tolist()) | set(right[pairs[:, 1] < right].tolist())
        self.byte_ids = np.array([self.ids[bytes([b])] for b in range(256)], dtype=np.int64)
        self.split = regex.compile(SPLIT_PATTERN)
        self.pieces: dict[str, bytes] = {}  # of the texts at hand
        self.spaced: dict[str, bytes | None] = {}  # words after a space, kept for later texts

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of the texts.

        A space between two other characters always starts a piece, so most
        texts are the sum of their words, each with the space before it.
        Texts with longer runs of white space are split as a whole.
        """
        self.pieces.clear()
        if len(self.spaced) > REMEMBERED_WORDS:
            self.spaced.clear()
        self.learn_words(texts)
        out: list[bytes] = []
        whole: list[int] = []
        for text in texts:
            first, *rest = text.split(" ")
            try:
                out.append(self.join(first) + b"".join(map(self.spaced.__getitem__, rest)))
                apart = not first[-1:].isspace()
            except TypeError:  # a word that stands in a longer run of white space
                out.append(b"")
                apart = False
            if not apart:
                whole.append(len(out) - 1)
        self.learn_pieces({piece for i in whole for piece in self.split.findall(texts[i])})
        for i in whole:
            out[i] = self.join(texts[i])
        return out

    def join(self, text: str) -> bytes:
        return b"".join([self.pieces[piece] for piece in self.split.findall(text)])

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))

    def learn_words(self, texts: list[str]) -> None:
        words: set[str] = set()
        pieces: set[str] = set()
        for text in texts:
            first, *rest = text.split(" ")
            words.update(rest)
            pieces.update(self.split.findall(first))
        words.difference_update(self.spaced)
        split: dict[str, list[str]] = {}
        for word in words:
            if word.isalpha():
                split[word] = [" " + word]
            elif word and not word[0].isspace() and not word[-1].isspace():
                split[word] = self.split.findall(" " + word)
            else:
                self.spaced[word] = None
        pieces.update(*split.values())
        self.learn_pieces(pieces)
        known = self.pieces
        for word, parts in split.items():
            self.spaced[word] = known[parts[0]] if len(parts) == 1 else b"".join([known[part] for part in parts])

    def learn_pieces(self, pieces: set[str]) -> None:
        rest = []
        for piece in pieces - self.pieces.keys():
            known = self.spaced.get(piece[1:]) if piece[0] == " " else None
            whole = None if known else self.ids.get(piece.encode())
            if known:
                self.pieces[piece] = known
            elif whole is None:
                rest.append(piece)
            else:
                self.pieces[piece] = whole.to_bytes(4, "little")
        if rest:
            self.pieces.update(zip(rest, self.replay([piece.encode() for piece in rest]), strict=True))

    def replay(self, words: list[bytes]) -> Iterator[bytes]:
        """Apply all merges to the words, lowest rank first, and yield each word's token ids."""
        sizes = np.array([len(word) + 1 for word in words], dtype=np.int64)
        stops = np.cumsum(sizes)  # where the gap after each word stands; gaps hold -1 and never merge
        word_of = np.repeat(np.arange(len(words), dtype=np.int32), sizes)
        data = np.frombuffer(b"\0".join([*words, b""]), dtype=np.uint8)
        token = np.append(self.byte_ids[data], -1).astype(np.int32)
        token[stops - 1] = -1
        after = np.minimum(np.arange(1, len(token) + 1, dtype=np.int32), len(token) - 1)
        before = np.arange(-1, len(token) - 1, dtype=np.int32)
        joined = np.full(len(token), -1, dtype=np.int32)  # at each token, what it gives with the next one
        index: dict[int, list[np.ndarray]] = {}
        queue: list[int] = []

        def place(at: np.ndarray) -> None:
            keys = token[at].astype(np.int64) * _LEFT + token[after[at]]
            found = np.searchsorted(self.pair_keys, keys)
            ranks = np.where(self.pair_keys[found] == keys, self.pair_ranks[found], -1)
            joined[at] = ranks
            order = np.argsort(ranks, kind="stable")
            ranks = ranks[order]
            starts = np.flatnonzero(np.append(ranks[:1] >= 0, (ranks[1:] != ranks[:-1]) & (ranks[1:] >= 0)))
            at = at[order]
            for rank, a, b in zip(ranks[starts].tolist(), starts.tolist(), [*starts[1:].tolist(), len(at)], strict=False):
                if rank in index:
                    index[rank].append(at[a:b])
                else:
                    index[rank] = [at[a:b]]
                    heapq.heappush(queue, rank)

        place(np.arange(len(token) - 1, dtype=np.int32))
        while queue:
            rank = heapq.heappop(queue)
            at = np.concatenate(index.pop(rank))
            at = np.sort(at[joined[at] == rank])
            at = at[np.append(True, at[1:] != at[:-1])[: len(at)]]
            if rank in self.turns_back:
                # The result may merge at a lower rank, which comes before the word's other places.
                first = np.unique(word_of[at], return_index=True)[1]
                if len(first) < len(at):
                    index[rank] = [np.delete(at, first)]
                    heapq.heappush(queue, rank)
                at = at[first]
            elif len(at) > 1:
                # Of places that overlap, as in a row of equal letters, every second one merges.
                starts = np.append(True, after[at[:-1]] != at[1:])
                run = np.maximum.accumulate(np.where(starts, np.arange(len(at)), 0))
                at = at[(np.arange(len(at)) - run) % 2 == 0]
            gone = after[at]
            following = after[gone]
            token[at] = rank
            token[gone] = -1
            joined[gone] = -1
            after[at] = following
            before[following] = at
            place(np.concatenate([at, before[at][before[at] >= 0]]))

        kept = token >= 0
        upto = np.append(0, np.cumsum(kept)[stops - 1]) * 4
        packed = token[kept].astype("<u4").tobytes()
        for a, b in zip(upto[:-1].tolist(), upto[1:].tolist(), strict=True):
            yield packed[a:b]


@lru_cache(maxsize=2)
def merges_of(vocabulary: bytes) -> Merges:
    """One table for each vocabulary and Python worker."""
    return Merges(vocabulary)


def read_vocabulary(folder: str | None = None) -> bytes:
    """The rank file in ``folder``, by default the folder that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), "rb") as f:
        return f.read()


def portions(batch: pd.DataFrame, column: str) -> Iterator[pd.DataFrame]:
    """Runs of whole rows of about ``PORTION`` characters, which bounds the index of new words."""
    portion = batch[column].str.len().fillna(0).cumsum() // PORTION
    for _, part in batch.groupby(portion.to_numpy(), sort=False):
        yield part


def tokenized(documents: DataFrame, vocabulary: bytes) -> DataFrame:
    """``doc_id``, the token ``ids`` of every text, and ``decoded``, the bytes these ids stand for.

    Null and empty texts have no ids.  Repeated rows give repeated rows; other
    columns of ``documents`` are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        merges = merges_of(shared.value)
        for batch in batches:
            for part in portions(batch, "text"):
                ids = merges.encode([text or "" for text in part["text"]])
                yield pd.DataFrame({"doc_id": part["doc_id"].array, "ids": ids, "decoded": [*map(merges.decode, ids)]})

    return documents.select("doc_id", "text").mapInPandas(encode, "doc_id BIGINT, ids BINARY, decoded BINARY")


def token_digests(documents: DataFrame, vocabulary: bytes) -> DataFrame:
    """Per document the number of tokens and the digests of its ids and of the text they decode to."""
    return tokenized(documents, vocabulary).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
