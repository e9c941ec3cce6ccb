"""BPE with word ends: texts to token ids and back, encoding text that documents share only once.

A rolling hash cuts every text into chunks.  The cuts depend only on the few bytes
before them, so a passage is cut alike in every document that has it.  Chunks that occur repeatedly
are encoded once and joined to their documents by their digest.  Only documents with such chunks are shuffled.

A cut can fall inside a word.  So a chunk lends only its whole words, and the
words at each join are encoded again from white space to white space.  No token
reaches over white space, so the ids there agree exactly with those of the whole text.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, compress, count, pairwise, repeat
from operator import not_

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from xxhash import xxh3_128_digest

from graphdocs.llm.byte_bpe import portions
from graphdocs.llm.slots import slot_table, slots
from graphdocs.plans.tables import stored

VOCABULARY_FILE = "word_bpe_49k.json"

# One cut in so many bytes on average, and the fewest bytes between two cuts.
CHUNK_BYTES = 1024
LEAST_BYTES = 256

# A worker forgets its words beyond this number, which bounds its memory, and meets them again.
REMEMBERED_WORDS = 500_000
WORDS_AT_ONCE = 20_000

_FACTOR = 0x9E3779B1

# A word of a single token, set between others to tell their ids apart.
_BETWEEN = b"|"
_MARKS = b".,;:!?*$&%#()[]{}-+=/\"'"


def cuts(text: bytes) -> list[int]:
    """Places where the hash of the 16 bytes before them is small, at least ``LEAST_BYTES`` apart."""
    if len(text) <= LEAST_BYTES:
        return []
    rolled = np.frombuffer(text, dtype=np.uint8).astype(np.uint32)
    for size in (1, 2, 4, 8):  # of the windows hashed so far, which double
        rolled = rolled[:-size] * np.uint32(pow(_FACTOR, size, 1 << 32)) + rolled[size:]
    found, last = [], 0
    for at in (np.flatnonzero(rolled * np.uint32(_FACTOR) < (1 << 32) // CHUNK_BYTES) + 16).tolist():
        if at - last >= LEAST_BYTES:
            found.append(at)
            last = at
    return found


def chunks(text: bytes) -> Iterator[tuple[int, int]]:
    """Start and end of the whole words between neighbouring cuts; white space or the text's end stands on both sides."""
    places = [0, *cuts(text), len(text)]
    for a, b in zip(places, places[1:], strict=False):
        start = a and text.find(b" ", a, b) + 1
        end = b if b == len(text) else text.rfind(b" ", a, b)
        if (start or not a) and end - start >= LEAST_BYTES // 2:
            yield start, end


def digests(text: bytes) -> list[tuple[bytes, int, int]]:
    return [(xxh3_128_digest(text[start:end]), start, end) for start, end in chunks(text)]


class Encoder:
    """A vocabulary with the words met so far.  Ids are packed as little-endian unsigned 32-bit numbers."""

    def __init__(self, vocabulary: str):
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        size = self.tokenizer.get_vocab_size(with_added_tokens=True)
        self.tokens = [(self.tokenizer.id_to_token(i) or "").encode() for i in range(size)]
        self.words: dict[bytes, bytes] = {b"": b""}
        self.between = int(self.ids([_BETWEEN])[0][0])

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Token ids of each text.

        The tokenizer starts afresh after white space, so a text's ids are those of its words in a row.
        """
        if len(self.words) > REMEMBERED_WORDS:
            self.words = {b"": b""}
        parted = [text.replace(b"\n", b" ").split(b" ") for text in texts]
        found = [[*map(self.words.get, words)] for words in parted]
        gaps = [[*compress(count(), map(not_, ids))] for ids in found]
        self.learn({words[at] for words, places in zip(parted, gaps, strict=True) for at in places})
        for words, ids, places in zip(parted, found, gaps, strict=True):
            for at in places:
                ids[at] = self.words[words[at]]
        return [b"".join(ids) for ids in found]

    def learn(self, words: set[bytes]) -> None:
        """Encode words not met before.

        Punctuation at a word's end has ids of its own, so the word is encoded without it.  Many words
        go in one text, which is faster than one by one.
        """
        new = words.difference(self.words)
        stems = {word: stem for word in new if (stem := word.rstrip(_MARKS)) != word and stem[-1:].isalpha() and _BETWEEN not in word}
        marks = {word[len(stem) :] for word, stem in stems.items()}
        new = [*new.difference(stems).union(stems.values(), marks).difference(self.words)]
        alone = [word for word in new if _BETWEEN in word]
        for first in range(0, len(new), WORDS_AT_ONCE):
            part = [word for word in new[first : first + WORDS_AT_ONCE] if _BETWEEN not in word]
            ids = self.ids([b" ".join(chain.from_iterable(zip(part, repeat(_BETWEEN))))])[0]
            ends = np.flatnonzero(ids == self.between)
            if len(ends) != len(part):
                alone += part
                continue
            packed = np.delete(ids, ends).tobytes()
            places = [0, *(4 * (ends - np.arange(len(ends)))).tolist()]
            self.words.update(zip(part, [packed[a:b] for a, b in pairwise(places)], strict=True))
        self.words.update(zip(alone, [ids.tobytes() for ids in self.ids(alone)], strict=True))
        self.words.update([(word, self.words[stem] + self.words[word[len(stem) :]]) for word, stem in stems.items()])

    def ids(self, texts: list[bytes]) -> list[np.ndarray]:
        found = self.tokenizer.encode_batch_fast([text.decode() for text in texts], add_special_tokens=False)
        return [np.array(text.ids, dtype="<u4") for text in found]

    def encode_around(self, texts: list[bytes], shared: list[dict[bytes, bytes]]) -> list[bytes]:
        """Token ids of each text, taken from ``shared`` for chunks whose digest is there."""
        stretches: list[bytes] = []
        lent: list[tuple[int, bytes]] = []  # ids of a chunk, and the number of stretches before it
        ends = []
        for text, known in zip(texts, shared, strict=True):
            last = 0
            for digest, start, end in digests(text) if known else ():
                ids = known.get(digest)
                if ids is not None:
                    stretches.append(text[last:start])
                    lent.append((len(stretches), ids))
                    last = end
            stretches.append(text[last:])
            ends.append(len(stretches))
        pieces = self.encode(stretches)
        for before, ids in lent:
            pieces[before - 1] += ids
        return [b"".join(pieces[a:b]) for a, b in zip([0, *ends], ends, strict=False)]

    def decode(self, ids: bytes) -> bytes:
        """The tokens with a space between them, word ends as the vocabulary writes them."""
        return b" ".join(map(self.tokens.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))


@lru_cache(maxsize=1)
def encoder_of(vocabulary: str) -> Encoder:
    """One encoder for each vocabulary and Python worker, on one core."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Encoder(vocabulary)


def read_vocabulary(folder: str | None = None) -> str:
    """The vocabulary file in ``folder``, by default the folder that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), encoding="utf-8") as f:
        return f.read()


def as_bytes(texts: pd.Series) -> list[bytes]:
    return [(text or "").encode() for text in texts]


def repeated_chunks(texts: DataFrame) -> DataFrame:
    """``digest`` of every chunk that occurs more than once."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"digest": [digest for text in as_bytes(batch["text"]) for digest, _, _ in digests(text)]})

    found = texts.select("text").mapInPandas(read, "digest BINARY").groupBy("digest").count()
    return found.where("count > 1").select("digest")


class Sharing:
    """Tells texts with repeated chunks from others by a table of fixed size, which now and then takes a chunk for repeated."""

    def __init__(self, texts: DataFrame):
        table = slot_table(repeated_chunks(texts).select(F.col("digest").alias("key"), F.lit(1).alias("flags")))
        self.held = texts.sparkSession.sparkContext.broadcast(np.packbits(table).tobytes())

    def repeated(self, texts: list[bytes]) -> list[dict[bytes, bytes]]:
        """The repeated chunks of each text by digest."""
        held = np.frombuffer(self.held.value, dtype=np.uint8)
        found = [digests(text) for text in texts]
        keys = b"".join(digest for each in found for digest, _, _ in each)
        slot = slots(np.frombuffer(keys, dtype=np.uint64).reshape(-1, 2))
        known = iter((held[slot >> 3] >> (7 - (slot & 7)) & 1).tolist())
        return [{digest: text[a:b] for digest, a, b in each if next(known)} for text, each in zip(texts, found, strict=True)]

    def rows(self, batch: pd.DataFrame, sharing: bool) -> pd.DataFrame:
        """The documents with repeated chunks, or those without."""
        return batch[[bool(chunks) == sharing for chunks in self.repeated(as_bytes(batch["text"]))]]


def lent_chunks(texts: DataFrame, sharing: Sharing, vocabulary: Broadcast[str]) -> DataFrame:
    """``doc_id, lent``: the repeated chunks of each document, by digest with their token ids; each is encoded once."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = sharing.repeated(as_bytes(batch["text"]))
            ids = np.repeat(batch["doc_id"].to_numpy(), [*map(len, found)])
            yield pd.DataFrame({"doc_id": ids, "digest": [*chain(*found)], "chunk": [*chain.from_iterable(f.values() for f in found)]})

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"digest": batch["digest"], "ids": encoder_of(vocabulary.value).encode([*batch["chunk"]])})

    places = texts.where("doc_id IS NOT NULL").mapInPandas(read, "doc_id BIGINT, digest BINARY, chunk BINARY")
    once = places.groupBy("digest").agg(F.first("chunk").alias("chunk")).mapInPandas(encode, "digest BINARY, ids BINARY")
    lent = places.select("doc_id", "digest").distinct().join(stored(once, "shared-chunks"), "digest")
    return lent.groupBy("doc_id").agg(F.collect_list(F.struct("digest", "ids")).alias("lent"))


def tokenized(documents: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id``, the token ``ids`` of every text, and ``decoded``, the text these ids stand for.

    The ids are those of the tokenizers library for the whole text.  Null and
    empty texts have none.  Repeated rows give repeated rows; other columns of
    ``documents`` are ignored.
    """
    texts = documents.select("doc_id", "text")
    shared, sharing = documents.sparkSession.sparkContext.broadcast(vocabulary), Sharing(texts)

    def encoded(part: pd.DataFrame, known: list[dict[bytes, bytes]]) -> pd.DataFrame:
        encoder = encoder_of(shared.value)
        ids = encoder.encode_around(as_bytes(part["text"]), known)
        return pd.DataFrame({"doc_id": part["doc_id"].array, "ids": ids, "decoded": [encoder.decode(i).decode() for i in ids]})

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in portions(sharing.rows(batch, False), "text"):
                yield encoded(part, [{}] * len(part))

    def encode_lent(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in portions(batch, "text"):
                yield encoded(part, [{} if lent is None else {c["digest"]: c["ids"] for c in lent} for lent in part["lent"]])

    def choose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return (sharing.rows(batch, True) for batch in batches)

    schema = "doc_id BIGINT, ids BINARY, decoded STRING"
    others = stored(texts.mapInPandas(choose, texts.schema), "sharing-texts")
    lent = stored(lent_chunks(others, sharing, shared), "shared-chunks")
    # Both sides grow with the corpus, so neither is broadcast.
    joined = others.join(lent.hint("merge"), "doc_id", "left")
    return texts.mapInPandas(encode, schema).unionByName(joined.mapInPandas(encode_lent, schema))


def token_digests(documents: DataFrame, vocabulary: str) -> DataFrame:
    """Per document the number of tokens and the digests of its ids and of the text they decode to."""
    return tokenized(documents, vocabulary).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
