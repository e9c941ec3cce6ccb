"""A table of fixed size that tells workers what is known of a key, however many keys there are.

Keys are hashes or runs of hashes.  Keys that share a slot share their flags, so
a flag can be set wrongly but never missing: good for ruling work out, not for answers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

SLOT_BITS = 24
SLOT_PAGE = 1 << 14

_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def slots(keys: np.ndarray) -> np.ndarray:
    """The place of each key, a row of hashes."""
    mixed = keys[:, 0]
    for k in range(1, keys.shape[1]):
        mixed = mixed * _FACTOR + keys[:, k]
    return ((mixed * _FACTOR) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def slot_table(keys: DataFrame) -> np.ndarray:
    """The workers' table of ``key, flags`` rows, a byte for each slot; keys hold eight bytes for each hash."""

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                slot = slots(np.frombuffer(b"".join(batch["key"]), dtype=np.uint64).reshape(len(batch), -1))
                yield pd.DataFrame({"page": slot // SLOT_PAGE, "slot": slot % SLOT_PAGE, "flags": batch["flags"]})

    def fill(page: pd.DataFrame) -> pd.DataFrame:
        held = np.zeros(SLOT_PAGE, dtype=np.uint8)
        np.bitwise_or.at(held, page["slot"].to_numpy(), page["flags"].to_numpy().astype(np.uint8))
        return pd.DataFrame({"page": page["page"].iloc[:1], "held": [held.tobytes()]})

    placed = keys.select("key", "flags").mapInPandas(place, "page INT, slot INT, flags INT")
    table = np.zeros(((1 << SLOT_BITS) // SLOT_PAGE, SLOT_PAGE), dtype=np.uint8)
    for row in placed.groupBy("page").applyInPandas(fill, "page INT, held BINARY").collect():
        table[row.page] = np.frombuffer(row.held, dtype=np.uint8)
    return table.ravel()
