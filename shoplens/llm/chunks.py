"""Exchange of hashed text parts between documents and shards.

Finding repeated lines or passages means comparing every part of every text
with all others. Instead of one shuffled row per part, documents are dealt by
id into chunks of a few million characters. A chunk sends each shard of the
hash space one packed row of the distinct hashes it holds, the shard answers
with the hashes that matter, and the chunk applies the answer to its texts. A
part that fills a third of the corpus is one entry per chunk, so no shard or
chunk grows with how often something repeats.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK_CHARS = 2_000_000
#: Characters of text whose hashes one shard looks after.
SHARD_CHARS = 16_000_000
LEAST_SHARDS = 16


def chunk_documents(documents: DataFrame, columns: Sequence[str] = ()) -> tuple[DataFrame, int]:
    """(doc_id, text and ``columns`` with their ``chunk``; number of shards for this much text).

    Rows without a doc_id are left out. All rows of one doc_id share a chunk.
    """
    known = documents.where("doc_id is not null").select("doc_id", "text", *columns)
    characters = known.agg(F.sum(F.length("text"))).first()[0] or 0
    chunks = characters // CHUNK_CHARS + 1
    chunked = known.withColumn("chunk", F.pmod(F.xxhash64("doc_id"), F.lit(chunks)))
    return chunked, max(LEAST_SHARDS, characters // SHARD_CHARS + 1)


def pack(values: np.ndarray) -> bytes:
    """Differences of 64-bit values, byte by byte, so that small differences compress well."""
    steps = np.diff(values.astype(np.uint64), prepend=np.uint64(0))
    return steps.view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack(data: bytes) -> np.ndarray:
    """The values given to ``pack``."""
    steps = np.frombuffer(data, dtype=np.uint8).reshape(8, -1).T.copy().view(np.uint64).ravel()
    return np.cumsum(steps, dtype=np.uint64)


def by_shard(hashes: np.ndarray, shards: int) -> Iterator[tuple[int, slice]]:
    """(shard, range of its hashes) for sorted hashes; shards are equal ranges of the hash space."""
    shard = ((hashes >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).astype(np.int64)
    edges = np.searchsorted(shard, np.arange(shards + 1))
    for k in np.flatnonzero(np.diff(edges)):
        yield int(k), slice(int(edges[k]), int(edges[k + 1]))


def is_in(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which ``values`` are among the sorted ``known``."""
    if not len(known):
        return np.zeros(len(values), dtype=bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values
