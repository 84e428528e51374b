"""Drop lines that many documents share, looked up in a sharded perfect-hash index.

Lines are compared without outer white space and without the case of A-Z. Every
shard of the hash space keeps its distinct line hashes in a minimal perfect hash
function that points into compact arrays: a fingerprint, the number of documents
(saturating) and the largest doc_id that holds the line. Documents probe those
arrays through their chunk's distinct hashes; no line is joined with another.

Defined results for odd input: a null or empty text is one empty line, which is
kept; rows without a doc_id are left out; rows that repeat a doc_id count as one
document; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.catalog import load_table
from shoplens.llm.chunks import by_shard, chunk_documents, pack, unpack
from shoplens.llm.words import mix

MIN_CHARS = 20
MIN_DOCUMENTS = 3
_WHITE = b" \t\n\r\x0b\x0c"
_MOST = 255


def line_hashes(text: str | None, min_chars: int) -> list[int | None]:
    """A 64-bit hash for each line of a text; None for lines too short to be dropped."""
    hashes: list[int | None] = []
    for line in (text or "").encode("utf-8", "surrogatepass").split(b"\n"):
        key = line.strip(_WHITE).lower()
        long_enough = len(key) >= min_chars and (
            len(key) >= 4 * min_chars or len(key.decode("utf-8", "surrogatepass")) >= min_chars
        )
        hashes.append(int.from_bytes(hashlib.blake2b(key, digest_size=8).digest(), "little") if long_enough else None)
    return hashes


@dataclass(frozen=True)
class PerfectHash:
    """Minimal perfect hash: each level places the keys that meet no other key there.

    ``levels`` holds one bit array per level, ``before`` the number of keys placed
    in front of every bit's byte, so a key's slot is the rank of its bit.
    """

    levels: list[np.ndarray]
    before: list[np.ndarray]

    @staticmethod
    def _cells(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(keys + np.uint64(level + 1)) % np.uint64(size)).astype(np.int64)

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """Place distinct 64-bit ``keys`` in slots 0 to len(keys) - 1."""
        levels, before, placed = [], [], 0
        while len(keys):
            size = (2 * len(keys) + 7) // 8 * 8
            cells = cls._cells(keys, len(levels), size)
            alone = np.bincount(cells, minlength=size) == 1
            bits = np.packbits(alone)
            ranks = np.cumsum(np.bitwise_count(bits), dtype=np.int64)
            levels.append(bits)
            before.append(placed + ranks - np.bitwise_count(bits))
            placed += int(ranks[-1])
            keys = keys[~alone[cells]]
        return cls(levels, before)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Slots of keys; a key that was not placed gets any slot or -1."""
        out, open_rows = np.full(len(keys), -1, dtype=np.int64), np.arange(len(keys))
        for level, (bits, before) in enumerate(zip(self.levels, self.before, strict=True)):
            cells = self._cells(keys[open_rows], level, 8 * len(bits))
            byte, place = bits[cells >> 3], (cells & 7).astype(np.uint8)
            hit = (byte >> (7 - place)) & 1 == 1
            rank = before[cells >> 3] + np.bitwise_count(byte >> (7 - place)) - 1
            out[open_rows[hit]] = rank[hit]
            open_rows = open_rows[~hit]
        return out


@dataclass(frozen=True)
class LineIndex:
    """Arrays of one shard, addressed by the perfect hash of its line hashes."""

    places: PerfectHash
    fingerprints: np.ndarray
    documents: np.ndarray
    last: np.ndarray

    @classmethod
    def build(cls, hashes: np.ndarray, documents: np.ndarray, last: np.ndarray, most: int = _MOST) -> LineIndex:
        """Add up the documents of equal hashes and keep the largest doc_id."""
        order = np.argsort(hashes, kind="stable")
        keys, first = np.unique(hashes[order], return_index=True)
        places = PerfectHash.build(keys)
        slots = places.slots(keys)
        arrays = np.zeros(len(keys), np.uint16), np.zeros(len(keys), np.min_scalar_type(most)), np.zeros(len(keys), np.int64)
        if len(keys):
            arrays[0][slots] = mix(keys).astype(np.uint16)
            arrays[1][slots] = np.minimum(np.add.reduceat(documents[order], first), most)
            arrays[2][slots] = np.maximum.reduceat(last[order], first)
        return cls(places, *arrays)

    def probe(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(number of documents, largest doc_id) of each hash; 0 documents if it is not indexed."""
        slots = self.places.slots(hashes)
        known = slots >= 0
        known[known] = self.fingerprints[slots[known]] == mix(hashes[known]).astype(np.uint16)
        return np.where(known, self.documents[slots], 0), np.where(known, self.last[slots], 0)


def drop_shared_lines(
    documents: DataFrame,
    columns: Sequence[str] = (),
    min_chars: int = MIN_CHARS,
    min_documents: int = MIN_DOCUMENTS,
) -> DataFrame:
    """Texts without the lines of at least ``min_chars`` that ``min_documents`` documents hold.

    The document with the largest doc_id keeps them. Returns doc_id, text and
    ``columns`` with ``n_lines`` (before dropping) and ``n_dropped``.
    """
    chunked, shards = chunk_documents(documents, columns)
    most = max(_MOST, min_documents)
    width = np.min_scalar_type(most)

    def report(key: tuple, chunk: pd.DataFrame) -> pd.DataFrame:
        held: dict[int, set[int]] = {}
        for doc_id, text in zip(chunk["doc_id"].tolist(), chunk["text"], strict=True):
            for line in line_hashes(text, min_chars):
                if line is not None:
                    held.setdefault(line, set()).add(doc_id)
        hashes = np.array(sorted(held), dtype=np.uint64)
        count = np.array([min(len(held[h]), most) for h in hashes.tolist()], dtype=width)
        last = np.array([max(held[h]) for h in hashes.tolist()], dtype=np.int64)
        rows = [
            (shard, key[0], pack(hashes[own]), count[own].tobytes(), last[own].tobytes())
            for shard, own in by_shard(hashes, shards)
        ]
        return pd.DataFrame(rows, columns=["shard", "chunk", "hashes", "n_documents", "last"])

    def answer(reports: pd.DataFrame) -> pd.DataFrame:
        asked = [unpack(h) for h in reports["hashes"]]
        index = LineIndex.build(
            np.concatenate(asked),
            np.frombuffer(b"".join(reports["n_documents"]), width).astype(np.int64),
            np.frombuffer(b"".join(reports["last"]), np.int64),
            most,
        )
        rows = []
        for chunk, hashes in zip(reports["chunk"], asked, strict=True):
            found, last = index.probe(hashes)
            shared = found >= min_documents
            if shared.any():
                rows.append((chunk, hashes[shared].tobytes(), last[shared].tobytes()))
        return pd.DataFrame(rows, columns=["chunk", "hashes", "last"])

    def apply(chunk: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        hashes = np.frombuffer(b"".join(answers["hashes"]), np.uint64).tolist()
        keeper = dict(zip(hashes, np.frombuffer(b"".join(answers["last"]), np.int64).tolist(), strict=True))
        texts, totals, dropped = [], [], []
        for doc_id, text in zip(chunk["doc_id"].tolist(), chunk["text"], strict=True):
            lines = (text or "").split("\n")
            kept = [
                line for line, h in zip(lines, line_hashes(text, min_chars), strict=True) if keeper.get(h, doc_id) == doc_id
            ]
            texts.append("\n".join(kept))
            totals.append(len(lines))
            dropped.append(len(lines) - len(kept))
        out = chunk.drop(columns="chunk")
        out["text"] = pd.Series(texts, index=out.index, dtype=object)
        return out.assign(n_lines=totals, n_dropped=dropped)

    reports = chunked.select("chunk", "doc_id", "text", *columns).groupBy("chunk").applyInPandas(
        report, "shard int, chunk bigint, hashes binary, n_documents binary, last binary"
    )
    answers = reports.groupBy("shard").applyInPandas(answer, "chunk bigint, hashes binary, last binary")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in chunked.drop("chunk").schema)
    return (
        chunked.select("chunk", "doc_id", "text", *columns)
        .groupBy("chunk")
        .cogroup(answers.groupBy("chunk"))
        .applyInPandas(apply, f"{schema}, n_lines bigint, n_dropped bigint")
    )


def documents_without_shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line counts and a digest of what is left of every document of the table."""
    kept = drop_shared_lines(load_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
