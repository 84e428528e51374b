"""Remove passages that an earlier document already holds.

A repeat of ``WINDOW`` words always covers a whole block when the earlier text is
cut into blocks of ``BLOCK`` words. So the blocks are the reference index, and all
runs of ``BLOCK`` words at every position probe it. Where a block is hit, both
texts' windows around it are extended word by word: each full window asks for the
smallest doc_id that holds it, and overlapping repeated windows join into maximal
repeats, which are cut out.

Blocks, probes and windows travel as packed distinct hashes between chunks of
documents and shards of the hash space (see ``chunks``).

Defined results for odd input: a null or empty text has no words; texts shorter
than a window are left whole; rows without a doc_id are left out; rows that repeat
a doc_id are one document, so they never remove each other's words; an empty table
gives an empty result.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.catalog import load_table
from shoplens.llm.chunks import by_shard, chunk_documents, is_in, pack, unpack
from shoplens.llm.words import hash_runs, hash_words

WINDOW = 13
BLOCK = (WINDOW + 1) // 2


def _first_documents(hashes: np.ndarray, documents: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes, sorted, with the smallest doc_id of each."""
    order = np.argsort(hashes, kind="stable")
    keys, first = np.unique(hashes[order], return_index=True)
    return keys, np.minimum.reduceat(documents[order], first) if len(keys) else documents[:0]


def _block_reports(doc_ids: np.ndarray, counts: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of all ``BLOCK``-word runs; bit 0: a reference block, bit 1: in several documents."""
    text, first, hashes = hash_runs(counts, words, BLOCK)
    order = np.argsort(hashes, kind="stable")
    hashes = hashes[order]
    new = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]])) if len(hashes) else np.zeros(0, int)
    if not len(new):
        return hashes, np.zeros(0, np.uint8)
    owner = doc_ids[text[order]]
    several = np.minimum.reduceat(owner, new) != np.maximum.reduceat(owner, new)
    block = np.logical_or.reduceat(first[order] % BLOCK == 0, new)
    return hashes[new], block.astype(np.uint8) | several.astype(np.uint8) << 1


def _hit_blocks(reports: pd.DataFrame) -> pd.DataFrame:
    """Tell each chunk which of its runs match a reference block of another document."""
    asked = [unpack(h) for h in reports["hashes"]]
    flags = np.frombuffer(b"".join(reports["flags"]), np.uint8)
    every = np.concatenate(asked)
    order = np.argsort(every, kind="stable")
    ordered = every[order]
    new = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
    seen = np.bitwise_or.reduceat(flags[order], new)
    chunks = np.diff(new, append=len(ordered))
    hit = ordered[new][(seen & 1 == 1) & ((chunks > 1) | (seen & 2 == 2))]
    rows = [(chunk, pack(own[is_in(own, hit)])) for chunk, own in zip(reports["chunk"], asked, strict=True)]
    return pd.DataFrame(rows, columns=["chunk", "hashes"])


def _earlier_windows(reports: pd.DataFrame) -> pd.DataFrame:
    """Tell each chunk which of its windows a document outside it holds under a smaller doc_id."""
    asked = [unpack(h) for h in reports["hashes"]]
    first = [np.frombuffer(d, np.int64) for d in reports["first"]]
    keys, smallest = _first_documents(np.concatenate(asked), np.concatenate(first))
    rows = [
        (chunk, pack(own[smallest[np.searchsorted(keys, own)] < documents]))
        for chunk, own, documents in zip(reports["chunk"], asked, first, strict=True)
    ]
    return pd.DataFrame(rows, columns=["chunk", "hashes"])


def _merged(answers: pd.DataFrame) -> np.ndarray:
    parts = [unpack(h) for h in answers["hashes"]]
    return np.sort(np.concatenate(parts)) if parts else np.zeros(0, np.uint64)


def _covered(starts: np.ndarray, size: int, length: int) -> np.ndarray:
    """Which of ``size`` positions lie in a run of ``length`` from one of the ``starts``."""
    change = np.zeros(size + length + 1, dtype=np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + length, -1)
    return np.cumsum(change)[:size] > 0


def remove_repeated_passages(documents: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """Texts without the words of any ``WINDOW``-word run that a smaller doc_id also holds.

    Returns doc_id, ``columns``, ``text`` (unchanged if nothing is removed, else the
    kept words joined by one space), ``n_words`` (before) and ``n_removed``.
    """
    chunked, shards = chunk_documents(documents, columns)
    chunked = chunked.select("chunk", "doc_id", "text", *columns)

    def report_blocks(key: tuple, chunk: pd.DataFrame) -> pd.DataFrame:
        hashes, flags = _block_reports(chunk["doc_id"].to_numpy(), *hash_words(chunk["text"].tolist()))
        rows = [(shard, key[0], pack(hashes[own]), flags[own].tobytes()) for shard, own in by_shard(hashes, shards)]
        return pd.DataFrame(rows, columns=["shard", "chunk", "hashes", "flags"])

    def report_windows(key: tuple, chunk: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        doc_ids = chunk["doc_id"].to_numpy()
        counts, words = hash_words(chunk["text"].tolist())
        text, first, runs = hash_runs(counts, words, BLOCK)
        begin = np.cumsum(counts) - counts
        hits = np.zeros(len(words) + WINDOW, dtype=np.int64)
        hits[(begin[text] + first)[is_in(runs, _merged(answers))]] = 1
        before = np.concatenate([[0], np.cumsum(hits)])
        text, first, windows = hash_runs(counts, words, WINDOW)
        at = begin[text] + first
        doubtful = before[at + WINDOW - BLOCK + 1] > before[at]
        hashes, smallest = _first_documents(windows[doubtful], doc_ids[text[doubtful]])
        rows = [(shard, key[0], pack(hashes[own]), smallest[own].tobytes()) for shard, own in by_shard(hashes, shards)]
        return pd.DataFrame(rows, columns=["shard", "chunk", "hashes", "first"])

    def cut(chunk: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        doc_ids = chunk["doc_id"].to_numpy()
        counts, words = hash_words(chunk["text"].tolist())
        text, first, windows = hash_runs(counts, words, WINDOW)
        keys, smallest = _first_documents(windows, doc_ids[text])
        repeated = is_in(windows, _merged(answers))
        if len(keys):
            repeated |= smallest[np.searchsorted(keys, windows)] < doc_ids[text]
        ends = np.cumsum(counts)
        gone = _covered((ends - counts)[text[repeated]] + first[repeated], len(words), WINDOW)
        removed = np.concatenate([[0], np.cumsum(gone)])
        removed = removed[ends] - removed[ends - counts]
        texts = chunk["text"].tolist()
        for i in np.flatnonzero(removed):
            own = texts[i].encode("utf-8", "surrogatepass").split()
            kept = ~gone[ends[i] - counts[i] : ends[i]]
            texts[i] = b" ".join([w for w, k in zip(own, kept, strict=True) if k]).decode("utf-8", "surrogatepass")
        out = chunk.drop(columns="chunk")
        out["text"] = pd.Series(texts, index=out.index, dtype=object)
        return out.assign(n_words=counts, n_removed=removed)

    def ask(reports: DataFrame, answer) -> DataFrame:
        return reports.groupBy("shard").applyInPandas(answer, "chunk bigint, hashes binary").groupBy("chunk")

    chunks = chunked.groupBy("chunk")
    blocks = chunks.applyInPandas(report_blocks, "shard int, chunk bigint, hashes binary, flags binary")
    windows = chunks.cogroup(ask(blocks, _hit_blocks)).applyInPandas(
        report_windows, "shard int, chunk bigint, hashes binary, first binary"
    )
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in chunked.drop("chunk").schema)
    return chunks.cogroup(ask(windows, _earlier_windows)).applyInPandas(cut, f"{schema}, n_words bigint, n_removed bigint")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts and a digest of the kept words of every document of the table."""
    kept = remove_repeated_passages(load_table(spark, data_dir, "documents"))
    words = F.regexp_replace(F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " ")), "^ $", "")
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(words.cast("binary"), 256).alias("kept_sha256"))
