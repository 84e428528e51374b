"""Cross-entropy difference: how much likelier a text is in a target domain than in the corpus.

Two word bigram models of the same order, smoothing and vocabulary are compared:
the target model counts the target documents, the background model counts all of
them. A document's score is the mean over its words of background loss minus
target loss, so the more a text resembles the target domain, the higher it scores.

A model knows the texts it has counted, whatever their domain. So the corpus is
halved by text, each half gets its own pair of models, and a text is scored by
the pair of the other half: no document, nor any exact copy of it, has shaped
the models that judge it.

All counts are exact and grow with the corpus: words that occur ``MIN_COUNT``
times form the vocabulary, rarer ones count as one unknown word, and every word
pair has its own count. The counts are spread over shards of the hash space. A
chunk of documents sends each shard its distinct words or pairs with their
counts and is told how often the other half holds them, so no task sees a whole
model and a frequent word is one entry per chunk.

Defined results for odd input: a text without words (or null) has a score of 0
and null losses; where the other half has no target documents, scores are 0;
repeated rows count as often as they occur; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.catalog import load_table
from shoplens.llm.chunks import CHUNK_CHARS, LEAST_SHARDS, SHARD_CHARS, by_shard, pack, unpack
from shoplens.llm.words import hash_words, mix
from shoplens.session import checkpoint_dir

MIN_COUNT = 3
_SMOOTHING = 5.0
#: Stand for the hash of any rare word and of the place before a text's first word.
_UNKNOWN, _START = np.uint64(1), np.uint64(2)
_MULTIPLIER = np.uint64(0xD1342543DE82EF95)
#: Rows that hold a shard's totals instead of an answer to a chunk.
_TOTALS = -1
_REPORT = "shard int, chunk bigint, hashes binary, counts binary"
_ANSWER = "chunk bigint, shard int, counts binary"


def _pack_counts(counts: np.ndarray) -> bytes:
    """Counts in the least width that holds them; most are small."""
    return counts.astype(np.min_scalar_type(int(counts.max(initial=0)))).tobytes()


def _unpack_counts(data: bytes, rows: int, length: int) -> np.ndarray:
    return np.frombuffer(data, dtype=f"u{len(data) // (rows * length)}").reshape(rows, length).astype(np.int64)


def _report(chunk: int, keys: np.ndarray, in_target: np.ndarray, shards: int) -> pd.DataFrame:
    """Per shard the distinct keys of a chunk and how often all and the target documents hold them."""
    found, total = np.unique(keys, return_counts=True)
    counts = np.stack([total, np.zeros_like(total)])
    own, total = np.unique(keys[in_target], return_counts=True)
    counts[1, np.searchsorted(found, own)] = total
    rows = [(shard, chunk, pack(found[own]), _pack_counts(counts[:, own])) for shard, own in by_shard(found, shards)]
    return pd.DataFrame(rows, columns=["shard", "chunk", "hashes", "counts"])


def _add_reports(reports: pd.DataFrame) -> tuple[list[np.ndarray], np.ndarray]:
    """(places of each report's keys, counts by half, model and place) of one shard."""
    asked = [unpack(h) for h in reports["hashes"]]
    keys, place = np.unique(np.concatenate(asked), return_inverse=True)
    places = np.split(place, np.cumsum([len(own) for own in asked])[:-1])
    totals = np.zeros((2, 2, len(keys)), dtype=np.int64)
    for chunk, own, counts in zip(reports["chunk"], places, reports["counts"], strict=True):
        totals[chunk % 2][:, own] += _unpack_counts(counts, 2, len(own))
    return places, totals


def _answer_words(reports: pd.DataFrame) -> pd.DataFrame:
    """Per chunk the other half's counts plus one, or zeros for rare words; and the totals of the shard."""
    places, totals = _add_reports(reports)
    known = totals[:, 0].sum(axis=0) >= MIN_COUNT
    answers = (totals + 1) * known
    shard = reports["shard"].iloc[0]
    rows = [
        (chunk, shard, _pack_counts(answers[1 - chunk % 2][:, own]))
        for chunk, own in zip(reports["chunk"], places, strict=True)
    ]
    sums = [*totals.sum(axis=2).ravel(), *totals[:, :, ~known].sum(axis=2).ravel(), known.sum()]
    rows.append((_TOTALS, shard, np.array(sums, dtype=np.int64).tobytes()))
    return pd.DataFrame(rows, columns=["chunk", "shard", "counts"])


def _answer_pairs(reports: pd.DataFrame) -> pd.DataFrame:
    """Per chunk the other half's counts."""
    places, totals = _add_reports(reports)
    rows = [
        (chunk, shard, _pack_counts(totals[1 - chunk % 2][:, own]))
        for chunk, shard, own in zip(reports["chunk"], reports["shard"], places, strict=True)
    ]
    return pd.DataFrame(rows, columns=["chunk", "shard", "counts"])


def _read_answers(answers: pd.DataFrame, keys: np.ndarray, shards: int) -> np.ndarray:
    """The counts (all, target) that the shards gave for the sorted distinct ``keys``."""
    told = dict(zip(answers["shard"], answers["counts"], strict=True))
    parts = [_unpack_counts(told[shard], 2, own.stop - own.start) for shard, own in by_shard(keys, shards)]
    return np.concatenate([*parts, np.zeros((2, 0), dtype=np.int64)], axis=1)


def _words_with_start(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """(keys per text, all keys in order): each text that has words begins with the start key."""
    counts, words = hash_words(texts, lower=True)
    begin = (np.cumsum(counts) - counts)[counts > 0]
    return counts + (counts > 0), np.insert(words, begin, _START)


def _in_target(chunk: pd.DataFrame, marks: pd.DataFrame, counts: np.ndarray) -> np.ndarray:
    ids = np.concatenate([*marks["ids"].dropna(), np.zeros(0, dtype=np.int64)]).astype(np.int64)
    return np.repeat((chunk["doc_id"].isin(ids) & chunk["has_id"]).to_numpy(dtype=bool), counts)


def _known_words(keys: np.ndarray, answers: pd.DataFrame, shards: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(keys with rare words replaced, whether each is known, counts of each in the other half)."""
    distinct = np.unique(keys)
    counts = _read_answers(answers, distinct, shards)[:, np.searchsorted(distinct, keys)]
    known = counts[0] > 0
    return np.where(known, keys, _UNKNOWN), known, counts - 1


def _pairs(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(places of all words but the start keys, 48-bit hash of each with the key before it).

    The low bits are zero, so packed keys are shorter. Among a billion distinct pairs,
    about one in 280,000 shares its hash with another and adds its counts to it.
    """
    first = np.zeros(len(keys), dtype=bool)
    first[(np.cumsum(counts) - counts)[counts > 0]] = True
    at = np.flatnonzero(~first)
    return at, mix(mix(keys[at - 1]) * _MULTIPLIER + keys[at]) >> np.uint64(16) << np.uint64(16)


def _place(key: Column, chunks: int) -> Column:
    return 2 * F.pmod(F.xxhash64(key.cast("long")), F.lit(chunks))


def score_domain(documents: DataFrame, targets: DataFrame) -> DataFrame:
    """Per document: number of words, mean loss under both models of the other half and their difference.

    ``targets`` holds the doc_id of the target documents.
    """
    checkpoint_dir(documents.sparkSession)
    characters = documents.agg(F.sum(F.length("text"))).first()[0] or 0
    chunks = characters // (2 * CHUNK_CHARS) + 1
    shards = max(LEAST_SHARDS, characters // SHARD_CHARS + 1)
    # A chunk holds texts of one half only: the half is its last bit. Copies of a text are dealt by their ids.
    half = F.pmod(F.xxhash64("text"), F.lit(2))
    texts = documents.select(
        (_place(F.coalesce("doc_id", F.xxhash64("text")), chunks) + half).alias("chunk"),
        F.coalesce("doc_id", F.lit(0)).cast("long").alias("doc_id"),
        F.col("doc_id").isNotNull().alias("has_id"),
        "text",
    ).groupBy("chunk")
    place = _place(F.col("doc_id"), chunks)
    marks = (
        targets.where("doc_id is not null")
        .select(F.col("doc_id").cast("long").alias("doc_id"))
        .distinct()
        .select("doc_id", F.explode(F.array(place, place + 1)).alias("chunk"))
        .groupBy("chunk")
        .agg(F.collect_list("doc_id").alias("ids"))
    )

    def report_words(key: tuple, chunk: pd.DataFrame, marks: pd.DataFrame) -> pd.DataFrame:
        counts, keys = _words_with_start(chunk["text"].tolist())
        return _report(key[0], keys, _in_target(chunk, marks, counts), shards)

    words = texts.cogroup(marks.groupBy("chunk")).applyInPandas(report_words, _REPORT)
    words = words.groupBy("shard").applyInPandas(_answer_words, _ANSWER).checkpoint()
    # Nine numbers per shard.
    sums = [np.frombuffer(r["counts"], dtype=np.int64) for r in words.where(F.col("chunk") == _TOTALS).collect()]
    sums = np.sum([np.zeros(9, dtype=np.int64), *sums], axis=0)
    totals, unknown, vocabulary = sums[:4].reshape(2, 2), sums[4:8].reshape(2, 2), int(sums[8]) + 1
    words = words.where(F.col("chunk") != _TOTALS)

    def report_pairs(key: tuple, chunk: pd.DataFrame, told: pd.DataFrame) -> pd.DataFrame:
        counts, keys = _words_with_start(chunk["text"].tolist())
        at, pairs = _pairs(_known_words(keys, told[told["ids"].isna()], shards)[0], counts)
        return _report(key[0], pairs, _in_target(chunk, told, counts)[at], shards)

    told = words.unionByName(marks, allowMissingColumns=True)
    pairs = texts.cogroup(told.groupBy("chunk")).applyInPandas(report_pairs, _REPORT)
    pairs = pairs.groupBy("shard").applyInPandas(_answer_pairs, _ANSWER)

    def score(key: tuple, chunk: pd.DataFrame, told: pd.DataFrame) -> pd.DataFrame:
        other = 1 - key[0] % 2
        counts, keys = _words_with_start(chunk["text"].tolist())
        keys, known, single = _known_words(keys, told[~told["of_pairs"]], shards)
        single = np.where(known, single, unknown[other][:, None])
        at, pairs = _pairs(keys, counts)
        distinct = np.unique(pairs)
        together = _read_answers(told[told["of_pairs"]], distinct, shards)[:, np.searchsorted(distinct, pairs)]
        share = (single[:, at] + 0.5) / (totals[other][:, None] + 0.5 * vocabulary)
        loss = -np.log((together + _SMOOTHING * share) / (single[:, at - 1] + _SMOOTHING))
        n_words = np.maximum(counts - 1, 0)
        edges = np.cumsum(n_words)
        out = {"doc_id": chunk["doc_id"], "has_id": chunk["has_id"], "n_words": n_words}
        for name, own in zip(("background_loss", "target_loss"), loss, strict=True):
            total = np.concatenate([[0.0], np.cumsum(own)])
            out[name] = (total[edges] - total[edges - n_words]) / np.maximum(n_words, 1)
        out["score"] = (out["background_loss"] - out["target_loss"]) * bool(totals[other, 1])
        return pd.DataFrame(out)

    told = words.withColumn("of_pairs", F.lit(False)).union(pairs.withColumn("of_pairs", F.lit(True)))
    scored = texts.cogroup(told.groupBy("chunk")).applyInPandas(
        score, "doc_id bigint, has_id boolean, n_words bigint, target_loss double, background_loss double, score double"
    )
    return scored.select(
        F.when(F.col("has_id"), F.col("doc_id")).alias("doc_id"),
        "n_words",
        *[F.when(F.col("n_words") > 0, F.col(c)).alias(c) for c in ("target_loss", "background_loss")],
        "score",
    )


def document_domain_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents against those that are labelled as good text."""
    documents = load_table(spark, data_dir, "documents").select("doc_id", "text")
    return score_domain(documents, load_table(spark, data_dir, "labels").where("quality = 1"))
