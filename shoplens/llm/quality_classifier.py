"""Document quality score from histogram gradient-boosted trees.

Statistics of each whole text (lengths, character classes, repetition) are the
only inputs. The trees are grown on binned statistics of a bounded sample of
labelled documents (``MAX_TRAINING_ROWS``), then flattened into arrays so that a
batch of documents walks all trees with a few numpy steps. Scoring is a
column function: no shuffle, one pass over the texts.

Defined results for odd input: a null text is scored like an empty one; labels
that are null or name no document are ignored; without any usable label every
score is 0.5; repeated rows get equal scores; an empty table gives an empty
result.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.catalog import load_table
from shoplens.llm.words import hash_words, slices

#: Labelled documents used for one fit; more are sampled down by a hash of their id.
MAX_TRAINING_ROWS = 20_000
ACCEPT_SCORE = 0.7

_CLASSES = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digit": b"0123456789",
    "stop": b".,;:?",
    "exclamation": b"!",
    "symbol": b"#*$%&|<>",
    "bracket": b"()[]{}=_/\\",
    "white": b" \t\r\v\f",
    "line": b"\n",
    "wide": bytes(range(128, 256)),
}
_CLASS_OF = np.zeros((256, len(_CLASSES)))
for _i, _members in enumerate(_CLASSES.values()):
    _CLASS_OF[list(_members), _i] = 1
_STATISTICS = len(_CLASSES) + 6


def text_statistics(texts: Sequence[str | None]) -> np.ndarray:
    """One row of statistics per text; a text without words has ratios of 0."""
    rows = []
    for lo, hi in slices(texts):
        counts, hashes = hash_words(texts[lo:hi], lower=True)
        ends = np.cumsum(counts)
        for text, n, end in zip(texts[lo:hi], counts, ends, strict=True):
            data = (text or "").encode("utf-8", "surrogatepass")
            shares = np.bincount(np.frombuffer(data, np.uint8), minlength=256) @ _CLASS_OF / max(len(data), 1)
            repeats = np.unique(hashes[end - n : end], return_counts=True)[1]
            lines = data.split(b"\n")
            rows.append([
                np.log1p(len(data)), np.log1p(n), len(data) / max(n, 1), *shares,
                len(repeats) / max(n, 1), repeats.max(initial=0) / max(n, 1), len(set(lines)) / len(lines),
            ])
    return np.array(rows, dtype=float).reshape(len(texts), _STATISTICS)


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees of one depth, each level-ordered in a row of the arrays.

    At inner node ``i`` a row goes to ``2 i + 1``, or to ``2 i + 2`` when its
    ``feature`` exceeds ``threshold``; ``leaf`` holds the outputs of the last level.
    """

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray
    prior: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of the positive class for each row."""
        total = np.full(len(x), self.prior)
        rows = np.arange(len(x))
        inner = self.feature.shape[1]
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf, strict=True):
            node = np.zeros(len(x), dtype=np.int64)
            while len(node) and node[0] < inner:
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += leaf[node - inner]
        return 1 / (1 + np.exp(-total))


def fit_trees(
    x: np.ndarray, y: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15, bins: int = 64, ridge: float = 2.0
) -> BoostedTrees:
    """Boost trees on the logistic loss; splits are searched on per-node histograms."""
    share = np.clip(y.mean() if len(y) else 0.5, 0.01, 0.99) if len(y) else 0.5
    prior = float(np.log(share / (1 - share)))
    inner = 2**depth - 1
    if not len(y):
        trees = 0
    features, thresholds = np.zeros((trees, inner), dtype=np.int64), np.full((trees, inner), np.inf)
    leaves = np.zeros((trees, inner + 1))
    if not trees:
        return BoostedTrees(features, thresholds, leaves, prior)
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in x.T]
    binned = np.stack([np.searchsorted(c, column) for c, column in zip(cuts, x.T, strict=True)], axis=1)
    total = np.full(len(y), prior)
    for tree in range(trees):
        p = 1 / (1 + np.exp(-total))
        gradient, weight = y - p, p * (1 - p)
        node = np.zeros(len(y), dtype=np.int64)
        for level in range(depth):
            first, width = 2**level - 1, 2**level
            best = np.zeros(width)
            chosen = np.zeros(width, dtype=np.int64)
            at = np.full(width, bins)
            for f in range(x.shape[1]):
                cell = (node - first) * bins + binned[:, f]
                g, h = (
                    np.bincount(cell, w, width * bins).reshape(width, bins).cumsum(axis=1) for w in (gradient, weight)
                )
                all_g, all_h = g[:, -1:], h[:, -1:]
                gain = g**2 / (h + ridge) + (all_g - g) ** 2 / (all_h - h + ridge) - all_g**2 / (all_h + ridge)
                gain[:, len(cuts[f]) :] = 0
                cut = gain.argmax(axis=1)
                top = gain[np.arange(width), cut]
                better = top > best + 1e-9
                best[better], chosen[better], at[better] = top[better], f, cut[better]
            for k in np.flatnonzero(best > 0):
                features[tree, first + k] = chosen[k]
                thresholds[tree, first + k] = cuts[chosen[k]][at[k]]
            own = node - first
            node = 2 * node + 1 + (binned[np.arange(len(y)), chosen[own]] > at[own])
        own = node - inner
        g, h = (np.bincount(own, w, inner + 1) for w in (gradient, weight))
        leaves[tree] = rate * g / (h + ridge)
        total += leaves[tree][own]
    return BoostedTrees(features, thresholds, leaves, prior)


def fit_quality_model(documents: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> BoostedTrees:
    """Fit on ``labels`` (doc_id, quality); at most ``max_rows`` labelled documents reach the driver."""
    chosen = (
        labels.where("doc_id is not null and quality is not null")
        .select("doc_id", F.col("quality").cast("double").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "quality")
        .limit(max_rows)
    )
    statistics = F.pandas_udf(lambda text: pd.Series(list(text_statistics(text.tolist()))), "array<double>")
    # The sample is bounded by max_rows, so it is safe to broadcast.
    rows = (
        documents.select("doc_id", "text")
        .join(F.broadcast(chosen), "doc_id")
        .select("doc_id", "quality", statistics("text").alias("x"))
        .toPandas()
    )
    x = np.array(rows["x"].tolist(), dtype=float).reshape(len(rows), _STATISTICS)
    order = np.lexsort([*x.T, rows["quality"], rows["doc_id"]])
    return fit_trees(x[order], rows["quality"].to_numpy(dtype=float)[order])


def score_quality(documents: DataFrame, model: BoostedTrees) -> DataFrame:
    """``documents`` with ``score`` (0 to 1) and ``predicted`` (1 from ``ACCEPT_SCORE`` on)."""
    score = F.pandas_udf(lambda text: pd.Series(model.score(text_statistics(text.tolist()))), "double")
    return documents.withColumn("score", score("text")).withColumn(
        "predicted", (F.col("score") >= ACCEPT_SCORE).cast("int")
    )


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the quarter of documents whose labels are kept for evaluation."""
    return F.crc32(F.col(doc_id).cast("string")) % 4 == 2


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a model that never saw the held-out quarter's labels."""
    documents = load_table(spark, data_dir, "documents")
    labels = load_table(spark, data_dir, "labels")
    scored = score_quality(documents.select("doc_id", "text"), fit_quality_model(documents, labels.where(~held_out())))
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")
