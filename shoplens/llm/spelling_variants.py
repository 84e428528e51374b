"""Group the spelling variants of a corpus: words that differ by one letter, led by the commonest.

Words meet in blocks by their letter counts. The alphabet is dealt into
``LETTER_SETS`` sets, and a block holds all words with the same number of letters
from each, so its words have one length. One inserted, deleted or replaced letter
moves a word to a neighbouring block at most; each word is also sent to the
neighbours on one side, so every such pair meets once. Inside a block, products of
the letter-count matrix (Gram matrices) give all squared distances at once: an
inserted letter means 1, a replaced one 2, and only such pairs are verified letter
by letter. Blocks are dealt into shards, and a shard that is too large for one task
is compared tile by tile.

A word's form is its commonest near word, if that occurs at least twice as often.
Forms lead on to a root; since counts double at each step, chains are short.

Defined results for odd input: null texts have no words; words are runs of Latin
letters up to U+00FF, and only A-Z are lower-cased; an empty table gives an empty
result.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.catalog import load_table
from shoplens.llm.words import slices
from shoplens.operators.tiles import in_tile_pairs
from shoplens.session import checkpoint_dir

MIN_LENGTH = 5
LONG_WORD = f"[A-Za-zÀ-ÿ]{{{MIN_LENGTH},}}"
MIN_COUNT = 3
LETTER_SETS = 5
#: Words of all blocks that one task compares; twice as many are cut into tiles.
SHARD_WORDS = 20_000
#: Distances computed at once.
_DISTANCES = 1 << 23


def word_counts(documents: DataFrame) -> DataFrame:
    """(doc_id, word, n): the words of at least ``MIN_LENGTH`` letters in every text, one row per way of writing them."""
    run = re.compile(LONG_WORD)
    lower = {letter: letter + 32 for letter in range(65, 91)}

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids, texts = batch["doc_id"].to_numpy(), batch["text"].to_list()
            for begin, end in slices(texts):
                found = [Counter(run.findall(text)) if text else {} for text in texts[begin:end]]
                yield pd.DataFrame({
                    "doc_id": np.repeat(ids[begin:end], [len(f) for f in found]),
                    "word": [word.lower() if word.isascii() else word.translate(lower) for f in found for word in f],
                    "n": [n for f in found for n in f.values()],
                })

    return documents.select("doc_id", "text").mapInPandas(count, "doc_id bigint, word string, n bigint")


def _letters(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(index of the word, code point) of every letter."""
    lengths = [len(word) for word in words]
    return np.repeat(np.arange(len(words)), lengths), np.frombuffer("".join(words).encode("utf-32-le"), "<u4")


def block_keys(words: list[str]) -> np.ndarray:
    """Each word's own block, then the blocks where it may meet words longer by one letter or with one replaced."""
    word, letter = _letters(words)
    step = 1 << (12 * np.arange(LETTER_SETS, dtype=np.int64))
    own = np.zeros(len(words), dtype=np.int64)
    np.add.at(own, word, step[letter % LETTER_SETS])
    first, second = np.triu_indices(LETTER_SETS, 1)
    return own[:, None] + np.concatenate([[0], step, step[second] - step[first]])


def one_edit_apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which rows of letters differ by one replaced letter, or by one that only ``a`` has if it is wider."""
    width = b.shape[1]
    if a.shape[1] == width:
        return (a != b).sum(axis=1) == 1
    # What comes before the first difference and what follows the last one, moved by a letter, must cover b.
    unlike, moved = a[:, :-1] != b, a[:, 1:] != b
    first = np.where(unlike.any(axis=1), unlike.argmax(axis=1), width)
    last = np.where(moved.any(axis=1), width - 1 - moved[:, ::-1].argmax(axis=1), -1)
    return last < first


def near_pairs(words: list[str], home: np.ndarray, tile: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of near words of which one is at home; with several tiles, only pairs across them."""
    word, letter = _letters(words)
    letters, column = np.unique(letter, return_inverse=True)
    counts = np.zeros((len(words), len(letters)), dtype=np.float32)
    np.add.at(counts, (word, column), 1)
    length, square = np.bincount(word, minlength=len(words)), (counts**2).sum(axis=1, keepdims=True)
    # One product gives |a|^2 - 2ab + |b|^2.
    left = np.hstack([counts * -2, square, np.ones_like(square)])
    right = np.hstack([counts, np.ones_like(square), square]).T.copy()
    spelled = np.zeros((len(words), length.max()), dtype=np.uint32)
    spelled[word, np.arange(len(word)) - np.repeat(np.cumsum(length) - length, length)] = letter
    across = len(np.unique(tile)) > 1
    at_home = np.flatnonzero(home)
    rows = max(1, _DISTANCES // len(words))
    pairs = []
    for own in np.split(at_home, range(rows, len(at_home), rows)):
        distance = (left[own] @ right).ravel()
        found = np.flatnonzero(distance <= 2)
        i, j, distance = own[found // len(words)], found % len(words), distance[found]
        met = (i < j) | ~home[j]
        if across:
            met &= tile[i] != tile[j]
        for missing in (0, 1):
            close = np.flatnonzero(met & (length[i] - length[j] == missing) & (distance == 2 - missing))
            for wide in np.unique(length[i[close]]):
                a, b = (x[close[length[i[close]] == wide]] for x in (i, j))
                near = one_edit_apart(spelled[a, :wide], spelled[b, : wide - missing])
                pairs.append(np.stack([a[near], b[near]]))
    return tuple(np.concatenate([np.zeros((2, 0), np.int64), *pairs], axis=1))


def _near_words(words: DataFrame) -> DataFrame:
    """(word, near, near_n) for every word and each of its near words."""

    @F.pandas_udf("array<bigint>")
    def blocks(batch: pd.Series) -> pd.Series:
        return pd.Series(list(block_keys(batch.to_list())))

    def compare(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values("block")
        spelled, n, block, home, tile = (shard[c].to_numpy() for c in ("word", "n", "block", "home", "tile"))
        edges = np.flatnonzero(np.diff(block)) + 1
        pairs = [np.zeros((2, 0), dtype=np.int64)]
        for begin, end in zip([0, *edges], [*edges, len(block)], strict=True):
            if home[begin:end].any() and end > begin + 1:
                pairs.append(begin + np.stack(near_pairs(spelled[begin:end].tolist(), home[begin:end], tile[begin:end])))
        a, b = np.concatenate(pairs, axis=1)
        a, b = np.concatenate([a, b]), np.concatenate([b, a])
        return pd.DataFrame({"word": spelled[a], "near": spelled[b], "near_n": n[b]})

    shards = words.count() * (1 + LETTER_SETS * (LETTER_SETS + 1) // 2) // SHARD_WORDS + 1
    placed = words.select("word", "n", F.posexplode(blocks("word")).alias("place", "block")).select(
        "word", "n", "block", (F.col("place") == 0).alias("home"), F.pmod(F.xxhash64("block"), F.lit(shards)).alias("shard")
    )
    tiled = in_tile_pairs(placed, ["shard"], "word", 2 * SHARD_WORDS)
    return tiled.groupBy("shard", "low", "high").applyInPandas(compare, "word string, near string, near_n bigint")


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root): where the forms of (word, form) lead in the end; each round doubles the steps taken."""
    roots = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        longer = roots.join(further, "root", "left").checkpoint()
        if not longer.where("further is not null").head(1):
            return roots
        roots = longer.select("word", F.coalesce("further", "root").alias("root"))


def group_spelling_variants(counts: DataFrame) -> DataFrame:
    """Per frequent word of (word, n): word, form, root, n, n_near and form_n.

    Only words of at least ``MIN_LENGTH`` letters and ``MIN_COUNT`` occurrences take part.
    """
    checkpoint_dir(counts.sparkSession)
    words = (
        counts.where(F.length("word") >= MIN_LENGTH)
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
        .where(F.col("n") >= MIN_COUNT)
        .checkpoint()
    )
    near = _near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form"))).alias("best")
    )
    leads = -F.col("best.less") >= 2 * F.col("n")
    described = (
        words.join(near, "word", "left")
        .select(
            "word",
            F.when(leads, F.col("best.form")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(leads, -F.col("best.less")).alias("form_n"),
        )
        .checkpoint()
    )
    return described.join(_roots(described.where("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def document_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spelling variants in the documents table."""
    return group_spelling_variants(word_counts(load_table(spark, data_dir, "documents")))
