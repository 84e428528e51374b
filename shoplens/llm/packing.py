"""Pack tokenized documents into as few fixed-length training sequences as possible.

Documents are cut only when they are longer than a sequence. What decides the
packing is the histogram of piece lengths, which has at most one entry per
length whatever the number of documents: a configuration linear program (how
often to use each combination of lengths that fits one sequence) is solved on
it by multiplicative weights, with a knapsack dynamic program that prices the
combinations, and rounded down; what rounding leaves over is placed best-fit.
Spark then numbers the pieces of each length and looks every number up in the
plan, so no task sees more than a bounded share of one length.

Defined results for odd input: a null or empty text is one piece that holds only
the end marker; repeated rows are packed once each; an empty table gives an
empty result.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.catalog import load_table
from shoplens.session import checkpoint_dir

SEQUENCE_TOKENS = 2048
END_ID = 0
#: Pieces of one length that one task numbers.
PIECES_PER_GROUP = 50_000
PIECE_COLUMNS = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"

_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_SPECIAL = {"<|endoftext|>": 50256}
_CACHED_WORDS = 400_000
#: Longer parts, as in texts without spaces, are encoded each time, so the remembered words stay small.
_LONGEST_CACHED = 64
# Tokens never join the end of a word to plain white space after it, so these parts can be encoded alone ...
_parts = re.compile(r"[ \n\t\r]*[^ \n\t\r]+|[ \n\t\r]+").findall
# ... unless rarer white space stands beside it.
_rare_white = re.compile("[\x0b\x0c\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]").search


class ByteEncoder:
    """Token ids of a text as little-endian unsigned 32-bit bytes; remembers the words it has met."""

    def __init__(self, ranks_file: str):
        import tiktoken

        with open(ranks_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._encoding = tiktoken.Encoding("bytes", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens=_SPECIAL)
        self._known: dict[str, bytes] = {}

    def _encode(self, text: str) -> bytes:
        ids = self._encoding.encode(text, allowed_special="all") if "<|" in text else self._encoding.encode_ordinary(text)
        return np.array(ids, dtype="<u4").tobytes()

    def __call__(self, text: str) -> bytes:
        if _rare_white(text):
            return self._encode(text)
        known = self._known
        if len(known) > _CACHED_WORDS:
            known.clear()
        parts = _parts(text)
        new = set(parts).difference(known)
        for part in new:
            known[part] = self._encode(part)
        ids = b"".join(map(known.__getitem__, parts))
        for part in new:
            if len(part) > _LONGEST_CACHED:
                del known[part]
        return ids


@lru_cache(maxsize=1)
def _loaded(ranks_file: str) -> ByteEncoder:
    """The encoder of this worker process, with the words it remembers from earlier tasks."""
    return ByteEncoder(ranks_file)


def token_pieces(documents: DataFrame, tokenizer_dir: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Encode each whole text, end it with ``END_ID`` and cut it if it exceeds ``capacity`` tokens.

    The first piece takes the remainder, so all later ones fill a sequence.
    """
    ranks_file = os.path.join(tokenizer_dir, "byte_bpe_50k.tiktoken")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = _loaded(ranks_file)
        end = np.array([END_ID], dtype="<u4").tobytes()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids = encode(text or "") + end
                stop = (len(ids) // 4 - 1) % capacity + 1
                start = piece = 0
                while start < len(ids) // 4:
                    rows.append((doc_id, piece, start, stop - start, zlib.crc32(ids[4 * start : 4 * stop])))
                    start, stop, piece = stop, stop + capacity, piece + 1
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])

    return documents.select("doc_id", "text").mapInPandas(cut, PIECE_COLUMNS)


@dataclass
class Group:
    """``count`` sequences that hold the same lengths: (length, times) pairs in order."""

    count: int
    content: tuple[tuple[int, int], ...]

    @property
    def size(self) -> int:
        return sum(length * times for length, times in self.content)


def _best_fillings(prices: np.ndarray, lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Knapsack: the index of the length to add last in the dearest filling of each capacity (-1: none)."""
    value, last = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for room in range(int(lengths[0]), capacity + 1):
        fitting = np.searchsorted(lengths, room, side="right")
        options = value[room - lengths[:fitting]] + prices[:fitting]
        best = int(options.argmax())
        value[room], last[room] = options[best], best
    return last


def _price_rounds(lengths: np.ndarray, left: np.ndarray, capacity: int, rounds: int) -> dict[tuple[int, ...], float]:
    """Fractional use of configurations (indices into ``lengths``) by multiplicative weights.

    Every round prices one configuration around each length; lengths that the
    configurations so far ask for too often get cheaper, the others dearer.
    """
    uses: dict[tuple[int, ...], float] = defaultdict(float)
    weight, load = np.ones(len(lengths)), np.zeros(len(lengths))
    for done in range(1, rounds + 1):
        last = _best_fillings(weight * lengths, lengths, capacity)
        need = left / rounds
        for i in range(len(lengths) - 1, -1, -1):
            if need[i] <= 0:
                continue
            config, room = [i], capacity - int(lengths[i])
            while last[room] >= 0:
                config.append(int(last[room]))
                room -= int(lengths[last[room]])
            amount = need[i] / config.count(i)
            uses[tuple(sorted(config, reverse=True))] += amount
            for k in config:
                need[k] -= amount
                load[k] += amount
        weight = np.exp(-0.5 * np.clip(load / (left * done / rounds) - 1, -4, 4))
    return uses


def plan_sequences(histogram: dict[int, int], capacity: int = SEQUENCE_TOKENS, rounds: int = 12) -> list[Group]:
    """Groups of equally filled sequences that hold exactly the pieces of ``histogram`` (length: count)."""
    groups = [Group(histogram[capacity], ((capacity, 1),))] if histogram.get(capacity) else []
    left = {length: n for length, n in sorted(histogram.items()) if n and length < capacity}
    partial: dict[int, list[Group]] = defaultdict(list)
    for _ in range(6):
        if not left:
            break
        lengths, counts = np.array(list(left)), np.array(list(left.values()), dtype=float)
        uses = _price_rounds(lengths, counts, capacity, rounds)
        placed = 0
        for config, amount in sorted(uses.items(), key=lambda use: (-use[1], use[0])):
            content = tuple((int(lengths[k]), config.count(k)) for k in dict.fromkeys(config))
            count = min(int(amount), *(left.get(length, 0) // times for length, times in content))
            if count:
                group = Group(count, content)
                partial[capacity - group.size].append(group)
                placed += count
                for length, times in content:
                    left[length] -= count * times
        left = {length: n for length, n in left.items() if n}
        if not placed:
            break
    for length in sorted(left, reverse=True):
        while left[length]:
            gap = min((g for g, found in partial.items() if g >= length and found), default=None)
            if gap is None:
                times = min(capacity // length, left[length])
                count = left[length] // times
                partial[capacity - times * length].append(Group(count, ((length, times),)))
                left[length] -= count * times
                continue
            group = partial[gap].pop()
            count = min(group.count, left[length])
            if count < group.count:
                partial[gap].append(Group(group.count - count, group.content))
            partial[gap - length].append(Group(count, (*group.content, (length, 1))))
            left[length] -= count
    return groups + [group for _, found in sorted(partial.items()) for group in found]


def _lookup(groups: list[Group]) -> dict[int, np.ndarray]:
    """Per length, rows of (first number, first sequence, times per sequence, offset) in order of number."""
    table, used, sequence = defaultdict(list), defaultdict(int), 0
    for group in groups:
        offset = 0
        for length, times in group.content:
            table[length].append((used[length], sequence, times, offset))
            used[length] += group.count * times
            offset += length * times
        sequence += group.count
    return {length: np.array(rows, dtype=np.int64) for length, rows in table.items()}


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of at most ``capacity`` tokens.

    ``pieces`` needs doc_id, piece and length. It is read more than once and must
    give the same rows each time, so pass a checkpointed or stored table.
    """
    spread = max(1, pieces.count() // PIECES_PER_GROUP + 1)
    salted = pieces.withColumn("_salt", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(spread)))
    sizes = salted.groupBy("length", "_salt").agg(F.count("*").alias("_n"))
    # At most one row per length comes to the driver.
    histogram = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    table = _lookup(plan_sequences(histogram, capacity))
    before = F.sum("_n").over(Window.partitionBy("length").orderBy("_salt")) - F.col("_n")
    own = F.row_number().over(Window.partitionBy("length", "_salt").orderBy("doc_id", "piece")) - 1
    numbered = salted.withColumn("_own", own).join(
        sizes.select("length", "_salt", before.alias("_before")), ["length", "_salt"]
    )

    @F.pandas_udf("sequence_id bigint, offset bigint")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        out = np.zeros((len(length), 2), dtype=np.int64)
        for value, rows in length.groupby(length).indices.items():
            plan, numbers = table[value], number.to_numpy()[rows]
            first, sequence, times, offset = plan[np.searchsorted(plan[:, 0], numbers, side="right") - 1].T
            turn, slot = np.divmod(numbers - first, times)
            out[rows, 0], out[rows, 1] = sequence + turn, offset + slot * value
        return pd.DataFrame(out, columns=["sequence_id", "offset"])

    placed = numbered.withColumn("_place", place("length", F.col("_before") + F.col("_own")))
    return placed.select(*pieces.columns, "_place.*")


def pack_documents(documents: DataFrame, tokenizer_dir: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenize and pack every document: one row per piece with its place."""
    checkpoint_dir(documents.sparkSession)
    return pack_pieces(token_pieces(documents, tokenizer_dir, capacity).checkpoint(), capacity)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the documents table with the tokenizer in the folder that TOKENIZER_DIR names."""
    return pack_documents(load_table(spark, data_dir, "documents"), os.environ["TOKENIZER_DIR"])
