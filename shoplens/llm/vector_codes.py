"""Compress vectors to short codes: product quantisation fitted by a dual-tree Lloyd search.

Vectors are cut into equal parts, and each part is replaced by the index of the
nearest entry of that part's codebook. All arithmetic is on integers, so results
do not depend on how the rows are distributed.

Every batch of vectors keeps one tree per part position, built once and stored.
A round also builds a tree over the codebook's entries and descends both: a pair
of nodes is dropped if even its nearest points lie farther apart than some other
entry can be from any point of the node. A node with one entry left is assigned
as a whole, from cached sums; the leaves that stay uncertain compare exact integer
distances. Spark adds up the sums of all batches, and only the codebooks (entries x
components) pass through the session's driver.

Defined results for odd input: rows whose vector is null, empty or holds a null
or non-finite component are left out, as are rows without an id and vectors of
another length than that of the least id; a length that the parts do not divide is
filled up with zeros; components beyond +-2^22 / length are cut to that, so that
squares fit a long; rows that repeat an id are coded one by one; an empty table
gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.catalog import load_table
from shoplens.session import checkpoint_dir

PARTS = 4
ENTRIES = 256
ROUNDS = 4
STEPS_PER_UNIT = 1024
LEAF_POINTS = 32
#: Components of the vectors that share one set of trees.
TREE_NUMBERS = 1 << 20
#: Labels whose error sums are broadcast; more are joined by a shuffle.
BROADCAST_LABELS = 100_000


def _spans(size: int, depth: int) -> np.ndarray:
    """Where the nodes of one level begin and end in the tree's order."""
    return size * np.arange((1 << depth) + 1) >> depth


def _depth(size: int, leaf: int) -> int:
    return max(0, (size // leaf).bit_length() - 1)


def tree_order(points: np.ndarray, leaf: int) -> np.ndarray:
    """The order of a balanced tree: every node halves its points along their widest component."""
    order = np.arange(len(points))
    for depth in range(_depth(len(points), leaf)):
        spans, own = _spans(len(points), depth), points[order]
        widest = np.argmax(np.maximum.reduceat(own, spans[:-1]) - np.minimum.reduceat(own, spans[:-1]), axis=1)
        node = np.repeat(np.arange(1 << depth), np.diff(spans))
        order = order[np.lexsort((own[np.arange(len(own)), widest[node]], node))]
    return order


def _boxes(points: np.ndarray, leaf: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Least and largest components of every node, by level, for points in tree order."""
    starts = _spans(len(points), _depth(len(points), leaf))[:-1]
    levels = [(np.minimum.reduceat(points, starts), np.maximum.reduceat(points, starts))]
    while len(levels[0][0]) > 1:
        low, high = levels[0]
        levels.insert(0, (np.minimum(low[::2], low[1::2]), np.maximum(high[::2], high[1::2])))
    return levels


def _split(split: np.ndarray, other: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of the two children of each node in ``split`` with the same ``other`` node."""
    return np.concatenate([2 * split, 2 * split + 1]), np.concatenate([other, other])


def nearest_entries(points: np.ndarray, entries: np.ndarray) -> Iterator[tuple[int, int, np.ndarray | int]]:
    """(begin, end, entry) of whole nodes and (begin, end, entry of each point) of uncertain leaves.

    ``points`` are in tree order; ties go to the entry with the lower index.
    """
    order = tree_order(entries, 1)
    point_boxes, entry_boxes = _boxes(points, LEAF_POINTS), _boxes(entries[order], 1)
    entry_spans = _spans(len(entries), len(entry_boxes) - 1)
    node = entry = np.zeros(1, dtype=np.int64)
    depth = entry_depth = 0
    while True:
        (low, high), (entry_low, entry_high) = point_boxes[depth], entry_boxes[entry_depth]
        below, above = entry_low[entry] - high[node], low[node] - entry_high[entry]
        near = (np.maximum(np.maximum(below, above), 0) ** 2).sum(axis=1)
        far = (np.minimum(below, above) ** 2).sum(axis=1)
        reach = np.full(len(low), far.max())
        np.minimum.at(reach, node, far)
        kept = near <= reach[node]
        node, entry = node[kept], entry[kept]
        if entry_depth == len(entry_boxes) - 1:
            spans = _spans(len(points), depth)
            left = np.bincount(node, np.diff(entry_spans)[entry], minlength=len(low))
            alone = left[node] == 1
            for n, e in zip(node[alone], entry[alone], strict=True):
                yield int(spans[n]), int(spans[n + 1]), int(order[entry_spans[e]])
            node, entry = node[~alone], entry[~alone]
            if depth == len(point_boxes) - 1 or not len(node):
                break
        # The codebook is the smaller tree and is opened two levels at a time.
        if entry_depth < len(entry_boxes) - 1 and (entry_depth < 2 * depth + 2 or depth == len(point_boxes) - 1):
            entry, node = _split(entry, node)
            entry_depth += 1
        else:
            node, entry = _split(node, entry)
            depth += 1
    by_node = np.argsort(node, kind="stable")
    norms = (entries**2).sum(axis=1)
    for own in np.split(by_node, np.flatnonzero(np.diff(node[by_node])) + 1) if len(node) else ():
        begin, end = spans[node[own[0]]], spans[node[own[0]] + 1]
        left = np.sort(np.concatenate([order[entry_spans[e] : entry_spans[e + 1]] for e in entry[own]]))
        distances = norms[left] - 2 * (points[begin:end] @ entries[left].T)
        yield int(begin), int(end), left[np.argmin(distances, axis=1)]


def _exact(numbers: np.ndarray) -> np.ndarray:
    """Floating numbers where every squared distance is an exact integer in them too, else integers."""
    largest = int(np.abs(numbers).max(initial=0))
    return numbers.astype(np.float64 if numbers.shape[-1] * 4 * largest**2 < 1 << 52 else np.int64)


def _read_trees(batches: Iterator[pd.DataFrame], books: np.ndarray) -> Iterator[tuple[pd.Series, list]]:
    """Each stored batch with (order, points in tree order, entries) of its parts."""
    width = books.shape[2]
    for batch in batches:
        for _, row in batch.iterrows():
            numbers = np.frombuffer(row["numbers"], np.int64).reshape(-1, len(books), width)
            orders = np.frombuffer(row["orders"], np.int32).reshape(len(books), -1)
            parts = []
            for part, order in enumerate(orders):
                both = _exact(np.concatenate([numbers[order, part], books[part]]))
                parts.append((order, both[: len(order)], both[len(order) :]))
            yield row, parts


def _grow_trees(vectors: DataFrame, width: int) -> DataFrame:
    """Batches of vectors with the tree order of every part."""

    def grow(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            step = max(LEAF_POINTS, TREE_NUMBERS // (width * PARTS))
            for at in range(0, len(batch), step):
                own = batch.iloc[at : at + step]
                numbers = np.zeros((len(own), PARTS * width), dtype=np.int64)
                given = np.stack(own["numbers"].to_list())
                numbers[:, : given.shape[1]] = given
                orders = [tree_order(part, LEAF_POINTS) for part in np.split(numbers, PARTS, axis=1)]
                yield pd.DataFrame({
                    "ids": [own["id"].to_numpy()],
                    "labels": [own["label"].to_list()],
                    "numbers": [numbers.tobytes()],
                    "orders": [np.stack(orders).astype(np.int32).tobytes()],
                })

    return vectors.mapInPandas(grow, "ids array<bigint>, labels array<string>, numbers binary, orders binary")


def _next_codebooks(trees: DataFrame, books: np.ndarray) -> np.ndarray:
    """Replace every entry by the rounded-down mean of the parts nearest to it."""

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums, counts = np.zeros(books.shape, dtype=np.int64), np.zeros(books.shape[:2], dtype=np.int64)
        for _, parts in _read_trees(batches, books):
            for part, (_, points, entries) in enumerate(parts):
                cached = np.concatenate([np.zeros((1, books.shape[2]), np.int64), np.cumsum(points.astype(np.int64), axis=0)])
                for begin, end, entry in nearest_entries(points, entries):
                    if isinstance(entry, int):
                        sums[part, entry] += cached[end] - cached[begin]
                        counts[part, entry] += end - begin
                    else:
                        np.add.at(sums[part], entry, points[begin:end].astype(np.int64))
                        np.add.at(counts[part], entry, 1)
        part, entry = np.nonzero(counts)
        yield pd.DataFrame({"part": part, "entry": entry, "n": counts[part, entry], "sums": pd.Series(list(sums[part, entry]), dtype=object)})

    added = (
        trees.mapInPandas(add_up, "part int, entry int, n bigint, sums array<bigint>")
        .select("part", "entry", "n", F.posexplode("sums").alias("place", "total"))
        .groupBy("part", "entry", "place")
        .agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    )
    books = books.copy()
    for r in added.toLocalIterator():
        books[r.part, r.entry, r.place] = r.total // r.n
    return books


def _encode(trees: DataFrame, books: np.ndarray) -> DataFrame:
    """The code and squared error of every vector."""

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for row, parts in _read_trees(batches, books):
            codes = np.zeros((len(row["ids"]), len(parts)), dtype=np.uint8)
            errors = np.zeros(len(codes), dtype=np.int64)
            for part, (order, points, entries) in enumerate(parts):
                for begin, end, entry in nearest_entries(points, entries):
                    codes[order[begin:end], part] = entry
                    errors[order[begin:end]] += ((points[begin:end] - entries[entry]) ** 2).sum(axis=1).astype(np.int64)
            yield pd.DataFrame({
                "vec_id": row["ids"],
                "label": row["labels"],
                "code": [code.tobytes().hex() for code in codes],
                "error": errors,
            })

    return trees.mapInPandas(encode, "vec_id bigint, label string, code string, error bigint")


def compress_vectors(vectors: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """((vec_id, label, code, error) of every usable row of (vec_id, embedding, label), codebooks)."""
    checkpoint_dir(vectors.sparkSession)
    usable = vectors.where(
        "vec_id is not null and size(embedding) > 0 and "
        "forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    )
    smallest = usable.orderBy("vec_id", "embedding").select(F.size("embedding")).first()
    length = smallest[0] if smallest else PARTS
    width = -(-length // PARTS)
    limit = (1 << 30) // width
    whole = usable.where(F.size("embedding") == length).select(
        F.col("vec_id").alias("id"),
        F.col("label").cast("string"),
        F.expr(
            f"transform(embedding, x -> cast(greatest(-{limit}D, least({limit}D, "
            f"floor(cast(x as double) * {STEPS_PER_UNIT}))) as bigint))"
        ).alias("numbers"),
    )
    first = [r.numbers for r in whole.orderBy("id", "numbers").limit(ENTRIES).select("numbers").collect()]
    books = np.zeros((PARTS, len(first), width), dtype=np.int64)
    for entry, numbers in enumerate(first):
        books[:, entry] = np.pad(numbers, (0, PARTS * width - length)).reshape(PARTS, width)
    trees = _grow_trees(whole, width).checkpoint()
    if first:
        for _ in range(ROUNDS):
            books = _next_codebooks(trees, books)
    return _encode(trees, books).withColumn("label", F.col("label").cast(vectors.schema["label"].dataType)), books


def document_vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of the embeddings table, with the errors added up by label and the codebooks' digest."""
    codes, books = compress_vectors(load_table(spark, data_dir, "embeddings"))
    codes = codes.checkpoint()
    sums = codes.groupBy("label").agg(F.try_sum("error").alias("label_error"))
    if sums.count() <= BROADCAST_LABELS:
        sums = F.broadcast(sums)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return codes.join(sums.withColumnRenamed("label", "same"), F.col("label").eqNullSafe(F.col("same"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
