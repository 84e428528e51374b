"""Near duplicates by SimHash: texts whose 64-bit fingerprints differ in few bits.

Links are found by the generalised pigeonhole principle. The bits are split into
``m`` partitions with thresholds that add up to ``distance - m + 1``; two
fingerprints within ``distance`` then lie within the threshold of at least one
partition (a threshold of -1 leaves a partition out). Bits that change together
share a partition, and a dynamic program spreads the thresholds so that the
expected number of rows and comparisons is least. Every fingerprint is sent to
its own value of each partition and to the larger ones within the threshold, and
is compared there on all bits. Estimates decide only how much work that is,
never which links are found.

Only distinct fingerprints are compared, and a group of them reports a spanning
set of links instead of all pairs. Shards of the search that hold more than
``SHARD_ROWS`` rows are cut into tiles, and each task compares two tiles.

Defined results for odd input: a null text, or one without words, has the
fingerprint zero and is linked like any other; fewer words than a shingle form
one shingle; rows without a doc_id are left out; rows that repeat a doc_id keep
their own fingerprints and groups; an empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.catalog import load_table
from shoplens.operators.tiles import in_tile_pairs
from shoplens.operators.components import connected_components
from shoplens.session import checkpoint_dir

SHINGLE_WORDS = 4
DISTANCE = 4
SEED = 42
#: Fingerprints from which bit correlations and candidate counts are estimated.
SAMPLE = 2_000
SHARD_ROWS = 100_000
#: What moving one row costs, in comparisons of two fingerprints.
ROW_COST = 500
#: Fingerprints that hold more than one part in so many of all documents are joined without a shuffle.
HOT_SHARE = 1_000
_SLICE = 1 << 18


def simhash(text: str | None) -> int:
    """The unsigned fingerprint: every bit that more than half of the shingle hashes have."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    length = min(SHINGLE_WORDS, len(words))
    starts, ends = starts[: len(words) - length + 1], ends[length - 1 :]
    found = np.zeros(64, dtype=np.int64)
    for at in range(0, len(starts), _SLICE):
        spans = zip(starts[at : at + _SLICE].tolist(), ends[at : at + _SLICE].tolist(), strict=True)
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans], dtype="<u8")
        found += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * found > len(starts), bitorder="little").view("<u8")[0])


def _correlated_partitions(bits: np.ndarray, count: int) -> list[int]:
    """Masks of ``count`` partitions of nearly equal width, each built around bits that change together."""
    spread = bits - bits.mean(axis=0)
    scale = np.sqrt((spread**2).sum(axis=0)) + 1e-9
    likeness = np.abs(spread.T @ spread) / np.outer(scale, scale)
    free, masks = list(range(64)), []
    for left in range(count, 0, -1):
        own = [max(free, key=lambda bit: likeness[bit, free].sum())]
        free.remove(own[0])
        while len(own) < round((len(free) + len(own)) / left):
            own.append(max(free, key=lambda bit: likeness[bit, own].sum()))
            free.remove(own[-1])
        masks.append(sum(1 << bit for bit in own))
    return masks


def plan_partitions(sample: np.ndarray, total: int, distance: int = DISTANCE) -> list[tuple[int, int]]:
    """(mask, threshold) of each partition to search, for ``total`` fingerprints like those of the sample."""
    bits = (sample[:, None] >> np.arange(64, dtype=np.uint64) & np.uint64(1)).astype(float)
    first, second = np.triu_indices(len(sample), 1)
    differing = sample[first] ^ sample[second]
    best: tuple[float, list[tuple[int, int]]] = (math.inf, [])
    for count in range(2, distance + 2):
        # cheapest[s]: least cost of the partitions so far with thresholds that add up to s.
        cheapest: dict[int, tuple[float, list[tuple[int, int]]]] = {0: (0.0, [])}
        for mask in _correlated_partitions(bits, count):
            width = mask.bit_count()
            apart = np.bincount(np.bitwise_count(differing & np.uint64(mask)), minlength=distance + 1)
            costs = {-1: 0.0}
            for threshold in range(distance - count + 2):
                probes = sum(math.comb(width, k) for k in range(threshold + 1))
                met = max(apart[: threshold + 1].sum() / max(len(differing), 1), probes / 2.0**width)
                costs[threshold] = total * (probes + 1) / 2 * ROW_COST + total**2 / 2 * met
            step: dict[int, tuple[float, list[tuple[int, int]]]] = {}
            for so_far, (cost, chosen) in cheapest.items():
                for threshold, more in costs.items():
                    if cost + more < step.get(so_far + threshold, (math.inf,))[0]:
                        step[so_far + threshold] = (cost + more, [*chosen, (mask, threshold)])
            cheapest = step
        best = min(best, cheapest[distance - count + 1], key=lambda plan: plan[0])
    return [(mask, threshold) for mask, threshold in best[1] if threshold >= 0]


def _probes(values: np.ndarray, mask: int, threshold: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(fingerprints, keys): each one's own bits under the mask, and all larger keys within the threshold."""
    own = values & np.uint64(mask)
    bits = [1 << bit for bit in range(64) if mask >> bit & 1]
    for changed in range(threshold + 1):
        for flip in combinations(bits, changed):
            keys = own ^ np.uint64(sum(flip))
            larger = keys >= own
            yield values[larger], keys[larger]


def _join(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the components of ``a`` and ``b``; ``label`` names each node's component by its least node."""
    while len(a):
        least = np.minimum(label[a], label[b])
        np.minimum.at(label, label[a], least)
        np.minimum.at(label, label[b], least)
        while (label[label] != label).any():
            label[:] = label[label]
        apart = label[a] != label[b]
        a, b = a[apart], b[apart]


def link_within(values: np.ndarray, keys: np.ndarray, mask: int, distance: int = DISTANCE) -> tuple[np.ndarray, np.ndarray]:
    """Links (a, b) that connect what lies within ``distance`` among fingerprints that meet at a key.

    Values that come from another key are compared only with those at home there.
    A key is done as soon as all its values are connected.
    """
    away = values & np.uint64(mask) != keys
    order = np.lexsort((away, keys))
    values, keys, away = values[order], keys[order], away[order]
    nodes, node = np.unique(values, return_inverse=True)
    runs = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
    run = np.repeat(np.arange(len(runs)), np.diff(np.append(runs, len(keys))))
    label = np.arange(len(nodes))
    found: list[np.ndarray] = []
    first = np.flatnonzero(~away)
    step = 0
    while len(first):
        step += 1
        first = first[first + step < len(values)]
        first = first[run[first] == run[first + step]]
        near = first[np.bitwise_count(values[first] ^ values[first + step]) <= distance]
        found.append(np.stack([node[near], node[near + step]]))
        if step & (step - 1) == 0 or sum(f.shape[1] for f in found) > len(values) or not len(first):
            _join(label, *np.concatenate(found, axis=1))
            found = []
            own = label[node]
            open_runs = np.minimum.reduceat(own, runs) != np.maximum.reduceat(own, runs)
            first = first[open_runs[run[first]]]
    linked = label != np.arange(len(nodes))
    return nodes[linked], nodes[label[linked]]


def _links(prints: DataFrame, total: int) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within the distance."""
    sample = np.array([r[0] for r in prints.orderBy(F.xxhash64("fingerprint")).limit(SAMPLE).collect()], dtype=np.int64)
    plan = plan_partitions(sample.view(np.uint64), total)
    rows = sum(total * (sum(math.comb(m.bit_count(), k) for k in range(t + 1)) + 1) // 2 for m, t in plan)
    shards = max(1, math.ceil(2 * rows / SHARD_ROWS / len(plan)))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = batch["fingerprint"].to_numpy().view(np.uint64)
            for part, (mask, threshold) in enumerate(plan):
                for own, keys in _probes(values, mask, threshold):
                    yield pd.DataFrame({"part": part, "at": keys.view(np.int64), "fingerprint": own.view(np.int64)})

    def compare(key: tuple, met: pd.DataFrame) -> pd.DataFrame:
        values, keys = (met[c].to_numpy().view(np.uint64) for c in ("fingerprint", "at"))
        a, b = link_within(values, keys, plan[key[0]][0])
        return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    shard = F.pmod(F.xxhash64("at"), F.lit(shards)).alias("shard")
    probes = prints.mapInPandas(search, "part int, at bigint, fingerprint bigint").select("*", shard)
    tiled = in_tile_pairs(probes, ["part", "shard"], "fingerprint", SHARD_ROWS)
    return tiled.groupBy("part", "shard", "low", "high").applyInPandas(compare, "a bigint, b bigint")


def group_by_simhash(documents: DataFrame) -> DataFrame:
    """Per document: doc_id, ``fingerprint`` (16 hex digits) and ``component_id``, the least doc_id that links lead to."""
    checkpoint_dir(documents.sparkSession)

    @F.pandas_udf("bigint")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(text) for text in texts], dtype=np.uint64).view(np.int64))

    known = documents.where("doc_id is not null").select("doc_id", fingerprint("text").alias("fingerprint")).checkpoint()
    prints = known.groupBy("fingerprint").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).checkpoint()
    total = prints.count()
    components = connected_components(_links(prints.select("fingerprint"), total)).withColumnRenamed("node", "fingerprint")
    grouped = prints.join(components, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    least = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    named = grouped.join(least, "component").select("fingerprint", "n", "component_id").checkpoint()
    # At most HOT_SHARE fingerprints can hold that much of the table, so they fit a broadcast.
    hot = F.broadcast(named.where(F.col("n") > known.count() / HOT_SHARE).drop("n"))
    rest = known.join(hot, "fingerprint", "left_anti").join(named.drop("n"), "fingerprint")
    return (
        known.join(hot, "fingerprint")
        .unionByName(rest)
        .select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
    )


def document_simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash groups of the documents table."""
    return group_by_simhash(load_table(spark, data_dir, "documents"))
