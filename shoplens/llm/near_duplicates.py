"""Groups of near-duplicate texts by the exact Jaccard similarity of their word runs.

The search opens only what can hold a match, by one bound on three levels: two
sets of similarity ``s`` share at least ``s`` times the size of either, so a text
matches nothing in a group whose token union holds less of it than that.

1. Against the union of all other documents: every chunk of documents learns
   which of its shingles occur elsewhere. Texts below the bound are done.
2. Texts with equal sets become one. The others are partitioned into families
   that share a key made of several least shingles (minhashes). Matching sets do;
   texts that only share a passage or a notice hardly ever do, so families do not
   grow together in a larger corpus.
3. A family is a token-group matrix: members in the order of their least shingles
   form small groups with stored unions, and a member is compared exactly only
   with groups that pass the bound, and only until both are connected.

Families beyond ``FAMILY_BLOCK`` sets or ``BLOCK_SHINGLES`` shingles are cut into
blocks that are linked through their best-connected members; what that leaves
unconnected is compared with every block, part by part, so no link between different
texts is lost and no task holds more than two blocks. Copies are never paired up.

Defined results for odd input: a null text or one without words has no shingles
and stands alone; fewer words than a shingle form one shingle; rows without a
doc_id are left out; rows that repeat a doc_id keep their own sizes but share a
component; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.catalog import load_table
from shoplens.llm.chunks import by_shard, chunk_documents, is_in, pack, unpack
from shoplens.llm.words import hash_runs, hash_words, mix
from shoplens.operators.components import connected_components
from shoplens.session import checkpoint_dir

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80
FAMILY_BLOCK = 2_000
BLOCK_SHINGLES = 2_000_000
#: Family keys per set and minhashes per key. Two sets at the threshold share no key
#: with a chance of (1 - 0.8 ** KEY_HASHES) ** KEYS, below one in ten million.
KEYS = 42
KEY_HASHES = 5
#: Sets that get their family keys at once. Sets can be long, so Arrow's usual 10,000 rows take much memory.
SETS_AT_ONCE = 500
_GROUP = 16
#: Bytes of stored unions in one comparison; beyond them, groups become larger.
_UNION_BYTES = 64_000_000


def shingle_sets(texts: Sequence[str | None]) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    counts, words = hash_words(texts, lower=True)
    text, _, hashes = hash_runs(counts, words, SHINGLE_WORDS)
    ends = np.searchsorted(text, np.arange(len(texts) + 1))
    sets = [np.unique(hashes[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)]
    for length in range(1, SHINGLE_WORDS):
        for i, own in zip(*hash_runs(counts, words, length, whole=True)[::2], strict=True):
            sets[i] = np.array([own], dtype=np.uint64)
    return sets


def family_keys(sets: Sequence[np.ndarray]) -> np.ndarray:
    """One row of ``KEYS`` keys for each (non-empty) set; each key combines ``KEY_HASHES`` minhashes."""
    factors = mix(np.arange(1, KEYS * KEY_HASHES + 1, dtype=np.uint64)) | np.uint64(1)
    keys = np.zeros((len(sets), KEYS), dtype=np.uint64)
    ends = np.cumsum([len(own) for own in sets])
    begin = 0
    while begin < len(sets):
        done = ends[begin - 1] if begin else 0
        end = max(begin + 1, int(np.searchsorted(ends, done + BLOCK_SHINGLES, side="right")))
        shingles = np.concatenate(sets[begin:end])
        starts = np.concatenate([[0], ends[begin : end - 1] - done]).astype(np.int64)
        for k, factor in enumerate(factors):
            own = keys[begin:end, k // KEY_HASHES]
            own[:] = mix(own + np.minimum.reduceat(shingles * factor, starts) + np.uint64(k))
        begin = end
    return keys


def link_sets(
    sets: Sequence[np.ndarray], percent: int = SIMILARITY_PERCENT, known: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """(component, links found) of each set, where similar sets are linked; components are exact.

    Sets with equal ``known`` values count as connected from the start.
    """
    order = sorted(range(len(sets)), key=lambda i: sets[i][:4].tolist())
    sizes = np.array([len(sets[i]) for i in order])
    tokens, place = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True)
    starts = np.cumsum(sizes) - sizes
    width = max(_GROUP, -(-len(order) * len(tokens) // _UNION_BYTES))
    groups = np.arange(0, len(order), width)
    unions = np.zeros((len(groups), len(tokens)), dtype=bool)
    unions[np.repeat(np.arange(len(order)) // width, sizes), place] = True
    component, links = np.arange(len(order)), np.zeros(len(order), dtype=np.int64)
    if known is not None:
        component = np.unique(known, return_inverse=True)[1][order]
    inside = np.zeros(len(tokens), dtype=bool)
    for i, size in enumerate(sizes):
        own = place[starts[i] : starts[i] + size]
        inside[own] = True
        near = unions[: i // width + 1]
        shared = np.count_nonzero(near[:, own], axis=1)
        qualifying = np.flatnonzero(100 * shared >= percent * size)
        # Groups with well-connected members first: they are the likeliest to settle the rest.
        best = np.maximum.reduceat(links, groups[: len(near)])[qualifying]
        for g in qualifying[np.argsort(-best, kind="stable")]:
            lo, hi = g * width, min((g + 1) * width, i)
            if lo >= hi or (component[lo:hi] == component[i]).all():
                continue
            stop = starts[hi - 1] + sizes[hi - 1]
            common = np.add.reduceat(inside[place[starts[lo] : stop]].astype(np.int64), starts[lo:hi] - starts[lo])
            linked = lo + np.flatnonzero(100 * common >= percent * (size + sizes[lo:hi] - common))
            links[linked] += 1
            links[i] += len(linked)
            for other in np.unique(component[linked]):
                component[component == other] = component[i]
        inside[own] = False
    back = np.argsort(order)
    return component[back], links[back]


def _documents_with_sets(documents: DataFrame) -> DataFrame:
    """Per document its set size and, if the rest of the corpus holds enough of the set, the set itself."""
    chunked, shards = chunk_documents(documents)

    def report(key: tuple, chunk: pd.DataFrame) -> pd.DataFrame:
        every = np.concatenate([*shingle_sets(chunk["text"].tolist()), np.zeros(0, np.uint64)]) >> np.uint64(12)
        hashes, found = np.unique(every << np.uint64(12), return_counts=True)
        rows = [
            (shard, key[0], pack(hashes[own] >> np.uint64(12)), np.packbits(found[own] > 1).tobytes())
            for shard, own in by_shard(hashes, shards)
        ]
        return pd.DataFrame(rows, columns=["shard", "chunk", "hashes", "several"])

    def answer(reports: pd.DataFrame) -> pd.DataFrame:
        asked = [unpack(h) for h in reports["hashes"]]
        several = [
            np.unpackbits(np.frombuffer(s, np.uint8), count=len(own)).astype(bool)
            for s, own in zip(reports["several"], asked, strict=True)
        ]
        every = np.sort(np.concatenate([*asked, *(own[s] for own, s in zip(asked, several, strict=True))]))
        shared = every[1:][every[1:] == every[:-1]]
        rows = [(chunk, pack(own[is_in(own, shared)])) for chunk, own in zip(reports["chunk"], asked, strict=True)]
        return pd.DataFrame(rows, columns=["chunk", "hashes"])

    def bound(chunk: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        sets = shingle_sets(chunk["text"].tolist())
        shared = np.sort(np.concatenate([*(unpack(h) for h in answers["hashes"]), np.zeros(0, np.uint64)]))
        kept = [
            len(own) > 0 and 100 * np.count_nonzero(is_in(own >> np.uint64(12), shared)) >= SIMILARITY_PERCENT * len(own)
            for own in sets
        ]
        return pd.DataFrame({
            "doc_id": chunk["doc_id"],
            "n_shingles": [len(own) for own in sets],
            "digest": [int(mix(own).sum(dtype=np.uint64).view(np.int64)) if k else None for own, k in zip(sets, kept, strict=True)],
            "shingles": [own.tobytes() if k else None for own, k in zip(sets, kept, strict=True)],
        }).astype({"digest": "Int64"})

    chunks = chunked.select("chunk", "doc_id", "text").groupBy("chunk")
    answers = (
        chunks.applyInPandas(report, "shard int, chunk bigint, hashes binary, several binary")
        .groupBy("shard")
        .applyInPandas(answer, "chunk bigint, hashes binary")
    )
    return chunks.cogroup(answers.groupBy("chunk")).applyInPandas(
        bound, "doc_id bigint, n_shingles bigint, digest bigint, shingles binary"
    )


def _families(sets: DataFrame) -> DataFrame:
    """(set_id, n_shingles, family) of all sets that share a key with another; those belong together."""

    @F.pandas_udf("array<bigint>")
    def keys(shingles: pd.Series) -> pd.Series:
        found = family_keys([np.frombuffer(s, np.uint64) for s in shingles])
        return pd.Series(list(found.view(np.int64)), dtype=object)

    conf, rows = sets.sparkSession.conf, "spark.sql.execution.arrow.maxRecordsPerBatch"
    previous = conf.get(rows)
    conf.set(rows, str(SETS_AT_ONCE))
    try:
        keyed = sets.select("set_id", F.explode(keys("shingles")).alias("key")).checkpoint()
    finally:
        conf.set(rows, previous)
    shared = keyed.groupBy("key").agg(F.min("set_id").alias("b"), F.count("*").alias("n")).where("n > 1")
    edges = keyed.join(shared, "key").select(F.col("set_id").alias("a"), "b").distinct()
    families = connected_components(edges).select(F.col("node").alias("set_id"), F.col("component").alias("family"))
    return sets.select("set_id", "n_shingles").join(families, "set_id")


def _link_block(block: pd.DataFrame) -> pd.DataFrame:
    """Edges from each set to the least of its component, and the best-connected set of each component."""
    ids = block["set_id"].to_numpy()
    known = block["component"].to_numpy() if "component" in block else None
    component, links = link_sets([np.frombuffer(s, np.uint64) for s in block["shingles"]], known=known)
    rows = pd.DataFrame({"a": ids, "component": component, "links": links})
    rows["b"] = rows.groupby("component")["a"].transform("min")
    best = rows.sort_values(["links", "a"], ascending=[False, True]).drop_duplicates("component")["a"]
    return rows.assign(hub=rows["a"].isin(best))[["a", "b", "hub"]]


def _deal(rows: DataFrame, part: str, parts: str) -> DataFrame:
    """Deal the sets of each family into ``parts`` parts that one task can hold."""
    size = F.greatest(F.count("*") / FAMILY_BLOCK, F.sum("n_shingles") / BLOCK_SHINGLES)
    counted = rows.groupBy("family").agg(F.ceil(size).alias(parts))
    return rows.join(counted, "family").withColumn(part, F.pmod(F.xxhash64("set_id", F.lit(part)), F.col(parts)))


def _loose_against_blocks(cut: DataFrame, components: DataFrame) -> DataFrame:
    """(family, block, part, set_id, component): groups in which unconnected sets meet every block.

    All sets of a family outside its largest component may still have links to other
    blocks. They are dealt into parts, and each part is put next to each block.
    """
    known = cut.join(components.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn(
        "component", F.coalesce("component", "set_id")
    )
    sizes = known.groupBy("family", "component").agg(F.count("*").alias("n"))
    largest = sizes.groupBy("family").agg(F.max_by("component", F.struct("n", "component")).alias("largest"))
    loose = _deal(known.join(largest, "family").where("component <> largest"), "part", "parts").checkpoint()
    columns = ("family", "block", "part", "set_id", "component")
    probes = loose.withColumn("own", F.col("block")).withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    )
    parts = loose.select("family", "part").distinct()
    return known.join(parts, "family").select(*columns).union(probes.where("block <> own").select(*columns))


def _links(sets: DataFrame) -> DataFrame:
    """Edges (a, b) that connect all sets whose similarity reaches the threshold."""
    schema = "a bigint, b bigint, hub boolean"
    shingles = sets.select("set_id", "shingles")
    placed = _deal(_families(sets), "block", "blocks").checkpoint()
    inner = placed.join(shingles, "set_id").groupBy("family", "block").applyInPandas(_link_block, schema).checkpoint()
    cut = placed.where("blocks > 1")
    if not cut.head(1):
        return inner.select("a", "b")
    hubs = cut.join(inner.where("hub").select(F.col("a").alias("set_id")), "set_id")
    between = (
        _deal(hubs.select("family", "set_id", "n_shingles"), "several", "hub_blocks")
        .join(shingles, "set_id")
        .groupBy("family", "several")
        .applyInPandas(_link_block, schema)
    )
    edges = inner.select("a", "b").union(between.select("a", "b")).checkpoint()
    of_cut = edges.join(cut.select(F.col("set_id").alias("a")), "a", "left_semi")
    together = _loose_against_blocks(cut, connected_components(of_cut))
    rest = together.join(shingles, "set_id").groupBy("family", "block", "part").applyInPandas(_link_block, schema)
    return edges.union(rest.select("a", "b"))


def near_duplicate_groups(documents: DataFrame) -> DataFrame:
    """Per document: doc_id, ``n_shingles`` and ``component_id``, the least doc_id that links lead to."""
    checkpoint_dir(documents.sparkSession)
    described = _documents_with_sets(documents).checkpoint()
    copies = described.where("digest is not null").groupBy("digest", "n_shingles")
    sets = copies.agg(F.min("doc_id").alias("set_id"), F.first("shingles").alias("shingles")).checkpoint()
    # A repeated doc_id with different texts connects their sets.
    members = described.where("digest is not null").join(sets.drop("shingles"), ["digest", "n_shingles"])
    same_id = members.select(F.col("doc_id").alias("a"), F.col("set_id").alias("b")).distinct()
    components = connected_components(_links(sets).union(same_id))
    return (
        described.select("doc_id", "n_shingles")
        .join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
    )


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the documents table."""
    return near_duplicate_groups(load_table(spark, data_dir, "documents"))
